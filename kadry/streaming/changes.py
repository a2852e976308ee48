"""Structured Streaming jobs over the staff change feed and name lists.

The feed is read with ``readStream`` from Parquet files (a folder that new
files land in, or one stored file) and processed in micro-batches by
``foreachBatch``.  Every job keeps its progress in a checkpoint folder and
writes each batch through ``kadry.streaming.batchlog``, so after a stop, a
restart or a replayed batch the results neither lose nor repeat a change.

Staff state is kept as per-batch summaries per employee (winning change and
whether an insert was seen).  Merging summaries takes a maximum, so merging
a replayed or reordered batch gives the same state, and a late change never
overrides a newer one.  The live views (headcount, chief audit) are kept as
per-batch deltas computed from the state before and after each batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry.functions.text import fold_key
from kadry.operators.keys import assign_dense_ids
from kadry.operators.changes import VALID_OPS, apply_summary, present_after, summarise_changes, valid_changes
from kadry.plans.audits import STAFF_TEXT_LIMITS, chief_status
from kadry.plans.changes import APPLY_STAFF_CHANGES_SQL as _APPLIED
from kadry.schemas import STAFF_CHANGES, STAFF_COLUMNS, TABLE_SCHEMAS
from kadry.session import work_folder
from kadry.sources.stored import replace_table
from kadry.sources.tables import read_table
from kadry.sources.wordlists import name_tokens
from kadry.streaming.batchlog import committed, read_batches, write_batch

# Buckets of the stream's stored base table: about this many rows each.
BASE_BUCKET_ROWS = 1_000_000
MIN_BASE_BUCKETS = 8
MAX_BASE_BUCKETS = 1 << 16


def id_bucket(c: str, buckets: int):
    """The storage bucket of an employee Id in the stream's base table."""
    return F.pmod(F.xxhash64(F.col(c)), F.lit(buckets)).cast("int")


SUMMARY_SCHEMA = (
    "Id bigint, winner struct<changed_at:timestamp_ntz, change_id:bigint, op:string, birthDate:date, gender:string, "
    "surname:string, name:string, patronymic:string, departmentId:bigint>, inserted boolean, changes bigint"
)


def stream_source(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of ``<data_dir>/<name>.parquet``: a folder of files or
    one stored file (read through a glob that matches exactly that file)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet")


def run_stream(stream: DataFrame, handler, checkpoint: str, every: str | None = None):
    """Run ``handler`` on each micro-batch.

    By default everything available now is processed and the call returns
    when done; with ``every`` (for example ``"1 minute"``) the query keeps
    running on that schedule and is returned to the caller."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class StaffChangeStream:
    """Keeps the staff table current from a change stream.

    ``folder`` holds the checkpoint and the batch logs; reusing the same
    folder continues a stopped run.  ``base`` is the starting staff table."""

    def __init__(self, base: DataFrame, departments: DataFrame, folder: str, compact_every: int = 20):
        self.spark = base.sparkSession
        self.departments = departments
        self.folder = folder.rstrip("/")
        self.compact_every = compact_every
        self.base = self._stored_base(base)

    def _stored_base(self, base: DataFrame) -> DataFrame:
        """The starting staff table, collapsed to one row per Id and written
        once into the job folder, partitioned by a hash bucket of Id.  Batches
        look up the Ids they touch by (bucket, Id), so dynamic partition
        pruning reads only the buckets of those Ids; a restart reuses it."""
        folder = f"{self.folder}/base"
        done = committed(self.spark, folder).collect()
        if done:
            attempt = done[0]["attempt"]
            self.buckets = int(attempt.split("-")[1])
        else:
            # About a million rows per bucket, each bucket written by one task, which removes the copies too.
            self.buckets = min(MAX_BASE_BUCKETS, max(MIN_BASE_BUCKETS, base.count() // BASE_BUCKET_ROWS))
            attempt = f"{uuid.uuid4().hex}-{self.buckets}"
            rows = base.withColumn("_bucket", id_bucket("Id", self.buckets)).repartition(self.buckets, "_bucket").distinct()
            rows.write.mode("errorifexists").partitionBy("_bucket").parquet(f"{folder}/batch_id=-1/attempt={attempt}")
            mark = self.spark.createDataFrame([(-1, attempt)], "batch_id long, attempt string")
            mark.coalesce(1).write.mode("append").parquet(f"{folder}/_commits")
        stored = self.spark.read.parquet(f"{folder}/batch_id=-1/attempt={attempt}")
        return stored.select(*STAFF_COLUMNS, "_bucket")

    # -- state
    def summaries(self) -> DataFrame:
        return read_batches(self.spark, f"{self.folder}/summaries", SUMMARY_SCHEMA)

    def state(self, before_batch: int | None = None, only_ids: DataFrame | None = None, only_places: bool = False) -> DataFrame:
        """Merged per-Id state of all batches before ``before_batch``: the
        latest compaction below that bound plus the batches after it (batch
        ids are partition values, so older batch folders are not read).
        ``only_places`` leaves out all staff columns but the department."""
        compactions = f"{self.folder}/compacted"
        done = [r["batch_id"] for r in committed(self.spark, compactions).collect()]
        done = [b for b in done if before_batch is None or b < before_batch]
        s = self.summaries()
        if before_batch is not None:
            s = s.where(F.col("batch_id") < before_batch)
        if done:
            upto = max(done)
            compacted = read_batches(self.spark, compactions, SUMMARY_SCHEMA).where(F.col("batch_id") == upto)
            s = s.where(F.col("batch_id") > upto).unionByName(compacted)
        if only_places:
            winner = F.struct("winner.changed_at", "winner.change_id", "winner.op", "winner.departmentId")
            s = s.select("Id", winner.alias("winner"), "inserted")
        if only_ids is not None:
            s = s.join(only_ids, "Id", "left_semi")
        return s.groupBy("Id").agg(F.max("winner").alias("winner"), F.max("inserted").alias("inserted"))

    def table(self) -> DataFrame:
        return apply_summary(self.base.drop("_bucket"), self.state())

    def _moves(self, batch_id: int) -> DataFrame:
        """(Id, old, new, present) of the Ids that a written batch touches: their
        departments before and after it, and whether they are staff after it."""
        ids = self.summaries().where(F.col("batch_id") == batch_id).select("Id")
        # The touched buckets (at most one value per bucket) prune the scan.
        touched = [r[0] for r in ids.select(id_bucket("Id", self.buckets)).distinct().collect()]
        stored = self.base.where(F.col("_bucket").isin(touched))
        rows = ids.join(stored.select("Id", F.col("departmentId").alias("_bd"), F.lit(True).alias("_ib")), "Id", "left")
        in_base = F.coalesce("_ib", F.lit(False))
        placed = []
        for when, bound in (("before", batch_id), ("after", batch_id + 1)):
            state = self.state(bound, ids, only_places=True)
            rows = rows.join(state.select("Id", F.struct("winner", "inserted").alias(when)), "Id", "left")
            winner = F.col(f"{when}.winner")
            present = present_after(winner, F.col(f"{when}.inserted"), in_base)
            placed.append((present, F.when(present, F.when(winner.isNotNull(), winner["departmentId"]).otherwise(F.col("_bd")))))
        (_, old), (present, new) = placed
        return rows.select("Id", old.alias("old"), new.alias("new"), present.alias("present"))

    # -- per batch
    def handle(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(summarise_changes(valid_changes(batch)), f"{self.folder}/summaries", batch_id)
        moves = self._moves(batch_id).persist()
        deltas = moves.where(~F.col("old").eqNullSafe(F.col("new"))).select(
            F.explode(F.array(F.struct(F.col("old").alias("department_id"), F.lit(-1).alias("delta")),
                              F.struct(F.col("new").alias("department_id"), F.lit(1).alias("delta")))).alias("m")
        ).select("m.*").where(F.col("department_id").isNotNull()).groupBy("department_id").agg(F.sum("delta").alias("delta"))
        write_batch(deltas, f"{self.folder}/headcount_deltas", batch_id)
        chiefs = self.departments.where(F.col("chiefId").isNotNull()).join(
            moves.select(F.col("Id").alias("chiefId")), "chiefId", "left_semi"
        )
        placed = moves.where("present").select("Id", F.col("new").alias("departmentId"))
        write_batch(chief_status(chiefs, placed), f"{self.folder}/chief_updates", batch_id)
        moves.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            merged = self.state(before_batch=batch_id + 1).withColumn("changes", F.lit(None).cast("long"))
            write_batch(merged, f"{self.folder}/compacted", batch_id)

    def run(self, changes: DataFrame, every: str | None = None):
        """Process the change stream (see ``run_stream`` for ``every``)."""
        return run_stream(changes, self.handle, f"{self.folder}/checkpoint", every)

    # -- live views
    def headcount(self) -> DataFrame:
        start = self.base.where(F.col("departmentId").isNotNull()).groupBy(F.col("departmentId").alias("department_id")).agg(
            F.count(F.lit(1)).alias("delta")
        )
        deltas = read_batches(self.spark, f"{self.folder}/headcount_deltas", "department_id bigint, delta bigint").drop("batch_id")
        total = start.unionByName(deltas).groupBy("department_id").agg(F.sum("delta").cast("long").alias("staff"))
        return total.where(F.col("staff") > 0)

    def chief_audit(self) -> DataFrame:
        initial = chief_status(self.departments, self.base.select("Id", "departmentId")).withColumn(
            "batch_id", F.lit(-1).cast("long")
        )
        updates = read_batches(self.spark, f"{self.folder}/chief_updates", "department_id bigint, chief_id bigint, status string")
        latest = initial.unionByName(updates).groupBy("department_id").agg(
            F.max(F.struct("batch_id", "chief_id", "status")).alias("_l")
        )
        return latest.select("department_id", F.col("_l.chief_id").alias("chief_id"), F.col("_l.status").alias("status"))


def _change_stream(spark: SparkSession, data_dir: str, folder: str | None, job: str) -> StaffChangeStream:
    folder = folder or work_folder(spark, job)
    job_stream = StaffChangeStream(read_table(spark, data_dir, "personnels"), read_table(spark, data_dir, "departments"), folder)
    job_stream.run(stream_source(spark, data_dir, "staff_changes"))
    return job_stream


def stream_staff_changes(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The staff table kept current from the change feed read as a stream."""
    return _change_stream(spark, data_dir, folder, "stream_staff_changes").table()


def stream_department_headcount(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Live headcount per department, maintained from the change stream."""
    return _change_stream(spark, data_dir, folder, "stream_department_headcount").headcount()


def stream_chief_audit(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The chief audit of every department, kept current from the stream."""
    return _change_stream(spark, data_dir, folder, "stream_chief_audit").chief_audit()


# ---------------------------------------------------------------- hires per day


def hires_by_day_updates(changes: DataFrame, lateness: str = "8 days") -> DataFrame:
    """Streaming counts of distinct inserts per (day, department).

    The watermark needs an instant, so commit times (wall-clock values) are
    read as instants in the session time zone; the day itself is taken from
    the wall-clock value, and the one-day event window only serves to let
    the state of finished days be dropped."""
    inserts = changes.where(F.col("op") == "insert").withColumn("_event", F.col("changed_at").cast("timestamp"))
    inserts = inserts.withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["change_id"])
    counts = inserts.groupBy(
        F.window("_event", "1 day").alias("w"), F.to_date("changed_at").alias("day"), F.col("departmentId").alias("department_id")
    ).agg(F.count(F.lit(1)).alias("hires"))
    return counts.select(F.col("w.start").alias("window_start"), "day", "department_id", "hires")


def stream_hires_by_day(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Hires per day and department from the change stream.  Counts are
    emitted as they change and kept until a day is past the lateness bound;
    the returned table holds each day's latest count."""
    folder = folder or work_folder(spark, "stream_hires_by_day")
    updates = hires_by_day_updates(stream_source(spark, data_dir, "staff_changes"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/counts", batch_id)

    query = (
        updates.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    counts = read_batches(spark, f"{folder}/counts", "window_start timestamp, day date, department_id bigint, hires bigint")
    latest = counts.groupBy("window_start", "day", "department_id").agg(F.max(F.struct("batch_id", "hires")).alias("_l"))
    return latest.groupBy("day", "department_id").agg(F.sum("_l.hires").cast("long").alias("hires"))


# ---------------------------------------------------------------- validation


def change_problem():
    """The first rule a change breaks, in order of precedence; rows carry
    ``_known_dept`` from a left join with the department ids."""
    too_long = F.greatest(*[(F.char_length(c) > n).cast("int") for c, n in STAFF_TEXT_LIMITS]) == 1
    upsert = F.col("op").isin("insert", "update")
    return (
        F.when(~F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False)), "bad_op")
        .when(upsert & F.col("birthDate").isNull(), "missing_birth_date")
        .when(F.coalesce(too_long, F.lit(False)), "too_long")
        .when(F.col("departmentId").isNotNull() & F.col("_known_dept").isNull(), "unknown_department")
    )


def validate_changes(changes: DataFrame, staff: DataFrame, departments: DataFrame, folder: str) -> DataFrame:
    """Quarantine the bad rows of a change stream and pass the others on.

    Rule checks are per row.  An update or delete of an Id unknown so far is
    held back.  When an insert of that Id arrives, in whatever batch, the row is
    passed on; what is still held at the end of a run is in the quarantine as
    'unknown_employee', until a later run brings the insert.  So every change is
    either in the batch log ``folder/passed`` or in the stored table
    ``folder/quarantine``, which is returned."""
    spark = staff.sparkSession
    staff_ids = staff.select("Id").distinct()
    dept_ids = departments.select(F.col("Id").alias("_dept"), F.lit(True).alias("_known_dept"))
    columns = STAFF_CHANGES.fieldNames()
    row_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STAFF_CHANGES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(dept_ids, F.col("departmentId") == F.col("_dept"), "left").withColumn("reason", change_problem())
        write_batch(rows.where("reason is not null").select("change_id", "Id", "op", "reason"), f"{folder}/broken", batch_id)
        earlier = read_batches(spark, f"{folder}/inserted", "Id bigint").where(F.col("batch_id") < batch_id).select("Id")
        inserted = batch.where("op = 'insert'").select("Id").distinct().join(earlier, "Id", "left_anti")
        write_batch(inserted, f"{folder}/inserted", batch_id)
        good = rows.where("reason is null").select(*columns)
        unsure = good.where("op <> 'insert'").join(staff_ids, "Id", "left_anti").join(earlier, "Id", "left_anti")
        held = unsure.join(inserted, "Id", "left_anti").select(*columns)
        write_batch(held, f"{folder}/held", batch_id)
        released = read_batches(spark, f"{folder}/held", row_schema).where(F.col("batch_id") < batch_id).join(inserted, "Id", "left_semi")
        passed = good.join(held.select("change_id"), "change_id", "left_anti").select(*columns).union(released.select(*columns))
        write_batch(passed, f"{folder}/passed", batch_id)

    run_stream(changes.dropDuplicates(["change_id"]), handle, f"{folder}/checkpoint")
    broken = read_batches(spark, f"{folder}/broken", "change_id bigint, Id bigint, op string, reason string")
    inserted = read_batches(spark, f"{folder}/inserted", "Id bigint").select("Id")
    unknown = read_batches(spark, f"{folder}/held", row_schema).join(inserted, "Id", "left_anti")
    unknown = unknown.select("change_id", "Id", "op", F.lit("unknown_employee").alias("reason"))
    return replace_table(broken.drop("batch_id").unionByName(unknown), f"{folder}/quarantine")


def stream_change_validation(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The quarantine of the staff change feed, read as a stream."""
    return validate_changes(
        stream_source(spark, data_dir, "staff_changes"),
        read_table(spark, data_dir, "personnels"),
        read_table(spark, data_dir, "departments"),
        folder or work_folder(spark, "stream_change_validation"),
    )


# ---------------------------------------------------------------- first names


def stream_first_names(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Women's first names appended as lists arrive, each list once; only
    names whose key is new to the stored dictionary and to earlier batches
    are appended, with new ids above the stored ones."""
    folder = folder or work_folder(spark, "stream_first_names")
    stored = read_table(spark, data_dir, "woman_names")
    top = stored.agg(F.max("Id")).first()[0] or 0
    stored_keys = stored.select(fold_key("wname").alias("name_key"))
    schema = "name_key string, wname string, Id bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        appended = read_batches(spark, f"{folder}/names", schema).where(F.col("batch_id") < batch_id)
        start = top + appended.count() + 1
        tokens = name_tokens(batch.dropDuplicates(["list_id"])).where(F.char_length("word") <= 30)
        keyed = tokens.select("list_id", "pos", F.col("word").alias("wname"), fold_key("word").alias("name_key"))
        fresh = keyed.join(stored_keys, "name_key", "left_anti").join(appended.select("name_key"), "name_key", "left_anti")
        first = fresh.groupBy("name_key").agg(F.min(F.struct("list_id", "pos", "wname")).alias("_f"))
        numbered = assign_dense_ids(first.select("name_key", F.col("_f.wname").alias("wname"), F.col("_f").alias("_o")), ["_o"], start=start)
        write_batch(numbered.select("name_key", "wname", "Id"), f"{folder}/names", batch_id)

    run_stream(stream_source(spark, data_dir, "first_name_lists"), handle, f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/names", schema).drop("batch_id")


# DuckDB statements of the final results, over views named like the tables.

STREAM_STAFF_CHANGES_SQL = _APPLIED

STREAM_DEPARTMENT_HEADCOUNT_SQL = (
    "WITH applied AS (" + _APPLIED + ")\n"
    "SELECT departmentId AS department_id, count(*)::BIGINT AS staff FROM applied\n"
    "WHERE departmentId IS NOT NULL GROUP BY 1"
)

STREAM_CHIEF_AUDIT_SQL = (
    "WITH applied AS (" + _APPLIED + ")\n"
    "SELECT d.Id AS department_id, d.chiefId AS chief_id,\n"
    "       CASE WHEN d.chiefId IS NULL THEN 'missing' WHEN c.Id IS NULL THEN 'unknown'\n"
    "            WHEN c.departmentId IS NULL OR c.departmentId <> d.Id THEN 'outsider' ELSE 'ok' END AS status\n"
    "FROM departments d LEFT JOIN applied c ON c.Id = d.chiefId"
)

STREAM_HIRES_BY_DAY_SQL = """
SELECT changed_at::DATE AS day, departmentId AS department_id, count(DISTINCT change_id)::BIGINT AS hires
FROM staff_changes WHERE op = 'insert' GROUP BY 1, 2
"""

STREAM_CHANGE_VALIDATION_SQL = """
WITH ch AS (SELECT DISTINCT * FROM staff_changes),
r AS (
  SELECT change_id, Id, op,
    CASE WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN 'bad_op'
         WHEN op IN ('insert', 'update') AND birthDate IS NULL THEN 'missing_birth_date'
         WHEN length(surname) > 30 OR length(name) > 30 OR length(patronymic) > 30 OR length(gender) > 1 THEN 'too_long'
         WHEN departmentId IS NOT NULL AND departmentId NOT IN (SELECT Id FROM departments) THEN 'unknown_department'
         WHEN op IN ('update', 'delete') AND Id NOT IN (SELECT Id FROM personnels)
              AND Id NOT IN (SELECT Id FROM ch WHERE op = 'insert') THEN 'unknown_employee' END AS reason
  FROM ch)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# The new name keys a whole run appends (which spelling and which ids are open).
STREAM_FIRST_NAME_KEYS_SQL = """
WITH tok AS (SELECT unnest(string_split(body, ' ')) AS token FROM first_name_lists),
k AS (SELECT trim(token, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS w FROM tok
      WHERE regexp_matches(token, '[а-яА-ЯёЁ]'))
SELECT DISTINCT replace(lower(w), 'ё', 'е') AS name_key FROM k
WHERE length(w) <= 30 AND replace(lower(w), 'ё', 'е') NOT IN (SELECT replace(lower(wname), 'ё', 'е') FROM woman_names)
"""
