"""Batch jobs over the staff change feed.

Every job counts a ``change_id`` once and ignores ops other than exactly
``insert``, ``update`` and ``delete`` (except where a job counts all rows).
Per-employee ordering is by ``(changed_at, change_id)``, so rows that arrive
late are placed by their commit time.  Aggregations keep to one row per
employee before any per-department or per-month roll-up, and the windows used
are partitioned by employee or by department over already aggregated data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kadry.functions.dates import month_start
from kadry.operators.changes import (
    ROW_COLUMNS,
    apply_summary,
    present_after,
    summarise_changes,
    valid_changes,
    winner_struct,
)
from kadry.operators.sequences import keyed_sequence
from kadry.schemas import STAFF_COLUMNS
from kadry.session import cut_lineage, work_folder
from kadry.sources.stored import current_table, replace_table
from kadry.sources.tables import distinct_changes, distinct_staff, read_table

DEFAULT_AS_OF_TIME = "2019-02-01 00:00:00"
MAX_CHUNKS = 1 << 18


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    staff = distinct_staff(read_table(spark, data_dir, "personnels"))
    return staff, read_table(spark, data_dir, "staff_changes")


def build_net_staff_changes(changes: DataFrame) -> DataFrame:
    s = summarise_changes(valid_changes(changes))
    return s.select(
        F.col("winner.change_id").alias("change_id"),
        F.col("winner.changed_at").alias("changed_at"),
        F.col("winner.op").alias("op"),
        "Id",
        *[F.col(f"winner.{c}").alias(c) for c in ROW_COLUMNS],
        "inserted",
        F.col("changes").cast("long"),
    )


def net_staff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one deciding change per employee, for downstream upserts."""
    return build_net_staff_changes(read_table(spark, data_dir, "staff_changes"))


def build_staff_as_of(staff: DataFrame, changes: DataFrame, moment: str | None = None) -> DataFrame:
    if moment is not None:
        changes = changes.where(F.col("changed_at") <= F.to_timestamp_ntz(F.lit(moment)))
    return apply_summary(staff, summarise_changes(valid_changes(changes)))


def apply_staff_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the whole change feed into the staff table in ``out_dir``, which
    starts as the staff export.  A rerun leaves the table unchanged."""
    path = f"{out_dir or work_folder(spark, 'apply_staff_changes')}/personnels"
    staff, changes = _inputs(spark, data_dir)
    return replace_table(build_staff_as_of(current_table(spark, path, staff), changes), path)


def staff_as_of(spark: SparkSession, data_dir: str, moment: str = DEFAULT_AS_OF_TIME) -> DataFrame:
    """The staff table as it stood at ``moment``."""
    staff, changes = _inputs(spark, data_dir)
    return build_staff_as_of(staff, changes, moment)


def build_headcount_at_month_end(staff: DataFrame, changes: DataFrame) -> DataFrame:
    spark = staff.sparkSession
    months = [r[0] for r in changes.select(month_start("changed_at").alias("m")).distinct().collect()]
    months = sorted(m for m in months if m is not None)
    schema = "month date, department_id bigint, staff bigint"
    if not months:
        return spark.createDataFrame([], schema)
    first_month = months[0]

    valid = valid_changes(changes).withColumn("month", month_start("changed_at"))
    per_month = valid.groupBy("Id", "month").agg(
        F.max(winner_struct()).alias("w"), F.max(F.col("op") == "insert").alias("ins")
    )
    base = staff.select("Id", F.col("departmentId").alias("_base_dept"), F.lit(True).alias("_in_base"))
    per_month = per_month.join(base, "Id", "left")
    by_id = Window.partitionBy("Id").orderBy("month")
    so_far = by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_month.select(
        "Id",
        "month",
        "_base_dept",
        F.max("w").over(so_far).alias("w"),
        F.max("ins").over(so_far).alias("ins"),
        F.coalesce(F.col("_in_base"), F.lit(False)).alias("in_base"),
        F.lag("month").over(by_id).alias("_prev_month"),
    )
    state = state.withColumn(
        "dept", F.when(present_after(F.col("w"), F.col("ins"), F.col("in_base")), F.col("w.departmentId"))
    )
    state = state.withColumn(
        "prev_dept",
        F.when(F.col("_prev_month").isNull(), F.when(F.col("in_base"), F.col("_base_dept"))).otherwise(
            F.lag("dept").over(by_id)
        ),
    )
    moves = state.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.col("prev_dept").alias("department_id"), F.lit(-1).alias("delta")),
                F.struct(F.col("dept").alias("department_id"), F.lit(1).alias("delta")),
            )
        ).alias("m"),
    ).select("month", "m.department_id", "m.delta")
    starting = staff.select(F.lit(first_month).alias("month"), F.col("departmentId").alias("department_id"), F.lit(1).alias("delta"))
    deltas = (
        moves.unionByName(starting)
        .where(F.col("department_id").isNotNull())
        .groupBy("month", "department_id")
        .agg(F.sum("delta").alias("delta"))
    )
    by_dept = Window.partitionBy("department_id").orderBy("month")
    levels = deltas.select(
        "department_id",
        "month",
        F.sum("delta").over(by_dept.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("staff"),
        F.lead("month").over(by_dept).alias("_until"),
    )
    # A level holds from its month up to the next month with a change of the
    # same department; spread it over the feed's months in that range.
    month_list = F.array(*[F.lit(m) for m in months])
    spread = levels.select(
        "department_id",
        "staff",
        F.explode(
            F.filter(
                month_list,
                lambda m: (m >= F.col("month")) & (F.col("_until").isNull() | (m < F.col("_until"))),
            )
        ).alias("month"),
    )
    return spread.where(F.col("staff") > 0).select("month", "department_id", F.col("staff").cast("long"))


def headcount_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount per department at the end of each month of the feed."""
    staff, changes = _inputs(spark, data_dir)
    return build_headcount_at_month_end(staff, changes)


def build_monthly_staff_flow(changes: DataFrame) -> DataFrame:
    rows = distinct_changes(changes).withColumn("month", month_start("changed_at"))
    per_id = rows.groupBy("month", "Id").agg(
        F.max((F.col("op") == "insert").cast("int")).alias("h"),
        F.max((F.col("op") == "delete").cast("int")).alias("l"),
        F.max((F.col("op") == "update").cast("int")).alias("u"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_id.groupBy("month").agg(
        F.sum("h").cast("long").alias("hires"),
        F.sum("l").cast("long").alias("leavers"),
        F.sum("u").cast("long").alias("updated"),
        F.sum("n").cast("long").alias("changes"),
    )


def monthly_staff_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires, leavers, updated employees and changes per month."""
    return build_monthly_staff_flow(read_table(spark, data_dir, "staff_changes"))


def build_late_changes(changes: DataFrame, threshold_seconds: float = 60.0, rows_per_chunk: int = 1 << 20) -> DataFrame:
    """Changes whose commit time lies more than ``threshold_seconds`` before
    the latest commit time among changes that arrived earlier.

    The running maximum in arrival order is computed in two levels: the feed
    is cut into ranges of ``change_id`` with about equally many rows, each range
    gets its own running maximum, and the maxima of all earlier ranges (one row
    per range) are added from a small prefix table."""
    rows = distinct_changes(changes).select("change_id", "changed_at", "Id", "op")
    # At most MAX_CHUNKS ranges, so the broadcast prefix table stays small.
    chunks = min(MAX_CHUNKS, max(1, -(-rows.count() // rows_per_chunk)))
    # Written once: another run of the range partitioning could draw other limits.
    rows = cut_lineage(rows.repartitionByRange(chunks, "change_id").withColumn("_chunk", F.spark_partition_id()))
    in_chunk = Window.partitionBy("_chunk").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_lead_in_chunk", F.max("changed_at").over(in_chunk))
    chunk_max = rows.groupBy("_chunk").agg(F.max("changed_at").alias("_chunk_max"))
    # One row per chunk: a single ordered window over this small table is fine.
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select("_chunk", F.max("_chunk_max").over(earlier).alias("_lead_before"))
    rows = rows.join(F.broadcast(prefix), "_chunk", "left")
    lead = F.greatest("_lead_in_chunk", "_lead_before")
    # The times have no zone: their difference must not pass through the session's.
    gap = lead - F.col("changed_at")
    lag = sum(F.extract(F.lit(part), gap).cast("double") * n for part, n in (("DAY", 86_400), ("HOUR", 3_600), ("MINUTE", 60), ("SECOND", 1)))
    out = rows.select("change_id", "changed_at", "Id", "op", lag.alias("lag_seconds"))
    return out.where(F.col("lag_seconds") > threshold_seconds)


def late_changes(spark: SparkSession, data_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Changes that arrived more than a minute after later-committed ones."""
    return build_late_changes(read_table(spark, data_dir, "staff_changes"), threshold_seconds)


def build_department_transfers(staff: DataFrame, changes: DataFrame) -> DataFrame:
    valid = valid_changes(changes).select("Id", "change_id", "changed_at", "op", "departmentId")
    # The department an employee is in after each change (none after a delete).
    v = valid.withColumn("_after", F.when(F.col("op") != "delete", F.col("departmentId")))
    seq = keyed_sequence(v, "Id", ["changed_at", "change_id"], lag_cols=["_after"])
    updates = seq.where(F.col("op") == "update")
    base = staff.select("Id", F.col("departmentId").alias("_base_dept"))
    firsts = updates.where("_first").join(base, "Id", "left").select(
        "changed_at", "departmentId", F.col("_base_dept").alias("_before")
    )
    later = updates.where(~F.col("_first")).select("changed_at", "departmentId", F.col("prev__after").alias("_before"))
    moves = firsts.unionByName(later).where(
        F.col("_before").isNotNull() & F.col("departmentId").isNotNull() & (F.col("_before") != F.col("departmentId"))
    )
    return moves.groupBy(
        month_start("changed_at").alias("month"),
        F.col("_before").alias("from_department"),
        F.col("departmentId").alias("to_department"),
    ).agg(F.count(F.lit(1)).alias("transfers"))


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of employees between departments per month."""
    staff, changes = _inputs(spark, data_dir)
    return build_department_transfers(staff, changes)


def build_staff_history(staff: DataFrame, changes: DataFrame) -> DataFrame:
    valid = valid_changes(changes)
    known = valid.groupBy("Id").agg(
        F.max(F.col("op") == "insert").alias("_ins"), F.min("changed_at").alias("_first_change")
    )
    base = staff.select(*STAFF_COLUMNS, F.lit(True).alias("_in_base"))
    keep = base.select("Id", "_in_base").join(known, "Id", "full")
    keep = keep.where(F.coalesce("_in_base", F.lit(False)) | F.coalesce("_ins", F.lit(False)))

    v = valid.join(keep.select("Id"), "Id", "left_semi").withColumn("_open", (F.col("op") != "delete").cast("int"))
    # Each change's successor closes the version it opened; opens are counted
    # per employee.  Both are computed without sorting one employee in one task.
    seq = keyed_sequence(v, "Id", ["changed_at", "change_id"], lead_cols=["changed_at"], count_col="_open", count_in=changes)
    versions = seq.where(F.col("op") != "delete").select(
        *STAFF_COLUMNS,
        F.col("running__open").cast("int").alias("version"),
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        "change_id",
    )
    first_change = known.select("Id", "_first_change")
    base_versions = base.join(first_change, "Id", "left").select(
        *STAFF_COLUMNS,
        F.lit(0).alias("version"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.col("_first_change").alias("valid_to"),
        F.lit(None).cast("long").alias("change_id"),
    )
    return base_versions.unionByName(versions)


def staff_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Versioned history of every employee, written as a history table;
    a rerun replaces it."""
    staff, changes = _inputs(spark, data_dir)
    history = build_staff_history(staff, changes)
    return replace_table(history, f"{out_dir or work_folder(spark, 'staff_history')}/staff_history")


# DuckDB statements of the same jobs, over views named like the tables.
_VALID_SQL = """
ch AS (SELECT DISTINCT * FROM staff_changes),
v AS (SELECT * FROM ch WHERE op IN ('insert', 'update', 'delete'))
"""

NET_STAFF_CHANGES_SQL = "WITH " + _VALID_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY changed_at DESC, change_id DESC) AS rn,
             bool_or(op = 'insert') OVER (PARTITION BY Id) AS inserted,
             count(*) OVER (PARTITION BY Id) AS changes
      FROM v)
SELECT change_id, changed_at, op, Id, birthDate, gender, surname, name, patronymic, departmentId,
       inserted, changes::BIGINT AS changes
FROM r WHERE rn = 1
"""

_APPLY_SQL = """
staff AS (SELECT DISTINCT * FROM personnels),
r AS (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY changed_at DESC, change_id DESC) AS rn,
             bool_or(op = 'insert') OVER (PARTITION BY Id) AS inserted
      FROM v),
w AS (SELECT * FROM r WHERE rn = 1)
SELECT s.* FROM staff s WHERE s.Id NOT IN (SELECT Id FROM w)
UNION ALL
SELECT w.Id, w.birthDate, w.gender, w.surname, w.name, w.patronymic, w.departmentId FROM w
WHERE w.op IN ('insert', 'update') AND (w.inserted OR w.Id IN (SELECT Id FROM staff))
"""

APPLY_STAFF_CHANGES_SQL = "WITH " + _VALID_SQL + "," + _APPLY_SQL

STAFF_AS_OF_SQL = "WITH " + _VALID_SQL.replace(
    "FROM staff_changes)", "FROM staff_changes WHERE changed_at <= TIMESTAMP '2019-02-01 00:00:00')"
) + "," + _APPLY_SQL

HEADCOUNT_AT_MONTH_END_SQL = "WITH " + _VALID_SQL + """,
staff AS (SELECT DISTINCT * FROM personnels),
months AS (SELECT DISTINCT date_trunc('month', changed_at)::DATE AS month FROM staff_changes),
mv AS (SELECT m.month, v.* FROM months m JOIN v ON date_trunc('month', v.changed_at)::DATE <= m.month),
r AS (SELECT *, row_number() OVER (PARTITION BY month, Id ORDER BY changed_at DESC, change_id DESC) AS rn,
             bool_or(op = 'insert') OVER (PARTITION BY month, Id) AS inserted
      FROM mv),
w AS (SELECT * FROM r WHERE rn = 1),
present AS (
  SELECT m.month, s.Id, s.departmentId FROM months m CROSS JOIN staff s
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.month = m.month AND w.Id = s.Id)
  UNION ALL
  SELECT w.month, w.Id, w.departmentId FROM w
  WHERE w.op IN ('insert', 'update') AND (w.inserted OR w.Id IN (SELECT Id FROM staff)))
SELECT month, departmentId AS department_id, count(*)::BIGINT AS staff
FROM present WHERE departmentId IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_STAFF_FLOW_SQL = """
WITH ch AS (SELECT DISTINCT * FROM staff_changes)
SELECT date_trunc('month', changed_at)::DATE AS month,
       count(DISTINCT Id) FILTER (WHERE op = 'insert')::BIGINT AS hires,
       count(DISTINCT Id) FILTER (WHERE op = 'delete')::BIGINT AS leavers,
       count(DISTINCT Id) FILTER (WHERE op = 'update')::BIGINT AS updated,
       count(DISTINCT change_id)::BIGINT AS changes
FROM ch GROUP BY 1
"""

LATE_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT * FROM staff_changes),
l AS (SELECT *, max(changed_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead
      FROM ch)
SELECT change_id, changed_at, Id, op, (epoch_us(lead) - epoch_us(changed_at)) / 1e6 AS lag_seconds
FROM l WHERE (epoch_us(lead) - epoch_us(changed_at)) / 1e6 > 60
"""

DEPARTMENT_TRANSFERS_SQL = "WITH " + _VALID_SQL + """,
staff AS (SELECT DISTINCT * FROM personnels),
o AS (
  SELECT v.*, s.departmentId AS base_dept,
         lag(CASE WHEN v.op <> 'delete' THEN v.departmentId END) OVER w AS prev_after,
         row_number() OVER w AS k
  FROM v LEFT JOIN staff s ON s.Id = v.Id
  WINDOW w AS (PARTITION BY v.Id ORDER BY v.changed_at, v.change_id)),
t AS (SELECT *, CASE WHEN k = 1 THEN base_dept ELSE prev_after END AS before FROM o)
SELECT date_trunc('month', changed_at)::DATE AS month, before AS from_department,
       departmentId AS to_department, count(*)::BIGINT AS transfers
FROM t WHERE op = 'update' AND before IS NOT NULL AND departmentId IS NOT NULL AND before <> departmentId
GROUP BY 1, 2, 3
"""

STAFF_HISTORY_SQL = "WITH " + _VALID_SQL + """,
staff AS (SELECT DISTINCT * FROM personnels),
keep AS (SELECT Id FROM staff UNION SELECT Id FROM v WHERE op = 'insert'),
o AS (
  SELECT v.*, lead(changed_at) OVER w AS next_at,
         sum(CASE WHEN op <> 'delete' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS opens
  FROM v WHERE Id IN (SELECT Id FROM keep)
  WINDOW w AS (PARTITION BY Id ORDER BY changed_at, change_id))
SELECT s.Id, s.birthDate, s.gender, s.surname, s.name, s.patronymic, s.departmentId, 0 AS version,
       NULL::TIMESTAMP AS valid_from, (SELECT min(changed_at) FROM v WHERE v.Id = s.Id) AS valid_to,
       NULL::BIGINT AS change_id
FROM staff s
UNION ALL
SELECT Id, birthDate, gender, surname, name, patronymic, departmentId,
       opens::INTEGER,
       changed_at, next_at, change_id
FROM o WHERE op <> 'delete'
"""
