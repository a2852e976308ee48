"""Snapshots that grow by what changed since the last one.

The first save writes the whole table; later ones append only the rows that differ.
A manifest keeps a count and an order-free checksum for each bucket of Ids, so rows
are compared only in buckets whose checksum changed, and files are sorted by bucket, so
the scan can pass over the others.  The manifest is written last: a save that stops
halfway is completed by the next one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry.operators.changes import apply_changes
from kadry.plans.changes import APPLY_STAFF_CHANGES_SQL
from kadry.session import work_folder
from kadry.sources.stored import append_table, current_table, replace_table
from kadry.sources.tables import read_table, without_copies

BUCKET_ROWS = 100_000
MOST_BUCKETS = 10_000


def _in_buckets(table: DataFrame, buckets: int) -> DataFrame:
    return table.withColumn("bucket", F.pmod(F.xxhash64("Id"), F.lit(buckets)).cast("int"))


def _checksum(columns: list[str]) -> Column:
    """Nulls have no hash of their own, so each row's are marked."""
    return F.xxhash64(*columns, F.concat(*[F.col(c).isNull().cast("string") for c in columns]))


def _manifest(table: DataFrame, buckets: int) -> DataFrame:
    """(bucket, buckets, rows, checksum) of a table in any order."""
    checksum = F.sum(_checksum(table.columns).cast("decimal(38,0)")).alias("checksum")
    return _in_buckets(table, buckets).groupBy("bucket", F.lit(buckets).alias("buckets")).agg(F.count("*").alias("rows"), checksum)


def _saved(spark: SparkSession, folder: str, buckets: list[int] | None = None) -> DataFrame:
    """The table as last saved, or only its rows in some buckets."""
    first, later = (current_table(spark, f"{folder}/{part}") for part in ("first", "differences"))
    if buckets is not None:
        first = first.where(F.col("bucket").isin(buckets))
        later = later.where(F.col("bucket").isin(buckets)) if later else None
    if later is None:
        return first.drop("bucket")
    columns = [c for c in first.columns if c != "bucket"]
    last = later.groupBy("Id").agg(F.max_by(F.struct("change", *columns), "save").alias("row")).select("row.*")
    return first.select(*columns).join(last, "Id", "left_anti").unionByName(last.where("change != 'removed'").drop("change"))


def differences(saved: DataFrame, current: DataFrame) -> DataFrame:
    """One row for each Id that differs: how it changed and its columns now,
    NULL if it is gone.  NULL equals only NULL.  Of the saved rows, only
    checksums are brought to the current ones."""
    columns = [c for c in current.columns if c != "Id"]
    old = saved.select("Id", _checksum(columns).alias("old"))
    new = current.select("Id", F.struct(*columns).alias("row"), _checksum(columns).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return old.join(new, "Id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("Id", change.alias("change"), "row.*")


def save_snapshot(table: DataFrame, folder: str) -> DataFrame:
    """Save ``table``, which has one row for each ``Id``, to the snapshot in
    ``folder``; returns the rows that differ from the last save."""
    spark = table.sparkSession
    manifest = current_table(spark, f"{folder}/manifest")
    if manifest is None:
        buckets = min(table.count() // BUCKET_ROWS + 1, MOST_BUCKETS)
        first = replace_table(_in_buckets(table, buckets).sortWithinPartitions("bucket"), f"{folder}/first").drop("bucket")
        replace_table(_manifest(first, buckets), f"{folder}/manifest")
        return first.select("Id", F.lit("added").alias("change"), *[c for c in table.columns if c != "Id"])
    # An empty table has no buckets yet.
    buckets = manifest.agg(F.max("buckets")).first()[0] or 1
    table = table.persist(StorageLevel.DISK_ONLY)  # read for the manifest and for the differences
    now = _manifest(table, buckets)
    before = manifest.select("bucket", F.struct("rows", "checksum").alias("before"))
    both = now.select("bucket", F.struct("rows", "checksum").alias("now")).join(before, "bucket", "full")
    changed = [r.bucket for r in both.where("not (before <=> now)").select("bucket").collect()]  # MOST_BUCKETS at most
    current = _in_buckets(table, buckets).where(F.col("bucket").isin(changed)).drop("bucket")
    found = _in_buckets(differences(_saved(spark, folder, changed), current), buckets)
    later = current_table(spark, f"{folder}/differences")
    save = (later.agg(F.max("save")).first()[0] or 0) + 1 if later else 1
    found = append_table(found.withColumn("save", F.lit(save)).sortWithinPartitions("bucket"), f"{folder}/differences")
    replace_table(now, f"{folder}/manifest")
    table.unpersist()
    return found.drop("bucket", "save")


def restore_saved(spark: SparkSession, folder: str) -> DataFrame:
    """The whole table as last saved in ``folder``."""
    return _saved(spark, folder)


def incremental_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the staff export as the first snapshot, if ``out_dir`` has none, and
    then the records that the change feed left different."""
    folder = out_dir or work_folder(spark, "incremental_snapshot")
    staff = read_table(spark, data_dir, "personnels")
    if current_table(spark, f"{folder}/manifest") is None:
        save_snapshot(without_copies(staff), folder)
    return save_snapshot(apply_changes(staff, read_table(spark, data_dir, "staff_changes")), folder)


INCREMENTAL_SNAPSHOT_SQL = f"""
WITH saved AS (SELECT DISTINCT * FROM personnels), now AS ({APPLY_STAFF_CHANGES_SQL})
SELECT coalesce(s.Id, n.Id) AS Id,
       CASE WHEN s.Id IS NULL THEN 'added' WHEN n.Id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.birthDate, n.gender, n.surname, n.name, n.patronymic, n.departmentId
FROM saved s FULL JOIN now n ON s.Id = n.Id
WHERE s.Id IS NULL OR n.Id IS NULL OR s IS DISTINCT FROM n
"""
