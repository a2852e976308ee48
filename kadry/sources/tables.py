"""Readers for the company tables stored as Parquet in one folder.

``read_table(spark, data_dir, name)`` reads ``<data_dir>/<name>.parquet`` with
the table's declared schema, so Catalyst prunes columns and pushes filters
into the scan.  ``distinct_staff`` collapses the exact copies a staff export
may hold: rows equal in ``Id`` are equal in every column, so removing
duplicate rows keeps one row per ``Id``.  The rows are hash-partitioned on
``Id`` and duplicates removed inside each partition: one shuffle, a hash
aggregation over all columns (no per-column ``first`` buffers, which would
force a sort-based aggregation on text columns), and a result already
partitioned for the joins and groupings on ``Id`` that follow.  Filters on
any column are pushed below it into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry.schemas import TABLE_SCHEMAS
from kadry.session import cut_lineage


#: Rows whose copies one task removes in memory.
ROWS_PER_TASK = 1_000_000
#: Ids with copies that every task may hold in memory.
MOST_COPIED = 4_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one company table with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def by_id(rows: DataFrame) -> DataFrame:
    """``rows`` partitioned on ``Id``.  A large table gets a fixed number of parts
    of ``ROWS_PER_TASK`` at most, since Spark would join narrow rows into parts of
    many millions."""
    parts = rows.count() // ROWS_PER_TASK + 1
    at_once = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parts, at_once), "Id") if parts > 1 else rows.repartition("Id")


def distinct_staff(staff: DataFrame) -> DataFrame:
    """One row per employee ``Id`` (copies of a row are identical)."""
    return by_id(staff).distinct()


def without_copies(staff: DataFrame) -> DataFrame:
    """One row per employee ``Id``, like ``distinct_staff``, for work that needs no
    partitions on ``Id``: only the Ids are shuffled, and the rows that have copies."""
    copied = cut_lineage(staff.groupBy("Id").count().where("count > 1").select("Id"))
    if copied.count() > MOST_COPIED:
        return distinct_staff(staff)
    several = staff.join(F.broadcast(copied), "Id", "left_semi").distinct()
    return staff.join(F.broadcast(copied), "Id", "left_anti").unionByName(several)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (redelivered copies are identical, so they
    share an ``Id``); partitioned on ``Id`` for the per-employee work that
    follows."""
    return changes.repartition("Id").distinct()
