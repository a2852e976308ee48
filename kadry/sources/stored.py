"""Stored tables that jobs append to and replace.

A stored table is a folder of parts, each written once, and commit records
that list the parts of every version.  A write adds its part first and its
record last, so readers see the table before or after a write, never in
between, and a job that stops halfway leaves the table as it was.  Nothing is
overwritten or deleted: plans that still read an earlier version stay valid.
One job at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
_COMMIT = "version bigint, parts array<string>"


def _last_commit(spark: SparkSession, path: str) -> Row | None:
    try:
        commits = spark.read.schema(_COMMIT).parquet(f"{path}/{COMMITS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.agg(F.max(F.struct("version", "parts")).alias("last")).first()["last"]


def _read(spark: SparkSession, path: str, parts: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{path}/{part}" for part in parts])


def _write_part(df: DataFrame, path: str) -> str:
    part = f"part-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{part}")
    return part


def _commit(spark: SparkSession, path: str, parts: list[str], last: Row | None) -> None:
    record = spark.createDataFrame([(last.version + 1 if last else 0, parts)], _COMMIT)
    record.coalesce(1).write.mode("append").parquet(f"{path}/{COMMITS}")


def current_table(spark: SparkSession, path: str, start: DataFrame | None = None) -> DataFrame | None:
    """The latest version of the table at ``path``, or ``start`` if nothing
    has been written there yet."""
    last = _last_commit(spark, path)
    return _read(spark, path, last.parts) if last else start


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Add the rows of ``df`` to the table at ``path``; returns them as written."""
    spark = df.sparkSession
    last, part = _last_commit(spark, path), _write_part(df, path)
    _commit(spark, path, [*(last.parts if last else []), part], last)
    return _read(spark, path, [part])


def replace_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Make each DataFrame the whole content of the table at its path.  All
    rows are written before the first table changes."""
    parts = {path: _write_part(df, path) for path, df in tables.items()}
    for path, df in tables.items():
        _commit(df.sparkSession, path, [parts[path]], _last_commit(df.sparkSession, path))
    return {path: _read(df.sparkSession, path, [parts[path]]) for path, df in tables.items()}


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the whole content of the table at ``path``."""
    return replace_tables({path: df})[path]


def open_table(path: str, start: DataFrame) -> DataFrame:
    """The latest version of the table at ``path``, which is first written as
    ``start`` if there is none: the way to a table that a job appends to."""
    stored = current_table(start.sparkSession, path)
    return replace_table(start, path) if stored is None else stored
