"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kadry.session import shuffles_removed, work_folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet and read again: later steps start from files
    that outlive executors and take less space than a checkpoint."""
    folder = work_folder(df.sparkSession, "stored")
    with shuffles_removed(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
