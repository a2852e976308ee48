"""Writing job outputs as Parquet tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return the table read back from it.

    Reading the written files back cuts the lineage: later steps restart
    from the files rather than recomputing the job."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
