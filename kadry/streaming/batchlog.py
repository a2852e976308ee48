"""Exactly-once batch outputs for ``foreachBatch`` sinks.

A streaming query may replay its last micro-batch after a stop or a lost
executor.  Each batch's output is therefore written append-only into its own
attempt folder, then a one-row commit record is appended.  Readers keep, per
batch, only the first committed attempt, so a replayed batch never counts
twice and a half-written attempt is never read.  No file is ever overwritten
or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{folder}/batch_id={batch_id}/attempt={attempt}")
    spark = df.sparkSession
    record = spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
    record.coalesce(1).write.mode("append").parquet(f"{folder}/{COMMITS}")


def committed(spark: SparkSession, folder: str) -> DataFrame:
    """(batch_id, attempt) of the first committed attempt of every batch."""
    try:
        commits = spark.read.parquet(f"{folder}/{COMMITS}")
    except AnalysisException:
        return spark.createDataFrame([], "batch_id long, attempt string")
    return commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All committed batch outputs, one attempt per batch, with ``batch_id``."""
    chosen = committed(spark, folder)
    if chosen.isEmpty():
        return spark.createDataFrame([], f"{schema}, batch_id long")
    rows = spark.read.option("basePath", folder).parquet(*[f"{folder}/batch_id=*/attempt=*"])
    rows = rows.withColumn("batch_id", F.col("batch_id").cast("long")).withColumn("attempt", F.col("attempt").cast("string"))
    return rows.join(F.broadcast(chosen), ["batch_id", "attempt"], "left_semi").drop("attempt")
