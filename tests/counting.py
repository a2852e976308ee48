"""Counting how often the rows of a table are read."""

from __future__ import annotations

from pyspark import Accumulator
from pyspark.sql import DataFrame


def counted(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """``df``, and a counter that grows by one whenever one of its rows is read."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(read), df.schema), reads
