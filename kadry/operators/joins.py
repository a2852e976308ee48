"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kadry.schemas import REFERENCES

# Largest number of rows a lookup table may have to be broadcast by hint.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``df`` is proven to hold at most ``max_rows`` rows.

    Counting stops early: only ``max_rows + 1`` rows are taken.  A larger
    table is returned unhinted and Catalyst plans an ordinary shuffle join."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def update_from_join(target: DataFrame, source: DataFrame, key: str, assignments: dict[str, str]) -> DataFrame:
    """``UPDATE target JOIN source ON key SET target.col = source.col``.

    A matched target row changes once however many source rows match it
    (the source is reduced to one row per key, the one with the smallest
    values); unmatched rows keep their values.  Returns a new DataFrame."""
    cols = list(assignments.values())
    one = source.groupBy(key).agg(F.min(F.struct(*cols)).alias("_src"))
    joined = target.join(one, key, "left")
    out = [
        F.when(F.col("_src").isNotNull(), F.col(f"_src.{assignments[c]}")).otherwise(F.col(c)).alias(c)
        if c in assignments
        else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def follow_merges(rows: DataFrame, table: str, merged: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of ``table`` with every reference to a merged row changed to
    the row that was kept.  ``merged`` holds (Id, kept) for each table with
    merged rows; all else stays."""
    columns = rows.columns
    for column, target in REFERENCES.get(table, {}).items():
        if target in merged:
            new = merged[target].select(F.col("Id").alias(column), F.col("kept").alias("_kept"))
            rows = rows.join(new, column, "left").withColumn(column, F.coalesce("_kept", column)).select(*columns)
    return rows


def in_known_departments(groups: DataFrame, departments: DataFrame) -> DataFrame:
    """Results per ``department_id``, without those of departments that don't
    exist.  It comes after the grouping: staff joined to departments first would
    bring a large department into one task."""
    return groups.join(departments.select(F.col("Id").alias("department_id")), "department_id", "left_semi").select(*groups.columns)
