"""Reproducible random lookups, choices per group and samples.

All randomness comes from ``kadry.functions.draws.draw``: a hash of the seed,
a stream name and the row key.  Results are therefore the same for any
partitioning and any number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kadry.functions.draws import draw, uniform_index
from kadry.operators.joins import broadcast_if_small
from kadry.operators.keys import assign_dense_ids


# Largest dictionary numbered in a single ordered window; larger ones use
# range partitions and offsets.
SMALL_DICTIONARY_ROWS = 100_000


def numbered(dictionary: DataFrame, order: str = "Id", index_col: str = "_ix") -> tuple[DataFrame, int]:
    """The dictionary numbered 0..n-1 in ``order`` (stored ids may have gaps),
    hinted for broadcast when small, and its size."""
    n = dictionary.count()
    if n == 0:
        return dictionary.withColumn(index_col, F.lit(None).cast("long")), 0
    if n <= SMALL_DICTIONARY_ROWS:
        # The row count is proven small, so one ordered window is cheap.
        indexed = dictionary.withColumn(index_col, F.row_number().over(Window.orderBy(order)) - 1)
        return F.broadcast(indexed), n
    indexed = assign_dense_ids(dictionary, [order], start=0, id_col=index_col)
    return broadcast_if_small(indexed), n


def lookup(df: DataFrame, index: Column, dictionary: DataFrame, n: int, columns: dict[str, str], index_col: str = "_ix") -> DataFrame:
    """Attach dictionary columns (``{new_name: dictionary_column}``) of the row
    at ``index`` (taken modulo n); NULL when the dictionary is empty."""
    picked = dictionary.select(F.col(index_col).alias("_pick"), *[F.col(src).alias(dst) for dst, src in columns.items()])
    keyed = df.withColumn("_want", uniform_index(index, n) if n > 0 else F.lit(None).cast("long"))
    return keyed.join(picked, keyed["_want"] == picked["_pick"], "left").drop("_want", "_pick")


def member_draw(seed: int, stream: str, group: Column | str, key: Column | str) -> Column:
    g = F.col(group) if isinstance(group, str) else group
    k = F.col(key) if isinstance(key, str) else key
    return draw(seed, stream, F.concat_ws(":", g.cast("string"), k.cast("string")))


def pick_per_group(members: DataFrame, group: str, key: str, seed: int, stream: str = "chief") -> DataFrame:
    """One uniformly chosen ``key`` per ``group``: the member with the
    smallest draw (ties by key).  A minimum aggregates partially before the
    shuffle, so a very large group costs no more than a small one."""
    d = member_draw(seed, stream, group, key)
    return members.groupBy(group).agg(F.min(F.struct(d.alias("d"), F.col(key).alias("k"))).alias("_p")).select(
        group, F.col("_p.k").alias(key)
    )


def sample_per_group(members: DataFrame, group: str, key: str, k: int, seed: int, stream: str = "chief") -> DataFrame:
    """Up to ``k`` members per group without replacement: the ``k`` smallest
    draws.  The rank filter becomes a per-partition group limit before the
    shuffle, so at most ``k`` rows per group and task are shuffled."""
    d = member_draw(seed, stream, group, key)
    w = Window.partitionBy(group).orderBy(d, F.col(key))
    return members.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
