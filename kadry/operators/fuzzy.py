"""Exact edit-distance matching without comparing all pairs.

Two strings within edit distance ``k`` (insert, delete or replace one
character per edit) always share a string obtained from each of them by
deleting at most ``k`` characters.  Joining on these deletion variants finds
every candidate pair exactly; the true distance is then computed with
Spark's built-in ``levenshtein`` on the candidates only.  This replaces an
all-pairs comparison, which grows with the square of the data, by a join
that grows with its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletion_variants(c: Column, k: int) -> Column:
    """The distinct strings made from ``c`` by deleting up to ``k`` characters."""
    level = F.array(c)
    variants = F.array(c)
    for _ in range(k):
        level = F.array_distinct(
            F.flatten(
                F.transform(
                    level,
                    lambda x: F.when(
                        F.char_length(x) > 0,
                        F.transform(
                            F.sequence(F.lit(1), F.char_length(x)),
                            lambda i: F.concat(F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.lit(1 << 30))),
                        ),
                    ).otherwise(F.array().cast("array<string>")),
                )
            )
        )
        variants = F.array_union(variants, level)
    return variants


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    key_l: str,
    key_r: str,
    k: int,
    block: list[str] | None = None,
    id_l: str | None = None,
    id_r: str | None = None,
) -> DataFrame:
    """Rows of ``left`` and ``right`` whose keys may be within distance ``k``
    (sharing a deletion variant and the ``block`` columns), each pair once.

    Variants are joined as 64-bit hashes and only the row ids (``id_l``,
    ``id_r``, or the keys themselves) travel through that join; the full rows
    are attached to the few candidate pairs afterwards.  A hash collision only
    adds a candidate, which the caller's exact distance check removes."""
    block = block or []
    id_l = id_l or key_l
    id_r = id_r or key_r

    def variants(df: DataFrame, key: str, ident: str) -> DataFrame:
        v = df.select(*block, ident, F.explode(deletion_variants(F.col(key), k)).alias("_variant"))
        return v.select(*block, ident, F.xxhash64("_variant").alias("_h"))

    ids = variants(left, key_l, id_l).join(variants(right, key_r, id_r), [*block, "_h"]).select(*block, id_l, id_r).distinct()
    return ids.join(left, [*block, id_l]).join(right, [*block, id_r])


def part_keys(c: Column) -> Column:
    """Hashes of which two strings share one if they are at most one edit apart.

    The edit touches one third of the shorter string and leaves what stands before
    and behind that third.  A string may be the shorter one or one longer than it."""
    length = F.char_length(c)
    keys = []
    for extra in (0, 1):
        for third in range(3):
            shorter = length - extra
            before = F.floor(shorter * third / 3).cast("int")
            behind = shorter - F.floor(shorter * (third + 1) / 3).cast("int")
            keys.append(F.xxhash64(shorter, F.lit(third), F.substring(c, F.lit(1), before), F.substring(c, length - behind + 1, behind)))
    return F.array_distinct(F.array(*keys))


def self_candidate_pairs(rows: DataFrame, key: str, ident: str, block: list[str]) -> DataFrame:
    """(block..., id_a, id_b) with id_a < id_b: pairs of ``rows`` within the same
    ``block`` whose keys may be one edit apart.

    Both sides of the self-join read one shuffle by (block, hash)."""
    v = rows.select(*block, ident, F.explode(part_keys(F.col(key))).alias("_h")).repartition(*block, "_h")
    a = v.select(*block, "_h", F.col(ident).alias("id_a"))
    b = v.select(*block, "_h", F.col(ident).alias("id_b"))
    # Both sides are already partitioned on the join keys: a merge join
    # reads them in place, whatever size the planner estimates for them.
    return a.join(b.hint("merge"), [*block, "_h"]).where(F.col("id_a") < F.col("id_b")).select(*block, "id_a", "id_b").distinct()
