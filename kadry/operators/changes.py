"""Merging a staff change feed into a staff table.

A change carries its commit time ``changed_at``, its feed position
``change_id``, an ``op`` and the staff row as it stands after the change.
The change that decides an employee's state is the one with the greatest
``(changed_at, change_id)``: taking the maximum of that pair is associative,
commutative and idempotent, so late rows, redelivered copies and replayed
batches never change the result.  The per-``Id`` summary kept here is

* ``winner``   - the deciding change as a struct ordered by that pair,
* ``inserted`` - whether an insert for the Id appears anywhere,
* ``changes``  - the number of distinct changes,

and an Id is present after the feed when it has no change and is in the
starting table, or when its winner is an insert or update and it is in the
starting table or was inserted somewhere in the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kadry.schemas import STAFF_COLUMNS
from kadry.sources.tables import by_id, distinct_changes

VALID_OPS = ("insert", "update", "delete")
ROW_COLUMNS = tuple(c for c in STAFF_COLUMNS if c != "Id")


def winner_struct() -> Column:
    """A change as a struct ordered by (changed_at, change_id)."""
    return F.struct("changed_at", "change_id", "op", *ROW_COLUMNS)


def valid_changes(changes: DataFrame) -> DataFrame:
    """Changes counted once per ``change_id`` whose op is exactly valid."""
    return distinct_changes(changes).where(F.col("op").isin(*VALID_OPS))


def summarise_changes(changes: DataFrame, keys: tuple[str, ...] = ("Id",)) -> DataFrame:
    """Per key: the winning change, whether it was ever inserted, and the
    number of rows summarised.  ``changes`` must hold valid ops only."""
    return changes.groupBy(*keys).agg(
        F.max(winner_struct()).alias("winner"),
        F.max(F.col("op") == "insert").alias("inserted"),
        F.count(F.lit(1)).alias("changes"),
    )


def present_after(summary_winner: Column, inserted: Column, in_base: Column) -> Column:
    has_change = summary_winner.isNotNull()
    keeps = summary_winner["op"].isin("insert", "update") & (in_base | F.coalesce(inserted, F.lit(False)))
    return F.when(has_change, keeps).otherwise(in_base)


def apply_changes(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """The staff table after ``changes``, whose rows and copies may come in any
    order, as those of ``staff``.  Both are shuffled once, and the result is
    partitioned on ``Id``."""
    base = staff.select("Id", F.struct(*ROW_COLUMNS).alias("base"))
    feed = changes.where(F.col("op").isin(*VALID_OPS)).select("Id", winner_struct().alias("winner"), (F.col("op") == "insert").alias("inserted"))
    rows = by_id(base.unionByName(feed, allowMissingColumns=True)).groupBy("Id").agg(*[F.max(c).alias(c) for c in ("base", "winner", "inserted")])
    rows = rows.where(present_after(F.col("winner"), F.col("inserted"), F.col("base").isNotNull()))
    row = F.when(F.col("winner").isNotNull(), F.struct(*[F.col(f"winner.{c}") for c in ROW_COLUMNS])).otherwise(F.col("base"))
    return rows.select("Id", row.alias("row")).select("Id", "row.*")


def apply_summary(staff: DataFrame, summary: DataFrame) -> DataFrame:
    """The staff table after the summarised changes (``staff`` one row per Id)."""
    base = staff.select(*STAFF_COLUMNS, F.lit(True).alias("_in_base"))
    j = base.join(summary.select("Id", "winner", "inserted"), "Id", "full")
    in_base = F.coalesce(F.col("_in_base"), F.lit(False))
    present = present_after(F.col("winner"), F.col("inserted"), in_base)
    from_change = F.col("winner").isNotNull()
    cols = [F.when(from_change, F.col("winner")[c]).otherwise(F.col(c)).alias(c) for c in ROW_COLUMNS]
    return j.where(present).select("Id", *cols)
