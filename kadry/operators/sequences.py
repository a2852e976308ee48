"""Previous row, next row and running counts per key, safe for hot keys.

A window partitioned by a key sorts all rows of that key in one task, so a
key holding a third of the data would make one task do a third of the work.
``keyed_sequence`` instead range-partitions the rows on (key, order): a hot
key spreads over several consecutive partitions.  Previous/next values and
running counts are computed per (partition, key) with ordinary windows, and
the few rows that continue across a partition boundary are fixed up from a
small table with one row per partition (its first and last rows, and the
running totals of the keys that touch its edges).  Only that table, of size
proportional to the number of partitions, reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kadry.session import cut_lineage


# A key is split over several tasks only when it holds more rows than this
# and more than two partitions' share; otherwise one window per key is used.
HOT_KEY_MIN_ROWS = 1_000_000


def _per_key_windows(df, key, order, lag_cols, lead_cols, count_col) -> DataFrame:
    """The same columns with plain per-key windows (no key is hot)."""
    w = Window.partitionBy(key).orderBy(*order)
    cols = [(F.row_number().over(w) == 1).alias("_first")]
    cols += [F.lag(c).over(w).alias(f"prev_{c}") for c in lag_cols]
    cols += [F.lead(c).over(w).alias(f"next_{c}") for c in lead_cols]
    if count_col:
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cols.append(F.sum(count_col).over(upto).cast("long").alias(f"running_{count_col}"))
    return df.select("*", *cols)


def keyed_sequence(
    df: DataFrame,
    key: str,
    order: list[str],
    lag_cols: list[str] = (),
    lead_cols: list[str] = (),
    count_col: str | None = None,
    partitions: int | None = None,
    hot_key_min_rows: int | None = None,
    count_in: DataFrame | None = None,
) -> DataFrame:
    """``df`` with ``prev_<c>`` for ``lag_cols`` and ``next_<c>`` for
    ``lead_cols`` (NULL at the key's first/last row), ``_first`` (the key's
    first row) and, when ``count_col`` (an int 0/1 column) is given,
    ``running_<count_col>``: its sum over the key's rows up to this one.
    ``order`` must order the rows of a key totally; ``key`` is never NULL.

    The key sizes are measured first; only when some key is too large for
    one task is the range-partitioned path taken.  Where ``df`` takes long to
    compute, ``count_in`` may be a plainer table with at least its rows."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = (df if count_in is None else count_in).groupBy(key).agg(F.count(F.lit(1)).alias("_c")).agg(F.sum("_c"), F.max("_c")).first()
    total, largest = sizes[0] or 0, sizes[1] or 0
    floor = HOT_KEY_MIN_ROWS if hot_key_min_rows is None else hot_key_min_rows
    if largest <= max(floor, 2 * total // n):
        return _per_key_windows(df, key, order, lag_cols, lead_cols, count_col)
    t = cut_lineage(df.repartitionByRange(n, key, *order).withColumn("_pid", F.spark_partition_id()))
    types = {f.name: f.dataType.simpleString() for f in t.schema.fields}
    edge_cols = list(dict.fromkeys([key, *order, *lag_cols, *lead_cols]))

    # First and last row of every partition (one small row each).
    edges = t.groupBy("_pid").agg(
        F.min(F.struct(*edge_cols)).alias("_lo"), F.max(F.struct(*edge_cols)).alias("_hi")
    ).collect()
    first_rows = {r["_pid"]: r["_lo"] for r in edges}
    last_rows = {r["_pid"]: r["_hi"] for r in edges}
    pids = sorted(first_rows)

    totals = {}
    if count_col and pids:
        edge_keys = sorted({(p, first_rows[p][key]) for p in pids} | {(p, last_rows[p][key]) for p in pids}, key=repr)
        edge_df = spark.createDataFrame(edge_keys, f"_pid int, {key} {types[key]}")
        sums = t.join(F.broadcast(edge_df), ["_pid", key]).groupBy("_pid", key).agg(F.sum(count_col).alias("_s")).collect()
        totals = {(r["_pid"], r[key]): r["_s"] or 0 for r in sums}

    fix, carry = [], {}
    for i, p in enumerate(pids):
        before = last_rows[pids[i - 1]] if i > 0 else None
        after = first_rows[pids[i + 1]] if i + 1 < len(pids) else None
        k_first, k_last = first_rows[p][key], last_rows[p][key]
        cont_in = before is not None and before[key] == k_first
        cont_out = after is not None and after[key] == k_last
        carry_in = carry.get(k_first, 0) if cont_in else 0
        prev = [before[c] if cont_in else None for c in lag_cols]
        nxt = [after[c] if cont_out else None for c in lead_cols]
        fix.append((p, k_first, k_last, cont_in, cont_out, carry_in, *prev, *nxt))
        if count_col:
            base = carry_in if k_last == k_first else 0
            carry = {k_last: base + totals.get((p, k_last), 0)}
    schema = ", ".join(
        ["_pid int", f"_kfirst {types[key]}", f"_klast {types[key]}", "_cont_in boolean", "_cont_out boolean", "_carry long"]
        + [f"_in_{c} {types[c]}" for c in lag_cols]
        + [f"_out_{c} {types[c]}" for c in lead_cols]
    )
    fixes = spark.createDataFrame(fix, schema)

    local = Window.partitionBy("_pid", key).orderBy(*order)
    cols = [F.row_number().over(local).alias("_rn"), F.count(F.lit(1)).over(Window.partitionBy("_pid", key)).alias("_cnt")]
    cols += [F.lag(c).over(local).alias(f"prev_{c}") for c in lag_cols]
    cols += [F.lead(c).over(local).alias(f"next_{c}") for c in lead_cols]
    if count_col:
        upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cols.append(F.sum(count_col).over(upto).alias("_local_count"))
    out = t.select("*", *cols).join(F.broadcast(fixes), "_pid", "left")

    # The partition's first key may continue from the partition before, its
    # last key into the partition after.
    from_before = (F.col(key) == F.col("_kfirst")) & F.col("_cont_in")
    into_after = (F.col(key) == F.col("_klast")) & F.col("_cont_out")
    for c in lag_cols:
        out = out.withColumn(f"prev_{c}", F.when((F.col("_rn") == 1) & from_before, F.col(f"_in_{c}")).otherwise(F.col(f"prev_{c}")))
    for c in lead_cols:
        out = out.withColumn(
            f"next_{c}", F.when((F.col("_rn") == F.col("_cnt")) & into_after, F.col(f"_out_{c}")).otherwise(F.col(f"next_{c}"))
        )
    out = out.withColumn("_first", (F.col("_rn") == 1) & ~from_before)
    if count_col:
        carried = F.when(from_before, F.col("_carry")).otherwise(F.lit(0))
        out = out.withColumn(f"running_{count_col}", (F.col("_local_count") + carried).cast("long"))
    drop = ["_pid", "_rn", "_cnt", "_kfirst", "_klast", "_cont_in", "_cont_out", "_carry", "_local_count"]
    drop += [f"_in_{c}" for c in lag_cols] + [f"_out_{c}" for c in lead_cols]
    return out.drop(*drop)
