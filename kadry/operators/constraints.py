"""Declared column rules, defaults and checked appends for any company table.

``COLUMN_RULES`` and ``COLUMN_DEFAULTS`` in ``kadry.schemas`` record what the
database declares.  These operators apply them to whole DataFrames:

* ``apply_defaults`` gives an omitted column its declared default (an
  explicit NULL stays NULL, as in a database insert that names the column);
* ``column_problems`` tags each row with the first broken rule (a NULL in a
  required column, or text longer than declared, in code points);
* ``append_rows`` checks an insert whole and appends it only if every row
  passes - one bad row fails the statement and nothing is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kadry.operators.keys import assign_dense_ids
from kadry.schemas import COLUMN_DEFAULTS, COLUMN_RULES, TABLE_SCHEMAS
from kadry.sources.stored import append_table, current_table


class RowsRejected(ValueError):
    """An all-or-nothing insert found a row that breaks a declared rule."""


def apply_defaults(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with every column of ``table``, omitted ones at their default."""
    schema = TABLE_SCHEMAS[table]
    defaults = COLUMN_DEFAULTS.get(table, {})
    cols = []
    for field in schema.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def column_problem(table: str) -> Column:
    """The first declared rule a row of ``table`` breaks, or NULL."""
    checks = []
    for column, (required, limit) in COLUMN_RULES.get(table, {}).items():
        if required:
            checks.append((F.col(column).isNull(), f"{column}: missing required value"))
        if limit is not None:
            checks.append((F.char_length(column) > limit, f"{column}: longer than {limit} characters"))
    if not checks:
        return F.lit(None).cast("string")
    expr = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, text in checks[1:]:
        expr = expr.when(cond, F.lit(text))
    return expr


def column_problems(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with ``problem``: the first broken column rule, or NULL."""
    return rows.withColumn("problem", column_problem(table))


def append_rows(
    rows: DataFrame, table: str, path: str, unique: dict[str, Callable[[str], Column]] | None = None, order: str | None = None
) -> DataFrame:
    """Append ``rows`` to the stored table at ``path`` only if every row passes.

    Omitted columns take their defaults; an omitted ``Id`` goes on from the
    greatest stored one, in the order of column ``order``.  A row fails if it
    breaks a column rule, has no Id, or repeats an Id or the key of a ``unique``
    column (column name to the key that is compared; null keys never repeat)
    within the insert or among the stored rows.  The error names such a row.
    Returns the appended rows."""
    spark = rows.sparkSession
    stored = current_table(spark, path, spark.createDataFrame([], TABLE_SCHEMAS[table]))
    if "Id" not in rows.columns:
        top = stored.agg(F.max("Id")).first()[0] or 0
        rows = assign_dense_ids(rows, [order] if order else rows.columns, start=top + 1)
    full = apply_defaults(rows, table)
    problem = F.coalesce(column_problem(table), F.when(F.col("Id").isNull(), "Id: missing required value"))
    bad = full.withColumn("problem", problem).where("problem is not null")
    keys = {"Id": F.col} | (unique or {})
    for column, key in keys.items():
        keyed = full.withColumn("_key", key(column)).where("_key is not null")
        text = F.lit(f"{column}: repeats another row")
        repeated = keyed.groupBy("_key").agg(F.count("*").alias("n"), F.max_by(F.struct(*full.columns), "Id").alias("row")).where("n > 1")
        taken = keyed.join(stored.select(key(column).alias("_key")), "_key", "left_semi")
        bad = bad.union(repeated.select("row.*", text)).union(taken.select(*full.columns, text))
    row = bad.first()
    if row is not None:
        values = ", ".join(f"{name}={row[name]!r}" for name in full.columns)
        raise RowsRejected(f"insert into {table} failed, nothing written: {row['problem']} ({values})")
    return append_table(full, path)
