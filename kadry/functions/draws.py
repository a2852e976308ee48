"""Reproducible random draws computed from row keys.

A draw hashes ``seed:stream:key`` with MD5 and keeps the first 15 hex digits,
a uniform integer in [0, 2**60).  The value depends only on the seed, the
stream name and the row key, never on partitioning or task order, so the same
seed always gives the same rows, and an engine that has MD5 (for example an
SQL database) computes the same numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from kadry.functions.dates import as_date

DRAW_RANGE = 1 << 60


def draw(seed: int, stream: str, key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(stream), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def uniform_index(d: Column, n: Column | int) -> Column:
    """An index in [0, n) from a draw; NULL when ``n`` is 0."""
    n_col = F.lit(n) if isinstance(n, int) else n
    return F.when(n_col > 0, F.pmod(d, n_col.cast("long")))


def choice(values: list[str], d: Column) -> Column:
    """One of ``values``, each with equal chance."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(d, F.lit(len(values))) + 1).cast("int"))


def keep_with_probability(d: Column, p: float) -> Column:
    """True for a fraction ``p`` of draws."""
    return d < F.lit(int(p * DRAW_RANGE))


def birth_date_draw(as_of: str | dt.date, d: Column, min_days: int = 7665, span_days: int = 7300) -> Column:
    """``as_of`` minus a uniform number of days in [min_days, min_days + span_days)."""
    days = (F.lit(min_days) + F.pmod(d, F.lit(span_days))).cast("int")
    return F.date_sub(as_date(as_of), days)
