"""Date Column expressions: age in full years, birthdays and age bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def _month_day(c: Column) -> Column:
    return F.month(c) * 100 + F.dayofmonth(c)


def age_in_years(birth: Column | str, as_of: str | dt.date | Column) -> Column:
    """Full years at ``as_of``: the year difference, less one when ``as_of``'s
    month-day sorts before the birthday's.  A 29 February birthday therefore
    counts from 1 March in common years."""
    b = F.col(birth) if isinstance(birth, str) else birth
    a = as_date(as_of)
    return (
        F.year(a) - F.year(b) - F.when(_month_day(a) < _month_day(b), 1).otherwise(0)
    ).cast("int")


def birthday_in_year(birth: Column | str, year: Column | int) -> Column:
    """The birthday in ``year``: same month and day, or 1 March for a
    29 February birth in a common year (day ``d`` of the month counted from
    its first day rolls over into March)."""
    b = F.col(birth) if isinstance(birth, str) else birth
    y = F.lit(year) if isinstance(year, int) else year
    return F.date_add(F.make_date(y, F.month(b), F.lit(1)), F.dayofmonth(b) - 1)


# Ten-year age bands of the staff cross-table, youngest first.
AGE_BANDS = ("under 20", "20-29", "30-39", "40-49", "50-59", "60 and over")


def age_band(age: Column) -> Column:
    return (
        F.when(age < 20, AGE_BANDS[0])
        .when(age < 30, AGE_BANDS[1])
        .when(age < 40, AGE_BANDS[2])
        .when(age < 50, AGE_BANDS[3])
        .when(age < 60, AGE_BANDS[4])
        .when(age.isNotNull(), AGE_BANDS[5])
    )


def month_start(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")
