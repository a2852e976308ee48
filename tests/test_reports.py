from __future__ import annotations

import pytest

from kadry.plans import reports
from kadry.sources import tables
from tests.compare import assert_same

CASES = [
    (reports.staff_report, reports.STAFF_REPORT_SQL),
    (reports.staff_report_without_chiefs, reports.STAFF_REPORT_WITHOUT_CHIEFS_SQL),
    (reports.staff_directory, reports.STAFF_DIRECTORY_SQL),
    (reports.department_chiefs, reports.DEPARTMENT_CHIEFS_SQL),
    (reports.department_headcount, reports.DEPARTMENT_HEADCOUNT_SQL),
    (reports.department_age_stats, reports.DEPARTMENT_AGE_STATS_SQL),
    (reports.age_histogram, reports.AGE_HISTOGRAM_SQL),
    (reports.age_band_matrix, reports.AGE_BAND_MATRIX_SQL),
    (reports.upcoming_birthdays, reports.UPCOMING_BIRTHDAYS_SQL),
    (reports.round_birthdays, reports.ROUND_BIRTHDAYS_SQL),
    (reports.oldest_and_youngest_per_department, reports.OLDEST_AND_YOUNGEST_SQL),
    (reports.ambiguous_initials, reports.AMBIGUOUS_INITIALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_large_staff_tables_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    ids = spark.range(300).withColumnRenamed("id", "Id")
    found = tables.distinct_staff(ids.union(ids))
    assert (found.count(), found.rdd.getNumPartitions()) == (300, 61)


def test_narrow_rows_of_large_staff_tables_are_not_joined_into_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 300)
    ids = spark.range(300).withColumnRenamed("id", "Id")
    found = tables.distinct_staff(ids.union(ids))
    assert found.count() == 300 and found.rdd.getNumPartitions() >= 3
