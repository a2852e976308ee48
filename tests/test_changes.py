from __future__ import annotations

import pytest

from kadry.plans import changes
from kadry.sources.tables import read_table
from tests.compare import assert_same
from tests.counting import counted

CASES = [
    (changes.net_staff_changes, changes.NET_STAFF_CHANGES_SQL),
    (changes.apply_staff_changes, changes.APPLY_STAFF_CHANGES_SQL),
    (changes.staff_as_of, changes.STAFF_AS_OF_SQL),
    (changes.headcount_at_month_end, changes.HEADCOUNT_AT_MONTH_END_SQL),
    (changes.monthly_staff_flow, changes.MONTHLY_STAFF_FLOW_SQL),
    (changes.late_changes, changes.LATE_CHANGES_SQL),
    (changes.department_transfers, changes.DEPARTMENT_TRANSFERS_SQL),
    (changes.staff_history, changes.STAFF_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_change_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_late_changes_chunking_does_not_change_result(spark, sf001):
    from kadry.sources.tables import read_table

    feed = read_table(spark, sf001, "staff_changes")
    one = changes.build_late_changes(feed, rows_per_chunk=1 << 30).collect()
    many = changes.build_late_changes(feed, rows_per_chunk=997).collect()
    assert sorted(one) == sorted(many)
    assert len(one) > 0


def test_lag_ignores_the_session_zone_and_far_off_ids(spark):
    """Across a clock change, with one change_id far from the others."""
    from datetime import datetime

    from kadry.plans.changes import build_late_changes

    rows = [(i, datetime(2019, 3, 10, 1), "update", i) for i in range(50)]
    rows += [(50, datetime(2019, 3, 10, 3, 30), "update", 50), (10**12, datetime(2019, 3, 10, 1, 30), "update", 51)]
    table = spark.createDataFrame(rows, "change_id long, changed_at timestamp_ntz, op string, Id long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = build_late_changes(table, rows_per_chunk=10).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.change_id, r.lag_seconds) for r in found] == [(10**12, 7200.0)]


def test_history_is_planned_without_reading_the_staff(spark, sf0001):
    staff, reads = counted(read_table(spark, sf0001, "personnels"))
    changes.build_staff_history(staff, read_table(spark, sf0001, "staff_changes"))
    assert reads.value == 0
