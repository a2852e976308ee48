from __future__ import annotations

import pytest

from kadry.plans import generate
from kadry.sources.tables import read_table
from tests.compare import assert_same

CASES = [
    (generate.hire_employees, generate.HIRE_EMPLOYEES_SQL),
    (generate.resume_hiring, generate.RESUME_HIRING_SQL),
    (generate.appoint_chiefs, generate.APPOINT_CHIEFS_SQL),
    (generate.sample_per_department, generate.SAMPLE_PER_DEPARTMENT_SQL),
    (generate.sample_staff, generate.SAMPLE_STAFF_SQL),
    (generate.verify_generated_staff, generate.VERIFY_GENERATED_STAFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_generator_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def _dicts(spark, d):
    return [read_table(spark, d, t) for t in ("surnames", "man_names", "woman_names", "departments")]


def test_hiring_properties(spark, sf001):
    from pyspark.sql import functions as F

    n = 20000
    staff = generate.build_hire_employees(spark, *_dicts(spark, sf001), n=n, seed=7)
    rows = staff.collect()
    assert sorted(r.Id for r in rows) == list(range(1, n + 1))
    men = sum(r.gender == "M" for r in rows)
    assert abs(men - n / 2) < 4 * (n * 0.25) ** 0.5
    # The same seed gives the same rows whatever the partitioning and n.
    again = generate.build_hire_employees(spark, *_dicts(spark, sf001), n=100, seed=7).repartition(3).collect()
    assert sorted(map(tuple, again)) == sorted(tuple(r) for r in rows if r.Id <= 100)
    verify = {r.check: r.violations for r in generate.build_verify_generated_staff(staff, *_dicts(spark, sf001)).collect()}
    assert verify == {c: 0 for c in verify}
    assert staff.where(F.col("birthDate").isNull()).count() == 0


def test_resume_after_stop_equals_one_run(spark, sf001):
    d = _dicts(spark, sf001)
    full = generate.build_hire_employees(spark, *d, n=500)
    first = full.where("Id <= 123")
    rest = generate.build_resume_hiring(spark, first, *d, n=500)
    assert sorted(map(tuple, first.unionByName(rest).collect())) == sorted(map(tuple, full.collect()))
    done = first.unionByName(rest)
    assert generate.build_resume_hiring(spark, done, *d, n=500).count() == 0


def test_empty_dictionary_gives_null(spark, sf001):
    s, m, w, dep = _dicts(spark, sf001)
    rows = generate.build_hire_employees(spark, s.limit(0), m, w, dep, n=10).collect()
    assert all(r.surname is None for r in rows) and len(rows) == 10
    assert generate.build_hire_employees(spark, s, m, w, dep, n=0).count() == 0


def test_appoint_chiefs_fails_on_shared_kept_chief(spark):
    depts = spark.createDataFrame([(1, "a", 5), (2, "b", 5), (3, "c", None)], "Id long, departmentName string, chiefId long")
    staff = spark.createDataFrame([(7, 3)], "Id long, departmentId long")
    with pytest.raises(generate.ChiefConflict):
        generate.build_appoint_chiefs(depts, staff)
    ok = spark.createDataFrame([(1, "a", 5), (3, "c", None)], "Id long, departmentName string, chiefId long")
    got = {r.Id: r.chiefId for r in generate.build_appoint_chiefs(ok, staff).collect()}
    assert got == {1: 5, 3: 7}
