from __future__ import annotations

import pytest

from kadry.plans import audits
from tests.compare import assert_same

CASES = [
    (audits.check_staff_columns, audits.CHECK_STAFF_COLUMNS_SQL),
    (audits.check_references, audits.CHECK_REFERENCES_SQL),
    (audits.audit_chiefs, audits.AUDIT_CHIEFS_SQL),
    (audits.validate_company, audits.VALIDATE_COMPANY_SQL),
    (audits.namesakes, audits.NAMESAKES_SQL),
    (audits.duplicate_staff_records, audits.DUPLICATE_STAFF_RECORDS_SQL),
    (audits.gender_name_mismatch, audits.GENDER_NAME_MISMATCH_SQL),
    (audits.dictionary_coverage, audits.DICTIONARY_COVERAGE_SQL),
    (audits.mixed_script_names, audits.MIXED_SCRIPT_NAMES_SQL),
    (audits.feminine_surname_audit, audits.FEMININE_SURNAME_AUDIT_SQL),
    (audits.department_name_collisions, audits.DEPARTMENT_NAME_COLLISIONS_SQL),
    (audits.top_surnames, audits.TOP_SURNAMES_SQL),
    (audits.top_first_names, audits.TOP_FIRST_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_small_company_chief_status(spark):
    staff = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 2), (4, 3), (5, None), (6, 7)], "Id long, departmentId long"
    )
    departments = spark.createDataFrame(
        [(1, "Продажи", 1), (2, "Архив", None), (3, 'Цех "А", ночной', 99), (4, "Резерв", 2)],
        "Id long, departmentName string, chiefId long",
    )
    got = {r.department_id: r.status for r in audits.chief_status(departments, staff).collect()}
    assert got == {1: "ok", 2: "missing", 3: "unknown", 4: "outsider"}
