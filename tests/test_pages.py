from __future__ import annotations

import re

import pytest

from kadry.plans import generate, pages, reports
from kadry.session import work_folder
from kadry.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_pages_match_sql_and_hold_the_directory(spark, request, folder):
    data_dir, out = request.getfixturevalue(folder), work_folder(spark, "test_pages")
    index = pages.directory_page_index(spark, data_dir, out_dir=out)
    assert_same(index, data_dir, pages.DIRECTORY_PAGE_INDEX_SQL)
    directory = reports.staff_directory(spark, data_dir).orderBy("Id").collect()
    last = index.count()
    for page in (1, 16, last, last + 1):
        assert pages.directory_page(spark, data_dir, out, page).collect() == directory[10 * page - 10 : 10 * page]
    assert pages.directory_page(spark, data_dir, out, 16).collect() == reports.staff_report(spark, data_dir).collect()


def plan_of(df, capsys):
    df.explain()
    return capsys.readouterr().out.splitlines()


def test_only_the_page_is_read_in_full(spark, sf0001, capsys):
    scans = [line for line in plan_of(reports.staff_report(spark, sf0001), capsys) if "FileScan" in line and "patronymic" in line]
    assert scans and all("(Id" in line and ">=" in line for line in scans)


def picked_chiefs(spark, data_dir):
    return generate.build_appoint_chiefs(read_table(spark, data_dir, "departments"), read_table(spark, data_dir, "personnels"))


@pytest.mark.parametrize(
    "job",
    [picked_chiefs, generate.sample_per_department, reports.ambiguous_initials, reports.oldest_and_youngest_per_department],
)
def test_staff_are_grouped_before_departments_are_joined(spark, sf0001, capsys, job):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        lines = plan_of(job(spark, sf0001), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    feeds = []
    for n, line in enumerate(lines):
        # An exchange on the department alone: what stands below it, up to the next one or the scan.
        if re.search(r"Exchange hashpartitioning\((departmentId|department_id)#\d+L, \d+\)", line):
            end = next(m for m in range(n + 1, len(lines)) if "Exchange" in lines[m] or "FileScan" in lines[m])
            feeds.append("\n".join(lines[n + 1 : end + 1]))
    assert feeds and all(re.search("partial_|GroupLimit|Aggregate.*count|departments.parquet|FileScan parquet \\[Id#\\d+L\\]", feed) for feed in feeds)
