"""Jobs that write to a stored table, run twice on the same table."""

from __future__ import annotations

import pytest

from kadry.plans import  generate
from kadry.session import work_folder
from kadry.sources.stored import append_table, current_table, replace_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_versions(spark):
    path = work_folder(spark, "test_stored") + "/t"
    assert current_table(spark, path) is None
    assert append_table(spark.range(2), path).count() == 2
    earlier = current_table(spark, path)
    append_table(spark.range(2, 4), path)
    assert rows(current_table(spark, path)) == [(0,), (1,), (2,), (3,)]
    replace_table(current_table(spark, path).where("id > 2"), path)
    assert rows(current_table(spark, path)) == [(3,)]
    assert rows(earlier) == [(0,), (1,)]


def test_hiring_appends_new_ids_only(spark, sf0001):
    folder = work_folder(spark, "test_hire")
    for n in (30, 30, 50):
        assert generate.hire_employees(spark, sf0001, n=n, out_dir=folder).count() == n
    whole = generate.hire_employees(spark, sf0001, n=50)
    assert rows(current_table(spark, f"{folder}/personnels")) == rows(whole)


def test_resumed_hiring_adds_nothing_twice(spark, sf0001):
    folder = work_folder(spark, "test_resume")
    generate.hire_employees(spark, sf0001, n=20, out_dir=folder)
    assert generate.resume_hiring(spark, sf0001, n=50, out_dir=folder).count() == 30
    assert generate.resume_hiring(spark, sf0001, n=50, out_dir=folder).count() == 0
    assert rows(current_table(spark, f"{folder}/personnels")) == rows(generate.hire_employees(spark, sf0001, n=50))
