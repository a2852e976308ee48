from __future__ import annotations

import pytest

from kadry.plans import people
from kadry.session import work_folder
from kadry.sources import tables
from kadry.sources.stored import current_table
from kadry.sources.tables import read_table
from tests.compare import assert_same

JOBS = [(people.merge_duplicate_staff, people.MERGE_DUPLICATE_STAFF_SQL), (people.chief_relatives, people.CHIEF_RELATIVES_SQL)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    found = job(spark, data_dir)
    assert not found.isEmpty()
    assert_same(found, data_dir, sql)


def test_a_second_merge_finds_nothing_and_chiefs_follow(spark, sf001):
    folder = work_folder(spark, "test_merge")
    first = people.merge_duplicate_staff(spark, sf001, out_dir=folder)
    kept = {i: r.Id for r in first.collect() for i in [r.Id, *r.merged_ids]}
    assert kept.keys() == {r.Id for r in read_table(spark, sf001, "personnels").select("Id").collect()}
    before = {r.Id: r.chiefId for r in read_table(spark, sf001, "departments").collect()}
    after = {r.Id: r.chiefId for r in current_table(spark, f"{folder}/departments").collect()}
    assert after == {d: kept.get(chief, chief) for d, chief in before.items()} and after != before
    again = people.merge_duplicate_staff(spark, sf001, out_dir=folder)
    assert again.where("size(merged_ids) > 0").isEmpty() and again.count() == first.count()


def test_families_are_found_by_equal_keys(spark, sf001, capsys):
    people.chief_relatives(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    # Made-up people: the chief's sister, her namesake elsewhere, and a stranger.
    staff = spark.createDataFrame([(1, "Белый", 7), (2, " БЕЛАЯ", 7), (3, "Белая", 8), (4, "Белов", 7), (5, None, 7)], "Id long, surname string, departmentId long")
    departments = spark.createDataFrame([(7, 1), (8, None)], "Id long, chiefId long")
    surnames = spark.createDataFrame([("Белый", "Белая")] * 2, "msurname string, wsurname string")
    assert [tuple(r) for r in people.build_chief_relatives(staff, departments, surnames).collect()] == [(2, 7, 1, " БЕЛАЯ", "Белый")]


def test_people_meet_without_their_names_being_shuffled(spark, sf001, capsys):
    people.merged_people(read_table(spark, sf001, "personnels")).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert exchanges and not any("_1#" in line for line in exchanges)


@pytest.mark.parametrize("most", [0, 10])
def test_copies_are_left_out_however_many(spark, monkeypatch, most):
    monkeypatch.setattr(tables, "MOST_COPIED", most)
    staff = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "a"), (3, "a"), (3, "a")], "Id long, surname string")
    assert sorted(map(tuple, tables.without_copies(staff).collect())) == [(1, "a"), (2, None), (3, "a")]
