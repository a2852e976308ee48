from __future__ import annotations

import pytest

from kadry.operators.constraints import RowsRejected
from kadry.sources.stored import current_table
from kadry.session import work_folder
from kadry.plans import dictionaries
from kadry.sources.tables import read_table
from tests import brute
from tests.compare import assert_same

MAN_SCHEMA = [("Id", "long"), ("mname", "str"), ("mpatronymic", "str"), ("wpatronymic", "str")]


def dump_man_names(spark, data_dir):
    lines = read_table(spark, data_dir, "dump_lines").where("text LIKE 'INSERT INTO `rusManNames`%'").collect()
    rows, bad = [], 0
    for line in lines:
        _, tuples = brute.parse_insert(line.text)
        parsed = None
        if tuples is not None and all(len(t) == 4 for t in tuples):
            parsed = []
            for t in tuples:
                vals = [brute.field(f, kind) for f, (_, kind) in zip(t, MAN_SCHEMA)]
                if not all(ok for _, ok in vals):
                    parsed = None
                    break
                parsed.append(tuple(v for v, _ in vals))
        if parsed is None:
            bad += 1
            continue
        rows.extend((line.dump_id, *p) for p in parsed)
    return rows, bad


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_first_names_sequential(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lists = sorted(read_table(spark, data_dir, "first_name_lists").collect(), key=lambda r: r.list_id)
    stored = read_table(spark, data_dir, "woman_names").collect()
    next_id = max((r.Id for r in stored), default=0) + 1
    taken = {brute.fold(r.wname) for r in stored}
    want = []
    for lst in lists:
        for pos, tok in brute.tokens(lst.body):
            if not brute.CYRILLIC.search(tok):
                continue
            w = tok.strip(brute.LOADER_BLANKS)
            if len(w) > 30:
                want.append((lst.list_id, pos, w, "too_long", None))
            elif brute.fold(w) in taken:
                want.append((lst.list_id, pos, w, "duplicate", None))
            else:
                taken.add(brute.fold(w))
                want.append((lst.list_id, pos, w, "accepted", next_id))
                next_id += 1
    got = [tuple(r) for r in dictionaries.load_first_names(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_surnames_sequential(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lists = sorted(read_table(spark, data_dir, "surname_lists").collect(), key=lambda r: r.list_id)
    stored = read_table(spark, data_dir, "surnames").collect()
    seen, rows = set(), []
    for lst in lists:
        for pos, tok in brute.tokens(lst.body):
            if not brute.CYRILLIC.search(tok):
                continue
            m = tok.strip(brute.LOADER_BLANKS)
            if m in seen:
                continue
            seen.add(m)
            rows.append({"list_id": lst.list_id, "pos": pos, "m": m, "w": brute.feminine(m)})
    fits = [r for r in rows if len(r["m"]) <= 30 and len(r["w"]) <= 30]
    statuses = brute.sequential_unique(
        fits,
        [(lambda r: brute.fold(r["m"]), "duplicate_msurname"), (lambda r: brute.fold(r["w"]), "duplicate_wsurname")],
        [[brute.fold(r.msurname) for r in stored], [brute.fold(r.wsurname) for r in stored]],
    )
    next_id = max((r.Id for r in stored), default=0) + 1
    want = []
    for r, s in zip(fits, statuses):
        want.append((r["list_id"], r["pos"], r["m"], r["w"], s, next_id if s == "accepted" else None))
        next_id += s == "accepted"
    want += [(r["list_id"], r["pos"], r["m"], r["w"], "too_long", None) for r in rows if r not in fits]
    got = [tuple(r) for r in dictionaries.load_surnames(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_enforce_unique_keys_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(dictionaries.enforce_unique_keys(spark, data_dir), data_dir, dictionaries.ENFORCE_UNIQUE_KEYS_SQL)


def test_enforce_unique_keys_rejected_rows_claim_nothing(spark):
    d = spark.createDataFrame([(1, "a", 10), (2, "a", 20), (3, "b", 20)], "Id long, departmentName string, chiefId long")
    got = {r.Id: r.status for r in dictionaries.build_enforce_unique_keys(d).collect()}
    assert got == {1: "accepted", 2: "duplicate_name", 3: "accepted"}


def test_seed_departments_matches_sql_and_refuses_stored_names(spark, sf0001):
    folder = work_folder(spark, "test_seed")
    assert_same(dictionaries.seed_departments(spark, sf0001, out_dir=folder), sf0001, dictionaries.SEED_DEPARTMENTS_SQL)
    before = current_table(spark, f"{folder}/departments").count()
    with pytest.raises(RowsRejected, match="departmentName: repeats"):
        dictionaries.seed_departments(spark, sf0001, out_dir=folder)
    assert current_table(spark, f"{folder}/departments").count() == before


def test_seed_departments_fails_on_repeated_names(spark, sf001):
    folder = work_folder(spark, "test_seed")
    with pytest.raises(RowsRejected):
        dictionaries.seed_departments(spark, sf001, out_dir=folder)
    assert current_table(spark, f"{folder}/departments") is None


def test_seed_departments_all_or_nothing(spark):
    good = spark.createDataFrame([(5, "Склад"), (2, "Архив")], "Id long, departmentName string").withColumn("chiefId", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("long"))
    rows = sorted(tuple(r) for r in dictionaries.build_seed_departments(good).collect())
    assert rows == [(1, "Архив", None), (2, "Склад", None)]
    bad = spark.createDataFrame([(1, "Склад", None), (2, "СКЛАД ", None)], "Id long, departmentName string, chiefId long")
    with pytest.raises(dictionaries.InsertRejected, match="row 2"):
        dictionaries.build_seed_departments(bad)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_first_names_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(dictionaries.load_first_names(spark, data_dir), data_dir, dictionaries.LOAD_FIRST_NAMES_SQL)
