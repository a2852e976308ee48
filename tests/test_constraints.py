from __future__ import annotations

import pytest

from kadry.functions.text import fold_key
from kadry.operators import constraints
from kadry.session import work_folder
from kadry.sources.stored import current_table


def test_defaults_fill_only_omitted_columns(spark):
    omitted = spark.createDataFrame([(1,)], "Id long")
    row = constraints.apply_defaults(omitted, "personnels").first()
    assert row.gender == "M" and row.surname is None
    explicit = spark.createDataFrame([(1, None)], "Id long, gender string")
    assert constraints.apply_defaults(explicit, "personnels").first().gender is None


def test_column_rules(spark):
    rows = spark.createDataFrame(
        [(1, "а" * 30, "а"), (2, "а" * 31, "б"), (3, None, "в")], "Id long, msurname string, wsurname string"
    )
    got = {r.Id: r.problem for r in constraints.column_problems(rows, "surnames").collect()}
    assert got[1] is None
    assert got[2] == "msurname: longer than 30 characters"
    assert got[3] == "msurname: missing required value"


def test_append_is_all_or_nothing(spark):
    path = work_folder(spark, "test_append") + "/woman_names"
    good = spark.createDataFrame([(1, "Ада"), (2, "Лея")], "Id long, wname string")
    constraints.append_rows(good, "woman_names", path, unique={"wname": fold_key})
    bad = spark.createDataFrame([(3, "Яна"), (4, None)], "Id long, wname string")
    with pytest.raises(constraints.RowsRejected):
        constraints.append_rows(bad, "woman_names", path, unique={"wname": fold_key})
    taken = spark.createDataFrame([("ЛЕЯ",)], "wname string")
    with pytest.raises(constraints.RowsRejected, match="ЛЕЯ"):
        constraints.append_rows(taken, "woman_names", path, unique={"wname": fold_key})
    constraints.append_rows(spark.createDataFrame([("Яна",), ("Ева",)], "wname string"), "woman_names", path, order="wname")
    assert sorted(map(tuple, current_table(spark, path).collect())) == [(1, "Ада"), (2, "Лея"), (3, "Ева"), (4, "Яна")]
