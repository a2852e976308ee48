from __future__ import annotations

import pytest

from kadry.operators.constraints import RowsRejected
from kadry.plans import database
from kadry.schemas import TABLE_SCHEMAS
from kadry.session import work_folder
from kadry.sources.tables import distinct_staff, read_table

OPTIONAL = {"chiefId", "gender", "surname", "name", "patronymic", "departmentId"}


def test_two_runs_leave_the_same_database(spark, odd):
    first = database.recreate_company_database(spark, odd, database="test_company").collect()
    spark.sql("INSERT INTO test_company.woman_names VALUES (1000, 'Ада')")
    spark.sql("CREATE VIEW test_company.young AS SELECT 1 AS one")
    assert database.recreate_company_database(spark, odd, database="test_company").collect() == first
    assert len(first) == sum(len(TABLE_SCHEMAS[t]) for t in ("personnels", "departments", "man_names", "woman_names", "surnames"))
    for row in first:
        source = read_table(spark, odd, row.table_name)
        source = distinct_staff(source) if row.table_name == "personnels" else source
        assert (row.row_count, row.filled) == (source.count(), source.where(f"`{row.column_name}` is not null").count())
        assert source.columns[row.position - 1] == row.column_name
        assert row.data_type == {"birthDate": "DATE"}.get(row.column_name, "BIGINT" if row.column_name.endswith("Id") else "STRING")
        assert row.required == (row.column_name not in OPTIONAL)
        assert row.default_value == ("M" if row.column_name == "gender" else None)
        assert not row.required or row.filled == row.row_count
    spark.sql("INSERT INTO test_company.personnels (Id, birthDate) VALUES (-1, DATE'1990-01-01')")
    spark.sql("INSERT INTO test_company.personnels (Id, birthDate, gender) VALUES (-2, DATE'1990-01-01', NULL)")
    new = {r.Id: r.gender for r in spark.table("test_company.personnels").where("Id < 0").collect()}
    assert new == {-1: "M", -2: None}


def test_nothing_is_dropped_that_the_job_did_not_make(spark):
    spark.sql(f"CREATE DATABASE test_foreign LOCATION '{work_folder(spark, 'test_foreign')}'")
    spark.range(3).write.saveAsTable("test_foreign.own")
    names = spark.createDataFrame([(1, "Ада")], "Id long, wname string")
    with pytest.raises(database.ForeignDatabase):
        database.create_database(spark, "test_foreign", {"woman_names": names}, work_folder(spark, "test_database"))
    assert spark.table("test_foreign.own").count() == 3


def test_a_missing_required_value_leaves_the_database(spark):
    folder = work_folder(spark, "test_database")
    names = spark.createDataFrame([(1, "Ада")], "Id long, wname string")
    database.create_database(spark, "test_names", {"woman_names": names}, f"{folder}/1")
    with pytest.raises(RowsRejected, match="wname"):
        database.create_database(spark, "test_names", {"woman_names": names.selectExpr("Id", "null as wname")}, f"{folder}/2")
    assert spark.table("test_names.woman_names").first().wname == "Ада"
