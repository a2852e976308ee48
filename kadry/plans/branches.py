"""Taking the data of branch databases into the stored company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry.functions.text import department_name_key
from kadry.operators.keys import assign_dense_ids, whole_groups_first
from kadry.plans.dictionaries import DEPARTMENT_NAME_LIMIT
from kadry.plans.dumps import dump_rows
from kadry.session import work_folder
from kadry.sources.stored import append_table, open_table, replace_table
from kadry.sources.tables import read_table


def build_insert_branch_departments(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Every department name of the dumps' INSERT lines, ``added`` if its whole
    line could be inserted after the stored departments and earlier lines."""
    rows, _ = dump_rows(lines, "departments")
    names = rows.select(
        "line_id",
        F.struct("dump_id", "line_no").alias("insert"),
        (F.col("tuple_no") + 1).cast("int").alias("position"),
        "departmentName",
        department_name_key("departmentName").alias("key"),
    )
    names = names.withColumn("valid", F.col("departmentName").isNotNull() & (F.char_length("departmentName") <= DEPARTMENT_NAME_LIMIT))
    stored = departments.select(department_name_key("departmentName").alias("key"))
    accepted = whole_groups_first(names, "insert", "key", valid="valid", claimed=stored)
    names = names.join(accepted.withColumn("added", F.lit(True)), "insert", "left").withColumn("added", F.coalesce("added", F.lit(False)))
    top = departments.agg(F.max("Id")).first()[0] or 0
    ids = assign_dense_ids(names.where("added").select("insert", "line_id", "position"), ["insert", "position"], start=top + 1)
    names = names.join(ids.drop("insert"), ["line_id", "position"], "left")
    return names.select("line_id", "position", "departmentName", "added", "Id")


def insert_branch_departments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the departments of all branch dumps to the stored ones, without
    chiefs.  Each INSERT line is added whole or not at all; failed ones are
    reported and the load goes on.  Run again with the same ``out_dir``, it adds
    nothing."""
    folder = out_dir or work_folder(spark, "insert_branch_departments")
    stored = open_table(f"{folder}/departments", read_table(spark, data_dir, "departments"))
    report = replace_table(build_insert_branch_departments(read_table(spark, data_dir, "dump_lines"), stored), f"{folder}/inserts")
    added = report.where("added").select("Id", "departmentName", F.lit(None).cast("bigint").alias("chiefId"))
    append_table(added, f"{folder}/departments")
    return report
