"""The staff directory cut into numbered pages.

A stored index holds the first and last employee Id of every page, so any page,
however deep, is read by a range of Ids that the scan can look up in the files'
statistics, and no page before it is counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry import DEFAULT_AS_OF
from kadry.operators.keys import assign_dense_ids
from kadry.plans.reports import reported_ids, rows_between
from kadry.session import work_folder
from kadry.sources.stored import current_table, replace_table
from kadry.sources.tables import read_table

PAGE_ROWS = 10


def build_page_index(staff: DataFrame, departments: DataFrame, size: int = PAGE_ROWS) -> DataFrame:
    """(page, first_id, last_id, rows) of the staff directory in Id order."""
    places = assign_dense_ids(reported_ids(staff, departments), ["Id"], start=0, id_col="place")
    page = (F.floor(F.col("place") / size) + 1).alias("page")
    return places.groupBy(page).agg(F.min("Id").alias("first_id"), F.max("Id").alias("last_id"), F.count("*").alias("rows"))


def directory_page_index(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = PAGE_ROWS) -> DataFrame:
    """Store the page index of the staff directory in ``out_dir``."""
    staff, departments = (read_table(spark, data_dir, name) for name in ("personnels", "departments"))
    path = f"{out_dir or work_folder(spark, 'directory_page_index')}/pages"
    return replace_table(build_page_index(staff, departments, size), path)


def directory_page(spark: SparkSession, data_dir: str, index_dir: str, page: int, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One page of the staff directory by its number, with the index stored in
    ``index_dir``; a page that doesn't exist has no rows."""
    found = current_table(spark, f"{index_dir}/pages").where(F.col("page") == page).first()
    staff, departments = (read_table(spark, data_dir, name) for name in ("personnels", "departments"))
    return rows_between(*((found.first_id, found.last_id) if found else (None, None)), staff, departments, as_of)


DIRECTORY_PAGE_INDEX_SQL = """
WITH r AS (
  SELECT s.Id, (row_number() OVER (ORDER BY s.Id) - 1) // 10 + 1 AS page
  FROM (SELECT DISTINCT * FROM personnels) s JOIN departments d ON s.departmentId = d.Id)
SELECT page, min(Id) AS first_id, max(Id) AS last_id, count(*) AS rows FROM r GROUP BY page
"""
