"""Who is who among the staff: repeated records of one person, and relatives.

Name parts are compared trimmed, in lower case and with ё read as е.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry.functions.text import clean_part, fold_key
from kadry.operators.joins import broadcast_if_small, follow_merges
from kadry.plans.reports import chief_rows
from kadry.session import cut_lineage, work_folder
from kadry.sources.stored import current_table, replace_tables
from kadry.sources.tables import read_table, without_copies

NAME_PARTS = ("surname", "name", "patronymic")


def name_key(column: str | Column) -> Column:
    """Comparison key of a staff name part; NULL when it is blank."""
    return fold_key(clean_part(column))


def merged_people(staff: DataFrame) -> DataFrame:
    """(Id, kept): every record that repeats a person with a smaller Id.

    A person is a birth date and three name parts; a record that lacks one is
    never merged.  People meet by a 128-bit hash of the four, which is shorter.
    Few have several records, so only those are joined back to the staff."""
    keys = [F.col("birthDate"), *[name_key(part) for part in NAME_PARTS]]
    complete = staff.select("Id", *[key.alias(f"_{i}") for i, key in enumerate(keys)]).dropna()
    whole = [f"_{i}" for i in range(len(keys))]
    people = complete.select("Id", F.xxhash64(*whole).alias("a"), F.xxhash64(F.lit(0), *reversed(whole)).alias("b"))
    several = people.groupBy("a", "b").agg(F.min("Id").alias("kept"), F.max("Id").alias("_last")).where("kept < _last")
    several = broadcast_if_small(cut_lineage(several.drop("_last")))
    return people.join(several, ["a", "b"]).where("Id > kept").select("Id", "kept").distinct()


def build_merge_duplicate_staff(staff: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per person: the record with the smallest Id and the other Ids."""
    others = merged.groupBy(F.col("kept").alias("Id")).agg(F.sort_array(F.collect_list("Id")).alias("merged_ids"))
    kept = without_copies(staff).join(merged, "Id", "left_anti").join(others, "Id", "left")
    return kept.withColumn("merged_ids", F.coalesce("merged_ids", F.array().cast("array<bigint>")))


def merge_duplicate_staff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge repeated records of one person and let departments name the chief's
    kept record.  Writes both tables to ``out_dir`` and goes on from there when
    run again."""
    folder = out_dir or work_folder(spark, "merge_duplicate_staff")
    paths = {name: f"{folder}/{name}" for name in ("personnels", "departments")}
    staff, departments = (current_table(spark, path, read_table(spark, data_dir, name)) for name, path in paths.items())
    merged = replace_tables({f"{folder}/merged": merged_people(staff)})[f"{folder}/merged"]
    result = replace_tables({f"{folder}/people": build_merge_duplicate_staff(staff, merged)})[f"{folder}/people"]
    changed = {"personnels": result.drop("merged_ids"), "departments": departments}
    changed = {name: follow_merges(table, name, {"personnels": merged}) for name, table in changed.items()}
    replace_tables({paths[name]: table for name, table in changed.items()})
    return result


def related_surnames(surnames: DataFrame) -> DataFrame:
    """(key, form): the other form, a man's or a woman's, of every surname."""
    pairs = surnames.select(name_key("msurname").alias("key"), name_key("wsurname").alias("form")).dropna()
    return pairs.union(pairs.select("form", "key")).where("key != form").distinct()


def build_chief_relatives(staff: DataFrame, departments: DataFrame, surnames: DataFrame) -> DataFrame:
    """Each department gets one row for every surname its chief's relatives may
    have, so staff are joined on department and surname at once: a large
    department spreads over many tasks, and only matches come out."""
    chiefs = chief_rows(staff.select("Id", "surname"), departments).select(F.col("Id").alias("chief_id"), F.col("surname").alias("chief_surname"))
    led = departments.select(F.col("Id").alias("department_id"), F.col("chiefId").alias("chief_id")).join(chiefs.distinct(), "chief_id")
    led = led.withColumn("key", name_key("chief_surname")).where("key is not null")
    other_forms = led.join(related_surnames(surnames), "key").drop("key").withColumnRenamed("form", "key")
    families = led.unionByName(other_forms)
    people = staff.select("Id", F.col("departmentId").alias("department_id"), "surname", name_key("surname").alias("key"))
    found = people.join(families, ["department_id", "key"]).where("Id != chief_id")
    return found.select("Id", "department_id", "chief_id", "surname", "chief_surname").distinct()


def chief_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff with the surname of their department's chief, in its man's or
    woman's form."""
    return build_chief_relatives(*[read_table(spark, data_dir, name) for name in ("personnels", "departments", "surnames")])


_NAME_KEY_SQL = """
CREATE OR REPLACE TEMP MACRO name_key(s) AS
  nullif(replace(lower(trim(s, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11) || chr(160))), 'ё', 'е'), '');
"""

MERGE_DUPLICATE_STAFF_SQL = _NAME_KEY_SQL + """
WITH s AS (SELECT DISTINCT * FROM personnels),
k AS (SELECT *, CASE WHEN name_key(surname) || name_key(name) || name_key(patronymic) IS NOT NULL
                     THEN [birthDate::VARCHAR, name_key(surname), name_key(name), name_key(patronymic)]
                     ELSE [Id::VARCHAR] END AS person FROM s),
p AS (SELECT person, min(Id) AS Id, list_sort(list(Id)) AS ids FROM k GROUP BY person)
SELECT s.*, p.ids[2:] AS merged_ids FROM s JOIN p USING (Id)
"""

CHIEF_RELATIVES_SQL = _NAME_KEY_SQL + """
WITH s AS MATERIALIZED (SELECT DISTINCT Id, surname, departmentId, name_key(surname) AS key FROM personnels),
f AS MATERIALIZED (SELECT name_key(msurname) AS m, name_key(wsurname) AS w FROM surnames),
forms AS MATERIALIZED (SELECT m AS a, w AS b FROM f UNION SELECT w, m FROM f UNION SELECT key, key FROM s)
SELECT e.Id, d.Id AS department_id, c.Id AS chief_id, e.surname, c.surname AS chief_surname
FROM s e JOIN departments d ON e.departmentId = d.Id JOIN s c ON c.Id = d.chiefId
JOIN forms ON forms.a = e.key AND forms.b = c.key
WHERE e.Id <> c.Id
"""
