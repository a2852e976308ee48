"""Name cleaning, dictionary spelling suggestions and fuzzy duplicates.

Cleaning is a per-row Column expression.  Suggestions and fuzzy duplicates
need edit distances; both join on keys that near strings share (see
``kadry.operators.fuzzy``), which finds every pair within the distance bound
exactly without comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry.functions.text import clean_name, clean_part
from kadry.operators.fuzzy import candidate_pairs, self_candidate_pairs
from kadry.plans.audits import NAME_PARTS, dictionary_forms
from kadry.session import work_folder
from kadry.sources.sinks import write_table
from kadry.sources.tables import distinct_staff, read_table


def build_clean_staff_names(staff: DataFrame) -> DataFrame:
    cleaned = staff.select("Id", *[clean_name(c).alias(f"_c_{c}") for c in NAME_PARTS], *NAME_PARTS)
    changed = F.lit(False)
    for c in NAME_PARTS:
        changed = changed | ~F.col(f"_c_{c}").eqNullSafe(F.col(c))
    return cleaned.select("Id", *[F.col(f"_c_{c}").alias(c) for c in NAME_PARTS], changed.alias("changed"))


def clean_staff_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalised surname, first name and patronymic of every employee,
    written alongside the staff table."""
    staff = distinct_staff(read_table(spark, data_dir, "personnels"))
    return write_table(build_clean_staff_names(staff), f"{out_dir or work_folder(spark, 'clean_staff_names')}/clean_names")


def build_suggest_name_corrections(staff: DataFrame, forms: DataFrame, max_distance: int = 2) -> DataFrame:
    cands = forms.select("column_name", F.col("value").alias("suggestion")).distinct()
    cands = cands.withColumn("_cl", F.lower("suggestion"))
    values = staff.select(
        "Id", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), clean_part(c).alias("value")) for c in NAME_PARTS])).alias("_v")
    ).select("Id", "_v.column_name", "_v.value").where(F.col("value").isNotNull())
    known = cands.select("column_name", F.col("suggestion").alias("value"))
    missing = values.join(known, ["column_name", "value"], "left_anti")
    counted = missing.groupBy("column_name", "value").agg(F.count_distinct("Id").alias("staff"))
    counted = counted.withColumn("_vl", F.lower("value"))
    pairs = candidate_pairs(counted, cands, "_vl", "_cl", max_distance, block=["column_name"], id_l="value", id_r="suggestion")
    pairs = pairs.withColumn("distance", F.levenshtein("_vl", "_cl", max_distance))
    pairs = pairs.where((F.col("distance") >= 0) & (F.col("distance") <= max_distance))
    best = pairs.groupBy("column_name", "value", "staff").agg(
        F.min(F.struct("distance", "suggestion")).alias("_b")
    )
    return best.select(
        "column_name", "value", F.col("_b.suggestion").alias("suggestion"), F.col("_b.distance").cast("int").alias("distance"),
        F.col("staff").cast("long"),
    )


def suggest_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For staff name values missing from the dictionaries, the closest
    dictionary spelling within two edits."""
    staff = read_table(spark, data_dir, "personnels")
    forms = dictionary_forms(*(read_table(spark, data_dir, t) for t in ("surnames", "man_names", "woman_names")))
    return build_suggest_name_corrections(staff, forms)


def full_name_key(staff: DataFrame) -> DataFrame:
    parts = [F.lower(clean_part(c)) for c in NAME_PARTS]
    keyed = staff.select("Id", "birthDate", *[p.alias(f"_{c}") for p, c in zip(parts, NAME_PARTS)])
    keyed = keyed.where(F.col("_surname").isNotNull() & F.col("_name").isNotNull() & F.col("_patronymic").isNotNull())
    return keyed.select("Id", "birthDate", F.concat_ws(" ", "_surname", "_name", "_patronymic").alias("key"))


def build_fuzzy_duplicate_staff(staff: DataFrame) -> DataFrame:
    keyed = full_name_key(distinct_staff(staff)).where(F.col("birthDate").isNotNull())
    pairs = self_candidate_pairs(keyed, "key", "Id", ["birthDate"])
    a = keyed.select(F.col("Id").alias("id_a"), F.col("key").alias("key_a"))
    b = keyed.select(F.col("Id").alias("id_b"), F.col("key").alias("key_b"))
    pairs = pairs.join(a, "id_a").join(b, "id_b").withColumn("distance", F.levenshtein("key_a", "key_b", 1))
    return pairs.where((F.col("distance") >= 0) & (F.col("distance") <= 1)).select(
        "id_a", "id_b", "birthDate", F.col("distance").cast("int")
    )


def fuzzy_duplicate_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of records with the same birth date and full names at most one
    typing error apart."""
    return build_fuzzy_duplicate_staff(read_table(spark, data_dir, "personnels"))
