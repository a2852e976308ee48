"""Table-wide checks of the declared keys, column rules and references.

The company database declares keys, lengths, required columns and references
but Parquet tables enforce none of them, so these jobs check whole tables:
column rules are narrow projections, uniqueness is a grouping on the key, and
references are anti-joins.  Name checks compare staff name parts with the
stored name dictionaries, which are small fixed tables broadcast after a row
count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kadry.functions.text import (
    clean_part,
    department_name_key,
    feminine_surname,
    fold_key,
    is_mixed_script,
    strip_blanks,
)
from kadry.operators.joins import broadcast_if_small
from kadry.session import work_folder
from kadry.sources.sinks import write_table
from kadry.sources.tables import distinct_staff, read_table

NAME_PARTS = ("surname", "name", "patronymic")
# Declared text lengths of the staff table, in characters.
STAFF_TEXT_LIMITS = (("gender", 1), ("surname", 30), ("name", 30), ("patronymic", 30))


def _unpivot(df: DataFrame, id_cols: list[str], value_cols: list[str], name: str = "column_name") -> DataFrame:
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias("value")) for c in value_cols])
    ).alias("_p")
    return df.select(*id_cols, pairs).select(*id_cols, f"_p.{name}", "_p.value")


# ---------------------------------------------------------------- column rules


def build_check_staff_columns(staff: DataFrame) -> DataFrame:
    checks = [
        F.when(F.col("birthDate").isNull(), F.struct(F.lit("birthDate").alias("column_name"), F.lit("null").alias("problem"), F.lit(None).cast("string").alias("value")))
    ]
    for column, limit in STAFF_TEXT_LIMITS:
        checks.append(
            F.when(
                F.char_length(column) > limit,
                F.struct(F.lit(column).alias("column_name"), F.lit("too_long").alias("problem"), F.col(column).alias("value")),
            )
        )
    found = staff.select("Id", F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("_c"))
    return found.select("Id", "_c.column_name", "_c.problem", "_c.value")


def check_staff_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff values breaking the declared rules: a NULL birth date or text
    over its declared length (code points, untrimmed)."""
    staff = read_table(spark, data_dir, "personnels")
    # Checking before collapsing copies keeps the shuffle to offending rows.
    return build_check_staff_columns(staff).dropDuplicates(["Id", "column_name", "problem"])


# ---------------------------------------------------------------- references


def build_check_references(staff: DataFrame, departments: DataFrame) -> DataFrame:
    dept_ids = departments.select(F.col("Id").alias("departmentId"))
    lost_staff = (
        staff.where(F.col("departmentId").isNotNull())
        .select("Id", "departmentId")
        .join(dept_ids, "departmentId", "left_anti")
        .select(F.lit("personnels.departmentId").alias("reference"), F.col("Id").alias("row_id"), F.col("departmentId").alias("missing_id"))
    )
    staff_ids = staff.select(F.col("Id").alias("chiefId"))
    lost_chiefs = (
        departments.where(F.col("chiefId").isNotNull())
        .join(staff_ids, "chiefId", "left_anti")
        .select(F.lit("departments.chiefId").alias("reference"), F.col("Id").alias("row_id"), F.col("chiefId").alias("missing_id"))
    )
    return lost_staff.unionByName(lost_chiefs)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff in unknown departments and departments with an unknown chief."""
    staff = read_table(spark, data_dir, "personnels")
    departments = read_table(spark, data_dir, "departments")
    refs = build_check_references(staff.select("Id", "departmentId"), departments)
    return refs.dropDuplicates(["reference", "row_id"])


def chief_status(departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Departments with their chief's status: missing, unknown, outsider or ok."""
    chief_ids = departments.where(F.col("chiefId").isNotNull()).select(F.col("chiefId").alias("Id"))
    chiefs = staff.join(chief_ids, "Id", "left_semi").select(F.col("Id").alias("_chief_ref"), F.col("departmentId").alias("_chief_dept"))
    d = departments.join(chiefs, departments["chiefId"] == chiefs["_chief_ref"], "left")
    status = (
        F.when(F.col("chiefId").isNull(), "missing")
        .when(F.col("_chief_ref").isNull(), "unknown")
        .when(F.col("_chief_dept").isNull() | (F.col("_chief_dept") != F.col("Id")), "outsider")
        .otherwise("ok")
    )
    return d.select(F.col("Id").alias("department_id"), F.col("chiefId").alias("chief_id"), status.alias("status"))


def audit_chiefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's chief status against the rule that the chief is one
    of the department's own staff."""
    staff = distinct_staff(read_table(spark, data_dir, "personnels").select("Id", "departmentId"))
    return chief_status(read_table(spark, data_dir, "departments"), staff)


# ---------------------------------------------------------------- all constraints


def build_validate_company(staff_rows: DataFrame, departments: DataFrame) -> DataFrame:
    def violation(table: str, row_id, rule) -> list:
        return [F.lit(table).alias("table_name"), row_id.alias("row_id"), rule.alias("rule")]

    # One pass collapses copies and counts them (copies are equal in every column).
    # Both uses read one shuffle: Spark reuses the identical exchange.
    per_row = staff_rows.repartition("Id").groupBy(*staff_rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_row.where(F.col("_n") > 1).select(*violation("personnels", F.col("Id"), F.lit("repeated_row")))
    staff = per_row.drop("_n")
    too_long = F.greatest(*[(F.char_length(c) > n).cast("int") for c, n in STAFF_TEXT_LIMITS]) == 1
    rules = F.array(
        F.when(F.col("birthDate").isNull(), F.lit("missing_birth_date")),
        F.when(too_long, F.lit("too_long")),
    )
    row_rules = staff.select("Id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")).select(
        *violation("personnels", F.col("Id"), F.col("rule"))
    )
    dept_ids = departments.select(F.col("Id").alias("departmentId"))
    unknown_dept = (
        staff.where(F.col("departmentId").isNotNull())
        .select("Id", "departmentId")
        .join(dept_ids, "departmentId", "left_anti")
        .select(*violation("personnels", F.col("Id"), F.lit("unknown_department")))
    )

    d = departments.withColumn("_name_key", department_name_key("departmentName"))
    first_name = d.groupBy("_name_key").agg(F.min("Id").alias("_first_name_id"))
    first_chief = d.where(F.col("chiefId").isNotNull()).groupBy("chiefId").agg(F.min("Id").alias("_first_chief_id"))
    d = d.join(first_name, "_name_key", "left").join(first_chief, "chiefId", "left")
    status = chief_status(departments, staff.select("Id", "departmentId")).select(
        F.col("department_id").alias("Id"), "status"
    )
    d = d.join(status, "Id", "left")
    dept_rules = F.array(
        F.when(F.char_length("departmentName") > 60, F.lit("too_long")),
        F.when(F.col("_first_name_id") < F.col("Id"), F.lit("duplicate_name")),
        F.when(F.col("_first_chief_id") < F.col("Id"), F.lit("shared_chief")),
        F.when(F.col("status") == "missing", F.lit("missing_chief")),
        F.when(F.col("status") == "unknown", F.lit("unknown_chief")),
        F.when(F.col("status") == "outsider", F.lit("chief_outsider")),
    )
    dept_violations = d.select("Id", F.explode(F.filter(dept_rules, lambda r: r.isNotNull())).alias("rule")).select(
        *violation("departments", F.col("Id"), F.col("rule"))
    )
    return repeated.unionByName(row_rules).unionByName(unknown_dept).unionByName(dept_violations)


def validate_company(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every key and constraint violation of staff and departments, written
    as a quarantine table; returns the written table."""
    violations = build_validate_company(
        read_table(spark, data_dir, "personnels"), read_table(spark, data_dir, "departments")
    )
    return write_table(violations, f"{out_dir or work_folder(spark, 'validate_company')}/violations")


# ---------------------------------------------------------------- namesakes


def full_name_keys(staff: DataFrame) -> DataFrame:
    """Staff with folded, trimmed name keys; rows with a missing part dropped."""
    keyed = staff.select(
        "*",
        *[fold_key(clean_part(c)).alias(f"{c}_key") for c in NAME_PARTS],
    )
    return keyed.where(F.col("surname_key").isNotNull() & F.col("name_key").isNotNull() & F.col("patronymic_key").isNotNull())


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of different employees sharing a full name, ignoring case and
    surrounding blanks."""
    staff = distinct_staff(read_table(spark, data_dir, "personnels"))
    keyed = full_name_keys(staff)
    return (
        keyed.groupBy("surname_key", "name_key", "patronymic_key")
        .agg(F.count(F.lit(1)).alias("staff"), F.min("Id").alias("min_id"), F.max("Id").alias("max_id"))
        .where(F.col("staff") >= 2)
    )


def duplicate_staff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probable repeated records of one person: same full name and birth date
    under several Ids."""
    staff = distinct_staff(read_table(spark, data_dir, "personnels"))
    keyed = full_name_keys(staff)
    return (
        keyed.groupBy("surname_key", "name_key", "patronymic_key", "birthDate")
        .agg(F.count(F.lit(1)).alias("staff"), F.sort_array(F.collect_list("Id")).alias("ids"))
        .where(F.col("staff") >= 2)
    )


# ---------------------------------------------------------------- dictionaries


def dictionary_forms(surnames: DataFrame, man_names: DataFrame, woman_names: DataFrame) -> DataFrame:
    """(column_name, gender, value): every dictionary spelling of a staff
    name part, by the gender it belongs to."""
    pick = [
        (surnames, "msurname", "surname", "M"),
        (surnames, "wsurname", "surname", "W"),
        (man_names, "mname", "name", "M"),
        (woman_names, "wname", "name", "W"),
        (man_names, "mpatronymic", "patronymic", "M"),
        (man_names, "wpatronymic", "patronymic", "W"),
    ]
    parts = [
        df.select(F.lit(part).alias("column_name"), F.lit(g).alias("gender"), F.col(col).alias("value"))
        for df, col, part, g in pick
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).distinct()


def _read_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary_forms(*(read_table(spark, data_dir, t) for t in ("surnames", "man_names", "woman_names")))


def staff_name_values(staff: DataFrame) -> DataFrame:
    """(Id, gender, column_name, value, trimmed) for staff of gender M or W."""
    rows = staff.where(F.col("gender").isin("M", "W"))
    long = _unpivot(rows, ["Id", "gender"], list(NAME_PARTS))
    return long.withColumn("trimmed", strip_blanks("value"))


def build_gender_name_mismatch(staff: DataFrame, forms: DataFrame) -> DataFrame:
    flags = forms.groupBy("column_name", "value").agg(
        F.max((F.col("gender") == "M").cast("int")).alias("_in_m"),
        F.max((F.col("gender") == "W").cast("int")).alias("_in_w"),
    ).withColumnRenamed("value", "trimmed")
    values = staff_name_values(staff).where(F.col("value").isNotNull())
    v = values.join(broadcast_if_small(flags), ["column_name", "trimmed"], "inner")
    own = F.when(F.col("gender") == "M", F.col("_in_m")).otherwise(F.col("_in_w"))
    other = F.when(F.col("gender") == "M", F.col("_in_w")).otherwise(F.col("_in_m"))
    return v.where((other == 1) & (own == 0)).select("Id", "gender", "column_name", "value")


def gender_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff whose name part is a dictionary form of the other gender only."""
    staff = read_table(spark, data_dir, "personnels")
    found = build_gender_name_mismatch(staff, _read_dictionaries(spark, data_dir))
    return found.dropDuplicates(["Id", "column_name"])


def build_dictionary_coverage(staff: DataFrame, forms: DataFrame) -> DataFrame:
    values = staff_name_values(staff).where(F.col("value").isNotNull())
    own = broadcast_if_small(forms.select("column_name", "gender", F.col("value").alias("trimmed"), F.lit(1).alias("_found")))
    v = values.join(own, ["column_name", "gender", "trimmed"], "left")
    counts = v.groupBy("column_name", "gender").agg(
        F.count(F.lit(1)).alias("with_value"), F.count("_found").alias("found")
    )
    axis = staff.sparkSession.createDataFrame(
        [(c, g) for c in NAME_PARTS for g in ("M", "W")], "column_name string, gender string"
    )
    out = axis.join(counts, ["column_name", "gender"], "left")
    with_value = F.coalesce(F.col("with_value"), F.lit(0)).cast("long")
    found = F.coalesce(F.col("found"), F.lit(0)).cast("long")
    return out.select(
        "column_name",
        "gender",
        with_value.alias("with_value"),
        found.alias("found"),
        F.when(with_value > 0, found / with_value).cast("double").alias("share"),
    )


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of staff name parts found in their gender's dictionary."""
    staff = distinct_staff(read_table(spark, data_dir, "personnels"))
    return build_dictionary_coverage(staff, _read_dictionaries(spark, data_dir))


def mixed_script_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name values mixing Cyrillic and Latin letters."""
    staff = read_table(spark, data_dir, "personnels")
    long = _unpivot(staff, ["Id"], list(NAME_PARTS))
    return long.where(is_mixed_script(F.col("value"))).dropDuplicates(["Id", "column_name"])


def feminine_surname_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored surname pairs whose feminine form breaks the suffix rule."""
    s = read_table(spark, data_dir, "surnames").withColumn("rule_form", feminine_surname("msurname"))
    return s.where(~F.col("wsurname").eqNullSafe(F.col("rule_form"))).select("Id", "msurname", "wsurname", "rule_form")


def department_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department names the unique-name rule treats as equal."""
    d = read_table(spark, data_dir, "departments")
    return (
        d.groupBy(department_name_key("departmentName").alias("name_key"))
        .agg(F.count(F.lit(1)).alias("departments"), F.sort_array(F.collect_list("Id")).alias("ids"))
        .where(F.col("departments") >= 2)
    )


# ---------------------------------------------------------------- frequent names


def top_values(staff: DataFrame, column: str, k: int = 10) -> DataFrame:
    values = staff.where(F.col("gender").isin("M", "W")).select("gender", clean_part(column).alias(column))
    counts = values.where(F.col(column).isNotNull()).groupBy("gender", column).agg(F.count(F.lit(1)).alias("staff"))
    w = Window.partitionBy("gender").orderBy(F.col("staff").desc(), F.col(column).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("gender", F.col("rank").cast("int"), column, "staff")


def top_surnames(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most common surnames among men and among women."""
    staff = distinct_staff(read_table(spark, data_dir, "personnels").select("Id", "gender", "surname"))
    return top_values(staff, "surname", k)


def top_first_names(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most common first names among men and among women."""
    staff = distinct_staff(read_table(spark, data_dir, "personnels").select("Id", "gender", "name"))
    return top_values(staff, "name", k)


# DuckDB statements of the same checks, over views named like the tables.
_BLANKS_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11) || chr(160)"

CHECK_STAFF_COLUMNS_SQL = """
WITH staff AS (SELECT DISTINCT * FROM personnels)
SELECT Id, 'birthDate' AS column_name, 'null' AS problem, NULL::VARCHAR AS value FROM staff WHERE birthDate IS NULL
UNION ALL SELECT Id, 'gender', 'too_long', gender FROM staff WHERE length(gender) > 1
UNION ALL SELECT Id, 'surname', 'too_long', surname FROM staff WHERE length(surname) > 30
UNION ALL SELECT Id, 'name', 'too_long', name FROM staff WHERE length(name) > 30
UNION ALL SELECT Id, 'patronymic', 'too_long', patronymic FROM staff WHERE length(patronymic) > 30
"""

CHECK_REFERENCES_SQL = """
WITH staff AS (SELECT DISTINCT * FROM personnels)
SELECT 'personnels.departmentId' AS reference, Id AS row_id, departmentId AS missing_id FROM staff
WHERE departmentId IS NOT NULL AND departmentId NOT IN (SELECT Id FROM departments)
UNION ALL
SELECT 'departments.chiefId', Id, chiefId FROM departments
WHERE chiefId IS NOT NULL AND chiefId NOT IN (SELECT Id FROM staff)
"""

AUDIT_CHIEFS_SQL = """
WITH staff AS (SELECT DISTINCT Id, departmentId FROM personnels)
SELECT d.Id AS department_id, d.chiefId AS chief_id,
       CASE WHEN d.chiefId IS NULL THEN 'missing' WHEN c.Id IS NULL THEN 'unknown'
            WHEN c.departmentId IS NULL OR c.departmentId <> d.Id THEN 'outsider' ELSE 'ok' END AS status
FROM departments d LEFT JOIN staff c ON c.Id = d.chiefId
"""

VALIDATE_COMPANY_SQL = """
WITH staff AS (SELECT DISTINCT * FROM personnels),
dk AS (SELECT *, replace(lower(rtrim(departmentName)), 'ё', 'е') AS k FROM departments),
st AS (
  SELECT d.Id, CASE WHEN d.chiefId IS NULL THEN 'missing' WHEN c.Id IS NULL THEN 'unknown'
            WHEN c.departmentId IS NULL OR c.departmentId <> d.Id THEN 'outsider' ELSE 'ok' END AS status
  FROM departments d LEFT JOIN staff c ON c.Id = d.chiefId)
SELECT 'personnels' AS table_name, Id AS row_id, 'repeated_row' AS rule FROM personnels GROUP BY Id HAVING count(*) > 1
UNION ALL SELECT 'personnels', Id, 'missing_birth_date' FROM staff WHERE birthDate IS NULL
UNION ALL SELECT 'personnels', Id, 'too_long' FROM staff
  WHERE length(surname) > 30 OR length(name) > 30 OR length(patronymic) > 30 OR length(gender) > 1
UNION ALL SELECT 'personnels', Id, 'unknown_department' FROM staff
  WHERE departmentId IS NOT NULL AND departmentId NOT IN (SELECT Id FROM departments)
UNION ALL SELECT 'departments', Id, 'too_long' FROM departments WHERE length(departmentName) > 60
UNION ALL SELECT 'departments', a.Id, 'duplicate_name' FROM dk a WHERE EXISTS (SELECT 1 FROM dk b WHERE b.k = a.k AND b.Id < a.Id)
UNION ALL SELECT 'departments', a.Id, 'shared_chief' FROM departments a
  WHERE a.chiefId IS NOT NULL AND EXISTS (SELECT 1 FROM departments b WHERE b.chiefId = a.chiefId AND b.Id < a.Id)
UNION ALL SELECT 'departments', Id, 'missing_chief' FROM st WHERE status = 'missing'
UNION ALL SELECT 'departments', Id, 'unknown_chief' FROM st WHERE status = 'unknown'
UNION ALL SELECT 'departments', Id, 'chief_outsider' FROM st WHERE status = 'outsider'
"""

_KEYS_SQL = f"""
keyed AS (
  SELECT *, replace(lower(trim(surname, {_BLANKS_SQL})), 'ё', 'е') AS surname_key,
            replace(lower(trim(name, {_BLANKS_SQL})), 'ё', 'е') AS name_key,
            replace(lower(trim(patronymic, {_BLANKS_SQL})), 'ё', 'е') AS patronymic_key
  FROM (SELECT DISTINCT * FROM personnels)),
named AS (SELECT * FROM keyed WHERE surname_key <> '' AND name_key <> '' AND patronymic_key <> '')
"""

NAMESAKES_SQL = "WITH " + _KEYS_SQL + """
SELECT surname_key, name_key, patronymic_key, count(*)::BIGINT AS staff, min(Id) AS min_id, max(Id) AS max_id
FROM named GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

DUPLICATE_STAFF_RECORDS_SQL = "WITH " + _KEYS_SQL + """
SELECT surname_key, name_key, patronymic_key, birthDate, count(*)::BIGINT AS staff, list_sort(list(Id)) AS ids
FROM named GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

_FORMS_SQL = """
forms AS (
  SELECT DISTINCT * FROM (
    SELECT 'surname' AS column_name, 'M' AS gender, msurname AS value FROM surnames
    UNION ALL SELECT 'surname', 'W', wsurname FROM surnames
    UNION ALL SELECT 'name', 'M', mname FROM man_names
    UNION ALL SELECT 'name', 'W', wname FROM woman_names
    UNION ALL SELECT 'patronymic', 'M', mpatronymic FROM man_names
    UNION ALL SELECT 'patronymic', 'W', wpatronymic FROM man_names)),
"""

_STAFF_VALUES_SQL = f"""
vals AS (
  SELECT Id, gender, 'surname' AS column_name, surname AS value FROM staff
  UNION ALL SELECT Id, gender, 'name', name FROM staff
  UNION ALL SELECT Id, gender, 'patronymic', patronymic FROM staff),
tv AS (SELECT *, trim(value, {_BLANKS_SQL}) AS trimmed FROM vals WHERE value IS NOT NULL)
"""

GENDER_NAME_MISMATCH_SQL = (
    "WITH staff AS (SELECT DISTINCT * FROM personnels WHERE gender IN ('M', 'W')),"
    + _FORMS_SQL
    + _STAFF_VALUES_SQL
    + """
SELECT Id, gender, column_name, value FROM tv
WHERE EXISTS (SELECT 1 FROM forms f WHERE f.column_name = tv.column_name AND f.value = tv.trimmed AND f.gender <> tv.gender)
  AND NOT EXISTS (SELECT 1 FROM forms f WHERE f.column_name = tv.column_name AND f.value = tv.trimmed AND f.gender = tv.gender)
"""
)

DICTIONARY_COVERAGE_SQL = (
    "WITH staff AS (SELECT DISTINCT * FROM personnels WHERE gender IN ('M', 'W')),"
    + _FORMS_SQL
    + _STAFF_VALUES_SQL
    + """,
c AS (
  SELECT column_name, gender, count(*) AS with_value,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM forms f WHERE f.column_name = tv.column_name
                                        AND f.gender = tv.gender AND f.value = tv.trimmed)) AS found
  FROM tv GROUP BY 1, 2),
axis AS (SELECT * FROM (VALUES ('surname'), ('name'), ('patronymic')) a(column_name),
                       (VALUES ('M'), ('W')) g(gender))
SELECT axis.column_name, axis.gender, coalesce(with_value, 0)::BIGINT AS with_value,
       coalesce(found, 0)::BIGINT AS found,
       CASE WHEN coalesce(with_value, 0) > 0 THEN found / with_value END::DOUBLE AS share
FROM axis LEFT JOIN c USING (column_name, gender)
"""
)

MIXED_SCRIPT_NAMES_SQL = """
WITH staff AS (SELECT DISTINCT * FROM personnels),
vals AS (
  SELECT Id, 'surname' AS column_name, surname AS value FROM staff
  UNION ALL SELECT Id, 'name', name FROM staff
  UNION ALL SELECT Id, 'patronymic', patronymic FROM staff)
SELECT Id, column_name, value FROM vals
WHERE regexp_matches(value, '[Ѐ-ӿ]') AND regexp_matches(value, '[A-Za-z]')
"""

FEMININE_SURNAME_AUDIT_SQL = """
WITH r AS (
  SELECT *, CASE WHEN suffix(msurname, 'ий') OR suffix(msurname, 'ый')
                 THEN substring(msurname, 1, length(msurname) - 2) || 'ая' ELSE msurname || 'а' END AS rule_form
  FROM surnames)
SELECT Id, msurname, wsurname, rule_form FROM r WHERE wsurname IS DISTINCT FROM rule_form
"""

DEPARTMENT_NAME_COLLISIONS_SQL = """
SELECT replace(lower(rtrim(departmentName)), 'ё', 'е') AS name_key, count(*)::BIGINT AS departments,
       list_sort(list(Id)) AS ids
FROM departments GROUP BY 1 HAVING count(*) >= 2
"""

_TOP_SQL = f"""
WITH staff AS (SELECT DISTINCT * FROM personnels WHERE gender IN ('M', 'W')),
v AS (SELECT Id, gender, trim(COL, {_BLANKS_SQL}) AS COL FROM staff),
c AS (SELECT gender, COL, count(*)::BIGINT AS staff FROM v WHERE COL IS NOT NULL AND COL <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY gender ORDER BY staff DESC, COL ASC) AS rank FROM c)
SELECT gender, rank::INTEGER AS rank, COL, staff FROM r WHERE rank <= 10
"""

TOP_SURNAMES_SQL = _TOP_SQL.replace("COL", "surname")
TOP_FIRST_NAMES_SQL = _TOP_SQL.replace("COL", "name")
