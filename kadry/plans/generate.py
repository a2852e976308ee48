"""Synthetic staff: hiring, resuming a hiring run, appointing chiefs,
sampling, and checking a generated table against the generator's promises.

``hire_employees`` is one plan, not a loop: ``spark.range`` gives the ids and
every attribute is a hash draw of (seed, attribute, Id) — gender M or W with
equal chance, a birth date 7,665 to 14,964 days before ``as_of``, and name
parts and a department chosen uniformly from the dictionaries (numbered
0..n-1, so gaps in stored ids do not bias the choice).  An employee's row
depends only on the seed and its Id, so any partitioning, any ``n`` and a
resumed run all give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry import DEFAULT_AS_OF, DEFAULT_SEED
from kadry.functions.dates import as_date
from kadry.functions.draws import birth_date_draw, choice, draw, keep_with_probability
from kadry.plans.audits import dictionary_forms
from kadry.operators.joins import broadcast_if_small, in_known_departments, update_from_join
from kadry.operators.sampling import lookup, numbered, pick_per_group, sample_per_group
from kadry.schemas import STAFF_COLUMNS
from kadry.session import work_folder
from kadry.sources.stored import append_table, current_table, replace_table
from kadry.sources.tables import distinct_staff, read_table

MIN_AGE_DAYS = 7665
AGE_SPAN_DAYS = 7300


class ChiefConflict(ValueError):
    """Two departments would share a chief."""


def build_hire_employees(
    spark: SparkSession,
    surnames: DataFrame,
    man_names: DataFrame,
    woman_names: DataFrame,
    departments: DataFrame,
    n: int = 1500,
    seed: int = DEFAULT_SEED,
    as_of=DEFAULT_AS_OF,
    start_id: int = 1,
) -> DataFrame:
    ids = spark.range(start_id, start_id + max(n, 0)).select(F.col("id").alias("Id"))
    staff = ids.select(
        "Id",
        choice(["M", "W"], draw(seed, "gender", "Id")).alias("gender"),
        birth_date_draw(as_of, draw(seed, "birth", "Id"), MIN_AGE_DAYS, AGE_SPAN_DAYS).alias("birthDate"),
    )
    sur, n_sur = numbered(surnames)
    men, n_men = numbered(man_names)
    women, n_women = numbered(woman_names)
    depts, n_depts = numbered(departments)
    staff = lookup(staff, draw(seed, "surname", "Id"), sur, n_sur, {"_ms": "msurname", "_ws": "wsurname"})
    staff = lookup(staff, draw(seed, "name", "Id"), men, n_men, {"_mn": "mname"})
    staff = lookup(staff, draw(seed, "name", "Id"), women, n_women, {"_wn": "wname"})
    staff = lookup(staff, draw(seed, "patronymic", "Id"), men, n_men, {"_mp": "mpatronymic", "_wp": "wpatronymic"})
    staff = lookup(staff, draw(seed, "department", "Id"), depts, n_depts, {"departmentId": "Id"})
    male = F.col("gender") == "M"

    def by_gender(m: str, w: str):
        return F.when(male, F.col(m)).when(F.col("gender") == "W", F.col(w))

    return staff.select(
        "Id",
        "birthDate",
        "gender",
        by_gender("_ms", "_ws").alias("surname"),
        by_gender("_mn", "_wn").alias("name"),
        by_gender("_mp", "_wp").alias("patronymic"),
        "departmentId",
    )


def _dictionaries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, t) for t in ("surnames", "man_names", "woman_names", "departments")]


def hire_employees(
    spark: SparkSession,
    data_dir: str,
    n: int = 1500,
    seed: int = DEFAULT_SEED,
    as_of=DEFAULT_AS_OF,
    start_id: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Generate ``n`` reproducible employees and append those whose Ids are new
    to the staff table in ``out_dir``; returns all ``n``."""
    path = f"{out_dir or work_folder(spark, 'hire_employees')}/personnels"
    staff = build_hire_employees(spark, *_dictionaries(spark, data_dir), n=n, seed=seed, as_of=as_of, start_id=start_id)
    stored = current_table(spark, path)
    if stored is None:
        return append_table(staff, path)
    append_table(staff.join(stored.select("Id"), "Id", "left_anti"), path)
    return staff


def build_resume_hiring(spark, stored_staff, surnames, man_names, woman_names, departments, n=1500, seed=DEFAULT_SEED, as_of=DEFAULT_AS_OF, start_id=1) -> DataFrame:
    top = stored_staff.agg(F.max("Id")).first()[0]
    done = start_id - 1 if top is None else top
    first = max(done + 1, start_id)
    remaining = start_id + n - first
    return build_hire_employees(
        spark, surnames, man_names, woman_names, departments, n=max(remaining, 0), seed=seed, as_of=as_of, start_id=first
    )


def resume_hiring(
    spark: SparkSession,
    data_dir: str,
    n: int = 1500,
    seed: int = DEFAULT_SEED,
    as_of=DEFAULT_AS_OF,
    start_id: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Append only the employees after the largest stored Id, so the staff
    table equals one uninterrupted run; returns the new rows.  The table in
    ``out_dir`` starts as the given staff."""
    path = f"{out_dir or work_folder(spark, 'resume_hiring')}/personnels"
    stored = current_table(spark, path)
    if stored is None:
        stored = append_table(read_table(spark, data_dir, "personnels"), path)
    rows = build_resume_hiring(spark, stored, *_dictionaries(spark, data_dir), n=n, seed=seed, as_of=as_of, start_id=start_id)
    return append_table(rows, path)


def build_appoint_chiefs(departments: DataFrame, staff: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    # Copies of a row and unknown departments don't change the picks, so nothing comes before the grouping.
    picks = pick_per_group(staff.where("departmentId is not null"), "departmentId", "Id", seed)
    picks = picks.select(F.col("departmentId").alias("Id"), F.col("Id").alias("_chief"))
    out = update_from_join(departments, picks, "Id", {"chiefId": "_chief"})
    clash = out.where(F.col("chiefId").isNotNull()).groupBy("chiefId").count().where(F.col("count") > 1).first()
    if clash is not None:
        raise ChiefConflict(f"chiefId {clash['chiefId']} would lead {clash['count']} departments; nothing written")
    return out


def appoint_chiefs(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Each department with staff gets a uniformly chosen chief from its own
    staff, and the departments in ``out_dir`` are replaced.  If two departments
    would end with the same chief, ``ChiefConflict`` is raised and nothing is
    written."""
    path = f"{out_dir or work_folder(spark, 'appoint_chiefs')}/departments"
    departments = current_table(spark, path, read_table(spark, data_dir, "departments"))
    return replace_table(build_appoint_chiefs(departments, read_table(spark, data_dir, "personnels"), seed), path)


def sample_staff(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each distinct employee kept independently with probability ``fraction``."""
    staff = read_table(spark, data_dir, "personnels")
    kept = staff.where(keep_with_probability(draw(seed, "sample", "Id"), fraction))
    return distinct_staff(kept)


def sample_per_department(spark: SparkSession, data_dir: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to ``k`` random employees of every department (the chief draw for k = 1)."""
    members = distinct_staff(read_table(spark, data_dir, "personnels").select("Id", "departmentId")).where("departmentId is not null")
    chosen = sample_per_group(members, "departmentId", "Id", k, seed).select(F.col("departmentId").alias("department_id"), "Id")
    return in_known_departments(chosen, read_table(spark, data_dir, "departments"))


def build_verify_generated_staff(staff, surnames, man_names, woman_names, departments, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = as_date(as_of)
    forms = dictionary_forms(surnames, man_names, woman_names)
    rows = staff
    good_gender = F.coalesce(F.col("gender").isin("M", "W"), F.lit(False))
    parts = []
    for col in ("surname", "name", "patronymic"):
        f = forms.where(F.col("column_name") == col).select(
            F.col("gender").alias("_fg"), F.col("value").alias("_fv"), F.lit(True).alias(f"_in_{col}")
        )
        parts.append((col, f))
    checked = rows
    for col, f in parts:
        f = broadcast_if_small(f)
        checked = checked.join(f, (checked["gender"] == f["_fg"]) & (checked[col] == f["_fv"]), "left").drop("_fg", "_fv")
    dept_ids = departments.select(F.col("Id").alias("_dept"), F.lit(True).alias("_known_dept"))
    checked = checked.join(dept_ids, checked["departmentId"] == dept_ids["_dept"], "left")
    born_ok = F.col("birthDate").between(F.date_sub(a, MIN_AGE_DAYS + AGE_SPAN_DAYS - 1), F.date_sub(a, MIN_AGE_DAYS))
    totals = checked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Id").alias("ids"),
        F.min("Id").alias("lo"),
        F.max("Id").alias("hi"),
        F.count(F.when(~good_gender, 1)).alias("gender"),
        F.count(F.when(~F.coalesce(born_ok, F.lit(False)), 1)).alias("birth_date"),
        *[F.count(F.when(~good_gender | F.col(f"_in_{c}").isNull(), 1)).alias(c) for c, _ in parts],
        F.count(F.when(F.col("_known_dept").isNull(), 1)).alias("department"),
    )
    checks = ["repeated_id", "id_gap", "gender", "birth_date", "surname", "name", "patronymic", "department"]
    values = [
        F.col("rows") - F.col("ids"),
        F.coalesce(F.col("hi") - F.col("lo") + 1 - F.col("ids"), F.lit(0)),
        *[F.col(c) for c in checks[2:]],
    ]
    long = totals.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), v.cast("long").alias("violations")) for c, v in zip(checks, values)])).alias("x")
    )
    return long.select("x.check", "x.violations")


def verify_generated_staff(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Count the stored staff rows that break each promise of the generator."""
    staff = read_table(spark, data_dir, "personnels")
    return build_verify_generated_staff(staff, *_dictionaries(spark, data_dir), as_of=as_of)


# DuckDB statements over views named like the tables.
def _draw_sql(stream: str, key: str, seed: int = DEFAULT_SEED) -> str:
    return f"('0x' || substr(md5(concat_ws(':', '{seed}', '{stream}', CAST({key} AS VARCHAR))), 1, 15))::BIGINT"


HIRE_EMPLOYEES_SQL = f"""
WITH ids AS (SELECT range AS Id FROM range(1, 1501)),
sur AS (SELECT row_number() OVER (ORDER BY Id) - 1 AS ix, msurname, wsurname FROM surnames),
men AS (SELECT row_number() OVER (ORDER BY Id) - 1 AS ix, mname, mpatronymic, wpatronymic FROM man_names),
women AS (SELECT row_number() OVER (ORDER BY Id) - 1 AS ix, wname FROM woman_names),
dep AS (SELECT row_number() OVER (ORDER BY Id) - 1 AS ix, Id FROM departments),
g AS (
  SELECT Id,
         CASE WHEN {_draw_sql('gender', 'Id')} % 2 = 0 THEN 'M' ELSE 'W' END AS gender,
         (DATE '2019-02-28' - (7665 + {_draw_sql('birth', 'Id')} % 7300)::INTEGER) AS birthDate,
         {_draw_sql('surname', 'Id')} % (SELECT count(*) FROM sur) AS s_ix,
         {_draw_sql('name', 'Id')} AS n_draw,
         {_draw_sql('patronymic', 'Id')} % (SELECT count(*) FROM men) AS p_ix,
         {_draw_sql('department', 'Id')} % (SELECT count(*) FROM dep) AS d_ix
  FROM ids)
SELECT g.Id, g.birthDate::DATE AS birthDate, g.gender,
       CASE WHEN g.gender = 'M' THEN sur.msurname ELSE sur.wsurname END AS surname,
       CASE WHEN g.gender = 'M' THEN mn.mname ELSE wn.wname END AS name,
       CASE WHEN g.gender = 'M' THEN mp.mpatronymic ELSE mp.wpatronymic END AS patronymic,
       dep.Id AS departmentId
FROM g
LEFT JOIN sur ON sur.ix = g.s_ix
LEFT JOIN men mn ON mn.ix = g.n_draw % (SELECT count(*) FROM men)
LEFT JOIN women wn ON wn.ix = g.n_draw % (SELECT count(*) FROM women)
LEFT JOIN men mp ON mp.ix = g.p_ix
LEFT JOIN dep ON dep.ix = g.d_ix
"""

RESUME_HIRING_SQL = HIRE_EMPLOYEES_SQL.replace(
    "FROM range(1, 1501))", "FROM range(1, 1501) WHERE range > (SELECT coalesce(max(Id), 0) FROM personnels))"
)

_MEMBERS_SQL = f"""
members AS (
  SELECT DISTINCT departmentId, Id FROM personnels
  WHERE departmentId IS NOT NULL AND departmentId IN (SELECT Id FROM departments)),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY departmentId
    ORDER BY {_draw_sql('chief', "CAST(departmentId AS VARCHAR) || ':' || CAST(Id AS VARCHAR)")}, Id) AS r
  FROM members)
"""

APPOINT_CHIEFS_SQL = "WITH " + _MEMBERS_SQL + """,
out AS (
  SELECT d.Id, d.departmentName, coalesce(r.Id, d.chiefId) AS chiefId
  FROM departments d LEFT JOIN ranked r ON r.departmentId = d.Id AND r.r = 1)
SELECT * FROM out
WHERE NOT EXISTS (SELECT chiefId FROM out WHERE chiefId IS NOT NULL GROUP BY chiefId HAVING count(*) > 1)
"""

SAMPLE_PER_DEPARTMENT_SQL = "WITH " + _MEMBERS_SQL + """
SELECT departmentId AS department_id, Id FROM ranked WHERE r <= 5
"""

SAMPLE_STAFF_SQL = f"""
SELECT DISTINCT * FROM personnels WHERE {_draw_sql('sample', 'Id')} < {int(0.01 * (1 << 60))}
"""

VERIFY_GENERATED_STAFF_SQL = """
WITH forms AS (
  SELECT 'surname' AS c, 'M' AS g, msurname AS v FROM surnames UNION ALL SELECT 'surname', 'W', wsurname FROM surnames
  UNION ALL SELECT 'name', 'M', mname FROM man_names UNION ALL SELECT 'name', 'W', wname FROM woman_names
  UNION ALL SELECT 'patronymic', 'M', mpatronymic FROM man_names UNION ALL SELECT 'patronymic', 'W', wpatronymic FROM man_names),
p AS (SELECT *, coalesce(gender IN ('M', 'W'), false) AS good FROM personnels)
SELECT 'repeated_id' AS check, (count(*) - count(DISTINCT Id))::BIGINT AS violations FROM p
UNION ALL SELECT 'id_gap', coalesce(max(Id) - min(Id) + 1 - count(DISTINCT Id), 0)::BIGINT FROM p
UNION ALL SELECT 'gender', count(*) FILTER (WHERE NOT good)::BIGINT FROM p
UNION ALL SELECT 'birth_date', count(*) FILTER (WHERE birthDate IS NULL OR birthDate < DATE '2019-02-28' - 14964
                                                OR birthDate > DATE '2019-02-28' - 7665)::BIGINT FROM p
UNION ALL SELECT 'surname', count(*) FILTER (WHERE NOT good OR NOT EXISTS (SELECT 1 FROM forms f WHERE f.c = 'surname' AND f.g = p.gender AND f.v = p.surname))::BIGINT FROM p
UNION ALL SELECT 'name', count(*) FILTER (WHERE NOT good OR NOT EXISTS (SELECT 1 FROM forms f WHERE f.c = 'name' AND f.g = p.gender AND f.v = p.name))::BIGINT FROM p
UNION ALL SELECT 'patronymic', count(*) FILTER (WHERE NOT good OR NOT EXISTS (SELECT 1 FROM forms f WHERE f.c = 'patronymic' AND f.g = p.gender AND f.v = p.patronymic))::BIGINT FROM p
UNION ALL SELECT 'department', count(*) FILTER (WHERE departmentId IS NULL OR departmentId NOT IN (SELECT Id FROM departments))::BIGINT FROM p
"""
