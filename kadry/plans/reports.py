"""Company reports over staff and departments.

The central report lists employees with surname, initials, age in full years,
department name and the surname of the department's chief.  Staff join their
department (inner: staff without a known department drop out) and the chief
is looked up among the staff by the department's ``chiefId`` (left: a missing
chief gives NULL).  The chief lookup is done on the department side first, so
the large staff table takes part in one join only.

Every job reads the staff export with repeated rows counted once.  Joins are
left to Catalyst: small department tables are broadcast by adaptive execution
once their size is known, large ones are sort-merge joined, and skewed join
keys (one department may hold a large share of staff) are split by adaptive
skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kadry import DEFAULT_AS_OF
from kadry.functions.dates import age_band, age_in_years, as_date, birthday_in_year
from kadry.functions.text import initial
from kadry.operators.joins import in_known_departments
from kadry.sources.tables import distinct_staff, read_table

REPORT_COLUMNS = ("Id", "surname", "name", "patro", "age", "department", "Chief")


def chief_rows(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """The staff rows that some department names as its chief.

    A semi-join against the departments' chief ids (the small side) keeps
    only those rows, so the chief lookup never shuffles the whole staff table."""
    chief_ids = departments.where(F.col("chiefId").isNotNull()).select(F.col("chiefId").alias("Id"))
    return staff.join(chief_ids, "Id", "left_semi")


def departments_with_chief(departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Departments with the surname of the staff row whose Id is their chiefId."""
    chiefs = chief_rows(staff, departments).select(F.col("Id").alias("_chief_ref"), F.col("surname").alias("Chief"))
    return departments.join(chiefs, departments["chiefId"] == chiefs["_chief_ref"], "left").select(
        F.col("Id").alias("_dept_id"),
        F.col("departmentName").alias("department"),
        "chiefId",
        "Chief",
    )


def report_rows(staff: DataFrame, departments: DataFrame, as_of=DEFAULT_AS_OF, chiefs: DataFrame | None = None) -> DataFrame:
    """All report rows (unpaged) plus the department's ``chiefId``; chiefs are
    looked up in ``staff``, or in ``chiefs`` when given."""
    depts = departments_with_chief(departments, staff if chiefs is None else chiefs)
    joined = staff.join(depts, staff["departmentId"] == depts["_dept_id"], "inner")
    return joined.select(
        "Id",
        "surname",
        initial("name").alias("name"),
        initial("patronymic").alias("patro"),
        age_in_years("birthDate", as_of).alias("age"),
        "department",
        "Chief",
        "chiefId",
    )


def page(rows: DataFrame, offset: int, limit: int) -> DataFrame:
    """Rows in ``Id`` order, skipping ``offset`` and keeping ``limit``."""
    ordered = rows.orderBy("Id")
    if offset > 0:
        ordered = ordered.offset(offset)
    return ordered.limit(max(limit, 0))


def reported_ids(staff: DataFrame, departments: DataFrame, with_chiefs: bool = True) -> DataFrame:
    """The Ids in the report, found from each employee's department alone."""
    known = departments.select(F.col("Id").alias("departmentId"), "chiefId")
    rows = staff.select("Id", "departmentId").join(known, "departmentId")
    # A NULL chiefId makes the comparison NULL, so its department drops out whole.
    return (rows if with_chiefs else rows.where("Id != chiefId")).select("Id").distinct()


def rows_between(first: int | None, last: int | None, staff, departments, as_of=DEFAULT_AS_OF, with_chiefs=True) -> DataFrame:
    """The report rows with Ids from ``first`` to ``last``, in that order.  The
    scan reads only this range, and of all other staff only the chiefs."""
    few = staff.where(F.col("Id").between(F.lit(first), F.lit(last))).distinct()
    theirs = departments.join(few.select(F.col("departmentId").alias("Id")), "Id", "left_semi")
    chiefs = chief_rows(staff.select("Id", "surname"), theirs).distinct()
    rows = report_rows(few, theirs, as_of, chiefs)
    return (rows if with_chiefs else rows.where("Id != chiefId")).select(*REPORT_COLUMNS).orderBy("Id")


def build_staff_report(staff, departments, as_of=DEFAULT_AS_OF, offset=150, limit=10, with_chiefs=True) -> DataFrame:
    """One page of the report.  Its first and last Id are found from two staff
    columns; every reported row between them is on the page."""
    ids = page(reported_ids(staff, departments, with_chiefs), offset, limit)
    return rows_between(*ids.agg(F.min("Id"), F.max("Id")).first(), staff, departments, as_of, with_chiefs)


def build_staff_report_without_chiefs(staff, departments, as_of=DEFAULT_AS_OF, offset=169, limit=10) -> DataFrame:
    return build_staff_report(staff, departments, as_of, offset, limit, with_chiefs=False)


def _staff_and_departments(spark: SparkSession, data_dir: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Staff with ``Id`` and the given columns, each employee once, and the departments."""
    staff = distinct_staff(read_table(spark, data_dir, "personnels").select("Id", *columns))
    return staff, read_table(spark, data_dir, "departments")


def staff_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, offset=150, limit=10) -> DataFrame:
    """One page of the company report in employee Id order."""
    staff, departments = (read_table(spark, data_dir, name) for name in ("personnels", "departments"))
    return build_staff_report(staff, departments, as_of, offset, limit)


def staff_report_without_chiefs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, offset=169, limit=10) -> DataFrame:
    """The report page with each department's own chief left out."""
    staff, departments = (read_table(spark, data_dir, name) for name in ("personnels", "departments"))
    return build_staff_report_without_chiefs(staff, departments, as_of, offset, limit)


def staff_directory(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The full, unpaged report: every employee of a known department."""
    staff, departments = _staff_and_departments(spark, data_dir, "birthDate", "surname", "name", "patronymic", "departmentId")
    return report_rows(staff, departments, as_of).select(*REPORT_COLUMNS)


def build_department_chiefs(staff: DataFrame, departments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    headcount = (
        staff.where(F.col("departmentId").isNotNull())
        .groupBy(F.col("departmentId").alias("_hc_dept"))
        .agg(F.count(F.lit(1)).alias("staff"))
    )
    chiefs = chief_rows(staff, departments).select(
        F.col("Id").alias("_chief_ref"),
        F.col("surname").alias("chief_surname"),
        initial("name").alias("chief_name"),
        initial("patronymic").alias("chief_patro"),
        age_in_years("birthDate", as_of).alias("chief_age"),
        F.col("departmentId").alias("_chief_dept"),
    )
    d = departments.join(chiefs, departments["chiefId"] == chiefs["_chief_ref"], "left")
    d = d.join(headcount, d["Id"] == headcount["_hc_dept"], "left")
    in_department = F.when(
        F.col("_chief_ref").isNotNull(), F.coalesce(F.col("_chief_dept") == F.col("Id"), F.lit(False))
    )
    return d.select(
        F.col("Id").alias("department_id"),
        F.col("departmentName").alias("department"),
        F.col("chiefId").alias("chief_id"),
        "chief_surname",
        "chief_name",
        "chief_patro",
        "chief_age",
        F.coalesce(F.col("staff"), F.lit(0)).cast("long").alias("staff"),
        in_department.alias("chief_in_department"),
    )


def department_chiefs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per department: its chief's surname, initials and age, headcount, and
    whether the chief works there."""
    staff, departments = _staff_and_departments(spark, data_dir, "birthDate", "surname", "name", "patronymic", "departmentId")
    return build_department_chiefs(staff, departments, as_of)


def build_department_headcount(staff: DataFrame, departments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    g = F.col("gender")
    counts = (
        staff.where(F.col("departmentId").isNotNull())
        .groupBy(F.col("departmentId").alias("_hc_dept"))
        .agg(
            F.count(F.lit(1)).alias("staff"),
            F.count(F.when(g == "M", 1)).alias("men"),
            F.count(F.when(g == "W", 1)).alias("women"),
            F.avg(age_in_years("birthDate", as_of)).alias("avg_age"),
        )
    )
    d = departments.join(counts, departments["Id"] == counts["_hc_dept"], "left")
    zero = F.lit(0).cast("long")
    staff_n = F.coalesce(F.col("staff"), zero)
    men = F.coalesce(F.col("men"), zero)
    women = F.coalesce(F.col("women"), zero)
    return d.select(
        F.col("Id").alias("department_id"),
        F.col("departmentName").alias("department"),
        staff_n.alias("staff"),
        men.alias("men"),
        women.alias("women"),
        (staff_n - men - women).alias("other_gender"),
        F.col("avg_age").cast("double").alias("avg_age"),
    )


def department_headcount(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headcount per department split by gender, with the average age."""
    staff, departments = _staff_and_departments(spark, data_dir, "birthDate", "gender", "departmentId")
    return build_department_headcount(staff, departments, as_of)


def age_counts(staff: DataFrame, departments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(department_id, age, n): staff of known departments counted per age.

    Ages are small integers, so this histogram stays small whatever the size
    of a department, and exact order statistics are read from it."""
    known = departments.select(F.col("Id").alias("department_id"))
    hist = (
        staff.where(F.col("departmentId").isNotNull())
        .groupBy(F.col("departmentId").alias("department_id"), age_in_years("birthDate", as_of).alias("age"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return hist.join(known, "department_id", "left_semi")


def build_department_age_stats(staff: DataFrame, departments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    hist = age_counts(staff, departments, as_of)
    by_dept = Window.partitionBy("department_id")
    running = by_dept.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hist.withColumn("_cum", F.sum("n").over(running)).withColumn("_total", F.sum("n").over(by_dept))
    k_low = F.floor((F.col("_total") + 1) / 2)
    k_high = F.floor(F.col("_total") / 2) + 1

    def covers(k):
        return (F.col("_cum") - F.col("n") < k) & (k <= F.col("_cum"))

    return h.groupBy("department_id").agg(
        F.sum("n").cast("long").alias("staff"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        ((F.max(F.when(covers(k_low), F.col("age"))) + F.max(F.when(covers(k_high), F.col("age")))) / 2.0)
        .cast("double")
        .alias("median_age"),
    )


def department_age_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact youngest, oldest and median age per department with staff."""
    staff, departments = _staff_and_departments(spark, data_dir, "birthDate", "departmentId")
    return build_department_age_stats(staff, departments, as_of)


def age_histogram(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Company-wide number of employees at each age in full years."""
    staff = distinct_staff(read_table(spark, data_dir, "personnels").select("Id", "birthDate"))
    return staff.groupBy(age_in_years("birthDate", as_of).alias("age")).agg(
        F.count(F.lit(1)).cast("long").alias("staff")
    )


def age_band_matrix(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staff counts by stored department id and ten-year age band."""
    staff = distinct_staff(read_table(spark, data_dir, "personnels").select("Id", "birthDate", "departmentId"))
    return staff.groupBy(
        F.col("departmentId").alias("department_id"),
        age_band(age_in_years("birthDate", as_of)).alias("band"),
    ).agg(F.count(F.lit(1)).cast("long").alias("staff"))


def build_upcoming_birthdays(staff: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    a = as_date(as_of)
    this_year = birthday_in_year("birthDate", F.year(a))
    next_year = birthday_in_year("birthDate", F.year(a) + 1)
    upcoming = F.when(this_year >= a, this_year).otherwise(next_year)
    rows = staff.where(F.col("birthDate") <= a).withColumn("birthday", upcoming)
    rows = rows.where(F.col("birthday") <= F.date_add(a, days - 1))
    return rows.select(
        "Id",
        "surname",
        "name",
        "patronymic",
        "birthday",
        (F.year("birthday") - F.year("birthDate")).cast("int").alias("turning"),
    )


def upcoming_birthdays(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Employees with a birthday from ``as_of`` through ``as_of + days - 1``."""
    staff = read_table(spark, data_dir, "personnels")
    # Filter before collapsing copies: far fewer rows reach the shuffle.
    return distinct_staff(build_upcoming_birthdays(staff, as_of, days))


def build_round_birthdays(staff: DataFrame, year: int = 2019) -> DataFrame:
    turning = (F.lit(year) - F.year("birthDate")).cast("int")
    rows = staff.where((turning >= 20) & (F.pmod(turning, F.lit(10)) == 0))
    return rows.select(
        "Id",
        "surname",
        "name",
        "patronymic",
        F.col("departmentId").alias("department_id"),
        turning.alias("turning"),
        birthday_in_year("birthDate", year).alias("birthday"),
    )


def round_birthdays(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Employees reaching a round age (20, 30, ...) during ``year``."""
    staff = read_table(spark, data_dir, "personnels")
    return distinct_staff(build_round_birthdays(staff, year))


def build_oldest_and_youngest(staff: DataFrame, departments: DataFrame) -> DataFrame:
    members = staff.where("departmentId is not null").select("Id", "departmentId", "birthDate")
    extremes = members.groupBy(F.col("departmentId").alias("department_id")).agg(
        F.min("birthDate").alias("oldest"), F.max("birthDate").alias("youngest")
    )
    extremes = in_known_departments(extremes, departments).withColumnRenamed("department_id", "departmentId")
    # One row per (department, extreme date), then an equi-join on both keys,
    # which spreads even a very large department over many tasks.
    targets = extremes.select(
        "departmentId",
        F.explode(
            F.array(
                F.struct(F.lit("oldest").alias("which"), F.col("oldest").alias("birthDate")),
                F.struct(F.lit("youngest").alias("which"), F.col("youngest").alias("birthDate")),
            )
        ).alias("t"),
    ).select("departmentId", "t.which", "t.birthDate")
    return members.join(targets, ["departmentId", "birthDate"]).select(
        F.col("departmentId").alias("department_id"), "which", "Id", "birthDate"
    )


def oldest_and_youngest_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest and youngest employees of each department, ties kept."""
    staff, departments = _staff_and_departments(spark, data_dir, "birthDate", "departmentId")
    return build_oldest_and_youngest(staff, departments)


def build_ambiguous_initials(staff: DataFrame, departments: DataFrame) -> DataFrame:
    groups = staff.where("departmentId is not null").groupBy(
        F.col("departmentId").alias("department_id"),
        "surname",
        initial("name").alias("name"),
        initial("patronymic").alias("patro"),
    ).agg(F.count(F.lit(1)).alias("staff"), F.sort_array(F.collect_list("Id")).alias("ids"))
    return in_known_departments(groups.where("staff >= 2"), departments)


def ambiguous_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colleagues of one department with the same surname and initials."""
    staff, departments = _staff_and_departments(spark, data_dir, "surname", "name", "patronymic", "departmentId")
    return build_ambiguous_initials(staff, departments)


# DuckDB statements of the same reports, over views named like the tables.
_AGE_SQL = "(2019 - year(birthDate) - CASE WHEN 228 < month(birthDate) * 100 + day(birthDate) THEN 1 ELSE 0 END)::INTEGER"

_REPORT_ROWS_SQL = f"""
WITH staff AS (SELECT DISTINCT * FROM personnels),
rows AS (
  SELECT s.Id, s.surname,
         substring(s.name, 1, 1) || '.' AS name,
         substring(s.patronymic, 1, 1) || '.' AS patro,
         {_AGE_SQL.replace('birthDate', 's.birthDate')} AS age,
         d.departmentName AS department,
         c.surname AS Chief,
         d.chiefId
  FROM staff s
  JOIN departments d ON s.departmentId = d.Id
  LEFT JOIN staff c ON c.Id = d.chiefId
)
"""

STAFF_REPORT_SQL = _REPORT_ROWS_SQL + """
SELECT Id, surname, name, patro, age, department, Chief FROM rows ORDER BY Id LIMIT 10 OFFSET 150
"""

STAFF_REPORT_WITHOUT_CHIEFS_SQL = _REPORT_ROWS_SQL + """
SELECT Id, surname, name, patro, age, department, Chief FROM rows
WHERE Id <> chiefId ORDER BY Id LIMIT 10 OFFSET 169
"""

STAFF_DIRECTORY_SQL = _REPORT_ROWS_SQL + """
SELECT Id, surname, name, patro, age, department, Chief FROM rows
"""

DEPARTMENT_CHIEFS_SQL = f"""
WITH staff AS (SELECT DISTINCT * FROM personnels),
hc AS (SELECT departmentId, count(*) AS staff FROM staff WHERE departmentId IS NOT NULL GROUP BY departmentId)
SELECT d.Id AS department_id, d.departmentName AS department, d.chiefId AS chief_id,
       c.surname AS chief_surname,
       substring(c.name, 1, 1) || '.' AS chief_name,
       substring(c.patronymic, 1, 1) || '.' AS chief_patro,
       {_AGE_SQL.replace('birthDate', 'c.birthDate')} AS chief_age,
       coalesce(hc.staff, 0)::BIGINT AS staff,
       CASE WHEN c.Id IS NULL THEN NULL ELSE coalesce(c.departmentId = d.Id, false) END AS chief_in_department
FROM departments d
LEFT JOIN staff c ON c.Id = d.chiefId
LEFT JOIN hc ON hc.departmentId = d.Id
"""

DEPARTMENT_HEADCOUNT_SQL = f"""
WITH staff AS (SELECT DISTINCT * FROM personnels),
hc AS (
  SELECT departmentId, count(*) AS staff,
         count(*) FILTER (WHERE gender = 'M') AS men,
         count(*) FILTER (WHERE gender = 'W') AS women,
         avg({_AGE_SQL}) AS avg_age
  FROM staff WHERE departmentId IS NOT NULL GROUP BY departmentId)
SELECT d.Id AS department_id, d.departmentName AS department,
       coalesce(hc.staff, 0)::BIGINT AS staff, coalesce(hc.men, 0)::BIGINT AS men,
       coalesce(hc.women, 0)::BIGINT AS women,
       (coalesce(hc.staff, 0) - coalesce(hc.men, 0) - coalesce(hc.women, 0))::BIGINT AS other_gender,
       hc.avg_age::DOUBLE AS avg_age
FROM departments d LEFT JOIN hc ON hc.departmentId = d.Id
"""

DEPARTMENT_AGE_STATS_SQL = f"""
WITH staff AS (SELECT DISTINCT * FROM personnels)
SELECT s.departmentId AS department_id, count(*)::BIGINT AS staff,
       min({_AGE_SQL}) AS min_age, max({_AGE_SQL}) AS max_age,
       median({_AGE_SQL})::DOUBLE AS median_age
FROM staff s WHERE s.departmentId IN (SELECT Id FROM departments)
GROUP BY s.departmentId
"""

AGE_HISTOGRAM_SQL = f"""
WITH staff AS (SELECT DISTINCT * FROM personnels)
SELECT {_AGE_SQL} AS age, count(*)::BIGINT AS staff FROM staff GROUP BY 1
"""

AGE_BAND_MATRIX_SQL = f"""
WITH staff AS (SELECT DISTINCT *, {_AGE_SQL} AS age FROM personnels)
SELECT departmentId AS department_id,
       CASE WHEN age < 20 THEN 'under 20' WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39'
            WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' ELSE '60 and over' END AS band,
       count(*)::BIGINT AS staff
FROM staff GROUP BY 1, 2
"""

UPCOMING_BIRTHDAYS_SQL = """
WITH staff AS (SELECT DISTINCT * FROM personnels),
b AS (
  SELECT *, make_date(2019, month(birthDate), 1) + (day(birthDate) - 1)::INTEGER AS b1,
            make_date(2020, month(birthDate), 1) + (day(birthDate) - 1)::INTEGER AS b2
  FROM staff WHERE birthDate <= DATE '2019-02-28'),
n AS (SELECT *, CASE WHEN b1 >= DATE '2019-02-28' THEN b1 ELSE b2 END AS birthday FROM b)
SELECT Id, surname, name, patronymic, birthday::DATE AS birthday,
       (year(birthday) - year(birthDate))::INTEGER AS turning
FROM n WHERE birthday <= DATE '2019-02-28' + 29
"""

ROUND_BIRTHDAYS_SQL = """
WITH staff AS (SELECT DISTINCT * FROM personnels)
SELECT Id, surname, name, patronymic, departmentId AS department_id,
       (2019 - year(birthDate))::INTEGER AS turning,
       (make_date(2019, month(birthDate), 1) + (day(birthDate) - 1)::INTEGER)::DATE AS birthday
FROM staff WHERE 2019 - year(birthDate) >= 20 AND (2019 - year(birthDate)) % 10 = 0
"""

OLDEST_AND_YOUNGEST_SQL = """
WITH staff AS (SELECT DISTINCT * FROM personnels WHERE departmentId IN (SELECT Id FROM departments)),
e AS (SELECT departmentId, min(birthDate) AS lo, max(birthDate) AS hi FROM staff GROUP BY 1)
SELECT s.departmentId AS department_id, 'oldest' AS which, s.Id, s.birthDate
FROM staff s JOIN e ON s.departmentId = e.departmentId AND s.birthDate = e.lo
UNION ALL
SELECT s.departmentId, 'youngest', s.Id, s.birthDate
FROM staff s JOIN e ON s.departmentId = e.departmentId AND s.birthDate = e.hi
"""

AMBIGUOUS_INITIALS_SQL = """
WITH staff AS (SELECT DISTINCT * FROM personnels WHERE departmentId IN (SELECT Id FROM departments))
SELECT departmentId AS department_id, surname,
       substring(name, 1, 1) || '.' AS name, substring(patronymic, 1, 1) || '.' AS patro,
       count(*)::BIGINT AS staff, list_sort(list(Id)) AS ids
FROM staff GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""
