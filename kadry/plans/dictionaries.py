"""Loading name dictionaries and enforcing their unique keys.

Fetched word lists become dictionary rows in file order: tokens holding a
Cyrillic letter are trimmed, checked against the declared 30-character limit
and against the unique keys (case-insensitive, ё read as е) of the stored
rows and of earlier accepted rows.  Accepted rows get dense ids after the
largest stored id; rejected rows are returned with their reason.  Inserts of
departments work the same way, or all-or-nothing when seeding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry.functions.text import department_name_key, feminine_surname, fold_key
from kadry.operators.constraints import RowsRejected, append_rows
from kadry.operators.keys import assign_dense_ids, first_wins, rejection_reason
from kadry.session import work_folder
from kadry.sources.stored import current_table, replace_table
from kadry.sources.tables import read_table
from kadry.sources.wordlists import name_tokens

NAME_LIMIT = 30
DEPARTMENT_NAME_LIMIT = 60


def _next_id(table: DataFrame) -> int:
    top = table.agg(F.max("Id")).first()[0]
    return (top or 0) + 1


def _number_accepted(decided: DataFrame, order: list[str], start: int) -> DataFrame:
    """Dense ids for accepted rows in ``order``; NULL for the others."""
    accepted = decided.where(F.col("status") == "accepted")
    numbered = assign_dense_ids(accepted.select(*order), order, start=start)
    return decided.join(numbered, order, "left")


def build_load_first_names(lists: DataFrame, woman_names: DataFrame) -> DataFrame:
    tokens = name_tokens(lists).select("list_id", F.col("pos").cast("int"), F.col("word").alias("wname"))
    tokens = tokens.withColumn("_order", F.struct("list_id", "pos")).withColumn("_key", fold_key("wname"))
    too_long = F.char_length("wname") > NAME_LIMIT
    stored = {"_key": woman_names.select(fold_key("wname"))}
    fits = tokens.where(~too_long)
    decided = rejection_reason(first_wins(fits, "_order", ["_key"], stored), "_order", [("_key", "duplicate")], stored)
    rejected_long = tokens.where(too_long).withColumn("status", F.lit("too_long"))
    cols = ["list_id", "pos", "wname", "status"]
    decided = decided.select(*cols).unionByName(rejected_long.select(*cols))
    out = _number_accepted(decided, ["list_id", "pos"], _next_id(woman_names))
    return out.select("list_id", "pos", "wname", "status", "Id")


def load_first_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Women's first names from fetched lists, in file order; accepted names
    are appended to the dictionary in ``out_dir``, which starts as the given one."""
    folder = out_dir or work_folder(spark, "load_first_names")
    stored = current_table(spark, f"{folder}/woman_names", read_table(spark, data_dir, "woman_names"))
    result = replace_table(build_load_first_names(read_table(spark, data_dir, "first_name_lists"), stored), f"{folder}/tokens")
    accepted = result.where(F.col("status") == "accepted").select("Id", "wname")
    replace_table(stored.unionByName(accepted), f"{folder}/woman_names")
    return result


def candidate_surnames(lists: DataFrame) -> DataFrame:
    """Distinct masculine surnames of the lists, each at its first position."""
    tokens = name_tokens(lists).select("list_id", F.col("pos").cast("int"), F.col("word").alias("msurname"))
    first = tokens.groupBy("msurname").agg(F.min(F.struct("list_id", "pos")).alias("_order"))
    return first.select("_order.list_id", "_order.pos", "msurname", "_order")


def build_load_surnames(lists: DataFrame, surnames: DataFrame) -> DataFrame:
    c = candidate_surnames(lists).withColumn("wsurname", feminine_surname("msurname"))
    c = c.withColumn("_mkey", fold_key("msurname")).withColumn("_wkey", fold_key("wsurname"))
    too_long = (F.char_length("msurname") > NAME_LIMIT) | (F.char_length("wsurname") > NAME_LIMIT)
    stored = {"_mkey": surnames.select(fold_key("msurname")), "_wkey": surnames.select(fold_key("wsurname"))}
    reasons = [("_mkey", "duplicate_msurname"), ("_wkey", "duplicate_wsurname")]
    fits = c.where(~too_long)
    decided = rejection_reason(first_wins(fits, "_order", ["_mkey", "_wkey"], stored), "_order", reasons, stored)
    cols = ["list_id", "pos", "msurname", "wsurname", "status"]
    decided = decided.select(*cols).unionByName(c.where(too_long).withColumn("status", F.lit("too_long")).select(*cols))
    out = _number_accepted(decided, ["list_id", "pos"], _next_id(surnames))
    return out.select(*cols, "Id")


def load_surnames(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Masculine and feminine surname pairs from ranked lists, in file order;
    accepted pairs are appended to the dictionary in ``out_dir``, which starts as the given one."""
    folder = out_dir or work_folder(spark, "load_surnames")
    stored = current_table(spark, f"{folder}/surnames", read_table(spark, data_dir, "surnames"))
    result = replace_table(build_load_surnames(read_table(spark, data_dir, "surname_lists"), stored), f"{folder}/pairs")
    accepted = result.where(F.col("status") == "accepted").select("Id", "msurname", "wsurname")
    replace_table(stored.unionByName(accepted), f"{folder}/surnames")
    return result


MAN_NAME_COLUMNS = ("mname", "mpatronymic", "wpatronymic")


def build_merge_man_names(candidates: DataFrame, man_names: DataFrame) -> DataFrame:
    """Candidates (dump_id, source_id, mname, mpatronymic, wpatronymic) in
    (dump_id, source_id) order merged into the stored men's names."""
    c = candidates.withColumn("_order", F.struct("dump_id", "source_id"))
    for col in MAN_NAME_COLUMNS:
        c = c.withColumn(f"_k_{col}", fold_key(col))
    incomplete = F.greatest(*[(F.col(col).isNull() | (F.col(col) == "")).cast("int") for col in MAN_NAME_COLUMNS]) == 1
    too_long = F.greatest(*[(F.char_length(col) > NAME_LIMIT).cast("int") for col in MAN_NAME_COLUMNS]) == 1
    pre = F.when(incomplete, "incomplete").when(too_long, "too_long")
    c = c.withColumn("_pre", pre)
    keys = [f"_k_{col}" for col in MAN_NAME_COLUMNS]
    stored = {f"_k_{col}": man_names.select(fold_key(col)) for col in MAN_NAME_COLUMNS}
    reasons = [(f"_k_{col}", f"duplicate_{col}") for col in MAN_NAME_COLUMNS]
    fits = c.where(F.col("_pre").isNull())
    decided = rejection_reason(first_wins(fits, "_order", keys, stored), "_order", reasons, stored)
    cols = ["dump_id", "source_id", *MAN_NAME_COLUMNS, "status"]
    decided = decided.select(*cols).unionByName(
        c.where(F.col("_pre").isNotNull()).withColumn("status", F.col("_pre")).select(*cols)
    )
    out = _number_accepted(decided, ["dump_id", "source_id"], _next_id(man_names))
    return out.select(*cols, "Id")


def build_enforce_unique_keys(departments: DataFrame) -> DataFrame:
    d = departments.withColumn("_name_key", department_name_key("departmentName"))
    reasons = [("_name_key", "duplicate_name"), ("chiefId", "duplicate_chief")]
    decided = rejection_reason(first_wins(d, "Id", ["_name_key", "chiefId"]), "Id", reasons)
    return decided.select(*departments.columns, "status")


def enforce_unique_keys(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both unique keys of departments (name and chief) at once, earlier Ids
    first; accepted rows are written as the clean departments table."""
    folder = out_dir or work_folder(spark, "enforce_unique_keys")
    decided = replace_table(build_enforce_unique_keys(read_table(spark, data_dir, "departments")), f"{folder}/decided")
    replace_table(decided.where(F.col("status") == "accepted").drop("status"), f"{folder}/departments")
    return decided.select("Id", "status")


class InsertRejected(RowsRejected):
    """An all-or-nothing insert found a row that breaks a rule."""


def check_department_insert(names: DataFrame, order: str = "_source_id") -> str | None:
    """The first problem of an insert of department names, or None."""
    d = names.withColumn("_key", department_name_key("departmentName"))
    first_of_key = d.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min(order).alias("_first"))
    d = d.join(first_of_key, "_key", "left")
    problem = (
        F.when(F.col("departmentName").isNull(), "departmentName is NULL")
        .when(F.char_length("departmentName") > DEPARTMENT_NAME_LIMIT, "departmentName longer than 60 characters")
        .when(F.col("_first") < F.col(order), "departmentName repeats an earlier name of the insert")
    )
    bad = d.select(order, "departmentName", problem.alias("problem")).where(F.col("problem").isNotNull())
    row = bad.orderBy(order).first()
    if row is None:
        return None
    return f"row {row[order]} ({row['departmentName']!r}): {row['problem']}"


def build_seed_departments(departments: DataFrame) -> DataFrame:
    """New departments from the names of ``departments`` in ascending Id,
    numbered from 1 with no chief; raises InsertRejected if any row is bad."""
    names = departments.select(F.col("Id").alias("_source_id"), "departmentName")
    problem = check_department_insert(names)
    if problem is not None:
        raise InsertRejected(f"insert into departments failed, nothing written: {problem}")
    numbered = assign_dense_ids(names, ["_source_id"], start=1)
    return numbered.select("Id", "departmentName", F.lit(None).cast("long").alias("chiefId"))


def seed_departments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert department names as new chiefless departments, all or nothing.

    The names join the table in ``out_dir``, if there is one.  A row that
    breaks a rule or repeats a stored name raises ``RowsRejected``, which names
    it, and nothing is written."""
    names = read_table(spark, data_dir, "departments").select(F.col("Id").alias("_source_id"), "departmentName")
    path = f"{out_dir or work_folder(spark, 'seed_departments')}/departments"
    return append_rows(names, "departments", path, unique={"departmentName": department_name_key}, order="_source_id")


# DuckDB statements, over views named like the tables.
_TOKENS_SQL = """
tok AS (
  SELECT l.list_id, (t.pos - 1)::INTEGER AS pos, t.token
  FROM LISTS l, LATERAL (SELECT unnest(string_split(l.body, ' ')) AS token,
                                generate_subscripts(string_split(l.body, ' '), 1) AS pos) t),
kept AS (
  SELECT list_id, pos, trim(token, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS word
  FROM tok WHERE regexp_matches(token, '[а-яА-ЯёЁ]'))
"""

LOAD_FIRST_NAMES_SQL = "WITH " + _TOKENS_SQL.replace("LISTS", "first_name_lists") + """,
k AS (SELECT *, replace(lower(word), 'ё', 'е') AS key FROM kept),
fits AS (SELECT * FROM k WHERE length(word) <= 30),
stored AS (SELECT DISTINCT replace(lower(wname), 'ё', 'е') AS key FROM woman_names),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY list_id, pos) AS rn FROM fits
  WHERE key NOT IN (SELECT key FROM stored)),
acc AS (
  SELECT list_id, pos, (SELECT coalesce(max(Id), 0) FROM woman_names)
         + row_number() OVER (ORDER BY list_id, pos) AS Id
  FROM firsts WHERE rn = 1)
SELECT k.list_id, k.pos, k.word AS wname,
       CASE WHEN length(k.word) > 30 THEN 'too_long' WHEN acc.Id IS NULL THEN 'duplicate' ELSE 'accepted' END AS status,
       acc.Id
FROM k LEFT JOIN acc ON acc.list_id = k.list_id AND acc.pos = k.pos
"""

ENFORCE_UNIQUE_KEYS_SQL = """
WITH RECURSIVE
d AS (SELECT Id, replace(lower(rtrim(departmentName)), 'ё', 'е') AS k, chiefId,
             row_number() OVER (ORDER BY Id) AS rn FROM departments),
walk(rn, Id, status, names, chiefs) AS (
  SELECT 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, []::VARCHAR[], []::BIGINT[]
  UNION ALL
  SELECT d.rn, d.Id,
         CASE WHEN list_contains(w.names, d.k) THEN 'duplicate_name'
              WHEN d.chiefId IS NOT NULL AND list_contains(w.chiefs, d.chiefId) THEN 'duplicate_chief'
              ELSE 'accepted' END,
         CASE WHEN NOT list_contains(w.names, d.k) AND NOT (d.chiefId IS NOT NULL AND list_contains(w.chiefs, d.chiefId))
              THEN list_append(w.names, d.k) ELSE w.names END,
         CASE WHEN NOT list_contains(w.names, d.k) AND d.chiefId IS NOT NULL AND NOT list_contains(w.chiefs, d.chiefId)
              THEN list_append(w.chiefs, d.chiefId) ELSE w.chiefs END
  FROM walk w JOIN d ON d.rn = w.rn + 1)
SELECT Id, status FROM walk WHERE rn > 0
"""

SEED_DEPARTMENTS_SQL = """
WITH k AS (SELECT *, replace(lower(rtrim(departmentName)), 'ё', 'е') AS key FROM departments),
bad AS (
  SELECT Id FROM k WHERE departmentName IS NULL OR length(departmentName) > 60
  UNION ALL SELECT a.Id FROM k a WHERE EXISTS (SELECT 1 FROM k b WHERE b.key = a.key AND b.Id < a.Id))
SELECT row_number() OVER (ORDER BY Id)::BIGINT AS Id, departmentName, NULL::BIGINT AS chiefId
FROM departments WHERE NOT EXISTS (SELECT 1 FROM bad)
"""
