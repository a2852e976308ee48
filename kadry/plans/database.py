"""The company database in Spark's catalog: five typed tables with defaults.

The tables are external, so dropping the database forgets them and leaves their
files; every run writes to folders of its own.  The new files are complete and
checked before the old database goes.  Parquet tables in the catalog don't record
which columns are required, so each table names them in a property.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kadry.operators.constraints import RowsRejected, apply_defaults
from kadry.plans.transfer import COMPANY_TABLES
from kadry.schemas import COLUMN_DEFAULTS, COLUMN_RULES, TABLE_SCHEMAS
from kadry.session import work_folder
from kadry.sources.tables import distinct_staff, read_table

COMMENT = "Company tables, recreated from the stored exports"
REQUIRED = "company.required"


class ForeignDatabase(ValueError):
    """A database of this name holds data that dropping it would delete."""


def required_columns(table: str) -> list[str]:
    """``Id`` and the columns declared as required."""
    return ["Id", *[column for column, (required, _) in COLUMN_RULES[table].items() if required]]


def _check_required(rows: DataFrame, table: str) -> None:
    columns = required_columns(table)
    row = rows.where(reduce(or_, [F.col(c).isNull() for c in columns])).first()
    if row is not None:
        raise RowsRejected(f"{table}: a required column ({', '.join(columns)}) is NULL in {row.asDict()}; the database stays as it was")


def drop_database(spark: SparkSession, database: str) -> None:
    """Drop a database made by ``create_database``, if there is one, with all its
    tables; their files stay."""
    if not spark.catalog.databaseExists(database):
        return
    managed = [t.name for t in spark.catalog.listTables(database) if t.tableType == "MANAGED"]
    if spark.catalog.getDatabase(database).description != COMMENT or managed:
        raise ForeignDatabase(f"{database} wasn't made by this job or holds tables with data of their own {managed}; nothing dropped")
    spark.sql(f"DROP DATABASE `{database}` CASCADE")


def _column(table: str, name: str, kind: str) -> str:
    default = COLUMN_DEFAULTS.get(table, {}).get(name)
    return f"`{name}` {kind}" + (f" DEFAULT '{default}'" if default is not None else "")


def create_database(spark: SparkSession, database: str, tables: dict[str, DataFrame], folder: str) -> None:
    """Replace ``database`` by a new one with these tables, whose files go to
    ``folder``.  A NULL in a required column raises ``RowsRejected`` first."""
    for name, rows in tables.items():
        apply_defaults(rows, name).write.parquet(f"{folder}/tables/{name}")
        _check_required(spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/tables/{name}"), name)
    drop_database(spark, database)
    spark.sql(f"CREATE DATABASE `{database}` COMMENT '{COMMENT}' LOCATION '{folder}/database'")
    for name in tables:
        columns = ", ".join(_column(name, f.name, f.dataType.simpleString()) for f in TABLE_SCHEMAS[name])
        spark.sql(
            f"CREATE TABLE `{database}`.`{name}` ({columns}) USING parquet LOCATION '{folder}/tables/{name}' "
            f"TBLPROPERTIES ('{REQUIRED}' = '{','.join(required_columns(name))}')"
        )


def _described(schema: StructType, required: str) -> list[tuple]:
    required = required.split(",")
    defaults = [(f.metadata or {}).get("CURRENT_DEFAULT") for f in schema]
    return [
        (f.name, place, f.dataType.simpleString().upper(), f.name in required, default and default.strip("'"))
        for place, (f, default) in enumerate(zip(schema, defaults), 1)
    ]


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Every column of the database as the catalog declares it, with the
    table's rows and those in which the column is filled."""
    found = []
    for name in sorted(t.name for t in spark.catalog.listTables(database)):
        table = spark.table(f"`{database}`.`{name}`")
        required = spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}` ('{REQUIRED}')").first()["value"]
        columns = spark.createDataFrame(
            _described(table.schema, required), "column_name string, position int, data_type string, required boolean, default_value string"
        )
        filled = F.create_map(*[x for c in table.columns for x in (F.lit(c), F.count(c))])
        counts = table.agg(F.count("*").alias("row_count"), filled.alias("filled"))
        filled = F.col("filled")[F.col("column_name")].alias("filled")
        found.append(columns.crossJoin(F.broadcast(counts)).select(F.lit(name).alias("table_name"), *columns.columns, "row_count", filled))
    return reduce(DataFrame.unionByName, found)


def recreate_company_database(spark: SparkSession, data_dir: str, database: str = "company", out_dir: str | None = None) -> DataFrame:
    """Drop the company database and create it anew from the stored exports,
    each employee once; returns its columns as declared and filled."""
    tables = {name: read_table(spark, data_dir, name) for name in COMPANY_TABLES}
    tables["personnels"] = distinct_staff(tables["personnels"])
    create_database(spark, database, tables, work_folder(spark, "company_database", out_dir))
    return describe_database(spark, database)
