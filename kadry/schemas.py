"""Table schemas and the declared column rules of the company database.

Each company table has a fixed schema: readers apply it instead of inferring
one.  ``COLUMN_RULES`` records what the database declares per column: whether
a value is required and the longest text it may hold, in characters.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


STAFF_COLUMNS = ("Id", "birthDate", "gender", "surname", "name", "patronymic", "departmentId")

PERSONNELS = _struct(
    ("Id", LongType()),
    ("birthDate", DateType()),
    ("gender", StringType()),
    ("surname", StringType()),
    ("name", StringType()),
    ("patronymic", StringType()),
    ("departmentId", LongType()),
)

DEPARTMENTS = _struct(
    ("Id", LongType()),
    ("departmentName", StringType()),
    ("chiefId", LongType()),
)

STAFF_CHANGES = _struct(
    ("change_id", LongType()),
    ("changed_at", TimestampNTZType()),
    ("op", StringType()),
    ("Id", LongType()),
    ("birthDate", DateType()),
    ("gender", StringType()),
    ("surname", StringType()),
    ("name", StringType()),
    ("patronymic", StringType()),
    ("departmentId", LongType()),
)

WORD_LISTS = _struct(
    ("list_id", LongType()),
    ("source", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)

DUMP_LINES = _struct(
    ("line_id", LongType()),
    ("dump_id", LongType()),
    ("line_no", IntegerType()),
    ("text", StringType()),
)

MAN_NAMES = _struct(
    ("Id", LongType()),
    ("mname", StringType()),
    ("mpatronymic", StringType()),
    ("wpatronymic", StringType()),
)

WOMAN_NAMES = _struct(("Id", LongType()), ("wname", StringType()))

SURNAMES = _struct(("Id", LongType()), ("msurname", StringType()), ("wsurname", StringType()))

TABLE_SCHEMAS: dict[str, StructType] = {
    "personnels": PERSONNELS,
    "departments": DEPARTMENTS,
    "staff_changes": STAFF_CHANGES,
    "surname_lists": WORD_LISTS,
    "first_name_lists": WORD_LISTS,
    "dump_lines": DUMP_LINES,
    "man_names": MAN_NAMES,
    "woman_names": WOMAN_NAMES,
    "surnames": SURNAMES,
}

# The five tables of the company database as its dumps name them, with the
# stored table that holds the same columns.
DUMP_TABLES: dict[str, str] = {
    "departments": "departments",
    "personnels": "personnels",
    "rusManNames": "man_names",
    "rusSurnames": "surnames",
    "rusWomanNames": "woman_names",
}

# Declared column rules: (required, max_chars or None) per column.
COLUMN_RULES: dict[str, dict[str, tuple[bool, int | None]]] = {
    "personnels": {
        "birthDate": (True, None),
        "gender": (False, 1),
        "surname": (False, 30),
        "name": (False, 30),
        "patronymic": (False, 30),
    },
    "departments": {"departmentName": (True, 60)},
    "man_names": {"mname": (True, 30), "mpatronymic": (True, 30), "wpatronymic": (True, 30)},
    "woman_names": {"wname": (True, 30)},
    "surnames": {"msurname": (True, 30), "wsurname": (True, 30)},
}

# The table whose Id a column refers to.
REFERENCES: dict[str, dict[str, str]] = {
    "personnels": {"departmentId": "departments"},
    "departments": {"chiefId": "personnels"},
}

# Column defaults taken by an omitted column on insert.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "personnels": {"gender": "M"},
    "departments": {"chiefId": None},
}
