"""Column functions and the reports on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kadry.functions.dates import age_in_years, birthday_in_year
from kadry.functions.draws import birth_date_draw, draw
from kadry.functions.text import feminine_surname, initial, strip_token
from kadry.plans import reports
from kadry.sources.wordlists import name_tokens, split_tokens

STAFF = "Id long, birthDate date, gender string, surname string, name string, patronymic string, departmentId long"
DEPTS = "Id long, departmentName string, chiefId long"


def small_company(spark):
    d = dt.date
    staff = spark.createDataFrame(
        [
            (1, d(1980, 2, 28), "M", "Лосев", "Олег", "Ильич", 1),
            (2, d(1996, 2, 29), "W", "Ежова", "Яна", "Львовна", 1),
            (3, d(1990, 3, 1), "M", "Дубов", "Ян", None, 2),
            (4, d(1985, 12, 31), "W", "Белая", "", "Юрьевна", 3),
            (5, d(1992, 1, 1), "M", "Котов", "Лев", "Олегович", None),
            (6, d(1988, 6, 15), "W", "Зимина", "Ада", "Петровна", 7),
            (6, d(1988, 6, 15), "W", "Зимина", "Ада", "Петровна", 7),
        ],
        STAFF,
    )
    depts = spark.createDataFrame(
        [(1, "Продажи", 1), (2, "Архив", None), (3, 'Цех "А", ночной', 99), (4, "Резерв", 2)], DEPTS
    )
    return staff, depts


def test_small_company_report_pages(spark):
    staff, depts = small_company(spark)
    staff = staff.distinct()
    page = [tuple(r) for r in reports.build_staff_report(staff, depts, offset=0, limit=10).collect()]
    assert page == [
        (1, "Лосев", "О.", "И.", 39, "Продажи", "Лосев"),
        (2, "Ежова", "Я.", "Л.", 22, "Продажи", "Лосев"),
        (3, "Дубов", "Я.", None, 28, "Архив", None),
        (4, "Белая", ".", "Ю.", 33, 'Цех "А", ночной', None),
    ]
    without = [r.Id for r in reports.build_staff_report_without_chiefs(staff, depts, offset=0, limit=10).collect()]
    assert without == [2, 4]
    assert reports.build_staff_report(staff, depts, offset=10, limit=10).count() == 0
    empty = reports.build_staff_report(staff, depts, offset=0, limit=0)
    assert empty.count() == 0 and empty.columns == list(reports.REPORT_COLUMNS)


def test_department_chiefs_on_small_company(spark):
    staff, depts = small_company(spark)
    rows = {r.department_id: r for r in reports.build_department_chiefs(staff.distinct(), depts).collect()}
    assert rows[1].chief_in_department is True and rows[1].staff == 2
    assert rows[2].chief_id is None and rows[2].chief_in_department is None
    assert rows[3].chief_surname is None and rows[3].chief_in_department is None
    assert rows[4].chief_in_department is False and rows[4].staff == 0


def test_age_and_birthdays_around_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], "b date")
    ages = [df.select(age_in_years("b", a)).first()[0] for a in ("2019-02-28", "2019-03-01", "2020-02-28", "2020-02-29")]
    assert ages == [18, 19, 19, 20]
    assert df.select(birthday_in_year("b", 2019)).first()[0] == dt.date(2019, 3, 1)
    assert df.select(birthday_in_year("b", 2020)).first()[0] == dt.date(2020, 2, 29)


def test_initials(spark):
    df = spark.createDataFrame([("Олег",), ("",), (None,), (" Ян",)], "v string")
    assert [r[0] for r in df.select(initial("v")).collect()] == ["О.", ".", None, " ."]


def test_feminine_surname_rule(spark):
    df = spark.createDataFrame([(v,) for v in ("Дубов", "Горский", "Белый", "Седых", "Толстой")], "v string")
    assert [r[0] for r in df.select(feminine_surname("v")).collect()] == ["Дубова", "Горская", "Белая", "Седыха", "Толстойа"]


def test_draws_match_the_md5_definition(spark):
    keys = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    got = [r[0] for r in keys.select(draw(42, "gender", "k")).orderBy("k").collect()]
    assert got == [406857103961648647, 911538147071114012, 843909501505081325]
    days = spark.createDataFrame([(0,), (7299,)], "d long")
    dates = [r[0] for r in days.select(birth_date_draw("2019-02-22", F.col("d"))).collect()]
    assert dates == [dt.date(1998, 2, 27), dt.date(1978, 3, 5)]


def test_tokens_split_on_single_spaces_only(spark):
    lists = spark.createDataFrame([(1, " Ада\n Лея \n 7 0,5 abc"), (2, "Ада\nЛея")], "list_id long, body string")
    words = [(r.list_id, r.word) for r in name_tokens(lists).orderBy("list_id", "pos").collect()]
    assert words == [(1, "Ада"), (1, "Лея"), (2, "Ада\nЛея")]
    assert split_tokens(lists).where("list_id = 2").count() == 1
    trimmed = spark.createDataFrame([("\x00\t Ада \n\x0b",)], "t string").select(strip_token("t")).first()[0]
    assert trimmed == "Ада"


def test_scan_text_keeps_file_order_across_splits(spark):
    from kadry.session import work_folder
    from kadry.sources.wordlists import scan_text

    folder = work_folder(spark, "test_scan_text")
    # A made-up one-line list: rank, word, frequency, repeated.
    words = [f"{i} Слово{i} 0,{i % 10}" for i in range(3000)]
    body = " ".join(words)
    spark.createDataFrame([(body,)], "value string").coalesce(1).write.text(folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = scan_text(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    tokens = [r.token for r in sorted(rows, key=lambda r: r.pos)]
    # The text writer ends the file with a newline, which stays in the last token.
    assert tokens == (body + "\n").split(" ")
