from __future__ import annotations

import os

import pytest

from kadry.plans import audits, changes
from kadry.session import work_folder
from kadry.sources.tables import read_table
from kadry.streaming import changes as streams
from kadry.streaming.batchlog import read_batches
from tests.compare import assert_same
from tests.counting import counted

@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_results_equal_batch_results(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    job = streams._change_stream(spark, data_dir, None, "test_stream")
    assert_same(job.table(), data_dir, changes.APPLY_STAFF_CHANGES_SQL)
    staff = job.table()
    expected_heads = staff.where("departmentId IS NOT NULL").groupBy("departmentId").count().collect()
    got = {r.department_id: r.staff for r in job.headcount().collect()}
    assert got == {r.departmentId: r["count"] for r in expected_heads}
    audit = audits.chief_status(read_table(spark, data_dir, "departments"), staff.select("Id", "departmentId"))
    assert sorted(map(tuple, job.chief_audit().collect())) == sorted(map(tuple, audit.collect()))
    assert_same(job.headcount(), data_dir, streams.STREAM_DEPARTMENT_HEADCOUNT_SQL)
    assert_same(job.chief_audit(), data_dir, streams.STREAM_CHIEF_AUDIT_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_hires_and_validation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(streams.stream_hires_by_day(spark, data_dir), data_dir, streams.STREAM_HIRES_BY_DAY_SQL)
    assert_same(streams.stream_change_validation(spark, data_dir), data_dir, streams.STREAM_CHANGE_VALIDATION_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_first_names(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = streams.stream_first_names(spark, data_dir).collect()
    top = read_table(spark, data_dir, "woman_names").agg({"Id": "max"}).first()[0]
    assert_same(spark.createDataFrame([(r.name_key,) for r in got], "name_key string"), data_dir, streams.STREAM_FIRST_NAME_KEYS_SQL)
    ids = [r.Id for r in got]
    assert len(set(ids)) == len(ids) and min(ids) > top


def test_restart_midway_neither_loses_nor_repeats(spark, sf001):
    """Split the feed into files, stop after part of them, restart, and
    replay a batch: the final table equals the batch merge."""
    feed = read_table(spark, sf001, "staff_changes")
    root = work_folder(spark, "test_restart_feed")
    landing = f"{root}/staff_changes.parquet"
    parts = feed.randomSplit([1.0] * 4, seed=5)
    for i, p in enumerate(parts[:2]):
        p.write.parquet(f"{landing}/part={i}")
    base = read_table(spark, sf001, "personnels")
    depts = read_table(spark, sf001, "departments")
    folder = work_folder(spark, "test_restart_state")
    job = streams.StaffChangeStream(base, depts, folder, compact_every=2)
    src = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    job.run(src)
    # A replayed batch (same id) is written again; readers keep one attempt.
    job.handle(parts[1], 1)
    for i, p in enumerate(parts[2:], start=2):
        p.write.parquet(f"{landing}/part={i}")
    job2 = streams.StaffChangeStream(base, depts, folder, compact_every=2)
    job2.run(spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*"))
    want = changes.build_staff_as_of(base.dropDuplicates(["Id"]), feed)
    got = job2.table()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    heads = {r.department_id: r.staff for r in job2.headcount().collect()}
    expected = {r.departmentId: r["count"] for r in want.where("departmentId IS NOT NULL").groupBy("departmentId").count().collect()}
    assert heads == expected


def test_every_change_is_passed_on_or_in_quarantine(spark, sf001):
    """Several batches and a restart; the second run brings inserts that release held rows."""
    feed = read_table(spark, sf001, "staff_changes")
    landing = work_folder(spark, "test_validation_feed")
    folder = work_folder(spark, "test_validation")
    staff, departments = read_table(spark, sf001, "personnels"), read_table(spark, sf001, "departments")
    ids = feed.select("change_id").distinct().count()
    for late in (False, True):
        part = feed.where((feed.op == "insert") & (feed.change_id % 3 == 0) if late else (feed.op != "insert") | (feed.change_id % 3 != 0) | feed.op.isNull())
        part.repartition(2).write.mode("append").parquet(landing)
        source = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        quarantine = streams.validate_changes(source, staff, departments, folder)
    assert_same(quarantine, sf001, streams.STREAM_CHANGE_VALIDATION_SQL)
    passed = read_batches(spark, f"{folder}/passed", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in feed.schema))
    both = [r.change_id for r in passed.select("change_id").union(quarantine.select("change_id")).collect()]
    assert len(both) == len(set(both)) == ids


def test_a_batch_is_read_once(spark, sf0001):
    staff, departments, feed = (read_table(spark, sf0001, name) for name in ("personnels", "departments", "staff_changes"))
    job = streams.StaffChangeStream(staff, departments, work_folder(spark, "test_read_once"))
    batch, reads = counted(feed)
    job.handle(batch, 0)
    assert reads.value == feed.count()
