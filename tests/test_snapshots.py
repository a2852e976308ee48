from __future__ import annotations

import pytest

from kadry.plans import changes, snapshots
from kadry.session import work_folder
from kadry.sources.stored import current_table
from tests.compare import assert_same
from tests.counting import counted


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_differences_match_sql_and_restore_the_table(spark, request, folder, monkeypatch):
    monkeypatch.setattr(snapshots, "BUCKET_ROWS", 300)
    data_dir, out = request.getfixturevalue(folder), work_folder(spark, "test_snapshots")
    found = snapshots.incremental_snapshot(spark, data_dir, out_dir=out)
    assert_same(found, data_dir, snapshots.INCREMENTAL_SNAPSHOT_SQL)
    current = rows(changes.apply_staff_changes(spark, data_dir))
    assert rows(snapshots.restore_saved(spark, out)) == current
    assert snapshots.incremental_snapshot(spark, data_dir, out_dir=out).isEmpty()
    assert rows(snapshots.restore_saved(spark, out)) == current


def test_only_changed_buckets_are_compared(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "BUCKET_ROWS", 10)
    out, table = work_folder(spark, "test_snapshots"), spark.range(200).selectExpr("id as Id", "if(id = 7, null, 'a') as x", "'b' as y")
    assert snapshots.save_snapshot(table, out).count() == 200
    compared = []
    monkeypatch.setattr(snapshots, "differences", lambda old, new, real=snapshots.differences: compared.append((old.count(), new.count())) or real(old, new))
    # One value moves to another column, one row goes, one comes, and one comes back.
    second = table.where("Id != 3").selectExpr("Id", "if(Id = 9, null, x) as x", "y").union(spark.createDataFrame([(999, "n", None)], "Id long, x string, y string"))
    assert rows(snapshots.save_snapshot(second, out)) == [(3, "removed", None, None), (9, "changed", None, "b"), (999, "added", "n", None)]
    assert max(compared[0]) < 80
    assert rows(snapshots.save_snapshot(table, out)) == [(3, "added", "a", "b"), (9, "changed", "a", "b"), (999, "removed", None, None)]
    assert rows(snapshots.restore_saved(spark, out)) == rows(table)
    assert current_table(spark, f"{out}/differences").count() == 6
    assert snapshots.save_snapshot(table.where("false"), out).count() == 200
    assert snapshots.restore_saved(spark, out).isEmpty()
    assert snapshots.save_snapshot(table, out).count() == 200


def test_a_later_save_reads_the_table_once(spark):
    out, table = work_folder(spark, "test_snapshots"), spark.range(100).selectExpr("id as Id", "'a' as x")
    snapshots.save_snapshot(table, out)
    changed, reads = counted(table.where("Id != 3"))
    assert rows(snapshots.save_snapshot(changed, out)) == [(3, "removed", None)]
    assert reads.value == 99
