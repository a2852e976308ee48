from __future__ import annotations

import random

import pytest
from kadry.plans import branches
from kadry.session import work_folder
from kadry.sources.stored import current_table
from kadry.sources.tables import read_table
from tests import brute


def one_after_another(inserts, taken):
    """Groups added by all-or-nothing inserts; ``inserts`` maps each to its keys, None for a bad row."""
    added, taken = [], set(taken)
    for group, keys in sorted(inserts.items()):
        if False not in keys and len(set(keys)) == len(keys) and not taken & set(keys):
            added.append(group)
            taken |= set(keys)
    return added


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_branch_departments_match_sequential_inserts(spark, request, folder):
    data_dir, out = request.getfixturevalue(folder), work_folder(spark, "test_branches")
    stored = read_table(spark, data_dir, "departments").collect()
    key = lambda name: brute.fold(name.rstrip(" "))
    inserts, names = {}, {}
    for line in read_table(spark, data_dir, "dump_lines").where("text LIKE 'INSERT INTO `departments`%'").collect():
        rows = brute.parse_insert(line.text)[1]
        if rows is not None:
            names[line.line_id] = [row[1][1] for row in rows]
            inserts[line.dump_id, line.line_no, line.line_id] = [
                False if name is None or len(name) > 60 else key(name) for name in names[line.line_id]
            ]
    added = [line_id for _, _, line_id in one_after_another(inserts, {key(d.departmentName) for d in stored})]
    found = branches.insert_branch_departments(spark, data_dir, out_dir=out).collect()
    assert {(r.line_id, r.position): r.departmentName for r in found} == {(i, p): n for i, own in names.items() for p, n in enumerate(own, 1)}
    top = max(d.Id for d in stored)
    ids = iter(range(top + 1, 10**12))
    expected = {(i, p): next(ids) for i in added for p in range(1, len(names[i]) + 1)}
    assert {(r.line_id, r.position): r.Id for r in found if r.added} == expected
    assert all((r.Id is not None) == r.added for r in found)
    table = current_table(spark, f"{out}/departments")
    assert table.count() == len(stored) + len(expected)
    assert not any(r.added for r in branches.insert_branch_departments(spark, data_dir, out_dir=out).collect())
    assert current_table(spark, f"{out}/departments").count() == table.count()
