"""Conversation repair on made-up turns."""

import itertools
import re

import pytest

from kadry.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")


def every_repair(signs):
    """(cost, audit) of all edits with at most two insertions between turns."""
    inserts = ["".join(x) for n in range(3) for x in itertools.product("ua", repeat=n)]
    for edits in itertools.product("DKua", repeat=len(signs)):
        if any(e != "D" and s == "x" for e, s in zip(edits, signs)):
            continue
        for before in itertools.product(inserts, repeat=len(signs) + 1):
            roles, audit, cost = "", "", 0
            for added, edit, sign in itertools.zip_longest(before, edits, signs):
                roles, audit, cost = roles + added, audit + "I" * len(added), cost + 2 * len(added)
                if edit == "D":
                    audit, cost = audit + "D", cost + 3
                elif edit:
                    roles += sign.lower() if edit == "K" else edit
                    audit, cost = audit + ("K" if edit == "K" else "R"), cost + 2 * (edit != "K") + sign.isupper()
            if SOUND.fullmatch(roles):
                yield cost, audit


@pytest.mark.parametrize("signs", ["", "s", "ss", "uu", "ax", "Ao", "xaU", "usA", "asu", "uas", "Aaa", "ooS", "UxA"])
def test_the_lightest_script_is_the_best_of_all(signs):
    items = repair.lightest([repair.turn_items(sign) for sign in signs])
    cost, script = min((c, s) for before, after, c, s in items if before == repair.START and after in repair.ENDS)
    assert (cost, script.translate(str.maketrans("JS", "IR"))) == min(every_repair(signs))


def turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, key string")


def test_blocks_join_to_the_same_repair(spark, monkeypatch):
    # Made-up roles and texts, with faults of every kind.
    rows = [(1, i, ("user", "assistant", "system", "tool")[i * i % 7 % 4], "" if i % 31 == 5 else f"{i % 90}" + "." * (i % 5 > 0)) for i in range(400)]
    table = turns(spark, [(*r, "p", "k") for r in rows])
    whole = repair.repair(table)
    monkeypatch.setattr(repair, "BLOCK", 6)
    blocks = repair.repair(table)
    assert whole[0].collect() == blocks[0].collect()
    assert repair.digests(whole[1]).collect() == repair.digests(blocks[1]).collect()
    roles = "".join(r.role[0] for r in blocks[1].orderBy("place", "part").collect())
    assert SOUND.fullmatch(roles) and len(roles) > 200


def test_odd_conversations(spark):
    rows = [(None, None, None, None), (2, None, "user", "Hi."), (2, 5, "assistant", "Yes."), (2, 5, "assistant", "Yes."), (3, 1, "", "What?")]
    report, repaired = repair.repair(turns(spark, [(*r, "p", "k") for r in rows]))
    found = {r.conversation: tuple(r)[1:] for r in report.collect()}
    assert found == {None: (0, 1, 0, 0, 0, 3, "D"), 2: (0, 0, 1, 0, 1, 3, "KKD"), 3: (0, 0, 0, 0, 0, 3, "D")}
    kept = repaired.orderBy("place").collect()
    assert [(r.conversation, r.role, r.text) for r in kept] == [(2, "user", "Hi."), (2, "assistant", "Yes.")]
    empty = repair.repair(turns(spark, []))
    assert empty[0].count() == 0 and repair.digests(empty[1]).count() == 0
