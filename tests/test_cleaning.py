from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kadry.operators.fuzzy import part_keys
from kadry.plans import audits, cleaning
from kadry.sources.tables import read_table

BLANKS = " \t\n\r\x00\x0b "
LOOK_LATIN = "aceopxyABCEHKMOPTXY"
LOOK_CYR = "асеорхуАВСЕНКМОРТХУ"


def lev(a, b, k=None):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def clean(v):
    if v is None:
        return None
    v = v.strip(BLANKS)
    v = re.sub("[" + re.escape(BLANKS) + "]+", " ", v)
    if re.search("[Ѐ-ӿ]", v):
        v = v.translate(str.maketrans(LOOK_LATIN, LOOK_CYR))
    parts = re.split("(?<=[- ])", v)
    v = "".join(p[:1].upper() + p[1:].lower() for p in parts)
    return v or None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_names_match_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    staff = {r.Id: r for r in read_table(spark, data_dir, "personnels").collect()}
    got = {r.Id: r for r in cleaning.clean_staff_names(spark, data_dir).collect()}
    assert set(got) == set(staff)
    for i, r in staff.items():
        want = tuple(clean(getattr(r, c)) for c in ("surname", "name", "patronymic"))
        g = got[i]
        assert (g.surname, g.name, g.patronymic) == want, (r, g)
        assert g.changed == (want != (r.surname, r.name, r.patronymic))
        assert tuple(clean(x) for x in want) == want


def test_fuzzy_duplicates_match_all_pairs(spark, sf001):
    rows = read_table(spark, sf001, "personnels").dropDuplicates(["Id"]).collect()
    by_date = defaultdict(list)
    for r in rows:
        parts = [None if v is None else v.strip(BLANKS).lower() for v in (r.surname, r.name, r.patronymic)]
        if r.birthDate is None or any(not p for p in parts):
            continue
        by_date[r.birthDate].append((r.Id, " ".join(parts)))
    want = set()
    for d, group in by_date.items():
        for i, (ia, ka) in enumerate(group):
            for ib, kb in group[i + 1:]:
                if abs(len(ka) - len(kb)) <= 1:
                    dist = lev(ka, kb)
                    if dist <= 1:
                        want.add((min(ia, ib), max(ia, ib), d, dist))
    got = {tuple(r) for r in cleaning.fuzzy_duplicate_staff(spark, sf001).collect()}
    assert got == want
    assert len(want) > 0


def test_suggestions_are_nearest(spark, odd):
    forms = audits.dictionary_forms(*(read_table(spark, odd, t) for t in ("surnames", "man_names", "woman_names")))
    cands = defaultdict(set)
    for r in forms.collect():
        cands[r.column_name].add(r.value)
    got = {(r.column_name, r.value): r for r in cleaning.suggest_name_corrections(spark, odd).collect()}
    staff = read_table(spark, odd, "personnels").dropDuplicates(["Id"]).collect()
    values = defaultdict(set)
    for r in staff:
        for c in ("surname", "name", "patronymic"):
            v = getattr(r, c)
            v = None if v is None else v.strip(BLANKS)
            if v and v not in cands[c]:
                values[(c, v)].add(r.Id)
    random.seed(3)
    sample = random.sample(sorted(values), min(60, len(values)))
    for c, v in sample:
        best = None
        for cand in cands[c]:
            if abs(len(cand) - len(v)) > 2:
                continue
            d = lev(v.lower(), cand.lower())
            if d <= 2 and (best is None or (d, cand) < best):
                best = (d, cand)
        if best is None:
            assert (c, v) not in got
        else:
            g = got[(c, v)]
            assert (g.distance, g.suggestion) == best and g.staff == len(values[(c, v)])
    assert set(got) <= set(values)


def test_strings_one_edit_apart_share_one_of_six_keys(spark):
    draw = random.Random(4)
    rows = []
    for size in (1, 2, 3, 4, 7, 8, 30):
        for at in range(size + 1):
            word = "".join(draw.choices("абвг", k=size))
            rows += [(word, word[:at] + "д" + word[at:]), (word, word[:at] + "д" + word[at + 1 :]), (word, word[:at] + word[at + 1 :])]
    keys = spark.createDataFrame(rows, "a string, b string").select(part_keys(F.col("a")).alias("a"), part_keys(F.col("b")).alias("b"))
    assert keys.where("not arrays_overlap(a, b) or size(a) > 6").count() == 0
