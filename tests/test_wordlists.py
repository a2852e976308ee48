from __future__ import annotations

import random
import re

import pytest

from kadry.sources.wordlists import read_surname_rankings
from tests.brute import CYRILLIC, LOADER_BLANKS


def entries(body):
    words = [(pos, token.strip(LOADER_BLANKS)) for pos, token in enumerate(body.split(" "))]
    words = [("", ""), *[w for w in words if w[1]], ("", "")]
    for (_, before), (pos, word), (_, after) in zip(words, words[1:], words[2:]):
        if CYRILLIC.search(word):
            rank = int(before) if re.fullmatch("[0-9]{1,9}", before) else None
            yield pos, word, rank, float(after.replace(",", ".")) if re.fullmatch("[0-9]+,[0-9]+", after) else None


@pytest.mark.parametrize("piece", ["37b", "400b", "128m"])
def test_entries_do_not_depend_on_how_files_are_divided(spark, tmp_path, piece):
    draw = random.Random(4)
    # Made-up lists: numbers, surnames and runs of blanks in any order.
    tokens = ["Иванов", "Ёлкин\n", "Smith", "12", "1234567890", "0,7412", "3,", "", "", "\t", "\n", "Ли-\nСи"]
    bodies = [" ".join(draw.choice(tokens) for _ in range(n)) for n in (0, 1, 2, 30, 400)] + [" " * 300 + "7 Ким" + " " * 300 + "0,5"]
    for i, body in enumerate(bodies):
        (tmp_path / f"list_id={i}").mkdir()
        (tmp_path / f"list_id={i}" / "list.txt").write_text(body, encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        found = read_surname_rankings(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == sorted((i, *entry) for i, body in enumerate(bodies) for entry in entries(body))
