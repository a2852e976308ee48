from __future__ import annotations

import random

import pytest

from kadry.operators.sequences import keyed_sequence


@pytest.mark.parametrize("parts,hot", [(1, 0), (4, 0), (16, 0), (16, None)])
def test_keyed_sequence_matches_plain_scan(spark, parts, hot):
    random.seed(parts)
    # One key holds most rows, so it spans several range partitions.
    rows = [(1 if random.random() < 0.6 else random.randint(2, 30), i, random.randint(0, 1), random.randint(0, 99)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, o long, f int, v long")
    got = {r.o: r for r in keyed_sequence(df, "k", ["o"], ["v"], ["o"], "f", partitions=parts, hot_key_min_rows=hot).collect()}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(r[0], []).append(r)
    for k, seq in by_key.items():
        total = 0
        for i, (_, o, f, v) in enumerate(seq):
            total += f
            g = got[o]
            assert g.prev_v == (seq[i - 1][3] if i > 0 else None)
            assert g.next_o == (seq[i + 1][1] if i + 1 < len(seq) else None)
            assert g.running_f == total
            assert g._first == (i == 0)
