"""Vector codes against plain k-means over whole numbers."""

import math

import numpy as np
import pytest

from kadry.llm import vector_codes


def plain(vectors, parts, entries, rounds):
    cells = np.floor(np.array(vectors) * 1024).astype(np.int64).reshape(len(vectors), parts, -1)
    books = cells[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = [((cells[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)]
        codes = np.stack([d.argmin(1) for d in distance], 1)
        for p in range(parts) if turn < rounds else ():
            for e in set(codes[:, p].tolist()):
                own = cells[codes[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    return codes.tolist(), sum(d.min(1) for d in distance).tolist(), books


@pytest.mark.parametrize("spread", [4.0, 0.01])
def test_codes_match_plain_k_means(spark, spread):
    draw = np.random.default_rng(5)
    # Coarse values make many equal distances; some rows repeat.
    vectors = (draw.integers(-3, 4, (400, 8)) * spread).tolist()
    vectors[300:320] = [vectors[7]] * 20
    odd = [(900, None), (901, []), (902, [None] * 8), (903, [math.nan] * 8), (904, [math.inf] * 8), (905, [1.0])]
    table = spark.createDataFrame(list(enumerate(vectors)) + odd, "codes long, v array<double>").repartition(5)
    found, books = vector_codes.encode(table, "codes", "v", parts=2, entries=20, rounds=3)
    codes, errors, expected = plain(vectors, 2, 20, 3)
    assert {r.row.codes: (r.codes, r.error) for r in found.collect()} == dict(enumerate(zip(codes, errors)))
    assert (books == expected).all()


def test_odd_tables(spark):
    schema = "id long, v array<float>"
    found, books = vector_codes.encode(spark.createDataFrame([], schema), "id", "v")
    assert found.count() == 0 and books is None
    # One vector whose length isn't a multiple of the parts, given twice, with huge components.
    found, books = vector_codes.encode(spark.createDataFrame([(None, [1e30, -1e30, 0.5])] * 2, schema), "id", "v", parts=2)
    assert [(r.codes, r.error) for r in found.collect()] == [([0, 0], 0)] * 2
    assert books[:, 0].tolist() == [[2**27, -(2**27)], [512, 0]]
