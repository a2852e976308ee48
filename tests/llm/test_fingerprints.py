"""Fingerprints against whole sets of shingles."""

import random

import numpy as np
from pyspark.sql import functions as F

from kadry.llm import fingerprints


def shingles(text):
    text = "\0" * 11 + text + "\0" * 11
    return {text[i : i + 12] for i in range(len(text) - 11)}


def made_up_text(seed, length):
    draw = random.Random(seed)
    return "".join(draw.choice("абвгдеж klmnop😀") for _ in range(length))


def test_a_page_is_found_in_a_book():
    book, other = made_up_text(1, 60_000), made_up_text(2, 4_000)
    page = book[20_000:22_000] + other[:1_000]
    part, whole = fingerprints.sketch(page), fingerprints.sketch(book)
    truth = len(shingles(page) & shingles(book)) / len(shingles(page))
    assert abs(fingerprints.share_held(part, whole) - truth) < 0.1
    assert fingerprints.share_held(fingerprints.sketch(other[2_000:]), whole) == 0


def test_sketches_merge_and_long_texts_are_read_whole(monkeypatch):
    texts = [made_up_text(seed, length) for seed, length in enumerate((0, 1, 5, 40, 3_000))]
    whole = [fingerprints.sketch(text) for text in texts]
    monkeypatch.setattr(fingerprints, "PIECE", 100)
    assert all((fingerprints.sketch(text) == sketch).all() for text, sketch in zip(texts, whole))
    for some in (whole[:4], whole):
        union = np.unique(np.concatenate([fingerprints._shingle_hashes(np.frombuffer(("\0" * 11 + t + "\0" * 11).encode("utf-32-le"), np.uint32).astype(np.uint64)) for t in texts[: len(some)] if t]))
        below = union[union < fingerprints.LIMIT]
        assert (fingerprints.merge(some) == (below if len(below) >= fingerprints.FEWEST else union[: fingerprints.FEWEST])).all()


def test_columns(spark):
    rows = [("", None), (None, ""), ("short", "short"), ("short", "other one"), ("a" * 500, "a" * 500 + "b")]
    table = spark.createDataFrame(rows, "a string, b string")
    a, b = fingerprints.fingerprint("a"), fingerprints.fingerprint("b")
    found = table.select(a.alias("fa"), b.alias("fb")).withColumn("share", fingerprints.containment("fa", "fb"))
    found = found.withColumn("both", fingerprints.merged(F.array("fa", "fb", F.lit(None)))).collect()
    assert [r.share for r in found[:4]] == [1, 1, 1, 0]
    assert found[0].fa == "" and found[2].fa == found[2].fb == found[2].both
    assert abs(found[4].share - 12 / 23) < 0.2
    assert table.where("false").select(a).count() == 0
