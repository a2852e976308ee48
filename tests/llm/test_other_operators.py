"""Packing, vector search and tool calls on small made-up rows."""

import json
import os

import numpy as np
from pyspark.sql import functions as F

from kadry.llm import byte_bpe, packing, tool_calls, vector_search


def test_pieces_fill_sequences_without_overlap(spark):
    rows = spark.range(400).selectExpr("id as doc_id", "if(id % 50 = 0, null, id * id % 1700) as size")
    found = packing.pack(rows, F.col("size"), permitted=(256, 512, 1024)).toPandas()
    assert found.groupby("doc_id").length.sum().equals(rows.toPandas().set_index("doc_id")["size"].fillna(0).astype("int64").rename("length"))
    for _, own in found[found.length > 0].sort_values("sequence_offset").groupby("sequence_id"):
        ends = own.sequence_offset + own.length
        assert (own.sequence_offset.iloc[1:].values == ends.iloc[:-1].values).all()
        shortest = min(c for c in (256, 512, 1024) if c >= ends.max())
        assert set(own.sequence_length) == {shortest}
    assert packing.pack(rows.where("false"), F.col("size")).count() == 0


def test_documents_are_packed_by_their_tokens(spark, tmp_path):
    texts = ["unbelievably " * 900, "x7" * 6000, "", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE), "rb") as file:
        ids = byte_bpe.Encoding(file.read()).encode([text or "" for text in texts])
    found = packing.pack_documents(spark, str(tmp_path)).toPandas()
    assert found.groupby("doc_id").length.sum().to_dict() == {i: len(x) // 4 + 1 for i, x in enumerate(ids)}
    assert found.length.max() == max(packing.SEQUENCE_LENGTHS)


def test_nearest_vectors_match_all_distances(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, draw.normal(size=8).round(2).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(15)]
    odd = [(900, None), (910, []), (920, [0.0] * 8), (930, [None] + [1.0] * 7), (940, [float("inf")] * 8), (950, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("vec_id") % 10 == 0, k=10).collect()
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    expected = {}
    for q in range(0, 315, 10):
        distance = np.sqrt(((matrix - matrix[q]) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, distance)) if j != q][:10]
        expected |= {(q, rank + 1): (int(ids[j]), float(distance[j])) for rank, j in enumerate(order)}
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == expected


def test_calls_are_linked_ordered_and_checked(spark):
    # A made-up conversation with tool calls.
    def calls(*items):
        return json.dumps({"tool_calls": [{"id": i, "name": n, "arguments": a} for i, n, a in items]})

    messages = [
        (1, 1, "assistant", calls(("a", "f", {"y": 1, "x": {"$result": "b"}}), ("b", "f", {"y": 2, "x": "s"}))),
        (1, 2, "tool", json.dumps({"tool_call_id": "a", "content": "done"})),
        (1, 3, "assistant", calls(("c", "f", {"x": {"$result": "c"}, "y": 1}), ("e", "f", {"x": 5, "q": []}), ("g", "h", {}))),
        (1, 4, "tool", json.dumps({"tool_call_id": "z"})),
        (None, None, "assistant", "tool_calls {"),
        (2, 1, "user", None),
    ]
    table = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(table, {"f": {"x": ("string", True), "y": ("integer", True)}}).collect()}
    assert found["a"].message == '{"arguments":{"x":{"$result":"b"},"y":1},"id":"a","name":"f","result":"done"}'
    assert {i: (r.step, r.problems) for i, r in found.items()} == {
        "a": (1, []),
        "b": (0, ["no_result"]),
        "c": (None, ["no_result", "unresolved"]),
        "e": (0, ["no_result", "type x", "missing y", "unexpected q"]),
        "g": (0, ["no_result", "unknown_tool"]),
        "z": (None, ["no_call"]),
    }
