"""Stages of the training-data pipeline on small made-up documents."""

import pytest

import corpus_pipeline
from kadry.llm import line_dedup, quality_rules


def test_new_text_around_a_shared_passage_stays(spark):
    shared = "this long passage stands in every one of the documents and is much longer than the rest"
    texts = [shared, f"{shared}\nonly here", f"{shared}\n \t", shared]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts)], "doc_id long, text string, n_chars int")
    found = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, r.n_chars) for r in found) == [(0, shared, len(shared)), (1, "only here", 9)]


@pytest.mark.parametrize("n", [0, 60])
def test_all_stages_on_a_folder(spark, tmp_path, n):
    # Made-up documents: plain sentences, every third one given twice.
    texts = [" ".join(f"word{(i - (i % 3 == 1)) * 31 + k}" for k in range(40)) + "." for i in range(n)]
    docs = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 10 == 9)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({r.doc_id for r in packed}) == len(set(texts))


def test_columns_with_names_of_the_stages_own(spark):
    text = " ".join(f"word{k}" for k in range(40)) + "."
    rows = spark.createDataFrame([(1, text, "mine", "mine")], "doc_id long, text string, _text string, removed_lines string")
    assert quality_rules.where_good(rows).collect() == rows.collect()
    assert line_dedup.drop_repeated_lines(rows).first().removed_lines == []
