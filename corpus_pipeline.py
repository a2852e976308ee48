"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and the folder of all
tables.  Its result is written under the shared checkpoint folder and read
again, so a lost executor costs no more than the stage at work.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry.llm import line_dedup, near_duplicates, packing, quality_rules, toxicity
from kadry.session import shuffles_removed, work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.learn(docs.select("doc_id", "text"), labels)
    return toxicity.score(docs, model, to="_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that break a rule of the current quality policy."""
    return quality_rules.where_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones, and documents that have no words left then."""
    rows = line_dedup.drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in the training sequences."""
    return packing.pack(docs, packing.tokens_and_end(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        rows = stage(spark, docs, sf_dir)
        with shuffles_removed(spark):
            rows.write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
