"""Quality selection by importance resampling.

Two generative models over hashed word n-grams, one of good text and one of
the raw corpus, give every document a log importance weight: how much likelier
the good model makes it.  Documents are then drawn without replacement with
probabilities in proportion to these weights by keeping the greatest sums of
log weight and Gumbel noise.

The raw model counts every document.  The good model counts at most
``LABELLED_ROWS`` documents labelled good.  A word after itself counts as one
n-gram of its own whatever the word.  Null, empty and blank texts have no
n-grams: their log weight is 0.  The noise is a hash of key and seed, so a
rerun keeps the same documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry.llm.words import WordHashes, lower_words, mix
from kadry.session import cut_lineage

N_GRAM_SLOTS = 1 << 14
LABELLED_ROWS = 50_000
#: Bins of each step towards the least value kept.
THRESHOLD_BINS = 4_096

_HASHES = WordHashes()


def n_gram_slots(text: str | None) -> np.ndarray:
    """The slots of a text's words and word pairs; slot 0 is a word repeated at once."""
    words = _HASHES.of(lower_words(text))
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    slots = 1 + np.concatenate([words, pairs]) % np.uint64(N_GRAM_SLOTS - 1)
    slots[len(words) :][words[:-1] == words[1:]] = 0
    return slots.astype(np.int64)


def n_gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each slot occurs in a one-column table of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_GRAM_SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(n_gram_slots(text.as_py()), minlength=N_GRAM_SLOTS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["slot", "n"])

    counts = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(N_GRAM_SLOTS)
    total[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    return total


def log_ratio(good: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log probability of each slot under the good model less that under the raw one."""
    return np.log((good + 1) / (good.sum() + len(good))) - np.log((raw + 1) / (raw.sum() + len(raw)))


def log_weight(texts: Column, ratio: np.ndarray, spark: SparkSession) -> Column:
    shared = spark.sparkContext.broadcast(ratio)

    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([float(shared.value[n_gram_slots(text.as_py())].sum()) for text in batch], pa.float64())

    return weigh(texts)


def least_of_greatest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th greatest value of a column, found by ever finer histograms
    of bounded size; the least value if there are no more than ``k`` rows."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low is not None and low < high:
        step = (high - low) / THRESHOLD_BINS
        if step == 0 or low + step == low or high - step == high:
            break
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(THRESHOLD_BINS - 1))
        inside = rows.where(F.col(column).between(low, high))
        bins = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column), F.max(column)).collect()
        for _, n, least, greatest in sorted(bins, reverse=True):
            low, high = least, greatest
            if above + n >= k:
                break
            above += n
        else:
            break
    return low


def resample(df: DataFrame, ratio: np.ndarray, share: float, key: str = "doc_id", text: str = "text", seed: int = 42) -> DataFrame:
    """``key``, ``log_weight`` and whether the row is among the ``share`` of
    rows drawn, in ``kept``."""
    noise = -F.log(-F.log((F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)) + 0.5) / float(1 << 52)))
    rows = df.select(F.col(key), log_weight(F.col(text), ratio, df.sparkSession).alias("log_weight"))
    rows = cut_lineage(rows.withColumn("drawn_by", F.col("log_weight") + noise))
    k = round(share * rows.count())
    least = least_of_greatest(rows, "drawn_by", k) if k else None
    return rows.select(key, "log_weight", (F.col("drawn_by") >= F.lit(least) if k else F.lit(False)).alias("kept"))


def select_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw as large a share of all documents as the labels call good."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    share, good = labels.agg(F.avg("quality"), F.sum("quality")).first()
    chance = min(1.0, LABELLED_ROWS / max(1, good or 0))
    sampled = labels.where((F.col("quality") == 1) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(chance * (1 << 20))))
    target = n_gram_counts(documents.join(F.broadcast(sampled), "doc_id", "left_semi").select("text"))
    raw = n_gram_counts(documents.select("text"))
    return resample(documents, log_ratio(target, raw), share if share is not None else 1.0)
