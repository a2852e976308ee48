"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its distinct five-word shingles; A-Z count as
lower-case.  Equal sets are one class from the start, however many copies there
are.  Classes that agree in a band of MinHash values are compared by odd
sketches: the least shingle of each of ``BINS`` hash bins sets or clears one bit
of a bitmap, so the number of bits in which two bitmaps differ tells how many
samples differ, most precisely when few do.  Pairs whose estimate lies clearly
below the limit go; the others are confirmed on their full sets, unless links
found before already join them.

A band with many classes is cut into blocks of bounded size that meet in pairs
inside tasks, first as bitmaps and then, for classes that have a likely partner,
as full sets.  A block gives only the links of a spanning forest, so no list of
pairs is ever made.

A text with fewer than five words is one shingle.  Texts without words (null,
empty, blank) have none and are linked with nothing.  Rows without a key are
linked with nothing either; rows that repeat a key are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry.llm.components import connected_components
from kadry.llm.words import WordHashes, lower_words, mix
from kadry.session import cut_lineage

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 16, 4
#: Samples and bits of an odd sketch.
BINS, BITS = 1_024, 2_048
#: Classes of a band compared in one task, and about how many shingles they may have.
BLOCK, BLOCK_SHINGLES = 1_024, 4_000_000
#: Standard errors by which an estimate must miss the limit.
ERRORS = 4

_ODD = np.random.default_rng(11).integers(0, 2**32, (2, BANDS * BAND_ROWS, 1), np.uint64).astype(np.uint32)
_WORD_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashes of the distinct shingles, ascending."""
    words = hashes.of(lower_words(text))
    n = len(words) - SHINGLE_WORDS + 1
    if n < 1:
        joined = (words * _WORD_FACTORS[: len(words)]).sum(keepdims=True, dtype=np.uint64)
        return mix(joined + np.uint64(len(words))) if len(words) else words
    return np.unique(mix(sum(words[i : i + n] * factor for i, factor in enumerate(_WORD_FACTORS))))


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key per band, from the least values of the shingles under each permutation."""
    least = np.full(BANDS * BAND_ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(found), 16_384):
        some = (found[start : start + 16_384] >> np.uint64(32)).astype(np.uint32)
        np.minimum(least, ((some * (_ODD[0] | np.uint32(1))) ^ _ODD[1]).min(1), out=least)
    rows = least.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in rows.T:
        keys = mix(keys * np.uint64(31) + row)
    return keys.view(np.int64)


def odd_sketch(found: np.ndarray) -> tuple[int, bytes]:
    """Number of samples, and the parity bitmap they fold into."""
    bins = (found % np.uint64(BINS)).astype(np.int64)
    first = np.full(BINS, -1)
    first[bins[::-1]] = np.arange(len(found))[::-1]
    samples = found[first[first >= 0]]
    bits = (mix(samples) >> np.uint64(40)) % np.uint64(BITS)
    return len(samples), np.packbits(np.bincount(bits.astype(np.int64), minlength=BITS) & 1).tobytes()


def _sketches(df: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingles(text.as_py(), hashes)
                digest = mix(found).sum(dtype=np.uint64), mix(found + np.uint64(7)).sum(dtype=np.uint64)
                rows.append((len(found), *(int(np.int64(x.astype(np.int64))) for x in digest), band_keys(found), *odd_sketch(found)))
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary())
            arrays = [batch.column(0), *(pa.array(values, kind) for values, kind in zip(columns, kinds))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n", "set_a", "set_b", "bands", "samples", "sketch"])

    kind = df.schema["id"].dataType.simpleString()
    return df.mapInArrow(sketch, f"id {kind}, n long, set_a long, set_b long, bands array<long>, samples int, sketch binary")


def estimates(samples: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, i: slice) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of the sets in ``i`` with all, and its standard error."""
    differ = np.bitwise_count(sketches[i, None] ^ sketches).sum(2, dtype=np.int64)
    d = np.log(np.maximum(1 - 2 * differ / BITS, 1e-9)) / np.log(1 - 2 / BITS)  # samples of one side only
    both = samples[i, None] + samples
    same = np.maximum(both - d, 0) / 2
    bins = same + d / (1 + both / (2 * BINS))
    similarity = same / np.maximum(bins, 1)
    unseen = np.maximum(1 - bins / np.maximum((sizes[i, None] + sizes) / (1 + similarity), 1), 0)
    spread = similarity * (1 - similarity) * unseen + d**2 * 2 / BITS / np.maximum(bins, 1) + 0.1 / np.maximum(bins, 1)
    return similarity, np.sqrt(spread / np.maximum(bins, 1))


def _open_pairs(table: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of a block, each with the later rows that may reach the limit, the
    likeliest first.  A pair that agrees in several bands is left to one of them."""
    sizes, samples = table.column("n").to_numpy(), table.column("samples").to_numpy().astype(np.int64)
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(sizes), -1)
    bands = np.array(table.column("bands").to_pylist(), np.int64)
    place = int(np.argmax(bands[0] == table.column("band")[0].as_py()))
    for start in range(0, len(sizes), 32):
        similarity, error = estimates(samples, sizes, sketches, slice(start, start + 32))
        for i, (like, spread) in enumerate(zip(similarity, error), start):
            near = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
            others = np.flatnonzero(near & (like + ERRORS * spread + 0.01 >= percent / 100))
            others = others[others > i]
            others = others[~(bands[others, :place] == bands[i, :place]).any(1)]
            if len(others):
                yield i, others[np.argsort(-like[others], kind="stable")]


def _links(members: DataFrame, features: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the documents of each block (``members``:
    ``band``, ``block``, ``id``) whose full sets reach the limit."""

    def with_partners(table: pa.Table) -> pa.Table:
        met = np.zeros(len(table), bool)
        for i, others in _open_pairs(table, percent):
            met[i] = met[others] = True
        return table.select(["band", "block", "id"]).filter(pa.array(met))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(text.as_py(), hashes).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    def tree(table: pa.Table) -> pa.Table:
        full = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
        root, found = np.arange(len(full)), []
        for i, others in _open_pairs(table, percent):
            for other in others:
                if root[i] != root[other]:
                    both = len(np.intersect1d(full[i], full[other], assume_unique=True))
                    if 100 * both >= percent * (len(full[i]) + len(full[other]) - both):
                        found.append((i, other))
                        root[root == root[other]] = root[i]
        ids = table.column("id")
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    kind = members.schema["id"].dataType.simpleString()
    blocks = members.join(features, "id").groupBy("band", "block")
    open_ = cut_lineage(blocks.applyInArrow(with_partners, f"band long, block string, id {kind}"))
    needed = documents.join(open_.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    full = cut_lineage(needed.mapInArrow(sets, f"id {kind}, shingles binary"))
    blocks = open_.join(features, "id").join(full, "id").groupBy("band", "block")
    return blocks.applyInArrow(tree, f"a {kind}, b {kind}")


def near_duplicates(df: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (the smallest key linked to it,
    by way of others too) and ``kept`` (true for that one) per row of ``df``;
    linked are documents with ``percent`` of their common shingles in both."""
    documents = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    rows = cut_lineage(_sketches(documents))
    same = ["set_a", "set_b", "n"]
    classes = cut_lineage(rows.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first")))
    distinct = rows.join(classes, same).where("id = first").dropDuplicates(["id"])

    bands = distinct.select("id", "n", F.explode("bands").alias("band"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    shared = bands.groupBy("band").agg(F.count("*").alias("m"), parts.alias("parts")).where("m > 1")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    members = bands.join(shared, "band").withColumn("part", part)
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.select("id", "band", F.concat_ws("-", F.least("part", "other"), F.greatest("part", "other")).alias("block"))
    features = distinct.select("id", "n", "samples", "sketch", "bands")

    linked = connected_components(_links(members, features, documents, percent))
    groups = classes.join(linked, F.col("first") == F.col("node"), "left").select(*same, F.coalesce("component", "first").alias("component"))
    found = rows.select("id", *same).join(groups, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents, at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
