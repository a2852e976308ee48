"""Best-fit packing of documents into training sequences of several lengths.

Documents longer than the longest sequence are cut into pieces of that length.
Pieces go from long to short into the open sequence with the least space left
that still holds them.  Where none does, a new one is opened: of the permitted
lengths, the one that costs least per token it can be filled with from the
pieces still to come.  At the end each sequence is cut down to the shortest
permitted length that holds its contents.

Every task packs the pieces it reads, up to ``PIECES_TOGETHER`` at a time, so
nothing is shuffled and memory is bounded.  A length that is null, zero or
negative counts as zero: such a document takes no space but gets its place.
An empty table gives no rows.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry.llm import byte_bpe

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
PIECES_TOGETHER = 65_536


def training_cost(length: int) -> float:
    """Cost of one sequence: its tokens, and attention over all their pairs."""
    return length * (1 + length / 16_384)


def pack_lengths(
    lengths: np.ndarray, permitted: tuple[int, ...], cost: Callable[[int], float] = training_cost
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence, its offset there and that sequence's length."""
    permitted = tuple(sorted(permitted))
    order = np.argsort(-lengths, kind="stable")
    sizes, counts = np.unique(lengths, return_counts=True)
    left, sizes = dict(zip(sizes.tolist(), counts.tolist())), sizes.tolist()
    bins, offsets, filled = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    room: list[int] = []  # distinct spaces left in open sequences, ascending
    with_room: dict[int, list[int]] = defaultdict(list)
    capacity: list[int] = []

    def fill(space: int) -> int:
        """Tokens of the pieces to come that a greedy choice puts into ``space``."""
        total, at = 0, bisect_right(sizes, space)
        while at and space:
            size = sizes[at - 1]
            if size == 0:
                break
            taken = min(left[size], space // size)
            total, space = total + taken * size, space - taken * size
            at = min(at - 1, bisect_right(sizes, space))
        return total

    for i in order.tolist():
        size = int(lengths[i])
        left[size] -= 1
        if not left[size]:
            sizes.pop(bisect_left(sizes, size))
        at = bisect_left(room, size)
        if at < len(room):
            space = room[at]
            chosen = with_room[space].pop()
            if not with_room[space]:
                room.pop(at)
        else:
            space = min((c for c in permitted if c >= size), key=lambda c: cost(c) / max(1, size + fill(c - size)))
            chosen = len(capacity)
            capacity.append(space)
            filled.append(0)
        bins[i], offsets[i] = chosen, filled[chosen]
        filled[chosen] += size
        if not with_room[space - size]:
            insort(room, space - size)
        with_room[space - size].append(chosen)
    final = np.array(permitted)[np.searchsorted(permitted, filled)] if filled else np.zeros(0, np.int64)
    return bins, offsets, final[bins]


def pack(df: DataFrame, length: Column, key: str = "doc_id", permitted: tuple[int, ...] = SEQUENCE_LENGTHS) -> DataFrame:
    """One row per piece: ``key``, the piece's number, its start and length in
    the document, its sequence, its offset there and the sequence's length."""
    longest = max(permitted)
    size = F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long")
    pieces = (
        df.select(F.col(key), size.alias("size"))
        .select(key, "size", F.posexplode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(longest))))
        .select(
            F.col(key),
            F.col("pos").cast("int").alias("piece"),
            F.col("col").alias("start"),
            F.least(F.col("size") - F.col("col"), F.lit(longest)).alias("length"),
        )
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = TaskContext.get().partitionId() << 36
        for table in _together(batches):
            lengths = table.column("length").to_numpy()
            bins, offsets, capacity = pack_lengths(lengths, permitted)
            for name, values in (("sequence_id", bins + opened), ("sequence_offset", offsets), ("sequence_length", capacity)):
                table = table.append_column(name, pa.array(values, pa.int64()))
            opened += int(bins.max()) + 1
            yield from table.to_batches()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(place, f"{fields}, sequence_id long, sequence_offset long, sequence_length long")


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= PIECES_TOGETHER:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def tokens_and_end(spark: SparkSession, text: str = "text", tokenizer_dir: str | None = None) -> Column:
    """Length of a text in tokens of the byte-level vocabulary, and one for the mark at its end."""
    rank_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    _, _, count = byte_bpe.tokenizer_columns(spark, rank_path)
    return count(F.col(text)) + 1


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, measured in tokens with one end mark each."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokens_and_end(spark))
