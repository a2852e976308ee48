"""Compress vectors to a few bytes each by codebooks learned with ball k-means.

Vectors are cut into equal consecutive parts, and every part becomes the index
of the nearest entry in the codebook of its position.  Components are counted in
whole 1/1024ths, so every distance, mean and tie is exact and the result doesn't
depend on how rows are spread over tasks.

Each entry is the centre of a ball that holds the parts assigned to it.  The
ball's radius tells which other entries can be nearest to any of its parts: its
neighbours, at less than twice the radius.  Where an entry and its neighbours
stayed in place, the whole ball is skipped.  Parts closer to their entry than
half the way to the nearest neighbour form a stable core and are skipped too.  The
others lie in rings between the half distances to one neighbour and the next, and
are compared only with the neighbours that their ring reaches.

Only sums per entry reach Spark's driver, so memory there depends on the size of
the codebooks alone.  Vectors that are null or empty, or hold null or non-finite
components, are left out, and so are those of another length than the vector with
the smallest id.  Zeros fill up a length that the parts don't divide.  Components
beyond 2^17 count as that bound, which keeps squared distances within 64 bits.
Repeated rows each get their code.  Without vectors the result is empty.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry.llm.tables import stored

STEPS_PER_UNIT = 1_024
LARGEST_CELL = 2**27
#: Neighbours compared at once, from the nearest outwards.
RING_WIDTH = 32


class _Balls:
    """The entries of one part position, with each ball's neighbours."""

    def __init__(self, entries: np.ndarray, radius: np.ndarray, moved: np.ndarray):
        self.entries = entries
        self.squares = (entries**2).sum(1)
        half = np.sqrt(((entries[:, None] - entries) ** 2).sum(2)) / 2
        self.neighbours, self.half_ways = [], []
        self.settled = np.zeros(len(entries), bool)
        for i, ways in enumerate(half):
            order = np.argsort(ways, kind="stable")
            order = order[(order != i) & (ways[order] <= _wider(radius[i]))]
            self.neighbours.append(order)
            self.half_ways.append(ways[order])
            self.settled[i] = not moved[i] and not moved[order].any()

    def assign(self, parts: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The nearest entry of each part, ties to the lower index, given the
        entry whose ball holds it so far."""
        found = codes.copy()
        order = np.argsort(codes, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
            ball = codes[members[0]]
            if self.settled[ball]:
                continue
            best = ((parts[members] - self.entries[ball]) ** 2).sum(1)
            reach = np.searchsorted(self.half_ways[ball], _wider(np.sqrt(best)), "right")
            nearest = np.full(len(members), ball)
            for start in range(0, reach.max(), RING_WIDTH):
                at = np.flatnonzero(reach > start)
                others = np.sort(self.neighbours[ball][start : start + RING_WIDTH])
                distance = self._squared_distances(parts[members[at]], others)
                closest = distance.argmin(1)
                distance, closest = distance[np.arange(len(at)), closest], others[closest]
                nearer = (distance < best[at]) | (distance == best[at]) & (closest < nearest[at])
                best[at[nearer]], nearest[at[nearer]] = distance[nearer], closest[nearer]
            found[members] = nearest
        return found

    def _squared_distances(self, parts: np.ndarray, some: np.ndarray) -> np.ndarray:
        entries, squares = self.entries[some], (parts**2).sum(1)
        if 4 * max(squares.max(), self.squares[some].max()) < 2**53:  # exact in double precision, which multiplies faster
            parts, entries = parts.astype(np.float64), entries.astype(np.float64)
        return squares[:, None] + self.squares[some] - 2 * (parts @ entries.T).astype(np.int64)


def _wider(distance: np.ndarray) -> np.ndarray:
    """Room for rounding: a candidate too many is harmless, one too few is not."""
    return distance * (1 + 1e-9) + 1e-6


def _cells(vector: Column) -> Column:
    """Components in whole steps, rounded down."""
    bounded = lambda x: F.greatest(F.least(x.cast("double") * STEPS_PER_UNIT, F.lit(LARGEST_CELL)), F.lit(-LARGEST_CELL))
    return F.transform(vector, lambda x: F.floor(bounded(x)).cast("int"))


def _matrix(column: pa.ListArray, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), *shape)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.int32).ravel())


def _assigner(shared, parts: int) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cells, codes = _matrix(batch.column("cells"), parts, -1), _matrix(batch.column("codes"), parts)
            codes = np.stack([balls.assign(cells[:, p], codes[:, p]) for p, balls in enumerate(shared.value)], 1)
            entries = np.stack([balls.entries[codes[:, p]] for p, balls in enumerate(shared.value)], 1)
            error = ((cells - entries) ** 2).sum(2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("cells"), _lists(codes), pa.array(error.sum(1)), pa.array(list(error), pa.list_(pa.int64()))],
                ["row", "cells", "codes", "error", "errors"],
            )

    return assign


def _summariser(parts: int, entries: int, width: int) -> Callable:
    """Per task: the number, sums and greatest squared distance of each entry's parts."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, reach = np.zeros((parts, entries), np.int64), np.zeros((parts, entries), np.int64)
        sums = np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            cells, codes = _matrix(batch.column("cells"), parts, width), _matrix(batch.column("codes"), parts)
            errors = _matrix(batch.column("errors"), parts)
            for p in range(parts):
                count[p] += np.bincount(codes[:, p], minlength=entries)
                np.add.at(sums[p], codes[:, p], cells[:, p])
                np.maximum.at(reach[p], codes[:, p], errors[:, p])
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], reach[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "n", "reach", *(f"s{i}" for i in range(width))])

    return summarise


def _next_balls(balls: list[_Balls], assigned: DataFrame) -> list[_Balls]:
    """Entries moved to the means of their parts; unused ones stay."""
    size, width = balls[0].entries.shape
    sums = [f"s{i}" for i in range(width)]
    schema = ", ".join(f"{name} long" for name in ("part", "entry", "n", "reach", *sums))
    per_task = assigned.select("cells", "codes", "errors").mapInArrow(_summariser(len(balls), size, width), schema)
    totals = per_task.groupBy("part", "entry").agg(F.sum("n"), F.max("reach"), *[F.sum(s) for s in sums]).collect()
    entries = np.stack([b.entries for b in balls])
    radius = np.zeros(entries.shape[:2])
    for part, entry, n, reach, *total in totals:
        entries[part, entry] = [s // n for s in total]
        radius[part, entry] = math.sqrt(reach)
    shift = np.stack([np.sqrt(((new - old.entries) ** 2).sum(1)) for new, old in zip(entries, balls)])
    return [_Balls(*each) for each in zip(entries, radius + shift, shift > 0)]


def encode(
    vectors: DataFrame, key: str, vector: str, keep: tuple[str, ...] = (), parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray | None]:
    """Codes of all vectors and the codebooks (part, entry, component).

    The codes come as ``row`` (a struct of ``key`` and the columns to ``keep``),
    ``codes`` (one index a part) and ``error`` (the squared distance to the
    entries).  The codebooks start as the vectors with the smallest keys and
    move ``rounds`` times; they are None without vectors."""
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    rows = vectors.where(finite & (F.size(vector) > 0))
    smallest = rows.agg(F.min(F.struct(key, F.size(vector)))).first()[0]
    length = smallest[1] if smallest else 0
    width = -(-length // parts)
    filled = F.concat(_cells(F.col(vector)), F.array_repeat(F.lit(0), parts * width - length))
    state = rows.where(F.size(vector) == length).select(
        F.struct(*dict.fromkeys([key, *keep])).alias("row"), filled.alias("cells"), F.array_repeat(F.lit(0), parts).alias("codes")
    )
    first = [r.cells for r in state.orderBy(f"row.{key}", "cells").limit(entries).collect()]
    if not first:
        return state.select("row", "codes", F.lit(0).cast("long").alias("error")), None
    books = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    # All parts start in the ball of the first entry, which has every other entry as a neighbour.
    balls = [_Balls(book, np.full(len(first), math.inf), np.ones(len(first), bool)) for book in books]
    schema = f"row {state.schema['row'].dataType.simpleString()}, cells array<int>, codes array<int>, error long, errors array<long>"
    for turn in range(rounds + 1):
        assigned = state.select("row", "cells", "codes").mapInArrow(_assigner(spark.sparkContext.broadcast(balls), parts), schema)
        if turn == rounds:
            result = stored(assigned.select("row", "codes", "error"))
        else:
            assigned.persist()
            balls = _next_balls(balls, assigned)
        state.unpersist()
        state = assigned
    return result, np.stack([b.entries for b in balls])


def encode_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four bytes in hex, with its error, the error of all
    embeddings with its label and a digest of the codebooks."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found, books = encode(embeddings, "vec_id", "embedding", keep=("label",))
    digest = hashlib.sha256(b"" if books is None else ",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    rows = found.select("row.vec_id", "row.label", code.alias("code"), "error")
    labels = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    rows = rows.join(labels, F.col("label").eqNullSafe(F.col("_label")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
