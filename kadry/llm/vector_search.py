"""Exact nearest neighbours by a block matrix join with int8 tiles.

Queries come in chunks of bounded size, each sent to all tasks; the vectors
searched are never shuffled.  A task multiplies int8 tiles of queries and
vectors.  The triangle inequality bounds each true distance from both sides by
the distance of the rounded vectors and the two rounding errors, so only pairs
that may still be among the nearest are computed again from the original
vectors in double precision, and go into one bounded heap per query.  The
heaps of all tasks meet in a window that keeps each query's best.

Vectors that are null or empty, hold a null or non-finite component or only
zeros take no part.  Vectors of different lengths are never compared.  Ties go
to the smaller id.  Without queries or vectors the result is empty.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Size of a chunk of queries, in components: 16 MB in double precision.
CHUNK_COMPONENTS = 2_000_000
TILE_ROWS = 2_048
#: Products of int8 values sum up exactly in single precision over so many components.
EXACT_COMPONENTS = 1_024


class _Tile:
    """Vectors with their int8 form, its scale and the size of the rounding error."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.scale = np.abs(vectors).max(1) / 127
        self.scale[self.scale == 0] = 1
        self.int8 = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        rounded = self.int8 * self.scale[:, None]
        self.error = np.sqrt(((vectors - rounded) ** 2).sum(1))
        self.square = (rounded**2).sum(1)

    def distances(self, other: _Tile) -> np.ndarray:
        """Between the rounded vectors of both tiles."""
        products = np.zeros((len(self.ids), len(other.ids)))
        for start in range(0, self.int8.shape[1], EXACT_COMPONENTS):
            some = slice(start, start + EXACT_COMPONENTS)
            products += self.int8[:, some].astype(np.float32) @ other.int8[:, some].astype(np.float32).T
        square = self.square[:, None] + other.square - 2 * products * self.scale[:, None] * other.scale
        return np.sqrt(np.maximum(square, 0))


class _Nearest:
    """The ``k`` nearest vectors seen so far for each of some queries."""

    def __init__(self, queries: _Tile, k: int):
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.limit = np.full(len(queries.ids), np.inf)

    def add(self, tile: _Tile) -> None:
        rounded = self.queries.distances(tile)
        slack = self.queries.error[:, None] + tile.error + 1e-6 * (1 + rounded)
        own = self.queries.ids[:, None] == tile.ids
        upper = np.where(own, np.inf, rounded + slack)
        limit = self.limit
        if upper.shape[1] >= self.k:
            limit = np.minimum(limit, np.partition(upper, self.k - 1, axis=1)[:, self.k - 1])
        at, found = np.nonzero((rounded - slack <= limit[:, None]) & ~own)
        exact = np.empty(len(at))
        for start in range(0, len(at), 65_536):
            some = slice(start, start + 65_536)
            exact[some] = np.sqrt(((self.queries.vectors[at[some]] - tile.vectors[found[some]]) ** 2).sum(1))
        order = np.lexsort((tile.ids[found], exact, at))
        at, exact, ids = at[order], exact[order], tile.ids[found[order]]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        for q, distance, i in zip(at[rank < self.k].tolist(), exact[rank < self.k].tolist(), ids[rank < self.k].tolist()):
            heap = self.heaps[q]
            if len(heap) < self.k:
                heapq.heappush(heap, (-distance, -i))
            else:
                heapq.heappushpop(heap, (-distance, -i))
            if len(heap) == self.k:
                self.limit[q] = -heap[0][0]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return (F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds:
    ``query_id``, ``rank`` from 1, ``vec_id`` and the Euclidean distance as
    ``score``."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    queries = rows.where("is_query").dropDuplicates(["id"]).withColumn("width", F.size("vector"))
    found = None
    for width, count in sorted(map(tuple, queries.groupBy("width").count().collect())):
        chunks = math.ceil(count * width / CHUNK_COMPONENTS)
        for chunk in range(chunks):
            one = queries.where((F.col("width") == width) & (F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk))
            part = _search(rows.where(F.size("vector") == width), one.select("id", "vector").toArrow(), width, k)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    best = W.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, queries: pa.Table, width: int, k: int) -> DataFrame:
    """Each task's ``k`` nearest for one chunk of queries."""
    ids = queries.column("id").to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast((ids, _matrix(queries.column("vector").combine_chunks(), width)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix = shared.value
        groups = [_Nearest(_Tile(ids[i : i + TILE_ROWS], matrix[i : i + TILE_ROWS]), k) for i in range(0, len(ids), TILE_ROWS)]
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                some = batch.slice(start, TILE_ROWS)
                tile = _Tile(some.column(0).to_numpy(), _matrix(some.column(1), width))
                for group in groups:
                    group.add(tile)
        for group in groups:
            held = [(int(q), -i, -d) for q, heap in zip(group.queries.ids, group.heaps) for d, i in heap]
            columns = list(zip(*held)) or [(), (), ()]
            arrays = [pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["query_id", "vec_id", "score"])

    return rows.select("id", "vector").mapInArrow(search, "query_id long, vec_id long, score double")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(embeddings, F.col("vec_id") % 100 == 0, k=10)
