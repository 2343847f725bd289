"""Nearest neighbours of a set of query vectors among all vectors, by a block matrix join.

Vectors are rounded to 8-bit integers and packed into tiles.  A tile of queries times a tile of candidates gives
integer products, and with them distances whose error is bounded by what rounding took from either vector.  A
candidate whose smallest possible distance exceeds the k-th of the largest possible ones can't be among the k
nearest; those left are measured again on the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATES_PER_TILE = 4096
QUERIES_PER_TILE = 512
# Queries whose nearest rows a task keeps before it sends them on.
MAX_HEAPS = 100_000


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as whole numbers from -127 to 127, the scale of each, and the length of what rounding took away."""
    scale = np.maximum(np.abs(vectors).max(1, initial=0.0), 1e-300) / 127
    whole = np.rint(vectors / scale[:, None])
    return whole.astype(np.int8), scale, np.linalg.norm(vectors - whole * scale[:, None], axis=1)


def nearest_in_tile(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                    k: int) -> Iterator[tuple[int, int, float]]:
    """(query's position, id, distance) of each query's ``k`` nearest vectors in a tile, by distance and then id.

    The query's own row is left out.
    """
    (a, a_scale, a_lost), (b, b_scale, b_lost) = quantised(queries), quantised(vectors)
    # Products of 8-bit numbers add up exactly in 32-bit floats for up to a thousand components, else in 64-bit ones.
    kind = np.float32 if a.shape[1] <= 1000 else np.float64
    products = (a.astype(kind) @ b.astype(kind).T).astype(np.float64) * a_scale[:, None] * b_scale[None, :]
    own = (a.astype(np.float64) ** 2).sum(1) * a_scale**2
    other = (b.astype(np.float64) ** 2).sum(1) * b_scale**2
    about = np.sqrt(np.maximum(own[:, None] + other[None, :] - 2 * products, 0))
    # Besides rounding, the sum of squares itself is exact only to a few units in the last place.
    slack = a_lost[:, None] + b_lost[None, :] + 1e-7 * np.sqrt(own[:, None] + other[None, :])
    about[query_rows[:, None] == rows[None, :]] = np.inf
    most = about + slack
    limit = np.partition(most, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(queries), np.inf)
    for row, bound in enumerate(limit):
        left = np.flatnonzero((about[row] - slack[row] <= bound) & np.isfinite(about[row]))
        exact = np.sqrt(((vectors[left] - queries[row]) ** 2).sum(1))
        for at in np.lexsort((ids[left], exact))[:k]:
            yield row, int(ids[left[at]]), float(exact[at])


def _tiles(rows: DataFrame, size: int) -> DataFrame:
    """Pack (``_id``, ``_row``, ``_vector``) into rows of up to ``size`` of each, end to end, by vector length."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            for length in np.unique(lengths):
                same = batch.take(pa.array(np.flatnonzero(lengths == length)))
                for begin in range(0, len(same), size):
                    part = same.slice(begin, size)
                    packs = [part.column(0), part.column(1), part.column(2).flatten()]
                    columns = [pa.array([int(length)]), *(pa.array([x.to_numpy().tobytes()]) for x in packs)]
                    yield pa.RecordBatch.from_arrays(columns, ["length", "ids", "rows", "vectors"])

    return rows.select("_id", "_row", "_vector").mapInArrow(packed, "length long, ids binary, rows binary, vectors binary")


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(``_id``, ``_vector``) without rows whose id is null or whose vector is null, empty, zero or not finite.

    Rows that repeat both are taken once.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (
        table.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).cast("array<double>").alias("_vector"))
        .where(F.col("_id").isNotNull() & F.forall("_vector", finite) & F.exists("_vector", lambda x: x != 0))
        .distinct()
    )


def nearest(table: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            cells: int | None = None) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``) of the ``k`` nearest rows by Euclidean distance to each query.

    ``is_query`` is a condition on column ``_id`` that picks the queries out of the table; they are searched among
    all rows but their own.  Rows that repeat an id and its vector count as one; rows with one id and different
    vectors are candidates, and queries with ranks of their own, each.  Ties go to the smaller id.  Null, empty and zero vectors, and ones with null or
    non-finite components, take no part; vectors are compared with those of their own length.  Fewer than ``k``
    candidates give as many rows.  Needs a shared checkpoint folder.

    Candidate tiles are dealt to ``cells`` groups (by default as many as shuffle partitions) and each query tile
    is sent to every group once, so a task holds one tile of each at a time.
    """
    cells = cells or int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = usable_vectors(table, id_col, vector_col).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    candidates = _tiles(rows, CANDIDATES_PER_TILE).withColumn("cell", F.pmod(F.xxhash64("ids"), F.lit(cells)).cast("int"))
    queries = _tiles(rows.where(is_query), QUERIES_PER_TILE).select(
        "length", F.col("ids").alias("query_ids"), F.col("rows").alias("query_rows"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"),
    )

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[tuple[int, int], list[tuple[float, int]]] = {}  # of each query the nearest so far, farthest first
        for batch in batches:
            for *keys, queries, vectors in zip(*batch.columns):
                query_ids, own, ids, other = (np.frombuffer(x.as_buffer(), np.int64) for x in keys)
                a, b = (np.frombuffer(x.as_buffer()).reshape(len(n), -1) for x, n in ((queries, own), (vectors, other)))
                for at, found, score in nearest_in_tile(a, own, b, other, ids, k):
                    heap = heaps.setdefault((int(own[at]), int(query_ids[at])), [])
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (-score, -found))
                if len(heaps) > MAX_HEAPS:
                    yield _flushed(heaps)
                    heaps = {}
        if heaps:
            yield _flushed(heaps)

    pairs = candidates.join(queries, ["cell", "length"]).select("query_ids", "query_rows", "ids", "rows", "queries", "vectors")
    found = pairs.mapInArrow(matched, "query_row long, query_id long, score double, vec_id long")
    # A task sends k rows a query, so what meets here is k times the tasks.
    best = F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k)
    return (
        found.groupBy("query_row", "query_id").agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "near"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score")
    )


def _flushed(heaps: dict[tuple[int, int], list[tuple[float, int]]]) -> pa.RecordBatch:
    rows = [(*query, -score, -found) for query, heap in heaps.items() for score, found in heap]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["query_row", "query_id", "score", "vec_id"])
