"""Exact nearest neighbours by cosine, from products of 8-bit blocks.

Vectors are packed into blocks, each vector scaled to unit length and rounded to 8-bit numbers. The
product of a block of queries and a block of candidates approximates all their cosines, and the
rounding errors, known for each vector, bound how far off each one can be. Only pairs whose bound
reaches the k-th best certain one are computed again from the original vectors in double precision.
Each task keeps a heap of the k best per query over all the blocks that it sees; the heaps of the
tasks are merged at the end.

Query and candidate blocks meet in a grid: every candidate block is sent once per group of query
blocks, every query block once per group of candidate blocks, and no side is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.session import durable

BLOCK_ROWS = 2_048
#: Candidate blocks that share one copy of the queries.
GROUP_BLOCKS = 16


def pack_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Blocks of vectors of one length: ``length, ids, vectors``, the last two as packed numbers.

    Left out are vectors that are NULL, empty or zero, those with a NULL, infinite or NaN component,
    and rows without an id.
    """
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = source.where("id IS NOT NULL AND vector IS NOT NULL")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(length: int) -> pa.RecordBatch:
            rows = waiting.pop(length)
            ids, values = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows])
            return pa.RecordBatch.from_pylist([{"length": length, "ids": ids.tobytes(), "vectors": values.tobytes()}])

        for batch in batches:
            values = batch.column("vector")
            flat = values.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(values.value_lengths().to_numpy(zero_copy_only=False))
            for key, begin, end in zip(batch.column("id").to_pylist(), [0, *ends[:-1]], ends):
                vector = flat[begin:end]
                if np.isfinite(vector).all() and vector.any():
                    waiting.setdefault(len(vector), []).append((key, vector))
                    if len(waiting[len(vector)]) == BLOCK_ROWS:
                        yield block(len(vector))
        for length in list(waiting):
            yield block(length)

    return usable.mapInArrow(pack, "length long, ids binary, vectors binary")


class _Block:
    """An unpacked block with its vectors rounded to 8 bits and the errors of doing so."""

    def __init__(self, length: int, ids: bytes, vectors: bytes):
        self.ids, self.vectors = np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, length)
        largest = np.abs(self.vectors).max(axis=1, keepdims=True)
        scaled = self.vectors / largest  # so that no square overflows or vanishes
        self.norms = np.sqrt(np.einsum("ij,ij->i", scaled, scaled))
        self.units = scaled / self.norms[:, None]
        self.scale = np.abs(self.units).max(axis=1) / 127
        self.rounded = np.rint(self.units / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.units - self.rounded * self.scale[:, None], axis=1) + 1e-6


def best_pairs(queries: _Block, others: _Block, heaps: list[list], k: int, skip_self: bool) -> None:
    """Put each query's nearest vectors of a candidate block into its heap of ``(score, -id)``."""
    # Products of 8-bit numbers add up exactly in 32-bit floats for up to a thousand components.
    kind = np.float32 if queries.rounded.shape[1] <= 1_000 else np.float64
    tile = queries.rounded.astype(kind) @ others.rounded.astype(kind).T * queries.scale[:, None] * others.scale
    off = queries.error[:, None] + (1 + queries.error[:, None]) * others.error
    if skip_self:
        tile[queries.ids[:, None] == others.ids] = -np.inf
    certain = np.partition(tile - off, -k, axis=1)[:, -k] if tile.shape[1] > k else np.full(len(tile), -np.inf)
    held = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    rows, columns = np.nonzero((tile + off >= np.maximum(certain, held)[:, None]) & (tile > -np.inf))
    scores = np.einsum("ij,ij->i", queries.units[rows], others.units[columns])
    for row, score, key in zip(rows.tolist(), scores.tolist(), others.ids[columns].tolist()):
        if len(heaps[row]) < k:
            heapq.heappush(heaps[row], (score, -key))
        else:
            heapq.heappushpop(heaps[row], (score, -key))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", skip_self: bool = True) -> DataFrame:
    """The ``k`` vectors nearest to each query: ``query_id, rank, id, score``, ties to the smaller id.

    ``score`` is the cosine. With ``skip_self`` a query doesn't find rows with its own id. Only
    vectors of the query's length are compared; see :func:`pack_vectors` for those that take no
    part. A query that repeats in the table counts once; an empty side gives an empty result.
    """
    asked = durable(pack_vectors(queries.dropDuplicates([id_col]), id_col, vector_col).withColumn("q", F.monotonically_increasing_id()))
    blocks = durable(pack_vectors(vectors, id_col, vector_col))
    groups = max(1, blocks.count() // GROUP_BLOCKS)
    numbers = asked.groupBy("length").agg(F.collect_list("q").alias("qs"))
    left = asked.select("q", "length", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("g"))
    right = blocks.withColumn("g", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int")).join(numbers, "length").withColumn("q", F.explode("qs")).drop("qs", "length")
    pairs = left.join(right, ["q", "g"]).select("q", "length", "q_ids", "q_vectors", "ids", "vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[_Block, list]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                q, length, q_ids, q_vectors, ids, values = (c[i].as_py() for c in batch.columns)
                if q not in found:
                    block = _Block(length, q_ids, q_vectors)
                    found[q] = block, [[] for _ in block.ids]
                best_pairs(found[q][0], _Block(length, ids, values), found[q][1], k, skip_self)
        for block, heaps in found.values():
            rows = [(query, -other, score) for query, heap in zip(block.ids.tolist(), heaps) for score, other in heap]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = pairs.mapInArrow(search, "query_id long, id long, score double").withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
