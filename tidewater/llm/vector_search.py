"""Exact top-k search by inner product over vectors of whole numbers.

The search is a branch and bound over columns: a task holds vectors dimension
by dimension and adds up scores one block of dimensions at a time. What the
remaining dimensions can still add is at most the product of the two remaining
norms. A candidate whose score cannot reach the k-th best any more is dropped,
and later blocks only read the survivors.

Vectors are dealt to slices and queries to blocks, and every block meets every
slice in a task of its own. Memory depends on the sizes of a block and of an
Arrow batch, not on the table.

Rows without an id, and vectors that are null or hold a null or non-finite
component, take no part. A shorter vector counts as filled up with zeros. A
query never finds rows of its own id; an id that is listed several times
queries once, with its smallest vector. Other repeated rows are candidates
each. Scores must fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS_AT_ONCE = 16
SLICE_ROWS = 16_384
BLOCK_QUERIES = 256


def quantised(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 1024, keep: Sequence[str] = ()) -> DataFrame:
    """(vec_id, vector, kept columns): each component x as floor(scale * x), without vectors that can't be searched."""
    values = F.col(embedding).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (
        vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & sound)
        .select(F.col(vec_id).cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x * scale).cast("long")).alias("vector"), *keep)
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``vector`` (array of long). Returns query_id,
    rank (from 1), vec_id and score; equal scores rank by smaller vec_id.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    slices = max(1, -(-vectors.count() // SLICE_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(17)), F.lit(n)).cast("int")
    rows = queries.select(dealt(blocks).alias("block"), every(slices).alias("slice"), F.lit(0).alias("kind"), "vec_id", "vector").unionByName(
        vectors.select(every(blocks).alias("block"), dealt(slices).alias("slice"), F.lit(1).alias("kind"), "vec_id", "vector")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, _), found in _searched(batches, k):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = (
        rows.repartition(slices * blocks, "block", "slice")
        .sortWithinPartitions("block", "slice", "kind")
        .mapInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The best k per query of each (block, slice), whose rows come in one run with the queries first."""
    at, search = None, None
    for batch in batches:
        block, part, kind = (batch.column(i).to_numpy() for i in range(3))
        ids, vectors = batch.column(3).to_numpy(), batch.column(4)
        cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(part) != 0) | (np.diff(kind) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            if start == end:
                continue
            if at != (block[start], part[start]):
                if search is not None:
                    yield at, search.best()
                at, search = (block[start], part[start]), _Search(k)
            rows = _matrix(vectors.slice(start, end - start))
            (search.candidates if kind[start] else search.queries)(ids[start:end], rows)
    if search is not None:
        yield at, search.best()


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector, shorter vectors filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(int(lengths.max()), 1)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


class _Search:
    """Running top k of a block of queries over batches of candidates."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.ids = np.zeros(0, np.int64)
        self.vectors = np.zeros((0, 1), np.int64)
        self.found: list[tuple[np.ndarray, np.ndarray]] = []

    def queries(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        width = max(self.vectors.shape[1], vectors.shape[1])
        self.vectors = np.concatenate([_widened(self.vectors, width), _widened(vectors, width)])
        self.ids = np.concatenate([self.ids, ids])
        self.found += [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)

    def candidates(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        if not len(self.ids):
            return
        width = max(self.vectors.shape[1], vectors.shape[1])
        queries, vectors = _widened(self.vectors, width), _widened(vectors, width)
        largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * width
        kind = np.float64 if largest < 2**53 else np.int64  # doubles add such whole numbers exactly, and faster
        columns, queries = np.ascontiguousarray(vectors.T.astype(kind)), queries.astype(kind)
        blocks = [slice(i, i + DIMENSIONS_AT_ONCE) for i in range(0, width, DIMENSIONS_AT_ONCE)]
        rest = np.array([np.sqrt(np.square(columns[b.stop :].astype(float)).sum(0)) for b in blocks])
        own_rest = np.array([np.sqrt(np.square(queries[:, b.stop :].astype(float)).sum(1)) for b in blocks])
        first = queries[:, blocks[0]] @ columns[blocks[0]]
        for i, query in enumerate(queries):
            alive = np.flatnonzero(ids != self.ids[i])
            score = first[i, alive]
            for j in range(len(blocks)):
                if j:
                    score = score + query[blocks[j]] @ columns[blocks[j]][:, alive]
                if j < len(blocks) - 1:
                    more = rest[j, alive] * own_rest[j, i] * (1 + 1e-9) + 1
                    kept = score + more >= self._least(i, score - more)
                    alive, score = alive[kept], score[kept]
            self._add(i, ids[alive], score.astype(np.int64))

    def _least(self, i: int, sure: np.ndarray) -> float:
        """A score that the k-th best of query i reaches at least."""
        known = self.found[i][1]
        least = known[-1] if len(known) == self.k else -np.inf
        return max(least, np.partition(sure, -self.k)[-self.k]) if len(sure) >= self.k else least

    def _add(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.found[i][0], ids]), np.concatenate([self.found[i][1], scores])
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[i] = ids[best], scores[best]

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.found:
            return (np.zeros(0, np.int64),) * 3
        sizes = [len(x[0]) for x in self.found]
        return np.repeat(self.ids, sizes), np.concatenate([x[0] for x in self.found]), np.concatenate([x[1] for x in self.found])


def _widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
