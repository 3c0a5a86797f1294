"""Pack documents into sequences of a fixed number of tokens.

Only documents longer than a sequence are cut. Pieces of more than a third of
the capacity fit at most twice into a sequence, so these are matched first:
from the largest down, each takes the largest partner that still fits. Then
the smaller pieces fill the gaps, from the largest down, each in the tightest
gap that takes it. What fits nowhere opens new sequences.

Which lengths share a sequence depends only on how many pieces have each
length. So the plan is made from these counts, of which there are never more
than the capacity, and covers any number of pieces. Spark then numbers the
pieces of each length and looks up their places.

Null and empty texts have only the end token. Repeated rows and null ids are
packed like others. An empty table gives no sequences.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import numbered
from tidewater.llm.tokens import encoder

#: pieces ``first .. first + count - 1`` of this length go into consecutive sequences, ``each`` to one, from ``offset`` on
PLACE = ("length", "first", "count", "each", "sequence", "offset")


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids): each text's token ids and the end id, in pieces of ``capacity``.

    ``ids`` holds unsigned 32-bit numbers, little-endian.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = []
                part = batch.slice(first, 256)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = words.encode(text.as_py()) + end
                    for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                        rows.append((doc_id, n, at // 4, min(capacity, (len(ids) - at) // 4), ids[at : at + 4 * capacity]))
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
        words.forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Places (see :data:`PLACE`) for ``counts[length]`` pieces of each length."""
    left = {n: c for n, c in counts.items() if c}
    taken: dict[int, int] = defaultdict(int)
    places: list[tuple[int, ...]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, how many)
    free: list[int] = []  # the keys of gaps, sorted
    used = 0

    def put(length: int, sequences: int, each: int, first: int, offset: int, count: int | None = None) -> None:
        count = sequences * each if count is None else count
        places.append((length, taken[length], count, each, first, offset))
        taken[length] += count
        left[length] -= count

    def leave(gap: int, first: int, sequences: int) -> None:
        if gap and sequences:
            if not gaps[gap]:
                insort(free, gap)
            heapq.heappush(gaps[gap], (first, sequences))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        while (i := bisect_left(large, capacity - length + 1) - 1) >= 0 and not left[large[i]]:
            large.pop(i)
        partner = large[i] if i >= 0 else 0
        n = left[length] if not partner else left[length] // 2 if partner == length else min(left[length], left[partner])
        if partner == length and n == 0:  # one is left of a length that would pair with itself
            smaller = next((x for x in reversed(large[:i]) if left[x]), 0)
            partner, n = smaller, 1
        put(length, n, 1, used, 0)
        if partner:
            put(partner, n, 1, used, length)
        leave(capacity - length - partner, used, n)
        used += n
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            i = bisect_left(free, length)
            if i == len(free):
                each = capacity // length
                n = max(1, left[length] // each)
                leave(capacity, used, n)
                used += n
                continue
            gap = free[i]
            first, n = heapq.heappop(gaps[gap])
            if not gaps[gap]:
                free.pop(i)
            each = min(gap // length, left[length])
            full = min(n, left[length] // each)
            put(length, full, each, first, capacity - gap)
            leave(gap - each * length, first, full)
            leave(gap, first + full, n - full)
    return places


def packed(rows: DataFrame, capacity: int = 4096) -> DataFrame:
    """``rows`` with sequence_id and offset; ``length`` must be from 1 to ``capacity``.

    ``rows`` must be a stored table with doc_id, piece and length, as it is read more than once.
    """
    counts = {r.length: r["count"] for r in rows.groupBy("length").count().collect()}
    places = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, len(PLACE))
    keys = places[:, 0] << 48 | places[:, 1]
    ranked = numbered(rows, "_rank", ["doc_id", "piece"], within="length")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        at = places[np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - at[:, 1]
        return pd.DataFrame({"sequence_id": at[:, 4] + nth // at[:, 3], "offset": at[:, 5] + nth % at[:, 3] * at[:, 0]})

    return ranked.withColumn("_place", place(F.col("length").cast("long"), F.col("_rank"))).select(
        *rows.columns, F.col("_place.sequence_id").alias("sequence_id"), F.col("_place.offset").alias("offset")
    )
