"""Hard negatives for contrastive training: near rows of other labels, by shared candidate lists.

For each anchor the search finds its positives, the best rows of its own
label, and for each positive the best rows of other labels whose score lies
between two shares of the positive's. Results are exact.

Anchors that point the same way form a cluster. A candidate's angle to the
cluster's centre, less the widest angle of a member, bounds its score with
every member. Each task sorts its candidates by this bound once per cluster,
and every member walks the list from the top until no later candidate can
change its result.

Anchors are dealt to blocks and candidates to slices, and every block meets
every slice in a task of its own, so memory depends on the sizes of both and
not on the table or on how many rows a label has.

Rows without an id or label, and vectors that can't be searched, take no
part. A shorter vector counts as filled up with zeros. Equal scores rank by
smaller id. A row is never its own anchor's positive or negative. An anchor id
that is listed several times searches once, with its smallest label and
vector; other repeated rows are candidates each. An anchor without positives
has no negatives. Scores must fit in 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import written

SLICE_ROWS = 8192
BLOCK_ANCHORS = 2048
CLUSTER_ANCHORS = 32
STEP_ROWS = 512
_FOUND = "anchor_id long, wanted int, vec_id long, score long"


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Both tables have ``vec_id``, ``label`` and ``vector`` (array of long).
    Negatives score from ``low`` to ``high`` percent of their positive.
    """
    vectors = vectors.select("vec_id", "label", "vector").dropna()
    anchors = anchors.select("vec_id", "label", "vector").dropna()
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select("vec_id", "x.*")
    best = written(_best(vectors, anchors.withColumn("positives", F.array(F.lit(0).cast("long"))), positives, None), "positives")
    own = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score")))["score"].alias("positives"))
    found = _best(vectors, anchors.join(own, "vec_id"), negatives, (low, high))
    pairs = best.select("anchor_id", (F.col("rank") - 1).alias("wanted"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "wanted"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _best(vectors: DataFrame, anchors: DataFrame, k: int, shares: tuple[int, int] | None) -> DataFrame:
    """The best ``k`` candidates for each of an anchor's positives: (anchor_id, wanted, vec_id, score, rank).

    With ``shares`` candidates have other labels and scores within these
    percentages of the positive's, else they have the anchor's label.
    """
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    slices = max(1, -(-vectors.count() // SLICE_ROWS))

    def dealt(rows: DataFrame, name: str, n: int, other: str, m: int) -> DataFrame:
        own: Column = F.pmod(F.xxhash64("vec_id", F.lit(23)), F.lit(n)).cast("int")
        cells = rows.select("*", own.alias(name), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))
        return cells.toDF(*cells.columns).groupBy("block", "slice")  # columns of their own, as anchors mostly come from the vectors

    def search(block: pa.Table, part: pa.Table) -> pa.Table:
        return pa.table(dict(zip(["anchor_id", "wanted", "vec_id", "score"], _searched(block, part, k, shares), strict=True)))

    cells = dealt(anchors, "block", blocks, "slice", slices).cogroup(dealt(vectors, "slice", slices, "block", blocks))
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    return cells.applyInArrow(search, _FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _searched(block: pa.Table, part: pa.Table, k: int, shares: tuple[int, int] | None) -> tuple[np.ndarray, ...]:
    """The best of one slice for the anchors of one block."""
    none = tuple(np.zeros(0, t) for t in (np.int64, np.int32, np.int64, np.int64))
    if not len(block) or not len(part):
        return none
    own, rows = _matrix(block["vector"]), _matrix(part["vector"])
    width = max(own.shape[1], rows.shape[1])
    own, rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (own, rows))
    exact = float(np.abs(own).max()) * float(np.abs(rows).max()) * width < 2**53  # doubles add such whole numbers exactly, and faster
    own, rows = (x.astype(float) if exact else x for x in (own, rows))
    candidates = part["vec_id"].to_numpy(), part["label"].to_numpy(), rows
    ids, labels, positives = block["vec_id"].to_numpy(), block["label"].to_numpy(), block["positives"].to_pylist()
    found = [
        x
        for members in _clusters(own)
        for x in _walk(ids[members], labels[members], own[members], [positives[i] for i in members], candidates, k, shares)
    ]
    return tuple(np.concatenate(x) for x in zip(none, *found, strict=True))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row per vector, shorter vectors filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(int(lengths.max()), 1)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; a vector of zeros keeps its zeros."""
    vectors = vectors.astype(float)
    length = np.sqrt(np.square(vectors).sum(1))
    return vectors / np.maximum(length, 1e-300)[:, None], length


def _clusters(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows that point the same way, by a few rounds of nearest centres."""
    units, _ = _directions(vectors)
    centres = units[:: CLUSTER_ANCHORS].copy()
    for _ in range(5):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = _directions(sums)[0]
    order = np.argsort(nearest, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1)


def _walk(
    ids: np.ndarray,
    labels: np.ndarray,
    anchors: np.ndarray,
    positives: list[list[int]],
    candidates: tuple[np.ndarray, np.ndarray, np.ndarray],
    k: int,
    shares: tuple[int, int] | None,
) -> list[tuple[np.ndarray, ...]]:
    """Members of a cluster walk the candidates in the order of their upper bounds."""
    vec_ids, vec_labels, rows = candidates
    units, lengths = _directions(anchors)
    centre = _directions(units.sum(0, keepdims=True))[0][0]
    directions, norms = _directions(rows)
    widest = np.arccos(np.clip(units @ centre, -1, 1)).max()
    angle = np.arccos(np.clip(directions @ centre, -1, 1)) - widest
    bounds = norms * np.cos(np.maximum(angle, 0)) * (1 + 1e-6) + norms * 1e-6
    order = np.argsort(-bounds)
    bounds, vec_ids, vec_labels, rows = bounds[order], vec_ids[order], vec_labels[order], rows[order]
    owner = np.repeat(np.arange(len(ids)), [len(x) for x in positives])
    wanted = np.concatenate([np.arange(len(x), dtype=np.int32) for x in positives])
    low, high = shares or (0, 0)
    goals = [x for own in positives for x in own]
    least, most = (np.array(x, np.int64) for x in ([-(-low * x // 100) for x in goals], [high * x // 100 for x in goals]))
    if not shares:
        least[:], most[:] = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(owner)
    walking = np.arange(len(owner))
    for first in range(0, len(rows), STEP_ROWS):
        walking = walking[bounds[first] * lengths[owner[walking]] + 1 >= least[walking]]
        if not len(walking):
            break
        step = slice(first, first + STEP_ROWS)
        active, place = np.unique(owner[walking], return_inverse=True)
        score = (anchors[active] @ rows[step].T).astype(np.int64)
        same = vec_labels[step] == labels[active][:, None]
        fits = ((~same if shares else same) & (vec_ids[step] != ids[active][:, None]))[place]
        score = score[place]
        fits &= (score >= least[walking][:, None]) & (score <= most[walking][:, None])
        for i in np.flatnonzero(fits.any(1)):
            member, new = walking[i], np.flatnonzero(fits[i])
            both = np.concatenate([best[member][0], vec_ids[step][new]]), np.concatenate([best[member][1], score[i, new]])
            top = np.lexsort((both[0], -both[1]))[:k]
            best[member] = both[0][top], both[1][top]
            if len(top) == k:
                least[member] = best[member][1][-1]
    return [(np.full(len(x), ids[owner[i]]), np.full(len(x), wanted[i], np.int32), x, s) for i, (x, s) in enumerate(best)]
