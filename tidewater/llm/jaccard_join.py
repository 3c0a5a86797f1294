"""Link documents whose sets of word n-grams have a high Jaccard similarity.

The global order of n-grams is the order of their hashes, and it is cut into
fragments, which are worked on separately:

1. Each fragment counts how many of a document's n-grams other documents have
   too. The sums per document rule out all that share too little with the rest
   of the corpus, which is most of them.
2. The sets of the remaining documents are cut into more fragments than two
   similar sets can differ in. So similar sets have equal fragments, and only
   documents with an equal fragment become candidates.
3. Partial overlaps of candidates are counted by fragment and summed per pair.

Equal sets count as one. In a group with an equal fragment, all are compared
with the document that shares most of its set; what this links needs no further comparison. Pairs
from different components that still could be similar follow. So groups of
thousands of near copies don't give all their pairs, and no link is lost.

Texts with fewer words than an n-gram are one n-gram as a whole. Null and empty
texts have no n-grams and no links. Rows with equal ids are one document, with
the larger set's size. Rows without an id are returned, without a component.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.grams import mix, shingles, word_hashes
from tidewater.llm.tables import written

FRAGMENT_BYTES = 16 << 20  # text per fragment of the first step, about
BROADCAST_ROWS = 2_000_000
SKETCH_WORDS = 8  # of 64 bits
PARTS = 4  # fragments in which candidates are compared
_LOW = np.uint64(0xFFFFFFFF)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents link when 100 * shared n-grams >= ``percent`` * all n-grams of
    both. ``component_id`` is the smallest id that links reach.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where("doc_id is not null")
    sizes = written(shared_counts(known, words), "sizes")
    alive = sizes.where(F.col("least") * percent <= F.col("shared") * 100).select("doc_id", "shared")
    if alive.count() <= BROADCAST_ROWS:
        alive = F.broadcast(alive)
    sets = written(gram_sets(known.join(alive, "doc_id"), words).where("size > 0").withColumn("row", F.monotonically_increasing_id()), "sets")
    first = sets.groupBy("node").agg(F.min("row").alias("row")).select("row")
    if sets.count() <= BROADCAST_ROWS:
        first = F.broadcast(first)
    nodes = written(sets.join(first, "row"), "nodes")
    # a document with several texts ties their groups together
    several = sets.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("most")).where("a < most").select("doc_id", "a")
    own = sets.select("doc_id", F.col("node").alias("b")).join(several, "doc_id").select("a", "b")
    parts = components(linked(nodes, percent).unionByName(own)).withColumnsRenamed({"id": "node", "component_id": "part"})
    members = sets.select("doc_id", "node").join(parts, "node", "left").select("doc_id", F.coalesce("part", "node").alias("part"))
    smallest = members.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    found = members.join(smallest, "part").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    result = sizes.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return result.unionByName(_without_id(texts, words))


def _without_id(texts: DataFrame, words: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(s) for _, s in _sets(batch.column(1), words)]
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays([none, pa.array(sizes, pa.int64()), none], ["doc_id", "n_shingles", "component_id"])

    return texts.where("doc_id is null").mapInArrow(count, "doc_id long, n_shingles long, component_id long")


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    for first, hashes, bounds in word_hashes(texts):
        for i in range(len(bounds) - 1):
            yield first + i, shingles(hashes[bounds[i] : bounds[i + 1]], words)


def shared_counts(texts: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, least, shared): the size of each document's set, and how much of it other rows have too.

    Of a document with several texts, ``n_shingles`` is the largest size and ``least`` the smallest above 0;
    ``shared`` is their sum. It may be too large by hash collisions, but never too small.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(1, -(-size // FRAGMENT_BYTES))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, hashes, bounds in word_hashes(batch.column(1)):
                sets = [shingles(hashes[a:b], words) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield _cut_slice(ids[first : first + len(sets)], sets, fragments)

    def count(group: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind)
        docs, own, known = read("docs", np.int64), read("own", np.uint32), read("known", np.uint32)
        grams = read("grams", np.uint32)
        values, counts = np.unique(np.concatenate([grams, read("witnesses", np.uint32)]), return_counts=True)
        common = np.concatenate([[0], np.cumsum(np.isin(grams, values[counts > 1]))])
        ends = np.cumsum(own, dtype=np.int64)
        shared = common[ends] - common[ends - own] + known
        bounds = np.cumsum([0, *(len(x) // 8 for x in group["docs"].to_pylist())])
        found = [(docs[a:b][shared[a:b] > 0].tobytes(), shared[a:b][shared[a:b] > 0].astype(np.int64).tobytes()) for a, b in pairwise(bounds)]
        docs, shared = (pa.array(x, pa.binary()) for x in zip(*found, strict=True))
        return pa.table([group["slice"], docs, shared, group["all_docs"], group["sizes"]], ["slice", "docs", "shared", "all_docs", "sizes"])

    def total(group: pa.Table) -> pa.Table:
        docs, shared, all_docs, sizes = (np.frombuffer(b"".join(group[c].to_pylist()), np.int64) for c in ("docs", "shared", "all_docs", "sizes"))
        some, which = np.unique(docs, return_inverse=True)
        sums = np.zeros(len(some), np.int64)
        np.add.at(sums, which, shared)
        none = lambda x: np.zeros(len(x), np.int64)
        columns = [np.concatenate(x) for x in ([some, all_docs], [none(some), sizes], [sums, none(all_docs)])]
        return pa.table(columns, ["doc_id", "n_shingles", "shared"])

    # fragments answer in one row per slice of documents, so that rows don't grow as documents times fragments
    rows = texts.mapInArrow(cut, "slice long, fragment int, docs binary, own binary, known binary, grams binary, witnesses binary, all_docs binary, sizes binary")
    counts = rows.groupBy("fragment").applyInArrow(count, "slice long, docs binary, shared binary, all_docs binary, sizes binary")
    counts = counts.groupBy("slice").applyInArrow(total, "doc_id long, n_shingles long, shared long")
    least = F.min(F.when(F.col("n_shingles") > 0, F.col("n_shingles"))).alias("least")
    return counts.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), least, F.sum("shared").alias("shared"))


def _cut_slice(ids: np.ndarray, sets: list[np.ndarray], fragments: int) -> pa.RecordBatch:
    """The n-grams of some documents by fragment.

    What several of these documents have is counted here; of it only one
    witness goes on, so a passage that everyone has doesn't fill a fragment.
    """
    lengths = np.array([len(s) for s in sets])
    grams, doc = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(grams, kind="stable")
    grams, doc = grams[order], doc[order]
    again = np.concatenate([[False], grams[1:] == grams[:-1]])
    common = again | np.append(again[1:], False)
    fragment = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
    bounds = np.searchsorted(fragment, np.arange(fragments + 1))
    low = (mix(grams) & _LOW).astype(np.uint32)
    rows = []
    for f in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[f], bounds[f + 1])
        d, c, g = doc[part], common[part], low[part]
        own, known = np.bincount(d[~c], minlength=len(sets)), np.bincount(d[c], minlength=len(sets))
        here = np.flatnonzero(own + known)
        single = np.argsort(d[~c], kind="stable")
        rows.append((f, ids[here].tobytes(), own[here].astype(np.uint32).tobytes(), known[here].astype(np.uint32).tobytes(), g[~c][single].tobytes(), g[c & ~again[part]].tobytes(), b"", b""))
    rows.append((int(ids[0] % fragments), *[b""] * 5, ids.astype(np.int64).tobytes(), lengths.astype(np.int64).tobytes()))
    own_slice = int(mix(ids.astype(np.uint64)).sum().view(np.int64))  # the same if the task runs again
    names = ["slice", "fragment", "docs", "own", "known", "grams", "witnesses", "all_docs", "sizes"]
    columns = [pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*rows, strict=True))]
    return pa.RecordBatch.from_arrays([pa.array([own_slice] * len(rows), pa.int64()), *columns], names)


def gram_sets(texts: DataFrame, words: int) -> DataFrame:
    """(doc_id, shared, node, size, grams, sketch): sorted n-gram hashes; equal sets have equal ``node``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                sets = [s for _, s in _sets(part.column(1), words)]
                node = np.array([mix(mix(s) + np.uint64(len(s))).sum() for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(node), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array([_sketch(s) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "shared", "node", "size", "grams", "sketch"],
                )

    return texts.select("doc_id", "text", "shared").mapInArrow(build, "doc_id long, shared long, node long, size long, grams array<long>, sketch array<long>")


def _sketch(grams: np.ndarray) -> np.ndarray:
    """Bits that each n-gram flips one of: two sketches differ in no more bits than their sets in n-grams."""
    bits = np.bincount((mix(grams) >> np.uint64(20)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


@lru_cache(maxsize=8)
def size_classes(percent: int, largest: int) -> list[int]:
    """Smallest sizes of classes; similar sets are in the same class or in neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * 100 // percent)))
    return starts


def fragment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set, of which any similar set has one at least.

    In a class, similar sets differ in ``most`` n-grams at most. Of ``most +
    spare + 1`` fragments, ``spare + 1`` are equal then. Fragments with few
    n-grams say little, so each set leaves out its ``spare`` smallest, ties by
    position. Equal fragments have the same order in both sets, so neither set
    leaves out the last of them.
    """
    starts = size_classes(percent, 1 << max(12, len(grams).bit_length() + 1))
    own = bisect_right(starts, len(grams)) - 1
    out = []
    for k in (own, own + 1):
        most = 2 * (starts[k + 1] - 1) * (100 - percent) // (100 + percent)
        spare = 1 + most // 4
        number = most + spare + 1
        fragment = ((grams >> np.uint64(32)) * np.uint64(number) >> np.uint64(32)).astype(np.int64)
        bounds = np.searchsorted(fragment, np.arange(number + 1))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
        keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + mix(np.arange(number, dtype=np.uint64) + np.uint64(k << 32)))
        out.append(keys[np.argsort(np.diff(bounds), kind="stable")[spare:]])
    return np.concatenate(out)


def linked(nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between different sets that connect all that similar pairs connect."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            for first in range(0, len(batch), 256):
                part = lists.slice(first, 256)
                keys = [fragment_keys(np.asarray(x.values).view(np.uint64), percent) for x in part]
                rows = np.repeat(np.arange(first, first + len(part)), [len(x) for x in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), *(batch.column(i).take(pa.array(rows)) for i in range(3))], ["key", "node", "size", "shared"])

    keys = written(nodes.select("node", "size", "shared", "grams").mapInArrow(cut, "key long, node long, size long, shared long"), "keys")
    could = lambda a, b: (100 + percent) * F.least(F.col(f"{a}.shared"), F.col(f"{b}.shared"), F.col(f"{a}.size"), F.col(f"{b}.size")) >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))

    # the document that shares most of its set is nearest to the others of its group
    centre = F.max(F.struct("shared", "size", "node")).alias("centre")
    groups = keys.groupBy("key").agg(centre, F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    groups = groups.select("key", "centre.*").alias("a")
    tested = keys.alias("b").join(groups, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") != F.col("b.node")) & could("a", "b"))
    tested = tested.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
    sketches = lambda name: nodes.select(F.col("node").alias(name), F.struct("size", "sketch").alias(f"{name}_of"))
    tested = tested.join(sketches("a"), "a").join(sketches("b"), "b").where(_near(F.col("a_of"), F.col("b_of"), percent))
    tested = written(tested.select("a", "b"), "pairs")
    links = written(similar(tested, nodes, percent), "similar")

    parts = components(links).withColumnsRenamed({"id": "node", "component_id": "part"})
    rows = keys.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    open_ = rows.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most").select("key")
    rows = written(rows.join(open_, "key").join(nodes.select("node", "sketch"), "node"), "open")
    near = _near(F.struct("a.size", "a.sketch"), F.struct("b.size", "b.sketch"), percent)
    across = (F.col("a.key") == F.col("b.key")) & (F.col("a.part") != F.col("b.part")) & (F.col("a.node") < F.col("b.node")) & could("a", "b") & near
    pairs = rows.alias("a").join(rows.alias("b"), across).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    pairs = written(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
    return links.unionByName(similar(pairs, nodes, percent))


def _near(a: Column, b: Column, percent: int) -> Column:
    """Whether the sketches of two sets leave room for their being similar."""
    apart = sum((F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (a["size"] + b["size"])


def similar(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that are similar, by overlaps counted in each fragment and summed."""
    within = lambda p: F.filter("grams", lambda g: F.shiftrightunsigned(g, 64 - (PARTS - 1).bit_length()) == p)
    parts = nodes.select("node", "size", F.explode(F.array(*(F.struct(F.lit(p).alias("part"), within(p).alias("grams")) for p in range(PARTS)))).alias("x")).select("node", "size", "x.*")
    side = lambda name: parts.withColumnsRenamed({"node": name, "size": f"{name}_size", "grams": f"{name}_grams"})
    both = pairs.join(side("a"), "a").join(side("b"), ["b", "part"])
    overlap = F.sum(F.size(F.array_intersect("a_grams", "b_grams"))).alias("overlap")
    sums = both.groupBy("a", "b", "a_size", "b_size").agg(overlap)
    return sums.where((100 + percent) * F.col("overlap") >= percent * (F.col("a_size") + F.col("b_size"))).select("a", "b")
