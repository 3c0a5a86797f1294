"""Removal of passages that an earlier document holds too.

A byte goes if it lies in a run of ``least`` bytes that also starts in a
document with a smaller id. What repeats is judged on the texts as given, so
the result depends neither on the order of rows nor on how they are spread.

Equal windows of ``least`` bytes have equal keys: the least hash of the short
seeds in them. Neighbouring windows mostly share a key and travel as one
segment, and only segments whose key occurs in several documents travel at
all. Each task indexes the distinct segments of a range of keys by their
Burrows-Wheeler transform and finds the groups of positions with ``least``
bytes in common. A key that very many texts hold would gather in one task;
its segments are cut into single windows, which spread by their content.

Texts are packed into compressed blocks once. All later steps exchange a few
rows per block: keys, segments and, as answers, a bit for each window.

A null text counts as empty. A null id counts as the largest. Rows of one id
never take text from each other, and removal may cut a character, so the kept
text is binary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.grams import mix
from tidewater.llm.suffixes import common_starts
from tidewater.llm.tables import written

@dataclass(frozen=True)
class Sizes:
    """How the work is cut up; results don't depend on it."""

    block_bytes: int = 4 << 20
    slice_bytes: int = 1 << 16  # windows are keyed in slices of this size, to stay in the CPU cache
    run_windows: int = 256  # a longer run of windows with one key becomes several segments
    part_keys: int = 1 << 21
    index_bytes: int = 1 << 19  # segments are indexed in shelves of about this size, to stay in the CPU cache
    shelves: int = 32  # of a part
    common_blocks: int = 256  # a key that more blocks hold is common


NO_ID = np.iinfo(np.int64).max


def without_repeats(docs: DataFrame, least: int = 50, doc_id: str = "doc_id", text: str = "text", sizes: Sizes | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row: the text without what earlier documents hold."""
    sizes = sizes or Sizes()
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    blocks = rows.mapInArrow(lambda batches: _packed(batches, sizes.block_bytes), "ids binary, sizes binary, data binary, n_bytes long")
    blocks = written(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")
    parts = 1 + (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // (sizes.part_keys * max(1, _seed(least) // 2))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, least, sizes):
            yield _batch(block.keys(int(parts)), _KEYS)

    def shared(part: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_batch(_shared_keys(part, sizes.common_blocks), _ANSWER + [("n_shared", pa.int64())])])

    known = blocks.mapInArrow(keys, "block long, part int, keys binary, several binary")
    known = written(known.groupBy("part").applyInArrow(shared, "block long, part int, answer binary, n_shared long"), "keys")
    indexes = 1 + (known.agg(F.sum("n_shared")).first()[0] or 0) * 2 * least // (sizes.index_bytes * sizes.shelves)
    blocks = blocks.join(_by_block(known, "shared"), "block", "left")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, least, sizes):
            yield _batch(block.segments(int(indexes)).messages(), _SEGMENTS)

    def repeated(part: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_batch(_repeated_windows(part, least), _ANSWER)])

    found = blocks.mapInArrow(segments, "block long, part int, shelves binary, docs binary, sizes binary, data binary")
    found = written(found.groupBy("part").applyInArrow(repeated, "block long, part int, answer binary"), "windows")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, least, sizes):
            yield block.kept(block.segments(int(indexes)))

    result = blocks.join(_by_block(found, "repeated"), "block", "left")
    return result.mapInArrow(kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


_KEYS = [("block", pa.int64()), ("part", pa.int32()), ("keys", pa.binary()), ("several", pa.binary())]
_SEGMENTS = [("block", pa.int64()), ("part", pa.int32()), ("shelves", pa.binary()), ("docs", pa.binary()), ("sizes", pa.binary()), ("data", pa.binary())]
_ANSWER = [("block", pa.int64()), ("part", pa.int32()), ("answer", pa.binary())]


def _batch(rows: Iterable[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _by_block(answers: DataFrame, name: str) -> DataFrame:
    """One row per block with its answers in the order of the parts: a byte or less for each key or window."""
    return answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "answer")))["answer"].alias(name))


def _seed(least: int) -> int:
    """Bytes of the seeds that choose a window's key."""
    return max(1, least // 2)


def _packed(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Texts one after the other in compressed blocks, with the ids and sizes beside them."""
    ids, texts, size = [], [], 0

    def block() -> pa.RecordBatch:
        data = zstandard.ZstdCompressor(level=1).compress(b"".join(texts))
        row = np.array(ids, np.int64).tobytes(), np.array([len(x) for x in texts], np.int64).tobytes(), data, size
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["ids", "sizes", "data", "n_bytes"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).fill_null(NO_ID).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= block_bytes:
                yield block()
                ids, texts, size = [], [], 0
    if ids:
        yield block()


def _blocks(batches: Iterator[pa.RecordBatch], least: int, sizes: Sizes) -> Iterator[_Block]:
    for batch in batches:
        for i in range(len(batch)):
            yield _Block({name: batch.column(name)[i].as_py() for name in batch.schema.names}, least, sizes)


class _Block:
    """The documents of one block, and the runs of windows that share a key."""

    def __init__(self, row: dict, least: int, sizes: Sizes) -> None:
        self.row, self.least, self.sizes, self.number = row, least, sizes, row["block"]
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.ends = np.cumsum(np.frombuffer(row["sizes"], np.int64))
        self.text = zstandard.ZstdDecompressor().decompress(row["data"], max_output_size=int(self.ends[-1]) + 1)
        self.data = np.frombuffer(self.text, np.uint8)
        runs = [self._runs(a) for a in range(0, len(self.data) - least + 1, sizes.slice_bytes)]
        self.starts, self.counts, self.run_keys = (np.concatenate([np.zeros(0, t), *x]) for x, t in zip(list(zip(*runs, strict=True)) or [()] * 3, (np.int64, np.int64, np.uint64), strict=True))
        self.docs = self.ids[np.searchsorted(self.ends, self.starts, side="right")]

    def _runs(self, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows and key of each run that begins in a slice."""
        keys = _window_keys(self.data[first : first + self.sizes.slice_bytes + self.least - 1], self.least)
        doc = np.searchsorted(self.ends, first, side="right")
        stops = self.ends[doc : np.searchsorted(self.ends, first + len(keys)) + 1] - first
        whole = np.zeros(len(keys) + 1, np.int8)  # whether a window ends in its document
        np.add.at(whole, np.minimum(np.concatenate([[0], stops[:-1]]), len(keys)), 1)
        np.add.at(whole, np.clip(np.maximum(stops - self.least + 1, np.concatenate([[0], stops[:-1]])), 0, len(keys)), -1)
        whole = np.cumsum(whole[:-1], dtype=np.int8) > 0
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (whole[1:] != whole[:-1])
        new[:: self.sizes.run_windows] = True
        new[stops[stops < len(keys)]] = True
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(keys)))
        inside = whole[starts]
        return starts[inside] + first, counts[inside], mix(keys[starts[inside]])

    def keys(self, parts: int) -> Iterator[tuple]:
        """The distinct keys by part, and for each whether several documents of the block hold it."""
        order = np.lexsort((self.docs, self.run_keys))
        keys, docs = self.run_keys[order], self.docs[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        if not len(first):
            return
        several = np.append(docs[first[1:] - 1], docs[-1]) != docs[first]
        part = (keys[first] >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)
        for i, j in _ranges(part):
            yield self.number, int(part[i]), keys[first[i:j]].tobytes(), several[i:j].tobytes()

    def segments(self, parts: int) -> _Segments:
        """The segments whose key several documents hold."""
        state = np.frombuffer(b"".join(self.row["shared"] or []), np.uint8)
        state = state[np.unique(self.run_keys, return_inverse=True)[1]] if len(state) else np.zeros(len(self.starts), np.uint8)
        chosen = state > 0
        starts, counts, keys, docs, common = (x[chosen] for x in (self.starts, self.counts, self.run_keys, self.docs, state > 1))
        times = np.where(common, counts, 1)
        starts = np.repeat(starts - np.cumsum(times) + times, times) + np.arange(times.sum())
        return _Segments(self, starts, np.repeat(np.where(common, 1, counts), times), np.repeat(docs, times), np.repeat(keys, times), np.repeat(common, times), parts)

    def kept(self, segments: _Segments) -> pa.RecordBatch:
        """What is left of each document."""
        gone = np.zeros(len(self.data) + 1, np.int32)
        gone[segments.repeated(self.row["repeated"] or [])] = 1
        gone = np.cumsum(gone[:-1], dtype=np.int32)
        gone[self.least :] -= gone[: -self.least].copy()
        gone = gone > 0
        begins = np.concatenate([[0], self.ends[:-1]])
        new = gone.copy()
        new[1:] &= ~gone[:-1]
        edge = begins[begins < len(gone)]
        new[edge] = gone[edge]
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], self.ends])])
        sizes, removed = self.ends - begins, total(gone)
        offsets = np.concatenate([[0], np.cumsum(sizes - removed)]).astype(np.int32)
        text = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[~gone])])
        ids = pa.array(self.ids, mask=self.ids == NO_ID)
        return pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(removed), pa.array(total(new)), text], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


class _Segments:
    """Segments of a block; those with equal bytes are sent once, for the smallest id that holds them."""

    def __init__(self, block: _Block, starts: np.ndarray, counts: np.ndarray, docs: np.ndarray, keys: np.ndarray, common: np.ndarray, parts: int) -> None:
        self.block, self.starts, self.counts, self.docs = block, starts, counts, docs
        ends, text, found = starts + counts + block.least - 1, block.text, {}
        self.which = np.array([found.setdefault(text[a:b], len(found)) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], np.int64)
        self.texts = list(found)
        self.least_doc = np.full(len(found), NO_ID)
        np.minimum.at(self.least_doc, self.which, docs)
        shelves, part = parts * block.sizes.shelves, np.zeros(len(found), np.int64)
        part[self.which] = ((keys >> np.uint64(40)) * np.uint64(shelves) >> np.uint64(24)).astype(np.int64)
        spread = np.zeros(len(found), bool)
        spread[self.which] = common
        part[spread] = [zlib.crc32(self.texts[i]) % shelves for i in np.flatnonzero(spread)]
        self.order = np.argsort(part, kind="stable")
        self.part, self.shelf = np.divmod(part[self.order], block.sizes.shelves)

    def messages(self) -> Iterator[tuple]:
        """The distinct segments by part."""
        pack = zstandard.ZstdCompressor(level=1).compress
        for i, j in _ranges(self.part):
            some = self.order[i:j]
            texts = [self.texts[k] for k in some]
            yield self.block.number, int(self.part[i]), self.shelf[i:j].astype(np.int32).tobytes(), self.least_doc[some].tobytes(), np.array([len(x) for x in texts], np.int32).tobytes(), pack(b"".join(texts))

    def repeated(self, answers: list[bytes]) -> np.ndarray:
        """First bytes of all windows that a document with a smaller id holds, from the parts' answers."""
        counts = np.zeros(len(self.texts), np.int64)
        counts[self.which] = self.counts
        bits, at, done = [np.zeros(0, bool)], np.zeros(len(self.texts), np.int64), 0
        for (i, j), answer in zip(_ranges(self.part), answers, strict=True):
            some = counts[self.order[i:j]]
            at[self.order[i:j]] = done + np.cumsum(some) - some
            bits.append(np.unpackbits(np.frombuffer(answer, np.uint8), count=int(some.sum())).astype(bool))
            done += len(bits[-1])
        windows = _spread(self.starts, self.counts)
        gone = np.concatenate(bits)[_spread(at[self.which], self.counts)]
        return windows[gone | np.repeat(self.docs > self.least_doc[self.which], self.counts)]


def _ranges(part: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the runs of equal numbers."""
    cuts = (np.flatnonzero(np.diff(part)) + 1).tolist()
    return list(zip([0, *cuts], [*cuts, len(part)], strict=True)) if len(part) else []


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1 ... of each run."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _window_keys(data: np.ndarray, least: int) -> np.ndarray:
    """For each window of ``least`` bytes the least hash of its seeds."""
    seed = _seed(least)
    code = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    code ^= code >> np.uint64(32)
    length, hashes, done, n = 1, None, 0, len(data) - seed + 1
    while True:  # hashes of 1, 2, 4 ... bytes, joined to one of all bytes of a seed
        if seed & length:
            hashes = code[:n].copy() if hashes is None else hashes * np.uint64(0xD6E8FEB86659FD93) + code[done : done + n]
            done += length
        if done == seed:
            break
        code = code[:-length] * np.uint64(0xBF58476D1CE4E5B9) + code[length:]
        code ^= code >> np.uint64(29)
        length *= 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(29)
    width, covered = least - seed + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _shared_keys(part: pa.Table, common_blocks: int) -> Iterator[tuple]:
    """For each block's keys: 0 if one document holds them, 1 if several do, 2 if very many do."""
    keys = [np.frombuffer(x, np.uint64) for x in part["keys"].to_pylist()]
    several = np.frombuffer(b"".join(part["several"].to_pylist()), np.uint8)
    distinct, which, blocks = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    state = (blocks > 1).astype(np.uint8)
    state[which[several > 0]] = 1
    state[blocks > common_blocks] = 2
    state = state[which]
    ends = np.cumsum([len(x) for x in keys])
    for block, number, end, own in zip(part["block"].to_pylist(), part["part"].to_pylist(), ends, keys, strict=True):
        answer = state[end - len(own) : end]
        yield block, number, answer.tobytes(), int((answer > 0).sum())


def _repeated_windows(part: pa.Table, least: int) -> Iterator[tuple]:
    """For each block's segments a bit per window: whether a document with a smaller id than the segment's holds it."""
    joined = lambda name, kind: np.frombuffer(b"".join(part[name].to_pylist()), kind)
    shelves, docs, sizes = joined("shelves", np.int32), joined("docs", np.int64), joined("sizes", np.int32)
    unpack = zstandard.ZstdDecompressor().decompress
    text = b"".join([unpack(x) for x in part["data"].to_pylist()])
    ends = np.cumsum(sizes, dtype=np.int64)
    begins, at = ends - sizes, np.concatenate([[0], np.cumsum(sizes - least + 1, dtype=np.int64)])
    repeated = np.zeros(at[-1], bool)
    order = np.argsort(shelves, kind="stable")
    for i, j in _ranges(shelves[order]):
        some, found = order[i:j], {}
        which = np.array([found.setdefault(text[a:b], len(found)) for a, b in zip(begins[some].tolist(), ends[some].tolist(), strict=True)], np.int64)
        starts, counts, earliest = _earliest(found, which, docs[some], least)
        own = counts[which]
        repeated[_spread(at[some], own)] = earliest[_spread(starts[which], own)] < np.repeat(docs[some], own)
    done = at[np.cumsum([0, *[len(x) // 4 for x in part["sizes"].to_pylist()]])].tolist()
    for block, number, cut in zip(part["block"].to_pylist(), part["part"].to_pylist(), pairwise(done), strict=True):
        yield block, number, np.packbits(repeated[slice(*cut)]).tobytes()


def _earliest(found: dict[bytes, int], which: np.ndarray, ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window and number of windows of each segment, and by window the smallest id that holds it."""
    first_doc = np.full(len(found), NO_ID)
    np.minimum.at(first_doc, which, ids)
    sizes = np.array([len(x) for x in found], np.int64)
    starts, counts = np.cumsum(sizes) - sizes, sizes - least + 1
    order, begins = common_starts(np.frombuffer(b"".join(found), np.uint8), least)
    holder = np.full(len(order), NO_ID)  # positions that begin no window have the largest number
    holder[_spread(starts, counts)] = np.repeat(first_doc, counts)
    groups = np.flatnonzero(begins)
    earliest = np.empty(len(order), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(holder[order], groups), np.diff(np.append(groups, len(order))))
    return starts, counts, earliest
