"""Write token sequences in training order, as shards of records of equal size.

Every sequence gets a slot of its own, from 0 to their number less 1, by a
keyed permutation: a Feistel network over the next power of four, applied
again until it falls into the range. So the order is random, needs no sort key
in memory, and any slot can be computed again from the key. Each range of slots
is written as one file, ``shard=<number>/part-*``. Spark moves a file to its
place when its task has ended, so a repeated task leaves no half or double file.

A file begins with its records, all of the same size: slot ``s`` is in shard
``s // per_shard``, at byte ``(s % per_shard) * 2 * length``, where a reader that
stopped goes on. A record holds the token ids of (a part of) one document as
unsigned 16-bit numbers, little-endian, filled up with ``pad_id``. After the
records come, for each of them: 8 bytes for the document's id, 4 for the number
of its part, 4 for its ids without padding, and 1 that is 0 if the document has
no id. A line feed ends the file.

Null and empty texts have only the end token. Repeated rows are written each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.grams import mix
from tidewater.llm.tables import written
from tidewater.llm.tokens import encoder
from tidewater.session import fresh_path

ROUNDS = 6
BROADCAST_FILES = 100_000
TASK_BYTES = 16 << 20  # of the records that one task gathers into shards
NOTE_BYTES = 17  # after the records, for each of them


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 .. size - 1, the same for the same size and key."""
    half = np.uint64(max(1, ((max(size - 1, 1)).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    open_ = np.ones(len(out), bool)
    while open_.any():
        x = out[open_]
        left, right = x >> half, x & low
        for i in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + i + 1) * 0x9E3779B97F4A7C15 % 2**64)) & low)
        out[open_] = left << half | right
        open_ &= out >= size
    return out.astype(np.int64)


def records(docs: DataFrame, tokenizer: str, length: int, end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """(doc_id, piece, tokens, record): each text's ids and the end id in records of ``length`` ids."""

    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = [words.encode(x.as_py()) + end for x in part.column(1)]
                yield _records(part.column(0), texts, length, pad_id)
        words.forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, tokens int, record binary")


def _records(doc_ids: pa.Array, texts: list[bytes], length: int, pad_id: int) -> pa.RecordBatch:
    """The ids of some texts, laid out in one array in which each text begins a record."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    if ids.max() >= 1 << 16:
        raise ValueError("token ids don't fit in 16 bits")
    sizes = np.array([len(x) // 4 for x in texts])
    parts = -(-sizes // length)
    begins, total = np.cumsum(parts) - parts, int(parts.sum())
    whole = np.full(total * length, pad_id, "<u2")
    whole[np.arange(len(ids)) + np.repeat(begins * length - (np.cumsum(sizes) - sizes), sizes)] = ids
    doc = np.repeat(np.arange(len(texts)), parts)
    piece = np.arange(total) - begins[doc]
    offsets = pa.py_buffer((np.arange(total + 1) * 2 * length).astype(np.int32))
    record = pa.Array.from_buffers(pa.binary(), total, [None, offsets, pa.py_buffer(whole)])
    tokens = np.minimum(length, sizes[doc] - piece * length)
    return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(tokens.astype(np.int32)), record], ["doc_id", "piece", "tokens", "record"])


def training_order(docs: DataFrame, tokenizer: str, length: int = 512, per_shard: int = 8192, key: int = 1) -> DataFrame:
    """Write all documents to shard files in a new shared folder; one row per shard, see :func:`shard_files`."""
    folder = fresh_path(docs.sparkSession, "shards")
    write_shards(docs, folder, tokenizer, length, per_shard, key)
    return shard_files(docs.sparkSession, folder, length, per_shard)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, length: int = 512, per_shard: int = 8192, key: int = 1) -> None:
    """Write all documents to the new folder ``folder``, as records in the random order of ``key``."""
    stored = written(records(docs, tokenizer, length), "records").select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = written(stored.groupBy("file").count(), "files")
    size = files.agg(F.sum("count")).first()[0] or 0
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    if files.count() <= BROADCAST_FILES:
        starts = F.broadcast(starts)

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size, key))

    rows = stored.join(starts, "file").select(slot(F.col("start") + F.col("row")).alias("slot"), "doc_id", "piece", "tokens", "record")
    rows = rows.withColumn("shard", F.floor(F.col("slot") / per_shard))
    # shards have equal sizes and numbers without gaps, so no sample of the rows is needed to spread them
    tasks = max(1, min(-(-size // per_shard), -(-size * 2 * length // TASK_BYTES)))
    rows = rows.repartitionById(tasks, (F.col("shard") % tasks).cast("int")).sortWithinPartitions("slot")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            shards = batch.column(5).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if held and end > start and held[-1].column(5)[0] != batch.column(5)[start]:
                    yield _shard(held)
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
        if held:
            yield _shard(held)

    # text files hold the bytes as they are
    files = rows.mapInArrow(gather, "shard long, content binary").select("shard", F.col("content").cast("string"))
    files.write.partitionBy("shard").text(folder)


def _shard(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    """The content of one shard's file, but for the line feed."""
    table = pa.Table.from_batches(rows)
    notes = [table["doc_id"].fill_null(0), table["piece"], table["tokens"], table["doc_id"].is_valid().cast(pa.int8())]
    data = b"".join(table["record"].to_pylist() + [x.to_numpy().tobytes() for x in notes])
    return pa.RecordBatch.from_arrays([table["shard"].combine_chunks()[:1], pa.array([data], pa.binary())], ["shard", "content"])


def shard_files(spark: SparkSession, folder: str, length: int = 512, per_shard: int = 8192, first: int = 0) -> DataFrame:
    """The shards in ``folder`` from number ``first`` on: shard, first_slot, path, doc_ids, pieces, tokens and data.

    ``data`` holds the records of slots ``first_slot``, ``first_slot + 1`` ...
    one after the other, 2 * ``length`` bytes each. The arrays tell which part
    of which document is in each of them, and how many ids are not padding.
    Files of earlier shards are not opened.
    """
    files = spark.read.format("binaryFile").load(folder)
    if "shard" not in files.columns:  # there was nothing to write
        files = files.withColumn("shard", F.lit(None).cast("long"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, path, content in zip(*batch.columns, strict=True):
                content = content.as_buffer()
                size = content.size // (2 * length + NOTE_BYTES)
                at, notes = size * 2 * length, []
                for kind in ("<i8", "<i4", "<i4", "i1"):
                    notes.append(np.frombuffer(content, kind, size, at))
                    at += notes[-1].nbytes
                arrays = [pa.array(notes[0], mask=notes[3] == 0), pa.array(notes[1]), pa.array(notes[2])]
                lists = [pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), x) for x in arrays]
                data = pa.array([content[: size * 2 * length].to_pybytes()], pa.binary())
                numbers = [pa.array([x], pa.int64()) for x in (shard.as_py(), shard.as_py() * per_shard)]
                yield pa.RecordBatch.from_arrays([*numbers, pa.array([path.as_py()]), *lists, data], ["shard", "first_slot", "path", "doc_ids", "pieces", "tokens", "data"])

    rows = files.where(F.col("shard") >= first).select(F.col("shard").cast("long"), "path", "content")
    return rows.mapInArrow(parts, "shard long, first_slot long, path string, doc_ids array<long>, pieces array<int>, tokens array<int>, data binary")


def read_from(spark: SparkSession, folder: str, slot: int, length: int = 512, per_shard: int = 8192) -> DataFrame:
    """(slot, doc_id, piece, ids) from ``slot`` on; earlier shards are not read."""
    rows = shard_files(spark, folder, length, per_shard, slot // per_shard)
    rows = rows.select("first_slot", "data", F.posexplode(F.arrays_zip("doc_ids", "pieces", "tokens")).alias("i", "of"))
    at: Column = F.substring("data", F.col("i") * (2 * length) + 1, F.col("of.tokens") * 2)
    return rows.select((F.col("first_slot") + F.col("i")).alias("slot"), F.col("of.doc_ids").alias("doc_id"), F.col("of.pieces").alias("piece"), at.alias("ids")).where(F.col("slot") >= slot)
