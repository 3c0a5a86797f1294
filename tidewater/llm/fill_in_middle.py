"""Fill-in-the-middle training texts from seekable compressed documents.

A text is stored as zstandard frames that can be read one by one, each with
the number of lines and characters before it. To rearrange a text only the
frames that hold a cut are unpacked; all others move as they are. The result
is a list of frames again, so digests and exact restoring read one frame at a
time, and the frames joined are a valid zstandard file.

A unit is a line with its line feed. The prefix ends after one random number
of units and the middle after another; both depend only on the seed and the
document's id. The order is prefix, suffix, middle ("psm") or suffix, prefix,
middle ("spm"), each behind its mark. Empty texts, texts that hold a mark, and
those that the rate leaves out stay "plain". A null text counts as empty, a
null id as an empty one; rows with one id draw the same numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 16  # a frame ends with the unit that reaches this size
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

_FRAMES = "array<struct<units: long, chars: long, data: binary>>"


def framed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n, marked, frames) for every row: its units, whether it holds a mark, and frames with the units and characters before each."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            found = [_framed(x.as_py() or b"", pack) for x in batch.column(1)]
            yield _batch([batch.column(0), *zip(*found, strict=True)], ["doc_id", "n", "marked", "frames"], _FRAME_TYPES)

    return rows.mapInArrow(frames, f"doc_id {kind}, n long, marked boolean, frames {_FRAMES}")


def rearranged(frames: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) from :func:`framed` rows.

    ``rate`` percent of the texts are rearranged, ``spm_rate`` percent of them
    with the suffix first. ``output`` is a list of frames.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cuts = [x % (F.col("n") + 1) for x in draws[:2]]
    form: Column = F.when((F.col("n") == 0) | F.col("marked") | (draws[2] % 100 >= rate), "plain").when(draws[3] % 100 < spm_rate, "spm").otherwise("psm")
    rows = frames.select("doc_id", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"), "frames")
    kind = frames.schema["doc_id"].dataType.simpleString()

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        marks = {part: pack(mark) for part, mark in MARKS.items()}
        for batch in batches:
            found = [_arranged(*(x.as_py() for x in row), marks, pack) for row in zip(*batch.columns[2:], strict=True)]
            yield _batch([*batch.columns[:3], *zip(*found, strict=True)], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"], _OUTPUT_TYPES)

    return rows.mapInArrow(arrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def with_digests(texts: DataFrame) -> DataFrame:
    """Add output_sha256, and restored_sha256 of the original text as rebuilt from output and form."""

    @F.pandas_udf("output_sha256 string, restored_sha256 string")
    def digests(output, form):
        import pandas as pd

        rows = [(_sha256(o), _sha256(restored(o, f))) for o, f in zip(output, form, strict=True)]
        return pd.DataFrame(rows, columns=["output_sha256", "restored_sha256"])

    return texts.withColumn("_digests", digests("output", "form")).select(*texts.columns, "_digests.*")


def restored(output: Iterable[bytes], form: str) -> list[bytes]:
    """The frames of the original text in order, from a rearranged one."""
    if form == "plain":
        return list(output)
    parts: dict[str, list[bytes]] = {}
    names = {mark: part for part, mark in MARKS.items()}
    for frame in output:
        # marks have frames of their own, and no text that holds one is rearranged
        part = names.get(_text(frame)) if zstandard.frame_content_size(frame) == 3 else None
        now = parts.setdefault(part, []) if part else now
        if not part:
            now.append(frame)
    return parts["prefix"] + parts["middle"] + parts["suffix"]


def text_of(frames: Iterable[bytes]) -> str:
    """The whole text of a list of frames."""
    return b"".join(map(_text, frames)).decode()


_FRAME_TYPES = [None, pa.int64(), pa.bool_(), pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))]
_OUTPUT_TYPES = [None, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]


def _batch(columns: list, names: list[str], types: list[pa.DataType | None]) -> pa.RecordBatch:
    filled = columns if len(columns) == len(names) else [*columns, *[()] * (len(names) - len(columns))]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(filled, types, strict=True)], names)


def _text(frame: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(frame)


def _sha256(frames: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for frame in frames:
        digest.update(_text(frame))
    return digest.hexdigest()


def _units(text: bytes) -> int:
    return text.count(b"\n") + (text[-1:] not in (b"", b"\n"))


def _chars(text: bytes) -> int:
    return len(text.decode())


def _framed(text: bytes, pack) -> tuple[int, bool, list[dict]]:
    frames, start, units, chars = [], 0, 0, 0
    while start < len(text):
        end = text.find(b"\n", start + FRAME_BYTES - 1) + 1 or len(text)
        part = text[start:end]
        frames.append({"units": units, "chars": chars, "data": pack(part)})
        start, units, chars = end, units + _units(part), chars + _chars(part)
    return units, any(mark in text for mark in MARKS.values()), frames


def _arranged(form: str, first: int, second: int, frames: list[dict], marks: dict[str, bytes], pack) -> tuple[int | None, int | None, list[bytes]]:
    if form == "plain":
        return None, None, [x["data"] for x in frames]
    parts, ends = {part: [] for part in MARKS}, []
    names = iter(("prefix", "middle", "suffix"))
    part, cuts = next(names), [first, second]
    for i, frame in enumerate(frames):
        data, begin = frame["data"], 0
        stop = frames[i + 1]["units"] if i + 1 < len(frames) else None
        text = None
        while cuts and (stop is None or cuts[0] < stop):
            text = text if text is not None else _text(data)
            end = _after(text, cuts.pop(0) - frame["units"])
            if end > begin:
                parts[part].append(pack(text[begin:end]))
            ends.append(frame["chars"] + _chars(text[:end]))
            part, begin = next(names), end
        if text is None:
            parts[part].append(data)
        elif begin < len(text):
            parts[part].append(pack(text[begin:]))
    output = [x for name in ORDERS[form] for x in (marks[name], *parts[name])]
    return ends[0], ends[1] - ends[0], output


def _after(text: bytes, units: int) -> int:
    """Where the first ``units`` units end."""
    end = 0
    for _ in range(units):
        end = text.find(b"\n", end) + 1 or len(text)
    return end
