"""Passages that earlier documents hold too, against plain versions."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tidewater.llm import substring_dedup, suffixes


def common_prefix(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def test_groups_of_suffixes_match_sorted_suffixes():
    rng = np.random.default_rng(1)
    for text in (b"", b"a", b"aaaaaaa", b"banana\x00\x00banana", b"\xff\x00" * 20, rng.integers(97, 99, 300, np.uint8).tobytes(), rng.integers(0, 256, 50, np.uint8).tobytes() * 4):
        wanted = sorted(range(len(text) + 1), key=lambda i: text[i:])
        for least in (1, 2, 5, 20):
            order, begins = suffixes.common_starts(np.frombuffer(text, np.uint8), least)
            assert order.tolist() == wanted
            assert begins.tolist() == [True] + [common_prefix(text[a:], text[b:]) < least for a, b in zip(wanted, wanted[1:], strict=False)]


def test_sorting_gives_the_first_groups():
    text = np.random.default_rng(2).integers(97, 123, 4000, np.uint8).tobytes() * 2
    order, begins, shared = suffixes.suffix_order(np.frombuffer(text, np.uint8), 50)
    assert shared > 25  # fewer than half of the rounds remain
    assert begins.tolist() == [True] + [common_prefix(text[a:], text[b:]) < shared for a, b in pairwise(order.tolist())]


def test_a_part_is_indexed_once_however_many_blocks_send_to_it(monkeypatch):
    # made-up segments: 300 blocks send one each to the same shelf
    calls = []
    plain_starts = suffixes.common_starts
    monkeypatch.setattr(substring_dedup, "common_starts", lambda text, least: calls.append(len(text)) or plain_starts(text, least))
    numbers = lambda n, kind: np.array([n], kind).tobytes()
    rows = [(i, 0, numbers(7, np.int32), numbers(i, np.int64), numbers(60, np.int32), zstandard.compress(b"ab" * 30)) for i in range(300)]
    part = pa.Table.from_batches([substring_dedup._batch(rows, substring_dedup._SEGMENTS)])
    answers = list(substring_dedup._repeated_windows(part, 50))
    assert calls == [60]
    assert [np.unpackbits(np.frombuffer(a, np.uint8), count=11).all() for _, _, a in answers] == [False] + [True] * 299


def plain(rows, least):
    """(id, text length, removed bytes, spans, kept) by looking every run of bytes up."""
    rows = [(i if i is not None else substring_dedup.NO_ID, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in rows:
        for p in range(len(t) - least + 1):
            run = t[p : p + least]
            first[run] = min(i, first.get(run, i))
    out = []
    for i, t in rows:
        gone = [False] * len(t)
        for p in range(len(t) - least + 1):
            if first[t[p : p + least]] < i:
                gone[p : p + least] = [True] * least
        spans = sum(g and (p == 0 or not gone[p - 1]) for p, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone, strict=True) if not g)))
    return sorted(out)


def made_up_texts(rng):
    """Made-up documents: passages shared at odd places, near copies, long runs of one letter, and odd rows."""
    word = lambda: "".join(map(chr, rng.integers(97, 123, rng.integers(1, 9))))
    passages = [" ".join(word() for _ in range(n)) for n in (8, 11, 15, 40, 300)] + ["é漢字 " * 30, "a" * 700, "ab" * 300]
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 51, "x" * 51]
    for _ in range(120):
        parts = [" ".join(word() for _ in range(rng.integers(0, 30))) for _ in range(3)]
        some = [passages[i] for i in rng.integers(0, len(passages), 2)]
        texts.append(parts[0] + some[0][rng.integers(0, 9) :] + parts[1] + some[1] + parts[2])
    texts += [t[:200] + "!" + t[201:] for t in texts[20:40]] + texts[30:35]
    return texts


def test_removed_bytes_match_plain_version(spark):
    rng = np.random.default_rng(5)
    texts = made_up_texts(rng)
    ids = rng.permutation(len(texts)).tolist()
    rows = [(None if i == 3 else i // 2 * 2 if i < 20 else i, t, 1, "k") for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int, block string").repartition(5)
    small = substring_dedup.Sizes(block_bytes=3000, slice_bytes=700, run_windows=5, part_keys=40, index_bytes=1000, shelves=3, common_blocks=3)
    for least, sizes in ((50, None), (50, small), (7, small)):
        found = substring_dedup.without_repeats(docs, least, sizes=sizes).collect()
        assert sorted((substring_dedup.NO_ID if r.doc_id is None else r.doc_id, *r[1:4], bytes(r.kept)) for r in found) == plain([r[:2] for r in rows], least)


def test_no_rows_and_no_text(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert substring_dedup.without_repeats(docs.limit(0)).count() == 0
    assert sorted(tuple(r) for r in substring_dedup.without_repeats(docs).collect()) == [(1, 0, 0, 0, b""), (2, 0, 0, 0, b"")]
