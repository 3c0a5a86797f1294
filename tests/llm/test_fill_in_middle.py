"""Rearranged texts against a plain version, and back."""

import hashlib
import re

import numpy as np
import pytest

from tidewater.llm import fill_in_middle


def plain(doc_id, text, rate=100, spm_rate=50, seed=7):
    """Everything about one rearranged text from its units as a list."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < spm_rate else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if h[3] % 100 < spm_rate else "psm", len(prefix), len(middle), out


def made_up_texts():
    """Made-up texts: odd line ends, marks inside, characters of several bytes, and some of many frames."""
    rng = np.random.default_rng(8)
    texts = [None, "", "\n", "\n\n\n", "one", "one\n", "a\r\nb", "x<P>y\nz\n", "<S", "<\n<S\nS>\n", "<S>", "é\n漢字\n" * 5, "\x00\n\x00", "w" * 200_000, "abc\n" * 60_000]
    texts += ["\n".join("word é " * rng.integers(0, 9) for _ in range(rng.integers(1, 40))) for _ in range(60)]
    return texts + ["\n".join("line 漢 " * rng.integers(0, 200) for _ in range(900)) for _ in range(8)]


@pytest.mark.parametrize(("rate", "spm_rate"), [(100, 50), (60, 0)])
def test_texts_match_plain_version_and_come_back(spark, rate, spm_rate):
    rows = [(None if i == 5 else i // 2 if i < 6 else i, t, 1, "x") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, form string")
    found = fill_in_middle.with_digests(fill_in_middle.rearranged(fill_in_middle.framed(docs), rate=rate, spm_rate=spm_rate)).collect()
    key = lambda row: (row[0] is not None, row[0] or 0, row[-1])
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, fill_in_middle.text_of(r.output), r.output_sha256, r.restored_sha256) for r in found]
    wanted = [(i, *(p := plain(i, t, rate, spm_rate)), sha(p[-1]), sha(t or "")) for i, t, _, _ in rows]
    assert sorted(got, key=key) == sorted(wanted, key=key)
    assert {r.form for r in found} == ({"plain", "psm", "spm"} if spm_rate else {"plain", "psm"})


def test_only_frames_with_a_cut_are_packed_anew(spark):
    docs = spark.createDataFrame([(1, "a line of text\n" * 50_000)], "doc_id long, text string")
    frames = fill_in_middle.framed(docs).cache()
    before = {bytes(x.data) for x in frames.first().frames}
    after = [bytes(x) for x in fill_in_middle.rearranged(frames).first().output]
    assert len(before) > 1
    assert len([x for x in after if x not in before]) <= 3 + 4


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.with_digests(fill_in_middle.rearranged(fill_in_middle.framed(docs))).count() == 0
