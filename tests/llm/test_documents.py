"""Text operators against plain versions, exact round trips and held-out labels."""

import collections
import glob
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir
from tokenizers import Tokenizer

from tidewater.llm import chat, mixing, packing, quality_rules, queries, shards, tables, tokens, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "a\x0bb  c\n\na b\na b", "é ß 漢字 <|endoftext|> It's, 12.", "x y z " * 40, "w " * 5000]


def frame(spark, texts):
    """Made-up documents with repeated ids, null ids and columns whose names results use too."""
    rows = [(i if i % 5 else None, t, "s" if i % 2 else None, 1, 2.0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, length int, score double, _value string")


def plain_statistics(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, repeated = collections.Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            repeated |= set(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_version(spark):
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet")).select("doc_id", "text")
    for df in (docs, frame(spark, ODD_TEXTS)):
        for r in quality_rules.with_statistics(df, "found").select("text", "found").collect():
            assert tuple(r.found)[:5] == plain_statistics(r.text)


def test_rules_separate_bad_documents(spark):
    docs = queries.document_quality(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet"))
    found = docs.where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    share = {r.quality: r.kept for r in found}
    assert share[1] > 0.97 and share[0] < 0.5


def test_rules_without_labels(spark):
    rows = quality_rules.with_statistics(frame(spark, ODD_TEXTS), "statistics").withColumn("good", F.lit(None).cast("int"))
    assert quality_rules.learn(rows) == []


def test_pieces_are_packed_without_gaps(spark):
    path = queries.tokenizer_path()
    pieces = tables.written(packing.pieces(frame(spark, ODD_TEXTS * 3), path, 64), "pieces")
    found = packing.packed(pieces, 64).collect()
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    encode = Tokenizer.from_file(path).encode
    wanted = sum(len(encode(t or "", add_special_tokens=False).ids) + 1 for t in ODD_TEXTS * 3)
    assert sum(r.length for r in found) == wanted
    assert len(sequences) <= -(-wanted // 64) + 2
    assert packing.packed(tables.written(pieces.limit(0), "none")).count() == 0


def test_plan_places_every_piece():
    rng = np.random.default_rng(0)
    for _ in range(200):
        capacity = int(rng.integers(3, 40))
        counts = collections.Counter(rng.integers(1, capacity + 1, int(rng.integers(0, 50))).tolist())
        placed, ends = collections.Counter(), collections.defaultdict(list)
        for length, _, count, each, sequence, offset in packing.plan(dict(counts), capacity):
            placed[length] += count
            for i in range(count):
                ends[sequence + i // each].append((offset + i % each * length, length))
        assert placed == counts
        for places in ends.values():
            assert sum(n for _, n in places) == max(o + n for o, n in places) <= capacity


def test_shards_give_back_every_token(spark, scratch):
    path, texts = queries.tokenizer_path(), ODD_TEXTS[:7]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = os.path.join(scratch, "shards")
    shards.write_shards(docs, folder, path, length=16, per_shard=4)
    rows = shards.read_from(spark, folder, 0, length=16, per_shard=4).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    read = collections.defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        read[r.doc_id] += bytes(r.ids)
    encode = Tokenizer.from_file(path).encode
    for i, t in enumerate(texts):
        assert np.frombuffer(read[i], "<u2").tolist() == [*encode(t or "", add_special_tokens=False).ids, 1]
    late = shards.read_from(spark, folder, 6, length=16, per_shard=4).collect()
    assert sorted(r.slot for r in late) == list(range(6, len(rows)))
    for r in rows:  # a reader without Spark finds each record by its slot
        (file,) = glob.glob(os.path.join(folder, f"shard={r.slot // 4}", "part-*"))
        with open(file, "rb") as f:
            f.seek(r.slot % 4 * 32)
            assert f.read(32) == bytes(r.ids).ljust(32, b"\0")


def test_shards_of_odd_rows(spark):
    path = queries.tokenizer_path()
    found = shards.training_order(frame(spark, ODD_TEXTS), path, length=16, per_shard=64).collect()
    ids = [i for r in found for i in r.doc_ids]
    assert set(ids) == {None, *(i for i in range(len(ODD_TEXTS)) if i % 5)}
    assert all(len(r.data) == 32 * len(r.doc_ids) == 32 * len(r.tokens) and r.first_slot == 64 * r.shard for r in found)
    assert shards.training_order(frame(spark, []), path).count() == 0


def test_permutation_is_complete():
    for size in (1, 2, 5, 64, 1000):
        assert sorted(shards.permuted(np.arange(size), size, 3)) == list(range(size))


def test_copies_follow_the_rates(spark):
    u = (np.arange(20_000) + 0.5) / 20_000
    for mean in (0.1, 1.0, 30.0):
        drawn = mixing.poisson(u, np.full(len(u), mean))
        assert abs(drawn.mean() - mean) < 0.01 * max(mean, 1) and abs(drawn.var() - mean) < 0.03 * max(mean, 1)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 3 > 0, "big").alias("source"), F.lit(1).alias("rate"))
    rates = spark.createDataFrame([("big", 0.5), (None, 900.0 / 300)], "source string, rate double")
    found = {r.source: r["count"] for r in mixing.mixed(docs, rates).groupBy("source").count().collect()}
    assert abs(found["big"] - 2000) < 150 and abs(found[None] - 6000) < 250
    assert mixing.mixed(frame(spark, ODD_TEXTS)).columns == frame(spark, []).columns
    assert mixing.mixed(frame(spark, [])).count() == 0


def test_tasks_leave_no_words_in_memory(spark):
    """Processes go on to other work after a task, so what they keep would be missing there."""
    path = queries.tokenizer_path()
    docs = frame(spark, [f"word{chr(97 + i % 26)} other{chr(97 + i // 26)}" for i in range(400)]).repartition(4)

    def known(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(tokens.encoder(path).words)])], ["n"])

    for made in (packing.pieces(docs, path), shards.records(docs, path, 16)):
        made.write.format("noop").mode("overwrite").save()
        assert {r.n for r in spark.range(400).repartition(4).mapInArrow(known, "n long").collect()} == {1}


def test_latin_words_are_encoded_by_the_model(monkeypatch):
    """Made-up words with capitals, accents and marks; none of them needs the tokenizer's other steps."""
    path, rng = queries.tokenizer_path(), random.Random(2)
    plain, encoder = Tokenizer.from_file(path), tokens.Encoder(path)
    together = []
    monkeypatch.setattr(encoder, "_learn_together", together.extend)
    for _ in range(3000):
        words = ["".join(rng.choices("abcxyzABCßàéöñÿÜÉþ", k=rng.randint(1, 9))) + rng.choice(["", "", "***", "!", ".$"]) for _ in range(4)]
        assert np.frombuffer(encoder.encode(" ".join(words)), "<u4").tolist() == plain.encode(" ".join(words), add_special_tokens=False).ids, words
    assert not together


def test_toxicity_on_held_out_labels(spark):
    root = data_dir("sf0.1")
    scored = queries.document_toxicity(spark, root).where("held_out").join(spark.read.parquet(os.path.join(root, "labels.parquet")), "doc_id").collect()
    assert all((zlib.crc32(str(r.doc_id).encode()) % 3 == 1) == r.held_out for r in scored)
    hit = [r.toxic for r in scored if r.predicted]
    assert np.mean(hit) > 0.95 and sum(hit) > 0.5 * sum(r.toxic for r in scored)


def test_toxicity_of_odd_rows(spark):
    docs = frame(spark, ODD_TEXTS)
    model = toxicity.train(docs.withColumn("label", F.lit(0)).limit(0))
    assert {r[0] for r in docs.select(toxicity.toxicity(model)).collect()} == {0.5}


def test_toxicity_sample_takes_copies_by_their_share(spark):
    text = F.when(F.col("id") % 4 == 0, None).when(F.col("id") % 4 == 1, "same").otherwise(F.concat(F.lit("text "), "id"))
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit(1).alias("label"))
    found = toxicity.sampled(rows, "doc_id", "text", "label", 3000).collect()
    assert abs(len(found) - 3000) < 250 and abs(sum(r.text == "same" for r in found) - 1000) < 150
    assert all(r.text is not None for r in found)


def test_toxicity_ignores_null_texts_and_counts_copies(spark):
    rows = [(i, f"good words here {i % 3}" if i % 2 else "bad words there", 1 - i % 2) for i in range(60)]
    nulls = [(100 + i, None, 1) for i in range(200)]
    schema = "doc_id long, text string, label int"
    one, other = (toxicity.train(spark.createDataFrame(x, schema)) for x in (rows, rows + nulls))
    assert one.intercept == other.intercept and one.weights.tolist() == other.weights.tolist()
    texts = [np.array([1, 2]), np.array([2, 3])]
    plain = toxicity.fit([texts[0]] * 9 + [texts[1]] * 5, np.array([1.0] * 9 + [0.0] * 5))
    merged = toxicity.fit(texts, np.array([1.0, 0.0]), np.array([9, 5]))
    assert plain.intercept == merged.intercept and plain.weights.tolist() == merged.weights.tolist()


PAGE = """<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav><div class='cookie-notice'>We use cookies</div>
<div id=content><h1>A &amp; B{n}</h1><p>One <b>bold</b>&nbsp;word<br>and {n}<p>Two</div><div>Same slogan</div><script>var x = '<p>no</p>';</script>
<!-- <p>no</p> --><div class="comments"><p>Nice</p></div><form><p>Mail</p></form><footer>End</footer></body>"""


def test_chat_events_fold_into_messages(spark):
    rows = [  # made-up conversations; the second one tries to forge marks
        (1, 0, "message", "user", "Hi"), (1, 1, "message", "assistant", ""), (1, 2, "delta", "assistant", "He"), (1, 3, "regenerate", "assistant", None),
        (1, 4, "delta", "assistant", "Good "), (1, 5, "delta", "assistant", "day"), (1, 6, "delta", "user", "Th"), (1, 7, "edit", "user", "Bye"),
        (2, None, None, None, None), (2, 1, "message", "a: b:", "\\### x: </turn>\n####\\\\"), (2, 2, "message", "assistant", " </turn>\n"), (None, 1, "delta", "assistant", "lost"),
    ]
    done = chat.formatted(chat.messages(spark.createDataFrame(rows, "conv_id long, seq long, kind string, role string, text string")))
    text = F.col("formatted")
    found = {r.conv_id: r for r in done.select("conv_id", chat.read_back(text).alias("turns"), chat.loss_text(text, F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "Hi"), ("assistant", "Good day"), ("user", "Bye")]
    assert [tuple(t) for t in found[2].turns] == [("", ""), ("a: b:", "\\### x: </turn>\n####\\\\"), ("assistant", " </turn>\n")]
    assert (found[1].loss, found[2].loss, found[None].loss) == ("Good day", " </turn>\n", "lost")


@pytest.mark.parametrize(
    ("url", "wanted"),
    [
        ("http://WWW.Example.com/en/1?x=/es/", ("www.example.com", "/en/1", "www.example.com/en/", "allow")),
        ("https://a.example.com/en/", ("a.example.com", "/en/", "example.com/en/", "block")),
        ("https://notexample.com/en/", ("notexample.com", "/en/", "com/", "allow")),
        ("x://b.net/es/#a", ("b.net", "/es/", "net/es/", "block")),
        ("x://com", ("com", "", None, "allow")),
        ("https://www.cheappills.org/en/1", ("www.cheappills.org", "/en/1", None, "block")),
        ("https://blog.thertion.org/en/1", ("blog.thertion.org", "/en/1", None, "allow")),
        (None, ("", "", None, "allow")),
        ("no url", ("", "", None, "allow")),
    ],
)
def test_urls(spark, url, wanted):
    pages = spark.read.parquet(os.path.join(data_dir("sf0.01"), "pages.parquet"))
    model = _model(pages)
    found = url_filter.judged(spark.createDataFrame([(1, url)], "page_id long, url string"), queries.URL_RULES, model).first()
    assert tuple(found)[1:] == wanted


def _model(pages, kept=dict()):
    if not kept:
        kept["model"] = url_filter.train(pages)
    return kept["model"]


def test_words_are_split():
    words = {"cheap": math.log(0.1), "pills": math.log(0.1), "he": math.log(0.2)}
    assert url_filter.split_words("cheappills", words, -8.0) == ["cheap", "pills"]
    assert url_filter.split_words("", words, -8.0) == []


def test_joined_host_names_are_split_however_many_pages_they_have(spark):
    joined = [f"https://www.cheappills.org/en/cheappills/{i}" for i in range(300)]  # made-up URLs
    pages = spark.read.parquet(os.path.join(data_dir("sf0.01"), "pages.parquet")).select("page_id", "url")
    pages = pages.unionByName(spark.createDataFrame(list(enumerate(joined)), "page_id long, url string"))
    found = url_filter.judged(pages, [], url_filter.train(pages)).where("host = 'www.cheappills.org'").groupBy("verdict").count().collect()
    assert [tuple(r) for r in found] == [("block", 300)]


def test_rare_words_count_in_large_tables(spark):
    word = lambda i: "".join(chr(97 + i // 26**k % 26) for k in range(4))
    frequent = [(i, f"https://site.org/q{word(i // 2)}") for i in range(110_000)]  # made-up URLs
    unwanted = [(-1, "https://casino-one.org/zzjackpotzz/zzbonuszz")]
    model = url_filter.train(spark.createDataFrame(frequent + unwanted, "page_id long, url string"))
    other = spark.createDataFrame([(1, "https://plain.net/zzjackpotzz/zzbonuszz/zzjackpotzz/zzbonuszz")], "page_id long, url string")
    assert url_filter.judged(other, [], model).first().verdict == "block"


def test_encoder_equals_tokenizer_on_odd_characters(monkeypatch):
    """Made-up texts of letters that change length, marks, joined and separate accents, and all kinds of blanks."""
    path = queries.tokenizer_path()
    plain, rng = Tokenizer.from_file(path), random.Random(1)
    parts = [*"abXYZ,.  \n\t'_-", "\u0130", "\u0130, ", "e\u0301", "\u00e9", "\u0307", "\u0958", "\ufb2a", "\u1112\u1161", "\u00bd", "\u0663", "\u017f", "\u00a0", "\u2028", "\u200d", "\U0001f642", "<|endoftext|>", "<|", "'s"]
    for limit in (tokens.WORD_BYTES, 5000):
        monkeypatch.setattr(tokens, "WORD_BYTES", limit)
        encoder = tokens.Encoder(path)
        for _ in range(4000):
            text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, ascii(text)


def test_long_runs_of_letters_and_long_words(spark):
    """Made-up addresses: a million letters in one run, and a word longer than any usual one."""
    word = "abcdefghij" * 5
    words = spark.createDataFrame([(word, -3.0), ("cheap", -3.0), ("pills", -3.0)], "word string, chance double")
    names = spark.createDataFrame([("cheap" + word + "pills",), ("xqz" * 30 + "cheap",), ("qx" * 500_000 + "pills",)], "name string")
    found = {len(r.name): r.parts for r in url_filter.split_names(names, words, -8.0).collect()}
    assert found == {60: ["cheap", word, "pills"], 95: ["xqz" * 30, "cheap"], 1_000_005: ["qx" * 500_000, "pills"]}
