"""Vector search and near-duplicate groups against brute force."""

import math
import os
import re

import corpus_pipeline
import numpy as np
import pytest
from tests.conftest import data_dir

from tidewater.llm import jaccard_join, queries, vector_search
from tidewater.llm.components import components


def brute_top_k(rows, queries_, k):
    vectors = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for q, own in vectors:
        if q in queries_:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors if i != q)
            found += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=37).round(1).tolist()) for i in range(400)]
    rows += [(400, None), (401, [None] * 37), (402, [float("nan")] * 37), (None, rows[0][1]), (403, rows[5][1]), (404, [0.5]), (405, [])]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=10)
    wanted = brute_top_k(rows, set(range(0, 450, 50)), 10)
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found.collect()) == wanted


def test_top_k_with_large_numbers_few_rows_and_none(spark):
    schema = "vec_id long, vector array<long>"
    rows = spark.createDataFrame([(1, [1 << 30, 3]), (2, [1 << 30, 5]), (3, [7, 1])], schema)
    found = vector_search.top_k(rows, rows.where("vec_id = 1"), k=10)
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(2, (1 << 60) + 15), (3, 7 * (1 << 30) + 3)]
    assert vector_search.top_k(rows.limit(0), rows.limit(0)).count() == 0


def brute_groups(rows, words, percent):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(words, len(found))
        sets[i] = {tuple(found[j : j + n]) for j in range(len(found) - n + 1)} if found else set()
    label = {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b]), 1):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((top(a), top(b)))
                    label[y] = x
    return sorted((i, len(sets[i]), top(i)) for i in ids)


def near_copies(rng):
    """Made-up texts: copies with a few words exchanged, added or lost, a shared passage, and odd rows."""
    word = lambda: f"w{rng.integers(4000)}"
    rows, passage = [], " ".join(word() for _ in range(30))
    for length in (3, 9, 25, 60, 150, 150, 400):
        base = [word() for _ in range(length)]
        for _ in range(28):
            text = list(base)
            for _ in range(rng.integers(0, 2 + length // 25)):
                at = rng.integers(len(text))
                text[at : at + int(rng.integers(0, 2))] = [word() for _ in range(rng.integers(0, 3))]
                text = text or ["x"]
            rows.append(" ".join(text) + (f"\n{passage}" if rng.random() < 0.2 else ""))
    rows += [None, "", " \n ", "one", "ONE", "one two", "\tone  two\n", rows[3].upper()]
    return list(enumerate(rows))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_groups_match_brute_force(spark, words, percent):
    rows = near_copies(np.random.default_rng(words))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = jaccard_join.near_duplicates(docs, words, percent).collect()
    assert sorted(tuple(r) for r in found) == brute_groups(rows, words, percent)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_of_documents_match_brute_force(spark, folder):
    root = data_dir(folder)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text").collect()]
    found = queries.near_duplicate_documents(spark, root).collect()
    assert sorted(tuple(r) for r in found) == brute_groups(rows, 4, 85)


def test_groups_of_odd_tables(spark):
    schema = "doc_id long, text string, node long, size int, shared string"
    rows = [(None, "a b c", 1, 1, "x"), (1, "a b c", 1, 1, "x"), (1, "a b c", 1, 1, "x"), (2, "A b  c", None, None, None)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, schema), 4, 85).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found) == [(0, 1, None), (1, 1, 1), (2, 1, 1)]
    assert jaccard_join.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_documents_with_several_texts_tie_groups(spark):
    one, two, three = "a b c d e f", "k l m n o p", "q r s t u v"
    alone = " ".join(f"w{i}" for i in range(90))
    rows = [(7, one), (7, two), (1, one), (8, two), (7, None), (9, ""), (9, three), (10, three), (20, alone), (20, "x y z x y"), (21, "x y z x y"), (22, None)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 7: 1, 8: 1, 9: 9, 10: 9, 20: 20, 21: 20, 22: 22}
    assert len(found) == 8


def test_near_duplicates_with_one_id_or_none_are_removed(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "k l m n o p"), (None, "k l m n o p"), (2, "q r s t u v"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text or "" for r in found) == ["", "", "a b c d e f", "k l m n o p", "q r s t u v"]


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (300, 299)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100, 299: 299, 300: 299}
