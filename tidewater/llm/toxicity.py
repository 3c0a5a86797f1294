"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: every coordinate has its own learning
rate, and an L1 penalty leaves only the few thousand weights that carry a
signal, so that the model is small enough to go to every task.

Null and empty texts have no features and score the model's base rate. Texts
are read whole. The score of a text depends on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.grams import mix, word_hashes

BITS = 22  # features fall into 2 ** BITS coordinates
SAMPLE_ROWS = 10_000  # labelled texts that one model is fitted to, about


@dataclass(frozen=True)
class Model:
    """Non-zero weights of a logistic regression by coordinate, and its intercept."""

    coordinates: np.ndarray
    weights: np.ndarray
    intercept: float


def features(words: np.ndarray) -> list[np.ndarray]:
    """Coordinates of the words, of word pairs and of pairs that skip one word; each array starts at its first word."""
    shift = np.uint64(64 - BITS)
    one, two = np.uint64(3), np.uint64(5)
    return [
        (words >> shift).astype(np.int32),
        (mix(words[:-1] * one + words[1:]) >> shift).astype(np.int32),
        (mix(words[:-2] * two + words[2:]) >> shift).astype(np.int32),
    ]


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct coordinates of each text, sorted."""
    for _, words, bounds in word_hashes(texts):
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(np.concatenate(features(words[start:end])))


def fit(rows: list[np.ndarray], labels: np.ndarray, copies: np.ndarray | None = None, *, alpha: float = 2.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1, epochs: int = 5, positive: float = 2.0, least: int = 4) -> Model:
    """Train on the coordinates of texts (see :func:`text_features`) with labels 0 or 1.

    A feature counts once per text and needs ``least`` texts; ``positive`` weighs
    texts of label 1, which are rare. A text with ``copies`` counts as that many.
    """
    copies = np.ones(len(rows), np.int64) if copies is None else copies
    texts_with = np.zeros(1 << BITS, np.int32)
    for at, count in zip(rows, copies, strict=True):
        texts_with[at] += count
    known = np.flatnonzero(texts_with >= least).astype(np.int32)
    del texts_with
    place = np.full(1 << BITS, -1, np.int32)
    place[known] = np.arange(len(known))
    rows = [x[x >= 0] for x in (place[at] for at in rows)]
    del place
    z, n = np.zeros(len(known)), np.zeros(len(known))
    bias, bias_n = 0.0, 0.0
    order = np.random.default_rng(0)
    turns = np.repeat(np.arange(len(rows)), copies)
    for _ in range(epochs):
        for i in order.permutation(turns):
            at = rows[i]
            zi, root = z[at], np.sqrt(n[at])
            w = np.where(np.abs(zi) > l1, (np.sign(zi) * l1 - zi) / ((beta + root) / alpha + l2), 0.0)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - labels[i]
            g *= positive if labels[i] else 1.0
            n[at] += g * g
            z[at] = zi + g - (np.sqrt(n[at]) - root) / alpha * w
            bias_n += g * g
            bias -= alpha * g / (beta + np.sqrt(bias_n))
    w = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)
    kept = np.flatnonzero(w)
    return Model(known[kept], w[kept].astype(np.float32), float(bias))


def scores(texts: pa.Array, table: np.ndarray, intercept: float) -> np.ndarray:
    """Probability of label 1 per text; ``table`` has a weight for every coordinate."""
    out = np.full(len(texts), intercept)
    for first, words, bounds in word_hashes(texts):
        hits = []
        for gap, at in enumerate(features(words)):
            found = np.flatnonzero(table[at])
            row = np.searchsorted(bounds, found, side="right") - 1
            inside = found + gap < bounds[row + 1]
            hits.append((row[inside].astype(np.int64) << BITS) | at[found[inside]])
        hits = np.unique(np.concatenate(hits))
        np.add.at(out, first + (hits >> BITS), table[hits & ((1 << BITS) - 1)])
    return 1 / (1 + np.exp(-np.clip(out, -35, 35)))


def sampled(labelled: DataFrame, key: str, text: str, label: str, sample_rows: int) -> DataFrame:
    """(text, label) of about ``sample_rows`` rows that have both, or of all if there are fewer.

    Rows are drawn by a hash of key and text, so of a text with many copies only its share is taken.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("double").alias("label")).where("text is not null and label is not null")
    known = rows.count()
    if known > sample_rows:
        rows = rows.where(F.pmod(F.xxhash64("key", "text"), F.lit(1 << 40)) < (sample_rows << 40) // known)
    return rows.select("text", "label")


def train(labelled: DataFrame, text: str = "text", label: str = "label", sample_rows: int = SAMPLE_ROWS, key: str = "doc_id") -> Model:
    """Fit a model to rows with a text and a label of 0 or 1; rows without a text or a label are left out.

    Spark turns texts into features; the fit runs in one task, which gets equal texts as one row with their number.
    Of more than ``sample_rows`` labelled rows it takes about that many, see :func:`sampled`. Without any row the
    model scores every text 0.5.
    """
    rows = sampled(labelled, key, text, label, sample_rows).withColumn("place", F.xxhash64("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [at.tobytes() for at in text_features(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1), batch.column(2)], ["features", "label", "place"])

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        # features are most of the rows, so they are put in order without a copy of them
        rows = [np.frombuffer(x.as_buffer(), np.int32) for batch in found for x in batch["features"]]
        place, label, copies = (np.concatenate([batch[x].to_numpy() for batch in found]) for x in ("place", "label", "copies"))
        order = np.lexsort([label, place])
        model = fit([rows[i] for i in order], label[order], copies[order])
        yield pa.RecordBatch.from_pydict(
            {"coordinates": [model.coordinates.tobytes()], "weights": [model.weights.tobytes()], "intercept": [model.intercept]}
        )

    sample = rows.select("text", "label", "place").mapInArrow(extract, "features binary, label double, place long")
    texts = sample.groupBy("place", "label").agg(F.first("features").alias("features"), F.count("*").alias("copies"))
    found = texts.repartition(1).mapInArrow(fit_all, "coordinates binary, weights binary, intercept double").first()
    if found is None:
        return Model(np.zeros(0, np.int32), np.zeros(0, np.float32), 0.0)
    return Model(np.frombuffer(found.coordinates, np.int32), np.frombuffer(found.weights, np.float32), found.intercept)


def toxicity(model: Model, text: str | Column = "text") -> Column:
    """The model's score of a text column, from 0 to 1."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(1 << BITS, np.float32)
        table[model.coordinates] = model.weights
        for texts in batches:
            yield pa.array(scores(texts, table, model.intercept))

    return score(F.col(text) if isinstance(text, str) else text)
