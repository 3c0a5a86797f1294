"""Mix sources to target weights by repeating documents a Poisson number of times.

Each source has a repetition rate: its target share of the mixture over its
share of the corpus. A document's number of copies is drawn from the Poisson
distribution with that mean, by inverting it at a uniform number that is
hashed from the document's id and the seed. So the draw is the same in every
run, needs no exchange between tasks, and treats sources of any size alike.

Documents without a source form a source of their own. Null ids and repeated
rows are allowed; rows with equal ids and texts get equal counts. A document
without text counts as one character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import free_name, uniform, written

BROADCAST_SOURCES = 100_000  # tables of rates up to so many rows are sent to every task
LARGEST_MEAN = 500.0  # exp(-mean) is far from zero up to here; larger means are summed from parts


def source_rates(docs: DataFrame, exponent: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """(source, weight, rate) with weights in proportion to size ** ``exponent``.

    An exponent below 1 lifts small sources and lowers large ones. ``epochs``
    is the size of the mixture over the size of the corpus.
    """
    size = F.sum(F.greatest(F.length("text"), F.lit(1)).cast("double"))
    sizes = docs.groupBy("source").agg(size.alias("size"))
    total = sizes.agg(F.sum("size").alias("all"), F.sum(F.pow("size", F.lit(exponent))).alias("lifted")).first()
    weight = F.pow("size", F.lit(exponent)) / F.lit(total.lifted or 1.0)
    return sizes.select("source", weight.alias("weight"), (weight * F.lit(epochs * (total.all or 1.0)) / F.col("size")).alias("rate"))


def poisson(u: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The smallest k whose cumulative Poisson probability exceeds ``u``."""
    k, term = np.zeros(len(u), np.int64), np.exp(-mean)
    below = term.copy()
    open_ = below <= u
    while open_.any():
        k[open_] += 1
        term[open_] *= mean[open_] / k[open_]
        below[open_] += term[open_]
        open_ &= (below <= u) & (term > 1e-300) & ((k < mean) | (term > 1e-18))
    return k


def copies(rate: Column, *keys: str, seed: int) -> Column:
    """How often a row with these keys is repeated at this mean rate."""

    @F.pandas_udf("long")
    def drawn(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for u, mean in batches:
            parts = np.maximum(1, np.ceil(mean.to_numpy() / LARGEST_MEAN)).astype(int)
            total, left = np.zeros(len(u), np.int64), u.to_numpy().copy()
            for i in range(parts.max(initial=0)):
                more = i < parts
                total[more] += poisson(left[more], (mean.to_numpy() / parts)[more])
                left = (left * 2654435761.0 + 0.5 * (i + 1)) % 1.0
            yield pd.Series(total)

    return drawn(uniform(*keys, seed=seed), rate)


def mixed(docs: DataFrame, rates: DataFrame | None = None, seed: int = 11) -> DataFrame:
    """``docs`` with each row repeated by its source's rate, in a random order.

    ``rates`` has source and rate; without it, :func:`source_rates` applies.
    Sources that it does not list are left out of the mixture. Returns the
    columns of ``docs``; the order is that of a hash of id, text and copy.
    """
    rates = written((rates if rates is not None else source_rates(docs)).select(F.col("source").alias("_of"), "rate"), "rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rate, n, copy, place = (free_name(docs, x) for x in ("_rate", "_copies", "_copy", "_place"))
    of = free_name(docs, "_source")
    rows = docs.join(rates.withColumnsRenamed({"_of": of, "rate": rate}), docs["source"].eqNullSafe(F.col(of)))
    rows = rows.withColumn(n, copies(F.col(rate), "doc_id", "text", seed=seed)).where(F.col(n) > 0)
    rows = rows.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(n))))
    rows = rows.withColumn(place, F.xxhash64(F.lit(seed), "doc_id", "text", copy))
    return rows.sort(place).select(*docs.columns)
