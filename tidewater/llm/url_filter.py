"""Judge URLs by rules and, where none fits, by the words in host and path.

Host names run words together (``cheappills``). They are split into the most
probable words of a unigram model, by dynamic programming, and multinomial
naive Bayes weighs these words and those of the path.

The models learn from the URLs themselves. Words are what stands apart in paths
and in host names with hyphens, counted once per host. A whole label of a host
name is no evidence of a word, nor is its repetition in the host's own paths,
so run-together names are split however many pages they have. A URL counts as
unwanted in training if its host, once split, holds one of ``UNWANTED``. All
words count; they stay in tables that Spark joins with the names in URLs.

Null URLs and URLs without ``://`` have an empty host and path, fit no rule
and are allowed. Repeated rows are judged alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import written

#: words of host names that mark training examples as unwanted
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "cheap", "gambling", "loans", "pills", "poker", "porn", "sex", "slots", "spam", "track", "tracker", "viagra", "xxx")
BROADCAST_ROWS = 500_000
HEAD = 16  # letters by which words are looked up; longer words are compared whole afterwards
LETTER_COST = 2.5  # of each letter outside known words


@dataclass(frozen=True)
class Model:
    """Log probabilities of words, and how much each word speaks for an unwanted URL."""

    words: DataFrame  # word, chance
    unknown: float
    unwanted: DataFrame  # word, weight
    prior: float


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the (verdict, ``host/path``) rules that fits, as struct of verdict and rule; else null.

    A rule fits its host and all subdomains, if the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def split_words(name: str, words: dict[str, float], unknown: float) -> list[str]:
    """The most probable words that make up ``name``; letters between known words stay together."""
    lengths = sorted({len(w) for w in words})
    best, begin = [0.0], [0]
    open_, since = 0.0, 0  # where an unknown stretch costs least to begin
    for end in range(1, len(name) + 1):
        option = (open_ + unknown - LETTER_COST * end, since)
        for length in lengths:
            if length > end:
                break
            chance = words.get(name[end - length : end])
            if chance is not None:
                option = max(option, (best[end - length] + chance, end - length))
        best.append(option[0])
        begin.append(option[1])
        if option[0] + LETTER_COST * end >= open_:
            open_, since = option[0] + LETTER_COST * end, end
    out, end = [], len(name)
    while end:
        out.append(name[begin[end] : end])
        end = begin[end]
    return out[::-1]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written and read again, and sent to every task in joins if it is small."""
    rows = written(df, name)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _runs(text: Column) -> Column:
    """The runs of letters in a lower-case text."""
    return F.filter(F.split(text, "[^a-z]+"), lambda x: x != "")


def split_names(names: DataFrame, words: DataFrame, unknown: float) -> DataFrame:
    """(name, parts) for every distinct name, see :func:`split_words`."""
    # names are looked up by their letters from each place on; a hash stands for the name, so no row holds a long one twice
    names = names.withColumn("id", F.xxhash64("name"))
    heads = F.regexp_extract_all("name", F.lit(f"(?=(.{{1,{HEAD}}}))"), F.lit(1))
    heads = names.select("id", F.explode(heads).alias("head")).distinct()
    lengths = F.explode(F.sequence(F.lit(1), F.length("head"))).alias("length")
    within = heads.select("id", "head", lengths).select("id", F.expr("left(head, length)").alias("start")).distinct()
    found = within.join(words.withColumn("start", F.left("word", F.lit(HEAD))), "start")
    known = found.groupBy("id").agg(F.collect_set(F.struct("word", "chance")).alias("known"))

    @F.pandas_udf("array<string>")
    def parts(names: pd.Series, found: pd.Series, chances: pd.Series) -> pd.Series:
        tables = ({} if w is None else dict(zip(w, c, strict=True)) for w, c in zip(found, chances, strict=True))
        return pd.Series([split_words(n, t, unknown) for n, t in zip(names, tables, strict=True)], dtype=object)

    return names.join(known, "id", "left").select("name", parts("name", "known.word", "known.chance").alias("parts"))


def train(urls: DataFrame, url: str = "url") -> Model:
    """Learn words and their weights from all URLs."""
    urls = urls.select(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).where("host != ''")
    name = lambda place: lambda x: F.struct(x.alias("name"), F.lit(place).alias("place"))
    labels = F.transform(F.split("host", "[.]"), _runs)
    whole = F.flatten(F.filter(labels, lambda x: F.size(x) == 1))
    apart = F.flatten(F.filter(labels, lambda x: F.size(x) > 1))
    found = F.concat(F.transform(whole, name("label")), F.transform(apart, name("apart")), F.transform(_runs(F.lower("path")), name("path")))
    is_in = lambda place: F.max(F.col("place") == place).alias(place)
    uses = urls.select("host", F.explode(found).alias("x")).select("host", "x.*")
    uses = written(uses.groupBy("host", "name").agg(F.count("*").alias("uses"), is_in("label"), is_in("apart"), is_in("path")), "names")

    marks = urls.sparkSession.createDataFrame([(w, 1) for w in UNWANTED], "word string, n long")
    separate = uses.where("apart or path and not label")
    counts = written(separate.select(F.col("name").alias("word"), F.lit(1).cast("long").alias("n")).unionByName(marks).groupBy("word").agg(F.sum("n").alias("n")), "counts")
    total = counts.agg(F.sum("n")).first()[0]
    words = _stored(counts.select("word", F.log(F.col("n") / total).alias("chance")), "words")
    unknown = math.log(1 / total)

    split = _stored(split_names(uses.select("name").distinct(), words, unknown), "split")
    uses = uses.join(split, "name")
    marked = F.arrays_overlap("parts", F.array(*map(F.lit, UNWANTED)))
    hosts = _stored(uses.where(F.col("label") | F.col("apart")).where(marked).select("host", F.lit(1).alias("bad")).distinct(), "unwanted_hosts")
    rows = uses.join(hosts, "host", "left").select(F.explode("parts").alias("word"), F.coalesce("bad", F.lit(0)).alias("bad"), "uses")
    rows = rows.unionByName(marks.select("word", F.lit(1).alias("bad"), F.col("n").alias("uses")))
    sums = written(rows.groupBy("word").agg(F.sum(F.col("bad") * F.col("uses")).alias("bad"), F.sum((1 - F.col("bad")) * F.col("uses")).alias("good")), "sums")
    bad, good, size = sums.agg(F.sum("bad") + 1, F.sum("good") + 1, F.count("*")).first()
    weight = F.log((F.col("bad") + 0.5) / (bad + 0.5 * size)) - F.log((F.col("good") + 0.5) / (good + 0.5 * size))
    return Model(words, unknown, _stored(sums.select("word", weight.alias("weight")), "weights"), math.log(bad / good))


def judged(pages: DataFrame, rules: list[tuple[str, str]], model: Model) -> DataFrame:
    """(page_id, host, path, rule, verdict): ``allow`` or ``block`` for every row."""
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("row", F.monotonically_increasing_id())
    open_ = F.col("found").isNull() & (F.col("host") != "")
    names = F.when(open_, _runs(F.lower(F.concat_ws(" ", "host", "path"))))
    rows = rows.select("*", F.explode_outer(names).alias("name"))
    parts = split_names(rows.where("name is not null").select("name").distinct(), model.words, model.unknown)
    weights = parts.select("name", F.explode("parts").alias("word")).join(model.unwanted, "word").groupBy("name").agg(F.sum("weight").alias("weight"))
    odds = F.coalesce(F.sum("weight"), F.lit(0.0)) + model.prior
    rows = rows.join(_stored(weights, "names"), "name", "left").groupBy("row", "page_id", "host", "path", "found").agg(odds.alias("odds"))
    by_words = F.when((F.col("host") != "") & (F.col("odds") > 0), "block").otherwise("allow")
    return rows.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_words).alias("verdict"))
