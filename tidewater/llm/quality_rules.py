"""Quality filter: fixed base rules, then a decision list learned from labelled documents.

The list is learned by sequential covering. A rule grows by the threshold that
separates rejected from kept documents best, judged on two thirds of the
labelled rows, and is cut back to the length that does best on the last third.
Rows that a rule covers are put aside, and the next rule is learned from the
rest. The result reads like ``symbols_per_word > 0.41 and mean_word <= 9.2``
and becomes an ordered ``CASE WHEN``.

All work is done by built-in functions: one pass over the texts for their
statistics, then small aggregations over the statistics of labelled rows.

Null and empty texts have zero statistics, fail the base rules and are not
kept. Repeated rows count each. Without labels no rule is learned, and the
base rules decide alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import free_name, written

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words; longer repeats count with all their windows
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of the words
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
QUANTILES = [i / 32 for i in range(1, 32)]

#: (measure, is above, threshold) for each condition of a rule
Rule = list[tuple[str, bool, float]]


def measures(s: Column) -> dict[str, Column]:
    """What conditions can ask about, from a struct of :data:`STATISTICS`."""
    per = lambda a, b: s[a] / F.greatest(s[b], F.lit(1))
    return {
        "words": s["n_words"].cast("double"),
        "mean_word": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "marks_per_word": per("n_marks", "n_words"),
        "capitals_share": per("n_capitals", "word_chars"),
        "repeated_share": per("n_repeat_words", "n_words"),
        "repeated_lines": s["n_dup_lines"].cast("double"),
    }


def with_statistics(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Add a struct column ``name`` of :data:`STATISTICS` (long) about the whole text."""
    words, windows, repeats, value = (free_name(docs, x) for x in ("_words", "_windows", "_repeats", "_value"))
    df = docs.withColumn(value, F.coalesce(F.col(text), F.lit("")))
    df = df.withColumn(words, F.array_remove(F.split(value, BLANKS), ""))
    n = F.size(words)
    starts = F.when(n >= WINDOW, F.sequence(F.lit(1), n - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
    df = df.withColumn(windows, F.sort_array(F.transform(starts, lambda i: F.struct(F.xxhash64(F.slice(F.col(words), i, WINDOW)).alias("hash"), i.alias("at")))))
    # windows with equal words lie side by side now
    same = lambda x, i: F.coalesce(F.get(F.col(windows), i - 1)["hash"] == x["hash"], F.lit(False)) | F.coalesce(F.get(F.col(windows), i + 1)["hash"] == x["hash"], F.lit(False))
    df = df.withColumn(repeats, F.sort_array(F.transform(F.filter(windows, same), lambda x: x["at"])))
    covered = F.transform(repeats, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col(repeats), i + 1) - at, F.lit(WINDOW))))
    without = lambda chars: F.length(value) - F.length(F.translate(value, chars, ""))
    lines = F.filter(F.split(value, "\n"), lambda x: F.length(F.translate(x, " \t\n\x0b\x0c\r", "")) > 0)
    statistics = {
        "n_words": n,
        "word_chars": F.length(F.translate(value, " \t\n\x0b\x0c\r", "")),
        "n_symbols": without(SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.aggregate(covered, F.lit(0), lambda a, b: a + b),
        "n_capitals": without("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_marks": without("!?"),
    }
    return df.withColumn(name, F.struct(*(c.cast("long").alias(k) for k, c in statistics.items()))).drop(words, windows, repeats, value)


def base_failed(s: Column) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (s["n_words"] < LEAST_WORDS) | (100 * s["n_repeat_words"] > MOST_REPEATED * s["n_words"])


def learn(labelled: DataFrame, precision: float = 0.95, most_rules: int = 8, most_conditions: int = 3) -> list[Rule]:
    """Rules that reject documents, from rows with ``statistics`` and a label ``good`` (0 or 1).

    A rule needs this share of rejected documents among those it covers, on
    rows that it wasn't grown on.
    """
    names = list(measures(F.col("statistics")))
    rows = labelled.where(F.col("good").isNotNull() & ~base_failed(F.col("statistics")))
    rows = rows.select(
        (F.col("good") == 0).cast("int").alias("bad"),
        (F.pmod(F.xxhash64("statistics"), F.lit(3)) > 0).alias("grow"),
        *(c.alias(k) for k, c in measures(F.col("statistics")).items()),
    )
    cuts = {k: set() for k in names}
    for part in (rows, rows.where("bad = 1")):
        found = part.agg(*(F.percentile_approx(k, QUANTILES).alias(k) for k in names)).first()
        for k in names:
            cuts[k] |= set(found[k] or [])
    cuts = {k: sorted(v) for k, v in cuts.items()}
    level = lambda k: F.size(F.filter(F.array(*map(F.lit, cuts[k])).cast("array<double>"), lambda t: t < F.col(k))).alias(k)
    rows = written(rows.select("bad", "grow", *map(level, names)), "quality")

    def counts(df: DataFrame) -> dict[tuple[str, int, bool, int], int]:
        pairs = F.explode(F.array(*(F.struct(F.lit(k).alias("name"), F.col(k).alias("level")) for k in names)))
        table = df.select("bad", "grow", pairs.alias("x")).groupBy("x.name", "x.level", "grow", "bad").count()
        return {(r.name, r.level, r.grow, r.bad): r["count"] for r in table.collect()}

    rules: list[Rule] = []
    while len(rules) < most_rules:
        inside, rule, scores = rows, [], []
        while len(rule) < most_conditions:
            best = _best_condition(counts(inside), cuts)
            if best is None:
                break
            gain, name, above, i, held_bad, held_good = best
            rule.append((name, above, i))
            scores.append((held_bad + 1) / (held_bad + held_good + 2))
            inside = inside.where(F.col(name) > i if above else F.col(name) <= i)
            if held_good == 0:
                break
        if not rule:
            break
        length = scores.index(max(scores)) + 1
        rule = rule[:length]
        if scores[length - 1] < precision:
            break
        rules.append([(name, above, cuts[name][i]) for name, above, i in rule])
        hit = F.lit(True)
        for name, above, i in rule:
            hit &= F.col(name) > i if above else F.col(name) <= i
        rows = rows.where(~hit)
    return rules


def _best_condition(counts: dict[tuple[str, int, bool, int], int], cuts: dict[str, list[float]]) -> tuple | None:
    """The condition with the highest information gain on grown rows, with its counts on held rows."""
    best = None
    for name, values in cuts.items():
        total = {(grow, bad): sum(counts.get((name, i, grow, bad), 0) for i in range(len(values) + 1)) for grow in (True, False) for bad in (0, 1)}
        if not total[True, 1] or not total[True, 0]:
            return best
        before = math.log2(total[True, 1] / (total[True, 1] + total[True, 0]))
        below = dict.fromkeys(total, 0)
        for i in range(len(values)):
            for key in below:
                below[key] += counts.get((name, i, *key), 0)
            for above in (True, False):
                at = {k: total[k] - below[k] if above else below[k] for k in total}
                bad, good = at[True, 1], at[True, 0]
                gain = bad * (math.log2(bad / (bad + good)) - before) if bad else 0.0
                if gain > 1e-9 and (best is None or gain > best[0]):
                    best = gain, name, above, i, at[False, 1], at[False, 0]
    return best


def kept(s: Column, rules: list[Rule]) -> Column:
    """False for documents that fail the base rules or meet a learned rule, tried in order."""
    of = measures(s)
    verdict = F.when(base_failed(s), False)
    for rule in rules:
        hit = F.lit(True)
        for name, above, threshold in rule:
            hit &= of[name] > threshold if above else of[name] <= threshold
        verdict = verdict.when(hit, False)
    return verdict.otherwise(True)
