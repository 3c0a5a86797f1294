r"""Rebuild conversations from their event logs and render them as training text.

A log holds the events of conversations: ``message`` starts a message of a
role with a text, ``delta`` adds streamed text to it, ``edit`` replaces its
text, and ``regenerate`` drops what was streamed and starts again. An event
belongs to the message before it; at the start of a log, or where the role
changes, any event starts a message.

A message is rendered as ``### role: text </turn>`` and a line feed. Inside
roles and texts, ``\`` becomes ``\\``, and ``##``, ``</turn>`` and, in roles,
a colon before a blank get a ``\`` inside, so that no text can forge a mark and
:func:`unescaped` gives back what was written.

Null texts and roles count as empty. Events without a sequence number come
first, equal numbers go by role and text. Repeated events count each. Rows
without a conversation id form one conversation. A conversation is rendered
into one value, so it must fit in memory; its size doesn't depend on the log's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE = "### ", ": ", " </turn>\n"


def escaped(text: Column) -> Column:
    """Text in which no mark can occur."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("##"), F.lit("#\\#"))
    return F.replace(out, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescaped(text: Column) -> Column:
    """What :func:`escaped` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def messages(events: DataFrame) -> DataFrame:
    """(conv_id, messages): the final role and text of each message, in order.

    ``events`` has conv_id, seq, kind, role and text.
    """
    none = F.lit("")
    event = F.struct("seq", F.coalesce("role", none).alias("role"), F.coalesce("kind", F.lit("message")).alias("kind"), F.coalesce("text", none).alias("text"))
    logs = events.groupBy("conv_id").agg(F.sort_array(F.collect_list(event)).alias("log"))
    starts = lambda x, i: (x["kind"] == "message") | (i == 0) | ~F.get(F.col("log"), i - 1)["role"].eqNullSafe(x["role"])
    places = F.filter(F.transform("log", lambda x, i: F.when(starts(x, i), i + 1)), lambda i: i.isNotNull())
    logs = logs.select("conv_id", "log", places.alias("starts"))
    until = lambda i: F.coalesce(F.get(F.col("starts"), i + 1), F.size("log") + 1)
    parts = F.transform("starts", lambda at, i: F.slice(F.col("log"), at, until(i) - at))
    fold = lambda part: F.aggregate(
        part,
        F.array().cast("array<string>"),
        lambda texts, x: F.when(x["kind"] == "delta", F.concat(texts, F.array(x["text"]))).otherwise(F.array(x["text"])),
        lambda texts: F.array_join(texts, ""),
    )
    return logs.select("conv_id", F.transform(parts, lambda p: F.struct(F.get(p, F.lit(0))["role"].alias("role"), fold(p).alias("text"))).alias("messages"))


def formatted(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) from the result of :func:`messages`.

    A span is the start (from 0) and length, in characters of ``formatted``,
    of a text that the model is trained to write.
    """
    opening = lambda m: F.concat(F.lit(OPEN), F.replace(escaped(m["role"]), F.lit(": "), F.lit(":\\ ")), F.lit(BETWEEN))
    turns = F.transform("messages", lambda m: F.struct(m["role"].alias("role"), opening(m).alias("opening"), escaped(m["text"]).alias("text")))
    turns = conversations.select("conv_id", turns.alias("turns"))
    ends = F.aggregate(
        "turns",
        F.array(F.lit(0)),
        lambda a, t: F.concat(a, F.array(F.element_at(a, -1) + F.length(t["opening"]) + F.length(t["text"]) + len(CLOSE))),
    )
    turns = turns.select("conv_id", "turns", ends.alias("ends"))
    spans = F.transform(
        "turns",
        lambda t, i: F.when(
            t["role"] == learned_role,
            F.struct((F.get(F.col("ends"), i) + F.length(t["opening"])).alias("start"), F.length(t["text"]).alias("length")),
        ),
    )
    return turns.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["opening"], t["text"], F.lit(CLOSE))), "").alias("formatted"),
        F.filter(spans, lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_back(text: Column) -> Column:
    """The messages (role and text) that a formatted conversation holds."""
    parts = F.filter(F.split(text, CLOSE), lambda x: x != "")
    role = lambda x: F.substring_index(x, BETWEEN, 1)
    return F.transform(
        parts,
        lambda x: F.struct(
            unescaped(F.substr(role(x), F.lit(len(OPEN) + 1))).alias("role"),
            unescaped(F.substr(x, F.length(role(x)) + len(BETWEEN) + 1)).alias("text"),
        ),
    )


def loss_text(text: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(text, s["start"] + 1, s["length"]))), "")
