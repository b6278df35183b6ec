"""Conversations as training text, built and read back with Spark expressions only.

The turns of a conversation are collected, sorted and joined into one string. Adjacent turns of one
role share a block; a separator keeps their texts apart. Control strings that occur inside a text
are escaped, so that a text can never open or close a turn and the original turns can be read back.

    <<SYS>>be brief<</SYS>>[INST]hello<sep>anyone?[/INST]<s>hi</s>

Other roles are written ``<turn>role<sep>text</turn>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("<turn>", "</turn>")
SEPARATOR = "<sep>"

# What follows the first character of each control string.
_TAILS = r"(<SYS>>|</SYS>>|/?INST\]|/?s>|/?turn>|sep>)"
_BLOCKS = r"(?s)<<SYS>>.*?<</SYS>>|\[INST\].*?\[/INST\]|<s>.*?</s>|<turn>.*?</turn>"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of every control string, escaped ones included."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAILS, r"$1$2$3")


def _marker(role: Column, side: int) -> Column:
    other = F.concat(F.lit(OTHER[0]), escape(role), F.lit(SEPARATOR)) if side == 0 else F.lit(OTHER[1])
    out = F.when(role == "system", MARKERS["system"][side])
    for name in ("user", "assistant"):
        out = out.when(role == name, MARKERS[name][side])
    return out.otherwise(other)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``rows`` has conv_id, turn, role and text. Turns are ordered by turn, then role, then text; null
    roles and texts count as empty, and rows without a conv_id are one conversation. ``loss_spans``
    lists (start, length) in characters of ``formatted``, start from 0, for every assistant text:
    what a model is trained to produce, without markers. One conversation is one value, so it has to
    fit in a row.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        # Before the first array element and after the last there is no neighbour: get() gives null.
        opens = F.coalesce(F.get(F.col("turns"), i - 1)["role"] != t["role"], F.lit(True))
        closes = F.coalesce(F.get(F.col("turns"), i + 1)["role"] != t["role"], F.lit(True))
        return F.struct(
            F.when(opens, _marker(t["role"], 0)).otherwise(F.lit(SEPARATOR)).alias("before"),
            escape(t["text"]).alias("text"),
            F.when(closes, _marker(t["role"], 1)).otherwise(F.lit("")).alias("after"),
            (t["role"] == "assistant").alias("learned"),
        )

    def advance(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["before"])
        span = F.struct(start.alias("start"), F.length(p["text"]).alias("length"))
        return F.struct(
            (start + F.length(p["text"]) + F.length(p["after"])).alias("at"),
            F.when(p["learned"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    marked = turns.select("conv_id", F.transform("turns", pieces).alias("pieces"))
    return marked.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.aggregate("pieces", begin, advance, lambda s: s["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), exactly as they went in."""

    def turns_of(block: Column) -> Column:
        def inner(markers: tuple[str, str]) -> Column:
            return F.substring(block, F.lit(len(markers[0]) + 1), F.length(block) - len(markers[0]) - len(markers[1]))

        def texts(role: Column, parts: Column) -> Column:
            return F.transform(parts, lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

        out = None
        for name, markers in MARKERS.items():
            case = texts(F.lit(name), F.split(inner(markers), SEPARATOR))
            out = F.when(block.startswith(markers[0]), case) if out is None else out.when(block.startswith(markers[0]), case)
        parts = F.split(inner(OTHER), SEPARATOR)
        return out.otherwise(texts(unescape(parts[0]), F.slice(parts, F.lit(2), F.size(parts))))

    return F.flatten(F.transform(F.regexp_extract_all(formatted, F.lit(_BLOCKS), F.lit(0)), turns_of))


def summarize_formatted(conversations: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations: their turns and their learned text."""
    turns = read_turns(F.col("formatted"))
    learned = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
    )
    read = conversations.select(
        "conv_id", turns.alias("turns"), F.array_join(learned, "").alias("learned"), F.length("formatted").alias("n")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.col("n").cast("bigint").alias("formatted_chars"),
    )
