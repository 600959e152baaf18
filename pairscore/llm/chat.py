"""Chat formatting: one training text per conversation, with a loss mask.

The template, with a run of turns by one role in one block::

    <|turn|>role<|says|>text<|also|>next text<|end|>

A role's or text's own ``<|`` is written ``<\\|`` and its ``\\`` is doubled, so no text
can pass for a control string and every text can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, ALSO, END = "<|turn|>", "<|says|>", "<|also|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` restores it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the places, as struct ``(start, length)`` in characters from 0,
    of the trained role's texts.  Turns stand in the order of ``turn`` (null last),
    then role and text; adjacent turns of one role share a block.  Null texts and
    roles are empty; repeated rows are repeated turns; other columns are ignored; an
    empty table gives an empty result.
    """
    turn = F.struct(F.col("turn").isNull().alias("late"), F.col("turn").alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def marked(x: Column, i: Column) -> Column:
        """A turn's text with the control strings before and after it."""
        opens = (i == 0) | (F.get("turns", i - 1)["role"] != x["role"])
        closes = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != x["role"])
        return F.struct(
            F.when(opens, F.concat(F.lit(TURN), escape(x["role"]), F.lit(SAYS)))
            .otherwise(ALSO).alias("before"),
            escape(x["text"]).alias("text"), F.when(closes, END).otherwise("").alias("after"),
            (x["role"] == trained_role).alias("trained"))

    parts = chats.select("conv_id", F.transform("turns", marked).alias("parts"))
    # Where each part starts, carried along as one running total.
    none = F.array().cast("array<struct<start:int,length:int>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        span = F.struct(start.alias("start"), F.length(x["text"]).alias("length"))
        return F.struct(
            (start + F.length(x["text"]) + F.length(x["after"])).alias("at"),
            F.when(x["trained"], F.concat(state["spans"], F.array(span)))
            .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate("parts", F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                        lambda state: state["spans"])
    text = F.array_join(F.transform("parts", lambda x: F.concat(x["before"], x["text"], x["after"])), "")
    return parts.select("conv_id", text.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as an array of ``(role, text)``."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        halves = F.split(block, r"<\|says\|>", 2)
        role = unescape(F.substring(halves[0], len(TURN) + 1, 2**31 - 1))
        return F.transform(F.split(halves[1], r"<\|also\|>"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and digests of what formatted chats hold, read back from them.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss mask.
    """
    lost = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.col("formatted").substr(s["start"] + 1, s["length"]))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.withColumn("turns", read_turns(F.col("formatted"))).withColumn("lost", lost)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(said, 256).alias("turns_sha256"),
                    F.length("lost").cast("long").alias("loss_chars"),
                    F.sha2("lost", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
