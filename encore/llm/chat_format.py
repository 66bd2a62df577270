"""Training text from chat turns, as Spark expressions only.

A conversation becomes one string.  Adjacent turns of one role share a block, and every turn can be read back::

    <turn user>first text<and>second text</turn>
    <turn assistant>answer</turn>

``<``, ``>`` and backslashes of roles and texts are written as ``\\l``, ``\\g`` and ``\\b``, so that no text can pass for a
mark of the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}
AND, END = "<and>", "</turn>\n"


def escape(text: Column) -> Column:
    """The text without any character that the template's marks are made of."""
    for sign, written in ESCAPES.items():
        text = F.replace(text, F.lit(sign), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    for sign, written in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(written), F.lit(sign))
    return text


def format_conversations(
    turns: DataFrame,
    *,
    learn: str = "assistant",
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return (conversation, formatted, mask), one row per conversation.

    ``mask`` lists the runs of ``formatted`` in order as structs (chars, loss): ``loss`` is true on the texts of the role
    ``learn`` and nowhere else.  Turns are sorted by turn number, those without one first, and ties by role and text.
    Null roles and texts are empty, repeated rows are repeated turns, and rows without a conversation id form one
    conversation.  A conversation has to fit one string.
    """
    row = F.struct(
        F.col(turn_col).alias("turn"), escape(F.coalesce(F.col(role_col).cast("string"), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text"),
    )
    sorted_turns = turns.groupBy(F.col(conv_col).alias("conversation")).agg(F.array_sort(F.collect_list(row)).alias("turns"))

    none = F.expr("cast(array() AS array<struct<role: string, texts: array<string>>>)")

    def merge(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        same = F.coalesce(last["role"] == turn["role"], F.lit(False))
        own = F.when(same, F.concat(last["texts"], F.array(turn["text"]))).otherwise(F.array(turn["text"]))
        before = F.when(same, F.slice(blocks, F.lit(1), F.size(blocks) - 1)).otherwise(blocks)
        return F.concat(before, F.array(F.struct(turn["role"].alias("role"), own.alias("texts"))))

    merged = sorted_turns.select("conversation", F.aggregate("turns", none, merge).alias("blocks"))

    def pieces(block: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        no, learned = F.lit(False), block["role"] == escape(F.lit(learn))
        texts = F.transform(block["texts"], lambda t, i: F.array(piece(F.when(i > 0, AND).otherwise(""), no), piece(t, learned)))
        head = F.array(piece(F.concat(F.lit("<turn "), block["role"], F.lit(">")), no))
        return F.concat(head, F.flatten(texts), F.array(piece(F.lit(END), no)))

    parts = merged.select("conversation", F.flatten(F.transform("blocks", pieces)).alias("parts"))
    return parts.select(
        "conversation", F.array_join(F.col("parts.text"), "").alias("formatted"),
        F.transform("parts", lambda p: F.struct(F.length(p["text"]).cast("long").alias("chars"), p["loss"].alias("loss"))).alias("mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs (role, text)."""
    blocks = F.slice(F.split(formatted, "<turn "), F.lit(2), F.greatest(F.size(F.split(formatted, "<turn ")) - 1, F.lit(0)))

    def turns(block: Column) -> Column:
        role = F.substring_index(block, ">", 1)
        body = F.substr(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        return F.transform(F.split(body, AND), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    begin = F.struct(F.lit(1).cast("long").alias("at"), F.array().cast("array<string>").alias("texts"))

    def step(state: Column, run: Column) -> Column:
        own = F.substr(formatted, state["at"].cast("int"), run["chars"].cast("int"))
        texts = F.when(run["loss"], F.concat(state["texts"], F.array(own))).otherwise(state["texts"])
        return F.struct((state["at"] + run["chars"]).alias("at"), texts.alias("texts"))

    return unescape(F.array_join(F.aggregate(mask, begin, step, lambda s: s["texts"]), ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what is read back from the result: turns, learned text and lengths."""
    done = format_conversations(turns)
    done = done.select("*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("mask")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
