"""Chat formatting with Spark expressions only.

The turns of a conversation are collected as structs and sorted, adjacent turns of one role
share a header, and all is joined to one text:

    ### user: first text</turn>second text</turn>
    ### assistant: answer</turn>

Backslashes escape what would read as a mark inside a text, so the turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADER, AFTER_ROLE, END = "### ", ": ", "</turn>"


def escaped(text: Column) -> Column:
    """Without ``###`` and ``</turn>``; a backslash comes before what follows it literally."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.regexp_replace(text, "#(?=##)", r"#\\")
    return F.replace(text, F.lit(END), F.lit(r"<\/turn>"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``, the places
    (``start``, ``end`` in code points, end exclusive) of the texts to learn from.

    ``turns`` holds ``conv_id``, ``turn``, ``role``, ``text``. Rows go by turn, then role and
    text; null roles and texts are empty, repeated rows stay, rows without a ``conv_id`` are one
    conversation. Texts are escaped and placed before they are collected; what one task must
    hold is one conversation's formatted text.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.lag("role").over(order)
    header = F.concat(F.when(before.isNotNull(), "\n").otherwise(""), F.lit(HEADER),
                      F.replace(escaped(F.col("role")), F.lit(":"), F.lit(r"\:")), F.lit(AFTER_ROLE))
    placed = (rows.withColumns({"nth": F.row_number().over(order), "new": before.isNull() | (before != F.col("role"))})
              .withColumn("body", escaped(F.col("text")))
              .withColumn("part", F.concat(F.when(F.col("new"), header).otherwise(""), "body", F.lit(END))))
    end = F.sum(F.length("part").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END)
    placed = placed.select("conv_id", F.struct("nth", "part", (F.col("role") == learnt_role).alias("learnt"),
                                               (end - F.length("body")).alias("start"), end.alias("end")).alias("turn"))
    collected = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return collected.select(
        "conv_id", F.concat(F.array_join("turns.part", ""), F.lit("\n")).alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.learnt), lambda t: F.struct(t.start.alias("start"), t.end.alias("end"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    def turns(block: Column) -> Column:
        role = F.substring_index(block, AFTER_ROLE, 1)
        texts = F.split(F.substring(block, F.length(role) + len(AFTER_ROLE) + 1, F.length(block)), END)
        return F.transform(F.slice(texts, 1, F.size(texts) - 1), lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, HEADER)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from every formatted conversation: number and digest of its turns,
    length and digest of the text to learn from, and the formatted length."""
    read = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))).withColumn("learnt", F.array_join(
        F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), (s.start + 1).cast("int"), (s.end - s.start).cast("int")))), ""))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
