"""Chat formatting: one training example for every assistant turn.

A turn is written ``<s>role``, a newline, its text and ``</s>``.  An example holds
all turns up to an assistant's reply, and only that reply is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that chat templates use as controls: <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
CONTROL = r"(/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Breaks control strings by a backslash after their first bracket; one more if some are there."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undoes ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def _role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _plain_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def chat_examples(turns: DataFrame) -> DataFrame:
    """Examples of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (from 1), the formatted ``text``, and
    ``loss_begin`` and ``loss_end``, the code points of the trained reply.  What
    follows a conversation's last reply comes as a last example with nothing to
    train on, so every turn is kept.

    Turns are ordered by ``turn``, nulls first; equal ones by role and text.  Null
    roles and texts count as empty, repeated rows as turns of their own, and rows
    with a null ``conv_id`` as one conversation.  Other columns are ignored.  An
    example is one row with all its context, so a conversation has to fit a row.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit("<s>"), _role(role), F.lit("\n"))
    parts = turns.select("conv_id", F.struct("turn", role.alias("role"), head.alias("head"), escape(text).alias("body")).alias("part"))
    chats = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))

    def walk(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["head"])
        end = begin + F.length(part["body"])
        last = F.struct(begin.alias("begin"), end.alias("end"), (end + 4).alias("stop"), (part["role"] == "assistant").alias("reply"))
        return F.struct((end + 4).alias("at"), F.concat(done["spans"], F.array(last)).alias("spans"))

    nothing = F.array().cast("array<struct<begin:int,end:int,stop:int,reply:boolean>>")
    spans = F.aggregate("parts", F.struct(F.lit(0).alias("at"), nothing.alias("spans")), walk, lambda done: done["spans"])
    whole = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit("</s>"))), "")
    placed = chats.select("conv_id", whole.alias("whole"), spans.alias("spans"))
    kept = F.filter("spans", lambda s: s["reply"] | (s["stop"] == F.element_at("spans", -1)["stop"]))
    examples = placed.select("conv_id", "whole", F.posexplode(kept).alias("at", "span"))
    return examples.select(
        "conv_id",
        (F.col("at") + 1).alias("example"),
        F.substring("whole", F.lit(1), F.col("span.stop")).alias("text"),
        F.col("span.begin").alias("loss_begin"),
        F.when(F.col("span.reply"), F.col("span.end")).otherwise(F.col("span.begin")).alias("loss_end"),
    )


def read_examples(examples: DataFrame) -> DataFrame:
    """Reads conversations back: ``conv_id``, ``turns`` (role and text), ``replies`` trained on, ``formatted_chars``."""
    reply = unescape(F.substring("text", F.col("loss_begin") + 1, F.col("loss_end") - F.col("loss_begin")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
    )
    blocks = F.filter(F.split("whole", "</s>"), lambda b: b != "")

    def parse(block: Column) -> Column:
        line = F.instr(block, F.lit("\n"))
        body = F.substring(block, line + 1, F.length(block))
        return F.struct(_plain_role(F.substring(block, F.lit(4), line - 4)).alias("role"), unescape(body).alias("text"))

    return whole.select("conv_id", F.transform(blocks, parse).alias("turns"), F.col("replies.reply").alias("replies"), "formatted_chars")
