"""Chat conversations as training examples: one per assistant reply, with all turns before it.

Only the reply is trained on.  Turns are marked with control strings, and the same strings inside
texts are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Keep control strings out of a text: a backslash goes before every ``\\`` and into every ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(
    conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per assistant turn: ``formatted`` text, and the span of the reply to train on.

    ``loss_start`` and ``loss_chars`` count code points.  Turns after the last reply, or a conversation
    without one, give one more example with an empty span, so no turn is lost.  ``example`` numbers the
    rows of a conversation.  Turns are ordered by number, then role and text; repeated rows stay.  Null
    roles and texts are empty, null turn numbers come first, and null keys form one conversation.
    """
    row = F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    turns = conversations.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    # A line break ends the role, so one inside it is escaped as well.
    opened = lambda t: F.concat(F.lit(TURN_START), F.replace(escape(t["role"]), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    closed = F.lit(TURN_END + "\n")
    marked = turns.select(
        "key", F.transform("turns", lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"), opened(t).alias("head"), escape(t["text"]).alias("body")
        )).alias("turns"),
    ).withColumn("whole", F.transform("turns", lambda t: F.concat(t["head"], t["body"], closed)))
    size = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), size), lambda i: F.get("turns", i - 1)["reply"] | (i == size))
    last = F.get("turns", F.col("end") - 1)
    before = F.concat(F.array_join(F.slice("whole", F.lit(1), F.col("end") - 1), ""), last["head"])
    return marked.select("key", "turns", "whole", F.posexplode(ends).alias("example", "end")).select(
        F.col("key").alias(key), "example",
        F.concat(before, last["body"], closed).alias("formatted"),
        F.length(before).alias("loss_start"),
        F.when(last["reply"], F.length(last["body"])).otherwise(0).alias("loss_chars"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted example, unescaped."""
    pattern = r"(?s)^((?:[^\\\n]|\\.)*+)\n(.*)<\|im_end\|>\n$"
    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda part: F.struct(
        unescape(F.regexp_extract(part, pattern, 1)).alias("role"),
        unescape(F.regexp_extract(part, pattern, 2)).alias("text"),
    ))


def read_replies(examples: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation, read back from its examples: ``turns``, trained ``replies`` and ``formatted_chars``."""
    reply = unescape(F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_chars")))
    return examples.groupBy(key).agg(
        read_turns(F.max_by("formatted", "example")).alias("turns"),
        F.transform(
            F.sort_array(F.collect_list(F.when(F.col("loss_chars") > 0, F.struct("example", reply.alias("text"))))),
            lambda r: r["text"],
        ).alias("replies"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
