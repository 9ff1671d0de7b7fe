"""Chat formatting with a grammar round trip.

A conversation becomes one text.  Each turn is written as

    <s>[INST] role [/INST]text</s>

A turn is first written with its role and text as they are, then parsed again.
If the parser recovers another role or text, because they contain control
strings, those are escaped: a backslash after the first character of
``<s>``, ``</s>``, ``[INST]`` or ``[/INST]`` makes ordinary text of it, and one
more backslash does the same to text that looks escaped already.  The parser
takes one backslash off again.

All of this uses built-in column functions.

Defined results: a null role or text is written as an empty one; turns are in
the order of their number, repeated numbers in the order of role and text, nulls
first; repeated rows are separate turns; rows without a conversation id form one
conversation; an empty table gives no conversations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<s>[INST] ", " [/INST]", "</s>"
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])(\\*)\\(/?(?:s>|INST\]))"
TURN = r"(?s)^<s>\[INST\] (.*?) \[/INST\](.*)$"


def escape(text):
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def unescape(text):
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def parse(formatted):
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.split(formatted, CLOSE, -1)
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda x: F.struct(
            unescape(F.regexp_extract(x, TURN, 1)).alias("role"), unescape(F.regexp_extract(x, TURN, 2)).alias("text")
        ),
    )


def format_conversations(turns: DataFrame, conv_col="conv_id", turn_col="turn", role_col="role", text_col="text") -> DataFrame:
    """One row per conversation: (conversation id, formatted, loss_spans).

    ``loss_spans`` lists the (start, end) of each assistant text in
    ``formatted``, in characters counted from 0, the end exclusive.
    """
    rows = turns.select(
        turns[conv_col].alias("conv"),
        turns[turn_col].alias("turn"),
        F.coalesce(turns[role_col], F.lit("")).alias("role"),
        F.coalesce(turns[text_col], F.lit("")).alias("text"),
    )

    def written(role, text):
        return F.concat(F.lit(OPEN), role, F.lit(MIDDLE), text, F.lit(CLOSE))

    plain = written(F.col("role"), F.col("text"))
    same = parse(plain) == F.array(F.struct(F.col("role").alias("role"), F.col("text").alias("text")))
    rows = rows.withColumn("escaped", ~same)
    for name in ("role", "text"):
        rows = rows.withColumn(f"{name}_out", F.when(F.col("escaped"), escape(F.col(name))).otherwise(F.col(name)))
    rows = rows.withColumn("piece", written(F.col("role_out"), F.col("text_out")))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("end", F.sum(F.length("piece")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - len(CLOSE))
    loss = F.when(F.col("role") == "assistant", F.struct((F.col("end") - F.length("text_out")).alias("start"), "end"))
    grouped = rows.select("conv", F.struct("place", "piece", loss.alias("loss")).alias("t")).groupBy("conv")
    return grouped.agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        F.col("conv").alias(conv_col),
        F.array_join("t.piece", "").alias("formatted"),
        F.filter("t.loss", lambda x: x.isNotNull()).alias("loss_spans"),
    )


def loss_text(formatted, loss_spans):
    """All text under the loss mask, unescaped, read from the formatted text."""
    parts = F.transform(
        loss_spans,
        lambda x: unescape(F.substring(formatted, (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int"))),
    )
    return F.array_join(parts, "")
