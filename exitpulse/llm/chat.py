"""Chat formatting by prefix-target expansion.

A conversation is written once as marked text. Every assistant turn then becomes
a row of its own: the text up to that reply is its context, and only the reply is
trainable. Each row holds its whole context, so the examples of a conversation
grow with the square of its turns; they are made row by row and never meet in memory.

A turn is ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts ``\\`` is
written ``\\b``, and ``<`` and ``[`` are written ``\\l`` and ``\\k`` where they could
begin a control string of this or another common template. Every backslash in
the output thus starts a two-character code and decoding is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Write a text so that it holds no control string."""
    t = F.replace(text, F.lit("\\"), F.lit("\\b"))
    t = F.regexp_replace(t, r"<(?=[|/A-Za-z])", r"\\l")
    return F.regexp_replace(t, r"\[(?=[/A-Z])", r"\\k")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    for code, plain in (("\\l", "<"), ("\\k", "["), ("\\b", "\\")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``formatted`` (the marked text) and ``examples``: for
    each assistant turn in order the place (from 0) where its trainable reply
    starts, and that reply as formatted. Turns go by number, null first; rows
    with equal numbers go by role and text. A null role or text counts as empty,
    rows with a null ``conv_id`` form one conversation, and a conversation
    without an assistant has no examples. Other columns are left out.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    head, body = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)), escape(F.col("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (rows.select("conv_id", "turn", role, text).withColumn("size", F.length(head) + F.length(body) + len(END))
              .select("conv_id", "role", F.row_number().over(order).alias("place"), (so_far - len(END) - F.length(body)).cast("int").alias("start"),
                      head.alias("head"), body.alias("body")))
    reply = F.when(F.col("role") == "assistant", F.struct("start", F.col("body").alias("reply")))
    turns = placed.select("conv_id", F.struct("place", F.concat("head", "body", F.lit(END)).alias("marked"), reply.alias("reply")).alias("t"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    return listed.select("conv_id", F.array_join("turns.marked", "").alias("formatted"), F.array_compact("turns.reply").alias("examples"))


def _expanded(conversations: DataFrame) -> DataFrame:
    """One row per trainable reply with ``example``, ``context`` and ``reply``; these are null where a conversation has none."""
    kept = [c for c in conversations.columns if c not in ("formatted", "examples")]
    return (conversations.select(*kept, "formatted", F.posexplode_outer("examples").alias("example", "at"))
            .select(*kept, "example", F.substring("formatted", F.lit(1), F.col("at.start")).alias("context"), F.col("at.reply").alias("reply")))


def example_texts(conversations: DataFrame) -> DataFrame:
    """One row per trainable reply: ``conv_id``, ``example`` (from 0), ``context``, ``reply``, both as formatted."""
    return _expanded(conversations.select("conv_id", "formatted", "examples")).filter("example is not null")


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation again: its turns (``role``, ``text``)."""
    parts = F.split(formatted, r"<\|turn\|>")

    def turn(part):
        halves = F.split(F.regexp_replace(part, r"<\|end\|>$", ""), r"<\|text\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), turn)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format ``rows``, expand them into examples and describe what both hold when they are read again.

    Per conversation: ``n_turns``, ``turns_sha256`` (of role, line break, text,
    line break per turn), ``loss_chars`` and ``loss_sha256`` (of the examples'
    replies, one after the other), ``formatted_chars``, ``n_examples`` and
    ``context_bytes`` (of all examples' contexts).
    """
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    told = (format_conversations(rows).withColumn("turns", read_turns(F.col("formatted")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "formatted", "examples"))
    examples = _expanded(told).withColumn("context", F.octet_length("context")).withColumn("reply", unescape(F.col("reply")))
    whole = examples.groupBy("conv_id", "n_turns", "turns_sha256", "formatted_chars").agg(
        F.coalesce(F.sum(F.length("reply")), F.lit(0)).alias("loss_chars"),
        F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"),
        F.count("example").alias("n_examples"), F.coalesce(F.sum("context"), F.lit(0)).alias("context_bytes"))
    return whole.select("conv_id", "n_turns", "turns_sha256", "loss_chars", F.sha2(F.array_join("replies.reply", ""), 256).alias("loss_sha256"),
                        "formatted_chars", "n_examples", "context_bytes")
