"""Formatting conversations for training on the assistant's replies.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Inside roles and
texts a backslash goes before every backslash and between ``<`` and ``|``, so
nothing that a participant writes can be taken for a mark, and removing the
backslashes gives the original back.

Every assistant turn becomes an example of its own, whose context is all that
comes before it and of which only the reply is trained on.  Conversations are
kept as one text each; ``expand_replies`` writes the examples out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """The text with its marks made harmless; NULL becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undoes :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, the whole conversation, and
    ``replies``: which of its turns, from 1, the assistant wrote, and where their
    texts start and end in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left behind.  Turns go by number, NULL first, and equal numbers by role
    and text; repeated rows are turns of their own.  Rows without a
    ``conv_id`` form one conversation.  Starts and ends count characters from 0.
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    written = turns.select(
        "conv_id", "turn", "role", "text",
        F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("opening"),
        text.alias("body"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    length = F.length("opening") + F.length("body") + len(END)
    placed = written.select(
        "conv_id", "opening", "body", F.coalesce(F.col("role") == ASSISTANT, F.lit(False)).alias("trained"),
        F.row_number().over(in_order).alias("place"),
        (F.sum(length).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)).alias("start"),
    )
    row = F.struct("place", "start", "trained", "opening", "body")
    span = lambda t: F.struct(t.place.alias("place"), t.start.alias("start"), (t.start + F.length(t.body)).alias("end"))
    return placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns")).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t.opening, t.body, F.lit(END))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.trained), span).alias("replies"),
    )


def expand_replies(conversations: DataFrame) -> DataFrame:
    """One training example per assistant turn of the formatted conversations:
    ``conv_id``, ``example`` (from 0), ``text`` (the conversation up to the end
    of that turn), ``context_chars`` (so much of the text is context) and
    ``reply``, which follows the context up to the end mark and is all that is
    trained on.

    Each text repeats the turns before its own, so together they grow with the
    square of a conversation's turns.
    """
    each = conversations.select("conv_id", "formatted", F.posexplode("replies").alias("example", "r"))
    written = F.substr("formatted", F.lit(1), (F.col("r.end") + len(END)).cast("int"))
    examples = each.select("conv_id", "example", written.alias("text"), F.col("r.start").alias("context_chars"))
    after_context = F.substr("text", (F.col("context_chars") + 1).cast("int"))
    return examples.withColumn("reply", F.substring_index(after_context, END, 1))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (``role``, ``text``)."""
    written = F.split(formatted, r"<\|end\|>", -1)
    parts = F.transform(F.slice(written, 1, F.size(written) - 1), lambda t: F.split(t, r"<\|text\|>", -1))
    return F.transform(
        parts, lambda p: F.struct(unescape(F.substr(p[0], F.lit(len(TURN) + 1))).alias("role"), unescape(p[1]).alias("text"))
    )


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Formats the conversations, expands the replies, and reads both back.

    Returns per conversation its number of turns, a SHA-256 digest of all roles
    and texts, the characters trained on with their digest, the length of the
    formatted text, the number of examples, and a digest of their texts' digests.
    """
    conversations = format_conversations(turns)
    example = F.struct("example", "reply", F.sha2("text", 256).alias("digest"))
    replies = expand_replies(conversations).groupBy("conv_id").agg(F.array_sort(F.collect_list(example)).alias("examples")).select(
        "conv_id",
        F.array_join(F.transform("examples", lambda e: unescape(e.reply)), "").alias("trained"),
        F.size("examples").cast("bigint").alias("n_examples"),
        F.array_join("examples.digest", "").alias("digests"),
    )
    read = conversations.select("conv_id", F.length("formatted").cast("bigint").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    trained = F.coalesce("trained", F.lit(""))
    return read.join(replies.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
        F.coalesce("n_examples", F.lit(0)).alias("n_examples"),
        F.sha2(F.coalesce("digests", F.lit("")), 256).alias("examples_sha256"),
    )
