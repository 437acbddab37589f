"""Conversations as training examples for a chat model.

Every reply of the assistant becomes an example of its own: all turns before it are context,
and only the reply is trained on. Markers tell the turns apart. Whatever looks like a marker
or another model's control token inside a text gets a backslash, so that nobody can fake a
turn; reading back takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
REPLIES = "assistant"
#: What follows the first character of a control string: <|name|>, <s>, </s>, [INST] and [/INST].
_ANGLED, _SQUARE = r"(?:\|\w*\|>|/?s>)", r"/?INST\]"


def escape(text: Column) -> Column:
    """``text`` with a backslash after the first character of each control string.

    Control strings that have backslashes there already get one more, so ``unescape`` is exact.
    """
    return F.regexp_replace(text, rf"(<(?=\\*{_ANGLED})|\[(?=\\*{_SQUARE}))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(<(?=\\+{_ANGLED})|\[(?=\\+{_SQUARE}))\\", "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One example for each reply in ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by ``turn``, those without one first, and equal ones by their formatted text. A NULL
    role or text is empty. Rows without a ``conv_id`` are conversations of one turn each. Columns:
    ``conv_id``, ``lone`` (tells conversations without an id apart, else NULL), ``reply`` (its
    place in the conversation, from 0), ``text`` (context and reply, formatted), ``loss_start``
    and ``loss_chars`` (the trainable part of ``text``, in characters).

    Turns that no reply follows are in one more example, with nothing to train on, so that
    each conversation's last example holds all of it (``whole``).
    """
    said = escape(F.coalesce("text", F.lit("")))
    marked = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(SEPARATOR), said, F.lit(END + "\n"))
    # All texts are formatted here, once. Each conversation's are only joined from then on.
    rows = conversations.select(
        "conv_id",
        F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("lone"),
        F.struct("turn", marked.alias("marked"), F.when(F.col("role") == REPLIES, F.char_length(said)).alias("chars")).alias("turn"),
    )
    whole = rows.groupBy("conv_id", "lone").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    turns = whole.select("conv_id", "lone", "turns", F.posexplode("turns").alias("reply", "turn"))
    text = F.array_join(F.slice("turns.marked", 1, F.col("reply") + 1), "")
    last = F.col("reply") == F.size("turns") - 1
    loss_chars = F.coalesce("turn.chars", F.lit(0)).alias("loss_chars")
    return (
        turns.where(F.col("turn.chars").isNotNull() | last)
        .select("conv_id", "lone", "reply", last.alias("whole"), text.alias("text"), loss_chars)
        .withColumn("loss_start", F.char_length("text") - F.col("loss_chars") - len(END + "\n"))
    )


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted example, as they were before formatting."""

    def turn(marked: Column) -> Column:
        fields = F.split(marked, rf"<\|im_(?:sep|end)\|>")
        return F.struct(unescape(F.get(fields, F.lit(0))).alias("role"), unescape(F.get(fields, F.lit(1))).alias("text"))

    return F.transform(F.filter(F.split(text, r"<\|im_start\|>"), lambda marked: marked != ""), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from them.

    ``turns_sha256`` covers role and text of all turns, a line break after each; ``loss_chars``
    and ``loss_sha256`` all that is trained on, in order; ``formatted_chars`` the length of all examples.
    """
    trained = F.expr("substring(text, loss_start + 1, loss_chars)")
    held = (
        reply_examples(conversations)
        # Grouping copies its rows, so the contexts are left behind first.
        .select(
            "conv_id",
            "lone",
            F.when(F.col("whole"), F.col("text")).alias("conversation"),
            F.struct("reply", unescape(trained).alias("text")).alias("trained"),
            F.char_length("text").alias("chars"),
        )
        .groupBy("conv_id", "lone")
        .agg(
            F.max("conversation").alias("conversation"),
            F.array_sort(F.collect_list("trained")).alias("trained"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            read_turns(F.col("conversation")).alias("turns"),
            F.array_join("trained.text", "").alias("loss"),
            "formatted_chars",
        )
    )
    lines = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return held.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
