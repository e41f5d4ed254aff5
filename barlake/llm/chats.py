"""Chat formatting from an event log.

A conversation reaches the log as events: streamed ``delta`` parts of a message, an ``edit``
that replaces all of it, or a ``regenerate`` that discards it so that new parts follow.
Events are partitioned by conversation and message, sorted by sequence number and folded
to the final text; messages then become one string with marked turns. All of it is
DataFrame functions.

The template writes a turn as ``### role: text</turn>`` and a line end. Inside roles and texts
the characters that could form such marks are written as escapes, so no text can end its
own turn and every turn can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "### ", ": ", "</turn>\n"
#: Characters that marks are made of, and the letters that stand for them after a backslash.
ESCAPES = {"<": "l", "#": "h", ":": "c"}


def escaped(text: Column) -> Column:
    """The text without characters that marks are made of."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for character, letter in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit("\\" + letter))
    return text


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given. Doubled backslashes are set apart first, so that they start no escape."""

    def restored(part: Column) -> Column:
        for character, letter in ESCAPES.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(character))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), restored), "\\")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold ``conv_id``, ``message``, ``seq``, ``kind``, ``role``, ``text`` events to one row for each message.

    A message is what its last edit or regeneration and the parts after it say; null text counts as empty. Its
    role is that of its first event. Messages without any event do not exist; an event of another kind is an error.
    """
    kind = F.when(F.col("kind").isin("delta", "edit", "regenerate"), F.col("kind")).otherwise(F.raise_error(F.concat(F.lit("unknown event: "), F.coalesce("kind", F.lit("null")))))
    event = F.struct("seq", kind.alias("kind"), F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text"), "role")
    folded = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("events"))
    restart = F.array_max(F.transform("events", lambda e, k: F.when(e["kind"] != "delta", k).otherwise(0)))
    folded = folded.withColumn("restart", restart)
    return folded.select(
        "conv_id", "message", F.coalesce(F.col("events")[0]["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(F.slice("events", F.col("restart") + 1, F.size("events")), lambda e: e["text"]), "").alias("text"),
    )


def formatted_chats(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``conv_id``, the ``formatted`` conversation, and its ``segments`` as ``{text, loss}``.

    Segments joined give the formatted string; ``loss`` marks those that a model should learn, the texts of
    ``learn_from``. Turns stand in the order of ``message``.
    """
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("message", "role", "text"))).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(START), escaped(t["role"]), F.lit(SEPARATOR)), F.lit(False)),
                segment(escaped(t["text"]), t["role"] == learn_from),
                segment(F.lit(END), F.lit(False)),
            ),
        )
    )
    chats = turns.select("conv_id", parts.alias("segments"))
    return chats.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``{role, text}``."""
    written = F.split(formatted, END)
    middle = lambda turn: F.locate(SEPARATOR, turn)
    return F.transform(
        F.slice(written, 1, F.size(written) - 1),
        lambda turn: F.struct(
            unescaped(F.substring(turn, F.lit(len(START) + 1), middle(turn) - len(START) - 1)).alias("role"),
            unescaped(F.substring(turn, middle(turn) + len(SEPARATOR), F.char_length(turn))).alias("text"),
        ),
    )


def learned_text(segments: Column) -> Column:
    """All text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
