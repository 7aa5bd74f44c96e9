"""Rebuild conversations from their event logs and format them for training.

Events are partitioned by conversation, put in sequence and folded into final
messages by window functions: deltas append, edits and regenerations replace a
message and withdraw what had been said after it. The messages are rendered
with control strings around each turn, with spans for the loss on the
assistant's text, and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    """Text in which ``<|`` can't occur: one more backslash inside every ``<\\\\...|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into ``(conv_id, message, role, text)``, ``message`` ordering a conversation.

    ``events`` has ``conv_id``, ``seq`` (order of events), ``message`` (place of
    the message it belongs to), ``kind``, ``role`` and ``text``. A ``delta``
    appends to its message; ``message``, ``edit`` and ``regenerate`` start it
    anew. An edit or regeneration also withdraws all messages in later places
    written before it. The role is that of the last event to start the
    message, or of its first delta. A null text is empty; an unknown kind counts
    as ``message``; events with equal ``seq`` apply in order of their text.
    """
    own = Window.partitionBy("conv_id", "message")
    starts = ~F.coalesce(F.col("kind") == "delta", F.lit(False))
    redo = F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False))
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("seq", "message", "text", "role"))
    live = (
        events.withColumn("_n", order)
        .withColumn("_from", F.coalesce(F.max(F.when(starts, F.col("_n"))).over(own), F.min("_n").over(own)))
        .withColumn("_redone", F.max(F.when(redo, F.col("_n"))).over(own))
        .where("_n >= _from")
    )
    parts = live.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(F.struct("_n", F.coalesce("text", F.lit("")).alias("text")))).alias("_parts"),
        F.min(F.struct("_n", "role")).getField("role").alias("role"),
        F.max("_n").alias("_last"), F.max("_redone").alias("_redone"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn("_cut", F.max("_redone").over(earlier))
        .where("_cut is null or _last > _cut")
        .select("conv_id", "message", "role", F.array_join(F.col("_parts.text"), "").alias("text"))
    )


def turn_events(turns: DataFrame) -> DataFrame:
    """Read a table of finished turns ``(conv_id, turn, role, text)`` as events, one message each.

    Turns are in order of ``turn``, null last; turns with an equal number all stay, in order of role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text"))
    return turns.select("conv_id", place.alias("seq"), place.alias("message"), F.lit("message").alias("kind"), "role", "text")


def render(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_spans)``: one training text for each conversation.

    A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a
    newline, with control strings inside role and text escaped. ``loss_spans``
    lists ``start`` and ``length``, in code points from 0, of the texts of
    ``loss_role``. A null role is an empty one.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(NEWLINE))
    made = messages.withColumn("_head", F.concat(F.lit(START), role, F.lit("\n"))).withColumn("_body", escape(F.col("text")))
    made = made.withColumn("_turn", F.concat("_head", "_body", F.lit(END + "\n")))
    order = Window.partitionBy("conv_id").orderBy("message")
    start = F.sum(F.length("_turn").cast("long")).over(order) - F.length("_turn") + F.length("_head")
    span = F.when(F.col("role") == loss_role, F.struct(start.alias("start"), F.length("_body").cast("long").alias("length")))
    grouped = made.withColumn("_span", span).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", "_turn", "_span"))).alias("_turns")
    )
    return grouped.select(
        "conv_id", F.array_join(F.col("_turns._turn"), "").alias("formatted"),
        F.filter(F.col("_turns._span"), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``, unescaped."""
    pieces = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(piece: Column) -> Column:
        head = F.instr(piece, "\n")
        role = piece.substr(F.lit(1), head - 1)
        text = piece.substr(head + 1, F.length(piece) - head - len(END) - 1)
        return F.struct(unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between spans."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(formatted.substr((s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` for a table of finished turns; other columns are ignored."""
    return render(final_messages(turn_events(turns)))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what formatted conversations hold, read back from their texts."""
    read = formatted.withColumn("_turns", read_turns(F.col("formatted"))).withColumn("_loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
