"""Rebuilding conversations from their event logs and rendering them for training, with built-in functions only.

A log has the columns ``conv_id``, ``turn`` (an integer that names a message and orders it in its conversation),
``seq`` (the order of the events), ``kind``, ``role`` and ``text``. The kinds are:

- ``start``: the message begins with ``text``.
- ``delta``: ``text`` is streamed onto its end.
- ``regenerate``: it is discarded and begins again with ``text``.
- ``edit``: it is replaced by ``text``. Deltas that still arrive belong to the stream that was cut short and are
  ignored.
- ``delete``: it is removed, unless a later start, regeneration or edit brings it back.

Logs are partitioned by conversation and *part*, a fixed range of turns. Folding and rendering share that one
shuffle, and a conversation of any length is spread over as many tasks as it has parts.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds.llm.tables import empty_if_null
from riskfeeds.operators.joins import find_hot_keys
from riskfeeds.operators.timeline import (
    chunk_hot_keys,
    add_running_aggregates,
    running_sum,
)

# The ChatML markers.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

EVENT_KINDS = ("start", "regenerate", "delta", "edit", "delete")
_PART_KEYS = ["conv_id", "part"]


def number_turns(turns: DataFrame) -> DataFrame:
    """Give each row ``(conv_id, turn, role, text)`` of a plain transcript table a turn of its own, from 0.

    Repeated rows all stay. Rows with the same turn are ordered by role and text, and those without one come last.
    A null role or text is empty, and a row without a conversation is left out.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.isnull("turn").alias("is_last"),
        "turn",
        *(empty_if_null(name).alias(name) for name in ("role", "text")),
    )
    order = ["is_last", "turn", "role", "text"]
    if find_hot_keys([rows], "conv_id"):
        numbered = add_running_aggregates(
            chunk_hot_keys(rows, "conv_id", order),
            ["conv_id"],
            order,
            place=running_sum(F.lit(1)),
        )
    else:
        # Partitioned by conversation alone, the rows need no further shuffle to be folded, rendered and audited.
        place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)) - 1
        numbered = rows.withColumn("place", place.cast("long"))
    return numbered.select("conv_id", F.col("place").alias("turn"), "role", "text")


def fold_events(events: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """``(conv_id, part, turn, role, text)``: the messages as the log leaves them.

    A message's role is the last one that its events name, or empty. A null text is empty. An event delivered twice
    counts once, and different events with one ``seq`` apply in the order of :data:`KINDS`, then of their texts.
    Events of an unknown kind, or without a conversation, turn or ``seq``, cannot be placed and are left out.
    """
    placeable = F.expr(
        "conv_id IS NOT NULL AND turn IS NOT NULL AND seq IS NOT NULL"
    ) & F.col("kind").isin(*EVENT_KINDS)
    precedence = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    event = F.struct(
        "seq",
        precedence.alias("precedence"),
        empty_if_null("text").alias("text"),
        "role",
        "kind",
    )
    delivery = F.struct("turn", "event")
    previous = F.lag(delivery).over(
        Window.partitionBy(*_PART_KEYS).orderBy("turn", "event")
    )
    histories = (
        events.where(placeable)
        .select(
            "conv_id",
            F.expr(f"turn DIV {turns_per_part}").alias("part"),
            "turn",
            event.alias("event"),
        )
        .withColumn("is_redelivered", delivery.eqNullSafe(previous))
        .where("NOT is_redelivered")
        .groupBy(*_PART_KEYS, "turn")
        .agg(F.sort_array(F.collect_list("event")).alias("history"))
    )
    # The fold tracks which events make up the text, so that no growing string is copied once per delta.
    folded = histories.withColumn(
        "state",
        F.aggregate(
            "history", _make_state(F.lit(0), F.lit(0), F.lit("start")), _apply_event
        ),
    )
    opening = F.col("state.opening")
    status = F.col("state.status")
    standing = F.slice(
        "history", opening + 1, F.when(status == "edit", 1).otherwise(F.size("history"))
    )
    role = F.coalesce(
        F.try_element_at(F.array_compact("history.role"), F.lit(-1)), F.lit("")
    )
    message = F.struct(
        role.alias("role"), F.array_join(standing["text"], "").alias("text")
    )
    return folded.select(
        *_PART_KEYS, "turn", F.inline(F.when(status != "delete", F.array(message)))
    )


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, part, formatted, loss_spans)`` from folded messages; a conversation is its parts in order.

    Each turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Texts pass through :func:`escape` and roles are
    percent-encoded, so neither can forge a marker. ``loss_spans`` are the code points ``[start, end)`` of
    ``formatted`` that hold the texts of ``trained_role``.
    """
    head = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns = messages.withColumn(
        "rendered", F.concat(head, escape(F.col("text")), F.lit(TURN_END))
    )
    ends = turns.withColumn(
        "end",
        F.sum(F.length("rendered")).over(
            Window.partitionBy(*_PART_KEYS).orderBy("turn")
        ),
    )
    span = F.struct(
        (F.col("end") - F.length("rendered") + F.length(head)).alias("start"),
        (F.col("end") - len(TURN_END)).alias("end"),
    )
    return ends.groupBy(*_PART_KEYS).agg(
        concat_ordered("turn", F.col("rendered")).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span))).alias(
            "loss_spans"
        ),
    )


def format_chats(
    events: DataFrame, trained_role: str = "assistant", turns_per_part: int = 512
) -> DataFrame:
    """Fold an event log with :func:`fold_events` and :func:`render` the messages."""
    return render_messages(fold_events(events, turns_per_part), trained_role)


def parse_rendered_chats(chats: DataFrame) -> DataFrame:
    """Add what rendered parts say: ``turns``, a list of ``(role, text)``, and ``trained_text``, all under the mask."""

    def turn(rendered: Column) -> Column:
        fields = F.split(F.substr(rendered, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    def masked(span: Column) -> Column:
        return unescape(
            F.substr("formatted", span["start"] + 1, span["end"] - span["start"])
        )

    return chats.withColumns(
        {
            "turns": F.transform(
                F.array_remove(F.split("formatted", re.escape(TURN_END)), ""), turn
            ),
            "trained_text": F.array_join(F.transform("loss_spans", masked), ""),
        }
    )


def compute_digests(chats: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what :func:`read_back` finds, to audit a rendered set.

    A digest cannot be merged from parts, so this step, unlike formatting, needs each conversation in one task.
    """
    line = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return (
        parse_rendered_chats(chats)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sha2(concat_ordered("part", F.array_join(line, "")), 256).alias(
                "turns_sha256"
            ),
            F.sum(F.length("trained_text")).alias("loss_chars"),
            F.sha2(concat_ordered("part", F.col("trained_text")), 256).alias(
                "loss_sha256"
            ),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
    )


def escape(text: Column) -> Column:
    """Put a backslash after each ``<`` that precedes a bar or a backslash. No ``<|`` is left, and all else stays."""
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """The reverse of :func:`escape`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def concat_ordered(key: str, text: Column) -> Column:
    """An aggregate: a group's texts, concatenated in the order of a key."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(key, text.alias("text"))))["text"], ""
    )


def _make_state(seen: Column, opening: Column, status: Column) -> Column:
    """After ``seen`` events, the message stands as event number ``opening``, of kind ``status``, began it."""
    return F.struct(
        seen.alias("seen"), opening.alias("opening"), status.alias("status")
    )


def _apply_event(state: Column, event: Column) -> Column:
    begun_anew = _make_state(state["seen"] + 1, state["seen"], event["kind"])
    return F.when(
        event["kind"] == "delta", state.withField("seen", state["seen"] + 1)
    ).otherwise(begun_anew)
