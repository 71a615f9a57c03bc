"""Convert a chat event log into training texts with loss masks, using only Spark SQL functions.

The log has one row per event, with columns `conv_id`, `seq` (the sequence number within the conversation),
`message_id`, `kind`, `role` and `text`. The event kinds are:

- `message`: starts a message with this text;
- `delta`: appends a streamed chunk to the message;
- `edit`: replaces the message text with the author's revision;
- `regenerate`: discards the text so far and restarts the message with this text;
- `delete`: removes the message, unless an edit or a regeneration follows.

The log is shuffled once, by conversation. If any conversation is very long, events are instead replayed per message
and rendered per part, so that no task has to hold that entire conversation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    expr,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from larder.llm.corpus import prevent_inlining

# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
EVENT_KINDS = ("message", "regenerate", "edit", "delta", "delete")

# Conversations that exceed this event count or text size are not assigned to a single task.
MAX_EVENTS_PER_GROUP = 100_000
MAX_BYTES_PER_GROUP = 64 << 20

_MAX_LONG = 2**63 - 1


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log into final messages: `conv_id`, `message_id`, `position` (first `seq`), `role`, `text`.

    Events may arrive out of order, and duplicates are dropped. Ties on `seq` are broken by `EVENT_KINDS` order, then
    by role and text; a null `seq` sorts last. Events with a null or unknown kind are ignored. Null text is treated as
    empty, the role is the first non-null one (or empty), and null ids are grouped like any other id. Extra columns
    are ignored, and an empty log produces no messages.
    """
    event = struct(
        coalesce(col("seq").cast("long"), lit(_MAX_LONG)).alias("seq"),
        array_position(lit(list(EVENT_KINDS)), col("kind")).alias("precedence"),
        "kind",
        "role",
        "text",
    )
    valid_events = events.filter(col("kind").isin(*EVENT_KINDS))
    histories = valid_events.groupBy("conv_id", "message_id").agg(
        sort_array(collect_set(event)).alias("events")
    )
    # Only the last non-delta event and the deltas after it contribute to the final text.
    restart_positions = transform(
        "events.kind", lambda kind, i: when(kind != "delta", i + 1).otherwise(1)
    )
    histories = histories.select(
        "*", prevent_inlining(array_max(restart_positions)).alias("restart")
    )
    return histories.filter(
        element_at("events.kind", col("restart")) != "delete"
    ).select(
        "conv_id",
        "message_id",
        col("events")[0]["seq"].alias("position"),
        coalesce(get(array_compact("events.role"), 0), lit("")).alias("role"),
        array_join(F.slice("events.text", col("restart"), size("events")), "").alias(
            "text"
        ),
    )


def render_messages(
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_end: bool = False,
    part_span: int = 4096,
    ties_by: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Render replayed messages as ChatML, returning `conv_id`, `part`, `n_turns`, `text` and `loss_spans`.

    Conversations are split into one part per `part_span` positions, so most have a single part. Concatenating the
    parts in order gives the full conversation. `loss_spans` are the code point ranges [`start`, `stop`) covering the
    text from `loss_roles`, including the end delimiter if `loss_on_end` is set. The `ties_by` columns break ties on
    position; if ids are arbitrary, use `role` and `text` for an id-independent order. Messages with a null `seq` go
    in a final part. Nothing is truncated.
    """
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    turn = concat(header, escape(col("text")), lit(TURN_END + "\n"))
    turns = messages.withColumns(
        {"part": expr(f"position div {int(part_span)}"), "length": length(turn)}
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("position", *ties_by)
    end_offset = F.sum("length").over(
        part_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    span = struct(
        (end_offset - col("length") + length(header)).cast("int").alias("start"),
        (end_offset - len("\n" if loss_on_end else TURN_END + "\n"))
        .cast("int")
        .alias("stop"),
    )
    fields = (
        span.alias("span"),
        col("role").isin(*loss_roles).alias("has_loss"),
        turn.alias("turn"),
    )
    turns_with_spans = turns.select("conv_id", "part", struct(*fields).alias("placed"))
    parts = turns_with_spans.groupBy("conv_id", "part").agg(
        sort_array(collect_list("placed")).alias("turns")
    )
    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join("turns.turn", "").alias("text"),
        F.filter("turns", lambda turn: turn["has_loss"])["span"].alias("loss_spans"),
    )


def format_chats(
    events: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_end: bool = False,
    max_events_per_group: int = MAX_EVENTS_PER_GROUP,
    max_bytes_per_group: int = MAX_BYTES_PER_GROUP,
    ties_by: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Format an event log with `replay_events` and `render_messages`. The two limits only affect the query plan."""
    is_oversized = (count("*") > max_events_per_group) | (
        F.sum(octet_length("text")) > max_bytes_per_group
    )
    if (
        events.groupBy("conv_id")
        .agg(is_oversized.alias("is_long"))
        .filter("is_long")
        .isEmpty()
    ):
        events = events.repartition("conv_id")
    return render_messages(
        replay_events(events), loss_roles, loss_on_end, ties_by=ties_by
    )


def escape(text: Column) -> Column:
    """Escape special tokens by inserting an extra backslash between `<` and `|`. Other text is unchanged."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(rendered: Column) -> Column:
    """Parse rendered ChatML into an array of turns, each with its `role` and unescaped `text`."""

    def parse_turn(turn: Column) -> Column:
        header_and_text = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(header_and_text[0]).alias("role"),
            unescape(header_and_text[1]).alias("text"),
        )

    turns = F.filter(
        split(rendered, re.escape(TURN_END) + "\n"), lambda turn: turn != ""
    )
    return transform(turns, parse_turn)


def extract_loss_texts(rendered: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text covered by each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substr(rendered, span["start"] + 1, span["stop"] - span["start"])
        ),
    )
