"""Convert a chat service's event log to training text with a loss mask, using only Spark SQL functions.

An event has ``conv_id, turn, message_id, seq, kind, role, text``. The first three form the message key, ``seq`` orders
the events within a conversation, and ``kind`` is one of:

- ``message``: start the message with this text.
- ``delta``: append this text.
- ``edit`` or ``regenerate``: discard the current content and restart the message with this text.
- ``delete``: mark the message as deleted until it is restarted.

Events are replayed per message, and messages are grouped into *sections* of ``TURNS_PER_SECTION`` consecutive turns,
so a very large conversation is distributed across tasks. Only ``render_conversations`` aggregates a whole conversation
into one row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewmart.llm.expressions import let

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURNS_PER_SECTION = 256
_REWRITE_KINDS = ("edit", "regenerate")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    If a role or text contains one of these markers, a ``reserved`` token or ``&#``, the first character of the match is
    escaped as a numeric character reference such as ``&#60;``. This prevents turn injection and is reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not all(re.fullmatch("[^&;#0-9][^&;]*", token) for token in self.controls):
            raise ValueError(
                "a control string must not look like a part of a numeric reference"
            )
        if any(
            marker[0] in other[1:]
            for marker in self.controls[:3]
            for other in self.controls[:3]
        ):
            raise ValueError(
                "a marker's first character must not recur inside a marker"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def _tails_by_lead(self) -> dict[str, list[str]]:
        suffixes = {"&": ["#"]}
        for token in self.controls:
            suffixes.setdefault(token[0], []).append(token[1:])
        return suffixes

    def escape(self, text: Column) -> Column:
        for char, suffixes in self._tails_by_lead().items():
            text = F.regexp_replace(
                text,
                f"{re.escape(char)}(?={'|'.join(map(re.escape, suffixes))})",
                f"&#{ord(char)};",
            )
        return text

    def unescape(self, text: Column) -> Column:
        for char in reversed(self._tails_by_lead()):
            text = F.replace(text, F.lit(f"&#{ord(char)};"), F.lit(char))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of ``role, text`` structs."""

        def parse_turn(fields: Column) -> Column:
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        turns = F.filter(
            F.split(formatted, re.escape(self.turn_start)), lambda _, index: index > 0
        )
        end_pattern = f"{re.escape(self.role_end)}|{re.escape(self.turn_end)}"
        return F.transform(
            turns, lambda turn: let(F.split(turn, end_pattern), parse_turn)
        )

    def read_loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each loss span in a conversation."""

        def extract_span(encoded: Column, span: Column) -> Column:
            span_bytes = F.substring(
                encoded, span["byte_start"] + 1, span["byte_end"] - span["byte_start"]
            )
            return self.unescape(span_bytes.cast("string"))

        return let(
            formatted.cast("binary"),
            lambda encoded: F.transform(
                loss_spans, lambda span: extract_span(encoded, span)
            ),
        )


def section_key() -> Column:
    """Return a row's section key as a ``conv_id, number`` struct. Keys sort in turn order, with null turns last."""
    section_number = F.coalesce(
        F.expr(f"turn div {TURNS_PER_SECTION}"), F.lit(2**63 - 1)
    )
    return F.struct("conv_id", section_number.alias("number"))


def _turn_order_window(partition_col: str) -> WindowSpec:
    return Window.partitionBy(partition_col).orderBy(
        F.asc_nulls_last("turn"), F.asc_nulls_last("message_id")
    )


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert each completed turn (``conv_id, turn, role, text``) to a ``message`` event.

    Rows with the same turn, including duplicates, become separate messages, ordered by role and text with nulls last.
    """
    # Event replay and rendering reuse this partitioning, so the texts are shuffled only once.
    partitioned = turns.repartition(section_key())
    turn_window = Window.partitionBy(section_key(), "turn").orderBy(
        F.asc_nulls_last("role"), F.asc_nulls_last("text")
    )
    id_cols = [
        F.row_number().over(turn_window).cast("long").alias("message_id"),
        F.col("turn").alias("seq"),
    ]
    return partitioned.select(
        "conv_id", "turn", *id_cols, F.lit("message").alias("kind"), "role", "text"
    )


def _replay_events(event_log: Column) -> Column:
    """Replay a message's ordered events to get its final state. The state tracks the index of the first event that
    contributes text, to avoid copying the text at each step."""

    def make_state(**fields: Column) -> Column:
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def apply_event(state: Column, event: Column) -> Column:
        kind, seq = event["kind"], event["seq"]
        is_reset = (kind != "delta") | (state["events"] == 0)
        return make_state(
            events=state["events"] + 1,
            first=F.when(is_reset, state["events"] + 1).otherwise(state["first"]),
            role=F.coalesce(event["role"], state["role"]),
            deleted=F.when(is_reset, kind == "delete").otherwise(state["deleted"]),
            begun=F.when(is_reset, seq).otherwise(state["begun"]),
            rewritten=F.when(kind.isin(*_REWRITE_KINDS), seq).otherwise(
                state["rewritten"]
            ),
        )

    null_seq = F.lit(None).cast("long")
    initial_state = make_state(
        events=F.lit(0),
        first=F.lit(1),
        role=F.lit(""),
        deleted=F.lit(False),
        begun=null_seq,
        rewritten=null_seq,
    )
    return F.aggregate(event_log, initial_state, apply_event)


def _get_prior_rewrites(events: DataFrame) -> DataFrame:
    """Return ``section, carried``: the ``seq`` of the latest edit or regeneration in preceding sections, if any."""
    latest_rewrite = F.max(
        F.when(F.col("kind").isin(*_REWRITE_KINDS), F.col("seq").cast("long"))
    ).alias("own")
    preceding_window = (
        Window.partitionBy("section.conv_id")
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.groupBy("section")
        .agg(latest_rewrite)
        .select("section", F.max("own").over(preceding_window).alias("carried"))
        .dropna()
    )


def reconstruct_messages(events: DataFrame, drop_stale: bool = True) -> DataFrame:
    """Return the final state of each non-deleted message as ``conv_id, turn, message_id, role, text``.

    With ``drop_stale``, an edit or regeneration also drops subsequent messages that started before it, since they
    responded to outdated content.

    Events may arrive out of order and are deduplicated. Events with an unknown or null kind are ignored. A null ``seq``
    sorts first; ties on ``seq`` put deltas last and are then broken by kind, role and text. Null text is treated as
    empty, as is the role if no event sets one. Null conversation, turn and message ids are ordinary key values.
    Other columns are ignored, and an empty log produces no messages.
    """
    event = F.struct(
        F.col("seq").cast("long").alias("seq"),
        F.col("kind") == "delta",
        "kind",
        "role",
        "text",
    )
    valid_events = events.filter(F.col("kind").isin(*EVENT_KINDS)).withColumn(
        "section", section_key()
    )
    by_message = valid_events.groupBy("section", "conv_id", "turn", "message_id")
    replayed = by_message.agg(
        F.sort_array(F.collect_set(event)).alias("log")
    ).withColumn("state", _replay_events(F.col("log")))
    text = F.array_join(
        F.slice("log.text", F.col("state.first"), F.col("state.events")), ""
    )
    messages = replayed.select(
        "section", "conv_id", "turn", "message_id", "state.*", text.alias("text")
    )

    should_drop = F.col("deleted")
    if drop_stale:
        messages = messages.join(_get_prior_rewrites(valid_events), "section", "left")
        preceding_window = _turn_order_window("section").rowsBetween(
            Window.unboundedPreceding, -1
        )
        should_drop |= F.coalesce(
            F.greatest("carried", F.max("rewritten").over(preceding_window))
            > F.col("begun"),
            F.lit(False),
        )
    return (
        messages.withColumn("gone", should_drop)
        .filter("NOT gone")
        .select("conv_id", "turn", "message_id", "role", "text")
    )


def _render(messages: DataFrame, template: ChatTemplate, group_col: str) -> DataFrame:
    """Render messages into one row per ``group_col`` value, with ``formatted`` and ``loss_spans`` columns."""
    role, text = (
        template.escape(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    header = F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))
    rendered = messages.withColumn("text", text).withColumn(
        "piece", F.concat(header, "text", F.lit(template.turn_end))
    )
    running_window = _turn_order_window(group_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    bounds = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        end = F.sum(length_fn("piece")).over(running_window) - length_fn(
            F.lit(template.turn_end)
        )
        bounds += [
            (end - length_fn("text")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]
    span = F.when(F.col("role").isin(*template.loss_roles), F.struct(*bounds)).alias(
        "loss_span"
    )
    numbered = rendered.select(
        group_col,
        F.row_number().over(_turn_order_window(group_col)).alias("position"),
        "piece",
        span,
    )

    turns = F.sort_array(
        F.collect_list(F.struct("position", "piece", "loss_span"))
    ).alias("turns")
    formatted = F.array_join("turns.piece", "")
    spans = F.array_compact("turns.loss_span")
    return (
        numbered.groupBy(group_col)
        .agg(turns)
        .select(group_col, formatted.alias("formatted"), spans.alias("loss_spans"))
    )


def render_sections(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render messages as ``section, formatted, loss_spans``. Sections concatenated in key order form the conversation.

    Each message with a role in the template's ``loss_roles`` gets a span locating its escaped text in ``formatted``, in
    code points (``start, end``) and UTF-8 bytes (``byte_start, byte_end``). Null turns sort last, and a null role or
    text is treated as empty. Other columns are ignored, and empty input produces no rows.
    """
    return _render(messages.withColumn("section", section_key()), template, "section")


def render_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render ``conv_id, formatted, loss_spans`` as in ``render_sections``. Each conversation must fit in one row."""
    return _render(messages, template, "conv_id")
