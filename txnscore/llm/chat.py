"""Convert chat event logs to training text with a loss mask, using only Spark SQL.

A log has one row per event, with `conv_id`, the integer `turn` of the affected message, a sequence number `seq`,
`kind`, `role` and `text`. The event kinds are:

    message      starts a message with its text, which may be empty
    delta        appends streamed text
    edit         replaces the text
    regenerate   discards the response and restarts it
    delete       removes the message until a later event restarts it

A single shuffle partitions the log by conversation, and sorting, event replay and rendering all reuse it. Long
conversations are split into parts with a bounded number of turns, so no conversation has to fit in one task.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from txnscore.llm.corpus import text_or_empty
from txnscore.operators.running import with_running_totals

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `start`, role, `separator`, text and `end`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of
    each control token. The control tokens are the three delimiters plus the tokenizer's `reserved` tokens.
    """

    start: str = "<s>"
    separator: str = "<sep>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        for token in self.controls:
            other_tokens = list(self.controls)
            other_tokens.remove(token)
            if (
                len(token) < 2
                or "\\" in token
                or any(token in other for other in other_tokens)
            ):
                raise ValueError(
                    f"{token!r} is too short, holds a backslash or lies within another control string"
                )
            if any(
                other.startswith(token[offset:])
                for other in self.controls
                for offset in range(1, len(token))
            ):
                raise ValueError(
                    f"the end of {token!r} could be taken for the start of a control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens, which only the template may emit."""
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape the text so that it contains no control tokens."""
        pattern = "|".join(map(re.escape, self.controls))
        return regexp_replace(
            replace(text, lit("\\"), lit("\\\\")), f"(?s)(?={pattern})(.)", r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert a table of `conv_id`, `turn`, `role` and `text` to a log with one `message` event per row.

    Turns are renumbered from 0, so every row becomes a separate message, including duplicates. Null turns sort
    first, ties are broken by role and then text, and a null role or text becomes an empty string.
    """
    df = turns_df.select(
        "conv_id", "turn", coalesce("role", lit("")).alias("role"), text_or_empty()
    )
    numbered_df = with_running_totals(
        df.withColumn("n", lit(1)),
        ["conv_id"],
        ["turn", "role", "text"],
        ["n"],
        source=df,
    )
    return numbered_df.selectExpr(
        "conv_id",
        "n_upto - 1 AS turn",
        "n_upto AS seq",
        "'message' AS kind",
        "role",
        "text",
    )


def replay_events(
    events_df: DataFrame, *, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay an event log and return each message's final state: `conv_id`, `part`, `turn`, `role` and `text`.

    Events are applied in `seq` order, nulls first. Ties sort deltas last, then by kind and text. Duplicate events
    are applied once. A message takes its latest non-null role, or an empty string if there is none, and null text
    is treated as empty. Events with a null turn or an unknown kind are ignored, as are extra columns. Events with
    a null `conv_id` form a single conversation, and an empty log produces no messages.
    """
    valid_df = events_df.filter(
        col("kind").isin(*EVENT_KINDS) & col("turn").isNotNull()
    )
    event = struct(
        "seq", (col("kind") == "delta").alias("appends"), "kind", text_or_empty()
    ).alias("event")
    keyed_df = valid_df.select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        "role",
        event,
    )

    message_key = ["conv_id", "part", "turn"]
    last_restart = F.max(when(~col("event.appends"), col("event"))).over(
        Window.partitionBy(*message_key)
    )
    active_event = when(
        col("restart").isNull() | (col("event") >= col("restart")), col("event")
    )
    last_role = F.max(when(col("role").isNotNull(), struct("event.seq", "role")))[
        "role"
    ]
    return (
        keyed_df.repartition("conv_id", "part")
        .withColumn("restart", last_restart)
        .filter(~col("restart.kind").eqNullSafe("delete"))
        .groupBy(*message_key)
        .agg(
            coalesce(last_role, lit("")).alias("role"),
            array_join(sort_array(collect_set(active_event))["text"], "").alias("text"),
        )
    )


def render(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_role: str = "assistant",
    train_on_end: bool = False,
) -> DataFrame:
    """Render replayed messages as one row per `conv_id` and `part`, with `text` and `loss_spans`.

    Each span gives the zero-based `start` and the `length`, in code points, of a `trained_role` message's text.
    It includes the end token if `train_on_end` is set. Text is never truncated. Concatenating a conversation's
    parts in order gives its full text.
    """
    header = concat(
        lit(template.start), template.escape(col("role")), lit(template.separator)
    )
    formatted_df = messages_df.select(
        "conv_id", "part", "turn", "role", header.alias("header"), "text"
    ).withColumn(
        "piece", concat("header", template.escape(col("text")), lit(template.end))
    )
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length_after_header = length("piece") - length("header")
    offsets_df = formatted_df.withColumns(
        {
            "start": F.sum(length("piece")).over(running_window) - length_after_header,
            "length": length_after_header - (0 if train_on_end else len(template.end)),
        }
    )
    loss_span = when(col("role") == trained_role, struct("start", "length"))
    return offsets_df.groupBy("conv_id", "part").agg(
        array_join(
            sort_array(collect_list(struct("turn", "piece")))["piece"], ""
        ).alias("text"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def parse_rendered(
    rendered_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered text, adding unescaped `turns` (`role`, `text`) and the `loss_text` covered by the loss mask."""

    def parse_turn(segment: Column) -> Column:
        content = substr(segment, lit(len(template.start) + 1))
        role, text = (
            template.unescape(substring_index(content, template.separator, side))
            for side in (1, -1)
        )
        return struct(role.alias("role"), text.alias("text"))

    segments = F.filter(
        split("text", re.escape(template.end)), lambda segment: segment != ""
    )
    loss_texts = transform(
        "loss_spans",
        lambda span: substr("text", (span["start"] + 1).cast("int"), span["length"]),
    )
    return rendered_df.withColumns(
        {
            "turns": transform(segments, parse_turn),
            "loss_text": template.unescape(array_join(loss_texts, "")),
        }
    )


def audit(rendered_df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of `parse_rendered` output to reconcile with the source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. Partial digests can't be combined,
    so this is the only step that collects all parts of a conversation into one row.
    """
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts_df = parse_rendered(rendered_df, template).withColumn(
        "listing", array_join(serialized_turns, "")
    )

    def compute_digest(col_name: str) -> Column:
        return sha2(
            array_join(
                sort_array(collect_list(struct("part", col_name)))[col_name], ""
            ),
            256,
        )

    return parts_df.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        compute_digest("listing").alias("turns_sha256"),
        F.sum(length("loss_text")).alias("loss_chars"),
        compute_digest("loss_text").alias("loss_sha256"),
        F.sum(length("text")).alias("formatted_chars"),
    )
