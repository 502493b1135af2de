"""Rebuild conversations from their event logs and render them for training, with a loss mask.

A log has one row per event: ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. A
message is keyed by the first three and ordered by turn and message id, with nulls last. Its events are applied
in ``seq`` order:

- ``open`` starts it with a role and optional initial text;
- ``delta`` appends streamed text;
- ``edit`` replaces all its text;
- ``regenerate`` resets its text, ready for further deltas;
- ``delete`` removes it, unless it is opened, edited or regenerated afterwards.

The log is shuffled once, by conversation and block of turns, so long conversations are spread across tasks.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    length,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearwatch.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_OPENING, _ROLE_END, _CLOSING = "### ", ":\n", "</turn>\n"
# Control strings and their escapes. Backslashes are escaped first, so each one in escaped text starts an escape sequence.
_TEXT_ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, (":", "\\c"))

_RESET_EVENT_KINDS = ("open", "edit", "regenerate", "delete")
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatSettings:
    """The roles to train on and the limits for splitting long conversations into segments. Messages are never split."""

    trained_roles: tuple[str, ...] = ("assistant",)
    block_turns: int = 128
    segment_chars: int = 1 << 16


def format_conversations(
    events_df: DataFrame, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Compact an event log into final messages and render each as ``### role:``, a newline, its text and ``</turn>``.

    Returns ``conv_id``, ``segment``, the ``formatted`` text and ``loss_spans``: the ``start`` and ``end`` of each
    text to train on, as 0-based code point offsets. A conversation consists of its segments in ascending order;
    most have only one.

    A null text or role is treated as empty, and rows with a null conversation id form one conversation. Events are
    deduplicated. Ties on ``seq`` are ordered with reset events first, then by content; a null ``seq`` sorts
    first. Unknown kinds and extra columns are ignored, and an empty log produces an empty result.
    """
    block = coalesce(
        expr(f"turn div {settings.block_turns}"), lit((1 << 63) - 1)
    ).alias("block")
    log_df = events_df.where(col("kind").isin(*_RESET_EVENT_KINDS, "delta")).select(
        "conv_id",
        block,
        "turn",
        "message_id",
        struct(
            "seq", (col("kind") == "delta").alias("appends"), "kind", "role", "text"
        ).alias("event"),
    )
    return _render_segments(
        _compact_events(log_df.repartition("conv_id", "block")), settings
    )


def parse_turns(segments_df: DataFrame) -> DataFrame:
    """Parse formatted segments, adding ``turns`` (role and text) and the ``trained_text`` selected by the loss mask."""

    def parse_turn(rendered: Column) -> Column:
        parts = split(substr(rendered, lit(len(_OPENING) + 1)), _ROLE_END, 2)
        role = _unescape(parts[0], _ROLE_ESCAPES)
        text = _unescape(parts[1], _TEXT_ESCAPES)
        return struct(role.alias("role"), text.alias("text"))

    def extract_span(span: Column) -> Column:
        return _unescape(
            substr("formatted", span["start"] + 1, span["end"] - span["start"]),
            _TEXT_ESCAPES,
        )

    turns = transform(
        array_remove(split("formatted", re.escape(_CLOSING)), ""), parse_turn
    )
    return segments_df.withColumns(
        {
            "turns": turns,
            "trained_text": array_join(transform("loss_spans", extract_span), ""),
        }
    )


def digest_conversations(segments_df: DataFrame) -> DataFrame:
    """Parse formatted output and return each conversation's sizes and SHA-256 digests for auditing.

    ``turns_sha256`` covers role, newline, text and newline per turn, and ``loss_sha256`` covers the trained text.
    Partial SHA-256 hashes cannot be merged, so a conversation's segments are streamed through the hash in order.
    """
    schema = StructType.fromDDL(_DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def compute_digest(conv_id: int | None, segments: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        sizes = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for segment in segments:
            turns_hash.update(segment["transcript"])
            loss_hash.update(segment["trained_text"])
            sizes = {name: size + segment[name] for name, size in sizes.items()}
        return {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **sizes,
        }

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            compute_digest(conv_id, segments)
            for conv_id, segments in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(digest_batch), arrow_schema)

    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_df = parse_turns(segments_df).select(
        col("conv_id").cast("long"),
        "segment",
        array_join(lines, "").cast("binary").alias("transcript"),
        col("trained_text").cast("binary"),
        F.size("turns").alias("n_turns"),
        length("trained_text").alias("loss_chars"),
        length("formatted").alias("formatted_chars"),
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.drop("segment").mapInArrow(digest_partition, schema)


def _compact_events(log_df: DataFrame) -> DataFrame:
    """Reduce each message's events to its latest role and the text from its last reset event onwards.

    Superseded events only pass through a sort, which can spill to disk, so only the final text is collected in memory.
    """
    message_keys = ("conv_id", "block", "turn", "message_id")
    event = col("event")
    later_events = (
        Window.partitionBy(*message_keys)
        .orderBy(event.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = log_df.withColumn(
        "stands", count_if(~event["appends"]).over(later_events) == 0
    )
    compacted_df = flagged_df.groupBy(*message_keys).agg(
        sort_array(collect_set(when(col("stands"), event))).alias("standing"),
        F.max(when(event["role"].isNotNull(), event.dropFields("text")))["role"].alias(
            "role"
        ),
    )
    active_df = compacted_df.where("standing[0].kind != 'delete'")
    return active_df.selectExpr(
        *message_keys,
        "coalesce(role, '') AS role",
        "array_join(standing.text, '') AS text",
    )


def _render_segments(messages_df: DataFrame, settings: ChatSettings) -> DataFrame:
    header = concat(lit(_OPENING), _escape(col("role"), _ROLE_ESCAPES), lit(_ROLE_END))
    rendered_df = messages_df.select(
        "conv_id",
        "block",
        "turn",
        "message_id",
        concat(header, _escape(col("text"), _TEXT_ESCAPES), lit(_CLOSING)).alias(
            "rendered"
        ),
        length(header).alias("header_chars"),
        col("role").isin(*settings.trained_roles).alias("trained"),
    )
    window = Window.partitionBy("conv_id", "block").orderBy(
        asc_nulls_last("turn"), asc_nulls_last("message_id")
    )
    end = F.sum(length("rendered")).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = rendered_df.withColumn("end", end).withColumn(
        "start", col("end") - length("rendered")
    )
    part = expr(f"start div {settings.segment_chars}").alias("part")
    turns = sort_array(
        collect_list(struct("start", "end", "header_chars", "trained", "rendered"))
    )
    segments_df = offsets_df.groupBy("conv_id", "block", part).agg(
        turns.alias("turns"), F.min("start").alias("origin")
    )

    def build_loss_span(turn: Column) -> Column:
        start = turn["start"] + turn["header_chars"]
        end = turn["end"] - len(_CLOSING)
        return struct(
            (start - col("origin")).alias("start"), (end - col("origin")).alias("end")
        )

    return segments_df.select(
        "conv_id",
        struct("block", "part").alias("segment"),
        array_join("turns.rendered", "").alias("formatted"),
        transform(
            F.filter("turns", lambda turn: turn["trained"]), build_loss_span
        ).alias("loss_spans"),
    )


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), escapes, text
    )


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _escape(
        text, tuple((escape, control) for control, escape in reversed(escapes))
    )
