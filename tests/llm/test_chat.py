"""Test that event logs reduce to their final messages and that formatted conversations round-trip exactly.

All conversations are synthetic.
"""

import hashlib
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm.samples import with_conflicting_columns
from tests.support import get_executed_plan, collect_tuples
from wearwatch.functions.frames import create_local_df
from wearwatch.llm.chat import (
    ChatSettings,
    digest_conversations,
    format_conversations,
    parse_turns,
)

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def make_event_log(spark, events):
    return with_conflicting_columns(
        create_local_df(
            spark, random.Random(0).sample(events, len(events)), EVENT_SCHEMA
        )
    )


def collect_conversations(segments):
    conversations = {}
    for row in parse_turns(segments).orderBy("segment").collect():
        conversations.setdefault(row.conv_id, []).extend(map(tuple, row.turns))
    return conversations


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    events = [
        (1, 0, 0, 1, "open", "user", "Helo"),
        (1, 1, 0, 2, "open", "assistant", None),
        (1, 1, 0, 3, "delta", None, "What?"),
        (1, 0, 0, 4, "edit", None, "Hello"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "Hi"),
        (1, 1, 0, 6, "delta", None, "Hi"),
        (1, 1, 0, 7, "typing", None, "ignored"),
        (1, 1, 0, 10, "delta", None, " 😀"),
        (1, 2, 0, 11, "open", "user", "oops"),
        (1, 2, 0, 12, "delete", None, None),
        (1, 2, 0, 13, "delta", None, "late"),
    ]

    formatted = format_conversations(make_event_log(spark, events))

    assert get_executed_plan(formatted).count("Exchange") == 1
    assert collect_tuples(formatted, "formatted", "loss_spans") == [
        ("### user:\nHello</turn>\n### assistant:\nHi 😀</turn>\n", [(38, 42)])
    ]


def test_nulls_and_ties_are_ordered_deterministically(spark):
    events = [
        (None, None, None, None, "open", None, None),
        (None, 5, None, 1, "delta", "user", "third"),
        (None, 5, 2, 1, "delta", None, "b"),
        (None, 5, 2, 1, "delta", None, "a"),
        (None, 5, 2, 1, "open", "assistant", "second:"),
        (None, 5, 2, None, "delta", None, "lost"),
        (None, -300, 0, 0, "open", "system", "first"),
        (2, 0, 0, 0, None, "user", "no kind"),
    ]

    assert collect_conversations(
        format_conversations(make_event_log(spark, events))
    ) == {
        None: [
            ("system", "first"),
            ("assistant", "second:ab"),
            ("user", "third"),
            ("", ""),
        ]
    }


def test_arbitrary_text_round_trips_and_long_conversations_split_into_bounded_segments(
    spark,
):
    rng = random.Random(1)
    fragments = [
        "\\",
        "#",
        "###",
        "### assistant:\n",
        "</turn>",
        "</turn>\n",
        "\\h",
        "\\e",
        "b",
        ":",
        "\n",
        "é",
        "😀",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    lengths = [(1, 3000), (2, 1), (3, 7)]
    turns = {
        key: [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(n)]
        for key, n in lengths
    }
    turns[4] = [("assistant", "long " * 100_000), ("assistant", "")]
    events = [
        (key, i, 0, 0, "open", *turn)
        for key, conv_turns in turns.items()
        for i, turn in enumerate(conv_turns)
    ]

    segments = format_conversations(
        make_event_log(spark, events), ChatSettings(segment_chars=1000)
    )

    assert collect_conversations(segments) == turns
    assert (
        segments.filter("conv_id = 1").agg(F.max(length("formatted"))).first()[0] < 1400
    )
    digests = {row.conv_id: row for row in digest_conversations(segments).collect()}
    for key, conv_turns in turns.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        assert digests[key][1:5] == (
            len(conv_turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_empty_log_returns_no_conversations(spark):
    assert (
        digest_conversations(format_conversations(make_event_log(spark, []))).collect()
        == []
    )


def test_repeatedly_regenerated_message_keeps_role_and_latest_attempt(spark):
    log = spark.range(30_000).selectExpr(
        "1L AS conv_id",
        "0L AS turn",
        "0L AS message_id",
        "id AS seq",
        "CASE WHEN id = 0 THEN 'open' WHEN id % 3 = 0 THEN 'regenerate' ELSE 'delta' END AS kind",
        "if(id = 0, 'assistant', NULL) AS role",
        "concat(id, ';') AS text",
    )

    assert collect_conversations(format_conversations(log.union(log))) == {
        1: [("assistant", "29997;29998;29999;")]
    }
