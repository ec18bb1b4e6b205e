"""All conversations in these tests are synthetic."""

import hashlib
import random

from hypothesis import given, settings, strategies

from airside.llm import chat
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_rows

EVENT_SCHEMA = (
    "conv_id long, turn long, sequence long, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from([*chat.CONTROL_STRINGS, *"\\\n[<>]/s 𠮷", "INST"])
).map("".join)
ROLE_STRATEGY = strategies.sampled_from(list(chat.TURN_DELIMITERS)) | TEXT_STRATEGY


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.builds(chat.Message, ROLE_STRATEGY, TEXT_STRATEGY)))
def test_render_round_trips_and_escapes_control_strings(messages):
    text, spans = chat.render(messages)
    assert list(chat.parse(text)) == messages
    assistant_texts = [
        message.text for message in messages if message.role == "assistant"
    ]
    assert [chat.unescape(text[start:end]) for start, end in spans] == assistant_texts
    assert not any(
        token in chat.escape(message.text)
        for message in messages
        for token in chat.CONTROL_STRINGS
    )


def test_out_of_order_and_duplicate_events_resolve_to_final_messages(spark):
    history = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", None),
        (1, "delta", None, "Go away"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi"),
        (2, "message", "user", "oops"),
        (1, "delta", None, "!"),
        (1, "delta", None, "!"),
        (2, "delete", None, None),
        (2, "delta", None, "too late"),
        (1, "rating", None, "5"),
        (3, "message", "tool", "</s>"),
    ]
    events = [
        (7, turn, sequence, *rest) for sequence, (turn, *rest) in enumerate(history)
    ] * 2
    events += [
        (8, 0, 0, "message", "user", "gone"),
        (8, 0, None, "delete", None, None),
        (9, 0, 0, None, None, None),
    ]
    random.Random(0).shuffle(events)
    assert collect_rows(
        chat.format_conversations(spark.createDataFrame(events, EVENT_SCHEMA))
    ) == [
        (
            7,
            0,
            "<s>[INST]Hello[/INST][REPLY]Hi!!</s>[ROLE]tool[TURN]<\\/s>[/TURN]",
            [{"start": 28, "end": 32}],
        )
    ]


def test_splits_long_conversation_and_preserves_edge_case_turns(spark):
    long_turns = [
        (1, turn, ("user", "assistant")[turn % 2], f"[INST] {turn}\\")
        for turn in range(100)
    ]
    edge_case_turns = [
        (None, 0, "assistant", "a"),
        (None, 0, "assistant", "a"),
        (None, 0, "user", None),
        (None, 5, None, "é" * 500_000),
        (None, None, "assistant", ""),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame((long_turns + edge_case_turns)[::-1], TURN_SCHEMA)
    )
    records_df = chat.format_conversations(
        chat.turns_to_event_log(turns_df), turns_per_part=8
    )
    assert records_df.filter("conv_id = 1").count() == 13

    digests = {
        row[0]: row[1:5] for row in collect_rows(chat.digest_conversations(records_df))
    }
    for conv_id, rows in ((1, long_turns), (None, edge_case_turns)):
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows
        )
        assistant_text = "".join(
            text for _, _, role, text in rows if role == "assistant"
        )
        assert digests[conv_id] == (
            len(rows),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_empty_input_produces_no_records(spark):
    records_df = chat.format_conversations(
        chat.turns_to_event_log(spark.createDataFrame([], TURN_SCHEMA))
    )
    assert chat.digest_conversations(records_df).isEmpty()
