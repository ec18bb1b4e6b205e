"""Rebuild conversations from event logs and render them as training text with a loss mask.

Each event has a ``conv_id``, the ``turn`` it applies to, a ``sequence`` number, a ``kind``, a ``role`` and a ``text``:

* ``message`` creates the turn with its role and initial text, and ``delta`` appends streamed text;
* ``edit`` replaces the text, and ``regenerate`` discards the current response and restarts it;
* ``delete`` removes the turn until a later ``message``, ``edit`` or ``regenerate`` event recreates it.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.pandas.types import from_arrow_schema

from airside.functions.columns import nulls_last
from airside.llm.documents import long_id, sanitize_text
from airside.llm.texts import CHUNK_BYTES, iter_chunks
from airside.operators.ordered import OrderedGroups, running_count

BEGIN = "<s>"
ASSISTANT = "assistant"
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
# Fallback for any other role. The role name goes between the first two delimiters.
ROLE_DELIMITERS = ("[ROLE]", "[TURN]", "[/TURN]")
CONTROL_STRINGS = [
    BEGIN,
    *(delimiter for pair in TURN_DELIMITERS.values() for delimiter in pair),
    *ROLE_DELIMITERS,
]
ROWS_PER_BATCH = 4096

_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in TURN_DELIMITERS.items()
}

_RECORD_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class Message(NamedTuple):
    """The final state of a conversation turn."""

    role: str
    text: str


def escape(text: str) -> str:
    """Double each backslash, then insert a backslash after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render(messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
    """Render messages as one string and return it with the code point spans of the assistant's text."""
    parts = [BEGIN]
    loss_spans = []
    offset = len(BEGIN)
    for role, text in messages:
        opening, closing = TURN_DELIMITERS.get(role) or (
            ROLE_DELIMITERS[0] + escape(role) + ROLE_DELIMITERS[1],
            ROLE_DELIMITERS[2],
        )
        body = escape(text)
        start = offset + len(opening)
        if role == ASSISTANT:
            loss_spans.append((start, start + len(body)))
        parts += [opening, body, closing]
        offset = start + len(body) + len(closing)
    return "".join(parts), loss_spans


def parse(rendered: str) -> Iterator[Message]:
    """Parse text produced by ``render`` back into messages."""
    fields = _CONTROL_PATTERN.split(rendered)
    role = ""
    for delimiter, body in zip(fields[1::2], fields[2::2]):
        if delimiter == ROLE_DELIMITERS[0]:
            role = unescape(body)
        elif delimiter == ROLE_DELIMITERS[1] or delimiter in _ROLE_BY_OPENING_DELIMITER:
            yield Message(
                _ROLE_BY_OPENING_DELIMITER.get(delimiter, role), unescape(body)
            )


def fold(events: Iterable[dict]) -> Message | None:
    """Apply one turn's events in order and return the final message, if any. Unknown event kinds are ignored."""
    role, parts, is_deleted = "", [], False
    for event in events:
        match event["kind"]:
            case "message" | "edit" | "regenerate":
                role = event["role"] or role
                parts = [event["text"]]
                is_deleted = False
            case "delta" if not is_deleted:
                role = role or event["role"]
                parts.append(event["text"])
            case "delete":
                parts, is_deleted = [], True
    return Message(role, "".join(parts)) if parts else None


def turns_to_event_log(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to one ``message`` event per row.

    Turns are renumbered from 0, ordered by turn, role and text with nulls last, so ties and duplicates are preserved.
    """
    turns_df = turns.select(long_id("conv_id"), "turn", "role", "text")
    numbered_df = OrderedGroups(
        turns_df, ["conv_id"], nulls_last("turn", "role", "text")
    ).scan(number=running_count())
    turn_idx = col("number") - 1
    return numbered_df.withColumns(
        {"turn": turn_idx, "sequence": turn_idx, "kind": lit("message")}
    ).drop("number")


def format_conversations(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay the event log and render each conversation as ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    Conversations are split into one record per ``turns_per_part`` turn numbers. Most fit in a single record, while
    very long ones are distributed across multiple tasks and rows.

    A null role or text is treated as empty. A null ``conv_id`` or ``turn`` forms its own group, and nulls sort last.
    Redelivered events are deduplicated, and ties on sequence number are ordered by kind, role and text. A part whose
    turns were all deleted produces no record. Other columns are ignored.
    """
    events_df = events.select(
        *map(long_id, ["conv_id", "turn", "sequence"]),
        *(sanitize_text(name).alias(name) for name in ["kind", "role", "text"]),
    ).withColumn("part", floor(col("turn") / turns_per_part))
    sort_columns = nulls_last("conv_id", "turn", "sequence", "kind", "role", "text")
    sorted_df = events_df.repartition("conv_id", "part").sortWithinPartitions(
        *sort_columns
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(
            _replay_events(_rows(batches)), _RECORD_SCHEMA
        ),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def digest_conversations(records: DataFrame) -> DataFrame:
    """Parse rendered records into per-conversation counts and SHA-256 digests for reconciliation with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the unescaped
    text in the loss spans. Hashing is sequential, so a conversation's parts are streamed in order through one task.
    """
    sorted_df = (
        records.select(_RECORD_SCHEMA.names)
        .repartition("conv_id")
        .sortWithinPartitions(*nulls_last("conv_id", "part"))
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(
            _compute_digests(_rows(batches)), _DIGEST_SCHEMA
        ),
        from_arrow_schema(_DIGEST_SCHEMA),
    )


def _replay_events(events: Iterator[dict]) -> Iterator[dict]:
    deduplicated_events = (event for event, _ in groupby(events))
    for (conv_id, part), part_events in groupby(
        deduplicated_events, itemgetter("conv_id", "part")
    ):
        final_turns = (
            fold(turn_events)
            for _, turn_events in groupby(part_events, itemgetter("turn"))
        )
        if messages := [message for message in final_turns if message]:
            yield dict(zip(_RECORD_SCHEMA.names, (conv_id, part, *render(messages))))


def _compute_digests(records: Iterator[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(records, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for role, text in parse(part["text"]):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in part["loss_spans"]:
                loss_text = unescape(part["text"][span["start"] : span["end"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield dict(zip(_DIGEST_SCHEMA.names, values))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            yield from batch[chunk].to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for row in rows:
        buffer.append(row)
        buffered_chars += len(row.get("text", ""))
        if buffered_chars >= CHUNK_BYTES or len(buffer) >= ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
