"""The topic's wire format: decoding, routing, type conversion and encoding. Shared by batch and streaming jobs.

Flights and tickets are published to one topic without a type tag. An object with the key ``Flight_Status`` is
a flight and one with ``Passport_No`` is a ticket; wide messages from legacy producers are both.
"""

import re
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    create_map,
    inline,
    isnotnull,
    json_object_keys,
    lit,
    lower,
    struct,
    transform,
    when,
)

from airside.functions.clock import extract_date, minute_text, readable_time
from airside.functions.columns import all_of, all_not_null, as_json
from airside.functions.payloads import (
    with_pushdown_barrier,
    parse_members,
    parse_record,
    quote_floats,
    get_value_by_key,
)
from airside.functions.text import whole_number
from airside.model import FLIGHTS, TICKET_KEY
from airside.operators.joins import union_all

FLIGHT_MARKER = "Flight_Status"
TICKET_MARKER = "Passport_No"

# The JSON keys of each message type, as producers send them. The column name is the lowercased key.
FLIGHT_KEYS = (
    "Flight_ID",
    "Flight_Status",
    "Aircraft_ID",
    "Destination_airport",
    "Departure_airport",
    "Departure_Time",
    "Arrival_Time",
)
TICKET_KEYS = ("Passport_No", "Citizenship", "Seat_No", "Flight_ID")
WIDE_KEYS = tuple(dict.fromkeys(FLIGHT_KEYS + TICKET_KEYS))

TIME_KEYS = ("Departure_Time", "Arrival_Time")
VALUE_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "Seat_No": whole_number
} | dict.fromkeys(TIME_KEYS, readable_time)

ENVELOPE_COLUMNS = ["message_id", "publish_time"]
PUBLISH_ORDER = ["publish_time", "message_id"]
BRANCHES = ("none", "flight", "ticket")
MESSAGE_ROUTES = ("flight", "ticket", "both", "unrouted", "not_object")


def decode(messages: DataFrame, keys: Collection[str]) -> DataFrame:
    """Add a ``record`` struct with each key's string value. It is null unless the payload is a JSON object."""
    record = parse_record(quote_floats("payload", "Seat_No"), keys)
    # The key list is only needed to distinguish an explicit null from a missing key.
    json_keys = when(col("payload").contains("null"), json_object_keys("payload"))
    return messages.select(
        "*", with_pushdown_barrier(record=record, _listed_keys=json_keys)
    )


def decode_case_insensitive(messages: DataFrame, keys: Collection[str]) -> DataFrame:
    """Add ``record`` like ``decode``, matching keys case-insensitively."""
    parsed = messages.select(
        "*",
        with_pushdown_barrier(
            _members=parse_members(quote_floats("payload", "(?i:seat_no)"))
        ),
    )
    lowercase_keys = transform("_members.key", lambda key: lower(key))
    normalized = parsed.select(
        *messages.columns,
        with_pushdown_barrier(_keys=lowercase_keys, _values=col("_members.value")),
    )
    fields = (
        get_value_by_key(lit(key.lower()), col("_keys"), col("_values")).alias(key)
        for key in keys
    )
    return normalized.select(
        *messages.columns,
        with_pushdown_barrier(record=when(isnotnull("_keys"), struct(*fields))),
    )


def decode_with_renames(
    messages: DataFrame, keys: Collection[str], renames: Mapping[str, str]
) -> DataFrame:
    """Add ``record`` like ``decode``, applying ``renames`` to top-level keys unless the new name already exists."""
    seat_keys = [
        "Seat_No",
        *(re.escape(old) for old, new in renames.items() if new == "Seat_No"),
    ]
    members = parse_members(quote_floats("payload", f"(?:{'|'.join(seat_keys)})"))
    new_names = create_map(*(lit(name) for pair in renames.items() for name in pair))

    def rename_key(key: Column) -> Column:
        return when(
            ~array_contains("_members.key", new_names[key]), new_names[key]
        ).otherwise(key)

    keys_and_values = with_pushdown_barrier(
        _listed_keys=transform("_members.key", rename_key),
        _values=col("_members.value"),
    )
    renamed = messages.select("*", with_pushdown_barrier(_members=members)).select(
        *messages.columns, keys_and_values
    )
    fields = (
        get_value_by_key(lit(key), col("_listed_keys"), col("_values")).alias(key)
        for key in keys
    )
    return renamed.select(
        "*",
        with_pushdown_barrier(record=when(isnotnull("_listed_keys"), struct(*fields))),
    )


def text_value(key: str) -> Column:
    """Return a key's string value from a decoded message, or null if it is missing or null."""
    return col(f"record.{key}")


def typed_value(key: str) -> Column:
    """Return a key's value from a decoded message as a timestamp, seat number or string, or null if unparseable."""
    return (
        VALUE_PARSERS[key](text_value(key)) if key in VALUE_PARSERS else text_value(key)
    )


def with_typed_values(decoded: DataFrame, keys: Collection[str]) -> DataFrame:
    """Add each key's ``typed_value`` as a column."""
    converted = with_pushdown_barrier(
        **{key.lower(): typed_value(key) for key in keys if key in VALUE_PARSERS}
    )
    return decoded.select(
        "*",
        converted,
        *(
            text_value(key).alias(key.lower())
            for key in keys
            if key not in VALUE_PARSERS
        ),
    )


def all_parseable(keys: Collection[str]) -> Column:
    """Check that each timestamp and seat number in ``keys`` is null or parseable. Use after ``with_typed_values``."""
    return all_of(
        text_value(key).isNull() | isnotnull(key.lower())
        for key in keys
        if key in VALUE_PARSERS
    )


def _has_key(key: str) -> Column:
    is_listed = isnotnull("record") & array_contains("_listed_keys", key)
    return text_value(key).isNotNull() | is_listed.eqNullSafe(True)


def is_flight_candidate() -> Column:
    """Return a cheap prefilter that matches every flight message and avoids parsing most of the topic."""
    return col("payload").contains(FLIGHT_MARKER) | col("payload").contains("\\u")


def _message_type_flags() -> list[Column]:
    return [
        isnotnull("record").alias("is_object"),
        _has_key(FLIGHT_MARKER).alias("is_flight"),
        _has_key(TICKET_MARKER).alias("is_ticket"),
    ]


def classify(messages: DataFrame, *keys: str) -> DataFrame:
    """Add ``is_object``, ``is_flight``, ``is_ticket`` and the string values of ``keys``, without validation."""
    decoded = decode(messages, dict.fromkeys([FLIGHT_MARKER, TICKET_MARKER, *keys]))
    return decoded.select(
        *messages.columns,
        *_message_type_flags(),
        *(text_value(key).alias(key.lower()) for key in keys),
    )


def parse_messages(
    messages: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the ``classify`` flags, all typed values, and each message's validation errors. No rows are dropped.

    ``flight_fault`` and ``ticket_fault`` are ``missing_key`` or ``bad_value`` for a malformed message of that
    type, and null otherwise. ``renames`` is applied to the keys during decoding; the payload itself is unchanged.
    """
    decoded = (
        decode_with_renames(messages, WIDE_KEYS, renames)
        if renames
        else decode(messages, WIDE_KEYS)
    )
    present = {key: _has_key(key) for key in WIDE_KEYS}

    def get_validation_error(marker: str, keys: tuple[str, ...]) -> Column:
        has_all_keys = all_of(present[key] for key in keys)
        return when(
            present[marker],
            when(~has_all_keys, "missing_key").when(~all_parseable(keys), "bad_value"),
        )

    return with_typed_values(decoded, WIDE_KEYS).select(
        *messages.columns,
        *_message_type_flags(),
        *(key.lower() for key in WIDE_KEYS),
        get_validation_error(FLIGHT_MARKER, FLIGHT_KEYS).alias("flight_fault"),
        get_validation_error(TICKET_MARKER, TICKET_KEYS).alias("ticket_fault"),
    )


def parse_flights(messages: DataFrame) -> DataFrame:
    """Apply ``parse_messages`` to flight messages only, including malformed ones."""
    return parse_messages(messages.filter(is_flight_candidate())).filter("is_flight")


def route() -> Column:
    """Return a classified message's route: ``flight``, ``ticket``, ``both``, ``unrouted`` or ``not_object``."""
    return (
        when(~col("is_object"), "not_object")
        .when(col("is_flight") & col("is_ticket"), "both")
        .when(col("is_flight"), "flight")
        .when(col("is_ticket"), "ticket")
        .otherwise("unrouted")
    )


def well_formed_flights(parsed: DataFrame) -> DataFrame:
    """Return the envelope and the seven flight columns of each valid flight message."""
    is_valid = col("is_flight") & col("flight_fault").isNull()
    return parsed.filter(is_valid).select(*ENVELOPE_COLUMNS, *FLIGHTS.columns)


def well_formed_tickets(parsed: DataFrame) -> DataFrame:
    """Return the envelope and the four ticket columns of each valid ticket message."""
    is_valid = col("is_ticket") & col("ticket_fault").isNull()
    return parsed.filter(is_valid).select(*ENVELOPE_COLUMNS, *TICKET_KEY)


def complete_tickets(parsed: DataFrame) -> DataFrame:
    """Return the well-formed ticket messages that have no null values."""
    return parsed.filter(all_not_null(*TICKET_KEY)).select(
        *ENVELOPE_COLUMNS, *TICKET_KEY
    )


def with_ingest_date(df: DataFrame) -> DataFrame:
    """Add ``ingest_date``, the warehouse partition column. It is the publish date, so it is stable across replays."""
    return df.withColumn("ingest_date", extract_date("publish_time"))


def get_rejected_messages(
    parsed: DataFrame,
    branches: tuple[str, ...],
    keyed: bool,
    carry: Collection[str] = (),
) -> DataFrame:
    """Return one row per rejected message and branch (``none``, ``flight`` or ``ticket``), with the reason.

    If the target is ``keyed``, a null in the primary key also rejects a message. ``carry`` lists passthrough columns.
    """

    def get_reject_reason(branch: str, key_columns: list[str]) -> Column:
        null_key = when(
            lit(keyed) & col(f"is_{branch}") & ~all_not_null(*key_columns), "null_key"
        )
        return coalesce(f"{branch}_fault", null_key)

    reasons = {
        "none": when(route().isin("not_object", "unrouted"), route()),
        "flight": get_reject_reason("flight", FLIGHTS.key),
        "ticket": get_reject_reason("ticket", TICKET_KEY),
    }
    branch_reasons = array(
        *(
            struct(lit(name).alias("branch"), reasons[name].alias("reason"))
            for name in branches
        )
    )
    return parsed.select(
        "message_id", inline(branch_reasons), "payload", *carry
    ).filter(isnotnull("reason"))


def attach_reject_payloads(
    parsed: DataFrame, **validated_by_branch: DataFrame
) -> DataFrame:
    """Return each branch's rows that have a ``reason``, with the same schema as ``get_rejected_messages``.

    Payloads are joined back onto rejected rows only, which keeps them out of the validation joins.
    """
    rejected = union_all(
        df.filter(isnotnull("reason")).select(
            "message_id", lit(branch).alias("branch"), "reason"
        )
        for branch, df in validated_by_branch.items()
    )
    return rejected.join(parsed.select("message_id", "payload"), "message_id")


def encode(
    keys: tuple[str, ...], spell_time: Callable[[str], Column] = minute_text
) -> Column:
    """Build a JSON payload with exactly these keys from their columns. Nulls are written, never omitted."""
    values = {
        key: spell_time(key.lower()) if key in TIME_KEYS else col(key.lower())
        for key in keys
    }
    return as_json(*(value.alias(key) for key, value in values.items()))
