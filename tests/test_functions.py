import json
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import isnotnull

from airside.functions import clock, text
from airside.functions.draws import pattern_capacity, generate_pattern_key
from airside.operators.messages import (
    classify,
    decode,
    decode_case_insensitive,
    parse_messages,
    text_value,
)
from tests.support import collect_rows


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(collect_rows(df.select("value", column_fn("value").alias("result"))))


def test_readable_time_parses_wall_clock_time_ignoring_utc_offset(spark):
    expected = {
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30+10:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:07Z": datetime(2025, 3, 9, 2, 30, 7),
        "2025-03-09T02:30:07.123456-05:00": datetime(2025, 3, 9, 2, 30, 7, 123456),
    }
    invalid_values = [
        "",
        "2025-03-09",
        "2025-02-29 10:00",
        "2025-03-09 24:00",
        "2025-03-09 02:30\n",
        "0000-01-01 00:00",
    ]
    expected |= dict.fromkeys([None, *invalid_values])
    assert evaluate(spark, clock.readable_time, expected) == expected


def test_whole_number_truncates_decimals_and_returns_null_for_invalid_input(spark):
    expected = {"7": 7, "7.9": 7, "-7.9": -7, "007": 7, "999999999.9": 999999999}
    expected |= dict.fromkeys(
        [None, "", "12D", "1e2", "7.", " 7", "7\n", "+7", "1234567890", "٧"]
    )
    assert evaluate(spark, text.whole_number, expected) == expected


def test_serial_id_is_zero_padded_without_truncation(spark):
    expected = {7: "TK00007", 99999: "TK99999", 12345678901: "TK12345678901"}
    assert (
        evaluate(
            spark, lambda number: text.format_serial_id("TK", number), expected, "long"
        )
        == expected
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    expected = {
        date(2000, 2, 28): None,
        date(2000, 2, 29): 0,
        date(2001, 2, 28): 0,
        date(2001, 3, 1): 1,
    }
    birth_date = clock.date_literal("2000-02-29")
    assert (
        evaluate(
            spark,
            lambda as_of_date: clock.age_in_years(birth_date, as_of_date),
            expected,
            "date",
        )
        == expected
    )


@pytest.mark.parametrize("pattern", ["N###", "?-#?"])
def test_pattern_keys_cover_key_space_without_collisions(spark, pattern):
    keys = [
        key
        for (key,) in collect_rows(
            spark.range(pattern_capacity(pattern)).select(
                generate_pattern_key("id", pattern, 3)
            )
        )
    ]
    assert len(set(keys)) == pattern_capacity(pattern)
    assert all(
        re.fullmatch(pattern.replace("?", "[A-Z]").replace("#", "[0-9]"), key)
        for key in keys
    )


def test_pattern_key_space_can_exceed_long_range(spark):
    assert (
        spark.range(500)
        .select(generate_pattern_key("id", "?" * 30, 3))
        .distinct()
        .count()
        == 500
    )


def test_only_strictly_valid_json_objects_are_decoded(spark):
    # Deliberately corrupt a synthetic payload: every prefix, and every single-character deletion or duplication.
    valid_payload = '{"Passport_No": "a\\"\\u00e9", "Seat_No": -1.50, "x": [true, {"Flight_Status": null}], "Flight_ID": 10}'
    mutated_payloads = {
        variant
        for i in range(len(valid_payload))
        for variant in (valid_payload[:i], valid_payload[:i] + valid_payload[i + 1 :])
    }
    mutated_payloads |= {
        valid_payload[: i + 1] + valid_payload[i:] for i in range(len(valid_payload))
    }
    nonstandard_payloads = [
        '{"a": NaN}',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": 1} {}',
        '{"a": 1}]',
        "{},{}",
        '{"Flight_ID": "a\tb"}',
    ]

    def parse_strict(payload):
        try:
            record = json.loads(
                payload, parse_float=str, parse_int=str, parse_constant=int
            )
        except ValueError:
            return False, False, False, None, None
        return (
            True,
            "Flight_Status" in record,
            "Passport_No" in record,
            record.get("Seat_No"),
            record.get("Flight_ID"),
        )

    payloads = [valid_payload, *mutated_payloads, *nonstandard_payloads]
    messages_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "payload string"
    )
    decoded = {
        payload: tuple(fields)
        for payload, *fields in collect_rows(
            classify(messages_df, "Seat_No", "Flight_ID")
        )
    }
    assert decoded == {payload: parse_strict(payload) for payload in payloads}
    case_insensitive_validity = dict(
        collect_rows(
            decode_case_insensitive(messages_df, ["Seat_No"]).select(
                "payload", isnotnull("record")
            )
        )
    )
    assert case_insensitive_validity == {
        payload: parse_strict(payload)[0] for payload in payloads
    }


def test_decode_preserves_raw_text_of_seat_numbers(spark):
    seats = ["7.90", "123456789.5", "1e2", "99999999999999999999"]
    messages_df = spark.createDataFrame(
        [(f'{{"Seat_No": {seat}}}',) for seat in seats], "payload string"
    )
    assert [
        seat
        for (seat,) in collect_rows(
            decode(messages_df, ["Seat_No"]).select(text_value("Seat_No"))
        )
    ] == seats


def test_payload_is_parsed_once_when_filtering_on_parsed_fields(spark, capsys):
    parsed_df = parse_messages(spark.createDataFrame([("{}",)], "payload string"))
    parsed_df.filter(
        "is_flight AND flight_fault IS NULL AND flight_id IS NOT NULL"
    ).explain()
    assert capsys.readouterr().out.count("from_json") == 1
