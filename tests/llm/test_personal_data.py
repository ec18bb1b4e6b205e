"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from airside.llm.jobs import personal_data_report
from airside.llm.personal_data import (
    REDACTION_PLACEHOLDERS,
    PiiScanner,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import to_multiset, collect_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..+- ()a01é𠮷İ٣",
    "25",
    "256",
    "007",
    "1.2.",
    "x.y",
    "4111 1111 ",
    "11111111",
    "+4930",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + position % 2))
            for position, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text):
    matches = (
        (match, kind)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (*match.span(), kind) for match, kind in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(strategies.sampled_from(FRAGMENTS), min_size=8, max_size=40).map(
        "".join
    )
)
def test_anchor_scan_matches_regex_reference(text):
    assert [
        span for span in PiiScanner().scan(text) if span.kind in PATTERNS
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c@d.e x@y", "<EMAIL>@d.e x@y"),
        ("Write to zoé.lee@mail.example.com.", "Write to <INTL_EMAIL>."),
        ("0000255.1.1.1 and 1.2.3.4.5", "<IP> and <IP>.5"),
        ("4111-1111-1111-1111, +1 (555) 555-0100.", "<CARD>, <PHONE>."),
        ("Tel: (555) 555-0100", "Tel: <LOCAL_PHONE>"),
        ("ftp://ann:hunter2@files/x", "ftp://<LOGIN>@files/x"),
        (
            'TOKEN = "0123abcd4567" password=pa55word;',
            'TOKEN = "<SECRET>" password=<SECRET>;',
        ),
        ("AKIA" + "EXAMPLE0" * 2, "<KEY>"),
        ("IBAN: GB82 WEST 1234 5698 7654 32.", "IBAN: <IBAN>."),
        ("account no. 12345678, SSN 123-45-6789", "account no. <ACCOUNT>, SSN <SSN>"),
        ("passport AB1234567 of 12 Old Mill Road", "passport <PASSPORT> of <ADDRESS>"),
        ("256.1.1.1.1 4111 1111 1111 1112 +1 555 0100", None),
        (
            "IBAN GB83 WEST 1234 5698 7654 32; the secret: patience. See https://example.com:80/a",
            None,
        ),
        ("12 Old Roadside", None),
    ],
)
def test_redaction(text, expected):
    assert PiiScanner().redact(text) == expected


@pytest.mark.parametrize(
    "unit", ["1", "1.", "@", "a@", "a", "+1 ", "+1(((", "token=", "://a:", " road"]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    PiiScanner().scan(unit * 100_000 + "@x.y")
    assert time.process_time() - start_time < 5


def test_preserves_edge_case_rows_and_redacts_only_texts_with_pii(spark):
    rows = [*make_edge_case_rows(), (1, "𠮷 ann@example.com", None)]
    docs_df = documents(spark, rows, clashing=True)
    spans = dict(
        collect_rows(
            find_personal_data(docs_df)
            .filter("size(spans) <> 0")
            .select("doc_id", "spans")
        )
    )
    assert spans == {1: [{"start": 2, "end": 17, "kind": "email"}]}
    redacted_df = redact_personal_data(docs_df)
    expected_df = documents(spark, [*make_edge_case_rows(), (1, "𠮷 <EMAIL>", None)])
    assert redacted_df.columns == docs_df.columns
    assert to_multiset(
        collect_rows(redacted_df.select(expected_df.columns))
    ) == to_multiset(collect_rows(expected_df))
    assert redact_personal_data(documents(spark, [])).isEmpty()


def test_report_includes_pii_counts_and_digest_per_document(spark, medium_dir):
    expected = []
    for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        spans = reference_pii_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = ([span[2] for span in spans].count(kind) for kind in PATTERNS)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert to_multiset(
        collect_rows(personal_data_report(spark, medium_dir).drop("spans"))
    ) == to_multiset(expected)


def test_redacts_pii_hidden_by_adjacent_match():
    scanner = PiiScanner()
    assert (
        scanner.redact("paid 4111 1111 1111 1111 10.2.3.4 today")
        == "paid <CARD> <IP> today"
    )
    assert (
        scanner.redact("token: ann@example.org password=hunter22")
        == "token: <EMAIL> password=<SECRET>"
    )
    assert scanner.redact("token: <EMAIL> password=<SECRET>") is None


ADJACENT_FRAGMENTS = [
    "4111 1111 1111 1111",
    "10.2.3.4",
    "+61 2 5550 0100",
    "a@b.c",
    "token=",
    *" .-@7",
]


@settings(max_examples=1000, deadline=None)
@given(strategies.lists(strategies.sampled_from(ADJACENT_FRAGMENTS)))
def test_rescanning_redacted_text_matches_only_placeholders(fragments):
    scanner, text = PiiScanner(), "".join(fragments)
    redacted = scanner.redact(text) or text
    assert all(
        redacted[start:end] in REDACTION_PLACEHOLDERS.values()
        for start, end, _ in scanner.scan(redacted)
    )


def test_detects_concatenated_keys_in_one_scan():
    assert [span.start for span in PiiScanner().scan(("AKIA" + "X" * 16) * 3)] == [
        0,
        20,
        40,
    ]


def test_redacts_long_chain_of_adjacent_pii_with_bounded_scan_count(monkeypatch):
    original_scan, calls = PiiScanner.scan, []
    monkeypatch.setattr(
        PiiScanner,
        "scan",
        lambda scanner, text: calls.append(text) or original_scan(scanner, text),
    )
    assert not re.search(
        "[0-9]", PiiScanner().redact("4111111111111111 1 A Road" * 500)
    )
    assert len(calls) <= 10
