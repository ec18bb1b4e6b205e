"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, plus signs, digits, URL schemes and keywords. The
parsers registered for each anchor expand it to a full candidate match and validate it. A parser never revisits text
it has already consumed, so matches of one PII type are leftmost and non-overlapping, and a scan is linear in the
length of the text.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from airside.llm.documents import row_struct, sanitize_text, with_text

SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
)

_EMAIL_LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9]++")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r" ?(\(?[0-9][ ().0-9-]{5,18}[0-9])(?![0-9])")
_URL_CREDENTIALS = re.compile(r"([^\s/@:]++:[^\s/@]++)@")
_SECRET_ASSIGNMENT = re.compile(
    r"""["']?[ \t]{0,3}[:=][ \t]{0,3}["']?([^\s"',;]{6,}+)"""
)
_API_KEY = re.compile(
    r"(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})(?=AKIA|ghp_|[^A-Za-z0-9]|\Z)"
)
_LABEL = r"(?i: number| no\.?)?[ :#]{1,3}"
_IBAN = re.compile(
    _LABEL + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
_ACCOUNT = re.compile(_LABEL + r"([0-9](?:[ -]?[0-9]){7,19})\b")
_SOCIAL_SECURITY = re.compile(
    _LABEL + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})\b"
)
_PASSPORT = re.compile(_LABEL + r"([A-Z]{0,2}[0-9]{6,9}[A-Z]{0,4})\b")
_STREET_PREFIX = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'.-]{0,20}){1,3}\Z")
_MAX_STREET_PREFIX_LENGTH = 80


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points and ``end`` is exclusive."""

    start: int
    end: int
    kind: str


class ParseResult(NamedTuple):
    """The range a parser consumed around an anchor, and whether it is a valid match."""

    start: int
    end: int
    valid: bool


class Anchor(NamedTuple):
    """An anchor's position in a text. ``floor`` is the offset up to which its parser has already consumed the text."""

    text: str
    start: int
    end: int
    floor: int

    def nothing(self) -> ParseResult:
        """Return a no-match result that consumes one character."""
        return ParseResult(self.start, self.start + 1, False)


Parser = Callable[[Anchor], ParseResult]


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _expand_email_address(
    anchor: Anchor, is_local_part_char: Callable[[str], bool]
) -> ParseResult:
    domain = _DOMAIN.match(anchor.text, anchor.end)
    start = anchor.start
    while (
        domain and start > anchor.floor and is_local_part_char(anchor.text[start - 1])
    ):
        start -= 1
    return (
        ParseResult(start, domain.end(), True)
        if start < anchor.start
        else anchor.nothing()
    )


def _parse_email(anchor: Anchor) -> ParseResult:
    return _expand_email_address(anchor, _EMAIL_LOCAL_CHARACTERS.__contains__)


def _parse_international_email(anchor: Anchor) -> ParseResult:
    start, end, valid = _expand_email_address(
        anchor, lambda char: char in _EMAIL_LOCAL_CHARACTERS or char.isalpha()
    )
    return ParseResult(start, end, valid and not anchor.text[start:end].isascii())


def _parse_ip_address(anchor: Anchor) -> ParseResult:
    if match := _DOTTED_QUAD.match(anchor.text, anchor.start):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        return ParseResult(
            *match.span(), all((len(octet), octet) <= (3, "255") for octet in octets)
        )
    return ParseResult(*_DIGITS.match(anchor.text, anchor.start).span(), False)


def _parse_card_number(anchor: Anchor) -> ParseResult:
    match = _DIGIT_GROUPS.match(anchor.text, anchor.start)
    digits = _extract_digits(match[0])
    return ParseResult(*match.span(), 14 <= len(digits) <= 19 and passes_luhn(digits))


def _parse_phone_number(anchor: Anchor) -> ParseResult:
    match = _INTERNATIONAL_PHONE.match(anchor.text, anchor.start)
    return (
        ParseResult(*match.span(), 10 <= len(_extract_digits(match[0])) <= 15)
        if match
        else anchor.nothing()
    )


def _parse_api_key(anchor: Anchor) -> ParseResult:
    match = _API_KEY.match(anchor.text, anchor.start)
    return ParseResult(*match.span(), True) if match else anchor.nothing()


def _parse_street_address(anchor: Anchor) -> ParseResult:
    search_start = max(anchor.floor, anchor.start - _MAX_STREET_PREFIX_LENGTH)
    match = _STREET_PREFIX.search(anchor.text, search_start, anchor.start)
    at_word_boundary = not anchor.text[anchor.end : anchor.end + 1].isalnum()
    return (
        ParseResult(match.start(), anchor.end, True)
        if match and at_word_boundary
        else anchor.nothing()
    )


def _make_keyword_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser that matches ``pattern`` immediately after a keyword and extracts its first capture group."""

    def parse(anchor: Anchor) -> ParseResult:
        match = pattern.match(anchor.text, anchor.end)
        return (
            ParseResult(*match.span(1), is_valid(match[1]))
            if match
            else anchor.nothing()
        )

    return parse


# Maps each PII type to its case-insensitive anchors and its parser. Spans with the same start offset are returned
# in this order.
PII_DETECTORS: dict[str, tuple[Iterable[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (string.digits, _parse_ip_address),
    "card": (string.digits, _parse_card_number),
    "phone": (["+"], _parse_phone_number),
    "intl_email": (["@"], _parse_international_email),
    "local_phone": (
        ["tel:", "phone:", "fax:"],
        _make_keyword_parser(
            _LOCAL_PHONE, lambda number: len(_extract_digits(number)) >= 7
        ),
    ),
    "login": (["://"], _make_keyword_parser(_URL_CREDENTIALS)),
    "secret": (
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
            "secret_key",
        ],
        _make_keyword_parser(
            _SECRET_ASSIGNMENT, lambda value: not value.rstrip(".!?").isalpha()
        ),
    ),
    "key": (["akia", "ghp_"], _parse_api_key),
    "iban": (["iban"], _make_keyword_parser(_IBAN, passes_mod_97)),
    "account": (["account", "acct"], _make_keyword_parser(_ACCOUNT)),
    "ssn": (["ssn", "social security"], _make_keyword_parser(_SOCIAL_SECURITY)),
    "passport": (["passport"], _make_keyword_parser(_PASSPORT)),
    "address": (
        [" street", " avenue", " road", " boulevard", " lane", " drive"],
        _parse_street_address,
    ),
}
REDACTION_PLACEHOLDERS = {
    pii_type: f"<{pii_type.upper()}>" for pii_type in [*PII_DETECTORS, "number"]
}
MAX_PRECISE_SCANS = 8


class PiiScanner:
    """Detects PII of the given types in one text at a time."""

    def __init__(self, pii_types: Iterable[str] = PII_DETECTORS):
        self._order = {
            pii_type: priority for priority, pii_type in enumerate(PII_DETECTORS)
        }
        parsers_by_anchor = defaultdict(list)
        for pii_type in pii_types:
            anchors, parser = PII_DETECTORS[pii_type]
            for anchor in anchors:
                parsers_by_anchor[anchor].append((pii_type, parser))
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[Span]:
        """Return the PII spans sorted by start offset. Spans of different types may overlap."""
        consumed_until, spans = defaultdict(int), []
        # Lowercasing the bytes only affects A-Z, so character offsets are preserved.
        for last_index, (length, parsers) in self._automaton.iter(
            text.encode().lower().decode()
        ):
            start = last_index + 1 - length
            for pii_type, parse in parsers:
                if start >= consumed_until[pii_type]:
                    result = parse(
                        Anchor(text, start, last_index + 1, consumed_until[pii_type])
                    )
                    consumed_until[pii_type] = result.end
                    if result.valid:
                        spans.append(Span(result.start, result.end, pii_type))
        return sorted(spans, key=lambda span: (span.start, self._order[span.kind]))

    def redact(self, text: str) -> str | None:
        """Replace each group of overlapping spans with a placeholder like ``<EMAIL>``. Return None if there is no PII.

        One match can hide another, e.g. a card number directly followed by an IP address fails its checksum. The
        redacted text is therefore rescanned until nothing is found. A chain of such matches could need one scan each,
        so if a text still has matches on scan ``MAX_PRECISE_SCANS``, all of its numbers are redacted.
        """
        redacted, num_scans = None, 0
        while (updated := self._marked(redacted or text)) is not None:
            num_scans += 1
            redacted = (
                updated
                if num_scans < MAX_PRECISE_SCANS
                else _DIGITS.sub(REDACTION_PLACEHOLDERS["number"], updated)
            )
        return redacted

    def _marked(self, text: str) -> str | None:
        parts, cursor = [], 0
        for start, end, pii_type in self.scan(text):
            if text[start:end] in REDACTION_PLACEHOLDERS.values():
                continue
            if start >= cursor:
                parts += [text[cursor:start], REDACTION_PLACEHOLDERS[pii_type]]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def find_personal_data(
    docs: DataFrame, pii_types: Iterable[str] = PII_DETECTORS
) -> DataFrame:
    """Add or overwrite a ``spans`` column with the PII found in each row's full ``text``.

    Rows are processed independently without a shuffle, so duplicate rows and null ids are preserved. Null and empty
    texts have no spans.
    """
    pii_types = _validate_pii_types(pii_types)

    @arrow_udf(SPANS_SCHEMA)
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner(pii_types)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_py()) for text in texts], _SPANS_ARROW_TYPE
            )

    return docs.withColumn("spans", detect_spans(sanitize_text()))


def redact_personal_data(
    docs: DataFrame, pii_types: Iterable[str] = PII_DETECTORS
) -> DataFrame:
    """Replace PII with placeholders, preserving all rows and columns. Rows with no PII or null text are unchanged."""
    pii_types = _validate_pii_types(pii_types)

    @arrow_udf("string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner(pii_types)
        for texts in batches:
            yield pa.array(
                [scanner.redact(text.as_py()) for text in texts], pa.string()
            )

    row, text = col("row"), col("text")
    scanned = docs.select(row_struct(), redact_texts(sanitize_text()).alias("text"))
    result = when(text.isNull(), row).otherwise(with_text(row, text, docs.columns))
    return scanned.select(result.alias("row")).select("row.*")


def _validate_pii_types(pii_types: Iterable[str]) -> list[str]:
    pii_types = list(pii_types)
    if not pii_types or not set(pii_types) <= set(PII_DETECTORS):
        raise ValueError(f"Choose one or more kinds from {', '.join(PII_DETECTORS)}")
    return pii_types
