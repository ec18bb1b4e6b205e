"""Column expressions for string matching, parsing and formatting."""

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    repeat,
    replace,
    rtrim,
    trim,
)

from airside.functions.columns import ColumnOrName, to_column

MAX_PREFIXES = 16
# The only non-ASCII character that lowercases to an ASCII letter.
KELVIN_SIGN = "\u212a"


def normalize_lookup_key(text: ColumnOrName) -> Column:
    """Lowercase the text and trim trailing spaces, matching how the lookup screens compare values."""
    return lower(rtrim(text))


def matches_search_term(text: ColumnOrName, search_term: str) -> Column:
    """Check whether the text equals the search term after applying ``normalize_lookup_key`` to both.

    That comparison cannot be pushed down to the scan, so it is combined with prefix filters for every case variant
    of the term's leading characters.
    """
    prefixes = [""]
    for character in re.match(r"(?:[!-~](?![^ -~]))*", search_term.lower())[0]:
        case_variants = dict.fromkeys(
            character + character.upper() + (KELVIN_SIGN if character == "k" else "")
        )
        if len(prefixes) * len(case_variants) > MAX_PREFIXES:
            break
        prefixes = [
            prefix + variant for prefix in prefixes for variant in case_variants
        ]
    prefix_filter = reduce(
        operator.or_, (to_column(text).startswith(prefix) for prefix in prefixes)
    )
    return prefix_filter & (
        normalize_lookup_key(text) == normalize_lookup_key(lit(search_term))
    )


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and case-fold a name for case-insensitive comparison.

    ``lower`` alone preserves two forms of sigma and expands a dotted capital I into two code points.
    """
    return replace(lower(replace(trim(name), lit("İ"), lit("i"))), lit("ς"), lit("σ"))


def regexp_extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group, returning null if it is empty or the text does not match."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def whole_number(text: ColumnOrName, digits: int = 9) -> Column:
    """Parse a 32-bit integer of at most ``digits`` digits, truncating decimals: ``2.0`` is 2 and ``12D`` is null."""
    return regexp_extract_or_null(text, rf"^(-?\d{{1,{digits}}})(?:\.\d+)?\z").try_cast(
        "int"
    )


def format_serial_id(prefix: str, number: ColumnOrName, digits: int = 5) -> Column:
    """Concatenate the prefix and the number, zero-padded to at least ``digits`` digits and never truncated."""
    number_str = to_column(number).cast("string")
    return concat(
        lit(prefix), repeat(lit("0"), digits - length(number_str)), number_str
    )
