"""Deterministic pseudorandom column expressions.

Each value is derived from a hash of the seed, a salt and the row key. Unlike ``rand``, it does not depend on
row order or partitioning, so task retries produce the same values.
"""

import math
import string
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_add,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from airside.functions.clock import date_literal
from airside.functions.columns import ColumnOrName, to_column

DEFAULT_SEED = 42

# Alphabet for each placeholder in a key pattern. All other characters are literals.
PATTERN_ALPHABETS = {"?": string.ascii_uppercase, "#": string.digits}

_LONG_MAX = 2**63 - 1


class SeededRandom:
    """Deterministic random value generator based on a row key. Different salts produce independent values."""

    def __init__(self, seed: int, *key: ColumnOrName):
        self.seed = seed
        self.key = key

    def bits(self, salt: str) -> Column:
        """Return a uniformly distributed 64-bit integer, usable as a random sort key."""
        return xxhash64(lit(f"{self.seed}/{salt}"), *self.key)

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniformly distributed double in ``[low, high)``."""
        return low + shiftrightunsigned(self.bits(salt), 11) / 2.0**53 * (high - low)

    def below(self, salt: str, bound: int | Column) -> Column:
        """Return a random integer in ``[0, bound)``."""
        return pmod(self.bits(salt), lit(bound))

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        if high < low:
            raise ValueError(f"The range to draw {salt} from is empty")
        return low + self.below(salt, high - low + 1)

    def day(self, salt: str, start_date: str | date, end_date: str | date) -> Column:
        """Return a random date between ``start_date`` and ``end_date``, inclusive."""
        span_days = (
            date.fromisoformat(str(end_date)) - date.fromisoformat(str(start_date))
        ).days
        return date_add(
            date_literal(start_date), self.integer(salt, 0, span_days).cast("int")
        )

    def weighted(self, salt: str, weights: Mapping[str, Column]) -> Column:
        """Sample a label in proportion to its weight. Weights need not sum to 1; return null if all are 0."""
        cumulative_weights = list(accumulate(weights.values()))
        sample = self.uniform(salt) * cumulative_weights[-1]
        return coalesce(
            *(
                when(sample < bound, label)
                for label, bound in zip(weights, cumulative_weights)
            )
        )


def pattern_capacity(pattern: str) -> int:
    """Return the number of distinct keys that match the pattern."""
    return math.prod(len(PATTERN_ALPHABETS.get(symbol, symbol)) for symbol in pattern)


def generate_pattern_key(index: ColumnOrName, pattern: str, seed: int) -> Column:
    """Generate a pseudorandom key that is unique for each index below the pattern's capacity.

    The index is encoded in the pattern's mixed radix, and each digit is rotated by a hash of the
    preceding digits. The rotations are invertible from left to right, so keys never collide.
    """
    index = to_column(index).cast("long")
    characters = []
    place_value = 1
    for position, symbol in enumerate(pattern):
        alphabet = PATTERN_ALPHABETS.get(symbol, symbol)
        digit = call_function("div", index, lit(place_value))
        rotation = SeededRandom(seed, index % place_value).below(
            f"character {position}", len(alphabet)
        )
        characters.append(
            substring(
                lit(alphabet), ((digit + rotation) % len(alphabet) + 1).cast("int"), 1
            )
        )
        place_value = min(place_value * len(alphabet), _LONG_MAX)
    return concat(*characters)
