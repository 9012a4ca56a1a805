"""Strict number parsing for raw text fields.

Spark's cast is lenient in places (it accepts a decimal point in an integer
field under some settings) and strict in others, so each field is first
matched against the accepted spelling and only then cast with ``try_cast``,
which yields null instead of failing when a value is out of range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign and decimal digits, blanks around allowed.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# A decimal: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _matched(text: Column, pattern: str) -> Column:
    """The pattern's group 1, or null when ``text`` does not match.

    One regular-expression evaluation: ``regexp_extract`` gives an empty
    string on no match, and group 1 of both patterns is never empty when
    they match.
    """
    core = F.regexp_extract(text, pattern, 1)
    return F.when(core != "", core)


def parse_long(text: Column) -> Column:
    """64-bit integer of ``text``, or null when it is not one."""
    return _matched(text, INTEGER_PATTERN).try_cast("bigint")


def parse_double(text: Column) -> Column:
    """Double of ``text``, or null when it is not a plain decimal number."""
    return _matched(text, DECIMAL_PATTERN).try_cast("double")


def instant_of_millis(epoch_ms: Column | str) -> Column:
    """The time ``epoch_ms`` milliseconds after the epoch; null outside the years 1 to 9999."""
    value = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.when(value.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(value))


def bounded_millis(epoch_ms: Column | str) -> Column:
    """``epoch_ms`` held far enough inside the 64-bit range for adding window sizes and delays."""
    value = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.greatest(F.lit(-9 * 10 ** 18), F.least(F.lit(9 * 10 ** 18), value))
