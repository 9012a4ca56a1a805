"""Column expressions for splitting and rendering text.

Splitting follows the rule of Java's ``String.split``: leading and inner empty
fields are kept, trailing empty fields are dropped, an empty string gives one
empty field and a string made only of separators gives none. Spark's ``split``
keeps trailing empty fields, so the trailing separators are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator patterns of the three tokenisers (Java regular expressions).
COMMA = ","
TAB = "\t"
NON_WORD = r"\W+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, separator: str = COMMA) -> Column:
    """``ARRAY<STRING>`` of the fields of ``text`` under the trailing-empty rule.

    ``separator`` is a Java regular expression. A null text gives a null array.
    ``\\z`` anchors at the very end, since ``$`` would also match before a
    final newline.
    """
    text = _col(text)
    sep = separator if separator.endswith("+") else f"(?:{separator})+"
    stripped = F.regexp_replace(text, sep + r"\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator, -1))
    )


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position`` field, or null when the array is shorter."""
    return F.get(fields, position - 1)


def seconds_of_day_text(epoch_ms: Column | str) -> Column:
    """``HH:mm:ss`` of an epoch-millisecond instant in UTC, independent of the session zone."""
    ms = _col(epoch_ms)
    secs = F.pmod(F.floor(ms / 1000), F.lit(86400))
    hh = F.lpad((secs / 3600).cast("long").cast("string"), 2, "0")
    mm = F.lpad(((secs % 3600) / 60).cast("long").cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("long").cast("string"), 2, "0")
    return F.concat_ws(":", hh, mm, ss)


def text_or_null(value: Column | str) -> Column:
    """A value as text, with a null written as the four letters ``null``."""
    return F.coalesce(_col(value).cast("string"), F.lit("null"))


def bracket_list(items: Column) -> Column:
    """Render an array of strings as ``[a, b, c]``."""
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def pair_text(first: Column | str, second: Column | str) -> Column:
    """Render two values as ``(first,second)``, nulls as ``null``."""
    return F.concat(F.lit("("), text_or_null(first), F.lit(","),
                    text_or_null(second), F.lit(")"))


def double_text(value: Column | str) -> Column:
    """A double as the shortest decimal that reads back to it.

    At least one digit follows the point (``30.0``); magnitudes from 1e7 up
    and below 1e-3 use the ``1.0E7`` form. Spark's cast to string writes
    doubles this way.
    """
    return _col(value).cast("string")
