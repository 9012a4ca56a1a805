"""Column expressions shared by the operators: splitting, parsing, rendering."""

from streamtally.functions.parse import parse_double, parse_long
from streamtally.functions.text import (
    COMMA,
    NON_WORD,
    TAB,
    bracket_list,
    double_text,
    field,
    pair_text,
    seconds_of_day_text,
    split_fields,
    text_or_null,
)

__all__ = [
    "COMMA", "NON_WORD", "TAB", "bracket_list", "double_text", "field",
    "pair_text", "parse_double", "parse_long", "seconds_of_day_text",
    "split_fields", "text_or_null",
]
