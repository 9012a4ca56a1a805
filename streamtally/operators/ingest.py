"""Raw text lines into typed rows, marking malformed lines instead of failing.

Each parser splits a line on commas by the trailing-empty rule, checks the
fields it needs and returns typed columns plus ``is_valid`` and ``error``.
Invalid lines keep their arrival id with null typed fields, so they can be
routed to a quarantine table with their raw text. ``on_error="fail"`` makes
the job fail at the first invalid line it processes instead.
All of it is JVM expressions, so parsing is a narrow step of the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.parse import instant_of_millis, parse_double, parse_long
from streamtally.functions.text import COMMA, field, split_fields


def _finish(df: DataFrame, id_col: str, numbers: dict[str, Column], typed: dict[str, Column],
            checks: Sequence[tuple[Column, str]], on_error: str, keep: Sequence[str]) -> DataFrame:
    """Split once, parse each number once into its own column (``numbers``), then
    derive the error and the typed fields from those columns, so every regular
    expression runs once per field."""
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    error = F.lit(None).cast("string")
    for failed, message in reversed(list(checks)):
        error = F.when(failed, F.lit(message)).otherwise(error)
    staged = (df.withColumn("__fields", split_fields("line", COMMA))
              .withColumns(numbers).withColumn("error", error))
    valid = F.col("error").isNull()
    if on_error == "fail":
        valid = F.when(valid, F.lit(True)).otherwise(F.raise_error(F.concat(
            F.lit("invalid line "), F.col(id_col).cast("string"), F.lit(": "), F.col("error"))))
    cols = [F.col(id_col), *[F.col(k) for k in keep]]
    cols += [F.when(F.col("error").isNull(), expr).alias(name) for name, expr in typed.items()]
    cols += [valid.alias("is_valid"), F.col("error")]
    return staged.select(*cols)


def _line_checks(n_fields: int, numeric: Sequence[tuple[Column, str]]) -> list[tuple[Column, str]]:
    fields = F.col("__fields")
    checks = [
        (F.col("line") == "", "empty line"),
        (F.size(fields) < n_fields, f"expected at least {n_fields} fields"),
    ]
    return checks + list(numeric)


def parse_order_items(df: DataFrame, id_col: str = "seq", on_error: str = "quarantine",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Lines ``order_id,product_name,price``: id, order_id, product_name, price, is_valid, error.

    Extra fields are ignored; the product name is kept exactly as written.
    """
    fields = F.col("__fields")
    numbers = {"__order_id": parse_long(field(fields, 1)), "__price": parse_double(field(fields, 3))}
    order_id, price = F.col("__order_id"), F.col("__price")
    checks = _line_checks(3, [(order_id.isNull(), "order id is not an integer"),
                         (price.isNull(), "price is not a number")])
    typed = {"order_id": order_id, "product_name": field(fields, 2), "price": price}
    return _finish(df, id_col, numbers, typed, checks, on_error, keep)


def parse_order_details(df: DataFrame, id_col: str = "seq", on_error: str = "quarantine",
                        keep: Sequence[str] = ()) -> DataFrame:
    """Lines ``order_id,order_date,address``: id, order_id, order_date, address, is_valid, error.

    The date stays text. The address is the third field only, so an address
    holding a comma is cut there.
    """
    fields = F.col("__fields")
    numbers = {"__order_id": parse_long(field(fields, 1))}
    order_id = F.col("__order_id")
    checks = _line_checks(3, [(order_id.isNull(), "order id is not an integer")])
    typed = {"order_id": order_id, "order_date": field(fields, 2), "address": field(fields, 3)}
    return _finish(df, id_col, numbers, typed, checks, on_error, keep)


def parse_timed_words(df: DataFrame, id_col: str = "line_id", on_error: str = "quarantine",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Lines ``word,epoch_ms``: id, word, event_ms, event_time, is_valid, error.

    ``event_time`` is the instant ``event_ms`` milliseconds after the epoch.
    """
    fields = F.col("__fields")
    numbers = {"__event_ms": parse_long(field(fields, 2))}
    event_ms = F.col("__event_ms")
    checks = _line_checks(2, [(event_ms.isNull(), "event time is not an integer")])
    typed = {"word": field(fields, 1), "event_ms": event_ms,
             "event_time": instant_of_millis(event_ms)}
    return _finish(df, id_col, numbers, typed, checks, on_error, keep)


def _rows_where(parsed: DataFrame, keep: Column, columns: Sequence[str]) -> DataFrame:
    # A generator that yields a row only where ``keep`` holds. A filter would
    # be pushed below the parse with the parse expressions inlined into it, so
    # every regular expression would run again in the filter.
    row = F.struct(*[F.col(c) for c in columns])
    return parsed.select(F.inline(F.when(keep, F.array(row))))


def quarantine(parsed: DataFrame) -> DataFrame:
    """The invalid lines, for a quarantine table: parse with ``keep`` naming the raw
    columns (such as ``file_name`` and ``line``) to carry them here."""
    return _rows_where(parsed, ~F.col("is_valid"), parsed.columns)


def valid_rows(parsed: DataFrame) -> DataFrame:
    """The valid lines, without the validity columns."""
    return _rows_where(parsed, F.col("is_valid"),
                       [c for c in parsed.columns if c not in ("is_valid", "error")])
