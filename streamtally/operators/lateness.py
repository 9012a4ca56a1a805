"""Watermarks, late records and windows that accept stragglers, batch form.

The watermark a row meets is the greatest event time among rows that
arrived before it, over all keys, minus the allowed disorder; the first row
meets none. A row is late when its event-time window had closed by then:
``window_end - 1 ms + lateness <= watermark``. Being older than the
watermark is not enough; the window must be over.

The watermark is a running maximum over the whole input in arrival order.
``Window.orderBy(seq)`` would put every row in one task, so it is computed
with the bucketed scan: a maximum per arrival range, a running maximum over
the small table of ranges, and a running maximum inside each range.

The streaming form, ``tag_late_stream``, tags rows with the
engine's own watermark per micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.parse import bounded_millis, instant_of_millis
from streamtally.operators.scan import Layout, ordered_scan, ordered_scans


def with_watermark_ms(df: DataFrame, *, seq: str, event_ms: str, delay_ms: int,
                      out: str = "watermark_ms", layout: Layout | None = None,
                      seen_ms: int | None = None) -> DataFrame:
    """Add the watermark each row meets on arrival (null for the first row).

    ``seen_ms`` is the greatest event time of input that came before ``df``.

    Rows with a null event time are dropped: they carry no time and move
    nothing. ``layout`` may pass a scan layout taken from the raw input's
    arrival column, which spares parsing the input twice.
    """
    rows = df.where(F.col(event_ms).isNotNull())
    scanned = ordered_scan(rows, keys=[], order_by=[seq], value=bounded_millis(event_ms), how="max",
                           out="__seen", inclusive=False, bucketing=layout)
    seen = F.greatest("__seen", F.lit(seen_ms).cast("long"))
    return scanned.withColumn(out, seen - F.lit(delay_ms)).drop("__seen")


def with_event_window(df: DataFrame, *, event_ms: str, size_ms: int) -> DataFrame:
    """Add the tumbling event-time window of each row: window_start_ms, window_end_ms."""
    start = F.floor(bounded_millis(event_ms) / size_ms).cast("long") * size_ms
    return df.withColumns({"window_start_ms": start, "window_end_ms": start + size_ms})


def classify_late(df: DataFrame, *, seq: str, event_ms: str, delay_ms: int, size_ms: int,
                  lateness_ms: int = 0, layout: Layout | None = None,
                  seen_ms: int | None = None) -> DataFrame:
    """Tag every row with its watermark, its window and ``is_late``.

    A row is late when the watermark it meets has passed its window's last
    millisecond plus ``lateness_ms``.
    """
    marked = with_event_window(
        with_watermark_ms(df, seq=seq, event_ms=event_ms, delay_ms=delay_ms, layout=layout,
                          seen_ms=seen_ms),
        event_ms=event_ms, size_ms=size_ms)
    late = F.col("watermark_ms").isNotNull() & (
        F.col("window_end_ms") - 1 + lateness_ms <= F.col("watermark_ms"))
    return marked.withColumn("is_late", late)


def accepted_window_totals(tagged: DataFrame, *, keys: Sequence[str],
                           aggs: dict) -> DataFrame:
    """Per key and window, aggregates over the rows that were not late.

    ``window_start`` and ``window_end`` come back as timestamps. With a
    lateness allowance this is the final result after every correction a
    straggler caused.
    """
    on_time = tagged.where(~F.col("is_late"))
    grouped = on_time.groupBy(*keys, "window_start_ms", "window_end_ms").agg(
        *[expr.alias(name) for name, expr in aggs.items()])
    return grouped.select(
        *keys, instant_of_millis("window_start_ms").alias("window_start"),
        instant_of_millis("window_end_ms").alias("window_end"), *aggs.keys())


def late_output(tagged: DataFrame) -> DataFrame:
    """The side output: the rows whose window had closed."""
    return tagged.where(F.col("is_late"))


def corrections(tagged: DataFrame, *, keys: Sequence[str], seq: str, value: str) -> DataFrame:
    """The corrected result a window emits for each accepted straggler.

    A straggler is an accepted row that arrives after the watermark passed
    its window's end, within the lateness allowance. Output per correction:
    keys, window_start_ms, emitted_seq (the straggler), and the window's
    events and total including every accepted row that arrived up to it.
    """
    accepted = tagged.where(~F.col("is_late"))
    straggler = F.col("watermark_ms").isNotNull() & (
        F.col("window_end_ms") - 1 <= F.col("watermark_ms"))
    scanned = ordered_scans(
        accepted.withColumn("__straggler", straggler), keys=[*keys, "window_start_ms"],
        order_by=[seq], scans={"events": (F.lit(1), "count", True),
                               "total": (value, "sum", True)})
    return scanned.where(F.col("__straggler")).select(
        *keys, "window_start_ms", F.col(seq).alias("emitted_seq"), "events", "total")
