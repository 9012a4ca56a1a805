"""Streaming time windows and sessions on Spark's own windowed aggregation.

The aggregation keeps one partial result per (key, window) in the state
store. With a watermark, ``append`` mode emits a window once the watermark
passes its end and then drops its state; ``update`` mode emits a window's
new value after every micro-batch that changed it. Sessions close when the
watermark passes the last row plus the gap, which is how an idle word's
session is closed; they support ``append`` mode only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.operators.windows import _duration


def window_totals_stream(df: DataFrame, *, time: str, size, slide=None,
                         keys: Sequence[str] = ("word",), aggs: dict[str, Column] | None = None,
                         delay: str = "0 seconds") -> DataFrame:
    """Per key and tumbling or sliding window: window_start, window_end, keys, aggs."""
    aggs = aggs or {"total": F.count(F.lit(1))}
    win = F.window(time, _duration(size), _duration(slide) if slide else None)
    grouped = df.withWatermark(time, delay).groupBy(win.alias("__w"), *keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()])
    return grouped.select(F.col("__w.start").alias("window_start"),
                          F.col("__w.end").alias("window_end"), *keys, *aggs.keys())


def session_totals_stream(df: DataFrame, *, time: str, gap_seconds: int,
                          keys: Sequence[str] = ("word",), aggs: dict[str, Column] | None = None,
                          delay: str = "0 seconds") -> DataFrame:
    """Per key, sessions closed by a gap of more than ``gap_seconds``.

    keys, session_start, session_end (last row plus the gap), aggs. Run in
    ``append`` mode: a session is emitted once the watermark passes its end.
    """
    aggs = aggs or {"total": F.count(F.lit(1))}
    session = F.session_window(time, f"{gap_seconds} seconds")
    grouped = df.withWatermark(time, delay).groupBy(session.alias("__s"), *keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()])
    return grouped.select(*keys, F.col("__s.start").alias("session_start"),
                          F.col("__s.end").alias("session_end"), *aggs.keys())


def processing_time_window_stream(df: DataFrame, *, size, keys: Sequence[str] = ("word",),
                                  aggs: dict[str, Column] | None = None) -> DataFrame:
    """Per key, totals of windows of the time at which each micro-batch is handled.

    Every row of a micro-batch gets that batch's time, so a window holds the
    rows handled in it. Run in ``update`` mode: a window's total is emitted
    after every micro-batch that added to it, and the last value is final.
    """
    aggs = aggs or {"total": F.count(F.lit(1))}
    stamped = df.withColumn("__handled_at", F.current_timestamp())
    grouped = stamped.groupBy(F.window("__handled_at", _duration(size)).alias("__w"), *keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()])
    return grouped.select(F.col("__w.start").alias("window_start"),
                          F.col("__w.end").alias("window_end"), *keys, *aggs.keys())
