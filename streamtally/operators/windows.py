"""Time windows: tumbling, sliding, session, unkeyed and element lists.

Windows are half-open, aligned to the epoch, and empty windows emit nothing.
Tumbling and sliding windows are grouping keys built by Spark's ``window``
expression (a sliding window expands each row into its windows before the
partial aggregate), so a hot word is pre-aggregated on every map task.

Sessions are cut by gaps. Spark's ``session_window`` merges sessions after
sorting each key in one task; here the gap test and the session number are
two skew-safe ordered scans (see ``streamtally.operators.scan``), so a word
with a third of the rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.parse import instant_of_millis
from streamtally.functions.text import bracket_list
from streamtally.operators.scan import ordered_scan, scan_layout


def _duration(seconds: float | int | str) -> str:
    if isinstance(seconds, str):
        return seconds
    if float(seconds).is_integer():
        return f"{int(seconds)} seconds"
    return f"{int(round(seconds * 1000))} milliseconds"


def with_processing_time(df: DataFrame, out: str = "ts") -> DataFrame:
    """Stamp each row with the time at which the engine handles it.

    On a stream this is the micro-batch's start time; windows by it depend on
    when the job runs, as the processing-time windows they model do.
    """
    return df.withColumn(out, F.current_timestamp())


def with_event_time(df: DataFrame, epoch_ms: str = "event_ms", out: str = "event_time") -> DataFrame:
    """Take a row's time from an epoch-millisecond column, with no watermark."""
    return df.withColumn(out, instant_of_millis(F.col(epoch_ms)))


def window_aggregate(df: DataFrame, time: str, size, slide=None, keys: Sequence[str] = ("word",),
                     aggs: dict[str, Column] | None = None) -> DataFrame:
    """Aggregate per key and time window: ``window_start``, ``window_end``, keys, ``aggs``.

    ``size`` and ``slide`` are seconds or duration strings; without ``slide``
    the windows tumble. ``aggs`` maps output names to aggregate expressions
    and defaults to a row count named ``total``.
    """
    aggs = aggs or {"total": F.count(F.lit(1))}
    win = F.window(time, _duration(size), _duration(slide) if slide else None)
    grouped = df.groupBy(win.alias("__w"), *keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()])
    return grouped.select(
        F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"),
        *keys, *aggs.keys())


def tumbling_window(df: DataFrame, time: str, size, keys: Sequence[str] = ("word",),
                    aggs: dict[str, Column] | None = None) -> DataFrame:
    """Per key, one result per fixed, non-overlapping window."""
    return window_aggregate(df, time, size, None, keys, aggs)


def sliding_window(df: DataFrame, time: str, size, slide, keys: Sequence[str] = ("word",),
                   aggs: dict[str, Column] | None = None) -> DataFrame:
    """Per key, one result per overlapping window of ``size`` starting every ``slide``."""
    return window_aggregate(df, time, size, slide, keys, aggs)


def unkeyed_window(df: DataFrame, time: str, size, slide=None,
                   aggs: dict[str, Column] | None = None) -> DataFrame:
    """One result per window over all rows together: bounds and aggregates only."""
    return window_aggregate(df, time, size, slide, (), aggs)


def session_window_totals(df: DataFrame, *, keys: Sequence[str], time_us: str,
                          gap_us: int, tiebreak: Sequence[str],
                          aggs: dict[str, Column] | None = None,
                          rows_per_bucket: int | None = None) -> DataFrame:
    """Per key, sessions of activity: a new one starts after a gap of more than ``gap_us``.

    ``time_us`` is a time in microseconds (any integer unit works if
    ``gap_us`` uses it too); ``tiebreak`` orders rows of equal time. Output:
    keys, ``session_start`` and ``session_end`` (last time plus the gap), as
    timestamps, and ``aggs`` (default: ``total``, the row count). Rows exactly
    one gap apart share a session.
    """
    aggs = aggs or {"total": F.count(F.lit(1))}
    order = [time_us, *tiebreak]
    cut = scan_layout(df, time_us, rows_per_bucket)
    prev = ordered_scan(df, keys=keys, order_by=order, value=time_us, how="max",
                        out="__prev_t", inclusive=False, spread=time_us, bucketing=cut)
    starts = prev.withColumn(
        "__start",
        (F.col("__prev_t").isNull()
         | (F.col(time_us) - F.col("__prev_t") > F.lit(gap_us))).cast("long"))
    numbered = ordered_scan(starts, keys=keys, order_by=order, value="__start", how="sum",
                            out="__session", spread=time_us, bucketing=cut)
    grouped = numbered.groupBy(*keys, "__session").agg(
        F.min(time_us).alias("__first"), F.max(time_us).alias("__last"),
        *[expr.alias(name) for name, expr in aggs.items()])
    return grouped.select(
        *keys,
        F.timestamp_micros(F.col("__first")).alias("session_start"),
        F.timestamp_micros(F.col("__last") + F.lit(gap_us)).alias("session_end"),
        *aggs.keys())


def merge_sessions(sessions: DataFrame, *, keys: Sequence[str], aggs: dict[str, Column] | None = None,
                   rows_per_bucket: int | None = None) -> DataFrame:
    """Per key, one session for each run of sessions that touch or overlap.

    ``session_end`` is a session's last time plus the gap, so a session that starts
    by then goes on with it. Joins what a stream closed too early, because rows
    came in late or after a stop. Output: keys, session_start, session_end and
    ``aggs`` over the joined sessions (default: ``total``, the sum of their totals).
    """
    aggs = aggs or {"total": F.sum("total")}
    timed = sessions.withColumns({"__from": F.unix_micros("session_start"), "__to": F.unix_micros("session_end")})
    cut = scan_layout(timed, "__from", rows_per_bucket)
    seen = ordered_scan(timed, keys=keys, order_by=["__from", "__to"], value="__to", how="max", out="__seen",
                        inclusive=False, spread="__from", bucketing=cut)
    # Of sessions with equal bounds, the one that starts a run is taken first.
    goes_on = F.coalesce(F.col("__from") <= F.col("__seen"), F.lit(False)).cast("long")
    numbered = ordered_scan(seen.withColumn("__goes_on", goes_on), keys=keys, order_by=["__from", "__to", "__goes_on"],
                            value=1 - F.col("__goes_on"), how="sum", out="__run", spread="__from", bucketing=cut)
    return numbered.groupBy(*keys, "__run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[expr.alias(name) for name, expr in aggs.items()]).drop("__run")


def window_elements(df: DataFrame, *, time: str, size, keys: Sequence[str],
                    order_by: str, item: Column) -> DataFrame:
    """Per key and tumbling window, the rows rendered by ``item`` as ``[a, b, c]``.

    Items are listed in ``order_by`` order. A window's list is bounded by the
    rows in one window of one key, which the arrival rate bounds.
    """
    win = F.window(time, _duration(size))
    grouped = df.groupBy(win.alias("__w"), *keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order_by).alias("o"),
                                             item.alias("t")))).alias("__items"))
    return grouped.select(
        *keys, F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
        bracket_list(F.transform("__items", lambda s: s["t"])).alias("elements"))


def process_window(df: DataFrame, *, time: str, size, slide=None, keys: Sequence[str],
                   function, schema: str) -> DataFrame:
    """Hand every (key, window) group to ``function`` as a pandas frame.

    The general form of a per-window function that needs all of a window's
    rows. ``function(pdf)`` gets the group's rows plus ``window_start`` and
    ``window_end`` and returns rows matching ``schema``. Prefer built-in
    aggregates, which pre-aggregate before the shuffle; this form holds one
    group in memory.
    """
    win = F.window(time, _duration(size), _duration(slide) if slide else None)
    staged = df.withColumn("__w", win).select(
        "*", F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end")).drop("__w")
    return staged.groupBy(*keys, "window_start", "window_end").applyInPandas(function, schema)


def top_per_window(counts: DataFrame, n: int, *, rank_by: Sequence[Column],
                   window_cols: Sequence[str] = ("window_start", "window_end"),
                   rank: str = "rank") -> DataFrame:
    """Keep the ``n`` best rows of each window by ``rank_by``, with their rank.

    ``row_number() <= n`` is planned as a group limit that runs before and
    after the shuffle, so each task sends at most ``n`` rows per window.
    """
    w = Window.partitionBy(*window_cols).orderBy(*rank_by)
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
