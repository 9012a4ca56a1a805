"""A user's function over all lines of an event-time window, called once the window closes.

Lines wait in a table of open windows from micro-batch to micro-batch. Whether a
line is in time for a window depends on the lines before it alone, so neither the
cut of micro-batches nor a restart changes what a window holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.parse import bounded_millis, instant_of_millis
from streamtally.operators.ingest import parse_timed_words, quarantine, valid_rows
from streamtally.operators.lateness import with_watermark_ms
from streamtally.plans.event_jobs import DELAY_MS, WATERMARK_LATE_SPLIT_SQL
from streamtally.session import scratch_path, use_utc
from streamtally.sources.tables import read_table_stream
from streamtally.streaming.runner import run_to_end

SIZE_MS, SLIDE_MS = 10_000, 5_000
OPEN = "line_id long, word string, event_ms long, window_start_ms long"

#: Gets a window's lines in line_id order and returns its result. The lines are a numpy array with the
#: fields line_id, word, event_ms and window_start_ms.
WindowFunction = Callable[[np.ndarray], dict[str, int]]


def count_sent_once(lines: np.ndarray) -> dict[str, int]:
    """Lines of the window, and its events when lines of equal event time are one event sent again."""
    return {"lines": len(lines), "events": len(set(lines["event_ms"].tolist()))}


def call_per_window(rows: DataFrame, function: WindowFunction, schema: str) -> DataFrame:
    """One row for each word and window of ``rows``: word, window_start_ms and what ``function`` returns.

    A task reads its lines sorted by window, many windows at a time, and hands them
    over one by one; most windows are small, and a group of its own for each costs
    far more than the function.
    """
    window = ["word", "window_start_ms"]

    def result(parts: list[np.ndarray]) -> dict:
        lines = parts[0] if len(parts) == 1 else np.concatenate(parts)
        return {**{c: lines[c][0] for c in window}, **function(lines)}

    def called(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[np.ndarray] = []  # of the last window, which may go on in the next batch
        for batch in batches:
            if batch.empty:
                continue
            lines, found = batch.to_records(index=False).view(np.ndarray), []
            edges = np.flatnonzero(np.any([lines[c][1:] != lines[c][:-1] for c in window], axis=0)) + 1
            for first, last in zip([0, *edges], [*edges, len(lines)]):
                if parts and (first or any(parts[-1][c][-1] != lines[c][0] for c in window)):
                    found.append(result(parts))
                    parts = []
                parts.append(lines[first:last])
            yield pd.DataFrame(found, columns=names, dtype=object).infer_objects()
        if parts:
            yield pd.DataFrame([result(parts)])

    returned = T.StructType.fromDDL(f"word string, window_start_ms long, {schema}")
    names = returned.names
    return rows.repartition(*window).sortWithinPartitions(*window, "line_id").mapInPandas(called, returned)


def close_windows(path: str, function: WindowFunction, schema: str):
    """A ``foreachBatch`` function that writes results to ``windows``, and lines without one to ``late`` and ``invalid``.

    Each batch also leaves the greatest event time in ``seen`` and the lines of open
    windows in ``open``, below ``path``. A replayed batch replaces its own files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen, before = None, spark.createDataFrame([], OPEN)
        if batch_id:
            seen = spark.read.parquet(f"{path}/seen/batch={batch_id - 1}").first()["seen"]
            before = spark.read.schema(OPEN).parquet(f"{path}/open/batch={batch_id - 1}")
        parsed = parse_timed_words(batch.select("line_id", "line"), "line_id", keep=["line"]).persist()
        try:
            save = lambda rows, name: rows.write.mode("overwrite").parquet(f"{path}/{name}/batch={batch_id}")
            save(quarantine(parsed).select("line_id", "line", "error"), "invalid")
            valid = valid_rows(parsed).select("line_id", "word", "event_ms")
            latest = F.greatest(F.max(bounded_millis("event_ms")), F.lit(seen).cast("long"))
            save(valid.agg(latest.alias("seen")), "seen")
            now = spark.read.parquet(f"{path}/seen/batch={batch_id}").first()["seen"]
            watermark = F.lit(None if now is None else now - DELAY_MS).cast("long")

            last = F.floor(bounded_millis("event_ms") / SLIDE_MS).cast("long") * SLIDE_MS
            starts = F.array(*[last - i * SLIDE_MS for i in range(SIZE_MS // SLIDE_MS)])
            in_time = lambda start: F.coalesce(start + SIZE_MS - 1 > F.col("watermark_ms"), F.lit(True))
            placed = with_watermark_ms(valid, seq="line_id", event_ms="event_ms", delay_ms=DELAY_MS, seen_ms=seen).withColumn(
                "starts", F.filter(starts, in_time))
            save(placed.where(F.size("starts") == 0).select("line_id", "word", "event_ms"), "late")
            waiting = before.unionByName(placed.select("line_id", "word", "event_ms", F.explode("starts").alias("window_start_ms")))
            is_closed = F.coalesce(F.col("window_start_ms") + SIZE_MS - 1 <= watermark, F.lit(False))
            save(call_per_window(waiting.where(is_closed), function, schema), "windows")
            save(waiting.where(~is_closed), "open")
        finally:
            parsed.unpersist()
    return write


def closed_windows(spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None,
                   max_files_per_trigger: int | None = None, function: WindowFunction = count_sent_once,
                   schema: str = "lines long, events long") -> DataFrame:
    """Each word's 10-second windows of timed lines, every 5 seconds, with what ``function`` makes of their lines.

    Runs the stream to the end of its input; windows still open are handed over then.
    Returns word, window_start, window_end and the columns of ``schema``. Called again
    with the same ``path`` and ``checkpoint``, it reads only what is new.
    """
    use_utc(spark)
    path = path or scratch_path(spark, "closed-windows")
    run_to_end(read_table_stream(spark, data_dir, "timed_lines", max_files_per_trigger),
               checkpoint=checkpoint or path + "-ckpt", for_each_batch=close_windows(path, function, schema))
    last = spark.read.parquet(f"{path}/seen").agg(F.max("batch")).first()[0]
    rest = call_per_window(spark.read.schema(OPEN).parquet(f"{path}/open/batch={last}"), function, schema)
    rows = spark.read.schema(rest.schema).parquet(f"{path}/windows").drop("batch").unionByName(rest)
    return rows.select("word", instant_of_millis("window_start_ms").alias("window_start"),
                       instant_of_millis(F.col("window_start_ms") + SIZE_MS).alias("window_end"),
                       *[c for c in rows.columns if c not in ("word", "window_start_ms")])


CLOSED_WINDOWS_SQL = f"""WITH s AS ({WATERMARK_LATE_SPLIT_SQL}),
w AS (SELECT word, event_ms, watermark_ms, (event_ms // {SLIDE_MS} - i) * {SLIDE_MS} AS ws FROM s, range(2) AS r(i))
SELECT word, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((ws + {SIZE_MS}) * 1000) AS window_end,
       count(*) AS lines, count(DISTINCT event_ms) AS events
FROM w WHERE watermark_ms IS NULL OR ws + {SIZE_MS} - 1 > watermark_ms GROUP BY word, ws"""
