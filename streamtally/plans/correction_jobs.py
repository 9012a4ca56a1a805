"""Event-time window totals as a stream, corrected by stragglers, with a side output for later events.

Whether an event is on time, a straggler or late depends on the events before it
alone. Each micro-batch takes up the greatest event time and the open windows that
the one before it left, so neither the cut of micro-batches nor a restart changes
a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.parse import bounded_millis, instant_of_millis
from streamtally.operators.lateness import classify_late
from streamtally.operators.scan import ordered_scans
from streamtally.plans.event_jobs import (
    ALLOWED_LATENESS_CORRECTIONS_2S_SQL,
    DELAY_MS,
    EVENTS_WITH_WATERMARK_SQL,
    LATENESS_MS,
    WINDOW_MS,
    late_sql,
)
from streamtally.session import scratch_path, use_utc
from streamtally.sources.tables import read_table_stream
from streamtally.streaming.runner import run_to_end

WINDOW = ["word", "window_start_ms"]
#: An open window: its last on-time event, what its on-time events and its stragglers
#: add up to, and whether its result is out.
OPEN = ("word string, window_start_ms long, event_seq long, events long, amount long, "
        "more_events long, more_amount long, is_out boolean")
EMITTED = "output string, event_seq long, word string, window_start_ms long, events long, amount_total long"


def correct_windows(path: str):
    """A ``foreachBatch`` function that writes results and corrections to ``windows`` and late events to ``late``.

    Each batch also leaves the greatest event time in ``seen`` and the open windows
    in ``open``, below ``path``. A replayed batch replaces its own files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen, before = None, spark.createDataFrame([], OPEN)
        if batch_id:
            seen = spark.read.parquet(f"{path}/seen/batch={batch_id - 1}").first()["seen"]
            before = spark.read.schema(OPEN).parquet(f"{path}/open/batch={batch_id - 1}")
        rows = batch.select("event_seq", "word", "event_ms", "amount")
        closed = F.col("window_end_ms") - 1 <= F.col("watermark_ms")
        tagged = classify_late(rows, seq="event_seq", event_ms="event_ms", delay_ms=DELAY_MS, size_ms=WINDOW_MS,
                               lateness_ms=LATENESS_MS, seen_ms=seen).withColumn(
            "is_straggler", ~F.col("is_late") & F.coalesce(closed, F.lit(False))).persist()
        try:
            latest = F.greatest(F.max(bounded_millis("event_ms")), F.lit(seen).cast("long"))
            tagged.agg(latest.alias("seen")).write.mode("overwrite").parquet(f"{path}/seen/batch={batch_id}")
            now = spark.read.parquet(f"{path}/seen/batch={batch_id}").first()["seen"]
            watermark = F.lit(None if now is None else now - DELAY_MS).cast("long")
            (tagged.where("is_late").select(F.lit("late").alias("output"), "event_seq", *WINDOW,
                                            F.lit(1).cast("long").alias("events"), F.col("amount").alias("amount_total"))
             .write.mode("overwrite").parquet(f"{path}/late/batch={batch_id}"))

            late_part = lambda value: F.when(F.col("is_straggler"), value).otherwise(0).cast("long")
            new = tagged.where("not is_late").select(
                *WINDOW, F.when(~F.col("is_straggler"), F.col("event_seq")).alias("event_seq"),
                (1 - late_part(1)).alias("events"), (F.col("amount") - late_part(F.col("amount"))).alias("amount"),
                late_part(1).alias("more_events"), late_part(F.col("amount")).alias("more_amount"), F.lit(False).alias("is_out"))
            sums = [F.sum(c).alias(c) for c in ("events", "amount", "more_events", "more_amount")]
            windows = before.unionByName(new).groupBy(*WINDOW).agg(
                F.max("event_seq").alias("event_seq"), *sums, F.max("is_out").alias("is_out"))
            end = F.col("window_start_ms") + WINDOW_MS - 1
            ready = F.coalesce(end <= watermark, F.lit(False)) & F.col("event_seq").isNotNull()
            results = windows.where(ready & ~F.col("is_out")).select(
                F.lit("result").alias("output"), "event_seq", *WINDOW, "events", F.col("amount").alias("amount_total"))

            # A window's on-time events all come before its stragglers, so each of these adds to their sum.
            counted = ordered_scans(tagged.where("is_straggler"), keys=WINDOW, order_by=["event_seq"], scans={
                "events": (F.lit(1), "count", True), "amount_total": ("amount", "sum", True)})
            base = windows.select(F.col("word").alias("_word"), F.col("window_start_ms").alias("_start"),
                                  F.col("events").alias("_events"), F.col("amount").alias("_amount"))
            older = before.select(F.col("word").alias("_word2"), F.col("window_start_ms").alias("_start2"),
                                  "more_events", "more_amount")
            same = lambda word, start: F.col("word").eqNullSafe(F.col(word)) & (F.col("window_start_ms") == F.col(start))
            corrected = counted.join(base, same("_word", "_start")).join(older, same("_word2", "_start2"), "left").select(
                F.lit("correction").alias("output"), "event_seq", *WINDOW,
                (F.col("events") + F.col("_events") + F.coalesce("more_events", F.lit(0))).alias("events"),
                (F.col("amount_total") + F.col("_amount") + F.coalesce("more_amount", F.lit(0))).alias("amount_total"))
            results.unionByName(corrected).write.mode("overwrite").parquet(f"{path}/windows/batch={batch_id}")
            still_open = F.coalesce(end + LATENESS_MS > watermark, F.lit(True))
            windows.where(still_open).withColumn("is_out", F.col("is_out") | ready).write.mode("overwrite").parquet(
                f"{path}/open/batch={batch_id}")
        finally:
            tagged.unpersist()
    return write


def window_corrections(spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Results, corrections and late events of 3-second windows under a 10-second watermark with 2 seconds of lateness.

    Runs the stream to the end of its input and returns output ('result',
    'correction' or 'late'), event_seq, word, window_start, events and amount_total;
    windows still open count as results. Called again with the same ``path`` and
    ``checkpoint``, it reads only what is new.
    """
    use_utc(spark)
    path = path or scratch_path(spark, "window-corrections")
    run_to_end(read_table_stream(spark, data_dir, "word_events", max_files_per_trigger),
               checkpoint=checkpoint or path + "-ckpt", for_each_batch=correct_windows(path))
    last = spark.read.parquet(f"{path}/seen").agg(F.max("batch")).first()[0]
    rest = spark.read.schema(OPEN).parquet(f"{path}/open/batch={last}").where("not is_out and event_seq is not null")
    corrected, late = (spark.read.schema(EMITTED).parquet(f"{path}/{name}").drop("batch") for name in ("windows", "late"))
    rows = corrected.unionByName(late).unionByName(rest.select(
        F.lit("result").alias("output"), "event_seq", *WINDOW, "events", F.col("amount").alias("amount_total")))
    return rows.select("output", "event_seq", "word", instant_of_millis("window_start_ms").alias("window_start"),
                       "events", "amount_total")


_START = "to_timestamp(0) + to_microseconds(ws * 1000)"
WINDOW_CORRECTIONS_SQL = f"""WITH {EVENTS_WITH_WATERMARK_SQL}
SELECT 'result' AS output, max(event_seq) AS event_seq, word, {_START} AS window_start, count(*) AS events,
       CAST(sum(amount) AS BIGINT) AS amount_total
FROM wm WHERE NOT {late_sql()} GROUP BY word, ws
UNION ALL SELECT 'correction', event_seq, word, window_start, events, amount_total FROM ({ALLOWED_LATENESS_CORRECTIONS_2S_SQL})
UNION ALL SELECT 'late', event_seq, word, {_START}, 1, amount FROM wm WHERE {late_sql(LATENESS_MS)}"""
