"""The watermark job over timed lines as a stream with three outputs.

On-time lines, late lines and malformed lines each go to a table of their own.
Whether a line is late depends on the lines before it alone, so neither the cut
of micro-batches nor a restart changes where a line lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.parse import bounded_millis, instant_of_millis
from streamtally.functions.text import bracket_list, seconds_of_day_text, text_or_null
from streamtally.operators.ingest import parse_timed_words, quarantine, valid_rows
from streamtally.operators.lateness import classify_late
from streamtally.plans.event_jobs import DELAY_MS, WATERMARK_LATE_SPLIT_SQL, WINDOW_MS
from streamtally.plans.order_jobs import TIMED_LINE_QUARANTINE_SQL
from streamtally.session import scratch_path, use_utc
from streamtally.sources.tables import read_table_stream
from streamtally.streaming.routing import route_batches
from streamtally.streaming.runner import run_to_end

LATE_LABEL = "超时数据： "
LINES_SCHEMA = "line_id long, line string, word string, event_ms long, window_start_ms long, is_late boolean"


def split_late_lines(path: str):
    """A ``foreachBatch`` function that sends timed lines to ``main``, ``late`` and ``invalid`` below ``path``.

    Each batch also leaves the greatest event time so far in ``seen``, where the
    next one takes up the watermark. A replayed batch replaces its own files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        seen = None
        if batch_id:
            seen = batch.sparkSession.read.parquet(f"{path}/seen/batch={batch_id - 1}").first()["seen"]
        parsed = parse_timed_words(batch.select("line_id", "line"), "line_id", keep=["line"]).persist()
        try:
            tagged = classify_late(valid_rows(parsed), seq="line_id", event_ms="event_ms", delay_ms=DELAY_MS,
                                   size_ms=WINDOW_MS, seen_ms=seen)
            rows = tagged.select("line_id", "line", "word", "event_ms", "window_start_ms", "is_late").unionByName(
                quarantine(parsed).select("line_id", "line"), allowMissingColumns=True)
            route_batches({"main": (~F.col("is_late"), f"{path}/main"),
                           "late": (F.col("is_late"), f"{path}/late"),
                           "invalid": (F.col("is_late").isNull(), f"{path}/invalid")})(rows, batch_id)
            latest = F.greatest(F.max(bounded_millis("event_ms")), F.lit(seen).cast("long"))
            valid_rows(parsed).agg(latest.alias("seen")).write.mode("overwrite").parquet(
                f"{path}/seen/batch={batch_id}")
        finally:
            parsed.unpersist()
    return write


def late_data(spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Timed lines under a 10 s watermark: window lists of on-time lines, late lines, malformed lines.

    Runs the stream to the end of its input and returns all three outputs:
    output ('main', 'late-date' or 'invalid'), line_id (the smallest), word,
    window_start, lines (how many it holds), text. Called again with the same
    ``path`` and ``checkpoint``, it reads only what is new.
    """
    use_utc(spark)
    path = path or scratch_path(spark, "late-data")
    run_to_end(read_table_stream(spark, data_dir, "timed_lines", max_files_per_trigger),
               checkpoint=checkpoint or path + "-ckpt", for_each_batch=split_late_lines(path))
    main, late, invalid = (spark.read.schema(LINES_SCHEMA).parquet(f"{path}/{name}")
                           for name in ("main", "late", "invalid"))
    pair = F.concat(F.lit("("), text_or_null("word"), F.lit(","), F.col("event_ms").cast("string"), F.lit(")"))
    item = F.struct("line_id", F.concat(pair, F.lit("|"), seconds_of_day_text("event_ms")).alias("text"))
    start = instant_of_millis("window_start_ms").alias("window_start")
    lists = main.groupBy("word", "window_start_ms").agg(
        F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("lines"),
        F.sort_array(F.collect_list(item)).alias("items"))
    one = F.lit(1).cast("long").alias("lines")
    return (lists.select(F.lit("main").alias("output"), "line_id", "word", start, "lines",
                         bracket_list(F.col("items.text")).alias("text"))
            .unionByName(late.select(F.lit("late-date").alias("output"), "line_id", "word", start, one,
                                     F.concat(F.lit(LATE_LABEL), pair).alias("text")))
            .unionByName(invalid.select(F.lit("invalid").alias("output"), "line_id", F.col("line").alias("text"), one),
                         allowMissingColumns=True))


LATE_DATA_SQL = f"""WITH s AS ({WATERMARK_LATE_SPLIT_SQL}),
t AS (SELECT *, '(' || coalesce(word, 'null') || ',' || event_ms || ')' AS pair FROM s)
SELECT 'main' AS output, min(line_id) AS line_id, word, window_start, count(*) AS lines,
  '[' || string_agg(pair || '|' || strftime(make_timestamp(event_ms * 1000), '%H:%M:%S'), ', '
                    ORDER BY line_id) || ']' AS text
FROM t WHERE NOT is_late GROUP BY word, window_start
UNION ALL SELECT 'late-date', line_id, word, window_start, 1, '{LATE_LABEL}' || pair FROM t WHERE is_late
UNION ALL SELECT 'invalid', line_id, NULL, NULL, 1, line FROM ({TIMED_LINE_QUARANTINE_SQL})"""
