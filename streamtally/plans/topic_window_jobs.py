"""Word counts per event-time window over a topic with several partitions, as a stream.

The watermark follows the slowest partition that still speaks, so its words are not
taken for late, and a silent partition holds nothing up. Each micro-batch takes up
the partitions' times that the one before it left, so neither the cut of
micro-batches nor a restart changes a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.parse import instant_of_millis
from streamtally.operators.ingest import parse_timed_words, quarantine, valid_rows
from streamtally.operators.lateness import with_event_window
from streamtally.operators.partition_watermark import latest_of_partitions, with_partition_watermark
from streamtally.plans.event_jobs import DELAY_MS, WINDOW_MS
from streamtally.plans.order_jobs import timed_words_sql
from streamtally.session import scratch_path, use_utc
from streamtally.sources.tables import read_table_stream
from streamtally.streaming.runner import run_to_end

IDLE_MS = 60_000
PARTITION = ["topic", "kafka_partition"]
PARTITION_TIMES = "topic string, kafka_partition long, event_ms long, read_ms long, low_ms long"
COUNTS = "word string, window_start_ms long, on_time long, late long"


def parse_timed_records(records: DataFrame) -> DataFrame:
    """Topic records with their value parsed as a word and its time; broken UTF-8 and nulls are invalid."""
    lines = records.withColumn("line", F.try_validate_utf8(F.col("record_value").cast("string")))
    parsed = parse_timed_words(lines.withColumn("read_ms", F.unix_micros("read_at")), "record_seq",
                               keep=[*PARTITION, "kafka_offset", "record_value", "read_ms", "line"])
    no_text = F.col("line").isNull()
    return parsed.withColumns({"is_valid": F.col("is_valid") & ~no_text,
                               "error": F.when(no_text, "no UTF-8 text").otherwise(F.col("error"))}).drop("line")


def count_topic_windows(path: str):
    """A ``foreachBatch`` function that writes to ``counts``, ``late`` and ``invalid`` below ``path``.

    Each batch also leaves the latest times of all partitions in ``partitions``. A
    replayed batch replaces its own files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.createDataFrame([], PARTITION_TIMES)
        if batch_id:
            before = spark.read.schema(PARTITION_TIMES).parquet(f"{path}/partitions/batch={batch_id - 1}")
        seen = before.agg(F.max("low_ms")).first()[0]
        save = lambda df, name: df.write.mode("overwrite").parquet(f"{path}/{name}/batch={batch_id}")
        parsed = parse_timed_records(batch).persist()
        rows = valid_rows(parsed)
        marked = with_event_window(with_partition_watermark(
            rows, partition=PARTITION, seq="record_seq", event_ms="event_ms", read_ms="read_ms", delay_ms=DELAY_MS,
            idle_ms=IDLE_MS * 1000, before=before, seen_ms=seen), event_ms="event_ms", size_ms=WINDOW_MS)
        tagged = marked.withColumn("is_late", F.coalesce(
            F.col("window_end_ms") - 1 <= F.col("watermark_ms"), F.lit(False))).persist()
        try:
            save(quarantine(parsed).select(*PARTITION, "kafka_offset", "record_value", "error"), "invalid")
            save(tagged.where("is_late").select(*PARTITION, "kafka_offset", "word", "event_ms", "watermark_ms"), "late")
            save(tagged.groupBy("word", "window_start_ms").agg(
                F.count_if(~F.col("is_late")).alias("on_time"), F.count_if("is_late").alias("late")), "counts")
            low = F.greatest(F.lit(seen).cast("long"), F.lit(tagged.agg(F.max("low_ms")).first()[0]).cast("long"))
            times = before.drop("low_ms").unionByName(rows.select(*PARTITION, "event_ms", "read_ms"))
            save(latest_of_partitions(times, PARTITION, "event_ms", "read_ms").withColumn("low_ms", low), "partitions")
        finally:
            tagged.unpersist()
            parsed.unpersist()
    return write


def topic_window_counts(spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """On-time and late records per word and 3-second window: word, window_start, on_time, late.

    The watermark is 10 s behind the slowest partition that had a record in the last
    60 s. Runs the stream to the end of its input; called again with the same ``path``
    and ``checkpoint``, it reads only what is new.
    """
    use_utc(spark)
    path = path or scratch_path(spark, "topic-windows")
    run_to_end(read_table_stream(spark, data_dir, "timed_records", max_files_per_trigger),
               checkpoint=checkpoint or path + "-ckpt", for_each_batch=count_topic_windows(path))
    counts = spark.read.schema(COUNTS).parquet(f"{path}/counts").groupBy("word", "window_start_ms").agg(
        F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
    return counts.select("word", instant_of_millis("window_start_ms").alias("window_start"), "on_time", "late")


TOPIC_WINDOW_COUNTS_SQL = f"""WITH lines AS (
  SELECT * FROM (SELECT *, try(decode(record_value)) AS line FROM timed_records) WHERE line IS NOT NULL),
v AS (SELECT record_seq, word, event_ms, topic, kafka_partition, read_at
      FROM ({timed_words_sql('lines', 'record_seq')}) JOIN lines USING (record_seq) WHERE is_valid),
grid AS (SELECT v.*, max(CASE WHEN v.topic = p.topic AND v.kafka_partition = p.kafka_partition THEN event_ms END) OVER w AS top,
                max(CASE WHEN v.topic = p.topic AND v.kafka_partition = p.kafka_partition THEN read_at END) OVER w AS last_read
         FROM v, (SELECT DISTINCT topic, kafka_partition FROM v) p
         WINDOW w AS (PARTITION BY p.topic, p.kafka_partition ORDER BY record_seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
low AS (SELECT record_seq, any_value(word) AS word, any_value(event_ms) AS event_ms,
               min(top) FILTER (last_read >= read_at - INTERVAL {IDLE_MS} MILLISECONDS) AS low FROM grid GROUP BY record_seq),
wm AS (SELECT word, CAST(floor(event_ms / {WINDOW_MS}) AS BIGINT) * {WINDOW_MS} AS ws,
              max(low) OVER (ORDER BY record_seq) - {DELAY_MS} AS wm FROM low)
SELECT word, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start,
       count(*) FILTER (wm IS NULL OR ws + {WINDOW_MS} - 1 > wm) AS on_time,
       count(*) FILTER (ws + {WINDOW_MS} - 1 <= wm) AS late
FROM wm GROUP BY word, ws"""
