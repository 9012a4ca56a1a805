"""The watermark over topic partitions equals a plain model, however the input is cut."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from streamtally.operators import partition_watermark
from streamtally.operators.partition_watermark import with_partition_watermark
from streamtally.operators.scan import ROWS_PER_BUCKET_SETTING, bucket_of, scan_layout
from streamtally.plans.topic_window_jobs import TOPIC_WINDOW_COUNTS_SQL, topic_window_counts
from tests.compare import rows_of, spark_rows
from tests.conftest import duck_views
from tests.test_window_corrections import land


def plain_watermarks(records, delay, idle):
    """One record after the other: part, seq, event time, reading time."""
    times, mark, found = {}, None, {}
    for part, seq, event, read in sorted(records, key=lambda r: r[1]):
        active = [e for e, r in times.values() if r >= read - idle]
        if active:
            mark = min(active) if mark is None else max(mark, min(active))
        found[seq] = None if mark is None else mark - delay
        event_before, read_before = times.get(part, (event, read))
        times[part] = max(event, event_before), max(read, read_before)
    return found


@pytest.mark.parametrize("bucket", ["7", "1000"])
def test_watermark_equals_a_plain_model(spark, bucket):
    rand = random.Random(5)
    # Made-up records: partition 3 is silent for long stretches, and null is a partition too.
    records = [(rand.choice([0, 1, 2, None] + [3] * (i // 40 % 2)), i * 10, i * 50 + rand.randrange(-900, 900),
                i * 60 + rand.randrange(-100, 100)) for i in range(200)]
    df = spark.createDataFrame(records, "part int, seq long, event_ms long, read_ms long")
    spark.conf.set(ROWS_PER_BUCKET_SETTING, bucket)
    try:
        got = with_partition_watermark(df, partition=["part"], seq="seq", event_ms="event_ms", read_ms="read_ms",
                                       delay_ms=100, idle_ms=700)
        assert {r["seq"]: r["watermark_ms"] for r in got.collect()} == plain_watermarks(records, 100, 700)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_SETTING)


@pytest.mark.parametrize("data,steps", [("sf0.001", 1), ("sf0.01", 3), ("odd", 2)])
def test_counts_equal_sql_after_stops(spark, scratch, test_data_dir, data, steps):
    folder = os.path.join(test_data_dir, data)
    for _ in land(spark, folder, scratch, "timed_records", "record_seq", steps):
        got = topic_window_counts(spark, scratch, path=f"{scratch}/out")
    assert spark_rows(got) == rows_of(duck_views(folder).execute(TOPIC_WINDOW_COUNTS_SQL).df())
    assert spark.read.parquet(f"{scratch}/out/late").count() and spark.read.parquet(f"{scratch}/out/invalid").count()


def test_python_tasks_scan_bounded_buckets(spark, monkeypatch):
    layouts = []
    monkeypatch.setattr(partition_watermark, "scan_layout",
                        lambda *args: layouts.append(scan_layout(*args)) or layouts[-1])
    df = spark.range(200_000).select(F.lit(0).alias("part"), F.col("id").alias("seq"), F.col("id").alias("event_ms"),
                                     F.col("id").alias("read_ms"))
    with_partition_watermark(df, partition=["part"], seq="seq", event_ms="event_ms", read_ms="read_ms", delay_ms=1, idle_ms=9)
    sizes = df.groupBy(bucket_of("seq", layouts[0])).count().collect()
    assert max(r["count"] for r in sizes) < 60_000
