"""Layout laws of the partitioning jobs, and plan properties of the batch jobs."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from streamtally.operators.scan import bucket_of, scan_layout
from streamtally.sources.tables import read_table
from streamtally.operators.ingest import parse_order_items, quarantine, valid_rows
from streamtally.operators.scan import ROWS_PER_BUCKET_SETTING
from streamtally.plans import event_jobs, keyed_jobs, text_jobs


@pytest.fixture(scope="module")
def small(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


def test_hash_partition_laws(spark, small):
    df = keyed_jobs.hash_partition_by_key(spark, small, n=5)
    total = spark.read.parquet(f"{small}/key_readings.parquet").count()
    assert df.count() == total == df.select("reading_seq").distinct().count()
    assert df.where((F.col("partition_id") < 0) | (F.col("partition_id") >= 5)).count() == 0
    per_key = df.groupBy("key_id").agg(F.countDistinct("partition_id").alias("n"))
    assert per_key.where("n > 1").count() == 0


def test_range_partition_laws(spark, small):
    df = keyed_jobs.range_partition_by_key(spark, small, n=4)
    bounds = df.groupBy("partition_id").agg(F.min("key_id").alias("lo"),
                                            F.max("key_id").alias("hi")).orderBy("partition_id").collect()
    for a, b in zip(bounds, bounds[1:]):
        assert a.hi < b.lo
    assert df.count() == spark.read.parquet(f"{small}/key_readings.parquet").count()


def test_sort_within_partitions_law(spark, small):
    rows = keyed_jobs.sort_within_partitions(spark, small).collect()
    by_part = {}
    for r in rows:
        by_part.setdefault(r.partition_id, []).append(r)

    def order_key(r):
        tag = r.tag.encode("utf-8") if r.tag is not None else None
        return (r.key_id, tag)

    for part in by_part.values():
        part.sort(key=lambda r: r.row_in_partition)
        assert [r.row_in_partition for r in part] == list(range(1, len(part) + 1))
        for a, b in zip(part, part[1:]):
            ka, kb = order_key(a), order_key(b)
            assert ka[0] < kb[0] or (ka[0] == kb[0] and (
                kb[1] is None or (ka[1] is not None and ka[1] >= kb[1])))
    assert len({r.reading_seq for r in rows}) == len(rows)


def test_processing_time_totals_do_not_depend_on_clock(spark, small):
    windows = text_jobs.processing_time_windows(spark, small)
    per_word = {r.word: r.t for r in windows.groupBy("word").agg(F.sum("total").alias("t")).collect()}
    totals = {r.word: r.total for r in text_jobs.socket_word_totals(spark, small).collect()}
    assert per_word == totals


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    keyed_jobs.rolling_sum_per_key, keyed_jobs.count_window_average,
    event_jobs.watermark_per_row, text_jobs.socket_word_running_totals,
    text_jobs.session_5s_word_sum, event_jobs.window_elements_3s,
])
def test_batch_jobs_stay_in_the_jvm(spark, small, job):
    plan = plan_text(job(spark, small))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan


def test_running_totals_never_window_a_whole_key(spark, small):
    """Beyond one bucket, the running window is partitioned by (key, arrival bucket)."""
    spark.conf.set(ROWS_PER_BUCKET_SETTING, "100")
    try:
        plan = plan_text(keyed_jobs.rolling_sum_per_key(spark, small))
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_SETTING)
    windows = [line for line in plan.splitlines() if "Window [" in line and "__s_l" in line]
    assert windows and all("__s_b" in line for line in windows)


def largest_bucket(df, column, target):
    layout = scan_layout(df, column, target)
    return df.groupBy(bucket_of(column, layout)).count().agg(F.max("count")).first()[0]


def test_buckets_stay_near_their_size_on_uneven_arrival_numbers(spark, test_data_dir):
    """Offsets of topic partitions start far apart, and one event time is far off."""
    data = f"{test_data_dir}/sf0.01"
    assert largest_bucket(read_table(spark, data, "topic_records"), "kafka_offset", 100) <= 200
    events = read_table(spark, data, "word_events", ["event_ms"]).where("event_ms is not null")
    far_off = events.unionByName(spark.createDataFrame([(1_741_000_000,)], "event_ms long"))
    assert largest_bucket(far_off, "event_ms", 100) <= 200


def test_filters_and_columns_reach_the_scan(spark, small):
    df = keyed_jobs.filter_even_readings(spark, small)
    plan = plan_text(df)
    assert "ReadSchema: struct<reading_seq:bigint,key_id:bigint,reading:bigint>" in plan
    assert "IsNotNull(reading)" in plan


def test_global_watermark_window_is_spread_over_buckets(spark, small):
    """The watermark has no key; its row window is still partitioned by arrival bucket."""
    plan = plan_text(event_jobs.watermark_per_row(spark, small))
    windows = [line for line in plan.splitlines() if "Window [" in line and "__s_l" in line]
    assert windows and all("__s_b" in line for line in windows)


def test_line_parse_runs_once(spark):
    """Valid and invalid rows are split without a filter, which would be pushed
    below the parse and run every regular expression again."""
    lines = spark.createDataFrame(
        [(1, "7,pen,1.5"), (2, "x,pen,1.5"), (3, ""), (4, "8,cup, 2e1 ,extra"), (5, "9,,")],
        "seq long, line string")
    parsed = parse_order_items(lines, keep=["line"])
    good, bad = valid_rows(parsed), quarantine(parsed)
    for df in (good, bad):
        plan = plan_text(df)
        assert "Filter" not in plan and "Generate" in plan
    assert sorted(tuple(r) for r in good.select("seq", "order_id", "price").collect()) == [
        (1, 7, 1.5), (4, 8, 20.0)]
    assert sorted((r.seq, r.error) for r in bad.collect()) == [
        (2, "order id is not an integer"), (3, "empty line"), (5, "expected at least 3 fields")]


def test_time_windows_add_up_panes_counted_once(spark, scratch):
    # Made-up lines: bursts of one word, times before 1970 and on window bounds, a null time and empty lines.
    seconds = [-13, -12, -1, 0, 1.999999, 2, 3, 5.5, 6, 7, 8, 11.999999, 12, 12, 13.9, 14, 50, 50, 50.1, None]
    lines = [(i, "comma-1", None if s is None else round(s * 1_000_000), ["a,b", "a", "", "a,a,,c"][i % 4]) for i, s in enumerate(seconds)]
    spark.createDataFrame(lines, "line_id long, channel string, us long, line string").select(
        "line_id", "channel", F.timestamp_micros("us").alias("received_at"), "line").write.parquet(f"{scratch}/socket_lines.parquet")
    expected = Counter()
    for _, _, us, line in lines:
        for kind, size, slide in (("sliding_6_4", 6, 4), ("tumbling_6", 6, 6), ("tumbling_2", 2, 2)) if us is not None else ():
            for start in range(-36, 84, slide):
                if start * 1_000_000 <= us < (start + size) * 1_000_000:
                    expected.update((kind, word, start, start + size) for word in line.split(","))
    sums = text_jobs.six_window_word_sums(spark, scratch)
    timed = sums.where(F.col("kind").isin("sliding_6_4", "tumbling_6", "tumbling_2")).select(
        "kind", "word", F.unix_seconds("window_start"), F.unix_seconds("window_end"), "total")
    assert {tuple(r)[:4]: r["total"] for r in timed.collect()} == expected
    # Tokens are grouped by word and stretch, and only then expanded into windows.
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    assert any("Aggregate [word#" in line and "pane_6" in line for line in plan.splitlines())
