"""Closed windows, corrections and late events do not depend on how the input is cut."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from streamtally.plans.closed_window_jobs import CLOSED_WINDOWS_SQL, call_per_window, closed_windows
from streamtally.plans.correction_jobs import WINDOW_CORRECTIONS_SQL, window_corrections
from streamtally.sources.tables import read_table
from tests.compare import rows_of, spark_rows
from tests.conftest import duck_views


def land(spark, folder, target, name, order, steps):
    """Append the table to ``target`` in ``steps`` parts of rising ``order``, yielding after each."""
    rows = read_table(spark, folder, name)
    cuts = rows.agg(F.percentile_approx(order, [i / steps for i in range(steps + 1)], 1000)).first()[0]
    for low, high in zip([-1, *cuts[1:-1]], cuts[1:]):
        rows.where(F.col(order).between(low + 1, high)).coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")
        yield


@pytest.mark.parametrize("data,steps", [("sf0.001", 1), ("sf0.001", 3), ("odd", 2)])
def test_closed_windows_equal_sql_after_stops(spark, scratch, test_data_dir, data, steps):
    folder = os.path.join(test_data_dir, data)
    for _ in land(spark, folder, scratch, "timed_lines", "line_id", steps):
        got = closed_windows(spark, scratch, path=f"{scratch}/out")
    assert spark_rows(got) == rows_of(duck_views(folder).execute(CLOSED_WINDOWS_SQL).df())
    assert spark.read.parquet(f"{scratch}/out/late").count() and spark.read.parquet(f"{scratch}/out/invalid").count()


@pytest.mark.parametrize("data,steps", [("sf0.001", 1), ("sf0.001", 4), ("odd", 2)])
def test_corrections_equal_sql_after_stops(spark, scratch, test_data_dir, data, steps):
    folder = os.path.join(test_data_dir, data)
    for _ in land(spark, folder, scratch, "word_events", "event_seq", steps):
        got = window_corrections(spark, scratch, path=f"{scratch}/out")
    expected = rows_of(duck_views(folder).execute(WINDOW_CORRECTIONS_SQL).df())
    assert spark_rows(got) == expected and {r[0] for r in map(tuple, got.select("output").distinct().collect())} == {
        "result", "correction", "late"}


def test_window_function_gets_whole_windows_across_batches(spark):
    # Made-up lines: windows of 1 to 9 lines, read two lines at a time.
    rows = [(i * 10 + j, f"w{i % 2}", j // 2, i * 5000) for i in range(9) for j in range(i + 1)]
    df = spark.createDataFrame(rows[::-1], "line_id long, word string, event_ms long, window_start_ms long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        found = call_per_window(df, lambda lines: {"ids": ",".join(map(str, lines["line_id"]))}, "ids string")
        assert {(r["word"], r["window_start_ms"], r["ids"]) for r in found.collect()} == {
            (f"w{i % 2}", i * 5000, ",".join(str(i * 10 + j) for j in range(i + 1))) for i in range(9)}
        assert "FlatMapGroups" not in found._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
