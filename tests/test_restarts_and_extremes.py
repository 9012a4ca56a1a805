"""Folder tables, half-written versions, far-off times and empty texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.operators.ingest import parse_timed_words
from streamtally.operators.lateness import classify_late
from streamtally.sources.tables import read_table_stream
from streamtally.streaming.runner import run_to_end
from streamtally.streaming.tables import UpsertTable


def test_stream_reads_a_folder_table_and_files_added_later(spark, scratch):
    for step in range(2):
        spark.range(step * 10, step * 10 + 10, numPartitions=3).write.mode("append").parquet(f"{scratch}/t.parquet")
        run_to_end(read_table_stream(spark, scratch, "t"), checkpoint=f"{scratch}/c", sink="parquet", path=f"{scratch}/o")
        assert sorted(r[0] for r in spark.read.parquet(f"{scratch}/o").collect()) == list(range(step * 10 + 10))


def test_smallest_and_largest_times_do_not_stop_a_job(spark):
    lines = [(1, "w,1741000000000"), (2, "w,9223372036854775807"), (3, "w,-9223372036854775808")]
    parsed = parse_timed_words(spark.createDataFrame(lines, "line_id long, line string"))
    rows = classify_late(parsed, seq="line_id", event_ms="event_ms", delay_ms=10_000, size_ms=3_000).collect()
    assert len(rows) == 3 and all(r["is_valid"] for r in rows)
    assert {r["line_id"] for r in rows if r["event_time"] is None} == {2, 3}


def test_a_half_written_version_is_written_again(spark, scratch):
    table = UpsertTable(spark, f"{scratch}/t", ["word"])
    rows = lambda *r: spark.createDataFrame(list(r), "word string, total long")
    table.merge(rows(("a", 1), (None, 1)), 0)
    half = rows(("b", 1)).withColumn("part", F.lit(0))
    half.write.partitionBy("part").parquet(f"{scratch}/t/rows/v=1")
    assert {tuple(r) for r in table.current().collect()} == {("a", 1), (None, 1)}
    for _ in range(2):
        table.merge(rows(("b", 2), ("c", 2), (None, 2)), 1)
        assert {tuple(r) for r in table.current().collect()} == {("a", 1), ("b", 2), ("c", 2), (None, 2)}
