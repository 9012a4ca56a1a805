"""Sources, sinks and the user-function operators: round trips and brute-force checks."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from streamtally.operators.partitioning import map_partitions
from streamtally.operators.relational import broadcast_lookup, project
from streamtally.operators.windows import process_window, sliding_window
from streamtally.sources.lines import line_file_source, text_sink
from streamtally.sources.sequence import sequence_source, sequence_stream
from streamtally.sources.sinks import buffer_groups, pending_groups, result_sink, written_groups
from streamtally.sources.tables import read_table, read_table_stream
from streamtally.streaming.runner import run_to_end


def test_sequence_source_and_stream(spark, scratch):
    seq = sequence_source(spark, 6, partitions=3)
    assert [r.value for r in seq.orderBy("value").collect()] == [1, 2, 3, 4, 5, 6]
    evens = seq.where(F.col("value") % 2 == 0)
    assert sorted(r.value for r in evens.collect()) == [2, 4, 6]
    stream = sequence_stream(spark, rows_per_second=50)
    query = stream.writeStream.format("parquet").option("path", f"{scratch}/seq") \
        .option("checkpointLocation", f"{scratch}/ckpt").trigger(processingTime="1 second").start()
    query.awaitTermination(4)
    query.stop()
    values = sorted(r.value for r in spark.read.parquet(f"{scratch}/seq").collect())
    assert values and values[0] == 1 and values == list(range(1, len(values) + 1))


def test_text_sink_round_trip_keeps_blanks_and_cjk(spark, scratch):
    # Made-up order lines, with empty and blank lines on purpose.
    lines = ["123,拖把,30", "", "  ", "444,Mac电脑,30000", "x\r", "a,b,,"]
    df = spark.createDataFrame([(x,) for x in lines], "line string").repartition(3)
    text_sink(df, f"{scratch}/lines")
    back = sorted(r.line for r in line_file_source(spark, f"{scratch}/lines").collect())
    assert back == sorted(lines)


def test_result_sink_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, v string")
    result_sink(df, f"{scratch}/out", partition_by=["id"])
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").select("id", "v").collect()) == [
        (1, "a"), (2, None)]


def test_project_and_map_partitions(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string").repartition(2)
    mapped = project(df, {"id": F.col("id") * 10, "v": F.upper("v")})
    assert sorted(tuple(r) for r in mapped.collect()) == [(10, "A"), (20, "B"), (30, "C")]

    def per_partition(batches):
        setup = {"calls": 0}
        for pdf in batches:
            setup["calls"] += 1
            yield pd.DataFrame({"id": pdf["id"], "n": len(pdf)})

    out = map_partitions(df, per_partition, "id long, n long").collect()
    assert sorted(r.id for r in out) == [1, 2, 3]
    assert sum(1 for r in out) == 3


def test_process_window_user_function_matches_builtin_count(spark):
    rows = [("w", 13), ("w", 16), ("w", 13), ("v", 2), ("w", 29)]
    df = spark.createDataFrame(rows, "word string, s long").withColumn("ts", F.timestamp_seconds("s"))

    def count_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"word": [pdf["word"].iloc[0]],
                             "window_start": [pdf["window_start"].iloc[0]],
                             "events": [len(pdf)]})

    got = process_window(df, time="ts", size=10, slide=5, keys=["word"], function=count_rows,
                         schema="word string, window_start timestamp, events long")
    builtin = sliding_window(df, "ts", 10, 5, aggs={"events": F.count(F.lit(1))})
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        (r.word, r.window_start, r.events) for r in builtin.collect())


def test_buffer_groups_fixture(spark):
    rows = [(1, "Spark", 3), (2, "Hadoop", 5), (3, "Hadoop", 7), (4, "Spark", 4)]
    df = spark.createDataFrame([(s, 0, n, v) for s, n, v in rows], "seq long, shard int, name string, v long")
    item = F.concat(F.lit("("), F.col("name"), F.lit(","), F.col("v").cast("string"), F.lit(")"))
    one = buffer_groups(df, shard="shard", order_by=["seq"], seq="seq", item=item, threshold=1)
    assert written_groups(one, 1).count() == 4 and pending_groups(one, 1).count() == 0
    three = buffer_groups(df, shard="shard", order_by=["seq"], seq="seq", item=item, threshold=3)
    assert [r.records for r in written_groups(three, 3).collect()] == [
        "[(Spark,3), (Hadoop,5), (Hadoop,7)]"]
    assert [r.records for r in pending_groups(three, 3).collect()] == ["[(Spark,4)]"]


def test_stream_static_lookup(spark, scratch, test_data_dir):
    small = os.path.join(test_data_dir, "sf0.001")
    members = read_table_stream(spark, small, "members")
    ages = read_table(spark, small, "name_ages", ["entry_no", "name", "age"])
    looked_up = broadcast_lookup(members, ages, key="name", value="age", order="entry_no")
    run_to_end(looked_up, checkpoint=f"{scratch}/ckpt", sink="parquet", path=f"{scratch}/out")
    batch = broadcast_lookup(read_table(spark, small, "members"), ages, key="name", value="age",
                             order="entry_no")
    got = sorted((r.member_id, r.age) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted((r.member_id, r.age) for r in batch.collect())


def test_land_order_lines_writes_typed_and_quarantine_tables(spark, scratch, test_data_dir):
    from streamtally.plans import order_jobs

    data = os.path.join(test_data_dir, "odd")
    order_jobs.land_order_lines(spark, data, items_path=f"{scratch}/items",
                                details_path=f"{scratch}/details", quarantine_path=f"{scratch}/bad")
    items = spark.read.parquet(f"{scratch}/items")
    details = spark.read.parquet(f"{scratch}/details")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert items.columns == ["seq", "order_id", "product_name", "price"]
    assert dict(details.dtypes)["order_id"] == "bigint"
    total = (spark.read.parquet(f"{data}/item_lines.parquet").count()
             + spark.read.parquet(f"{data}/detail_lines.parquet").count())
    assert items.count() + details.count() + bad.count() == total
    assert bad.where("error IS NULL OR line IS NULL").count() == 0
