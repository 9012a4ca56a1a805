"""Streaming windows, sessions and topic jobs against their batch forms."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamtally.operators.windows import session_window_totals, tumbling_window
from streamtally.plans.stream_jobs import (
    topic_word_running_totals_stream,
    topic_word_totals_stream,
)
from streamtally.sources.kafka import decode_records, kafka_options
from streamtally.sources.tables import table_stream
from streamtally.streaming.runner import run_to_end
from streamtally.streaming.tables import UpsertTable
from streamtally.streaming.windows import session_totals_stream, window_totals_stream
from tests.test_streaming import rows, write_files

EPOCH = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
WORD_SCHEMA = pa.schema([("seq", pa.int64()), ("word", pa.string()),
                         ("ts", pa.timestamp("us", tz="UTC"))])
WORD_DDL = "seq long, word string, ts timestamp"


def timed_chunks():
    seconds = [0, 1, 4, 6, 9, 14, 15, 15.5, 20.5, 21, 27, 33, 34]
    words = ["a", "b", "a", "a", "b", "a", "b", "a", "a", "b", "a", "b", "a"]
    rows_ = [(i, w, EPOCH + dt.timedelta(seconds=s)) for i, (s, w) in enumerate(zip(seconds, words))]
    return [rows_[0:4], rows_[4:8], rows_[8:]]


def closing_chunk(start: int):
    # A far-later row per word moves the watermark past every open window.
    late = EPOCH + dt.timedelta(hours=1)
    return [[(start, "a", late), (start + 1, "b", late)]]


def all_rows(spark):
    return spark.createDataFrame([r for c in timed_chunks() for r in c], WORD_DDL)


def test_session_stream_equals_batch(spark, scratch):
    inbox, out = f"{scratch}/in", f"{scratch}/out"
    write_files(inbox, WORD_SCHEMA, timed_chunks() + closing_chunk(100))
    stream = table_stream(spark, inbox, WORD_DDL, max_files_per_trigger=1)
    run_to_end(session_totals_stream(stream, time="ts", gap_seconds=5), checkpoint=f"{scratch}/c",
               sink="parquet", path=out)
    got = rows(spark.read.parquet(out), "word", "session_start", "session_end", "total")
    batch = session_window_totals(all_rows(spark).withColumn("t_us", F.unix_micros("ts")),
                                  keys=["word"], time_us="t_us", gap_us=5_000_000,
                                  tiebreak=["seq"])
    assert got == rows(batch, "word", "session_start", "session_end", "total")


def test_window_stream_equals_batch(spark, scratch):
    inbox, out = f"{scratch}/in", f"{scratch}/out"
    write_files(inbox, WORD_SCHEMA, timed_chunks() + closing_chunk(100))
    stream = table_stream(spark, inbox, WORD_DDL, max_files_per_trigger=1)
    run_to_end(window_totals_stream(stream, time="ts", size=3), checkpoint=f"{scratch}/c",
               sink="parquet", path=out)
    got = rows(spark.read.parquet(out), "window_start", "word", "total")
    expected = rows(tumbling_window(all_rows(spark), "ts", 3), "window_start", "word", "total")
    assert got == expected


KAFKA_SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                          ("partition", pa.int32()), ("offset", pa.int64()),
                          ("timestamp", pa.timestamp("us", tz="UTC"))])
KAFKA_DDL = ("key binary, value binary, topic string, partition int, offset long, "
             "timestamp timestamp")


def topic_chunks():
    # Made-up topic records: two partitions, a tombstone, a retry and another topic.
    values = [(0, 10, b"a,b"), (1, 5, b"b,,"), (0, 11, None), (1, 6, b""), (0, 12, b"a,b"),
              (1, 7, b"c,a"), (0, 13, b",x"), (1, 8, b"b")]
    recs = [(None, v, "words", p, o, EPOCH) for p, o, v in values]
    recs.append((b"k", b"zzz", "audit", 0, 1, EPOCH))
    return [recs[0:3], recs[3:6], recs[6:]]


def expected_totals():
    counts: dict[str, int] = {}
    for _, value, topic, *_ in (r for c in topic_chunks() for r in c):
        if topic != "words" or value is None:
            continue
        text = value.decode()
        parts = [""] if text == "" else text.rstrip(",").split(",") if text.rstrip(",") else []
        for p in parts:
            counts[p] = counts.get(p, 0) + 1
    return sorted(counts.items())


def test_topic_totals_stream_restart(spark, scratch):
    inbox, ckpt = f"{scratch}/in", f"{scratch}/ckpt"
    table = UpsertTable(spark, f"{scratch}/totals", ["word"])
    chunks = topic_chunks()
    write_files(inbox, KAFKA_SCHEMA, chunks[:2])
    for _ in range(2):
        stream = table_stream(spark, inbox, KAFKA_DDL, max_files_per_trigger=1)
        topic_word_totals_stream(stream, "words", table, ckpt).awaitTermination()
        write_files(inbox, KAFKA_SCHEMA, chunks[2:], start=2)
    assert rows(table.current(), "word", "total") == expected_totals()


def test_topic_running_totals_laws(spark, scratch):
    inbox, out = f"{scratch}/in", f"{scratch}/out"
    write_files(inbox, KAFKA_SCHEMA, topic_chunks())
    stream = table_stream(spark, inbox, KAFKA_DDL, max_files_per_trigger=1)
    topic_word_running_totals_stream(stream, "words", out, f"{scratch}/ckpt").awaitTermination()
    result = spark.read.parquet(out).collect()
    per_word: dict[str, list[int]] = {}
    for r in result:
        per_word.setdefault(r.word, []).append(r.total)
        assert r.rendered == f"({r.word},{r.total})"
    assert {w: sorted(t) for w, t in per_word.items()} == {
        w: list(range(1, n + 1)) for w, n in expected_totals()}
    for part in (0, 1):
        for word in per_word:
            seq = sorted((r.kafka_offset, r.pos, r.total) for r in result
                         if r.word == word and r.kafka_partition == part)
            assert [t for *_, t in seq] == sorted(t for *_, t in seq)


def test_topic_options_and_decode(spark):
    opts = kafka_options("broker:9092", "words", starting_offsets="latest", min_partitions=4,
                         max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "words" and opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["startingOffsets"] == "latest" and opts["minPartitions"] == "4"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    with pytest.raises(ValueError):
        kafka_options("", "words")
    frame = spark.createDataFrame([r for c in topic_chunks() for r in c], KAFKA_DDL)
    decoded = decode_records(frame, "words")
    assert decoded.columns == ["kafka_partition", "kafka_offset", "record_key", "value", "record_ts"]
    assert decoded.count() == 8 and decoded.where("value IS NULL").count() == 1


def test_order_enrichment_stream_job_equals_batch(spark, scratch, test_data_dir):
    import os

    from streamtally.plans import order_jobs
    from streamtally.plans.stream_jobs import order_enrichment_stream

    small = os.path.join(test_data_dir, "odd")
    queries = order_enrichment_stream(spark, small, pairs_path=f"{scratch}/pairs",
                                      quarantine_path=f"{scratch}/bad",
                                      checkpoint=f"{scratch}/ckpt")
    for q in queries:
        q.awaitTermination()
    cols = ("order_id", "item_seq", "detail_seq", "product_name", "price", "order_date", "address")
    assert rows(spark.read.parquet(f"{scratch}/pairs"), *cols) == rows(
        order_jobs.order_enrichment(spark, small), *cols)
    assert rows(spark.read.parquet(f"{scratch}/bad"), "side", "seq", "error") == rows(
        order_jobs.order_line_quarantine(spark, small), "side", "seq", "error")


def test_processing_time_windows_stream_keep_word_totals(spark, scratch, test_data_dir):
    import os

    from streamtally.operators.tokenize import tokenize
    from streamtally.plans import text_jobs
    from streamtally.sources.tables import read_table_stream
    from streamtally.streaming.windows import processing_time_window_stream

    small = os.path.join(test_data_dir, "sf0.001")
    lines = read_table_stream(spark, small, "socket_lines").where(
        F.col("channel").isin("comma-1", "comma-2"))
    windows = processing_time_window_stream(tokenize(lines, "line"), size=3)
    table = UpsertTable(spark, f"{scratch}/windows", ["window_start", "word"])
    run_to_end(windows, checkpoint=f"{scratch}/ckpt", output_mode="update",
               for_each_batch=table.for_each_batch())
    per_word = table.current().groupBy("word").agg(F.sum("total").alias("total"))
    assert rows(per_word, "word", "total") == rows(
        text_jobs.socket_word_totals(spark, small), "word", "total")


def test_topic_running_totals_to_text_lines(spark, scratch):
    from streamtally.sources.lines import line_file_source

    inbox = f"{scratch}/in"
    write_files(inbox, KAFKA_SCHEMA, topic_chunks())
    stream = table_stream(spark, inbox, KAFKA_DDL, max_files_per_trigger=1)
    topic_word_running_totals_stream(stream, "words", f"{scratch}/text", f"{scratch}/ckpt",
                                     as_text=True).awaitTermination()
    lines = sorted(r.line for r in line_file_source(spark, f"{scratch}/text").collect())
    expected = sorted(f"({w},{t})" for w, n in expected_totals() for t in range(1, n + 1))
    assert lines == expected
