"""Streaming forms equal the batch forms, also when the query stops and restarts.

Input arrives as Parquet files in a watched folder, one micro-batch per
file. Each test runs the stream over the first files, stops, adds the rest
and restarts on the same checkpoint; the output must then equal the batch
form over all rows, with nothing lost and nothing repeated.
"""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from streamtally.operators.tokenize import tokenize
from streamtally.sources.lines import line_stream_source
from streamtally.sources.tables import table_stream
from streamtally.streaming.runner import run_to_end
from streamtally.streaming.tables import UpsertTable


def write_files(folder: str, schema: pa.Schema, chunks: list[list[tuple]], start: int = 0) -> None:
    """One Parquet file per chunk, with modification times 10 ms apart.

    The file source takes new files in modification-time order at
    millisecond resolution, so distinct times fix the micro-batch order.
    """
    os.makedirs(folder, exist_ok=True)
    names = schema.names
    base = time.time_ns()
    for n, (i, rows) in enumerate(enumerate(chunks, start=start)):
        cols = {c: [r[j] for r in rows] for j, c in enumerate(names)}
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(pa.table(cols, schema=schema), path)
        stamp = base + n * 10_000_000
        os.utime(path, ns=(stamp, stamp))


def readings_chunks():
    rows = [(seq, key, value) for seq, (key, value) in enumerate(
        [(1, 3), (1, 5), (2, 4), (1, 7), (2, 2), (3, None), (2, 5), (1, 1), (1, 2), (3, 9),
         (1, 4), (2, 8), (1, 6), (1, 10), (2, 1)], start=1)]
    return [rows[0:4], rows[4:7], rows[7:11], rows[11:]]


READING_SCHEMA = pa.schema([("seq", pa.int64()), ("key", pa.int64()), ("value", pa.int64())])
READING_DDL = "seq long, key long, value long"


def run_in_two_parts(spark, scratch, chunks, schema, ddl, build, mode="append"):
    """Stream the first half of ``chunks``, stop, add the rest, resume; return the output."""
    inbox, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    half = len(chunks) // 2
    write_files(inbox, schema, chunks[:half])
    for _ in range(2):
        stream = table_stream(spark, inbox, ddl, max_files_per_trigger=1)
        run_to_end(build(stream), checkpoint=ckpt, sink="parquet", path=out, output_mode=mode)
        write_files(inbox, schema, chunks[half:], start=half)
    return spark.read.parquet(out)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def all_readings(spark):
    return spark.createDataFrame([r for c in readings_chunks() for r in c], READING_DDL)


ORDER_SCHEMA = pa.schema([("order_id", pa.int64()), ("seq", pa.int64()), ("side", pa.string()),
                          ("product_name", pa.string()), ("price", pa.float64()),
                          ("order_date", pa.string()), ("address", pa.string())])
ORDER_DDL = ("order_id long, seq long, side string, product_name string, price double, "
             "order_date string, address string")


def test_upsert_table_ignores_replayed_batch(spark, scratch):
    table = UpsertTable(spark, f"{scratch}/totals", ["word"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, total long")
    table.merge(first, 0)
    second = spark.createDataFrame([("a", 5), ("c", 1)], "word string, total long")
    table.merge(second, 1)
    table.merge(spark.createDataFrame([("a", 99)], "word string, total long"), 1)
    assert rows(table.current(), "word", "total") == [("a", 5), ("b", 2), ("c", 1)]


def test_word_totals_stream_into_upsert_table(spark, scratch):
    chunks = [[(1, "a,b"), (2, "a")], [(3, "b,,")], [(4, ""), (5, "c,a")]]
    schema = pa.schema([("line_id", pa.int64()), ("line", pa.string())])
    inbox = f"{scratch}/in"
    table = UpsertTable(spark, f"{scratch}/totals", ["word"])
    write_files(inbox, schema, chunks[:2])
    for _ in range(2):
        stream = table_stream(spark, inbox, "line_id long, line string", max_files_per_trigger=1)
        totals = tokenize(stream, "line").groupBy("word").agg(F.count(F.lit(1)).alias("total"))
        run_to_end(totals, checkpoint=f"{scratch}/ckpt", output_mode="update",
                   for_each_batch=table.for_each_batch())
        write_files(inbox, schema, chunks[2:], start=2)
    assert rows(table.current(), "word", "total") == [("", 1), ("a", 3), ("b", 2), ("c", 1)]


def test_line_stream_reads_each_file_once(spark, scratch):
    inbox, out, ckpt = f"{scratch}/lines", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(inbox)
    batches = [["a,b", "", "a,b"], ["漢字 ,x"], ["last"]]
    for i, lines in enumerate(batches[:2]):
        with open(f"{inbox}/f{i}.txt", "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
    for _ in range(2):
        run_to_end(line_stream_source(spark, inbox, max_files_per_trigger=1), checkpoint=ckpt,
                   sink="parquet", path=out)
        with open(f"{inbox}/f2.txt", "w", encoding="utf-8") as fh:
            fh.write("last\n")
    got = sorted(r.line for r in spark.read.parquet(out).collect())
    assert got == sorted(line for lines in batches for line in lines)
