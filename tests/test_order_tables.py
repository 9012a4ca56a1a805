"""Order table and daily sales kept by a stream, and sessions that span stops."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from streamtally.operators.windows import merge_sessions
from streamtally.plans import order_table_jobs, stream_jobs, text_jobs
from streamtally.sources.tables import read_table
from streamtally.streaming.tables import MergedTable, UpsertTable
from tests.compare import rows_of, spark_rows
from tests.conftest import duck_views


def land(spark, source, folder, names, order, steps, backwards=False):
    """Append the rows of the tables to ``folder`` in ``steps`` parts, yielding after each."""
    for step in range(steps):
        for name in names:
            table = read_table(spark, source, name)
            part = F.pmod(F.floor(F.col(order) / 50), F.lit(steps)) == (steps - 1 - step if backwards else step)
            table.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        yield


@pytest.mark.parametrize("name,job,sql", [
    ("orders", order_table_jobs.current_order_table, order_table_jobs.CURRENT_ORDER_TABLE_SQL),
    ("sales", order_table_jobs.daily_product_sales, order_table_jobs.DAILY_PRODUCT_SALES_SQL)])
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_order_tables_follow_every_landed_file(spark, scratch, test_data_dir, name, job, sql, data):
    for _ in land(spark, os.path.join(test_data_dir, data), scratch, ["item_lines", "detail_lines"], "seq", 3, backwards=True):
        got = job(spark, scratch, path=f"{scratch}/{name}", max_files_per_trigger=1)
        views = {n: f"{scratch}/{n}.parquet" for n in ("item_lines", "detail_lines")}
        con = duck_views(scratch)
        for view, path in views.items():
            con.execute(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        as_text = "* REPLACE (CAST(day AS VARCHAR) AS day)" if "day" in got.columns else "*"
        got = got.withColumns({c: F.col(c).cast("string") for c in ("day",) if c in got.columns})
        assert spark_rows(got) == rows_of(con.execute(f"SELECT {as_text} FROM ({sql})").df())


def test_a_replayed_batch_changes_no_order_and_no_total(spark, scratch):
    orders, sales = order_table_jobs.order_table(spark, f"{scratch}/o"), order_table_jobs.sales_table(spark, f"{scratch}/s")
    merge = order_table_jobs.merge_order_lines(orders, sales, f"{scratch}/invalid")
    lines = lambda *rows: spark.createDataFrame(
        [(side, seq, "f", line) for side, seq, line in rows], "side string, seq long, file_name string, line string")
    first = lines(("item", 5, "1,tea,2.5"), ("detail", 6, "1,2025-03-04 10:00:00,Road 1"), ("item", 7, "bad"))
    merge(first, 0)
    second = lines(("item", 9, "1,tea,0.1"), ("item", 2, "1,old,9"), ("detail", 8, "2,2025/03/04,Road 2"), ("item", 4, "2,tea,0.2"))
    orders.merge(order_table_jobs.newest_sides(second)[0], 1)  # the stop came before the totals were written
    newer = orders.current().where("order_id = 1").first()
    assert newer["item"]["price"] == 0.1
    for _ in range(2):
        merge(second, 1)
        assert [(str(r["day"]), r["product_name"], r["orders"], float(r["revenue"])) for r in sales.current().where(
            "orders != 0").collect()] == [("2025-03-04", "tea", 2, 0.3)]
    assert spark.read.parquet(f"{scratch}/invalid").count() == 1


def test_merged_tables_read_the_same_with_and_without_whole_versions(spark, scratch):
    for every in (2, 100):
        sums = MergedTable(spark, f"{scratch}/sums{every}", ["k"], {"n": F.sum("n")}, whole_every=every)
        last = UpsertTable(spark, f"{scratch}/last{every}", ["k"], whole_every=every)
        for batch in range(5):
            rows = spark.createDataFrame([(None, batch), (batch % 2, 1)], "k long, n long")
            sums.merge(rows, batch)
            last.merge(rows, batch)
        assert {tuple(r) for r in sums.current().collect()} == {(None, 10), (0, 3), (1, 2)}
        assert {tuple(r) for r in last.current().collect()} == {(None, 4), (0, 1), (1, 1)}
        assert {tuple(r) for r in sums.current(before=2).collect()} == {(None, 1), (0, 1), (1, 1)}


@pytest.mark.parametrize("rows_per_bucket", [None, 2])
def test_touching_sessions_become_one(spark, rows_per_bucket):
    rows = [("a", 0, 9, 3), ("a", 6, 13, 2), ("a", 13, 18, 1), ("a", 19, 24, 1), ("b", 1, 6, 1), ("b", 1, 6, 1),
            (None, 0, 50, 1), (None, 3, 8, 1), (None, 20, 25, 1), ("b", 30, 35, 1), ("b", 30, 35, 1)]
    df = spark.createDataFrame(rows, "word string, s long, e long, total long").select(
        "word", F.timestamp_seconds("s").alias("session_start"), F.timestamp_seconds("e").alias("session_end"), "total")
    got = merge_sessions(df, keys=["word"], rows_per_bucket=rows_per_bucket).select(
        "word", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "total").collect()
    assert {tuple(r) for r in got} == {("a", 0, 18, 6), ("a", 19, 24, 1), ("b", 1, 6, 2), ("b", 30, 35, 2), (None, 0, 50, 3)}


def test_sessions_are_whole_after_stops_longer_than_the_gap(spark, scratch, test_data_dir):
    source = os.path.join(test_data_dir, "sf0.001")
    for _ in land(spark, source, scratch, ["socket_lines"], "line_id", 2):
        # Each run ends only when every word has been silent for the gap.
        got = stream_jobs.session_idle_close(spark, scratch, path=f"{scratch}/sessions")
    expected = text_jobs.session_5s_word_sum(spark, source)
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


@pytest.mark.parametrize("job,batch_job", [
    (stream_jobs.comma_sliding_word_count_stream, text_jobs.comma_sliding_word_count),
    (stream_jobs.tab_sliding_word_count_stream, text_jobs.tab_sliding_word_count)])
def test_sliding_counts_keep_lines_that_come_in_late(spark, scratch, test_data_dir, job, batch_job):
    source = os.path.join(test_data_dir, "sf0.001")
    for _ in land(spark, source, scratch, ["socket_lines"], "line_id", 2, backwards=True):
        got = job(spark, scratch, table_path=f"{scratch}/counts", checkpoint=f"{scratch}/ckpt")
    expected = batch_job(spark, source)
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)
