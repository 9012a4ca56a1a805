"""Operators on small inputs with known results, edge cases included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamtally.functions.text import COMMA, NON_WORD, TAB, split_fields
from streamtally.operators.counting import distinct_rows, word_count
from streamtally.operators.enrich import enrich_orders, pending_slots, unpaired_lines
from streamtally.operators.ingest import parse_order_items, parse_timed_words
from streamtally.operators.lateness import classify_late, corrections
from streamtally.operators.ranking import first_n, first_n_per_group, top_n, top_n_per_group
from streamtally.operators.relational import (
    broadcast_lookup,
    cross_join,
    equi_join,
    is_even,
    select_tags,
    tag_rows,
)
from streamtally.operators.scan import ordered_scan
from streamtally.operators.tokenize import tokenize, tokenize_words, tokens_per_partition
from streamtally.operators.windows import session_window_totals, sliding_window


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_split_rule_edge_cases(spark):
    rows = [("a,,b",), (",a",), ("a,b,,",), (",",), ("",), (None,)]
    df = spark.createDataFrame(rows, "line string")
    got = [r[0] for r in df.select(split_fields("line", COMMA)).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a", "b"], [], [""], None]


def test_split_keeps_inner_newline_and_tab_rule(spark):
    df = spark.createDataFrame([("a\tb\t\t",), ("x,y\tz",), ("\t\t",)], "line string")
    got = [r[0] for r in df.select(split_fields("line", TAB)).collect()]
    assert got == [["a", "b"], ["x,y", "z"], []]


def test_tokenize_words_ascii_only(spark):
    df = spark.createDataFrame([(1, "  Qué tal,  mundo_1!"), (2, "test1 test2")], "id long, line string")
    got = collect(tokenize_words(df, keep=["id"]), "id", "pos", "word")
    assert got == [(1, 0, ""), (1, 1, "Qu"), (1, 2, "tal"), (1, 3, "mundo_1"),
                   (2, 0, "test1"), (2, 1, "test2")]


def test_per_partition_tokenizer_matches_builtin(spark):
    lines = ["test1 test2", "test1 test2", "test1 test2", "", "!!", "a-b--", " lead"]
    df = spark.createDataFrame([(x,) for x in lines], "line string").repartition(3)
    builtin = sorted(r.word for r in tokenize(df, "line", NON_WORD).collect())
    per_partition = sorted(r.word for r in tokens_per_partition(df).collect())
    assert per_partition == builtin
    assert builtin.count("test1") == 3


def test_word_count_and_distinct(spark):
    df = spark.createDataFrame([("we,should",), ("study,eachday",), ("we,should",)], "line string")
    tokens = tokenize(df, "line", COMMA)
    assert collect(word_count(tokens, out="total"), "word", "total") == [
        ("eachday", 1), ("should", 2), ("study", 1), ("we", 2)]
    assert collect(distinct_rows(tokens, ["word"]), "word") == [
        ("eachday",), ("should",), ("study",), ("we",)]


def keyed_values(spark):
    rows = [(1, 1, 3), (2, 1, 5), (3, 1, 7), (4, 2, 4), (5, 2, 2), (6, 2, 5)]
    return spark.createDataFrame(rows, "seq long, key long, value long")


def test_running_sum_across_many_buckets_with_null_keys(spark):
    # A hot key, a null key and tiny buckets, checked against a Python loop.
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else (None if i % 2 else f"k{i % 7}")
        rows.append((i * 3 + 1, key, (i * 37) % 11 - 5))
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    got = dict((r.seq, r.total) for r in ordered_scan(
        df, keys=["key"], order_by=["seq"], value="v", how="sum", out="total",
        rows_per_bucket=7).collect())
    running = {}
    for seq, key, v in rows:
        running[key] = running.get(key, 0) + v
        assert got[seq] == running[key]
    prev = dict((r.seq, r.prev) for r in ordered_scan(
        df, keys=["key"], order_by=["seq"], value="v", how="max", out="prev",
        inclusive=False, rows_per_bucket=5).collect())
    best = {}
    for seq, key, v in rows:
        assert prev[seq] == best.get(key)
        best[key] = v if key not in best else max(best[key], v)


def test_first_and_top_n(spark):
    rows = [(1, 2, "zs"), (2, 4, "ls"), (3, 3, "ww"), (4, 1, "xw"), (5, 1, "aw"), (6, 1, "mw")]
    df = spark.createDataFrame(rows, "seq long, key int, name string")
    assert collect(first_n(df, 3, ["seq"]), "key", "name") == [(2, "zs"), (3, "ww"), (4, "ls")]
    assert collect(first_n_per_group(df, 2, ["key"], ["seq"]), "key", "name") == [
        (1, "aw"), (1, "xw"), (2, "zs"), (3, "ww"), (4, "ls")]
    assert collect(top_n_per_group(df, 2, ["key"], [F.col("name").asc()], ["seq"]), "key", "name") == [
        (1, "aw"), (1, "mw"), (2, "zs"), (3, "ww"), (4, "ls")]
    top = top_n(df, 3, [F.col("key").asc(), F.col("name").desc()]).orderBy("rank").collect()
    assert [(r.rank, r.name) for r in top] == [(1, "xw"), (2, "mw"), (3, "aw")]


def test_joins_with_null_fill(spark):
    users = spark.createDataFrame([(1, "zs"), (2, "ls"), (3, "ww")], "id int, name string")
    cities = spark.createDataFrame([(1, "beijing"), (2, "shanghai"), (4, "guangzhou"), (2, None)],
                                   "id int, city string")
    base = [(1, "zs", "beijing"), (2, "ls", None), (2, "ls", "shanghai")]
    def key(r):
        return (r[0], r[1] or "", r[2] or "")

    def rows(df):
        return sorted([tuple(r) for r in df.collect()], key=key)
    assert rows(equi_join(users, cities, "id")) == sorted(base, key=key)
    assert rows(equi_join(users, cities, "id", "left", fill="null")) == sorted(
        base + [(3, "ww", "null")], key=key)
    assert rows(equi_join(users, cities, "id", "right", fill="null")) == sorted(
        base + [(4, "null", "guangzhou")], key=key)
    assert rows(equi_join(users, cities, "id", "full", fill="null")) == sorted(
        base + [(3, "ww", "null"), (4, "null", "guangzhou")], key=key)


def test_broadcast_lookup_latest_entry_and_miss(spark):
    table = spark.createDataFrame([(1, "zs", 18), (2, "zs", 19), (3, "ls", None)],
                                  "no long, name string, age int")
    probe = spark.createDataFrame([(1, "zs"), (2, "qq"), (3, "ls"), (4, None)], "id long, name string")
    got = collect(broadcast_lookup(probe, table, key="name", value="age", order="no"), "id", "age")
    assert got == [(1, 19), (2, None), (3, None), (4, None)]


def test_cross_join_small_side(spark):
    words = spark.createDataFrame([("spark",), ("stream",)], "word string")
    nums = spark.createDataFrame([(1,), (2,)], "n int")
    assert len(cross_join(words, nums).collect()) == 4


def test_routes(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 4, 5, 6, -3, 0, None])],
                               "seq long, reading long")
    routes = {"even": is_even(F.col("reading")), "odd": ~is_even(F.col("reading"))}
    tagged = tag_rows(df, routes)
    assert [r.tags for r in tagged.orderBy("seq").collect()] == [
        ["odd"], ["even"], ["odd"], ["even"], ["odd"], ["even"], ["odd"], ["even"], []]
    assert sorted(r.reading for r in select_tags(tagged, ["odd"]).collect()) == [-3, 1, 3, 5]
    assert len(select_tags(tagged, ["odd", "even"]).collect()) == 8


def enrichment_rows(spark, pattern):
    items, details = [], []
    for i, side in enumerate(pattern, start=1):
        (items if side == "L" else details).append((9, i, f"{side}{i}"))
    schema = "order_id long, seq long, v string"
    return (spark.createDataFrame(items, schema), spark.createDataFrame(details, schema))


def test_enrichment_patterns(spark):
    cases = {"LRR": [(1, 2), (1, 3)], "RLR": [(2, 1)], "RRL": [(3, 2)], "LLR": [(2, 3)],
             "RLLR": [(2, 1), (3, 4)]}
    for pattern, expected in cases.items():
        items, details = enrichment_rows(spark, pattern)
        got = collect(enrich_orders(items.withColumnRenamed("v", "iv"),
                                    details.withColumnRenamed("v", "dv")), "item_seq", "detail_seq")
        assert got == sorted(expected), pattern


def test_enrichment_pending_and_unpaired(spark):
    items, details = enrichment_rows(spark, "RRLL")
    pending = pending_slots(items.select("order_id", "seq"), details.select("order_id", "seq")).collect()
    assert [(r.item_seq, r.detail_seq) for r in pending] == [(4, None)]
    unpaired = collect(unpaired_lines(items.select("order_id", "seq"),
                                      details.select("order_id", "seq")), "side", "seq")
    assert unpaired == [("detail", 1), ("item", 4)]


def test_session_windows_gap_is_inclusive(spark):
    df = spark.createDataFrame([(1, "w", 0), (2, "w", 5000), (3, "w", 10001)],
                               "seq long, word string, ms long").withColumn("t_us", F.col("ms") * 1000)
    got = session_window_totals(df, keys=["word"], time_us="t_us", gap_us=5_000_000,
                                tiebreak=["seq"]).collect()
    assert sorted((r.session_start.timestamp(), r.session_end.timestamp(), r.total) for r in got) == [
        (0.0, 10.0, 2), (10.001, 15.001, 1)]


def test_sliding_window_6_4(spark):
    df = spark.createDataFrame([(s,) for s in [0, 1, 2, 4, 5, 6]], "s long") \
        .select(F.timestamp_seconds("s").alias("ts"), F.lit("w").alias("word"))
    got = sorted((r.window_start.timestamp(), r.total) for r in sliding_window(df, "ts", 6, 4).collect())
    assert got == [(-4.0, 2), (0.0, 5), (4.0, 3)]


def test_late_rule_and_lateness(spark):
    rows = [(1, 1000), (2, 20000), (3, 2000), (4, 8500), (5, 9500)]
    df = spark.createDataFrame(rows, "seq long, ms long")
    late = [r.ms for r in classify_late(df, seq="seq", event_ms="ms", delay_ms=10000, size_ms=3000)
            .where("is_late").collect()]
    assert sorted(late) == [2000, 8500]
    tagged = classify_late(df.withColumn("word", F.lit("w")).withColumn("amount", F.lit(1)),
                           seq="seq", event_ms="ms", delay_ms=10000, size_ms=3000, lateness_ms=2000)
    assert sorted(r.ms for r in tagged.where("is_late").collect()) == [2000]
    fixes = corrections(tagged, keys=["word"], seq="seq", value="amount").collect()
    assert [(r.window_start_ms, r.emitted_seq, r.events) for r in fixes] == [(6000, 4, 1)]


def test_item_parser(spark):
    # Made-up order lines, spoiled on purpose.
    lines = ["1,a,2.5,extra", "1,a", "x,a,2.5", "", " 7 ,b, 1e2 ", "8,c,n/a", "9,,3.", "10,d,"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = {r.seq: (r.order_id, r.product_name, r.price, r.is_valid) for r in parse_order_items(df).collect()}
    assert got[0] == (1, "a", 2.5, True)
    assert got[4] == (7, "b", 100.0, True)
    assert got[6] == (9, "", 3.0, True)
    for bad in (1, 2, 3, 5, 7):
        assert got[bad] == (None, None, None, False)


def test_timed_parser_and_fail_mode(spark):
    # Made-up timed lines, spoiled on purpose.
    lines = ["w,1000", "w", "w,1.5", "w, 2000", "w,abc", "w,3000,x", ""]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line_id: (r.event_ms, r.is_valid) for r in parse_timed_words(df).collect()}
    assert got == {0: (1000, True), 1: (None, False), 2: (None, False), 3: (2000, True),
                   4: (None, False), 5: (3000, True), 6: (None, False)}
    with pytest.raises(Exception, match="invalid line"):
        parse_timed_words(df, on_error="fail").collect()
