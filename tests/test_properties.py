"""Property tests of the split rule, the enrichment slot rule, the watermark
and count windows against small Python models."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.functions.text import split_fields
from streamtally.operators.enrich import enrich_orders
from streamtally.operators.lateness import classify_late


def java_split(text: str, pattern: str) -> list[str]:
    """The result of Java's String.split(pattern) with limit 0."""
    if text == "":
        return [""]
    parts = re.split(pattern, text, flags=re.ASCII)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


ALPHABET = st.sampled_from(list("ab,\t é-_1\n"))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=8), min_size=1, max_size=25))
def test_split_matches_java_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = df.select("i", split_fields("t", ",").alias("c"), split_fields("t", "\t").alias("tab"),
                    split_fields("t", r"\W+").alias("w")).orderBy("i").collect()
    for row, text in zip(got, texts):
        assert row.c == java_split(text, ","), text
        assert row.tab == java_split(text, "\t"), text
        assert row.w == java_split(text, r"\W+"), text


def slot_model(pattern: list[str]) -> list[tuple[int, int]]:
    """One item slot and one detail slot, applied line by line."""
    item = detail = None
    pairs = []
    for seq, side in enumerate(pattern, start=1):
        if side == "L":
            if detail is not None:
                pairs.append((seq, detail))
                detail = None
            else:
                item = seq
        else:
            if item is not None:
                pairs.append((item, seq))
            else:
                detail = seq
    return pairs


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from("LR"), min_size=1, max_size=9), min_size=1, max_size=6))
def test_enrichment_matches_slot_model(spark, patterns):
    items, details, expected = [], [], []
    offset = 0
    for key, pattern in enumerate(patterns):
        for i, side in enumerate(pattern, start=1):
            (items if side == "L" else details).append((key, offset + i))
        expected += [(key, a + offset, b + offset) for a, b in slot_model(pattern)]
        offset += 100
    schema = "order_id long, seq long"
    got = enrich_orders(spark.createDataFrame(items, schema), spark.createDataFrame(details, schema))
    assert sorted((r.order_id, r.item_seq, r.detail_seq) for r in got.collect()) == sorted(expected)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(0, 60_000), min_size=1, max_size=40))
def test_late_rows_match_model(spark, times):
    df = spark.createDataFrame(list(enumerate(times)), "seq long, ms long")
    got = {r.seq: r.is_late for r in classify_late(
        df, seq="seq", event_ms="ms", delay_ms=10_000, size_ms=3_000).collect()}
    seen = None
    for seq, ms in enumerate(times):
        wm = None if seen is None else seen - 10_000
        end = (ms // 3000) * 3000 + 3000
        assert got[seq] == (wm is not None and end - 1 <= wm)
        seen = ms if seen is None else max(seen, ms)


def test_model_sanity():
    assert java_split("a,b,,", ",") == ["a", "b"]
    assert java_split(",", ",") == []
    assert java_split(",a", ",") == ["", "a"]
    assert slot_model(list("LRR")) == [(1, 2), (1, 3)]
    assert slot_model(list("RLR")) == [(2, 1)]
