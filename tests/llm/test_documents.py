"""Line removal, quality, near copies, licenses and personal data on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamtally.llm import licenses, line_dedup, near_duplicates, personal_data, quality
from streamtally.llm.span_tagger import HIDDEN, MARGIN, SCORED, SIGNS, SYMBOLS, SpanTagger, symbols


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_boilerplate_lines_go_from_their_own_site_only(spark):
    rows = [(i, "a", f"menu\ntext {i}\n\n menu ") for i in range(6)] + [(10 + i, "b", f"menu {i}\nmenu") for i in range(3)]
    rows += [(20, None, "menu"), (21, "a", None), (22, "a", ""), (0, "a", "menu\ntext 0\n\n menu ")]
    df = spark.createDataFrame(rows, "id long, site string, text string").withColumn("count", F.lit(1))
    got = {r["id"]: r for r in line_dedup.drop_frequent_lines(df, "site", "text", max_ratio=0.5).collect()}
    assert got[3]["text"] == "text 3\n" and (got[3]["lines"], got[3]["lines_dropped"]) == (4, 2)
    assert got[11]["text"] == "menu 1" and got[20]["text"] == "menu"
    assert got[21]["text"] is None and got[22]["text"] == "" and len(got) == 12
    assert line_dedup.drop_frequent_lines(df.limit(0), "site", "text").count() == 0


def test_html_becomes_lines(spark):
    page = '<html><style>p{}</style><body><script>x="</p>"</script><p>One <b>two</b></p><!-- no --><div>three<br>four</div>'
    df = spark.createDataFrame([(page, "https://User@Ex.org:80/a"), (None, "nothing")], "html string, url string")
    got = df.select(line_dedup.html_lines(F.col("html")), line_dedup.host_of(F.col("url"))).collect()
    assert [tuple(r) for r in got] == [("One two\nthree\nfour", "ex.org"), (None, None)]


def test_entities_and_long_blanks_in_html(spark):
    page = "<p>a &amp; b &amp;lt;</p>" + " " * 300_000 + "\t\n" + " " * 300_000 + "<p>c&nbsp;</p>"
    df = spark.createDataFrame([(page,)], "html string")
    assert df.select(line_dedup.html_lines(F.col("html"))).first()[0] == "a & b &lt;\nc"


def test_boilerplate_equals_a_plain_count(spark):
    rng = random.Random(9)
    pages = [(i, rng.choice(["a", "a", "b", None]), "\n".join(
        rng.choice(["menu", " menu", "", "foot", f"line {rng.randrange(60)}"]) for _ in range(rng.randrange(8)))) for i in range(200)]
    holds, totals = {}, {}
    for _, site, text in pages:
        totals[site] = totals.get(site, 0) + 1
        for line in {line.strip(" ") for line in text.split("\n")}:
            holds[site, line] = holds.get((site, line), 0) + 1
    out = lambda site, line: line != "" and holds[site, line] >= 2 and holds[site, line] > 0.1 * totals[site]
    plain = {i: "\n".join(x for x in text.split("\n") if not out(site, x.strip(" "))) for i, site, text in pages}
    df = spark.createDataFrame(pages, "id long, site string, text string")
    assert {r["id"]: r["text"] for r in line_dedup.drop_frequent_lines(df, "site", "text").collect()} == plain


def test_quality_is_learnt_for_texts_not_seen(spark):
    rng = random.Random(1)
    good = [(i, words(rng, 40), 1) for i in range(150)]
    bad = [(1000 + i, words(rng, 40).replace(" ", "*** "), 0) for i in range(50)]
    docs = spark.createDataFrame([r[:2] for r in good + bad] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in good + bad] + [(1, None), (None, 1)], "doc_id long, quality int")
    got = quality.documents_with_scores(docs.withColumn("score", F.lit("x")), labels).toPandas().set_index("doc_id")
    held = got[got.held_out & (got.index < 5000)]
    assert len(held) > 20 and ((held.score >= 0.3) == (held.index < 1000)).mean() > 0.95
    assert got.score.between(0, 1).all() and got.score[5000] == got.score[5001]
    none = quality.documents_with_scores(docs, labels.limit(0)).toPandas()
    assert len(none) == 202 and (none.score == 0.5).all()


def jaccard(a, b):
    runs = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.split(), b.split())]
    return len(runs[0] & runs[1]) / len(runs[0] | runs[1])


@pytest.mark.parametrize("task_characters", [4_000_000, 2_000])
def test_near_copies_are_grouped_as_by_comparing_all_pairs(spark, monkeypatch, task_characters):
    monkeypatch.setattr(near_duplicates.comparison_tasks, "__defaults__", (task_characters,))
    rng = random.Random(2)
    texts = []
    for _ in range(25):
        base = words(rng, 120).split()
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[0]] * 3 + ["", "", "   ", "short text", "Short text!"]
    rows = list(enumerate(texts, 1))
    df = spark.createDataFrame([*rows, (900, None), (901, None), (None, "x")], "doc_id long, text string")
    got = {r["doc_id"]: r["group"] for r in near_duplicates.near_duplicate_groups(df, "doc_id", "text").collect()}
    group = {i: i for i, _ in rows}
    for i, a in rows[:-5]:
        for j, b in rows[:-5]:
            if i < j and jaccard(a, b) >= 0.8:
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    n = len(texts)
    assert {i: got[i] for i, _ in rows[:-5]} == {i: group[i] for i, _ in rows[:-5]}
    assert got[n - 4] == got[n - 3] == n - 4 and got[n - 2] == n - 2 and got[n] == got[n - 1] == n - 1
    assert got[900] == 900 and got[901] == 901 and len(got) == n + 2
    assert near_duplicates.near_duplicate_groups(df.limit(0), "doc_id", "text").count() == 0


@pytest.mark.parametrize("texts", [["Hello", "hello!"], ["one two"], ["one two three"]])
def test_texts_of_few_words_are_grouped(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = near_duplicates.near_duplicate_groups(df, "doc_id", "text").collect()
    assert sorted((r["doc_id"], r["group"]) for r in got) == [(i, 0) for i in range(len(texts))]


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    rng = random.Random(9)
    copied, unique, repeated = (words(rng, 60) for _ in range(3))
    rows = [(1, copied), (5, copied), (5, unique), (7, repeated), (7, repeated), (8, None), (None, copied)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a"))
    got = corpus_pipeline.keep_one_of_near_copies(spark, df, "")
    assert got.columns == df.columns
    expected = [(1, copied), (5, unique), (7, repeated), (8, None), (None, copied)]
    assert sorted(map(str, (r[:2] for r in got.collect()))) == sorted(map(str, expected))


def test_token_ids_keep_their_place_in_the_mix(spark, scratch):
    rows = [(i, f"text {i}", "big" if i % 10 else "small") for i in range(400)] + [(1, "other text", "big")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.order_by_mix(spark, df, "").write.parquet(f"{scratch}/mix")
    mixed = spark.read.parquet(f"{scratch}/mix").repartition(7)
    got = corpus_pipeline.encode_documents(spark, mixed, "").select("doc_id", "source", "position").toPandas()
    assert len(got) == len(rows) and got.position.is_unique
    # Small sources weigh more than their size: 1 / 4 of the mix here, until they end.
    head = got.sort_values("position").head(96)
    assert abs((head.source == "small").sum() - 24) <= 8


@pytest.mark.parametrize("partitions", [1, 30])
def test_weights_of_runs_do_not_depend_on_how_the_table_is_split(spark, partitions):
    rng, passage = random.Random(10), "a passage that many have"
    texts = [passage if i % 10 == 0 else words(rng, 20) for i in range(600)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), partitions), "doc_id long, text string")
    weights = near_duplicates.common_runs(df, "text", len(texts))
    run = near_duplicates.text_runs(pa.array([passage]))[0]
    assert len(weights.runs) == 2 and weights(run)[0] == pytest.approx(1 + np.log(10) / np.log(500))


def test_sampled_runs_agree_as_often_as_weighted_sets(spark):
    rng = np.random.default_rng(3)
    sampler = near_duplicates.Sampler(near_duplicates.CommonRuns(np.empty(0, np.uint64), np.empty(0)))
    runs = np.sort(rng.integers(0, 2 ** 63, 300, dtype=np.uint64))
    same = [(sampler.draws(part := np.sort(rng.choice(runs, 200, replace=False)), np.ones(200)) ==
             sampler.draws(runs, np.ones(300))).mean() for _ in range(30)]
    assert abs(np.mean(same) - 2 / 3) < 0.06


def test_license_notices_are_found_where_they_stand(spark):
    text = "Code by us. Released  under the\nMIT license, and more. Licensed under the Apache Licence, Version 2.0. End"
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "the license of a driver")], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(df, "doc_id", "text").collect()}
    assert [x["license"] for x in got[1]] == ["MIT", "Apache-2.0"] and not (got[2] or got[3] or got[4])
    assert text[got[1][0]["start"]:got[1][0]["end"]] == "Released  under the\nMIT license"
    assert got[1][1]["coverage"] == pytest.approx(5 / 6)  # "version" is not read as a word
    assert licenses.scan_licenses(df.limit(0), "doc_id", "text").count() == 0


@pytest.mark.parametrize("text, license_id", [
    ("Released under the BSD License", "BSD"),
    ("Licensed under the BSD 3-Clause License", "BSD-3-Clause"),
    ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("Licensed under CC BY 4.0", "CC-BY-4.0"),
    ("Licensed under the Mozilla License, Version 2.0", "MPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("Released under the LGPL v2.1 license", "LGPL-2.1"),
    ("Released under the Unlicense.", "Unlicense"),
    ("Released under CC0 1.0.", "CC0-1.0"),
    ("SPDX-License-Identifier: MIT", "MIT"),
    ("SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"),
    ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("Licensed under the GNU General Public License v3.0", "GPL-3.0"),
    ("Released under the GPL v3.0 License", "GPL-3.0"),
    ("GNU GPL version 2 or later", "GPL-2.0"),
    ("Licensed under GPLv2", "GPL-2.0"),
    ("MIT License", "MIT"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ("made available under the terms of the Eclipse Public License v2.0", "EPL-2.0"),
    ("Released under the zlib License", "Zlib"),
    ("Released under the Artistic License", None),
    ("Licensed under the Apache License, Version 1.1", None),
])
def test_a_license_is_told_by_its_name_and_version(text, license_id):
    found = licenses.LicenseScanner(licenses.NOTICES, licenses.MIN_COVERAGE).scan(f"Some code. {text} and more")
    assert [x["license"] for x in found] == [license_id] * (license_id is not None)


def test_every_notice_gives_its_own_license():
    scanner = licenses.LicenseScanner(licenses.NOTICES, licenses.MIN_COVERAGE)
    for license_id, notices in licenses.NOTICES.items():
        for notice in notices:
            assert [x["license"] for x in scanner.scan(re.sub("[{}]", "", notice))] == [license_id], notice


def test_alignment_rises_on_both_sides():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.choice("abcdefghij") for _ in range(rng.randint(0, 12))] for _ in range(2))
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_patterns_equal_plain_expressions():
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    numbers = lambda value: [int(c) for c in value if c.isdigit()]

    def is_card(value):
        total = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(numbers(value))))
        return 13 <= len(numbers(value)) <= 19 and total % 10 == 0

    rng = random.Random(5)
    for i in range(8000):
        signs = "a1.2@-9 +5.%" if i % 2 else "0123456789012345678901234567890123456789 -+("
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, 30 + i % 2 * 20)))
        plain = [("email", *m.span()) for m in mail.finditer(text)]
        plain += [("ip", *m.span()) for m in address.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
        plain += [("card", *m.span()) for m in card.finditer(text) if is_card(m[0])]
        plain += [("phone", *m.span()) for m in phone.finditer(text) if 9 <= len(numbers(m[0])) <= 15]
        assert plain == personal_data.pattern_spans(text)


def test_tagger_scores_equal_a_plain_network():
    """Gate by gate and character by character, from both ends, for texts of several windows and an empty one."""
    tagger, texts = SpanTagger(["email", "phone"], seed=1), ["Call 555 0100 or mail box@example.org. " * 15, "", "é"]
    tagger.bias += np.float32(0.5)
    sigmoid = lambda x: 1 / (1 + np.exp(-x))

    def states(row, way):
        state, cell, found = np.zeros(HIDDEN), np.zeros(HIDDEN), []
        for symbol in row:
            enter, forget, leave, fresh = np.split(tagger.inputs[way, symbol] + state @ tagger.recurrent[way], 4)
            cell = sigmoid(forget) * cell + sigmoid(enter) * np.tanh(fresh)
            state = sigmoid(leave) * np.tanh(cell)
            found.append(state)
        return np.array(found)

    step = SCORED - 2 * MARGIN
    for text, scores in zip(texts, tagger.scores(texts)):
        assert scores.shape == (len(text), 5)
        padded = np.pad(symbols(text), (MARGIN, SCORED), constant_values=len(SIGNS))
        for at in range(0, len(text), step):
            row = padded[at:at + SCORED]
            plain = np.hstack([states(row, 0), states(row[::-1], 1)[::-1]]) @ tagger.output + tagger.bias
            assert np.allclose(scores[at:at + step], plain[MARGIN:MARGIN + step][:len(text) - at], atol=1e-4)
    assert len(tagger.open_stretches(np.float32([[9, 0, 0, 0, 0]] * 3))) == 0


def test_tagger_slopes_equal_differences():
    tagger, rng = SpanTagger(("a", "b")), np.random.default_rng(6)
    rows, tags = rng.integers(0, SYMBOLS, (3, 10)), np.zeros((3, 10), np.int64)
    tags[0, 3:5] = 1, 2
    _, slopes = tagger.gradients(rows, tags)
    for weight, slope in zip([tagger.inputs, tagger.recurrent, tagger.output, tagger.bias], slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight[at] += 0.01
        above = tagger.gradients(rows, tags)[0]
        weight[at] -= 0.02
        below = tagger.gradients(rows, tags)[0]
        weight[at] += 0.01
        assert (above - below) / 0.02 == pytest.approx(slope[at], rel=0.02)


@pytest.fixture(scope="module")
def tagger_and_contexts():
    rng = random.Random(7)
    contexts = [words(rng, 100) for _ in range(20)]
    return personal_data.fit_tagger(personal_data.labelled_examples(contexts)), contexts


def test_tagger_adds_looser_notations_and_keeps_pattern_spans(spark, tagger_and_contexts):
    # All values here are made up for the test.
    rng, (tagger, _) = random.Random(7), tagger_and_contexts
    loose = words(rng, 30) + " (275) 555-5927 " + words(rng, 30)
    usual = words(rng, 5) + " anna@mail.example.com 10.0.0.1 or +1 (275) 555-5927 or 4111111111111111"
    key = 'token = "b99e99e99fd999c9cf9999b99d9a9999b999d9ce" ' + words(rng, 20)
    spoken = words(rng, 300) + " anna at example dot org " + words(rng, 300)
    rows = [(1, loose), (2, usual), (3, key), (4, None), (5, ""), (6, spoken), (6, spoken)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(df, "doc_id", "text", tagger).collect()
    got = {r["doc_id"]: r for r in found}
    assert len(found) == 7 and not got[1]["base"]
    assert [loose[s["start"]:s["end"]] for s in got[1]["spans"]] == ["(275) 555-5927"]
    assert [s["kind"] for s in got[2]["base"]] == ["email", "ip", "card", "phone"] and got[2]["spans"] == got[2]["base"]
    assert not (got[3]["spans"] or got[4]["spans"] or got[5]["spans"])
    assert [spoken[s["start"]:s["end"]] for s in got[6]["spans"]] == ["anna at example dot org"]
    assert personal_data.find_personal_data(df.limit(0), "doc_id", "text", tagger).count() == 0


def test_tagger_finds_values_not_seen_with_and_without_digits(tagger_and_contexts):
    tagger, contexts = tagger_and_contexts
    fresh = personal_data.labelled_examples(contexts, 2000, seed=8)
    found = tagger.spans([t for t, _ in fresh])
    for signs in ("", "0123456789@"):
        kept = lambda text, spans: {s for s in spans if not set(signs) & set(text[s[1]:s[2]])}
        pairs = [(kept(text, spans), kept(text, tagged)) for (text, spans), tagged in zip(fresh, found)]
        hits = sum(len(a & b) for a, b in pairs)
        assert hits > 0.9 * sum(len(a) for a, _ in pairs) > 100 and hits > 0.9 * sum(len(b) for _, b in pairs)


def test_stretches_decode_to_the_best_tags_of_the_whole_text(tagger_and_contexts):
    tagger, contexts = tagger_and_contexts
    for text, _ in personal_data.labelled_examples(contexts, 200, seed=9):
        text = text * 5
        tags = tagger.best_tags(tagger.scores([text])[0])
        assert [begin for _, begin, _ in tagger.spans([text])[0]] == list(np.flatnonzero(tags % 2 == 1))
