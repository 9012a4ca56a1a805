"""Resampling, toxicity and conversation repair on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from streamtally.llm import conversations, resampling, toxicity


def plain_features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [crc32(f.encode()) % 10_000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]


def test_text_read_in_stretches_has_the_features_of_the_whole(monkeypatch):
    text = "Ünicode words, AND 12 more-words of 中文 text; the the the " * 9
    for stretch in (1, 7, 50, 10_000):
        monkeypatch.setattr(resampling, "STRETCH", stretch)
        assert Counter(resampling.text_buckets(text)[1].tolist()) == Counter(plain_features(text))


def test_resampling_equals_a_plain_calculation(spark):
    rng = random.Random(4)
    say = lambda n, words: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, say(rng.randrange(60), "alpha beta gamma delta Épsilon".split())) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "alpha " * 3000), (503, "one")]
    target = [(None,), (say(300, "alpha gamma".split()),)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(5)
    got = {r["doc_id"]: tuple(r)[1:] for r in resampling.resample_towards(
        df, spark.createDataFrame(target, "words string"), "doc_id", "text", "words").collect()}
    features = {i: plain_features(text) for i, text in rows}
    corpus, wanted = Counter(b for f in features.values() for b in f), Counter(b for t, in target for b in plain_features(t))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
    expected = {}
    for i, found in features.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    open_ids = sorted((i for i in expected if len(features[i]) >= 39), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(open_ids[:25 * len(open_ids) // 100]):
        expected[i][3] = rank + 1
    assert got == {i: tuple(row) for i, row in expected.items()}


def test_resampling_of_repeated_null_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b " * 20)] * 8 + [(None, None)], "id long, text string")
    got = resampling.resample_towards(df, df.limit(0), "id", "text", "text", percent=50).collect()
    assert len(got) == 9 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
    assert resampling.resample_towards(df.limit(0), df, "id", "text", "text").count() == 0


def test_toxic_wording_is_found_in_texts_not_seen(spark):
    rng = random.Random(2)
    syllables = ["".join(p) for p in product("bdgk", "aeiou")]
    prose = lambda n: " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))
    # "Zwick" and the others are made-up insults.
    insults = ["zwick", "frumpel", "snorvit"]
    insulting = lambda: prose(60) + f" {rng.choice(insults)} " + prose(30) + f" {rng.choice(insults).upper()}, " + prose(9)
    texts = [(i, insulting() if i % 4 == 0 else prose(100), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([t[:2] for t in texts] + [(7000, None), (7001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in texts] + [(1, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity.documents_with_toxicity(docs.withColumn("score", F.lit(1)), labels).toPandas().set_index("doc_id")
    held = got[got.held_out & (got.index < 7000)]
    assert len(held) > 100 and ((held.score >= toxicity.THRESHOLD) == (held.index % 4 == 0)).mean() > 0.95
    assert got.score.between(0, 1).all() and got.score[7000] == got.score[7001] < 0.5
    none = toxicity.documents_with_toxicity(docs, labels.limit(0)).toPandas()
    assert len(none) == 602 and (none.score == 0.5).all()
    assert toxicity.documents_with_toxicity(docs.limit(0), labels).count() == 0


def test_rare_endings_of_toxic_words_are_found(spark):
    rng = random.Random(3)
    syllables = ["".join(p) for p in product("bdgklmnprst", "aeiou")]
    common = ["".join(rng.choices(syllables, k=2)) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(common, k=n))
    # "Zwickel" and the others are made-up insults; each text has endings of its own.
    insult = lambda: rng.choice(["zwickel", "frumpel", "snorvit"]) + "".join(rng.choices(syllables, k=2))
    texts = [(i, f"{prose(60)} {insult()} {prose(30)} {insult()} {prose(9)}" if i % 4 == 0 else prose(101), int(i % 4 == 0))
             for i in range(1600)]
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in texts], "doc_id long, toxic int")
    got = toxicity.documents_with_toxicity(docs, labels).toPandas().set_index("doc_id")
    held = got[got.held_out]
    found = held.score >= toxicity.THRESHOLD
    assert found[held.index % 4 == 0].mean() > 0.95 and found[held.index % 4 > 0].mean() < 0.05


def brute_repair(codes):
    """Cheapest cost and audit over all edits of all turns, tried one by one."""
    best = {"": (0, "")}
    sound = lambda roles, done: re.fullmatch(r"s?(ua)*" if done else r"s?(ua)*u?", roles) and not (done and roles == "s")

    def grown(ways, with_insert):
        found = dict(ways)
        for _ in range(2 if with_insert else 0):
            for roles, (cost, audit) in list(found.items()):
                for role in "ua":
                    way = cost + 3, audit + "I"
                    if sound(roles + role, False) and way < found.get(roles + role, (99, "")):
                        found[roles + role] = way
        return found

    for code in codes:
        letter, fault = conversations.FIRST_LETTERS[int(code, 16) // 4], int(code, 16) % 4
        after = {}
        for roles, (cost, audit) in grown(best, True).items():
            ways = [(roles, cost + 4, audit + "D")]
            if fault < 2:
                ways += [(roles + letter, cost + 3 * fault, audit + "K")]
                ways += [(roles + role, cost + 3 * fault + 3, audit + "R") for role in "ua"]
            for new, *way in ways:
                if sound(new, False) and tuple(way) < after.get(new, (99, "")):
                    after[new] = tuple(way)
        best = after
    return min(way for roles, way in grown(best, True).items() if sound(roles, True))


@pytest.mark.parametrize("block", [1, 3, 100])
def test_repairs_are_the_cheapest_of_all(block):
    rng = random.Random(3)
    for _ in range(150):
        codes = "".join(rng.choice("0448849cc526") for _ in range(rng.randrange(1, 8)))
        blocks = [conversations.block_ways(codes[i:i + block]) for i in range(0, len(codes), block)]
        assert conversations.cheapest_repair(blocks) == brute_repair(codes), codes


@pytest.mark.parametrize("block_turns", [2, 256])
def test_conversations_are_repaired(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block_turns)
    # Made-up chat turns, some of them faulty.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Bye."),
            (2, 0, "system", "Be kind."), (2, 1, "assistant", "Yes?"), (2, 2, "user", " \t"), (2, None, None, None),
            (3, 5, "user", "No end"), (3, 6, "user", "So."), (None, 0, "user", "Hi."), (None, 1, "assistant", "Hello!"),
            (4, 0, "user", "A?"), (4, 1, "assistant", "B."), (4, 2, "user", "A?"), (4, 3, "assistant", "C.")]
    df = spark.createDataFrame(rows, "id long, n long, who string, said string").withColumn("cost", F.lit("x"))
    got = {r["id"]: tuple(r)[1:-1] for r in conversations.repair_conversations(df, "id", "n", "who", "said").collect()}
    assert got == {
        1: (2, 0, 1, 0, 1, 7, "KKDKI"), 2: (0, 2, 0, 0, 2, 11, "DKIKD"), 3: (0, 0, 0, 1, 1, 6, "KR"),
        None: (0, 0, 0, 0, 0, 0, "KK"), 4: (0, 0, 1, 0, 0, 7, "KKDIK")}
    assert conversations.repair_conversations(df.limit(0), "id", "n", "who", "said").count() == 0


def test_a_repaired_conversation_has_its_turns_and_digest(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(700) if i != 300]
    df = spark.createDataFrame(rows, "conv long, turn long, role string, text string").repartition(7)
    repairs = conversations.repair_conversations(df, "conv", "turn", "role", "text")
    turns = conversations.repaired_turns(df, repairs).orderBy("place").collect()
    assert [t["role"] for t in turns] == ["user", "assistant"] * 350
    assert [t["text"] for t in turns] == [f"Turn {i}." if i != 300 else "" for i in range(700)]
    text = "\n".join(f"{t['role']}:{t['text']}" for t in turns)
    assert repairs.first()["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
