"""Shards, mixes, fingerprints, token ids and vectors on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm import components, fingerprints, mixing, pieces, sharding, similar_vectors


def test_shards_follow_weights_and_grow_into_the_new_one(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 0, "é" * 3).alias("text"))
    got = sharding.shard_records(df, "doc_id", "text", [1.0, 3.0, 0.0]).toPandas()
    share = got.groupby("shard").doc_id.count() / len(got)
    assert set(share.index) == {0, 1} and abs(share[1] - 0.75) < 0.03
    assert ((got.grown_shard == got.shard) | (got.grown_shard == 3)).all()
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    sizes = got.set_index("doc_id")
    assert sizes["size"][0] == 8 and sizes["size"][1] == 14 and sizes.text_crc32[1] == zlib.crc32("ééé".encode())
    odd = spark.createDataFrame([(7, "a"), (7, "a"), (None, None)], "doc_id long, text string")
    assert sorted(sharding.shard_records(odd, "doc_id", "text", [1.0]).toPandas().slot) == [0, 1, 2]
    assert sharding.shard_records(odd.limit(0), "doc_id", "text", [1.0]).count() == 0


@pytest.mark.parametrize("weights", [
    {"a": 1, "b": 1}, {"a": 90, "b": 7, "c": 3}, {str(i): i + 1 for i in range(30)},
    {"big": 9.5, **{str(i): 1 for i in range(19)}}, {"big": 199, **{str(i): 1 for i in range(199)}},
    {"big": 1, **{str(i): 0.0001 * (i + 1) for i in range(1500)}}])
def test_every_prefix_of_the_mix_is_within_a_block_of_the_weights(weights):
    length, total = 20_000, sum(weights.values())
    slots = mixing.block_slots(weights, {name: int(length * w / total) + 2 for name, w in weights.items()})
    taken = np.concatenate(list(slots.values()))
    assert len(np.unique(taken)) == len(taken) and set(range(length)) <= set(taken.tolist())
    for name, own in slots.items():
        placed = np.searchsorted(own, np.arange(length + 1))
        assert (np.abs(placed - np.arange(length + 1) * weights[name] / total) < 1 + 1e-9).all()


def test_every_source_of_a_mix_has_a_weight_of_its_own(spark):
    df = spark.range(900).select(F.col("id").alias("doc_id"), (F.col("id") % 300).cast("string").alias("source"))
    assert mixing.smoothed_weights(df, "source").keys() == set(map(str, range(300)))


def test_mix_keeps_every_row_and_its_shares(spark):
    rows = [(i, "big", 1) for i in range(3000)] + [(5000 + i, "small", 1) for i in range(1000)]
    rows += [(9000, None, 1), (9001, "rare", 1), (9001, "rare", 1)]
    df = spark.createDataFrame(rows, "doc_id long, source string, count int")
    weights = {"big": 0.5, "small": 0.49, None: 0.01}
    got = mixing.mix_sources(df, "source", "doc_id", weights, block_documents=4).toPandas().sort_values("position")
    assert len(got) == len(rows) and got.position.is_unique and got.position.notna().all()
    head = got[got.slot < 400]
    assert abs(head[head.source == "small"].block.nunique() - 0.49 * 400) <= 1.5
    assert mixing.smoothed_weights(df, "source", named=1).keys() == {"big", None}
    empty = df.limit(0)
    assert mixing.mix_sources(empty, "source", "doc_id", mixing.smoothed_weights(empty, "source")).count() == 0


def test_fingerprints_of_edited_texts(spark):
    rng = random.Random(1)
    texts = {i * i: " ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(999)) for _ in range(rng.choice([0, 1, 4, 300])))
             for i in range(1, 120)}
    texts |= {-5: None, 10 ** 15: "far é", 3: "far é"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("size", F.lit(0))
    got = fingerprints.fingerprint_edits(df, "doc_id", "text").toPandas().set_index("doc_id")
    order = sorted(texts, reverse=True)
    runs = lambda t: {tuple(w[i:i + 5]) for w in [t.split()] for i in range(max(1, len(w) - 4))}
    off = []
    for key, after in zip(order, order[1:] + order[:1]):
        text, cut = texts[key] or "", len(texts[key] or "") // 3
        edited = text[:len(text) - cut] + (texts[after] or "")[:cut]
        assert got.edited_sha256[key] == hashlib.sha256(edited.encode()).hexdigest() and got.n_chars[key] == len(text)
        off.append(got.near_edited[key] - len(runs(text) & runs(edited)) / len(runs(text) | runs(edited)))
    assert abs(np.mean(off)) < 0.03 and np.max(np.abs(off)) < 0.35
    assert got.fingerprint[3] == got.fingerprint[10 ** 15]
    alone = fingerprints.fingerprint_edits(df.filter("doc_id = 3"), "doc_id", "text").first()
    assert alone["near_next"] == 1.0 and fingerprints.fingerprint_edits(df.limit(0), "doc_id", "text").count() == 0


def test_ids_equal_the_library_and_decode_again(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, rng = sentencepiece.SentencePieceProcessor(model_file=file), random.Random(2)
    texts = ["", None, " ", "  a  b\n▁<s>é ", "日本 \x00😀", "a" * 5000, "\t\t x ²."]
    texts += ["".join(rng.choice("abcdefgh  \n\tEeéñ▁.,;!0019ーあ漢😀<>") for _ in range(30)) for _ in range(500)]
    texts += ["".join(model.id_to_piece(rng.randrange(300, 32000)) for _ in range(4)) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("x"))
    rows = pieces.decode_ids(pieces.encode_texts(df, "text", "ids", file), "ids", "again", file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = model.encode(texts[row["doc_id"]] or "")
        assert row["ids"] == ids and row["again"] == model.decode(ids)


@pytest.mark.parametrize("block_rows", [1000, 15])
def test_vector_links_equal_all_pairs(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * rng.choice([0.05, 0.3])).tolist() for i in range(240)]
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, vectors[0], None), (904, [1.0, None], 1),
           (905, [2.0, 0.0], 1), (906, [1.0, 0.0], 1)]
    df = spark.createDataFrame(rows + odd, "id long, vector array<double>, label int").withColumn("links", F.lit(9))
    got = similar_vectors.link_similar_vectors(df, "id", "vector", "label", block_rows=block_rows).toPandas().set_index("id")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.arange(240) % 3
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(240, dtype=bool)
    group = np.arange(240)
    for _ in range(240):
        group = np.minimum(group, np.where(linked, group, 999).min(1))
    assert linked.any()
    assert got.n_links.loc[range(240)].tolist() == linked.sum(1).tolist()
    assert got.component_id.loc[range(240)].tolist() == group.tolist()
    assert got.n_links.loc[[900, 901, 902, 903, 904]].sum() == 0 and got.component_id[906] == 905
    assert similar_vectors.link_similar_vectors(df.limit(0), "id", "vector", "label").count() == 0


def test_components_of_random_links(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    links += [(None, 1), (5, 5)]
    group = {i: i for pair in links for i in pair if i is not None}
    for _ in range(len(group)):
        for a, b in links[:-2]:
            group[a] = group[b] = min(group[a], group[b])
    df = spark.createDataFrame(links, "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(df, "a", "b").collect()}
    assert got == {i: g for i, g in group.items() if any(i in p and p[0] != p[1] and None not in p for p in links)}
