"""Jobs over the tables ``documents``, ``pages``, ``labels`` and ``embeddings`` of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import (
    fingerprints,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    pieces,
    quality,
    resampling,
    sharding,
    similar_vectors,
    toxicity,
)
from streamtally.sources.tables import read_table

SHARDS = 24
MODEL_NAME = "piece_bpe_32k.model"


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def page_text_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every web page, without lines that a tenth of its site's pages share."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", line_dedup.host_of(F.col("url")).alias("host"), line_dedup.html_lines(F.col("html")).alias("text"))
    return line_dedup.drop_frequent_lines(pages, "host", "text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score from 0 to 1 for every document, learnt from four fifths of the labels."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality.documents_with_scores(docs.select("doc_id", "text"), labels).select(
        "doc_id", "held_out", "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of equal label with a cosine of 0.93 or more."""
    return similar_vectors.link_similar_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers of every document, counted and located."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    contexts = personal_data.context_texts(docs, "doc_id", "text")
    tagger = personal_data.fit_tagger(personal_data.labelled_examples(contexts))
    found = personal_data.find_personal_data(docs, "doc_id", "text", tagger)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, _digest(listed("base")).alias("base_sha256"), listed("spans").alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.fingerprint_edits(read_table(spark, data_dir, "documents"), "doc_id", "text")


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = model_file or default_model()
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = pieces.encode_texts(docs, "text", "ids", model).drop("text")
    return pieces.decode_ids(encoded, "ids", "decoded", model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mix where sources weigh the square root of their size."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source"])
    return mixing.mix_sources(docs, "source", "doc_id", mixing.smoothed_weights(docs, "source"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one that stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), "doc_id", "text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document, with their coverage and place."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"), "doc_id", "text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 24 equal ones, and its shard once there are 25."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.shard_records(docs, "doc_id", "text", [1.0] * SHARDS).withColumn("law", F.lit("key")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the quarter drawn by it."""
    return resampling.resample_towards(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), "doc_id", "text", "text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score from 0 to 1 for every document, learnt from two thirds of the labels."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return toxicity.documents_with_toxicity(docs, labels).withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))
