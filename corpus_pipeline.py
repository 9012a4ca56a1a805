"""Turns raw documents into token ids for training, in five stages.

Each stage takes the documents that the one before it kept, is written as
Parquet and read again, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import line_dedup, mixing, near_duplicates, pieces, quality
from streamtally.llm.jobs import default_model
from streamtally.session import scratch_path
from streamtally.sources.tables import read_table


OTHERS = "_others"


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one struct, where no operator touches them."""
    others = [F.col(c) for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None)).alias(OTHERS))


def unpacked(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select(*[F.col(c) if c in used else F.col(OTHERS)[c].alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    used = "doc_id", "text"
    scored = quality.documents_with_scores(packed(docs, *used), read_table(spark, sf_dir, "labels"))
    return unpacked(scored.filter(F.col("score") >= quality.THRESHOLD), docs, *used)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that a tenth of their source's documents share."""
    used = "source", "text", "n_chars"
    cleaned = line_dedup.drop_frequent_lines(packed(docs, *used), "source", "text")
    return unpacked(cleaned.withColumn("n_chars", F.char_length("text").cast("long")), docs, *used)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the least id; a row without an id stays.

    Rows are told apart by a hash of id and text, so an id may have several texts.
    """
    known = docs.filter(F.col("doc_id").isNotNull()).withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicate_groups(known, "_row", "text").select("_row", "group").distinct()
    first = groups.join(known.select("_row", "doc_id"), "_row").groupBy("group").agg(
        F.min(F.struct("doc_id", "_row")).alias("_first"))
    kept = packed(known, "_row").join(first.select("_first._row"), "_row", "left_semi").dropDuplicates(["_row"])
    return unpacked(kept, docs).unionByName(docs.filter(F.col("doc_id").isNull()))


def order_by_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in the order of a mix where sources weigh the square root of their size.

    Adds ``position``, the place in the mix, since readers of the files need not
    keep their order. The mix is made of ids, sources and hashes of the texts, so
    that texts move only to be sorted. Rows that agree in all three share a place.
    """
    used = "doc_id", "source"
    text_hash = F.xxhash64("text")
    ids = docs.select(*used, text_hash.alias("_text"))
    mixed = mixing.mix_sources(ids, "source", "doc_id", mixing.smoothed_weights(docs, "source"))
    path = scratch_path(spark, "corpus-places")
    mixed.groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "_text").agg(
        F.min("position").alias("position")).write.parquet(path)
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
            & (F.col("_hash") == F.col("_text")))
    placed = packed(docs.withColumn("_hash", text_hash), *used, "_hash").join(spark.read.parquet(path), same, "left")
    return unpacked(placed.orderBy("position"), docs.withColumn("position", F.lit(0)), *used, "position")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document with its place in the mix, and whether they decode to its text again."""
    encoded = pieces.encode_texts(docs.select("doc_id", "source", "position", "text"), "text", "ids", default_model())
    decoded = pieces.decode_ids(encoded, "ids", "decoded", default_model())
    text = F.translate(F.coalesce("text", F.lit("")), pieces.SPACE, " ")
    return decoded.select("doc_id", "source", "position", "ids", F.size("ids").alias("n_tokens"),
                          (F.col("decoded") == text).alias("decodes"))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("mix", order_by_mix),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their files stay in the session's checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
