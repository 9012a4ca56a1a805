"""Draws the documents of a corpus that are most like a target collection.

Words and pairs of neighbouring words are hashed to buckets. A bucket's gain is
the log ratio of its share of the target's features and of the corpus's, as a
whole number of thousandths; a document's weight is the mean gain of its
features. Adding Gumbel noise to the weights and keeping the highest sums draws
documents without replacement, in proportion to the weights' exponentials.

The sum of gains over a document is worked out bit by bit. Plane i of a document
has a bit for every bucket, set where bit i of the bucket's count is set; plane
j of the gains likewise, for positive and negative gains apart. Every pair of
planes is joined with AND, and its set bits count 2 ** (i + j) each, so sums are
exact whole numbers. Planes are kept as 64-bit words, without the empty ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.text_hashes import map_texts, slices
from streamtally.session import scratch_path

BUCKETS = 10_000
WORDS_PER_PLANE = -(-BUCKETS // 64)
SCALE = 1_000
SLICE_BYTES = 1 << 20
STRETCH = 1 << 20

# ASCII letters and digits, and every byte of other characters.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")


def text_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every word and pair of words.

    A long text is read in stretches that end between words.
    """
    data = (text or "").encode().lower()
    words, parts, before, first = 0, [np.empty(0, np.int64)], None, 0
    while first < len(data):
        gap = GAP.search(data, min(first + STRETCH, len(data)))
        last = gap.start() if gap else len(data)
        found = WORD.findall(data, first, last)
        sums = list(map(crc32, found))
        if found:
            earlier = sums[:-1] if before is None else [before, *sums[:-1]]
            pairs = list(map(crc32, found[len(found) - len(earlier):], map(crc32, repeat(b" "), earlier)))
            parts.append(np.array(sums + pairs, np.int64) % BUCKETS)
            words, before = words + len(found), sums[-1]
        first = last + 1
    return words, np.concatenate(parts)


def bucket_totals(df: DataFrame, text: str) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                totals += np.bincount(text_buckets(value.as_py())[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], names=["bucket", "n"])

    sums = map_texts(df.select(text), counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    found = sums.toPandas()  # one row for each bucket
    totals[found["bucket"]] = found["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target and of the corpus, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Bit planes of the positive and of the negative gains, each with the value of its bits."""
    planes = []
    for sign in (1, -1):
        size = np.maximum(sign * gains, 0)
        for bit in range(int(size.max(initial=0)).bit_length()):
            bits = np.zeros(WORDS_PER_PLANE * 64, np.uint8)
            bits[:BUCKETS] = size >> bit & 1
            planes.append((sign << bit, np.packbits(bits, bitorder="little").view(np.uint64)))
    return planes


def gain_sums(document: np.ndarray, buckets: np.ndarray, documents: int,
              planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Every document's sum of gains; ``document`` and ``buckets`` have an entry for each feature."""
    sums = np.zeros(documents, np.int64)
    places, counts = np.unique(document * (WORDS_PER_PLANE * 64) + buckets, return_counts=True)
    for bit in range(int(counts.max(initial=0)).bit_length()):
        set_here = places[counts >> bit & 1 == 1]
        words = set_here >> 6
        starts = np.flatnonzero(np.diff(words, prepend=-1))
        plane = np.bitwise_or.reduceat(np.uint64(1) << (set_here & 63).astype(np.uint64), starts)
        owner, word = np.divmod(words[starts], WORDS_PER_PLANE)
        total = np.zeros(len(plane), np.int64)
        for value, gains in planes:
            total += np.bitwise_count(plane & gains[word]).astype(np.int64) * value
        np.add.at(sums, owner, total << bit)
    return sums


def document_weights(df: DataFrame, key: str, text: str, gains: np.ndarray) -> DataFrame:
    """Every row's key with ``n_words``, ``n_features`` and ``weight``, its mean gain rounded down."""
    planes = gain_planes(gains)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for first, last in slices(texts, SLICE_BYTES):
                found = [text_buckets(value.as_py()) for value in texts[first:last]]
                sizes = np.array([len(buckets) for _, buckets in found])
                sums = gain_sums(np.repeat(np.arange(len(found)), sizes), np.concatenate([b for _, b in found]),
                                 len(found), planes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array([n for n, _ in found], pa.int64()), pa.array(sizes),
                     pa.array(sums // np.maximum(sizes, 1))], names=[key, "n_words", "n_features", "weight"])

    rows = df.select(key, text)
    kind = rows.schema[key].dataType.simpleString()
    return map_texts(rows, weighed, f"`{key}` {kind}, n_words long, n_features long, weight long")


def resample_towards(df: DataFrame, target: DataFrame, key: str, text: str, target_text: str, percent: int = 25,
                     min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, those most like ``target`` the likeliest.

    Returns a row for each row of ``df``: key, n_features, weight, score and rank,
    which counts the drawn documents from the highest score down and is null for
    the others. Only documents of ``min_words`` words or more can be drawn.
    The noise in a score depends on ``seed`` and the key alone. Null texts
    hold no words; a null key takes part as the text 'null'. Ties go to the
    smaller key, nulls first; rows equal in both take their ranks in any order.
    An empty ``df`` gives an empty result, and an empty target gains near zero for
    all but the corpus's frequent buckets. Other columns take no part.
    """
    gains = bucket_gains(bucket_totals(df, text), bucket_totals(target, target_text))
    path = scratch_path(df.sparkSession, "resampling-weights")
    document_weights(df, key, text, gains).write.parquet(path)
    weights = df.sparkSession.read.parquet(path)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("null")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0 ** 32
    noise = F.floor(-float(SCALE) * F.log(-F.log(chance)))
    scored = weights.withColumn("score", (F.col("weight") + noise).cast("long")).withColumn(
        "_open", F.col("n_words") >= min_words)
    return rank_highest(scored, key, percent).select(key, "n_features", "weight", "score", "rank")


def rank_highest(scored: DataFrame, key: str, percent: int) -> DataFrame:
    """Add ``rank`` to the highest scores among rows that are ``_open``.

    Scores are whole numbers from a range of some 100,000, and the noise spreads
    rows over them, so a table of the rows at each score stays small and
    gives the rank at which each score starts. Only rows of one score are sorted.
    """
    above = Window.orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, -1)
    at = scored.filter("_open").groupBy(F.col("score").alias("_at")).count()
    every = Window.orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = at.select("_at", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("_above"),
                       F.floor(F.sum("count").over(every) * percent / 100).alias("_drawn"))
    within = Window.partitionBy("score", "_open").orderBy(key)
    placed = scored.withColumn("_row", F.row_number().over(within)).join(
        F.broadcast(starts), F.col("_open") & (F.col("score") == F.col("_at")), "left")
    rank = F.col("_above") + F.col("_row")
    return placed.withColumn("rank", F.when(rank <= F.col("_drawn"), rank).cast("long"))
