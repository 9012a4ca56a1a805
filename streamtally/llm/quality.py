"""A text quality classifier: a linear support vector machine on Naive Bayes features.

Tokens are runs of letters and digits, or of other signs. A text's features are
its tokens, neighbouring pairs of tokens and repeats of a token, hashed to a fixed
number of columns and counted once each. Every column is scaled by the log ratio of its share of
the good and of the bad training texts, and a hinge-loss model is fitted to the
scaled columns by dual coordinate descent. A logistic curve turns its margin
into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.text_hashes import TOKENS, map_texts, slices, token_hashes

COLUMNS = 1 << 17
MAX_FIT_ROWS = 6_000
BROADCAST_LABELS = 1_000_000
SLICE_BYTES = 2 << 20
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """Weights of the columns, with the logistic curve from margin to score."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, columns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        margins = margin_sums(self.weights, columns, bounds) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -500, 500)))


def margin_sums(weights: np.ndarray, columns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's mean weight over its columns times the root of their number.

    This is the product with the text's indicator row scaled to length 1.
    """
    sums = np.concatenate([[0.0], np.cumsum(weights[columns])])
    size = np.maximum(1, np.diff(bounds))
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.sqrt(size)


def text_columns(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns that each text fills, with bounds for each text."""
    hashes, bounds = token_hashes(texts, TOKENS)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    near = text[:-1] == text[1:]
    pairs = (hashes[:-1] * np.uint64(3) + hashes[1:])[near] * np.uint64(0x9E3779B97F4A7C15)
    # Repeated tokens are one pair, and three in a row one more, whatever the token.
    same = (hashes[:-1] == hashes[1:]) & near
    pairs[same[near]] = 0
    thrice = text[2:][same[:-1] & same[1:]]
    keys = np.concatenate([text, text[1:][near], thrice]) * COLUMNS
    keys[:len(hashes) + len(pairs)] += (np.concatenate([hashes, pairs]) >> np.uint64(47)).astype(np.int64)
    keys[len(hashes) + len(pairs):] += 1
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return (keys % COLUMNS).astype(np.int32), np.searchsorted(keys, np.arange(len(texts) + 1) * COLUMNS)


def class_shares(labelled: DataFrame, text: str, label: str) -> np.ndarray:
    """How many texts of label 0 and 1 fill each column, over all rows, as a 2 x COLUMNS table."""
    places = labelled.columns.index(text), labelled.columns.index(label)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * COLUMNS, np.int64)
        for batch in batches:
            labels = batch.column(places[1]).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, last in slices(batch.column(places[0]), SLICE_BYTES):
                columns, bounds = text_columns(batch.column(places[0])[first:last])
                counts += np.bincount(columns + np.repeat(labels[first:last], np.diff(bounds)) * COLUMNS,
                                      minlength=2 * COLUMNS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["place", "texts"])

    sums = map_texts(labelled, counted, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts"))
    table = np.zeros(2 * COLUMNS)
    found = sums.toPandas()  # at most 2 * COLUMNS rows
    table[found["place"]] = found["texts"]
    return table.reshape(2, COLUMNS)


def fit_margins(columns: np.ndarray, bounds: np.ndarray, labels: np.ndarray, scales: np.ndarray,
                cost: float = 1.0, passes: int = 12) -> tuple[np.ndarray, float]:
    """Hinge-loss weights and bias by dual coordinate descent.

    Every text has a dual variable between 0 and its cost, and each step solves
    for one of them exactly while the others stand. Texts of the rarer class
    cost more, so that both classes weigh the same.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    costs = cost * np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    rows = [columns[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    values = [scales[row] / np.sqrt(max(1, len(row))) for row in rows]
    curvature = np.array([value @ value + 1 for value in values])
    weights, bias, duals = np.zeros(len(scales)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(5)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = signs[i] * (values[i] @ weights[rows[i]] + bias) - 1
            dual = min(max(duals[i] - slack / curvature[i], 0.0), costs[i])
            if step := (dual - duals[i]) * signs[i]:
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(step))
                duals[i] = dual
        if moved < 1e-3:
            break
    return weights, bias


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best gives the labels, by Newton steps."""
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    design = np.stack([margins, np.ones_like(margins)], 1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ curve, -500, 500)))
        slope = design.T @ (chance - target) + 1e-3 * curve
        curvature = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, slope)
        curve -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0]), float(curve[1])


def fit_quality(labelled: DataFrame, text: str, label: str, max_rows: int = MAX_FIT_ROWS) -> QualityModel:
    """Fit the classifier to rows with a label of 0 or 1; other rows are left out.

    The log ratios come from all labelled rows. The margins are fitted to at most
    ``max_rows`` of them, those whose text has the least hashes, and the logistic
    curve to a fifth of these that the margins have not seen. Without rows of
    both labels every text scores the share of label 1, or 0.5 with none.
    """
    rows = labelled.select(F.coalesce(text, F.lit("")).alias(text), F.col(label).cast("int").alias(label)).filter(
        F.col(label).isin(0, 1))
    # The hashes alone find the bound, so that no task sends texts that others' rows push out.
    least = rows.select(F.xxhash64(text).alias("hash")).orderBy("hash").limit(max_rows)
    bound = least.agg(F.max("hash")).first()[0]
    sample = rows.filter(F.xxhash64(text) <= F.lit(bound)).orderBy(F.xxhash64(text), label).limit(max_rows).toArrow()
    labels = sample.column(label).to_numpy().astype(np.int64)
    if len(set(labels)) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(COLUMNS), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = class_shares(rows, text, label) + 1
    shares = counts / counts.sum(1, keepdims=True)
    scales = np.log(shares[1] / shares[0])
    parts, sizes = [], [np.zeros(1, np.int64)]
    texts = pa.concat_arrays(sample.column(text).chunks)
    for first, last in slices(texts, SLICE_BYTES):
        columns, bounds = text_columns(texts[first:last])
        parts.append(columns)
        sizes.append(np.diff(bounds))
    columns, bounds = np.concatenate(parts), np.cumsum(np.concatenate(sizes))
    held = np.arange(len(labels)) % 5 == 0
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held = np.zeros(len(labels), bool)
    fit = np.flatnonzero(~held)
    chosen = np.concatenate([columns[bounds[i]:bounds[i + 1]] for i in fit])
    weights, bias = fit_margins(chosen, np.concatenate([[0], np.cumsum(np.diff(bounds)[fit])]), labels[fit], scales)
    weights = weights * scales
    margins = margin_sums(weights, columns, bounds) + bias
    seen = held if held.any() else ~held
    return QualityModel(weights, bias, *fit_curve(margins[seen], labels[seen]))


def score_quality(df: DataFrame, text: str, model: QualityModel, score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1: how likely label 1 is. Null texts score as empty ones.

    A column that has the name already is replaced.
    """
    df = df.drop(score)
    shared = df.sparkSession.sparkContext.broadcast(model)
    place = df.columns.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            found = [shared.value.scores(*text_columns(texts[first:last]))
                     for first, last in slices(texts, SLICE_BYTES)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.empty(0), *found]))],
                                             names=[*batch.schema.names, "_score"])

    schema = T.StructType([*df.schema.fields, T.StructField("_score", T.DoubleType())])
    return map_texts(df, scored, schema).withColumnRenamed("_score", score)


def is_held_out(key: Column, folds: int = 5) -> Column:
    """Whether a row is kept out of training: one key in ``folds``, by a checksum of the key."""
    return F.crc32(key.cast("string").cast("binary")) % folds == 0


def documents_with_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                          label: str = "quality") -> DataFrame:
    """Every document with ``held_out`` and a quality ``score`` learnt from the others' labels.

    A document labelled more than once, or listed more than once, trains once
    for each match. Null labels and null keys do not train.
    """
    known = labels.select(F.col(key), F.col(label).alias("_label")).filter(~is_held_out(F.col(key)))
    if known.count() <= BROADCAST_LABELS:  # under 20 MB; more labels are joined by a shuffle
        known = F.broadcast(known)
    model = fit_quality(docs.select(key, text).join(known, key).select(text, "_label"), text, "_label")
    return score_quality(docs.withColumn("held_out", F.coalesce(is_held_out(F.col(key)), F.lit(False))), text, model)
