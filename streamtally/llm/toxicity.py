"""A toxicity classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is made from toxic texts and one from ordinary texts. A
text is cut into windows of a few words, and each window is compressed with both;
a window that the toxic dictionary makes much shorter holds toxic wording. The
greatest differences among a text's windows, added up, are its gain. Labelled texts
that the dictionaries have not seen tell how likely a gain is to mean a toxic text.

Words are compressed as codes of ``CODE_BYTES`` bytes instead of letters. A word
that a dictionary holds then costs a few bytes, and any other word all of its
code, so that chance likeness of syllables does not hide a short toxic word. The
first half of a code stands for the beginning of the word, so that a toxic word
is also found with an ending that no labelled text has.

Toxic texts consist mostly of ordinary words. Their dictionary holds only words that
are far more common in them than in ordinary texts, since the others would leave no
room for toxic words of which each is rare.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.quality import BROADCAST_LABELS
from streamtally.llm.text_hashes import WORDS, map_texts, scramble, slices, token_hashes

CODE_BYTES = 16
STEM_LETTERS = 5
WINDOW_WORDS = 5
#: A text's gain is that of this many windows: one toxic word may be there by chance.
BEST_WINDOWS = 2
TOXIC_BYTES = 4 << 10
ORDINARY_BYTES = 110 << 10
#: At most about this many windows of each class train its dictionary.
MAX_WINDOWS = 120_000
#: Fewer windows than this are the dictionary themselves.
LEAST_WINDOWS = 1_000
#: Words of the toxic dictionary are over this many times as common in toxic windows as in ordinary ones.
TOXIC_RATIO = 3
#: Greater gains score as this one.
MAX_GAIN = 64
SLICE_BYTES = 2 << 20
THRESHOLD = 0.7
# A binary tree of all places in the dictionary: faster searches miss words of a large one.
SEARCH = dict(window_log=17, chain_log=16, hash_log=16, search_log=5, min_match=6, target_length=32,
              strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=0, write_checksum=0, write_dict_id=0)


def text_windows(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The word codes of all texts, each window's start and length in them, and the text it is from."""
    hashes, bounds = token_hashes(texts, WORDS)
    stems, _ = token_hashes(texts, WORDS, letters=STEM_LETTERS)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    starts = np.flatnonzero((np.arange(len(hashes)) - bounds[owner]) % WINDOW_WORDS == 0)
    spans = np.stack([starts, np.diff(np.append(starts, len(hashes)))], 1).astype(np.uint64) * np.uint64(CODE_BYTES)
    return np.stack([stems, scramble(hashes)], 1).tobytes(), spans, owner[starts]


class Compressor:
    """Compressed lengths of windows with one dictionary."""

    def __init__(self, dictionary: bytes):
        self.compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=zstandard.ZstdCompressionParameters(**SEARCH))

    def lengths(self, data: bytes, spans: np.ndarray) -> np.ndarray:
        packed = self.compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, spans.tobytes()))
        return np.fromiter((len(packed[i]) for i in range(len(spans))), np.int64, len(spans))


@dataclass
class ToxicityModel:
    """Both dictionaries, and the score of each gain from 0 on."""

    toxic: bytes
    ordinary: bytes
    scores: Sequence[float] = (0.5,)

    def gains(self) -> "Gains":
        # Toxic texts use ordinary words too, so their dictionary follows the ordinary one.
        return Gains(Compressor(self.ordinary + self.toxic), Compressor(self.ordinary))


@dataclass
class Gains:
    """How many bytes the toxic dictionary saves on the windows of each text that it suits best."""

    toxic: Compressor
    ordinary: Compressor

    def of(self, texts: pa.Array) -> np.ndarray:
        gains = np.zeros(len(texts), np.int64)
        for first, last in slices(texts, SLICE_BYTES):
            data, spans, owner = text_windows(texts[first:last])
            if len(spans):
                found = np.maximum(self.ordinary.lengths(data, spans) - self.toxic.lengths(data, spans), 0)
                found = found[np.lexsort((-found, owner))]
                best = np.arange(len(owner)) - np.searchsorted(owner, owner) < BEST_WINDOWS
                np.add.at(gains, owner[best] + first, found[best])
        return gains


def train(windows: list[bytes], size: int, segment: int) -> bytes:
    """A dictionary of at most ``size`` bytes from a class's windows."""
    if len(windows) < LEAST_WINDOWS:
        return b"".join(dict.fromkeys(windows))[-size:] or bytes(8)
    return zstandard.train_dictionary(size, windows, k=segment, d=8).as_bytes()


def toxic_words(toxic: list[bytes], ordinary: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes: the words typical of toxic windows, the most frequent last.

    A word is typical if itself or its beginning is over ``TOXIC_RATIO`` times as
    common as in ordinary windows, by so much that chance would hardly bring it
    about for one word of all. Equal windows count once, so that copies of a text
    do not make its words common.
    """
    codes, others = (np.frombuffer(b"".join(dict.fromkeys(windows)), np.uint64).reshape(-1, 2)
                     for windows in (toxic, ordinary))
    typical = np.zeros(len(codes), bool)
    for half in (0, 1):
        values, word = np.unique(np.concatenate([codes[:, half], others[:, half]]), return_inverse=True)
        here, there = (np.bincount(found, minlength=len(values)) for found in (word[:len(codes)], word[len(codes):]))
        most = TOXIC_RATIO * there * len(codes) / max(1, len(others)) + 1
        # Chernoff's bound: a Poisson count of mean ``most`` reaches ``here`` with a chance below exp(-surprise).
        surprise = here * np.log(np.maximum(here, 1) / most) - here + most
        typical |= ((here > most) & (surprise > np.log(max(1, len(values)))))[word[:len(codes)]]
    words, counts = np.unique(codes[typical], axis=0, return_counts=True)
    return words[np.argsort(counts, kind="stable")][-(size // CODE_BYTES):].tobytes() or bytes(8)


def sampled_windows(labelled: DataFrame, text: str, label: str, max_windows: int) -> dict[int, list[bytes]]:
    """Windows of the texts of label 0 and 1: all of them, or those with the least hashes."""
    places = labelled.columns.index(text), labelled.columns.index(label)

    def windows_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, bytes, np.ndarray]]:
        labels = batch.column(places[1]).to_numpy(zero_copy_only=False)
        for first, last in slices(batch.column(places[0]), SLICE_BYTES):
            data, spans, owner = text_windows(batch.column(places[0])[first:last])
            yield labels[first:last][owner], data, spans

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2, np.int64)
        for batch in batches:
            for labels, _, _ in windows_of(batch):
                totals += np.bincount(labels, minlength=2)
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(totals)], names=["label", "n"])

    counts = map_texts(labelled, counted, "label long, n long").groupBy("label").agg(F.sum("n").alias("n"))
    totals = dict(map(tuple, counts.collect()))
    shares = np.array([min(1.0, max_windows / max(1, totals.get(i, 0))) for i in (0, 1)])

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for labels, data, spans in windows_of(batch):
                codes = np.frombuffer(data, np.uint64)
                # The window's place takes part, so that repeats of a common window are drawn on their own.
                draw = scramble(codes[(spans[:, 0] // np.uint64(8)).astype(np.int64)] + np.arange(len(spans), dtype=np.uint64))
                kept = np.flatnonzero(draw / 2.0 ** 64 < shares[labels])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels[kept], pa.int64()), pa.array([data[a:a + n] for a, n in spans[kept].tolist()], pa.binary())],
                    names=["label", "window"])

    found = map_texts(labelled, chosen, "label long, window binary").toArrow()
    windows = sorted(zip(found.column("label").to_pylist(), found.column("window").to_pylist()))
    return {i: [window for label, window in windows if label == i] for i in (0, 1)}


def text_gains(df: DataFrame, text: str, model: ToxicityModel, gain: str) -> DataFrame:
    """Add ``gain``, the greatest differences of compressed lengths among a text's windows, added up."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    place = df.columns.index(text)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value.gains()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(gains.of(batch.column(place)))],
                                             names=[*batch.schema.names, gain])

    return map_texts(df, measured, T.StructType([*df.schema.fields, T.StructField(gain, T.LongType())]))


def gain_scores(gains: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> list[float]:
    """The share of toxic texts at each gain from 0 to ``MAX_GAIN``, never falling as the gain rises.

    Each pair of gain and label was seen ``counts`` times. Neighbouring gains are
    pooled until their shares rise. Gains between two pools lie on a line between them.
    """
    pools: list[list[float]] = []  # least and greatest gain, toxic texts, all texts
    for gain in np.unique(gains):
        here = gains == gain
        pools.append([gain, gain, counts[here & (labels == 1)].sum(), counts[here].sum()])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, last, toxic, texts = pools.pop()
            pools[-1] = [pools[-1][0], last, pools[-1][2] + toxic, pools[-1][3] + texts]
    edges = [edge for first, last, _, _ in pools for edge in (first, last)]
    shares = [(toxic + 0.5) / (texts + 1) for _, _, toxic, texts in pools for _ in range(2)]
    return np.interp(np.arange(MAX_GAIN + 1), edges, np.maximum.accumulate(shares)).tolist()


def fit_toxicity(labelled: DataFrame, text: str, label: str, max_windows: int = MAX_WINDOWS) -> ToxicityModel:
    """Fit the classifier to rows with a label of 0 or 1; other rows are left out.

    Four fifths of the texts, told apart by a hash, train the dictionaries, on at most
    about ``max_windows`` windows of each class. The others give the scores; where
    they lack a class, all texts do. Without any labels every text scores 0.5.
    """
    rows = labelled.select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label")).filter(
        F.col("label").isin(0, 1)).withColumn("unseen", F.pmod(F.xxhash64("text"), F.lit(5)) == 0)
    windows = sampled_windows(rows.filter("not unseen").select("text", "label"), "text", "label", max_windows)
    model = ToxicityModel(toxic_words(windows[1], windows[0], TOXIC_BYTES), train(windows[0], ORDINARY_BYTES, 32))
    for texts in (rows.filter("unseen"), rows):
        counts = text_gains(texts.select("text", "label"), "text", model, "gain").groupBy("gain", "label").count().toPandas()
        if counts["label"].nunique() == 2:
            break
    if counts.empty:
        return model
    model.scores = gain_scores(*(counts[c].to_numpy(float) for c in ("gain", "label", "count")))
    return model


def is_held_out(key: Column) -> Column:
    """Whether a row is kept out of training: one key in three, by a checksum of the key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def documents_with_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                            label: str = "toxic") -> DataFrame:
    """Key, ``held_out`` and toxicity ``score`` (0 to 1) of every document, learnt from the labels of the others.

    Null and empty texts have a gain of 0. A document labelled or listed more than
    once trains once for each match; null labels and null keys do not train. Other
    columns take no part.
    """
    known = labels.select(F.col(key), F.col(label).alias("_label")).filter(
        F.col(key).isNotNull() & ~is_held_out(F.col(key)))
    if known.count() <= BROADCAST_LABELS:  # under 20 MB; more labels are joined by a shuffle
        known = F.broadcast(known)
    model = fit_toxicity(docs.select(key, text).join(known, key), text, "_label")
    gains = text_gains(docs.select(key, text), text, model, "_gain")
    score = F.get(F.array(*map(F.lit, model.scores)), F.least("_gain", F.lit(len(model.scores) - 1)).cast("int"))
    return gains.select(key, is_held_out(F.col(key)).alias("held_out"), score.alias("score"))
