"""Groups documents whose word runs are nearly the same, by weighted MinHash.

Every run of five words weighs its count in the text times its inverse document
frequency. Improved consistent weighted sampling draws runs from a text so that
two texts agree in a draw as often as their weighted Jaccard similarity. Draws
are put together in bands, texts that share a band are compared by their whole
sets of runs, and similar ones are linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import connected_components, reliable
from streamtally.llm.text_hashes import WORDS, map_texts, run_hashes, scramble, slices, token_hashes

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS = 10
BAND_DRAWS = 4
COMMON_SHARE = 0.002
SLICE_BYTES = 3 << 20
BUCKET_BITS = 21
PART_BUCKETS = 1 << 12
TASK_CHARACTERS = 4_000_000

_DRAWS = BANDS * BAND_DRAWS
_ROWS = 1 << 16
_COPY = np.uint64(0x9E3779B97F4A7C15)


class CommonRuns:
    """Weights of word runs: 2 for a rare one, down to 1 for a run in every document.

    Runs that are not listed have the share ``usual_share`` of the documents.
    """

    def __init__(self, runs: np.ndarray, shares: np.ndarray, usual_share: float = COMMON_SHARE):
        order = np.argsort(runs)
        self.runs = np.append(runs[order], np.uint64(2 ** 64 - 1))
        shares = np.minimum(1, np.append(shares[order], usual_share))
        self.weights = 1 + np.minimum(1, np.log(1 / shares) / np.log(1 / COMMON_SHARE))
        self.usual = self.weights[-1]

    def __call__(self, runs: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.runs[:-1], runs)
        return np.where(self.runs[place] == runs, self.weights[place], self.usual)


def text_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct runs in rising order, how often it has each, and bounds for each text."""
    runs, bounds = run_hashes(*token_hashes(texts, WORDS), RUN_WORDS)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((runs, text)) if len(texts) > 1 else np.argsort(runs)
    runs, text = runs[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])])[:len(runs)])
    counts = np.diff(np.append(first, len(runs)))
    return runs[first], counts, np.searchsorted(text[first], np.arange(len(texts) + 1))


def run_buckets(runs: np.ndarray) -> np.ndarray:
    """One of 2 ** ``BUCKET_BITS`` buckets for each run."""
    return (runs >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def common_buckets(docs: DataFrame, text: str, least: float) -> np.ndarray:
    """Whether each bucket's runs together are in more than ``least`` documents, counted once for each run.

    A run in more than ``least`` documents is always in such a bucket, however
    the table is split. Each task sends a few MB of counters.
    """
    place = docs.columns.index(text)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(1 << BUCKET_BITS, np.uint32)
        for batch in batches:
            for first, last in slices(batch.column(place), SLICE_BYTES):
                found = run_buckets(text_runs(batch.column(place)[first:last])[0])
                texts += np.bincount(found, minlength=len(texts)).astype(np.uint32)
        if texts.any():
            # The high bytes stand together, since they are mostly zero and pack well.
            parts = [part.view(np.uint8).reshape(-1, 4).T.tobytes() for part in texts.reshape(-1, PART_BUCKETS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                             names=["part", "texts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1)
                texts = np.ascontiguousarray(planes.T).view(np.uint32).ravel()
                totals[part] = totals.get(part, 0) + texts.astype(np.int64)
        for part, texts in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(texts > least) + part * PART_BUCKETS)], names=["bucket"])

    parts = map_texts(docs, counted, "part int, texts binary").repartition("part")
    common = np.zeros(1 << BUCKET_BITS, bool)
    common[map_texts(parts, summed, "bucket long").toPandas()["bucket"].to_numpy(np.int64)] = True
    return common


def common_runs(docs: DataFrame, text: str, documents: int) -> CommonRuns:
    """The runs that more than ``COMMON_SHARE`` of all documents have, with their exact shares.

    A first pass counts buckets of runs, and a second one the runs of the buckets
    that may hold a common one. Runs of a single document are not listed. The
    result has at most (mean runs per document) / ``COMMON_SHARE`` entries,
    whatever the number of documents.
    """
    place, least = docs.columns.index(text), max(1, COMMON_SHARE * documents)
    shared = docs.sparkSession.sparkContext.broadcast(common_buckets(docs, text, least))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(place), SLICE_BYTES):
                runs = text_runs(batch.column(place)[first:last])[0]
                runs, counts = np.unique(runs[shared.value[run_buckets(runs)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)], names=["run", "texts"])

    found = (map_texts(docs, counted, "run long, texts long").groupBy("run").agg(F.sum("texts").alias("texts"))
             .filter(F.col("texts") > least).toPandas())
    documents = max(1, documents)
    return CommonRuns(found["run"].to_numpy(np.int64).view(np.uint64), found["texts"].to_numpy(float) / documents, 1 / documents)


class Sampler:
    """Improved consistent weighted sampling.

    The random numbers of a run are one of 65,536 rows of a table, chosen by its
    hash. Runs of one row with equal weight tie, and the lesser hash wins.
    """

    def __init__(self, weights: CommonRuns):
        random = np.random.default_rng(8)
        shape = (_DRAWS, _ROWS)
        self.step = random.gamma(2, 1, shape).astype(np.float32)
        self.shift = random.random(shape, np.float32)
        self.start = np.log(random.gamma(2, 1, shape)).astype(np.float32)
        self.weights = weights
        self.usual_log = np.float32(np.log(weights.usual))
        self.usual = self.keys(slice(None), self.usual_log)

    def levels(self, rows: slice | np.ndarray, logs: np.ndarray) -> np.ndarray:
        return np.floor(logs / self.step[:, rows] + self.shift[:, rows])

    def keys(self, rows: slice | np.ndarray, logs: np.ndarray) -> np.ndarray:
        return self.start[:, rows] - self.step[:, rows] * (self.levels(rows, logs) - self.shift[:, rows] + 1)

    def draws(self, runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """One sampled run and level, as a hash, for each draw."""
        logs = np.log(counts * self.weights(runs)).astype(np.float32)
        rows = (runs >> np.uint64(48)).astype(np.int64)
        least, best = np.full(_DRAWS, np.inf, np.float32), np.zeros(_DRAWS, np.int64)
        for first in range(0, len(runs), 1 << 14):
            part = slice(first, first + (1 << 14))
            keys = self.usual[:, rows[part]]
            odd = np.flatnonzero(logs[part] != self.usual_log)
            if len(odd):
                keys[:, odd] = self.keys(rows[part][odd], logs[part][odd])
            found = keys.argmin(1)
            value = keys[np.arange(_DRAWS), found]
            better = value < least
            least[better], best[better] = value[better], found[better] + first
        draw = np.arange(_DRAWS)
        level = np.floor(logs[best] / self.step[draw, rows[best]] + self.shift[draw, rows[best]])
        return scramble(runs[best] + level.astype(np.int64).view(np.uint64) * _COPY)


def add_bands(docs: DataFrame, key: str, text: str, weights: CommonRuns) -> DataFrame:
    """``key``, the text's digest, its length, and a hash for each band; no bands without words."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.select(key, F.unhex(F.md5(F.col(text).cast("binary"))).alias("digest"),
                       F.char_length(text).cast("long").alias("size"), text)
    band_factors = np.random.default_rng(9).integers(1, 2 ** 63, BAND_DRAWS, dtype=np.uint64) | np.uint64(1)

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(shared.value)
        for batch in batches:
            found = []
            for first, last in slices(batch.column(3), SLICE_BYTES):
                runs, counts, bounds = text_runs(batch.column(3)[first:last])
                for low, high in zip(bounds[:-1], bounds[1:]):
                    if high > low:
                        draws = sampler.draws(runs[low:high], counts[low:high]).reshape(BANDS, BAND_DRAWS)
                        found.append(scramble((draws * band_factors).sum(1)
                                              + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                    else:
                        found.append(np.empty(0, np.int64))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *found])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], bands], names=["id", "digest", "size", "bands"])

    return map_texts(rows, banded, "id long, digest binary, size long, bands array<long>")


def similar_in_group(texts: pa.Array, sides: np.ndarray, weights: CommonRuns, similarity: float) -> list[tuple[int, int]]:
    """Links that join all texts of a group which chains of similar texts connect.

    Only pairs of texts on different sides are compared, or all pairs where there
    is one side. Every pair with a run in common is compared.
    """
    runs, counts, bounds = text_runs(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    # The second, third, ... copy of a run in a text is an element of its own.
    if (counts > 1).any():
        copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        text, weight = np.repeat(text, counts), np.repeat(weights(runs), counts)
        runs = np.repeat(runs, counts) + copy.astype(np.uint64) * _COPY
    else:
        weight = weights(runs)
    totals = np.bincount(text, weight, len(texts))
    order = np.argsort(runs, kind="stable")
    runs, text, weight = runs[order], text[order], weight[order]
    new = np.concatenate([[True], runs[1:] != runs[:-1]])[:len(runs)]
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(runs))
    entry = np.cumsum(new) - 1
    own = np.argsort(text, kind="stable")
    own_bounds = np.searchsorted(text[own], np.arange(len(texts) + 1))
    group = np.arange(len(texts))
    links = []
    for i in range(len(texts) - 1):
        mine = own[own_bounds[i]:own_bounds[i + 1]]
        low, high = mine + 1, ends[entry[mine]]  # later texts with the same run
        some = high > low
        low, high, mine = low[some], high[some], mine[some]
        if not len(mine):
            continue
        length = high - low
        places = np.arange(length.sum()) + np.repeat(low - np.cumsum(length) + length, length)
        common = np.bincount(text[places], np.repeat(weight[mine], length), len(texts))
        near = np.flatnonzero(common >= similarity * (totals + totals[i] - common) - 1e-9)
        near = near[(near > i) & ((sides[near] != sides[i]) | (sides[0] == sides[-1]))]
        for other in near:
            if group[other] != group[i]:
                links.append((i, int(other)))
                group[group == group[other]] = group[i]
    return links


def in_runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Each stretch of rows with one value of ``column``, from rows that come sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        if held and held[-1].column(column)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(low, high - low))
            if high < len(values):
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def comparison_tasks(texts: DataFrame, task_characters: int = TASK_CHARACTERS) -> DataFrame:
    """The comparisons that each text takes part in: its ``id``, with ``task`` and ``side``.

    Texts that share a band form a group. Groups with the same members are
    compared once. A group of more than ``task_characters`` is dealt into blocks,
    and each pair of blocks is a task of its own, so a task's size is bounded.
    """
    rows = texts.select("id", "size", F.explode("bands").alias("band"))
    groups = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("members"), F.sum("size").alias("characters"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("sum"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("mark")).filter(F.col("members") > 1)
    once = groups.groupBy("members", "sum", "mark").agg(F.min("band").alias("_band"), F.first("characters").alias("characters"))
    blocks = F.ceil(F.col("characters") / task_characters).cast("int")
    mine = F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks")).cast("int")
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    return (rows.join(once.select("_band", blocks.alias("blocks")), F.col("band") == F.col("_band"))
            .withColumn("mine", mine).withColumn("other", F.explode(other))
            .select("id", F.xxhash64("band", F.least("mine", "other"), F.greatest("mine", "other")).alias("task"),
                    F.col("mine").alias("side")))


def similar_pairs(docs: DataFrame, key: str, text: str, tasks: DataFrame, weights: CommonRuns,
                  similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between similar texts, enough to connect all that belong together."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in in_runs(batches, "task"):
            group = group.sort_by("side")
            ids, sides = group.column("id").to_numpy(), group.column("side").to_numpy()
            texts = group.column("text").combine_chunks()
            texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
            links = similar_in_group(texts, sides, shared.value, similarity)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    texts = tasks.join(docs.select(F.col(key).alias("_key"), F.col(text).alias("text")), F.col("id") == F.col("_key"))
    dealt = texts.select("task", "side", "id", "text").repartition("task").sortWithinPartitions("task")
    return map_texts(dealt, compared, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``key``, ``group`` (the least key of its group) and ``kept``.

    Documents belong together if a chain of texts with a weighted Jaccard
    similarity of ``similarity`` or more joins them. Equal texts belong together,
    empty ones included; a text without words is like no other text. A document
    with a null text is alone. ``kept`` marks the one document of each group
    whose key is the group's. Keys are whole numbers; rows with equal keys are
    one document, and rows with a null key are left out. Other columns are
    ignored.
    """
    known = docs.filter(F.col(key).isNotNull())
    weights = common_runs(known, text, known.count())
    banded = reliable(add_bands(known.filter(F.col(text).isNotNull()), key, text, weights))
    texts = reliable(banded.groupBy("digest").agg(F.min("id").alias("id"), F.first("size").alias("size"),
                                                  F.first("bands").alias("bands")))
    tasks = comparison_tasks(texts)
    groups = connected_components(similar_pairs(known, key, text, tasks, weights, similarity), "a", "b")
    first = texts.select(F.col("digest").alias("_digest"), "id").join(
        groups, F.col("id") == F.col("node"), "left").select("_digest", F.coalesce("component", "id").alias("group"))
    found = banded.select("id", "digest").join(first, F.col("digest") == F.col("_digest")).select(
        F.col("id").alias(key), "group")
    alone = known.filter(F.col(text).isNull()).select(key, F.col(key).alias("group"))
    return found.unionByName(alone).withColumn("kept", F.col(key) == F.col("group"))
