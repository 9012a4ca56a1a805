"""Hashes of the words, tokens and word runs of many texts at once, over Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPAN = 1 << 20
BATCH_ROWS = 1_000

_random = np.random.default_rng(20)
_LETTERS = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_SPACES = np.array([b in b" \t\n\r\v\f" for b in range(256)])
# A random code for each byte; capital letters share the code of the small ones.
_CODES = _random.integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_RUN = _random.integers(1, 2 ** 63, 16, dtype=np.uint64) | np.uint64(1)

#: Kinds of bytes: 0 parts tokens, and tokens end where the kind changes.
WORDS = _LETTERS.astype(np.uint8)
TOKENS = np.where(_SPACES, 0, np.where(_LETTERS, 1, 2)).astype(np.uint8)


def map_texts(rows: DataFrame, function, schema) -> DataFrame:
    """``rows.mapInArrow``, for rows that hold long texts.

    The session's Arrow batches are held to ``BATCH_ROWS`` rows, since the
    usual 10,000 texts at a time take hundreds of MB in each worker.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name, "10000")) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return rows.mapInArrow(function, schema)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def slices(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``size`` bytes each; a longer text is alone."""
    offsets = text_buffers(texts)[1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, len(texts))
        first = last


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins and ends; null has none."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), ends


def token_hashes(texts: pa.Array, kinds: np.ndarray, fold: bool = True,
                 letters: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every token in order, and how many tokens end before each text does.

    Returns the hashes and ``bounds`` with len(texts) + 1 entries: text i has the
    tokens bounds[i] to bounds[i + 1]. ``fold`` ignores the case of ASCII letters.
    With ``letters``, only that many characters at the beginning of a token count.
    """
    data, offsets = text_buffers(texts)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    kind = kinds[data]
    new = np.ones(len(kind) + 1, bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[offsets] = True
    edges = np.flatnonzero(new)
    starts = edges[:-1][kind[edges[:-1]] > 0] if len(kind) else np.empty(0, np.int64)
    ends = edges[1:][kind[edges[:-1]] > 0] if len(kind) else starts
    codes = _FOLDED if fold else _CODES
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SPAN)))
        low, high = starts[first], ends[last - 1]
        begin = starts[first:last] - low
        length = np.diff(np.append(begin, high - low))
        place = (np.arange(high - low) - np.repeat(begin, length)).astype(np.uint64)
        values = codes[data[low:high]] * (place * _STEP | np.uint64(1))
        values[kind[low:high] == 0] = 0
        if letters is not None:
            character = np.cumsum((data[low:high] & 0xC0) != 0x80)
            values[character - np.repeat(character[begin], length) >= letters] = 0
        hashes[first:last] = np.add.reduceat(values, begin)
        first = last
    return scramble(hashes), np.searchsorted(starts, offsets)


def run_hashes(hashes: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``words`` tokens, with bounds as in ``token_hashes``.

    A text with fewer tokens, but some, has one run of all of them.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][text]
    place = np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        inside = max(0, len(hashes) - k)
        total[:inside] += np.where(place[:inside] + k < end[:inside], hashes[k:] * _RUN[k], np.uint64(0))
    kept = (place + words <= end) | (place == bounds[:-1][text])
    count = np.concatenate([[0], np.cumsum(kept)])
    return scramble(total[kept]), count[bounds]
