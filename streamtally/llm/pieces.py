"""Encodes texts to SentencePiece ids and back, for merge-type (BPE) models.

The encoder fills a table with the last piece of every prefix's encoding. That
piece is unique: of the pieces that end where the prefix ends, it is the one
compatible with the last piece of what comes before it. Two pieces are
compatible if merging their joined text gives the two back. Walking the table
from the end then yields the ids.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.text_hashes import map_texts

SPACE = "▁"
CACHED_SEGMENTS = 150_000


def read_pieces(model_file: str) -> list[tuple[str, float, str]]:
    """Text, score and kind ('piece', 'byte' or 'control') of every id of a model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    kinds = [(model.is_control(i) or model.is_unknown(i), model.is_byte(i)) for i in range(model.get_piece_size())]
    return [(model.id_to_piece(i), model.get_score(i), "control" if special else "byte" if byte else "piece")
            for i, (special, byte) in enumerate(kinds)]


class PieceCodec:
    """Encoder and decoder over the pieces of one model.

    Follows models that escape blanks, put one blank in front of the text, keep
    repeated blanks and fall back to bytes for characters outside the model.
    """

    def __init__(self, pieces: list[tuple[str, float, str]]):
        self.ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == "piece"}
        self.scores = {text: score for text, score, kind in pieces if kind == "piece"}
        self.texts = [text for text, _, _ in pieces]
        self.byte_ids = {int(text[3:5], 16): i for i, (text, _, kind) in enumerate(pieces) if kind == "byte"}
        self.bytes = [bytes([int(text[3:5], 16)]) if kind == "byte" else b"" if kind == "control"
                      else text.replace(SPACE, " ").encode() for text, _, kind in pieces]
        self.automaton = ahocorasick.Automaton()
        self.lengths = [len(text) for text in self.texts]
        for text, i in self.ids.items():
            if self.merged(text) == [text]:  # others never come out of merging
                self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.segments = self._cuts().findall
        self.compatible: dict[int, bool] = {}
        self.cache = _Segments(self)

    def _cuts(self) -> re.Pattern[str]:
        """Finds segments that no piece reaches across, so that each can be encoded alone.

        A segment is a run of letters or of other characters, with the blanks in
        front of it. Letters that some piece joins to a character of another kind
        count as others; a model with pieces that cross otherwise gets no cuts.
        """
        letter = r"[^\W\d_]"
        joined = {found[0] for text in self.ids for found in re.findall(rf"{letter}(?!{letter})(?!$)", text)}
        letter = rf"[^\W\d_{re.escape(''.join(sorted(joined)))}]"
        crossing = re.compile(rf"[^{SPACE}]{SPACE}|{letter}(?!{letter})(?!$)|(?!{SPACE})(?!{letter}).(?={letter})|\n.|.\n", re.S)
        if any(crossing.search(text) for text in self.ids):
            return re.compile("(?s).+")
        return re.compile(rf"\n|{SPACE}*{letter}+|{SPACE}*(?:(?!{letter})[^{SPACE}\n])+|{SPACE}+")

    def merged(self, text: str) -> list[str]:
        """The pieces left after merging neighbours, best score first, then leftmost."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str, int]] = []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else len(parts)
            if left >= 0 and right < len(parts) and (joined := parts[left] + parts[right]) in self.scores:
                heapq.heappush(queue, (-self.scores[joined], left, joined, right))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, left, joined, right = heapq.heappop(queue)
            if parts[left] is None or right >= len(parts) or parts[right] is None or after[left] != right \
                    or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [part for part in parts if part is not None]

    def _follows(self, left: int, right: int) -> bool:
        """Whether piece ``right`` can stand right after piece ``left`` in an encoding."""
        if len(self.compatible) > 2 * CACHED_SEGMENTS:
            self.compatible.clear()
        pair = [self.texts[left], self.texts[right]]
        found = self.compatible[left << 32 | right] = self.merged("".join(pair)) == pair
        return found

    def encode_segment(self, text: str) -> list[int]:
        """Ids of a text whose blanks are escaped already."""
        # The last piece of each prefix; -1 where a character is outside the model,
        # and at the end of the list, which stands in front of the first character.
        last = [-1] * (len(text) + 1)
        known, lengths = self.compatible.get, self.lengths
        for end, piece in self.automaton.iter(text):
            if last[end] < 0:
                before = last[end - lengths[piece]]
                if before >= 0:
                    fits = known(before << 32 | piece)
                    if fits is None:
                        fits = self._follows(before, piece)
                    if not fits:
                        continue
                last[end] = piece
        ids: list[int] = []
        end = len(text) - 1
        while end >= 0:
            piece = last[end]
            if piece < 0:
                ids.extend(self.byte_ids[byte] for byte in reversed(text[end].encode()))
                end -= 1
            else:
                ids.append(piece)
                end -= lengths[piece]
        ids.reverse()
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers, one after another."""
        if not text:
            return b""
        return b"".join(map(self.cache.__getitem__, self.segments(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, without the blank that encoding put in front."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


class _Segments(dict):
    """Encodings of segments seen before; emptied when full, so its memory is bounded."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, segment: str) -> bytes:
        ids = np.array(self.codec.encode_segment(segment), dtype="<i4").tobytes()
        if len(segment) <= 64:
            if len(self) >= CACHED_SEGMENTS:
                self.clear()
            self[segment] = ids
        return ids


_codecs: dict[str, PieceCodec] = {}


def _codec(name: str, pieces: list[tuple[str, float, str]]) -> PieceCodec:
    """The codec of a model, built once for each worker process."""
    if name not in _codecs:
        _codecs.clear()
        _codecs[name] = PieceCodec(pieces)
    return _codecs[name]


def _with_column(batch: pa.RecordBatch, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, "_new"])


def encode_texts(df: DataFrame, text: str, ids: str, model_file: str) -> DataFrame:
    """Add ``ids``: the SentencePiece ids of ``text``, without begin or end ids.

    The model's pieces (tens of thousands) are read where the job is started and
    sent to the workers. A null or empty text has no ids. All rows and other
    columns stay as they are; a column that has the name already is replaced.
    """
    df = df.drop(ids)
    shared = df.sparkSession.sparkContext.broadcast(read_pieces(model_file))
    place = df.columns.index(text)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file, shared.value)
        for batch in batches:
            found = [codec.encode(value or "") for value in batch.column(place).to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(found), dtype="<i4"))
            yield _with_column(batch, pa.ListArray.from_arrays(pa.array(ends), values))

    schema = T.StructType([*df.schema.fields, T.StructField("_new", T.ArrayType(T.IntegerType()))])
    return map_texts(df, encoded, schema).withColumnRenamed("_new", ids)


def decode_ids(df: DataFrame, ids: str, text: str, model_file: str) -> DataFrame:
    """Add ``text``: the text that the ids stand for. Null or no ids give the empty text.

    A column that has the name already is replaced.
    """
    df = df.drop(text)
    shared = df.sparkSession.sparkContext.broadcast(read_pieces(model_file))
    place = df.columns.index(ids)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file, shared.value)
        for batch in batches:
            texts = [codec.decode(row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else ())
                     for row in batch.column(place)]
            yield _with_column(batch, pa.array(texts, pa.string()))

    schema = T.StructType([*df.schema.fields, T.StructField("_new", T.StringType())])
    return map_texts(df, decoded, schema).withColumnRenamed("_new", text)
