"""Line splitting into one row per token.

The split runs as JVM expressions (``regexp_replace``, ``split``,
``posexplode``) inside whole-stage code generation, so tokenising is a
narrow, per-row step that needs no shuffle and works the same on batch and
streaming frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import COMMA, NON_WORD, split_fields


def tokenize(df: DataFrame, text: str = "line", separator: str = COMMA,
             keep: Sequence[str] = (), word: str = "word", pos: str = "pos",
             drop_empty: bool = False) -> DataFrame:
    """One row per field of ``text``: the ``keep`` columns, ``pos`` (0-based) and ``word``.

    Leading and inner empty fields are kept and trailing ones dropped; an
    empty text gives one empty word and a text of separators only gives
    none. ``drop_empty`` removes empty words afterwards.
    """
    out = df.select(*keep, F.posexplode(split_fields(text, separator)).alias(pos, word))
    if drop_empty:
        out = out.where(F.col(word) != "")
    return out


def tokenize_words(df: DataFrame, text: str = "line", keep: Sequence[str] = (),
                   word: str = "word", pos: str = "pos",
                   drop_empty: bool = False) -> DataFrame:
    """Split on runs of characters other than ASCII letters, digits and ``_``.

    Accented and CJK letters separate words, as Java's ASCII ``\\W`` does.
    """
    return tokenize(df, text, NON_WORD, keep, word, pos, drop_empty)


def tokens_per_partition(df: DataFrame, text: str = "line", separator: str = NON_WORD,
                         word: str = "word") -> DataFrame:
    """Tokenise each partition as a whole, one row per token, duplicates kept.

    The per-partition form of :func:`tokenize_words` for a user who brings
    per-partition setup: a pandas function over each Arrow batch of a
    partition. The built-in :func:`tokenize` plans the same work in the JVM
    and is preferred.
    """
    import re

    import pandas as pd

    pattern = re.compile(separator, re.ASCII)
    trailing = re.compile(f"(?:{separator})+\\Z" if not separator.endswith("+")
                          else f"{separator}\\Z", re.ASCII)

    def split_batches(batches):
        for pdf in batches:
            words: list[str] = []
            for value in pdf[text]:
                if value is None:
                    continue
                if value == "":
                    words.append("")
                    continue
                rest = trailing.sub("", value)
                if rest:
                    words.extend(pattern.split(rest))
            yield pd.DataFrame({word: pd.Series(words, dtype=object)})

    return df.select(text).mapInPandas(split_batches, schema=f"{word} string")
