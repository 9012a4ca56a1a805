"""Word totals and distinct values.

Both are hash aggregates with a partial aggregate before the shuffle, so a
hot word is counted on every map task first and only one row per word and
task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_count(tokens: DataFrame, word: str = "word", out: str = "count",
               weight: str | None = None) -> DataFrame:
    """Current total per word; ``weight`` sums a column instead of counting rows.

    Works on batch frames and, in ``update`` or ``complete`` output mode, on
    streaming frames.
    """
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return tokens.groupBy(word).agg(agg.cast("long").alias(out))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with duplicates removed, over ``columns`` or all columns."""
    if columns:
        df = df.select(*columns)
    return df.distinct()
