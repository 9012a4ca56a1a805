"""First-n and top-n, globally and per group.

Global forms plan as a take-ordered (each task keeps its best ``n`` and one
task merges them). Per-group forms filter ``row_number() <= n``, which Spark
plans as a group limit on both sides of the shuffle, so a hot group sends at
most ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (arrival order when it is the sequence)."""
    return df.orderBy(*order_by).limit(n)


def top_n(df: DataFrame, n: int, order_by: Sequence[Column], rank: str | None = "rank") -> DataFrame:
    """The first ``n`` rows of the whole table in ``order_by`` order, with a 1-based rank.

    The order is global, not per partition; ``sort_partitions`` gives the
    per-partition order.
    """
    head = df.orderBy(*order_by).limit(n)
    if rank is None:
        return head
    # At most n rows reach this window, so one partition is fine.
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def first_n_per_group(df: DataFrame, n: int, keys: Sequence[str],
                      order_by: Sequence[Column | str], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order_by`` order, with their rank."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)


def top_n_per_group(df: DataFrame, n: int, keys: Sequence[str],
                    sort_by: Sequence[Column], tiebreak: Sequence[Column | str],
                    rank: str = "rank") -> DataFrame:
    """Per group, the ``n`` rows that sort first by ``sort_by``, ties by ``tiebreak``."""
    return first_n_per_group(df, n, keys, [*sort_by, *tiebreak], rank)
