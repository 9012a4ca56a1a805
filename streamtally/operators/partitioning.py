"""Data layout: hash and range partitioning, per-partition sorts and functions.

Each operator returns the rows with the partition they sit in, so a layout
can be checked (one partition per key, ordered ranges) without relying on
which partition number a key gets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_partition_id(df: DataFrame, out: str = "partition_id") -> DataFrame:
    return df.withColumn(out, F.spark_partition_id())


def hash_partition(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Move rows into ``n`` partitions so that equal keys share one."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return with_partition_id(df.repartition(n, *keys))


def range_partition(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Move rows into ``n`` partitions of disjoint, ordered key ranges.

    Bounds come from a sample of the keys; a key is never split, so a hot
    key may fill a partition alone.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return with_partition_id(df.repartitionByRange(n, *keys))


def sort_partitions(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort each partition on its own, with no global order and no shuffle.

    Adds ``partition_id`` and ``row_in_partition`` (1-based position after
    the sort).
    """
    sorted_df = df.sortWithinPartitions(*order_by)
    pid = F.spark_partition_id()
    # The generated id is the partition number in the upper bits and the
    # row's position within the partition in the lower 33 bits.
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33) + 1
    return sorted_df.select(pid.alias("partition_id"), position.alias("row_in_partition"),
                            *df.columns)


def map_partitions(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Call ``function`` once per partition on an iterator of pandas frames.

    Setup done at the top of ``function`` is paid once per partition.
    """
    return df.mapInPandas(function, schema=schema)
