"""Gapless numbers within groups, without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 256


def number_within(df: DataFrame, group: str, key: str, number: str,
                  slices: int = SLICES) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... within each value of ``group``.

    Rows are numbered in a fixed pseudo-random order of ``key``. Each group is
    cut into ``slices`` parts by a hash of the key; a part's rows are numbered
    in one task and start after the counts of the parts before it, so a group
    that holds a third of all rows is spread over ``slices`` tasks. Null groups
    form one group. Rows that agree in group and key take their numbers in any
    order.
    """
    part = F.pmod(F.xxhash64(F.col(key)), F.lit(slices)).cast("int")
    rows = df.withColumn("_part", part)
    counts = rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_in")).count()
    before = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_group", "_in",
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_part").orderBy(F.xxhash64(F.col(key), F.lit(1)), key)
    return (rows.withColumn("_row", F.row_number().over(within) - 1)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in")))
            .withColumn(number, (F.col("_start") + F.col("_row")).cast("long"))
            .drop("_part", "_row", "_group", "_in", "_start"))


def plain_text(column: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))
