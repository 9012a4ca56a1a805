"""Projections, filters, routes, joins and lookups.

Filters and projections are plain expressions that Catalyst pushes into the
Parquet scan. Equi-joins leave the algorithm to the planner and adaptive
execution (broadcast when a side measures small, sort-merge with skew
splitting otherwise). A side is broadcast by hand only after its size has
been checked against a limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text written for a value missing because a join found no partner.
MISSING_TEXT = "null"


def project(df: DataFrame, columns: dict[str, Column] | Sequence[Column | str]) -> DataFrame:
    """One-to-one map of every row: a list of columns or a mapping of names to expressions."""
    if isinstance(columns, dict):
        return df.select(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*columns)


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows for which ``condition`` is true (null counts as false)."""
    return df.where(condition)


def is_even(value: Column) -> Column:
    """True for even values, zero and negative ones included; null for null."""
    return value % 2 == 0


def tag_rows(df: DataFrame, routes: dict[str, Column], out: str = "tags") -> DataFrame:
    """Give each row the list of route names whose condition holds for it.

    A row may be on several routes or none; a null condition puts it on none.
    """
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in routes.items()]))
    return df.withColumn(out, tags)


def select_tags(df: DataFrame, wanted: Iterable[str], tags: str = "tags") -> DataFrame:
    """Keep rows on any of the ``wanted`` routes; names compare exactly."""
    wanted = list(wanted)
    if not wanted:
        raise ValueError("wanted must name at least one route")
    return df.where(F.arrays_overlap(F.col(tags), F.array(*[F.lit(w) for w in wanted])))


def equi_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
              fill: str | None = None) -> DataFrame:
    """Join on one equal key column; ``how`` is inner, left, right or full.

    The key appears once, taken from whichever side is present. With
    ``fill``, value columns of a side that found no partner become that
    text; values that are null on a matched row stay null.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unsupported join type {how}")
    lvals = [c for c in left.columns if c != key]
    rvals = [c for c in right.columns if c != key]
    lmark = left.withColumn("__left_hit", F.lit(True))
    rmark = right.withColumn("__right_hit", F.lit(True))
    joined = lmark.join(rmark, on=key, how=how)
    cols = [F.col(key)]
    for name, mark in [(c, "__left_hit") for c in lvals] + [(c, "__right_hit") for c in rvals]:
        value = F.col(name)
        if fill is not None and how != "inner":
            value = F.when(F.col(mark).isNull(), F.lit(fill)).otherwise(value.cast("string"))
        cols.append(value.alias(name))
    return joined.select(*cols)


def latest_per_key(df: DataFrame, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of the row with the greatest ``order``."""
    picked = df.groupBy(key).agg(F.max_by(F.struct(*values), F.col(order)).alias("__v"))
    return picked.select(key, *[F.col(f"__v.{v}").alias(v) for v in values])


def broadcast_lookup(probe: DataFrame, table: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Attach to every probe row the ``value`` of its ``key`` in a small ``table``.

    A key listed several times takes the entry with the greatest ``order``,
    so the lookup never adds or drops a probe row. A miss gives a null value.
    The reduced table is broadcast when its measured size is small and joined
    by a shuffle otherwise.
    """
    dim = latest_per_key(table, key, order, [value]).withColumnRenamed(value, "__lookup_value")
    return probe.join(dim, on=key, how="left").withColumnRenamed("__lookup_value", value)


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of a ``left`` row and a ``right`` row, as many as the product of both sizes."""
    return left.crossJoin(right)
