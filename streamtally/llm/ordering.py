"""Each row beside the next row of a global order, without sorting the table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 4_000
BOUNDS = 128
BROADCAST_BUCKETS = 100_000


def _pick(value: Column, bounds: Sequence[int], first: int) -> Column:
    """The number of bounds at or below ``value``, plus ``first``, by bisection."""
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return F.when(value < F.lit(bounds[mid]), _pick(value, bounds[:mid], first)).otherwise(
        _pick(value, bounds[mid + 1:], first + mid + 1))


def order_bucket(df: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[Column, int]:
    """A bucket number for each row that never falls as the integer ``key`` rises, and how many there are.

    Quantiles of the key cut the table into up to ``BOUNDS`` ranges of about
    equal row counts, and each range is cut into equal steps of the key, so one
    far-off key does not gather the others in one bucket. One small aggregate
    over the key finds the quantiles. Null keys come first.
    """
    at = [i / BOUNDS for i in range(BOUNDS + 1)]
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.percentile_approx(key, at, 10_000).alias("at")).first()
    if not found["at"]:
        return F.lit(0).cast("long"), 1
    bounds = sorted(set(found["at"]))
    steps = max(1, -(-found["rows"] // (rows_per_bucket * max(1, len(bounds) - 1))))
    value = F.col(key)
    index = _pick(value, bounds[1:-1], 0)
    edges = F.array(*map(F.lit, bounds))
    low, high = F.get(edges, index), F.get(edges, index + 1)
    step = F.floor((value - low).cast("double") / F.greatest(high - low, F.lit(1)) * steps)
    inside = F.greatest(F.lit(0), F.least(F.lit(steps - 1), F.coalesce(step, F.lit(0))))
    return F.coalesce((index * steps + inside).cast("long"), F.lit(0).cast("long")), steps * max(1, len(bounds) - 1)


def with_following(df: DataFrame, key: str, columns: dict[str, str],
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add to each row values of the row that follows it in descending ``key``.

    ``columns`` maps new names to columns of the following row. After the last
    row comes the first. Rows with equal keys follow each other in the order of
    a hash of ``columns``. Rows move once, to their bucket of the order; the
    first row of each bucket is also sent to the bucket before it.
    """
    bucket, buckets = order_bucket(df, key, rows_per_bucket)
    bucketed = df.withColumn("_bucket", bucket)
    heads = bucketed.groupBy("_bucket").agg(F.max(key).alias("_head"))
    # One row for each bucket: the bucket in front of it, or round the end, takes its first row too.
    ring = Window.orderBy("_bucket")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select(F.col("_bucket").alias("_own"), "_head", F.coalesce(
        F.lead("_bucket").over(ring), F.min("_bucket").over(whole)).alias("_front"))
    if buckets <= BROADCAST_BUCKETS:  # a few MB; beyond that the rows move once more
        heads = F.broadcast(heads)
    sent = bucketed.join(heads, (F.col("_bucket") == F.col("_own")) & F.col(key).eqNullSafe(F.col("_head")), "left")
    places = F.array_compact(F.array(
        F.struct(F.lit(False).alias("extra"), F.col("_bucket").alias("bucket")),
        F.when(F.col("_front").isNotNull(), F.struct(F.lit(True).alias("extra"), F.col("_front").alias("bucket")))))
    placed = sent.withColumn("_place", F.explode(places)).drop("_bucket", "_own", "_head", "_front")
    order = Window.partitionBy("_place.bucket").orderBy(
        "_place.extra", F.desc(key), F.xxhash64(*dict.fromkeys(columns.values())))
    following = {new: F.lead(old).over(order) for new, old in columns.items()}
    return placed.withColumns(following).filter(~F.col("_place.extra")).drop("_place")
