"""Ordered running aggregates per key that stay parallel when one key is hot.

A running total per key in arrival order is the heart of rolling sums, count
windows, watermarks, sessions and order enrichment. The direct form,
``sum(v).over(Window.partitionBy(key).orderBy(seq))``, sends every row of a
key to one task, so a key holding a third of the data becomes one task
holding a third of the data.

``ordered_scan`` cuts the arrival order into buckets of about
``rows_per_bucket`` rows over all keys together, at quantiles of the arrival
column, so a (key, bucket) group is no larger than a bucket, however skewed
the keys and uneven the arrival numbers are:

1. One shuffle on (key, bucket); a window inside each group gives the local
   running aggregate, and an aggregate by the same columns the group's total.
2. The totals table has one row per (key, bucket). A window over it per key
   gives the carry-in, the aggregate of all earlier buckets. It is small: its
   size is the number of buckets per key, not the number of rows.
3. Joining the carry back on (key, bucket) and combining it with the local
   value gives the exact running aggregate. A key's first bucket carries
   nothing and is left out of the table, so keys that fit in one bucket add
   nothing to it. Adaptive execution broadcasts the carry table when its
   measured size is small and shuffles it otherwise.

Small inputs have one bucket and take the same plan. The bucket size is the
``rows_per_bucket`` argument, else the session setting
``streamtally.scan.rowsPerBucket``, else a million rows.

Keys may be null; a null key is a key of its own. The aggregate must be
associative (sum, count, max, min), which is what lets buckets combine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ROWS_PER_BUCKET = 1_000_000
MAX_RANGES = 512

_LOCAL = {
    "sum": F.sum,
    "count": F.count,
    "max": F.max,
    "min": F.min,
}
# How bucket results combine: counts add up like sums.
_COMBINE = {"sum": "sum", "count": "sum", "max": "max", "min": "min"}


def _default_for(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    raise TypeError(f"unsupported key type {dtype.simpleString()}")


def null_safe_keys(df: DataFrame, keys: Sequence[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """Add non-null surrogate columns so that null keys group and join as one key.

    Each key becomes (is_null, value_or_default). Plain equality on the pair
    matches null-safe equality on the key, and, unlike ``<=>``, keeps the
    partitioning of a shuffle reusable by a later join on the same columns.
    """
    names: list[str] = []
    fields = {f.name: f for f in df.schema.fields}
    for i, key in enumerate(keys):
        dtype = fields[key].dataType
        null_name, value_name = f"{prefix}kn{i}", f"{prefix}kv{i}"
        df = df.withColumns({
            null_name: F.col(key).isNull(),
            value_name: F.coalesce(F.col(key), _default_for(dtype)),
        })
        names += [null_name, value_name]
    return df, names


ROWS_PER_BUCKET_SETTING = "streamtally.scan.rowsPerBucket"


def rows_per_bucket_of(df: DataFrame, rows_per_bucket: int | None = None) -> int:
    """The bucket size: the argument, else the session setting, else the default."""
    if rows_per_bucket:
        return int(rows_per_bucket)
    setting = df.sparkSession.conf.get(ROWS_PER_BUCKET_SETTING, None)
    return int(setting) if setting else DEFAULT_ROWS_PER_BUCKET


@dataclass(frozen=True)
class Layout:
    """Where an integer column is cut: at ``bounds``, and each range into ``steps`` equal parts."""

    bounds: tuple[int, ...] = ()
    steps: int = 1

    @property
    def buckets(self) -> int:
        """How many buckets there are; their numbers start at 0."""
        return (len(self.bounds) - 1) * self.steps if len(self.bounds) > 1 else 1


def scan_layout(df: DataFrame, spread: str, rows_per_bucket: int | None = None,
                min_buckets: int = 1) -> Layout:
    """A layout that cuts ``spread`` into buckets of about ``rows_per_bucket`` rows.

    One small aggregate over a single column finds its quantiles, so a
    far-off value does not gather the other rows in one bucket. Beyond
    ``MAX_RANGES`` buckets each quantile range is cut into equal steps. With
    ``min_buckets`` there are at least about that many; a scan without keys
    uses this so that its row window is spread over tasks. The layout only
    shapes the plan; results are exact for any layout.
    """
    size = rows_per_bucket_of(df, rows_per_bucket)
    at = [i / MAX_RANGES for i in range(MAX_RANGES + 1)]
    stats = df.agg(F.count(spread).alias("n"), F.percentile_approx(spread, at, 10_000).alias("at")).first()
    if stats is None or not stats["at"]:
        return Layout()
    buckets = max(min_buckets, -(-stats["n"] // size))
    ranges = min(buckets, MAX_RANGES)
    bounds = sorted({int(stats["at"][i * MAX_RANGES // ranges]) for i in range(ranges + 1)})
    return Layout(tuple(bounds), -(-buckets // MAX_RANGES))


def _range_of(value: Column, bounds: Sequence[int], first: int = 0) -> Column:
    # Halving keeps the number of comparisons for a row at the logarithm of the bounds.
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return F.when(value < F.lit(bounds[mid]), _range_of(value, bounds[:mid], first)).otherwise(
        _range_of(value, bounds[mid + 1:], first + mid + 1))


def bucket_of(spread: Column | str, layout: Layout) -> Column:
    """The bucket number of ``spread`` under a layout; it never falls as the value rises."""
    value = F.col(spread) if isinstance(spread, str) else spread
    place = _range_of(value, layout.bounds[1:-1]).cast("long")
    if layout.steps == 1 or len(layout.bounds) < 2:
        return place
    edges = F.array(*[F.lit(b).cast("double") for b in layout.bounds])
    low, high = F.get(edges, place.cast("int")), F.get(edges, place.cast("int") + 1)
    step = F.floor((value.cast("double") - low) / (high - low) * layout.steps)
    return place * layout.steps + F.greatest(F.lit(0), F.least(F.lit(layout.steps - 1), step))


def ordered_scans(df: DataFrame, *, keys: Sequence[str], order_by: Sequence[str],
                  scans: dict[str, tuple[Column | str, str, bool]],
                  spread: str | None = None,
                  rows_per_bucket: int | None = None,
                  bucketing: Layout | None = None) -> DataFrame:
    """Add several running aggregates over the same key and order in one pass.

    ``scans`` maps each output name to ``(value, how, inclusive)``: ``how`` of
    ``value`` over the key's rows before this one, and this one too when
    ``inclusive``. With ``inclusive=False`` the first row of a key gets null
    (0 for counts). ``order_by`` must order a key's rows uniquely. ``spread``
    names an integer column of ``order_by`` that rises with arrival and cuts
    the buckets; the columns before it in ``order_by`` stay part of the
    bucket (for example a topic partition before its offsets). ``bucketing``
    may pass a layout from :func:`scan_layout` to share it between scans.
    """
    for _, how, _ in scans.values():
        if how not in _LOCAL:
            raise ValueError(f"how must be one of {sorted(_LOCAL)}")
    order_by = list(order_by)
    spread = spread or order_by[0]
    lead = order_by[: order_by.index(spread)]
    if bucketing is None:
        spread_over = 1 if keys else int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        bucketing = scan_layout(df, spread, rows_per_bucket, min_buckets=spread_over)
    layout = bucketing

    base, kcols = null_safe_keys(df, keys, "__s_")
    names = list(scans)
    values = {f"__s_v{i}": (F.col(v) if isinstance(v, str) else v)
              for i, (v, _, _) in enumerate(scans.values())}
    base = base.withColumns({**values, "__s_b": bucket_of(spread, layout)})
    group = kcols + lead + ["__s_b"]
    ordered_w = Window.partitionBy(*group).orderBy(*order_by)
    local_cols = {}
    for i, name in enumerate(names):
        _, how, inclusive = scans[name]
        upper = Window.currentRow if inclusive else -1
        frame = ordered_w.rowsBetween(Window.unboundedPreceding, upper)
        local_cols[f"__s_l{i}"] = _LOCAL[how](f"__s_v{i}").over(frame)
    local = base.withColumns(local_cols)
    totals = local.groupBy(*group).agg(
        *[_LOCAL[scans[n][1]](f"__s_v{i}").alias(f"__s_t{i}") for i, n in enumerate(names)])
    carry_w = (Window.partitionBy(*kcols).orderBy(*lead, "__s_b")
               .rowsBetween(Window.unboundedPreceding, -1))
    # A key's first bucket has nothing to carry in; leaving those groups out keeps
    # the carry table to keys that span several buckets, and the left join gives
    # their rows a null carry.
    carry = totals.select(*group, *[
        _LOCAL[_COMBINE[scans[n][1]]](f"__s_t{i}").over(carry_w).alias(f"__s_c{i}")
        for i, n in enumerate(names)], F.count(F.lit(1)).over(carry_w).alias("__s_before")) \
        .where(F.col("__s_before") > 0).drop("__s_before")

    joined = local.join(carry, on=group, how="left")
    results = {}
    for i, name in enumerate(names):
        how = scans[name][1]
        c, loc = F.col(f"__s_c{i}"), F.col(f"__s_l{i}")
        combine = _COMBINE[how]
        if combine == "sum":
            result = F.when(c.isNull(), loc).when(loc.isNull(), c).otherwise(c + loc)
        elif combine == "max":
            result = F.greatest(c, loc)
        else:
            result = F.least(c, loc)
        if how == "count":
            result = F.coalesce(result, F.lit(0)).cast("long")
        results[name] = result
    helper = [n for n in joined.columns if n.startswith("__s_")]
    return joined.withColumns(results).drop(*helper)


def ordered_scan(df: DataFrame, *, keys: Sequence[str], order_by: Sequence[str],
                 value: Column | str, how: str = "sum", out: str = "scan",
                 inclusive: bool = True, spread: str | None = None,
                 rows_per_bucket: int | None = None,
                 bucketing: Layout | None = None) -> DataFrame:
    """Add ``out``: ``how`` of ``value`` over the key's rows up to this one.

    The single-aggregate form of :func:`ordered_scans`.
    """
    return ordered_scans(df, keys=keys, order_by=order_by, scans={out: (value, how, inclusive)},
                         spread=spread, rows_per_bucket=rows_per_bucket, bucketing=bucketing)


def row_number_in_key(df: DataFrame, *, keys: Sequence[str], order_by: Sequence[str],
                      out: str = "rn", spread: str | None = None,
                      rows_per_bucket: int | None = None) -> DataFrame:
    """1-based position of each row within its key, in ``order_by`` order."""
    return ordered_scan(df, keys=keys, order_by=order_by, value=F.lit(1), how="count",
                        out=out, spread=spread, rows_per_bucket=rows_per_bucket)
