"""A watermark over the partitions of a topic: the slowest partition that still speaks holds it back.

Each partition has the greatest event time of its own records. The least of these
over the active partitions is the topic's low mark, and the greatest low mark so far,
less a delay, is the watermark. A partition without a record for ``idle_ms`` is not
active, so it holds nothing up.

The arrival order is cut into buckets. What each partition brought before a bucket is
worked out from one row per bucket and partition, so every bucket is then scanned by
a task of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.parse import bounded_millis
from streamtally.operators.scan import bucket_of, ordered_scan, rows_per_bucket_of, scan_layout

#: Greater than any event time, for partitions that do not count.
NOBODY = np.iinfo(np.int64).max
#: A bucket is scanned in Python as a whole, so this bounds the memory of a task.
SCAN_ROWS_PER_BUCKET = 50_000


def low_marks(part: np.ndarray, event_ms: np.ndarray, read_ms: np.ndarray, idle_ms: int) -> np.ndarray:
    """For rows in arrival order, the least of the active partitions' greatest event times before each row.

    ``part`` numbers the partitions from 0. Where no partition is active the mark is ``NOBODY``.
    """
    low = np.full(len(part), NOBODY)
    for p in range(part.max(initial=-1) + 1):
        at = np.flatnonzero(part == p)
        # How many of the partition's rows came before each row: their running maxima are looked up by it.
        before = np.searchsorted(at, np.arange(len(part)))
        seen = before > 0
        last = before[seen] - 1
        active = np.maximum.accumulate(read_ms[at])[last] >= read_ms[seen] - idle_ms
        low[seen] = np.where(active, np.minimum(low[seen], np.maximum.accumulate(event_ms[at])[last]), low[seen])
    return low


def latest_of_partitions(df: DataFrame, partition: Sequence[str], event_ms: str, read_ms: str) -> DataFrame:
    """The greatest event time and reading time of each partition."""
    return df.groupBy(*partition).agg(F.max(bounded_millis(event_ms)).alias(event_ms), F.max(read_ms).alias(read_ms))


def with_partition_watermark(df: DataFrame, *, partition: Sequence[str], seq: str, event_ms: str, read_ms: str,
                             delay_ms: int, idle_ms: int, before: DataFrame | None = None,
                             seen_ms: int | None = None) -> DataFrame:
    """Add ``low_ms``, the greatest low mark up to each row, and ``watermark_ms``, that mark less ``delay_ms``.

    ``before`` (see :func:`latest_of_partitions`) and ``seen_ms`` (the greatest ``low_ms``)
    take up earlier input. Both columns are null while no partition has been active.
    ``seq`` must be unique; times must not be null, and null partition columns are values of their own.
    """
    layout = scan_layout(df, seq, min(rows_per_bucket_of(df), SCAN_ROWS_PER_BUCKET))
    names = [*partition, event_ms, read_ms]
    rows = df.withColumns({"_bucket": bucket_of(seq, layout), event_ms: bounded_millis(event_ms)})
    latest = rows.groupBy("_bucket", *partition).agg(F.max(event_ms).alias(event_ms), F.max(read_ms).alias(read_ms))
    if before is not None:
        latest = latest.unionByName(before.select(F.lit(-1).cast("long").alias("_bucket"), *names))
    # What a partition has brought holds for the buckets after it, up to the next one in which it speaks.
    over = Window.partitionBy(*partition).orderBy("_bucket")
    until = F.coalesce(F.lead("_bucket").over(over), F.lit(layout.buckets - 1).cast("long"))
    so_far = [F.max(c).over(over.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in (event_ms, read_ms)]
    carried = latest.select(*partition, *so_far, (F.col("_bucket") + 1).alias("_from"), until.alias("_to")).where(
        "_from <= _to").select(*names, F.explode(F.sequence("_from", "_to")).alias("_bucket"),
                               F.lit(0).cast("long").alias("_seq"), F.lit(False).alias("_own"))

    def scan(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["_own", "_seq"])  # what was carried in comes first
        part = found.groupby(list(partition), dropna=False, sort=False).ngroup().to_numpy()
        own = found["_own"].to_numpy()
        low = low_marks(part, found[event_ms].to_numpy(), found[read_ms].to_numpy(), idle_ms)[own]
        return pd.DataFrame({"_seq": found["_seq"].to_numpy()[own], "_low": low})

    marks = (rows.select(*names, "_bucket", F.col(seq).cast("long").alias("_seq"), F.lit(True).alias("_own"))
             .unionByName(carried).groupBy("_bucket").applyInPandas(scan, "_seq long, _low long")
             .withColumn("_low", F.when(F.col("_low") != int(NOBODY), F.col("_low"))))
    marks = ordered_scan(marks, keys=[], order_by=["_seq"], value="_low", how="max", out="low_ms", bucketing=layout)
    low = F.greatest("low_ms", F.lit(seen_ms).cast("long"))
    return (df.join(marks.select("_seq", "low_ms"), F.col(seq) == F.col("_seq")).drop("_seq")
            .withColumn("low_ms", low).withColumn("watermark_ms", F.col("low_ms") - delay_ms))
