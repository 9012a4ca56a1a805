"""Result sinks: typed result tables, and the buffered sink's groups in batch form.

Results stay typed until they reach a sink; a Parquet table keeps them
columnar. The buffered sink writes records in groups of exactly a
threshold per shard; its batch form numbers each shard's records with the
skew-safe scan and groups them by (shard, group number), so a group holds
exactly ``threshold`` records and collecting it is bounded. The streaming
form with recoverable state is ``streamtally.streaming.keyed_state.
buffered_sink_stream``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import bracket_list
from streamtally.operators.scan import row_number_in_key


def result_sink(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> None:
    """Write a batch result as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def buffer_groups(df: DataFrame, *, shard: str, order_by: Sequence[str], seq: str,
                  item: Column, threshold: int) -> DataFrame:
    """Every shard's records cut into consecutive groups of ``threshold``.

    Output: shard, group_no (1-based), n (records in the group), first_seq,
    last_seq and records ('[a, b, c]' of ``item`` in order). Only a shard's
    last group can have ``n < threshold``: that is the pending group.
    """
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    numbered = row_number_in_key(df.withColumn("__item", item), keys=[shard],
                                 order_by=order_by, out="__rn")
    grouped = (numbered.withColumn("group_no", F.floor((F.col("__rn") - 1) / threshold)
                                   .cast("long") + 1)
               .groupBy(shard, "group_no")
               .agg(F.count(F.lit(1)).alias("n"), F.min(seq).alias("first_seq"),
                    F.max(seq).alias("last_seq"),
                    F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order_by],
                                                         F.col("__item").alias("t"))))
                    .alias("__items")))
    return grouped.withColumn("records", bracket_list(F.transform("__items", lambda s: s["t"]))) \
        .drop("__items")


def written_groups(groups: DataFrame, threshold: int) -> DataFrame:
    """The groups the sink writes: those holding exactly ``threshold`` records."""
    return groups.where(F.col("n") == threshold).drop("n")


def pending_groups(groups: DataFrame, threshold: int) -> DataFrame:
    """Each shard's unfinished group, the records the sink still holds."""
    return groups.where(F.col("n") < threshold)
