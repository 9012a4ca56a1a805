"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.session import checkpoint_root


def reliable(df: DataFrame) -> DataFrame:
    """The rows written once to the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def connected_components(links: DataFrame, a: str, b: str, node: str = "node",
                         component: str = "component") -> DataFrame:
    """The smallest node that each linked node can reach, itself included.

    Returns one row for each node of a link with two ends. Links with equal or
    null ends, and repeated links, change nothing. Each round points a node's
    larger neighbours, then its smaller ones, at the smallest of them, until
    every node points at its component's smallest. The number of rounds grows
    with the logarithm of the number of nodes. No node's links are gathered in
    one place, so one node may be linked to a large share of all others.
    """
    pairs = reliable(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                     .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct())
    state = None
    while True:
        found = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return pairs.select(F.col("high").alias(node), F.col("low").alias(component)).unionByName(
                pairs.select(F.col("low").alias(node), F.col("low").alias(component)).distinct())
        state = found
        # Larger neighbours of a node go to the smallest among the node and its neighbours.
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("at")).agg(F.least(F.min("low"), F.first("high")).alias("least"))
        pairs = (both.filter(F.col("low") > F.col("high")).join(least, F.col("high") == F.col("at"))
                 .select(F.col("low").alias("high"), F.col("least").alias("low"))).distinct()
        # Smaller neighbours, and the node itself, go to the smallest of them.
        least = pairs.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("least"))
        moved = pairs.join(least, F.col("high") == F.col("at")).select(
            F.explode(F.array(F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
                              F.struct(F.col("high").alias("high"), F.col("least").alias("low")))).alias("pair"))
        pairs = reliable(moved.select("pair.*").filter(F.col("high") != F.col("low")).distinct())
