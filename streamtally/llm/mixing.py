"""Interleaves sources so that every stretch of the mix holds them in their target shares.

A source's documents form blocks, and each slot of the mix takes one block. A
source with the weight share w may start its block i at slot floor(i / w) and
must have placed it by slot ceil((i + 1) / w). Filling each slot with the open
block whose deadline comes first meets all deadlines, which keeps every source
within one block of its share at every slot, however long the mix is.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.numbering import number_within

BLOCK_DOCUMENTS = 8
BROADCAST_BLOCKS = 4_000_000

# Shares are whole numbers of about this sum, so starts and deadlines are exact.
_WHOLE = 1 << 60
_CHUNK = 1_000


def block_slots(weights: Mapping[str | None, float], blocks: Mapping[str | None, int]) -> dict[str | None, np.ndarray]:
    """The slot of each of a source's ``blocks``, earliest deadline first.

    A source that has ended takes no more slots. Time grows with the number of
    blocks, a few microseconds each.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    names = sorted(weights, key=lambda name: (name is None, str(name)))
    total = sum(weights.values())
    shares = [max(1, round(weights[name] / total * _WHOLE)) for name in names]
    whole = sum(shares)
    slots = [np.empty(blocks.get(name, 0), np.int64) for name in names]
    placed = [0] * len(names)
    waiting = [(0, i) for i in range(len(names)) if len(slots[i])]
    heapify(waiting)
    ready: list[tuple[int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            i = heappop(waiting)[1]
            heappush(ready, (-(-(placed[i] + 1) * whole // shares[i]), i))
        i = heappop(ready)[1]
        slots[i][placed[i]] = slot
        placed[i] += 1
        if placed[i] < len(slots[i]):
            heappush(waiting, (placed[i] * whole // shares[i], i))
        slot += 1
    return dict(zip(names, slots))


def smoothed_weights(df: DataFrame, source: str, power: float = 0.5,
                     named: int | None = None) -> dict[str | None, float]:
    """Weights in proportion to each source's number of documents to the given power.

    Below 1, the power lifts small sources. Every source gets a weight of its
    own, and documents without a source share the one under the key None. With
    ``named``, only so many of the largest sources get their own, and all others
    share the weight under None too.
    """
    counts = df.groupBy(source).count()
    top = counts.filter(F.col(source).isNotNull()).orderBy(F.desc("count"), source)
    top = (top if named is None else top.limit(named)).collect()
    weights: dict[str | None, float] = {row[0]: row[1] ** power for row in top}
    rest = (counts.agg(F.sum("count")).first()[0] or 0) - sum(row[1] for row in top)
    if rest or not weights:
        weights[None] = max(rest, 1) ** power
    return weights


def mix_sources(df: DataFrame, source: str, key: str, weights: Mapping[str | None, float],
                block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Every row once, with the place in the mix where training should read it.

    Adds ``block`` (number of the source's block), ``slot`` (the block's slot in
    the mix) and ``position`` (the document's place, rising with the slot).
    ``weights`` names the sources; the entry None stands for all others together
    and for rows without a source, and is needed if there are any. After t
    slots, a source with weight share w that still has blocks has filled between
    w*t - 1 and w*t + 1 of them. Once a source has ended, its share of the slots
    stays empty: positions then have gaps and the others keep their proportions. Documents of
    a source come in a fixed pseudo-random order of ``key``; rows with equal
    keys follow each other. An empty table gives an empty table.
    """
    spark = df.sparkSession
    names = spark.createDataFrame(pa.table({"_name": pa.array([n for n in weights if n is not None], pa.string())}))
    pooled = df.join(F.broadcast(names), F.col(source) == F.col("_name"), "left")
    counts = {row["_name"]: row["count"] for row in pooled.groupBy("_name").count().collect()}
    if counts.keys() - weights.keys():
        raise ValueError("rows of other sources need a weight under None")
    slots = block_slots(weights, {name: -(-count // block_documents) for name, count in counts.items()})
    chunks = [(name, i // _CHUNK, own[i:i + _CHUNK]) for name, own in slots.items() for i in range(0, len(own), _CHUNK)]
    plan = spark.createDataFrame(pa.table({
        "_pool": pa.array([c[0] for c in chunks], pa.string()), "_chunk": pa.array([c[1] for c in chunks], pa.int64()),
        "_slots": pa.array([c[2] for c in chunks], pa.list_(pa.int64()))}))
    if sum(map(len, slots.values())) <= BROADCAST_BLOCKS:  # 32 MB; beyond that the rows move to their slots
        plan = F.broadcast(plan)
    block = F.floor(F.col("_number") / block_documents)
    return (number_within(pooled, "_name", key, "_number").withColumn("block", block)
            .join(plan, F.col("_name").eqNullSafe(F.col("_pool"))
                  & (F.floor(F.col("block") / _CHUNK) == F.col("_chunk")), "left")
            .withColumn("slot", F.element_at("_slots", (F.col("block") % _CHUNK + 1).cast("int")))
            .withColumn("position", F.col("slot") * block_documents + F.col("_number") % block_documents)
            .drop("_name", "_number", "_pool", "_chunk", "_slots"))
