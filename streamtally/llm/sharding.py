"""Shards by rendezvous hashing: every record goes to the shard that scores highest for its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.numbering import number_within, plain_text

LENGTH_PREFIX_BYTES = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of ``key`` among ``len(weights)`` shards, as an int from 0.

    Each shard draws an exponential arrival time from a hash of key and shard
    number, at a rate equal to its weight, and the earliest wins. A shard's
    share of the keys is its share of the total weight. A shard's draw depends
    on nothing but the key and its own number and weight, so one more shard
    takes records only into itself. A null key counts as one fixed key.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            uniform = (bits.cast("double") + 0.5) / float(1 << 53)
            draws.append(F.struct((-F.log(uniform) / float(weight)).alias("arrival"),
                                  F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def shard_records(df: DataFrame, key: str, text: str, weights: Sequence[float],
                  extra_weight: float = 1.0) -> DataFrame:
    """One row per record: its shard, its place there, and its shard after growth.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus a length prefix of 8
    bytes), ``text_crc32``, ``shard``, ``slot`` (gapless from 0 within the
    shard) and ``grown_shard``, the shard once one more of ``extra_weight``
    joins. A null text has no bytes. Repeated rows stay, each with its own slot;
    an empty table gives an empty table. Other columns are ignored.
    """
    body = plain_text(text)
    rows = df.select(
        F.col(key),
        (F.octet_length(body) + LENGTH_PREFIX_BYTES).cast("long").alias("size"),
        F.crc32(body.cast("binary")).cast("long").alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), [*weights, extra_weight]).alias("grown_shard"))
    return number_within(rows, "shard", key, "slot").select(
        key, "size", "text_crc32", "shard", "slot", "grown_shard")
