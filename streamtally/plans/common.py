"""Shared inputs of the jobs: the line channels and their tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import COMMA, TAB
from streamtally.operators.tokenize import tokenize, tokenize_words
from streamtally.session import use_utc
from streamtally.sources.tables import read_table

COMMA_CHANNELS = ("comma-1", "comma-2")
TAB_CHANNELS = ("tab-1",)
PROSE_CHANNELS = ("prose-1",)


def socket_lines(spark: SparkSession, data_dir: str, channels) -> DataFrame:
    """Lines of the given socket channels: line_id, received_at, line."""
    use_utc(spark)
    return (read_table(spark, data_dir, "socket_lines",
                       ["line_id", "channel", "received_at", "line"])
            .where(F.col("channel").isin(*channels))
            .drop("channel"))


def comma_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the comma channels: line_id, received_at, pos, word."""
    return tokenize(socket_lines(spark, data_dir, COMMA_CHANNELS), "line", COMMA,
                    keep=["line_id", "received_at"])


def tab_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the tab channel: line_id, received_at, pos, word."""
    return tokenize(socket_lines(spark, data_dir, TAB_CHANNELS), "line", TAB,
                    keep=["line_id", "received_at"])


def prose_tokens(spark: SparkSession, data_dir: str, drop_empty: bool = False) -> DataFrame:
    """Tokens of the free-text channel, split on runs of non-word characters."""
    return tokenize_words(socket_lines(spark, data_dir, PROSE_CHANNELS), "line",
                          keep=["line_id", "received_at"], drop_empty=drop_empty)


# DuckDB building blocks for the reference SQL of the text jobs: the same
# trailing-empty split rule written with DuckDB functions.
COMMA_TOKENS_CTE = """
comma_src AS (
  SELECT line_id, received_at, line, regexp_replace(line, ',+$', '') AS rest
  FROM socket_lines WHERE channel IN ('comma-1', 'comma-2')),
comma_parts AS (
  SELECT line_id, received_at,
         CASE WHEN line = '' THEN ['']
              WHEN rest = '' THEN []::VARCHAR[]
              ELSE string_split(rest, ',') END AS f
  FROM comma_src),
tokens AS (
  SELECT line_id, received_at, epoch_us(received_at) AS t_us,
         CAST(unnest(range(len(f))) AS INTEGER) AS pos, unnest(f) AS word
  FROM comma_parts)
"""
