"""Word counts over a message topic whose records were landed as a table.

``topic_records`` holds decoded records of two topics with their partition,
offset, key and producer time. The jobs read the word topic, split each
value on commas and count words, as totals or as running totals per token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import COMMA
from streamtally.operators.counting import word_count
from streamtally.operators.scan import row_number_in_key
from streamtally.operators.tokenize import tokenize
from streamtally.session import use_utc
from streamtally.sources.tables import read_table

WORD_TOPIC = "wordstream"


def topic_tokens(spark: SparkSession, data_dir: str, topic: str = WORD_TOPIC) -> DataFrame:
    """Tokens of one topic's values: kafka_partition, kafka_offset, pos, word.

    A null value (tombstone) gives no token; retried records count again.
    """
    use_utc(spark)
    records = (read_table(spark, data_dir, "topic_records",
                          ["topic", "kafka_partition", "kafka_offset", "record_value"])
               .where(F.col("topic") == topic))
    return tokenize(records, "record_value", COMMA, keep=["kafka_partition", "kafka_offset"])


def kafka_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final total per word over all records of the word topic: word, total."""
    return word_count(topic_tokens(spark, data_dir), out="total")


def kafka_word_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token with its word's running total, rendered as '(word,total)'.

    Tokens are taken in (partition, offset, position) order, so within one
    partition a word's totals rise with its offsets, and over all
    partitions they run 1..n.
    """
    tokens = topic_tokens(spark, data_dir)
    totals = row_number_in_key(tokens, keys=["word"],
                               order_by=["kafka_partition", "kafka_offset", "pos"],
                               out="total", spread="kafka_offset")
    rendered = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("total").cast("string"),
                        F.lit(")"))
    return totals.select("kafka_partition", "kafka_offset", "pos", "word", "total",
                         rendered.alias("rendered"))


_TOKENS = """src AS (
  SELECT kafka_partition, kafka_offset, record_value AS line,
         regexp_replace(record_value, ',+$', '') AS rest
  FROM topic_records WHERE topic = 'wordstream' AND record_value IS NOT NULL),
parts AS (SELECT kafka_partition, kafka_offset,
                 CASE WHEN line = '' THEN [''] WHEN rest = '' THEN []::VARCHAR[]
                      ELSE string_split(rest, ',') END AS f FROM src),
tokens AS (SELECT kafka_partition, kafka_offset, CAST(unnest(range(len(f))) AS INTEGER) AS pos,
                  unnest(f) AS word FROM parts)"""

KAFKA_WORD_TOTALS_SQL = f"""WITH {_TOKENS}
SELECT word, count(*) AS total FROM tokens GROUP BY word"""

KAFKA_WORD_RUNNING_TOTALS_SQL = f"""WITH {_TOKENS},
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY kafka_partition, kafka_offset, pos)
               AS total FROM tokens)
SELECT kafka_partition, kafka_offset, pos, word, total,
       '(' || word || ',' || total || ')' AS rendered FROM r"""
