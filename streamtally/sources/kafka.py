"""Message-topic source: options, the reader, and decoding of records.

Building the options and decoding the records are kept apart from
``load()``, so both can be used and checked without a broker. The Kafka
connector must be on the classpath to start a reader; Spark then records
consumed offsets in the query checkpoint and resumes from there, so no
consumer group is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a decoded record, as the jobs use them.
DECODED_COLUMNS = ("kafka_partition", "kafka_offset", "record_key", "value", "record_ts")


def kafka_options(brokers: str, topic: str, starting_offsets: str = "earliest",
                  min_partitions: int | None = None,
                  max_offsets_per_trigger: int | None = None,
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options that subscribe to one ``topic`` on ``brokers``.

    ``starting_offsets`` applies to a fresh query only; a restarted query
    continues from the offsets in its checkpoint. ``max_offsets_per_trigger``
    bounds a micro-batch, which bounds the rows of a hot key per batch.
    """
    if not brokers or not topic:
        raise ValueError("brokers and topic are required")
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra or {})
    return opts


def kafka_source(spark: SparkSession, options: dict[str, str], streaming: bool = True) -> DataFrame:
    """The raw records of a topic: key, value (binary), topic, partition, offset, timestamp."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**options).load()


def decode_records(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Records with key and value decoded as UTF-8 text, position and time kept.

    Output: kafka_partition, kafka_offset, record_key, value, record_ts. A
    null value (a tombstone) stays null; nothing is dropped or merged.
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return records.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("record_ts"))
