"""The integers 1, 2, 3, ... as a bounded table or as a stream.

A bounded sequence is ``spark.range``, split over as many partitions as the
cluster offers. The streaming form is the ``rate`` source, which counts
from 0, shifted to start at 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence_source(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """``value BIGINT`` from 1 to ``n``."""
    return spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "value")


def sequence_stream(spark: SparkSession, rows_per_second: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """An unbounded stream of ``value BIGINT`` 1, 2, 3, ... with its ``timestamp``."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    return reader.load().select((F.col("value") + 1).alias("value"), "timestamp")
