"""Bounded typed input: one Parquet table per name below a data folder.

Tables are read with their stored schema; selecting the needed columns right
away lets Parquet read only those column chunks, and filters written after
the read are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """The table ``name`` of ``data_dir``, optionally only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def table_stream(spark: SparkSession, path: str, schema: T.StructType | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files read as a stream with an explicit schema.

    Used with ``trigger(availableNow=True)`` this replays bounded input as a
    stream, which is how the streaming forms are checked against the batch
    forms.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``data_dir`` read as a stream, with its stored schema.

    The table may be one file or a folder of files. Files that land in a folder
    later are read by the next trigger.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    # A stream takes a single file only through a pattern; this one matches just the path.
    return table_stream(spark, f"{path[:-1]}[{path[-1]}]", schema, max_files_per_trigger)
