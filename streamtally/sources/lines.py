"""Text lines: file sources, a watched-folder stream and a text sink.

A file of lines is read in parallel splits, one record per line, with the
fixed one-column schema of Spark's text source. A stream of lines reads a
folder that new files land in; its checkpoint records which files were
read, so a restart reads each file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])


def line_file_source(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: ``line STRING``.

    Lines end at ``\\n``, which is not kept; other characters, a carriage
    return included, stay part of the line.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .withColumnRenamed("value", "line"))


def line_stream_source(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files as they appear in ``folder``, as a stream of ``line STRING``."""
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .schema(T.StructType([T.StructField("value", T.StringType(), True)])))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumnRenamed("value", "line")


def socket_line_source(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket, for trying a job by hand; not fault tolerant."""
    return (spark.readStream.format("socket").option("host", host)
            .option("port", port).load().withColumnRenamed("value", "line"))


def text_sink(df: DataFrame, path: str, column: str = "line",
              files: int | None = None, mode: str = "errorifexists") -> None:
    """Write one UTF-8 line per row of ``column``, each ended by a newline.

    ``files`` sets the number of output files; by default each partition
    writes its own file, so the write stays parallel.
    """
    out = df.select(df[column].alias("value"))
    if files:
        out = out.repartition(files)
    out.write.mode(mode).option("lineSep", "\n").text(path)
