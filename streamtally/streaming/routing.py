"""Writing one stream to several outputs from a single read.

A micro-batch is split by a condition and each part is written to its own
Parquet folder, under a ``batch=<id>`` partition that a replayed micro-batch
overwrites, so every row lands exactly once even after a restart. Late-data
routing uses this: rows tagged ``is_late`` go to the labelled late output,
the others to the main output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.streaming.runner import start_query


def route_batches(routes: dict[str, tuple[Column, str]]):
    """A ``foreachBatch`` function writing each route's rows to its folder.

    ``routes`` maps a label to (condition, path). Rows may match several
    routes; a row matching none is not written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for label, (condition, path) in routes.items():
                (batch.where(condition).withColumn("route", F.lit(label))
                 .write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}"))
        finally:
            batch.unpersist()
    return write


def route_late_rows(tagged: DataFrame, *, on_time_path: str, late_path: str, checkpoint: str,
                    available_now: bool = True):
    """Send a late-tagged stream's rows to an on-time output and a late output.

    ``tagged`` carries ``is_late`` (see ``tag_late_stream``). Returns the
    started query.
    """
    routes = {"on_time": (~F.col("is_late"), on_time_path),
              "late": (F.col("is_late"), late_path)}
    return start_query(tagged, checkpoint=checkpoint, for_each_batch=route_batches(routes),
                       available_now=available_now)
