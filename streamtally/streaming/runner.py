"""Starting streaming queries with a checkpoint and running them to the end of input.

Every query gets a checkpoint folder; restarting a query with the same
folder resumes from the offsets and state it recorded, so no input is lost
or read twice. ``availableNow`` reads everything that is there, in as many
micro-batches as the source limits allow, and then stops.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_query(df: DataFrame, *, checkpoint: str, output_mode: str = "append",
                sink: str | None = None, path: str | None = None,
                for_each_batch: Callable[[DataFrame, int], None] | None = None,
                available_now: bool = True, processing_time: str | None = None,
                query_name: str | None = None) -> StreamingQuery:
    """Start ``df`` writing to a file sink at ``path`` or through ``for_each_batch``."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if for_each_batch is not None:
        writer = writer.foreachBatch(for_each_batch)
    elif sink:
        writer = writer.format(sink)
        if path:
            writer = writer.option("path", path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(df: DataFrame, **kwargs) -> None:
    """Start the query with ``availableNow`` and wait until it has read all input."""
    query = start_query(df, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_until_idle(df: DataFrame, *, seconds: float = 120, **kwargs) -> None:
    """Run the query with a processing-time trigger until its input is read and its state is empty.

    For queries that emit when a key has been silent. A restarted query first
    repeats the micro-batch that its stop cut short, before it looks for new input,
    so one micro-batch without rows is not taken for the end. Raises TimeoutError if
    state is left after ``seconds`` without a finished micro-batch of input.
    """
    query = start_query(df, processing_time="500 milliseconds", **kwargs)
    try:
        busy, empty = time.monotonic(), set()
        while query.isActive:
            progress = query.lastProgress
            if progress:
                state = [op["numRowsTotal"] for op in progress["stateOperators"]]
                if progress["numInputRows"]:
                    busy, empty = time.monotonic(), set()
                elif not sum(state):
                    empty.add(progress["batchId"])
                    if not state or len(empty) > 1:  # no micro-batch to run at all, or a second empty one
                        break
            if time.monotonic() - busy > seconds:
                raise TimeoutError("the query still holds state")
            time.sleep(0.2)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
