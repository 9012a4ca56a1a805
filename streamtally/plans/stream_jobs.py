"""Streaming jobs over the socket lines, run to the end of the available input.

The table is replayed as a stream (``read_table_stream``), so the same code
runs against a folder that keeps receiving files. Checkpoints and result
tables go below the session's checkpoint folder unless paths are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import COMMA, TAB
from streamtally.operators.counting import word_count
from streamtally.operators.tokenize import tokenize
from streamtally.operators.windows import merge_sessions
from streamtally.plans.common import COMMA_CHANNELS, TAB_CHANNELS
from streamtally.session import scratch_path, use_utc
from streamtally.sources.kafka import decode_records, kafka_options, kafka_source
from streamtally.sources.tables import read_table_stream
from streamtally.operators.ingest import (
    parse_order_details,
    parse_order_items,
    quarantine,
    valid_rows,
)
from streamtally.streaming.keyed_state import (
    buffered_sink_stream,
    count_window_avg_stream,
    enrich_orders_stream,
    idle_session_stream,
    order_events,
    running_aggregate_stream,
)
from streamtally.streaming.runner import run_to_end, run_until_idle, start_query
from streamtally.streaming.tables import UpsertTable
from streamtally.streaming.windows import window_totals_stream

DISORDER = "1 hour"


def comma_token_stream(spark: SparkSession, data_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Tokens of the comma channels as a stream: line_id, received_at, pos, word."""
    use_utc(spark)
    lines = (read_table_stream(spark, data_dir, "socket_lines", max_files_per_trigger)
             .where(F.col("channel").isin(*COMMA_CHANNELS)))
    return tokenize(lines, "line", COMMA, keep=["line_id", "received_at"])


def word_totals_upsert_table(spark: SparkSession, data_dir: str, table_path: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Streaming word totals merged into a result table after every micro-batch.

    The running aggregation emits changed totals per micro-batch (update
    mode) and each batch is merged into the table by word; a replayed batch
    id is ignored. Returns the table's current version: word, total.
    """
    table_path = table_path or scratch_path(spark, "word-totals")
    checkpoint = checkpoint or table_path + "-ckpt"
    table = UpsertTable(spark, table_path, ["word"])
    totals = word_count(comma_token_stream(spark, data_dir), out="total")
    run_to_end(totals, checkpoint=checkpoint, output_mode="update",
               for_each_batch=table.for_each_batch())
    current = table.current()
    if current is None:
        return spark.createDataFrame([], "word string, total long")
    return current.select("word", "total")


def session_idle_close(spark: SparkSession, data_dir: str, path: str | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bursts of each comma-channel word, closed after 5 seconds without another of them.

    Open sessions live in checkpointed state, and every closed one is written to the
    result table. A word's later rows may continue a session that was closed, after
    a stop or between slow micro-batches, so touching sessions are joined when the
    table is read. Runs until all sessions are closed and returns word,
    session_start, session_end, total. Called again with the same ``path`` and
    ``checkpoint``, it reads only what is new.
    """
    path = path or scratch_path(spark, "word-sessions")
    sessions = idle_session_stream(comma_token_stream(spark, data_dir, max_files_per_trigger), key="word",
                                   time="received_at", gap_seconds=5)
    run_until_idle(sessions, checkpoint=checkpoint or path + "-ckpt", sink="parquet", path=path)
    return merge_sessions(spark.read.schema(sessions.schema).parquet(path), keys=["word"])


def topic_word_totals_stream(records: DataFrame, topic: str, table: UpsertTable,
                             checkpoint: str, available_now: bool = True):
    """Word totals over a topic's records, kept current in an upsert table.

    ``records`` is the topic reader's stream (binary key and value); values
    are decoded, split on commas and counted per word, and every
    micro-batch's changed totals are merged into ``table``. The checkpoint
    holds the consumed offsets, so a restarted query resumes after the last
    merged batch. Returns the started query.
    """
    decoded = decode_records(records, topic)
    tokens = tokenize(decoded.where(F.col("value").isNotNull()), "value", COMMA,
                      keep=["kafka_partition", "kafka_offset"])
    totals = word_count(tokens, out="total")
    return start_query(totals, checkpoint=checkpoint, output_mode="update",
                       for_each_batch=table.for_each_batch(), available_now=available_now)


def topic_word_running_totals_stream(records: DataFrame, topic: str, path: str,
                                     checkpoint: str, available_now: bool = True,
                                     as_text: bool = False):
    """Each token of a topic with its word's running total, rendered '(word,total)'.

    Within a micro-batch a word's tokens are taken in (partition, offset,
    position) order; the running total per word lives in checkpointed state.
    Writes Parquet rows, or with ``as_text`` one text line per update (the
    rendered value). Returns the started query.
    """
    decoded = decode_records(records, topic)
    tokens = tokenize(decoded.where(F.col("value").isNotNull()), "value", COMMA,
                      keep=["kafka_partition", "kafka_offset"])
    running = running_aggregate_stream(tokens, key="word",
                                       order_by=["kafka_partition", "kafka_offset", "pos"],
                                       value="word", how="count",
                                       keep=["kafka_partition", "kafka_offset", "pos"])
    rendered = running.withColumn("rendered", F.concat(
        F.lit("("), F.col("word"), F.lit(","), F.col("total").cast("string"), F.lit(")")))
    if as_text:
        return start_query(rendered.select("rendered"), checkpoint=checkpoint, sink="text",
                           path=path, available_now=available_now)
    return start_query(rendered, checkpoint=checkpoint, sink="parquet", path=path,
                       available_now=available_now)


def topic_job(spark: SparkSession, brokers: str, topic: str, table_path: str,
              checkpoint: str, starting_offsets: str = "earliest"):
    """Subscribe to ``topic`` on ``brokers`` and keep its word totals in ``table_path``."""
    records = kafka_source(spark, kafka_options(brokers, topic, starting_offsets))
    return topic_word_totals_stream(records, topic, UpsertTable(spark, table_path, ["word"]),
                                    checkpoint, available_now=False)


def order_enrichment_stream(spark: SparkSession, data_dir: str, *, pairs_path: str,
                            quarantine_path: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> list:
    """The order enrichment as a streaming job over the item and detail line tables.

    Both tables are read as streams with their stored schemas and parsed;
    invalid lines (with file name and raw text) go to ``quarantine_path``;
    valid lines meet in one keyed-state operator holding the item and
    detail slot per order id, and every pair goes to ``pairs_path``. Both
    queries keep their offsets and state under ``checkpoint``, so a restart
    loses and repeats no pair. Returns the two started queries.
    """
    def lines(name):
        return read_table_stream(spark, data_dir, name, max_files_per_trigger).select(
            "seq", "file_name", "line")

    items = parse_order_items(lines("item_lines"), "seq", keep=["file_name", "line"])
    details = parse_order_details(lines("detail_lines"), "seq", keep=["file_name", "line"])
    bad = (quarantine(items).select(F.lit("item").alias("side"), "seq", "file_name", "line", "error")
           .unionByName(quarantine(details).select(F.lit("detail").alias("side"), "seq",
                                                   "file_name", "line", "error")))
    events = order_events(valid_rows(items).drop("file_name", "line"),
                          valid_rows(details).drop("file_name", "line"))
    root = checkpoint.rstrip("/")
    return [
        start_query(enrich_orders_stream(events), checkpoint=f"{root}/pairs", sink="parquet",
                    path=pairs_path, available_now=available_now),
        start_query(bad, checkpoint=f"{root}/quarantine", sink="parquet", path=quarantine_path,
                    available_now=available_now),
    ]


def _readings_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None):
    use_utc(spark)
    return read_table_stream(spark, data_dir, "key_readings", max_files_per_trigger)


def socket_word_running_totals_stream(spark: SparkSession, data_dir: str, *, path: str,
                                      checkpoint: str, max_files_per_trigger: int | None = None,
                                      available_now: bool = True):
    """One update per comma-channel token with its word's running total, to Parquet."""
    tokens = comma_token_stream(spark, data_dir, max_files_per_trigger).select(
        "line_id", "pos", "word")
    running = running_aggregate_stream(tokens, key="word", order_by=["line_id", "pos"],
                                       value="word", how="count", keep=["line_id", "pos"])
    return start_query(running, checkpoint=checkpoint, sink="parquet", path=path,
                       available_now=available_now)


def rolling_sum_per_key_stream(spark: SparkSession, data_dir: str, *, path: str,
                               checkpoint: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True):
    """Each reading with its key's running total, one total per key kept in state."""
    readings = _readings_stream(spark, data_dir, max_files_per_trigger).select(
        "reading_seq", "key_id", "reading")
    running = running_aggregate_stream(readings, key="key_id", order_by=["reading_seq"],
                                       value="reading", how="sum", keep=["reading_seq"])
    return start_query(running, checkpoint=checkpoint, sink="parquet", path=path,
                       available_now=available_now)


def count_window_average_stream(spark: SparkSession, data_dir: str, *, path: str,
                                checkpoint: str, max_files_per_trigger: int | None = None,
                                available_now: bool = True):
    """Mean of each complete block of 3 readings per key, partial blocks kept in state."""
    readings = _readings_stream(spark, data_dir, max_files_per_trigger)
    blocks = count_window_avg_stream(readings, key="key_id", order_by=["reading_seq"],
                                     value="reading", seq="reading_seq", size=3)
    return start_query(blocks, checkpoint=checkpoint, sink="parquet", path=path,
                       available_now=available_now)


def buffered_sink_groups_stream(spark: SparkSession, data_dir: str, *, path: str,
                                checkpoint: str, threshold: int = 1,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True):
    """Groups of exactly ``threshold`` readings per key, the unfinished group kept in state."""
    readings = _readings_stream(spark, data_dir, max_files_per_trigger)
    item = F.concat(F.lit("("), F.coalesce(F.col("tag"), F.lit("null")), F.lit(","),
                    F.coalesce(F.col("reading").cast("string"), F.lit("null")), F.lit(")"))
    groups = buffered_sink_stream(readings.withColumn("item", item), shard="key_id",
                                  order_by=["reading_seq"], seq="reading_seq", item="item",
                                  threshold=threshold)
    return start_query(groups, checkpoint=checkpoint, sink="parquet", path=path,
                       available_now=available_now)


def hot_word_rolling_sum_stream(spark: SparkSession, data_dir: str, *, path: str,
                                checkpoint: str, max_files_per_trigger: int | None = None,
                                available_now: bool = True):
    """Each word event with its word's running amount total, one total per word in state."""
    use_utc(spark)
    events = read_table_stream(spark, data_dir, "word_events", max_files_per_trigger).select(
        "event_seq", "word", "amount")
    running = running_aggregate_stream(events, key="word", order_by=["event_seq"],
                                       value="amount", how="sum", keep=["event_seq"])
    return start_query(running, checkpoint=checkpoint, sink="parquet", path=path,
                       available_now=available_now)


def _sliding_counts_stream(spark: SparkSession, tokens: DataFrame, size: int, slide: int,
                           table_path: str, checkpoint: str,
                           available_now: bool) -> DataFrame | None:
    # Lines may come up to DISORDER after later ones; their windows stay in state for that long.
    counts = window_totals_stream(tokens, time="received_at", size=size, slide=slide,
                                  aggs={"count": F.count(F.lit(1))}, delay=DISORDER)
    table = UpsertTable(spark, table_path, ["window_start", "word"])
    query = start_query(counts, checkpoint=checkpoint, output_mode="update",
                        for_each_batch=table.for_each_batch(), available_now=available_now)
    if not available_now:
        return None
    query.awaitTermination()
    current = table.current()
    return current.select("window_start", "window_end", "word", "count") if current is not None else None


def comma_sliding_word_count_stream(spark: SparkSession, data_dir: str, *, table_path: str,
                                    checkpoint: str, max_files_per_trigger: int | None = None,
                                    available_now: bool = True):
    """Comma-channel word counts per 10/5-second arrival window, updated after every
    micro-batch in a result table keyed by (window_start, word); returns the table
    when run to the end of the input."""
    tokens = comma_token_stream(spark, data_dir, max_files_per_trigger)
    return _sliding_counts_stream(spark, tokens, 10, 5, table_path, checkpoint, available_now)


def tab_sliding_word_count_stream(spark: SparkSession, data_dir: str, *, table_path: str,
                                  checkpoint: str, max_files_per_trigger: int | None = None,
                                  available_now: bool = True):
    """Tab-channel word counts per 2/1-second arrival window, kept current like
    :func:`comma_sliding_word_count_stream`."""
    use_utc(spark)
    lines = (read_table_stream(spark, data_dir, "socket_lines", max_files_per_trigger)
             .where(F.col("channel").isin(*TAB_CHANNELS)))
    tokens = tokenize(lines, "line", TAB, keep=["line_id", "received_at"])
    return _sliding_counts_stream(spark, tokens, 2, 1, table_path, checkpoint, available_now)
