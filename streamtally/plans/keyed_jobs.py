"""Jobs over keyed readings: running operators, count windows, buffered groups,
first/top-n, routing and layout.

``key_readings`` is a stream of integer readings per key in arrival order
(``reading_seq``); three hot keys hold a seventh of the rows. Every job takes
a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import text_or_null
from streamtally.operators.aggregate import aggregate_per_key
from streamtally.operators.keyed import (
    count_window_avg,
    rolling_sum,
    running_concat,
    running_fold,
    running_reduce,
    sliding_count_window,
    tumbling_count_window,
)
from streamtally.operators.partitioning import hash_partition, range_partition, sort_partitions
from streamtally.operators.ranking import first_n, first_n_per_group, top_n, top_n_per_group
from streamtally.operators.relational import filter_rows, is_even, select_tags, tag_rows
from streamtally.session import use_utc
from streamtally.sources.sinks import buffer_groups, pending_groups, written_groups
from streamtally.sources.tables import read_table

# Records per group the buffered sink writes by default: every record flushes at once.
SINK_THRESHOLD = 1
# Threshold of the pending-records report: with 1 nothing is ever pending.
PENDING_THRESHOLD = 3


def _partitions(spark: SparkSession, n: int | None) -> int:
    """``n``, or the session's shuffle-partition count, which scales with the cluster."""
    return n or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def readings(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "key_readings", columns)


KEY = ["key_id"]
ORDER = ["reading_seq"]


def rolling_sum_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each key's readings after every reading: reading_seq, key_id, total."""
    df = readings(spark, data_dir, ["reading_seq", "key_id", "reading"])
    return rolling_sum(df, keys=KEY, order_by=ORDER, value="reading").select(
        "reading_seq", "key_id", "total")


# A stretch of readings, as its first and last reading, its length, and the lengths
# of the rises that it starts with, holds at most and ends with.
Rises = tuple[int, int, int, int, int, int]


def _add_reading(stretch: Rises | None, reading: int) -> Rises:
    return _join_stretches(stretch, (reading, reading, 1, 1, 1, 1))


def _join_stretches(left: Rises | None, right: Rises | None) -> Rises | None:
    if left is None or right is None:
        return left or right
    joined = left[5] + right[3] if left[1] < right[0] else 0
    return (left[0], right[1], left[2] + right[2],
            joined if joined and left[3] == left[2] else left[3], max(left[4], right[4], joined),
            joined if joined and right[5] == right[2] else right[5])


def longest_rises(spark: SparkSession, data_dir: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Each key's greatest number of readings in a row that rise: key_id, longest_rise.

    An aggregate of the user's own, whose stretches are joined across tasks.
    """
    df = readings(spark, data_dir, ["reading_seq", "key_id", "reading"]).where(F.col("reading").isNotNull())
    return aggregate_per_key(df, keys=KEY, order_by="reading_seq", value="reading", create=lambda: None,
                             add=_add_reading, merge=_join_stretches, result=lambda stretch: stretch[4],
                             out="longest_rise", out_type="long", rows_per_bucket=rows_per_bucket)


def running_reduce_sum(spark: SparkSession, data_dir: str, reducer: str = "sum") -> DataFrame:
    """Each key's accumulator after every reading, folded with ``reducer``: reading_seq, key_id, acc."""
    df = readings(spark, data_dir, ["reading_seq", "key_id", "reading"])
    return running_reduce(df, keys=KEY, order_by=ORDER, value="reading",
                          reducer=reducer).select("reading_seq", "key_id", "acc")


def smoothed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's key smoothed so far: the mean of the reading and the smoothed value before it."""
    return running_fold(readings(spark, data_dir, ["reading_seq", "key_id", "reading"]), keys=KEY, order_by=ORDER,
                        value="reading", reducer=lambda smoothed, reading: (smoothed + reading) / 2)


def running_concat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every reading, 'Contains: ' and the key's readings so far joined by '-and-'."""
    df = readings(spark, data_dir, ["reading_seq", "key_id", "reading"])
    return running_concat(df, keys=KEY, order_by=ORDER, value="reading").select(
        "reading_seq", "key_id", "history")


def count_window_average(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Mean of each complete block of 3 readings per key: key_id, block_no, last_seq, avg."""
    df = readings(spark, data_dir, ["reading_seq", "key_id", "reading"])
    return count_window_avg(df, keys=KEY, order_by=ORDER, value="reading", size=size,
                            seq="reading_seq")


def tumbling_count_window_6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each complete block of 6 readings per key: key_id, rn, total."""
    df = readings(spark, data_dir, ["reading_seq", "key_id", "reading"])
    return tumbling_count_window(df, keys=KEY, order_by=ORDER, value="reading", size=6,
                                 seq="reading_seq")


def sliding_count_window_6_4(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every 4th reading of a key, the sum of its last 6: key_id, rn, total."""
    df = readings(spark, data_dir, ["reading_seq", "key_id", "reading"])
    return sliding_count_window(df, keys=KEY, order_by=ORDER, value="reading", size=6, slide=4)


def _buffer_groups(spark: SparkSession, data_dir: str, threshold: int) -> DataFrame:
    df = readings(spark, data_dir, ["reading_seq", "key_id", "reading", "tag"])
    item = F.concat(F.lit("("), text_or_null("tag"), F.lit(","), text_or_null("reading"),
                    F.lit(")"))
    return buffer_groups(df, shard="key_id", order_by=ORDER, seq="reading_seq", item=item,
                         threshold=threshold)


def buffered_sink_groups(spark: SparkSession, data_dir: str,
                         threshold: int = SINK_THRESHOLD) -> DataFrame:
    """The groups a buffered sink writes: exactly ``threshold`` records per shard (key).

    key_id, group_no, first_seq, last_seq, records.
    """
    groups = written_groups(_buffer_groups(spark, data_dir, threshold), threshold)
    return groups.select("key_id", "group_no", "first_seq", "last_seq", "records")


def buffered_sink_pending(spark: SparkSession, data_dir: str,
                          threshold: int = PENDING_THRESHOLD) -> DataFrame:
    """The unfinished group each shard still holds after all input: key_id, pending, records."""
    groups = pending_groups(_buffer_groups(spark, data_dir, threshold), threshold)
    return groups.select("key_id", F.col("n").alias("pending"), "records")


def first_n_arrivals(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` readings to arrive, all columns."""
    df = readings(spark, data_dir, ["reading_seq", "key_id", "reading", "tag", "read_at"])
    return first_n(df, n, [F.col("reading_seq").asc()])


def first_n_per_key(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The first ``n`` readings of each key: reading_seq, key_id, reading, tag."""
    df = readings(spark, data_dir, ["reading_seq", "key_id", "reading", "tag"])
    return first_n_per_group(df, n, KEY, [F.col("reading_seq").asc()]).drop("rank")


def top_n_per_key_by_tag(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Per key, the ``n`` readings whose tags sort first (binary order, nulls last)."""
    df = readings(spark, data_dir, ["reading_seq", "key_id", "tag", "reading"])
    return top_n_per_group(df, n, KEY, [F.col("tag").asc_nulls_last()],
                           [F.col("reading_seq").asc()]).select(
        "reading_seq", "key_id", "tag", "reading", "rank")


def global_top_n(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` readings in key ascending, tag descending order over the whole table."""
    df = readings(spark, data_dir, ["reading_seq", "key_id", "tag", "reading"])
    order = [F.col("key_id").asc(), F.col("tag").desc_nulls_last(), F.col("reading_seq").asc()]
    return top_n(df, n, order).select("rank", "reading_seq", "key_id", "tag", "reading")


def sort_within_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partition sorted on key ascending, tag descending; no global order."""
    df = readings(spark, data_dir, ["reading_seq", "key_id", "tag"])
    return sort_partitions(df, [F.col("key_id").asc(), F.col("tag").desc_nulls_last()]).select(
        "partition_id", "row_in_partition", "reading_seq", "key_id", "tag")


def hash_partition_by_key(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Readings moved so that each key sits in one of ``n`` partitions (default: the
    session's shuffle partitions)."""
    df = readings(spark, data_dir, ["reading_seq", "key_id"])
    return hash_partition(df, _partitions(spark, n), KEY)


def range_partition_by_key(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Readings moved into ``n`` partitions of disjoint, ordered key ranges (default: the
    session's shuffle partitions)."""
    df = readings(spark, data_dir, ["reading_seq", "key_id"])
    return range_partition(df, _partitions(spark, n), KEY)


def parity_routes() -> dict:
    reading = F.col("reading")
    return {"even": is_even(reading), "odd": ~is_even(reading)}


def tag_parity_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its route list: ['even'], ['odd'] or [] for a null reading."""
    df = readings(spark, data_dir, ["reading_seq", "reading"])
    return tag_rows(df, parity_routes())


def select_routes(spark: SparkSession, data_dir: str, wanted=("odd",)) -> DataFrame:
    """The readings on any of the ``wanted`` parity routes: reading_seq, reading."""
    tagged = tag_parity_routes(spark, data_dir)
    return select_tags(tagged, wanted).select("reading_seq", "reading")


def filter_even_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings whose value is even: reading_seq, key_id, reading."""
    df = readings(spark, data_dir, ["reading_seq", "key_id", "reading"])
    return filter_rows(df, is_even(F.col("reading")))


# Reference SQL (DuckDB).

_RUN = "OVER (PARTITION BY key_id ORDER BY reading_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

ROLLING_SUM_PER_KEY_SQL = f"""SELECT reading_seq, key_id, CAST(sum(reading) {_RUN} AS BIGINT) AS total
FROM key_readings WHERE reading IS NOT NULL"""

RUNNING_REDUCE_SUM_SQL = f"""SELECT reading_seq, key_id, CAST(sum(reading) {_RUN} AS BIGINT) AS acc
FROM key_readings WHERE reading IS NOT NULL"""

RUNNING_CONCAT_HISTORY_SQL = f"""SELECT reading_seq, key_id,
  'Contains: ' || string_agg(CAST(reading AS VARCHAR), '-and-' ORDER BY reading_seq) {_RUN} AS history
FROM key_readings WHERE reading IS NOT NULL"""

_NUMBERED = """numbered AS (
  SELECT reading_seq, key_id, reading,
         row_number() OVER (PARTITION BY key_id ORDER BY reading_seq) AS rn
  FROM key_readings WHERE reading IS NOT NULL)"""

COUNT_WINDOW_AVERAGE_SQL = f"""WITH {_NUMBERED}
SELECT key_id, CAST((rn - 1) // 3 + 1 AS BIGINT) AS block_no, max(reading_seq) AS last_seq,
       CAST(sum(reading) AS DOUBLE) / 3.0 AS avg
FROM numbered GROUP BY key_id, (rn - 1) // 3 HAVING count(*) = 3"""

TUMBLING_COUNT_WINDOW_6_SQL = f"""WITH {_NUMBERED}
SELECT key_id, CAST(((rn - 1) // 6 + 1) * 6 AS BIGINT) AS rn, CAST(sum(reading) AS BIGINT) AS total
FROM numbered GROUP BY key_id, (rn - 1) // 6 HAVING count(*) = 6"""

SLIDING_COUNT_WINDOW_6_4_SQL = f"""WITH {_NUMBERED}
SELECT key_id, CAST(rn AS BIGINT) AS rn, total FROM (
  SELECT key_id, rn, CAST(sum(reading) OVER (PARTITION BY key_id ORDER BY rn
         ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS BIGINT) AS total FROM numbered)
WHERE rn % 4 = 0"""

_ITEMS = """items AS (
  SELECT key_id, reading_seq,
         '(' || coalesce(tag, 'null') || ',' || coalesce(CAST(reading AS VARCHAR), 'null') || ')' AS t,
         row_number() OVER (PARTITION BY key_id ORDER BY reading_seq) AS rn
  FROM key_readings)"""


def _groups_sql(t: int) -> str:
    return f"""WITH {_ITEMS}
SELECT key_id, CAST((rn - 1) // {t} + 1 AS BIGINT) AS group_no, min(reading_seq) AS first_seq,
       max(reading_seq) AS last_seq, count(*) AS n,
       '[' || string_agg(t, ', ' ORDER BY reading_seq) || ']' AS records
FROM items GROUP BY key_id, (rn - 1) // {t}"""


BUFFERED_SINK_GROUPS_SQL = f"""SELECT key_id, group_no, first_seq, last_seq, records
FROM ({_groups_sql(SINK_THRESHOLD)}) WHERE n = {SINK_THRESHOLD}"""

BUFFERED_SINK_PENDING_SQL = f"""SELECT key_id, CAST(n AS BIGINT) AS pending, records
FROM ({_groups_sql(PENDING_THRESHOLD)}) WHERE n < {PENDING_THRESHOLD}"""

FIRST_N_ARRIVALS_SQL = """SELECT reading_seq, key_id, reading, tag, read_at
FROM key_readings ORDER BY reading_seq LIMIT 3"""

FIRST_N_PER_KEY_SQL = """SELECT reading_seq, key_id, reading, tag FROM (
  SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY reading_seq) AS rn FROM key_readings)
WHERE rn <= 2"""

TOP_N_PER_KEY_BY_TAG_SQL = """SELECT reading_seq, key_id, tag, reading, CAST(rn AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY tag ASC NULLS LAST, reading_seq) AS rn
  FROM key_readings) WHERE rn <= 2"""

GLOBAL_TOP_N_SQL = """SELECT CAST(row_number() OVER (ORDER BY key_id, tag DESC NULLS LAST, reading_seq) AS INTEGER) AS rank,
       reading_seq, key_id, tag, reading
FROM key_readings ORDER BY key_id, tag DESC NULLS LAST, reading_seq LIMIT 3"""

TAG_PARITY_ROUTES_SQL = """SELECT reading_seq, reading,
  CASE WHEN reading IS NULL THEN []::VARCHAR[] WHEN reading % 2 = 0 THEN ['even'] ELSE ['odd'] END AS tags
FROM key_readings"""

SELECT_ROUTES_SQL = """SELECT reading_seq, reading FROM key_readings WHERE reading % 2 <> 0"""

FILTER_EVEN_READINGS_SQL = """SELECT reading_seq, key_id, reading FROM key_readings WHERE reading % 2 = 0"""

LONGEST_RISES_SQL = """WITH r AS (
  SELECT key_id, reading_seq, CASE WHEN reading > lag(reading) OVER w THEN 0 ELSE 1 END AS starts
  FROM key_readings WHERE reading IS NOT NULL WINDOW w AS (PARTITION BY key_id ORDER BY reading_seq)),
n AS (SELECT key_id, sum(starts) OVER (PARTITION BY key_id ORDER BY reading_seq) AS rise FROM r)
SELECT key_id, max(n) AS longest_rise FROM (SELECT key_id, rise, count(*) AS n FROM n GROUP BY key_id, rise)
GROUP BY key_id"""
