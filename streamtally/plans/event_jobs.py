"""Event-time jobs over word events and timed lines: watermarks, late data,
event-time windows and sessions, element lists and per-word running totals.

``word_events`` carries a word, an event time in epoch milliseconds, an
amount and the arrival order; event times trail arrival and some rows are
far behind. Every job takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.parse import bounded_millis, instant_of_millis
from streamtally.functions.text import seconds_of_day_text, text_or_null
from streamtally.operators.ingest import valid_rows
from streamtally.operators.keyed import rolling_sum
from streamtally.operators.lateness import (
    accepted_window_totals,
    classify_late,
    corrections,
    late_output,
    with_event_window,
    with_watermark_ms,
)
from streamtally.operators.windows import (
    session_window_totals,
    sliding_window,
    window_elements,
    with_event_time,
)
from streamtally.plans.order_jobs import INGEST_TIMED_WORDS_SQL, ingest_timed_words
from streamtally.operators.scan import Layout, scan_layout
from streamtally.session import use_utc
from streamtally.sources.tables import read_table

DELAY_MS = 10_000
WINDOW_MS = 3_000
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
LATENESS_MS = 2_000
SESSION_GAP_MS = 5_000
MAX_DELAY_SECONDS = 60


def word_events(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "word_events", columns)


def _tagged(spark: SparkSession, data_dir: str, lateness_ms: int = 0) -> DataFrame:
    df = word_events(spark, data_dir, ["event_seq", "word", "event_ms", "amount"])
    return classify_late(df, seq="event_seq", event_ms="event_ms", delay_ms=DELAY_MS,
                         size_ms=WINDOW_MS, lateness_ms=lateness_ms)


def _arrival_layout(spark: SparkSession, data_dir: str) -> Layout:
    """Layout of the keyless watermark scan over timed lines, from the raw arrival
    numbers (read without parsing), cut into at least one bucket per shuffle partition."""
    return scan_layout(read_table(spark, data_dir, "timed_lines", ["line_id"]), "line_id",
                       min_buckets=int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def watermark_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every timed event, the watermark in force when it arrived."""
    return _tagged(spark, data_dir).select("event_seq", "event_ms", "watermark_ms")


def late_records_3s(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output: events whose 3-second window had closed when they arrived."""
    return late_output(_tagged(spark, data_dir)).select(
        "event_seq", "word", "event_ms", instant_of_millis("window_start_ms").alias("window_start"),
        "watermark_ms")


def _sums() -> dict:
    return {"events": F.count(F.lit(1)), "amount_total": F.sum("amount")}


def watermark_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word and 3-second event-time window, count and amount of on-time events."""
    return accepted_window_totals(_tagged(spark, data_dir), keys=["word"], aggs=_sums())


def allowed_lateness_2s(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the window sums, with windows kept open 2 seconds longer: the final
    result after every straggler's correction."""
    return accepted_window_totals(_tagged(spark, data_dir, LATENESS_MS), keys=["word"],
                                  aggs=_sums())


def allowed_lateness_corrections_2s(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected result each accepted straggler makes its window emit.

    A straggler arrives after the watermark passed its 3-second window's end
    but within the 2-second allowance. One row per straggler: word,
    window_start, event_seq (the straggler) and the window's events and
    amount_total over all accepted rows that arrived up to it.
    """
    tagged = _tagged(spark, data_dir, LATENESS_MS)
    fixes = corrections(tagged, keys=["word"], seq="event_seq", value="amount")
    return fixes.select("word", instant_of_millis("window_start_ms").alias("window_start"),
                        F.col("emitted_seq").alias("event_seq"), "events",
                        F.col("total").alias("amount_total"))


def late_rate_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, how many events came on time and how many too late."""
    tagged = _tagged(spark, data_dir)
    return tagged.groupBy("word").agg(
        F.count(F.when(~F.col("is_late"), 1)).alias("on_time"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"))


def watermark_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid timed lines tagged on time or late under a 10 s watermark and 3 s windows."""
    parsed = valid_rows(ingest_timed_words(spark, data_dir))
    layout = _arrival_layout(spark, data_dir)
    tagged = classify_late(parsed, seq="line_id", event_ms="event_ms", delay_ms=DELAY_MS,
                           size_ms=WINDOW_MS, layout=layout)
    return tagged.select("line_id", "word", "event_ms",
                         instant_of_millis("window_start_ms").alias("window_start"),
                         "watermark_ms", "is_late")


def on_time_window_elements_3s(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main output of the watermark job over timed lines: per word and 3-second
    event-time window, its on-time lines as '[(word,event_ms)|HH:mm:ss, ...]' in
    arrival order. Late lines go to the side output (``watermark_late_split``)."""
    parsed = valid_rows(ingest_timed_words(spark, data_dir))
    layout = _arrival_layout(spark, data_dir)
    tagged = classify_late(parsed, seq="line_id", event_ms="event_ms", delay_ms=DELAY_MS,
                           size_ms=WINDOW_MS, layout=layout)
    on_time = tagged.where(~F.col("is_late"))
    item = F.concat(F.lit("("), text_or_null("word"), F.lit(","),
                    F.col("event_ms").cast("string"), F.lit(")|"), seconds_of_day_text("event_ms"))
    return window_elements(with_event_time(on_time), time="event_time", size=3, keys=["word"],
                           order_by="line_id", item=item)


def event_time_session_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, event-time sessions split by more than 5 s of silence."""
    df = word_events(spark, data_dir, ["event_seq", "word", "event_ms", "amount"]) \
        .where(F.col("event_ms").isNotNull()) \
        .withColumn("t_us", F.col("event_ms") * 1000)
    return session_window_totals(df, keys=["word"], time_us="t_us",
                                 gap_us=SESSION_GAP_MS * 1000, tiebreak=["event_seq"],
                                 aggs={"events": F.count(F.lit(1)),
                                       "amount_total": F.sum("amount")})


def event_time_sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid timed lines counted per word and 10/5-second event-time window."""
    parsed = valid_rows(ingest_timed_words(spark, data_dir))
    counts = sliding_window(with_event_time(parsed), "event_time", 10, 5,
                            aggs={"count": F.count(F.lit(1))})
    return counts.select("word", "window_start", "window_end", "count")


def hot_word_rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its word's running amount total in arrival order."""
    df = word_events(spark, data_dir, ["event_seq", "word", "amount"])
    return rolling_sum(df, keys=["word"], order_by=["event_seq"], value="amount").select(
        "event_seq", "word", "total")


def hourly_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival, percentiles of the time that events take to arrive.

    Returns hour_start, percentile, events (the hour's events) and delay_ms. Every
    task sums up its events in a small summary per hour, and the summaries merge;
    a delay's rank is off by 0.1% of the hour's events at most. Events without a
    time are left out.
    """
    events = word_events(spark, data_dir, ["event_ms", "received_at"]).where("event_ms is not null")
    delay = F.unix_millis("received_at") - bounded_millis("event_ms")
    hours = events.groupBy(F.date_trunc("hour", "received_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx(delay, [p / 100 for p in PERCENTILES], 1_000).alias("delays"))
    found = F.arrays_zip(F.array(*map(F.lit, PERCENTILES)).alias("percentile"), F.col("delays").alias("delay_ms"))
    return hours.select("hour_start", "events", F.inline(found)).select("hour_start", "percentile", "events", "delay_ms")


def window_elements_3s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word and 3-second event-time window, the events as text with their clock time."""
    df = word_events(spark, data_dir, ["event_seq", "word", "event_ms"]) \
        .where(F.col("event_ms").isNotNull())
    item = F.concat(F.lit("("), text_or_null("word"), F.lit(","),
                    F.col("event_ms").cast("string"), F.lit(")|"), seconds_of_day_text("event_ms"))
    return window_elements(with_event_time(df), time="event_time", size=3, keys=["word"],
                           order_by="event_seq", item=item)


def process_window_count_10_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, events in each 10-second window sliding by 5 seconds of arrival time."""
    df = word_events(spark, data_dir, ["word", "received_at"])
    counts = sliding_window(df, "received_at", 10, 5, aggs={"events": F.count(F.lit(1))})
    return counts.select("word", "window_start", "window_end", "events")


# Reference SQL (DuckDB).

EVENTS_WITH_WATERMARK_SQL = """wm AS (
  SELECT event_seq, word, event_ms, amount,
         max(event_ms) OVER (ORDER BY event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000
           AS watermark_ms,
         (event_ms // 3000) * 3000 AS ws
  FROM word_events WHERE event_ms IS NOT NULL)"""


def late_sql(lateness: int = 0) -> str:
    return f"(watermark_ms IS NOT NULL AND ws + 3000 - 1 + {lateness} <= watermark_ms)"


WATERMARK_PER_ROW_SQL = f"""WITH {EVENTS_WITH_WATERMARK_SQL} SELECT event_seq, event_ms, watermark_ms FROM wm"""

LATE_RECORDS_3S_SQL = f"""WITH {EVENTS_WITH_WATERMARK_SQL}
SELECT event_seq, word, event_ms, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start,
       watermark_ms FROM wm WHERE {late_sql()}"""


def _sums_sql(lateness: int) -> str:
    return f"""WITH {EVENTS_WITH_WATERMARK_SQL}
SELECT word, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((ws + 3000) * 1000) AS window_end,
       count(*) AS events, CAST(sum(amount) AS BIGINT) AS amount_total
FROM wm WHERE NOT {late_sql(lateness)} GROUP BY word, ws"""


WATERMARK_WINDOW_SUMS_SQL = _sums_sql(0)
ALLOWED_LATENESS_2S_SQL = _sums_sql(LATENESS_MS)

ALLOWED_LATENESS_CORRECTIONS_2S_SQL = f"""WITH {EVENTS_WITH_WATERMARK_SQL},
acc AS (
  SELECT *, count(*) OVER w AS events, CAST(sum(amount) OVER w AS BIGINT) AS amount_total
  FROM wm WHERE NOT {late_sql(LATENESS_MS)}
  WINDOW w AS (PARTITION BY word, ws ORDER BY event_seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT word, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start, event_seq,
       events, amount_total
FROM acc WHERE {late_sql(0)}"""

LATE_RATE_PER_WORD_SQL = f"""WITH {EVENTS_WITH_WATERMARK_SQL}
SELECT word, count(*) FILTER (WHERE NOT {late_sql()}) AS on_time,
       count(*) FILTER (WHERE {late_sql()}) AS late FROM wm GROUP BY word"""

WATERMARK_LATE_SPLIT_SQL = f"""WITH v AS (SELECT * FROM ({INGEST_TIMED_WORDS_SQL}) WHERE is_valid),
wm AS (SELECT line_id, word, event_ms,
         max(event_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000
           AS watermark_ms, (event_ms // 3000) * 3000 AS ws FROM v)
SELECT line_id, word, event_ms, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start,
       watermark_ms, {late_sql()} AS is_late FROM wm"""

ON_TIME_WINDOW_ELEMENTS_3S_SQL = f"""WITH s AS ({WATERMARK_LATE_SPLIT_SQL})
SELECT word, window_start, window_start + INTERVAL 3 SECOND AS window_end,
  '[' || string_agg('(' || coalesce(word, 'null') || ',' || event_ms || ')|' ||
        strftime(make_timestamp(event_ms * 1000), '%H:%M:%S'), ', '
        ORDER BY line_id) || ']' AS elements
FROM s WHERE NOT is_late GROUP BY word, window_start"""

EVENT_TIME_SESSION_WORD_STATS_SQL = """WITH e AS (
  SELECT event_seq, word, event_ms, amount,
         CASE WHEN lag(event_ms) OVER w IS NULL OR event_ms - lag(event_ms) OVER w > 5000
              THEN 1 ELSE 0 END AS s
  FROM word_events WHERE event_ms IS NOT NULL
  WINDOW w AS (PARTITION BY word ORDER BY event_ms, event_seq)),
n AS (SELECT *, sum(s) OVER (PARTITION BY word ORDER BY event_ms, event_seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM e)
SELECT word, to_timestamp(0) + to_microseconds(min(event_ms) * 1000) AS session_start,
       to_timestamp(0) + to_microseconds((max(event_ms) + 5000) * 1000) AS session_end,
       count(*) AS events, CAST(sum(amount) AS BIGINT) AS amount_total
FROM n GROUP BY word, sid"""

EVENT_TIME_SLIDING_WORD_COUNT_SQL = f"""WITH v AS (SELECT * FROM ({INGEST_TIMED_WORDS_SQL}) WHERE is_valid)
SELECT word, to_timestamp(0) + to_microseconds(k * 5000000) AS window_start,
       to_timestamp(0) + to_microseconds(k * 5000000 + 10000000) AS window_end,
       count(*) AS count
FROM (SELECT word, unnest(generate_series((event_ms * 1000 - 10000000) // 5000000 + 1,
                                          (event_ms * 1000) // 5000000)) AS k FROM v)
GROUP BY word, k"""

HOT_WORD_ROLLING_SUM_SQL = """SELECT event_seq, word,
  CAST(sum(amount) OVER (PARTITION BY word ORDER BY event_seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM word_events"""

WINDOW_ELEMENTS_3S_SQL = """SELECT word, to_timestamp(0) + to_microseconds((event_ms // 3000) * 3000 * 1000) AS window_start,
  to_timestamp(0) + to_microseconds(((event_ms // 3000) * 3000 + 3000) * 1000) AS window_end,
  '[' || string_agg('(' || coalesce(word, 'null') || ',' || event_ms || ')|' ||
        strftime(make_timestamp(event_ms * 1000), '%H:%M:%S'), ', '
        ORDER BY event_seq) || ']' AS elements
FROM word_events WHERE event_ms IS NOT NULL GROUP BY word, event_ms // 3000"""

PROCESS_WINDOW_COUNT_10_5_SQL = """SELECT word, to_timestamp(0) + to_microseconds(k * 5000000) AS window_start,
  to_timestamp(0) + to_microseconds(k * 5000000 + 10000000) AS window_end, count(*) AS events
FROM (SELECT word, unnest(generate_series((epoch_us(received_at) - 10000000) // 5000000 + 1,
                                          epoch_us(received_at) // 5000000)) AS k FROM word_events)
GROUP BY word, k"""


def watermark_delay_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many events each watermark delay from 0 to 60 seconds would make late.

    An event that is late under some delay is late under every shorter one, so
    one pass finds each event's longest such delay and counts events by it:
    delay_s, late, on_time.
    """
    events = word_events(spark, data_dir, ["event_seq", "event_ms"])
    newest = with_watermark_ms(events, seq="event_seq", event_ms="event_ms", delay_ms=0, out="newest")
    longest = F.floor((F.col("newest") - F.col("window_end_ms") + 1) / 1000)
    by_delay = (with_event_window(newest, event_ms="event_ms", size_ms=WINDOW_MS)
                .groupBy(F.greatest(F.lit(-1), F.least(F.lit(MAX_DELAY_SECONDS), F.coalesce(longest, F.lit(-1))))
                         .alias("longest")).count())
    late = [F.coalesce(F.sum(F.when(F.col("longest") >= d, F.col("count"))), F.lit(0))
            for d in range(MAX_DELAY_SECONDS + 1)]
    totals = by_delay.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("events"), F.array(*late).alias("late"))
    return totals.select("events", F.posexplode("late").alias("delay_s", "late")).select(
        "delay_s", "late", (F.col("events") - F.col("late")).alias("on_time"))


WATERMARK_DELAY_CHOICE_SQL = """
WITH seen AS (
  SELECT event_ms, max(event_ms) OVER (
    ORDER BY event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM word_events WHERE event_ms IS NOT NULL),
ended AS (SELECT newest, CAST(floor(event_ms / 3000.0) AS BIGINT) * 3000 + 3000 AS window_end FROM seen),
counted AS (
  SELECT d, count(window_end) AS events,
         count(*) FILTER (WHERE window_end - 1 <= newest - 1000 * d) AS late
  FROM range(61) AS delays(d) LEFT JOIN ended ON true GROUP BY d)
SELECT CAST(d AS INTEGER) AS delay_s, late, events - late AS on_time FROM counted
"""
