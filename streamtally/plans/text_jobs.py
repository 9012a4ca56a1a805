"""Word-count jobs over socket lines: tokens, totals, running totals and windows.

Every job takes a session and the folder holding the tables and returns a
DataFrame. Tokens keep their line's arrival time, so the window jobs window
by arrival (processing) time exactly as a socket job would, but replayably.
The ``*_SQL`` constants state each result in DuckDB SQL over the same tables
and serve as the reference the tests compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.operators.counting import distinct_rows, word_count
from streamtally.operators.scan import ordered_scan, row_number_in_key
from streamtally.operators.windows import (
    session_window_totals,
    sliding_window,
    top_per_window,
    tumbling_window,
    unkeyed_window,
    with_processing_time,
)
from streamtally.plans.common import (
    COMMA_TOKENS_CTE,
    comma_tokens,
    prose_tokens,
    socket_lines,
    tab_tokens,
    COMMA_CHANNELS,
)
from streamtally.session import checkpoint_root

SECOND_US = 1_000_000


def tokenize_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comma-channel line split into fields: line_id, pos, word."""
    return comma_tokens(spark, data_dir).select("line_id", "pos", "word")


def tokenize_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tab-channel line split on tabs only: line_id, pos, word."""
    return tab_tokens(spark, data_dir).select("line_id", "pos", "word")


def tokenize_prose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text lines split on runs of non-word characters, duplicates and a
    leading empty token kept: line_id, pos, word."""
    return prose_tokens(spark, data_dir).select("line_id", "pos", "word")


def prose_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per word of the free-text lines, empty tokens dropped: word, count."""
    return word_count(prose_tokens(spark, data_dir, drop_empty=True), out="count")


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct comma-channel words, compared exactly: word."""
    return distinct_rows(comma_tokens(spark, data_dir), ["word"])


def socket_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current total per comma-channel word: word, total."""
    return word_count(comma_tokens(spark, data_dir), out="total")


def socket_word_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token with its word's running total in (line_id, pos) order.

    One row per token: line_id, pos, word, total. The totals of a word run
    1, 2, ... n without gaps.
    """
    tokens = comma_tokens(spark, data_dir).select("line_id", "pos", "word")
    return row_number_in_key(tokens, keys=["word"], order_by=["line_id", "pos"],
                             out="total", spread="line_id")


def keyed_tumbling_3s_word_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per word and 3-second arrival window."""
    return tumbling_window(comma_tokens(spark, data_dir), "received_at", 3)


def unkeyed_tumbling_3s_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per 3-second arrival window, all words together."""
    return unkeyed_window(comma_tokens(spark, data_dir), "received_at", 3)


def sliding_6_4_word_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per word in 6-second windows starting every 4 seconds."""
    return sliding_window(comma_tokens(spark, data_dir), "received_at", 6, 4)


def tumbling_6s_word_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per word and 6-second arrival window."""
    return tumbling_window(comma_tokens(spark, data_dir), "received_at", 6)


def tumbling_2s_word_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per word and 2-second arrival window."""
    return tumbling_window(comma_tokens(spark, data_dir), "received_at", 2)


def _token_sessions(tokens: DataFrame, gap_seconds: int) -> DataFrame:
    timed = tokens.withColumn("t_us", F.unix_micros("received_at"))
    return session_window_totals(timed, keys=["word"], time_us="t_us",
                                 gap_us=gap_seconds * SECOND_US, tiebreak=["line_id", "pos"])


def session_5s_word_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per word and burst of activity closed by a 5-second gap."""
    return _token_sessions(comma_tokens(spark, data_dir), 5)


#: Seconds of a pane, and panes of a stretch. Every window below is made of whole panes,
#: and after a stretch all kinds start anew together.
PANE_S, STRETCH = 2, 6
#: Kind, first pane in its stretch and number of panes of every window that starts in a stretch.
PANE_WINDOWS = [("tumbling_2", i, 1) for i in range(6)] + [
    ("tumbling_6", 0, 3), ("tumbling_6", 3, 3), ("sliding_6_4", 0, 3), ("sliding_6_4", 2, 3), ("sliding_6_4", 4, 3)]


def _time_window_sums(tokens: DataFrame) -> DataFrame:
    """Tokens per word and window of three kinds: kind, word, window_start, window_end, rn, total.

    Tokens are counted by (word, stretch), with one count for each pane, and the windows
    add up panes afterwards. So a task holds and sends about one row for a rare word's
    token, not one for each window over it, and one row for all of a stretch's tokens of
    a frequent word.
    """
    pane = F.floor(F.unix_seconds("received_at") / PANE_S)
    # The last sliding window of a stretch takes in the first pane of the next one, which counts in both.
    placed = tokens.select("word", pane.alias("pane")).select("word", "pane", F.explode(
        F.sequence(F.floor((F.col("pane") - 1) / STRETCH), F.floor(F.col("pane") / STRETCH))).alias("stretch"))
    place = F.col("pane") - F.col("stretch") * STRETCH
    panes = placed.groupBy("word", "stretch").agg(*[F.count_if(place == i).alias(f"pane_{i}") for i in range(STRETCH + 1)])
    windows = panes.select("word", "stretch", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(first).alias("first"), F.lit(size).alias("size"),
                 sum((F.col(f"pane_{i}") for i in range(first + 1, first + size)), F.col(f"pane_{first}")).alias("total"))
        for kind, first, size in PANE_WINDOWS]))).where("total > 0")
    start = F.col("stretch") * STRETCH + F.col("first")
    at = lambda pane: F.timestamp_seconds(pane * PANE_S)
    return windows.select("kind", "word", at(start).alias("window_start"), at(start + F.col("size")).alias("window_end"),
                          F.lit(None).cast("long").alias("rn"), "total")


def six_window_word_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six window kinds of one read of the comma lines, tagged by kind.

    The tokens are written once to the checkpoint folder and every kind
    reads that copy, so the source is scanned once. The three time-window
    kinds share one shuffle, see :func:`_time_window_sums`.
    """
    checkpoint_root(spark)
    tokens = comma_tokens(spark, data_dir).select(
        "line_id", "pos", "word", "received_at").checkpoint(eager=True)

    timed = _time_window_sums(tokens)

    sessions = _token_sessions(tokens, 5).select(
        F.lit("session_5").alias("kind"), "word",
        F.col("session_start").alias("window_start"),
        F.col("session_end").alias("window_end"),
        F.lit(None).cast("long").alias("rn"), "total")

    numbered = row_number_in_key(tokens.select("line_id", "pos", "word"), keys=["word"],
                                 order_by=["line_id", "pos"], spread="line_id")
    no_bounds = F.lit(None).cast("timestamp")
    count_tumbling = numbered.where(F.col("rn") % 6 == 0).select(
        F.lit("count_tumbling_6").alias("kind"), "word", no_bounds.alias("window_start"),
        no_bounds.alias("window_end"), "rn", F.lit(6).cast("long").alias("total"))
    count_sliding = numbered.where(F.col("rn") % 4 == 0).select(
        F.lit("count_sliding_6_4").alias("kind"), "word", no_bounds.alias("window_start"),
        no_bounds.alias("window_end"), "rn", F.least(F.col("rn"), F.lit(6)).cast("long").alias("total"))
    return timed.unionByName(sessions).unionByName(count_tumbling).unionByName(count_sliding)


def tab_sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab-separated words per 2-second window sliding by 1 second."""
    return sliding_window(tab_tokens(spark, data_dir), "received_at", 2, 1,
                          aggs={"count": F.count(F.lit(1))})


def comma_sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated words per 10-second window sliding by 5 seconds."""
    return sliding_window(comma_tokens(spark, data_dir), "received_at", 10, 5,
                          aggs={"count": F.count(F.lit(1))})


def top_words_per_window(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent words of each 10/5-second sliding window.

    Ties go to the word smaller in binary order.
    """
    counts = sliding_window(comma_tokens(spark, data_dir), "received_at", 10, 5,
                            aggs={"count": F.count(F.lit(1))})
    ranked = top_per_window(counts, n, rank_by=[F.col("count").desc(), F.col("word").asc()])
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "word", "count")


def processing_time_windows(spark: SparkSession, data_dir: str, size_seconds: int = 3) -> DataFrame:
    """Tokens per word and window of the time at which the engine handles them.

    The result depends on when the job runs; totals per word summed over
    windows do not.
    """
    lines = socket_lines(spark, data_dir, COMMA_CHANNELS)
    stamped = with_processing_time(lines, "handled_at")
    from streamtally.operators.tokenize import tokenize
    tokens = tokenize(stamped, "line", keep=["handled_at"])
    return tumbling_window(tokens, "handled_at", size_seconds)


def word_totals_by_running_scan(tokens: DataFrame) -> DataFrame:
    """Final totals from a running count: each word's last running total.

    A check on the running totals: it must equal the plain word count.
    """
    scanned = ordered_scan(tokens, keys=["word"], order_by=["line_id", "pos"],
                           value=F.lit(1), how="count", out="total", spread="line_id")
    return scanned.groupBy("word").agg(F.max("total").alias("total"))


# Reference SQL (DuckDB) for the jobs above.

TOKENIZE_COMMA_SQL = f"""WITH {COMMA_TOKENS_CTE}
SELECT line_id, pos, word FROM tokens"""

TOKENIZE_TAB_SQL = """WITH src AS (
  SELECT line_id, line, regexp_replace(line, '\\t+$', '') AS rest
  FROM socket_lines WHERE channel = 'tab-1'),
parts AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rest = '' THEN []::VARCHAR[]
                       ELSE string_split(rest, chr(9)) END AS f FROM src)
SELECT line_id, CAST(unnest(range(len(f))) AS INTEGER) AS pos, unnest(f) AS word FROM parts"""

TOKENIZE_PROSE_SQL = """WITH src AS (
  SELECT line_id, line, regexp_replace(line, '[^A-Za-z0-9_]+$', '') AS rest
  FROM socket_lines WHERE channel = 'prose-1'),
parts AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rest = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(rest, '[^A-Za-z0-9_]+') END AS f FROM src)
SELECT line_id, CAST(unnest(range(len(f))) AS INTEGER) AS pos, unnest(f) AS word FROM parts"""

PROSE_WORD_COUNT_SQL = f"""WITH t AS ({TOKENIZE_PROSE_SQL})
SELECT word, CAST(count(*) AS BIGINT) AS count FROM t WHERE word <> '' GROUP BY word"""

DISTINCT_TOKENS_SQL = f"""WITH {COMMA_TOKENS_CTE}
SELECT DISTINCT word FROM tokens"""

SOCKET_WORD_TOTALS_SQL = f"""WITH {COMMA_TOKENS_CTE}
SELECT word, CAST(count(*) AS BIGINT) AS total FROM tokens GROUP BY word"""

SOCKET_WORD_RUNNING_TOTALS_SQL = f"""WITH {COMMA_TOKENS_CTE}
SELECT line_id, pos, word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS BIGINT) AS total
FROM tokens"""


def _tumbling_sql(size_s: int, word: bool = True, total: str = "total") -> str:
    size = size_s * SECOND_US
    key = "word, " if word else ""
    return f"""WITH {COMMA_TOKENS_CTE}
SELECT to_timestamp(0) + to_microseconds(k * {size}) AS window_start,
       to_timestamp(0) + to_microseconds(k * {size} + {size}) AS window_end,
       {key}CAST(count(*) AS BIGINT) AS {total}
FROM (SELECT *, t_us // {size} AS k FROM tokens)
GROUP BY k{', word' if word else ''}"""


def _sliding_sql(size_s: int, slide_s: int, total: str, tokens_sql: str = COMMA_TOKENS_CTE) -> str:
    size, slide = size_s * SECOND_US, slide_s * SECOND_US
    return f"""WITH {tokens_sql}
SELECT to_timestamp(0) + to_microseconds(k * {slide}) AS window_start,
       to_timestamp(0) + to_microseconds(k * {slide} + {size}) AS window_end,
       word, CAST(count(*) AS BIGINT) AS {total}
FROM (SELECT word, unnest(generate_series((t_us - {size}) // {slide} + 1, t_us // {slide})) AS k
      FROM tokens)
GROUP BY k, word"""


KEYED_TUMBLING_3S_WORD_SUM_SQL = _tumbling_sql(3)
UNKEYED_TUMBLING_3S_TOTAL_SQL = _tumbling_sql(3, word=False)
TUMBLING_6S_WORD_SUM_SQL = _tumbling_sql(6)
TUMBLING_2S_WORD_SUM_SQL = _tumbling_sql(2)
SLIDING_6_4_WORD_SUM_SQL = _sliding_sql(6, 4, "total")
COMMA_SLIDING_WORD_COUNT_SQL = _sliding_sql(10, 5, "count")

TAB_TOKENS_TIMED_CTE = """
tab_src AS (
  SELECT line_id, received_at, line, regexp_replace(line, '\\t+$', '') AS rest
  FROM socket_lines WHERE channel = 'tab-1'),
tab_parts AS (
  SELECT line_id, received_at,
         CASE WHEN line = '' THEN [''] WHEN rest = '' THEN []::VARCHAR[]
              ELSE string_split(rest, chr(9)) END AS f FROM tab_src),
tokens AS (
  SELECT line_id, epoch_us(received_at) AS t_us, unnest(f) AS word FROM tab_parts)
"""
TAB_SLIDING_WORD_COUNT_SQL = _sliding_sql(2, 1, "count", TAB_TOKENS_TIMED_CTE)

SESSION_5S_WORD_SUM_SQL = f"""WITH {COMMA_TOKENS_CTE},
marked AS (
  SELECT word, t_us, line_id, pos,
         CASE WHEN lag(t_us) OVER w IS NULL OR t_us - lag(t_us) OVER w > 5000000
              THEN 1 ELSE 0 END AS s
  FROM tokens WINDOW w AS (PARTITION BY word ORDER BY t_us, line_id, pos)),
numbered AS (
  SELECT word, t_us, sum(s) OVER (PARTITION BY word ORDER BY t_us, line_id, pos
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked)
SELECT word, to_timestamp(0) + to_microseconds(min(t_us)) AS session_start,
       to_timestamp(0) + to_microseconds(max(t_us) + 5000000) AS session_end,
       CAST(count(*) AS BIGINT) AS total
FROM numbered GROUP BY word, sid"""

TOP_WORDS_PER_WINDOW_SQL = f"""WITH c AS ({COMMA_SLIDING_WORD_COUNT_SQL})
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank
  FROM c) WHERE rank <= 3"""

SIX_WINDOW_WORD_SUMS_SQL = f"""
SELECT 'sliding_6_4' AS kind, word, window_start, window_end, CAST(NULL AS BIGINT) AS rn, total
FROM ({SLIDING_6_4_WORD_SUM_SQL})
UNION ALL
SELECT 'tumbling_6', word, window_start, window_end, NULL, total FROM ({TUMBLING_6S_WORD_SUM_SQL})
UNION ALL
SELECT 'tumbling_2', word, window_start, window_end, NULL, total FROM ({TUMBLING_2S_WORD_SUM_SQL})
UNION ALL
SELECT 'session_5', word, session_start, session_end, NULL, total FROM ({SESSION_5S_WORD_SUM_SQL})
UNION ALL
SELECT CASE WHEN k = 6 THEN 'count_tumbling_6' ELSE 'count_sliding_6_4' END, word,
       CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS TIMESTAMPTZ), rn,
       CAST(CASE WHEN k = 6 THEN 6 ELSE least(rn, 6) END AS BIGINT)
FROM (WITH {COMMA_TOKENS_CTE}
      SELECT word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS rn FROM tokens)
     n, (VALUES (6), (4)) AS ks(k)
WHERE rn % k = 0"""


def trending_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` comma-channel words of each hour whose use rose most against the hour before.

    window_start, rank, word, count, previous, rise; words without a rise are
    left out, and ties go to the smaller word.
    """
    counts = comma_tokens(spark, data_dir).groupBy(
        F.date_trunc("hour", "received_at").alias("window_start"), "word").count()
    # A word has one row for each hour, however often it is used.
    last = Window.partitionBy("word").orderBy("window_start")
    hour_before = F.lag("window_start").over(last) == F.col("window_start") - F.expr("INTERVAL 1 HOUR")
    rises = (counts.withColumn("previous", F.when(hour_before, F.lag("count").over(last)).otherwise(0))
             .withColumn("rise", F.col("count") - F.col("previous")).where(F.col("rise") > 0))
    return top_per_window(rises, n, rank_by=[F.desc("rise"), F.col("word")], window_cols=["window_start"]).select(
        "window_start", "rank", "word", "count", "previous", "rise")


TRENDING_WORDS_SQL = f"""
WITH {COMMA_TOKENS_CTE},
counts AS (
  SELECT date_trunc('hour', received_at) AS window_start, word, count(*) AS count FROM tokens GROUP BY ALL),
rises AS (
  SELECT c.window_start, c.word, c.count, coalesce(p.count, 0) AS previous, c.count - coalesce(p.count, 0) AS rise
  FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.window_start = c.window_start - INTERVAL 1 HOUR),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY rise DESC, word) AS place FROM rises WHERE rise > 0)
SELECT window_start, CAST(place AS INTEGER) AS rank, word, count, previous, rise FROM ranked WHERE place <= 10
"""
