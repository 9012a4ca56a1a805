"""Order-file jobs: ingest of item, detail and timed-word lines, and enrichment.

Item and detail lines arrive from files with one arrival counter (``seq``)
across both; the enrichment pairs them per order id as the two-stream job
does. Every job takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import double_text
from streamtally.operators.enrich import enrich_orders, join_unique, pending_slots, unpaired_lines
from streamtally.operators.ingest import (
    parse_order_details,
    parse_order_items,
    parse_timed_words,
    quarantine,
    valid_rows,
)
from streamtally.operators.scan import Layout, scan_layout
from streamtally.session import use_utc
from streamtally.sources.tables import read_table


def item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_lines", ["seq", "line"])


def detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_lines", ["seq", "line"])


def ingest_order_items(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Item lines as typed rows: seq, order_id, product_name, price, is_valid, error."""
    return parse_order_items(item_lines(spark, data_dir), "seq", on_error)


def ingest_order_details(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Detail lines as typed rows: seq, order_id, order_date, address, is_valid, error."""
    return parse_order_details(detail_lines(spark, data_dir), "seq", on_error)


def ingest_timed_words(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Timed word lines as typed events: line_id, word, event_ms, event_time, is_valid, error."""
    use_utc(spark)
    lines = read_table(spark, data_dir, "timed_lines", ["line_id", "line"])
    return parse_timed_words(lines, "line_id", on_error)


def order_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid item and detail lines with their raw text, for a quarantine table.

    side ('item' or 'detail'), seq, file_name, line, error.
    """
    items = read_table(spark, data_dir, "item_lines", ["seq", "file_name", "line"])
    details = read_table(spark, data_dir, "detail_lines", ["seq", "file_name", "line"])
    bad_items = quarantine(parse_order_items(items, "seq", keep=["file_name", "line"]))
    bad_details = quarantine(parse_order_details(details, "seq", keep=["file_name", "line"]))
    cols = ["seq", "file_name", "line", "error"]
    return (bad_items.select(F.lit("item").alias("side"), *cols)
            .unionByName(bad_details.select(F.lit("detail").alias("side"), *cols)))


def timed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid timed word lines with their raw text: line_id, line, error."""
    lines = read_table(spark, data_dir, "timed_lines", ["line_id", "line"])
    return quarantine(parse_timed_words(lines, "line_id", keep=["line"])).select(
        "line_id", "line", "error")


def _valid_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    items = valid_rows(ingest_order_items(spark, data_dir))
    details = valid_rows(ingest_order_details(spark, data_dir))
    return items, details


def _arrival_layout(spark: SparkSession, data_dir: str) -> Layout:
    """Scan layout from the raw lines' arrival numbers, read without parsing."""
    seqs = (read_table(spark, data_dir, "item_lines", ["seq"])
            .unionByName(read_table(spark, data_dir, "detail_lines", ["seq"])))
    return scan_layout(seqs, "seq")


def order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item/detail pairs by the one-slot-per-side rule, in arrival order per order id.

    order_id, item_seq, detail_seq, product_name, price, order_date, address.
    """
    items, details = _valid_sides(spark, data_dir)
    return enrich_orders(items, details, layout=_arrival_layout(spark, data_dir))


def render_order_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enrichment pair as one line of text with named fields: detail_seq, text."""
    pairs = order_enrichment(spark, data_dir)
    oid = F.col("order_id").cast("string")
    q = F.lit("'")
    text = F.concat(
        F.lit("(OrderInfo1{orderId="), oid, F.lit(", productName="), q, F.col("product_name"), q,
        F.lit(", price="), double_text("price"), F.lit("},OrderInfo2{orderId="), oid,
        F.lit(", orderDate="), q, F.col("order_date"), q, F.lit(", address="), q,
        F.col("address"), q, F.lit("})"))
    return pairs.select("detail_seq", text.alias("text"))


def order_join_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item/detail pair with equal order id, arrival order ignored."""
    items, details = _valid_sides(spark, data_dir)
    return join_unique(items, details)


def enrichment_pending_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slots the enrichment still holds per order after all input: order_id, item_seq, detail_seq."""
    items, details = _valid_sides(spark, data_dir)
    return pending_slots(items.select("order_id", "seq"), details.select("order_id", "seq"),
                         layout=_arrival_layout(spark, data_dir))


def unpaired_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines never put into a pair: side, seq, order_id."""
    items, details = _valid_sides(spark, data_dir)
    return unpaired_lines(items.select("order_id", "seq"), details.select("order_id", "seq"),
                          layout=_arrival_layout(spark, data_dir))


def land_order_lines(spark: SparkSession, data_dir: str, *, items_path: str,
                     details_path: str, quarantine_path: str) -> None:
    """Write the typed item and detail tables and the quarantine table of their bad lines.

    Typed tables hold the valid rows without the validity columns; the
    quarantine table holds side, seq, file name, raw line and error.
    """
    valid_rows(ingest_order_items(spark, data_dir)).write.mode("overwrite").parquet(items_path)
    valid_rows(ingest_order_details(spark, data_dir)).write.mode("overwrite").parquet(details_path)
    order_line_quarantine(spark, data_dir).write.mode("overwrite").parquet(quarantine_path)


# Reference SQL (DuckDB). The parse states the same checks in the same order,
# so even the error texts agree.

_INT = r"^\s*([+-]?[0-9]+)\s*$"
_DEC = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _split_sql(table: str, id_col: str) -> str:
    return f"""src AS (SELECT {id_col}, line, regexp_replace(line, ',+$', '') AS rest FROM {table}),
p AS (SELECT {id_col}, line, CASE WHEN line = '' THEN [''] WHEN rest = '' THEN []::VARCHAR[]
                                  ELSE string_split(rest, ',') END AS f FROM src)"""


def _int_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '{_INT}') "
            f"THEN TRY_CAST(regexp_extract({expr}, '{_INT}', 1) AS BIGINT) END")


def _dec_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '{_DEC}') "
            f"THEN TRY_CAST(regexp_extract({expr}, '{_DEC}', 1) AS DOUBLE) END")


INGEST_ORDER_ITEMS_SQL = f"""WITH {_split_sql('item_lines', 'seq')},
q AS (SELECT seq, line, f, {_int_sql('f[1]')} AS oid, {_dec_sql('f[3]')} AS pr FROM p),
e AS (SELECT *, CASE WHEN line = '' THEN 'empty line'
                     WHEN len(f) < 3 THEN 'expected at least 3 fields'
                     WHEN oid IS NULL THEN 'order id is not an integer'
                     WHEN pr IS NULL THEN 'price is not a number' END AS error FROM q)
SELECT seq, CASE WHEN error IS NULL THEN oid END AS order_id,
       CASE WHEN error IS NULL THEN f[2] END AS product_name,
       CASE WHEN error IS NULL THEN pr END AS price,
       error IS NULL AS is_valid, error FROM e"""

INGEST_ORDER_DETAILS_SQL = f"""WITH {_split_sql('detail_lines', 'seq')},
q AS (SELECT seq, line, f, {_int_sql('f[1]')} AS oid FROM p),
e AS (SELECT *, CASE WHEN line = '' THEN 'empty line'
                     WHEN len(f) < 3 THEN 'expected at least 3 fields'
                     WHEN oid IS NULL THEN 'order id is not an integer' END AS error FROM q)
SELECT seq, CASE WHEN error IS NULL THEN oid END AS order_id,
       CASE WHEN error IS NULL THEN f[2] END AS order_date,
       CASE WHEN error IS NULL THEN f[3] END AS address,
       error IS NULL AS is_valid, error FROM e"""


def timed_words_sql(table: str, id_col: str) -> str:
    """Lines of ``table`` parsed as words with a time, for DuckDB."""
    return f"""WITH {_split_sql(table, id_col)},
q AS (SELECT {id_col}, line, f, {_int_sql('f[2]')} AS ms FROM p),
e AS (SELECT *, CASE WHEN line = '' THEN 'empty line'
                     WHEN len(f) < 2 THEN 'expected at least 2 fields'
                     WHEN ms IS NULL THEN 'event time is not an integer' END AS error FROM q)
SELECT {id_col}, CASE WHEN error IS NULL THEN f[1] END AS word,
       CASE WHEN error IS NULL THEN ms END AS event_ms,
       CASE WHEN error IS NULL THEN to_timestamp(0) + to_microseconds(ms * 1000) END AS event_time,
       error IS NULL AS is_valid, error FROM e"""


INGEST_TIMED_WORDS_SQL = timed_words_sql("timed_lines", "line_id")

VALID_ORDER_LINES_SQL = f"""items AS (SELECT seq, order_id, product_name, price
                  FROM ({INGEST_ORDER_ITEMS_SQL}) WHERE is_valid),
details AS (SELECT seq, order_id, order_date, address
            FROM ({INGEST_ORDER_DETAILS_SQL}) WHERE is_valid)"""

_VALID_SIDES = f"""{VALID_ORDER_LINES_SQL},
ev AS (SELECT order_id, seq, 0 AS side FROM items UNION ALL SELECT order_id, seq, 1 FROM details),
st AS (SELECT *, lag(side) OVER w AS prev_side, lag(seq) OVER w AS prev_seq,
              max(CASE WHEN side = 0 THEN seq END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_item
       FROM ev WINDOW w AS (PARTITION BY order_id ORDER BY seq)),
lt AS (SELECT *, min(CASE WHEN side = 0 AND (prev_side IS NULL OR prev_side = 0) THEN seq END)
                 OVER (PARTITION BY order_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 IS NOT NULL AS latched
       FROM st),
pairs AS (SELECT order_id, seq AS item_seq, prev_seq AS detail_seq FROM lt
          WHERE side = 0 AND NOT latched AND prev_side = 1
          UNION ALL
          SELECT order_id, last_item, seq FROM lt WHERE side = 1 AND latched)"""

ORDER_ENRICHMENT_SQL = f"""WITH {_VALID_SIDES}
SELECT p.order_id, p.item_seq, p.detail_seq, i.product_name, i.price, d.order_date, d.address
FROM pairs p JOIN items i ON i.seq = p.item_seq JOIN details d ON d.seq = p.detail_seq"""

RENDER_ORDER_PAIRS_SQL = f"""WITH {_VALID_SIDES}
SELECT p.detail_seq,
  '(OrderInfo1{{orderId=' || p.order_id || ', productName=''' || i.product_name || ''', price=' ||
  CASE WHEN abs(i.price) >= 1e7 OR (abs(i.price) < 1e-3 AND i.price <> 0) THEN NULL
       ELSE CAST(i.price AS VARCHAR) END ||
  '}},OrderInfo2{{orderId=' || p.order_id || ', orderDate=''' || d.order_date || ''', address=''' ||
  d.address || '''}})' AS text
FROM pairs p JOIN items i ON i.seq = p.item_seq JOIN details d ON d.seq = p.detail_seq"""

ORDER_JOIN_UNIQUE_SQL = f"""WITH {_VALID_SIDES}
SELECT i.order_id, i.seq AS item_seq, d.seq AS detail_seq, i.product_name, i.price,
       d.order_date, d.address
FROM items i JOIN details d ON i.order_id = d.order_id"""

ENRICHMENT_PENDING_STATE_SQL = f"""WITH {_VALID_SIDES},
agg AS (SELECT order_id, bool_or(latched) AS latched, max(CASE WHEN side = 0 THEN seq END) AS item,
               arg_max(side, seq) AS last_side, max(seq) AS last_seq FROM lt GROUP BY order_id)
SELECT order_id, CASE WHEN latched THEN item END AS item_seq,
       CASE WHEN NOT latched AND last_side = 1 THEN last_seq END AS detail_seq
FROM agg WHERE latched OR last_side = 1"""

UNPAIRED_ORDER_LINES_SQL = f"""WITH {_VALID_SIDES},
used AS (SELECT item_seq AS seq FROM pairs UNION SELECT detail_seq FROM pairs)
SELECT 'item' AS side, seq, order_id FROM items WHERE seq NOT IN (SELECT seq FROM used)
UNION ALL
SELECT 'detail', seq, order_id FROM details WHERE seq NOT IN (SELECT seq FROM used)"""

ORDER_LINE_QUARANTINE_SQL = f"""
SELECT 'item' AS side, q.seq, l.file_name, l.line, q.error
FROM ({INGEST_ORDER_ITEMS_SQL}) q JOIN item_lines l ON l.seq = q.seq WHERE NOT q.is_valid
UNION ALL
SELECT 'detail', q.seq, l.file_name, l.line, q.error
FROM ({INGEST_ORDER_DETAILS_SQL}) q JOIN detail_lines l ON l.seq = q.seq WHERE NOT q.is_valid"""

TIMED_LINE_QUARANTINE_SQL = f"""
SELECT q.line_id, l.line, q.error
FROM ({INGEST_TIMED_WORDS_SQL}) q JOIN timed_lines l ON l.line_id = q.line_id WHERE NOT q.is_valid"""

