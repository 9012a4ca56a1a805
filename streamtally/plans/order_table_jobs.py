"""Order reports kept current from the item and detail lines as they arrive.

Every micro-batch is merged into a table of orders, in which the newest line of
each side wins, whatever the order in which lines are read. For each order that
changes, its old amount is taken back from the daily sales and its new one is
added, so the report never needs a recount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.ingest import parse_order_details, parse_order_items, quarantine, valid_rows
from streamtally.plans.order_jobs import VALID_ORDER_LINES_SQL
from streamtally.session import scratch_path, use_utc
from streamtally.sources.tables import read_table_stream
from streamtally.streaming.runner import run_to_end
from streamtally.streaming.tables import MergedTable

ITEM = ("item_seq", "product_name", "price")
DETAIL = ("detail_seq", "order_date", "address")
# Sums of amounts are taken back exactly in decimals, which doubles would not allow.
AMOUNT = "decimal(38,10)"


def order_table(spark: SparkSession, path: str) -> MergedTable:
    """Orders with an ``item`` and a ``detail`` struct, each from its line with the greatest seq."""
    return MergedTable(spark, path, ["order_id"], {"item": F.max("item"), "detail": F.max("detail")})


def sales_table(spark: SparkSession, path: str) -> MergedTable:
    """Number of orders and revenue of each day and product."""
    return MergedTable(spark, path, ["day", "product_name"], {
        "orders": F.sum("orders"), "revenue": F.sum("revenue").cast(AMOUNT)})


def newest_sides(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newest item and detail of each order among raw ``lines``, and the invalid lines."""
    raw = ["side", "file_name", "line"]
    items = parse_order_items(lines.where("side = 'item'"), "seq", keep=raw).withColumnRenamed("seq", "item_seq")
    details = parse_order_details(lines.where("side = 'detail'"), "seq", keep=raw).withColumnRenamed("seq", "detail_seq")
    item = valid_rows(items).select("order_id", F.struct(*ITEM).alias("item"))
    detail = valid_rows(details).select("order_id", F.struct(*DETAIL).alias("detail"))
    newest = item.unionByName(detail, allowMissingColumns=True).groupBy("order_id").agg(
        F.max("item").alias("item"), F.max("detail").alias("detail"))
    invalid = [quarantine(side).select(F.col(seq).alias("seq"), *raw, "error")
               for side, seq in ((items, "item_seq"), (details, "detail_seq"))]
    return newest, invalid[0].unionByName(invalid[1])


def sales_of(orders: DataFrame, sign: int) -> DataFrame:
    """Day, product, number and amount of the orders that have both sides, times ``sign``.

    The day is the date that the order date starts with, or null.
    """
    found = F.regexp_extract("detail.order_date", r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})", 1)
    both = orders.where(F.col("item").isNotNull() & F.col("detail").isNotNull())
    return both.select(F.translate(found, "/", "-").try_cast("date").alias("day"),
                       F.col("item.product_name").alias("product_name"), F.lit(sign).cast("long").alias("orders"),
                       (F.col("item.price").try_cast(AMOUNT) * sign).cast(AMOUNT).alias("revenue"))


def merge_order_lines(orders: MergedTable, sales: MergedTable | None, invalid_path: str):
    """A ``foreachBatch`` function that merges raw order lines into ``orders`` and, if given, ``sales``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        newest, invalid = newest_sides(batch)
        newest = newest.persist()
        try:
            invalid.write.mode("overwrite").parquet(f"{invalid_path}/batch={batch_id}")
            if sales is not None:
                # The orders as they were before this micro-batch, also when it is replayed.
                known = orders.current(before=batch_id)
                old = known.join(newest.select("order_id"), "order_id", "left_semi") if known is not None else newest.limit(0)
                new = orders.merged(old.unionByName(newest))
                changes = sales_of(old, -1).unionByName(sales_of(new, 1))
                sales.merge(sales.merged(changes).where("orders != 0 or revenue != 0"), batch_id)
            orders.merge(newest, batch_id)
        finally:
            newest.unpersist()
            batch.unpersist()
    return merge


def read_order_lines(spark: SparkSession, data_dir: str, path: str, checkpoint: str | None, with_sales: bool,
                     max_files_per_trigger: int | None) -> tuple[MergedTable, MergedTable]:
    """Merge all item and detail lines not read before into the tables below ``path``."""
    use_utc(spark)
    lines = [read_table_stream(spark, data_dir, f"{side}_lines", max_files_per_trigger).select(
        F.lit(side).alias("side"), "seq", "file_name", "line") for side in ("item", "detail")]
    orders, sales = order_table(spark, f"{path}/orders"), sales_table(spark, f"{path}/sales")
    run_to_end(lines[0].unionByName(lines[1]), checkpoint=checkpoint or f"{path}/checkpoint",
               for_each_batch=merge_order_lines(orders, sales if with_sales else None, f"{path}/invalid"))
    return orders, sales


def current_order_table(spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """One row for each order with its newest item and newest detail; a side without a valid line is null.

    Invalid lines go to ``invalid`` below ``path``. Called again with the same ``path``
    and ``checkpoint``, it reads only what is new.
    """
    path = path or scratch_path(spark, "orders")
    orders, _ = read_order_lines(spark, data_dir, path, checkpoint, False, max_files_per_trigger)
    return orders.current().select("order_id", *[F.col("item")[c].alias(c) for c in ITEM],
                                   *[F.col("detail")[c].alias(c) for c in DETAIL])


def daily_product_sales(spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders and revenue of each day and product, every order counted once with its newest lines."""
    path = path or scratch_path(spark, "sales")
    _, sales = read_order_lines(spark, data_dir, path, checkpoint, True, max_files_per_trigger)
    return sales.current().where("orders != 0").withColumn("revenue", F.col("revenue").cast("double"))


CURRENT_ORDER_TABLE_SQL = f"""WITH {VALID_ORDER_LINES_SQL},
i AS (SELECT order_id, max(seq) AS seq FROM items GROUP BY order_id),
d AS (SELECT order_id, max(seq) AS seq FROM details GROUP BY order_id)
SELECT coalesce(i.order_id, d.order_id) AS order_id, i.seq AS item_seq, items.product_name, items.price,
       d.seq AS detail_seq, details.order_date, details.address
FROM i FULL JOIN d ON i.order_id = d.order_id
LEFT JOIN items ON items.seq = i.seq LEFT JOIN details ON details.seq = d.seq"""

DAILY_PRODUCT_SALES_SQL = f"""SELECT
  TRY_CAST(replace(regexp_extract(order_date, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})'),
                   '/', '-') AS DATE) AS day,
  product_name, count(*) AS orders, CAST(sum(CAST(price AS DECIMAL(28,10))) AS DOUBLE) AS revenue
FROM ({CURRENT_ORDER_TABLE_SQL}) WHERE item_seq IS NOT NULL AND detail_seq IS NOT NULL GROUP BY ALL"""
