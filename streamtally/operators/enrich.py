"""Two-stream enrichment of order items with order details, batch form.

Per order id there is one item slot and one detail slot, both empty at
first, and lines are taken in arrival order over both inputs:

* an item that finds a stored detail emits (item, detail) and empties the
  detail slot, storing nothing; otherwise it replaces the item slot;
* a detail that finds a stored item emits (item, detail) and leaves the item
  in place; otherwise it replaces the detail slot.

Once an item is stored it is never removed, so the rule reduces to a latch.
The latch closes at the first item not directly preceded by a detail of the
same order. Before it, each item pairs with the detail just before it; from
it on, each detail pairs with the latest item. One skew-safe running scan
per order (``ordered_scans``) finds each line's previous line and the latest
item; the latch is a per-order minimum. Each pair then picks up its
partner's values with one join on the partner's unique sequence number.

With one line per side and order this equals an inner join, which
``join_unique`` computes directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.scan import Layout, ordered_scans

ITEM, DETAIL = 0, 1


def _events(items: DataFrame, details: DataFrame, key: str, seq: str,
            with_values: bool = False) -> DataFrame:
    """Both inputs tagged by side; with ``with_values`` each side's value columns,
    null on the other side's rows."""
    if not with_values:
        return (items.select(key, seq, F.lit(ITEM).alias("side"))
                .unionByName(details.select(key, seq, F.lit(DETAIL).alias("side"))))
    item_vals = [c for c in items.columns if c not in (key, seq)]
    detail_vals = [c for c in details.columns if c not in (key, seq)]
    nulls = {f.name: F.lit(None).cast(f.dataType) for f in [*items.schema.fields, *details.schema.fields]}
    left = items.select(key, seq, F.lit(ITEM).alias("side"), *item_vals,
                        *[nulls[c].alias(c) for c in detail_vals])
    right = details.select(key, seq, F.lit(DETAIL).alias("side"),
                           *[nulls[c].alias(c) for c in item_vals], *detail_vals)
    return left.unionByName(right)


def slot_scan(items: DataFrame, details: DataFrame, key: str = "order_id",
              seq: str = "seq", with_values: bool = False,
              layout: Layout | None = None) -> DataFrame:
    """Every line with what the enrichment state looks like when it arrives.

    Columns: key, seq, side (0 item, 1 detail), prev_seq and prev_side (the
    order's previous line), last_item (seq of the latest item so far, this
    line included) and latched (true from the latch on); with
    ``with_values`` also both sides' value columns.

    One skew-safe scan gives the previous line (its sequence number and side
    packed into one value) and the latest item. The latch is the smallest
    sequence number of an item not directly preceded by a detail: a
    per-order minimum, which aggregates partially before its shuffle.
    """
    events = _events(items, details, key, seq, with_values)
    packed = F.col(seq) * 2 + F.col("side")
    scanned = ordered_scans(events, keys=[key], order_by=[seq], scans={
        "__prev": (packed, "max", False),
        "last_item": (F.when(F.col("side") == ITEM, F.col(seq)), "max", True),
    }, bucketing=layout)
    with_prev = scanned.withColumns({
        "prev_seq": F.floor(F.col("__prev") / 2).cast("long"),
        "prev_side": (F.col("__prev") % 2).cast("int"),
    }).drop("__prev")
    is_candidate = (F.col("side") == ITEM) & (
        F.col("prev_side").isNull() | (F.col("prev_side") == ITEM))
    latches = (with_prev.where(is_candidate).groupBy(key)
               .agg(F.min(seq).alias("__latch")))
    joined = with_prev.join(latches, on=key, how="left")
    latched = F.col("__latch").isNotNull() & (F.col(seq) >= F.col("__latch"))
    return joined.withColumn("latched", latched).drop("__latch")


def pair_ids(scan: DataFrame, key: str = "order_id", seq: str = "seq") -> DataFrame:
    """The emitted pairs as (key, item_seq, detail_seq)."""
    return _pairs(scan, key, seq).select(key, "item_seq", "detail_seq")


def _pairs(scan: DataFrame, key: str, seq: str) -> DataFrame:
    """Pair rows: the arriving line that emits, its partner's seq, and item/detail seqs."""
    before = (F.col("side") == ITEM) & ~F.col("latched") & (F.col("prev_side") == DETAIL)
    after = (F.col("side") == DETAIL) & F.col("latched")
    emitting = scan.where(before | after)
    partner = F.when(F.col("side") == ITEM, F.col("prev_seq")).otherwise(F.col("last_item"))
    return emitting.withColumns({
        "__partner": partner,
        "item_seq": F.when(F.col("side") == ITEM, F.col(seq)).otherwise(F.col("last_item")),
        "detail_seq": F.when(F.col("side") == DETAIL, F.col(seq)).otherwise(F.col("prev_seq")),
    })


def enrich_orders(items: DataFrame, details: DataFrame, key: str = "order_id",
                  seq: str = "seq", layout: Layout | None = None) -> DataFrame:
    """Pairs of the slot rule with both sides' columns.

    ``items`` and ``details`` hold valid lines with ``key``, ``seq`` (unique
    over both inputs) and their value columns. Output: key, item_seq,
    detail_seq, then the item's and the detail's value columns. The
    arriving line carries its own values; the partner's come from one join
    on its unique sequence number.
    """
    item_vals = [c for c in items.columns if c not in (key, seq)]
    detail_vals = [c for c in details.columns if c not in (key, seq)]
    pairs = _pairs(slot_scan(items, details, key, seq, with_values=True, layout=layout), key, seq)
    partners = _events(items, details, key, seq, with_values=True).select(
        F.col(seq).alias("__partner"),
        *[F.col(c).alias(f"__p_{c}") for c in item_vals + detail_vals])
    joined = pairs.join(partners, on="__partner", how="inner")
    own_item = F.col("side") == ITEM
    values = [F.when(own_item, F.col(c)).otherwise(F.col(f"__p_{c}")).alias(c) for c in item_vals]
    values += [F.when(own_item, F.col(f"__p_{c}")).otherwise(F.col(c)).alias(c) for c in detail_vals]
    return joined.select(key, "item_seq", "detail_seq", *values)


def pending_slots(items: DataFrame, details: DataFrame, key: str = "order_id",
                  seq: str = "seq", layout: Layout | None = None) -> DataFrame:
    """The slots each order still holds after all input: key, item_seq, detail_seq.

    After the latch the item slot holds the latest item and the detail slot
    stays empty; before it, the detail slot is full exactly when the order's
    last line is a detail. Orders with both slots empty give no row.
    """
    scan = slot_scan(items, details, key, seq, layout=layout)
    last = F.max_by(F.struct(F.col(seq).alias("s"), F.col("side").alias("d")), F.col(seq))
    state = scan.groupBy(key).agg(
        F.max(F.col("latched").cast("int")).alias("__latched"),
        F.max(F.when(F.col("side") == ITEM, F.col(seq))).alias("__item"),
        last.alias("__last"))
    item_seq = F.when(F.col("__latched") == 1, F.col("__item"))
    detail_seq = F.when((F.col("__latched") == 0) & (F.col("__last.d") == DETAIL), F.col("__last.s"))
    out = state.select(key, item_seq.alias("item_seq"), detail_seq.alias("detail_seq"))
    return out.where(F.col("item_seq").isNotNull() | F.col("detail_seq").isNotNull())


def unpaired_lines(items: DataFrame, details: DataFrame, key: str = "order_id",
                   seq: str = "seq", layout: Layout | None = None) -> DataFrame:
    """Valid lines the enrichment never put into a pair: side ('item'/'detail'), seq, key."""
    pairs = pair_ids(slot_scan(items, details, key, seq, layout=layout), key, seq)
    # A line counts as used only by a pair that holds it on its own side.
    used = (pairs.select(F.lit("item").alias("side"), F.col("item_seq").alias(seq))
            .unionByName(pairs.select(F.lit("detail").alias("side"), F.col("detail_seq").alias(seq))))
    lines = (items.select(F.lit("item").alias("side"), seq, key)
             .unionByName(details.select(F.lit("detail").alias("side"), seq, key)))
    return lines.join(used, on=["side", seq], how="left_anti").select("side", seq, key)


def join_unique(items: DataFrame, details: DataFrame, key: str = "order_id",
                seq: str = "seq") -> DataFrame:
    """Every pair of an item and a detail with equal key, arrival order ignored.

    The plain equi-join that the slot rule equals when keys are unique per
    side. Output as in :func:`enrich_orders`.
    """
    item_vals = items.withColumnRenamed(seq, "item_seq")
    detail_vals = details.withColumnRenamed(seq, "detail_seq")
    return item_vals.join(detail_vals, on=key, how="inner").select(
        key, "item_seq", "detail_seq",
        *[c for c in item_vals.columns if c not in (key, "item_seq")],
        *[c for c in detail_vals.columns if c not in (key, "detail_seq")])
