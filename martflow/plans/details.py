"""Jobs that build the wide order-line and goods records and repair orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.text import text_to_long
from martflow.operators import dimensions as dim
from martflow.operators import order_detail as od
from martflow.operators import orders as o
from martflow.operators.changes import accepted_changes, route
from martflow.plans.changes import changes

# Day whose order lines are repriced from the goods.
BACKFILL_DAY = "2026-11-15"
# Period whose orders get their totals recomputed (UTC, end exclusive).
RECOMPUTE_START = "2026-11-10 00:00:00"
RECOMPUTE_END = "2026-11-20 00:00:00"
REFUND_STATUSES = (10, 11)


def order_lines_wide(spark: SparkSession, root: str) -> DataFrame:
    """Inserted order lines enriched as of their log position."""
    return od.order_lines_wide(changes(spark, root))


def order_detail(spark: SparkSession, root: str) -> DataFrame:
    """The order detail table: latest enriched line per ogId."""
    return od.upsert_order_detail(od.order_lines_wide(changes(spark, root), keep_position=True))


def scan_order_detail(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the order detail table as text; only their lines are enriched."""
    log = changes(spark, root)
    inserted = route(accepted_changes(log), "shop_order_goods", "insert").select("key").distinct()
    first = [row.key for row in inserted.orderBy("key").limit(n).collect()]
    needed = log.filter((F.col("tableName") != "shop_order_goods") | text_to_long(F.col("columns")["ogId"]).isin(first))
    return od.scan_order_detail(od.upsert_order_detail(od.order_lines_wide(needed, keep_position=True)), n)


def goods_wide(spark: SparkSession, root: str) -> DataFrame:
    return od.goods_wide(changes(spark, root))


def derive_refunds(spark, root, statuses=REFUND_STATUSES):
    ch = changes(spark, root)
    return od.derive_refunds(o.current_orders(ch), o.current_order_lines(ch), statuses)


def backfill_order_lines(spark, root, day=BACKFILL_DAY):
    ch = changes(spark, root)
    return od.backfill_order_lines(o.current_order_lines(ch), o.current_orders(ch),
                                   dim.goods(dim.sync_dimensions(ch)), day)


def recompute_order_totals(spark, root, start=RECOMPUTE_START, end=RECOMPUTE_END):
    ch = changes(spark, root)
    return od.recompute_order_totals(o.current_orders(ch), o.current_order_lines(ch), start, end)
