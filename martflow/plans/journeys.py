"""Jobs that follow visitors, customers and goods through the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import dimensions as dim
from martflow.operators import journeys as jn
from martflow.operators.baskets import goods_ordered_together as together
from martflow.operators.clicks import url_host
from martflow.plans.dimensions import sync_dimensions
from martflow.plans.events import cart_events, parsed_clicks
from martflow.plans.orders import current_order_lines, current_orders
from martflow.session import checkpoint_root


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of every known visitor with landing page, exit page and referring site."""
    clicks = parsed_clicks(spark, root, dedupe=False).filter("_ok").select(
        "topic_offset", "uid", F.unix_millis("_ts").alias("timestamp"), "requestUrl", url_host(F.col("referrer")).alias("referDomain"))
    return jn.visitor_sessions(clicks)


def ordered_goods(spark: SparkSession, root: str) -> DataFrame:
    """Current orders by the goods they hold, written down for use by several steps."""
    checkpoint_root(spark)
    orders = current_orders(spark, root).select("orderId", "userId", "createTime", "payTime")
    return jn.ordered_goods(orders, current_order_lines(spark, root)).checkpoint()


def cart_to_order(spark: SparkSession, root: str) -> DataFrame:
    """The order that each cart add led to, if any."""
    return jn.cart_to_order(cart_events(spark, root), ordered_goods(spark, root))


def goods_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Views, cart adds, orders and paid orders of every goods by day."""
    clicks = parsed_clicks(spark, root, dedupe=False).filter("_ok").select(
        "topic_offset", F.unix_millis("_ts").alias("timestamp"), "requestUrl")
    views = clicks.filter(F.col("requestUrl").startswith("/goods/")).distinct()  # copies of a line
    return jn.goods_funnel(views, cart_events(spark, root), ordered_goods(spark, root), dim.goods(sync_dimensions(spark, root)))


def goods_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of goods that customers order together."""
    checkpoint_root(spark)
    items = current_order_lines(spark, root).filter("orderId IS NOT NULL AND goodsId IS NOT NULL").select("orderId", "goodsId").distinct()
    return together(items.checkpoint())
