"""What visitors and customers do in turn: visits, and orders after cart adds.

A busy crawler or a popular goods may stand behind a large part of all
events, so nothing here gathers the events of one key in one task.  Keys are
cut into blocks of time, and only a few rows of each block meet again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.text import text_to_long
from martflow.operators.orders import parse_utc_time

# A pause of this length ends a visit.
SESSION_GAP_MS = 1_800_000
# Stretch of one visitor's clicks that a task looks at.
CLICK_BLOCK_MS = 300_000
# Stretch of one customer's events on one goods that a task looks at.
LOOKUP_BLOCK_S = 86_400
# A goods page's path in the shop.
GOODS_PAGE = r"^/goods/([0-9]+)\.html$"


def visitor_sessions(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS, block_ms: int = CLICK_BLOCK_MS) -> DataFrame:
    """Visits: the clicks of a visitor without a pause of ``gap_ms`` or more.

    ``clicks`` has topic_offset, uid, timestamp (epoch ms), requestUrl and
    referDomain; rows that share a topic_offset are copies.  The visitor
    ``-`` is nobody in particular and left out.

    Clicks are first put together within blocks of time.  What remains, at
    most one row for each block and pause, is joined across blocks.
    """
    block = F.floor(F.col("timestamp") / F.lit(block_ms))
    in_block = Window.partitionBy("uid", "_block").orderBy("timestamp", "topic_offset")
    position = F.struct("timestamp", "topic_offset")
    pieces = (clicks.filter("uid <> '-'").withColumn("_block", block)
              .withColumn("_copy", F.lag("topic_offset").over(in_block) == F.col("topic_offset"))
              .withColumn("_opens", F.col("timestamp") - F.lag("timestamp").over(in_block) >= gap_ms)
              .withColumn("_visit", F.count_if("_opens").over(in_block))
              .filter(F.col("_copy").isNull() | ~F.col("_copy"))
              .groupBy("uid", "_block", "_visit")
              .agg(F.min("timestamp").alias("startTime"), F.max("timestamp").alias("endTime"), F.count("*").alias("clicks"),
                   F.min_by(F.struct(F.col("requestUrl").alias("url"), "referDomain"), position).alias("first"),
                   F.max_by("requestUrl", position).alias("exitUrl")))
    by_visitor = Window.partitionBy("uid").orderBy("startTime")
    return (pieces.withColumn("_opens", F.col("startTime") - F.lag("endTime").over(by_visitor) >= gap_ms)
            .withColumn("_visit", F.count_if("_opens").over(by_visitor))
            .groupBy("uid", "_visit")
            .agg(F.min("startTime").alias("startTime"), F.max("endTime").alias("endTime"), F.sum("clicks").alias("clicks"),
                 F.min_by("first", "startTime").alias("first"), F.max_by("exitUrl", "startTime").alias("exitUrl"))
            .select("uid", "startTime", "endTime", "clicks", F.col("first.url").alias("landingUrl"), "exitUrl", "first.referDomain"))


def first_at_or_after(facts: DataFrame, events: DataFrame, keys: list[str], time: str, out: str,
                      block: int = LOOKUP_BLOCK_S) -> DataFrame:
    """Attach ``out``: the first event of the same keys at or after each fact.

    Both sides have ``keys`` and the number ``time``; ``events`` also has
    ``event``, a struct whose order decides between events at one time.  A
    fact with a null among these finds nothing.

    Facts and events are walked through backwards, in blocks of time.  Each
    block with facts also gets the first event after it, so no key is
    gathered in one task and no fact meets more than one event.
    """
    kind = events.schema["event"].dataType.simpleString()
    known = F.lit(True)
    for c in (*keys, time):
        known = known & F.col(c).isNotNull()
    # facts that can't find anything are spread evenly
    in_block = F.when(known, F.floor(F.col(time) / F.lit(block))).otherwise(F.xxhash64(*facts.columns))
    asked = facts.select(*keys, F.col(time).alias("_t"), in_block.alias("_block"), F.struct(*facts.columns).alias("_fact"),
                         F.lit(None).cast(kind).alias("event"))
    events = events.filter(known).select(*keys, F.col(time).alias("_t"), F.floor(F.col(time) / F.lit(block)).alias("_block"), "event")
    firsts = events.groupBy(*keys, "_block").agg(F.min(F.struct("_t", "event")).alias("_first"))
    blocks = (asked.filter("_t IS NOT NULL").select(*keys, "_block").distinct()
              .withColumn("_first", F.lit(None).cast(firsts.schema["_first"].dataType)))
    backwards = (Window.partitionBy(*keys).orderBy(F.desc("_block"), F.col("_first").isNotNull())
                 .rowsBetween(Window.unboundedPreceding, -1))
    after = (blocks.unionByName(firsts).withColumn("_next", F.last("_first", ignorenulls=True).over(backwards))
             .filter("_first IS NULL AND _next IS NOT NULL").select(*keys, "_next._t", "_block", "_next.event"))
    rows = asked.unionByName(events.unionByName(after), allowMissingColumns=True)
    order = (Window.partitionBy(*keys, "_block").orderBy(F.desc("_t"), F.col("_fact").isNotNull(), F.desc("event"))
             .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn(out, F.last("event", ignorenulls=True).over(order))
            .filter("_fact IS NOT NULL").select("_fact.*", out))


def _seconds(text: Column) -> Column:
    return F.unix_seconds(parse_utc_time(text))


def ordered_goods(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order once for every goods it holds: the order's fields and goodsId."""
    held = lines.filter("orderId IS NOT NULL AND goodsId IS NOT NULL").select("orderId", "goodsId").distinct()
    return orders.join(held, "orderId")


def cart_to_order(carts: DataFrame, ordered: DataFrame, block: int = LOOKUP_BLOCK_S) -> DataFrame:
    """For every cart add, the first order at or after it in which the same
    user took the same goods; null if there is none.

    ``carts`` has topic_offset, userId, goodsId and addTime; ``ordered`` has
    orderId, userId, goodsId and createTime.
    """
    asked = carts.select("topic_offset", "userId", "goodsId", "addTime", text_to_long(F.col("userId")).alias("_user"),
                         text_to_long(F.col("goodsId")).alias("_goods"), _seconds(F.col("addTime")).alias("_time"))
    events = ordered.select(F.col("userId").alias("_user"), F.col("goodsId").alias("_goods"), _seconds(F.col("createTime")).alias("_time"),
                            F.struct("orderId", F.col("createTime").alias("orderTime")).alias("event"))
    found = first_at_or_after(asked, events, ["_user", "_goods"], "_time", "_order", block)
    return found.select("topic_offset", "userId", "goodsId", "addTime", "_order.orderId", "_order.orderTime")


def goods_funnel(clicks: DataFrame, carts: DataFrame, ordered: DataFrame, goods: DataFrame) -> DataFrame:
    """Page views, cart adds, orders and paid orders of every goods by UTC day.

    ``clicks`` has timestamp and requestUrl, ``carts`` goodsId and addTime,
    ``ordered`` one row for each order and goods.  Stages are counted each on
    its own; goods without a name stay.
    """
    page = F.regexp_extract(F.substring_index("requestUrl", "?", 1), GOODS_PAGE, 1)
    stages = {
        "views": clicks.select(F.to_date(F.timestamp_millis("timestamp")).alias("day"), page.try_cast("bigint").alias("goodsId")),
        "cartAdds": carts.select(F.to_date(parse_utc_time(F.col("addTime"))).alias("day"), text_to_long(F.col("goodsId")).alias("goodsId")),
        "orders": ordered.select(F.to_date(parse_utc_time(F.col("createTime"))).alias("day"), "goodsId"),
        "paidOrders": ordered.select(F.to_date(parse_utc_time(F.col("payTime"))).alias("day"), "goodsId"),
    }
    counted = None
    for stage, rows in stages.items():
        part = (rows.filter("day IS NOT NULL AND goodsId IS NOT NULL").groupBy("day", "goodsId").count()
                .select("day", "goodsId", *[(F.col("count") if s == stage else F.lit(0)).cast("bigint").alias(s) for s in stages]))
        counted = part if counted is None else counted.unionByName(part)
    return (counted.groupBy("day", "goodsId").agg(*[F.sum(s).alias(s) for s in stages])
            .join(goods.select("goodsId", "goodsName"), "goodsId", "left")
            .select("day", "goodsId", "goodsName", *stages))
