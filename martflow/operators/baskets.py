"""Goods that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Goods of one order that are paired with as many others in one go.
PART_SIZE = 256


def goods_pairs(items: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """Number of orders for each pair of goods that at least one order holds.

    ``items`` has distinct (orderId, goodsId).  A large order is dealt into
    parts of about ``part_size`` goods, and each two of its parts are joined
    on their own, so its pairs are made by many tasks.  Every pair meets once.
    """
    sizes = items.groupBy("orderId").count().filter("count > 1")
    dealt = (items.join(sizes, "orderId")
             .withColumn("parts", F.ceil(F.col("count") / F.lit(part_size)).cast("int"))
             .withColumn("part", F.pmod(F.xxhash64("goodsId"), F.col("parts")).cast("int")))
    low = dealt.select("orderId", F.col("goodsId").alias("a"), F.col("part").alias("low"), F.explode(F.expr("sequence(part, parts - 1)")).alias("high"))
    high = dealt.select("orderId", F.col("goodsId").alias("b"), F.explode(F.expr("sequence(0, part)")).alias("low"), F.col("part").alias("high"))
    met = low.join(high, ["orderId", "low", "high"]).filter("low < high OR a < b")
    return met.groupBy(F.least("a", "b").alias("goodsA"), F.greatest("a", "b").alias("goodsB")).agg(F.count("*").alias("orders"))


def goods_ordered_together(items: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """Pairs of goods with how often they share an order, and how much more
    often than if customers chose goods independently (lift).

    ``items`` has distinct (orderId, goodsId) without nulls.
    """
    single = items.groupBy("goodsId").agg(F.count("*").alias("orders"))
    total = items.agg(F.countDistinct("orderId")).scalar()
    lift = F.col("orders") * total.cast("double") / (F.col("ordersA").cast("double") * F.col("ordersB"))
    return (goods_pairs(items, part_size)
            .join(single.select(F.col("goodsId").alias("goodsA"), F.col("orders").alias("ordersA")), "goodsA")
            .join(single.select(F.col("goodsId").alias("goodsB"), F.col("orders").alias("ordersB")), "goodsB")
            .select("goodsA", "goodsB", "orders", "ordersA", "ordersB", lift.alias("lift")))
