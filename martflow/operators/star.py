"""Daily star schema: order-line fact with category, shop and payment
snapshots, all partitioned by ``dt``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ("region_id", "region_name", "cat_1t_id", "cat_1t_name", "payment_id", "payment_name")


def sales_by_region_category_payment(fact: DataFrame, cats: DataFrame, shops: DataFrame,
                                     payments: DataFrame, dt: str) -> DataFrame:
    """Distinct orders and pay money of one day by region, top category and
    payment method.

    Every input is filtered on ``dt`` first, so a table stored by date
    reads one partition.  The snapshots are small per day and adaptive
    execution broadcasts them; the fact is never shuffled for the joins.
    The distinct-order count is planned on (group, order_id), so a big
    group is combined map-side.
    """
    day = F.col("dt") == dt
    f = fact.filter(day).select("order_id", "goods_cat_3d_id", "shop_id", "payment_id", "pay_money")
    c = cats.filter(day).select(F.col("cat_3d_id"), "cat_1t_id", "cat_1t_name")
    s = shops.filter(day).select(F.col("shop_id").alias("_shop"), "region_id", "region_name")
    p = payments.filter(day).select(F.col("payment_id").alias("_pay"), "payment_name")
    joined = (f.join(c, f["goods_cat_3d_id"] == c["cat_3d_id"], "left")
              .join(s, f["shop_id"] == F.col("_shop"), "left")
              .join(p, f["payment_id"] == F.col("_pay"), "left"))
    return (joined.groupBy(*GROUP)
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.sum("pay_money").cast("decimal(28,2)").alias("pay_money")))
