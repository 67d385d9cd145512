"""Conversion funnel and the one-row dashboard snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FUNNEL_STAGES = ("browse", "cart", "order", "pay")


def order_funnel(spark: SparkSession, carts: DataFrame, order_facts: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """Counts of one UTC day for the stages after browsing; stages are counted independently."""
    on_day = lambda text: F.coalesce(F.startswith(text, F.lit(day)), F.lit(False))
    cart = carts.filter(on_day(F.col("addTime"))).select(F.lit("cart").alias("stage"))
    order = order_facts.filter(on_day(F.col("createTime"))).select(F.lit("order").alias("stage"))
    pay = orders.filter(on_day(F.col("payTime"))).select(F.lit("pay").alias("stage"))
    counts = cart.unionByName(order).unionByName(pay).groupBy("stage").agg(F.count(F.lit(1)).alias("count"))
    stages = spark.createDataFrame([(s, i) for i, s in enumerate(FUNNEL_STAGES) if i], "stage string, _o int")
    return (stages.join(counts, "stage", "left")
            .select("stage", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "_o"))


def conversion_funnel(clicks: DataFrame, later_stages: DataFrame, day: str) -> DataFrame:
    """All four stages: the day's clicks, then what ``order_funnel`` gives."""
    on_day = clicks.filter(F.to_date(F.timestamp_millis("timestamp")) == F.to_date(F.lit(day)))
    browse = on_day.agg(F.count(F.lit(1)).alias("count")).select(F.lit(FUNNEL_STAGES[0]).alias("stage"), "count", F.lit(0).alias("_o"))
    return browse.unionByName(later_stages)


def _sorted_structs(df: DataFrame, order_col: str, fields) -> Column:
    """All rows of a small panel as an array of structs, sorted."""
    return F.transform(
        F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("_k"),
                                             *[F.col(f) for f in fields]))),
        lambda x: F.struct(*[x[f].alias(f) for f in fields]))


def one_row(df: DataFrame, name: str, column: Column) -> Column:
    """A panel folded into one value, read back as a scalar subquery."""
    return df.agg(column.alias(name)).scalar().alias(name)


def dashboard_snapshot(spark: SparkSession, as_of: str, panels: dict) -> DataFrame:
    """All panels at one instant as a single nested row.

    Every panel is already a small aggregate (at most a few dozen rows),
    so gathering each into one array is bounded whatever the input size.
    Each panel becomes a scalar subquery: it runs once and its single value
    is placed in the row, with no join between panels.  The funnel starts
    with the page views of the traffic panel, so clicks are counted once.
    """
    traffic = one_row(panels["traffic"], "traffic", F.struct(
        F.coalesce(F.sum("pv"), F.lit(0)).cast("bigint").alias("pv"),
        F.coalesce(F.sum("uv"), F.lit(0)).cast("bigint").alias("uv"),
        F.coalesce(F.sum("ips"), F.lit(0)).cast("bigint").alias("ips")))
    later_stages = one_row(panels["funnel"], "laterStages", _sorted_structs(panels["funnel"], "_o", ["stage", "count"]))
    # Both are global aggregates: exactly one row each.
    order_counts = panels["orderCounts"].select(
        F.struct("dayOrders", "weekOrders", "monthOrders")).scalar().alias("orderCounts")
    sales = panels["sales"].select(F.struct("daySales", "monthSales")).scalar().alias("sales")
    area_orders = one_row(panels["areaOrders"], "areaOrders",
                          _sorted_structs(panels["areaOrders"], "areaId", ["areaId", "areaName", "orders"]))
    hourly = one_row(panels["hourlySales"], "hourlySales",
                     _sorted_structs(panels["hourlySales"], "hour", ["hour", "sales"]))
    week_sales = one_row(panels["weekSales"], "weekSales",
                         _sorted_structs(panels["weekSales"], "day", ["day", "weekday", "thisWeek", "lastWeek"]))
    week_orders = one_row(panels["weekOrders"], "weekOrders",
                          _sorted_structs(panels["weekOrders"], "day", ["day", "weekday", "orders"]))
    top_sales_rows = panels["topSales"].withColumn(
        "sales", F.when(F.col("sales") < 0, F.ceil("sales")).otherwise(F.floor("sales")).cast("bigint"))
    top_sales = one_row(top_sales_rows, "topSales",
                        _sorted_structs(top_sales_rows, "rank", ["rank", "areaId", "areaName", "sales"]))
    top_orders = one_row(panels["topOrders"], "topOrders",
                         _sorted_structs(panels["topOrders"], "rank",
                                         ["rank", "areaId", "areaName", "orders", "share"]))
    browse = F.struct(F.lit(FUNNEL_STAGES[0]).alias("stage"), F.col("traffic.pv").alias("count"))
    return spark.range(1).select(
        F.to_timestamp(F.lit(as_of)).alias("asOf"), traffic, later_stages, order_counts, sales,
        area_orders, hourly, week_sales, week_orders, top_sales, top_orders).select(
        "asOf", "traffic", F.concat(F.array(browse), "laterStages").alias("funnel"), "orderCounts", "sales",
        "areaOrders", "hourlySales", "weekSales", "weekOrders", "topSales", "topOrders")
