"""Order rollup and the dashboard metrics read from it.

``order_rollup`` pre-aggregates order facts into one-minute buckets by
area and status; every metric scans only the rollup.  A trailing period X
at ``as_of`` means ``__time`` in ``[as_of - X, as_of)``.  Each metric is one
pruned scan with conditional sums, so the rollup is read once per metric.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.operators.orders import parse_utc_time

MONEY = "decimal(28,2)"

# Weekday labels, Sunday first (Spark's dayofweek numbers 1 = Sunday).
WEEKDAY_LABELS = ("周日", "周一", "周二", "周三", "周四", "周五", "周六")


def order_rollup(facts: DataFrame) -> DataFrame:
    """Order count and summed totalMoney per minute, area and status."""
    t = F.date_trunc("minute", parse_utc_time(F.col("createTime")))
    money = F.col("totalMoney").try_cast("decimal(18,2)")  # null if too large for any real order
    return (facts.withColumn("__time", t).filter(F.col("__time").isNotNull())
            .groupBy("__time", "areaId", "orderStatus")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.coalesce(F.sum(money), F.lit(0).cast(MONEY))
                 .try_cast("decimal(18,2)").alias("totalMoney")))  # null if even the sum is too large


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(value))


def trailing(as_of, interval: str) -> Column:
    """``__time`` in ``[as_of - interval, as_of)``; interval is SQL text."""
    end = _ts(as_of)
    start = end - F.expr(f"INTERVAL {interval}")
    return (F.col("__time") >= start) & (F.col("__time") < end)


def _within(as_of, longest: str) -> Column:
    """Scan filter for the longest period, so the scan reads only that."""
    return trailing(as_of, longest)


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value))


def order_counts(rollup: DataFrame, as_of) -> DataFrame:
    """Orders in the trailing 1, 7 and 30 days (a month is 30 days here)."""
    c = F.col("count")
    return (rollup.filter(_within(as_of, "30 DAYS"))
            .agg(F.coalesce(_sum_if(trailing(as_of, "1 DAY"), c), F.lit(0)).cast("bigint").alias("dayOrders"),
                 F.coalesce(_sum_if(trailing(as_of, "7 DAYS"), c), F.lit(0)).cast("bigint").alias("weekOrders"),
                 F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("monthOrders")))


def order_counts_long(rollup: DataFrame, as_of) -> DataFrame:
    """Orders in the trailing day, calendar month and calendar year."""
    c = F.col("count")
    return (rollup.filter(_within(as_of, "1 YEAR"))
            .agg(F.coalesce(_sum_if(trailing(as_of, "1 DAY"), c), F.lit(0)).cast("bigint").alias("dayOrders"),
                 F.coalesce(_sum_if(trailing(as_of, "1 MONTH"), c), F.lit(0)).cast("bigint").alias("monthOrders"),
                 F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("yearOrders")))


def _money_sum(cond: Column | None = None) -> Column:
    v = F.col("totalMoney")
    s = F.sum(v) if cond is None else _sum_if(cond, v)
    return F.coalesce(s, F.lit(0)).cast(MONEY)


def zero_padded(amount: Column, width: int = 10) -> Column:
    """Truncate toward zero and left-pad with zeros to ``width``; never cut."""
    whole = F.when(amount < 0, F.ceil(amount)).otherwise(F.floor(amount)).cast("bigint")
    return F.format_string(f"%0{width}d", whole)


def sales_totals(rollup: DataFrame, as_of) -> DataFrame:
    """Trailing-day and trailing-month sales as zero-padded whole numbers."""
    agg = (rollup.filter(_within(as_of, "1 MONTH"))
           .agg(_money_sum(trailing(as_of, "1 DAY")).alias("d"),
                _money_sum().alias("m")))
    return agg.select(zero_padded(F.col("d")).alias("daySales"),
                      zero_padded(F.col("m")).alias("monthSales"))


def sales_totals_long(rollup: DataFrame, as_of) -> DataFrame:
    """Trailing calendar-month and calendar-year sales."""
    return (rollup.filter(_within(as_of, "1 YEAR"))
            .agg(_money_sum(trailing(as_of, "1 MONTH")).alias("monthSales"),
                 _money_sum().alias("yearSales")))


def orders_by_area(rollup: DataFrame, areas: DataFrame, as_of) -> DataFrame:
    """Trailing-day orders per known area, with names."""
    per_area = (rollup.filter(trailing(as_of, "1 DAY"))
                .groupBy("areaId").agg(F.sum("count").cast("bigint").alias("orders")))
    names = areas.select(F.col("id").alias("_id"), F.col("name").alias("areaName"))
    return (per_area.join(names,
                          per_area["areaId"].cast("bigint") == F.col("_id"))
            .select("areaId", "areaName", "orders"))


def hourly_sales(spark: SparkSession, rollup: DataFrame, as_of,
                 lookback: str = "1 HOUR") -> DataFrame:
    """Sales by UTC hour of day over the lookback, in 24 zero-filled rows."""
    per_hour = (rollup.filter(trailing(as_of, lookback))
                .groupBy(F.hour("__time").alias("hour"))
                .agg(F.sum("totalMoney").alias("_s")))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return (hours.join(per_hour, "hour", "left")
            .select("hour", F.coalesce("_s", F.lit(0)).cast(MONEY).alias("sales")))


def last_day(as_of) -> Column:
    """D0: the UTC date of the last instant before as_of."""
    return F.to_date(_ts(as_of) - F.expr("INTERVAL 1 MICROSECOND"))


def week_days(spark: SparkSession, as_of, days: int = 7) -> DataFrame:
    d0 = last_day(as_of)
    return (spark.range(days)
            .select(F.date_sub(d0, (days - 1 - F.col("id")).cast("int")).alias("day")))


def weekday_label(day: Column) -> Column:
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.element_at(labels, F.dayofweek(day))


def week_over_week_sales(spark: SparkSession, rollup: DataFrame, as_of) -> DataFrame:
    """Daily sales of days D0-6..D0 beside the same weekdays a week earlier."""
    end = _ts(as_of)
    d0 = last_day(as_of)
    scan = rollup.filter((F.col("__time") < end)
                         & (F.to_date("__time") >= F.date_sub(d0, 13)))
    per_day = (scan.groupBy(F.to_date("__time").alias("_d"))
               .agg(F.sum("totalMoney").alias("_s")))
    this_week = per_day.select(F.col("_d").alias("day"), F.col("_s").alias("_this"))
    last_week = per_day.select(F.date_add("_d", 7).alias("day"),
                               F.col("_s").alias("_last"))
    return (week_days(spark, as_of)
            .join(this_week, "day", "left").join(last_week, "day", "left")
            .select("day", weekday_label(F.col("day")).alias("weekday"),
                    F.coalesce("_this", F.lit(0)).cast(MONEY).alias("thisWeek"),
                    F.coalesce("_last", F.lit(0)).cast(MONEY).alias("lastWeek")))


def daily_orders_week(spark: SparkSession, rollup: DataFrame, as_of) -> DataFrame:
    """Orders per day for days D0-6..D0, labelled by weekday."""
    end = _ts(as_of)
    d0 = last_day(as_of)
    scan = rollup.filter((F.col("__time") < end)
                         & (F.to_date("__time") >= F.date_sub(d0, 6)))
    per_day = (scan.groupBy(F.to_date("__time").alias("day"))
               .agg(F.sum("count").alias("_n")))
    return (week_days(spark, as_of).join(per_day, "day", "left")
            .select("day", weekday_label(F.col("day")).alias("weekday"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("orders")))


def order_time_series(rollup: DataFrame, as_of) -> DataFrame:
    """Orders per rollup minute over the trailing seven days."""
    return (rollup.filter(trailing(as_of, "7 DAYS"))
            .groupBy("__time").agg(F.sum("count").cast("bigint").alias("orders")))


def _rank_first(df: DataFrame, metric: str, k: int) -> DataFrame:
    """First k rows by metric desc, ties by areaId asc (null last), ranked.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject); the
    rank is added on those k rows only.
    """
    top = df.orderBy(F.col(metric).desc(), F.col("areaId").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col(metric).desc(), F.col("areaId").asc_nulls_last())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_areas_by_sales(rollup: DataFrame, areas: DataFrame, as_of, k: int = 4) -> DataFrame:
    """Top k areas by trailing-day sales; names joined after ranking."""
    per_area = (rollup.filter(trailing(as_of, "1 DAY")).groupBy("areaId")
                .agg(F.sum("totalMoney").cast(MONEY).alias("sales")))
    ranked = _rank_first(per_area, "sales", k)
    names = areas.select(F.col("id").alias("_id"), F.col("name").alias("areaName"))
    return (ranked.join(names, F.col("areaId").cast("bigint") == F.col("_id"))
            .select("rank", "areaId", "areaName", "sales"))


def top_areas_by_orders(rollup: DataFrame, areas: DataFrame, as_of, k: int = 8) -> DataFrame:
    """Top k areas by trailing-day orders, with each one's share of the list."""
    per_area = (rollup.filter(trailing(as_of, "1 DAY")).groupBy("areaId")
                .agg(F.sum("count").cast("bigint").alias("orders")))
    ranked = _rank_first(per_area, "orders", k)
    names = areas.select(F.col("id").alias("_id"), F.col("name").alias("areaName"))
    named = ranked.join(names, F.col("areaId").cast("bigint") == F.col("_id"))
    total = F.sum("orders").over(Window.partitionBy())
    return named.select("rank", "areaId", "areaName", "orders",
                        (F.col("orders") / total).cast("double").alias("share"))


def top_areas_completed(orders: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Top k areas by received (status 2) orders created in the trailing day."""
    created = parse_utc_time(F.col("createTime"))
    end = _ts(as_of)
    recent = orders.filter((F.col("orderStatus") == 2) & (created >= end - F.expr("INTERVAL 1 DAY"))
                           & (created < end))
    per_area = recent.groupBy("areaId").agg(F.count(F.lit(1)).alias("orders"))
    return _rank_first(per_area, "orders", k).select("rank", "areaId", "orders")


def top_days_completed(orders: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Days of the month ranked by received orders of the trailing 7 days."""
    created = parse_utc_time(F.col("createTime"))
    end = _ts(as_of)
    recent = orders.filter((F.col("orderStatus") == 2) & (created >= end - F.expr("INTERVAL 7 DAYS"))
                           & (created < end))
    per_day = (recent.groupBy(F.dayofmonth(created).alias("dayOfMonth"))
               .agg(F.count(F.lit(1)).alias("orders")))
    top = per_day.orderBy(F.col("orders").desc(), "dayOfMonth").limit(k)
    w = Window.orderBy(F.col("orders").desc(), "dayOfMonth")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "dayOfMonth", "orders")
