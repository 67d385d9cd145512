"""Order jobs and the dashboard metrics over the order rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import metrics as m
from martflow.operators import orders as o
from martflow.plans.changes import changes
from martflow.sources.tables import read_table

# Instant the dashboard metrics are computed at (UTC).
DASHBOARD_AS_OF = "2026-12-01 00:00:00"
# Instant of the completed-order rankings (UTC).
COMPLETED_AS_OF = "2026-11-15 00:00:00"


def order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Inserted orders as typed 51-field records."""
    return o.order_facts(changes(spark, root))


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    return o.current_orders(changes(spark, root))


def current_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return o.current_order_lines(changes(spark, root))


def order_rollup(spark: SparkSession, root: str) -> DataFrame:
    return m.order_rollup(order_facts(spark, root))


def order_counts(spark, root, as_of=DASHBOARD_AS_OF):
    return m.order_counts(order_rollup(spark, root), as_of)


def order_counts_long(spark, root, as_of=DASHBOARD_AS_OF):
    return m.order_counts_long(order_rollup(spark, root), as_of)


def sales_totals(spark, root, as_of=DASHBOARD_AS_OF):
    return m.sales_totals(order_rollup(spark, root), as_of)


def sales_totals_long(spark, root, as_of=DASHBOARD_AS_OF):
    return m.sales_totals_long(order_rollup(spark, root), as_of)


def orders_by_area(spark, root, as_of=DASHBOARD_AS_OF):
    return m.orders_by_area(order_rollup(spark, root),
                            read_table(spark, root, "areas"), as_of)


def hourly_sales(spark, root, as_of=DASHBOARD_AS_OF, lookback="1 HOUR"):
    return m.hourly_sales(spark, order_rollup(spark, root), as_of, lookback)


def week_over_week_sales(spark, root, as_of=DASHBOARD_AS_OF):
    return m.week_over_week_sales(spark, order_rollup(spark, root), as_of)


def daily_orders_week(spark, root, as_of=DASHBOARD_AS_OF):
    return m.daily_orders_week(spark, order_rollup(spark, root), as_of)


def order_time_series(spark, root, as_of=DASHBOARD_AS_OF):
    return m.order_time_series(order_rollup(spark, root), as_of)


def top_areas_by_sales(spark, root, as_of=DASHBOARD_AS_OF, k=4):
    return m.top_areas_by_sales(order_rollup(spark, root),
                                read_table(spark, root, "areas"), as_of, k)


def top_areas_by_orders(spark, root, as_of=DASHBOARD_AS_OF, k=8):
    return m.top_areas_by_orders(order_rollup(spark, root),
                                 read_table(spark, root, "areas"), as_of, k)


def top_areas_completed(spark, root, as_of=COMPLETED_AS_OF, k=10):
    return m.top_areas_completed(current_orders(spark, root), as_of, k)


def top_days_completed(spark, root, as_of=COMPLETED_AS_OF, k=10):
    return m.top_days_completed(current_orders(spark, root), as_of, k)
