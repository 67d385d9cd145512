"""Dashboard jobs: star-schema sales, the conversion funnel and the snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import dashboard as db
from martflow.operators import metrics as m
from martflow.operators import orders as o
from martflow.operators import star
from martflow.operators import clicks as ck
from martflow.plans import events as ev_jobs
from martflow.plans.changes import changes
from martflow.plans.orders import DASHBOARD_AS_OF
from martflow.session import checkpoint_root, use_utc
from martflow.sources.tables import read_table

STAR_DAY = "20261115"
FUNNEL_DAY = "2026-11-15"


def sales_by_region_category_payment(spark: SparkSession, root: str, dt_value: str = STAR_DAY) -> DataFrame:
    return star.sales_by_region_category_payment(
        read_table(spark, root, "dw_order_goods"), read_table(spark, root, "dw_goods_cats"),
        read_table(spark, root, "dw_shops"), read_table(spark, root, "dw_payments"), dt_value)


def _order_funnel(spark, root, day, ch):
    return db.order_funnel(spark, ev_jobs.cart_events(spark, root), o.order_facts(ch), o.current_orders(ch), day)


def conversion_funnel(spark: SparkSession, root: str, day: str = FUNNEL_DAY) -> DataFrame:
    """Browse, cart, order and pay counts of one day."""
    later = _order_funnel(spark, root, day, changes(spark, root))
    return db.conversion_funnel(ev_jobs.click_activity(spark, root), later, day).orderBy("_o").drop("_o")


def dashboard_snapshot(spark: SparkSession, root: str, as_of: str = DASHBOARD_AS_OF) -> DataFrame:
    """Every dashboard panel at ``as_of`` in one nested row."""
    use_utc(spark)
    ch = changes(spark, root)
    # The rollup is small and feeds eight panels: write it once to the
    # checkpoint folder instead of deriving it from the change log eight times.
    checkpoint_root(spark)
    rollup = m.order_rollup(o.order_facts(ch)).checkpoint()
    areas = read_table(spark, root, "areas")
    d0 = (dt.datetime.strptime(as_of, "%Y-%m-%d %H:%M:%S") - dt.timedelta(microseconds=1)).date()
    activity = ev_jobs.click_activity(spark, root)
    on_d0 = F.to_date(F.timestamp_millis("timestamp")) == F.lit(d0)
    traffic = ck.daily_traffic(activity.filter(on_d0))
    panels = {
        "traffic": traffic,
        "funnel": _order_funnel(spark, root, d0.isoformat(), ch),
        "orderCounts": m.order_counts(rollup, as_of),
        "sales": m.sales_totals(rollup, as_of),
        "areaOrders": m.orders_by_area(rollup, areas, as_of),
        "hourlySales": m.hourly_sales(spark, rollup, as_of),
        "weekSales": m.week_over_week_sales(spark, rollup, as_of),
        "weekOrders": m.daily_orders_week(spark, rollup, as_of),
        "topSales": m.top_areas_by_sales(rollup, areas, as_of),
        "topOrders": m.top_areas_by_orders(rollup, areas, as_of),
    }
    return db.dashboard_snapshot(spark, as_of, panels)
