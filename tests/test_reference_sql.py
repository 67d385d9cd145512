"""Every query with a SQL restatement returns exactly that SQL's rows."""

import os

import pytest

from martflow.plans import changes, dashboard, details, dimensions, events, journeys, orders, patterns
from martflow.plans.reference_sql import REFERENCE_SQL

from .conftest import assert_same_rows, data_root, duck

JOBS = {
    "change_rejects": changes.change_rejects,
    "late_changes": changes.late_changes,
    "category_levels": dimensions.category_levels,
    "shop_regions": dimensions.shop_regions,
    "order_rollup": orders.order_rollup,
    "order_counts": orders.order_counts,
    "order_counts_long": orders.order_counts_long,
    "sales_totals": orders.sales_totals,
    "sales_totals_long": orders.sales_totals_long,
    "orders_by_area": orders.orders_by_area,
    "hourly_sales": orders.hourly_sales,
    "week_over_week_sales": orders.week_over_week_sales,
    "daily_orders_week": orders.daily_orders_week,
    "order_time_series": orders.order_time_series,
    "top_areas_by_sales": orders.top_areas_by_sales,
    "top_areas_by_orders": orders.top_areas_by_orders,
    "top_areas_completed": orders.top_areas_completed,
    "top_days_completed": orders.top_days_completed,
    "orders_paid_in_time": patterns.orders_paid_in_time,
    "payment_outcomes": patterns.payment_outcomes,
    "orders_payment_timeout": patterns.orders_payment_timeout,
    "consecutive_login_failures": patterns.consecutive_login_failures,
    "keyword_bursts": patterns.keyword_bursts,
    "repeated_messages": patterns.repeated_messages,
    "temperature_warnings": patterns.temperature_warnings,
    "temperature_alerts": patterns.temperature_alerts,
    "sales_by_region_category_payment": dashboard.sales_by_region_category_payment,
    "find_ip_ranges": events.find_ip_ranges,
    "split_locations": events.split_locations,
    "derive_refunds": details.derive_refunds,
    "recompute_order_totals": details.recompute_order_totals,
    "order_lines_stream": details.order_lines_wide,
    "clicks_wide_stream": events.clicks_wide,
    "daily_traffic": events.daily_traffic,
    "daily_traffic_stream": events.daily_traffic,
    "locate_addresses": events.locate_addresses,
    "backfill_order_lines": details.backfill_order_lines,
    "category_ancestry": dimensions.category_ancestry,
    "order_facts_stream": orders.order_facts,
    "current_orders": orders.current_orders,
    "current_order_lines": orders.current_order_lines,
    "order_rollup_stream": orders.order_rollup,
    "reviews_wide_stream": events.reviews_wide,
    "carts_wide_stream": events.carts_wide,
    "upsert_order_detail": details.order_detail,
    "login_failures_stream": patterns.consecutive_login_failures,
    "rack_alerts_stream": patterns.temperature_alerts,
    "message_alerts_stream": patterns.message_alerts,
    "conversion_funnel": dashboard.conversion_funnel,
    "goods_wide_stream": details.goods_wide,
    "cart_hot_goods": events.cart_hot_goods,
    "review_scores": events.review_scores,
    "traffic_by_hour": events.traffic_by_hour,
    "user_payment_outcomes": patterns.user_payment_outcomes,
    "visitor_sessions": journeys.visitor_sessions,
    "cart_to_order": journeys.cart_to_order,
    "goods_funnel": journeys.goods_funnel,
    "goods_ordered_together": journeys.goods_ordered_together,
}


def test_every_restatement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_root().rstrip("/")), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(JOBS[name](spark, root), duck(root).sql(REFERENCE_SQL[name]))
