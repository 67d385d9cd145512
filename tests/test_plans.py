"""Plan shape: batch jobs stay in the JVM (no Python evaluation), filters
reach the scans, and the range lookup is an equi-join."""

import pytest

from martflow.plans import dashboard, details, events, orders, patterns

JOBS = [orders.order_rollup, orders.top_areas_by_sales, events.clicks_wide, events.daily_traffic,
        events.click_query_params, events.carts_wide, patterns.orders_paid_in_time,
        patterns.temperature_alerts, details.derive_refunds, dashboard.sales_by_region_category_payment]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "CartesianProduct" not in plan


def test_star_schema_filters_reach_scans(spark, sf001):
    plan = dashboard.sales_by_region_category_payment(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("EqualTo(dt,20261115)") >= 4


@pytest.mark.parametrize("job", [orders.order_rollup, orders.current_orders, orders.order_facts],
                         ids=lambda j: j.__name__)
def test_order_jobs_read_only_order_changes(spark, sf001, job):
    """The replay dedupe keeps the table filter movable: it reaches the scan."""
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    scan = [line for line in plan.splitlines() if "binlog_entries" in line]
    assert scan and all("EqualTo(tableName,shop_orders)" in line for line in scan)


@pytest.mark.parametrize("job", [dashboard.dashboard_snapshot, patterns.orders_payment_timeout],
                         ids=lambda j: j.__name__)
def test_one_row_results_join_nothing(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
