"""Pattern jobs: unpaid orders, login failures, message bursts, rack heat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.text import text_to_int, text_to_long
from martflow.operators import patterns as pt
from martflow.operators.changes import accepted_changes, drop_late, route
from martflow.plans.changes import changes
from martflow.sources.tables import read_table

PAYMENT_WINDOW_MS = 900_000
# Instant at which payment outcomes are judged: 2026-12-01 00:00 UTC, epoch ms.
OUTCOMES_AS_OF_MS = 1796083200000


def order_events(spark: SparkSession, root: str) -> DataFrame:
    """Order changes of any event type, minus rejects and late changes.

    Lateness depends on the times of all changes, but only three fields of
    orders travel with them.
    """
    needed = F.map_filter("columns", lambda name, _: name.isin("orderId", "orderStatus", "userId"))
    slim = changes(spark, root).withColumn("columns", F.when(F.col("tableName") == "shop_orders", needed))
    orders = route(accepted_changes(drop_late(slim)), "shop_orders")
    return orders.select(F.col("key").alias("orderId"),
                         text_to_int(F.col("columns")["orderStatus"]).alias("orderStatus"),
                         text_to_long(F.col("columns")["userId"]).alias("userId"),
                         "executeTime", "logfilename", "logfileoffset", "rowIndex", "eventType",
                         ).filter(F.col("orderId").isNotNull())


def payment_starts(spark, root, within_ms=PAYMENT_WINDOW_MS):
    return pt.payment_starts(order_events(spark, root), within_ms)


def orders_paid_in_time(spark, root, within_ms=PAYMENT_WINDOW_MS):
    starts = payment_starts(spark, root, within_ms)
    return starts.filter(F.col("paidTime").isNotNull()).select(
        "orderId", "logfilename", "logfileoffset", "rowIndex", "startTime", "paidTime")


def payment_outcomes(spark, root, as_of_ms=OUTCOMES_AS_OF_MS, within_ms=PAYMENT_WINDOW_MS):
    return pt.payment_outcomes(payment_starts(spark, root, within_ms), as_of_ms, within_ms)


def user_payment_outcomes(spark, root, as_of_ms=OUTCOMES_AS_OF_MS, within_ms=PAYMENT_WINDOW_MS):
    """For every order a user creates: does the user pay for any order in time?"""
    events = order_events(spark, root).filter(F.col("userId").isNotNull())
    starts = pt.payment_starts(events, within_ms, "userId", starts=F.col("eventType") == "insert",
                               pays=(F.col("eventType") == "update") & (F.col("orderStatus") == pt.PAID))
    return pt.payment_outcomes(starts, as_of_ms, within_ms)


def orders_payment_timeout(spark, root, as_of_ms=None, within_ms=PAYMENT_WINDOW_MS,
                           allowed_disorder_ms=2000):
    """Starts not paid in time whose deadline has passed at ``as_of_ms``.

    Without ``as_of_ms`` the instant is the event-time watermark after the
    whole log: the greatest statement time minus the allowed disorder.
    """
    starts = payment_starts(spark, root, within_ms)
    if as_of_ms is None:
        # One global maximum, evaluated once as a scalar subquery.
        limit = changes(spark, root).agg(
            F.max("executeTime") - allowed_disorder_ms).scalar()
    else:
        limit = F.lit(as_of_ms)
    deadline = F.col("startTime") + within_ms
    return starts.filter(F.col("paidTime").isNull() & (deadline <= limit)).select(
        "orderId", "logfilename", "logfileoffset", "rowIndex", "startTime",
        deadline.alias("deadline"))


def consecutive_login_failures(spark, root, within_ms=2000):
    return pt.consecutive_login_failures(read_table(spark, root, "user_activity"), within_ms)


def keyword_bursts(spark, root, word="SCAM", n=5, within_ms=10_000):
    return pt.keyword_bursts(read_table(spark, root, "user_activity"), word, n, within_ms)


def repeated_messages(spark, root, n=5, within_ms=10_000):
    return pt.repeated_messages(read_table(spark, root, "user_activity"), n, within_ms)


def message_alerts(spark, root, word="SCAM", n=5, within_ms=10_000):
    """Keyword bursts and repeated messages, tagged by rule."""
    keyword = keyword_bursts(spark, root, word, n, within_ms)
    repeat = repeated_messages(spark, root, n, within_ms)
    return (keyword.select(F.lit("keyword").alias("rule"), "userId", "event_seq", "eventTime")
            .unionByName(repeat.select(F.lit("repeat").alias("rule"), "userId", "event_seq", "eventTime")))


def temperature_warnings(spark, root, limit=100.0, within_ms=10_000):
    return pt.temperature_warnings(read_table(spark, root, "rack_events"), limit, within_ms)


def temperature_alerts(spark, root, within_ms=20_000):
    return pt.temperature_alerts(temperature_warnings(spark, root), within_ms)
