"""Stream jobs run to completion over a table folder.

Each job reads its raw table as a topic stream, runs until all present
input is processed (``availableNow``), and returns the table or topic it
maintains.  State, topics and checkpoints live in a new folder below the
session's checkpoint folder, so every call starts from an empty state;
pass ``work_dir`` to resume an earlier run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.session import scratch_dir, use_utc
from martflow.sources.tables import read_table
from martflow.streaming import events as sev
from martflow.streaming import patterns as spt
from martflow.streaming.rollup import RollupStreamJob, order_fact_stream
from martflow.streaming.sources import stream_topic
from martflow.streaming.warehouse import ALL_OUTPUTS, ChangeStreamJob


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _prepare(spark: SparkSession, name: str, work_dir: str | None) -> str:
    use_utc(spark)
    return work_dir or scratch_dir(spark, name)


def run_change_stream(spark: SparkSession, root: str, work_dir: str, outputs=ALL_OUTPUTS,
                      max_files_per_trigger: int | None = None, block_bits: int | None = None) -> ChangeStreamJob:
    kw = {} if block_bits is None else {"block_bits": block_bits}
    job = ChangeStreamJob(spark, work_dir, outputs, **kw)
    entries = stream_topic(spark, root, "binlog_entries", max_files_per_trigger=max_files_per_trigger)
    _run(job.start(entries, f"{work_dir}/checkpoints/changes"))
    return job


def order_facts_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Inserted orders published as typed records (read back from the topic)."""
    work = _prepare(spark, "order_facts_stream", work_dir)
    return run_change_stream(spark, root, work, ["order_facts"]).order_topic.read()


def order_lines_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    work = _prepare(spark, "order_lines_stream", work_dir)
    return run_change_stream(spark, root, work, ["order_lines"]).line_topic.read()


def upsert_order_detail(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    work = _prepare(spark, "order_detail", work_dir)
    return run_change_stream(spark, root, work, ["order_lines"]).detail()


def goods_wide_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    work = _prepare(spark, "goods_wide_stream", work_dir)
    return run_change_stream(spark, root, work, ["goods"]).goods_topic.read()


def sync_dimensions(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Dimension tables kept current from the change stream."""
    work = _prepare(spark, "sync_dimensions", work_dir)
    return run_change_stream(spark, root, work, ["dimensions"]).live_dimensions()


def clicks_wide_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    work = _prepare(spark, "clicks_wide_stream", work_dir)
    job = sev.ClickStreamJob(spark, work, read_table(spark, root, "ip_ranges"))
    _run(job.start(stream_topic(spark, root, "access_log"), f"{work}/checkpoints/clicks"))
    return job.topic.read()


def carts_wide_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Carts enriched against the dimension state after the change stream."""
    work = _prepare(spark, "carts_wide_stream", work_dir)
    dims = run_change_stream(spark, root, work, ["dimensions"]).dimensions
    job = sev.CartStreamJob(spark, work, read_table(spark, root, "ip_ranges"), dims)
    _run(job.start(stream_topic(spark, root, "cart_log"), f"{work}/checkpoints/carts"))
    return job.topic.read()


def reviews_wide_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    work = _prepare(spark, "reviews_wide_stream", work_dir)
    dims = run_change_stream(spark, root, work, ["dimensions"]).dimensions
    job = sev.ReviewStreamJob(spark, work, dims)
    _run(job.start(stream_topic(spark, root, "review_log"), f"{work}/checkpoints/reviews"))
    return job.topic.read()


def daily_traffic_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    work = _prepare(spark, "daily_traffic_stream", work_dir)
    job = sev.DailyTrafficStreamJob(spark, work)
    _run(job.start(stream_topic(spark, root, "access_log"), f"{work}/checkpoints/traffic"))
    return job.result()


def order_rollup_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Rollup maintained from the order fact topic, itself fed by the change stream."""
    work = _prepare(spark, "order_rollup_stream", work_dir)
    facts = run_change_stream(spark, root, work, ["order_facts"])
    job = RollupStreamJob(spark, work)
    _run(job.start(order_fact_stream(spark, facts.order_topic.path), f"{work}/checkpoints/rollup"))
    return job.result()


def _pattern(spark, root, work, job, table):
    _run(job.start(stream_topic(spark, root, table), f"{work}/checkpoints/{table}"))
    return job.result()


def login_failures_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    work = _prepare(spark, "login_failures_stream", work_dir)
    return _pattern(spark, root, work, spt.LoginFailureStreamJob(spark, work), "user_activity")


def message_alerts_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    work = _prepare(spark, "message_alerts_stream", work_dir)
    return _pattern(spark, root, work, spt.MessageAlertStreamJob(spark, work), "user_activity")


def rack_alerts_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    work = _prepare(spark, "rack_alerts_stream", work_dir)
    return _pattern(spark, root, work, spt.RackAlertStreamJob(spark, work), "rack_events")


def orders_payment_timeout(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Timed-out unpaid orders, published once their deadline passes."""
    work = _prepare(spark, "orders_payment_timeout", work_dir)
    job = spt.PaymentTimeoutStreamJob(spark, work)
    _run(job.start(stream_topic(spark, root, "binlog_entries"), f"{work}/checkpoints/late_orders"))
    return job.out.read()


def run_warehouse(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Dimension sync and every fact stream from one change read.

    Returns the row count of each maintained table and topic.
    """
    work = _prepare(spark, "run_warehouse", work_dir)
    ranges = read_table(spark, root, "ip_ranges")
    changes = run_change_stream(spark, root, work, ALL_OUTPUTS)
    clicks = sev.ClickStreamJob(spark, work, ranges)
    carts = sev.CartStreamJob(spark, work, ranges, changes.dimensions)
    reviews = sev.ReviewStreamJob(spark, work, changes.dimensions)
    traffic = sev.DailyTrafficStreamJob(spark, work)
    rollup = RollupStreamJob(spark, work)
    queries = [
        clicks.start(stream_topic(spark, root, "access_log"), f"{work}/checkpoints/clicks"),
        carts.start(stream_topic(spark, root, "cart_log"), f"{work}/checkpoints/carts"),
        reviews.start(stream_topic(spark, root, "review_log"), f"{work}/checkpoints/reviews"),
        traffic.start(stream_topic(spark, root, "access_log"), f"{work}/checkpoints/traffic"),
        rollup.start(order_fact_stream(spark, changes.order_topic.path), f"{work}/checkpoints/rollup"),
    ]
    for q in queries:
        _run(q)
    outputs = {
        "dimensions": changes.live_dimensions(), "order_facts": changes.order_topic.read(),
        "order_lines": changes.line_topic.read(), "order_detail": changes.detail(),
        "goods": changes.goods_topic.read(), "clicks": clicks.topic.read(),
        "carts": carts.topic.read(), "reviews": reviews.topic.read(),
        "daily_traffic": traffic.result(), "order_rollup": rollup.result(),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
             for name, df in outputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
