"""Streams equal their batch form for any cut into micro-batches, and after
a stop and restart on the same state."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from martflow.plans import patterns as pattern_jobs
from martflow.plans import streams as sj

from .conftest import normalise


def split_topic(src_root: str, name: str, parts: int, dest: str, first: int = 0, last: int | None = None):
    """Write pieces first..last of table ``name`` as separate topic files."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    n = table.num_rows
    step = -(-n // parts)
    last = parts if last is None else last
    for i in range(first, last):
        pq.write_table(table.slice(i * step, step), f"{dest}/{name}-{i:04d}.parquet")


def rows(df, cols=None):
    df = df if cols is None else df.select(*cols)
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture
def topic_dir():
    return tempfile.mkdtemp(prefix="run-topic-")


def test_pattern_streams_resume_after_a_restart(spark, sf001, topic_dir):
    work = tempfile.mkdtemp(prefix="run-work-")
    jobs = {"login_failures_stream": "user_activity", "message_alerts_stream": "user_activity", "rack_alerts_stream": "rack_events"}
    split_topic(sf001, "user_activity", 2, topic_dir, 0, 1)
    split_topic(sf001, "rack_events", 2, topic_dir, 0, 1)
    for name in jobs:
        getattr(sj, name)(spark, topic_dir, f"{work}/{name}").collect()
    split_topic(sf001, "user_activity", 2, topic_dir, 1, 2)
    split_topic(sf001, "rack_events", 2, topic_dir, 1, 2)
    got = {name: rows(getattr(sj, name)(spark, topic_dir, f"{work}/{name}")) for name in jobs}
    assert got["login_failures_stream"] == rows(pattern_jobs.consecutive_login_failures(spark, sf001))
    assert got["message_alerts_stream"] == rows(pattern_jobs.message_alerts(spark, sf001))
    assert got["rack_alerts_stream"] == rows(pattern_jobs.temperature_alerts(spark, sf001))


def test_counting_clicks_does_not_capture_every_field(spark, sf001):
    from martflow.operators import clicks as ck
    parsed = ck.parse_access_log(spark.read.parquet(f"{sf001}/access_log.parquet"), dedupe=False)
    plan = parsed.filter("_ok").select("_ts", "uid", "ip")._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan


def test_event_streams_on_a_table_in_several_files(spark, sf001, topic_dir):
    """A table written by Spark is a folder of part files; every stream reads it like a single file."""
    from martflow.plans import events as event_jobs
    for name in ("access_log", "cart_log", "review_log", "binlog_entries"):
        os.mkdir(f"{topic_dir}/{name}.parquet")
        table = pq.read_table(f"{sf001}/{name}.parquet")
        half = table.num_rows // 2
        pq.write_table(table.slice(half), f"{topic_dir}/{name}.parquet/part-0.parquet")  # the later half comes first
        pq.write_table(table.slice(0, half), f"{topic_dir}/{name}.parquet/part-1.parquet")
    pq.write_table(pq.read_table(f"{sf001}/ip_ranges.parquet"), f"{topic_dir}/ip_ranges.parquet")
    for stream, batch in ((sj.clicks_wide_stream, event_jobs.clicks_wide), (sj.carts_wide_stream, event_jobs.carts_wide),
                          (sj.reviews_wide_stream, event_jobs.reviews_wide), (sj.daily_traffic_stream, event_jobs.daily_traffic)):
        want = batch(spark, sf001)
        assert rows(stream(spark, topic_dir), want.columns) == rows(want)


def test_late_and_misdated_input_is_kept(spark):
    """Made-up input: an order change two days behind, and a log line dated a year ahead."""
    work = tempfile.mkdtemp(prefix="run-late-")
    image = [("orderId", "1"), ("totalMoney", "5.00"), ("createTime", "2026-11-20 10:00:00")]
    day = 86_400_000
    entries = [("ROWDATA", "f1", i, 1_795_000_000_000 + t, "shop", "shop_orders", "INSERT",
                [([], [("orderId", str(i)), *image[1:]])]) for i, t in enumerate([0, 3 * day, day, 2 * day])]
    schema = ("entryType string, logfileName string, logfileOffset bigint, executeTime bigint, schemaName string, tableName string, "
              "eventType string, rows array<struct<before:array<struct<name:string,value:string>>,after:array<struct<name:string,value:string>>>>")
    lines = [f'v{i} 10.0.0.{i} - [{d}:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "a"'
             for i, d in enumerate(["01/Nov/2026", "01/Nov/2027", "02/Nov/2026", "01/Nov/2026"])]
    for i in range(4):
        spark.createDataFrame([entries[i]], schema).write.parquet(f"{work}/in/binlog_entries-{i}.parquet")
        spark.createDataFrame([(i, lines[i])], "topic_offset bigint, line string").withColumn(
            "arrival_time", F.to_timestamp(F.lit("2026-11-03 00:00:00"))).write.parquet(f"{work}/in/access_log-{i}.parquet")
    job = sj.run_change_stream(spark, f"{work}/in", f"{work}/job", ["order_facts"], max_files_per_trigger=1)
    assert sorted(r.orderId for r in job.order_topic.read().collect()) == [0, 1, 2, 3]
    traffic = sj.daily_traffic_stream(spark, f"{work}/in").filter("pv > 0").collect()
    assert sorted((str(r.day), r.pv) for r in traffic) == [("2026-11-01", 2), ("2026-11-02", 1), ("2027-11-01", 1)]


def test_a_batch_that_dies_before_it_is_published_counts_once(spark, sf001, topic_dir, monkeypatch):
    """The order topic loses a job between writing a batch and publishing it, and so does the rollup."""
    from martflow.plans import orders as order_jobs
    from martflow.streaming import state
    split_topic(sf001, "binlog_entries", 3, topic_dir)
    work, real, died = tempfile.mkdtemp(prefix="run-crash-"), state.publish, []

    def dies_once(session, hidden, target):
        output = target.split("/")[-2]
        if output in ("order_facts", "order_rollup") and output not in died:
            died.append(output)
            raise OSError("made up for the test")
        real(session, hidden, target)

    monkeypatch.setattr(state, "publish", dies_once)
    for _ in range(2):
        with pytest.raises(Exception, match="made up for the test"):
            sj.order_rollup_stream(spark, topic_dir, work)
    assert rows(sj.order_rollup_stream(spark, topic_dir, work)) == rows(order_jobs.order_rollup(spark, sf001))
    assert died == ["order_facts", "order_rollup"]


def test_run_warehouse_over_cuts_and_a_restart(spark, sf001, topic_dir):
    tables = ("binlog_entries", "access_log", "cart_log", "review_log")
    work = tempfile.mkdtemp(prefix="run-work-")
    pq.write_table(pq.read_table(f"{sf001}/ip_ranges.parquet"), f"{topic_dir}/ip_ranges.parquet")
    for first, last in ((0, 1), (1, 2)):
        for name in tables:
            split_topic(sf001, name, 2, topic_dir, first, last)
        counts = {r.output: r.rows for r in sj.run_warehouse(spark, topic_dir, work).collect()}
    whole = {r.output: r.rows for r in sj.run_warehouse(spark, sf001).collect()}
    assert counts == whole and all(whole.values())


def test_keyed_table_writes_only_what_a_batch_changes(spark):
    from martflow.streaming.state import KeyedTable
    path = tempfile.mkdtemp(prefix="run-keyed-")
    latest = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    table = KeyedTable(spark, path, "k bigint, v bigint", latest, compact_every=3)
    table.append(spark.range(1000).select(F.col("id").alias("k"), F.lit(0).cast("long").alias("v")), 0)
    for batch in range(1, 6):
        table.append(spark.createDataFrame([(batch, batch), (7, batch)], "k bigint, v bigint"), batch)
        written = [d for d in os.listdir(path) if d.startswith(f"v={batch:012d}")]
        assert spark.read.parquet(*[f"{path}/{d}" for d in written]).count() == 2
    assert any(d.startswith("all=") for d in os.listdir(path))
    now = {r.k: r.v for r in table.read().collect()}
    assert len(now) == 1000 and [now[k] for k in (0, 1, 5, 7)] == [0, 1, 5, 5]
    assert {r.k: r.v for r in table.read(before=3).collect()}[7] == 2
