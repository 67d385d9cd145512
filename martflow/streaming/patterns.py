"""Pattern streams: login failures, message alerts, rack alerts, payment
timeouts.

Alerts on activity and racks equal the batch jobs' for any order of arrival.
Spark's state store keeps the readings of each key in blocks of time, just
long enough for the rules to need no more than a block and the one before it.
Only lists of blocks that get new readings are written.  A micro-batch judges
the blocks its readings touch by the same rules as the batch jobs, with and
without the new readings, and publishes the difference:
``change`` is 1 for an alert that is raised and -1 for one that a late reading
withdraws.  ``result`` gives the alerts that stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.functions.text import text_to_int
from martflow.operators import changes as ch
from martflow.operators import patterns as pt
from martflow.streaming.state import BatchOutput, VersionedTable, use_disk_state
from martflow.streaming.warehouse import deduplicated_entries


def _net(changes: DataFrame) -> DataFrame:
    """Add up the changes of equal alerts; those that cancel out are left out."""
    columns = [c for c in changes.columns if c != "change"]
    return changes.groupBy(*columns).agg(F.sum("change").alias("change")).filter(F.col("change") != 0)


def _standing(topic: BatchOutput) -> DataFrame:
    """The alerts of a topic that have not been withdrawn."""
    return _net(topic.read()).withColumn("change", F.explode(F.array_repeat(F.lit(1), F.col("change").cast("int")))).drop("change")


class _PatternJob:
    """Subclasses name the key and time columns and the rules.

    ``reach_ms`` is how far back from a reading its rules look, and the length
    of a block.
    """
    time_col = "eventTime"
    key = "userId"

    def __init__(self, spark: SparkSession, schema: str, reach_ms: int):
        self.spark, self.schema, self.reach_ms = spark, schema, reach_ms

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(*[c.split()[0] for c in self.schema.split(", ")])

    def rules(self, readings: DataFrame) -> list[tuple[BatchOutput, DataFrame]]:
        """Each topic with the alerts that ``readings`` give."""
        raise NotImplementedError

    def block(self) -> Column:
        return F.floor(F.col(self.time_col) / F.lit(self.reach_ms))

    def neighbourhoods(self, events: DataFrame) -> DataFrame:
        """All readings of the blocks that new events fall into or can be seen from.

        In a stream ``current_timestamp`` is the time of the micro-batch, also
        when that runs again, and so tells new readings from stored ones.
        """
        blocks = F.array(self.block(), self.block() + 1)
        readings = self.prepare(events).filter(F.col(self.time_col).isNotNull())
        arrived = F.struct(F.struct(*readings.columns).alias("reading"), F.current_timestamp().alias("arrived"))
        return (readings.select(self.key, F.explode(blocks).alias("block"), arrived.alias("_a"))
                .groupBy(self.key, "block").agg(F.collect_list("_a").alias("_all"))
                .select("block", F.explode("_all").alias("_a"))
                .select("block", "_a.reading", (F.col("_a.arrived") == F.current_timestamp()).alias("fresh")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Publish how the batch's new readings change the alerts of their blocks."""
        change = F.when(F.col("fresh"), F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(-1)))
        readings = batch.select(F.col("reading").alias("_r"), "block", F.explode(change).alias("change"))
        # every block, with (1) and without (-1) the new readings, is judged by itself, as if it were a key
        readings = (readings.select("_r.*", "block", "change")
                    .withColumn(self.key, F.struct(self.key, "block", "change")).drop("block", "change").persist())
        key = F.col(self.key)
        for topic, alerts in self.rules(readings):
            changes = (alerts.filter(key["block"] == self.block()).withColumn("change", key["change"].cast("long"))
                       .withColumn(self.key, key[self.key]))
            topic.write(_net(changes), batch_id)
        readings.unpersist()

    def result(self) -> DataFrame:
        """The alerts that all readings so far give."""
        return _standing(self.out)

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        use_disk_state(self.spark)
        w = self.neighbourhoods(events).writeStream.outputMode("update").foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
        return w.start()


ACTIVITY_SCHEMA = ("event_seq bigint, userId bigint, ip string, kind string, status string, "
                   "msg string, eventTime bigint")


class LoginFailureStreamJob(_PatternJob):
    def __init__(self, spark, work_dir, within_ms: int = 2000):
        super().__init__(spark, ACTIVITY_SCHEMA, within_ms)
        self.within_ms = within_ms
        self.out = BatchOutput(spark, f"{work_dir}/topics/login_failures",
                               "userId bigint, event_seq bigint, ip string, eventTime bigint, firstTime bigint, change bigint")

    def prepare(self, events):
        return super().prepare(events).filter(F.col("kind") == "login")

    def rules(self, readings):
        return [(self.out, pt.consecutive_login_failures(readings, self.within_ms))]


class MessageAlertStreamJob(_PatternJob):
    """Keyword bursts and repeated messages, tagged by rule."""

    def __init__(self, spark, work_dir, word: str = "SCAM", n: int = 5, within_ms: int = 10_000):
        super().__init__(spark, ACTIVITY_SCHEMA, within_ms)
        self.word, self.n, self.within_ms = word, n, within_ms
        self.out = BatchOutput(spark, f"{work_dir}/topics/message_alerts",
                               "rule string, userId bigint, event_seq bigint, eventTime bigint, change bigint")

    def prepare(self, events):
        return super().prepare(events).filter(
            (F.col("kind") == "message") & F.col("msg").isNotNull() & (F.col("msg") != ""))

    def rules(self, readings):
        keyword = pt.keyword_bursts(readings, self.word, self.n, self.within_ms)
        repeat = pt.repeated_messages(readings, self.n, self.within_ms)
        return [(self.out, keyword.select(F.lit("keyword").alias("rule"), "userId", "event_seq", "eventTime")
                 .unionByName(repeat.select(F.lit("repeat").alias("rule"), "userId", "event_seq", "eventTime")))]


RACK_SCHEMA = ("event_seq bigint, rackID int, kind string, temperature double, "
               "voltage double, timestamp bigint")


class RackAlertStreamJob(_PatternJob):
    """Warnings (side output) and rising-temperature alerts per rack."""
    time_col = "timestamp"
    key = "rackID"

    def __init__(self, spark, work_dir, limit: float = 100.0, warn_within_ms: int = 10_000,
                 alert_within_ms: int = 20_000):
        super().__init__(spark, RACK_SCHEMA, warn_within_ms + alert_within_ms)
        self.limit, self.warn_within, self.alert_within = limit, warn_within_ms, alert_within_ms
        self.warnings = BatchOutput(spark, f"{work_dir}/topics/rack_warnings",
                                    "rackID int, event_seq bigint, timestamp bigint, averageTemperature double, change bigint")
        self.out = BatchOutput(spark, f"{work_dir}/topics/rack_alerts",
                               "rackID int, event_seq bigint, timestamp bigint, change bigint")

    def rules(self, readings):
        warnings = pt.temperature_warnings(readings, self.limit, self.warn_within)
        return [(self.warnings, warnings), (self.out, pt.temperature_alerts(warnings, self.alert_within))]

    def all_warnings(self) -> DataFrame:
        """The warnings that all readings so far give."""
        return _standing(self.warnings)


ORDER_EVENT_SCHEMA = ("orderId bigint, orderStatus int, executeTime bigint, logfilename string, "
                      "logfileoffset bigint, rowIndex int")
TIMEOUT_SCHEMA = ("orderId bigint, logfilename string, logfileoffset bigint, rowIndex int, "
                  "startTime bigint, deadline bigint")


def order_entries(entries: DataFrame) -> DataFrame:
    """Log entries with two fields of orders and no rows of other tables, whose times still count."""
    needed = lambda image: F.filter(image, lambda e: e["name"].isin("orderId", "orderStatus"))
    rows = F.transform("rows", lambda r: F.struct(needed(r["before"]).alias("before"), needed(r["after"]).alias("after")))
    return entries.withColumn("rows", F.when(F.col("tableName") == "shop_orders", rows))


class PaymentTimeoutStreamJob:
    """Unpaid-order starts whose payment deadline passes without payment.

    Late changes (behind the log's running max by more than the disorder)
    are dropped exactly as in batch.  Order events are released once the
    watermark (max time - disorder) passes them; open starts are kept until
    paid in time or until the watermark reaches their deadline, when they
    are published to the late-order topic.
    """

    def __init__(self, spark: SparkSession, work_dir: str, within_ms: int = 900_000,
                 disorder_ms: int = 2000):
        self.spark, self.within_ms, self.disorder_ms = spark, within_ms, disorder_ms
        self.work_dir = work_dir
        self.clock = VersionedTable(spark, f"{work_dir}/state/clock", "maxTime bigint")
        self.held = VersionedTable(spark, f"{work_dir}/state/held", ORDER_EVENT_SCHEMA)
        self.open = VersionedTable(spark, f"{work_dir}/state/open_starts", ORDER_EVENT_SCHEMA)
        self.out = BatchOutput(spark, f"{work_dir}/topics/late_orders", TIMEOUT_SCHEMA, "json")

    def process(self, entries: DataFrame, batch_id: int) -> None:
        changes = ch.normalize_changes(entries, dedupe=False).persist()
        prev_max = self.clock.read(before=batch_id).agg(F.max("maxTime")).first()[0]
        now = changes.agg(F.max("executeTime")).first()[0]
        clock = max([t for t in (prev_max, now) if t is not None], default=None)
        kept = ch.drop_late(changes, self.disorder_ms, initial_max=prev_max)
        orders = ch.route(ch.accepted_changes(kept), "shop_orders").select(
            F.col("key").alias("orderId"),
            text_to_int(F.col("columns")["orderStatus"]).alias("orderStatus"),
            "executeTime", "logfilename", "logfileoffset", "rowIndex")
        self._advance(orders, clock, batch_id)
        changes.unpersist()

    def _advance(self, orders: DataFrame, clock, batch_id: int, final_watermark=None) -> None:
        wm = final_watermark if final_watermark is not None else (
            None if clock is None else clock - self.disorder_ms)
        pool = self.held.read(before=batch_id).unionByName(orders)
        if wm is None:
            release, hold = pool.limit(0), pool
        else:
            release = pool.filter(F.col("executeTime") < wm)
            hold = pool.filter(F.col("executeTime") >= wm)
        open_prev = self.open.read(before=batch_id)
        starts = pt.payment_starts(open_prev.unionByName(release), self.within_ms)
        # Only starts are judged; starts already resolved never re-enter.
        unresolved = starts.filter(F.col("paidTime").isNull())
        deadline = F.col("startTime") + self.within_ms
        if wm is None:
            timed_out = unresolved.limit(0)
            still_open = unresolved
        else:
            timed_out = unresolved.filter(deadline <= wm)
            still_open = unresolved.filter(deadline > wm)
        self.out.write(timed_out.select("orderId", "logfilename", "logfileoffset", "rowIndex",
                                        "startTime", deadline.alias("deadline")), batch_id)
        self.open.write(still_open.select(
            "orderId", F.lit(-2).alias("orderStatus"), F.col("startTime").alias("executeTime"),
            "logfilename", "logfileoffset", "rowIndex"), batch_id)
        self.held.write(hold, batch_id)
        self.clock.write(self.spark.createDataFrame([(clock,)], "maxTime bigint"), batch_id)

    def start(self, entries: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        w = (deduplicated_entries(order_entries(entries)).writeStream.foreachBatch(self.process)
             .option("checkpointLocation", checkpoint))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
        return w.start()
