"""Order rollup kept current from the order fact topic.

The topic (one JSON object per order) is read as a file stream.  Each
micro-batch writes only the one-minute buckets of its own orders, once per
batch id, so a batch that runs again can't count twice.  Readers add up what
the batches have for a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.operators import metrics as m
from martflow.operators import orders as o
from martflow.streaming.state import KeyedTable

ROLLUP_SCHEMA = ("__time timestamp, areaId int, orderStatus int, count bigint, "
                 "totalMoney decimal(18,2), date date")


def order_fact_stream(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The order fact topic (JSON text per batch folder) as typed rows."""
    raw = spark.readStream.format("text").option("recursiveFileLookup", "true").load(topic_dir)
    return raw.select(F.from_json("value", o.ORDER_DDL).alias("_r")).select("_r.*")


def summed(rows: DataFrame) -> DataFrame:
    """One row for each bucket, however its orders were put together before."""
    return (rows.groupBy("__time", "areaId", "orderStatus")
            .agg(F.sum("count").alias("count"), F.sum("totalMoney").try_cast("decimal(18,2)").alias("totalMoney"))
            .withColumn("date", F.to_date("__time")))


class RollupStreamJob:
    def __init__(self, spark: SparkSession, work_dir: str):
        self.table = KeyedTable(spark, f"{work_dir}/tables/order_rollup", ROLLUP_SCHEMA, summed, partition_by="date")

    def process(self, facts: DataFrame, batch_id: int) -> None:
        self.table.append(m.order_rollup(facts), batch_id)

    def start(self, facts: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = facts.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
        return w.start()

    def result(self) -> DataFrame:
        return self.table.read().drop("date")
