"""Publishing normalized changes as binary envelopes, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.plans.changes import changes
from martflow.session import scratch_dir
from martflow.sources import envelopes as env


def publish_changes(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Write one binary envelope per normalized change, without a key, to the
    change topic, and return the messages as published.

    ``topic`` is a new folder; by default one below the checkpoint folder.
    """
    topic = topic or f"{scratch_dir(spark, 'change_topic')}/messages"
    env.write_change_topic(env.encode_changes(changes(spark, root)), topic)
    return spark.read.schema("value binary").parquet(topic)


def decode_change_envelopes(spark: SparkSession, messages: DataFrame, rejects_path: str) -> DataFrame:
    """Decode change-topic messages; undecodable bytes go to ``rejects_path``
    (a new folder).

    Returns one row per message; a corrupt message gives a row of nulls.
    """
    decoded = env.decode_changes(messages)
    decoded.filter(~F.col("decoded")).select("value").write.parquet(rejects_path)
    return decoded.select(*env.CHANGE_COLUMNS)
