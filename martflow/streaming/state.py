"""Per-micro-batch outputs and state tables.

A batch is written to a hidden folder first, which no reader looks into, and
then renamed to ``<prefix><batch>``.  So a folder that can be seen is
complete, and a batch that runs again after a failure finds its folder there
or writes it anew: results count once per batch id, nothing being read is
ever overwritten, and no earlier file is deleted.

``BatchOutput`` keeps each micro-batch's output (topics, quarantine).
``VersionedTable`` holds small state carried between micro-batches: batch
``n`` reads the newest version before ``n`` and writes version ``n``.
``KeyedTable`` holds keyed state as a log of changes, so a batch writes only
what it changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def use_disk_state(spark: SparkSession) -> None:
    """Keep the state of streaming queries in RocksDB.

    A micro-batch looks up only the keys it holds and saves only what
    changed, so state may grow with the topic without slowing batches down.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # counting the keys would cost a second lookup for every write
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _children(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, str]]:
    """(batch, full path) of the sub-folders ``<prefix><batch>``."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [(st.getPath().getName(), st.getPath().toString()) for st in fs.listStatus(p)]
    return sorted((int(name[len(prefix):]), full) for name, full in names if name.startswith(prefix))


def _folder(path: str, prefix: str, batch_id: int) -> str:
    return f"{path}/{prefix}{batch_id:012d}"


def publish(spark: SparkSession, hidden: str, target: str) -> None:
    """Let readers see a folder that is complete."""
    fs, source, jvm = _fs(spark, hidden)
    if not fs.rename(source, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"can't publish {target}")


def write_once(spark: SparkSession, target: str, write: Callable[[str], None]) -> None:
    """Make the folder ``target`` with ``write`` unless it is there already."""
    fs, p, _ = _fs(spark, target)
    if fs.exists(p):
        return
    parent, name = target.rsplit("/", 1)
    hidden = f"{parent}/.{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}"
    write(hidden)
    publish(spark, hidden, target)


class BatchOutput:
    """Append-only output written one folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str,
                 fmt: str = "parquet"):
        self.spark, self.path, self.fmt = spark, path, fmt
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch once: a batch already complete is not rewritten,
        so readers downstream never see the same batch twice."""
        if self.fmt == "json":
            df = df.select(F.to_json(F.struct(*df.columns)).alias("value"))
        kind = "text" if self.fmt == "json" else self.fmt
        write_once(self.spark, _folder(self.path, "batch=", batch_id), lambda folder: df.write.format(kind).save(folder))

    def read(self) -> DataFrame:
        parts = [p for _, p in _children(self.spark, self.path, "batch=")]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        if self.fmt == "json":
            return (self.spark.read.text(parts)
                    .select(F.from_json("value", self.schema).alias("_r")).select("_r.*"))
        return self.spark.read.schema(self.schema).parquet(*parts)


class KafkaTopic:
    """Publishes each micro-batch as JSON messages without a key (needs the
    Kafka connector).  Kafka delivery is at least once; consumers dedupe by
    the record's own key."""

    def __init__(self, servers: str, topic: str):
        self.servers, self.topic = servers, topic

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select(F.to_json(F.struct(*df.columns)).alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", self.servers)
         .option("topic", self.topic).save())


class VersionedTable:
    """State rewritten once per micro-batch into version folders."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path, self.schema = spark, path, schema

    def read(self, before: int | None = None) -> DataFrame:
        versions = _children(self.spark, self.path, "v=")
        if before is not None:
            versions = [v for v in versions if v[0] < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(versions[-1][1])

    def write(self, df: DataFrame, batch_id: int, partition_by=None) -> None:
        write_once(self.spark, _folder(self.path, "v=", batch_id), lambda folder: df.write.parquet(folder, partitionBy=partition_by))


class KeyedTable:
    """Keyed state kept as a log: a micro-batch appends only its own rows.

    ``combine`` reduces any rows to the current ones for each key (the latest,
    say), and gives the same result however the rows were grouped before.  It
    runs over each batch's rows and again on reading.  Every ``compact_every``
    batches the current rows are written out, and older batches are no longer
    read.  ``sort_by`` keeps those in order, so that reads of a few keys skip
    the rest; ``partition_by`` names a column with a folder for each value.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str,
                 combine: Callable[[DataFrame], DataFrame], compact_every: int = 50,
                 sort_by: tuple[str, ...] = (), partition_by: str | None = None):
        self.spark, self.path, self.schema = spark, path, schema
        self.combine, self.compact_every = combine, compact_every
        self.sort_by, self.partition_by = sort_by, partition_by

    def _paths(self, before: int | None) -> list[str]:
        known = lambda prefix: [(n, p) for n, p in _children(self.spark, self.path, prefix) if before is None or n < before]
        whole = known("all=")[-1:]
        return [p for _, p in whole] + [p for n, p in known("v=") if not whole or n > whole[0][0]]

    def rows(self, before: int | None = None) -> DataFrame:
        """All rows still stored, superseded ones among them."""
        paths = self._paths(before)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:  # each batch has partitions of its own
            return reduce(DataFrame.unionByName, [reader.parquet(p) for p in paths])
        return reader.parquet(*paths)

    def read(self, before: int | None = None) -> DataFrame:
        """Current rows, as of the batches before ``before``."""
        return self.combine(self.rows(before))

    def append(self, updates: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch."""
        self._write(self.combine(updates), "v=", batch_id)
        if len(self._paths(batch_id + 1)) > self.compact_every:
            current = self.read(batch_id + 1)
            if self.sort_by:
                current = current.repartitionByRange(*self.sort_by).sortWithinPartitions(*self.sort_by)
            self._write(current, "all=", batch_id)

    def _write(self, rows: DataFrame, prefix: str, batch_id: int) -> None:
        write_once(self.spark, _folder(self.path, prefix, batch_id), lambda folder: rows.write.parquet(folder, partitionBy=self.partition_by))
