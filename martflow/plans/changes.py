"""Jobs over the database change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import changes as ch
from martflow.session import scratch_dir, use_utc
from martflow.sources.tables import read_table


def changes(spark: SparkSession, root: str) -> DataFrame:
    """Normalized changes of the change log under ``root``."""
    use_utc(spark)
    return ch.normalize_changes(read_table(spark, root, "binlog_entries"))


def normalize_changes(spark: SparkSession, root: str) -> DataFrame:
    """One change per changed row, image as a name-to-text map."""
    return changes(spark, root)


def late_changes(spark: SparkSession, root: str,
                 allowed_disorder_ms: int = 2000) -> DataFrame:
    """Changes behind the log's running max time by more than the disorder."""
    return ch.late_changes(changes(spark, root), allowed_disorder_ms)


def change_rejects(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Write shop-table changes with a missing or non-integer key to a
    quarantine table, and return them.

    ``quarantine`` is a new folder; by default one below the checkpoint folder.
    """
    quarantine = quarantine or f"{scratch_dir(spark, 'change_rejects')}/rejects"
    rejects = ch.change_rejects(changes(spark, root))
    rejects.write.parquet(quarantine)
    return spark.read.schema(rejects.schema).parquet(quarantine)
