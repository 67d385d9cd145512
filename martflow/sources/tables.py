"""Reading the warehouse's raw tables from a folder of Parquet files.

Each input lives at ``<root>/<name>.parquet``.  Reads are plain
``spark.read.parquet`` so filters and column selections made later reach
the scan (predicate pushdown, column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "binlog_entries", "access_log", "cart_log", "review_log", "rack_events",
    "user_activity", "areas", "ip_ranges", "dw_order_goods", "dw_goods_cats",
    "dw_shops", "dw_payments",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))
