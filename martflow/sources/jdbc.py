"""Reading dimension tables from the shop's source database over JDBC.

The read is split into ``partitions`` key ranges so executors read in
parallel, and only the projected columns are selected (pushed into the
database query).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dimension_source(spark: SparkSession, url: str, table: str, key: str, columns,
                          lower: int, upper: int, partitions: int = 16,
                          properties: dict | None = None) -> DataFrame:
    """Rows of one source table as (tableName, key, fields map of text)."""
    df = spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    cols = list(columns)
    fields = F.map_from_arrays(F.array(*[F.lit(c) for c in cols]),
                               F.array(*[F.col(c).cast("string") for c in cols]))
    return df.select(F.lit(table).alias("tableName"), F.col(key).cast("bigint").alias("key"),
                     fields.alias("fields"))
