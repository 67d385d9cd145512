"""Jobs that keep and flatten the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import dimensions as dim
from martflow.operators import history
from martflow.plans.changes import changes


def sync_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Live rows of the five dimensions after the whole change log."""
    return dim.sync_dimensions(changes(spark, root))


def load_dimension_snapshots(spark: SparkSession, source: DataFrame, target_dir: str,
                             load_id: int = 1) -> DataFrame:
    """Initial load: project each source dimension row to its snapshot
    columns and write it by key into ``target_dir``, never deleting keys.

    ``source`` has (tableName, key, columns), e.g. live dimension rows or
    rows read with ``sources.jdbc.read_dimension_source`` (as ``fields``).
    """
    rows = source if "fields" in source.columns else dim.load_dimension_snapshots(source)
    return dim.write_snapshot(rows, target_dir, load_id)


def category_levels(spark: SparkSession, root: str) -> DataFrame:
    """Current categories with parent and grandparent."""
    return dim.category_levels(sync_dimensions(spark, root))


def shop_regions(spark: SparkSession, root: str) -> DataFrame:
    """Current shops with city and region."""
    return dim.shop_regions(sync_dimensions(spark, root))


def category_ancestry(spark: SparkSession, root: str) -> DataFrame:
    """Root, depth and path of every current category."""
    return dim.category_ancestry(dim.categories(sync_dimensions(spark, root)))


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every dimension row with its time of validity."""
    return history.dimension_history(changes(spark, root))
