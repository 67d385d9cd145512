"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.session import scratch_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it back.

    Later steps then start from the files, so a lost executor never makes
    Spark repeat the work before them.
    """
    path = f"{scratch_dir(df.sparkSession, job)}/{job}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or that name with underscores, so that it clashes with no column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def unit_hash(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def numbered(df: DataFrame, order: list[Column], name: str, job: str) -> DataFrame:
    """Add the row's place (from 0) in a total order without gathering the rows in one task.

    Range partitions are sorted and numbered on their own; the number of
    rows in the partitions before each one is then added.
    """
    part, place = unused_name(df, "part"), unused_name(df, "place")
    inside = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn(part, F.spark_partition_id())
              .withColumn(place, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    inside = written(inside, job)  # range bounds are sampled anew on every run of the plan
    counts = {r[0]: r[1] for r in inside.groupBy(part).count().collect()}  # one row for each partition
    start, starts = 0, []
    for p in sorted(counts):
        starts.append((p, start))
        start += counts[p]
    offsets = df.sparkSession.createDataFrame(starts, f"`{part}` int, first_place long")
    return (inside.join(F.broadcast(offsets), part)
            .withColumn(name, F.col("first_place") + F.col(place)).select(*df.columns, name))
