"""Split a corpus into shards of near equal bytes with a k-d tree over metadata.

Starting from one cell, the cell's widest metadata dimension is cut at its
weighted median, the weights being bytes, until there is a cell for every
shard.  Documents that are alike in source, language and length so end up
together.

Documents with equal texts form a group, and a group stays in one shard
unless it is larger than a shard should be.  Medians are found by counting
bytes in a few hundred slices of every cell at a time and looking closer at
the slice that holds the middle: a few sums for each cell reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.common import written
from martflow.sources.tables import read_table

SHARDS = 16
#: Every dimension is scaled to whole numbers of so many bits, with as many bits of a hash below them to part ties.
AXIS_BITS = 24
#: Bits decided in one pass over the cells.
STEP_BITS = 8
#: Rows that one task numbers.
BLOCK_ROWS = 100_000

AXES = ("by_length", "by_source", "by_language")


def _weighted_medians(groups: DataFrame, key: Column, aims: dict[int, float]) -> dict[int, int]:
    """For each cell the key at which the bytes at or below it come closest to the cell's aim."""
    low, below = dict.fromkeys(aims, 0), dict.fromkeys(aims, 0)
    cell = F.col("cell")

    def known(values: dict[int, int]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for c, v in values.items() for x in (c, int(v))]), cell)

    keyed = groups.filter(cell.isin(list(aims))).select("cell", key.alias("key"), "bytes")
    for shift in range(2 * AXIS_BITS - STEP_BITS, -1, -STEP_BITS):
        slice_ = F.shiftright(F.col("key") - known(low), shift)
        sums = (keyed.withColumn("slice", slice_).filter(F.col("slice").between(0, (1 << STEP_BITS) - 1))
                .groupBy("cell", "slice").agg(F.sum("bytes").alias("bytes")).collect())
        for c, aim in aims.items():
            for row in sorted(r for r in sums if r["cell"] == c):
                if below[c] + row["bytes"] >= aim:
                    low[c] += row["slice"] << shift
                    last = row["bytes"]
                    break
                below[c] += row["bytes"]
        if shift == 0:  # the group at the middle goes to the side that it leaves nearer to the aim
            for c, aim in aims.items():
                at = next((r["bytes"] for r in sums if r["cell"] == c and r["slice"] == low[c] % (1 << STEP_BITS)), 0)
                if below[c] and aim - below[c] < below[c] + at - aim:
                    low[c] -= 1
    return low


def split_cells(groups: DataFrame, shards: int) -> DataFrame:
    """Add column shard (0 to ``shards`` - 1) to rows of (bytes, tie, and one column for each of ``AXES``)."""
    groups = groups.withColumn("cell", F.lit(0))
    leaves = {0: shards}  # cell: shards to make of it; a cell's number is that of its first shard
    while any(n > 1 for n in leaves.values()):
        open_ = {c: n for c, n in leaves.items() if n > 1}
        spans = groups.filter(F.col("cell").isin(list(open_))).groupBy("cell").agg(
            F.sum("bytes").alias("bytes"), *[(F.max(a) - F.min(a)).alias(a) for a in AXES]).collect()
        if not spans:
            break
        widest = {r["cell"]: max(AXES, key=lambda a: r[a]) for r in spans}
        axis = F.element_at(F.create_map(*[F.lit(x) for c, a in widest.items() for x in (c, AXES.index(a) + 1)]), F.col("cell"))
        place = F.element_at(F.array(*AXES), axis)
        key = F.shiftleft(place, AXIS_BITS) + F.col("tie")
        cuts = _weighted_medians(groups, key, {r["cell"]: r["bytes"] * (open_[r["cell"]] // 2) / open_[r["cell"]] for r in spans})
        cut = F.element_at(F.create_map(*[F.lit(x) for c, v in cuts.items() for x in (c, int(v))]), F.col("cell"))
        right = F.element_at(F.create_map(*[F.lit(x) for c in cuts for x in (c, c + open_[c] // 2)]), F.col("cell"))
        moved = F.when(F.col("cell").isin(list(cuts)) & (key > cut), right).otherwise(F.col("cell"))
        groups = written(groups.withColumn("cell", moved), "cells")
        leaves = {x: m for c, n in leaves.items() for x, m in ([(c, n // 2), (c + n // 2, n - n // 2)] if n > 1 else [(c, n)])}
    return groups.withColumnRenamed("cell", "shard")


def numbered_in_shards(rows: DataFrame) -> DataFrame:
    """Add column slot: the row's place in its shard, from 0 without gaps.

    Rows of a shard are numbered in blocks, by a hash of the id, so that no
    task gets a whole shard.
    """
    blocks = -(-rows.count() // BLOCK_ROWS) or 1
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)).cast("int"))
    counts = blocked.groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (blocked.withColumn("place", F.row_number().over(inside)).join(starts, ["shard", "block"])
            .withColumn("slot", F.col("start") + F.col("place") - 1).drop("block", "place", "start"))


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, one row for each input row.

    Needs doc_id, text, source and lang.  Returns doc_id, size (UTF-8 bytes
    of the text plus 1; 1 for a null text), text_crc32, law (``bytes``),
    shard, slot and grown_shard (null: adding a shard moves other rows too).
    Null and empty texts form one group.  A group of equal texts takes the
    least of its sources and languages.  If a group is larger than a shard
    should be, its rows are dealt out by doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(documents.select(
        F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), "source", "lang"), "document-sizes")
    group = ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(*group).agg(F.sum("size").alias("bytes"), F.min("source").alias("source"), F.min("lang").alias("lang"))
    total, longest = rows.agg(F.sum("size"), F.max("size")).first()
    if not total:
        return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.lit(0).alias("shard"),
                           F.lit(0).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
    parts = F.ceil(F.col("bytes") * shards / F.lit(total)).cast("long")  # 1, but for groups larger than a shard
    large = groups.withColumn("parts", F.when(parts > 1, 8 * parts).otherwise(1))
    top = float((1 << AXIS_BITS) - 1)
    hashed = lambda c: F.shiftrightunsigned(F.xxhash64(c), 64 - AXIS_BITS)
    cells = (large.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select(*group, "part", F.col("parts").alias("spread"), (F.col("bytes") / F.col("parts")).cast("long").alias("bytes"),
                     (F.log2(F.col("size").cast("double")) / F.log2(F.lit(float(longest + 1))) * top).cast("long").alias("by_length"),
                     hashed("source").alias("by_source"), hashed("lang").alias("by_language"),
                     F.shiftrightunsigned(F.xxhash64("text_hash", "part"), 64 - AXIS_BITS).alias("tie")))
    placed = split_cells(written(cells, "groups"), shards).select(*group, "part", "spread", "shard")
    spread = placed.filter("part = 0").select(*group, "spread")
    dealt = (rows.join(spread, group)
             .withColumn("part", F.when(F.col("spread") > 1, F.pmod(F.xxhash64("doc_id"), F.col("spread"))).otherwise(0))
             .join(placed.drop("spread"), [*group, "part"]).select("doc_id", "size", "text_crc32", "shard"))
    return numbered_in_shards(written(dealt, "shards")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document."""
    return assign_shards(read_table(spark, folder, "documents"))
