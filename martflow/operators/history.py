"""Every version of the dimension rows with the time it was in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.changes import DIMENSION_KEYS, POSITION, ROW_EVENTS, accepted_changes, position

# Log bytes whose changes of one key a task looks at: 2 ** BLOCK_BITS.
BLOCK_BITS = 27


def dimension_history(changes: DataFrame, tables: dict[str, str] = DIMENSION_KEYS, block_bits: int = BLOCK_BITS) -> DataFrame:
    """One row for each insert and update: the version it made, valid from the
    statement's time until that of the key's next change in log order (null if
    none follows).  A delete only ends a version.

    A key that changes all the time is cut into blocks of the log.  Each block
    also gets the first change after it, which ends its last version.
    """
    block = F.struct("logfilename", F.shiftright("logfileoffset", block_bits).alias("part"))
    rows = (accepted_changes(changes).filter(F.col("tableName").isin(*tables) & F.col("eventType").isin(*ROW_EVENTS))
            .select("tableName", "key", "eventType", "columns", *POSITION, "executeTime", block.alias("_block")))
    firsts = rows.groupBy("tableName", "key", "_block").agg(F.min(F.struct(*POSITION, "executeTime")).alias("_first"))
    following = F.lead("_first").over(Window.partitionBy("tableName", "key").orderBy("_block"))
    ends = (firsts.select("tableName", "key", "_block", following.alias("_next")).filter("_next IS NOT NULL")
            .select("tableName", "key", "_block", "_next.*"))
    order = Window.partitionBy("tableName", "key", "_block").orderBy(position())
    return (rows.unionByName(ends, allowMissingColumns=True)
            .withColumn("validTo", F.lead("executeTime").over(order))
            .filter("eventType IN ('insert', 'update')")
            .select("tableName", "key", "columns", *POSITION, F.col("executeTime").alias("validFrom"), "validTo"))
