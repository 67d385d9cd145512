"""Ordered neighbours within a key, without gathering a key in one task.

Patterns compare each event with the events just before it for the same
key (user, rack, order).  ``Window.partitionBy(key)`` would send all events
of a key to one task, and one key may hold a large share of all events.
Here each key is also cut into time blocks: lags run per (key, block) in
parallel, and the last ``n`` events of every block are carried into the
next blocks so the first events of a block still see their predecessors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys, order_cols, carry_cols, n: int,
                  time_col: str, block_ms: int = 3_600_000) -> DataFrame:
    """Add ``_prev1`` .. ``_prev{n}``: structs of ``carry_cols`` of the
    1st .. n-th previous row of the same key in ``order_cols`` order (null
    when there is none).  ``time_col`` must be the first order column, so
    blocks of ``block_ms`` follow the order.
    """
    keys = list(keys)
    order_cols = list(order_cols)
    carry_cols = list(dict.fromkeys(list(order_cols) + list(carry_cols)))
    blocked = df.withColumn("_blk", F.floor(F.col(time_col) / F.lit(block_ms)))
    in_block = Window.partitionBy(*keys, "_blk")
    last_first = in_block.orderBy(*[F.col(c).desc() for c in order_cols])
    # The last n rows of every block.
    tails = (blocked.withColumn("_rdesc", F.row_number().over(last_first))
             .filter(F.col("_rdesc") <= n)
             .select(*keys, "_blk", *carry_cols))
    # For each block, the n rows before it: lags over the tails only.
    by_key = Window.partitionBy(*keys).orderBy(*order_cols)
    row = F.struct(*[F.col(c) for c in carry_cols])
    lagged = tails.select(
        *keys, "_blk", *order_cols,
        *[F.lag(row, i).over(by_key).alias(f"_c{i}") for i in range(1, n + 1)],
        F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(*order_cols)).alias("_first"))
    carried = (lagged.filter(F.col("_first") == 1)
               .select(*keys, "_blk",
                       F.explode(F.filter(F.array(*[F.col(f"_c{i}") for i in range(n, 0, -1)]),
                                          lambda x: x.isNotNull())).alias("_r"))
               .select(*keys, "_blk", "_r.*", F.lit(True).alias("_carry")))
    data = blocked.withColumn("_carry", F.lit(False))
    both = data.unionByName(carried, allowMissingColumns=True)
    ordered = in_block.orderBy(*order_cols)
    out = both
    for i in range(1, n + 1):
        out = out.withColumn(f"_prev{i}", F.lag(row, i).over(ordered))
    return out.filter(~F.col("_carry")).drop("_carry", "_blk")
