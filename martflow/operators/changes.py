"""Database change log: normalisation, rejects and lateness.

A raw log entry carries a header (log file, offset, statement time, schema,
table, event type) and a list of changed rows, each with a before and an
after image.  ``normalize_changes`` turns it into one change per changed
row, with the row image as a ``map<string,string>``.  The log position of a
change is ``(logfilename, logfileoffset, rowIndex)``; it orders every
change, and files compare by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.text import text_to_long
from martflow.session import use_last_win_maps

TRANSACTION_MARKERS = ("TRANSACTIONBEGIN", "TRANSACTIONEND")

# Shop tables the jobs read, with the key column of each.
TABLE_KEYS = {
    "shop_orders": "orderId",
    "shop_order_goods": "ogId",
    "shop_goods": "goodsId",
    "shop_goods_cats": "catId",
    "shop_shops": "shopId",
    "shop_org": "orgId",
    "shop_shop_cats": "catId",
}

# The five dimension tables and their keys.
DIMENSION_KEYS = {
    "shop_goods": "goodsId",
    "shop_goods_cats": "catId",
    "shop_shops": "shopId",
    "shop_org": "orgId",
    "shop_shop_cats": "catId",
}

ROW_EVENTS = ("insert", "update", "delete")

POSITION = ("logfilename", "logfileoffset", "rowIndex")


def position() -> Column:
    """The log position as one orderable struct."""
    return F.struct(*[F.col(c) for c in POSITION])


def _image_to_map(image: Column) -> Column:
    """name/value pairs -> map; on a repeated name the later pair wins.

    Needs the session's ``LAST_WIN`` map key policy (``use_last_win_maps``).
    """
    return F.map_from_entries(F.filter(image, lambda e: e["name"].isNotNull()))


def needed_entries(entries: DataFrame, whole) -> DataFrame:
    """Log entries with only what jobs on the shop tables read.

    Keeps the row changes of the shop tables and, of each changed row, the
    image that ``normalize_changes`` takes.  Tables not named in ``whole`` keep
    just their key, which tells rejects.  Deduplicating a stream then moves
    and remembers far less than the log holds.
    """
    event = F.lower("eventType")
    key = F.create_map(*[F.lit(x) for pair in TABLE_KEYS.items() for x in pair])[F.col("tableName")]
    is_whole = F.col("tableName").isin(*whole)

    def fields(image: Column) -> Column:
        return F.when(is_whole, image).otherwise(F.filter(image, lambda e: e["name"] == key))

    images = F.transform("rows", lambda row: F.struct(
        F.when(event == "delete", fields(row["before"])).alias("before"),
        F.when(event != "delete", fields(row["after"])).alias("after")))
    return (entries.filter(~F.col("entryType").isin(*TRANSACTION_MARKERS)
                           & F.col("tableName").isin(*TABLE_KEYS) & event.isin(*ROW_EVENTS))
            .withColumn("rows", images))


def normalize_changes(entries: DataFrame, dedupe: bool = True) -> DataFrame:
    """One change per changed row of every data entry.

    Transaction markers are dropped and replayed entries (same file and
    offset) count once.  An entry without rows still gives one change with
    an empty image.  Streams dedupe with bounded state before this step and
    pass ``dedupe=False``.

    A replayed entry is a whole copy of the first, so dropping equal rows
    drops the replays.  Every column is then a grouping key, which lets the
    optimizer move later table and event filters below the dedupe shuffle
    and into the scan: a job on order changes shuffles only those.
    """
    use_last_win_maps(entries.sparkSession)
    data = entries.filter(~F.col("entryType").isin(*TRANSACTION_MARKERS))
    if dedupe:
        data = data.select("logfileName", "logfileOffset", "executeTime", "schemaName",
                           "tableName", "eventType", "rows").distinct()
    exploded = data.select(
        F.col("logfileName").alias("logfilename"),
        F.col("logfileOffset").alias("logfileoffset"),
        "executeTime", "schemaName", "tableName",
        F.lower("eventType").alias("eventType"),
        F.posexplode_outer("rows").alias("pos", "row"),
    )
    event = F.col("eventType")
    image = (F.when(event.isin("insert", "update"), F.col("row.after"))
             .when(event == "delete", F.col("row.before")))
    empty = F.create_map().cast("map<string,string>")
    columns = F.when(image.isNull(), empty).otherwise(_image_to_map(image))
    return exploded.select(
        "logfilename", "logfileoffset",
        F.coalesce(F.col("pos"), F.lit(0)).cast("int").alias("rowIndex"),
        "executeTime", "schemaName", "tableName", "eventType",
        columns.alias("columns"),
    )


def change_key_text(tables: dict[str, str] = TABLE_KEYS) -> Column:
    """The raw key text of a change, by its table's key column."""
    expr = None
    for table, key in tables.items():
        cond = F.col("tableName") == table
        val = F.col("columns")[key]
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def change_rejects(changes: DataFrame) -> DataFrame:
    """Row changes of the shop tables whose key is missing or not an integer."""
    rows = changes.filter(F.col("eventType").isin(*ROW_EVENTS)
                          & F.col("tableName").isin(*TABLE_KEYS))
    key_text = change_key_text()
    return (rows.withColumn("keyText", key_text)
            .filter(text_to_long(F.col("keyText")).isNull())
            .select(*POSITION, "tableName", "eventType", "keyText"))


def accepted_changes(changes: DataFrame) -> DataFrame:
    """Changes minus rejects, with the parsed ``key`` of shop-table rows.

    A change is rejected only when it is a row change of a shop table with
    an unusable key, so the test is a column filter: no join needed.
    """
    key = text_to_long(change_key_text())
    is_shop_row = (F.col("eventType").isin(*ROW_EVENTS)
                   & F.col("tableName").isin(*TABLE_KEYS))
    return (changes.withColumn("key", key)
            .filter(~is_shop_row | F.col("key").isNotNull()))


def route(changes: DataFrame, tables, events=None) -> DataFrame:
    """Changes of the given tables and, optionally, event types."""
    tables = [tables] if isinstance(tables, str) else list(tables)
    out = changes.filter(F.col("tableName").isin(*tables))
    if events is not None:
        events = [events] if isinstance(events, str) else list(events)
        out = out.filter(F.col("eventType").isin(*events))
    return out


def with_prior_max_time(changes: DataFrame, block_bits: int = 22, group_bits: int = 10,
                        initial_max=None) -> DataFrame:
    """Add ``priorMax``: greatest executeTime at earlier log positions.

    A single window over the whole log would run in one task.  Instead the
    log is cut into blocks of ``2**block_bits`` offsets per file, and blocks
    into groups of ``2**group_bits``: a grouped max per block and per group,
    a running max over the group table (the only ordered pass over the
    whole log, ``2**group_bits`` times smaller than the block table), a
    running max over the blocks of each group, and a running max inside
    each block.  The last two run in parallel across groups and blocks.
    """
    block = F.col("logfileoffset").bitwiseAND(F.lit(-(1 << block_bits)))
    group = F.col("_block").bitwiseAND(F.lit(-(1 << (block_bits + group_bits))))
    with_block = changes.withColumn("_block", block)
    block_max = (with_block.groupBy("logfilename", "_block")
                 .agg(F.max("executeTime").alias("_bmax"))
                 .withColumn("_group", group))
    group_before = (block_max.groupBy("logfilename", "_group")
                    .agg(F.max("_bmax").alias("_gmax"))
                    .withColumn("_gbefore", F.max("_gmax").over(
                        Window.orderBy("logfilename", "_group")
                        .rowsBetween(Window.unboundedPreceding, -1)))
                    .select("logfilename", "_group", "_gbefore"))
    in_group = Window.partitionBy("logfilename", "_group").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = (block_max.withColumn("_ibefore", F.max("_bmax").over(in_group))
              .join(group_before, ["logfilename", "_group"], "left")
              .select("logfilename", "_block", F.greatest("_ibefore", "_gbefore").alias("_before")))
    inside = Window.partitionBy("logfilename", "_block").orderBy(
        "logfileoffset", "rowIndex").rowsBetween(Window.unboundedPreceding, -1)
    return (with_block
            .withColumn("_inside", F.max("executeTime").over(inside))
            .join(prefix, ["logfilename", "_block"], "left")
            .withColumn("priorMax", F.greatest("_inside", "_before",
                                               F.lit(initial_max).cast("bigint")))
            .drop("_block", "_inside", "_before"))


def late_changes(changes: DataFrame, allowed_disorder_ms: int = 2000) -> DataFrame:
    """Changes more than the allowed disorder behind the log's running max."""
    marked = with_prior_max_time(changes)
    wm = F.col("priorMax") - F.lit(allowed_disorder_ms)
    return (marked.filter(F.col("executeTime") < wm)
            .select(*POSITION, "tableName", "executeTime",
                    wm.alias("watermark")))


def drop_late(changes: DataFrame, allowed_disorder_ms: int = 2000,
              initial_max=None) -> DataFrame:
    """Changes that are not late (see ``late_changes``).

    ``initial_max`` is the greatest time of changes seen before these
    (a stream carries it from one micro-batch to the next).
    """
    marked = with_prior_max_time(changes, initial_max=initial_max)
    return marked.filter(
        F.col("priorMax").isNull()
        | (F.col("executeTime") >= F.col("priorMax") - allowed_disorder_ms)
    ).drop("priorMax")
