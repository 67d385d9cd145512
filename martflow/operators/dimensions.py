"""Dimension tables kept current from the change log.

For each (table, key) the insert, update or delete at the greatest log
position decides: insert or update makes the row that change's image, a
delete removes it.  ``max_by`` is a partial aggregate, so a hot key is
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import checkpoint_root
from martflow.streaming.state import KeyedTable
from martflow.operators.changes import (DIMENSION_KEYS, POSITION, ROW_EVENTS,
                                        accepted_changes, position)
from martflow.functions.text import text_to_double, text_to_int, text_to_long

# Columns kept by the initial snapshot load of each dimension.
SNAPSHOT_COLUMNS = {
    "shop_goods": ("goodsId", "goodsName", "shopId", "goodsCatId", "shopPrice"),
    "shop_goods_cats": ("catId", "parentId", "catName", "cat_level"),
    "shop_shops": ("shopId", "areaId", "shopName", "shopCompany"),
    "shop_org": ("orgId", "parentId", "orgName", "orgLevel"),
    "shop_shop_cats": ("catId", "parentId", "catName", "catSort"),
}


def latest_by_key(changes: DataFrame, keys=("tableName", "key")) -> DataFrame:
    """The change at the greatest log position per key (deletes included)."""
    values = [c for c in changes.columns if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), position())
    return (changes.groupBy(*keys).agg(latest.alias("_l"))
            .select(*keys, "_l.*"))


STATE_COLUMNS = ("tableName", "key", "eventType", "columns", *POSITION)


def dimension_changes(changes: DataFrame,
                      tables: dict[str, str] = DIMENSION_KEYS) -> DataFrame:
    """Accepted insert/update/delete changes of the dimension tables."""
    return (accepted_changes(changes)
            .filter(F.col("tableName").isin(*tables)
                    & F.col("eventType").isin(*ROW_EVENTS))
            .select(*STATE_COLUMNS))


def dimension_state(rows: DataFrame) -> DataFrame:
    """Latest change per (table, key), deletes kept as tombstones.

    Keeping tombstones with their position means a replayed older insert
    can never revive a deleted row; merging state with new changes is the
    same call on their union.
    """
    return latest_by_key(rows).select(*STATE_COLUMNS)


def live_dimensions(state: DataFrame) -> DataFrame:
    return (state.filter(F.col("eventType") != "delete")
            .select("tableName", "key", "columns", *POSITION))


def sync_dimensions(changes: DataFrame,
                    tables: dict[str, str] = DIMENSION_KEYS) -> DataFrame:
    """Live dimension rows: (tableName, key, columns, position)."""
    return live_dimensions(dimension_state(dimension_changes(changes, tables)))


def load_dimension_snapshots(dimensions: DataFrame) -> DataFrame:
    """Project each live dimension row to its snapshot columns, as text."""
    out = None
    for table, names in SNAPSHOT_COLUMNS.items():
        keep = F.array(*[F.lit(n) for n in names])
        part = (dimensions.filter(F.col("tableName") == table)
                .select("tableName", "key",
                        F.map_filter("columns",
                                     lambda k, v: F.array_contains(keep, k))
                        .alias("fields")))
        out = part if out is None else out.unionByName(part)
    return out


SNAPSHOT_SCHEMA = "tableName string, key bigint, fields map<string,string>, loadId bigint"


def write_snapshot(loaded: DataFrame, target_dir: str, load_id: int) -> DataFrame:
    """Write loaded rows into the target by key; keys already in the target
    and absent from this load are kept (a load never deletes).

    The target is a keyed table: a load writes only its own rows, and readers
    take the newest for each key.  Returns the target after the load.
    """
    def newest(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("tableName", "key")
                .agg(F.max_by(F.struct("fields", "loadId"), F.col("loadId")).alias("_r"))
                .select("tableName", "key", "_r.fields", "_r.loadId"))

    target = KeyedTable(loaded.sparkSession, target_dir, SNAPSHOT_SCHEMA, newest)
    target.append(loaded.select("tableName", "key", "fields", F.lit(load_id).cast("bigint").alias("loadId")), load_id)
    return target.read().drop("loadId")


def dimension(dimensions: DataFrame, table: str) -> DataFrame:
    """The live rows of one dimension: key and image."""
    return (dimensions.filter(F.col("tableName") == table)
            .select("key", "columns"))


def goods(dimensions: DataFrame) -> DataFrame:
    m = F.col("columns")
    return dimension(dimensions, "shop_goods").select(
        F.col("key").alias("goodsId"),
        m["goodsName"].alias("goodsName"),
        text_to_long(m["shopId"]).alias("shopId"),
        text_to_long(m["goodsCatId"]).alias("goodsCatId"),
        text_to_double(m["shopPrice"]).alias("shopPrice"),
        "columns")


def categories(dimensions: DataFrame) -> DataFrame:
    m = F.col("columns")
    return dimension(dimensions, "shop_goods_cats").select(
        F.col("key").alias("catId"), m["catName"].alias("catName"),
        text_to_long(m["parentId"]).alias("parentId"))


def organisations(dimensions: DataFrame) -> DataFrame:
    m = F.col("columns")
    return dimension(dimensions, "shop_org").select(
        F.col("key").alias("orgId"), m["orgName"].alias("orgName"),
        text_to_long(m["parentId"]).alias("parentId"))


def shops(dimensions: DataFrame) -> DataFrame:
    m = F.col("columns")
    return dimension(dimensions, "shop_shops").select(
        F.col("key").alias("shopId"), m["shopName"].alias("shopName"),
        m["shopCompany"].alias("shopCompany"),
        text_to_int(m["areaId"]).alias("areaId"))


def shop_categories(dimensions: DataFrame) -> DataFrame:
    m = F.col("columns")
    return dimension(dimensions, "shop_shop_cats").select(
        F.col("key").alias("catId"), m["catName"].alias("catName"))


def flatten_categories(cats: DataFrame) -> DataFrame:
    """Category, parent and grandparent, each with id and name.

    ``cats`` has catId, catName, parentId.  A parent id of 0, null or one
    naming no category leaves that level and the ones above it null.
    """
    parent = cats.select(F.col("catId").alias("p_id"),
                         F.col("catName").alias("p_name"),
                         F.col("parentId").alias("p_parent"))
    grand = cats.select(F.col("catId").alias("g_id"),
                        F.col("catName").alias("g_name"))
    return (cats.join(parent, F.col("parentId") == F.col("p_id"), "left")
            .join(grand, F.col("p_parent") == F.col("g_id"), "left")
            .select(F.col("catId").alias("goodsThirdCatId"),
                    F.col("catName").alias("goodsThirdCatName"),
                    F.col("p_id").alias("goodsSecondCatId"),
                    F.col("p_name").alias("goodsSecondCatName"),
                    F.col("g_id").alias("goodsFirstCatId"),
                    F.col("g_name").alias("goodsFirstCatName")))


def flatten_shop_regions(shop_rows: DataFrame, orgs: DataFrame) -> DataFrame:
    """Shop with its city (areaId = orgId) and the city's parent."""
    city = orgs.select(F.col("orgId").alias("cityId"),
                       F.col("orgName").alias("cityName"),
                       F.col("parentId").alias("_cityParent"))
    region = orgs.select(F.col("orgId").alias("regionId"),
                         F.col("orgName").alias("regionName"))
    return (shop_rows
            .join(city, F.col("areaId") == F.col("cityId"), "left")
            .join(region, F.col("_cityParent") == F.col("regionId"), "left")
            .select("shopId", "shopName", "shopCompany", "areaId", "cityId",
                    "cityName", "regionId", "regionName"))


def category_levels(dimensions: DataFrame) -> DataFrame:
    return flatten_categories(categories(dimensions))


def shop_regions(dimensions: DataFrame) -> DataFrame:
    return flatten_shop_regions(shops(dimensions), organisations(dimensions))


def category_ancestry(cats: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Root, depth and path of every category, following parents to any depth.

    A frontier of open walks is joined with the parent table once per step
    (a distributed breadth-first walk).  A walk ends at a missing parent or
    when the next parent is already on its chain (``cycle``).  Every few
    steps the frontier is checkpointed to keep the plan short.
    """
    checkpoint_root(cats.sparkSession)
    links = cats.select(F.col("catId").alias("_node"),
                        F.col("parentId").alias("_next")).cache()
    walk = (cats.select("catId", F.col("catId").alias("_node"),
                        F.array(F.col("catId")).alias("_chain"))
            .join(links, "_node", "left"))
    done = None
    step = 0
    while True:
        step += 1
        known = walk.join(links.select(F.col("_node").alias("_next"),
                                       F.lit(True).alias("_known")),
                          "_next", "left")
        cyc = F.array_contains("_chain", F.col("_next"))
        stop = known.filter(F.col("_known").isNull() | cyc).select(
            "catId", "_chain", F.coalesce(cyc, F.lit(False)).alias("cycle"))
        done = stop if done is None else done.unionByName(stop)
        walk = (known.filter(F.col("_known").isNotNull() & ~cyc)
                .select("catId", F.col("_next").alias("_node"),
                        F.concat("_chain", F.array("_next")).alias("_chain"))
                .join(links, "_node", "left"))
        if step % checkpoint_every == 0:
            walk = walk.checkpoint()
            done = done.checkpoint()
        if walk.isEmpty():
            break
    links.unpersist()
    chain = F.col("_chain")
    return done.select(
        "catId",
        F.element_at(chain, -1).alias("rootId"),
        (F.size(chain) - 1).cast("int").alias("depth"),
        F.array_join(F.reverse(chain).cast("array<string>"), "/").alias("path"),
        "cycle")
