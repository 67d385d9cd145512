"""Jobs over clicks, carts, reviews and address ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import clicks as ck
from martflow.operators import events as ev
from martflow.operators import geo
from martflow.plans.dimensions import sync_dimensions
from martflow.session import checkpoint_root, use_utc
from martflow.sources.tables import read_table

# Place text of the reverse range lookup.
DEFAULT_PLACE = "郑州"
# City left out of the filtered city counts.
EXCLUDED_CITY = "北京市"


def parsed_clicks(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    use_utc(spark)
    return ck.parse_access_log(read_table(spark, root, "access_log"), dedupe)


def clicks_wide(spark: SparkSession, root: str) -> DataFrame:
    """Typed click records with location (batch form of the click stream)."""
    return ck.click_records(parsed_clicks(spark, root),
                            read_table(spark, root, "ip_ranges")).drop("topic_offset")


def clicks_with_offset(spark, root):
    return ck.click_records(parsed_clicks(spark, root), read_table(spark, root, "ip_ranges"))


def click_request_details(spark: SparkSession, root: str) -> DataFrame:
    return ck.request_details(parsed_clicks(spark, root))


def click_query_params(spark: SparkSession, root: str) -> DataFrame:
    return ck.query_params(click_request_details(spark, root))


def locate_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Location of every distinct client address of clicks and carts."""
    parsed = parsed_clicks(spark, root, dedupe=False)
    click_ips = parsed.filter(F.col("line").rlike(ck.ACCESS_LOG_PATTERN)).select("ip")
    carts = ev.parse_messages(read_table(spark, root, "cart_log"), ev.CART_JSON)
    cart_ips = carts.filter("_ok").select(F.col("_j.ip").alias("ip"))
    ips = click_ips.unionByName(cart_ips).filter(F.col("ip").isNotNull()).distinct()
    return geo.locate(ips, "ip", read_table(spark, root, "ip_ranges")).select(
        "ip", "ipNum", "country", "area")


def find_ip_ranges(spark: SparkSession, root: str, place: str = DEFAULT_PLACE) -> DataFrame:
    return geo.find_ip_ranges(read_table(spark, root, "ip_ranges"), place)


def split_locations(spark: SparkSession, root: str) -> DataFrame:
    """Province / city splits of every range location text."""
    texts = (read_table(spark, root, "ip_ranges").select("country")
             .unionByName(spark.range(1).select(F.lit(geo.UNKNOWN_COUNTRY).alias("country")))
             .filter(F.col("country").isNotNull()).distinct())
    return texts.select(*geo.split_locations(F.col("country")))


def click_activity(spark, root):
    """Visitor, address and time per click (no location lookup needed)."""
    return ck.click_activity(parsed_clicks(spark, root, dedupe=False))


def traffic_by_hour(spark, root):
    """Hourly page views and visitors, leaving out known crawlers."""
    return ck.traffic_by_hour(click_activity(spark, root), read_table(spark, root, "crawler_visitors"))


def daily_traffic(spark, root):
    return ck.daily_traffic(click_activity(spark, root))


def daily_traffic_approx(spark, root):
    return ck.daily_traffic_approx(click_activity(spark, root))


def cart_events(spark, root):
    """Typed cart events without enrichment."""
    use_utc(spark)
    return ev.cart_events(ev.parse_messages(read_table(spark, root, "cart_log"), ev.CART_JSON))


def filtered_counts_by_city(spark, events: DataFrame, excluded: str = EXCLUDED_CITY):
    """Per city, ``count`` summed over rows outside the excluded city.

    ``events`` has (city, count), e.g. one row per click with count 1.
    """
    return ck.filtered_counts_by_city(events, excluded)


def carts_wide(spark: SparkSession, root: str) -> DataFrame:
    """Enriched add-to-cart events against the final dimensions."""
    use_utc(spark)
    carts = ev.cart_events(ev.parse_messages(read_table(spark, root, "cart_log"), ev.CART_JSON))
    # Goods, categories and shops all come from the dimension state: derive
    # it from the change log once and read the written copy three times.
    checkpoint_root(spark)
    dims = sync_dimensions(spark, root).checkpoint()
    return ev.carts_wide(carts, dims, read_table(spark, root, "ip_ranges"))


def reviews_wide(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    reviews = ev.review_events(ev.parse_messages(read_table(spark, root, "review_log"), ev.REVIEW_JSON))
    return ev.reviews_wide(reviews, sync_dimensions(spark, root))


def cart_hot_goods(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Daily top goods by cart adds."""
    return ev.cart_hot_goods(cart_events(spark, root), k)


def review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Daily review counts and mean stars per goods."""
    return ev.review_scores(reviews_wide(spark, root))
