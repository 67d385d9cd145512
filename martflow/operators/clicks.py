"""Access-log clicks: parsing, request details, query parameters, traffic.

The log format is ``uid host ident [time] "method url protocol" status
bytes "referrer" "agent"``, optionally followed by quoted cookie and address
fields.  The first token is the visitor id, the second the client address.
Parsing stays inside the JVM (``regexp_extract``), with no Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.locations import click_location
from martflow.operators.geo import locate

# Access-log line: 11 fields, then the optional cookie and address fields.
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) ([^"]+)" (\d{3}) (\S+) '
    r'"((?:[^"\\]|\\.)*+)" "((?:[^"\\]|\\.)*+)"(?: "([^"]*)" "([^"]*)")?$'
)
# The same line with the cookie and address fields present.
ACCESS_LOG_LONG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) ([^"]+)" (\d{3}) (\S+) '
    r'"((?:[^"\\]|\\.)*+)" "((?:[^"\\]|\\.)*+)" "([^"]*)" "([^"]*)"$'
)
LOG_TIME_PATTERN = r"^\S+ \S+ \S+ \[([^\]]+)\]"
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
FIELDS = ("uid", "ip", "ident", "time", "requestMethod", "requestUrl",
          "requestProtocol", "responseStatus", "responseBodyBytes",
          "referrer", "userAgent", "cookie", "address")

CLICK_COLUMNS = ("uid", "ip", "requestTime", "requestMethod", "requestUrl",
                 "requestProtocol", "responseStatus", "responseBodyBytes",
                 "referrer", "userAgent", "referDomain", "province", "city",
                 "timestamp")


def url_host(url: Column) -> Column:
    """Host of a URL without user info or port; null when there is none."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", "")
    return F.when(host != "", host)


# Joins the captured groups of one match; a line holding it takes the slow path.
_GROUP_SEPARATOR = "\u0001"


def regex_groups(line: Column, pattern: str, n: int, matched: Column) -> Column:
    """Groups 1..n of ``pattern`` in ``line`` as an array, from one match.

    ``regexp_replace`` writes every group, joined by a separator, and
    ``split`` reads them back: one regex pass instead of one per group.
    Lines that contain the separator fall back to ``regexp_extract`` per
    group, so the result is exact for any text.  Null unless ``matched``.
    """
    joined = F.regexp_replace(line, pattern, _GROUP_SEPARATOR.join(f"${i}" for i in range(1, n + 1)))
    one_pass = F.split(joined, _GROUP_SEPARATOR)
    per_group = F.array(*[F.regexp_extract(line, pattern, i) for i in range(1, n + 1)])
    return (F.when(matched & (F.instr(line, _GROUP_SEPARATOR) == 0), one_pass)
            .when(matched, per_group))


def parse_access_log(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Split lines into fields; ``_ok`` marks lines that parse fully.

    Copies share a topic_offset and count once (streams dedupe with bounded
    state beforehand and pass ``dedupe=False``).  Each line is matched
    three times in all: the pattern test, the long-form test and one pass
    that captures every field.  Visitor, address and time stand before any
    quotes, so they are cut out without that pass: a filter on ``_ok`` is
    moved below the parsing, and jobs that only count need no other field.
    """
    lines = log.dropDuplicates(["topic_offset"]) if dedupe else log
    line = F.col("line")
    matched = line.rlike(ACCESS_LOG_PATTERN)
    staged = lines.select(
        "topic_offset", "arrival_time", "line", matched.alias("_matched"),
        line.rlike(ACCESS_LOG_LONG_PATTERN).alias("_long"),
        regex_groups(line, ACCESS_LOG_PATTERN, len(FIELDS), matched).alias("_g"))
    cols = {name: F.col("_g")[i] for i, name in enumerate(FIELDS)}
    cols["uid"] = F.when(F.col("_matched"), F.substring_index("line", " ", 1))
    cols["ip"] = F.when(F.col("_matched"), F.substring_index(F.substring_index("line", " ", 2), " ", -1))
    cols["time"] = F.when(F.col("_matched"), F.regexp_extract("line", LOG_TIME_PATTERN, 1))
    cols["cookie"] = F.when(F.col("_long"), cols["cookie"])
    cols["address"] = F.when(F.col("_long"), cols["address"])
    parsed = staged.select("topic_offset", "arrival_time", "line",
                           *[c.alias(n) for n, c in cols.items()],
                           "_matched")
    ts = F.try_to_timestamp(F.col("time"), F.lit(LOG_TIME_FORMAT))
    return (parsed.withColumn("_ts", ts)
            .withColumn("_ok", F.coalesce(F.col("_matched") & F.col("_ts").isNotNull(), F.lit(False)))
            .drop("_matched"))


def click_rejects(parsed: DataFrame) -> DataFrame:
    """Lines that do not parse, kept for inspection."""
    return parsed.filter(~F.col("_ok")).select("topic_offset", "arrival_time", "line")


def click_records(parsed: DataFrame, ranges: DataFrame, spread_hot: bool = False) -> DataFrame:
    """Parsed lines as typed click records with client location.

    With ``spread_hot``, clicks from a busy address block go to several tasks.
    """
    ok = parsed.filter(F.col("_ok"))
    located = locate(ok, "ip", ranges, row_id="topic_offset" if spread_hot else None)
    province, city = click_location(F.col("country"))
    return located.select(
        "topic_offset", "uid", "ip",
        F.date_format("_ts", "yyyy-MM-dd HH:mm:ss").alias("requestTime"),
        "requestMethod", "requestUrl", "requestProtocol",
        F.col("responseStatus").cast("int").alias("responseStatus"),
        "responseBodyBytes", "referrer", "userAgent",
        url_host(F.col("referrer")).alias("referDomain"),
        province.alias("province"), city.alias("city"),
        F.unix_millis("_ts").alias("timestamp"))


def click_activity(parsed: DataFrame) -> DataFrame:
    """Visitor, address and time of every parsed click, without location.

    Copies of a line are dropped here, where only four short fields are left
    to compare, so ``parsed`` need not be free of them.
    Each parsed line is exactly one click record (ranges do not overlap),
    so counts over clicks can skip the range lookup.
    """
    return parsed.filter(F.col("_ok")).select(
        "topic_offset", "uid", "ip", F.unix_millis("_ts").alias("timestamp")).distinct()


def traffic_by_hour(clicks: DataFrame, crawlers: DataFrame) -> DataFrame:
    """Page views and distinct visitors per UTC hour, without crawlers."""
    people = clicks.join(crawlers.select("uid"), "uid", "left_anti")
    hour = F.date_trunc("hour", F.timestamp_millis("timestamp"))
    return people.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("uid").alias("uv"))


def request_details(parsed: DataFrame) -> DataFrame:
    """Path, query string, cookie, address and calendar fields per click."""
    ok = parsed.filter(F.col("_ok"))
    url = F.col("requestUrl")
    has_q = F.instr(url, "?") > 0
    return ok.select(
        "topic_offset",
        F.substring_index(url, "?", 1).alias("path"),
        F.when(has_q, F.expr("substr(requestUrl, instr(requestUrl, '?') + 1)")).alias("queryString"),
        "cookie", "address",
        F.date_format("_ts", "yyyy-MM-dd").alias("day"),
        F.hour("_ts").alias("hour"),
        F.date_format("_ts", "MMM").alias("monthName"))


def query_params(details: DataFrame) -> DataFrame:
    """One row per non-empty ``&`` piece of each query string, decoded."""
    q = details.filter(F.col("queryString").isNotNull() & (F.col("queryString") != ""))
    pieces = F.filter(F.split("queryString", "&"), lambda p: p != "")
    exploded = q.select("topic_offset", F.posexplode(pieces).alias("_i", "_p"))
    has_eq = F.instr("_p", "=") > 0
    name = F.substring_index("_p", "=", 1)
    value = F.when(has_eq, F.expr("substr(_p, instr(_p, '=') + 1)")).otherwise(F.lit(""))
    return exploded.select(
        "topic_offset", (F.col("_i") + 1).cast("int").alias("position"),
        F.try_url_decode(name).alias("name"),
        F.try_url_decode(value).alias("value"))


def daily_traffic(clicks: DataFrame, spark_range_days=None) -> DataFrame:
    """Page views, exact distinct visitors and addresses per UTC day.

    Spark rewrites the two distinct counts into aggregations keyed on
    (day, uid) and (day, ip), combined map-side, so a busy day is not
    gathered in one task.  Days without clicks between the first and last
    day appear with zeros.
    """
    day = F.to_date(F.timestamp_millis("timestamp"))
    per_day = (clicks.groupBy(day.alias("day"))
               .agg(F.count(F.lit(1)).alias("pv"),
                    F.countDistinct("uid").alias("uv"),
                    F.countDistinct("ip").alias("ips")))
    return _fill_days(per_day, ("pv", "uv", "ips"))


def _fill_days(per_day: DataFrame, measures) -> DataFrame:
    span = per_day.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return days.join(per_day, "day", "left").select(
        "day", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def daily_traffic_approx(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily page views with HyperLogLog++ estimates of uv and ips."""
    day = F.to_date(F.timestamp_millis("timestamp"))
    per_day = (clicks.groupBy(day.alias("day"))
               .agg(F.count(F.lit(1)).alias("pv"),
                    F.approx_count_distinct("uid", rsd).alias("uvApprox"),
                    F.approx_count_distinct("ip", rsd).alias("ipsApprox")))
    return _fill_days(per_day, ("pv", "uvApprox", "ipsApprox"))


def filtered_counts_by_city(events: DataFrame, excluded: str) -> DataFrame:
    """Per city, the count summed only over rows not in the excluded city."""
    keep = F.col("city") != F.lit(excluded)
    return (events.groupBy("city")
            .agg(F.sum(F.when(keep, F.col("count"))).cast("bigint").alias("filtered")))
