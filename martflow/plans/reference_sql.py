"""SQL restatements of the warehouse queries, for checking results.

Each constant is a single DuckDB statement over the raw tables registered
as views under their own names.  They state *what* a query returns in the
plainest SQL (global windows, direct joins), not how the Spark jobs run it,
and the tests compare the two.
"""

from __future__ import annotations

# -- building blocks ---------------------------------------------------------


def _get(name: str, image: str = "image") -> str:
    """Value of ``name`` in an image; on a repeated name the later pair wins."""
    return f"(list_filter({image}, lambda x: x.name = '{name}')[-1]).value"


def _int(expr: str, typ: str = "BIGINT") -> str:
    t = f"trim({expr}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {typ}) END)"


def _dbl(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


_KEY_OF_TABLE = (
    "CASE tableName WHEN 'shop_orders' THEN " + _get("orderId") +
    " WHEN 'shop_order_goods' THEN " + _get("ogId") +
    " WHEN 'shop_goods' THEN " + _get("goodsId") +
    " WHEN 'shop_goods_cats' THEN " + _get("catId") +
    " WHEN 'shop_shops' THEN " + _get("shopId") +
    " WHEN 'shop_org' THEN " + _get("orgId") +
    " WHEN 'shop_shop_cats' THEN " + _get("catId") + " END"
)

CHANGES_CTE = f"""
WITH entries AS (
  SELECT * FROM binlog_entries
  WHERE entryType NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')
  QUALIFY row_number() OVER (PARTITION BY logfileName, logfileOffset) = 1
),
exploded AS (
  SELECT e.logfileName AS logfilename, e.logfileOffset AS logfileoffset, e.executeTime,
         e.schemaName, e.tableName, lower(e.eventType) AS eventType, u.r AS row,
         CAST(coalesce(u.i, 1) - 1 AS INTEGER) AS rowIndex
  FROM entries e
  LEFT JOIN LATERAL (SELECT unnest(e.rows) AS r, generate_subscripts(e.rows, 1) AS i) u ON TRUE
),
changes AS (
  SELECT logfilename, logfileoffset, rowIndex, executeTime, schemaName, tableName, eventType,
         CASE WHEN eventType IN ('insert', 'update') THEN row.after
              WHEN eventType = 'delete' THEN row.before
              ELSE [] END AS image
  FROM exploded
),
keyed AS (
  SELECT *, {_KEY_OF_TABLE} AS keyText, {_int(_KEY_OF_TABLE)} AS key,
         eventType IN ('insert', 'update', 'delete') AND tableName IN
           ('shop_orders', 'shop_order_goods', 'shop_goods', 'shop_goods_cats',
            'shop_shops', 'shop_org', 'shop_shop_cats') AS isShopRow
  FROM changes
),
accepted AS (SELECT * FROM keyed WHERE NOT isShopRow OR key IS NOT NULL),
current_rows AS (
  SELECT * FROM accepted WHERE isShopRow
  QUALIFY row_number() OVER (PARTITION BY tableName, key
                             ORDER BY logfilename DESC, logfileoffset DESC, rowIndex DESC) = 1
),
live AS (SELECT * FROM current_rows WHERE eventType <> 'delete')
"""

ORDER_FIELDS_SQL = ", ".join([
    f"{_int(_get('orderId'))} AS orderId",
    f"{_int(_get('orderStatus'), 'INTEGER')} AS orderStatus",
    f"{_dbl(_get('totalMoney'))} AS totalMoney",
    f"{_int(_get('areaId'), 'INTEGER')} AS areaId",
    f"{_get('createTime')} AS createTime",
    f"{_get('payTime')} AS payTime",
])

ROLLUP_CTE = CHANGES_CTE + f""",
facts AS (
  SELECT {ORDER_FIELDS_SQL} FROM accepted
  WHERE tableName = 'shop_orders' AND eventType = 'insert'
),
order_rollup AS (
  SELECT date_trunc('minute', try_strptime(createTime, '%Y-%m-%d %H:%M:%S')) AS __time,
         areaId, orderStatus, count(*) AS count,
         CAST(coalesce(sum(CAST(totalMoney AS DECIMAL(18, 2))), 0) AS DECIMAL(18, 2)) AS totalMoney
  FROM facts WHERE try_strptime(createTime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY ALL
)
"""

AS_OF = "TIMESTAMP '2026-12-01 00:00:00'"


def _trailing(interval: str) -> str:
    return f"__time >= {AS_OF} - INTERVAL {interval} AND __time < {AS_OF}"


# -- change log ----------------------------------------------------------------

CHANGE_REJECTS_SQL = CHANGES_CTE + """
SELECT logfilename, logfileoffset, rowIndex, tableName, eventType, keyText
FROM keyed WHERE isShopRow AND key IS NULL
"""

LATE_CHANGES_SQL = CHANGES_CTE + """
SELECT logfilename, logfileoffset, rowIndex, tableName, executeTime, m - 2000 AS watermark
FROM (SELECT *, max(executeTime) OVER (ORDER BY logfilename, logfileoffset, rowIndex
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM changes)
WHERE executeTime < m - 2000
"""

# -- dimensions ------------------------------------------------------------------

_CATS = f"""cats AS (SELECT key AS catId, {_get('catName')} AS catName,
                     {_int(_get('parentId'))} AS parentId
              FROM live WHERE tableName = 'shop_goods_cats')"""

CATEGORY_LEVELS_SQL = CHANGES_CTE + "," + _CATS + """
SELECT c.catId AS goodsThirdCatId, c.catName AS goodsThirdCatName,
       p.catId AS goodsSecondCatId, p.catName AS goodsSecondCatName,
       g.catId AS goodsFirstCatId, g.catName AS goodsFirstCatName
FROM cats c LEFT JOIN cats p ON c.parentId = p.catId LEFT JOIN cats g ON p.parentId = g.catId
"""

SHOP_REGIONS_SQL = CHANGES_CTE + f""",
shops AS (SELECT key AS shopId, {_get('shopName')} AS shopName, {_get('shopCompany')} AS shopCompany,
                 {_int(_get('areaId'), 'INTEGER')} AS areaId FROM live WHERE tableName = 'shop_shops'),
orgs AS (SELECT key AS orgId, {_get('orgName')} AS orgName, {_int(_get('parentId'))} AS parentId
         FROM live WHERE tableName = 'shop_org')
SELECT s.shopId, s.shopName, s.shopCompany, s.areaId, c.orgId AS cityId, c.orgName AS cityName,
       r.orgId AS regionId, r.orgName AS regionName
FROM shops s LEFT JOIN orgs c ON s.areaId = c.orgId LEFT JOIN orgs r ON c.parentId = r.orgId
"""

# -- orders and the rollup ---------------------------------------------------------

ORDER_ROLLUP_SQL = ROLLUP_CTE + "SELECT * FROM order_rollup"

ORDER_COUNTS_SQL = ROLLUP_CTE + f"""
SELECT CAST(coalesce(sum(count) FILTER (WHERE {_trailing("1 DAY")}), 0) AS BIGINT) AS dayOrders,
       CAST(coalesce(sum(count) FILTER (WHERE {_trailing("7 DAY")}), 0) AS BIGINT) AS weekOrders,
       CAST(coalesce(sum(count) FILTER (WHERE {_trailing("30 DAY")}), 0) AS BIGINT) AS monthOrders
FROM order_rollup
"""

ORDER_COUNTS_LONG_SQL = ROLLUP_CTE + f"""
SELECT CAST(coalesce(sum(count) FILTER (WHERE {_trailing("1 DAY")}), 0) AS BIGINT) AS dayOrders,
       CAST(coalesce(sum(count) FILTER (WHERE {_trailing("1 MONTH")}), 0) AS BIGINT) AS monthOrders,
       CAST(coalesce(sum(count) FILTER (WHERE {_trailing("1 YEAR")}), 0) AS BIGINT) AS yearOrders
FROM order_rollup
"""

SALES_TOTALS_SQL = ROLLUP_CTE + f"""
SELECT lpad(CAST(trunc(coalesce(sum(totalMoney) FILTER (WHERE {_trailing("1 DAY")}), 0)) AS BIGINT)::VARCHAR, 10, '0') AS daySales,
       lpad(CAST(trunc(coalesce(sum(totalMoney) FILTER (WHERE {_trailing("1 MONTH")}), 0)) AS BIGINT)::VARCHAR, 10, '0') AS monthSales
FROM order_rollup
"""

SALES_TOTALS_LONG_SQL = ROLLUP_CTE + f"""
SELECT CAST(coalesce(sum(totalMoney) FILTER (WHERE {_trailing("1 MONTH")}), 0) AS DECIMAL(28, 2)) AS monthSales,
       CAST(coalesce(sum(totalMoney) FILTER (WHERE {_trailing("1 YEAR")}), 0) AS DECIMAL(28, 2)) AS yearSales
FROM order_rollup
"""

ORDERS_BY_AREA_SQL = ROLLUP_CTE + f"""
SELECT r.areaId, a.name AS areaName, CAST(sum(r.count) AS BIGINT) AS orders
FROM order_rollup r JOIN areas a ON r.areaId = a.id
WHERE {_trailing("1 DAY")}
GROUP BY r.areaId, a.name
"""

HOURLY_SALES_SQL = ROLLUP_CTE + f"""
SELECT CAST(h.hour AS INTEGER) AS hour, CAST(coalesce(s.sales, 0) AS DECIMAL(28, 2)) AS sales
FROM (SELECT range AS hour FROM range(24)) h
LEFT JOIN (SELECT hour(__time) AS hour, sum(totalMoney) AS sales FROM order_rollup
           WHERE {_trailing("1 HOUR")} GROUP BY 1) s ON h.hour = s.hour
"""

_WEEKDAYS = "['周日', '周一', '周二', '周三', '周四', '周五', '周六']"
_DAYS = "(SELECT CAST(DATE '2026-11-30' - CAST(range AS INTEGER) AS DATE) AS day FROM range(7))"

WEEK_OVER_WEEK_SALES_SQL = ROLLUP_CTE + f""",
per_day AS (SELECT CAST(__time AS DATE) AS d, sum(totalMoney) AS s FROM order_rollup
            WHERE __time < {AS_OF} GROUP BY 1)
SELECT d.day, {_WEEKDAYS}[dayofweek(d.day) + 1] AS weekday,
       CAST(coalesce(t.s, 0) AS DECIMAL(28, 2)) AS thisWeek,
       CAST(coalesce(l.s, 0) AS DECIMAL(28, 2)) AS lastWeek
FROM {_DAYS} d LEFT JOIN per_day t ON t.d = d.day LEFT JOIN per_day l ON l.d = d.day - 7
"""

DAILY_ORDERS_WEEK_SQL = ROLLUP_CTE + f""",
per_day AS (SELECT CAST(__time AS DATE) AS d, sum(count) AS n FROM order_rollup
            WHERE __time < {AS_OF} GROUP BY 1)
SELECT d.day, {_WEEKDAYS}[dayofweek(d.day) + 1] AS weekday, CAST(coalesce(t.n, 0) AS BIGINT) AS orders
FROM {_DAYS} d LEFT JOIN per_day t ON t.d = d.day
"""

ORDER_TIME_SERIES_SQL = ROLLUP_CTE + f"""
SELECT __time, CAST(sum(count) AS BIGINT) AS orders FROM order_rollup
WHERE {_trailing("7 DAY")} GROUP BY __time
"""

TOP_AREAS_BY_SALES_SQL = ROLLUP_CTE + f""",
ranked AS (
  SELECT areaId, CAST(sum(totalMoney) AS DECIMAL(28, 2)) AS sales FROM order_rollup
  WHERE {_trailing("1 DAY")} GROUP BY areaId
  ORDER BY sales DESC, areaId ASC NULLS LAST LIMIT 4
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.areaId, a.name AS areaName, r.sales
FROM (SELECT *, row_number() OVER (ORDER BY sales DESC, areaId ASC NULLS LAST) AS rank FROM ranked) r
JOIN areas a ON r.areaId = a.id
"""

TOP_AREAS_BY_ORDERS_SQL = ROLLUP_CTE + f""",
ranked AS (
  SELECT areaId, CAST(sum(count) AS BIGINT) AS orders FROM order_rollup
  WHERE {_trailing("1 DAY")} GROUP BY areaId
  ORDER BY orders DESC, areaId ASC NULLS LAST LIMIT 8
),
named AS (
  SELECT CAST(r.rank AS INTEGER) AS rank, r.areaId, a.name AS areaName, r.orders
  FROM (SELECT *, row_number() OVER (ORDER BY orders DESC, areaId ASC NULLS LAST) AS rank FROM ranked) r
  JOIN areas a ON r.areaId = a.id
)
SELECT *, orders / sum(orders) OVER () AS share FROM named
"""

_CURRENT_ORDERS = f"""current_orders AS (
  SELECT {ORDER_FIELDS_SQL} FROM live WHERE tableName = 'shop_orders')"""


def _completed(days: int) -> str:
    return (f"orderStatus = 2 AND try_strptime(createTime, '%Y-%m-%d %H:%M:%S') >= "
            f"TIMESTAMP '2026-11-15 00:00:00' - INTERVAL {days} DAY AND "
            f"try_strptime(createTime, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2026-11-15 00:00:00'")


TOP_AREAS_COMPLETED_SQL = CHANGES_CTE + "," + _CURRENT_ORDERS + f""",
per_area AS (SELECT areaId, count(*) AS orders FROM current_orders WHERE {_completed(1)}
             GROUP BY areaId ORDER BY orders DESC, areaId ASC NULLS LAST LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, areaId ASC NULLS LAST) AS INTEGER) AS rank,
       areaId, orders FROM per_area
"""

TOP_DAYS_COMPLETED_SQL = CHANGES_CTE + "," + _CURRENT_ORDERS + f""",
per_day AS (SELECT CAST(dayofmonth(try_strptime(createTime, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS dayOfMonth,
                   count(*) AS orders
            FROM current_orders WHERE {_completed(7)}
            GROUP BY 1 ORDER BY orders DESC, dayOfMonth ASC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, dayOfMonth ASC) AS INTEGER) AS rank,
       dayOfMonth, orders FROM per_day
"""

# -- order patterns ------------------------------------------------------------------

_STARTS = CHANGES_CTE + f""",
ordered AS (
  SELECT *, max(executeTime) OVER (ORDER BY logfilename, logfileoffset, rowIndex
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM keyed
),
order_events AS (
  SELECT key AS orderId, {_int(_get('orderStatus'), 'INTEGER')} AS orderStatus, executeTime,
         logfilename, logfileoffset, rowIndex
  FROM ordered
  WHERE tableName = 'shop_orders' AND (m IS NULL OR executeTime >= m - 2000)
    AND NOT (isShopRow AND key IS NULL) AND key IS NOT NULL
),
starts AS (
  SELECT orderId, logfilename, logfileoffset, rowIndex, executeTime AS startTime, orderStatus,
         min(CASE WHEN orderStatus = 0 THEN executeTime END) OVER (
           PARTITION BY orderId ORDER BY executeTime, logfilename, logfileoffset, rowIndex
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS firstPaid
  FROM order_events
),
judged AS (
  SELECT *, firstPaid IS NOT NULL AND firstPaid - startTime < 900000 AS paid
  FROM starts WHERE orderStatus = -2
)
"""

ORDERS_PAID_IN_TIME_SQL = _STARTS + """
SELECT orderId, logfilename, logfileoffset, rowIndex, startTime, firstPaid AS paidTime
FROM judged WHERE paid
"""

PAYMENT_OUTCOMES_SQL = _STARTS + """
SELECT orderId, logfilename, logfileoffset, rowIndex, startTime,
       CASE WHEN paid THEN 'paid' WHEN startTime + 900000 <= 1796083200000 THEN 'timed_out'
            ELSE 'pending' END AS outcome
FROM judged
"""

ORDERS_PAYMENT_TIMEOUT_SQL = _STARTS + """
SELECT orderId, logfilename, logfileoffset, rowIndex, startTime, startTime + 900000 AS deadline
FROM judged
WHERE NOT paid AND startTime + 900000 <= (SELECT max(executeTime) - 2000 FROM changes)
"""

# -- activity and rack patterns ----------------------------------------------------------

CONSECUTIVE_LOGIN_FAILURES_SQL = """
SELECT userId, event_seq, ip, eventTime, pt AS firstTime FROM (
  SELECT *, lag(status) OVER w AS ps, lag(eventTime) OVER w AS pt FROM user_activity
  WHERE kind = 'login' WINDOW w AS (PARTITION BY userId ORDER BY eventTime, event_seq))
WHERE status = 'fail' AND ps = 'fail' AND eventTime - pt < 2000
"""

KEYWORD_BURSTS_SQL = """
SELECT userId, event_seq, eventTime, pt AS firstTime FROM (
  SELECT *, lag(eventTime, 4) OVER w AS pt FROM user_activity
  WHERE kind = 'message' AND msg = 'SCAM'
  WINDOW w AS (PARTITION BY userId ORDER BY eventTime, event_seq))
WHERE eventTime - pt < 10000
"""

REPEATED_MESSAGES_SQL = """
SELECT userId, event_seq, ip, msg, eventTime FROM (
  SELECT *, lag(eventTime, 4) OVER w AS pt, lag(msg, 1) OVER w AS m1, lag(msg, 2) OVER w AS m2,
         lag(msg, 3) OVER w AS m3, lag(msg, 4) OVER w AS m4
  FROM user_activity WHERE kind = 'message' AND msg IS NOT NULL AND msg <> ''
  WINDOW w AS (PARTITION BY userId ORDER BY eventTime, event_seq))
WHERE eventTime - pt < 10000 AND msg = m1 AND msg = m2 AND msg = m3 AND msg = m4
"""

_WARNINGS = """
warnings AS (
  SELECT rackID, event_seq, timestamp, (pt + temperature) / 2 AS averageTemperature FROM (
    SELECT *, lag(kind) OVER w AS pk, lag(temperature) OVER w AS pt, lag(timestamp) OVER w AS pts
    FROM rack_events WINDOW w AS (PARTITION BY rackID ORDER BY timestamp, event_seq))
  WHERE kind = 'temperature' AND temperature > 100 AND pk = 'temperature' AND pt > 100
    AND timestamp - pts < 10000)
"""

TEMPERATURE_WARNINGS_SQL = "WITH " + _WARNINGS + "SELECT * FROM warnings"

TEMPERATURE_ALERTS_SQL = "WITH " + _WARNINGS + """
SELECT rackID, event_seq, timestamp FROM (
  SELECT *, lag(averageTemperature) OVER w AS pa, lag(timestamp) OVER w AS pts FROM warnings
  WINDOW w AS (PARTITION BY rackID ORDER BY timestamp, event_seq))
WHERE averageTemperature > pa AND timestamp - pts < 20000
"""

# -- star schema, ranges, locations ----------------------------------------------------------

SALES_BY_REGION_CATEGORY_PAYMENT_SQL = """
WITH sold AS (
  SELECT order_id, pay_money,
    (SELECT {'id': region_id, 'name': region_name} FROM dw_shops d WHERE d.dt = o.dt AND d.shop_id = o.shop_id) AS region,
    (SELECT {'id': cat_1t_id, 'name': cat_1t_name} FROM dw_goods_cats d
      WHERE d.dt = o.dt AND d.cat_3d_id = o.goods_cat_3d_id) AS category,
    (SELECT {'id': d.payment_id, 'name': payment_name} FROM dw_payments d
      WHERE d.dt = o.dt AND d.payment_id = o.payment_id) AS payment
  FROM dw_order_goods o WHERE dt = '20261115')
SELECT region.id, region.name, category.id, category.name, payment.id, payment.name,
  len(list_distinct(list(order_id))), CAST(sum(pay_money) AS DECIMAL(28, 2))
FROM sold GROUP BY region, category, payment
"""

_IPNUM = """(CASE WHEN regexp_full_match({c}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
  AND CAST(split_part({c}, '.', 1) AS BIGINT) <= 255 AND CAST(split_part({c}, '.', 2) AS BIGINT) <= 255
  AND CAST(split_part({c}, '.', 3) AS BIGINT) <= 255 AND CAST(split_part({c}, '.', 4) AS BIGINT) <= 255
  THEN CAST(split_part({c}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({c}, '.', 2) AS BIGINT) * 65536
     + CAST(split_part({c}, '.', 3) AS BIGINT) * 256 + CAST(split_part({c}, '.', 4) AS BIGINT) END)"""


def _dotted(n: str) -> str:
    return (f"concat_ws('.', ({n} >> 24) & 255, ({n} >> 16) & 255, ({n} >> 8) & 255, {n} & 255)")


FIND_IP_RANGES_SQL = f"""
SELECT {_dotted(_IPNUM.format(c='beginIp'))} AS beginIp, {_dotted(_IPNUM.format(c='endIp'))} AS endIp,
       country, area
FROM ip_ranges WHERE contains(country, '郑州') OR contains(area, '郑州')
"""

SPLIT_LOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT country AS s FROM ip_ranges WHERE country IS NOT NULL
           UNION SELECT '未知国家'),
p AS (SELECT s, string_split(regexp_replace(s, '省+$', ''), '省') AS ps,
             string_split(regexp_replace(s, '市+$', ''), '市') AS cs FROM t)
SELECT s AS location,
  CASE WHEN len(ps) >= 2 THEN ps[1] || '省'
       WHEN strpos(s, '市') > 0 THEN substr(s, 1, strpos(s, '市') - 1) ELSE s END AS clickProvince,
  CASE WHEN len(ps) >= 2 THEN ps[2] ELSE s END AS clickCity,
  CASE WHEN len(ps) >= 2 THEN ps[1] || '省' WHEN len(cs) >= 2 THEN cs[1] || '市'
       ELSE coalesce(cs[1], '') END AS cartProvince,
  CASE WHEN len(ps) >= 2 THEN ps[2] WHEN len(cs) >= 2 THEN cs[2] ELSE '' END AS cartCity
FROM p
"""

# -- order repairs ------------------------------------------------------------------------

_CURRENT_LINES = f"""current_lines AS (
  SELECT {_int(_get('ogId'))} AS ogId, {_int(_get('orderId'))} AS orderId,
         {_int(_get('goodsId'))} AS goodsId, {_int(_get('goodsNum'))} AS goodsNum,
         {_dbl(_get('goodsPrice'))} AS goodsPrice, {_dbl(_get('payPrice'))} AS payPrice,
         {_get('goodsName')} AS goodsName, {_get('createtime')} AS createtime
  FROM live WHERE tableName = 'shop_order_goods')"""

DERIVE_REFUNDS_SQL = CHANGES_CTE + "," + _CURRENT_ORDERS + "," + _CURRENT_LINES + """
SELECT l.orderId, l.goodsId, l.payPrice AS backMoney
FROM current_lines l RIGHT JOIN (SELECT orderId FROM current_orders WHERE orderStatus IN (10, 11)) o
  ON l.orderId = o.orderId
"""

RECOMPUTE_ORDER_TOTALS_SQL = CHANGES_CTE + "," + _CURRENT_ORDERS.replace(
    "AS payTime", f"AS payTime, {_dbl(_get('realTotalMoney'))} AS realTotalMoney") + "," + _CURRENT_LINES + """,
sums AS (SELECT orderId, sum(payPrice) AS s FROM current_lines WHERE payPrice IS NOT NULL GROUP BY orderId)
SELECT o.orderId,
  CASE WHEN s.s IS NOT NULL AND try_strptime(o.createTime, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2026-11-10 00:00:00'
        AND try_strptime(o.createTime, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2026-11-20 00:00:00'
       THEN s.s ELSE o.totalMoney END AS totalMoney,
  CASE WHEN s.s IS NOT NULL AND try_strptime(o.createTime, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2026-11-10 00:00:00'
        AND try_strptime(o.createTime, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2026-11-20 00:00:00'
       THEN s.s ELSE o.realTotalMoney END AS realTotalMoney
FROM current_orders o LEFT JOIN sums s ON o.orderId = s.orderId
"""

# Query name -> SQL restatement.
REFERENCE_SQL = {
    "change_rejects": CHANGE_REJECTS_SQL,
    "late_changes": LATE_CHANGES_SQL,
    "category_levels": CATEGORY_LEVELS_SQL,
    "shop_regions": SHOP_REGIONS_SQL,
    "order_rollup": ORDER_ROLLUP_SQL,
    "order_counts": ORDER_COUNTS_SQL,
    "order_counts_long": ORDER_COUNTS_LONG_SQL,
    "sales_totals": SALES_TOTALS_SQL,
    "sales_totals_long": SALES_TOTALS_LONG_SQL,
    "orders_by_area": ORDERS_BY_AREA_SQL,
    "hourly_sales": HOURLY_SALES_SQL,
    "week_over_week_sales": WEEK_OVER_WEEK_SALES_SQL,
    "daily_orders_week": DAILY_ORDERS_WEEK_SQL,
    "order_time_series": ORDER_TIME_SERIES_SQL,
    "top_areas_by_sales": TOP_AREAS_BY_SALES_SQL,
    "top_areas_by_orders": TOP_AREAS_BY_ORDERS_SQL,
    "top_areas_completed": TOP_AREAS_COMPLETED_SQL,
    "top_days_completed": TOP_DAYS_COMPLETED_SQL,
    "orders_paid_in_time": ORDERS_PAID_IN_TIME_SQL,
    "payment_outcomes": PAYMENT_OUTCOMES_SQL,
    "orders_payment_timeout": ORDERS_PAYMENT_TIMEOUT_SQL,
    "consecutive_login_failures": CONSECUTIVE_LOGIN_FAILURES_SQL,
    "keyword_bursts": KEYWORD_BURSTS_SQL,
    "repeated_messages": REPEATED_MESSAGES_SQL,
    "temperature_warnings": TEMPERATURE_WARNINGS_SQL,
    "temperature_alerts": TEMPERATURE_ALERTS_SQL,
    "sales_by_region_category_payment": SALES_BY_REGION_CATEGORY_PAYMENT_SQL,
    "find_ip_ranges": FIND_IP_RANGES_SQL,
    "split_locations": SPLIT_LOCATIONS_SQL,
    "derive_refunds": DERIVE_REFUNDS_SQL,
    "recompute_order_totals": RECOMPUTE_ORDER_TOTALS_SQL,
}

# -- point-in-time enrichment -------------------------------------------------------------

_RANKED = CHANGES_CTE + """,
ranked AS (SELECT *, row_number() OVER (ORDER BY logfilename, logfileoffset, rowIndex) AS posn
           FROM accepted),
dims AS (SELECT tableName, key, posn, eventType, image FROM ranked
         WHERE isShopRow AND tableName IN ('shop_goods', 'shop_goods_cats', 'shop_shops',
                                           'shop_org', 'shop_shop_cats'))
"""


def _version(table: str, key: str, at: str = "o.posn") -> str:
    """Image of ``table`` row ``key`` in force just before position ``at``."""
    return (f"(SELECT CASE WHEN d.eventType <> 'delete' THEN d.image END FROM dims d "
            f"WHERE d.tableName = '{table}' AND d.key = {key} AND d.posn < {at} "
            f"ORDER BY d.posn DESC LIMIT 1)")


ORDER_LINES_WIDE_SQL = _RANKED + f""",
lines AS (
  SELECT posn, {_int(_get('ogId'))} AS ogId, {_int(_get('orderId'))} AS orderId,
         {_int(_get('goodsId'))} AS goodsId, {_int(_get('goodsNum'))} AS goodsNum,
         {_dbl(_get('goodsPrice'))} AS goodsPrice, {_get('goodsName')} AS goodsName
  FROM ranked WHERE tableName = 'shop_order_goods' AND eventType = 'insert'),
g AS (SELECT *, {_version('shop_goods', 'o.goodsId')} AS gimg FROM lines o),
g2 AS (SELECT *, {_int(_get('shopId', 'gimg'))} AS shopId, {_int(_get('goodsCatId', 'gimg'))} AS catId FROM g),
c3 AS (SELECT *, {_version('shop_goods_cats', 'o.catId')} AS c3img FROM g2 o),
c3b AS (SELECT *, {_int(_get('parentId', 'c3img'))} AS c2key FROM c3),
c2 AS (SELECT *, {_version('shop_goods_cats', 'o.c2key')} AS c2img FROM c3b o),
c2b AS (SELECT *, {_int(_get('parentId', 'c2img'))} AS c1key FROM c2),
c1 AS (SELECT *, {_version('shop_goods_cats', 'o.c1key')} AS c1img FROM c2b o),
s AS (SELECT *, {_version('shop_shops', 'o.shopId')} AS simg FROM c1 o),
s2 AS (SELECT *, {_int(_get('areaId', 'simg'), 'INTEGER')} AS areaId FROM s),
ci AS (SELECT *, {_version('shop_org', 'o.areaId')} AS cimg FROM s2 o),
ci2 AS (SELECT *, {_int(_get('parentId', 'cimg'))} AS rkey FROM ci),
r AS (SELECT *, {_version('shop_org', 'o.rkey')} AS rimg FROM ci2 o)
SELECT posn, ogId, orderId, goodsId, goodsNum, goodsPrice, goodsName, shopId,
       CASE WHEN c3img IS NOT NULL THEN CAST(catId AS INTEGER) END AS goodsThirdCatId,
       {_get('catName', 'c3img')} AS goodsThirdCatName,
       CASE WHEN c2img IS NOT NULL THEN CAST(c2key AS INTEGER) END AS goodsSecondCatId,
       {_get('catName', 'c2img')} AS goodsSecondCatName,
       CASE WHEN c1img IS NOT NULL THEN CAST(c1key AS INTEGER) END AS goodsFirstCatId,
       {_get('catName', 'c1img')} AS goodsFirstCatName,
       CASE WHEN simg IS NOT NULL THEN areaId END AS areaId,
       {_get('shopName', 'simg')} AS shopName, {_get('shopCompany', 'simg')} AS shopCompany,
       CASE WHEN cimg IS NOT NULL THEN CAST(areaId AS INTEGER) END AS cityId,
       {_get('orgName', 'cimg')} AS cityName,
       CASE WHEN rimg IS NOT NULL THEN CAST(rkey AS INTEGER) END AS regionId,
       {_get('orgName', 'rimg')} AS regionName
FROM r
"""

_LINE_COLUMNS = ("ogId, orderId, goodsId, goodsNum, goodsPrice, goodsName, shopId, goodsThirdCatId, "
                 "goodsThirdCatName, goodsSecondCatId, goodsSecondCatName, goodsFirstCatId, "
                 "goodsFirstCatName, areaId, shopName, shopCompany, cityId, cityName, regionId, regionName")

ORDER_LINES_STREAM_SQL = f"SELECT {_LINE_COLUMNS} FROM (" + ORDER_LINES_WIDE_SQL + ")"

UPSERT_ORDER_DETAIL_SQL = (f"SELECT {_LINE_COLUMNS} FROM (" + ORDER_LINES_WIDE_SQL +
                           ") WHERE ogId IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ogId ORDER BY posn DESC) = 1")

REFERENCE_SQL["order_lines_stream"] = ORDER_LINES_STREAM_SQL
REFERENCE_SQL["upsert_order_detail"] = UPSERT_ORDER_DETAIL_SQL

# -- clicks ----------------------------------------------------------------------------------

# The access-log pattern without possessive quantifiers (same matches here).
_LOG_RE = (r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) ([^"]+)" (\d{3}) (\S+) '
           r'"((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"(?: "([^"]*)" "([^"]*)")?$')


def _click_location(s: str) -> tuple[str, str]:
    ps = f"string_split(regexp_replace({s}, '省+$', ''), '省')"
    prov = (f"CASE WHEN len({ps}) >= 2 THEN {ps}[1] || '省' WHEN strpos({s}, '市') > 0 "
            f"THEN substr({s}, 1, strpos({s}, '市') - 1) ELSE {s} END")
    city = f"CASE WHEN len({ps}) >= 2 THEN {ps}[2] ELSE {s} END"
    return prov, city


_RANGES = f"""ranges AS (
  SELECT {_IPNUM.format(c='beginIp')} AS b, {_IPNUM.format(c='endIp')} AS e, country, area FROM ip_ranges)"""

_PROV, _CITY = _click_location("country")

CLICKS_CTE = f"""
WITH lines AS (SELECT DISTINCT ON (topic_offset) * FROM access_log),
parsed AS (
  SELECT topic_offset, line,
         regexp_extract(line, '{_LOG_RE}', ['uid', 'ip', 'ident', 'time', 'requestMethod', 'requestUrl',
           'requestProtocol', 'responseStatus', 'responseBodyBytes', 'referrer', 'userAgent']) AS f
  FROM lines WHERE regexp_full_match(line, '{_LOG_RE}')
),
typed AS (
  SELECT topic_offset, f.*, try_strptime(f.time, '%d/%b/%Y:%H:%M:%S %z') AS ts FROM parsed
),
ok AS (SELECT * FROM typed WHERE ts IS NOT NULL),
{_RANGES},
located AS (
  SELECT ok.*, {_IPNUM.format(c='ok.ip')} AS ipNum,
         coalesce(r.country, '未知国家') AS country,
         CASE WHEN r.b IS NULL THEN '未知地区' WHEN trim(r.area) = 'CZ88.NET' THEN '本机或本网络' ELSE r.area END AS area
  FROM ok LEFT JOIN ranges r ON {_IPNUM.format(c='ok.ip')} BETWEEN r.b AND r.e
),
clicks AS (
  SELECT topic_offset, uid, ip, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS requestTime,
         requestMethod, requestUrl, requestProtocol, CAST(responseStatus AS INTEGER) AS responseStatus,
         responseBodyBytes, referrer, userAgent,
         nullif(regexp_replace(regexp_replace(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1),
                '^.*@', ''), ':[0-9]*$', ''), '') AS referDomain,
         {_PROV} AS province, {_CITY} AS city, epoch_ms(ts) AS timestamp
  FROM located
)
"""

CLICKS_WIDE_SQL = CLICKS_CTE + """
SELECT uid, ip, requestTime, requestMethod, requestUrl, requestProtocol, responseStatus,
       responseBodyBytes, referrer, userAgent, referDomain, province, city, timestamp FROM clicks
"""

DAILY_TRAFFIC_SQL = CLICKS_CTE + """,
per_day AS (SELECT CAST(to_timestamp(timestamp / 1000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS pv,
                   count(DISTINCT uid) AS uv, count(DISTINCT ip) AS ips FROM clicks GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM per_day)
SELECT d.day, coalesce(p.pv, 0) AS pv, coalesce(p.uv, 0) AS uv, coalesce(p.ips, 0) AS ips
FROM days d LEFT JOIN per_day p ON d.day = p.day
"""

LOCATE_ADDRESSES_SQL = CLICKS_CTE.replace("WITH lines AS", "WITH cart_ips AS (\n"
    "  SELECT DISTINCT json_extract_string(value, '$.ip') AS ip FROM cart_log\n"
    "  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),\nlines AS") + """,
matched AS (SELECT DISTINCT regexp_extract(line, '^(\\S+) (\\S+) ', 2) AS ip FROM lines
            WHERE regexp_full_match(line, '""" + _LOG_RE.replace("'", "''") + """')),
ips AS (SELECT ip FROM matched UNION SELECT ip FROM cart_ips WHERE ip IS NOT NULL)
SELECT i.ip, """ + _IPNUM.format(c='i.ip') + """ AS ipNum, coalesce(r.country, '未知国家') AS country,
       CASE WHEN r.b IS NULL THEN '未知地区' WHEN trim(r.area) = 'CZ88.NET' THEN '本机或本网络' ELSE r.area END AS area
FROM ips i LEFT JOIN ranges r ON """ + _IPNUM.format(c='i.ip') + """ BETWEEN r.b AND r.e
"""

BACKFILL_ORDER_LINES_SQL = CHANGES_CTE + "," + _CURRENT_ORDERS + "," + _CURRENT_LINES + f""",
goods AS (SELECT key AS goodsId, {_dbl(_get('shopPrice'))} AS shopPrice FROM live WHERE tableName = 'shop_goods'),
j AS (
  SELECT l.*, CASE WHEN o.orderId IS NOT NULL THEN o.createTime ELSE l.createtime END AS newTime,
         g.shopPrice
  FROM current_lines l LEFT JOIN current_orders o ON l.orderId = o.orderId
  LEFT JOIN goods g ON l.goodsId = g.goodsId),
k AS (SELECT *, coalesce(starts_with(newTime, '2026-11-15'), false) AS onDay FROM j)
SELECT ogId, orderId, goodsId, goodsNum,
       CASE WHEN onDay AND shopPrice IS NOT NULL THEN shopPrice ELSE goodsPrice END AS goodsPrice,
       CASE WHEN onDay THEN (CASE WHEN shopPrice IS NOT NULL THEN shopPrice ELSE goodsPrice END) * goodsNum
            ELSE payPrice END AS payPrice,
       newTime AS createtime
FROM k
"""

CATEGORY_ANCESTRY_SQL = CHANGES_CTE + "," + _CATS + """,
walk AS (
  WITH RECURSIVE w(catId, node, chain, stop, cyc) AS (
    SELECT catId, catId, [catId], false, false FROM cats
    UNION ALL
    SELECT w.catId, c.catId, list_append(w.chain, c.catId), false, false
    FROM w JOIN cats cur ON cur.catId = w.node JOIN cats c ON c.catId = cur.parentId
    WHERE NOT list_contains(w.chain, c.catId)
  )
  SELECT * FROM w
),
deepest AS (SELECT catId, arg_max(chain, len(chain)) AS chain FROM walk GROUP BY catId)
SELECT d.catId, d.chain[-1] AS rootId, CAST(len(d.chain) - 1 AS INTEGER) AS depth,
       array_to_string(list_reverse(d.chain), '/') AS path,
       coalesce(list_contains(d.chain, c.parentId), false) AS cycle
FROM deepest d JOIN cats c ON c.catId = d.chain[-1]
"""

REFERENCE_SQL.update({
    "clicks_wide_stream": CLICKS_WIDE_SQL,
    "daily_traffic": DAILY_TRAFFIC_SQL,
    "daily_traffic_stream": DAILY_TRAFFIC_SQL,
    "locate_addresses": LOCATE_ADDRESSES_SQL,
    "backfill_order_lines": BACKFILL_ORDER_LINES_SQL,
    "category_ancestry": CATEGORY_ANCESTRY_SQL,
})

# -- typed order records, reviews and carts ------------------------------------------------


def _typed(fields: list[tuple[str, str]], image: str = "image") -> str:
    out = []
    for name, typ in fields:
        v = _get(name, image)
        if typ == "bigint":
            out.append(f"{_int(v)} AS {name}")
        elif typ == "int":
            out.append(f"{_int(v, 'INTEGER')} AS {name}")
        elif typ == "double":
            out.append(f"{_dbl(v)} AS {name}")
        else:
            out.append(f"{v} AS {name}")
    return ", ".join(out)


def _fields(ddl: str) -> list[tuple[str, str]]:
    return [tuple(p.strip().split()) for p in ddl.split(",")]


# Same field list as the order record (51 fields) and the order line record.
_ORDER_DDL = (
    "orderId bigint, orderNo string, userId bigint, orderStatus int, goodsMoney double, "
    "deliverType int, deliverMoney double, totalMoney double, realTotalMoney double, payType int, "
    "isPay int, areaId int, areaIdPath string, userName string, userAddress string, userPhone string, "
    "orderScore int, isInvoice int, invoiceClient string, orderRemarks string, orderSrc int, "
    "needPay double, payRand int, orderType int, isRefund int, isAppraise int, cancelReason int, "
    "rejectReason int, rejectOtherReason string, isClosed int, goodsSearchKeys string, "
    "orderunique string, receiveTime string, deliveryTime string, tradeNo string, dataFlag int, "
    "createTime string, settlementId int, commissionFee double, scoreMoney double, useScore int, "
    "orderCode string, extraJson string, orderCodeTargetId int, noticeDeliver int, invoiceJson string, "
    "lockCashMoney double, payTime string, isBatch int, totalPayFee int, isFromCart string")
_LINE_DDL = ("ogId bigint, orderId bigint, goodsId bigint, goodsNum bigint, goodsPrice double, "
             "payPrice double, goodsName string, createtime string")

ORDER_FACTS_SQL = CHANGES_CTE + f"""
SELECT {_typed(_fields(_ORDER_DDL))} FROM accepted
WHERE tableName = 'shop_orders' AND eventType = 'insert'
"""

CURRENT_ORDERS_SQL = CHANGES_CTE + f"""
SELECT {_typed(_fields(_ORDER_DDL))} FROM live WHERE tableName = 'shop_orders'
"""

CURRENT_ORDER_LINES_SQL = CHANGES_CTE + f"""
SELECT {_typed(_fields(_LINE_DDL))} FROM live WHERE tableName = 'shop_order_goods'
"""

_MILLIS_TEXT = ("CASE WHEN regexp_full_match(trim({v}), '[0-9]+') THEN "
                "strftime(make_timestamp(CAST(trim({v}) AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S') END")


def _json_text(member: str, src: str = "value") -> str:
    """Member as text exactly as written (strings unquoted)."""
    return (f"CASE WHEN json_type({src}, '$.{member}') = 'VARCHAR' THEN json_extract_string({src}, '$.{member}') "
            f"WHEN json_type({src}, '$.{member}') = 'NULL' THEN NULL "
            f"ELSE CAST(json_extract({src}, '$.{member}') AS VARCHAR) END")


def _json_int(member: str) -> str:
    t = _json_text(member)
    return f"(CASE WHEN regexp_full_match(trim({t}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({t}, ' ') AS INTEGER) END)"


REVIEWS_WIDE_SQL = CHANGES_CTE + f""",
msgs AS (SELECT DISTINCT ON (topic_offset) * FROM review_log
         WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
goods AS (SELECT key AS gid, {_get('goodsName')} AS goodsName, {_int(_get('shopId'))} AS shopId
          FROM live WHERE tableName = 'shop_goods'),
r AS (
  SELECT {_json_text('userId')} AS userId, {_json_text('userName')} AS userName,
         {_json_text('orderGoodsId')} AS orderGoodsId, {_json_int('starScore')} AS starScore,
         {_json_text('comments')} AS comments,
         coalesce({_json_text('assetsViedoJSON')}, {_json_text('imageViedoJSON')}) AS assetsViedoJSON,
         {_MILLIS_TEXT.format(v=_json_text('timestamp'))} AS createTime,
         {_json_text('goodsId')} AS goodsId
  FROM msgs)
SELECT r.*, g.goodsName, g.shopId FROM r LEFT JOIN goods g ON {_int('r.goodsId')} = g.gid
"""

_CART_LOC = "coalesce(country, '未知国家')"

CARTS_WIDE_SQL = CHANGES_CTE + "," + _CATS + f""",
{_RANGES},
msgs AS (SELECT DISTINCT ON (topic_offset) * FROM cart_log
         WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
c AS (
  SELECT {_json_text('goodsId')} AS goodsId, {_json_text('userId')} AS userId,
         {_json_int('count')} AS count, {_json_text('guid')} AS guid,
         {_MILLIS_TEXT.format(v=_json_text('addTime'))} AS addTime, {_json_text('ip')} AS ip
  FROM msgs),
goods AS (SELECT key AS gid, {_dbl(_get('shopPrice'))} AS price, {_get('goodsName')} AS gname,
                 {_int(_get('shopId'))} AS gshop, {_int(_get('goodsCatId'))} AS gcat
          FROM live WHERE tableName = 'shop_goods'),
shops AS (SELECT key AS sid, {_get('shopName')} AS sname, {_int(_get('areaId'), 'INTEGER')} AS areaId
          FROM live WHERE tableName = 'shop_shops'),
orgs AS (SELECT key AS oid, {_get('orgName')} AS oname, {_int(_get('parentId'))} AS oparent
         FROM live WHERE tableName = 'shop_org'),
j AS (
  SELECT c.*, g.*, c3.catName AS n3, c2.catId AS id2, c2.catName AS n2, c1.catId AS id1, c1.catName AS n1,
         s.sid, s.sname, city.oid AS cityId, city.oname AS cityName, prov.oid AS provId, prov.oname AS provName,
         c3.catId AS id3, coalesce(r.country, '未知国家') AS country
  FROM c LEFT JOIN goods g ON {_int('c.goodsId')} = g.gid
  LEFT JOIN cats c3 ON g.gcat = c3.catId LEFT JOIN cats c2 ON c3.parentId = c2.catId
  LEFT JOIN cats c1 ON c2.parentId = c1.catId
  LEFT JOIN shops s ON g.gshop = s.sid LEFT JOIN orgs city ON s.areaId = city.oid
  LEFT JOIN orgs prov ON city.oparent = prov.oid
  LEFT JOIN ranges r ON {_IPNUM.format(c='c.ip')} BETWEEN r.b AND r.e),
k AS (
  SELECT *, gid IS NOT NULL AND id3 IS NOT NULL AND id2 IS NOT NULL AND id1 IS NOT NULL
            AND sid IS NOT NULL AND cityId IS NOT NULL AND provId IS NOT NULL AS found,
         string_split(regexp_replace(country, '省+$', ''), '省') AS ps,
         string_split(regexp_replace(country, '市+$', ''), '市') AS cs
  FROM j)
SELECT goodsId, userId, count, guid, addTime, ip,
       CASE WHEN found THEN price ELSE 0.0 END AS goodsPrice,
       CASE WHEN found THEN gname ELSE '' END AS goodsName,
       CASE WHEN found THEN n3 ELSE '' END AS goodsCat3,
       CASE WHEN found THEN n2 ELSE '' END AS goodsCat2,
       CASE WHEN found THEN n1 ELSE '' END AS goodsCat1,
       CASE WHEN found THEN CAST(sid AS VARCHAR) ELSE '' END AS shopId,
       CASE WHEN found THEN sname ELSE '' END AS shopName,
       CASE WHEN found THEN CAST(provId AS VARCHAR) ELSE '' END AS shopProvinceId,
       CASE WHEN found THEN provName ELSE '' END AS shopProvinceName,
       CASE WHEN found THEN CAST(cityId AS VARCHAR) ELSE '' END AS shopCityId,
       CASE WHEN found THEN cityName ELSE '' END AS shopCityName,
       CASE WHEN NOT found THEN '' WHEN len(ps) >= 2 THEN ps[1] || '省' WHEN len(cs) >= 2 THEN cs[1] || '市'
            ELSE coalesce(cs[1], '') END AS clientProvince,
       CASE WHEN NOT found THEN '' WHEN len(ps) >= 2 THEN ps[2] WHEN len(cs) >= 2 THEN cs[2] ELSE '' END AS clientCity
FROM k
"""

REFERENCE_SQL.update({
    "order_facts_stream": ORDER_FACTS_SQL,
    "current_orders": CURRENT_ORDERS_SQL,
    "current_order_lines": CURRENT_ORDER_LINES_SQL,
    "order_rollup_stream": ORDER_ROLLUP_SQL,
    "reviews_wide_stream": REVIEWS_WIDE_SQL,
    "carts_wide_stream": CARTS_WIDE_SQL,
})


MESSAGE_ALERTS_SQL = (
    "SELECT 'keyword' AS rule, userId, event_seq, eventTime FROM (" + KEYWORD_BURSTS_SQL + ") "
    "UNION ALL SELECT 'repeat' AS rule, userId, event_seq, eventTime FROM (" + REPEATED_MESSAGES_SQL + ")")

CONVERSION_FUNNEL_SQL = CLICKS_CTE.replace("WITH lines AS", "WITH carts AS (\n"
    "  SELECT DISTINCT ON (topic_offset) * FROM cart_log\n"
    "  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),\nlines AS") + """,
stages AS (
  SELECT 'browse' AS stage, 1 AS o, (SELECT count(*) FROM clicks
     WHERE CAST(to_timestamp(timestamp / 1000) AT TIME ZONE 'UTC' AS DATE) = DATE '2026-11-15') AS n
  UNION ALL SELECT 'cart', 2, (SELECT count(*) FROM carts WHERE starts_with(""" + _MILLIS_TEXT.format(v=_json_text('addTime')) + """, '2026-11-15'))
)
SELECT stage, CAST(n AS BIGINT) AS count FROM stages
"""

_FUNNEL_ORDERS = CHANGES_CTE + f""",
facts AS (SELECT {ORDER_FIELDS_SQL} FROM accepted WHERE tableName = 'shop_orders' AND eventType = 'insert'),
cur AS (SELECT {ORDER_FIELDS_SQL} FROM live WHERE tableName = 'shop_orders')
SELECT 'order' AS stage, CAST(count(*) FILTER (WHERE starts_with(createTime, '2026-11-15')) AS BIGINT) AS count FROM facts
UNION ALL
SELECT 'pay', CAST(count(*) FILTER (WHERE starts_with(payTime, '2026-11-15')) AS BIGINT) FROM cur
"""

CONVERSION_FUNNEL_SQL = CONVERSION_FUNNEL_SQL + " UNION ALL SELECT * FROM (" + _FUNNEL_ORDERS + ")"

REFERENCE_SQL.update({
    "login_failures_stream": CONSECUTIVE_LOGIN_FAILURES_SQL,
    "rack_alerts_stream": TEMPERATURE_ALERTS_SQL,
    "message_alerts_stream": MESSAGE_ALERTS_SQL,
    "conversion_funnel": CONVERSION_FUNNEL_SQL,
})

_GOODS_COLUMNS = (
    "goodsId goodsSn productNo goodsName goodsImg shopId shopName goodsType marketPrice "
    "shopPrice warnStock goodsStock goodsUnit goodsTips isSale isBest isHot isNew isRecom "
    "goodsCatIdPath goodsThirdCatId goodsThirdCatName goodsSecondCatId goodsSecondCatName "
    "goodsFirstCatId goodsFirstCatName shopCatId1 shopCatName1 shopCatId2 shopCatName2 "
    "brandId goodsDesc goodsStatus saleNum saleTime visitNum appraiseNum isSpec gallery "
    "goodsSeoKeywords illegalRemarks dataFlag createTime isFreeShipping "
    "goodsSerachKeywords modifyTime cityId cityName regionId regionName").split()

_GOODS_LOOKED_UP = {
    "goodsId": "key",
    "shopName": _get("shopName", "simg"),
    "goodsThirdCatId": "CASE WHEN c3img IS NOT NULL THEN CAST(catId AS INTEGER) END",
    "goodsThirdCatName": _get("catName", "c3img"),
    "goodsSecondCatId": "CASE WHEN c2img IS NOT NULL THEN CAST(c2key AS INTEGER) END",
    "goodsSecondCatName": _get("catName", "c2img"),
    "goodsFirstCatId": "CASE WHEN c1img IS NOT NULL THEN CAST(c1key AS INTEGER) END",
    "goodsFirstCatName": _get("catName", "c1img"),
    "shopCatName1": _get("catName", "sc1img"),
    "shopCatName2": _get("catName", "sc2img"),
    "cityId": "CASE WHEN cimg IS NOT NULL THEN CAST(areaId AS INTEGER) END",
    "cityName": _get("orgName", "cimg"),
    "regionId": "CASE WHEN rimg IS NOT NULL THEN CAST(rkey AS INTEGER) END",
    "regionName": _get("orgName", "rimg"),
}

GOODS_WIDE_SQL = _RANKED + f""",
gch AS (SELECT posn, key, image, {_int(_get('goodsCatId'))} AS catId, {_int(_get('shopId'))} AS shopId,
               {_int(_get('shopCatId1'))} AS sc1, {_int(_get('shopCatId2'))} AS sc2
        FROM ranked WHERE tableName = 'shop_goods' AND eventType IN ('insert', 'update', 'delete')),
c3 AS (SELECT *, {_version('shop_goods_cats', 'o.catId')} AS c3img FROM gch o),
c3b AS (SELECT *, {_int(_get('parentId', 'c3img'))} AS c2key FROM c3),
c2 AS (SELECT *, {_version('shop_goods_cats', 'o.c2key')} AS c2img FROM c3b o),
c2b AS (SELECT *, {_int(_get('parentId', 'c2img'))} AS c1key FROM c2),
c1 AS (SELECT *, {_version('shop_goods_cats', 'o.c1key')} AS c1img FROM c2b o),
s AS (SELECT *, {_version('shop_shops', 'o.shopId')} AS simg FROM c1 o),
s2 AS (SELECT *, {_int(_get('areaId', 'simg'), 'INTEGER')} AS areaId FROM s),
ci AS (SELECT *, {_version('shop_org', 'o.areaId')} AS cimg FROM s2 o),
ci2 AS (SELECT *, {_int(_get('parentId', 'cimg'))} AS rkey FROM ci),
r AS (SELECT *, {_version('shop_org', 'o.rkey')} AS rimg FROM ci2 o),
sc AS (SELECT *, {_version('shop_shop_cats', 'o.sc1')} AS sc1img,
              {_version('shop_shop_cats', 'o.sc2')} AS sc2img FROM r o)
SELECT {", ".join(f"{_GOODS_LOOKED_UP.get(c, _get(c))} AS {c}" for c in _GOODS_COLUMNS)}
FROM sc
"""

REFERENCE_SQL["goods_wide_stream"] = GOODS_WIDE_SQL

CART_HOT_GOODS_SQL = f"""
WITH msgs AS (SELECT DISTINCT ON (topic_offset) * FROM cart_log
              WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
c AS (SELECT {_json_text('goodsId')} AS goodsId, {_json_int('count')} AS cnt,
             {_MILLIS_TEXT.format(v=_json_text('addTime'))} AS addTime FROM msgs),
per_goods AS (SELECT CAST(substr(addTime, 1, 10) AS DATE) AS day, goodsId, count(*) AS adds,
                     CAST(coalesce(sum(cnt), 0) AS BIGINT) AS units
              FROM c WHERE addTime IS NOT NULL AND goodsId IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, goodsId, adds, units FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY adds DESC, goodsId) AS rank FROM per_goods)
WHERE rank <= 10
"""

REVIEW_SCORES_SQL = "SELECT CAST(substr(createTime, 1, 10) AS DATE) AS day, goodsId, goodsName, shopId, " \
    "count(*) AS reviews, avg(starScore) AS meanStars, " \
    "count(*) FILTER (WHERE assetsViedoJSON IS NOT NULL AND assetsViedoJSON <> '' AND assetsViedoJSON <> '[]') AS withMedia " \
    "FROM (" + REVIEWS_WIDE_SQL + ") WHERE createTime IS NOT NULL GROUP BY ALL"

REFERENCE_SQL.update({"cart_hot_goods": CART_HOT_GOODS_SQL, "review_scores": REVIEW_SCORES_SQL})

USER_PAYMENT_OUTCOMES_SQL = CHANGES_CTE + f""",
timed AS (
  SELECT *, max(executeTime) OVER (ORDER BY logfilename, logfileoffset, rowIndex
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM keyed),
steps AS (
  SELECT {_int(_get('userId'))} AS userId, key AS orderId, logfilename, logfileoffset, rowIndex, executeTime,
         eventType = 'insert' AS made, eventType = 'update' AND {_int(_get('orderStatus'), 'INTEGER')} = 0 AS settled
  FROM timed WHERE tableName = 'shop_orders' AND key IS NOT NULL AND coalesce(executeTime >= seen - 2000, true)),
judged AS (
  SELECT *, min(executeTime) FILTER (settled) OVER (
    PARTITION BY userId ORDER BY executeTime, logfilename, logfileoffset, rowIndex
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - executeTime AS waited
  FROM steps WHERE userId IS NOT NULL)
SELECT userId, orderId, logfilename, logfileoffset, rowIndex, executeTime,
       CASE WHEN waited < 900000 THEN 'paid' WHEN executeTime + 900000 <= 1796083200000 THEN 'timed_out' ELSE 'pending' END
FROM judged WHERE made
"""

TRAFFIC_BY_HOUR_SQL = CLICKS_CTE + """
SELECT date_trunc('hour', to_timestamp(timestamp / 1000) AT TIME ZONE 'UTC'), count(*), count(DISTINCT uid)
FROM clicks WHERE uid NOT IN (SELECT uid FROM crawler_visitors) GROUP BY 1
"""

REFERENCE_SQL.update({"user_payment_outcomes": USER_PAYMENT_OUTCOMES_SQL, "traffic_by_hour": TRAFFIC_BY_HOUR_SQL})

# -- journeys ------------------------------------------------------------------

VISITOR_SESSIONS_SQL = CLICKS_CTE + """,
paused AS (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY uid ORDER BY timestamp, topic_offset) AS pause
           FROM clicks WHERE uid <> '-'),
visits AS (SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause >= 1800000) OVER (
             PARTITION BY uid ORDER BY timestamp, topic_offset ROWS UNBOUNDED PRECEDING) AS visit FROM paused)
SELECT uid, min(timestamp) AS startTime, max(timestamp) AS endTime, count(*) AS clicks,
       first(requestUrl ORDER BY timestamp, topic_offset) AS landingUrl,
       last(requestUrl ORDER BY timestamp, topic_offset) AS exitUrl,
       first(referDomain ORDER BY timestamp, topic_offset) AS referDomain
FROM visits GROUP BY uid, visit
"""

_ORDERED_GOODS = CHANGES_CTE + "," + _CURRENT_ORDERS + "," + _CURRENT_LINES + f""",
users AS (SELECT {_int(_get('orderId'))} AS orderId, {_int(_get('userId'))} AS userId FROM live WHERE tableName = 'shop_orders'),
ordered AS (
  SELECT DISTINCT o.orderId, u.userId, l.goodsId, o.createTime, o.payTime
  FROM current_orders o JOIN users u ON o.orderId = u.orderId JOIN current_lines l ON o.orderId = l.orderId
  WHERE l.goodsId IS NOT NULL),
msgs AS (SELECT DISTINCT ON (topic_offset) * FROM cart_log
         WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
carts AS (SELECT topic_offset, {_json_text('userId')} AS userId, {_json_text('goodsId')} AS goodsId,
                 {_MILLIS_TEXT.format(v=_json_text('addTime'))} AS addTime FROM msgs)
"""

_TIME = "try_strptime({}, '%Y-%m-%d %H:%M:%S')"

CART_TO_ORDER_SQL = _ORDERED_GOODS + f"""
SELECT c.topic_offset, any_value(c.userId) AS userId, any_value(c.goodsId) AS goodsId, any_value(c.addTime) AS addTime,
       first(o.orderId ORDER BY {_TIME.format('o.createTime')}, o.orderId) AS orderId,
       first(o.createTime ORDER BY {_TIME.format('o.createTime')}, o.orderId) AS orderTime
FROM carts c LEFT JOIN ordered o ON o.userId = {_int('c.userId')} AND o.goodsId = {_int('c.goodsId')}
  AND {_TIME.format('o.createTime')} >= {_TIME.format('c.addTime')}
GROUP BY c.topic_offset
"""

GOODS_FUNNEL_SQL = _ORDERED_GOODS + ", click_rows AS (" + CLICKS_WIDE_SQL + f"""),
stages AS (
  SELECT CAST(make_timestamp(timestamp * 1000) AS DATE) AS day,
         TRY_CAST(regexp_extract(split_part(requestUrl, '?', 1), '^/goods/([0-9]+)\\.html$', 1) AS BIGINT) AS goodsId,
         1 AS v, 0 AS c, 0 AS o, 0 AS p FROM click_rows
  UNION ALL SELECT CAST({_TIME.format('addTime')} AS DATE), {_int('goodsId')}, 0, 1, 0, 0 FROM carts
  UNION ALL SELECT CAST({_TIME.format('createTime')} AS DATE), goodsId, 0, 0, 1, 0 FROM ordered
  UNION ALL SELECT CAST({_TIME.format('payTime')} AS DATE), goodsId, 0, 0, 0, 1 FROM ordered),
goods AS (SELECT key, {_get('goodsName')} AS goodsName FROM live WHERE tableName = 'shop_goods')
SELECT day, goodsId, any_value(goodsName) AS goodsName, CAST(sum(v) AS BIGINT) AS views, CAST(sum(c) AS BIGINT) AS cartAdds,
       CAST(sum(o) AS BIGINT) AS orders, CAST(sum(p) AS BIGINT) AS paidOrders
FROM stages LEFT JOIN goods ON key = goodsId WHERE day IS NOT NULL AND goodsId IS NOT NULL GROUP BY day, goodsId
"""

GOODS_ORDERED_TOGETHER_SQL = CHANGES_CTE + "," + _CURRENT_LINES + """,
items AS (SELECT DISTINCT orderId, goodsId FROM current_lines WHERE orderId IS NOT NULL AND goodsId IS NOT NULL),
single AS (SELECT goodsId, count(*) AS n FROM items GROUP BY goodsId),
pairs AS (SELECT a.goodsId AS goodsA, b.goodsId AS goodsB, count(*) AS orders
          FROM items a JOIN items b ON a.orderId = b.orderId AND a.goodsId < b.goodsId GROUP BY ALL)
SELECT goodsA, goodsB, orders, a.n AS ordersA, b.n AS ordersB,
       orders * (SELECT count(DISTINCT orderId) FROM items)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.goodsId = goodsA JOIN single b ON b.goodsId = goodsB
"""

DIMENSION_HISTORY_SQL = CHANGES_CTE + """,
versions AS (
  SELECT *, lead(executeTime) OVER (PARTITION BY tableName, key ORDER BY logfilename, logfileoffset, rowIndex) AS validTo
  FROM accepted WHERE isShopRow AND tableName NOT IN ('shop_orders', 'shop_order_goods'))
SELECT tableName, key, logfilename, logfileoffset, rowIndex, executeTime AS validFrom, validTo
FROM versions WHERE eventType <> 'delete'
"""

REFERENCE_SQL.update({
    "visitor_sessions": VISITOR_SESSIONS_SQL,
    "cart_to_order": CART_TO_ORDER_SQL,
    "goods_funnel": GOODS_FUNNEL_SQL,
    "goods_ordered_together": GOODS_ORDERED_TOGETHER_SQL,
})
