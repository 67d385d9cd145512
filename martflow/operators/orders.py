"""Orders and order lines from the change log.

``order_facts`` keeps inserted orders only (status as inserted);
``current_orders`` / ``current_order_lines`` keep the latest image per key.
Fields are typed from the text image (see ``functions.text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import parse_ddl, text_as
from martflow.operators.changes import ROW_EVENTS, accepted_changes, route
from martflow.operators.dimensions import latest_by_key

# Typed order record (51 fields).
ORDER_DDL = (
    "orderId bigint, orderNo string, userId bigint, orderStatus int, "
    "goodsMoney double, deliverType int, deliverMoney double, totalMoney double, "
    "realTotalMoney double, payType int, isPay int, areaId int, areaIdPath string, "
    "userName string, userAddress string, userPhone string, orderScore int, "
    "isInvoice int, invoiceClient string, orderRemarks string, orderSrc int, "
    "needPay double, payRand int, orderType int, isRefund int, isAppraise int, "
    "cancelReason int, rejectReason int, rejectOtherReason string, isClosed int, "
    "goodsSearchKeys string, orderunique string, receiveTime string, "
    "deliveryTime string, tradeNo string, dataFlag int, createTime string, "
    "settlementId int, commissionFee double, scoreMoney double, useScore int, "
    "orderCode string, extraJson string, orderCodeTargetId int, "
    "noticeDeliver int, invoiceJson string, lockCashMoney double, "
    "payTime string, isBatch int, totalPayFee int, isFromCart string"
)
ORDER_FIELDS = parse_ddl(ORDER_DDL)

# Typed order line record.
ORDER_LINE_DDL = (
    "ogId bigint, orderId bigint, goodsId bigint, goodsNum bigint, "
    "goodsPrice double, payPrice double, goodsName string, createtime string"
)
ORDER_LINE_FIELDS = parse_ddl(ORDER_LINE_DDL)


def typed_image(fields: list[tuple[str, str]], image: str = "columns"):
    """Select list reading each field from the text image by name."""
    m = F.col(image)
    return [text_as(m[name], typ).alias(name) for name, typ in fields]


def order_facts(changes: DataFrame) -> DataFrame:
    """Each inserted order as a typed 51-field record."""
    inserts = route(accepted_changes(changes), "shop_orders", "insert")
    return inserts.select(*typed_image(ORDER_FIELDS))


def _current(changes: DataFrame, table: str) -> DataFrame:
    rows = route(accepted_changes(changes), table, ROW_EVENTS)
    return (latest_by_key(rows, keys=("key",))
            .filter(F.col("eventType") != "delete"))


def current_orders(changes: DataFrame) -> DataFrame:
    """The latest live image of every order, typed."""
    return _current(changes, "shop_orders").select(*typed_image(ORDER_FIELDS))


def current_order_lines(changes: DataFrame) -> DataFrame:
    """The latest live image of every order line, typed."""
    return _current(changes, "shop_order_goods").select(
        *typed_image(ORDER_LINE_FIELDS))


def parse_utc_time(text_col) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss`` text (UTC) -> timestamp, null if unparsable."""
    return F.try_to_timestamp(text_col, F.lit("yyyy-MM-dd HH:mm:ss"))
