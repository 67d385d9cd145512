"""Event patterns over keyed, time-ordered events (batch form).

Rules follow the usual skip-till-next-match semantics: every qualifying
event starts its own match, so matches overlap; ``within`` means the last
event minus the first is strictly below the bound; equal times are ordered
by a sequence column.  Each rule is a comparison of an event with its
predecessors, computed with ``sequences.with_previous``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.sequences import with_previous

HOUR_MS = 3_600_000


def consecutive_login_failures(activity: DataFrame, within_ms: int = 2000,
                               block_ms: int = HOUR_MS) -> DataFrame:
    """Adjacent failed logins of one user less than ``within_ms`` apart."""
    logins = activity.filter(F.col("kind") == "login")
    seq = with_previous(logins, ["userId"], ["eventTime", "event_seq"],
                        ["status"], 1, "eventTime", block_ms)
    p = F.col("_prev1")
    hit = ((F.col("status") == "fail") & (p["status"] == "fail")
           & (F.col("eventTime") - p["eventTime"] < within_ms))
    return seq.filter(hit).select("userId", "event_seq", "ip", "eventTime",
                                  p["eventTime"].alias("firstTime"))


def keyword_bursts(activity: DataFrame, word: str = "SCAM", n: int = 5,
                   within_ms: int = 10_000, block_ms: int = HOUR_MS) -> DataFrame:
    """``n`` messages equal to ``word`` from one user within ``within_ms``."""
    msgs = activity.filter((F.col("kind") == "message") & (F.col("msg") == word))
    seq = with_previous(msgs, ["userId"], ["eventTime", "event_seq"], [],
                        n - 1, "eventTime", block_ms)
    first = F.col(f"_prev{n - 1}")
    hit = first.isNotNull() & (F.col("eventTime") - first["eventTime"] < within_ms)
    return seq.filter(hit).select("userId", "event_seq", "eventTime",
                                  first["eventTime"].alias("firstTime"))


def repeated_messages(activity: DataFrame, n: int = 5, within_ms: int = 10_000,
                      block_ms: int = HOUR_MS) -> DataFrame:
    """``n`` successive identical non-empty messages of one user."""
    msgs = activity.filter((F.col("kind") == "message") & F.col("msg").isNotNull()
                           & (F.col("msg") != ""))
    seq = with_previous(msgs, ["userId"], ["eventTime", "event_seq"], ["msg"],
                        n - 1, "eventTime", block_ms)
    first = F.col(f"_prev{n - 1}")
    same = F.lit(True)
    for i in range(1, n):
        same = same & (F.col(f"_prev{i}")["msg"] == F.col("msg"))
    hit = first.isNotNull() & same & (F.col("eventTime") - first["eventTime"] < within_ms)
    return seq.filter(hit).select("userId", "event_seq", "ip", "msg", "eventTime")


def temperature_warnings(racks: DataFrame, limit: float = 100.0,
                         within_ms: int = 10_000, block_ms: int = HOUR_MS) -> DataFrame:
    """Two adjacent readings of a rack, both above ``limit``: their mean."""
    seq = with_previous(racks, ["rackID"], ["timestamp", "event_seq"],
                        ["kind", "temperature"], 1, "timestamp", block_ms)
    p = F.col("_prev1")
    hot = lambda kind, temp: (kind == "temperature") & (temp > limit)
    hit = (hot(F.col("kind"), F.col("temperature")) & hot(p["kind"], p["temperature"])
           & (F.col("timestamp") - p["timestamp"] < within_ms))
    return seq.filter(hit).select(
        "rackID", "event_seq", "timestamp",
        ((p["temperature"] + F.col("temperature")) / 2).alias("averageTemperature"))


def temperature_alerts(warnings: DataFrame, within_ms: int = 20_000,
                       block_ms: int = HOUR_MS) -> DataFrame:
    """Two adjacent warnings of a rack with a strictly rising mean."""
    seq = with_previous(warnings, ["rackID"], ["timestamp", "event_seq"],
                        ["averageTemperature"], 1, "timestamp", block_ms)
    p = F.col("_prev1")
    hit = ((F.col("averageTemperature") > p["averageTemperature"])
           & (F.col("timestamp") - p["timestamp"] < within_ms))
    return seq.filter(hit).select("rackID", "event_seq", "timestamp")


#: An order image with this status waits for payment, one with the other has been paid.
UNPAID, PAID = -2, 0


def payment_starts(events: DataFrame, within_ms: int = 900_000, key: str = "orderId",
                   starts: Column | None = None, pays: Column | None = None) -> DataFrame:
    """Every start event with the time of the next payment under the same
    ``key``, if that payment is within ``within_ms``.

    ``events`` has the key, executeTime, the log position and what the
    conditions ``starts`` and ``pays`` read: orderStatus, unless others than
    unpaid and paid images are to count.
    Only a payment less than ``within_ms`` after a start matters, so events
    are cut into blocks of ``within_ms``: the next payment inside the
    start's block comes from a reverse running min over (order, block),
    and otherwise from the earliest payment of the following block.
    """
    pos = ["executeTime", "logfilename", "logfileoffset", "rowIndex"]
    ev = events.withColumn("_blk", F.floor(F.col("executeTime") / F.lit(within_ms)))
    is_start = F.col("orderStatus") == UNPAID if starts is None else starts
    is_pay = F.col("orderStatus") == PAID if pays is None else pays
    paid_ts = F.when(is_pay, F.col("executeTime"))
    later = (Window.partitionBy(key, "_blk")
             .orderBy(*[F.col(c).desc() for c in pos])
             .rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumn("_nextPaid", F.min(paid_ts).over(later))
    first_paid = (ev.filter(is_pay)
                  .groupBy(key, (F.col("_blk") - 1).alias("_blk"))
                  .agg(F.min("executeTime").alias("_nextBlockPaid")))
    joined = ev.filter(is_start).join(first_paid, [key, "_blk"], "left")
    paid = F.coalesce(F.col("_nextPaid"), F.col("_nextBlockPaid"))
    in_time = paid.isNotNull() & (paid - F.col("executeTime") < within_ms)
    return joined.select(
        *dict.fromkeys([key, "orderId"]), "logfilename", "logfileoffset", "rowIndex",
        F.col("executeTime").alias("startTime"),
        F.when(in_time, paid).alias("paidTime"))


def payment_outcomes(starts: DataFrame, as_of_ms: int,
                     within_ms: int = 900_000) -> DataFrame:
    deadline = F.col("startTime") + within_ms
    outcome = (F.when(F.col("paidTime").isNotNull(), F.lit("paid"))
               .when(deadline <= as_of_ms, F.lit("timed_out"))
               .otherwise(F.lit("pending")))
    return starts.withColumn("outcome", outcome).drop("paidTime")
