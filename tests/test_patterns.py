"""Pattern rules on small hand-made inputs, and the block-split neighbour
search checked against plain per-key windows."""

import random

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martflow.operators import patterns as pt
from martflow.operators.sequences import with_previous

from .conftest import normalise

ACTIVITY = "event_seq bigint, userId bigint, ip string, kind string, status string, msg string, eventTime bigint"
RACK = "event_seq bigint, rackID int, kind string, temperature double, voltage double, timestamp bigint"
ORDER_EVENTS = ("orderId bigint, orderStatus int, executeTime bigint, logfilename string, "
                "logfileoffset bigint, rowIndex int")


def logins(spark, *events):
    """Made-up logins: (user, status, time in ms), in order of arrival."""
    return spark.createDataFrame([(i, u, "10.9.8.7", "login", s, None, t) for i, (u, s, t) in enumerate(events)], ACTIVITY)


def messages(spark, *events):
    """Made-up chat messages: (user, text, time in ms), in order of arrival."""
    return spark.createDataFrame([(i, u, "10.9.8.7", "message", None, m, t) for i, (u, m, t) in enumerate(events)], ACTIVITY)


def readings(spark, *events):
    """Made-up rack readings: (rack, temperature, time in ms); no temperature makes a power reading."""
    return spark.createDataFrame([(i, r, "temperature" if c else "power", c, None if c else 229.5, t)
                                  for i, (r, c, t) in enumerate(events)], RACK)


def seqs(df):
    return sorted(r.event_seq for r in df.collect())


def test_payment_gap_equal_to_bound_is_late_and_two_starts(spark):
    rows = [(7, -2, 0), (7, -2, 100_000), (7, 0, 900_000), (8, -2, 0), (8, 0, 899_999)]
    ev = spark.createDataFrame([(o, s, t, "f1", i, 0) for i, (o, s, t) in enumerate(rows)], ORDER_EVENTS)
    got = sorted((r.orderId, r.startTime, r.paidTime) for r in pt.payment_starts(ev, 900_000).collect())
    assert got == [(7, 0, None), (7, 100_000, 900_000), (8, 0, 899_999)]


def test_payment_by_user_with_own_steps(spark):
    # made-up events: 3 creates two orders and pays for the second; 4 pays before creating
    rows = [(3, 31, "make", 10), (3, 32, "make", 20), (3, 32, "settle", 90), (4, 41, "settle", 5), (4, 41, "make", 6)]
    ev = spark.createDataFrame([(u, o, s, t, "f1", i, 0) for i, (u, o, s, t) in enumerate(rows)],
                               "userId bigint, orderId bigint, step string, executeTime bigint, "
                               "logfilename string, logfileoffset bigint, rowIndex int")
    got = pt.payment_starts(ev, 75, "userId", F.col("step") == "make", F.col("step") == "settle")
    assert sorted((r.userId, r.orderId, r.paidTime) for r in got.collect()) == [(3, 31, None), (3, 32, 90), (4, 41, None)]


def test_login_failures_need_neighbours_under_the_bound(spark):
    df = logins(spark, (5, "fail", 0), (5, "fail", 2000), (5, "fail", 3999),  # a gap equal to the bound is too long
                (6, "fail", 0), (6, "success", 500), (6, "fail", 900),  # a success in between
                (7, "fail", 700), (7, "fail", 700))  # equal times go by arrival
    assert seqs(pt.consecutive_login_failures(df)) == [2, 7]


def test_keyword_bursts_ignore_other_messages(spark):
    spam = [(8, "prize", 1000 * i) for i in range(4)]
    in_time = messages(spark, *spam, (8, "hello", 4500), (8, "prize", 9999), (9, "prize", 9999))
    assert seqs(pt.keyword_bursts(in_time, word="prize")) == [5]
    assert seqs(pt.keyword_bursts(messages(spark, *spam, (8, "prize", 10_000)), word="prize")) == []


def test_repeated_messages_are_broken_by_another(spark):
    df = messages(spark, *[(1, "ok", 100 * i) for i in range(6)],  # the fifth and the sixth
                  *[(2, "ok" if i != 3 else "OK", 100 * i) for i in range(6)],
                  *[(3, "", 100 * i) for i in range(5)])
    assert seqs(pt.repeated_messages(df)) == [4, 5]


def test_temperature_rules_at_their_bounds(spark):
    warnings = pt.temperature_warnings(readings(
        spark, (1, 100.0, 0), (1, 100.5, 1000), (1, 120.5, 2000), (1, 121.5, 3000),  # 100 is not above 100
        (2, 130.0, 0), (2, None, 500), (2, 131.0, 1000),  # a power reading in between
        (3, 130.0, 0), (3, 131.0, 10_000)))
    assert sorted((r.rackID, r.averageTemperature) for r in warnings.collect()) == [(1, 110.5), (1, 121.0)]
    assert seqs(pt.temperature_alerts(warnings)) == [3]


@pytest.mark.parametrize("n", [1, 4])
def test_block_split_matches_plain_lag(spark, n):
    rng = random.Random(7)
    rows = []
    # one hot key and a few light ones; equal times broken by sequence
    for seq in range(600):
        key = 0 if rng.random() < 0.6 else rng.randint(1, 4)
        rows.append((seq, key, rng.randint(0, 20_000), rng.choice("ab")))
    df = spark.createDataFrame(rows, "seq bigint, k int, t bigint, v string")
    got = with_previous(df, ["k"], ["t", "seq"], ["v"], n, "t", block_ms=700)
    sel = [F.col("seq")] + [F.col(f"_prev{i}.seq").alias(f"p{i}") for i in range(1, n + 1)]
    con = duckdb.connect()
    pdf = pd.DataFrame(rows, columns=["seq", "k", "t", "v"])
    con.register("ev", pdf)
    lags = ", ".join(f"lag(seq, {i}) OVER w" for i in range(1, n + 1))
    want = con.sql(f"SELECT seq, {lags} FROM ev WINDOW w AS (PARTITION BY k ORDER BY t, seq)").fetchall()
    assert normalise([tuple(r) for r in got.select(*sel).collect()]) == normalise(want)
