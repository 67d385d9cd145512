"""Visits, orders after cart adds, goods pairs and dimension versions against
brute force on made-up rows, with one key that holds most of them."""

import os
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martflow.operators import baskets, history, journeys
from martflow.operators.changes import POSITION
from martflow.operators.metrics import order_rollup
from martflow.plans import dimensions
from martflow.plans.reference_sql import DIMENSION_HISTORY_SQL

from .conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("block_ms", [1, 700, 10**9])
def test_sessions_of_a_visitor_with_half_the_log(spark, block_ms):
    rng = random.Random(block_ms)
    clicks = [(i, "-" if i % 50 == 0 else "crawler" if i % 2 else f"u{rng.randrange(40)}",
               rng.randrange(200_000) // rng.choice([1, 1000]), f"/{i}", rng.choice([None, "a.com"])) for i in range(3000)]
    visits = []
    for uid in {c[1] for c in clicks} - {"-"}:
        last = None
        for offset, _, at, url, site in sorted((c for c in clicks if c[1] == uid), key=lambda c: (c[2], c[0])):
            if last is None or at - last >= 100:
                visits.append([uid, at, at, 0, url, url, site])
            visits[-1][2], visits[-1][5], last = at, url, at
            visits[-1][3] += 1
    df = spark.createDataFrame(clicks + clicks[::3], "topic_offset long, uid string, timestamp long, requestUrl string, referDomain string")
    got = journeys.visitor_sessions(df.repartition(5), gap_ms=100, block_ms=block_ms)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, visits), key=repr)


@pytest.mark.parametrize("block", [1, 40, 10**9])
def test_first_event_at_or_after(spark, block):
    rng = random.Random(block)
    key = lambda: rng.choice(["hot", "hot", "hot", None, *"abc"])
    facts = [(i, key(), rng.choice([None, *range(300)])) for i in range(600)]
    events = [(key(), rng.choice([None, *range(0, 250, 7)]), i) for i in range(150)]
    want = []
    for i, k, t in facts:
        found = [(at, e) for other, at, e in events if k is not None and None not in (t, at) and k == other and at >= t]
        want.append((i, k, t, min(found)[1] if found else None))
    got = journeys.first_at_or_after(
        spark.createDataFrame(facts, "id int, k string, t long"),
        spark.createDataFrame(events, "k string, t long, e int").select("k", "t", F.struct("e").alias("event")), ["k"], "t", "hit", block)
    assert sorted(map(tuple, got.select("id", "k", "t", "hit.e").collect())) == sorted(want)


@pytest.mark.parametrize("part_size", [2, 7, 256])
def test_pairs_of_a_very_large_order(spark, part_size):
    rng = random.Random(1)
    held = {0: set(range(300)), **{o: set(rng.sample(range(40), rng.randint(1, 6))) for o in range(1, 200)}}
    single = Counter(g for goods in held.values() for g in goods)
    pairs = Counter(p for goods in held.values() for p in combinations(sorted(goods), 2))
    items = spark.createDataFrame([(o, g) for o, goods in held.items() for g in goods], "orderId long, goodsId long")
    got = {(r.goodsA, r.goodsB): (r.orders, r.ordersA, r.ordersB, pytest.approx(r.lift))
           for r in baskets.goods_ordered_together(items, part_size).collect()}
    assert got == {(a, b): (n, single[a], single[b], n * len(held) / (single[a] * single[b])) for (a, b), n in pairs.items()}


@pytest.mark.parametrize("block_bits", [2, 40])
def test_versions_of_a_key_in_every_block(spark, block_bits):
    rng = random.Random(3)
    changes = [(rng.choice(["f1", "f2"]), offset, row, rng.randrange(1000), "shop_goods",
                rng.choice(["insert", "update", "update", "delete", "alter"]), {"goodsId": rng.choice(["1", "1", "1", "2", "x"])})
               for offset in range(150) for row in range(rng.randint(1, 3))]
    schema = "logfilename string, logfileoffset long, rowIndex int, executeTime long, tableName string, eventType string, columns map<string,string>"
    by_key = defaultdict(list)
    for c in sorted(changes, key=lambda c: c[:3]):
        if c[5] != "alter" and c[6]["goodsId"] != "x":
            by_key[int(c[6]["goodsId"])].append(c)
    want = [(*c[:3], key, c[3], after[3] if after else None) for key, own in by_key.items()
            for c, after in zip(own, [*own[1:], None]) if c[5] != "delete"]
    got = history.dimension_history(spark.createDataFrame(changes, schema), block_bits=block_bits)
    assert sorted(map(tuple, got.select(*POSITION, "key", "validFrom", "validTo").collect())) == sorted(want)


def test_dimension_history_over_whole_tables(spark):
    root = os.path.join(data_root(), "sf0.01")
    versions = dimensions.dimension_history(spark, root).cache()
    assert_same_rows(versions.drop("columns"), duck(root).sql(DIMENSION_HISTORY_SQL))
    live = dimensions.sync_dimensions(spark, root)
    open_now = versions.filter("validTo IS NULL").select(*live.columns)
    as_text = [F.to_json("columns") if c == "columns" else c for c in live.columns]
    assert open_now.select(*as_text).exceptAll(live.select(*as_text)).count() == 0
    assert open_now.count() == live.count() > 0


def test_rollup_of_sums_too_large_to_write(spark):
    """Made-up orders: two in one minute come to more than the column can hold."""
    facts = spark.createDataFrame([("2026-11-01 10:00:00", 1, 0, 9e15), ("2026-11-01 10:00:30", 1, 0, 9e15), ("2026-11-01 10:00:00", 2, 0, 5.5)],
                                  "createTime string, areaId int, orderStatus int, totalMoney double")
    got = {r.areaId: (r["count"], r.totalMoney) for r in order_rollup(facts).collect()}
    assert got == {1: (2, None), 2: (1, Decimal("5.50"))}
