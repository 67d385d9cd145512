"""Whole-table checks for jobs without a SQL restatement.

Each job runs over complete tables and is compared with a plain-Python
brute force, with the standalone jobs it is built from, or (for the
estimate) with the exact answer.
"""

import os

import pyarrow.parquet as pq
import pytest

from martflow.plans import changes, dashboard, details, events, orders
from martflow.plans.reference_sql import REFERENCE_SQL

from .conftest import data_root, duck, normalise

MARKERS = ("TRANSACTIONBEGIN", "TRANSACTIONEND")


def _folder(name: str) -> str:
    root = os.path.join(data_root(), name)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    if not os.path.isdir(root):
        pytest.skip(f"no {name} tables")
    return root


def brute_force_changes(path: str):
    """Every change of the log, one entry at a time in plain Python."""
    seen, out = set(), []
    for e in pq.read_table(path).to_pylist():
        if e["entryType"] in MARKERS:
            continue
        position = (e["logfileName"], e["logfileOffset"])
        if position in seen:
            continue
        seen.add(position)
        event = e["eventType"].lower() if e["eventType"] is not None else None
        head = (e["logfileName"], e["logfileOffset"])
        tail = (e["executeTime"], e["schemaName"], e["tableName"], event)
        for i, row in enumerate(e["rows"] or [None]):
            image = None
            if row is not None and event in ("insert", "update"):
                image = row["after"]
            elif row is not None and event == "delete":
                image = row["before"]
            columns = {}
            for pair in image or []:
                if pair is not None and pair["name"] is not None:
                    columns[pair["name"]] = pair["value"]
            out.append(head + (i,) + tail + (columns,))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_changes_equals_brute_force(spark, folder):
    root = _folder(folder)
    got = [tuple(r) for r in changes.normalize_changes(spark, root).collect()]
    want = brute_force_changes(os.path.join(root, "binlog_entries.parquet"))
    assert len(got) == len(want)
    assert normalise(got) == normalise(want)


def test_approximate_traffic_is_close_to_exact(spark, sf001):
    exact = {r.day: r for r in events.daily_traffic(spark, sf001).collect()}
    approx = {r.day: r for r in events.daily_traffic_approx(spark, sf001).collect()}
    assert approx.keys() == exact.keys() and len(exact) > 0
    for day, e in exact.items():
        a = approx[day]
        assert a.pv == e.pv
        assert abs(a.uvApprox - e.uv) <= max(2, 0.05 * e.uv)
        assert abs(a.ipsApprox - e.ips) <= max(2, 0.05 * e.ips)


def _same(panel, rows, fields):
    assert [tuple(p[f] for f in fields) for p in panel] == [tuple(r[f] for f in fields) for r in rows]


def test_dashboard_snapshot_panels_equal_their_jobs(spark, sf001):
    snap = dashboard.dashboard_snapshot(spark, sf001).collect()[0]
    counts = orders.order_counts(spark, sf001).collect()[0]
    assert snap.orderCounts.asDict() == counts.asDict()
    assert snap.sales.asDict() == orders.sales_totals(spark, sf001).collect()[0].asDict()
    _same(snap.areaOrders, orders.orders_by_area(spark, sf001).orderBy("areaId").collect(),
          ["areaId", "areaName", "orders"])
    _same(snap.hourlySales, orders.hourly_sales(spark, sf001).orderBy("hour").collect(), ["hour", "sales"])
    _same(snap.weekOrders, orders.daily_orders_week(spark, sf001).orderBy("day").collect(),
          ["day", "weekday", "orders"])
    _same(snap.weekSales, orders.week_over_week_sales(spark, sf001).orderBy("day").collect(),
          ["day", "weekday", "thisWeek", "lastWeek"])
    _same(snap.topOrders, orders.top_areas_by_orders(spark, sf001).orderBy("rank").collect(),
          ["rank", "areaId", "areaName", "orders", "share"])
    top_sales = orders.top_areas_by_sales(spark, sf001).orderBy("rank").collect()
    assert [(p.rank, p.areaId, p.sales) for p in snap.topSales] == [
        (r.rank, r.areaId, int(r.sales)) for r in top_sales]
    funnel = dashboard.conversion_funnel(spark, sf001, "2026-11-30").collect()
    assert [(p["stage"], p["count"]) for p in snap.funnel] == [(r["stage"], r["count"]) for r in funnel]
    day = [r for r in events.daily_traffic(spark, sf001).collect() if str(r.day) == "2026-11-30"]
    want = (day[0].pv, day[0].uv, day[0].ips) if day else (0, 0, 0)
    assert (snap.traffic.pv, snap.traffic.uv, snap.traffic.ips) == want


def test_scan_order_detail_is_the_first_detail_rows_as_text(spark, sf001):
    got = details.scan_order_detail(spark, sf001, 10).collect()
    con = duck(sf001)
    rel = con.sql(f"SELECT * FROM ({REFERENCE_SQL['upsert_order_detail']}) ORDER BY ogId LIMIT 10")
    names = rel.columns
    want = [dict(zip(names, r)) for r in rel.fetchall()]
    assert [r.rowid for r in got] == [str(w["ogId"]) for w in want]
    for g, w in zip(got, want):
        for name, value in w.items():
            text = g[name]
            if value is None:
                assert text is None
            elif isinstance(value, float):
                assert float(text) == pytest.approx(value)
            else:
                assert text == str(value)


def _form_decode(text):
    """Form decoding ('+' is a space); None for a broken escape, "?" when
    the bytes are not UTF-8 (those values are not compared)."""
    out, i = bytearray(), 0
    while i < len(text):
        c = text[i]
        if c == "%":
            pair = text[i + 1:i + 3]
            if len(pair) < 2 or any(ch not in "0123456789abcdefABCDEF" for ch in pair):
                return None
            out.append(int(pair, 16))
            i += 3
        else:
            out.extend(b" " if c == "+" else c.encode("utf-8"))
            i += 1
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return "?"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_details_and_params_equal_brute_force(spark, folder):
    import re

    from martflow.operators import clicks as ck
    root = _folder(folder)
    pattern = re.compile(ck.ACCESS_LOG_PATTERN, re.ASCII)
    seen, want_paths, want_params = set(), {}, set()
    for r in pq.read_table(os.path.join(root, "access_log.parquet")).to_pylist():
        if r["topic_offset"] in seen or r["line"] is None:
            continue
        seen.add(r["topic_offset"])
        m = pattern.search(r["line"])
        if m is None:
            continue
        url = m.group(6)
        path, _, query = url.partition("?")
        want_paths[r["topic_offset"]] = (path, query if "?" in url else None)
        for i, piece in enumerate([p for p in query.split("&") if p != ""], start=1):
            name, _, value = piece.partition("=")
            want_params.add((r["topic_offset"], i, _form_decode(name), _form_decode(value)))
    details = {r.topic_offset: (r.path, r.queryString)
               for r in events.click_request_details(spark, root).collect()}
    # Lines whose time does not parse are not clicks; every other line is.
    assert details.keys() <= want_paths.keys()
    assert len(details) > 0.9 * len(want_paths)
    assert all(details[k] == want_paths[k] for k in details)
    got = {(r.topic_offset, r.position, r.name, r.value)
           for r in events.click_query_params(spark, root).collect()}
    want = {w for w in want_params if w[0] in details}
    assert len(got) == len(want)
    odd = lambda t: "?" in (t[2] or "", t[3] or "")
    assert {g for g in got if not odd(g)} - want == set()
