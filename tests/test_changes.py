"""Change-log normalisation, dimension sync and envelopes on small logs."""


from martflow.operators import changes as ch
from martflow.operators import dimensions as dim
from martflow.sources import envelopes as env

ENTRY = ("entryType string, logfileName string, logfileOffset bigint, executeTime bigint, "
         "schemaName string, tableName string, eventType string, "
         "rows array<struct<before:array<struct<name:string,value:string>>,"
         "after:array<struct<name:string,value:string>>>>")


def image(**kv):
    return [(k, v) for k, v in kv.items()]


def entry(offset, table, event, rows, t=None, kind="ROWDATA", file="bin.000001"):
    return (kind, file, offset, t if t is not None else 1000 + offset, "db", table, event, rows)


def test_normalize_multi_row_markers_and_replays(spark):
    rows = [([], image(catId="1", catName="a")), ([], image(catId="2", catName="b"))]
    entries = [entry(4, "", None, [], kind="TRANSACTIONBEGIN"),
               entry(10, "shop_goods_cats", "INSERT", rows),
               entry(10, "shop_goods_cats", "INSERT", rows),  # replay
               entry(20, "shop_orders", "ALTER", []),
               entry(30, "shop_goods_cats", "DELETE", [(image(catId="1", catName="a"), [])]),
               entry(40, "shop_goods_cats", "UPDATE", [([], [("catId", "2"), ("catName", "x"), ("catName", "y")])])]
    out = ch.normalize_changes(spark.createDataFrame(entries, ENTRY)).orderBy("logfileoffset", "rowIndex").collect()
    assert [(r.logfileoffset, r.rowIndex, r.eventType) for r in out] == [
        (10, 0, "insert"), (10, 1, "insert"), (20, 0, "alter"), (30, 0, "delete"), (40, 0, "update")]
    assert out[2].columns == {} and out[3].columns == {"catId": "1", "catName": "a"}
    assert out[4].columns["catName"] == "y"


def test_needed_entries_give_the_same_rejects_and_images(spark):
    """Made-up log with a replay, keys that are missing, null or named twice, and entries that no job reads."""
    order = lambda *keys: [*[("orderId", k) for k in keys], ("totalMoney", "5"), (None, "n")]
    entries = [entry(4, "", None, [], kind="TRANSACTIONBEGIN"), entry(5, "shop_users", "INSERT", [([], image(userId="1"))]),
               entry(6, "shop_orders", "ALTER", []), entry(7, None, "INSERT", None), entry(8, "shop_orders", None, []),
               entry(10, "shop_orders", "INSERT", [([], order("1")), ([], order("x")), ([], order()), ([], order("2", None))]),
               entry(20, "shop_orders", "UPDATE", [(order("1"), order("x", "3"))]), entry(20, "shop_orders", "UPDATE", [(order("1"), order("x", "3"))]),
               entry(30, "shop_goods", "DELETE", [(image(goodsId="1", goodsName="a"), None), (None, None), None]),
               entry(40, "shop_goods", "Insert", []), entry(50, "shop_goods", "INSERT", None)]
    log = spark.createDataFrame(entries, ENTRY)
    needed = ch.needed_entries(log, ["shop_goods"])
    assert sorted(r.logfileOffset for r in needed.collect()) == [10, 20, 20, 30, 40, 50]
    whole, cut = ch.normalize_changes(log), ch.normalize_changes(needed)
    listed = lambda df: sorted(map(str, df.collect()))
    assert listed(ch.change_rejects(cut)) == listed(ch.change_rejects(whole)) and ch.change_rejects(cut).count() == 7
    assert listed(dim.dimension_changes(cut)) == listed(dim.dimension_changes(whole)) != []
    orders = cut.filter("tableName = 'shop_orders'").collect()
    assert len(orders) == 5 and all(set(r["columns"]) <= {"orderId"} for r in orders)
    updated = needed.filter("logfileOffset = 20").first()["rows"][0]
    assert updated.before is None and [p.value for p in updated.after] == ["x", "3"]


def test_repeated_name_on_a_session_with_the_default_map_policy(spark):
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "EXCEPTION")
    rows = [([], [("catId", "2"), (None, "n"), ("catName", "x"), ("catName", "y")])]
    out = ch.normalize_changes(spark.createDataFrame([entry(10, "shop_goods_cats", "INSERT", rows)], ENTRY))
    assert out.collect()[0].columns == {"catId": "2", "catName": "y"}


def test_sync_update_delete_reinsert_and_absent_delete(spark):
    g = lambda gid, name: image(goodsId=gid, goodsName=name)
    entries = [entry(10, "shop_goods", "INSERT", [([], g("1", "a")), ([], g("2", "b"))]),
               entry(20, "shop_goods", "UPDATE", [(g("1", "a"), g("1", "a2"))]),
               entry(30, "shop_goods", "DELETE", [(g("2", "b"), [])]),
               entry(40, "shop_goods", "DELETE", [(g("9", "z"), [])]),
               entry(50, "shop_goods", "INSERT", [([], g("2", "b2"))]),
               entry(60, "shop_goods", "DELETE", [(g("1", "a2"), [])]),
               entry(70, "shop_goods", "INSERT", [([], g(" N/A", "bad"))])]
    changes = ch.normalize_changes(spark.createDataFrame(entries, ENTRY))
    live = {r.key: r.columns["goodsName"] for r in dim.sync_dimensions(changes).collect()}
    assert live == {2: "b2"}
    assert [r.keyText for r in ch.change_rejects(changes).collect()] == [" N/A"]
    # replaying every entry again changes nothing
    replay = ch.normalize_changes(spark.createDataFrame(entries + entries, ENTRY))
    assert {r.key for r in dim.sync_dimensions(replay).collect()} == {2}


def test_state_merge_keeps_tombstones(spark):
    g = lambda gid, name: image(goodsId=gid, goodsName=name)
    first = [entry(10, "shop_goods", "INSERT", [([], g("1", "a"))]),
             entry(20, "shop_goods", "DELETE", [(g("1", "a"), [])])]
    late_replay = [entry(10, "shop_goods", "INSERT", [([], g("1", "a"))])]
    state = dim.dimension_state(dim.dimension_changes(ch.normalize_changes(spark.createDataFrame(first, ENTRY))))
    again = dim.dimension_changes(ch.normalize_changes(spark.createDataFrame(late_replay, ENTRY)))
    assert dim.live_dimensions(dim.dimension_state(state.unionByName(again))).count() == 0


def test_late_changes_against_running_max(spark):
    times = [1000, 5000, 2999, 3000, 9000, 6999, 7000]
    entries = [entry(10 * (i + 1), "shop_orders", "UPDATE", [([], image(orderId="1"))], t=t)
               for i, t in enumerate(times)]
    changes = ch.normalize_changes(spark.createDataFrame(entries, ENTRY))
    late = sorted((r.executeTime, r.watermark) for r in ch.late_changes(changes).collect())
    assert late == [(2999, 3000), (6999, 7000)]
    assert ch.drop_late(changes).count() == len(times) - 2


def test_prior_max_is_the_same_for_any_block_and_group_size(spark, sf001):
    changes = ch.normalize_changes(spark.read.parquet(f"{sf001}/binlog_entries.parquet"))
    rows = sorted((r.logfileoffset, r.rowIndex, r.executeTime) for r in
                  changes.select("logfileoffset", "rowIndex", "executeTime").collect())
    running, want = None, {}
    for offset, index, t in rows:
        want[(offset, index)] = running
        running = t if running is None else max(running, t)
    for block_bits, group_bits in [(40, 10), (10, 2), (4, 1)]:
        got = {(r.logfileoffset, r.rowIndex): r.priorMax for r in
               ch.with_prior_max_time(changes, block_bits, group_bits).collect()}
        assert got == want


def test_envelope_round_trip(spark):
    entries = [entry(10, "shop_goods", "INSERT", [([], [("goodsId", "1"), ("goodsName", None)])]),
               entry(20, None, "UPDATE", [([], image(a="x"))])]
    changes = ch.normalize_changes(spark.createDataFrame(entries, ENTRY))
    back = env.decode_changes(env.encode_changes(changes)).orderBy("logfileoffset").collect()
    assert all(r.decoded for r in back)
    assert back[0].columns == {"goodsId": "1", "goodsName": ""}
    assert back[1].tableName == "" and back[1].eventType == "update" and back[1].logfileoffset == 20
    corrupt = spark.createDataFrame([(bytes([10, 200, 1]),)], "value binary")
    bad = env.decode_changes(corrupt).collect()[0]
    assert not bad.decoded and bad.logfilename is None and bad.columns is None


def test_snapshot_load_never_deletes(spark, tmp_path):
    first = spark.createDataFrame([("shop_org", 1, {"orgName": "a"}), ("shop_org", 2, {"orgName": "b"})],
                                  "tableName string, key bigint, fields map<string,string>")
    second = spark.createDataFrame([("shop_org", 2, {"orgName": "b2"}), ("shop_org", 3, {"orgName": "c"})],
                                   "tableName string, key bigint, fields map<string,string>")
    target = str(tmp_path / "target")
    dim.write_snapshot(first, target, 1)
    out = {r.key: r.fields["orgName"] for r in dim.write_snapshot(second, target, 2).collect()}
    assert out == {1: "a", 2: "b2", 3: "c"}


def test_filtered_counts_keeps_excluded_and_null_city(spark):
    from martflow.operators.clicks import filtered_counts_by_city
    ev = spark.createDataFrame([("北京市", 1), ("上海市", 1), ("上海市", 2), (None, 1)], "city string, count bigint")
    got = {r.city: r.filtered for r in filtered_counts_by_city(ev, "北京市").collect()}
    assert got == {"北京市": None, "上海市": 3, None: None}
