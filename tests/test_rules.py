"""Hand-made cases for the rules the jobs follow (inputs are made up for the tests)."""

import json

import pytest
from pyspark.sql import functions as F

from shoppulse.functions.masking import mask_phone
from shoppulse.functions.timefields import day_text, hour_text
from shoppulse.operators import activity as A
from shoppulse.operators import alerts as AL
from shoppulse.operators import changefeed as CF
from shoppulse.operators import collector as CO
from shoppulse.operators import orders as O
from shoppulse.operators import parse
from shoppulse.operators import sales as S
from tests.helpers import T0, action, binlog, order_row, posts, start, topic_rows


def _alerts(spark, seq_events, strict=False):
    """One device, one burst inside one window; events as (evid, uid) in time order."""
    msgs = [(i, T0 + 1000 + i, action("m1", T0 + 1000 + i, evid, uid))
            for i, (evid, uid) in enumerate(seq_events)]
    acts = parse.parse_actions(topic_rows(spark, msgs))
    coll = AL.collect(AL.window_groups(AL.pane_prefixes(acts)))
    rows = (AL.strict_rule(coll) if strict else AL.default_rule(coll)).where(F.col("window_start") == T0).collect()
    return rows


@pytest.mark.parametrize("events,n_kept,default,strict", [
    ([("coupon", "1"), ("coupon", "2"), ("coupon", "3")], 3, True, True),
    ([("coupon", "1"), ("coupon", "2"), ("coupon", "3"), ("clickItem", "9"), ("coupon", "4")], 4, True, False),
    ([("coupon", "1"), ("coupon", "2"), ("clickItem", "9"), ("coupon", "3")], 3, False, False),
    ([("clickItem", "9"), ("coupon", "1"), ("coupon", "2"), ("coupon", "3")], 1, False, False),
    ([("coupon", "1"), ("coupon", "1"), ("coupon", "2")], 3, False, False),
    ([("coupon", "1"), ("addCart", "9"), ("coupon", "2"), ("addFavor", "9"), ("coupon", "3")], 5, True, True),
    ([("coupon", "1"), ("coupon", "2"), ("coupon", None)], 3, True, True),
    ([("coupon", "1"), ("Coupon", "2"), ("coupon", "3")], 3, False, False),
])
def test_alert_rule(spark, events, n_kept, default, strict):
    got = _alerts(spark, events)
    assert bool(got) == default
    if got:
        assert len(got[0]["events"]) == n_kept
        assert got[0]["uids"][-1] is None or None not in got[0]["uids"]
    assert bool(_alerts(spark, events, strict=True)) == strict


def test_null_account_counts_once_and_sorts_last(spark):
    got = _alerts(spark, [("coupon", None), ("coupon", "b"), ("coupon", "a"), ("coupon", None)])
    assert got[0]["uids"] == ["a", "b", None]


def _window_alerts(spark, offsets_ms):
    msgs = [(i, T0 + o, action("m1", T0 + o, "coupon", str(i))) for i, o in enumerate(offsets_ms)]
    return AL.alerts(parse.parse_actions(topic_rows(spark, msgs))).count()


def test_one_burst_alerts_in_six_windows(spark):
    assert _window_alerts(spark, [0, 1000, 2000]) == 6


def test_window_end_is_exclusive(spark):
    assert _window_alerts(spark, [0, 15000, 29999]) == 1
    assert _window_alerts(spark, [0, 15000, 30000]) == 0


def test_late_join_needs_an_earlier_batch(spark):
    # Batch 1 (arrival T0) carries ts T0+60s; batch 2 carries an action stamped at T0.
    msgs = [(1, T0, action("m1", T0 + 60_000, "coupon")), (2, T0 + 5_000, action("m1", T0, "coupon"))]
    acts = parse.parse_actions(topic_rows(spark, msgs), with_arrival=True)
    late = AL.late_joins(AL.with_watermark(acts)).collect()
    assert {r["seq"] for r in late} == {2}
    assert len(late) == 6 and all(r["watermark"] == T0 + 50_000 for r in late)


def test_dau_keeps_earliest_start_of_the_day(spark):
    msgs = [(1, T0 + 36_000_000, start("m1", T0 + 36_000_000)), (2, T0 + 36_000_001, start("m1", T0 + 32_400_000))]
    rows = A.dau_rows(parse.parse_starts(topic_rows(spark, msgs))).collect()
    assert [(r["log_date"], r["log_hour"]) for r in rows] == [("2024-03-04", "09")]


def test_dau_splits_at_midnight(spark):
    msgs = [(1, T0 - 1000, start("m1", T0 - 1000)), (2, T0 + 1000, start("m1", T0 + 1000))]
    rows = A.dau_rows(parse.parse_starts(topic_rows(spark, msgs))).collect()
    assert sorted(r["log_date"] for r in rows) == ["2024-03-03", "2024-03-04"]


def test_zone_parameter(spark):
    df = spark.range(1).select(F.lit(1551715200000).alias("ms"))
    r = df.select(day_text(F.col("ms")).alias("d"), hour_text(F.col("ms")).alias("h"),
                  day_text(F.col("ms"), "Asia/Shanghai").alias("d8"), hour_text(F.col("ms"), "Asia/Shanghai").alias("h8")).first()
    assert (r["d"], r["h"], r["d8"], r["h8"]) == ("2019-03-04", "16", "2019-03-05", "00")


def test_zone_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("America/Los_Angeles", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            ms = F.lit(1551715200000)
            r = spark.range(1).select(day_text(ms).alias("d"), hour_text(ms).alias("h"),
                                      hour_text(ms, "Asia/Shanghai").alias("h8")).first()
            assert (r["d"], r["h"], r["h8"]) == ("2019-03-04", "16", "00"), session_zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_jobs_ignore_session_zone(spark, small_dir):
    from shoppulse.plans import activity
    from tests import compare as C
    old = spark.conf.get("spark.sql.session.timeZone")
    want = C.spark_rows(activity.dau_first_start(spark, small_dir))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert C.spark_rows(activity.dau_first_start(spark, small_dir)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rejects_reasons_and_law(spark):
    msgs = [(1, T0, start("m1", T0)), (2, T0, "{bad"), (3, T0, None), (4, T0, ""), (5, T0, "[1,2]"),
            (6, T0, {"ts": T0}), (7, T0, {"mid": 5, "ts": T0}), (8, T0, {"mid": "m", "ts": "1"}),
            (9, T0, {"mid": "m", "ts": 1.5}), (1, T0, start("m1", T0))]
    df = topic_rows(spark, msgs)
    reasons = {r["seq"]: r["reason"] for r in parse.rejects(df).collect()}
    assert reasons == {2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "bad_json", 6: "no_key", 7: "no_key",
                       8: "no_time", 9: "no_time"}
    assert parse.parse_starts(df).count() + len(reasons) == 9


def test_numeric_ids_become_text(spark):
    a = action("m1", T0, "coupon", itemid=2004294968301)
    a["pgid"] = "p7"
    r = parse.parse_actions(topic_rows(spark, [(1, T0, a)])).first()
    assert (r["itemid"], r["pgid"], r["npgid"]) == ("2004294968301", "p7", "2")


def test_mask_phone(spark):
    df = spark.createDataFrame([("10010000001",), ("13",), ("",), (None,), ("电话号码一二三四",)], "t string")
    got = [r[0] for r in df.select(mask_phone(F.col("t"))).collect()]
    assert got == ["1001*******", "13*******", "*******", None, "电话号码*******"]


def _orders(spark, entries):
    return O.order_fields(CF.order_messages(binlog(spark, entries)))


def test_order_parse_amount_date_hour_and_rejects(spark):
    entries = [
        (2, "shop", "order_info", "ROWDATA", "INSERT", [order_row("1", amount="12.50"), order_row("2", amount="x")]),
        (4, "shop", "order_info", "ROWDATA", "INSERT", [order_row("3", created="2024-03-04"), order_row("", amount="1")]),
        (6, "shop", "order_info", "ROWDATA", "UPDATE", [order_row("1", amount="99")]),
        (8, "shop_ops", "order_info", "ROWDATA", "INSERT", [order_row("5")]),
        (10, "shop", None, "TRANSACTIONEND", None, None),
        (12, "shop", "payment_info", "ROWDATA", "INSERT", [order_row("6")]),
    ]
    fields = _orders(spark, entries)
    parsed = {r["id"]: r for r in O.clean_orders(O.parse_orders(fields)).collect()}
    assert set(parsed) == {"1", "2"}
    assert str(parsed["1"]["total_amount"]) == "12.50" and parsed["2"]["total_amount"] is None
    assert (parsed["1"]["create_date"], parsed["1"]["create_hour"]) == ("2024-03-04", "10")
    reasons = sorted(r[0] for r in fields.select(O.reject_reason(fields)).collect() if r[0])
    assert reasons == ["no_key", "no_time"]


def test_order_upsert_keeps_highest_seq_and_repeated_name_keeps_last(spark):
    entries = [
        (2, "shop", "order_info", "ROWDATA", "INSERT", [order_row("1", amount="10.00")]),
        (4, "shop", "order_info", "ROWDATA", "INSERT", [order_row("1", amount="20.00") + [("total_amount", "30.00")]]),
        (4, "shop", "order_info", "ROWDATA", "INSERT", [order_row("1", amount="20.00") + [("total_amount", "30.00")]]),
    ]
    table = O.order_table(_orders(spark, entries)).collect()
    assert len(table) == 1 and str(table[0]["total_amount"]) == "30.00"
    msgs = CF.order_messages(binlog(spark, entries))
    js = [json.loads(r[0]) for r in msgs.select(CF.row_json(F.col("columns"))).collect()]
    assert js[-1]["total_amount"] == "30.00"


def test_route_and_stamp(spark):
    rows = [(1, T0, json.dumps({"type": "startup", "ts": 5, "ext": {"k": [1, None]}})),
            (2, T0, json.dumps({"type": "Startup"})), (3, T0, json.dumps({"mid": "m"})),
            (4, T0, json.dumps({"type": 1})), (5, T0, "[1]"), (6, T0, ""), (7, T0, "{x")]
    df = posts(spark, rows)
    acc = {r["post_id"]: r for r in CO.accepted_logs(df).collect()}
    assert {k: v["topic"] for k, v in acc.items()} == {1: "startup", 2: "event", 3: "event", 4: "event"}
    assert json.loads(acc[1]["value"]) == {"type": "startup", "ts": T0, "ext": {"k": [1, None]}}
    status = {r["post_id"]: r["reason"] for r in CO.ingest_status(df).collect()}
    assert status[5] == "not_object" and status[6] == "empty" and status[7] == "not_json" and status[1] is None


def test_hour_zero_fill_and_compare_cover_all_hours(spark):
    dau = spark.createDataFrame([("2024-03-05", "03", 1), ("2024-03-04", "23", 1)], "log_date string, log_hour string, dau long")
    filled = A.hour_zero_fill(dau)
    assert filled.count() == 48 and filled.agg(F.sum("dau")).first()[0] == 2
    empty = spark.createDataFrame([], "log_date string, log_hour string")
    cmp = A.compare_days(empty, "log_date", "log_hour", F.lit(1), "2024-03-05", "2024-03-04").collect()
    assert len(cmp) == 24 and all(r["today"] == 0 and r["yesterday"] == 0 for r in cmp)


def test_day_total_for_a_date_without_data(spark):
    dau = spark.createDataFrame([], "log_date string, mid string")
    assert A.dau_total(dau, "2024-01-01").collect()[0]["dau"] == 0
    orders = spark.createDataFrame([], "create_date string, total_amount decimal(16,2)")
    assert O.gmv_total(orders, "2024-01-01").collect()[0]["amount"] is None


@pytest.mark.parametrize("age,band", [(19, "under 20"), (20, "20 to 30"), (30, "20 to 30"), (31, "over 30"), (None, "unknown")])
def test_age_band(spark, age, band):
    df = spark.createDataFrame([(age,)], "a int")
    assert df.select(S.age_band(F.col("a"))).first()[0] == band


def test_whole_years(spark):
    df = spark.createDataFrame([("2000-03-05", "2024-03-04"), ("2000-03-05", "2024-03-05"), (None, "2024-03-05")],
                               "b string, d string")
    got = [r[0] for r in df.select(S.whole_years(F.to_date("b"), F.to_date("d"))).collect()]
    assert got == [23, 24, None]


def test_search_words_case_spacing_and_order(spark):
    df = spark.createDataFrame([(1, " Green  Kettle 2024 "), (2, "green-kettle"), (3, "kettles green"),
                                (4, None), (5, "CRÈME brûlée")], "order_detail_id int, sku_name string")
    df = df.withColumn("dt", F.lit("d"))
    hit = lambda k: sorted(r[0] for r in S.search_hits(df, "d", k).collect())
    assert hit("kettle GREEN") == [1, 2]
    assert hit("crème") == [5]
    assert hit("  ") == [1, 2, 3, 4, 5]


def test_pages_are_disjoint_and_cover_all_hits(spark):
    hits = spark.range(37).select(F.format_string("%03d", "id").alias("order_detail_id"),
                                  F.lit("n").alias("sku_name"), F.lit(1).cast("decimal(16,2)").alias("sku_price"),
                                  F.lit(1).alias("sku_num"), F.lit("d").alias("dt"))
    seen = []
    for off in range(0, 40, 10):
        rows = S.page(hits, off, 10).collect()
        assert [r["row_no"] for r in rows] == list(range(off + 1, off + 1 + len(rows)))
        seen += [r["order_detail_id"] for r in rows]
    assert seen == sorted(seen) and len(seen) == len(set(seen)) == 37
    with pytest.raises(ValueError):
        S.page(hits, 0, 7)


def test_reports_reject_unknown_metric_and_bad_date(spark, small_dir):
    from shoppulse.plans import reports, sales

    with pytest.raises(ValueError):
        reports.realtime_hours(spark, small_dir, date="2024-03-05", metrics=("dau", "visits"))
    with pytest.raises(ValueError):
        reports.realtime_hours(spark, small_dir, date="2024-13-40")
    with pytest.raises(ValueError):
        reports.realtime_total(spark, small_dir, date="yesterday")
    with pytest.raises(ValueError):
        sales.sale_page(spark, small_dir, size=25)


def test_report_for_a_date_without_data(spark, small_dir):
    from shoppulse.plans import reports

    tiles = reports.realtime_total(spark, small_dir, date="2001-01-01").orderBy("pos").collect()
    assert [(t["id"], t["value"]) for t in tiles] == [("dau", 0.0), ("new_mid", 0.0), ("order_amount", None)]
    hours = reports.realtime_hours(spark, small_dir, date="2001-01-01").collect()
    assert len(hours) == 48 and all(h["today"] == 0 and h["yesterday"] == 0 for h in hours)
    payloads = {r["kind"]: json.loads(r["payload"]) for r in reports.report_json(spark, small_dir, date="2001-01-01").collect()}
    assert payloads["dau"] == {"today": {}, "yesterday": {}}
    assert payloads["total"][2] == {"id": "order_amount", "name": "新增交易额", "value": None}
