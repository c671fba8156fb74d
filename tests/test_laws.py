"""Laws the jobs must keep on real tables: totals agree across reports, subsets hold."""

from pyspark.sql import functions as F

from shoppulse.plans import activity, alerts, ingest, orders, reports, sales


def _map(df, key, val):
    return {r[key]: r[val] for r in df.collect()}


def test_dau_hours_and_days_agree(spark, sf_dir):
    total = _map(activity.dau_total(spark, sf_dir), "log_date", "dau")
    hourly = activity.dau_hourly(spark, sf_dir).groupBy("log_date").agg(F.sum("dau").alias("s"))
    assert _map(hourly, "log_date", "s") == total
    filled = activity.hour_zero_fill(spark, sf_dir).groupBy("log_date").agg(F.sum("dau").alias("s"), F.count("*").alias("n"))
    assert all(r["n"] == 24 and r["s"] == total[r["log_date"]] for r in filled.collect())
    cum = activity.dau_cumulative(spark, sf_dir).where(F.col("hour") == "23")
    assert _map(cum, "log_date", "cumulative_dau") == total
    launches = _map(activity.launch_count(spark, sf_dir), "log_date", "launches")
    new = _map(activity.new_devices(spark, sf_dir), "log_date", "new_devices")
    assert all(launches[d] >= total[d] >= new.get(d, 0) for d in total)
    assert sum(new.values()) == activity.startup_parse(spark, sf_dir).select("mid").distinct().count()


def test_active_hourly_at_least_first_start_hourly(spark, sf_dir):
    act = {(r[0], r[1]): r[2] for r in activity.active_hourly(spark, sf_dir).collect()}
    for r in activity.dau_hourly(spark, sf_dir).collect():
        assert act[(r[0], r[1])] >= r[2]


def test_parse_plus_rejects_cover_every_seq(spark, sf_dir):
    from shoppulse.sources import read_table
    for topic, parse_job, reject_job in [("startup_msgs", activity.startup_parse, activity.startup_rejects),
                                         ("event_msgs", activity.event_parse, activity.event_rejects)]:
        seqs = read_table(spark, sf_dir, topic).select("seq").distinct().count()
        assert parse_job(spark, sf_dir).count() + reject_job(spark, sf_dir).count() == seqs


def test_dedup_counts_laws(spark, sf_dir):
    rows = activity.dedup_counts(spark, sf_dir).collect()
    assert all(r["incoming"] >= r["after_seen"] >= r["after_first"] for r in rows)
    assert sum(r["after_first"] for r in rows) == activity.dau_first_start(spark, sf_dir).count()


def test_revenue_hours_add_up_and_orders_unique(spark, sf_dir):
    table = orders.order_table_rebuild(spark, sf_dir)
    assert table.count() == table.select("id").distinct().count()
    total = _map(orders.gmv_total(spark, sf_dir), "create_date", "amount")
    hourly = orders.gmv_hourly(spark, sf_dir).groupBy("create_date").agg(F.sum("amount").alias("s"))
    for d, s in _map(hourly, "create_date", "s").items():
        assert (s is None and total[d] is None) or abs(s - total[d]) < 1e-6 * max(1.0, abs(total[d]))
    assert orders.order_parse(spark, sf_dir).count() + orders.order_rejects(spark, sf_dir).count() == \
        orders.order_cdc_capture(spark, sf_dir).count()
    assert orders.sales_by_province(spark, sf_dir).count() == 34


def test_alert_laws(spark, sf_dir):
    default = alerts.alert_filter(spark, sf_dir)
    strict = alerts.coupon_alert_strict(spark, sf_dir)
    assert strict.join(default, ["mid", "window_start"], "left_anti").count() == 0
    win = alerts.event_sliding_window(spark, sf_dir).agg(F.sum("n_events")).first()[0]
    assert win == 6 * activity.event_parse(spark, sf_dir).count()
    summary = alerts.alert_device_summary(spark, sf_dir).agg(F.sum("alerts")).first()[0]
    assert summary == default.count()
    preview = alerts.stream_preview(spark, sf_dir)
    assert preview.groupBy("window_end").count().where(F.col("count") > 10).count() == 0


def test_report_payloads_and_shares(spark, sf_dir):
    tiles = reports.realtime_total(spark, sf_dir).orderBy("pos").collect()
    day_dau = tiles[0]["value"]
    hours = reports.realtime_hours(spark, sf_dir).where(F.col("metric") == "dau").agg(F.sum("today")).first()[0]
    assert hours == day_dau
    for share in (sales.sale_gender_share, sales.sale_age_share):
        assert abs(share(spark, sf_dir).agg(F.sum("pct")).first()[0] - 100.0) < 1e-6


def test_collector_accepts_or_rejects_every_post(spark, sf_dir):
    from shoppulse.sources import read_table
    status = ingest.log_ingest(spark, sf_dir)
    assert status.count() == read_table(spark, sf_dir, "log_posts").count()
    assert ingest.collector_ingest(spark, sf_dir).count() == status.where("valid").count()
