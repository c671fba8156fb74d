"""The alert stream gives the same rows however its feed is cut, and after stops and replays."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shoppulse.plans import alerts
from shoppulse.sources import read_stream_table
from shoppulse.sources.tables import deal_feed
from shoppulse.streaming import alert_stream
from tests import compare as C
from tests.helpers import T0, action, topic_rows


def check(spark, con, root):
    C.assert_same(alert_stream.read_alerts(spark, root), con, alerts.COUPON_ALERT_STREAM_SQL)
    C.assert_same(alert_stream.read_late(spark, root), con, alerts.ALERT_LATE_EVENTS_SQL)


@pytest.fixture(scope="module")
def bursts(spark, tmp_path_factory):
    """Made-up coupon bursts of several devices; some arrive after their windows have closed, some twice."""
    msgs, seq = [], 0
    for mid, start, arrival in [("m1", 0, 0), ("m2", 40_000, 40_000), ("m3", 90_000, 90_000), ("m1", 5_000, 100_000),
                                ("m4", 80_000, 101_000), ("m4", 84_000, 106_500), ("m2", 95_000, 107_000), ("m5", 160_000, 160_000)]:
        for k in range(4):
            seq += 1
            evid = "clickItem" if mid == "m2" and k == 3 else "coupon"
            msgs += [(seq, T0 + arrival + 700 * k, action(mid, T0 + start + k * 1000, evid, uid=f"u{k}"))] * (1 + seq % 2)
    msgs.append((99, T0 + 50_000, "no json"))
    path = str(tmp_path_factory.mktemp("bursts") / "event_msgs.parquet")
    topic_rows(spark, msgs).coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.execute(f"SET TimeZone = 'UTC'; CREATE VIEW event_msgs AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return path, con


@pytest.mark.parametrize("parts", [1, 20])
def test_rows_do_not_depend_on_micro_batches(spark, bursts, tmp_path, parts):
    path, con = bursts
    folder, root = str(tmp_path / "in"), str(tmp_path / "job")
    deal_feed(spark, path, "event_msgs", folder, parts)
    alert_stream.run_until_done(read_stream_table(spark, f"{folder}/part-*", "event_msgs", max_files_per_trigger=1), root)
    assert len([name for name in os.listdir(f"{root}/progress") if name.startswith("batch_id=")]) >= min(parts, 4)
    check(spark, con, root)
    assert alert_stream.read_late(spark, root).count() > 0
    assert [r["seq"] for r in alert_stream.read_rejects(spark, root).collect()] == [99]
    # A preview shows every emitted window's first devices.
    shown = alert_stream.read_preview(spark, root).select("window_end").distinct().count()
    emitted = spark.read.parquet(f"{root}/alerts").select("window_end").distinct().count()
    assert shown == emitted > 0


def test_restart_and_replay_change_nothing(spark, bursts, tmp_path):
    path, con = bursts
    folder, root = str(tmp_path / "in"), str(tmp_path / "job")
    messages = spark.read.parquet(path)
    early = F.col("kafka_ts") < F.timestamp_millis(F.lit(T0 + 101_500))
    messages.where(early).coalesce(1).write.mode("append").parquet(folder)
    alert_stream.run_until_done(read_stream_table(spark, folder, "event_msgs"), root)
    messages.where(~early).coalesce(1).write.mode("append").parquet(folder)
    alert_stream.run_until_done(read_stream_table(spark, folder, "event_msgs"), root)
    check(spark, con, root)
    alert_stream.process_batch(messages.where(~early), 1, root)
    check(spark, con, root)
