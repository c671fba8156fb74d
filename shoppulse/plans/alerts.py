"""Coupon-abuse jobs over the event topic: windows, prefixes, collected claims, alert rules,
late actions under the stream's watermark, previews and per-device summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.timefields import day_text, hour_text
from shoppulse.operators import alerts as AL
from shoppulse.operators.activity import spread_hours
from shoppulse.plans.common import HOURS_SQL, VALID_ACTIONS_SQL, actions
from shoppulse.session import job_dir
from shoppulse.sources import read_stream_input
from shoppulse.streaming import alert_stream as AS


def event_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and 30 s window sliding by 5 s: actions and distinct accounts."""
    return AL.window_counts(actions(spark, data_dir, dedup=False))


ALERT_WINDOWS_SQL = f"""
WITH {VALID_ACTIONS_SQL},
win AS (SELECT a.*, (a.ts // 5000) * 5000 - k * 5000 AS window_start FROM actions a, range(6) t(k)),
groups AS (
  SELECT mid, window_start,
         list(struct_pack(ts := ts, seq := seq, evid := evid, uid := uid, itemid := itemid) ORDER BY ts, seq) AS evs
  FROM win GROUP BY mid, window_start
),
pre AS (
  SELECT *, CASE WHEN cpos > 0 THEN evs[1:cpos] ELSE evs END AS prefix
  FROM (SELECT *, coalesce(list_position(list_transform(evs, lambda e: e.evid), 'clickItem'), 0) AS cpos FROM groups)
),
coll AS (
  SELECT mid, window_start, window_start + 30000 AS window_end, cpos > 0 AS clicked,
         list_transform(prefix, lambda e: e.evid) AS events,
         list_sort(list_distinct(list_transform(list_filter(prefix, lambda e: e.evid = 'coupon'), lambda e: e.uid)))
           || CASE WHEN len(list_filter(prefix, lambda e: e.evid = 'coupon' AND e.uid IS NULL)) > 0
                   THEN [NULL::VARCHAR] ELSE [] END AS uids,
         list_sort(list_distinct(list_transform(list_filter(prefix, lambda e: e.evid = 'coupon'), lambda e: e.itemid)))
           || CASE WHEN len(list_filter(prefix, lambda e: e.evid = 'coupon' AND e.itemid IS NULL)) > 0
                   THEN [NULL::VARCHAR] ELSE [] END AS item_ids
  FROM pre
),
alerts AS (SELECT mid, window_start, window_end, uids, item_ids, events FROM coll WHERE len(uids) >= 3)"""

EVENT_SLIDING_WINDOW_SQL = f"""{ALERT_WINDOWS_SQL}
SELECT mid, window_start, window_start + 30000 AS window_end, count(*) AS n_events,
       count(DISTINCT uid) + max(CASE WHEN uid IS NULL THEN 1 ELSE 0 END) AS n_accounts
FROM win GROUP BY mid, window_start
"""


def events_until_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device window: the actions up to and including the first clickItem."""
    return AL.until_click(AL.window_groups(AL.pane_prefixes(actions(spark, data_dir, dedup=False))))


EVENTS_UNTIL_CLICK_SQL = f"""{ALERT_WINDOWS_SQL}
SELECT mid, window_start, CAST(len(prefix) AS INTEGER) AS n_kept, cpos > 0 AS clicked,
       list_transform(prefix, lambda e: e.evid) AS events
FROM pre
"""


def alert_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device window: distinct coupon accounts and items of the prefix, and its actions."""
    c = AL.collect(AL.window_groups(AL.pane_prefixes(actions(spark, data_dir, dedup=False))))
    return c.select("mid", "window_start", "uids", "item_ids", "events")


ALERT_COLLECT_SQL = f"{ALERT_WINDOWS_SQL} SELECT mid, window_start, uids, item_ids, events FROM coll"


def alert_filter(spark: SparkSession, data_dir: str, min_accounts: int = AL.MIN_ACCOUNTS) -> DataFrame:
    """Default rule: at least ``min_accounts`` coupon accounts before the first click."""
    return AL.alerts(actions(spark, data_dir, dedup=False), min_accounts)


ALERT_FILTER_SQL = f"{ALERT_WINDOWS_SQL} SELECT * FROM alerts"


def coupon_alert_strict(spark: SparkSession, data_dir: str, min_accounts: int = AL.MIN_ACCOUNTS) -> DataFrame:
    """Strict rule: enough coupon accounts and no click anywhere in the window."""
    panes = AL.pane_prefixes(actions(spark, data_dir, dedup=False))
    return AL.strict_rule(AL.collect(AL.window_groups(panes, min_accounts)), min_accounts)


COUPON_ALERT_STRICT_SQL = f"""{ALERT_WINDOWS_SQL}
SELECT mid, window_start, window_end, uids, item_ids, events FROM coll WHERE len(uids) >= 3 AND NOT clicked
"""

_LATE_SQL = """
b AS (SELECT seq, mid, ts, kafka_ms, evid, uid, itemid, (kafka_ms // 5000) * 5000 AS batch FROM actions),
bm AS (SELECT batch, max(ts) AS mts FROM b GROUP BY batch),
wm AS (SELECT batch, max(mts) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS watermark
       FROM bm),
bw AS (SELECT b.*, (b.ts // 5000) * 5000 - k * 5000 AS window_start, wm.watermark
       FROM b JOIN wm USING (batch), range(6) t(k))"""


def alert_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """(action, window) pairs the alert stream drops as late under its 10 s watermark."""
    return AL.late_joins(AL.with_watermark(actions(spark, data_dir, with_arrival=True)))


ALERT_LATE_EVENTS_SQL = f"""
WITH {VALID_ACTIONS_SQL}, {_LATE_SQL}
SELECT seq, mid, ts, window_start, watermark FROM bw WHERE window_start + 30000 <= watermark
"""


def coupon_alert_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the alert stream over the event topic and return the alerts of all closed windows.

    Late actions, rejects and previews are stored beside them under ``target`` (default: a new folder
    of the checkpoint root). A second run on one target goes on where the first one stopped.
    """
    root = target.rstrip("/") if target else job_dir(spark, "coupon_alerts")
    AS.run_until_done(read_stream_input(spark, data_dir, "event_msgs", root), root)
    return AS.read_alerts(spark, root)


COUPON_ALERT_STREAM_SQL = ALERT_FILTER_SQL.replace(
    f"{VALID_ACTIONS_SQL},\nwin AS (SELECT a.*, (a.ts // 5000) * 5000 - k * 5000 AS window_start FROM actions a, range(6) t(k)),",
    f"{VALID_ACTIONS_SQL}, {_LATE_SQL},\n"
    "win AS (SELECT * FROM bw WHERE watermark IS NULL OR window_start + 30000 > watermark),",
).replace("SELECT * FROM alerts", "SELECT * FROM alerts WHERE window_end <= (SELECT max(ts) FROM actions) - 10000")


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 10 alerts by device of every window end, for a live check."""
    return AL.preview(AL.alerts(actions(spark, data_dir, dedup=False)))


STREAM_PREVIEW_SQL = f"""{ALERT_WINDOWS_SQL}
SELECT window_end, CAST(rank AS INTEGER) AS rank, mid, CAST(len(uids) AS INTEGER) AS n_accounts FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY mid) AS rank FROM alerts
) WHERE rank <= 10
"""


def alert_device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: alerts fired and distinct accounts claiming coupons in them."""
    return AL.device_summary(AL.alerts(actions(spark, data_dir, dedup=False)))


ALERT_DEVICE_SUMMARY_SQL = f"""{ALERT_WINDOWS_SQL},
dated AS (SELECT *, strftime(make_timestamp(window_end * 1000), '%Y-%m-%d') AS alert_date FROM alerts),
acc AS (SELECT alert_date, mid, count(DISTINCT u) AS accounts FROM (SELECT alert_date, mid, unnest(uids) AS u FROM dated)
        GROUP BY ALL)
SELECT d.alert_date, d.mid, count(*) AS alerts, coalesce(max(acc.accounts), 0) AS accounts,
       min(window_end) AS first_alert, max(window_end) AS last_alert
FROM dated d LEFT JOIN acc USING (alert_date, mid) GROUP BY d.alert_date, d.mid
"""


def coupon_alert_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts over 30 s windows of arrival time, actions in arrival order."""
    return AL.alerts(actions(spark, data_dir, dedup=False, with_arrival=True), order_cols=("kafka_ms", "seq"))


COUPON_ALERT_ARRIVAL_SQL = (
    ALERT_FILTER_SQL.replace("(a.ts // 5000) * 5000 - k * 5000", "(a.kafka_ms // 5000) * 5000 - k * 5000")
    .replace("itemid := itemid) ORDER BY ts, seq", "itemid := itemid) ORDER BY kafka_ms, seq")
)


def alert_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-rule alerts per date and hour of window end; all 24 hours of a date with alerts."""
    found = AL.alerts(actions(spark, data_dir, dedup=False)).select(
        day_text(F.col("window_end")).alias("alert_date"), hour_text(F.col("window_end")).alias("alert_hour"))
    hours = spread_hours(found, ["alert_date"], "alert_hour", F.lit(1), 0, "hour", "alerts")
    return hours.withColumn("alerts", F.col("alerts").cast("bigint"))


ALERT_HOURLY_SQL = f"""{ALERT_WINDOWS_SQL}, {HOURS_SQL},
ends AS (SELECT strftime(make_timestamp(window_end * 1000), '%Y-%m-%d') AS alert_date,
                strftime(make_timestamp(window_end * 1000), '%H') AS hour FROM alerts)
SELECT d.alert_date, h.hour, count(e.hour) AS alerts
FROM (SELECT DISTINCT alert_date FROM ends) d CROSS JOIN hours h
LEFT JOIN ends e ON e.alert_date = d.alert_date AND e.hour = h.hour GROUP BY ALL
"""


def coupon_ring_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that claim coupons on shared devices, with the ring that they form."""
    return AL.rings(AL.alerts(actions(spark, data_dir, dedup=False)))
