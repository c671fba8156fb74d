"""Jobs that build the serving tables and read them back: DAU table, seen set, order table,
alert table, log archive and topic store.

Each run writes under a new folder of the checkpoint root (the cluster's shared
``spark.checkpoint.dir``) unless a target folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.timefields import day_before
from shoppulse.operators import activity as A
from shoppulse.operators import alerts as AL
from shoppulse.operators import collector as CO
from shoppulse.operators import orders as O
from shoppulse.operators import parse
from shoppulse.operators import reports as R
from shoppulse.plans import activity as PA
from shoppulse.plans import alerts as PL
from shoppulse.plans import ingest as PI
from shoppulse.plans import orders as PO
from shoppulse.plans.common import DAU_ROWS_SQL, HOURS_SQL, VALID_STARTS_SQL, actions, latest_value, starts
from shoppulse.session import job_dir
from shoppulse.sinks import tables as T
from shoppulse.sources import read_table


def _target(spark: SparkSession, target: str | None, job: str) -> str:
    return target.rstrip("/") if target else job_dir(spark, job)


def dau_sink(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the DAU rows to the DAU table (partitioned by log_date) and read it back."""
    root = _target(spark, target, "dau_sink")
    T.write_dau(A.dau_rows(starts(spark, data_dir, dedup=False)), f"{root}/dau")
    return T.read_dau(spark, f"{root}/dau")


DAU_SINK_SQL = PA.DAU_FIRST_START_SQL


def seen_set_append(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append every valid start's (log_date, mid) to an empty seen set and read the set back."""
    root = _target(spark, target, "seen_set")
    T.append_seen(spark, starts(spark, data_dir, dedup=False), f"{root}/seen")
    return T.read_stored(spark, f"{root}/seen", "seen").select("log_date", "mid")


SEEN_SET_APPEND_SQL = f"WITH {VALID_STARTS_SQL} SELECT DISTINCT log_date, mid FROM starts"


def seen_set_scan(spark: SparkSession, data_dir: str, date: str | None = None,
                  target: str | None = None) -> DataFrame:
    """One day's seen devices (default: the latest day), read from the stored seen set."""
    root = _target(spark, target, "seen_set")
    s = starts(spark, data_dir, dedup=False)
    T.append_seen(spark, s, f"{root}/seen")
    day = date or latest_value(T.read_stored(spark, f"{root}/seen", "seen"), "log_date")
    return T.read_seen(spark, f"{root}/seen", day)


SEEN_SET_SCAN_SQL = f"""WITH {VALID_STARTS_SQL}
SELECT DISTINCT mid FROM starts WHERE log_date = (SELECT max(log_date) FROM starts)
"""


def serving_scan(spark: SparkSession, data_dir: str, date: str | None = None,
                 target: str | None = None) -> DataFrame:
    """Store the DAU table, then read one date from it (default: the latest), pruning the rest."""
    root = _target(spark, target, "serving")
    T.write_dau(A.dau_rows(starts(spark, data_dir, dedup=False)), f"{root}/dau")
    table = T.read_stored(spark, f"{root}/dau", "dau")
    day = date or latest_value(table, "log_date")
    return T.read_dau(spark, f"{root}/dau", day)


SERVING_SCAN_SQL = f"""WITH {VALID_STARTS_SQL}, {DAU_ROWS_SQL}
SELECT * FROM dau WHERE log_date = (SELECT max(log_date) FROM starts)
"""


def backfill_dau(spark: SparkSession, msgs: DataFrame, root: str, first: str, last: str) -> DataFrame:
    """Rebuild the DAU table and seen set for ``first``..``last`` and quarantine bad messages.

    Only the log_date partitions in the range are replaced; other dates stay as stored.
    """
    in_range = parse.parse_starts(msgs, dedup=False).where(F.col("log_date").between(first, last))
    T.replace_days(A.dau_rows(in_range), in_range, root, first, last)
    parse.rejects(msgs).write.mode("overwrite").parquet(f"{root}/rejects")
    return T.read_dau(spark, f"{root}/dau").where(F.col("log_date").between(first, last))


def dau_backfill(spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None,
                 target: str | None = None) -> DataFrame:
    """Rebuild the DAU table for a date range (default: every date present) from the full topic."""
    msgs = read_table(spark, data_dir, "startup_msgs")
    if first is None or last is None:
        bounds = parse.parse_starts(msgs, dedup=False).agg(F.min("log_date").alias("lo"),
                                                          F.max("log_date").alias("hi")).first()
        first, last = first or bounds["lo"], last or bounds["hi"]
    return backfill_dau(spark, msgs, _target(spark, target, "dau_backfill"), first, last)


DAU_BACKFILL_SQL = PA.DAU_FIRST_START_SQL


def order_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the parsed orders into the order table by id and read the table back."""
    root = _target(spark, target, "order_upsert")
    rows = O.clean_orders(O.parse_orders(PO.order_fields(spark, data_dir, dedup=False)))
    T.upsert_orders(spark, rows, f"{root}/orders")
    return T.read_orders(spark, f"{root}/orders").select(
        "id", "total_amount", "consignee_tel", "order_status", "create_date", "create_hour")


ORDER_UPSERT_SQL = (f"WITH {PO.KEPT_ENTRIES_SQL}, {PO.ORDER_ROWS_SQL} "
                    "SELECT id, total_amount, consignee_tel, order_status, create_date, create_hour FROM orders")


def alert_sink(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the default-rule alerts partitioned by alert date and read them back."""
    root = _target(spark, target, "alert_sink")
    T.write_alerts(AL.alerts(actions(spark, data_dir, dedup=False)), f"{root}/alerts")
    return T.read_alerts(spark, f"{root}/alerts")


ALERT_SINK_SQL = f"""{PL.ALERT_WINDOWS_SQL}
SELECT strftime(make_timestamp(window_end * 1000), '%Y-%m-%d') AS alert_date, * FROM alerts
"""


def log_archive_daily(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Archive the stamped logs as JSON lines per receive date and read the archive back."""
    root = _target(spark, target, "log_archive")
    T.archive_logs(CO.accepted_logs(read_table(spark, data_dir, "log_posts")), f"{root}/archive")
    return T.read_archive(spark, f"{root}/archive")


LOG_ARCHIVE_DAILY_SQL = f"SELECT log_date, post_id, value FROM ({PI.COLLECTOR_INGEST_SQL})"


def topic_sink(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the routed logs to per-topic storage and read them back."""
    root = _target(spark, target, "topic_sink")
    T.publish_topics(CO.accepted_logs(read_table(spark, data_dir, "log_posts")), f"{root}/topics")
    return T.read_topics(spark, f"{root}/topics")


TOPIC_SINK_SQL = f"SELECT topic, post_id, value FROM ({PI.COLLECTOR_INGEST_SQL})"


def store_reports(spark: SparkSession, root: str, dates: list[str] | None = None) -> DataFrame:
    """Make the reports of ``dates`` (default: all) from the stored tables under ``root`` and store them.

    Only the partitions of the dates and of the days before them are read, and only the reports of
    the dates are replaced.
    """
    needed = None if dates is None else sorted({*dates, *map(day_before, dates)})
    dau, first = T.read_dau(spark, f"{root}/dau"), T.read_first_seen(spark, f"{root}/first_seen")
    if needed is not None:
        dau, first = (t.where(F.col("log_date").isin(needed)) for t in (dau, first))
    reports = R.daily_reports(dau, first, T.read_orders(spark, f"{root}/orders", needed), dates)
    T.write_reports(reports, f"{root}/reports", dates)
    return T.read_reports(spark, f"{root}/reports", dates)


def daily_report_store(spark: SparkSession, data_dir: str, dates: list[str] | None = None,
                       target: str | None = None) -> DataFrame:
    """Nightly job: bring the DAU, first-start and order tables up to date, then store the reports.

    The report store has, for every date, metric and hour, the value, that of the day before and
    the day's total.
    """
    root = _target(spark, target, "daily_reports")
    T.write_dau(A.dau_rows(starts(spark, data_dir, dedup=False)), f"{root}/dau", whole=True)
    # A device's earliest DAU row is its first start ever.
    T.write_first_seen(A.first_seen(T.read_dau(spark, f"{root}/dau"), "mid"), f"{root}/first_seen")
    T.write_orders(O.order_table(PO.order_fields(spark, data_dir, dedup=False), keep_version=True), f"{root}/orders")
    return store_reports(spark, root, dates)


DAILY_REPORT_STORE_SQL = f"""
WITH {VALID_STARTS_SQL}, {DAU_ROWS_SQL}, {PO.KEPT_ENTRIES_SQL}, {PO.ORDER_ROWS_SQL}, {HOURS_SQL},
facts AS (
  SELECT 'dau' AS metric, log_date AS day, log_hour AS hour, 1 AS value FROM dau
  UNION ALL
  SELECT 'new_mid', log_date, log_hour, 1 FROM dau QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts) = 1
  UNION ALL
  SELECT 'order_amount', create_date, create_hour, total_amount FROM orders
),
dated AS (SELECT * FROM facts WHERE strftime(TRY_CAST(day AS DATE), '%Y-%m-%d') = day),
hourly AS (SELECT metric, day, hour, sum(value) AS value FROM dated GROUP BY ALL),
totals AS (SELECT metric, day, sum(value) AS total FROM dated GROUP BY ALL),
cells AS (
  SELECT day, metric, hour FROM (SELECT DISTINCT day FROM dated), (VALUES ('dau'), ('new_mid'), ('order_amount')) m(metric), hours
)
SELECT c.day AS report_date, c.metric, c.hour, CAST(coalesce(t.value, 0) AS DOUBLE) AS today,
       CAST(coalesce(y.value, 0) AS DOUBLE) AS yesterday,
       CAST(CASE WHEN c.metric = 'order_amount' THEN s.total ELSE coalesce(s.total, 0) END AS DOUBLE) AS total
FROM cells c
LEFT JOIN hourly t ON t.metric = c.metric AND t.day = c.day AND t.hour = c.hour
LEFT JOIN hourly y ON y.metric = c.metric AND y.hour = c.hour
  AND y.day = strftime(CAST(c.day AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')
LEFT JOIN totals s ON s.metric = c.metric AND s.day = c.day
"""
