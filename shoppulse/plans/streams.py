"""Streaming jobs run over a data folder with an ``availableNow`` trigger: each drains the input
topic as a stream, writes its live tables under a new folder of the checkpoint root, and
returns the final table. The same jobs run continuously with a processing-time trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.plans import orders as PO
from shoppulse.plans.common import DAU_ROWS_SQL, VALID_STARTS_SQL
from shoppulse.session import job_dir, materialize
from shoppulse.sinks.day_tables import files_per_day
from shoppulse.sinks.tables import STORED_SCHEMAS
from shoppulse.sources import read_stream_input
from shoppulse.streaming import dashboard, dau_stream as DS, live_counts as LC, order_stream as OS
from shoppulse.streaming import report_cells as RC
from shoppulse.streaming.runner import drain


def dau_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DAU table as the streaming DAU job leaves it."""
    root = job_dir(spark, "dau_stream")
    DS.run_until_done(read_stream_input(spark, data_dir, "startup_msgs", root), root)
    return DS.read_dau_table(spark, root)


DAU_STREAM_SQL = f"""
WITH {VALID_STARTS_SQL}
SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY kafka_ms // 10000, ts, seq) AS rn FROM starts
) WHERE rn = 1
"""


def order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table as the streaming order job leaves it."""
    root = job_dir(spark, "order_stream")
    OS.run_until_done(read_stream_input(spark, data_dir, "binlog_entries", root), root)
    return OS.read_order_table(spark, root)


ORDER_STREAM_SQL = PO.ORDER_TABLE_REBUILD_SQL


def gmv_live_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live revenue per date and hour as the report cells hold it."""
    root = job_dir(spark, "gmv_live")
    drain(RC.start_orders(read_stream_input(spark, data_dir, "binlog_entries", root), root, {"availableNow": True}))
    return RC.read_cells(spark, root).select(
        F.col("day").alias("create_date"), F.col("hour").alias("create_hour"), F.col("value").alias("amount"))


GMV_LIVE_HOURLY_SQL = PO.GMV_HOURLY_SQL


def stored_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files that the live DAU and order jobs leave behind.

    Per table and day: the rows stored, and the files that hold them before and after the merge.
    """
    root = job_dir(spark, "compaction")
    DS.run_until_done(read_stream_input(spark, data_dir, "startup_msgs", f"{root}/dau_job"), f"{root}/dau_job")
    OS.run_until_done(read_stream_input(spark, data_dir, "binlog_entries", f"{root}/order_job"), f"{root}/order_job")
    jobs = [("dau", f"{root}/dau_job/dau", "dau_stream", "log_date", lambda: DS.merge_days(spark, f"{root}/dau_job")),
            ("orders", f"{root}/order_job/orders", "orders", "create_date", lambda: OS.merge_days(spark, f"{root}/order_job"))]
    parts = []
    for name, table, kind, day, merge in jobs:
        before = materialize(files_per_day(spark, table, STORED_SCHEMAS[kind], day))
        merge()
        after = files_per_day(spark, table, STORED_SCHEMAS[kind], day).withColumnRenamed("files", "files_after")
        both = after.join(before.select(F.col("day").alias("_day"), F.col("files").alias("files_before")),
                          F.col("day").eqNullSafe(F.col("_day")), "left")
        parts.append(both.select(F.lit(name).alias("table_name"), "day", "n_rows", "files_before", "files_after"))
    return parts[0].unionByName(parts[1])


def dau_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct active devices per day, as the live tile stream leaves it."""
    root = job_dir(spark, "dau_live")
    LC.run_until_done(read_stream_input(spark, data_dir, "startup_msgs", root), root)
    return LC.read_live_dau(spark, root)


DAU_LIVE_COUNTS_SQL = f"WITH {VALID_STARTS_SQL} SELECT log_date, count(DISTINCT mid) AS dau FROM starts GROUP BY log_date"


def live_report_cells(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Day-and-hour cells of all dashboard figures, as the live cell job leaves them.

    A second run on one ``target`` takes in only what is new.
    """
    root = target.rstrip("/") if target else job_dir(spark, "report_cells")
    RC.run_until_done(read_stream_input(spark, data_dir, "startup_msgs", root),
                      read_stream_input(spark, data_dir, "binlog_entries", root), root)
    return RC.read_cells(spark, root)


LIVE_REPORT_CELLS_SQL = f"""
WITH {VALID_STARTS_SQL}, {DAU_ROWS_SQL}, {PO.KEPT_ENTRIES_SQL}, {PO.ORDER_ROWS_SQL}
SELECT 'dau' AS metric, log_date AS day, log_hour AS hour, CAST(count(*) AS DOUBLE) AS value FROM dau GROUP BY ALL
UNION ALL
SELECT 'new_mid', log_date, log_hour, CAST(count(*) AS DOUBLE)
FROM (SELECT * FROM dau QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts) = 1) GROUP BY ALL
UNION ALL
SELECT 'order_amount', create_date, create_hour, CAST(sum(total_amount) AS DOUBLE) FROM orders GROUP BY ALL
"""


def dashboard_live_refresh(spark: SparkSession, data_dir: str, every_s: float = dashboard.REFRESH_SECONDS) -> DataFrame:
    """Keep the report cells from the running feeds and refresh the dashboard payloads meanwhile;
    returns the payloads of the last refresh."""
    root = job_dir(spark, "dashboard")
    queries = RC.start_cells(read_stream_input(spark, data_dir, "startup_msgs", root),
                             read_stream_input(spark, data_dir, "binlog_entries", root), root, {"availableNow": True})
    dashboard.serve(spark, root, queries, every_s)
    for query in queries:
        drain(query)
    return dashboard.refresh(spark, root)
