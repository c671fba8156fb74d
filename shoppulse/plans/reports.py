"""Dashboard jobs: tiles, hourly series, hour maps, JSON payloads and day-over-day change.

The report date defaults to the latest day with a valid app start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.timefields import day_text, epoch_ms
from shoppulse.operators import activity as A
from shoppulse.operators import orders as O
from shoppulse.operators import reports as R
from shoppulse.plans import activity as PA
from shoppulse.plans import orders as PO
from shoppulse.plans.common import DAU_ROWS_SQL, HOURS_SQL, VALID_STARTS_SQL, resolve_day, starts
from shoppulse.plans.orders import KEPT_ENTRIES_SQL, ORDER_ROWS_SQL, orders_table
from shoppulse.session import materialize
from shoppulse.sources import read_table
from shoppulse.streaming import report_cells as LR


def _cells(spark: SparkSession, data_dir: str, date: str | None, store: str | None) -> tuple[DataFrame, str, str]:
    """Report cells with the report date and the day before.

    ``store`` names the folder that the live cell job keeps; only the two days are then read. Without
    it, the cells are made from the raw feeds first.
    """
    cells = LR.read_cells(spark, store) if store else materialize(
        R.report_cells(starts(spark, data_dir, dedup=False), orders_table(spark, data_dir)))
    day, yesterday = resolve_day(date, cells.where("metric = 'dau'"), "day")
    return (LR.read_cells(spark, store, [day, yesterday]) if store else cells), day, yesterday


def realtime_total(spark: SparkSession, data_dir: str, date: str | None = None, store: str | None = None) -> DataFrame:
    """The three dashboard tiles of a date: DAU, new devices, revenue (null without orders)."""
    cells, day, _ = _cells(spark, data_dir, date, store)
    return R.tiles(cells, day)


_REPORT_BASE_SQL = f"""
WITH {VALID_STARTS_SQL}, {DAU_ROWS_SQL}, {KEPT_ENTRIES_SQL}, {ORDER_ROWS_SQL}, {HOURS_SQL},
d AS (SELECT max(log_date) AS today,
             strftime(CAST(max(log_date) AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') AS yesterday FROM starts),
first_mid AS (SELECT mid, min(ts) AS ts FROM starts GROUP BY mid),
tiles AS (
  SELECT 1 AS pos, 'dau' AS id, '新增日活' AS name,
         CAST((SELECT count(*) FROM dau, d WHERE log_date = d.today) AS DOUBLE) AS value
  UNION ALL
  SELECT 2, 'new_mid', '新增设备',
         CAST((SELECT count(*) FROM first_mid, d
               WHERE strftime(make_timestamp(ts * 1000), '%Y-%m-%d') = d.today) AS DOUBLE)
  UNION ALL
  SELECT 3, 'order_amount', '新增交易额',
         (SELECT CAST(sum(total_amount) AS DOUBLE) FROM orders, d WHERE create_date = d.today)
),
dau_hourly AS (SELECT log_date AS day, log_hour AS hour, CAST(count(*) AS DOUBLE) AS value FROM dau GROUP BY ALL),
gmv_hourly AS (SELECT create_date AS day, create_hour AS hour, CAST(sum(total_amount) AS DOUBLE) AS value
               FROM orders GROUP BY ALL)"""

REALTIME_TOTAL_SQL = f"{_REPORT_BASE_SQL} SELECT CAST(pos AS INTEGER) AS pos, id, name, value FROM tiles"


def realtime_hours(spark: SparkSession, data_dir: str, date: str | None = None,
                   metrics=R.HOURLY_METRICS, store: str | None = None) -> DataFrame:
    """DAU and revenue per hour of a date and the day before; 48 rows, a missing hour 0."""
    R.check_metrics(metrics)
    cells, day, yesterday = _cells(spark, data_dir, date, store)
    return R.hourly_series(cells, day, yesterday, metrics)


REALTIME_HOURS_SQL = f"""{_REPORT_BASE_SQL}
SELECT m.metric, h.hour,
       coalesce((SELECT sum(value) FROM dau_hourly x, d WHERE m.metric = 'dau' AND x.day = d.today AND x.hour = h.hour),
                (SELECT sum(value) FROM gmv_hourly x, d WHERE m.metric = 'order_amount' AND x.day = d.today AND x.hour = h.hour),
                0.0) AS today,
       coalesce((SELECT sum(value) FROM dau_hourly x, d WHERE m.metric = 'dau' AND x.day = d.yesterday AND x.hour = h.hour),
                (SELECT sum(value) FROM gmv_hourly x, d WHERE m.metric = 'order_amount' AND x.day = d.yesterday AND x.hour = h.hour),
                0.0) AS yesterday
FROM (VALUES ('dau'), ('order_amount')) m(metric), hours h
"""


def hour_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric and date, a sparse map from hour to value."""
    dau = A.dau_rows(starts(spark, data_dir, dedup=False))
    orders = orders_table(spark, data_dir)
    dau_maps = R.hour_map(A.dau_hourly(dau), "dau", "log_date", "log_hour", "dau")
    gmv_maps = R.hour_map(O.gmv_hourly(orders), "order_amount", "create_date", "create_hour", "amount")
    return dau_maps.unionByName(gmv_maps)


HOUR_MAP_SQL = f"""{_REPORT_BASE_SQL}
SELECT 'dau' AS metric, day AS log_date, map_from_entries(list(struct_pack(k := hour, v := value))) AS hours
FROM dau_hourly GROUP BY day
UNION ALL
SELECT 'order_amount', day, map_from_entries(list(struct_pack(k := hour, v := value)))
FROM gmv_hourly WHERE value IS NOT NULL GROUP BY day
"""


def report_json(spark: SparkSession, data_dir: str, date: str | None = None, store: str | None = None) -> DataFrame:
    """The dashboard's JSON payloads of a date: the tiles, and today/yesterday hour maps per metric."""
    cells, day, yesterday = _cells(spark, data_dir, date, store)
    return R.dashboard_payloads(cells, day, yesterday)


REPORT_JSON_SQL = f"""{_REPORT_BASE_SQL},
dm AS (SELECT day, json_group_object(hour, value) AS m FROM dau_hourly GROUP BY day),
gm AS (SELECT day, json_group_object(hour, value) AS m FROM gmv_hourly WHERE value IS NOT NULL GROUP BY day)
SELECT 'total' AS kind,
       CAST((SELECT to_json(list(struct_pack(id := id, name := name, value := value) ORDER BY pos)) FROM tiles) AS VARCHAR) AS payload
UNION ALL
SELECT 'dau', CAST(json_object('today', coalesce((SELECT m FROM dm, d WHERE day = d.today), '{{}}'::JSON),
                               'yesterday', coalesce((SELECT m FROM dm, d WHERE day = d.yesterday), '{{}}'::JSON)) AS VARCHAR)
UNION ALL
SELECT 'order_amount', CAST(json_object('today', coalesce((SELECT m FROM gm, d WHERE day = d.today), '{{}}'::JSON),
                               'yesterday', coalesce((SELECT m FROM gm, d WHERE day = d.yesterday), '{{}}'::JSON)) AS VARCHAR)
"""


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily tile (dau, new_mid, order_amount, launches) against the calendar day before."""
    dau, new, launches = A.daily_tiles(A.daily_devices(starts(spark, data_dir, dedup=False)))
    daily = [
        dau.select(F.lit("dau").alias("metric"), "log_date", F.col("dau").cast("double").alias("value")),
        new.select(F.lit("new_mid").alias("metric"), "log_date", F.col("new_devices").cast("double").alias("value")),
        O.gmv_total(orders_table(spark, data_dir)).select(F.lit("order_amount").alias("metric"),
                                                          F.col("create_date").alias("log_date"),
                                                          F.col("amount").alias("value")),
        launches.select(F.lit("launches").alias("metric"), "log_date", F.col("launches").cast("double").alias("value")),
    ]
    union = daily[0]
    for d in daily[1:]:
        union = union.unionByName(d)
    return R.day_over_day(union)


DAY_OVER_DAY_SQL = f"""{_REPORT_BASE_SQL},
daily AS (
  SELECT 'dau' AS metric, log_date, CAST(count(*) AS DOUBLE) AS value FROM dau GROUP BY log_date
  UNION ALL
  SELECT 'new_mid', strftime(make_timestamp(ts * 1000), '%Y-%m-%d'), CAST(count(*) AS DOUBLE) FROM first_mid GROUP BY 2
  UNION ALL
  SELECT 'order_amount', create_date, CAST(sum(total_amount) AS DOUBLE) FROM orders GROUP BY create_date
  UNION ALL
  SELECT 'launches', log_date, CAST(count(*) AS DOUBLE) FROM starts GROUP BY log_date
)
SELECT a.metric, a.log_date, a.value, b.value AS previous,
       CASE WHEN b.value IS NULL OR b.value = 0 THEN NULL ELSE 100.0 * (a.value - b.value) / b.value END AS pct
FROM daily a LEFT JOIN daily b
  ON b.metric = a.metric AND b.log_date = strftime(TRY_CAST(a.log_date AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')
"""


def reject_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, UTC arrival date and reason: how many messages were quarantined."""
    def dated(topic: str, table: str, rejected: DataFrame, arrival: str) -> DataFrame:
        # Copies of a message may arrive on two dates; the first one counts.
        arrived = read_table(spark, data_dir, table).groupBy("seq").agg(F.min(arrival).alias("arrived"))
        return rejected.join(arrived, "seq").select(
            F.lit(topic).alias("topic"), day_text(epoch_ms(F.col("arrived"))).alias("arrival_date"), "reason")

    rows = (dated("startup", "startup_msgs", PA.startup_rejects(spark, data_dir), "kafka_ts")
            .union(dated("event", "event_msgs", PA.event_rejects(spark, data_dir), "kafka_ts"))
            .union(dated("order", "binlog_entries", PO.order_rejects(spark, data_dir), "executed_at")))
    return rows.groupBy("topic", "arrival_date", "reason").agg(F.count("*").alias("rejected"))


REJECT_COUNTS_DAILY_SQL = f"""
WITH rejected AS (
  SELECT 'startup' AS topic, seq, reason FROM ({PA.STARTUP_REJECTS_SQL})
  UNION ALL SELECT 'event', seq, reason FROM ({PA.EVENT_REJECTS_SQL})
  UNION ALL SELECT 'order', seq, reason FROM ({PO.ORDER_REJECTS_SQL})
),
arrived AS (
  SELECT 'startup' AS topic, seq, min(kafka_ts) AS first_at FROM startup_msgs GROUP BY seq
  UNION ALL SELECT 'event', seq, min(kafka_ts) FROM event_msgs GROUP BY seq
  UNION ALL SELECT 'order', seq, min(executed_at) FROM binlog_entries GROUP BY seq
)
SELECT topic, strftime(make_timestamp(epoch_us(first_at)), '%Y-%m-%d') AS arrival_date, reason, count(*) AS rejected
FROM rejected JOIN arrived USING (topic, seq) GROUP BY ALL
"""
