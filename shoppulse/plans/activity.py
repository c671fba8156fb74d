"""Jobs over the startup and event topics: parsed rows, rejects, DAU and activity counts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.timefields import day_before, epoch_ms
from shoppulse.operators import activity as A
from shoppulse.operators import parse
from shoppulse.plans.common import (
    DAU_ROWS_SQL,
    HOURS_SQL,
    VALID_ACTIONS_SQL,
    VALID_STARTS_SQL,
    actions,
    resolve_day,
    starts,
)
from shoppulse.sources import read_table

START_COLUMNS = ["seq"] + parse.START_FIELDS + ["ts", "log_date", "log_hour"]
ACTION_COLUMNS = ["seq"] + parse.ACTION_FIELDS + ["ts", "log_date", "log_hour"]


def startup_parse(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Typed app starts, one row per distinct valid seq, with day and hour in zone ``tz``."""
    return starts(spark, data_dir, tz).select(*START_COLUMNS)


STARTUP_PARSE_SQL = f"WITH {VALID_STARTS_SQL} SELECT {', '.join(START_COLUMNS)} FROM starts"


def event_parse(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Typed app actions keyed by device; page and item ids as text."""
    return actions(spark, data_dir, tz).select(*ACTION_COLUMNS)


EVENT_PARSE_SQL = f"WITH {VALID_ACTIONS_SQL} SELECT {', '.join(ACTION_COLUMNS)} FROM actions"


def startup_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start messages that cannot become start rows, with the first failing reason."""
    return parse.rejects(read_table(spark, data_dir, "startup_msgs"))


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action messages that cannot become action rows, with the first failing reason."""
    return parse.rejects(read_table(spark, data_dir, "event_msgs"))


_REJECTS_SQL = """
WITH m AS (SELECT DISTINCT seq, value FROM {table}),
p AS (SELECT seq, value, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM m)
SELECT seq,
       CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
            WHEN coalesce(json_type(j, '$.mid'), '') <> 'VARCHAR' THEN 'no_key'
            ELSE 'no_time' END AS reason,
       value
FROM p
WHERE j IS NULL OR json_type(j) <> 'OBJECT' OR coalesce(json_type(j, '$.mid'), '') <> 'VARCHAR'
   OR coalesce(json_type(j, '$.ts'), '') NOT IN ('UBIGINT', 'BIGINT')
"""
STARTUP_REJECTS_SQL = _REJECTS_SQL.format(table="startup_msgs")
EVENT_REJECTS_SQL = _REJECTS_SQL.format(table="event_msgs")


def log_date_hour(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Day and hour text of every valid start and action, in zone ``tz``."""
    cols = ["seq", "ts", "log_date", "log_hour"]
    s = starts(spark, data_dir, tz).select(F.lit("startup").alias("topic"), *cols)
    a = actions(spark, data_dir, tz).select(F.lit("event").alias("topic"), *cols)
    return s.unionByName(a)


LOG_DATE_HOUR_SQL = f"""
WITH {VALID_STARTS_SQL}, {VALID_ACTIONS_SQL}
SELECT 'startup' AS topic, seq, ts, log_date, log_hour FROM starts
UNION ALL
SELECT 'event' AS topic, seq, ts, log_date, log_hour FROM actions
"""


def _dau(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    # Exact copies under one seq cannot change the earliest start, so no seq dedup here.
    return A.dau_rows(starts(spark, data_dir, tz, dedup=False))


def dau_first_start(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """The DAU rows: each device's earliest start of each day."""
    return _dau(spark, data_dir, tz)


DAU_FIRST_START_SQL = f"WITH {VALID_STARTS_SQL}, {DAU_ROWS_SQL} SELECT * FROM dau"


def dau_total(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """DAU per day; with ``date``, one row for that day (0 when it has no start)."""
    return A.dau_total(_dau(spark, data_dir), date)


DAU_TOTAL_SQL = f"""
WITH {VALID_STARTS_SQL}, {DAU_ROWS_SQL}
SELECT log_date, count(*) AS dau FROM dau GROUP BY log_date
"""


def dau_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU per day and hour of the first start."""
    return A.dau_hourly(_dau(spark, data_dir))


DAU_HOURLY_SQL = f"""
WITH {VALID_STARTS_SQL}, {DAU_ROWS_SQL}
SELECT log_date, log_hour, count(*) AS dau FROM dau GROUP BY log_date, log_hour
"""


def hour_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU by hour with all 24 hours of every day present."""
    return A.hour_zero_fill(A.dau_hourly(_dau(spark, data_dir)))


HOUR_ZERO_FILL_SQL = f"""
WITH {VALID_STARTS_SQL}, {DAU_ROWS_SQL}, {HOURS_SQL},
hourly AS (SELECT log_date, log_hour, count(*) AS dau FROM dau GROUP BY ALL),
days AS (SELECT DISTINCT log_date FROM hourly)
SELECT d.log_date, h.hour, CAST(coalesce(x.dau, 0) AS BIGINT) AS dau
FROM days d, hours h LEFT JOIN hourly x ON x.log_date = d.log_date AND x.log_hour = h.hour
"""


def dau_hours_compare(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """Devices newly active in each hour of ``date`` (default: the latest day) against the day before."""
    raw = starts(spark, data_dir, dedup=False)
    day, yesterday = resolve_day(date, raw, "log_date")
    return A.dau_hours_compare(A.dau_rows(raw), day, yesterday)


DAU_HOURS_COMPARE_SQL = f"""
WITH {VALID_STARTS_SQL}, {DAU_ROWS_SQL}, {HOURS_SQL},
d AS (SELECT max(log_date) AS today,
             strftime(CAST(max(log_date) AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') AS yesterday FROM starts)
SELECT h.hour,
       (SELECT count(*) FROM dau, d WHERE dau.log_date = d.today AND dau.log_hour = h.hour) AS today,
       (SELECT count(*) FROM dau, d WHERE dau.log_date = d.yesterday AND dau.log_hour = h.hour) AS yesterday
FROM hours h
"""


def new_devices(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Devices whose first start ever falls on each date."""
    return A.new_devices(starts(spark, data_dir, tz, dedup=False), tz)


_FIRST_SEEN_SQL = """
first_{key} AS (
  SELECT {key}, min(ts) AS ts FROM starts WHERE {key} IS NOT NULL GROUP BY {key}
)"""

NEW_DEVICES_SQL = f"""
WITH {VALID_STARTS_SQL}, {_FIRST_SEEN_SQL.format(key='mid')}
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS log_date, count(*) AS new_devices
FROM first_mid GROUP BY 1
"""


def new_devices_hourly(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """New devices by the hour of their first start ever."""
    return A.new_devices_hourly(starts(spark, data_dir, tz, dedup=False), tz)


NEW_DEVICES_HOURLY_SQL = f"""
WITH {VALID_STARTS_SQL}, {_FIRST_SEEN_SQL.format(key='mid')}
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS log_date,
       strftime(make_timestamp(ts * 1000), '%H') AS log_hour, count(*) AS new_devices
FROM first_mid GROUP BY 1, 2
"""


def new_users(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Accounts first seen in app starts on each date."""
    return A.new_users(starts(spark, data_dir, tz, dedup=False), tz)


NEW_USERS_SQL = f"""
WITH {VALID_STARTS_SQL}, {_FIRST_SEEN_SQL.format(key='uid')}
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS log_date, count(*) AS new_users
FROM first_uid GROUP BY 1
"""


def launch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """App starts per day before any dedup of devices."""
    return A.launch_count(starts(spark, data_dir))


LAUNCH_COUNT_SQL = f"""
WITH {VALID_STARTS_SQL}
SELECT log_date, count(*) AS launches FROM starts GROUP BY log_date
"""


def dau_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running DAU through each day, by hour."""
    return A.dau_cumulative(A.hour_zero_fill(A.dau_hourly(_dau(spark, data_dir))))


DAU_CUMULATIVE_SQL = f"""
WITH filled AS ({HOUR_ZERO_FILL_SQL})
SELECT log_date, hour,
       CAST(sum(dau) OVER (PARTITION BY log_date ORDER BY hour) AS BIGINT) AS cumulative_dau
FROM filled
"""


def active_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices with any start in each hour."""
    return A.active_hourly(starts(spark, data_dir, dedup=False))


ACTIVE_HOURLY_SQL = f"""
WITH {VALID_STARTS_SQL}
SELECT log_date, log_hour, count(DISTINCT mid) AS active_devices FROM starts GROUP BY ALL
"""


def _midpoint_ms(msgs: DataFrame) -> int:
    row = msgs.agg(F.min(epoch_ms(F.col("kafka_ts"))).alias("lo"), F.max(epoch_ms(F.col("kafka_ts"))).alias("hi")).first()
    if row["lo"] is None:
        raise ValueError("empty topic: no cutoff can be derived")
    return (row["lo"] + row["hi"]) // 2


def dau_anti_join(spark: SparkSession, data_dir: str, cutoff_ms: int | None = None) -> DataFrame:
    """Starts delivered at or after the cutoff whose device was not seen that day before it.

    ``cutoff_ms`` is a broker time in epoch ms; by default the middle of the topic's time span.
    """
    msgs = read_table(spark, data_dir, "startup_msgs")
    if cutoff_ms is None:
        cutoff_ms = _midpoint_ms(msgs)
    rows = parse.parse_starts(msgs, with_arrival=True, dedup=False)
    seen = A.seen_keys(rows.where(F.col("kafka_ms") < cutoff_ms))
    later = rows.where(F.col("kafka_ms") >= cutoff_ms).dropDuplicates(["seq"])
    return A.drop_seen(later, seen).select("seq", "mid", "log_date", "ts")


DAU_ANTI_JOIN_SQL = f"""
WITH {VALID_STARTS_SQL},
c AS (SELECT (min(epoch_ms(kafka_ts)) + max(epoch_ms(kafka_ts))) // 2 AS cutoff FROM startup_msgs),
seen AS (SELECT DISTINCT log_date, mid FROM starts, c WHERE kafka_ms < c.cutoff)
SELECT s.seq, s.mid, s.log_date, s.ts FROM starts s, c
WHERE s.kafka_ms >= c.cutoff
  AND NOT EXISTS (SELECT 1 FROM seen WHERE seen.log_date = s.log_date AND seen.mid = s.mid)
"""


def dedup_counts(spark: SparkSession, data_dir: str, batch_ms: int = 10_000) -> DataFrame:
    """Per 10-second arrival batch: incoming starts, after the seen filter, after one per device."""
    return A.dedup_counts(starts(spark, data_dir, with_arrival=True), batch_ms)


DEDUP_COUNTS_SQL = f"""
WITH {VALID_STARTS_SQL},
b AS (SELECT *, (kafka_ms // 10000) * 10000 AS batch_start FROM starts),
f AS (SELECT log_date, mid, min(batch_start) AS first_batch FROM b GROUP BY ALL),
j AS (SELECT b.*, b.batch_start = f.first_batch AS is_first FROM b JOIN f USING (log_date, mid))
SELECT batch_start, count(*) AS incoming,
       CAST(sum(CASE WHEN is_first THEN 1 ELSE 0 END) AS BIGINT) AS after_seen,
       count(DISTINCT CASE WHEN is_first THEN log_date || '|' || mid END) AS after_first
FROM j GROUP BY batch_start
"""


def report_days(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """DAU rows of the report date (default: the current UTC date) and the day before, labelled
    today or yesterday."""
    day = date or datetime.now(UTC).date().isoformat()
    return A.report_days(_dau(spark, data_dir), day, day_before(day))


REPORT_DAYS_SQL = f"""
WITH {VALID_STARTS_SQL}, {DAU_ROWS_SQL},
d AS (SELECT strftime(now() AT TIME ZONE 'UTC', '%Y-%m-%d') AS today,
             strftime(now() AT TIME ZONE 'UTC' - INTERVAL 1 DAY, '%Y-%m-%d') AS yesterday)
SELECT log_date, mid, CASE WHEN log_date = d.today THEN 'today' ELSE 'yesterday' END AS day
FROM dau, d WHERE log_date IN (d.today, d.yesterday)
"""


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the devices first seen on a date, how many have a start on each later day."""
    return A.device_retention(starts(spark, data_dir, dedup=False))


DEVICE_RETENTION_SQL = f"""
WITH {VALID_STARTS_SQL},
days AS (SELECT DISTINCT mid, CAST(log_date AS DATE) AS day FROM starts),
cohorts AS (SELECT mid, min(day) AS cohort FROM days GROUP BY mid),
sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_date, CAST(day - cohort AS INTEGER) AS day_number,
       count(*) AS devices, 100.0::DOUBLE * count(*) / any_value(n) AS pct
FROM days JOIN cohorts USING (mid) JOIN sizes USING (cohort) GROUP BY cohort, day
"""


def device_sessions(spark: SparkSession, data_dir: str, gap_ms: int = A.VISIT_GAP_MS) -> DataFrame:
    """Visits per device from starts and actions: how long people stay, what they do, where they enter and leave."""
    return A.device_visits(starts(spark, data_dir), actions(spark, data_dir), gap_ms)


DEVICE_SESSIONS_SQL = f"""
WITH {VALID_STARTS_SQL}, {VALID_ACTIONS_SQL},
events AS (
  SELECT mid, uid, ts, seq, NULL AS pgid, NULL AS npgid, true AS is_start FROM starts
  UNION ALL SELECT mid, uid, ts, seq, pgid, npgid, false FROM actions
),
marked AS (
  SELECT *, CASE WHEN CAST(ts AS HUGEINT) - lag(ts) OVER (PARTITION BY mid ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS opens FROM events
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY mid ORDER BY ts) AS visit FROM marked)
SELECT mid, min(ts) AS session_start, max(ts) AS session_end, count(*) FILTER (is_start) AS starts,
       count(*) FILTER (NOT is_start) AS actions, count(DISTINCT uid) AS accounts,
       (min({{'ts': ts, 'seq': seq, 'page': pgid}}) FILTER (NOT is_start)).page AS entry_page,
       (max({{'ts': ts, 'seq': seq, 'page': npgid}}) FILTER (NOT is_start)).page AS exit_page
FROM numbered GROUP BY mid, visit
"""
