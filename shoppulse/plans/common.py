"""Shared inputs of the plans: parsed topics, the order table, and default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.timefields import day_before, parse_day
from shoppulse.operators import parse
from shoppulse.sources import read_table


def starts(spark: SparkSession, data_dir: str, tz: str = "UTC", dedup: bool = True,
           with_arrival: bool = False) -> DataFrame:
    return parse.parse_starts(read_table(spark, data_dir, "startup_msgs"), tz, dedup, with_arrival)


def actions(spark: SparkSession, data_dir: str, tz: str = "UTC", dedup: bool = True,
            with_arrival: bool = False) -> DataFrame:
    return parse.parse_actions(read_table(spark, data_dir, "event_msgs"), tz, dedup, with_arrival)


def latest_value(df: DataFrame, col: str) -> str | None:
    """The largest value of a column: one scalar brought back by a global aggregation."""
    return df.agg(F.max(col).alias("m")).first()["m"]


def resolve_day(date: str | None, df: DataFrame, col: str) -> tuple[str, str]:
    """(report date, day before). Without a date, the latest date present in ``col``."""
    if date is None:
        date = latest_value(df, col)
        if date is None:
            raise ValueError("no date given and the input holds no dated rows")
    parse_day(date)
    return date, day_before(date)


# DuckDB statements shared by the checks: the valid starts and actions of the topic tables.
# A message is valid when its value is a JSON object with a string mid and an integer ts;
# copies under one seq count once.
VALID_STARTS_SQL = """
starts AS (
  SELECT seq,
         j->>'$.mid' AS mid, j->>'$.uid' AS uid, j->>'$.appid' AS appid, j->>'$.area' AS area,
         j->>'$.os' AS os, j->>'$.ch' AS ch, j->>'$.type' AS type, j->>'$.vs' AS vs,
         CAST(j->>'$.ts' AS BIGINT) AS ts,
         strftime(make_timestamp(CAST(j->>'$.ts' AS BIGINT) * 1000), '%Y-%m-%d') AS log_date,
         strftime(make_timestamp(CAST(j->>'$.ts' AS BIGINT) * 1000), '%H') AS log_hour,
         kafka_ms
  FROM (
    SELECT seq, kafka_ms, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
    FROM (SELECT DISTINCT seq, epoch_ms(kafka_ts) AS kafka_ms, value FROM startup_msgs)
  )
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.mid') = 'VARCHAR'
    AND json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT')
)"""

VALID_ACTIONS_SQL = """
actions AS (
  SELECT seq,
         j->>'$.mid' AS mid, j->>'$.uid' AS uid, j->>'$.appid' AS appid, j->>'$.area' AS area,
         j->>'$.os' AS os, j->>'$.ch' AS ch, j->>'$.type' AS type, j->>'$.evid' AS evid,
         j->>'$.pgid' AS pgid, j->>'$.npgid' AS npgid, j->>'$.itemid' AS itemid,
         CAST(j->>'$.ts' AS BIGINT) AS ts,
         strftime(make_timestamp(CAST(j->>'$.ts' AS BIGINT) * 1000), '%Y-%m-%d') AS log_date,
         strftime(make_timestamp(CAST(j->>'$.ts' AS BIGINT) * 1000), '%H') AS log_hour,
         kafka_ms
  FROM (
    SELECT seq, kafka_ms, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
    FROM (SELECT DISTINCT seq, epoch_ms(kafka_ts) AS kafka_ms, value FROM event_msgs)
  )
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.mid') = 'VARCHAR'
    AND json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT')
)"""

DAU_ROWS_SQL = """
dau AS (
  SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts
  FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) AS rn FROM starts)
  WHERE rn = 1
)"""

HOURS_SQL = "hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))"
