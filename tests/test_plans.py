"""Physical-plan checks: no Python evaluation, pruned scans, partition filters, partial limits."""

import importlib

import pytest

from shoppulse.operators import activity as A
from shoppulse.plans.common import starts
from shoppulse.sinks import tables as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PURE_JOBS = [
    ("activity", "dau_first_start"), ("activity", "dau_hours_compare"), ("activity", "dedup_counts"),
    ("activity", "new_users"), ("orders", "gmv_hourly"), ("orders", "cdc_row_json"),
    ("orders", "sales_by_province"), ("reports", "report_json"), ("reports", "day_over_day"),
    ("sales", "sale_search"), ("sales", "sale_user_sku_daily"), ("alerts", "alert_filter"),
    ("alerts", "coupon_alert_stream"), ("alerts", "alert_device_summary"), ("ingest", "log_stamp"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job", PURE_JOBS, ids=[j for _, j in PURE_JOBS])
def test_no_python_in_plan(spark, small_dir, module, job):
    plan = _plan(getattr(importlib.import_module(f"shoppulse.plans.{module}"), job)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_raw_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(A.dau_rows(starts(spark, small_dir, dedup=False)))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<seq:bigint,value:string>" in scan or "ReadSchema: struct<seq:bigint,kafka_ts:timestamp,value:string>" in scan, scan


def test_first_start_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(A.dau_rows(starts(spark, small_dir, dedup=False)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_one_day_read_prunes_partitions(spark, small_dir, tmp_path):
    path = str(tmp_path / "dau")
    T.write_dau(A.dau_rows(starts(spark, small_dir, dedup=False)), path)
    plan = _plan(T.read_dau(spark, path, "2024-03-05"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(log_date" in scan and "2024-03-05" in scan, scan


def test_alert_windows_read_the_topic_once(spark, small_dir):
    from shoppulse.plans import alerts
    for job in (alerts.alert_filter, alerts.coupon_alert_strict, alerts.events_until_click):
        assert _plan(job(spark, small_dir)).count("FileScan parquet") == 1
