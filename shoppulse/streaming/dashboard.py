"""Live dashboard refresh: every few seconds, today's tiles and hourly series from the report cells
while the streams that keep them run.

Each refresh reads the cells of the report date and the day before; its three payload rows are
handed to a publish callback, for example a web cache or a message topic.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoppulse.functions.timefields import day_before, parse_day
from shoppulse.operators.reports import dashboard_payloads
from shoppulse.sinks.tables import path_exists
from shoppulse.streaming.report_cells import read_cells

REFRESH_SECONDS = 5.0


def refresh(spark: SparkSession, root: str, date: str | None = None) -> DataFrame | None:
    """Payload rows (kind, payload) for ``date`` (default: the latest day with a device)."""
    if not path_exists(spark, f"{root}/cells"):
        return None
    if date is None:
        date = read_cells(spark, root).where("metric = 'dau'").agg({"day": "max"}).first()[0]
        if date is None:
            return None
    parse_day(date)
    return dashboard_payloads(read_cells(spark, root, [date, day_before(date)]), date, day_before(date))


def serve(spark: SparkSession, root: str, queries, every_s: float = REFRESH_SECONDS,
          date: str | None = None, publish: Callable[[list], None] | None = None) -> list:
    """Refresh every ``every_s`` seconds while any query runs, then once more; returns the last rows."""
    last: list = []
    while True:
        running = any(q.isActive for q in queries)
        frame = refresh(spark, root, date)
        if frame is not None:
            last = frame.collect()
            if publish:
                publish(last)
        if not running:
            return last
        time.sleep(every_s)
