"""Dashboard reports: the day's tiles, hourly series against the day before, hour maps, JSON
payloads and day-over-day change.

Every report is computed from the fact tables with aggregations whose output is bounded by
days x 24 hours, so the report steps never gather fact rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.operators import activity as A
from shoppulse.operators import orders as O
from shoppulse.operators.activity import compare_days

# Dashboard tile ids and their display names, in display order (DAU, new devices, revenue).
TILES = [
    (1, "dau", "新增日活"),
    (2, "new_mid", "新增设备"),
    (3, "order_amount", "新增交易额"),
]
# Metrics that have an hourly series.
HOURLY_METRICS = ("dau", "order_amount")


def check_metrics(metrics) -> list[str]:
    unknown = [m for m in metrics if m not in HOURLY_METRICS]
    if unknown:
        raise ValueError(f"unknown metric id(s): {unknown}; known: {list(HOURLY_METRICS)}")
    return list(metrics)


def report_cells(starts: DataFrame, orders: DataFrame) -> DataFrame:
    """The figures that all dashboard reports are made of: one row per ``metric``, ``day`` and ``hour``.

    ``value`` is the number of devices whose first start of the day (dau) or ever (new_mid) falls in the
    hour, or the revenue of the orders created in it, null if none of them has an amount. Hours without
    device or order have no row. Both inputs are read once.
    """
    ever = F.min("ts").over(Window.partitionBy("mid"))
    devices = A.dau_rows(starts).select("log_date", "log_hour", (F.col("ts") == ever).cast("int").alias("new")).groupBy(
        "log_date", "log_hour").agg(F.count("*").alias("dau"), F.sum("new").alias("new_mid"))
    per_metric = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("dau", "new_mid")]))
    devices = devices.select(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"), per_metric).where("value > 0")
    revenue = O.gmv_hourly(orders).select(F.lit("order_amount").alias("metric"), F.col("create_date").alias("day"),
                                          F.col("create_hour").alias("hour"), F.col("amount").cast("double").alias("value"))
    return devices.select("metric", "day", "hour", "value").unionByName(revenue)


def tiles(cells: DataFrame, date: str) -> DataFrame:
    """Three rows (pos, id, name, value) from the cells of a date."""
    # Added up as decimals, amounts give the same total in any order.
    value = F.col("value").cast("decimal(28,2)")
    sums = cells.where(F.col("day") == date).agg(
        *[F.sum(F.when(F.col("metric") == tile, value)).cast("double").alias(tile) for _, tile, _ in TILES])
    # No device is 0; revenue without any amount is unknown.
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(pos).alias("pos"), F.lit(tile).alias("id"), F.lit(name).alias("name"),
                 (F.col(tile) if tile == "order_amount" else F.coalesce(tile, F.lit(0.0))).alias("value"))
        for pos, tile, name in TILES])))


def hourly_series(cells: DataFrame, date: str, yesterday: str, metrics=HOURLY_METRICS) -> DataFrame:
    """24 rows (metric, hour, today, yesterday) as doubles for each metric, every hour present."""
    return reduce(DataFrame.unionByName, [
        compare_days(cells.where(F.col("metric") == metric), "day", "hour", F.col("value"), date, yesterday)
        .select(F.lit(metric).alias("metric"), "hour", F.col("today").cast("double"), F.col("yesterday").cast("double"))
        for metric in check_metrics(metrics)])


def hour_map(hourly: DataFrame, metric: str, date_col: str, hour_col: str, value_col: str) -> DataFrame:
    """Per date: a map from hour text to value (double) holding only hours with a value."""
    kept = hourly.where(F.col(value_col).isNotNull())
    entries = F.array_sort(F.collect_list(F.struct(F.col(hour_col), F.col(value_col).cast("double"))))
    return kept.groupBy(date_col).agg(F.map_from_entries(entries).alias("hours")).select(
        F.lit(metric).alias("metric"), F.col(date_col).alias("log_date"), "hours")


def _empty_hours() -> Column:
    return F.create_map().cast("map<string,double>")


def day_pair_json(maps: DataFrame, kind: str, date: str, yesterday: str) -> DataFrame:
    """One row (kind, payload): ``{"today": {...}, "yesterday": {...}}``, a missing day empty."""
    two = maps.where(F.col("log_date").isin(date, yesterday))
    agg = two.agg(
        F.first(F.when(F.col("log_date") == date, F.col("hours")), ignorenulls=True).alias("today"),
        F.first(F.when(F.col("log_date") == yesterday, F.col("hours")), ignorenulls=True).alias("yesterday"),
    )
    payload = F.to_json(F.struct(F.coalesce("today", _empty_hours()).alias("today"),
                                 F.coalesce("yesterday", _empty_hours()).alias("yesterday")))
    return agg.select(F.lit(kind).alias("kind"), payload.alias("payload"))


def tiles_json(tile_rows: DataFrame) -> DataFrame:
    """One row (kind 'total', payload): the tiles as a JSON array in pos order."""
    ordered = F.array_sort(F.collect_list(F.struct("pos", "id", "name", "value")))
    arr = F.transform(ordered, lambda t: F.struct(t["id"].alias("id"), t["name"].alias("name"),
                                                  t["value"].alias("value")))
    return tile_rows.agg(F.to_json(arr, {"ignoreNullFields": "false"}).alias("payload")).select(
        F.lit("total").alias("kind"), "payload")


def day_over_day(daily: DataFrame) -> DataFrame:
    """Per metric and date: value, the value of the calendar day before, and the change in percent.

    ``daily`` has (metric, log_date, value) with one row per metric and date.
    """
    day = F.try_to_date(F.col("log_date"))
    # An odd text such as 2024-3-4 reads as a date too, but only the usual form is a day's own.
    before = daily.where(F.date_format(day, "yyyy-MM-dd") == F.col("log_date")).select(
        "metric", F.date_format(F.date_add(day, 1), "yyyy-MM-dd").alias("log_date"),
        F.col("value").cast("double").alias("previous"))
    out = daily.join(before, ["metric", "log_date"], "left").select(
        "metric", "log_date", F.col("value").cast("double").alias("value"), "previous")
    pct = F.when(F.col("previous").isNotNull() & (F.col("previous") != 0),
                 F.lit(100.0) * (F.col("value") - F.col("previous")) / F.col("previous"))
    return out.withColumn("pct", pct)


def dashboard_payloads(cells: DataFrame, date: str, yesterday: str) -> DataFrame:
    """The dashboard's three payload rows (total, dau, order_amount) from the cells of two days."""
    maps = [day_pair_json(hour_map(cells.where(F.col("metric") == metric), metric, "day", "hour", "value"), metric, date, yesterday)
            for metric in HOURLY_METRICS]
    return reduce(DataFrame.unionByName, maps, tiles_json(tiles(cells, date)))


def daily_reports(dau: DataFrame, first_seen: DataFrame, orders: DataFrame, dates: list[str] | None = None) -> DataFrame:
    """Tiles and hourly series of every calendar date in the DAU or order rows (or of ``dates`` only).

    One row per report_date, metric and hour: the hour's value, the same hour of the calendar day
    before, and the day's total. The facts are aggregated first; what is joined afterwards has at
    most 24 rows per metric and date.
    """
    hourly = (A.dau_hourly(dau).select(F.lit("dau").alias("metric"), F.col("log_date").alias("day"),
                                       F.col("log_hour").alias("hour"), F.col("dau").cast("double").alias("value"))
              .unionByName(first_seen.groupBy("log_date", "log_hour").agg(F.count("*").cast("double").alias("value"))
                           .select(F.lit("new_mid").alias("metric"), F.col("log_date").alias("day"),
                                   F.col("log_hour").alias("hour"), "value"))
              .unionByName(O.gmv_hourly(orders).select(F.lit("order_amount").alias("metric"), F.col("create_date").alias("day"),
                                                       F.col("create_hour").alias("hour"), F.col("amount").alias("value"))))
    calendar = F.date_format(F.try_to_date("day"), "yyyy-MM-dd") == F.col("day")
    hourly = hourly.where(calendar)
    totals = (O.gmv_total(orders).select(F.lit("order_amount").alias("metric"), F.col("create_date").alias("day"),
                                         F.col("amount").alias("total"))
              .unionByName(hourly.where("metric <> 'order_amount'").groupBy("metric", "day").agg(F.sum("value").alias("total"))))

    days = hourly.where("metric <> 'new_mid'").select("day").distinct()
    days = days if dates is None else days.where(F.col("day").isin(dates))
    metrics = F.explode(F.array(*[F.lit(tile_id) for _, tile_id, _ in TILES]))
    cells = (days.select("day", metrics.alias("metric"))
             .select("day", "metric", F.explode(F.array(*[F.lit(h) for h in A.HOURS])).alias("hour")))
    before = hourly.select("metric", F.date_format(F.date_add(F.try_to_date("day"), 1), "yyyy-MM-dd").alias("day"), "hour",
                           F.col("value").alias("yesterday"))
    filled = (cells.join(hourly.withColumnRenamed("value", "today"), ["metric", "day", "hour"], "left")
              .join(before, ["metric", "day", "hour"], "left").join(totals, ["metric", "day"], "left"))
    total = F.when(F.col("metric") == "order_amount", F.col("total")).otherwise(F.coalesce("total", F.lit(0.0)))
    return filled.select(F.col("day").alias("report_date"), "metric", "hour",
                         F.coalesce("today", F.lit(0.0)).alias("today"),
                         F.coalesce("yesterday", F.lit(0.0)).alias("yesterday"), total.alias("total"))
