"""Table writers that are safe to rerun.

Every write replaces whole partitions (dynamic partition overwrite) with content that depends
only on the input and on partitions written by earlier batches, so rerunning a batch after a
failure, or rerunning a job, leaves the same table. Tables are Parquet folders partitioned by a
date column; readers prune by that column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.timefields import day_text
from shoppulse.operators.activity import DAU_COLUMNS, first_per_key
from shoppulse.operators.orders import ORDER_TABLE_COLUMNS
from shoppulse.sinks.day_tables import Replaced, path_exists, read_days, write_days


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``; other partitions are untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def replace_partitions(df: DataFrame, path: str, partition_col: str, kind: str, stale: Column | None = None) -> None:
    """Replace the partitions of ``df`` and empty the stored ones that it has no rows for.

    ``stale`` restricts which stored partitions are emptied. The partition column holds calendar days, or
    other safe folder names.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        return overwrite_partitions(df, path, [partition_col])
    stored = read_stored(spark, path, kind)
    stored = {r[0] for r in (stored if stale is None else stored.where(stale)).select(partition_col).distinct().collect()}
    df = df.persist()
    try:
        emptied = stored - {r[0] for r in df.select(partition_col).distinct().collect()}
        overwrite_partitions(df, path, [partition_col])
        # A dynamic overwrite leaves partitions without new rows alone.
        nothing = spark.createDataFrame([], df.drop(partition_col).schema)
        for name in sorted(emptied):
            nothing.write.mode("overwrite").parquet(f"{path}/{partition_col}={name}")
    finally:
        df.unpersist()


def day_key(date: Column) -> Column:
    """A safe folder name for a date that is free text: the date itself, or ``other``."""
    return F.when(date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), date).otherwise("other")


# Declared schemas of the stored tables, partition columns included, so that reading a table
# back never infers a type from folder names (a date-like or numeric text stays text).
_ORDER_TEXT = ("id string, province_id string, consignee string, order_comment string, consignee_tel string, "
               "order_status string, payment_way string, user_id string, img_url string, "
               "total_amount decimal(16,2), expire_time string, delivery_address string, create_time string, "
               "operate_time string, tracking_no string, parent_order_id string, out_trade_no string, "
               "trade_body string")
_ALERT_FIELDS = ("mid string, window_start bigint, window_end bigint, uids array<string>, "
                 "item_ids array<string>, events array<string>")
STORED_SCHEMAS = {
    "dau": ("mid string, uid string, appid string, area string, os string, ch string, type string, "
            "vs string, log_hour string, ts bigint, log_date string"),
    "dau_stream": ("mid string, uid string, appid string, area string, os string, ch string, type string, "
                   "vs string, log_date string, log_hour string, ts bigint, arrival bigint, seq bigint, batch_id bigint, "
                   "day_key string"),
    "seen": "mid string, log_date string",
    "orders": f"{_ORDER_TEXT}, create_date string, create_hour string, seq bigint, pos int, day_key string",
    "alerts": f"{_ALERT_FIELDS}, alert_date string",
    "alerts_stream": f"{_ALERT_FIELDS}, batch_id bigint",
    "preview": "window_end bigint, rank int, mid string, n_accounts int, batch_id bigint",
    "late": "seq bigint, mid string, ts bigint, window_start bigint, watermark bigint, batch_id bigint",
    "progress": "max_ts bigint, batch_id bigint",
    "rejects": "seq bigint, reason string, value string, batch_id bigint",
    "order_rejects": "seq bigint, pos int, reason string, value string, batch_id bigint",
    "live_dau": "dau bigint, log_date string",
    "topics": "post_id bigint, value string, topic string",
    "archive": "value string, log_date string",
    "sale_detail": ("order_detail_id string, order_id string, user_id string, sku_id string, user_gender string, "
                    "user_age int, user_level int, sku_price decimal(16,2), sku_name string, sku_tm_id string, "
                    "sku_num bigint, dt string, day_key string"),
    "sale_answers": "dt string, answer string, day_key string",
    "first_seen": "mid string, log_hour string, log_date string",
    "reports": "metric string, hour string, today double, yesterday double, total double, report_date string",
}


def read_stored(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A stored table read with its declared schema."""
    reader = spark.read.schema(STORED_SCHEMAS[kind])
    return reader.text(path) if kind == "archive" else reader.parquet(path)


# --- DAU table and seen set -------------------------------------------------------------------

DAU_SCHEMA = ("mid string, uid string, appid string, area string, os string, ch string, type string, "
              "vs string, log_date string, log_hour string, ts bigint")


def write_dau(dau: DataFrame, path: str, whole: bool = False) -> None:
    """Store DAU rows partitioned by log_date; rewriting the same rows changes nothing.

    Stored dates without new rows stay, or are emptied if ``dau`` is the ``whole`` table.
    """
    rows = dau.select(*DAU_COLUMNS)
    if whole:
        replace_partitions(rows, path, "log_date", "dau")
    else:
        overwrite_partitions(rows, path, ["log_date"])


def read_dau(spark: SparkSession, path: str, date: str | None = None) -> DataFrame:
    """The DAU table (11 columns); with ``date``, only that partition is read."""
    t = read_stored(spark, path, "dau")
    if date is not None:
        t = t.where(F.col("log_date") == date)
    return t.select(*DAU_COLUMNS)


def append_seen(spark: SparkSession, starts: DataFrame, path: str) -> None:
    """Add (log_date, mid) pairs not yet in the seen set; appending the same starts adds nothing.

    Of the stored days, only those of ``starts`` are read.
    """
    keys = starts.select("log_date", "mid").distinct().persist()
    try:
        new = keys
        if path_exists(spark, path):
            # A start whose time is outside the calendar has no day; such starts share one folder.
            days = [r[0] for r in keys.where("log_date is not null").select("log_date").distinct().collect()]
            stored = read_stored(spark, path, "seen").where(F.col("log_date").isin(days) | F.col("log_date").isNull())
            same = (keys["mid"] == stored["mid"]) & keys["log_date"].eqNullSafe(stored["log_date"])
            new = keys.join(stored, same, "left_anti")
        new.write.mode("append").partitionBy("log_date").parquet(path)
    finally:
        keys.unpersist()


def replace_days(dau: DataFrame, starts: DataFrame, root: str, first: str, last: str) -> None:
    """Rebuild the DAU table and the seen set for all dates from ``first`` to ``last``.

    A date in the range without starts ends up empty; other dates stay as stored.
    """
    days = F.col("log_date").between(first, last)
    replace_partitions(dau.select(*DAU_COLUMNS), f"{root}/dau", "log_date", "dau", days)
    replace_partitions(starts.select("log_date", "mid").distinct(), f"{root}/seen", "log_date", "seen", days)


def read_seen(spark: SparkSession, path: str, date: str) -> DataFrame:
    """One day's seen devices (partition pruned)."""
    return read_stored(spark, path, "seen").where(F.col("log_date") == date).select("mid")


def write_first_seen(first: DataFrame, path: str) -> None:
    """Make ``first`` (mid with the date and hour of its first start) the whole first-start table."""
    replace_partitions(first.select("mid", "log_hour", "log_date"), path, "log_date", "first_seen")


def read_first_seen(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, "first_seen")


def write_reports(reports: DataFrame, path: str, dates: list[str] | None = None) -> None:
    """Replace the stored reports of ``dates`` (default: of every date)."""
    stale = None if dates is None else F.col("report_date").isin(dates)
    replace_partitions(reports, path, "report_date", "reports", stale)


def read_reports(spark: SparkSession, path: str, dates: list[str] | None = None) -> DataFrame:
    t = read_stored(spark, path, "reports")
    t = t if dates is None else t.where(F.col("report_date").isin(dates))
    return t.select("report_date", "metric", "hour", "today", "yesterday", "total")


# --- Order table ------------------------------------------------------------------------------

ORDER_VERSION_COLUMNS = ORDER_TABLE_COLUMNS + ["seq", "pos"]
# A batch of so many orders is looked up by its very ids, a larger one by their range.
LOOKUP_IDS = 10_000


def _store_orders(rows: DataFrame, path: str, days: list[str] | None = None, replaced: Replaced | None = None) -> None:
    """Replace ``days`` of the order table, with Bloom filters by which a reader of few ids skips files."""
    write_days(rows, path, STORED_SCHEMAS["orders"], days, replaced, {"parquet.bloom.filter.enabled#id": "true"})


def stored_ids(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """``id`` and ``day_key`` of the stored orders that may be among ``ids`` (one row per id).

    The filter reaches the Parquet reader, which opens only row groups that can hold one of the ids.
    """
    few = [r[0] for r in ids.select("id").limit(LOOKUP_IDS + 1).collect()]
    if len(few) <= LOOKUP_IDS:
        wanted = F.col("id").isin(few)
    else:
        wanted = F.col("id").between(*ids.agg(F.min("id"), F.max("id")).first())
    return read_days(spark, path, STORED_SCHEMAS["orders"]).where(wanted).select("id", "day_key")


def upsert_orders(spark: SparkSession, orders: DataFrame, path: str, replaced: Replaced | None = None) -> None:
    """Merge order versions into the order table: one row per id, the highest (seq, pos) wins.

    Rewrites only the days the batch touches: those of its rows and those where its ids are stored
    now. ``create_date`` is free text, so orders whose date is none share one folder.
    """
    newest = [F.col("seq").desc(), F.col("pos").desc()]
    batch = first_per_key(orders.select(*ORDER_VERSION_COLUMNS), ["id"], newest).withColumn(
        "day_key", day_key(F.col("create_date"))).persist()
    try:
        if batch.isEmpty():
            return
        moved_from = stored_ids(spark, path, batch).join(batch.select("id"), "id", "left_semi").select("day_key")
        days = [r["day_key"] for r in batch.select("day_key").union(moved_from).distinct().collect()]
        merged = read_days(spark, path, STORED_SCHEMAS["orders"], days).unionByName(batch)
        _store_orders(first_per_key(merged, ["id"], newest), path, days, replaced)
    finally:
        batch.unpersist()


def write_orders(orders: DataFrame, path: str) -> None:
    """Make ``orders`` (one row per id, with versions) the whole content of the order table."""
    _store_orders(orders.select(*ORDER_VERSION_COLUMNS, day_key(F.col("create_date")).alias("day_key")), path)


def merge_order_files(spark: SparkSession, path: str, days: list[str] | None = None) -> None:
    """Write the orders of ``days`` (default: of all) anew in few files."""
    _store_orders(read_days(spark, path, STORED_SCHEMAS["orders"], days), path, days)


def read_orders(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """The order table; with ``days``, only those days are read."""
    return read_days(spark, path, STORED_SCHEMAS["orders"], days).select(*ORDER_TABLE_COLUMNS)


def write_sale_detail(detail: DataFrame, path: str) -> None:
    replace_partitions(detail.withColumn("day_key", day_key(F.col("dt"))), path, "day_key", "sale_detail")


def read_sale_detail(spark: SparkSession, path: str, columns: list[str], date: str | None = None) -> DataFrame:
    """The sale detail table; with ``date``, only the partition that holds it is read."""
    t = read_stored(spark, path, "sale_detail")
    if date is not None:
        t = t.where((F.col("day_key") == day_key(F.lit(date))) & (F.col("dt") == date))
    return t.select(*columns)


def write_sale_answers(report: DataFrame, path: str, date: str | None = None) -> None:
    """Store each date's search answer as one JSON object with total, stat and detail.

    The answers of an earlier search go, on ``date`` only if it is given, even where this one has no hits.
    """
    answer = F.to_json(F.struct("total", "stat", "detail"), {"ignoreNullFields": "false"})
    stale = None if date is None else F.col("day_key") == day_key(F.lit(date))
    replace_partitions(report.select("dt", answer.alias("answer"), day_key(F.col("dt")).alias("day_key")),
                       path, "day_key", "sale_answers", stale)


def read_sale_answers(spark: SparkSession, path: str) -> DataFrame:
    """The stored answers: dt and the JSON text to serve for it."""
    return read_stored(spark, path, "sale_answers").select("dt", "answer")


# --- Alerts, archive, topics ------------------------------------------------------------------

def write_alerts(alerts: DataFrame, path: str) -> None:
    """Make ``alerts`` the whole alert table, partitioned by alert_date, the UTC date of window_end."""
    dated = alerts.withColumn("alert_date", day_text(F.col("window_end")))
    replace_partitions(dated, path, "alert_date", "alerts")


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, "alerts").select("alert_date", "mid", "window_start", "window_end", "uids", "item_ids", "events")


def archive_lines(accepted: DataFrame) -> DataFrame:
    """Stamped logs as JSON lines that hold the post's id and its log, with the receive date."""
    line = F.concat(F.lit('{"post_id":'), "post_id", F.lit(',"log":'), "value", F.lit("}"))
    return accepted.select("log_date", line.alias("value"))


def archive_logs(accepted: DataFrame, path: str) -> None:
    """Store the archive lines, one folder per receive date."""
    overwrite_partitions(archive_lines(accepted), path, ["log_date"], fmt="text")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    t = read_stored(spark, path, "archive")
    line = "^\\{\"post_id\":(-?[0-9]+),\"log\":(.*)\\}$"
    return t.select("log_date", F.regexp_extract("value", line, 1).cast("bigint").alias("post_id"),
                    F.regexp_extract("value", line, 2).alias("value"))


def publish_topics(accepted: DataFrame, path: str) -> None:
    """Routed logs stored per topic; rerunning replaces the topic folders it wrote."""
    overwrite_partitions(accepted.select("topic", "post_id", "value"), path, ["topic"])


def publish_kafka(accepted: DataFrame, servers: str) -> None:
    """Send routed logs to Kafka, one record per log to the topic named in its ``topic`` column.

    Needs the Kafka connector on the classpath. Kafka writes are at-least-once: a rerun may
    repeat records, which the readers' dedup by position absorbs.
    """
    (accepted.select(F.col("topic"), F.col("post_id").cast("string").alias("key"), F.col("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).save())


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, "topics").select("topic", "post_id", "value")
