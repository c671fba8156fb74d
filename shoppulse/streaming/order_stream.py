"""Streaming order capture and order cleaning.

The capture query publishes each inserted order row of the change feed to the order topic as
one JSON object. The order query runs beside it on the same feed: each micro-batch of change
entries is filtered to order inserts and flattened; orders without an id or a usable
create_time go to a rejects table; the rest are masked, dated and upserted
into the order table by id (the highest (seq, pos) wins). The table replaces whole days at once, so
replays and restarts from the checkpoint change nothing, and readers always see complete days.
Live revenue is kept by ``report_cells``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import changefeed as CF
from shoppulse.operators import orders as O
from shoppulse.sinks.day_tables import Replaced
from shoppulse.sinks.tables import merge_order_files, overwrite_partitions, read_orders, read_stored, upsert_orders
from shoppulse.streaming.runner import drain, start


def process_batch(batch: DataFrame, batch_id: int, root: str, replaced: Replaced | None = None) -> None:
    spark = batch.sparkSession
    msgs = CF.order_messages(batch, dedup=False).persist()
    try:
        fields = msgs.select("seq", "pos", CF.row_json(F.col("columns")).alias("value"),
                             *[CF.column_value(F.col("columns"), f).alias(f) for f in O.ORDER_FIELDS])
        bad = (fields.withColumn("reason", O.reject_reason(fields)).where(F.col("reason").isNotNull())
               .select("seq", "pos", "reason", "value", F.lit(batch_id).alias("batch_id")))
        overwrite_partitions(bad, f"{root}/order_rejects", ["batch_id"])
        rows = O.clean_orders(O.parse_orders(fields.drop("value")))
        upsert_orders(spark, rows, f"{root}/orders", replaced)
    finally:
        msgs.unpersist()


def process_capture(batch: DataFrame, batch_id: int, root: str) -> None:
    """Publish every order message (one JSON object per inserted order row) to the order topic."""
    msgs = CF.order_messages(batch, dedup=False)
    out = msgs.select("seq", "pos", CF.row_json(F.col("columns")).alias("value"), F.lit(batch_id).alias("batch_id"))
    overwrite_partitions(out, f"{root}/order_topic", ["batch_id"])


def start_capture(entries: DataFrame, root: str, trigger: dict | None = None):
    """The change-feed capture: order inserts to the order topic, resuming after the last
    committed entry; runs beside the order job with its own checkpoint."""
    return start(entries, lambda df, bid: process_capture(df, bid, root), f"{root}/checkpoint-capture",
                 trigger or {"processingTime": "5 seconds"})


def start_order_stream(entries: DataFrame, root: str, trigger: dict | None = None):
    """Run the order job over a streaming DataFrame of change entries."""
    replaced = Replaced()
    return start(entries, lambda df, bid: process_batch(df, bid, root, replaced), f"{root}/checkpoint",
                 trigger or {"processingTime": "5 seconds"})


def run_until_done(entries: DataFrame, root: str) -> None:
    drain(start_order_stream(entries, root, {"availableNow": True}))


def merge_days(spark: SparkSession, root: str, days: list[str] | None = None) -> None:
    """Merge the stored files of ``days`` (default: of all), while the stream is stopped."""
    merge_order_files(spark, f"{root}/orders", days)


def read_order_table(spark: SparkSession, root: str) -> DataFrame:
    return read_orders(spark, f"{root}/orders")


def read_order_topic(spark: SparkSession, root: str) -> DataFrame:
    t = spark.read.schema("seq bigint, pos int, value string, batch_id bigint").parquet(f"{root}/order_topic")
    return t.select("seq", "pos", "value").dropDuplicates(["seq", "pos"])


def read_order_rejects(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, f"{root}/order_rejects", "order_rejects").select("seq", "pos", "reason", "value").dropDuplicates(["seq", "pos"])
