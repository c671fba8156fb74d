"""Streaming daily active devices.

Each micro-batch of start messages is parsed with the declared schema; bad messages go to a
rejects table. Within the batch, rows are grouped into arrival intervals (10 s of broker time by
default) and each (log_date, mid) keeps the start of its earliest interval with the smallest
(ts, seq). Keys already stored by earlier batches are dropped with an anti join against the DAU
table itself, whose keys are the seen set, so marking a device seen and storing its row are one
write. Where an arrival interval spans two batches, an earlier start in the second one is stored
too, and readers take the better row. Every batch adds its own files to the days it touches: a
replayed batch finds the same new rows as before and adds only those that aren't stored yet, so
it changes nothing. ``merge_days`` brings a day's files together.
Because arrival intervals are kept inside a batch, the result is the same however many
intervals a micro-batch spans, as long as micro-batches arrive in broker-time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.timefields import interval_start
from shoppulse.operators import parse
from shoppulse.operators.activity import DAU_COLUMNS, first_per_key
from shoppulse.sinks.day_tables import add_rows, read_days, write_days
from shoppulse.sinks.tables import STORED_SCHEMAS, day_key, overwrite_partitions, read_stored
from shoppulse.streaming.runner import drain, start

ARRIVAL_INTERVAL_MS = 10_000
# Which start of a device and day counts: of the earliest arrival interval, the earliest one.
START_ORDER = ["arrival", "ts", "seq"]


def process_batch(batch: DataFrame, batch_id: int, root: str, tz: str = "UTC",
                  interval_ms: int = ARRIVAL_INTERVAL_MS) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    first = fresh = None
    try:
        bad = parse.rejects(batch).withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(bad, f"{root}/rejects", ["batch_id"])
        rows = parse.parse_starts(batch, tz, dedup=False, with_arrival=True)
        rows = rows.withColumn("arrival", interval_start(F.col("kafka_ms"), interval_ms))
        first = first_per_key(rows, ["log_date", "mid"], START_ORDER).persist()
        table = f"{root}/dau"
        # Only the stored days this batch touches are read: one short list of dates per
        # batch, so the cost follows those days' DAU, not the history.
        days = [r[0] for r in first.select(day_key(F.col("log_date"))).distinct().collect()]
        rows_of_days = read_days(spark, table, STORED_SCHEMAS["dau_stream"], days)
        stored = rows_of_days.where(F.col("batch_id") < batch_id).select("log_date", "mid", *START_ORDER).alias("stored")

        def new(starts: DataFrame, order: list[str]) -> DataFrame:
            """Starts without a stored row of their device and day that comes before them."""
            own, other = (F.struct(*[F.col(f"{side}.{c}") for c in order]) for side in ("own", "stored"))
            same = [F.col(f"own.{c}") == F.col(f"stored.{c}") for c in ("log_date", "mid")]
            before = other < own if order == ["arrival"] else other <= own
            return starts.alias("own").join(stored, same[0] & same[1] & before, "left_anti")

        fresh = new(first, START_ORDER).persist()
        unseen = new(rows, ["arrival"])
        out = fresh.select(*DAU_COLUMNS, "arrival", "seq", F.lit(batch_id).alias("batch_id"))
        replayed = rows_of_days.where(F.col("batch_id") == batch_id).select("log_date", "mid")
        add_rows(out.join(replayed, ["log_date", "mid"], "left_anti").withColumn("day_key", day_key(F.col("log_date"))),
                 table, STORED_SCHEMAS["dau_stream"])
        # The batch's dedup counts: valid starts in, left after the seen set, new device-days.
        counts = (rows.select(F.lit("incoming").alias("metric"), "seq")
                  .unionByName(unseen.select(F.lit("after_seen").alias("metric"), "seq"))
                  .groupBy("metric").agg(F.count_distinct("seq").alias("value"))
                  .unionByName(out.agg(F.count(F.lit(1)).alias("value")).select(F.lit("after_first").alias("metric"), "value")))
        overwrite_partitions(counts.withColumn("batch_id", F.lit(batch_id)), f"{root}/batch_counts", ["batch_id"])
    finally:
        batch.unpersist()
        for kept in (first, fresh):
            if kept is not None:
                kept.unpersist()


def start_dau_stream(msgs: DataFrame, root: str, trigger: dict | None = None, tz: str = "UTC"):
    """Run the DAU job over a streaming DataFrame of start messages (topic columns)."""
    return start(msgs, lambda df, bid: process_batch(df, bid, root, tz), f"{root}/checkpoint",
                 trigger or {"processingTime": "10 seconds"})


def _best_rows(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    stored = read_days(spark, f"{root}/dau", STORED_SCHEMAS["dau_stream"], days)
    return first_per_key(stored, ["log_date", "mid"], START_ORDER)


def read_dau_table(spark: SparkSession, root: str) -> DataFrame:
    return _best_rows(spark, root).select(*DAU_COLUMNS)


def merge_days(spark: SparkSession, root: str, days: list[str] | None = None) -> None:
    """Merge the files that micro-batches left in ``days`` (default: in all), while the stream is stopped.

    Readers see a day's old files or its new ones, and the stream goes on from its checkpoint.
    """
    write_days(_best_rows(spark, root, days), f"{root}/dau", STORED_SCHEMAS["dau_stream"], days)


def read_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch: incoming, after_seen and after_first (one row per batch)."""
    t = spark.read.schema("metric string, value bigint, batch_id bigint").parquet(f"{root}/batch_counts")
    return t.groupBy("batch_id").pivot("metric", ["incoming", "after_seen", "after_first"]).agg(F.first("value"))


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, f"{root}/rejects", "rejects").select(*parse.REJECT_COLUMNS).dropDuplicates(["seq"])


def run_until_done(msgs: DataFrame, root: str, tz: str = "UTC") -> None:
    drain(start_dau_stream(msgs, root, {"availableNow": True}, tz))
