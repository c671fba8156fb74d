"""Both topics taken in as one stream.

Each micro-batch stores its messages unchanged under its own batch id. The positions read so far
are in the query's checkpoint, so a restart goes on after the last committed message, and a
replayed batch rewrites only its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.sinks.tables import overwrite_partitions
from shoppulse.sources.topics import TOPIC_COLUMNS
from shoppulse.streaming.runner import drain, start

STORED_SCHEMA = ("topic string, seq bigint, kafka_partition int, kafka_ts timestamp, value string, "
                 "batch_id bigint")


def process_batch(msgs: DataFrame, batch_id: int, root: str) -> None:
    overwrite_partitions(msgs.withColumn("batch_id", F.lit(batch_id)), f"{root}/messages", ["batch_id"])


def start_topics(msgs: DataFrame, root: str, trigger: dict | None = None):
    return start(msgs, lambda df, bid: process_batch(df, bid, root), f"{root}/checkpoint",
                 trigger or {"processingTime": "5 seconds"})


def run_until_done(msgs: DataFrame, root: str) -> None:
    drain(start_topics(msgs, root, {"availableNow": True}))


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(f"{root}/messages").select(*TOPIC_COLUMNS)
