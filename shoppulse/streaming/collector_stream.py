"""Streaming log collector: validate raw posts, quarantine bad ones, stamp the receive time,
archive accepted logs as JSON lines per receive date, and publish each to its topic.

Every output is partitioned by the micro-batch id (under the date or topic folder), so a
replayed batch rewrites exactly its own files and a restart from the checkpoint neither loses
nor repeats posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import collector as CO
from shoppulse.sinks.tables import archive_lines, overwrite_partitions
from shoppulse.sinks.tables import read_archive as read_archive_lines
from shoppulse.streaming.runner import drain, start


def process_batch(posts: DataFrame, batch_id: int, root: str) -> None:
    posts = posts.persist()
    try:
        bid = F.lit(batch_id).alias("batch_id")
        overwrite_partitions(CO.rejected_posts(posts).select("post_id", "reason", "body", bid),
                             f"{root}/rejected_posts", ["batch_id"])
        accepted = CO.accepted_logs(posts).persist()
        overwrite_partitions(archive_lines(accepted).select("*", bid), f"{root}/archive", ["log_date", "batch_id"],
                             fmt="text")
        overwrite_partitions(accepted.select("*", bid), f"{root}/topics", ["topic", "batch_id"])
        accepted.unpersist()
    finally:
        posts.unpersist()


def start_collector(posts: DataFrame, root: str, trigger: dict | None = None):
    return start(posts, lambda df, bid: process_batch(df, bid, root), f"{root}/checkpoint",
                 trigger or {"processingTime": "5 seconds"})


def run_until_done(posts: DataFrame, root: str) -> None:
    drain(start_collector(posts, root, {"availableNow": True}))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return read_archive_lines(spark, f"{root}/archive")


def read_topics(spark: SparkSession, root: str) -> DataFrame:
    """Every published log: post_id, topic, ts, log_date and value."""
    schema = "post_id bigint, ts bigint, log_date string, value string, topic string, batch_id bigint"
    return spark.read.schema(schema).parquet(f"{root}/topics").select("post_id", "topic", "ts", "log_date", "value")


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    t = spark.read.schema("post_id bigint, reason string, body string, batch_id bigint").parquet(f"{root}/rejected_posts")
    return t.select("post_id", "reason", "body")
