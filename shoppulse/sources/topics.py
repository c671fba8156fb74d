"""The startup and event topics read together as one stream of string messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.sources.tables import read_stream_table

TOPIC_COLUMNS = ["topic", "seq", "kafka_partition", "kafka_ts", "value"]


def tag(msgs: DataFrame, topic: str) -> DataFrame:
    return msgs.select(F.lit(topic).alias("topic"), "seq", "kafka_partition", "kafka_ts", "value")


def both_topics(startup: DataFrame, event: DataFrame) -> DataFrame:
    """One row per message of either topic, re-deliveries included, value unchanged."""
    return tag(startup, "startup").unionByName(tag(event, "event"))


def stream_both(spark, startup_path: str, event_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both topics as one stream of (topic, seq, kafka_partition, kafka_ts, value).

    Each topic is a folder of Parquet files read with the declared topic schema; the query
    checkpoint records which files each source has committed, so a restart resumes after them.
    """
    startup = read_stream_table(spark, startup_path, "startup_msgs", max_files_per_trigger=max_files_per_trigger)
    event = read_stream_table(spark, event_path, "event_msgs", max_files_per_trigger=max_files_per_trigger)
    return both_topics(startup, event)


def read_kafka(spark, servers: str, topics: list[str], starting: str = "earliest") -> DataFrame:
    """Topics from a Kafka cluster, in the same columns (needs the Kafka connector on the classpath)."""
    stream = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", starting).load())
    return kafka_messages(stream, topics)


# Bits of a position that hold the topic's place in the list and the partition, below the offset.
TOPIC_BITS, PARTITION_BITS = 6, 14


def kafka_messages(records: DataFrame, topics: list[str]) -> DataFrame:
    """Records of the Kafka connector in the topic columns.

    An offset repeats in every partition and topic, so ``seq`` joins all three: it is unique over
    the given topics and grows with the offset. Offsets below 2**43, 64 topics and 16,384
    partitions fit.
    """
    if len(topics) > 1 << TOPIC_BITS:
        raise ValueError(f"at most {1 << TOPIC_BITS} topics can be read together")
    place = F.array_position(F.array(*map(F.lit, topics)), F.col("topic")) - 1
    seq = F.shiftleft((F.shiftleft(F.col("offset"), TOPIC_BITS) + place), PARTITION_BITS) + F.col("partition")
    return records.select("topic", seq.alias("seq"), F.col("partition").alias("kafka_partition"),
                          F.col("timestamp").alias("kafka_ts"), F.col("value").cast("string").alias("value"))
