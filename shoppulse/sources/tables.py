"""Declared schemas and readers for the input tables.

Every input is read with its schema declared up front: no inference pass over the data, and a
streaming reader gets the same schema as the batch one. Each table is one Parquet file or
folder named ``<table>.parquet`` inside a data folder given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.session import job_dir

# Topic messages: a stable position, the broker partition and append time, and the JSON text.
TOPIC_SCHEMA = "seq bigint, kafka_partition int, kafka_ts timestamp, msg_key string, value string"

# Raw posts captured at the log collector.
LOG_POST_SCHEMA = "post_id bigint, received_at timestamp, client_ip string, body string"

# Change feed of the shop database: each entry holds rows as name/value column lists.
BINLOG_SCHEMA = (
    "seq bigint, log_file string, log_pos bigint, database string, table_name string, "
    "entry_type string, event_type string, executed_at timestamp, "
    "after_rows array<array<struct<name:string,value:string>>>"
)

ORDER_DETAIL_SCHEMA = (
    "id bigint, order_id bigint, sku_id bigint, sku_name string, img_url string, "
    "order_price decimal(10,2), sku_num bigint, create_time timestamp"
)

USER_INFO_SCHEMA = (
    "id bigint, login_name string, nick_name string, name string, phone_num string, email string, "
    "user_level string, birthday date, gender string, create_time timestamp, operate_time timestamp"
)

SKU_INFO_SCHEMA = (
    "id bigint, spu_id bigint, price decimal(10,2), sku_name string, sku_desc string, "
    "weight decimal(10,2), tm_id bigint, category3_id bigint, create_time timestamp"
)

BASE_PROVINCE_SCHEMA = "id bigint, name string, region_id string, area_code string, iso_code string"

TABLE_SCHEMAS = {
    "startup_msgs": TOPIC_SCHEMA,
    "event_msgs": TOPIC_SCHEMA,
    "log_posts": LOG_POST_SCHEMA,
    "binlog_entries": BINLOG_SCHEMA,
    "order_detail": ORDER_DETAIL_SCHEMA,
    "user_info": USER_INFO_SCHEMA,
    "sku_info": SKU_INFO_SCHEMA,
    "base_province": BASE_PROVINCE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Raw feeds whose rows carry JSON or nested change rows: parsing them is the heaviest step.
RAW_FEEDS = ("startup_msgs", "event_msgs", "log_posts", "binlog_entries")


# Session setting: how many partitions raw feeds are dealt over before they are parsed.
FEED_PARTITIONS = "spark.shoppulse.feedPartitions"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema.

    Raw feeds keep the partitions of the scan unless the session sets ``FEED_PARTITIONS``, which
    helps where a feed is one file with a single row group.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    partitions = spark.conf.get(FEED_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions and name in RAW_FEEDS else df


def read_stream_table(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files of table ``name`` in ``folder``.

    ``file_glob`` restricts the files taken (for a folder shared by several tables). New files
    dropped into the folder are picked up by later micro-batches; the source's offsets live in
    the query checkpoint, so a restart resumes after the last committed file.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _status(spark: SparkSession, path: str):
    """The file status of a path, None where nothing is stored."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


# The column that tells in which order the rows of a feed arrived.
ARRIVAL_COLUMNS = {"startup_msgs": "kafka_ts", "event_msgs": "kafka_ts", "log_posts": "received_at", "binlog_entries": "seq"}
# Micro-batches that a feed stored as one file is dealt over, and files of a folder per micro-batch.
FEED_PARTS, FILES_PER_TRIGGER = 3, 1000
# Bytes of a feed per dealt file: one task writes a file, and one parses it.
DEALT_FILE_BYTES = 8 << 20


def deal_feed(spark: SparkSession, path: str, name: str, folder: str, parts: int = FEED_PARTS) -> None:
    """Store the rows of a feed in ``folder`` as ``parts`` parts of about equal size, earlier arrivals first.

    The parts are written one after the other, as a stream takes files by their time. Each has the same number of
    files, so that a micro-batch of so many files is one part. A feed that is dealt already stays as it is; one
    that a stopped run left unfinished is dealt anew.
    """
    if _status(spark, f"{folder}/part-{parts - 1}/_SUCCESS"):
        return
    feed, arrival = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path), F.col(ARRIVAL_COLUMNS[name])
    found = feed.agg(F.percentile_approx(arrival, [part / parts for part in range(1, parts)])).first()[0]
    bounds = found or [None] * (parts - 1)
    spans = []
    for low, high in zip([None, *bounds], [*bounds, None]):
        after = F.lit(True) if low is None else arrival > F.lit(low)
        until = F.lit(True) if high is None else arrival <= F.lit(high)
        spans.append(after & until)
    files = _status(spark, path).getLen() // (parts * DEALT_FILE_BYTES) + 1
    if files > 1:
        # Spark writes no file without rows. Each file gets some if one task of the scan has a row for every file.
        fewest = min(feed.agg(*map(F.count_if, spans)).first())
        files = max(1, min(files, fewest // feed.rdd.getNumPartitions()))
    for part, span in enumerate(spans):
        rows = feed.where(span)
        rows = rows.repartition(files) if files > 1 else rows.coalesce(1)
        rows.write.mode("overwrite").parquet(f"{folder}/part-{part}")


def read_stream_input(spark: SparkSession, data_dir: str, name: str, root: str) -> DataFrame:
    """The table ``name`` of a data folder read as a stream of bounded micro-batches.

    A table stored as a folder of part files is streamed as that folder. One stored as a single
    file would be one micro-batch, so its rows are first dealt over several parts in ``root``, the folder
    of the job, where the job finds them again after a restart.
    """
    path = table_path(data_dir, name)
    status = _status(spark, path)
    if status and status.isDirectory():
        return read_stream_table(spark, path, name, max_files_per_trigger=FILES_PER_TRIGGER)
    folder = f"{root}/feeds/{name}"
    deal_feed(spark, path, name, folder)
    files = len(spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/part-0").inputFiles())
    return read_stream_table(spark, f"{folder}/part-*", name, max_files_per_trigger=files)
