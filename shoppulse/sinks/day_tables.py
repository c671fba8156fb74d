"""Tables of Spark's catalog with one partition per day, each of which can be replaced at once.

The new content of a day is written to a folder of its own; then the catalog points the day's partition
there. A query reads the old files of a day or its new ones, never a mixture. Days are switched one
after the other.

Tables are found by their folder. A job that goes on in another session needs a catalog that outlives
the session, such as a Hive metastore; without it, a stored table is refused rather than taken for empty.
``day_key``, the last column, holds a date or another safe folder name.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections import deque

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# How long a replaced folder stays for the queries that still read it.
GRACE_SECONDS = 600


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class Replaced:
    """Folders that this run wrote for a day and has since replaced, removed after ``GRACE_SECONDS``."""

    def __init__(self) -> None:
        self.current: dict[str, str] = {}
        self.waiting: deque[tuple[float, str]] = deque()

    def update(self, spark: SparkSession, days: set[str], written: dict[str, str]) -> None:
        now = time.monotonic()
        self.waiting.extend((now, self.current.pop(day)) for day in days if day in self.current)
        self.current.update(written)
        while self.waiting and now - self.waiting[0][0] > GRACE_SECONDS:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.waiting.popleft()[1])
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def table_name(spark: SparkSession, path: str, schema: str, anew: bool = False) -> str:
    """Name of the catalog table that is stored under ``path``; a new folder gets a new table.

    So does, with ``anew``, a folder whose table the catalog doesn't know: for writers of whole tables.
    """
    name = f"days_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
    if not spark.catalog.tableExists(name):
        if not anew and path_exists(spark, path):
            raise ValueError(f"{path} holds a table that this session's catalog doesn't know: use a lasting catalog")
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet PARTITIONED BY (day_key) LOCATION {_text(path)}")
    return name


def read_days(spark: SparkSession, path: str, schema: str, days: list[str] | None = None) -> DataFrame:
    """The rows of a table; with ``days``, only their files are opened."""
    name = table_name(spark, path, schema)
    spark.catalog.refreshTable(name)  # another session may have added files
    rows = spark.table(name)
    return rows if days is None else rows.where(F.col("day_key").isin(days))


def add_rows(df: DataFrame, path: str, schema: str) -> None:
    """Add files with the rows of ``df`` to the days they belong to."""
    name = table_name(df.sparkSession, path, schema)
    df.select(*df.sparkSession.table(name).columns).write.insertInto(name)


def write_days(df: DataFrame, path: str, schema: str, days: list[str] | None = None, replaced: Replaced | None = None,
               options: dict[str, str] | None = None) -> None:
    """Make ``df`` the whole content of ``days`` (default: of the table); a day without rows is gone.

    Rows of a day are brought together before they are written, and a large day is split again, so
    the number of files follows the size of the day. ``df`` may read the table itself.
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    name = table_name(spark, path, schema, anew=days is None)
    folder, seen = f"{path}/{uuid.uuid4().hex}", Observation()
    (df.hint("rebalance", "day_key").observe(seen, F.collect_set("day_key").alias("days"))
     .write.options(**(options or {})).partitionBy("day_key").parquet(folder))
    written = {day: f"{folder}/day_key={day}" for day in sorted(seen.get["days"])}
    stored = {row[0].removeprefix("day_key=") for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for day, place in written.items():
        partition = f"PARTITION (day_key = {_text(day)})"
        change = f"{partition} SET LOCATION" if day in stored else f"ADD {partition} LOCATION"
        spark.sql(f"ALTER TABLE {name} {change} {_text(place)}")
    gone = (stored if days is None else stored & set(days)) - set(written)
    for day in sorted(gone):
        spark.sql(f"ALTER TABLE {name} DROP PARTITION (day_key = {_text(day)})")
    if replaced is not None:
        replaced.update(spark, gone | set(written), written)


def files_per_day(spark: SparkSession, path: str, schema: str, day: str) -> DataFrame:
    """Per value of column ``day``: stored rows (n_rows) and the data files that hold them (files)."""
    located = read_days(spark, path, schema).select(day, F.input_file_name().alias("file"))
    per_file = located.groupBy(day, "file").agg(F.count("*").alias("n"))
    return per_file.groupBy(F.col(day).alias("day")).agg(F.sum("n").alias("n_rows"), F.count("*").alias("files"))
