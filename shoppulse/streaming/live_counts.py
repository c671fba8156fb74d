"""Live DAU tile: a running count of distinct active devices per day.

Spark's state store keeps each (log_date, mid) once; the count per day is updated after every
micro-batch and the changed days overwrite their partitions of the result table. Starts of any
lateness count, so the key state is never expired (use the RocksDB state store provider for
large key sets). The state lives in the checkpoint: a restart neither loses nor double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import parse
from shoppulse.sinks.tables import overwrite_partitions, read_stored
from shoppulse.streaming.runner import drain, start


def live_dau(msgs: DataFrame, tz: str = "UTC") -> DataFrame:
    starts = parse.parse_starts(msgs, tz, dedup=False)
    return starts.dropDuplicates(["log_date", "mid"]).groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def start_live_dau(msgs: DataFrame, root: str, trigger: dict | None = None, tz: str = "UTC"):
    def process(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.select("log_date", "dau"), f"{root}/live_dau", ["log_date"])
    return start(live_dau(msgs, tz), process, f"{root}/checkpoint", trigger or {"processingTime": "10 seconds"},
                 output_mode="update")


def run_until_done(msgs: DataFrame, root: str, tz: str = "UTC") -> None:
    drain(start_live_dau(msgs, root, {"availableNow": True}, tz))


def read_live_dau(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, f"{root}/live_dau", "live_dau").select("log_date", "dau")
