"""Spark session helpers and the shared work folder for job state."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this package relies on: adaptive execution re-plans joins and
# coalesces small shuffles at runtime, and skew-join handling splits hot keys such as a
# placeholder device id that can hold a large share of all rows.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shoppulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables: the cluster's ``spark.checkpoint.dir``.

    Only a local session without one gets a fresh local folder. On a cluster, where every machine
    would write to its own, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if root:
        if not current.isDefined():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if current.isDefined():
        return current.get().rstrip("/")
    master = spark.sparkContext.master
    if not re.match(r"local(\[|$)", master):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoppulse-"))
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no recomputation and a random or
    costly step is never run twice. Spark removes the files when nothing refers to them any more.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
