"""Small helpers that the training-data operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Hint to broadcast a stored table of a few numbers per row if it has at most BROADCAST_ROWS.

    The hint spares the other side, often whole texts, a shuffle. A larger table is joined by a
    shuffle of both sides.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving all other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
