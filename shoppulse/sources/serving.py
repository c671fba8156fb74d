"""Serving tables held in an outside database, read one date at a time over JDBC.

The date filter is sent to the database as the read's predicate, so only that date's rows
leave it. Needs the database's JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.functions.timefields import parse_day


def read_jdbc_day(spark: SparkSession, url: str, table: str, date: str, date_column: str = "log_date",
                  properties: dict | None = None) -> DataFrame:
    """Rows of ``table`` whose ``date_column`` equals ``date`` (yyyy-MM-dd, validated)."""
    parse_day(date)
    return spark.read.jdbc(url, table, predicates=[f"{date_column} = '{date}'"], properties=properties or {})
