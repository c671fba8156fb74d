"""Stored sale detail with indexes, so that a search or a page reads only the lines it needs.

A catalogue is a folder with three Parquet tables:

- ``lines``: the sale detail in one folder per day and block. A block holds one range of order
  line ids, and later blocks of a day hold later ids.
- ``places``: for each day and product, in which blocks it has how many lines.
- ``words``: which products have a word in their name, sorted by word.

Each build goes to a new folder, so that searches which are running keep theirs. The driver takes
one number per block at most, and it lists the folders of these blocks anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.words import words
from shoppulse.operators import sales as S
from shoppulse.sinks.tables import STORED_SCHEMAS, day_key

_SCHEMAS = {
    "lines": f"{STORED_SCHEMAS['sale_detail']}, block int",
    "places": "dt string, sku_id string, block int, lines bigint, day_key string",
    "words": "word string, sku_id string",
}


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[table]).parquet(f"{root}/{table}")


def write_catalogue(detail: DataFrame, root: str, blocks: int | None = None) -> None:
    """Store sale detail rows as a catalogue under ``root``, which must not hold one yet.

    ``blocks`` is the number of id ranges over all days; by default Spark forms them by size.
    """
    ids = ["day_key", "order_detail_id"]
    dated = detail.withColumn("day_key", day_key(F.col("dt")))
    ranged = dated.repartitionByRange(blocks, *ids) if blocks else dated.repartitionByRange(*ids)
    ranged.withColumn("block", F.spark_partition_id()).write.partitionBy("day_key", "block").parquet(f"{root}/lines")
    lines = _read(detail.sparkSession, root, "lines")
    places = lines.groupBy("day_key", "dt", "sku_id", "block").agg(F.count("*").alias("lines"))
    (places.repartitionByRange("day_key", "sku_id").sortWithinPartitions("day_key", "sku_id")
     .write.partitionBy("day_key").parquet(f"{root}/places"))
    named = lines.select("sku_id", "sku_name").distinct().select(F.explode(words(F.col("sku_name"))).alias("word"), "sku_id")
    (named.distinct().repartitionByRange("word", "sku_id").sortWithinPartitions("word", "sku_id")
     .write.parquet(f"{root}/words"))


def products_named(spark: SparkSession, root: str, keyword: str) -> DataFrame | None:
    """Ids of the products whose name has every word of ``keyword``; None if it has no word."""
    wanted = spark.range(1).select(words(F.lit(keyword or ""))).first()[0]
    if not wanted:
        return None
    found = _read(spark, root, "words").where(F.col("word").isin(wanted))
    return found.groupBy("sku_id").agg(F.count_distinct("word").alias("n")).where(F.col("n") == len(wanted)).select("sku_id")


def _hits(spark: SparkSession, root: str, date: str, products: DataFrame | None, blocks: list[int]) -> DataFrame:
    lines = _of_date(_read(spark, root, "lines"), date).where(F.col("block").isin(blocks))
    lines = lines if products is None else lines.join(products, "sku_id", "left_semi")
    return lines.select(*S.SALE_DETAIL_COLUMNS)


def _of_date(table: DataFrame, date: str) -> DataFrame:
    return table.where((F.col("day_key") == day_key(F.lit(date))) & (F.col("dt") == date))


def _hits_by_block(spark: SparkSession, root: str, date: str, products: DataFrame | None) -> list[tuple[int, int]]:
    """The blocks of a date that hold hits, in id order, each with its number of hits."""
    places = _of_date(_read(spark, root, "places"), date)
    places = places if products is None else places.join(products, "sku_id", "left_semi")
    return sorted((r["block"], r["n"]) for r in places.groupBy("block").agg(F.sum("lines").alias("n")).collect())


def search(spark: SparkSession, root: str, date: str, keyword: str = "") -> tuple[DataFrame, int]:
    """Sale detail of ``date`` whose product name has every word of ``keyword``, and the number of hits.

    Opens only blocks that hold hits. A keyword without words finds every row of the date.
    """
    products = products_named(spark, root, keyword)
    found = _hits_by_block(spark, root, date, products)
    return _hits(spark, root, date, products, [block for block, _ in found]), sum(n for _, n in found)


def search_page(spark: SparkSession, root: str, date: str, keyword: str = "", offset: int = 0,
                size: int = 10) -> tuple[DataFrame, int]:
    """The hits in the blocks that hold a page, and how many hits of the search lie before them."""
    products = products_named(spark, root, keyword)
    before, passed, blocks = 0, 0, []
    for block, hits in _hits_by_block(spark, root, date, products):
        if passed + hits <= offset:
            before = passed + hits
        elif passed < offset + size:
            blocks.append(block)
        passed += hits
    return _hits(spark, root, date, products, blocks), before
