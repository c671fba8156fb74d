"""Documents to packed training sequences: language ID, exact and near dedup, packing.

Each stage takes (spark, docs, data_dir) and returns the rows it keeps, with the columns of the
documents; the last one returns the packed pieces. Between stages the rows are written as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import exact_dedup, language_id, packing, simhash_dedup
from shoppulse.llm.jobs import tokenizer_file
from shoppulse.llm.tables import broadcast_if_small
from shoppulse.session import job_dir, materialize


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not among the dropped ones; a null id is never dropped."""
    return docs.join(broadcast_if_small(materialize(dropped.select("doc_id"))), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or far from every language that the labelled ones have."""
    found = language_id.identify_languages(docs, language_id.fit_languages(docs))
    return _without(docs, found.where("rejected"))


def one_of_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts but for the case of A-Z, keep the one with the largest id."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where(~F.col("kept")))


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each near-duplicate group, keep the document with the smallest id."""
    groups = simhash_dedup.near_duplicates(docs, shingle_words=3, max_distance=2)
    return _without(docs, groups.where("doc_id != component_id"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into sequences of 4,096 tokens."""
    return packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", known_language),
    ("exact_dedup", one_of_equal),
    ("near_dedup", one_of_similar),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's rows stay in the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    target = job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
