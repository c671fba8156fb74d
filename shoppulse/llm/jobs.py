"""Whole jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import (byte_bpe, embedding_dedup, exact_dedup, filter_audit, language_id, packing, simhash_dedup,
                           token_alignment, token_histogram, url_filter, vector_search)
from shoppulse.llm.tables import ascii_lower, read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Adds ``held_out``, true for the quarter that was not learned from.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_length_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the documents for every context limit, one row per length that occurs."""
    docs = read_table(spark, data_dir, "documents")
    return token_histogram.suffix_sums(token_histogram.length_histogram(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    found = simhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return vector_search.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group with equal texts stays, with a digest of the lower-cased text."""
    docs = read_table(spark, data_dir, "documents")
    text = ascii_lower(F.coalesce("text", F.lit("")))
    digests = docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs).join(digests, "doc_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 4,096 tokens."""
    return packing.pack_documents(spark, read_table(spark, data_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json"))


# What the publisher list allows and blocks; a rule holds for subdomains too and the longest wins.
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def filtered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by the rules or by the templates of its host."""
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding: cosines of 0.95 or more link."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters does to the documents of each language, in every order."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    found = filter_audit.audit_filters(docs, filter_audit.quality_failures(docs), labels, F.col("lang"))
    return found.withColumn("filter_order", F.array_join("filter_order", ""))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a digest of the groups."""
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise(F.col("groups"))
    found = token_alignment.align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                                             tokenizer_file("piece_bpe_32k.model"), digest)
    return found.documents.withColumnRenamed("groups", "groups_sha256")
