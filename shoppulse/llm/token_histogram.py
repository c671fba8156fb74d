"""Token totals for every context limit from one exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.byte_bpe import encode, load_encoding
from shoppulse.session import materialize

LENGTHS_PER_BLOCK = 1024


def length_histogram(docs: DataFrame, rank_path: str) -> DataFrame:
    """How many documents have each encoded length: ``tokens`` and ``documents``.

    Needs ``text``; other columns are ignored. Null and empty texts have length 0; repeated rows
    count as often as they occur; no rows give no rows. Each task sends one row per length at most.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_path)
        for batch in batches:
            counts = [len(encode(text.as_py(), encoding)) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["tokens"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(lengths, "tokens long")
            .groupBy("tokens").agg(F.count("*").alias("documents")))


def suffix_sums(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, what lies at or above it and what a limit there would keep.

    Adds to ``tokens`` and ``documents``: ``documents_from`` and ``tokens_from``, the documents at
    least this long and all their tokens; ``truncated_tokens``, the total if every document were
    cut to this length; and ``quantile``, the share of documents at most this long. Sums run first
    over blocks of lengths and then within each block, in parallel.
    """
    blocks = materialize(histogram).withColumn("block", F.floor(F.col("tokens") / LENGTHS_PER_BLOCK))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = blocks.groupBy("block").agg(F.sum("documents").alias("block_documents"),
                                         F.sum(F.col("documents") * F.col("tokens")).alias("block_tokens"))
    totals = totals.select(
        "block", *[F.coalesce(F.sum(f"block_{name}").over(later), F.lit(0)).alias(f"later_{name}")
                   for name in ("documents", "tokens")],
        *[F.sum(f"block_{name}").over(everything).alias(f"all_{name}") for name in ("documents", "tokens")])
    here = (Window.partitionBy("block").orderBy(F.desc("tokens"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = blocks.join(totals, "block").select(
        "tokens", "documents", "all_documents", "all_tokens",
        (F.col("later_documents") + F.sum("documents").over(here)).alias("documents_from"),
        (F.col("later_tokens") + F.sum(F.col("documents") * F.col("tokens")).over(here)).alias("tokens_from"))
    return found.select(
        "tokens", "documents", "documents_from", "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("tokens") * F.col("documents_from"))
        .alias("truncated_tokens"),
        ((F.col("all_documents") - F.col("documents_from") + F.col("documents")) / F.col("all_documents"))
        .alias("quantile"))


def totals_at_limits(sums: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Totals for any context limits, read off the suffix sums of the next length that occurs.

    Returns ``context_limit``, ``documents_from`` (documents at least that long) and
    ``truncated_tokens`` per limit. Beyond the longest document nothing is cut.
    """
    asked = F.explode(F.array(*[F.lit(limit).cast("long") for limit in limits])).alias("context_limit")
    next_length = F.min_by(F.struct("tokens", "documents_from", "truncated_tokens"),
                           F.when(F.col("tokens") >= F.col("context_limit"), F.col("tokens")))
    found = sums.select("*", asked).groupBy("context_limit").agg(
        next_length.alias("next"), F.max("truncated_tokens").alias("whole"))
    cut = F.col("next.truncated_tokens") - (F.col("next.tokens") - F.col("context_limit")) * F.col("next.documents_from")
    return found.select("context_limit", F.coalesce("next.documents_from", F.lit(0)).alias("documents_from"),
                        F.coalesce(cut, "whole").alias("truncated_tokens"))
