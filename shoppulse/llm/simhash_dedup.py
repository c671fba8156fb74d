"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.operators.components import connected_components
from shoppulse.session import materialize

HASH_SEED = 42
BITS = 64
# Shingles whose bits are counted at a time: bounds memory for texts of any length.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, as an unsigned number; 0 for a text without words.

    Words are separated by ASCII white space and A-Z count as a-z. Every run of ``shingle_words``
    words is hashed, repeats included; a shorter text is one run. A bit is set if it is set in
    more than half of the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = np.fromiter(hashes, "<u8", min(SHINGLES_AT_ONCE, total - start))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed numbers."""
    masks = [sum(1 << bit for bit in bits) for size in range(radius + 1)
             for bits in combinations(range(BITS), size)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    Meet in the middle: two fingerprints at most ``max_distance`` bits apart share a variant that
    lies within half of it (rounded up) of both. So each fingerprint emits every such variant, and
    the variants are shuffled together. In a group, all members link to one centre within the
    lower half, which keeps everything connected without listing pairs. A group is small whatever
    the data: only as many distinct fingerprints as the ball has masks can share a variant.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    masks = F.array(*[F.lit(mask).cast("long") for mask in ball(far)])
    variants = (prints.select("fingerprint", F.explode(masks).alias("mask"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant")))
    group = (Window.partitionBy("variant").orderBy(apart > near, "fingerprint")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (variants.withColumn("centre", F.first("fingerprint").over(group))
            .select(F.col("centre").alias("a"), F.col("fingerprint").alias("b"))
            .where("a != b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, over any number of steps.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``fingerprint``
    (long) and ``component_id``, the smallest doc_id of the group, for every input row. A null or
    empty text has fingerprint 0 and is linked like any other; a row with a null doc_id gets its
    group's smallest id, or null if the group has none; no rows give no rows.

    Documents with equal fingerprints are first folded into one row, so any number of exact copies
    costs one set of variants.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct, max_distance))
    member = F.coalesce("component", "fingerprint")
    grouped = materialize(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                          .select("fingerprint", "first_id", member.alias("root")))
    smallest = materialize(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")))
    groups = materialize(grouped.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
