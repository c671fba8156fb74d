"""Exact duplicates by composable polynomial fingerprints, confirmed by comparing the texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.tables import ascii_lower, broadcast_if_small
from shoppulse.session import materialize

MODULUS = (1 << 31) - 1
BASES = (1_000_003, 40_692_119, 742_938_285, 1_226_874_159)
# Bytes per matrix row: 1,024 products below 2**39 stay exact in a double.
BLOCK = 1024
BLOCKS_AT_ONCE = 4096
POWERS = np.array([[pow(base, BLOCK - 1 - i, MODULUS) for base in BASES] for i in range(BLOCK)], np.float64)
SHIFT = np.array([pow(base, BLOCK, MODULUS) for base in BASES], np.int64)
# Characters per chunk: longer texts are hashed and compared as several chunks, in parallel.
CHUNK_CHARS = 1 << 20


def polynomial_hashes(texts: list[bytes]) -> np.ndarray:
    """Each text's bytes as the digits of a number to four bases, modulo a prime.

    The hash of ``a + b`` is ``hash(a) * base ** len(b) + hash(b)``, so hashes of chunks combine.
    Zero bytes in front change nothing, which lets every text fill whole blocks.
    """
    blocks = np.array([max(1, -(-len(text) // BLOCK)) for text in texts], np.int64)
    ends = np.cumsum(blocks)
    digits = np.zeros(int(ends[-1]) * BLOCK if texts else 0, np.uint8)
    for text, end in zip(texts, ends * BLOCK):
        digits[end - len(text):end] = np.frombuffer(text, np.uint8)
    digits = digits.reshape(-1, BLOCK)
    sums = np.empty((len(digits), len(BASES)), np.int64)
    for start in range(0, len(digits), BLOCKS_AT_ONCE):
        part = digits[start:start + BLOCKS_AT_ONCE].astype(np.float64) @ POWERS
        sums[start:start + BLOCKS_AT_ONCE] = part.astype(np.int64) % MODULUS
    first = ends - blocks
    result = sums[first]
    longer, step = np.flatnonzero(blocks > 1), 1
    while len(longer):
        result[longer] = (result[longer] * SHIFT + sums[first[longer] + step]) % MODULUS
        step += 1
        longer = longer[blocks[longer] > step]
    return result


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a text, by its length in bytes, hash and shift."""
    for batch in batches:
        texts = [text.as_py().encode().lower() for text in batch.column(batch.num_columns - 1)]
        shifts = [[pow(base, len(text), MODULUS) for base in BASES] for text in texts]
        columns = [*batch.columns[:-1], pa.array(map(len, texts), pa.int64()),
                   pa.array(polynomial_hashes(texts).tolist(), pa.list_(pa.int64())),
                   pa.array(shifts, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "size", "hash", "shift"])


def _chunks(text: Column) -> Column:
    starts = F.sequence(F.lit(0), F.floor((F.greatest(F.length(text), F.lit(1)) - 1) / CHUNK_CHARS).cast("int"))
    return F.transform(starts, lambda i: F.substring(text, i * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` in bytes and ``hash`` (four numbers below 2**31) of each text.

    A-Z count as a-z and null as empty. Texts longer than a chunk are cut up and spread over the
    cluster; their chunk hashes are then shifted by the length that follows them and added.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    short = (texts.where(F.length("text") <= CHUNK_CHARS)
             .mapInArrow(_hash_chunks, "doc_id long, size long, hash array<long>, shift array<long>")
             .select("doc_id", "size", "hash"))
    pieces = (texts.where(F.length("text") > CHUNK_CHARS)
              .select("doc_id", F.xxhash64("text").alias("copy"), F.posexplode(_chunks(F.col("text"))))
              .repartition("doc_id", "copy", "pos")
              .mapInArrow(_hash_chunks, "doc_id long, copy long, pos int, size long, hash array<long>, "
                                        "shift array<long>"))
    joined = F.aggregate(
        F.array_sort(F.collect_set(F.struct("pos", "size", "hash", "shift"))),
        F.struct(F.lit(0).cast("long").alias("size"), F.array_repeat(F.lit(0).cast("long"), len(BASES)).alias("hash")),
        lambda whole, chunk: F.struct(
            (whole["size"] + chunk["size"]).alias("size"),
            F.transform(F.arrays_zip(whole["hash"].alias("left"), chunk["shift"].alias("shift"),
                                     chunk["hash"].alias("right")),
                        lambda x: (x["left"] * x["shift"] + x["right"]) % MODULUS).alias("hash")))
    long = pieces.groupBy("doc_id", "copy").agg(joined.alias("whole")).select("doc_id", "whole.size", "whole.hash")
    return short.union(long)


def exact_duplicates(docs: DataFrame, prints: DataFrame | None = None) -> DataFrame:
    """Assign every document to the largest doc_id with the same text, ignoring the case of A-Z.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``keep_id``,
    ``group_size`` and ``kept``, one row per document. Null counts as the empty text; a row that
    repeats another one's doc_id and text is the same document; rows with a null doc_id are
    compared too and stay only if no row with an id has their text; no rows give no rows.

    Only documents with equal fingerprints have their texts compared, chunk by chunk against the
    one that would stay. Should fingerprints ever collide, the texts that differ are compared
    among themselves next, until none is left. ``prints`` replaces the fingerprints.
    """
    key = ["size", "hash"]
    left = materialize((fingerprints(docs) if prints is None else prints).distinct())
    settled = []
    while True:
        groups = materialize(left.groupBy(key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
                             .where("n > 1").drop("n"))
        grouped = left.join(groups, key, "left")
        assigned = F.coalesce("keep_id", "doc_id").alias("keep_id")
        differing = materialize(_differing(docs, grouped.where("keep_id is not null and keep_id != doc_id")))
        if differing.isEmpty():
            settled.append(grouped.select("doc_id", assigned))
            break
        wrong = materialize(grouped.join(differing, ["doc_id", "keep_id"], "left_semi").select(left.columns))
        settled.append(materialize(grouped.join(differing, ["doc_id", "keep_id"], "left_anti")
                                   .select("doc_id", assigned)))
        left = wrong
    result = settled[0]
    for more in settled[1:]:
        result = result.union(more)
    result = materialize(result)
    sizes = materialize(result.groupBy("keep_id").agg(F.count("*").alias("group_size")))
    same = result["keep_id"].eqNullSafe(sizes["keep_id"])
    return result.join(sizes, same).select(
        "doc_id", result["keep_id"], "group_size", F.col("doc_id").eqNullSafe(result["keep_id"]).alias("kept"))


def _differing(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``doc_id`` and ``keep_id`` of those copies whose text is not that of the document kept."""
    copies = copies.select("doc_id", "keep_id")
    wanted = materialize(copies.union(copies.select("keep_id", "keep_id").distinct()))
    chunks = _chunks(ascii_lower(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    texts = (docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(wanted), "doc_id")
             .select("doc_id", "keep_id", F.posexplode(chunks).alias("pos", "chunk")))
    texts = materialize(texts)
    kept = texts.where("doc_id = keep_id").select("keep_id", "pos", F.col("chunk").alias("kept_chunk"))
    return (texts.where("doc_id != keep_id").join(kept, ["keep_id", "pos"], "left")
            .where(~F.col("chunk").eqNullSafe(F.col("kept_chunk"))).select("doc_id", "keep_id").distinct())
