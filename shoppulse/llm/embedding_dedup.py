"""Near-duplicate embeddings: balanced binary codes, tables of parts of them, exact cosines."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.tables import broadcast_if_small
from shoppulse.llm.vector_search import usable_vectors
from shoppulse.operators.components import connected_components
from shoppulse.session import materialize

# Vectors that one bucket of a table should hold, and vectors of one block of a larger bucket.
BUCKET_VECTORS, BLOCK_VECTORS = 1000, 8000
# Tables after which a code with fewer bits is tried; with no bits, all vectors share one bucket.
MOST_TABLES = 64
# Vectors compared with a whole block at a time: bounds the memory for cosines and links.
ROWS_AT_ONCE = 256


class BinaryCodes(NamedTuple):
    """Each table has ``projections`` (dimensions x bits) and, per bit, the ``middles`` that halve the data."""

    projections: list[np.ndarray]
    middles: list[np.ndarray]


def learn_rotation(centred: np.ndarray, random: np.random.Generator, turns: int = 30) -> np.ndarray:
    """A rotation that brings the vectors near the corners of a cube, by iterative quantisation.

    Starts from a random rotation of the principal axes. Each turn takes the nearest corners and
    then the rotation that fits the vectors to them best.
    """
    axes = np.linalg.svd(centred.T @ centred)[0]
    rotation = np.linalg.qr(random.normal(size=axes.shape))[0]
    for _ in range(turns):
        corners = np.where(centred @ axes @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd((centred @ axes).T @ corners)
        rotation = left @ right
    return axes @ rotation


def fit_codes(vectors: DataFrame, threshold: float, sample_vectors: int = 10_000, recall: float = 0.995) -> BinaryCodes:
    """Learn codes from a sample of about ``sample_vectors`` and choose how many tables they need.

    Buckets hold about ``BUCKET_VECTORS``, so a table's part of the code grows with the logarithm of
    the data. Tables are added until, of pairs exactly at the threshold, made by turning sampled
    vectors in random directions, the share ``recall`` meets in a bucket. More alike pairs meet
    more often. A code is as long as a vector; further tables come from another rotation. Where
    more tables don't help, as with very few dimensions, buckets get larger instead.
    """
    total = vectors.count()
    share = F.pmod(F.xxhash64("embedding"), F.lit(1 << 32)) < int(min(1, sample_vectors / max(total, 1)) * (1 << 32))
    rows = vectors.where(share).select("embedding").toPandas()["embedding"]
    if not len(rows):
        return BinaryCodes([], [])
    # A small table is turned in several directions.
    sample, random = np.repeat(unit_rows(np.stack(rows)), -(-2000 // len(rows)), axis=0), np.random.default_rng(0)
    aside = random.normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    turned = threshold * sample + np.sqrt(1 - threshold ** 2) * unit_rows(aside) if sample.shape[1] > 1 else sample
    for bits in range(max(4, round(np.log2(total / BUCKET_VECTORS))), -1, -1):
        codes, unused, missed = BinaryCodes([], []), np.empty((sample.shape[1], 0)), np.ones(len(sample), bool)
        while len(codes.middles) < MOST_TABLES and missed.mean() > 1 - recall:
            while unused.shape[1] < bits:
                unused = np.hstack([unused, learn_rotation(sample - sample.mean(axis=0), random)])
            codes.projections.append(unused[:, :bits])
            codes.middles.append(np.median(sample @ unused[:, :bits], axis=0))
            unused = unused[:, bits:]
            missed &= table_keys(codes, sample)[:, -1] != table_keys(codes, turned)[:, -1]
        if missed.mean() <= 1 - recall:
            break
    return codes


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled by their largest part first, so that no square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def table_keys(codes: BinaryCodes, vectors: np.ndarray) -> np.ndarray:
    """The bucket of each unit vector in each table."""
    return np.column_stack([(vectors @ projection > middle) @ (1 << np.arange(len(middle), dtype=np.int64))
                            for projection, middle in zip(*codes)])


def _coded(vectors: DataFrame, codes: BinaryCodes) -> DataFrame:
    """Add ``keys``, each vector's bucket in each table."""
    shared = vectors.sparkSession.sparkContext.broadcast(codes)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = unit_rows(batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(table_keys(shared.value, points)))],
                                                 [*batch.schema.names, "keys"])

    return vectors.select("id", "copies", "embedding").mapInArrow(
        coded, "id long, copies long, embedding array<double>, keys array<long>")


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node with the smallest node that it reaches, for links between two lists of nodes."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(ends, 2)
    reached = np.arange(len(nodes))
    while True:
        low = np.minimum(reached[left], reached[right])
        new = reached.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        if np.array_equal(new, reached):
            return nodes, nodes[reached]
        reached = new


def compare_block(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Count the links within a bucket, or between two of its blocks, that no earlier table has found.

    Returns per linked vector the number of vectors at its other ends, copies included, and nodes
    that connect all that are linked: a few rows per vector however many links there are.
    """
    table, low, high = (rows[name].iloc[0] for name in ("table", "low", "high"))
    rows = rows.sort_values("id")
    first, second = rows[rows["block"] == low], rows[rows["block"] == high]
    if not len(first) or not len(second):
        return pd.DataFrame({"id": [], "links": [], "reached": []})
    points, keys = (np.stack(second[name].to_numpy()) for name in ("embedding", "keys"))
    ids, copies = second["id"].to_numpy(), second["copies"].to_numpy()
    points, found = unit_rows(points), []
    for start in range(0, len(first), ROWS_AT_ONCE):
        part = first.iloc[start:start + ROWS_AT_ONCE]
        part_ids, part_keys = part["id"].to_numpy(), np.stack(part["keys"].to_numpy())
        alike = unit_rows(np.stack(part["embedding"].to_numpy())) @ points.T >= threshold
        if low == high:
            alike &= part_ids[:, None] < ids
        for earlier in range(table):
            alike &= part_keys[:, earlier, None] != keys[:, earlier]
        row, column = np.nonzero(alike)
        if len(row):
            nodes, reached = spanning_links(part_ids[row], ids[column])
            links = np.bincount(np.searchsorted(nodes, part_ids[row]), copies[column], len(nodes))
            links += np.bincount(np.searchsorted(nodes, ids[column]), part["copies"].to_numpy()[row], len(nodes))
            found.append(pd.DataFrame({"id": nodes, "links": links.astype(np.int64), "reached": reached}))
    return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "reached": []})


def find_links(distinct: DataFrame, codes: BinaryCodes, threshold: float) -> DataFrame:
    """Links of the distinct vectors: ``id``, ``links`` to add up, and ``reached``, a node it is connected to.

    A bucket with over ``BLOCK_VECTORS`` is cut into blocks, and each two blocks meet in a task of
    their own.
    """
    coded = materialize(_coded(distinct, codes))
    postings = coded.select("*", F.posexplode("keys").alias("table", "key"))
    large = (postings.groupBy("table", "key").count().where(F.col("count") > BLOCK_VECTORS)
             .select("table", "key", F.ceil(F.col("count") / BLOCK_VECTORS).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (postings.join(broadcast_if_small(materialize(large)), ["table", "key"], "left")
              .select("*", F.pmod(F.xxhash64("id"), blocks).alias("block"),
                      F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return placed.select("table", "key", "low", "high", "block", "id", "copies", "embedding", "keys").groupBy(
        "table", "key", "low", "high").applyInPandas(lambda rows: compare_block(rows, threshold), "id long, links long, reached long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Group vectors whose cosine is at least ``threshold``, over any number of steps.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. Returns per input row ``vec_id``,
    ``n_links`` (other vectors at or above the threshold that were found), ``component_id`` (the
    smallest vec_id reachable) and ``kept``, true for that smallest one. Vectors that
    :func:`usable_vectors` leaves out link with nothing and stay. Equal vectors are folded into one
    before the search and always linked. Rows without vec_id take no part: no links, a null
    component, kept. An id that comes with several vectors stands for all of them. No rows give no rows.
    """
    usable = usable_vectors(vectors)
    distinct = materialize(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    found = materialize(find_links(distinct, fit_codes(distinct, threshold), threshold))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (distinct.join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    own = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return own.join(groups, "embedding", "left").select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.col("n_links")).alias("n_links"), component.alias("component_id")).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
