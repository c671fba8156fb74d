"""Approximate nearest neighbours over balanced posting lists."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import materialize

# Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 20_000
ROWS_AT_ONCE = 512


class VectorIndex(NamedTuple):
    """Centroids of the posting lists in a graph.

    Vectors get one more component that gives all of them the norm ``radius``; the largest inner
    product with a query is then the smallest distance to it. ``sizes`` are expected list lengths.
    """

    centroids: np.ndarray
    neighbours: np.ndarray
    entries: np.ndarray
    sizes: np.ndarray
    radius: float
    queries: int


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (as doubles) of the rows that can be compared.

    Left out are null, empty and all-zero vectors, those that hold a null or non-finite component,
    and those of another length than most.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = usable.agg(F.mode(F.size("embedding"), True)).first()[0]
    return usable.where(F.size("embedding") == F.lit(length))


def _leaves(points: np.ndarray, most: int, random: np.random.Generator) -> list[np.ndarray]:
    """Split points by k-means again and again until no part has over ``most``, copies aside."""
    if len(points) <= most:
        return [points]
    centres = points[random.choice(len(points), min(8, -(-len(points) // most)), replace=False)]
    for _ in range(8):
        nearest = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else centre
                            for i, centre in enumerate(centres)])
    parts = [points[nearest == i] for i in range(len(centres)) if (nearest == i).any()]
    return [points] if len(parts) == 1 else [leaf for part in parts for leaf in _leaves(part, most, random)]


def fit_index(vectors: DataFrame, queries: int, sample_vectors: int = 20_000, sample_per_list: int = 64,
              links: int = 16) -> VectorIndex:
    """Cluster a bounded sample of the usable vectors into balanced lists and link their centroids.

    The sample has about ``sample_vectors``, those with a small hash of their id, and is held on the
    driver; more of it gives more and shorter lists.
    """
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    total, largest = vectors.agg(F.count("*"), F.max(norm)).first()
    share = min(1, sample_vectors / total)
    picked = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 32)) < int(share * (1 << 32))).toPandas()
    radius = float(np.sqrt(largest or 0))
    random = np.random.default_rng(0)
    leaves = _leaves(_lift(np.stack(picked["embedding"]), radius), sample_per_list, random)
    centroids = np.array([leaf.mean(axis=0) for leaf in leaves])
    apart = (centroids ** 2).sum(axis=1) - 2 * centroids @ centroids.T
    near = np.argsort(apart, axis=1)[:, 1:links - 3]
    # A few links to anywhere keep the graph connected.
    neighbours = np.hstack([near, random.integers(len(leaves), size=(len(leaves), 4))])
    entries = np.arange(0, len(leaves), max(1, int(np.sqrt(len(leaves)))))
    sizes = np.array([len(leaf) for leaf in leaves]) * (total / len(picked))
    return VectorIndex(centroids, neighbours, entries, sizes, radius, queries)


def _lift(vectors: np.ndarray, radius: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(radius ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def nearest_lists(index: VectorIndex, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest centroids found for each point, nearest first, and their distances.

    Best-first search of the centroid graph, for many points at a time: each turn opens a point's
    nearest centroid not opened yet, until that one is farther than all of the beam.
    """
    centroids, beam, rows = index.centroids, min(beam, len(index.centroids)), np.arange(len(points))
    found = np.full((len(points), len(centroids)), np.inf)
    found[:, index.entries] = np.linalg.norm(points[:, None] - centroids[index.entries], axis=2)
    unopened = found.copy()
    while True:
        nearest = unopened.argmin(axis=1)
        distance = unopened[rows, nearest]
        going = rows[(distance < np.inf) & (distance <= np.partition(found, beam - 1, axis=1)[:, beam - 1])]
        if not len(going):
            break
        unopened[going, nearest[going]] = np.inf
        row, column = np.repeat(going, index.neighbours.shape[1]), index.neighbours[nearest[going]].ravel()
        new = found[row, column] == np.inf
        row, column = row[new], column[new]
        found[row, column] = unopened[row, column] = np.linalg.norm(points[row] - centroids[column], axis=1)
    order = np.argsort(found, axis=1, kind="stable")[:, :beam]
    return order, np.take_along_axis(found, order, axis=1)


def _place(vectors: DataFrame, index: VectorIndex, is_query: bool, k: int, replicas: int, lists: int,
           ratio: float) -> DataFrame:
    """Send each vector to its posting lists, or each query to the lists that it searches.

    A list expected to be long is cut into blocks of vectors, as are many queries; every block of
    queries meets every block of vectors.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        vector_blocks = np.ceil(index.sizes * replicas / BLOCK_VECTORS).astype(np.int64)
        query_blocks = -(-index.queries // BLOCK_QUERIES)
        for batch in (batch.slice(at, ROWS_AT_ONCE) for batch in batches
                      for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
            ids = batch.column(0).to_numpy()
            points = batch.column(1).flatten().to_numpy().reshape(len(ids), -1)
            if is_query:
                scale = index.radius / np.linalg.norm(points, axis=1, keepdims=True)
                near, distance = nearest_lists(index, np.column_stack([points * scale, np.zeros(len(ids))]), lists)
                # The distance at which the lists so far should hold several times k vectors, or all there are.
                enough = (np.cumsum(index.sizes[near], axis=1) < 10 * k).sum(axis=1).clip(max=near.shape[1] - 1)
                chosen = distance <= ratio * distance[np.arange(len(ids)), enough][:, None]
                blocks, own = vector_blocks, query_blocks
            else:
                near, distance = nearest_lists(index, _lift(points, index.radius), replicas)
                chosen = distance <= ratio * distance[:, :1]
                blocks, own = np.full(len(vector_blocks), query_blocks), vector_blocks
            row, place = np.nonzero(chosen)
            chosen_list = near[row, place]
            copies = blocks[chosen_list]
            row, chosen_list = np.repeat(row, copies), np.repeat(chosen_list, copies)
            other = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            own_block = ids[row] // 7 % (own if is_query else own[chosen_list])
            vector_block, query_block = (other, own_block) if is_query else (own_block, other)
            yield pa.RecordBatch.from_arrays(
                [pa.array(chosen_list), pa.array(vector_block), pa.array(query_block), pa.array(ids[row]),
                 batch.column(1).take(pa.array(row))], ["list", "vector_block", "query_block", "id", "vector"])

    return vectors.mapInArrow(place, "list long, vector_block long, query_block long, id long, vector array<double>")


def exact_scores(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products summed component by component, so that equal vectors score equally."""
    return np.cumsum(vectors * query, axis=1)[:, -1]


def search_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest vectors of one block."""
    found = []
    if len(vectors) and len(queries):
        ids, first = np.unique(vectors["id"].to_numpy(), return_index=True)
        matrix = np.stack(vectors["vector"].to_numpy()[first])
        for start in range(0, len(queries), 64):
            part = queries.iloc[start:start + 64]
            points = np.stack(part["vector"].to_numpy())
            rough = points @ matrix.T
            rough[ids == part["id"].to_numpy()[:, None]] = -np.inf
            least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            slack = 1e-9 * np.linalg.norm(points, axis=1) * np.linalg.norm(matrix, axis=1).max()
            for query_id, point, row, bound in zip(part["id"], points, rough, least - slack):
                near = np.flatnonzero((row >= bound) & (row > -np.inf))
                scores = exact_scores(point, matrix[near])
                best = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, replicas: int = 4, lists: int | None = 128,
                    ratio: float = 1.2) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, itself aside.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. ``is_query`` is a condition on
    ``vec_id``; all usable vectors are indexed. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score`` in double precision; ties go to the smaller vec_id. See :func:`usable_vectors`
    for rows that take no part; rows that repeat a vec_id count once; no usable rows give no rows.

    Vectors near a border between clusters are stored in up to ``replicas`` posting lists. A query
    searches at most ``lists`` of them, and none that is over ``ratio`` times as far as those
    that already hold several times ``k`` vectors. Without both limits (``lists=None`` and
    ``ratio=float("inf")``) it searches all lists and so finds exactly the nearest vectors, which
    is also done for queries that are left with fewer than ``k``.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    queries = usable.where(is_query)
    asked = queries.count()
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit_index(usable, asked)
    stored = _place(usable, index, False, k, replicas, lists, ratio)

    def search(queries: DataFrame, lists: int | None, ratio: float) -> DataFrame:
        block = ["list", "vector_block", "query_block"]
        searched = _place(queries, index, True, k, replicas, lists or len(index.centroids), ratio).groupBy(*block)
        found = stored.groupBy(*block).cogroup(searched).applyInPandas(
            lambda left, right: search_block(left, right, k), "query_id long, vec_id long, score double")
        best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.distinct().withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    found = materialize(search(queries, lists, ratio))
    # Lists can hold fewer vectors than the sample promises. Queries left short search all of them.
    candidates = usable.select("vec_id").distinct().limit(k + 1).count() - 1
    complete = found.where(F.col("rank") == min(k, candidates)).select(F.col("query_id").alias("vec_id"))
    short = materialize(queries.join(complete, "vec_id", "left_anti"))
    if short.isEmpty() or not candidates:
        return found
    again = search(short, None, float("inf"))
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(again)
