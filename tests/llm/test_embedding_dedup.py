"""Near-duplicate vectors against all pairs of a small made-up table."""

import numpy as np

from shoppulse.llm import embedding_dedup
from shoppulse.llm.embedding_dedup import near_duplicate_vectors, unit_rows

ODD = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, []), (9006, [1.0]), (None, [1.0] * 24)]


def made_up_vectors(random):
    """Lone vectors, chains whose ends are far apart, one large tight group, exact and scaled copies."""
    lone = random.normal(size=(1500, 24))
    chains = [start + step * side for start, side in random.normal(size=(60, 2, 24)) for step in np.arange(0, 1.2, 0.2)]
    tight = lone[0] + 0.05 * random.normal(size=(400, 24))
    return np.vstack([lone, chains, tight, np.tile(lone[1], (50, 1)), 3 * lone[2:20], 1e-200 * lone[20:22]])


def brute_force(vectors, threshold=0.95):
    units = unit_rows(vectors)
    linked = units @ units.T >= threshold
    component = np.arange(len(units))
    while True:
        low = np.where(linked, component, len(units)).min(axis=1)
        if np.array_equal(low, component):
            return linked.sum(axis=1) - 1, component
        component = low


def check(spark, vectors, least):
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(i, v, 1) for i, v in ODD]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, keys int"))
    by_id = {r["vec_id"]: r for r in found.collect()}
    assert len(by_id) == len(rows) and found.count() == len(rows)
    for i, _ in ODD:
        assert tuple(by_id[i])[1:] == (0, i, True)
    links, component = brute_force(vectors)
    got = np.array([by_id[i]["n_links"] for i in range(len(vectors))])
    assert (got <= links).all() and got.sum() >= least * links.sum()
    same = np.array([by_id[i]["component_id"] for i in range(len(vectors))])
    assert (same >= component).all() and (same == component).mean() >= least
    assert all(by_id[i]["kept"] == (by_id[i]["component_id"] == i) for i in range(len(vectors)))


def test_finds_nearly_all_links_and_no_others(spark):
    check(spark, made_up_vectors(np.random.default_rng(3)), 0.98)


def test_large_buckets_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 60)
    check(spark, made_up_vectors(np.random.default_rng(4)), 0.98)


def test_vectors_with_a_common_direction(spark):
    random = np.random.default_rng(5)
    check(spark, 1.5 * random.normal(size=24) + random.normal(size=(800, 24)), 0.9)


def test_tiny_tables(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, near_duplicate_vectors(frame).collect())) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert near_duplicate_vectors(frame.limit(0)).count() == 0
    assert near_duplicate_vectors(frame.where("vec_id = 3")).collect()[0]["n_links"] == 0
