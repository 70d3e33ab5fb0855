"""Nearest vectors against brute force, on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def made_up_vectors() -> list[tuple]:
    """Odd rows: unusable vectors, many copies, one repeated row, shorter and much longer vectors, a missing id."""
    pick = np.random.default_rng(3)
    rows = [(i, v.tolist(), "own") for i, v in enumerate(pick.normal(size=(300, 6)).round(2))]
    rows += [(300 + i, rows[5][1], None) for i in range(150)]
    odd = [None, [], [0.0] * 6, [1.0, None] + [0.0] * 4, [float("nan")] + [1.0] * 5, [float("inf")] + [1.0] * 5, [1.0, 2.0], [90.0] * 6]
    rows += [(1000 + 10 * i, v, None) for i, v in enumerate(odd)]
    return rows + [rows[20], (None, [1.0] * 6, None)]


def brute_force(rows: list[tuple], k: int, every: int) -> dict[int, list[int]]:
    usable = {i: np.pad(np.array(v, float), (0, 6 - len(v))) for i, v, _ in rows
              if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    score = {i: {j: float((v.astype(np.float32).astype(float) * u.astype(np.float32).astype(float)).sum())
                 for j, u in usable.items() if j != i} for i, v in usable.items() if i % every == 0}
    return {i: sorted(s, key=lambda j: (-round(s[j], 12), j))[:k] for i, s in score.items()}


@pytest.fixture
def small_parts(monkeypatch):
    """Shards and leaves of a few rows, so that the small table has many of them."""
    monkeypatch.setattr(nearest, "SHARD_ROWS", 20)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 4)


def test_factor_one_finds_all_nearest_vectors(spark, small_parts):
    vectors = spark.createDataFrame(made_up_vectors(), SCHEMA).repartition(3)
    found = {}
    for row in nearest.nearest_vectors(vectors, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert found == brute_force(made_up_vectors(), 7, 10)


def test_greater_factor_still_finds_most(spark, small_parts):
    vectors = spark.createDataFrame(made_up_vectors()[:300], SCHEMA)
    want = brute_force(made_up_vectors()[:300], 5, 3)
    found = nearest.nearest_vectors(vectors, F.col("vec_id") % 3 == 0, k=5, relax=1.5).collect()
    assert sum(r.vec_id in want[r.query_id] for r in found) >= 0.9 * sum(map(len, want.values()))


def test_fewer_candidates_than_wanted_and_empty_tables(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], None), (1, [0.5, 1.0], None)], SCHEMA)
    rows = nearest.nearest_vectors(two, F.lit(True), k=20).orderBy("query_id").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 0.5), (1, 1, 0, 0.5)]
    assert nearest.nearest_vectors(two.limit(0), F.lit(True)).collect() == []
    assert nearest.nearest_vectors(two, F.lit(None).cast("boolean")).collect() == []
