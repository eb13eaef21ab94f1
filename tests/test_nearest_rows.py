"""Nearest rows against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlab.operators import nearest_rows as module
from cohortlab.operators.nearest_rows import nearest_rows

SCHEMA = "id long, who string, x double, y double, z double"


@pytest.mark.parametrize("spread", [0.0, 1.0, 40.0])
def test_equals_comparing_all(spark, spread):
    rng = np.random.default_rng(3)
    x = spread * rng.integers(-3, 4, size=(600, 3)) + rng.normal(size=(600, 3)).round(1)
    x[100:250] = x[0]  # ties
    rows = [(i, None if i % 50 == 0 else f"n{i % 17}", *map(float, v)) for i, v in enumerate(x)]
    asking, found = spark.createDataFrame(rows[::5], SCHEMA), spark.createDataFrame(rows[:550], SCHEMA)
    got = {(r.id, r.place): (r.found_key, r.found_name) for r in nearest_rows(asking, found, "id", "who", ["x", "y", "z"], 4, pivots=6).collect()}
    expected = {}
    for i, who, *v in rows[::5]:
        near = sorted((round(float(np.sqrt(sum((a - b) ** 2 for a, b in zip(v, w)))), 9), j, name) for j, name, *w in rows[:550] if name != who)[:4]
        expected |= {(i, place): (j, name) for place, (_, j, name) in enumerate(near, 1)}
    assert got == expected


def test_many_blocks_and_tasks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 40)
    monkeypatch.setattr(module, "TASK_PAIRS", 20000)
    x = np.random.default_rng(5).integers(0, 9, size=(500, 3)).astype(float)
    x[:200] = x[0]  # more copies than one block holds
    frame = spark.createDataFrame([(i, f"n{i}", *map(float, v)) for i, v in enumerate(x)], SCHEMA)
    near = nearest_rows(frame, frame, "id", "who", ["x", "y", "z"], 3, pivots=4)
    got = {(r.id, r.place): r.found_key for r in near.collect()}
    away = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2)).round(9)
    np.fill_diagonal(away, np.inf)
    assert got == {(i, place): int(j) for i in range(500) for place, j in enumerate(np.argsort(away[i], kind="stable")[:3], 1)}


def test_far_rings_are_left_out(spark):
    rows = [(i, str(i), float(1000 * (i % 10)), float(i), 0.0) for i in range(500)]
    frame = spark.createDataFrame(rows, SCHEMA)
    near = nearest_rows(frame, frame, "id", "who", ["x", "y", "z"], 2)
    near.collect()
    assert near.where("distance > 20").isEmpty() and near.count() == 1000


def test_few_rows(spark):
    frame = spark.createDataFrame([(1, "a", 0.0, 0.0, 0.0), (2, "b", 1.0, 0.0, 0.0)], SCHEMA)
    assert [tuple(r) for r in nearest_rows(frame, frame, "id", "who", ["x", "y"], 3).orderBy("id").collect()] == [(1, 1, 2, "b", 1.0), (2, 1, 1, "a", 1.0)]
    assert nearest_rows(frame, frame.limit(0), "id", "who", ["x"], 3).count() == 0
