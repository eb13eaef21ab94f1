"""Several numbers of clusters at once: every fit is a fixed point and more clusters never fit worse."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortlab.operators.cluster_counts import fit_counts
from cohortlab.plans import starters
from cohortlab.sources.tables import load


def _check(rows, found, features, counts):
    """The laws of k-means, worked out from all rows."""
    x = np.array([r for r in rows if None not in r and not np.isnan(r).any()], float)
    by_k, before = {}, np.inf
    for r in found:
        by_k.setdefault(r["k"], []).append(r)
    assert sorted(by_k) == sorted(counts)
    for k in sorted(by_k):
        own = sorted(by_k[k], key=lambda r: r["cluster"])
        assert [r["cluster"] for r in own] == list(range(min(k, len(np.unique(x, axis=0)))))
        centres = np.array([[r[f] for f in features] for r in own])
        square = ((x[:, None] - centres) ** 2).sum(axis=2)
        assert sum(r["size"] for r in own) == len(x) and all(r["size"] for r in own)
        assert sum(r["squared_error"] for r in own) == pytest.approx(square.min(axis=1).sum(), abs=1e-6)
        nearest = square.argmin(axis=1)
        if len(np.unique(np.sort(square, axis=1)[:, :2].round(9), axis=0)) and (np.diff(np.sort(square, axis=1)[:, :2]) > 1e-9).all():
            assert [r["size"] for r in own] == np.bincount(nearest, minlength=len(own)).tolist()
            assert np.allclose(centres, [x[nearest == j].mean(axis=0) for j in range(len(own))])
        total = sum(r["squared_error"] for r in own)
        assert total <= before
        before = total


@pytest.mark.parametrize("seed", range(4))
def test_random_rows(spark, seed):
    rng = random.Random(seed)
    rows = [(float(rng.choice((0, 0, 50)) + rng.randrange(9)), rng.random() * 20) for _ in range(150)]
    rows += [(None, 1.0), (float("nan"), 1.0), rows[0]]
    found = fit_counts(spark.createDataFrame(rows, "x double, y double"), ["x", "y"], list(range(1, 8)), seed).collect()
    _check(rows, found, ["x", "y"], range(1, 8))


def test_few_points_and_none(spark):
    few = spark.createDataFrame([(1.0,), (1.0,), (5.0,)], "x double")
    found = sorted((r.k, r.x, r["size"], r.squared_error) for r in fit_counts(few, ["x"], [2, 4]).collect())
    assert found == [(2, 1.0, 2, 0.0), (2, 5.0, 1, 0.0), (4, 1.0, 2, 0.0), (4, 5.0, 1, 0.0)]
    assert fit_counts(few.limit(0), ["x"], [2]).count() == 0


def test_starter_archetypes(spark, small):
    box = starters.complete_starter_lines(load(spark, small, "box_scores")).select(*starters.FEATURES)
    _check([tuple(r) for r in box.collect()], starters.archetype_count_comparison(spark, small).collect(), starters.FEATURES, range(2, 9))
