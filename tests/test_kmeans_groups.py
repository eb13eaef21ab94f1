"""K-means of many groups: every group's clusters are a fixed point, large groups included."""

from __future__ import annotations

import numpy as np

from cohortlab.operators.kmeans_groups import fit_groups
from cohortlab.plans import players
from tests.conftest import duck


def _check(groups, found, k):
    """The laws of k-means for {group: rows} and {group: [(centre, size)]}."""
    assert groups.keys() == found.keys()
    for g, rows in groups.items():
        x, centres = np.array(rows, float), np.array([c for c, _ in found[g]])
        assert len(centres) == min(k, len(np.unique(x, axis=0))) and sum(n for _, n in found[g]) == len(x)
        square = ((x[:, None] - centres) ** 2).sum(axis=2)
        nearest = np.isclose(square, square.min(axis=1, keepdims=True), atol=1e-9)
        if (nearest.sum(axis=1) == 1).all():
            own = nearest.argmax(axis=1)
            assert np.bincount(own, minlength=len(centres)).tolist() == [n for _, n in found[g]]
            assert np.allclose(centres, [x[own == j].mean(axis=0) for j in range(len(centres))])


def test_many_groups(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i) % 40 or None, float(a), float(b)) for i, (a, b) in enumerate(rng.integers(0, 12, size=(1500, 2)))]
    rows += [(77, float(i % 90), float(i)) for i in range(900)]  # more distinct points than a task may hold here
    rows += [(1, None, 2.0), (1, float("nan"), 2.0), (99, None, None), (98, 4.0, 4.0)]
    frame = spark.createDataFrame(rows, "g int, x double, y double").repartition(6)
    got = {}
    for r in fit_groups(frame, ["x", "y"], 3, ["g"], largest=500).orderBy("g", "cluster").collect():
        got.setdefault(r.g, []).append(((r.x, r.y), r["size"]))
    groups = {}
    for g, x, y in rows:
        if x is not None and x == x:
            groups.setdefault(g, []).append((x, y))
    _check(groups, got, 3)
    assert fit_groups(frame.limit(0), ["x", "y"], 3, ["g"]).count() == 0


def test_player_game_types(spark, small):
    rows = duck(small).execute("""
        SELECT player_id, reb, ast, pts FROM (
          SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY ingested_at DESC) AS r FROM box_scores
        ) WHERE r = 1 AND player_id <> 0 AND reb IS NOT NULL AND ast IS NOT NULL AND pts IS NOT NULL AND minutes IS NOT NULL""").fetchall()
    groups, got = {}, {}
    for player, *x in rows:
        groups.setdefault(player, []).append(tuple(x))
    for r in players.player_game_types(spark, small).orderBy("player_id", "game_type").collect():
        held = got.setdefault(r.player_id, [])
        assert r.game_type == len(held) and r.share == r.games / len(groups[r.player_id]) and (not held or held[-1][0][2] <= r.pts)
        held.append(((r.reb, r.ast, r.pts), r.games))
    _check(groups, got, 3)
