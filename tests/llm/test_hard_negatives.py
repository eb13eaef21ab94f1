"""Mined triplets against comparing every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank int"


def _triplets(ids, x, labels, every):
    """{(anchor, positive, rank): (negative, positive score, negative score)} from all scores."""
    score, out = x @ x.T, {}
    for a in np.flatnonzero(ids % every == 0):
        order = np.lexsort((ids, -score[a]))
        near = [i for i in order if labels[i] == labels[a] and i != a][:5]
        for p in near:
            s = score[a, p]
            fits = [i for i in order if labels[i] != labels[a] and 30 * s <= 100 * score[a, i] <= 90 * s][:10]
            out.update({(int(ids[a]), int(ids[p]), r): (int(ids[i]), int(s), int(score[a, i])) for r, i in enumerate(fits, 1)})
    return out


@pytest.mark.parametrize("clustered", [False, True])
def test_equals_comparing_all_rows(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2000, 12)) + (8 * rng.normal(size=(20, 12))[rng.integers(0, 20, 2000)] if clustered else 0)
    vectors[700:1200] = vectors[5]  # one vector many times
    ids, labels = np.arange(2000) * 3, rng.integers(0, 4, 2000)
    rows = [(int(i), v.tolist(), int(label), 0) for i, v, label in zip(ids, vectors, labels)]
    odd = [(7, None, 1, 0), (10, [1.0] * 12, None, 0), (13, [float("nan")] * 12, 1, 0), (16, [None] * 12, 1, 0), (None, [1.0] * 12, 1, 0),
           (19, [1.0], 1, 0), (22, [], 1, 0), (25, [1e30] * 12, 1, 0)]
    frame = spark.createDataFrame([*rows, *odd, rows[0], rows[4]], SCHEMA).repartition(7)
    got = hard_negatives.mine(frame, F.col("vec_id") % 100 == 0).collect()
    found = {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in got}
    assert len(found) == len(got) and found == _triplets(ids, np.floor(256 * vectors).astype(int), labels, 100)


def test_a_small_sample_gives_the_same_rows(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=6).tolist(), i % 3, 0) for i in range(900)]
    data = spark.createDataFrame(rows, "vec_id long, vector array<double>, label long, rank int").selectExpr(
        "vec_id", "label", "transform(vector, c -> floor(256 * c)) as embedding", "0D as square", "vec_id % 50 = 0 as anchor")
    packed = data.mapInArrow(hard_negatives._packed, "vec_id long, label long, vector binary, square double, anchor boolean")
    packed = packed.drop("square").withColumn("square", F.lit(3e6))
    asked = packed.where("anchor").selectExpr("*", "array(1000D, -5e4D) as low", "array(9e4D, 0D) as high")
    results = []
    for sampled, leaf in ((900, 2000), (900, 20), (60, 10)):
        index = hard_negatives.indexed(packed, sampled, 4, leaf)
        results.append(sorted(map(tuple, hard_negatives.search(index, asked, False, 7, 2).collect())))
    assert results[0] == results[1] == results[2] and len(results[0]) == 18 * 2 * 7


def test_rings_leave_out_far_leaves():
    rng = np.random.default_rng(8)
    centres = 50 * rng.normal(size=(30, 5))
    vectors = np.floor(centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 5)))
    longest = float((vectors ** 2).sum(axis=1).max())
    flat = hard_negatives.lifted(vectors, longest)
    tree = hard_negatives.grow(flat, 4, 50)
    for at, rows, distance, side in hard_negatives.descend(tree, flat):
        for i in np.unique(side):
            tree[at].least[:, i], tree[at].most[:, i] = distance[side == i].min(axis=0), distance[side == i].max(axis=0)
    leaf, own = hard_negatives.leaves(tree, flat), vectors[:40]
    score = own @ vectors.T
    low, high = np.quantile(score, 0.9, axis=1)[:, None], np.quantile(score, 0.92, axis=1)[:, None]
    anchor, seen = hard_negatives.visited(tree, own, low, high, longest)
    pairs = set(zip(anchor.tolist(), seen.tolist()))
    needed = {(a, int(leaf[r])) for a, r in zip(*np.nonzero((score >= low) & (score <= high)))}
    assert needed <= pairs and len(pairs) < 0.6 * 40 * (leaf.max() + 1)


def test_empty_and_single_rows(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, 0)], SCHEMA)
    assert hard_negatives.mine(one, F.col("vec_id") == 0).count() == 0
    assert hard_negatives.mine(one.limit(0), F.col("vec_id") == 0).count() == 0
