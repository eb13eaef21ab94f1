"""k-means fixed-point laws, grouped fits, degenerate inputs and model round trips."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import kmeans
from cohortlab.plans import starters
from cohortlab.sources.tables import load


def _nearest_ok(model, rows, feats):
    """Every row's cluster is at a minimal distance (ties allowed)."""
    for r in rows:
        cs = model.centres[()]
        d = [sum((r[f] - c[i]) ** 2 for i, f in enumerate(feats)) for c in cs]
        assert d[r["cluster"]] <= min(d) + 1e-9


def test_starter_fit_is_a_fixed_point(spark, small):
    box = load(spark, small, "box_scores")
    starters_df = starters.complete_starter_lines(box)
    model = starters.fit_archetypes(box, 3)
    assert model.converged and len(model.centres[()]) == 3
    assert kmeans.check_fixed_point(model, starters_df)
    assigned = model.assign(starters_df).select(*starters.FEATURES, "cluster").collect()
    _nearest_ok(model, assigned, starters.FEATURES)
    sizes = {}
    for r in assigned:
        sizes[r["cluster"]] = sizes.get(r["cluster"], 0) + 1
    assert [sizes[j] for j in range(3)] == model.sizes[()]
    assert sum(model.sizes[()]) == starters_df.count()


def test_default_fit_ignores_partitioning(spark, small):
    box = starters.complete_starter_lines(load(spark, small, "box_scores"))
    a = kmeans.fit(box, starters.FEATURES, 3)
    b = kmeans.fit(box.repartition(3), starters.FEATURES, 3)
    for x, y in zip(a.centres[()], b.centres[()]):
        assert x == pytest.approx(y, rel=1e-9)


def test_grouped_fit_matches_separate_fits(spark):
    rng = random.Random(3)
    rows = [(g, rng.gauss(g * 10 + (i % 3) * 4, 1.0), rng.gauss(i % 3, 0.5)) for g in range(3) for i in range(90)]
    df = spark.createDataFrame(rows, "g int, x double, y double")
    grouped = kmeans.fit(df, ["x", "y"], 3, group_by=["g"], seed=5)
    assert kmeans.check_fixed_point(grouped, df)
    for g in range(3):
        alone = kmeans.fit(df.where(F.col("g") == g), ["x", "y"], 3, seed=5, init="k-means++")
        got = sorted(grouped.centres[(g,)])
        want = sorted(alone.centres[()])
        for a, b in zip(got, want):
            assert a == pytest.approx(b, rel=1e-9)


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(1.0, 1.0)] * 5 + [(4.0, 5.0)] * 2, "x double, y double")
    for init in ("k-means||", "k-means++"):
        model = kmeans.fit(df, ["x", "y"], 3, init=init)
        assert sorted(model.centres[()]) == [(1.0, 1.0), (4.0, 5.0)]
        assert sorted(model.sizes[()]) == [2, 5]


def test_both_seedings_reach_fixed_points(spark, small):
    box = starters.complete_starter_lines(load(spark, small, "box_scores"))
    for init in ("k-means||", "k-means++"):
        model = kmeans.fit(box, starters.FEATURES, 3, init=init)
        assert model.converged and kmeans.check_fixed_point(model, box)


def test_empty_input_gives_no_clusters(spark):
    df = spark.createDataFrame([], "x double, y double")
    model = kmeans.fit(df, ["x", "y"], 3)
    assert model.centres == {(): []} and model.converged and model.centres_frame(spark).count() == 0


def test_null_features_are_skipped_and_scored_null(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (10.0, 10.0), (None, 1.0)], "x double, y double")
    model = kmeans.fit(df, ["x", "y"], 2)
    out = {(r.x, r.y): r.cluster for r in model.assign(df).collect()}
    assert out[(None, 1.0)] is None
    assert out[(0.0, 0.0)] == out[(0.0, 1.0)] != out[(10.0, 10.0)]


def test_model_round_trip(spark, small, tmp_path):
    box = load(spark, small, "box_scores")
    model = starters.fit_archetypes(box, 3)
    model.save(spark, str(tmp_path / "model"))
    again = kmeans.KMeansModel.load(spark, str(tmp_path / "model"))
    assert again.centres == model.centres
    sample = starters.sample_bench(box)
    before = {r.player_id: r.cluster for r in model.assign(sample).collect()}
    after = {r.player_id: r.cluster for r in again.assign(sample).collect()}
    assert before == after


def test_mllib_scores_agree_with_its_centres(spark, small):
    box = load(spark, small, "box_scores")
    starters_df = starters.complete_starter_lines(box)
    model = kmeans.fit_mllib(starters_df, starters.FEATURES, 3, seed=1000)
    rows = model.assign(starters_df).select(*starters.FEATURES, "cluster").collect()
    assert len(rows) == starters_df.count()
    _nearest_ok(model, rows, starters.FEATURES)


def test_assign_scores_a_stream(spark, small):
    model = kmeans.KMeansModel(("x",), (), kmeans.T.StructType([]), {(): [(0.0,), (10.0,)]})
    stream = spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("value").cast("double").alias("x"))
    assert model.assign(stream).isStreaming


def test_saved_model_scores_in_a_later_call(spark, small, tmp_path):
    box = load(spark, small, "box_scores")
    model = starters.fit_archetypes(box, 3)
    model.save(spark, str(tmp_path / "m"))
    before = {r.player_id: r.cluster for r in model.assign(starters.sample_bench(box)).collect()}
    later = starters.score_bench_with_saved_model(spark, small, str(tmp_path / "m"))
    assert {r.player_id: r.cluster for r in later.collect()} == before


def test_grouped_fit_same_through_join_and_literal_centres(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(g, rng.gauss(g * 3 + (i % 2) * 2, 0.7), rng.gauss(i % 3, 0.4)) for g in range(5) for i in range(40)]
    df = spark.createDataFrame(rows, "g int, x double, y double")
    literal = kmeans.fit(df, ["x", "y"], 3, group_by=["g"], seed=2)
    monkeypatch.setattr(kmeans, "MAX_LITERAL_GROUPS", 0)
    joined = kmeans.fit(df, ["x", "y"], 3, group_by=["g"], seed=2)
    assert joined.converged and literal.converged
    for g in literal.centres:
        for a, b in zip(literal.centres[g], joined.centres[g]):
            assert a == pytest.approx(b, rel=1e-9)
    assert kmeans.check_fixed_point(joined, df)
