"""Pair counts against brute-force enumeration, and shares."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.operators.evaluation import cluster_shares, pair_scores


def _brute(rows):
    tp = fp = fn = 0
    for c1, l1 in rows:
        for c2, l2 in rows:
            if c1 == c2 and l1 == l2:
                tp += 1
            elif c1 == c2:
                fp += 1
            elif l1 == l2:
                fn += 1
    return tp, fp, fn


def test_known_example(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (1, 1)], "cluster int, label int")
    r = pair_scores(df, "cluster", "label").first()
    assert (r.tp, r.fp, r.fn) == (6, 2, 4)
    assert abs(r.precision - 0.75) < 1e-12 and abs(r.recall - 0.6) < 1e-12 and abs(r.f1 - 2 / 3) < 1e-12


def test_counts_stay_exact_past_32_bits(spark):
    df = spark.range(50_000).selectExpr("0 AS cluster", "0 AS label")
    r = pair_scores(df, "cluster", "label").first()
    assert r.tp == 2_500_000_000 and r.fp == 0 and r.fn == 0 and r.f1 == 1.0


def test_empty_input_gives_null_scores(spark):
    df = spark.createDataFrame([], "cluster int, label int")
    r = pair_scores(df, "cluster", "label").first()
    assert (r.tp, r.fp, r.fn) == (0, 0, 0) and r.precision is None and r.f1 is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2)), min_size=1, max_size=30))
def test_matches_pair_enumeration(spark, rows):
    df = spark.createDataFrame(rows, "cluster int, label int")
    r = pair_scores(df, "cluster", "label").first()
    assert (r.tp, r.fp, r.fn) == _brute(rows)


def test_shares_sum_to_one(spark):
    df = spark.createDataFrame([("a", 0), ("a", 1), ("a", 1), ("b", 2)], "side string, cluster int")
    shares = cluster_shares(df, ["side"]).collect()
    for side in ("a", "b"):
        assert abs(sum(r.share for r in shares if r.side == side) - 1.0) < 1e-12
