"""Global ranks, equal-count bands and approximate bands."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlab.operators.ranking import approx_bands, equal_count_bands, global_rank


def test_band_sizes(spark):
    for n, sizes in [(9, [3, 3, 3]), (10, [4, 3, 3]), (11, [4, 4, 3])]:
        df = spark.range(n).withColumn("h", F.lit(1.0))
        banded = equal_count_bands(df, ["h", "id"], 3)
        counts = dict(banded.groupBy("band").count().collect())
        assert [counts[b] for b in range(3)] == sizes


def test_rank_matches_sorting_across_buckets(spark):
    rng = random.Random(1)
    rows = [(i, float(rng.randint(0, 20))) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, h double").repartition(5)
    ranked = global_rank(df, ["h", "id"], "r", rows_per_bucket=97)
    got = {r.id: r.r for r in ranked.collect()}
    want = {i: pos for pos, (i, _) in enumerate(sorted(rows, key=lambda t: (t[1], t[0])))}
    assert got == want


def test_ties_split_by_key(spark):
    df = spark.createDataFrame([(i, 200.0) for i in range(10)], "id long, h double")
    got = {r.id: r.band for r in equal_count_bands(df, ["h", "id"], 3).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1, 5: 1, 6: 1, 7: 2, 8: 2, 9: 2}


def test_approx_bands_within_rank_error(spark):
    rng = random.Random(7)
    rows = [(i, float(rng.choice([180, 190, 190, 200, 205, 210]))) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, h double")
    exact = {r.id: r.band for r in equal_count_bands(df, ["h", "id"], 3).collect()}
    approx = {r.id: r.band for r in approx_bands(df, "h", "id", 3).collect()}
    order = sorted(rows, key=lambda t: (t[1], t[0]))
    rank = {i: p for p, (i, _) in enumerate(order)}
    n = len(rows)
    edges = [1000, 2000]
    for i, b in approx.items():
        if b != exact[i]:
            assert abs(b - exact[i]) == 1
            assert min(abs(rank[i] - e) for e in edges) <= 0.01 * n
