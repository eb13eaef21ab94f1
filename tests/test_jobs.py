"""Laws that the clustering jobs' results must satisfy, checked on the registered jobs.

k-means answers are not unique, so these tests check what any correct answer
obeys: sizes add up, each row sits at a nearest centre, each centre is the
mean of its rows, shares of a side sum to one, and side outputs agree.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import cohorts, facilitators, heights, starters
from cohortlab.sources.tables import load


def _assert_fixed_point(rows, feats, centres, tol=1e-6):
    """rows: (features..., cluster); centres: {cluster: features}."""
    sums = defaultdict(lambda: [0.0] * len(feats))
    counts = defaultdict(int)
    for r in rows:
        x = [r[f] for f in feats]
        d = {j: sum((a - b) ** 2 for a, b in zip(x, c)) for j, c in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
        counts[r["cluster"]] += 1
        for i, v in enumerate(x):
            sums[r["cluster"]][i] += v
    assert set(counts) == set(centres)
    for j, c in centres.items():
        mean = [s / counts[j] for s in sums[j]]
        assert mean == pytest.approx(list(c), rel=tol, abs=tol)
    return counts


def test_starter_centres_and_assignments_agree(spark, small):
    centres_df = starters.starter_archetype_centres(spark, small).collect()
    centres = {r.cluster: tuple(r[f] for f in starters.FEATURES) for r in centres_df}
    assigned = starters.starter_assignments(spark, small).collect()
    counts = _assert_fixed_point(assigned, starters.FEATURES, centres)
    assert {r.cluster: r.size for r in centres_df} == dict(counts)
    assert sum(counts.values()) == starters.starter_rows(spark, small).count()


def test_bench_shares_sum_to_one(spark, small):
    rows = starters.bench_archetype_shares(spark, small).collect()
    for side in ("starter", "bench"):
        assert math.isclose(sum(r.share for r in rows if r.side == side), 1.0)
    total_bench = sum(r.rows for r in rows if r.side == "bench")
    assert total_bench == starters.bench_rows(spark, small).count()


def test_bench_sample_is_first_line_of_smallest_ids(spark, small):
    sample = {r.player_id: r for r in starters.bench_sample(spark, small).collect()}
    bench = (
        load(spark, small, "box_scores")
        .where(F.col("start_position").isNull())
        .where("reb IS NOT NULL AND ast IS NOT NULL AND pts IS NOT NULL AND minutes IS NOT NULL")
        .select("player_id", "game_id", "team_id", "ingested_at", "reb", "ast", "pts")
        .collect()
    )
    ids = sorted({r.player_id for r in bench})[:200]
    assert sorted(sample) == ids
    for pid in ids:
        first = min((r for r in bench if r.player_id == pid), key=lambda r: (r.game_id, r.team_id, r.ingested_at))
        got = sample[pid]
        assert (got.game_id, got.team_id, got.reb, got.ast, got.pts) == (
            first.game_id, first.team_id, first.reb, first.ast, first.pts
        )


def test_veteran_fit_and_rookie_scores(spark, medium):
    centres_df = cohorts.veteran_centres(spark, medium).collect()
    centres = {r.cluster: (r.ast_pct, r.usg_pct) for r in centres_df}
    assert len(centres) == 5
    assert sum(r.size for r in centres_df) == cohorts.veteran_features(spark, medium).count()
    rookies = cohorts.rookie_assignments(spark, medium).collect()
    features = {(r.row_id, r.year_start): r for r in cohorts.rookie_features(spark, medium).collect()}
    assert len(rookies) == len(features)
    shares = cohorts.cohort_shares(spark, medium).collect()
    for cohort in ("veteran", "rookie"):
        assert math.isclose(sum(r.share for r in shares if r.cohort == cohort), 1.0)
    assert sum(r.rows for r in shares if r.cohort == "rookie") == len(features)


def test_height_jobs_agree(spark, small):
    centres_df = heights.height_cluster_centres(spark, small).collect()
    profiles = heights.height_profiles(spark, small)
    assigned = heights.height_cluster_assignments(spark, small)
    rows = assigned.join(profiles.select("row_id", *heights.MEASURES), "row_id").collect()
    centres = {r.cluster: tuple(r[f] for f in heights.MEASURES) for r in centres_df}
    counts = _assert_fixed_point(rows, heights.MEASURES, centres)
    cont = heights.height_contingency(spark, small).collect()
    assert sum(r.profiles for r in cont) == profiles.count()
    assert {j: sum(r.profiles for r in cont if r.cluster == j) for j in counts} == dict(counts)
    score = heights.height_agreement(spark, small).first()
    n = profiles.count()
    by_pair = defaultdict(int)
    for r in cont:
        by_pair[(r.cluster, r.band)] += r.profiles
    tp = sum(v * v for v in by_pair.values())
    assert score.tp == tp and score.tp + score.fp == sum(
        sum(v for (c, _), v in by_pair.items() if c == j) ** 2 for j in counts
    )
    assert 0 < score.f1 <= 1 and n > 0


def test_facilitator_tiers_for_every_team(spark, small):
    rows = facilitators.facilitator_tiers_all_teams(spark, small).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.team, r.season)].append(r)
    top = facilitators.team_top_scorers_all_teams(spark, small).collect()
    sizes = defaultdict(int)
    for r in top:
        sizes[(r.team, r.season)] += 1
    for key, members in groups.items():
        assert len(members) == sizes[key]
        assert {m.tier for m in members} == {"Primary", "Secondary", "Tertiary"}


def test_archetype_spread_matches_brute_force(spark, small):
    centres = {r.cluster: tuple(r[f] for f in starters.FEATURES) for r in starters.starter_archetype_centres(spark, small).collect()}
    spread = {r.cluster: r for r in starters.starter_archetype_spread(spark, small).collect()}
    sums = defaultdict(float)
    counts = defaultdict(int)
    for r in starters.starter_rows(spark, small).collect():
        x = [r[f] for f in starters.FEATURES]
        d = {j: sum((a - b) ** 2 for a, b in zip(x, c)) for j, c in centres.items()}
        j = min(d, key=lambda c: (d[c], c))
        sums[j] += d[j]
        counts[j] += 1
    for j, r in spread.items():
        assert r.size == counts[j]
        assert r.within_ss == pytest.approx(sums[j], rel=1e-9)
        assert r.mean_sq_distance == pytest.approx(sums[j] / counts[j], rel=1e-9)


def test_archetype_drift_matches_nearest_previous_centre(spark, small):
    centres = defaultdict(dict)
    for r in starters.starter_archetypes_by_season(spark, small).collect():
        centres[r.season][r.cluster] = tuple(r[f] for f in starters.FEATURES)
    drift = starters.archetype_season_drift(spark, small).collect()
    expected = 0
    for season, cs in centres.items():
        if season - 1 in centres:
            expected += len(cs)
    assert len(drift) == expected
    for r in drift:
        here = centres[r.season][r.cluster]
        prev = centres[r.season - 1]
        d = {j: math.dist(here, c) for j, c in prev.items()}
        assert r.drift == pytest.approx(min(d.values()), rel=1e-9, abs=1e-12)
        assert d[r.prev_cluster] == pytest.approx(min(d.values()), rel=1e-9, abs=1e-12)


def test_approximate_counts_within_stated_error(spark, medium):
    from cohortlab.plans import players

    exact = {r.cohort: r.pairs for r in cohorts.cohort_sizes(spark, medium).collect()}
    approx = {r.cohort: r.approx_pairs for r in cohorts.approx_cohort_sizes(spark, medium).collect()}
    assert set(exact) == set(approx)
    for c in exact:
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    box = load(spark, medium, "box_scores")
    exact_team = {r.team_id: r.n for r in box.groupBy("team_id").agg(F.countDistinct("player_id").alias("n")).collect()}
    approx_team = {r.team_id: r.approx_players for r in players.approx_distinct_players_by_team(spark, medium).collect()}
    assert set(exact_team) == set(approx_team)
    for t in exact_team:
        assert abs(approx_team[t] - exact_team[t]) <= 0.05 * exact_team[t]


def test_all_teams_tiers_match_single_team_runs(spark, small, tmp_path):
    every = facilitators.facilitator_tiers_all_teams(spark, small).collect()
    picked = sorted({(r.team, r.season) for r in every})[:3]
    for i, (team, season) in enumerate(picked):
        one = facilitators.facilitator_tiers(spark, small, team=team, season=season, output=str(tmp_path / f"t{i}"))
        want = sorted((r.scoring_rank, r.player_id, r.tier) for r in one.collect())
        got = sorted((r.scoring_rank, r.player_id, r.tier) for r in every if (r.team, r.season) == (team, season))
        assert got == want
