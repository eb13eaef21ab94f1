"""Facilitator tiers: the published ten-player example and edge cases."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlab.operators.exact_split import best_labels
from cohortlab.plans import facilitators
from cohortlab.sources.tables import load

# Ten players, in scoring order, with usage and assists per game; ppg is any
# strictly falling value. Expected tiers are the known answer for this roster.
GOLDEN = [
    (116, "DeMar DeRozan", "G-F", 23.9, 7.3, "Primary"),
    (337, "Dejounte Murray", "G", 23.7, 5.2, "Primary"),
    (240, "Keldon Johnson", "F-G", 20.6, 2.0, "Secondary"),
    (5, "LaMarcus Aldridge", "C-F", 22.7, 1.7, "Secondary"),
    (325, "Patty Mills", "G", 20.5, 2.5, "Secondary"),
    (489, "Derrick White", "G", 23.1, 3.5, "Secondary"),
    (477, "Lonnie Walker IV", "G-F", 19.4, 1.7, "Secondary"),
    (161, "Rudy Gay", "F-G", 23.3, 1.5, "Secondary"),
    (382, "Jakob Poeltl", "C", 12.3, 1.9, "Tertiary"),
    (471, "Devin Vassell", "G-F", 13.9, 1.1, "Tertiary"),
]
CENTRES = {"Primary": (23.8, 6.25), "Secondary": (21.6, 2.15), "Tertiary": (13.1, 1.5)}


def _roster(spark, extra=()):
    rows = [
        (pid, name, "San", pos, usg, apg, 30.0 - i, 2021)
        for i, (pid, name, pos, usg, apg, _) in enumerate(GOLDEN)
    ] + list(extra)
    return spark.createDataFrame(
        rows, "player_id long, player_name string, team string, position string, usg_pct double, apg double, ppg double, season int"
    )


def test_golden_tiers(spark):
    top = facilitators._with_leader(facilitators.top_scorers(facilitators.candidates(_roster(spark), "San", 2021), []), [])
    members, centres = facilitators.tiers(top, [], 3)
    got = {r.player_id: r.tier for r in members.collect()}
    assert got == {pid: tier for pid, _, _, _, _, tier in GOLDEN}
    for r in centres.collect():
        assert (r.usg_pct, r.apg) == pytest.approx(CENTRES[r.tier], abs=1e-6)


def test_better_passer_outside_top_ten_does_not_lead(spark):
    # An invented eleventh scorer with the best assists, made up for the test.
    extra = [(900, "Bench Passer", "San", "G", 15.0, 9.0, 1.0, 2021)]
    top = facilitators._with_leader(
        facilitators.top_scorers(facilitators.candidates(_roster(spark, extra), "San", 2021), []), []
    )
    assert top.agg({"_leader": "max"}).first()[0] == 7.3
    members, _ = facilitators.tiers(top, [], 3)
    assert {r.player_id: r.tier for r in members.collect()}[116] == "Primary"


def test_exact_split_beats_every_labelling():
    rng = np.random.default_rng(0)
    pts = rng.normal(size=(7, 2))
    labels = best_labels(pts, 3)

    def sse(lab):
        return sum(((pts[lab == j] - pts[lab == j].mean(axis=0)) ** 2).sum() for j in range(3))

    best = sse(labels)
    for code in range(3**7):
        lab = np.array([(code // 3**i) % 3 for i in range(7)])
        if len(set(lab)) == 3:
            assert best <= sse(lab) + 1e-9


def test_too_few_distinct_points():
    assert best_labels(np.array([[1.0, 1.0], [1.0, 1.0], [2.0, 2.0]]), 3) is None


def test_equal_assists_centres_get_different_tiers(spark):
    # Two groups with the same assists centre: the higher usage takes the nearer tier.
    rows = [
        (1, "A", "San", "G", 30.0, 5.0, 20.0, 2021),
        (2, "B", "San", "G", 30.0, 5.0, 19.0, 2021),
        (3, "C", "San", "G", 10.0, 5.0, 18.0, 2021),
        (4, "D", "San", "G", 10.0, 5.0, 17.0, 2021),
        (5, "E", "San", "G", 20.0, 1.0, 16.0, 2021),
    ]
    df = spark.createDataFrame(
        rows, "player_id long, player_name string, team string, position string, usg_pct double, apg double, ppg double, season int"
    )
    top = facilitators._with_leader(facilitators.top_scorers(facilitators.candidates(df, "San", 2021), []), [])
    members, _ = facilitators.tiers(top, [], 3)
    got = {r.player_id: r.tier for r in members.collect()}
    assert got[1] == got[2] == "Primary" and got[3] == got[4] == "Secondary" and got[5] == "Tertiary"


def test_larger_groups_are_split_exactly():
    # Three tight bunches, and one line of points where the best cuts are known.
    rng = np.random.default_rng(1)
    bunches = np.vstack([rng.normal(c, 0.1, size=(8, 2)) for c in ((0, 0), (5, 0), (0, 5))])
    labels = best_labels(bunches, 3)
    assert [len(set(labels[i : i + 8])) for i in (0, 8, 16)] == [1, 1, 1] and len(set(labels)) == 3
    line = np.array([[float(i), 0.0] for i in range(18)])
    assert sorted(np.bincount(best_labels(line, 3))) == [6, 6, 6]


def test_members_need_one_scan_and_one_python_pass(spark, small):
    plan = facilitators.facilitator_tiers_all_teams(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("FlatMapGroupsIn") == 1


def test_team_profiles_follow_from_the_tiers(spark, small):
    primary = {}
    for r in facilitators.facilitator_tiers_all_teams(spark, small).where("tier = 'Primary'").collect():
        primary.setdefault((r.team, r.season), []).append((r.usg_pct, r.apg))
    centres = {key: np.mean(rows, axis=0) for key, rows in primary.items()}
    profiles = facilitators.team_facilitator_profile(spark, small).collect()
    assert len(profiles) == len(centres)
    for r in profiles:
        league = np.mean([c for (_, season), c in centres.items() if season == r.season], axis=0)
        assert (r.usg_pct, r.apg) == pytest.approx(tuple(centres[r.team, r.season]))
        assert (r.league_usg_pct, r.league_apg) == pytest.approx(tuple(league)) and r.players == len(primary[r.team, r.season])


def test_league_tiers_are_ordered_by_closeness_to_the_best_passer(spark, small, tmp_path):
    names = ("A", "B", "C", "D", "E")
    rows = facilitators.league_facilitator_tiers(spark, small, names, output=str(tmp_path / "out"))
    complete = load(spark, small, "roster").where("usg_pct is not null and apg is not null")
    assert rows.count() == complete.count()
    best = {r.season: r.best for r in complete.groupBy("season").agg({"apg": "max"}).toDF("season", "best").collect()}
    gaps = {}
    for r in spark.read.parquet(str(tmp_path / "out/centres")).orderBy("season", "tier").collect():
        gaps.setdefault(r.season, []).append(best[r.season] - r.apg)
    assert all(len(g) == 5 and g == sorted(g) for g in gaps.values()) and set(gaps) == set(best)
