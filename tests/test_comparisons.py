"""Rookies' second seasons and choices of height measures, against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from cohortlab.plans import cohorts, heights
from cohortlab.sources.tables import load


def test_rookies_rows_of_both_seasons_are_placed_by_one_fit(spark, medium, tmp_path):
    got = cohorts.rookie_progression(spark, medium, output=str(tmp_path / "out")).collect()
    centres = {r.cluster: (r.ast_pct, r.usg_pct) for r in spark.read.parquet(str(tmp_path / "out/centres")).collect()}
    rows = defaultdict(list)
    for r in load(spark, medium, "season_stats").select("row_id", "player", "year", "tm").collect():
        rows[r.player, r.year].append(r)
    for key, found in rows.items():
        rows[key] = [r for r in found if r.tm == "TOT"] or found
    starts = {(r.player_name, r.year_start) for r in load(spark, medium, "players").collect() if r.year_start >= cohorts.CUTOFF}
    want = {(a.row_id, b.row_id) for name, year in starts for a in rows.get((name, year), []) for b in rows.get((name, year + 1), [])}
    assert want and {(r.first_row_id, r.second_row_id) for r in got} == want and len(got) == len(want)
    for r in got:
        for point, cluster in (((r.first_ast_pct, r.first_usg_pct), r.first_cluster), ((r.second_ast_pct, r.second_usg_pct), r.second_cluster)):
            assert math.dist(point, centres[cluster]) == pytest.approx(min(math.dist(point, c) for c in centres.values()))


def test_choices_of_height_measures(spark, small, tmp_path):
    choices = {"shots": ("fga", "fta"), "named": heights.MEASURES}
    got = {r.measures: r for r in heights.height_measure_comparison(spark, small, choices, output=str(tmp_path / "out")).collect()}
    assert set(got) == set(choices)
    assert got["named"].profiles == heights.height_profiles(spark, small).count()
    one = heights.height_agreement(spark, small, output=str(tmp_path / "one")).first()
    assert one.tp + one.fn == got["named"].tp + got["named"].fn
    other = heights.height_agreement(spark, small, output=str(tmp_path / "two"), measures=choices["shots"]).first()
    assert other.tp + other.fn == got["shots"].tp + got["shots"].fn
