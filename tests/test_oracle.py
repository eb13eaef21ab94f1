"""Queries whose answer SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cohortlab.plans import audits, cohorts, facilitators, heights, players, starters
from tests.conftest import duck, duck_rows, rows_of

CASES = [
    ("career_cohorts", cohorts.career_cohorts, cohorts.CAREER_COHORTS_SQL),
    ("cohort_sizes", cohorts.cohort_sizes, cohorts.COHORT_SIZES_SQL),
    ("veteran_features", cohorts.veteran_features, cohorts.VETERAN_FEATURES_SQL),
    ("rookie_features", cohorts.rookie_features, cohorts.ROOKIE_FEATURES_SQL),
    ("rookie_comparables", cohorts.rookie_comparables, cohorts.ROOKIE_COMPARABLES_SQL),
    ("rookie_projection", cohorts.rookie_projection, cohorts.ROOKIE_PROJECTION_SQL),
    ("namesake_cohort_conflicts", cohorts.namesake_cohort_conflicts, cohorts.NAMESAKE_COHORT_CONFLICTS_SQL),
    ("team_top_scorers", facilitators.team_top_scorers, facilitators.TEAM_TOP_SCORERS_SQL),
    ("team_top_scorers_all_teams", facilitators.team_top_scorers_all_teams, facilitators.TEAM_TOP_SCORERS_ALL_TEAMS_SQL),
    ("assist_leader", facilitators.assist_leader, facilitators.ASSIST_LEADER_SQL),
    ("assist_leaders_by_team", facilitators.assist_leaders_by_team, facilitators.ASSIST_LEADERS_BY_TEAM_SQL),
    ("player_means", heights.player_means, heights.PLAYER_MEANS_SQL),
    ("height_bands", heights.height_bands, heights.HEIGHT_BANDS_SQL),
    ("height_profiles", heights.height_profiles, heights.HEIGHT_PROFILES_SQL),
    ("position_band_pair_scores", heights.position_band_pair_scores, heights.POSITION_BAND_PAIR_SCORES_SQL),
    ("namesake_report", players.namesake_report, players.NAMESAKE_REPORT_SQL),
    ("player_season_means", players.player_season_means, players.PLAYER_SEASON_MEANS_SQL),
    ("player_start_bench_counts", starters.player_start_bench_counts, players.PLAYER_START_BENCH_COUNTS_SQL),
    ("box_scores_current", players.box_scores_current, players.BOX_SCORES_CURRENT_SQL),
    ("box_score_audit", audits.box_score_audit, audits.BOX_SCORE_AUDIT_SQL),
    ("player_identity_links", audits.player_identity_links, audits.PLAYER_IDENTITY_LINKS_SQL),
    ("season_standings", players.season_standings, players.SEASON_STANDINGS_SQL),
]


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder_name, name, job, sql):
    folder = request.getfixturevalue(folder_name)
    df = job(spark, folder)
    expected = duck_rows(duck(folder), sql, df.columns)
    assert rows_of(df) == expected
