"""Plan shapes: no cartesian products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import pytest

from cohortlab.plans import audits, cohorts, facilitators, heights, players, starters
from tests.conftest import rows_of

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [
    players.box_scores_current,
    players.player_season_means,
    players.namesake_report,
    starters.bench_sample,
    starters.player_start_bench_counts,
    starters.bench_rows,
    facilitators.team_top_scorers_all_teams,
    facilitators.assist_leaders_by_team,
    heights.height_profiles,
    heights.position_band_pair_scores,
    cohorts.rookie_features,
    cohorts.namesake_cohort_conflicts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_row_python(spark, small, job):
    plan = _plan(job(spark, small))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_scans_are_pruned_and_filtered(spark, small):
    plan = _plan(starters.bench_rows(spark, small))
    assert "PushedFilters: [IsNull(start_position), IsNotNull(reb)" in plan
    assert "plus_minus" not in plan and "comment" not in plan


def test_top_scorers_limit_each_group_before_the_shuffle(spark, small):
    plan = _plan(facilitators.team_top_scorers_all_teams(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_per_group_solve_is_the_only_python(spark, small):
    plan = _plan(facilitators.facilitator_tiers_all_teams(spark, small))
    assert "FlatMapGroupsInArrow" in plan
    for name in FORBIDDEN:
        assert name not in plan


@pytest.fixture
def written(spark, monkeypatch):
    """Plans of the frames that are written during a test."""
    frame, plans = type(spark.range(0)), []
    write = frame.write.fget
    monkeypatch.setattr(frame, "write", property(lambda df: plans.append(_plan(df)) or write(df)))
    return plans


def test_audit_shuffles_lines_by_game_once(spark, small, tmp_path, written):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        audits.box_score_audit(spark, small, output=str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(written) == 1 and written[0].count("Exchange hashpartitioning(game_id") == 1


def test_new_current_table_is_written_in_one_pass_over_the_lines(spark, small, tmp_path, written):
    first = players.box_scores_current(spark, small, output=str(tmp_path))
    assert len(written) == 1 and written[0].count("FileScan parquet") == 1 and "InMemoryTableScan" not in written[0]
    again = players.box_scores_current(spark, small, output=str(tmp_path))
    assert rows_of(again) == rows_of(first)
