"""Edge cases: malformed rows, null markers, cohort cutoffs, join fan-out, agreement."""

from __future__ import annotations

import random
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortlab.functions.columns import split_by_presence
from cohortlab.operators import kmeans
from cohortlab.operators.evaluation import pair_scores
from cohortlab.operators.ranking import equal_count_bands
from cohortlab.plans import audits, cohorts, heights, starters
from cohortlab.sources.tables import load
from tests.conftest import duck_rows, rows_of


def test_starter_and_bench_split_on_the_null_marker(spark):
    rows = [
        (1, 10, "G", "30:00", 5.0, 2.0, 11.0),
        (1, 11, None, "12:00", 1.0, 0.0, 2.0),
        (2, 12, "F", None, 3.0, 1.0, 4.0),
    ]
    box = spark.createDataFrame(rows, "game_id long, player_id long, start_position string, minutes string, reb double, ast double, pts double")
    assert [r.player_id for r in starters.complete_starter_lines(box).collect()] == [10]
    assert [r.player_id for r in starters.complete_bench_lines(box).collect()] == [11]
    present, absent = split_by_presence(box, "start_position")
    assert present.count() == 2 and absent.count() == 1


def test_cohort_cutoff(spark):
    players = spark.createDataFrame([("A", 2015), ("B", 2016), ("B", 2016)], "player_name string, year_start int")
    got = {(r.player_name, r.year_start): r.cohort for r in cohorts.cohort_pairs(players, 2016).collect()}
    assert got == {("A", 2015): "veteran", ("B", 2016): "rookie"}


def test_namesakes_multiply_feature_rows(spark):
    players = spark.createDataFrame(
        [("Sam Lee", 1990), ("Sam Lee", 2005), ("Sam Lee", 2016), ("Sam Lee", 2005)],
        "player_name string, year_start int",
    )
    stats = spark.createDataFrame(
        [(1, 2017, "Sam Lee", None, 20.0), (2, 2017, "Sam Lee*", 5.0, 5.0)],
        "row_id long, year int, player string, ast_pct double, usg_pct double",
    )
    rows = cohorts.season_feature_rows(players, stats).collect()
    assert sorted((r.row_id, r.cohort, r.year_start) for r in rows) == [
        (1, "rookie", 2016), (1, "veteran", 1990), (1, "veteran", 2005)
    ]
    assert all(r.ast_pct == 0.0 and r.usg_pct == 20.0 for r in rows)


def test_percentage_mean_is_a_mean_of_ratios(spark):
    box = spark.createDataFrame(
        [("Ann", 1.0, None, 2.0, 10.0), ("Ann", 0.0, 0.5, 4.0, 0.0)],
        "player_name string, fg3_pct double, ft_pct double, reb double, pts double",
    )
    r = heights.player_means_of(box).first()
    assert (r.rows, r.fg3_pct, r.ft_pct, r.reb, r.pts) == (2, 0.5, 0.5, 3.0, 5.0)


def test_clusters_that_follow_height_score_f1_one(spark):
    rng = random.Random(11)
    rows = []
    for g, (h, level) in enumerate([(180.0, 0.0), (200.0, 50.0), (220.0, 100.0)]):
        for i in range(30):
            rows.append((g * 100 + i, f"p{g}-{i}", h + rng.random(), level + rng.random()))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "row_id long, player_name string, height double, score double").repartition(4)
    banded = equal_count_bands(df, ["height", "row_id"], 3)
    model = kmeans.fit(banded, ["score"], 3)
    scored = pair_scores(model.assign(banded), "cluster", "band").first()
    assert scored.f1 == pytest.approx(1.0)
    assert scored.fp == 0 and scored.fn == 0 and scored.tp == 3 * 30 * 30


def test_assign_ignores_rows_without_features(spark):
    df = spark.createDataFrame([(1.0,), (None,), (9.0,)], "x double")
    model = kmeans.fit(df, ["x"], 2)
    got = {r.x: r.cluster for r in model.assign(df).collect()}
    assert got[None] is None and got[1.0] != got[9.0]


def test_audit_of_null_keys_unknown_games_and_a_game_with_most_lines(spark, small, tmp_path):
    box = load(spark, small, "box_scores")
    busy = load(spark, small, "games").agg(F.min("game_id")).first()[0]
    kinds = F.pmod(F.xxhash64("game_id", "team_id", "player_id"), F.lit(10))
    odd = box.withColumns({
        "game_id": F.when(kinds < 6, busy).when(kinds == 6, -1).when(kinds == 7, None).otherwise(F.col("game_id")),
        "team_id": F.when(kinds == 8, None).otherwise(F.col("team_id")),
        "player_id": F.when(kinds == 9, None).otherwise(F.col("player_id")),
        "ingested_at": F.timestamp_micros(F.xxhash64(*box.columns) % 10**15),  # so that no two lines tie
    })
    odd.union(odd.limit(50)).write.parquet(f"{tmp_path}/box_scores.parquet")
    for name in ("games", "players"):
        shutil.copyfile(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    got = audits.box_score_audit(spark, str(tmp_path), output=f"{tmp_path}/out")
    con = duckdb.connect()
    for name, path in {"box_scores": "box_scores.parquet/*.parquet", "games": "games.parquet", "players": "players.parquet"}.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{path}')")
    assert rows_of(got) == duck_rows(con, audits.BOX_SCORE_AUDIT_SQL, got.columns)
    lines = spark.read.parquet(f"{tmp_path}/out/lines")
    assert lines.columns == [*box.columns, "season", "verdicts", "failed_rules", "state"]
    assert lines.count() == odd.select("game_id", "team_id", "player_id").distinct().count()
