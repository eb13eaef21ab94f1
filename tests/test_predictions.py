"""Predictions for the latest season learn from earlier ones only and are right often enough."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cohortlab.operators import prediction
from cohortlab.operators.prediction import FIGURES, predict_latest, with_figures
from cohortlab.plans import predictions
from cohortlab.sources.tables import load


def _tables(spark, source, tmp_path, change):
    for name in ("games", "box_scores", "season_stats"):
        change(name, load(spark, source, name)).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_starters(spark, medium, tmp_path):
    found = predictions.starter_prediction(spark, medium, str(tmp_path / "out")).cache()
    box, games = load(spark, medium, "box_scores"), load(spark, medium, "games")
    played = box.join(games, "game_id").where("player_id <> 0 and minutes is not null and reb is not null and ast is not null and pts is not null")
    last = played.agg(F.max("season")).first()[0]
    expected = played.where(F.col("season") == last).selectExpr("game_id", "team_id", "player_id", "start_position is not null as started")
    assert found.select(expected.columns).exceptAll(expected).isEmpty() and found.count() == expected.count() > 500
    right = found.where("started = predicted").count() / found.count()
    assert right >= 0.8 and found.where("probability < 0 or probability > 1 or predicted <> (probability >= 0.5)").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/out/accuracy").first()["share_right"] == pytest.approx(right)
    assert (tmp_path / "out/model/metadata").exists()


def test_positions_and_ages(spark, medium, tmp_path):
    found = predictions.position_prediction(spark, medium, str(tmp_path / "p")).toPandas()
    assert (found["position"] == found["predicted"]).mean() >= 0.85 and found["probability"].between(0, 1, inclusive="right").all()
    ages = predictions.age_estimate(spark, medium, str(tmp_path / "a")).toPandas()
    earlier = load(spark, medium, "season_stats").where("year is not null and age is not null").toPandas()
    mean = earlier[earlier["year"] < earlier["year"].max()]["age"].mean()
    assert (ages["difference"] ** 2).mean() <= 1.05 ** 2 * ((ages["age"] - mean) ** 2).mean() and len(ages) == (earlier["year"] == earlier["year"].max()).sum()


def test_nothing_to_learn_from(spark, small, tmp_path):
    one = {"games": "season = 2017", "season_stats": "year = 2017", "box_scores": "true"}
    folder = _tables(spark, small, tmp_path, lambda name, df: df.where(one[name]))
    for job in (predictions.starter_prediction, predictions.position_prediction, predictions.age_estimate):
        assert job(spark, folder).count() == 0


def test_predicts_in_a_session_that_observed_rows(spark, tmp_path):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    rows = with_figures(spark.range(40).selectExpr("id", "id % 2 as season", "cast(id > 20 as double) as _label"), [F.col("id")])
    found = predict_latest(rows, "season", LogisticRegression(featuresCol=FIGURES, labelCol="_label"), str(tmp_path / "model"))
    assert found[0].where("prediction = _label").count() >= 18


def test_learns_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    sizes = []

    class Watched(LogisticRegression):
        def fit(self, dataset):
            sizes.extend(r["count"] for r in dataset.groupBy(F.spark_partition_id()).count().collect())
            return super().fit(dataset)

    monkeypatch.setattr(prediction, "TASK_ROWS", 50)
    lines = spark.range(0, 2000, 1, 1).selectExpr("id", "cast(id >= 1900 as int) as season", "cast(id % 7 > 3 as double) as _label")
    rows = with_figures(lines, [F.col("id") % 7])
    found = predict_latest(rows, "season", Watched(featuresCol=FIGURES, labelCol="_label"), str(tmp_path / "model"))
    assert sum(sizes) == 1900 and max(sizes) <= 100 and found[0].count() == 100


def test_minutes(spark):
    rows = spark.createDataFrame([("12:30",), ("7",), ("240:00",), ("x",), ("",), (None,)], "m string")
    assert [r[0] for r in rows.select(predictions.minutes_played("m")).collect()] == [12.5, 7.0, 240.0, None, None, None]
