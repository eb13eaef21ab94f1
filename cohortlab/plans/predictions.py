"""Predictions for the latest season: who starts, at which position a player plays, how old they seem."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import all_present
from cohortlab.operators.prediction import FIGURES, predict_latest, with_figures
from cohortlab.plans.starters import COMPLETE
from cohortlab.session import run_folder
from cohortlab.sources.exports import BOX_SCORE_NUMBER_FIELDS
from cohortlab.sources.tables import load

SEASON_FIGURES = (
    "g", "gs", "mp", "per", "ts_pct", "three_par", "ftr", "orb_pct", "drb_pct", "trb_pct", "ast_pct",
    "stl_pct", "blk_pct", "tov_pct", "usg_pct", "ws", "fg", "fga", "fg_pct", "pts",
)


def minutes_played(minutes: str) -> Column:
    """Minutes as a number, from "mm:ss" or bare "mm"; null for other text."""
    parts = F.split(F.col(minutes), ":")
    seconds = F.coalesce(F.try_element_at(parts, F.lit(2)).try_cast("double"), F.lit(0.0))
    return parts[0].try_cast("double") + seconds / 60


def starter_prediction(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """How likely each player line of the latest season is a starter's, judged by its figures alone.

    Learns from the lines of all earlier seasons. Saves the model and writes the
    share of right predictions below ``output``.
    """
    out = output or run_folder(spark, "starter_prediction")
    games = load(spark, folder, "games").select("game_id", "season")
    played = load(spark, folder, "box_scores").where((F.col("player_id") != 0) & all_present(COMPLETE)).join(games, "game_id")
    started = F.col("start_position").isNotNull()
    lines = with_figures(played, [minutes_played("minutes"), *map(F.col, BOX_SCORE_NUMBER_FIELDS)]).select(
        "game_id", "team_id", "player_id", "season", started.alias("started"), started.cast("double").alias("_label"), FIGURES)
    found = predict_latest(lines, "season", LogisticRegression(featuresCol=FIGURES, labelCol="_label", regParam=1e-4), f"{out}/model")
    if found is None:
        predicted = lines.limit(0).withColumn("probability", F.lit(0.0))
    else:
        # A model that only saw one kind of line has a single class.
        chance = vector_to_array("probability")
        predicted = found[0].withColumn("probability", F.coalesce(F.try_element_at(chance, F.lit(2)), F.lit(0.0)))
    predicted.select("game_id", "team_id", "player_id", "started", "probability", (F.col("probability") >= 0.5).alias("predicted")).write.parquet(
        f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")
    result.agg(F.count("*").alias("lines"), F.avg((F.col("started") == F.col("predicted")).cast("double")).alias("share_right")).write.parquet(f"{out}/accuracy")
    return result


def position_prediction(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The position that each player's figures of the latest season suggest, next to the first one listed.

    Learns from the rows of all earlier years and saves the model below ``output``.
    """
    out = output or run_folder(spark, "position_prediction")
    stats = load(spark, folder, "season_stats").where("year is not null and pos is not null")
    rows = with_figures(stats.withColumn("position", F.substring_index("pos", "-", 1)), [*map(F.col, SEASON_FIGURES)])
    last = rows.agg(F.max("year")).first()[0]
    positions = [r[0] for r in rows.where(F.col("year") < F.lit(last)).groupBy("position").count().orderBy("position").collect()]
    known = F.array(*map(F.lit, positions)).cast("array<string>")
    labelled = rows.withColumn("_label", (F.array_position(known, F.col("position")) - 1).cast("double")).select(
        "row_id", "player", "position", "year", "_label", FIGURES)
    forest = RandomForestClassifier(featuresCol=FIGURES, labelCol="_label", numTrees=60, maxDepth=10, seed=5)
    found = predict_latest(labelled, "year", forest, f"{out}/model") if positions else None
    if found is None:
        return labelled.limit(0).select("row_id", "player", "position", F.col("position").alias("predicted"), F.lit(0.0).alias("probability"))
    chance = vector_to_array("probability")
    best = F.array_max(chance)
    return found[0].select("row_id", "player", "position", F.element_at(known, F.array_position(chance, best).cast("int")).alias("predicted"),
                           best.alias("probability"))


def age_estimate(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The age that each player's figures of the latest season suggest, and how far it is from the true one.

    Learns from the rows of all earlier years and saves the model below ``output``.
    """
    out = output or run_folder(spark, "age_estimate")
    stats = load(spark, folder, "season_stats").where("year is not null and age is not null")
    rows = with_figures(stats, [*map(F.col, SEASON_FIGURES)]).select("row_id", "player", "age", "year", FIGURES)
    found = predict_latest(rows, "year", LinearRegression(featuresCol=FIGURES, labelCol="age", regParam=0.1), f"{out}/model")
    estimated = rows.limit(0).withColumn("prediction", F.lit(0.0)) if found is None else found[0]
    return estimated.select("row_id", "player", "age", F.col("prediction").alias("estimated_age"), (F.col("prediction") - F.col("age")).alias("difference"))
