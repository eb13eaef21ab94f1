"""Starter archetypes: which kind of starter does a bench line resemble?

Starters' complete box-score lines are clustered by rebounds, assists and points;
bench lines are then placed into those archetypes without refitting. A complete
line has rebounds, assists, points and minutes; a null starting position marks a
bench line, so the same player can appear on both sides in different games.
Every line counts as delivered: copies, corrections and team lines included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import all_present
from cohortlab.operators import kmeans
from cohortlab.operators.cluster_counts import fit_counts
from cohortlab.operators.evaluation import cluster_shares, pair_scores
from cohortlab.session import run_folder
from cohortlab.sources.tables import load

COMPLETE = ("reb", "ast", "pts", "minutes")
FEATURES = ("reb", "ast", "pts")
SEED = 42
# Above this many sampled players the sample is joined without a broadcast hint.
_MAX_BROADCAST_SAMPLE = 1_000_000


def complete_starter_lines(box_scores: DataFrame) -> DataFrame:
    return box_scores.where(F.col("start_position").isNotNull() & all_present(COMPLETE))


def complete_bench_lines(box_scores: DataFrame) -> DataFrame:
    return box_scores.where(F.col("start_position").isNull() & all_present(COMPLETE))


def fit_archetypes(box_scores: DataFrame, k: int = 3, seed: int = SEED, by: tuple[str, ...] = ()) -> kmeans.KMeansModel:
    """k-means on (reb, ast, pts) of every complete starter line."""
    return kmeans.fit(complete_starter_lines(box_scores), FEATURES, k, group_by=by, seed=seed)


def sample_bench(box_scores: DataFrame, n: int = 200) -> DataFrame:
    """One complete bench line for each of the n smallest bench player ids.

    The n ids come from a distinct-then-top-n plan; only those players' lines are
    then reduced to their first line by (game_id, team_id, ingested_at). Ties
    left after that order are identical copies, so any partitioning gives the
    same rows.
    """
    bench = complete_bench_lines(box_scores)
    ids = bench.select("player_id").distinct().orderBy("player_id").limit(n)
    if n <= _MAX_BROADCAST_SAMPLE:
        ids = F.broadcast(ids)
    first = F.min(F.struct("game_id", "team_id", "ingested_at", *FEATURES)).alias("_first")
    return (
        bench.join(ids, "player_id", "left_semi")
        .groupBy("player_id")
        .agg(first)
        .select("player_id", "_first.game_id", "_first.team_id", *[f"_first.{f}" for f in FEATURES])
    )


# -- queries over a folder of tables ------------------------------------------------


def starter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete starter lines, the rows the archetypes are fitted on."""
    box = load(spark, folder, "box_scores")
    return complete_starter_lines(box).select(
        "game_id", "player_id", "start_position", "minutes", "fg_pct", *FEATURES
    )


def bench_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete bench lines, the rows scored against the archetypes."""
    box = load(spark, folder, "box_scores")
    return complete_bench_lines(box).select("game_id", "player_id", "minutes", "fg_pct", *FEATURES)


def bench_sample(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    """First complete bench line of each of the n smallest bench player ids."""
    return sample_bench(load(spark, folder, "box_scores"), n)


def starter_archetype_centres(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k archetype centres with the number of starter lines in each."""
    model = fit_archetypes(load(spark, folder, "box_scores"), k)
    return model.centres_frame(spark).select("cluster", *FEATURES, "size")


def starter_assignments(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Every complete starter line with its archetype."""
    box = load(spark, folder, "box_scores")
    model = fit_archetypes(box, k)
    return model.assign(complete_starter_lines(box)).select("game_id", "player_id", *FEATURES, "cluster")


def bench_assignments(spark: SparkSession, folder: str, k: int = 3, n: int = 200) -> DataFrame:
    """The bench sample placed into the starter archetypes."""
    box = load(spark, folder, "box_scores")
    model = fit_archetypes(box, k)
    return model.assign(sample_bench(box, n)).select("player_id", "game_id", *FEATURES, "cluster")


def all_bench_assignments(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Every complete bench line placed into the starter archetypes."""
    box = load(spark, folder, "box_scores")
    model = fit_archetypes(box, k)
    return model.assign(complete_bench_lines(box)).select("game_id", "player_id", *FEATURES, "cluster")


def bench_player_archetypes(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """One archetype per bench player, from the mean of all their bench lines."""
    box = load(spark, folder, "box_scores")
    model = fit_archetypes(box, k)
    means = complete_bench_lines(box).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("bench_games"), *[F.avg(f).alias(f) for f in FEATURES]
    )
    return model.assign(means).select("player_id", "bench_games", *FEATURES, "cluster")


def bench_archetype_shares(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """How starter and bench lines spread over the archetypes, as counts and shares."""
    box = load(spark, folder, "box_scores")
    model = fit_archetypes(box, k)
    complete = box.where(all_present(COMPLETE)).select(
        F.when(F.col("start_position").isNotNull(), "starter").otherwise("bench").alias("side"), *FEATURES
    )
    return cluster_shares(model.assign(complete), ["side"]).select("side", "cluster", "rows", "share")


def archetype_position_agreement(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Pairwise precision, recall and F1 of archetypes against starting positions."""
    box = load(spark, folder, "box_scores")
    model = fit_archetypes(box, k)
    return pair_scores(model.assign(complete_starter_lines(box)), "cluster", "start_position")


def starter_archetype_spread(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """How tight each starter archetype is: its size, the sum of its lines'
    squared distances to the centre (the k-means objective) and their mean.
    """
    box = load(spark, folder, "box_scores")
    model = fit_archetypes(box, k)
    scored = model.assign(complete_starter_lines(box), "cluster", "sq_distance")
    return scored.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum("sq_distance").alias("within_ss"),
        F.avg("sq_distance").alias("mean_sq_distance"),
    )


def starter_archetypes_by_season(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Archetypes fitted separately for every season, with their sizes."""
    box = load(spark, folder, "box_scores")
    games = load(spark, folder, "games").select("game_id", "season")
    model = fit_archetypes(box.join(games, "game_id"), k, by=("season",))
    return model.centres_frame(spark).select("season", "cluster", *FEATURES, "size")


def archetype_season_drift(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """How far each season's starter archetypes moved from the previous season's.

    Archetypes are fitted per season; each centre is then scored against the
    previous season's centres with the same grouped model keyed one season on,
    giving its nearest previous archetype and the Euclidean distance to it.
    Seasons without a fitted previous season are left out.
    """
    box = load(spark, folder, "box_scores")
    games = load(spark, folder, "games").select("game_id", "season")
    model = fit_archetypes(box.join(games, "game_id"), k, by=("season",))
    previous = kmeans.KMeansModel(
        model.features,
        model.group_cols,
        model.group_schema,
        {(g[0] + 1,): cs for g, cs in model.centres.items()},
    )
    centres = model.centres_frame(spark).select("season", "cluster", *FEATURES)
    scored = previous.assign(centres, "prev_cluster", "_sq")
    return scored.where(F.col("prev_cluster").isNotNull()).select(
        "season", "cluster", "prev_cluster", F.sqrt("_sq").alias("drift")
    )


def player_start_bench_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Complete starting and bench lines per player."""
    box = load(spark, folder, "box_scores")
    started = F.col("start_position").isNotNull()
    return (
        box.where(all_present(COMPLETE))
        .groupBy("player_id")
        .agg(F.count_if(started).alias("starts"), F.count_if(~started).alias("bench"))
    )


def starter_archetypes(
    spark: SparkSession, folder: str, k: int = 3, n: int = 200, output: str | None = None
) -> DataFrame:
    """Whole job: fit archetypes, write centres with sizes, starter assignments,
    the model and the bench sample's assignments; return the bench assignments.

    Side outputs go under ``output`` (a new folder below the shared checkpoint
    folder when not given): ``centres``, ``starter_assignments``, ``model`` and
    ``bench_assignments``.
    """
    out = output or run_folder(spark, "starter_archetypes")
    box = load(spark, folder, "box_scores")
    model = fit_archetypes(box, k)
    model.centres_frame(spark).select("cluster", *FEATURES, "size").write.parquet(f"{out}/centres")
    model.assign(complete_starter_lines(box)).select("game_id", "player_id", *FEATURES, "cluster").write.parquet(
        f"{out}/starter_assignments"
    )
    model.save(spark, f"{out}/model")
    model.assign(sample_bench(box, n)).select("player_id", "game_id", *FEATURES, "cluster").write.parquet(
        f"{out}/bench_assignments"
    )
    return spark.read.parquet(f"{out}/bench_assignments")


def score_bench_with_saved_model(spark: SparkSession, folder: str, model_path: str, n: int = 200) -> DataFrame:
    """Score the bench sample with a model saved by an earlier run, without refitting."""
    model = kmeans.KMeansModel.load(spark, model_path)
    return model.assign(sample_bench(load(spark, folder, "box_scores"), n)).select(
        "player_id", "game_id", *FEATURES, "cluster"
    )


def archetype_model_round_trip(
    spark: SparkSession, folder: str, k: int = 3, n: int = 200, output: str | None = None
) -> DataFrame:
    """Fit and save the starter model, reload it as a later run would, and score
    the bench sample with the reloaded centres only.
    """
    out = output or run_folder(spark, "archetype_model")
    box = load(spark, folder, "box_scores")
    fitted = fit_archetypes(box, k)
    fitted.save(spark, f"{out}/model")
    reloaded = kmeans.KMeansModel.load(spark, f"{out}/model")
    if reloaded.centres != fitted.centres:
        raise RuntimeError("reloaded centres differ from the saved ones")
    return score_bench_with_saved_model(spark, folder, f"{out}/model", n)


def starter_archetypes_from_export(
    spark: SparkSession, folder: str, k: int = 3, n: int = 200, output: str | None = None
) -> DataFrame:
    """The starter job run from the raw box-score export lines.

    Ids stay text as exported; the bench sample orders them as integers and
    takes each player's line with the smallest game id, then file and line.
    """
    from cohortlab.sources.exports import box_score_lines

    out = output or run_folder(spark, "starter_archetypes_export")
    # The text is parsed once; every later step reads the typed table.
    box_score_lines(load(spark, folder, "raw_files")).withColumnRenamed("min", "minutes").write.parquet(f"{out}/box_scores")
    rows = spark.read.parquet(f"{out}/box_scores")
    complete = rows.where(all_present(COMPLETE))
    starters = complete.where(F.col("start_position").isNotNull())
    bench = complete.where(F.col("start_position").isNull())
    model = kmeans.fit(starters, FEATURES, k, seed=SEED)
    model.centres_frame(spark).select("cluster", *FEATURES, "size").write.parquet(f"{out}/centres")
    model.assign(starters).select("file_name", "line_no", "game_id", "player_id", *FEATURES, "cluster").write.parquet(
        f"{out}/starter_assignments"
    )
    model.save(spark, f"{out}/model")
    pid = F.col("player_id").try_cast("bigint")
    ids = bench.select(pid.alias("_pid")).where(F.col("_pid").isNotNull()).distinct().orderBy("_pid").limit(n)
    if n <= _MAX_BROADCAST_SAMPLE:
        ids = F.broadcast(ids)
    first = F.min(
        F.struct(F.col("game_id").try_cast("bigint").alias("_gid"), "file_name", "line_no", "game_id", "player_id", *FEATURES)
    ).alias("_first")
    sample = (
        bench.withColumn("_pid", pid)
        .join(ids, "_pid", "left_semi")
        .groupBy("_pid")
        .agg(first)
        .select("_first.player_id", "_first.game_id", *[f"_first.{f}" for f in FEATURES])
    )
    model.assign(sample).write.parquet(f"{out}/bench_assignments")
    return spark.read.parquet(f"{out}/bench_assignments")


def archetype_count_comparison(spark: SparkSession, folder: str, least: int = 2, most: int = 8) -> DataFrame:
    """Starter archetypes with ``least`` to ``most`` clusters: each one's centre, size and squared error.

    The squared errors added up over a k's clusters fall with k; where the curve
    flattens, more archetypes say little more.
    """
    return fit_counts(complete_starter_lines(load(spark, folder, "box_scores")), FEATURES, list(range(least, most + 1)), SEED)
