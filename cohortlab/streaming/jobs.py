"""Streaming jobs: ingest, upsert, running means, top scorers and scoring.

Every job reads a file stream, keeps its progress in a checkpoint folder and
writes to a table folder, so a stopped job restarted on the same checkpoint
neither loses nor repeats input:

* Stateless jobs (ingest, scoring) append through the Parquet file sink, whose
  commit log makes each micro-batch land exactly once.
* Merge-style jobs (upsert, running means, top scorers) merge each micro-batch
  into a current table (:mod:`cohortlab.sources.current_table`) that is right
  when read as it is. It records the stream's last batch, so a batch that a
  restart delivers again changes nothing.

Each ``*_stream`` function starts the query and returns it; the ``run_*``
helpers drive a query over all input available now and wait for it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlab.operators import kmeans
from cohortlab.plans import cohorts, facilitators, heights, players, starters
from cohortlab.session import run_folder
from cohortlab.sources import current_table, exports
from cohortlab.sources.tables import load, stream

BATCH = "batch_id"


def _append_file_sink(df: DataFrame, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table)


def _merge_batches(
    df: DataFrame, checkpoint: str, merge: Callable[..., None], available_now: bool, mode: str = "append"
) -> StreamingQuery:
    """Call ``merge(batch, stream=, batch_id=)`` for every micro-batch."""

    def each(batch: DataFrame, batch_id: int) -> None:
        merge(batch, stream=checkpoint, batch_id=batch_id)

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(each)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- box-score ingest ------------------------------------------------------------


def box_score_ingest_stream(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append typed box-score rows parsed from streamed export lines."""
    return _append_file_sink(exports.box_score_lines(lines), table, checkpoint, available_now)


def box_score_stream_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ingest the raw export lines of ``folder`` as a stream; return the typed table."""
    out = output or run_folder(spark, "box_score_stream_ingest")
    run(box_score_ingest_stream(stream(spark, folder, "raw_files"), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


# -- box-score upsert -------------------------------------------------------------


def box_score_upsert_stream(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge streamed box-score rows into the current table by game, team and player."""
    merge = partial(current_table.merge_latest, path=table, keys=players.LINE_KEY, version="ingested_at")
    return _merge_batches(rows, checkpoint, merge, available_now)


def box_score_stream_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Upsert the box-score feed of ``folder`` as a stream; return the current table."""
    out = output or run_folder(spark, "box_score_stream_upsert")
    run(box_score_upsert_stream(stream(spark, folder, "box_scores"), f"{out}/table", f"{out}/checkpoint"))
    return current_table.read(spark, f"{out}/table")


# -- running player means ----------------------------------------------------------


def player_means_stream(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-name means in the state store, and the changed names' means current in the table."""

    def merge(batch: DataFrame, stream: str, batch_id: int) -> None:
        numbered = batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        current_table.merge_latest(numbered, table, ["player_name"], BATCH, stream, batch_id)

    return _merge_batches(heights.player_means_of(rows), checkpoint, merge, available_now, mode="update")


def stream_player_means(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Running box-score means per player name over the streamed feed."""
    out = output or run_folder(spark, "stream_player_means")
    run(player_means_stream(stream(spark, folder, "box_scores"), f"{out}/table", f"{out}/checkpoint"))
    return current_table.read(spark, f"{out}/table").drop(BATCH)


# -- top scorers -------------------------------------------------------------------

_TOP_COLS = ["team", "season", "player_id", "player_name", "ppg", "usg_pct", "apg"]


def top_scorers_stream(
    rows: DataFrame, table: str, checkpoint: str, n: int = facilitators.TOP_N, available_now: bool = True
) -> StreamingQuery:
    """Keep the top n of every (team, season) current in the table.

    A group's top n is within its old top n and the batch, so nothing else is kept.
    """
    groups = ["team", "season"]

    def resolve(both: DataFrame) -> DataFrame:
        top = facilitators.top_scorers(both, [current_table.BUCKET, *groups], n)
        rank = F.col("scoring_rank").cast("int").alias("scoring_rank")
        return top.select(*groups, rank, *_TOP_COLS[2:], current_table.BUCKET).repartition(current_table.BUCKET)

    merge = partial(current_table.merge, path=table, keys=groups, resolve=resolve)
    return _merge_batches(facilitators.candidates(rows).select(*_TOP_COLS), checkpoint, merge, available_now)


def stream_top_scorers(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every team's ten top scorers per season, kept current over the streamed roster."""
    out = output or run_folder(spark, "stream_top_scorers")
    run(top_scorers_stream(stream(spark, folder, "roster"), f"{out}/table", f"{out}/checkpoint"))
    return current_table.read(spark, f"{out}/table")


# -- scoring against fixed models ----------------------------------------------------


def scoring_stream(
    rows: DataFrame, model: kmeans.KMeansModel, columns: list[str], table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each streamed row's nearest centre of a model fitted beforehand."""
    return _append_file_sink(model.assign(rows).select(*columns, "cluster"), table, checkpoint, available_now)


def _fixed_model(spark: SparkSession, path: str, fit: Callable[[], kmeans.KMeansModel]) -> kmeans.KMeansModel:
    """The model saved at ``path`` by an earlier start, or else a new one, which is saved there."""
    if not kmeans.KMeansModel.saved(spark, path):
        fit().save(spark, path)
    return kmeans.KMeansModel.load(spark, path)


def stream_bench_scoring(spark: SparkSession, folder: str, k: int = 3, output: str | None = None) -> DataFrame:
    """Fit the starter archetypes once, then score bench lines as they stream in.

    A restart with the same ``output`` goes on with the first start's model.
    """
    out = output or run_folder(spark, "stream_bench_scoring")
    fitted = _fixed_model(spark, f"{out}/model", lambda: starters.fit_archetypes(load(spark, folder, "box_scores"), k))
    bench = starters.complete_bench_lines(stream(spark, folder, "box_scores"))
    cols = ["game_id", "player_id", *starters.FEATURES]
    run(scoring_stream(bench, fitted, cols, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


def stream_cohort_scoring(
    spark: SparkSession,
    folder: str,
    season: int = cohorts.SEASON,
    cutoff: int = cohorts.CUTOFF,
    k: int = cohorts.K,
    output: str | None = None,
) -> DataFrame:
    """Fit the veterans once, then score rookies' season rows as they stream in.

    The streamed statistics meet the cohort pairs in a stream-static join. A
    restart with the same ``output`` goes on with the first start's model.
    """
    out = output or run_folder(spark, "stream_cohort_scoring")
    players_df = load(spark, folder, "players")
    rows = cohorts.season_feature_rows(players_df, load(spark, folder, "season_stats"), season, cutoff)
    model = _fixed_model(spark, f"{out}/model", lambda: cohorts.fit_veterans(rows))
    pairs = cohorts.cohort_pairs(players_df, cutoff).where(F.col("cohort") == "rookie")
    stats = stream(spark, folder, "season_stats").where(F.col("year") == F.lit(season))
    rookies = cohorts.feature_rows(stats.select("row_id", "player", *cohorts.FEATURES), pairs)
    cols = ["row_id", "player", "year_start"]
    run(scoring_stream(rookies, model, cols, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")
