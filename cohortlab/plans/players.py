"""Player-level reports over box scores and the player register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import all_present
from cohortlab.operators.kmeans_groups import fit_groups
from cohortlab.operators.latest import latest_versions
from cohortlab.session import run_folder
from cohortlab.sources import current_table
from cohortlab.sources.tables import load

LINE_KEY = ["game_id", "team_id", "player_id"]

# DuckDB text of namesake_report over a view named players.
NAMESAKE_REPORT_SQL = """
SELECT player_name, count(DISTINCT player_id) AS player_ids
FROM players GROUP BY player_name HAVING count(DISTINCT player_id) > 1
"""

# DuckDB text of player_season_means over views named box_scores and games.
PLAYER_SEASON_MEANS_SQL = """
SELECT b.player_id, g.season, count(*) AS rows, avg(b.reb) AS reb, avg(b.ast) AS ast, avg(b.pts) AS pts
FROM box_scores b JOIN games g ON b.game_id = g.game_id
GROUP BY b.player_id, g.season
"""

# DuckDB text of player_start_bench_counts over a view named box_scores.
PLAYER_START_BENCH_COUNTS_SQL = """
SELECT player_id,
       count(*) FILTER (WHERE start_position IS NOT NULL) AS starts,
       count(*) FILTER (WHERE start_position IS NULL) AS bench
FROM box_scores
WHERE reb IS NOT NULL AND ast IS NOT NULL AND pts IS NOT NULL AND minutes IS NOT NULL
GROUP BY player_id
"""

# DuckDB text of box_scores_current over a view named box_scores.
BOX_SCORES_CURRENT_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY ingested_at DESC) AS r
  FROM box_scores
) WHERE r = 1
"""

# DuckDB text of season_standings over views named box_scores, games and teams.
SEASON_STANDINGS_SQL = """
WITH latest AS (
  SELECT game_id, team_id, pts, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY ingested_at DESC) AS r
  FROM box_scores
), scores AS (
  SELECT game_id, team_id, sum(pts) AS score FROM latest WHERE r = 1 GROUP BY game_id, team_id HAVING sum(pts) IS NOT NULL
), played AS (
  SELECT g.season, g.home_team_id, g.visitor_team_id, h.score AS home, v.score AS visitor
  FROM games g
  JOIN scores h ON h.game_id = g.game_id AND h.team_id = g.home_team_id
  JOIN scores v ON v.game_id = g.game_id AND v.team_id = g.visitor_team_id
), sides AS (
  SELECT season, home_team_id AS team_id, home AS own, visitor AS other FROM played
  UNION ALL SELECT season, visitor_team_id, visitor, home FROM played
), sums AS (
  SELECT season, team_id, count(*) AS games, count(*) FILTER (WHERE own > other) AS wins,
         count(*) FILTER (WHERE own < other) AS losses, count(*) FILTER (WHERE own = other) AS draws,
         sum(own) AS points_for, sum(other) AS points_against
  FROM sides GROUP BY season, team_id
)
SELECT s.season, s.team_id, t.abbreviation, games, wins, losses, draws, points_for, points_against,
       CAST(rank() OVER (PARTITION BY s.season ORDER BY wins DESC) AS INTEGER) AS place
FROM sums s LEFT JOIN teams t ON t.team_id = s.team_id
"""


def namesake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Names that belong to more than one player id (they merge in name joins)."""
    ids = load(spark, folder, "players").select("player_name", "player_id").distinct()
    return ids.groupBy("player_name").agg(F.count(F.lit(1)).alias("player_ids")).where(F.col("player_ids") > 1)


def player_season_means(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean rebounds, assists and points per player and season.

    Each line takes its game's season; lines of unknown games drop out. The
    aggregate reduces each task's rows per (player, season) before the shuffle,
    so the team lines (a tenth of all rows under one id) do not pile up in one
    task.
    """
    box = load(spark, folder, "box_scores").select("game_id", "player_id", "reb", "ast", "pts")
    games = load(spark, folder, "games").select("game_id", "season")
    return (
        box.join(games, "game_id")
        .groupBy("player_id", "season")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("reb").alias("reb"), F.avg("ast").alias("ast"), F.avg("pts").alias("pts"))
    )


def approx_distinct_players_by_team(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per team from mergeable HyperLogLog++ sketches."""
    box = load(spark, folder, "box_scores")
    return box.groupBy("team_id").agg(F.approx_count_distinct("player_id", rsd).alias("approx_players"))


def box_scores_current(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge the landed box-score lines into the current table; return it, all columns unchanged.

    It holds the latest version of every (game, team, player) line. With the
    ``output`` of an earlier run the lines are merged into that run's table.
    """
    table = f"{output or run_folder(spark, 'box_scores_current')}/table"
    current_table.merge_latest(load(spark, folder, "box_scores"), table, LINE_KEY, "ingested_at")
    return current_table.read(spark, table)


def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Every season's teams by games won, from the latest box-score lines.

    A game counts once both teams have a score. Teams with equal wins share a
    place. Lines are dealt by game, so their latest versions and the teams'
    scores come out of one shuffle.
    """
    box = load(spark, folder, "box_scores").select(*LINE_KEY, "pts", "ingested_at").repartition("game_id")
    lines = box.groupBy(*LINE_KEY).agg(F.max_by("pts", "ingested_at").alias("pts"))
    scores = lines.groupBy("game_id", "team_id").agg(F.sum("pts").alias("score")).where("score is not null")
    games = load(spark, folder, "games").select("game_id", "season", "home_team_id", "visitor_team_id")
    teams = scores.groupBy("game_id").agg(F.map_from_entries(F.collect_list(F.struct("team_id", "score"))).alias("of"))
    played = games.join(teams, "game_id").selectExpr(
        "season", "home_team_id", "visitor_team_id",
        "try_element_at(of, home_team_id) as home", "try_element_at(of, visitor_team_id) as visitor",
    ).where("home is not null and visitor is not null")
    sides = played.selectExpr(
        "season",
        "inline(array(named_struct('team_id', home_team_id, 'own', home, 'other', visitor),"
        " named_struct('team_id', visitor_team_id, 'own', visitor, 'other', home)))",
    )
    sums = sides.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.expr("own > other")).alias("wins"),
        F.count_if(F.expr("own < other")).alias("losses"),
        F.count_if(F.expr("own = other")).alias("draws"),
        F.sum("own").alias("points_for"),
        F.sum("other").alias("points_against"),
    )
    place = F.rank().over(Window.partitionBy("season").orderBy(F.col("wins").desc())).alias("place")
    names = load(spark, folder, "teams").select("team_id", "abbreviation")
    return sums.join(names, "team_id", "left").select(
        "season", "team_id", "abbreviation", "games", "wins", "losses", "draws", "points_for", "points_against", place
    )


def player_game_types(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each player's quiet, usual and big games: clusters of their own rebounds, assists and points.

    Types are numbered from 0 by rising points. Only the latest version of a line
    counts; a player with fewer different games has fewer types.
    """
    features = ["reb", "ast", "pts"]
    lines = latest_versions(load(spark, folder, "box_scores").select(*LINE_KEY, *features, "minutes", "ingested_at"), LINE_KEY, "ingested_at")
    games = lines.where((F.col("player_id") != 0) & all_present([*features, "minutes"]))
    player = Window.partitionBy("player_id")
    return fit_groups(games, features, k, ["player_id"]).select(
        "player_id", (F.row_number().over(player.orderBy("pts", "cluster")) - 1).alias("game_type"), *features, F.col("size").alias("games"),
        (F.col("size") / F.sum("size").over(player)).alias("share"))
