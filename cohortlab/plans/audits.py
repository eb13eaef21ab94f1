"""Checks before analysis: contradictory box-score lines, and whom a name in the statistics belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import all_present
from cohortlab.operators.latest import latest_versions
from cohortlab.plans.players import LINE_KEY
from cohortlab.session import run_folder
from cohortlab.sources.tables import load

#: Parts that the lines of one game are dealt into, so that a game with very many lines doesn't fill one task.
GAME_PARTS = 8

# DuckDB text of box_score_audit over views named box_scores, games and players.
BOX_SCORE_AUDIT_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY ingested_at DESC) AS r FROM box_scores
), lines AS (
  SELECT l.*, g.season, g.game_id IS NOT NULL AS known, l.team_id IN (g.home_team_id, g.visitor_team_id) AS plays,
         l.player_id = 0 OR l.player_id IN (SELECT player_id FROM players) AS registered
  FROM latest l LEFT JOIN games g ON g.game_id = l.game_id WHERE r = 1
), verdicts AS (
  SELECT season, 'game' AS rule, known AS ok FROM lines
  UNION ALL SELECT season, 'team', plays FROM lines WHERE known
  UNION ALL SELECT season, 'player', registered FROM lines
  UNION ALL SELECT season, 'points', pts = 2 * fgm + fg3m + ftm FROM lines
  UNION ALL SELECT season, 'rebounds', reb = oreb + dreb FROM lines
  UNION ALL SELECT season, 'made', fgm <= fga AND fg3m <= fg3a AND ftm <= fta FROM lines
  WHERE fgm + fga + fg3m + fg3a + ftm + fta IS NOT NULL
)
SELECT season, rule, count(ok) AS checked, count(*) FILTER (WHERE NOT ok) AS failed
FROM verdicts GROUP BY season, rule HAVING count(ok) > 0
"""

# DuckDB text of player_identity_links over views named season_stats, player_seasons and players.
PLAYER_IDENTITY_LINKS_SQL = """
WITH named AS (
  SELECT 'season_stats' AS source, row_id, year, player AS name FROM season_stats WHERE player IS NOT NULL AND year IS NOT NULL
  UNION ALL SELECT 'player_seasons', row_id, CAST(season[:4] AS INTEGER) + 1, player_name FROM player_seasons
  UNION ALL SELECT 'players', player_id, NULL, player_name FROM players
), bare AS (
  SELECT * REPLACE (ltrim(rtrim(name, ' *'), ' ') AS name) FROM named
), clean AS (
  SELECT * REPLACE (CASE WHEN len(string_split(name, ',')) = 2
    THEN trim(split_part(name, ',', 2), ' ') || ' ' || trim(split_part(name, ',', 1), ' ') ELSE name END AS name) FROM bare
), register AS (
  SELECT c.name, p.* FROM clean c JOIN players p ON c.source = 'players' AND p.player_id = c.row_id
)
SELECT c.source, c.row_id, c.year, c.name AS player_name, count(DISTINCT r.player_id) AS candidates,
       CASE WHEN count(DISTINCT r.player_id) = 1 THEN min(r.player_id) END AS player_id
FROM clean c LEFT JOIN register r ON r.name = c.name AND r.year_start <= c.year AND (r.year_end IS NULL OR c.year <= r.year_end)
WHERE c.source <> 'players' GROUP BY c.source, c.row_id, c.year, c.name
"""


def line_rules() -> dict[str, Column]:
    """Whether a line, joined to its game and player, keeps each rule; null if a value that the rule needs is missing."""
    made = (F.col("fgm") <= F.col("fga")) & (F.col("fg3m") <= F.col("fg3a")) & (F.col("ftm") <= F.col("fta"))
    return {
        "game": F.col("_game").isNotNull(),
        "team": (F.col("team_id") == F.col("_home")) | (F.col("team_id") == F.col("_visitor")),
        "player": (F.col("player_id") == 0) | F.col("_player").isNotNull(),
        "points": F.col("pts") == 2 * F.col("fgm") + F.col("fg3m") + F.col("ftm"),
        "rebounds": F.col("reb") == F.col("oreb") + F.col("dreb"),
        "made": F.when(all_present(["fgm", "fga", "fg3m", "fg3a", "ftm", "fta"]), made),
    }


def box_score_audit(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Check the latest box-score lines against their own sums, the schedule and the register.

    Returns how many lines each rule was checked on and failed, by season. Below
    ``output`` the lines are written once, to ``lines/state=clean`` if they keep
    all rules and else to ``lines/state=quarantine``, with the rules they fail.

    The lines are shuffled by game and part of the game, which serves both to find
    their latest versions and to join them to their game, sent to each of its parts.
    """
    out = output or run_folder(spark, "box_score_audit")
    part = F.pmod(F.xxhash64("team_id", "player_id"), F.lit(GAME_PARTS)).cast("int")
    lines = latest_versions(load(spark, folder, "box_scores").withColumn("_part", part), LINE_KEY, "ingested_at", ["game_id", "_part"])
    games = load(spark, folder, "games").select(
        F.col("game_id").alias("_game"), "season", F.col("home_team_id").alias("_home"), F.col("visitor_team_id").alias("_visitor"))
    players = load(spark, folder, "players").select(F.col("player_id").alias("_player")).distinct()
    games = games.withColumn("_game_part", F.explode(F.sequence(F.lit(0), F.lit(GAME_PARTS - 1))))
    same_game = (F.col("game_id") == F.col("_game")) & (F.col("_part") == F.col("_game_part"))
    # Spark's estimate leaves out that games were copied, so without the hint it might broadcast too many.
    joined = lines.join(games.hint("merge"), same_game, "left").join(players, F.col("player_id") == F.col("_player"), "left")
    verdicts = F.array(*[F.struct(F.lit(rule).alias("rule"), ok.alias("ok")) for rule, ok in line_rules().items()])
    failed = F.transform(F.filter("verdicts", lambda v: ~v["ok"]), lambda v: v["rule"])
    judged = joined.withColumn("verdicts", verdicts).select(
        *lines.drop("_part").columns, "season", "verdicts", failed.alias("failed_rules"), F.when(F.size(failed) == 0, "clean").otherwise("quarantine").alias("state"))
    judged.write.partitionBy("state").parquet(f"{out}/lines")
    checked = spark.read.parquet(f"{out}/lines").select("season", F.inline("verdicts")).where("ok is not null")
    return checked.groupBy("season", "rule").agg(F.count("*").alias("checked"), F.count_if(~F.col("ok")).alias("failed"))


def clean_name(name: str) -> Column:
    """A player's name without outer spaces and final asterisks, and with "Last, First" turned round."""
    bare = F.regexp_replace(name, r"^ +|[ *]+$", "")
    parts = F.split(bare, ",")
    return F.when(F.size(parts) == 2, F.concat(F.trim(parts[1]), F.lit(" "), F.trim(parts[0]))).otherwise(bare)


def player_identity_links(spark: SparkSession, folder: str) -> DataFrame:
    """The registered player behind the name in every season row, where name and season leave only one.

    ``candidates`` counts the players of that name who were active in the year;
    rows with none or several stay unlinked, so namesakes never merge.
    """
    stats = load(spark, folder, "season_stats").where("player is not null and year is not null").select(
        F.lit("season_stats").alias("source"), "row_id", "year", clean_name("player").alias("player_name"))
    seasons = load(spark, folder, "player_seasons").select(
        F.lit("player_seasons").alias("source"), "row_id", (F.substring("season", 1, 4).cast("int") + 1).alias("year"), clean_name("player_name").alias("player_name"))
    register = load(spark, folder, "players").groupBy(clean_name("player_name").alias("_name")).agg(
        F.collect_set(F.struct("player_id", "year_start", "year_end")).alias("_players"))
    active = F.filter("_players", lambda p: (p["year_start"] <= F.col("year")) & (p["year_end"].isNull() | (F.col("year") <= p["year_end"])))
    ids = F.array_distinct(F.transform(F.coalesce(active, F.array()), lambda p: p["player_id"]))
    return stats.union(seasons).join(register, F.col("player_name") == F.col("_name"), "left").withColumn("_ids", ids).select(
        "source", "row_id", "year", "player_name", F.size("_ids").cast("long").alias("candidates"),
        F.when(F.size("_ids") == 1, F.col("_ids")[0]).alias("player_id"))
