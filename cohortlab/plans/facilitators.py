"""Facilitator tiers: who are a team's primary, secondary and tertiary passers?

A team's ten top scorers of a season are split into three groups by usage rate
and assists per game. The group whose centre's assists are nearest the best
passer among the ten is 'Primary', the farthest 'Tertiary', the other
'Secondary' (ties favour the centre with the higher usage). Centres are in raw
units; the features are not scaled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import all_present, gap
from cohortlab.operators import kmeans
from cohortlab.operators.exact_split import split_groups
from cohortlab.operators.ranking import top_k
from cohortlab.session import run_folder
from cohortlab.sources.exports import roster_lines
from cohortlab.sources.tables import load

FEATURES = ("usg_pct", "apg")
REQUIRED = ("ppg", "usg_pct", "apg")
# Tier names from the nearest to the farthest assists centre.
TIER_NAMES = ("Primary", "Secondary", "Tertiary")
# Tier names among all players of the league.
LEAGUE_TIER_NAMES = (*TIER_NAMES, "Quaternary")
TEAM = "San"
SEASON = 2021
TOP_N = 10
# Seed of the seeded randomized facilitator fit.
MLLIB_SEED = 1000

# DuckDB text of team_top_scorers over a view named roster, used as a test.
TEAM_TOP_SCORERS_SQL = """
SELECT scoring_rank, player_id, player_name, position, ppg, usg_pct, apg FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY ppg DESC, player_id) AS INTEGER) AS scoring_rank
  FROM roster
  WHERE team = 'San' AND season = 2021
    AND ppg IS NOT NULL AND usg_pct IS NOT NULL AND apg IS NOT NULL
) WHERE scoring_rank <= 10
"""

# DuckDB text of team_top_scorers_all_teams over a view named roster.
TEAM_TOP_SCORERS_ALL_TEAMS_SQL = """
SELECT team, season, scoring_rank, player_id, player_name, ppg, usg_pct, apg FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY team, season ORDER BY ppg DESC, player_id) AS INTEGER)
         AS scoring_rank
  FROM roster
  WHERE ppg IS NOT NULL AND usg_pct IS NOT NULL AND apg IS NOT NULL
) WHERE scoring_rank <= 10
"""

# DuckDB text of assist_leaders_by_team over a view named roster.
ASSIST_LEADERS_BY_TEAM_SQL = """
SELECT team, season, max(apg) AS leader_apg FROM (
  SELECT *, row_number() OVER (PARTITION BY team, season ORDER BY ppg DESC, player_id) AS r
  FROM roster
  WHERE ppg IS NOT NULL AND usg_pct IS NOT NULL AND apg IS NOT NULL
) WHERE r <= 10 GROUP BY team, season
"""

# DuckDB text of assist_leader over a view named roster.
ASSIST_LEADER_SQL = """
SELECT 'San' AS team, 2021 AS season, max(apg) AS leader_apg FROM (
  SELECT *, row_number() OVER (ORDER BY ppg DESC, player_id) AS r
  FROM roster
  WHERE team = 'San' AND season = 2021
    AND ppg IS NOT NULL AND usg_pct IS NOT NULL AND apg IS NOT NULL
) WHERE r <= 10 HAVING count(*) > 0
"""


def candidates(roster: DataFrame, team: str | None = None, season: int | None = None) -> DataFrame:
    """Roster rows with points, usage and assists, optionally of one team and season."""
    rows = roster.where(all_present(REQUIRED))
    if team is not None:
        rows = rows.where(F.col("team") == F.lit(team))
    if season is not None:
        rows = rows.where(F.col("season") == F.lit(season))
    return rows


def top_scorers(rows: DataFrame, by: list[str], n: int = TOP_N, tie_break: list[Column] | None = None) -> DataFrame:
    """The n highest scorers of each group, numbered 1..n by ppg, then player_id."""
    order = [F.col("ppg").desc(), F.col("player_id").asc()] + (tie_break or [])
    return top_k(rows, n, order, by, "scoring_rank")


def tiers(top: DataFrame, by: list[str], k: int = 3, names: tuple[str, ...] = TIER_NAMES) -> tuple[DataFrame, DataFrame]:
    """Exact split of each group's top scorers, named by closeness to the best passer.

    Returns (members, centres): members carry ``tier``; centres are one row per
    (group, tier) with the centre's usage, assists and size. ``names`` are the
    k tier names, from the group nearest to the best passer to the farthest.
    """
    if len(names) != k:
        raise ValueError(f"{k} tiers need {k} names")
    members = _name_groups(split_groups(top, by, "scoring_rank", list(FEATURES), k), by, names)
    return members, centres_of(members, by)


def centres_of(members: DataFrame, by: list[str]) -> DataFrame:
    """Mean usage and assists, and the size, of each group's tiers."""
    return members.groupBy(*by, "tier").agg(
        F.avg("usg_pct").alias("usg_pct"), F.avg("apg").alias("apg"), F.count(F.lit(1)).alias("size")
    )


def _name_groups(members: DataFrame, by: list[str], names: tuple[str, ...]) -> DataFrame:
    """Name the groups of ``members`` (column ``_group``) by their centres.

    Each group of ``by`` holds a few top scorers, so windows over it stay small.
    """
    group = Window.partitionBy(*by, "_group")
    centred = members.withColumn("_usg", F.avg("usg_pct").over(group)).withColumn(
        "_gap", F.round(gap(F.avg("apg").over(group), F.col("_leader")), 9)
    )
    order = Window.partitionBy(*by).orderBy(F.col("_gap").asc(), F.col("_usg").desc(), "_group")
    tier = F.element_at(F.array(*map(F.lit, names)), F.dense_rank().over(order))
    return centred.withColumn("tier", tier).drop("_group", "_leader", "_usg", "_gap")


def _with_leader(top: DataFrame, by: list[str]) -> DataFrame:
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return top.withColumn("_leader", F.max("apg").over(w))


_MEMBER = ("player_id", "player_name", "usg_pct", "apg")


def _members(top: DataFrame, by: list[str], k: int) -> DataFrame:
    """Tier, rank and figures of each group's top scorers; only these columns reach the split."""
    few = _with_leader(top, by).select(*by, F.col("scoring_rank").cast("int").alias("scoring_rank"), *_MEMBER, "_leader")
    members, _ = tiers(few, by, k)
    return members.select(*by, "tier", "scoring_rank", *_MEMBER)


def _written_tiers(top: DataFrame, k: int, out: str) -> DataFrame:
    """Write one team's members, and the centres that follow from them; return the members."""
    spark = top.sparkSession
    _members(top, [], k).write.parquet(f"{out}/members")
    members = spark.read.parquet(f"{out}/members")
    centres_of(members, []).write.parquet(f"{out}/centres")
    return members


# -- queries over a folder of tables ------------------------------------------------


def _team_top(spark: SparkSession, folder: str, team: str, season: int, n: int) -> DataFrame:
    roster = load(spark, folder, "roster")
    return top_scorers(candidates(roster, team, season), [], n)


def team_top_scorers(spark: SparkSession, folder: str, team: str = TEAM, season: int = SEASON, n: int = TOP_N) -> DataFrame:
    """A team's ten highest scorers of a season, in scoring order."""
    top = _team_top(spark, folder, team, season, n)
    return top.select(
        F.col("scoring_rank").cast("int"), "player_id", "player_name", "position", "ppg", "usg_pct", "apg"
    )


def team_top_scorers_all_teams(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The ten highest scorers of every team and season."""
    top = top_scorers(candidates(load(spark, folder, "roster")), ["team", "season"], n)
    return top.select(
        "team", "season", F.col("scoring_rank").cast("int"), "player_id", "player_name", "ppg", "usg_pct", "apg"
    )


def assist_leader(spark: SparkSession, folder: str, team: str = TEAM, season: int = SEASON, n: int = TOP_N) -> DataFrame:
    """Highest assists per game among a team's ten top scorers (no row without candidates)."""
    top = _team_top(spark, folder, team, season, n)
    return top.groupBy("team", "season").agg(F.max("apg").alias("leader_apg"))


def assist_leaders_by_team(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Highest assists per game among the ten top scorers of every team and season."""
    top = top_scorers(candidates(load(spark, folder, "roster")), ["team", "season"], n)
    return top.groupBy("team", "season").agg(F.max("apg").alias("leader_apg"))


def facilitator_centres(
    spark: SparkSession, folder: str, team: str = TEAM, season: int = SEASON, n: int = TOP_N, k: int = 3
) -> DataFrame:
    """Each tier's centre (usage, assists) and size for one team and season."""
    return centres_of(_members(_team_top(spark, folder, team, season, n), [], k), [])


def facilitator_tiers(
    spark: SparkSession,
    folder: str,
    team: str = TEAM,
    season: int = SEASON,
    n: int = TOP_N,
    k: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Whole job: write the named tier centres and the members by tier; return the members."""
    out = output or run_folder(spark, "facilitator_tiers")
    return _written_tiers(_team_top(spark, folder, team, season, n), k, out)


def facilitator_tiers_all_teams(spark: SparkSession, folder: str, n: int = TOP_N, k: int = 3) -> DataFrame:
    """Facilitator tiers of every team and season, each group solved on its own."""
    by = ["team", "season"]
    return _members(top_scorers(candidates(load(spark, folder, "roster")), by, n), by, k)


def team_facilitator_profile(spark: SparkSession, folder: str, n: int = TOP_N, k: int = 3) -> DataFrame:
    """Each team's primary facilitators against the league's of that season.

    One row per team and season with the Primary tier's mean usage and assists
    and its number of players, next to the means of all teams' Primary centres,
    each team counting once. A season's window holds one row per team.
    """
    primary = facilitator_tiers_all_teams(spark, folder, n, k).where(F.col("tier") == TIER_NAMES[0])
    season = Window.partitionBy("season")
    return (
        primary.groupBy("team", "season")
        .agg(F.count(F.lit(1)).alias("players"), F.avg("usg_pct").alias("usg_pct"), F.avg("apg").alias("apg"))
        .withColumn("league_usg_pct", F.avg("usg_pct").over(season))
        .withColumn("league_apg", F.avg("apg").over(season))
    )


def league_facilitator_tiers(
    spark: SparkSession, folder: str, names: tuple[str, ...] = LEAGUE_TIER_NAMES, output: str | None = None
) -> DataFrame:
    """Facilitator tiers among all players of each season, as many as there are names.

    Each season is clustered on its own by usage and assists. Clusters are named
    from the one nearest to the season's best passer to the farthest (ties: the
    higher usage first). The named centres are written below ``output``.
    """
    out = output or run_folder(spark, "league_facilitator_tiers")
    rows = load(spark, folder, "roster").where(all_present(FEATURES))
    model = kmeans.fit(rows, FEATURES, len(names), group_by=("season",))
    leaders = rows.groupBy("season").agg(F.max("apg").alias("_leader"))
    order = Window.partitionBy("season").orderBy(gap(F.col("apg"), F.col("_leader")), F.col("usg_pct").desc(), "cluster")
    tier = F.element_at(F.array(*map(F.lit, names)), F.row_number().over(order)).alias("tier")
    centres = model.centres_frame(spark).join(leaders, "season")
    centres.select("season", "cluster", tier, *FEATURES, "size").write.parquet(f"{out}/centres")
    named = spark.read.parquet(f"{out}/centres").select("season", "cluster", "tier")
    return model.assign(rows).join(named, ["season", "cluster"]).select("season", "team", *_MEMBER, "tier")


def facilitator_tiers_seeded(
    spark: SparkSession,
    folder: str,
    team: str = TEAM,
    season: int = SEASON,
    n: int = TOP_N,
    k: int = 3,
    seed: int = MLLIB_SEED,
) -> DataFrame:
    """Tiers from MLlib's seeded randomized k-means instead of the optimal split.

    The split depends on the seed and can be a local optimum; the tier naming
    is the same as in :func:`facilitator_tiers`.
    """
    top = _with_leader(_team_top(spark, folder, team, season, n), [])
    # The fit makes several passes over the ten rows; keep them instead of
    # re-ranking the roster for each pass.
    kept = top.persist()
    try:
        model = kmeans.fit_mllib(kept, FEATURES, k, seed=seed)
    finally:
        kept.unpersist()
    members = model.assign(top, "_group")
    named = _name_groups(members, [], TIER_NAMES)
    return named.select("tier", F.col("scoring_rank").cast("int"), "player_id", "player_name", "usg_pct", "apg")


def facilitator_tiers_from_export(
    spark: SparkSession, folder: str, team: str = TEAM, n: int = TOP_N, k: int = 3, output: str | None = None
) -> DataFrame:
    """The facilitator job run from the roster export lines, headers and all."""
    out = output or run_folder(spark, "facilitator_tiers_export")
    rows = roster_lines(load(spark, folder, "raw_files"))
    top = top_scorers(candidates(rows, team), [], n, [F.col("file_name"), F.col("line_no")])
    return _written_tiers(top, k, out)
