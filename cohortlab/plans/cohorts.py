"""Rookies against veterans: how do rookies spread over the veterans' clusters?

Distinct (player name, first season) pairs are split at a first-season cutoff.
One season's advanced statistics are joined to the pairs by exact name, keeping
join multiplicity (a name with two first seasons gives two feature rows, a
trailing '*' prevents a match). Veterans' rows are clustered; rookies' rows are
scored against those centres, and both cohorts' spreads are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import fill_zero
from cohortlab.operators import kmeans
from cohortlab.operators.evaluation import cluster_shares
from cohortlab.operators.nearest_rows import nearest_rows
from cohortlab.session import run_folder
from cohortlab.sources.exports import career_pairs, season_stat_lines
from cohortlab.sources.tables import load

FEATURES = ("ast_pct", "usg_pct")
# The ten advanced percentages of the wide comparison, in fit order.
WIDE_FEATURES = (
    "ts_pct", "orb_pct", "drb_pct", "trb_pct", "ast_pct",
    "stl_pct", "blk_pct", "tov_pct", "usg_pct", "fg_pct",
)
SEASON = 2017
CUTOFF = 2016
K = 5
SEED = 42

# DuckDB text of rookie_comparables over views named players and season_stats.
ROOKIE_COMPARABLES_SQL = """
WITH season AS (
  SELECT *, max(coalesce(tm = 'TOT', false)) OVER (PARTITION BY player) AS whole
  FROM season_stats WHERE year = 2017 AND player IS NOT NULL
), figures AS (
  SELECT row_id, player, [coalesce(v, 0.0) FOR v IN
    [ts_pct, orb_pct, drb_pct, trb_pct, ast_pct, stl_pct, blk_pct, tov_pct, usg_pct, fg_pct]] AS x
  FROM season WHERE NOT whole OR tm = 'TOT'
), rookies AS (
  SELECT * FROM figures WHERE player IN (SELECT player_name FROM players WHERE year_start >= 2016)
), veterans AS (
  SELECT * FROM figures WHERE player IN (SELECT player_name FROM players WHERE year_start < 2016)
), pairs AS (
  SELECT r.row_id, r.player, v.row_id AS veteran_row_id, v.player AS veteran, list_distance(r.x, v.x) AS distance
  FROM rookies r JOIN veterans v ON r.player <> v.player
)
SELECT row_id, player, CAST(place AS INTEGER) AS place, veteran_row_id, veteran, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY round(distance, 9), veteran_row_id) AS place FROM pairs
) WHERE place <= 3
"""

# DuckDB text of rookie_projection over views named players and season_stats.
ROOKIE_PROJECTION_SQL = """
WITH marked AS (
  SELECT *, max(coalesce(tm = 'TOT', false)) OVER (PARTITION BY player, year) AS whole
  FROM season_stats WHERE year IS NOT NULL AND player IS NOT NULL
), stats AS (
  SELECT *, [coalesce(v, 0.0) FOR v IN
    [ts_pct, orb_pct, drb_pct, trb_pct, ast_pct, stl_pct, blk_pct, tov_pct, usg_pct, fg_pct]] AS x
  FROM marked WHERE NOT whole OR tm = 'TOT'
), following AS (
  SELECT player, year - 1 AS year, avg(coalesce(ast_pct, 0)) AS next_ast_pct, avg(coalesce(usg_pct, 0)) AS next_usg_pct
  FROM stats GROUP BY ALL
), firsts AS (
  SELECT s.row_id, s.player, s.year, s.x, f.next_ast_pct, f.next_usg_pct
  FROM stats s LEFT JOIN following f ON f.player = s.player AND f.year = s.year
  WHERE EXISTS (SELECT 1 FROM players p WHERE p.player_name = s.player AND p.year_start = s.year)
), near AS (
  SELECT r.row_id, e.next_ast_pct, e.next_usg_pct,
         row_number() OVER (PARTITION BY r.row_id ORDER BY round(list_distance(r.x, e.x), 9), e.row_id) AS place
  FROM firsts r JOIN firsts e ON r.year = 2017 AND e.year < 2017 AND e.next_ast_pct IS NOT NULL
), expected AS (
  SELECT row_id, count(*) AS comparables, avg(next_ast_pct) AS expected_ast_pct, avg(next_usg_pct) AS expected_usg_pct
  FROM near WHERE place <= 10 GROUP BY row_id
)
SELECT r.row_id, r.player, coalesce(comparables, 0) AS comparables, expected_ast_pct, expected_usg_pct, next_ast_pct, next_usg_pct
FROM firsts r LEFT JOIN expected e ON e.row_id = r.row_id WHERE r.year = 2017
"""

# DuckDB text of career_cohorts over a view named players.
CAREER_COHORTS_SQL = """
SELECT DISTINCT player_name, year_start,
       CASE WHEN year_start >= 2016 THEN 'rookie' ELSE 'veteran' END AS cohort
FROM players
"""

# DuckDB text of cohort_sizes over a view named players.
COHORT_SIZES_SQL = """
SELECT cohort, count(*) AS pairs FROM (
  SELECT DISTINCT player_name, year_start,
         CASE WHEN year_start >= 2016 THEN 'rookie' ELSE 'veteran' END AS cohort
  FROM players
) GROUP BY cohort
"""

# DuckDB text of veteran_features over views named players and season_stats.
VETERAN_FEATURES_SQL = """
SELECT s.row_id, s.player, p.year_start,
       coalesce(s.ast_pct, 0.0) AS ast_pct, coalesce(s.usg_pct, 0.0) AS usg_pct
FROM season_stats s
JOIN (SELECT DISTINCT player_name, year_start FROM players WHERE year_start < 2016) p
  ON s.player = p.player_name
WHERE s.year = 2017
"""

# DuckDB text of rookie_features over views named players and season_stats.
ROOKIE_FEATURES_SQL = """
SELECT s.row_id, s.player, p.year_start,
       coalesce(s.ast_pct, 0.0) AS ast_pct, coalesce(s.usg_pct, 0.0) AS usg_pct
FROM season_stats s
JOIN (SELECT DISTINCT player_name, year_start FROM players WHERE year_start >= 2016) p
  ON s.player = p.player_name
WHERE s.year = 2017
"""

# DuckDB text of namesake_cohort_conflicts over a view named players.
NAMESAKE_COHORT_CONFLICTS_SQL = """
SELECT player_name,
       count(DISTINCT CASE WHEN year_start < 2016 THEN year_start END) AS veteran_starts,
       count(DISTINCT CASE WHEN year_start >= 2016 THEN year_start END) AS rookie_starts
FROM players GROUP BY player_name
HAVING veteran_starts > 0 AND rookie_starts > 0
"""


def cohort_of(year_start: str, cutoff) -> F.Column:
    """'rookie' when the first season is at or after the cutoff, else 'veteran'."""
    cut = cutoff if isinstance(cutoff, F.Column) else F.lit(cutoff)
    return F.when(F.col(year_start) >= cut, "rookie").when(F.col(year_start) < cut, "veteran")


def cohort_pairs(players: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """Distinct (player_name, year_start) pairs with their cohort."""
    pairs = players.select("player_name", "year_start").distinct()
    return pairs.withColumn("cohort", cohort_of("year_start", cutoff))


def feature_rows(
    stats: DataFrame,
    pairs: DataFrame,
    features: tuple[str, ...] = FEATURES,
    name_col: str = "player",
) -> DataFrame:
    """Statistics rows joined to cohort pairs by exact name, nulls read as 0.0.

    An inner join, so a statistics row meets every pair of its name: namesakes
    and names with two first seasons multiply rows, as the cohort comparison
    intends. The pairs side is one row per distinct name and first season.
    """
    keep = [c for c in stats.columns if c not in features]
    joined = stats.join(pairs, stats[name_col] == pairs["player_name"], "inner")
    return joined.select(*[stats[c] for c in keep], pairs["year_start"], pairs["cohort"], *fill_zero(features))


def season_feature_rows(
    players: DataFrame,
    season_stats: DataFrame,
    season: int = SEASON,
    cutoff: int = CUTOFF,
    features: tuple[str, ...] = FEATURES,
) -> DataFrame:
    stats = season_stats.where(F.col("year") == F.lit(season)).select("row_id", "player", *features)
    return feature_rows(stats, cohort_pairs(players, cutoff), features)


def fit_veterans(rows: DataFrame, features: tuple[str, ...] = FEATURES, k: int = K, seed: int = SEED, by=()) -> kmeans.KMeansModel:
    return kmeans.fit(rows.where(F.col("cohort") == "veteran"), features, k, group_by=by, seed=seed)


def compare(rows: DataFrame, model: kmeans.KMeansModel, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Counts and shares of each cohort over the veterans' clusters."""
    assigned = model.assign(rows).where(F.col("cluster").isNotNull())
    return cluster_shares(assigned, [*by, "cohort"]).select(*by, "cohort", "cluster", "rows", "share")


# -- queries over a folder of tables ------------------------------------------------


def _rows(spark: SparkSession, folder: str, features=FEATURES, season=SEASON, cutoff=CUTOFF) -> DataFrame:
    return season_feature_rows(load(spark, folder, "players"), load(spark, folder, "season_stats"), season, cutoff, features)


def career_cohorts(spark: SparkSession, folder: str, cutoff: int = CUTOFF) -> DataFrame:
    """Every distinct player name and first season labelled rookie or veteran."""
    return cohort_pairs(load(spark, folder, "players"), cutoff)


def cohort_sizes(spark: SparkSession, folder: str, cutoff: int = CUTOFF) -> DataFrame:
    """Distinct name and first-season pairs per cohort."""
    pairs = cohort_pairs(load(spark, folder, "players"), cutoff)
    return pairs.groupBy("cohort").agg(F.count(F.lit(1)).alias("pairs"))


def approx_cohort_sizes(spark: SparkSession, folder: str, cutoff: int = CUTOFF, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pairs per cohort from a HyperLogLog++ sketch.

    No shuffle of the pairs: each task keeps a sketch per cohort and the sketches
    merge. With ``rsd`` 0.01 the standard error is about 1%.
    """
    players = load(spark, folder, "players")
    return (
        players.withColumn("cohort", cohort_of("year_start", cutoff))
        .where(F.col("cohort").isNotNull())
        .groupBy("cohort")
        .agg(F.approx_count_distinct(F.struct("player_name", "year_start"), rsd).alias("approx_pairs"))
    )


def veteran_features(spark: SparkSession, folder: str, season: int = SEASON, cutoff: int = CUTOFF) -> DataFrame:
    """Veterans' feature rows of the season, one per (statistics row, pair)."""
    rows = _rows(spark, folder, FEATURES, season, cutoff)
    return rows.where(F.col("cohort") == "veteran").select("row_id", "player", "year_start", *FEATURES)


def rookie_features(spark: SparkSession, folder: str, season: int = SEASON, cutoff: int = CUTOFF) -> DataFrame:
    """Rookies' feature rows of the season, with their first season."""
    rows = _rows(spark, folder, FEATURES, season, cutoff)
    return rows.where(F.col("cohort") == "rookie").select("row_id", "player", "year_start", *FEATURES)


def veteran_centres(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """The veterans' k cluster centres with their sizes."""
    model = fit_veterans(_rows(spark, folder), FEATURES, k)
    return model.centres_frame(spark).select("cluster", *FEATURES, "size")


def rookie_assignments(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Each rookie feature row with the veteran cluster it falls in."""
    rows = _rows(spark, folder)
    model = fit_veterans(rows, FEATURES, k)
    rookies = rows.where(F.col("cohort") == "rookie")
    return model.assign(rookies).select("row_id", "player", "year_start", "cluster")


def cohort_shares(
    spark: SparkSession,
    folder: str,
    season: int = SEASON,
    cutoff: int = CUTOFF,
    k: int = K,
    output: str | None = None,
) -> DataFrame:
    """Whole job: write the veterans' centres and both cohorts' counts and shares."""
    out = output or run_folder(spark, "cohort_shares")
    rows = _rows(spark, folder, FEATURES, season, cutoff)
    model = fit_veterans(rows, FEATURES, k)
    model.centres_frame(spark).select("cluster", *FEATURES, "size").write.parquet(f"{out}/centres")
    compare(rows, model).write.parquet(f"{out}/shares")
    return spark.read.parquet(f"{out}/shares")


def cohort_shares_wide(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """The cohort comparison on ten advanced percentages."""
    rows = _rows(spark, folder, WIDE_FEATURES)
    return compare(rows, fit_veterans(rows, WIDE_FEATURES, k))


def cohort_comparison_by_season(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """The comparison for every season; rookies are in their first two seasons.

    One grouped fit covers all seasons: each k-means step aggregates by season,
    so every season's centres come from its own veterans only.
    """
    players = load(spark, folder, "players")
    stats = load(spark, folder, "season_stats").where(F.col("year").isNotNull())
    pairs = players.select("player_name", "year_start").distinct()
    joined = stats.select(F.col("year").alias("season"), "row_id", "player", *FEATURES).join(
        pairs, F.col("player") == pairs["player_name"]
    )
    rows = joined.select(
        "season",
        "row_id",
        "year_start",
        F.when(F.col("year_start") >= F.col("season") - 1, "rookie").otherwise("veteran").alias("cohort"),
        *fill_zero(FEATURES),
    )
    model = fit_veterans(rows, FEATURES, k, by=("season",))
    return compare(rows, model, ["season"])


def _season_totals(stats: DataFrame) -> DataFrame:
    """Statistics rows that count for a player's year: the total over teams where there is one, else all."""
    total = F.coalesce(F.col("tm") == "TOT", F.lit(False))
    totals = stats.where(total)
    single = stats.where(~total).join(totals.select("player", "year").distinct(), ["player", "year"], "left_anti")
    return totals.unionByName(single)


def rookie_progression(
    spark: SparkSession,
    folder: str,
    season: int = SEASON,
    cutoff: int = CUTOFF,
    k: int = K,
    output: str | None = None,
) -> DataFrame:
    """The veteran cluster of each rookie's first season next to that of their second.

    One fit, on the veterans of ``season``, places the rows of every year, so
    cluster numbers compare across years; its centres are written below
    ``output``. Namesakes give every combination of a first and a second row.
    """
    out = output or run_folder(spark, "rookie_progression")
    model = fit_veterans(_rows(spark, folder, FEATURES, season, cutoff), FEATURES, k)
    model.centres_frame(spark).select("cluster", *FEATURES, "size").write.parquet(f"{out}/centres")
    starts = load(spark, folder, "players").where(F.col("year_start") >= cutoff)
    starts = starts.select(F.col("player_name").alias("player"), "year_start").distinct()
    stats = _season_totals(load(spark, folder, "season_stats").select("row_id", "player", "year", "tm", *FEATURES))
    placed = model.assign(stats.select("row_id", "player", "year", *fill_zero(FEATURES)))

    def nth(name: str, years: int) -> DataFrame:
        return placed.select(
            "player",
            (F.col("year") - years).cast("int").alias("year_start"),
            *[F.col(c).alias(f"{name}_{c}") for c in ("row_id", *FEATURES, "cluster")],
        )

    keys = ["player", "year_start"]
    return starts.join(nth("first", 0), keys).join(nth("second", 1), keys).select(
        "first_row_id", "second_row_id", *keys,
        *[f"{name}_{c}" for name in ("first", "second") for c in FEATURES], "first_cluster", "second_cluster",
    )


def namesake_cohort_conflicts(spark: SparkSession, folder: str, cutoff: int = CUTOFF) -> DataFrame:
    """Names whose first seasons fall on both sides of the cutoff."""
    starts = load(spark, folder, "players").select("player_name", "year_start").distinct()
    counts = starts.groupBy("player_name").agg(
        F.count_if(F.col("year_start") < cutoff).alias("veteran_starts"),
        F.count_if(F.col("year_start") >= cutoff).alias("rookie_starts"),
    )
    return counts.where((F.col("veteran_starts") > 0) & (F.col("rookie_starts") > 0))


def cohort_shares_from_export(
    spark: SparkSession,
    folder: str,
    season: int = SEASON,
    cutoff: int = CUTOFF,
    k: int = K,
    output: str | None = None,
) -> DataFrame:
    """The cohort job run from the career and season-statistics export lines."""
    out = output or run_folder(spark, "cohort_shares_export")
    raw = load(spark, folder, "raw_files")
    pairs = career_pairs(raw).withColumn("cohort", cohort_of("year_start", cutoff))
    stats = season_stat_lines(raw).where(F.col("season") == F.lit(season))
    rows = feature_rows(
        stats.select("file_name", "line_no", "player_name", *FEATURES).withColumnRenamed("player_name", "player"),
        pairs,
    )
    # The text is parsed once; the fit and the comparison read the typed rows.
    rows.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    model = fit_veterans(rows, FEATURES, k)
    model.centres_frame(spark).select("cluster", *FEATURES, "size").write.parquet(f"{out}/centres")
    compare(rows, model).write.parquet(f"{out}/shares")
    return spark.read.parquet(f"{out}/shares")


def season_rows(season_stats: DataFrame) -> DataFrame:
    """One team's or, for players of several teams, the whole season's row of each player and year.

    Where a player has rows of all teams together ('TOT') in a year, only those stay.
    """
    whole = F.max(F.col("tm").eqNullSafe("TOT")).over(Window.partitionBy("year", "player"))
    return season_stats.where("player is not null and year is not null").withColumn("_whole", whole).where(
        ~F.col("_whole") | F.col("tm").eqNullSafe("TOT")).drop("_whole")


def comparables(rookies: DataFrame, veterans: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` veterans' rows nearest to each rookie's row in the ten advanced percentages."""
    near = nearest_rows(rookies, veterans, "row_id", "player", WIDE_FEATURES, n)
    return near.join(rookies.select("row_id", "player"), "row_id").select(
        "row_id", "player", "place", F.col("found_key").alias("veteran_row_id"), F.col("found_name").alias("veteran"), "distance")


def rookie_comparables(spark: SparkSession, folder: str, season: int = SEASON, cutoff: int = CUTOFF, n: int = 3) -> DataFrame:
    """For every rookie of a season, the veterans whose advanced percentages were most alike.

    Namesakes with first seasons on both sides of the cutoff are in both cohorts;
    a player is never compared with rows of the same name.
    """
    rows = season_rows(load(spark, folder, "season_stats").where(F.col("year") == season)).select("row_id", "player", *fill_zero(WIDE_FEATURES))
    pairs = cohort_pairs(load(spark, folder, "players"), cutoff)

    def cohort(name: str) -> DataFrame:
        return rows.join(pairs.where(F.col("cohort") == name), F.col("player") == F.col("player_name"), "left_semi")

    return comparables(cohort("rookie"), cohort("veteran"), n)


def rookie_projection(spark: SparkSession, folder: str, season: int = SEASON, n: int = 10) -> DataFrame:
    """Each rookie's expected second season: the mean of what the ``n`` most similar earlier rookies did in theirs.

    The rookie's own second season stands beside it, null where there is none.
    """
    stats = season_rows(load(spark, folder, "season_stats").where(F.col("year") <= season + 1))
    following = stats.groupBy("player", (F.col("year") - 1).alias("year")).agg(
        *[F.avg(F.coalesce(F.col(c), F.lit(0.0))).alias(f"next_{c}") for c in FEATURES])
    first = load(spark, folder, "players").select(F.col("player_name").alias("player"), F.col("year_start").alias("year")).distinct()
    rows = stats.where(F.col("year") <= season).join(first, ["player", "year"], "left_semi").select("row_id", "player", "year", *fill_zero(WIDE_FEATURES))
    seasons = rows.join(following, ["player", "year"], "left")
    rookies, earlier = seasons.where(F.col("year") == season), seasons.where((F.col("year") < season) & F.col("next_ast_pct").isNotNull())
    # Earlier rookies with the same name are other people or an earlier start, and count as well.
    near = nearest_rows(rookies.withColumn("player", F.lit("")), earlier.withColumn("player", F.lit("-")), "row_id", "player", WIDE_FEATURES, n)
    known = earlier.select(F.col("row_id").alias("found_key"), *[F.col(f"next_{c}").alias(f"expected_{c}") for c in FEATURES])
    expected = near.join(known, "found_key").groupBy("row_id").agg(
        F.count("*").alias("comparables"), *[F.avg(f"expected_{c}").alias(f"expected_{c}") for c in FEATURES])
    return rookies.join(expected, "row_id", "left").select(
        "row_id", "player", F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"),
        *[f"expected_{c}" for c in FEATURES], *[f"next_{c}" for c in FEATURES])
