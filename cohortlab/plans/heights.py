"""Height agreement: do performance clusters follow height thirds?

Per-season height rows are cut into three equal-count bands by height. Each
player name's box-score means (three-point and free-throw percentages,
rebounds, points) are attached to its height rows, so a name with n height rows
gives n profiles. The profiles are clustered, and clusters are scored against
bands by pairwise precision, recall and F1 over all ordered pairs of profiles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import all_present
from cohortlab.operators import kmeans
from cohortlab.operators.evaluation import contingency, pair_scores
from cohortlab.operators.ranking import approx_bands, equal_count_bands
from cohortlab.session import run_folder
from cohortlab.sources.exports import box_score_lines, height_lines
from cohortlab.sources.tables import load

MEASURES = ("fg3_pct", "ft_pct", "reb", "pts")
# Two choices of measures to compare: those the analysis is named for, and attempts with fouls.
MEASURE_CHOICES = {"named": MEASURES, "read": ("fga", "fg3a", "fta", "pf")}
BANDS = 3
K = 3
SEED = 42

# DuckDB text of player_means over a view named box_scores.
PLAYER_MEANS_SQL = """
SELECT player_name, count(*) AS rows, avg(fg3_pct) AS fg3_pct, avg(ft_pct) AS ft_pct,
       avg(reb) AS reb, avg(pts) AS pts
FROM box_scores GROUP BY player_name
"""

# DuckDB text of height_bands over a view named player_seasons.
HEIGHT_BANDS_SQL = """
WITH ranked AS (
  SELECT row_id, player_name, player_height,
         row_number() OVER (ORDER BY player_height, row_id) - 1 AS r,
         count(*) OVER () AS n
  FROM player_seasons
), sized AS (
  SELECT *, n // 3 AS base, n % 3 AS extra FROM ranked
)
SELECT row_id, player_name, player_height,
       CAST(CASE WHEN r < extra * (base + 1) THEN r // (base + 1)
                 ELSE extra + (r - extra * (base + 1)) // base END AS INTEGER) AS band
FROM sized
"""

# DuckDB text of height_profiles over views named player_seasons and box_scores.
HEIGHT_PROFILES_SQL = """
WITH ranked AS (
  SELECT row_id, player_name,
         row_number() OVER (ORDER BY player_height, row_id) - 1 AS r,
         count(*) OVER () AS n
  FROM player_seasons
), banded AS (
  SELECT row_id, player_name,
         CAST(CASE WHEN r < (n % 3) * (n // 3 + 1) THEN r // (n // 3 + 1)
                   ELSE (n % 3) + (r - (n % 3) * (n // 3 + 1)) // (n // 3) END AS INTEGER) AS band
  FROM ranked
), means AS (
  SELECT player_name, avg(fg3_pct) AS fg3_pct, avg(ft_pct) AS ft_pct, avg(reb) AS reb, avg(pts) AS pts
  FROM box_scores GROUP BY player_name
)
SELECT b.row_id, b.player_name, b.band, m.fg3_pct, m.ft_pct, m.reb, m.pts
FROM banded b JOIN means m ON b.player_name = m.player_name
WHERE m.fg3_pct IS NOT NULL AND m.ft_pct IS NOT NULL AND m.reb IS NOT NULL AND m.pts IS NOT NULL
"""

# DuckDB text of position_band_pair_scores over a view named players.
POSITION_BAND_PAIR_SCORES_SQL = """
WITH rows AS (
  SELECT player_id,
         12 * CAST(split_part(height, '-', 1) AS INTEGER) + CAST(split_part(height, '-', 2) AS INTEGER) AS inches,
         split_part(position, '-', 1) AS grp
  FROM players WHERE height IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY inches, player_id) - 1 AS r, count(*) OVER () AS n FROM rows
), banded AS (
  SELECT grp, CASE WHEN r < (n % 3) * (n // 3 + 1) THEN r // (n // 3 + 1)
                   ELSE (n % 3) + (r - (n % 3) * (n // 3 + 1)) // (n // 3) END AS band
  FROM ranked
), cont AS (
  SELECT grp, band, count(*) AS c FROM banded GROUP BY grp, band
), sums AS (
  SELECT sum(c * c) AS tp,
         (SELECT sum(a * a) FROM (SELECT sum(c) AS a FROM cont GROUP BY grp)) AS sa,
         (SELECT sum(b * b) FROM (SELECT sum(c) AS b FROM cont GROUP BY band)) AS sb
  FROM cont
)
SELECT CAST(tp AS BIGINT) AS tp, CAST(sa - tp AS BIGINT) AS fp, CAST(sb - tp AS BIGINT) AS fn,
       tp / sa AS precision, tp / sb AS recall,
       2 * (tp / sa) * (tp / sb) / ((tp / sa) + (tp / sb)) AS f1
FROM sums
"""


def player_means_of(box_scores: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Per exact player name: rows and the mean of each measure over non-null values.

    Every line weighs the same, so a percentage mean is a mean of ratios. The
    aggregate is computed partially per task before the shuffle, so the team
    lines' single hot name never reaches one task as raw rows.
    """
    return box_scores.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(m).alias(m) for m in measures]
    )


def bands_of(rows: DataFrame, order: list[str], bands: int = BANDS) -> DataFrame:
    """Equal-count bands over the total order ``order`` (a unique key)."""
    return equal_count_bands(rows, order, bands)


def profiles_of(banded: DataFrame, means: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Banded rows with the means of their exact name; names lacking a mean drop out."""
    complete = means.where(all_present(measures)).select("player_name", *measures)
    return banded.join(complete, "player_name")


def fit_profiles(
    profiles: DataFrame, k: int = K, seed: int = SEED, measures: tuple[str, ...] = MEASURES
) -> kmeans.KMeansModel:
    """k-means on the means of all profiles, run to a fixed point."""
    return kmeans.fit(profiles, measures, k, seed=seed)


def _kept(profiles: DataFrame, out: str) -> DataFrame:
    """Write the profiles, so that the fit and the assignment read them instead of computing them again."""
    profiles.write.parquet(f"{out}/profiles")
    return profiles.sparkSession.read.parquet(f"{out}/profiles")


def _write_agreement(profiles: DataFrame, keys: list[str], k: int, measures: tuple[str, ...], out: str) -> DataFrame:
    """Write each profile's cluster and band, then how well the two agree; return the scores."""
    spark = profiles.sparkSession
    assigned = fit_profiles(profiles, k, measures=measures).assign(profiles)
    assigned.select(*keys, "player_name", "band", "cluster").write.parquet(f"{out}/assignments")
    pair_scores(spark.read.parquet(f"{out}/assignments"), "cluster", "band").write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


# -- queries over a folder of tables ------------------------------------------------


def _profiles(spark: SparkSession, folder: str, bands: int = BANDS, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    seasons = load(spark, folder, "player_seasons").select("row_id", "player_name", "player_height")
    banded = bands_of(seasons, ["player_height", "row_id"], bands)
    return profiles_of(banded, player_means_of(load(spark, folder, "box_scores"), measures), measures)


def player_means(spark: SparkSession, folder: str) -> DataFrame:
    """Box-score means per exact player name."""
    return player_means_of(load(spark, folder, "box_scores"))


def height_bands(spark: SparkSession, folder: str, bands: int = BANDS) -> DataFrame:
    """Every per-season height row with its height band."""
    seasons = load(spark, folder, "player_seasons").select("row_id", "player_name", "player_height")
    return bands_of(seasons, ["player_height", "row_id"], bands)


def approx_height_bands(spark: SparkSession, folder: str, bands: int = BANDS, accuracy: int = 10_000) -> DataFrame:
    """Height bands from approximate cut points, without sorting the table."""
    seasons = load(spark, folder, "player_seasons").select("row_id", "player_height")
    return approx_bands(seasons, "player_height", "row_id", bands, accuracy).select("row_id", "band")


def height_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each height row's band next to its name's box-score means."""
    return _profiles(spark, folder).select("row_id", "player_name", "band", *MEASURES)


def height_cluster_centres(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """The k performance centres of the profiles, with their sizes."""
    model = fit_profiles(_kept(_profiles(spark, folder), run_folder(spark, "height_clusters")), k)
    return model.centres_frame(spark).select("cluster", *MEASURES, "size")


def height_cluster_assignments(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Each profile's performance cluster next to its height band."""
    profiles = _kept(_profiles(spark, folder), run_folder(spark, "height_clusters"))
    return fit_profiles(profiles, k).assign(profiles).select("row_id", "player_name", "band", "cluster")


def height_contingency(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Profiles counted by (cluster, band)."""
    profiles = _kept(_profiles(spark, folder), run_folder(spark, "height_clusters"))
    assigned = fit_profiles(profiles, k).assign(profiles)
    return contingency(assigned, "cluster", "band", "profiles")


def height_agreement(
    spark: SparkSession,
    folder: str,
    bands: int = BANDS,
    k: int = K,
    output: str | None = None,
    measures: tuple[str, ...] = MEASURES,
) -> DataFrame:
    """Whole job: write assignments with bands, then pairwise precision, recall and F1."""
    out = output or run_folder(spark, "height_agreement")
    return _write_agreement(_kept(_profiles(spark, folder, bands, measures), out), ["row_id"], k, measures, out)


def height_measure_comparison(
    spark: SparkSession,
    folder: str,
    choices: dict[str, tuple[str, ...]] = MEASURE_CHOICES,
    k: int = K,
    output: str | None = None,
) -> DataFrame:
    """How well clusters of each choice of measures match the height bands, one row per choice.

    Names' means over all measures are computed once; each choice then uses the
    profiles that have all of its own.
    """
    out = output or run_folder(spark, "height_measure_comparison")
    every = tuple(dict.fromkeys(m for measures in choices.values() for m in measures))
    seasons = load(spark, folder, "player_seasons").select("row_id", "player_name", "player_height")
    means = player_means_of(load(spark, folder, "box_scores"), every).drop("rows")
    profiles = _kept(bands_of(seasons, ["player_height", "row_id"]).join(means, "player_name"), out)
    rows = []
    for name, measures in choices.items():
        scores = _write_agreement(profiles.where(all_present(measures)), ["row_id"], k, measures, f"{out}/{name}")
        count = spark.read.parquet(f"{out}/{name}/assignments").count()
        rows.append(scores.select(F.lit(name).alias("measures"), F.lit(count).cast("bigint").alias("profiles"), "*"))
    return reduce(DataFrame.unionByName, rows)


def position_band_pair_scores(spark: SparkSession, folder: str, bands: int = BANDS) -> DataFrame:
    """Agreement of listed position groups with height thirds over the player register."""
    players = load(spark, folder, "players").where(F.col("height").isNotNull())
    parts = F.split(F.col("height"), "-")
    rows = players.select(
        "player_id",
        (F.lit(12) * parts.getItem(0).cast("int") + parts.getItem(1).cast("int")).alias("inches"),
        F.split(F.col("position"), "-").getItem(0).alias("group"),
    )
    banded = bands_of(rows, ["inches", "player_id"], bands)
    return pair_scores(banded, "group", "band")


def height_agreement_from_export(
    spark: SparkSession, folder: str, bands: int = BANDS, k: int = K, output: str | None = None
) -> DataFrame:
    """The height job run from the height export and the box-score export lines."""
    out = output or run_folder(spark, "height_agreement_export")
    raw = load(spark, folder, "raw_files")
    heights = height_lines(raw)
    banded = bands_of(heights, ["height", "file_name", "line_no"], bands)
    means = player_means_of(box_score_lines(raw))
    return _write_agreement(_kept(profiles_of(banded, means), out), ["file_name", "line_no"], k, MEASURES, out)
