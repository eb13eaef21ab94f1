"""Load the league tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "teams",
    "players",
    "games",
    "box_scores",
    "player_seasons",
    "season_stats",
    "roster",
    "raw_files",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one table of ``folder`` as a file stream with the table's own schema.

    The table may be one Parquet file or a folder of part files. Files that
    land later, as further parts or next to it as ``<name>-*.parquet``, are
    picked up as further micro-batches.
    """
    paths = f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"
    reader = spark.readStream.schema(spark.read.parquet(paths).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(paths)
