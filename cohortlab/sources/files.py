"""Read CSV export files into numbered export lines.

``read_export_lines`` turns a folder of exported files into the
(file_name, line_no, line) rows that :mod:`cohortlab.sources.exports` parses,
so an analysis runs the same from landed files as from a table of lines.

Spark reads a large file in splits, side by side, and no split knows how many
lines come before it. So the lines are written once as they are read, each with
its split and its place there. The lines of each split are then counted, and a
line's number is its place plus the lines of the splits before it.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.session import run_folder

#: Up to this many splits (of about 100 bytes) are broadcast to the lines.
MAX_BROADCAST_SPLITS = 500_000


def _relative(base: str, path: str = "_metadata.file_path") -> Column:
    """The part below ``base`` of a file's encoded ``path``."""
    full = F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))
    folder = urlsplit(base).path.rstrip("/") + "/"
    return F.substring(full, F.instr(full, folder) + len(folder), F.length(full))


def _text(spark: SparkSession, base: str, folders: list[str]) -> DataFrame:
    below = f"{base.rstrip('/')}/{{{','.join(f.strip('/') for f in folders)}}}"
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(below)


def export_files(spark: SparkSession, base: str, folders: list[str]) -> DataFrame:
    """(file_name) of every file in ``folders`` of ``base``, empty ones included.

    Scans skip empty files, so the names come from the list that Spark plans with.
    """
    found = [(path,) for path in _text(spark, base, folders).inputFiles()]
    return spark.createDataFrame(found, "path string").select(_relative(base, "path").alias("file_name"))


def read_export_lines(spark: SparkSession, base: str, folders: list[str], staged: str | None = None) -> DataFrame:
    """(file_name, line_no, line) of all files in ``folders`` of ``base``.

    ``file_name`` is the path below ``base`` (for example
    ``games_details/part-00000.csv``), so the parsers can pick a layout by its
    folder; ``line_no`` starts at 1. Line endings may be LF or CRLF; a final line
    ending adds no line. Lines are staged in ``staged``, by default a new folder
    below the shared one. ``base`` is an absolute path or address.
    """
    staged = staged or run_folder(spark, "export_lines")
    line = F.when(F.col("value").endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    name = _relative(base)
    _text(spark, base, folders).select(
        F.substring_index(name, "/", 1).alias("folder"), name.alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), line.alias("line"),
    ).write.partitionBy("folder").parquet(staged)
    lines = spark.read.parquet(staged)

    splits = lines.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "split", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("offset"))
    offsets.write.parquet(f"{staged}-splits")
    offsets = spark.read.parquet(f"{staged}-splits")
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    return lines.join(offsets, ["file_name", "split"]).select(
        "file_name", (F.col("place") + F.col("offset")).alias("line_no"), "line")
