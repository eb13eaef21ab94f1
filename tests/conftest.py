"""Shared fixtures: one local Spark session and the table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

REPO = Path(__file__).resolve().parents[1]
TABLES = ("teams", "players", "games", "box_scores", "player_seasons", "season_stats", "roster", "raw_files")


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return Path(root)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Python workers import the package from the repository, as installed code would be.
    os.environ["PYTHONPATH"] = os.pathsep.join([str(REPO), os.environ.get("PYTHONPATH", "")]).rstrip(os.pathsep)
    if str(REPO) not in sys.path:
        sys.path.insert(0, str(REPO))
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cohortlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        # Skip per-call Python stack capture; it costs JVM round trips on every call.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the configured shared folder; only a session without one gets a scratch folder.
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of(df, cols=None, digits: int = 9):
    """Sorted rows of a Spark DataFrame with doubles rounded."""
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def _plain(v, digits: int):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def duck_rows(con, sql: str, cols, digits: int = 9):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    out = [tuple(_plain(r[i], digits) for i in idx) for r in res.fetchall()]
    return sorted(out, key=repr)
