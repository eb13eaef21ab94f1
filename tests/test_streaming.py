"""Streaming jobs: results equal the batch answers, including across a restart."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq

from cohortlab.plans import facilitators, heights, players
from cohortlab.sources import current_table
from cohortlab.sources.tables import load, stream
from cohortlab.streaming import jobs
from tests.conftest import rows_of


def _split_table(src_folder: str, name: str, dest: Path, parts: int) -> list[Path]:
    """Write a table as several files, in a shuffled row order, into staging.

    The files land in two waves with a restart in between, as a feed would.
    """
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    n = table.num_rows
    order = [(i * 7919) % n for i in range(n)]
    table = table.take(order)
    step = -(-n // parts)
    staged = []
    for p in range(parts):
        path = dest / f"{name}-{p}.parquet"
        pq.write_table(table.slice(p * step, step), path)
        staged.append(path)
    return staged


def _land(files, folder: Path):
    folder.mkdir(exist_ok=True)
    for f in files:
        shutil.copy(f, folder / f.name)


def _two_runs(spark, tmp_path, source, name, start, reader):
    staging = tmp_path / "staging"
    staging.mkdir()
    landing = tmp_path / "landing"
    files = _split_table(source, name, staging, 4)
    out = tmp_path / "out"
    _land(files[:2], landing)
    jobs.run(start(stream(spark, str(landing), name, max_files=1), str(out / "table"), str(out / "checkpoint")))
    _land(files[2:], landing)
    jobs.run(start(stream(spark, str(landing), name, max_files=1), str(out / "table"), str(out / "checkpoint")))
    return reader(str(out / "table"))


def test_upsert_equals_latest_versions(spark, small, tmp_path):
    got = _two_runs(
        spark, tmp_path, small, "box_scores", jobs.box_score_upsert_stream, lambda t: current_table.read(spark, t)
    )
    assert rows_of(got) == rows_of(players.box_scores_current(spark, small))


def test_running_means_equal_batch_means(spark, small, tmp_path):
    got = _two_runs(
        spark, tmp_path, small, "box_scores", jobs.player_means_stream, lambda t: current_table.read(spark, t).drop(jobs.BATCH)
    )
    assert rows_of(got, digits=6) == rows_of(heights.player_means(spark, small), digits=6)


def test_top_scorers_equal_batch(spark, small, tmp_path):
    got = _two_runs(
        spark, tmp_path, small, "roster", jobs.top_scorers_stream, lambda t: current_table.read(spark, t)
    )
    assert rows_of(got) == rows_of(facilitators.team_top_scorers_all_teams(spark, small))
