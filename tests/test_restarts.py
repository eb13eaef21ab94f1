"""Streams over tables stored in several ways, and scoring streams that are stopped and started again."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import kmeans
from cohortlab.plans import facilitators
from cohortlab.sources.tables import load, stream
from cohortlab.streaming import jobs


@pytest.mark.parametrize("parts", [0, 3])
def test_streams_read_files_and_folders_of_parts(spark, small, tmp_path, parts):
    roster = load(spark, small, "roster")
    if parts:
        roster.repartition(parts).write.parquet(f"{tmp_path}/roster.parquet")
    else:
        shutil.copyfile(f"{small}/roster.parquet", tmp_path / "roster.parquet")
    roster.limit(5).write.parquet(f"{tmp_path}/roster_old.parquet")  # another table with a similar name
    roster.limit(7).write.parquet(f"{tmp_path}/roster-late.parquet")
    query = stream(spark, str(tmp_path), "roster").writeStream.format("memory").queryName(f"read{parts}").trigger(availableNow=True).start()
    jobs.run(query)
    assert spark.table(f"read{parts}").count() == roster.count() + 7


def test_scoring_streams_restart_with_their_first_model(spark, small, tmp_path):
    for name in ("box_scores", "season_stats", "players"):
        load(spark, small, name).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    for job, name, change in ((jobs.stream_bench_scoring, "box_scores", "pts"), (jobs.stream_cohort_scoring, "season_stats", "usg_pct")):
        out = f"{tmp_path}/{job.__name__}"
        before = job(spark, folder, output=out).count()
        centres = kmeans.KMeansModel.load(spark, f"{out}/model").centres
        rows = load(spark, folder, name).cache()
        rows.count()
        rows.withColumn(change, F.col(change) * 3).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        again = job(spark, folder, output=out)
        assert again.count() == 2 * before and kmeans.KMeansModel.load(spark, f"{out}/model").centres == centres
        rows.unpersist()


def test_fit_without_caps(spark):
    points = [(i % 3 or None, float(i % 7) + i / 1000, float(i % 5)) for i in range(210)]
    frame = spark.createDataFrame([*points, (1, float("nan"), 1.0)], "g int, x double, y double")
    model = kmeans.fit(frame, ["x", "y"], 3, group_by=["g"])
    assert model.converged and {sum(n) for n in model.sizes.values()} == {70} and (None,) in model.centres
    assert model.assign(frame).where("cluster is null").count() == 1
    short = kmeans.fit(frame, ["x", "y"], 3, max_iter=1)
    assert not short.converged and sum(short.sizes[()]) == 210
    assert kmeans.fit(frame.limit(0), ["x", "y"], 3).centres == {(): []}


def test_many_groups_give_the_same_fit_as_few(spark, monkeypatch):
    rows = [(i % 4 or None, float(i * i % 31), float(i % 13)) for i in range(200)]
    frame = spark.createDataFrame(rows, "g int, x double, y double")
    few = kmeans.fit(frame, ["x", "y"], 2, group_by=["g"])
    monkeypatch.setattr(kmeans, "MAX_LITERAL_GROUPS", 0)
    assert kmeans.fit(frame, ["x", "y"], 2, group_by=["g"]).centres == few.centres


def test_as_many_tiers_as_names(spark):
    rows = [(i, i, 10.0 * (i // 3), 3.0 * (i // 3), 9.0) for i in range(12)]
    top = spark.createDataFrame(rows, "scoring_rank int, player_id int, usg_pct double, apg double, _leader double")
    members, _ = facilitators.tiers(top, [], 4, ("A", "B", "C", "D"))
    assert {(r.player_id // 3, r.tier) for r in members.collect()} == {(3, "A"), (2, "B"), (1, "C"), (0, "D")}
    with pytest.raises(ValueError):
        facilitators.tiers(top, [], 4)
