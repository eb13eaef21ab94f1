"""Current tables: right after every batch, replay and interrupted merge, and read as they are."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import kmeans
from cohortlab.operators.latest import latest_versions
from cohortlab.sources import current_table, shared_files
from tests.conftest import rows_of

SCHEMA = "id long, at int, value string"


def _batches(spark, n=5):
    rows = [(i * 7 % 40, i * 13 % 101, f"v{i}") for i in range(200)]
    return [spark.createDataFrame(rows[i::n], SCHEMA) for i in range(n)]


def _expected(spark, batches):
    rows = batches[0]
    for b in batches[1:]:
        rows = rows.union(b)
    return rows_of(latest_versions(rows, ["id"], "at"))


def test_right_after_every_batch_and_replay(spark, tmp_path):
    path, batches = f"{tmp_path}/table", _batches(spark)
    with pytest.raises(FileNotFoundError):
        current_table.read(spark, path)
    for i, batch in enumerate(batches):
        for _ in range(2):  # each batch is delivered twice
            current_table.merge_latest(batch, path, ["id"], "at", stream="feed", batch_id=i, buckets=8)
        assert rows_of(current_table.read(spark, path)) == _expected(spark, batches[: i + 1])
    assert len(shared_files.names(spark, f"{path}/versions")) == len(batches)
    read_from = {f.split("/rows/")[1].split("/")[0] for f in current_table.read(spark, path).inputFiles()}
    assert read_from == {folder.rsplit("/", 1)[1] for folder in current_table.folders(spark, path)}


def test_only_an_existing_table_makes_a_merge_keep_its_batch(spark, tmp_path):
    path, batches, plans = f"{tmp_path}/table", _batches(spark, 3), []

    def resolve(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return latest_versions(rows, ["id"], "at", dealt_by=current_table.BUCKET)

    for batch in batches:
        current_table.merge(batch, path, ["id"], resolve)
        assert not batch._jdf.storageLevel().useMemory()
    assert ["InMemoryTableScan" in plan for plan in plans] == [False, True, True]
    assert rows_of(current_table.read(spark, path)) == _expected(spark, batches)


def test_a_first_batch_keeps_null_keys_and_may_be_empty(spark, tmp_path):
    rows = spark.createDataFrame([(None, 1, "a"), (None, 2, None), (4, 1, "c"), (4, 1, "c"), (5, None, "d")], SCHEMA)
    for name, batches in {"rows": [rows], "empty": [rows.limit(0), rows], "again": [rows, rows.limit(0), rows]}.items():
        for batch in batches:
            current_table.merge_latest(batch, f"{tmp_path}/{name}", ["id"], "at")
        assert set(map(tuple, current_table.read(spark, f"{tmp_path}/{name}").collect())) == {(None, 2, None), (4, 1, "c"), (5, None, None)}


def test_only_touched_buckets_are_written(spark, tmp_path):
    path = f"{tmp_path}/table"
    current_table.merge_latest(spark.range(200).selectExpr("id", "0 as at", "'a' as value"), path, ["id"], "at", buckets=16)
    current_table.merge_latest(spark.createDataFrame([(3, 1, "b")], SCHEMA), path, ["id"], "at")
    version = json.loads(shared_files.read_text(spark, f"{path}/versions/{1:012d}.json"))
    latest = [b for b, folder in version["folders"].items() if sum(f == folder for f in version["folders"].values()) == 1]
    assert len(version["folders"]) == 16 and len(latest) == 1
    assert current_table.read(spark, path).where("value = 'b'").collect()[0].id == 3


def test_interrupted_merges_leave_the_table_alone(spark, tmp_path, monkeypatch):
    path, batches = f"{tmp_path}/table", _batches(spark, 2)
    current_table.merge_latest(batches[0], path, ["id"], "at")

    def fail(*_):
        raise OSError("lost")

    with monkeypatch.context() as m:
        m.setattr(shared_files, "publish", fail)
        with pytest.raises(OSError):
            current_table.merge_latest(batches[1], path, ["id"], "at")
    assert rows_of(current_table.read(spark, path)) == _expected(spark, batches[:1])
    current_table.merge_latest(batches[1], path, ["id"], "at")
    assert rows_of(current_table.read(spark, path)) == _expected(spark, batches)


def test_two_writers_lose_nothing(spark, tmp_path, monkeypatch):
    path, batches = f"{tmp_path}/table", _batches(spark, 3)
    current_table.merge_latest(batches[0], path, ["id"], "at")
    publish, other = shared_files.publish, [batches[2]]

    def late(*args):
        if other:  # another job publishes just before this one
            current_table.merge_latest(other.pop(), path, ["id"], "at")
        return publish(*args)

    monkeypatch.setattr(shared_files, "publish", late)
    current_table.merge_latest(batches[1], path, ["id"], "at")
    assert rows_of(current_table.read(spark, path)) == _expected(spark, batches)


def test_rows_may_leave_the_table(spark, tmp_path):
    path = f"{tmp_path}/table"

    def smallest(rows):
        return rows.groupBy(current_table.BUCKET, "id").agg(F.min("value").alias("value")).where("value <> 'gone'").repartition(current_table.BUCKET)

    for value in ("x", "gone"):
        current_table.merge(spark.createDataFrame([(1, value)], "id long, value string"), path, ["id"], smallest)
        assert [tuple(r) for r in current_table.read(spark, path).collect()] == ([(1, "x")] if value == "x" else [])


def test_a_model_whose_saving_was_interrupted_is_saved_again(spark, tmp_path, monkeypatch):
    model = kmeans.fit(spark.createDataFrame([(1.0,), (2.0,), (9.0,)], "x double"), ["x"], 2)
    with monkeypatch.context() as m:
        m.setattr(shared_files, "publish", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            model.save(spark, f"{tmp_path}/model")
    assert not kmeans.KMeansModel.saved(spark, f"{tmp_path}/model")
    model.save(spark, f"{tmp_path}/model")
    assert kmeans.KMeansModel.load(spark, f"{tmp_path}/model").centres == model.centres
    with pytest.raises(FileExistsError):
        model.save(spark, f"{tmp_path}/model")
