"""Tables that hold one current row per key while batches are merged into them.

Rows are dealt into buckets by a hash of their key. Merging a batch reads the
buckets that its keys fall into, writes them anew to a folder of its own, and
then publishes a version file that names the folder of each bucket. A table's
first batch has no old rows to meet, so it is written in one pass. Readers see the
last version: plain Parquet files with current rows only, however many batches
went in. Until a version is published nothing of it is visible, so a merge may
fail at any point and be run again.

A version also records the last batch of each stream, and a batch that is
delivered again changes nothing. If two jobs merge at once, one of them
publishes first and the other merges again into the new version.

Folders that no version of interest names are left for the table's owner to
remove; ``folders`` lists those of the last version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.latest import latest_versions
from cohortlab.sources import shared_files

#: Column by which rows are dealt out while they are merged.
BUCKET = "_bucket"
#: Buckets of a new table. Each is merged by one task, so large tables need more.
BUCKETS = 32


def _version(spark: SparkSession, path: str) -> dict | None:
    found = [n for n in shared_files.names(spark, f"{path}/versions") if n.endswith(".json")]
    return json.loads(shared_files.read_text(spark, f"{path}/versions/{found[-1]}")) if found else None


def _open(spark: SparkSession, path: str, version: dict, buckets: list[str]) -> DataFrame:
    schema = T.StructType.fromJson(version["schema"])
    folders = [f"{path}/{version['folders'][b]}/{BUCKET}={b}" for b in buckets]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows."""
    version = _version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no version of a table in {path}")
    return _open(spark, path, version, sorted(version["folders"], key=int))


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold the rows of the last version."""
    version = _version(spark, path)
    return sorted(f"{path}/{folder}" for folder in set(version["folders"].values())) if version else []


def merge(
    batch: DataFrame,
    path: str,
    keys: list[str],
    resolve: Callable[[DataFrame], DataFrame],
    stream: str | None = None,
    batch_id: int = 0,
    buckets: int = BUCKETS,
) -> None:
    """Merge ``batch`` into the table at ``path``, which is made if it isn't there.

    ``resolve`` gets the old rows of the batch's buckets (with the columns of the
    batch) together with the batch, and returns those that are current. Its input
    has the column ``_bucket``; its result keeps that column and is dealt out by
    it. Batches of a ``stream`` come in order of ``batch_id``; one that was merged
    before is left out. ``buckets`` counts for a new table only.
    """
    spark = batch.sparkSession
    try:
        while True:
            old = _version(spark, path)
            if old and stream is not None and old["streams"].get(stream, -1) >= batch_id:
                return
            count = old["buckets"] if old else buckets
            bucket = F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int").alias(BUCKET)
            rows, touched = batch.select("*", bucket), []
            if old:  # the batch is read twice: for its buckets, then for its rows
                batch.persist(StorageLevel.MEMORY_AND_DISK)
                touched = [str(r[0]) for r in rows.select(BUCKET).distinct().collect()]
                held = [b for b in touched if b in old["folders"]]
                rows = _open(spark, path, old, held).select(*batch.columns).select("*", bucket).unionByName(rows)
            current = resolve(rows)
            folder = f"rows/{uuid.uuid4().hex}"
            current.write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
            written = {n.partition("=")[2] for n in shared_files.names(spark, f"{path}/{folder}") if n.startswith(f"{BUCKET}=")}
            kept = {b: f for b, f in (old["folders"] if old else {}).items() if b not in touched}
            version = {
                "number": old["number"] + 1 if old else 0,
                "schema": current.drop(BUCKET).schema.jsonValue(),
                "buckets": count,
                "folders": kept | {b: folder for b in written},
                "streams": (old["streams"] if old else {}) | ({stream: batch_id} if stream is not None else {}),
            }
            if shared_files.publish(spark, f"{path}/versions/{version['number']:012d}.json", json.dumps(version)):
                return
    finally:
        batch.unpersist()


def merge_latest(batch: DataFrame, path: str, keys: list[str], version: str, stream: str | None = None, batch_id: int = 0,
                 buckets: int = BUCKETS) -> None:
    """Merge ``batch`` so that the table keeps each key's row with the greatest ``version``."""
    merge(batch, path, keys, lambda rows: latest_versions(rows, keys, version, dealt_by=BUCKET), stream, batch_id, buckets)
