"""Small text files in the cluster's file system, which appear whole or not at all.

Jobs name their finished results in such files last. A job that ends early
leaves rows that no such file names, so nobody reads them and a new start
doesn't stumble over them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` to a new file; false, and no change, if the file exists.

    The text is written beside the file and then renamed. Where the file system
    renames atomically, as HDFS does, only one of two writers succeeds.
    """
    files, target = _at(spark, path)
    if files.exists(target):
        return False
    _, draft = _at(spark, f"{path}.{uuid.uuid4().hex}.part")
    files.mkdirs(target.getParent())
    out = files.create(draft, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if files.rename(draft, target):
        return True
    files.delete(draft, False)
    return False


def read_text(spark: SparkSession, path: str) -> str | None:
    """The file's text, or None if there is no such file."""
    files, target = _at(spark, path)
    if not files.exists(target):
        return None
    stream = files.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``, sorted; none if there is no such folder."""
    files, target = _at(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(target)) if files.exists(target) else []
