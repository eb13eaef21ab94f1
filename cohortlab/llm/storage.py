"""Intermediate tables in the cluster's shared folder, and grouped Arrow rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: later stages, and tasks repeated after an executor is
    lost, read the files instead of computing the rows again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def possible(rows: DataFrame, wanted: DataFrame, key: str, megabytes: int = 1, places: int = 1) -> DataFrame:
    """The ``rows`` whose ``key`` is among the ``wanted`` ones, and a few others.

    Put before a join of a wide table with few keys, so that other rows are not
    shuffled. The keys are marked in bitmaps of fixed total size, which are
    broadcast; with very many keys, more other rows pass. A key can be marked at
    up to three ``places``, all of which a row must find marked; that lets far
    fewer others pass while few of the bits are set. ``rows`` without a key are
    left out.
    """
    # Bit operations only: code with divisions grows too long for the JVM to compile it well.
    code = F.xxhash64(F.lit("slot"), F.col(key))
    part = F.shiftright(F.col("_code").bitwiseAND(F.lit((1 << (megabytes.bit_length() + 22)) - 1)), 15)
    found = [F.shiftright("_code", at).bitwiseAND(F.lit(32767)).cast("int") for at in (0, 34, 49)[:places]]
    marks = wanted.where(F.col(key).isNotNull()).select(code.alias("_code")).select(
        part.alias("_part"), F.explode(F.array(*found)).alias("_place")).groupBy("_part").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    # Eight bytes at a time as numbers, so that looking up a bit takes no text functions.
    numbers = F.expr("transform(sequence(0, 511), i -> cast(conv(hex(substring(_bits, i * 8 + 1, 8)), 16, -10) as bigint))")

    def marked(place: Column) -> Column:
        bit = place.bitwiseXOR(F.lit(56))  # the first of eight bytes is the highest
        return F.get("_marks", F.shiftright(place, 6)).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bit)) != 0

    return rows.where(F.col(key).isNotNull()).withColumn("_code", code).withColumn("_part", part).join(
        F.broadcast(marks.select("_part", numbers.alias("_marks"))), "_part").where(reduce(and_, map(marked, found))).select(*rows.columns)


def sorted_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``key`` so that no key's rows are cut apart.

    Holds one batch and the key that runs on at its end.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or keys[0] != held[-1].column(key)[held[-1].num_rows - 1].as_py()):
            same = int(np.searchsorted(keys, held[-1].column(key)[held[-1].num_rows - 1].as_py(), "right"))
            yield pa.Table.from_batches([*held, batch.slice(0, max(same, last))])
            held = [batch.slice(max(same, last))] if max(same, last) < batch.num_rows else []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def each_batch(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """A ``mapInArrow`` function that applies ``work`` to every batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield work(batch)

    return run
