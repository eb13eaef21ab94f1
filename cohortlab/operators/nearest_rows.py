"""The exact nearest rows of another table, without comparing every pair.

A few rows of the table are pivots. The others are filed under their nearest
pivot, in rings by their distance to it, and only the size, least and largest
distance of each ring are collected. These say for each asking row how far its
nearest rows can be at most, and by the triangle inequality which rings lie
beyond that. A first look at a part of the ring around the asking row narrows this
down. The asking row then meets the rows of the remaining rings, both in blocks of
bounded size, so that the memory of a task does not grow with the tables.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.ranking import top_k
from cohortlab.session import run_folder

#: Rows of either table in one block, on average.
BLOCK = 4096
#: Pairs of rows for one task, if no ring is left out.
TASK_PAIRS = 1 << 27

def _pivots(found: DataFrame, features: list[str], pivots: int) -> list[list[float]]:
    """Up to ``pivots`` different rows, picked by a hash of their features."""
    digest = F.xxhash64(*features)
    picked = found.groupBy(F.pmod(digest, F.lit(pivots)).alias("_slot")).agg(F.min(F.struct(digest.alias("h"), *features)).alias("_p"))
    return [[r["_p"][f] for f in features] for r in picked.orderBy("_slot").collect()]


def _distances(features: list[str], points: list[list[float]]) -> Column:
    """The distance to each of ``points``. As a loop over an array it stays small in the plan, however many there are."""
    row, held = F.array(*features), F.array(*[F.array(*map(F.lit, p)) for p in points])

    def distance(point: Column) -> Column:
        squares = F.zip_with(row, point, lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))

    return F.transform(held, distance)


def _closest(key: str, n: int, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compares a block of asking rows with one of found rows.

    Returns each asking row's ``n`` nearest, and those that rounding could put among them.
    """

    def closest(asking: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("found_key")
        names = pa.chunked_array([*asking["_name"].chunks, *found["found_name"].chunks], pa.string()).combine_chunks()
        codes = names.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
        own, other = codes[:asking.num_rows], codes[asking.num_rows:]
        x, y = ([t[f"{c}{i}"].to_numpy() for i in range(width)] for t, c in ((asking, "_x"), (found, "_y")))
        bound = asking["_bound"].to_numpy()
        rows, columns, distances = [], [], []
        step = max(1, (1 << 18) // max(1, found.num_rows))
        for start in range(0, asking.num_rows if found.num_rows else 0, step):
            part = slice(start, start + step)
            away = np.zeros((len(own[part]), found.num_rows))
            for a, b in zip(x, y):
                gap = a[part, None] - b
                away += gap * gap
            away = np.sqrt(away)
            others = own[part, None] != other
            last = min(n, found.num_rows) - 1
            limit = np.minimum(np.partition(np.where(others, away, np.inf), last, axis=1)[:, last], bound[part])
            row, column = np.nonzero(others & (away <= (limit * (1 + 1e-9) + 2e-9)[:, None]))
            distance = away[row, column]
            # Of rows equally far, which are in the order of their keys, n are enough.
            order = np.lexsort((distance, row))
            row, column, distance = row[order], column[order], distance[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (distance[1:] != distance[:-1])
            place = np.arange(len(row))
            few = place - np.maximum.accumulate(np.where(new, place, 0)) < n
            rows.append(row[few] + start)
            columns.append(column[few])
            distances.append(distance[few])
        row, column, distance = (np.concatenate([np.zeros(0, t), *v]) for v, t in ((rows, int), (columns, int), (distances, float)))
        return pa.table({key: asking[key].take(row), "found_key": found["found_key"].take(column),
                         "found_name": found["found_name"].take(column), "distance": distance})

    return closest


def nearest_rows(
    asking: DataFrame, found: DataFrame, key: str, name: str, features: list[str] | tuple[str, ...], n: int, pivots: int = 32
) -> DataFrame:
    """(key, place, found_key, found_name, distance): the ``n`` rows of ``found`` nearest to each row of ``asking``.

    Both tables have the columns ``key`` (unique), ``name`` and the ``features``,
    finite doubles. The distance is Euclidean; ties, up to nine decimals, go to the
    smaller key. Rows with the asking row's own name are left out. Rows with fewer
    others get those there are.
    """
    feats, out = list(features), f"`{key}` {dict(asking.dtypes)[key]}"
    found = found.select(key, name, *feats)
    points = _pivots(found, feats, pivots)
    if not points:
        schema = f"{out}, place int, found_key {dict(found.dtypes)[key]}, found_name string, distance double"
        return asking.sparkSession.createDataFrame([], schema)
    path = run_folder(asking.sparkSession, "nearest-rows")
    away = found.withColumn("_away", _distances(feats, points)).withColumn("_d", F.array_min("_away"))
    away.select(
        F.col(key).alias("found_key"), F.col(name).alias("found_name"), *[F.col(f).alias(f"_y{i}") for i, f in enumerate(feats)], "_d",
        F.array_position("_away", F.col("_d")).alias("_pivot"), F.floor(4 * F.log2(1 + F.col("_d"))).alias("_ring"),
    ).write.parquet(path)
    filed = asking.sparkSession.read.parquet(path)
    rings = filed.groupBy("_pivot", "_ring").agg(F.count("*").alias("rows"), F.min("_d").alias("least"), F.max("_d").alias("most")).collect()
    parts = F.ceil(F.col("rows") / BLOCK)
    sizes = filed.groupBy("_pivot", "_ring").agg(F.count("*").alias("rows")).select("_pivot", "_ring", parts.alias("_parts"))
    held = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(("pivot", "ring", "rows", "least", "most"), r)]) for r in sorted(rings)])

    own = filed.groupBy(F.col("found_name").alias("_own")).agg(F.count("*").alias("_same"))
    asked = asking.select(key, name, *feats).join(own, F.col(name).eqNullSafe(F.col("_own")), "left").withColumns(
        {"_away": _distances(feats, points), "_rings": held, "_needed": F.coalesce("_same", F.lit(0)) + n})

    def reach(r: Column) -> Column:
        return F.struct((F.element_at("_away", r["pivot"].cast("int")) + r["most"]).alias("far"), r["rows"].alias("rows"))

    def closer(state: Column, r: Column) -> Column:
        seen = state["seen"] + r["rows"]
        enough = (state["seen"] < F.col("_needed")) & (seen >= F.col("_needed"))
        return F.struct(seen.alias("seen"), F.when(enough, r["far"]).otherwise(state["bound"]).alias("bound"))

    nothing = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(float("inf")).alias("bound"))
    bound = F.aggregate(F.array_sort(F.transform("_rings", reach)), nothing, closer)["bound"]

    def gap(r: Column) -> Column:
        away = F.element_at("_away", r["pivot"].cast("int"))
        return F.greatest(away - r["most"], r["least"] - away)

    def within(r: Column) -> Column:
        return gap(r) <= F.col("_bound") * (1 + 1e-9) + 1e-9

    def home(r: Column) -> Column:
        away = F.element_at("_away", r["pivot"].cast("int"))
        return F.struct(away.alias("away"), F.greatest(gap(r), F.lit(0.0)).alias("gap"), r.alias("r"))

    xs = [F.col(f).alias(f"_x{i}") for i, f in enumerate(feats)]
    asked_path = run_folder(asking.sparkSession, "asking-rows")
    asked.select(key, F.col(name).alias("_name"), *xs, "_away", bound.alias("_bound")).write.parquet(asked_path)
    asked = asking.sparkSession.read.parquet(asked_path)
    count = asked.count()
    slices, tasks = count // BLOCK + 1, count * sum(r["rows"] for r in rings) // TASK_PAIRS + 1
    cell = ["_pivot", "_ring", "_part", "_slice"]
    blocks = filed.drop("_d").join(F.broadcast(sizes), ["_pivot", "_ring"]).withColumns({
        "_part": F.pmod(F.xxhash64("found_key"), "_parts"), "_slice": F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))}).drop("_parts")
    schema = f"{out}, found_key {dict(found.dtypes)[key]}, found_name string, distance double"

    def compared(probes: DataFrame) -> DataFrame:
        """The nearest rows of each block that ``probes``, asking rows with a ring ``_r`` and a ``_part`` of it, name."""
        left = probes.select(key, "_name", *[f"_x{i}" for i in range(len(feats))], "_bound", F.col("_r.pivot").alias("_pivot"),
                             F.col("_r.ring").alias("_ring"), "_part", F.pmod(F.xxhash64(key), F.lit(slices)).cast("int").alias("_slice"))
        # Equal types on both sides, since rows are dealt by a hash that depends on them.
        sides = [side.withColumns({c: F.col(c).cast("long") for c in cell}).repartition(tasks, *cell).groupBy(*cell) for side in (left, blocks)]
        return sides[0].cogroup(sides[1]).applyInArrow(_closest(key, n, len(feats)), schema)

    rows_held = asked.withColumn("_rings", held)
    parts = F.ceil(F.col("_r.rows") / BLOCK)
    first = compared(rows_held.withColumn("_r", F.array_min(F.transform("_rings", home))["r"]).withColumn("_part", F.pmod(F.xxhash64(key), parts)))
    reached = first.groupBy(key).agg(F.get(F.array_sort(F.collect_list("distance")), F.lit(n - 1)).alias("_reached"))
    closer_bound = F.least("_bound", "_reached")  # without a null one
    probes = rows_held.join(reached, key, "left").withColumn("_bound", closer_bound).withColumn("_r", F.explode(F.filter("_rings", within)))
    pairs = compared(probes.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))))
    best = top_k(pairs, n, [F.round("distance", 9), F.col("found_key")], [key], "place")
    return best.select(key, F.col("place").cast("int").alias("place"), "found_key", "found_name", "distance")
