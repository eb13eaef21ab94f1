"""K-means with several numbers of clusters at once, to choose how many to use.

All fits move together: each pass over the points finds every point's nearest
centre in each fit, and Spark adds up the new centres of all of them. The number
of passes is that of the slowest fit, not the sum.

More clusters must never fit worse. Where a settled fit does, because it got
stuck, it starts again from the centres of the next smaller one and the point
that lies farthest from them, which can only be better.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import kmeans

Centre = tuple[float, ...]


class _Pass:
    """What one pass finds for each k: (mean, rows, squared error) of its clusters, and the farthest point."""

    def __init__(self, points: DataFrame, features: list[str], centres: dict[int, list[Centre]]):
        x = [f"`{f}`" for f in features]
        best = [f"named_struct('k', {k}, 'b', {kmeans.nearest_sql(x, [[f'{v!r}D' for v in c] for c in cs], guard=False)})" for k, cs in centres.items()]
        w = kmeans.WEIGHT
        placed = points.selectExpr(*x, w, f"inline(array({', '.join(best)}))")
        sums = placed.groupBy("k", F.col("b.c").alias("c")).agg(
            F.sum(w).alias("n"), F.sum(F.col(w) * F.col("b.d")).alias("error"), F.max(F.struct("b.d", *features)).alias("far"),
            *[F.sum(F.col(w) * F.col(f)).alias(f"s{i}") for i, f in enumerate(features)])
        self.clusters: dict[int, dict[int, tuple[Centre, int, float]]] = {k: {} for k in centres}
        farthest: dict[int, tuple] = {}
        for r in sums.collect():
            mean = tuple(r[f"s{i}"] / r["n"] for i in range(len(features)))
            self.clusters[r["k"]][r["c"]] = mean, r["n"], r["error"]
            farthest[r["k"]] = max(farthest.get(r["k"], (-1.0,)), tuple(r["far"]))
        self.farthest = {k: far[1:] for k, far in farthest.items()}

    def error(self, k: int) -> float:
        return sum(error for _, _, error in self.clusters[k].values())


def fit_counts(df: DataFrame, features: list[str] | tuple[str, ...], counts: list[int], seed: int = 42, tol: float = 1e-9) -> DataFrame:
    """One row per (k, cluster) for every k of ``counts``: the centre, its size and its squared error.

    Every fit obeys the laws of :func:`kmeans.fit`: rows are at their nearest
    centre, centres are the means of their rows and no cluster is empty. A k
    beyond the number of distinct points gives a cluster for each of them. The
    squared errors added up over a k's clusters never rise with k. Rows with a
    null or NaN feature are left out; without rows the result is empty.
    """
    spark, feats = df.sparkSession, list(features)
    schema = ", ".join(["k int", "cluster int", *[f"`{f}` double" for f in feats], "size long", "squared_error double"])
    points = kmeans.weighted_points(df, feats).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = points.count()
        if not total:
            return spark.createDataFrame([], schema)
        points = points.coalesce(max(1, min(points.rdd.getNumPartitions(), -(-total // kmeans.POINTS_PER_PARTITION))))
        centres: list[Centre] = []
        while len(centres) < min(max(counts), total):
            centres.append(kmeans.next_seed(points, feats, centres, seed))
        fits = {k: centres[:k] for k in sorted({min(k, total) for k in counts})}
        settled: dict[int, list[tuple[Centre, int, float]]] = {}
        while True:
            moving = {k: cs for k, cs in fits.items() if k not in settled}
            if moving:
                _move(_Pass(points, feats, moving), moving, fits, settled, tol)
                continue
            order = sorted(settled)
            errors = {k: sum(e for _, _, e in settled[k]) for k in order}
            worse = next((b for a, b in zip(order, order[1:]) if errors[b] > errors[a]), None)
            if worse is None:
                break
            fits[worse] = list(fits[order[order.index(worse) - 1]])
            while len(fits[worse]) < worse:
                fits[worse].append(_Pass(points, feats, {worse: fits[worse]}).farthest[worse])
            del settled[worse]
        rows = [(k, j, *mean, n, error) for k in sorted(set(counts)) for j, (mean, n, error) in enumerate(settled[min(k, total)])]
        return spark.createDataFrame(rows, schema)
    finally:
        points.unpersist()


def _move(found: _Pass, moving: dict[int, list[Centre]], fits: dict[int, list[Centre]], settled: dict, tol: float) -> None:
    """Move each fit's centres to the means of their rows; a fit whose centres stay is settled."""
    for k, cs in moving.items():
        got = found.clusters[k]
        new = [got[j][0] if j in got else c for j, c in enumerate(cs)]
        empty = [j for j in range(len(cs)) if j not in got]
        if empty:
            new[empty[0]] = found.farthest[k]
        elif all(abs(a - b) <= tol * max(1.0, abs(b)) for c, m in zip(cs, new) for a, b in zip(m, c)):
            settled[k] = [got[j] for j in range(len(cs))]
        fits[k] = new
