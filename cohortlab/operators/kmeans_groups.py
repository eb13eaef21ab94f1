"""K-means for very many groups, whose centres are a table from beginning to end.

Most groups are small: a task gets all distinct points of one and fits it alone,
so a million groups cost one shuffle and nothing of them reaches the driver.
Groups with more distinct points than a task should hold are fitted by
:func:`cohortlab.operators.kmeans.fit`, which spreads their points; there can
only be as many of those as their limit goes into the number of points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators import kmeans

#: Distinct points of the largest group that one task fits alone.
LARGEST = 100_000


def fit_points(points: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(centres, sizes) of weighted distinct points: a fixed point of Lloyd's steps without empty clusters."""
    order = np.lexsort(points.T[::-1])
    points, weights = points[order], weights[order]
    if len(points) <= k:
        return points, weights
    centres = points[[weights.argmax()]]
    while len(centres) < k:
        distance = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, points[(distance * weights).argmax()]])
    nearest = None
    while True:
        distance = ((points[:, None] - centres) ** 2).sum(axis=2)
        again = distance.argmin(axis=1)
        sizes = np.bincount(again, weights, minlength=k)
        if (sizes == 0).any():
            centres[sizes.argmin()] = points[distance.min(axis=1).argmax()]
            continue
        if nearest is not None and (again == nearest).all():
            return centres, sizes.astype(np.int64)
        nearest = again
        centres = np.stack([np.bincount(nearest, weights * x, minlength=k) / sizes for x in points.T], axis=1)


def fit_groups(df: DataFrame, features: list[str] | tuple[str, ...], k: int, by: list[str], largest: int = LARGEST) -> DataFrame:
    """(by..., cluster, features..., size): the ``k`` clusters of every group of ``df``.

    In each group every row is at its nearest centre, centres are the means of
    their rows and no cluster is empty; a group with fewer distinct points has a
    cluster for each. Null is a group of its own. Rows with a null or NaN feature
    are left out, and groups without others have no clusters.
    """
    feats = list(features)
    points = kmeans.weighted_points(df, feats, by)
    fields = [T.StructField(c, df.schema[c].dataType) for c in by] + [T.StructField("cluster", T.IntegerType())]
    schema = T.StructType([*fields, *[T.StructField(f, T.DoubleType()) for f in feats], T.StructField("size", T.LongType())])

    def solve(group: pa.Table) -> pa.Table:
        x = np.column_stack([group.column(f).to_numpy() for f in feats])
        centres, sizes = fit_points(x, group.column(kmeans.WEIGHT).to_numpy().astype(np.float64), k)
        n = len(centres)
        keys = [group.column(c).combine_chunks().take(pa.array([0] * n)) for c in by]
        return pa.table([*keys, np.arange(n, dtype=np.int32), *centres.T.copy(), sizes.astype(np.int64)], names=schema.names)

    counts = points.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(F.count("*").alias("_n"))
    large = F.broadcast(counts.where(F.col("_n") > largest).drop("_n"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    fitted = points.join(large, same, "left_anti").groupBy(*by).applyInArrow(solve, schema)
    if large.isEmpty():
        return fitted
    model = kmeans.fit(df.join(large, same, "left_semi"), feats, k, group_by=by)
    return fitted.union(model.centres_frame(df.sparkSession).select(*schema.names))
