"""Least-squared-error split of small groups into k non-empty clusters.

Used where a group is bounded by construction (a team's ten top scorers). Each
group is solved on its own inside ``applyInArrow`` by branch and bound, so the
answer is the global optimum rather than a local one.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's functions to the Python workers by value, so executors
# need only NumPy and Arrow, not this package, to run the per-group solve.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _search(points: np.ndarray, k: int, bound: float, rest: np.ndarray) -> tuple[np.ndarray, float]:
    """Best labels of ``points`` and their error, which is at most ``bound``.

    Points are labelled one after the other, all open labellings at once. Adding
    points never lowers a cluster's error, so a labelling is given up as soon as
    its error plus ``rest[i]``, the least error of the points from i on alone,
    exceeds the bound.
    """
    labels = np.zeros((1, 0), np.int32)
    counts, sums, error = np.zeros((1, k)), np.zeros((1, k, points.shape[1])), np.zeros(1)
    for i, x in enumerate(points):
        means = sums / np.maximum(counts, 1)[:, :, None]
        total = error[:, None] + counts / (counts + 1) * ((x - means) ** 2).sum(axis=2)
        # A new cluster takes the next free label, so no split is tried under two names.
        free = np.arange(k) <= (counts > 0).sum(axis=1)[:, None]
        row, label = np.nonzero(free & (total + rest[i + 1] <= bound))
        labels = np.column_stack([labels[row], label])
        counts, sums, error = counts[row], sums[row], total[row, label]
        counts[np.arange(len(row)), label] += 1
        sums[np.arange(len(row)), label] += x
    best = int(np.argmin(error))
    return labels[best], float(error[best])


def _error(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(((points[labels == j] - points[labels == j].mean(axis=0)) ** 2).sum() for j in np.unique(labels))


def best_labels(points: np.ndarray, k: int) -> np.ndarray | None:
    """Labels 0..k-1 minimising the total squared distance to the group means.

    Returns None when the points have fewer than k distinct values, since no
    split into k non-empty groups of different centres exists then. The last
    points are solved first; their answer bounds the search over one point more.
    """
    n = len(points)
    if n == 0 or len(np.unique(points, axis=0)) < k:
        return None
    points = points - points.mean(axis=0)
    slack = 1e-9 * (points**2).sum()  # keeps rounding from giving up the best labelling
    rest, labels = np.zeros(n + 1), np.zeros(0, np.int32)
    for first in range(n - 1, -1, -1):
        bound = min(_error(points[first:], np.append(j, labels)) for j in range(k))
        labels, rest[first] = _search(points[first:], k, bound + slack, rest[first:])
    return labels


def split_groups(
    df: DataFrame,
    by: list[str],
    row_key: str,
    features: list[str],
    k: int,
    label_col: str = "_group",
) -> DataFrame:
    """The rows of each group that can be split, with their label.

    Groups with fewer than k distinct points are left out. Each group is solved
    in one task, so callers cut groups to a size first; tens of points are
    solved in moments, while the worst case grows exponentially.
    """
    schema = T.StructType([*df.schema.fields, T.StructField(label_col, T.IntegerType())])

    def solve(group: pa.Table) -> pa.Table:
        group = group.sort_by(row_key)
        labels = best_labels(np.column_stack([group[f].to_numpy() for f in features]).astype(float), k)
        if labels is None:
            group, labels = group.slice(0, 0), []
        return group.append_column(label_col, pa.array(labels, pa.int32()))

    rows = df
    if by:
        # Spread the groups over the cluster's width: the rows are few, so
        # adaptive execution would otherwise pack every group into one task.
        width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartition(width, *by)
    return rows.groupBy(*by).applyInArrow(solve, schema)
