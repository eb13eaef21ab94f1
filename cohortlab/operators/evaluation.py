"""Cluster sizes, shares and pairwise agreement between two labelings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import harmonic_mean, ratio


def cluster_sizes(assigned: DataFrame, cluster: str = "cluster", by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rows per cluster (per ``by`` group); clusters without rows are absent."""
    return assigned.groupBy(*by, cluster).agg(F.count(F.lit(1)).alias("rows"))


def cluster_shares(assigned: DataFrame, by: list[str] | tuple[str, ...], cluster: str = "cluster") -> DataFrame:
    """(by..., cluster, rows, share): each cluster's count over its group's total.

    The heavy step is a partial-then-final count; the share window then runs
    over the small count table only.
    """
    counts = cluster_sizes(assigned, cluster, by)
    total = F.sum("rows").over(Window.partitionBy(*by)) if by else F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)


def contingency(df: DataFrame, cluster: str, label: str, name: str = "n") -> DataFrame:
    """Cross counts of two labelings, one row per (cluster, label) that occurs."""
    return df.groupBy(cluster, label).agg(F.count(F.lit(1)).alias(name))


def pair_scores(df: DataFrame, cluster: str, label: str) -> DataFrame:
    """Pairwise agreement over all n*n ordered row pairs, self-pairs included.

    With n_ij rows in cluster i and label j, a_i = sum_j n_ij and b_j = sum_i n_ij:
    tp = sum n_ij^2, fp = sum a_i^2 - tp, fn = sum b_j^2 - tp. This needs only the
    contingency table, never the pairs themselves. Sums run in 38-digit decimals
    and fail rather than wrap if a count leaves the 64-bit range. Rows with a
    null cluster or label form their own group, as in a pair enumeration.
    """
    cont = contingency(df, cluster, label)
    n = F.col("n").cast("decimal(38,0)")
    by_cluster = F.sum(n).over(Window.partitionBy(cluster))
    by_label = F.sum(n).over(Window.partitionBy(label))
    sums = cont.select(
        (n * n).alias("sq"), (n * by_cluster).alias("sa"), (n * by_label).alias("sb")
    ).agg(
        F.coalesce(F.sum("sq"), F.lit(0)).alias("tp"),
        F.coalesce(F.sum("sa"), F.lit(0)).alias("sa"),
        F.coalesce(F.sum("sb"), F.lit(0)).alias("sb"),
    )
    scored = sums.select(
        F.col("tp").cast("bigint").alias("tp"),
        (F.col("sa") - F.col("tp")).cast("bigint").alias("fp"),
        (F.col("sb") - F.col("tp")).cast("bigint").alias("fn"),
    )
    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return scored.select(
        "tp",
        "fp",
        "fn",
        precision.alias("precision"),
        recall.alias("recall"),
        harmonic_mean(precision, recall).alias("f1"),
    )
