"""Orderings: top-k per group, global ranks and equal-count bands.

A global ``row_number()`` or ``ntile()`` window has no partition key and runs in
one task. The rank here instead cuts the rows into key ranges, counts each
range, and adds the preceding ranges' counts to each row's position inside its
range, so every step stays distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import sql_literal

# Most key ranges one ranking uses; the bucket expression is a binary search
# with this many leaves, so larger inputs get larger ranges instead.
MAX_BUCKETS = 4096
# Above this many key ranges the offsets table is joined without a broadcast hint.
_MAX_BROADCAST_BUCKETS = 100_000


def top_k(
    df: DataFrame,
    k: int,
    order: list[Column],
    by: list[str] | tuple[str, ...] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The first k rows of each ``by`` group under ``order``, numbered from 1.

    ``order`` should be a total order within a group so ties break the same way
    on every run. Spark plans this as a window group limit, which trims each
    group to k rows before the shuffle, so a hot group sends only k rows per task.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _bucket_sql(order: list[str], types: list[str], bounds: list[tuple]) -> str:
    """SQL for the bucket of a row: a binary search over sorted key bounds."""
    key = "named_struct(" + ", ".join(f"'k{i}', `{c}`" for i, c in enumerate(order)) + ")"

    def bound(b: tuple) -> str:
        return "named_struct(" + ", ".join(
            f"'k{i}', {sql_literal(v, t)}" for i, (v, t) in enumerate(zip(b, types))
        ) + ")"

    def tree(lo: int, hi: int) -> str:
        if lo == hi:
            return str(lo)
        mid = (lo + hi) // 2
        return f"CASE WHEN {key} < {bound(bounds[mid])} THEN {tree(lo, mid)} ELSE {tree(mid + 1, hi)} END"

    return tree(0, len(bounds))


def global_rank(df: DataFrame, order: list[str], rank_col: str = "_rank", rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add each row's 0-based position in the total order ``order``; see :func:`ranked`."""
    return ranked(df, order, rank_col, rows_per_bucket)[0]


def ranked(
    df: DataFrame, order: list[str], rank_col: str = "_rank", rows_per_bucket: int = 1_000_000
) -> tuple[DataFrame, int]:
    """Each row's 0-based position in the total order ``order``, and the row count.

    ``order`` must be a unique key (ascending, nulls first) so ranks repeat.
    Rows are cut into key ranges of about ``rows_per_bucket`` rows at bounds
    taken from a sample, fixed as literals in the plan so every recomputation
    buckets alike. Each bucket is numbered with a window partitioned by bucket,
    and the counts of the buckets before it are added. Only the sample and one
    count per bucket reach the driver.
    """
    spark = df.sparkSession
    total = df.count()
    buckets = max(1, min(-(-total // max(rows_per_bucket, 1)), MAX_BUCKETS))
    bounds: list[tuple] = []
    if buckets > 1:
        per_bucket_sample = 20
        fraction = min(1.0, buckets * per_bucket_sample / total)
        sample = sorted(
            (tuple(r) for r in df.select(*order).sample(fraction=fraction, seed=17).collect()),
            key=lambda t: tuple((v is not None, v) for v in t),
        )
        step = len(sample) / buckets
        picked = [sample[int(step * i)] for i in range(1, buckets) if int(step * i) < len(sample)]
        bounds = sorted(set(picked), key=lambda t: tuple((v is not None, v) for v in t))
    types = [df.schema[c].dataType.simpleString() for c in order]
    bucket = F.expr(_bucket_sql(order, types, bounds)) if bounds else F.lit(0)
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    if not bounds:
        # One range: its rows are numbered directly, no offsets to add.
        out = df.withColumn("_bucket", F.lit(0)).withColumn(rank_col, within - F.lit(1)).drop("_bucket")
        return out, total
    bucketed = df.withColumn("_bucket", bucket)
    counts = sorted(
        (r["_bucket"], r["cnt"]) for r in bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("cnt")).collect()
    )
    offsets, running = [], 0
    for b, cnt in counts:
        offsets.append((b, running))
        running += cnt
    table = spark.createDataFrame(offsets, T.StructType([
        T.StructField("_bucket", T.IntegerType(), False), T.StructField("_offset", T.LongType(), False)
    ]))
    if len(offsets) <= _MAX_BROADCAST_BUCKETS:
        table = F.broadcast(table)
    out = (
        bucketed.join(table, "_bucket")
        .withColumn(rank_col, F.col("_offset") + within - F.lit(1))
        .drop("_bucket", "_offset")
    )
    return out, running


def band_of_rank(rank: Column, total: Column | int, bands: int) -> Column:
    """Band 0..bands-1 of a 0-based rank among ``total`` rows.

    Consecutive bands whose sizes differ by at most one, the larger ones first:
    10 rows in 3 bands give 4, 3, 3 and 11 rows give 4, 4, 3.
    """
    total = total if isinstance(total, Column) else F.lit(total)
    base = F.floor(total / bands)
    extra = total - base * bands
    big = extra * (base + 1)
    in_big = F.floor(rank / (base + 1))
    in_small = extra + F.floor((rank - big) / F.greatest(base, F.lit(1)))
    return F.when(rank < big, in_big).otherwise(in_small).cast("int")


def equal_count_bands(
    df: DataFrame, order: list[str], bands: int = 3, band_col: str = "band", rows_per_bucket: int = 1_000_000
) -> DataFrame:
    """Cut rows, ordered by the unique key ``order``, into near-equal bands."""
    numbered, total = ranked(df, order, "_rank", rows_per_bucket)
    return numbered.withColumn(band_col, band_of_rank(F.col("_rank"), total, bands)).drop("_rank")


def approx_bands(
    df: DataFrame,
    value: str,
    tie_key: str,
    bands: int = 3,
    accuracy: int = 10_000,
    band_col: str = "band",
) -> DataFrame:
    """Equal-count bands from approximate cut points, without sorting the rows.

    ``percentile_approx`` finds the value at each band boundary within about
    1/accuracy of the row count. Rows equal to a boundary value are then split
    by a second approximate percentile of ``tie_key`` among just those rows, so
    a boundary inside a long run of equal values still lands near its rank.
    Two aggregations with mergeable sketches; no shuffle of the rows.
    """
    total = df.count()
    if total == 0:
        return df.withColumn(band_col, F.lit(None).cast("int"))
    base, extra = divmod(total, bands)
    bounds = []
    edge = 0
    for b in range(bands - 1):
        edge += base + (1 if b < extra else 0)
        bounds.append(edge)
    fractions = [b / total for b in bounds]
    cut_values = df.agg(F.percentile_approx(value, fractions, accuracy).alias("q")).first()["q"]
    counted = df.agg(
        *[F.count(F.when(F.col(value) < F.lit(c), 1)).alias(f"below{i}") for i, c in enumerate(cut_values)],
        *[F.count(F.when(F.col(value) == F.lit(c), 1)).alias(f"equal{i}") for i, c in enumerate(cut_values)],
    ).first()
    needs = [(target - counted[f"below{i}"], counted[f"equal{i}"]) for i, target in enumerate(bounds)]
    ties = df.agg(
        *[
            F.percentile_approx(
                F.when(F.col(value) == F.lit(c), F.col(tie_key)), min(max(need / max(equal, 1), 0.0), 1.0), accuracy
            ).alias(f"key{i}")
            for i, (c, (need, equal)) in enumerate(zip(cut_values, needs))
        ]
    ).first()
    cuts = []
    for i, (cut, (need, equal)) in enumerate(zip(cut_values, needs)):
        if need <= 0:
            cuts.append((cut, None))
        elif need >= equal:
            cuts.append((cut, "above"))
        else:
            cuts.append((cut, ties[f"key{i}"]))
    band = F.lit(0)
    for cut, key in cuts:
        if key is None:
            past = F.col(value) >= F.lit(cut)
        elif key == "above":
            past = F.col(value) > F.lit(cut)
        else:
            past = (F.col(value) > F.lit(cut)) | ((F.col(value) == F.lit(cut)) & (F.col(tie_key) > F.lit(key)))
        band = band + past.cast("int")
    return df.withColumn(band_col, band.cast("int"))
