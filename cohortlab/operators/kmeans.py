"""K-means as Spark jobs: weighted Lloyd iterations over aggregated points.

The fit never moves rows to the driver. It first collapses equal feature
vectors into one weighted point (box-score lines repeat the same small integer
triples many times, so this table is far smaller than the input), persists that
table, and then runs each k-means++ seeding step and each Lloyd iteration as one
aggregation over it. Only the k centres of each group come back to the driver.

A fit may be split by group columns (one model per season, say): every step then
aggregates by group as well, and the per-group centres reach the rows through a
broadcast join whose size is the number of groups times k, counted beforehand.

Results obey the usual fixed-point laws: every row goes to its nearest centre
(ties to the lower cluster number), every centre is the mean of its rows, no
cluster is empty, and a group has k clusters unless it has fewer distinct points.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import all_present, sql_literal
from cohortlab.sources import shared_files

log = logging.getLogger(__name__)

WEIGHT = "_w"
# Up to this many groups, per-group centres are written into the plan as a map
# literal looked up by group key; more groups are joined as a table.
MAX_LITERAL_GROUPS = 64
# Largest centre table (groups times k) that is broadcast to the rows.
MAX_BROADCAST_CENTRES = 200_000
# Target number of distinct points per partition of the cached point table.
POINTS_PER_PARTITION = 1_000_000

_LITERAL_CENTRES = "_kv"

GroupKey = tuple
Centres = dict[GroupKey, list[tuple[float, ...]]]


def _centre_col(j: int, i: int) -> str:
    return f"_k{j}_{i}"


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _num(v: float) -> str:
    """A double literal that reads back as exactly ``v``."""
    return repr(float(v)) + "D"


def squared_distance_sql(x: list[str], c: list[str]) -> str:
    """Squared Euclidean distance as SQL text, summed in feature order."""
    return " + ".join(f"(({a}) - ({b})) * (({a}) - ({b}))" for a, b in zip(x, c))


def nearest_sql(x: list[str], centres: list[list[str]], guard: bool) -> str:
    """SQL for a struct (d, c): distance to and number of the nearest centre.

    Ties go to the lower number. With ``guard`` a centre whose first coordinate
    is null is skipped, which lets groups with fewer than k centres share one
    expression. The expression is built as text so that a fit with many
    iterations sends one string per step to the JVM, not a tree of calls.
    """
    candidates = []
    for j, c in enumerate(centres):
        s = f"named_struct('d', {squared_distance_sql(x, c)}, 'c', {j})"
        candidates.append(f"CASE WHEN {c[0]} IS NOT NULL THEN {s} END" if guard else s)
    return candidates[0] if len(candidates) == 1 else "least(" + ", ".join(candidates) + ")"


def nearest(x: list[str], centres: list[list[str]], guard: bool) -> Column:
    """Column for :func:`nearest_sql`."""
    return F.expr(nearest_sql(x, centres, guard))


def _usable(features: list[str] | tuple[str, ...]) -> Column:
    """Whether a row has a number in every feature; NaN counts as missing."""
    usable = all_present(features)
    for f in features:
        usable = usable & ~F.isnan(F.col(_name(f)).cast("double"))
    return usable


def weighted_points(df: DataFrame, features: list[str], groups: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The distinct feature vectors of each group, with their number of rows in ``WEIGHT``."""
    rows = df.where(_usable(features)).select(*groups, *[F.col(f).cast("double").alias(f) for f in features])
    return rows.groupBy(*groups, *features).agg(F.count(F.lit(1)).alias(WEIGHT))


@dataclass(frozen=True)
class KMeansModel:
    """Fitted centres, one list per group (the empty tuple when ungrouped)."""

    features: tuple[str, ...]
    group_cols: tuple[str, ...]
    group_schema: T.StructType
    centres: Centres
    sizes: dict[GroupKey, list[int]] = field(default_factory=dict)
    iterations: int = 0
    converged: bool = True

    @property
    def k(self) -> int:
        return max((len(c) for c in self.centres.values()), default=0)

    def _attach(self, df: DataFrame) -> tuple[DataFrame, list[list[str]], bool]:
        """The rows with centre columns (or literals) to compute distances from."""
        d = len(self.features)
        if not self.group_cols:
            cs = self.centres.get((), [])
            return df, [[_num(v) for v in c] for c in cs], False
        spark = df.sparkSession
        k = self.k
        if len(self.centres) <= MAX_LITERAL_GROUPS:
            return self._attach_literal(df, k, d)
        keys = [T.StructField(f"_g{i}", f.dataType, True) for i, f in enumerate(self.group_schema.fields)]
        fields = keys + [
            T.StructField(_centre_col(j, i), T.DoubleType(), True)
            for j in range(k)
            for i in range(d)
        ]
        rows = []
        for g, cs in self.centres.items():
            flat = [None] * (k * d)
            for j, c in enumerate(cs):
                flat[j * d : (j + 1) * d] = [float(v) for v in c]
            rows.append(tuple(g) + tuple(flat))
        table = spark.createDataFrame(rows, T.StructType(fields))
        if len(rows) * max(k, 1) <= MAX_BROADCAST_CENTRES:
            table = F.broadcast(table)
        same = [F.col(_name(c)).eqNullSafe(F.col(key.name)) for c, key in zip(self.group_cols, keys)]
        joined = df.join(table, same, "left").drop(*[key.name for key in keys])
        refs = [[_centre_col(j, i) for i in range(d)] for j in range(k)]
        return joined, refs, True

    def _attach_literal(self, df: DataFrame, k: int, d: int) -> tuple[DataFrame, list[list[str]], bool]:
        """Per-group centres as one map literal, keyed by the group, in column ``_kv``."""
        types = [f.dataType.simpleString() for f in self.group_schema.fields]
        cols = list(self.group_cols)

        def key_sql(values) -> str:
            return "named_struct(" + ", ".join(
                f"'{c}', {sql_literal(v, t)}" for c, v, t in zip(cols, values, types)
            ) + ")"

        entries = []
        for g, cs in self.centres.items():
            flat = ["CAST(NULL AS DOUBLE)"] * (k * d)
            for j, c in enumerate(cs):
                flat[j * d : (j + 1) * d] = [_num(v) for v in c]
            entries.append(f"{key_sql(g)}, array({', '.join(flat)})")
        # A struct may be a map key even if the group column is null.
        row_key = "named_struct(" + ", ".join(
            f"'{c}', {_name(c)}" for c in cols
        ) + ")"
        lookup = f"try_element_at(map({', '.join(entries)}), {row_key})"
        joined = df.withColumn(_LITERAL_CENTRES, F.expr(lookup))
        refs = [[f"{_LITERAL_CENTRES}[{j * d + i}]" for i in range(d)] for j in range(k)]
        return joined, refs, True

    def _drop_centres(self, df: DataFrame) -> DataFrame:
        d = len(self.features)
        return df.drop(_LITERAL_CENTRES, *[_centre_col(j, i) for j in range(self.k) for i in range(d)])

    def assign(self, df: DataFrame, output: str = "cluster", distance: str | None = None) -> DataFrame:
        """Add the number of the nearest centre; null when a feature is null or NaN.

        With ``distance`` also add the squared distance to that centre. Stateless
        and action-free, so it also scores a streaming DataFrame.
        """
        x = [_name(f) for f in self.features]
        joined, refs, guard = self._attach(df)
        if not refs:
            out = df.withColumn(output, F.lit(None).cast("int"))
            return out.withColumn(distance, F.lit(None).cast("double")) if distance else out
        best = nearest(x, refs, guard)
        present = _usable(self.features)
        out = joined.withColumn(output, F.when(present, best.getField("c")))
        if distance:
            out = out.withColumn(distance, F.when(present, best.getField("d")))
        return self._drop_centres(out) if guard else out

    def centres_frame(self, spark: SparkSession) -> DataFrame:
        """One row per (group, cluster) with the centre and its size."""
        fields = list(self.group_schema.fields) + [T.StructField("cluster", T.IntegerType(), False)]
        fields += [T.StructField(f, T.DoubleType(), False) for f in self.features]
        fields += [T.StructField("size", T.LongType(), True)]
        rows = []
        for g, cs in self.centres.items():
            sizes = self.sizes.get(g, [None] * len(cs))
            for j, c in enumerate(cs):
                rows.append(tuple(g) + (j,) + tuple(float(v) for v in c) + (sizes[j],))
        return spark.createDataFrame(rows, T.StructType(fields))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the folder ``path``; fails if a model is saved there.

        Centres are a Parquet table in a folder of their own, which the file
        ``model.json`` names once they are complete. A save that was interrupted
        doesn't count and can be repeated.
        """
        centres = f"centres-{uuid.uuid4().hex}"
        meta = {
            "features": list(self.features),
            "group_cols": list(self.group_cols),
            "group_schema": self.group_schema.json(),
            "iterations": self.iterations,
            "converged": self.converged,
            "centres": centres,
        }
        if not self.saved(spark, path):
            self.centres_frame(spark).coalesce(1).write.parquet(f"{path}/{centres}")
            if shared_files.publish(spark, f"{path}/model.json", json.dumps(meta)):
                return
        raise FileExistsError(f"a model is saved in {path}")

    @staticmethod
    def saved(spark: SparkSession, path: str) -> bool:
        """Whether a complete model is saved in the folder ``path``."""
        return shared_files.read_text(spark, f"{path}/model.json") is not None

    @staticmethod
    def load(spark: SparkSession, path: str) -> "KMeansModel":
        """Read a model written by :meth:`save`; the centres come back bit for bit."""
        text = shared_files.read_text(spark, f"{path}/model.json")
        if text is None:
            raise FileNotFoundError(f"no model is saved in {path}")
        meta = json.loads(text)
        gcols = tuple(meta["group_cols"])
        feats = tuple(meta["features"])
        centres: Centres = {}
        sizes: dict[GroupKey, list[int]] = {}
        rows = spark.read.parquet(f"{path}/{meta['centres']}").orderBy(*gcols, "cluster").collect()
        for r in rows:
            g = tuple(r[c] for c in gcols)
            centres.setdefault(g, []).append(tuple(r[f] for f in feats))
            sizes.setdefault(g, []).append(r["size"])
        return KMeansModel(
            features=feats,
            group_cols=gcols,
            group_schema=T.StructType.fromJson(json.loads(meta["group_schema"])),
            centres=centres,
            sizes=sizes,
            iterations=meta["iterations"],
            converged=meta["converged"],
        )


def _uniform(seed: int, step: int, cols: list[Column]) -> Column:
    """A value in (0, 1] hashed from the point, so draws ignore partitioning.

    Groups are not hashed, so a group's fit is the one it would have alone.
    Doubles are hashed in single precision: the last bits of a mean depend on
    the order in which its rows were added up.
    """
    h = F.xxhash64(F.lit(seed), F.lit(step), *cols)
    bits = h.bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(1)
    return bits.cast("double") / F.lit(float(1 << 52))


def _keyed(points: DataFrame, groups: list[str], feats: list[str], weight: Column, seed: int, step: int) -> DataFrame:
    """Points with positive ``weight`` and an exponential sampling key.

    The point with the largest key log(u)/weight in a group is a draw with
    probability proportional to weight (the exponential-key method), so a draw
    is one aggregation with map-side partial results.
    """
    keyed = points.select(
        *groups,
        F.struct(*feats).alias("_p"),
        weight.alias("_wt"),
        _uniform(seed, step, [F.col(f).cast("float") for f in feats]).alias("_u"),
    ).where(F.col("_wt") > 0)
    return keyed.select(*groups, "_p", (F.log(F.col("_u")) / F.col("_wt")).alias("_key"))


def _pick(points: DataFrame, groups: list[str], feats: list[str], weight: Column, seed: int, step: int) -> dict:
    """One point per group drawn with probability proportional to ``weight``."""
    keyed = _keyed(points, groups, feats, weight, seed, step)
    rows = keyed.groupBy(*groups).agg(F.max_by("_p", "_key").alias("_p")).collect()
    return {tuple(r[g] for g in groups): tuple(r["_p"]) for r in rows if r["_p"] is not None}


def next_seed(points: DataFrame, features: list[str], centres: list[tuple[float, ...]], seed: int) -> tuple[float, ...]:
    """A k-means++ draw: a point picked by its weight times its squared distance to the nearest of ``centres``."""
    distance = F.lit(1.0)
    if centres:
        distance = nearest([_name(f) for f in features], [[_num(v) for v in c] for c in centres], False).getField("d")
    return _pick(points, [], features, F.col(WEIGHT) * distance, seed, len(centres))[()]


def _cluster_means(
    assigned: DataFrame, groups: list[str], feats: list[str], k: int
) -> dict[GroupKey, dict[int, tuple[tuple[float, ...], int]]]:
    """Weighted mean and weight of each (group, cluster) that has points.

    ``assigned`` holds the points with their nearest centre in struct ``_b``.
    Ungrouped fits use one global aggregate of k conditional sums, which needs
    no shuffle of its own; grouped fits aggregate by (group, cluster).
    """
    w = _name(WEIGHT)
    means: dict[GroupKey, dict[int, tuple[tuple[float, ...], int]]] = {}
    if not groups:
        exprs = []
        for j in range(k):
            exprs.append(f"sum(CASE WHEN _b.c = {j} THEN {w} END) AS n{j}")
            exprs += [f"sum(CASE WHEN _b.c = {j} THEN {_name(f)} * {w} END) AS s{j}_{i}" for i, f in enumerate(feats)]
        r = assigned.selectExpr(*exprs).first()
        for j in range(k):
            n = r[f"n{j}"]
            if n:
                means.setdefault((), {})[j] = (tuple(r[f"s{j}_{i}"] / n for i in range(len(feats))), n)
        return means
    exprs = [f"sum({w}) AS _n"] + [f"sum({_name(f)} * {w}) AS s{i}" for i, f in enumerate(feats)]
    sums = assigned.groupBy(*groups, F.col("_b.c").alias("_c")).agg(*[F.expr(e) for e in exprs])
    for r in sums.collect():
        g = tuple(r[c] for c in groups)
        means.setdefault(g, {})[r["_c"]] = (tuple(r[f"s{i}"] / r["_n"] for i in range(len(feats))), r["_n"])
    return means


def fit(
    df: DataFrame,
    features: list[str] | tuple[str, ...],
    k: int,
    *,
    group_by: list[str] | tuple[str, ...] = (),
    seed: int = 42,
    max_iter: int | None = None,
    tol: float = 1e-9,
    init: str = "k-means++",
) -> KMeansModel:
    """Fit k-means to the rows of ``df`` (rows with a null or NaN feature are skipped).

    The default ``init="k-means++"`` seeds by D-squared sampling with draws
    hashed from the points, so the same data gives the same fit however it is
    partitioned or ordered, and separate jobs that refit agree with each other.
    Ungrouped fits may instead pass ``init="k-means||"`` to start from MLlib's
    k-means on the weighted points (cheaper RDD iterations, but its sampling
    follows row order, which can change between runs). Either way the fit then
    repeats Lloyd steps as DataFrame aggregations until no centre moves by more
    than ``tol`` relative to its size, so the result is a true fixed point. An
    empty cluster is reseeded with the point farthest from its own centre.
    With ``max_iter`` the fit stops after that many steps at the latest; the
    model then says that it has not converged, and its sizes count the rows
    nearest to its centres. An input without rows gives no clusters.
    """
    if init not in ("k-means||", "k-means++"):
        raise ValueError("init must be 'k-means||' or 'k-means++'")
    if k < 1:
        raise ValueError("k must be at least 1")
    feats = list(features)
    groups = list(group_by)
    points = weighted_points(df, feats, groups).persist(StorageLevel.MEMORY_AND_DISK)
    stale = None
    try:
        # One pass counts each group's distinct points and draws its first
        # k-means++ centre (probability proportional to weight).
        first = _keyed(points, groups, feats, F.col(WEIGHT).cast("double"), seed, 0)
        per_group = first.groupBy(*groups).agg(
            F.count(F.lit(1)).alias("_n"), F.max_by("_p", "_key").alias("_p")
        ).where(F.col("_n") > 0)
        found = per_group.collect()
        if not found:
            return KMeansModel(tuple(feats), tuple(groups), T.StructType([points.schema[g] for g in groups]), {} if groups else {(): []})
        distinct = {tuple(r[g] for g in groups): r["_n"] for r in found}
        # Each step scans the cached points; size its partitions to the points,
        # not to the shuffle width, so small fits run as few tasks. The first
        # scan fills the narrowed cache from the wide one, which is then freed.
        wanted = max(1, -(-sum(distinct.values()) // POINTS_PER_PARTITION))
        if wanted < points.rdd.getNumPartitions():
            stale, points = points, points.coalesce(wanted).persist(StorageLevel.MEMORY_AND_DISK)
        group_schema = T.StructType([points.schema[g] for g in groups])
        centres: Centres = {g: [] for g in distinct}

        if not groups and init == "k-means||":
            centres = {(): _mllib_centres(points, feats, k, seed, max_iter or 300)}
        else:
            for r in found:
                centres[tuple(r[g] for g in groups)].append(tuple(r["_p"]))
        # Further k-means++ centres, one aggregation each.
        for step in range(1, k if groups or init == "k-means++" else 0):
            model = KMeansModel(tuple(feats), tuple(groups), group_schema, centres)
            attached, refs, guard = model._attach(points)
            best = nearest([_name(f) for f in feats], refs, guard)
            picked = _pick(attached, groups, feats, F.col(WEIGHT) * best.getField("d"), seed, step)
            if stale is not None:
                stale.unpersist()
                stale = None
            if not picked:
                break
            for g, p in picked.items():
                centres[g].append(p)

        iterations = 0
        sizes: dict[GroupKey, list[int]] = {}
        # Groups are independent, so a converged group stays converged; later
        # passes read only the points of groups still moving.
        active = set(centres)
        while active and (max_iter is None or iterations < max_iter):
            iterations += 1
            model = KMeansModel(tuple(feats), tuple(groups), group_schema, {g: centres[g] for g in active})
            attached, refs, guard = model._attach(points)
            if guard and len(active) < len(centres):
                attached = attached.where(F.expr(f"{refs[0][0]} IS NOT NULL"))
            best = nearest_sql([_name(f) for f in feats], refs, guard)
            assigned = attached.selectExpr(*[_name(c) for c in groups + feats + [WEIGHT]], f"{best} AS _b")
            means = _cluster_means(assigned, groups, feats, max(len(centres[g]) for g in active))
            if stale is not None:
                stale.unpersist()
                stale = None

            empty = set()
            for g in list(active):
                cs = centres[g]
                got = means.get(g, {})
                if len(got) < len(cs):
                    empty.add(g)
                moved = False
                updated = []
                for j, c in enumerate(cs):
                    if j in got:
                        m = got[j][0]
                        if any(abs(a - b) > tol * max(1.0, abs(b)) for a, b in zip(m, c)):
                            moved = True
                        updated.append(m)
                    else:
                        updated.append(c)
                if g not in empty and not moved:
                    sizes[g] = [got[j][1] for j in range(len(cs))]
                    active.discard(g)
                else:
                    centres[g] = updated
            if empty:
                # Reseed each empty cluster with the point farthest from its centre.
                far = assigned.groupBy(*groups).agg(F.max_by(F.struct(*feats), "_b.d").alias("_p")).collect()
                for r in far:
                    g = tuple(r[c] for c in groups)
                    if g not in empty:
                        continue
                    gone = [j for j in range(len(centres[g])) if j not in means.get(g, {})]
                    centres[g][gone[0]] = tuple(r["_p"])
        converged = not active
        if not converged:
            model = KMeansModel(tuple(feats), tuple(groups), group_schema, centres)
            counted = model.assign(points, "_c").groupBy(*groups, "_c").agg(F.sum(WEIGHT).alias("_n")).collect()
            rows_of = {(tuple(r[c] for c in groups), r["_c"]): r["_n"] for r in counted}
            sizes = {g: [rows_of.get((g, j), 0) for j in range(len(cs))] for g, cs in centres.items()}
            log.warning("k-means stopped after %d iterations without converging", iterations)
        return KMeansModel(tuple(feats), tuple(groups), group_schema, centres, sizes, iterations, converged)
    finally:
        points.unpersist()
        if stale is not None:
            stale.unpersist()


def _mllib_centres(points: DataFrame, feats: list[str], k: int, seed: int, max_iter: int) -> list[tuple[float, ...]]:
    """Centres of MLlib's seeded k-means on the weighted points, run with zero tolerance."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=feats, outputCol="_features").transform(
        points.withColumn("_wd", F.col(WEIGHT).cast("double"))
    )
    est = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features", weightCol="_wd")
    return [tuple(float(v) for v in c) for c in est.fit(vectors).clusterCenters()]


def fit_mllib(
    df: DataFrame,
    features: list[str] | tuple[str, ...],
    k: int,
    *,
    seed: int,
    max_iter: int = 20,
) -> KMeansModel:
    """Fit with MLlib's seeded randomized k-means (k-means||, then Lloyd).

    Its answer depends on the seed and on how the input is partitioned; use
    :func:`fit` for the converged, repeatable fit.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feats = list(features)
    usable = df.where(_usable(feats))
    if usable.isEmpty():
        return KMeansModel(tuple(feats), (), T.StructType([]), {(): []})
    rows = VectorAssembler(inputCols=feats, outputCol="_features").transform(usable)
    est = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="_c")
    fitted = est.fit(rows)
    cs = [tuple(float(v) for v in c) for c in fitted.clusterCenters()]
    sizes = list(fitted.summary.clusterSizes)
    return KMeansModel(
        tuple(feats),
        (),
        T.StructType([]),
        {(): cs},
        {(): sizes},
        fitted.summary.numIter,
        fitted.summary.numIter < max_iter,
    )


def squared_error(model: KMeansModel, df: DataFrame) -> float:
    """Total squared distance of the rows to their assigned centres."""
    joined, refs, guard = model._attach(df.where(_usable(model.features)))
    best = nearest([_name(f) for f in model.features], refs, guard)
    value = joined.agg(F.sum(best.getField("d"))).first()[0]
    return float(value or 0.0)


def check_fixed_point(model: KMeansModel, df: DataFrame, tol: float = 1e-6) -> bool:
    """True when each cluster's mean equals its centre within ``tol`` and none is empty."""
    assigned = model.assign(df.where(_usable(model.features)), "_c")
    groups = list(model.group_cols)
    rows = assigned.groupBy(*groups, "_c").agg(*[F.avg(f).alias(f) for f in model.features]).collect()
    seen: dict[GroupKey, set[int]] = {}
    for r in rows:
        g = tuple(r[c] for c in groups)
        seen.setdefault(g, set()).add(r["_c"])
        c = model.centres[g][r["_c"]]
        if any(abs(r[f] - v) > tol * max(1.0, abs(v)) for f, v in zip(model.features, c)):
            return False
    return all(len(seen.get(g, ())) == len(cs) for g, cs in model.centres.items())
