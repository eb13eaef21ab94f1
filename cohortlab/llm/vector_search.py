"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves a sample of the vectors again and again at the median of their
projections on the line between two random ones. The trees' planes send every
row of the table to one leaf per tree. A query walks all trees with one shared
priority queue, nearest side of the nearest plane first, and stops after a
number of leaves that was measured to reach the wanted recall on the sample.
Leaves are then searched where Spark has put them, exactly and in blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.sampling import sample
from cohortlab.llm.storage import sorted_runs, table, written

#: Rows of a leaf that are compared with its queries at once.
BLOCK = 20_000


class Tree(NamedTuple):
    """Planes with the nodes on their lower and upper side; a negative node is leaf -1 - node."""

    normals: np.ndarray
    offsets: np.ndarray
    sides: np.ndarray
    sizes: np.ndarray  # sampled vectors in each leaf


def _grow(vectors: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
    normals, offsets, sides, sizes = [], [], [], []

    def node(rows: np.ndarray) -> int:
        if len(rows) > leaf:
            a, b = vectors[rng.choice(rows, 2, replace=False)]
            normal = (a - b) / max(np.linalg.norm(a - b), 1e-12)
            place = vectors[rows] @ normal
            middle = float(np.median(place))
            upper = place > middle
            if upper.any():
                at = len(normals)
                normals.append(normal), offsets.append(middle), sides.append((0, 0))
                sides[at] = node(rows[~upper]), node(rows[upper])
                return at
        sizes.append(len(rows))
        return -len(sizes)

    if node(np.arange(len(vectors))) < 0:  # a single leaf: a plane with that leaf on both sides
        normals.append(np.zeros(vectors.shape[1])), offsets.append(0.0), sides.append((-1, -1))
    return Tree(np.array(normals), np.array(offsets), np.array(sides), np.array(sizes))


def leaves(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector."""
    at = np.zeros(len(vectors), np.int64)
    while (open_ := np.flatnonzero(at >= 0)).size:
        node = at[open_]
        upper = np.einsum("ij,ij->i", vectors[open_], tree.normals[node]) > tree.offsets[node]
        at[open_] = tree.sides[node, upper.astype(int)]
    return -1 - at


def visited(forest: list[Tree], vector: np.ndarray, budget: float) -> Iterator[tuple[int, int]]:
    """(tree, leaf) in the order of one queue over all trees, until they hold ``budget`` sampled vectors."""
    places = [tree.normals @ vector - tree.offsets for tree in forest]
    queue = [(0.0, i, 0) for i in range(len(forest))]
    while queue and budget > 0:
        distance, i, node = heapq.heappop(queue)
        if node < 0:
            budget -= forest[i].sizes[-1 - node]
            yield i, -1 - node
            continue
        place = places[i][node]
        near, far = forest[i].sides[node][:: 1 if place <= 0 else -1]
        heapq.heappush(queue, (distance, i, int(near)))
        if far != near:
            heapq.heappush(queue, (max(distance, abs(float(place))), i, int(far)))


def _budget(forest: list[Tree], vectors: np.ndarray, nearest: int, recall: float) -> float:
    """Sampled vectors to visit, with repeats, so that ``recall`` of the true nearest are among them."""
    queries = np.arange(0, len(vectors), max(1, len(vectors) // 200))
    score = vectors[queries] @ vectors.T
    score[np.arange(len(queries)), queries] = -2
    true = np.argsort(-score, axis=1)[:, :nearest]
    own = np.stack([leaves(tree, vectors) for tree in forest])
    share = 0.05
    while share < len(forest):
        found = 0
        for query, wanted in zip(queries, true):
            seen = set(visited(forest, vectors[query], share * len(vectors)))
            found += sum(any((i, leaf) in seen for i, leaf in enumerate(own[:, row])) for row in wanted.tolist())
        if found >= recall * true.size:
            break
        share *= 1.4
    return share * len(vectors)


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = np.stack([np.frombuffer(x, np.float64) for x in column.to_pylist()])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.array(x, np.float64).tobytes() for x in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("ids"), pa.array(rows, pa.binary())], ["ids", "vector"])


def _members(forest: list[Tree], blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _unit(batch.column("vector"))
            block = np.array([ids[0] for ids in batch.column("ids").to_pylist()]) % blocks
            for i, tree in enumerate(forest):
                cell = (leaves(tree, vectors) * len(forest) + i) * blocks + block
                yield pa.RecordBatch.from_arrays([cell, np.full(len(cell), 1, np.int32), batch.column("ids"), batch.column("vector")],
                                                 ["cell", "kind", "ids", "vector"])

    return run


def _probes(forest: list[Tree], blocks: int, budget: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64)
                found = [[(leaf * len(forest) + i) * blocks + b for i, leaf in visited(forest, v, budget) for b in range(blocks)]
                         for v in _unit(rows.column("vector"))]
                back = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
                yield pa.RecordBatch.from_arrays([
                    np.concatenate(found).astype(np.int64), np.zeros(len(back), np.int32), rows.column("ids").take(back),
                    rows.column("vector").take(back)], ["cell", "kind", "ids", "vector"])

    return run


def _nearest(count: int):
    """The ``count`` + 1 best vectors of each cell for each of its queries, with exact scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sorted_runs(batches, "cell"):
            cell, kind = part.column("cell").to_numpy(), part.column("kind").to_numpy()
            ids = part.column("ids").to_pylist()
            raw = np.stack([np.frombuffer(x, np.float64) for x in part.column("vector").to_pylist()])
            norm = np.sqrt((raw * raw).sum(axis=1))
            unit = raw / norm[:, None]
            query, found, score = [], [], []
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            for a, b in zip(cuts, cuts[1:]):
                middle = a + int((kind[a:b] == 0).sum())
                for at in range(a, middle if middle < b else a, 1024):
                    own = np.arange(at, min(at + 1024, middle))
                    rough = unit[own] @ unit[middle:b].T
                    best = np.argpartition(-rough, min(count, b - middle - 1), axis=1)[:, : count + 1] + middle
                    q, m = np.repeat(own, best.shape[1]), best.ravel()
                    query += [ids[i][0] for i in q.tolist()]
                    found += [ids[i] for i in m.tolist()]
                    score.append((raw[q] * raw[m]).sum(axis=1) / (norm[q] * norm[m]))
            if query:
                yield pa.RecordBatch.from_arrays([
                    pa.array(query, pa.int64()), pa.array(found, pa.list_(pa.int64())), np.concatenate(score)], ["query_id", "ids", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5, trees: int = 16, recall: float = 0.97,
                       sampled: int = 20_000, leaf: int = 128) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``count`` vectors of largest cosine, itself excluded.

    Both tables have vec_id and embedding. Vectors that are null, zero, hold
    null or non-finite components, or have another length than most, take no
    part, nor do rows without a vec_id. Ties go to the smaller vec_id. Equal
    vectors are searched as one, of which the ``count`` + 1 smallest ids can
    matter. Queries with fewer vectors to find get those there are.

    The forest is grown on about ``sampled`` vectors, and the number of leaves
    visited is set so that ``recall`` is reached on them. All vectors are indexed.
    """

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(fine & F.col("vec_id").isNotNull())

    schema = "query_id long, rank int, vec_id long, score double"
    session = vectors.sparkSession
    lengths = usable(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return session.createDataFrame([], schema)
    fits = F.size("vector") == lengths[0]["n"]
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    first = usable(vectors).where(fits).withColumn("place", place).where(F.col("place") <= count + 1)
    stored = written(first.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
                     .mapInArrow(_as_bytes, "ids array<long>, vector binary"), "vectors")
    known = _unit(pa.array(sample(stored.select(F.col("ids")[0].alias("id"), "vector"), "id", sampled).toPandas()["vector"].tolist(), pa.binary()))
    rng = np.random.default_rng(7)
    forest = [_grow(known, leaf, rng) for _ in range(trees)]
    budget = _budget(forest, known, count, recall) if len(known) > count else math.inf
    blocks = math.ceil(stored.count() / (min(len(tree.sizes) for tree in forest) * BLOCK))
    asked = usable(queries).where(fits).select(F.array("vec_id").alias("ids"), "vector").mapInArrow(_as_bytes, "ids array<long>, vector binary")
    cells = "cell long, kind int, ids array<long>, vector binary"
    found = (stored.mapInArrow(_members(forest, blocks), cells).union(asked.mapInArrow(_probes(forest, blocks, budget), cells))
             .repartition("cell").sortWithinPartitions("cell", "kind").mapInArrow(_nearest(count), "query_id long, ids array<long>, score double"))
    pairs = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id <> vec_id").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
