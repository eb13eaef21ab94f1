"""Hard negatives: rows of another label that lie nearly as close to an anchor as its positives.

A tree of hyperplanes is grown on a bounded sample. Each node has several split
points, and a vector goes to the side of the nearest one. A pass over all rows
then finds, for each split point, the range of its distances to the rows on
every side of its node. A search asks for scores within a window, which is a
ring around the anchor; a side is left out if, from some split point, its range
doesn't meet the ring. Spark brings anchors and rows of the remaining leaves
together, where all scores are computed exactly.

Vectors get one more coordinate that gives them all the same length; inner
products then order them as distances do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.sampling import sample
from cohortlab.llm.storage import written
from cohortlab.llm.whitening import on_grid, usable_vector

#: Rows and anchors of a leaf that meet in one cell at most, about.
ROWS, ANCHORS = 50_000, 4_096


class Node(NamedTuple):
    """Split points with their last coordinate, where each side leads (a negative one is leaf -1 - side), and ranges."""

    points: np.ndarray
    sides: np.ndarray
    least: np.ndarray  # [point, side]: distance from the point to the nearest row of the side
    most: np.ndarray


class Known(NamedTuple):
    """Sampled rows, which tell where a search must find its last result at the latest."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with one more coordinate, so that the square of their length is ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))])


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors * vectors).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


def grow(vectors: np.ndarray, ways: int, leaf: int) -> list[Node]:
    """A tree over lifted ``vectors`` whose leaves hold up to ``leaf`` of them, or equal ones."""
    rng, tree, leaves = np.random.default_rng(11), [], 0
    open_ = [(np.arange(len(vectors)), None, 0)]
    while open_:
        rows, parent, side = open_.pop()
        points = vectors[rng.choice(rows, 1)]
        if len(rows) > leaf or parent is None:
            tried = vectors[rng.choice(rows, min(len(rows), 8 * ways), replace=False)]
            while len(points) < ways:  # far from those chosen already
                far = _distances(tried, points).min(axis=1)
                if far.max() <= 0:
                    break
                points = np.vstack([points, tried[far.argmax()]])
        if len(points) == 1 and parent is not None:
            leaves += 1
            tree[parent].sides[side] = -leaves
            continue
        if parent is not None:
            tree[parent].sides[side] = len(tree)
        n = len(points)
        nearest = _distances(vectors[rows], points).argmin(axis=1)
        open_ += [(rows[nearest == i], len(tree), i) for i in range(n) if (nearest == i).any()]
        sides = np.zeros(n, np.int64)
        for i in set(range(n)) - set(nearest.tolist()):
            leaves += 1
            sides[i] = -leaves
        tree.append(Node(points, sides, np.full((n, n), np.inf), np.full((n, n), -np.inf)))
    return tree


def descend(tree: list[Node], vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(node, rows, their distances to its points, their sides) for every node that lifted ``vectors`` pass."""
    open_ = [(0, np.arange(len(vectors)))]
    while open_:
        at, rows = open_.pop()
        distance = _distances(vectors[rows], tree[at].points)
        side = distance.argmin(axis=1)
        yield at, rows, distance, side
        open_ += [(int(to), own) for i, to in enumerate(tree[at].sides) if to >= 0 and len(own := rows[side == i])]


def leaves(tree: list[Node], vectors: np.ndarray) -> np.ndarray:
    """The leaf of each lifted vector."""
    out = np.empty(len(vectors), np.int64)
    for at, rows, _, side in descend(tree, vectors):
        out[rows] = -1 - tree[at].sides[side]
    return out


def visited(tree: list[Node], anchors: np.ndarray, low: np.ndarray, high: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, leaf) wherever a leaf may hold a row with a score in one of the anchor's windows.

    ``low`` and ``high`` have a column for each window; a window without a number is none.
    """
    square = longest + (anchors * anchors).sum(axis=1)[:, None]
    slack = 1e-6 * np.sqrt(square)
    inner, outer = np.sqrt(np.maximum(square - 2 * high, 0)) - slack, np.sqrt(np.maximum(square - 2 * low, 0)) + slack
    flat, found, open_ = np.column_stack([anchors, np.zeros(len(anchors))]), [], [(0, np.arange(len(anchors)))]
    while open_:
        at, own = open_.pop()
        node = tree[at]
        here = _distances(flat[own], node.points)[:, :, None]
        nearest, farthest = np.maximum(here - outer[own, None], inner[own, None] - here), here + outer[own, None]
        for i, to in enumerate(node.sides.tolist()):
            meets = (nearest <= node.most[:, i, None]) & (farthest >= node.least[:, i, None])
            left = own[meets.all(axis=1).any(axis=1)]
            if len(left):
                open_.append((to, left)) if to >= 0 else found.append((left, np.full(len(left), -1 - to)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), -1).astype(np.float64)


def _windows(column: pa.Array, width: int) -> np.ndarray:
    """Lists of up to ``width`` numbers as rows, filled with NaN."""
    return np.array([x + [math.nan] * (width - len(x)) for x in column.to_pylist()], np.float64).reshape(len(column), width)


def _best(anchor: np.ndarray, window: np.ndarray, ids: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` best of each anchor and window: largest score, then smallest id."""
    order = np.lexsort((ids, -score, window, anchor))
    first = np.flatnonzero(np.diff(anchor[order], prepend=-1) | np.diff(window[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[place < count]


def _hits(anchors: Known, low: np.ndarray, high: np.ndarray, rows: Known, same: bool) -> tuple[np.ndarray, ...]:
    """(anchor, window, row, score) for the rows with a fitting label and a score in a window."""
    out = []
    lowest, highest = np.fmin.reduce(low, axis=1), np.fmax.reduce(high, axis=1)
    for at in range(0, len(rows.ids), 512):
        part = slice(at, at + 512)
        score = anchors.vectors @ rows.vectors[part].T
        fits = (score >= lowest[:, None]) & (score <= highest[:, None]) & ((anchors.labels[:, None] == rows.labels[part]) == same)
        a, r = np.nonzero(fits & (anchors.ids[:, None] != rows.ids[part]))
        s = score[a, r]
        inside, w = np.nonzero((s[:, None] >= low[a]) & (s[:, None] <= high[a]))
        out.append((a[inside], w, r[inside] + at, s[inside]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 4


def _narrowed(anchors: Known, low: np.ndarray, high: np.ndarray, known: Known, same: bool, count: int) -> np.ndarray:
    """Lower ends raised to the ``count``-th best score that the known rows have in the window."""
    low = low.copy()
    a, w, r, s = _hits(anchors, low, high, known, same)
    best = _best(a, w, known.ids[r], s, count)
    a, w, s = a[best], w[best], s[best]
    last = np.flatnonzero(np.diff(a, append=-1) | np.diff(w, append=-1))
    full = last[np.diff(last, prepend=-1) == count]
    low[a[full], w[full]] = s[full]
    return low


_CELLS = "cell long, kind int, id long, label long, vector binary, low array<double>, high array<double>"


def _members(tree: list[Node], longest: float, blocks: np.ndarray, packs: int):
    """Every row in the cells of its leaf: one of its blocks, for each pack of anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            leaf = leaves(tree, lifted(_vectors(batch.column("vector")), longest))
            block = blocks[leaf] + batch.column("vec_id").to_numpy() // 7 % np.diff(blocks)[leaf]
            none = pa.nulls(len(leaf), pa.list_(pa.float64()))
            for pack in range(packs):
                yield pa.RecordBatch.from_arrays([block * packs + pack, np.full(len(leaf), 1, np.int32), batch.column("vec_id"),
                                                  batch.column("label"), batch.column("vector"), none, none],
                                                 ["cell", "kind", "id", "label", "vector", "low", "high"])

    return run


def _probes(tree: list[Node], longest: float, blocks: np.ndarray, packs: int, known: Known, same: bool, count: int, width: int):
    """Every anchor in the cells of the leaves that it must visit, with its narrowed windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = Known(known.ids, known.labels, known.vectors.astype(np.float64))
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                own = Known(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _vectors(part.column("vector")))
                high = _windows(part.column("high"), width)
                low = _narrowed(own, _windows(part.column("low"), width), high, rows, same, count)
                anchor, leaf = visited(tree, own.vectors, low, high, longest)
                times = np.diff(blocks)[leaf]
                first = np.repeat(np.cumsum(times) - times, times)
                cell = np.repeat(blocks[leaf], times) + np.arange(times.sum()) - first
                back = np.repeat(anchor, times)
                yield pa.RecordBatch.from_arrays([
                    cell * packs + own.ids[back] // 7 % packs, np.zeros(len(back), np.int32), own.ids[back], own.labels[back],
                    part.column("vector").take(pa.array(back)), pa.array(list(low[back]), pa.list_(pa.float64())),
                    pa.array(list(high[back]), pa.list_(pa.float64()))], ["cell", "kind", "id", "label", "vector", "low", "high"])

    return run


def _searched(same: bool, count: int, width: int):
    """The best rows in each cell for each anchor there; holds the anchors of one cell, and one batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        anchors, low, high, at, asked = None, None, None, None, []

        def done() -> pa.RecordBatch:
            anchor, window, ids, score = (np.concatenate(x) for x in zip(*held))
            best = _best(anchor, window, ids, score, count)
            held[:] = [(anchor[best], window[best], ids[best], score[best])]
            return pa.RecordBatch.from_arrays([
                anchors.ids[anchor[best]], window[best].astype(np.int32), ids[best], score[best].astype(np.int64)],
                ["anchor_id", "place", "id", "score"])

        for batch in batches:
            key = batch.column("cell").to_numpy() * 2 + batch.column("kind").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)] if len(key) else []
            for a, b in zip(cuts, cuts[1:]):
                part, cell, kind = batch.slice(a, b - a), int(key[a] // 2), int(key[a] % 2)
                if cell != at:
                    if held:
                        yield done()
                    held, anchors, asked, at = [], None, [], cell
                if not kind:
                    asked.append(part)
                    continue
                if not asked:
                    continue
                if anchors is None:
                    own = pa.Table.from_batches(asked).combine_chunks().to_batches()[0]
                    anchors = Known(own.column("id").to_numpy(), own.column("label").to_numpy(), _vectors(own.column("vector")))
                    low, high = _windows(own.column("low"), width), _windows(own.column("high"), width)
                rows = Known(part.column("id").to_numpy(), part.column("label").to_numpy(), _vectors(part.column("vector")))
                anchor, window, row, score = _hits(anchors, low, high, rows, same)
                held.append((anchor, window, rows.ids[row], score))
                if sum(len(x[0]) for x in held) > 1_000_000:
                    done()
        if held:
            yield done()

    return run


def _ranges(tree: list[Node], longest: float):
    """Least and largest distance from every split point to the rows of each side, and how many there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for at, _, distance, side in descend(tree, lifted(_vectors(batch.column("vector")), longest)):
                for i in np.unique(side).tolist():
                    own, n = distance[side == i], distance.shape[1]
                    yield pa.RecordBatch.from_arrays([
                        np.full(n, at), np.arange(n), np.full(n, i), own.min(axis=0), own.max(axis=0), np.full(n, len(own))],
                        ["node", "point", "side", "least", "most", "rows"])

    return run


class Index(NamedTuple):
    """Rows (vec_id, label, vector) with the tree, the first block of each leaf, and the sample."""

    rows: DataFrame
    tree: list[Node]
    longest: float
    blocks: np.ndarray
    known: Known


def indexed(rows: DataFrame, sampled: int = 20_000, ways: int = 8, leaf: int = 1_024) -> Index:
    """An index of all ``rows``; the tree's shape comes from about ``sampled`` of them."""
    longest = float(rows.agg(F.max("square")).first()[0])
    some = sample(rows, "vec_id", sampled).select("vec_id", "label", "vector").toPandas()
    vectors = np.frombuffer(b"".join(some["vector"]), np.int32).reshape(len(some), -1)
    tree = grow(lifted(vectors.astype(np.float64), longest), ways, leaf)
    found = rows.select("vector").mapInArrow(_ranges(tree, longest), "node long, point long, side long, least double, most double, rows long")
    sizes = np.zeros(1 - min(int(node.sides.min()) for node in tree), np.int64)
    for r in found.groupBy("node", "point", "side").agg(F.min("least").alias("least"), F.max("most").alias("most"), F.sum("rows").alias("rows")).collect():
        node = tree[r["node"]]
        node.least[r["point"], r["side"]], node.most[r["point"], r["side"]] = r["least"], r["most"]
        if node.sides[r["side"]] < 0:
            sizes[-1 - node.sides[r["side"]]] = r["rows"]
    blocks = np.concatenate([[0], np.cumsum(np.maximum(1, -(-sizes // ROWS)))])
    return Index(rows, tree, longest, blocks, Known(some["vec_id"].to_numpy(), some["label"].to_numpy(), vectors))


def search(index: Index, anchors: DataFrame, same: bool, count: int, width: int) -> DataFrame:
    """(anchor_id, place, rank, id, score): the ``count`` best rows in each of an anchor's windows.

    ``anchors`` have vec_id, label, vector, and the lower and upper ends of up to
    ``width`` windows of scores (low, high). ``place`` is the window, from 0. The
    rows found have the anchor's label or, if not ``same``, another one.
    """
    packs = max(1, -(-anchors.count() // ANCHORS))
    shared = (index.tree, index.longest, index.blocks, packs)
    cells = index.rows.select("vec_id", "label", "vector").mapInArrow(_members(*shared), _CELLS).union(
        anchors.select("vec_id", "label", "vector", "low", "high").mapInArrow(_probes(*shared, index.known, same, count, width), _CELLS))
    found = cells.repartition("cell").sortWithinPartitions("cell", "kind").mapInArrow(
        _searched(same, count, width), "anchor_id long, place int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
         steps: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for training triplets.

    ``vectors`` have vec_id, embedding and label; ``anchors`` says which rows are
    anchors. Components are rounded down to ``steps`` to one, so that scores, the
    inner products, are exact. An anchor's positives are the ``positives`` best
    other rows of its label. For each of them, negatives are the best rows of
    other labels that score ``least`` to ``most`` percent of what it does. Ties go
    to the smaller vec_id.

    Rows with a null vec_id, label or vector, an empty vector, or null or
    non-finite components take no part, nor do vectors of another length than
    most, or so long that a score could pass 2^53 steps. Of repeated rows of a
    vec_id the one with the smallest label counts. An anchor without a positive,
    or a positive without a row in its window, gives no rows.
    """
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    square = F.aggregate(F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * steps).cast("double")), F.lit(0.0), lambda s, c: s + c * c)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable_vector(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", anchors.alias("anchor"), square.alias("square")).where(F.col("square") < 2.0 ** 53)
    lengths = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], out)
    grid = usable.where(F.size("embedding") == lengths[0]["size"]).withColumn("embedding", on_grid(F.col("embedding"), steps))
    once = grid.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "square", "anchor")).alias("row")).select("vec_id", "row.*")
    rows = written(once.mapInArrow(_packed, "vec_id long, label long, vector binary, square double, anchor boolean"), "grid-vectors")
    index = indexed(rows)

    asked = rows.where("anchor")
    everything = asked.withColumn("low", F.array(F.lit(float("-inf")))).withColumn("high", F.array(F.lit(float("inf"))))
    near = written(search(index, everything, True, positives, 1).select("anchor_id", "rank", "id", "score"), "positives")
    windows = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("found")).withColumns({
        "low": F.transform("found", lambda p: F.ceil(p["score"] * least / 100).cast("double")),
        "high": F.transform("found", lambda p: F.floor(p["score"] * most / 100).cast("double"))})
    tasks = written(asked.join(windows, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", "low", "high"), "windows")
    found = search(index, tasks, False, negatives, positives)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.array(x, np.int32).tobytes() for x in batch.column("embedding").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(rows, pa.binary()), batch.column("square"),
                                          batch.column("anchor")], ["vec_id", "label", "vector", "square", "anchor"])
