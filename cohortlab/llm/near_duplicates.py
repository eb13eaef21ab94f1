"""Near-duplicate documents: a chosen-path set similarity join on minwise signatures.

Documents with equal shingle sets are first collapsed into one. The remaining
sets are placed in independent trees: each node of a tree picks a coordinate of
the minwise signature and branches its documents by their value there, so
similar sets stay together and others part. Small nodes are compared
exhaustively on signatures, with a margin below the threshold; what seems
similar is then compared on full sets, and only confirmed links count. The
links are joined into components.

Each node is dealt to one task as a whole, so links do not depend on the number
of partitions; only signatures travel there, not texts.

Large groups that share documents are merged and compared as a whole: first
in blocks that all contain a central document, then every document that this
leaves apart from the largest component is compared with all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.components import components
from cohortlab.llm.storage import possible, sorted_runs, table, written
from cohortlab.llm.text import BY_SPACE, mix, multipliers, row_slices, shingles, spread, text_bytes, words

#: Signature length. At similarity 0.8 an estimate from it errs by 0.05 (one standard deviation).
COORDINATES = 64
#: How far below the threshold an estimate may lie and still be checked on full sets.
MARGIN = 0.2
#: Documents of a node that are compared exhaustively at once; larger groups of similar ones are merged over all trees.
LEAF = 256
#: Documents of a merged group whose full sets one step compares; larger groups take several steps.
BLOCK = 2048
#: Documents of an average first node of a tree: each level above it costs recall, and so more trees.
NODE = 1 << 17
#: Levels below a tree's first nodes; what they leave together is compared exhaustively.
DEPTH = 4


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(texts)
    found, first = shingles(words(data, offsets, BY_SPACE), size)
    for a, b in zip(first, first[1:]):
        yield np.unique(found[a:b])


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of COORDINATES minwise values (16 bits each) per non-empty set."""
    out = np.zeros((len(sets), COORDINATES), np.uint16)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        tokens = np.concatenate([sets[i] for i in full])
        low = (tokens >> np.uint64(32)).astype(np.uint32) ^ tokens.astype(np.uint32)
        at = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
        salts = multipliers(2 * COORDINATES).astype(np.uint32) | np.uint32(1)
        for c in range(COORDINATES):
            x = (low ^ salts[c]) * salts[COORDINATES + c]
            out[full, c] = np.minimum.reduceat(x ^ (x >> np.uint32(15)), at) * np.uint32(0x9E3779B1) >> np.uint32(16)
    return out


def _described(size: int):
    """Row number, set size, 128-bit digest and signature of each document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                sets = list(_sets(rows.column("text"), size))
                signature = _signatures(sets)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum().astype(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    pa.array([int(mix(s ^ np.uint64(7)).sum().astype(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    pa.array([row.tobytes() for row in signature], pa.binary()),
                ], ["doc_id", "n_shingles", "digest_a", "digest_b", "signature"])

    return run


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    width = 2 * COORDINATES
    values = [np.frombuffer(c.buffers()[2], np.uint8)[np.frombuffer(c.buffers()[1], np.int32)[c.offset] :][: len(c) * width]
              for c in chunks if len(c)]
    return np.concatenate(values).view(np.uint16).reshape(len(column), COORDINATES)


def _trees(levels: int, threshold: float, missed: float) -> int:
    """How many trees leave at most a share of ``missed`` of the pairs at the threshold apart in all of them.

    A pair agrees in a binomial number of coordinates. It stays together in each
    of ``levels`` branchings with that share as its chance, and then along some
    path of the DEPTH levels that follow 1/threshold coordinates each.
    """
    agree = np.arange(COORDINATES + 1) / COORDINATES
    odds = np.array([math.comb(COORDINATES, k) * threshold**k * (1 - threshold) ** (COORDINATES - k) for k in range(COORDINATES + 1)])
    together = np.ones(len(agree))
    for _ in range(DEPTH):
        one = agree * together
        together = 1 - (1 - one) * (1 - min(1, 1 / threshold - 1) * one)
    apart = 1 - agree**levels * together
    seen, trees = agree >= threshold - MARGIN, 1
    while (odds * apart**trees)[seen].sum() > missed:
        trees += 1
    return trees


def _placed(trees: int, levels: int):
    """Each document once per tree, with the node that ``levels`` branchings lead to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signature, rows = _matrix(batch.column("signature")), np.arange(batch.num_rows)
            for tree in range(trees):
                node = np.full(len(rows), mix(np.uint64(tree + 1)), np.uint64)
                for _ in range(levels):
                    value = signature[rows, (node % np.uint64(COORDINATES)).astype(np.int64)]
                    node = mix(node + value.astype(np.uint64) * np.uint64(2) + np.uint64(1))
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), batch.column("doc_id"), batch.column("signature")],
                                                 ["node", "doc_id", "signature"])

    return run


def _central(signature: np.ndarray) -> int:
    """The row closest to the most common value of every coordinate."""
    ordered = np.sort(signature, axis=0)
    middle = ordered[len(ordered) // 2]  # the majority value, where one value has the majority
    return int(np.argmax((signature == middle).sum(axis=1)))


class _Links:
    """Union-find over the rows of one node."""

    def __init__(self, count: int) -> None:
        self.up = list(range(count))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)


def _compare(rows: np.ndarray, signature: np.ndarray, least: float, links: _Links) -> None:
    part = signature[rows]
    equal = np.zeros((len(rows), len(rows)), np.uint8)
    for c in range(COORDINATES):
        equal += part[:, c, None] == part[None, :, c]
    for i, j in np.argwhere(np.triu(equal >= least, 1)):
        if links.up[rows[i]] != links.up[rows[j]]:
            links.join(int(rows[i]), int(rows[j]))


def _compare_many(rows: np.ndarray, signature: np.ndarray, least: float, links: _Links) -> None:
    """As _compare, for any number of rows: the central row with all, then each row outside the largest component."""
    part, label = signature[rows], np.arange(len(rows))
    done, at = np.zeros(len(rows), bool), _central(part)
    while True:
        done[at] = True
        near = np.flatnonzero(np.count_nonzero(part == part[at], axis=1) >= least)
        joined, first = np.unique(label[near], return_index=True)
        for j in near[first]:
            links.join(int(rows[at]), int(rows[j]))
        if len(joined) > 1:
            label[np.isin(label, joined)] = label[at]
        left = np.flatnonzero(~done & (label != np.bincount(label).argmax()))
        if not len(left):
            return
        at = left[0]


def _search(rows: np.ndarray, signature: np.ndarray, path: np.uint64, depth: int, threshold: float,
            links: _Links) -> None:
    """Branch a node until its parts are small, then compare each part exhaustively."""
    if len(rows) <= LEAF or depth == DEPTH:
        compare = _compare if len(rows) <= LEAF else _compare_many
        compare(rows, signature, (threshold - MARGIN) * COORDINATES, links)
        return
    pick = int(mix(path))
    chosen = [pick % COORDINATES]
    if (pick >> 40) / 2**24 < 1 / threshold - 1:  # on average 1/threshold coordinates, so that similar pairs survive
        chosen.append((pick >> 8) % COORDINATES)
    for c in chosen:
        values = signature[rows, c]
        order = np.argsort(values, kind="stable")
        cuts = np.flatnonzero(np.diff(values[order])) + 1
        for part in np.split(rows[order], cuts):
            if len(part) > 1:
                _search(part, signature, mix(path + np.uint64(int(signature[part[0], c]) * 128 + c + 1)), depth + 1,
                        threshold, links)


def _candidate_groups(threshold: float):
    """(group, doc_id, centre) for documents of a node that seem similar; equal groups have equal keys.

    Only groups of more than LEAF documents have a centre.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sorted_runs(batches, "node"):
            node = part.column("node").to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(node)) + 1, [len(node)]])
            shared = np.flatnonzero(np.diff(cuts) > 1)
            if not len(shared):
                continue
            signature, ids = _matrix(part.column("signature")), part.column("doc_id").to_numpy()
            groups, members, centres = [], [], []
            for k in shared:
                a, b = cuts[k], cuts[k + 1]
                links = _Links(b - a)
                own = signature[a:b]
                _search(np.arange(b - a), own, np.uint64(node[a].view(np.uint64)), 0, threshold, links)
                roots = np.array([links.root(i) for i in range(b - a)])
                order = np.argsort(roots, kind="stable")
                for found in np.split(order, np.flatnonzero(np.diff(roots[order])) + 1):
                    if len(found) > 1:
                        docs = ids[a + found]
                        key = mix(np.uint64(len(docs)) + (mix(docs.astype(np.uint64))).sum())
                        groups.append(np.full(len(docs), key.view(np.int64)))
                        members.append(docs)
                        centre = int(docs[_central(own[found])]) if len(docs) > LEAF else None
                        centres.append(pa.repeat(pa.scalar(centre, pa.int64()), len(docs)))
            if groups:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(groups)), pa.array(np.concatenate(members)),
                                                  pa.concat_arrays(centres)], ["group", "doc_id", "centre"])

    return run


def _similar(sets: list[np.ndarray], label: np.ndarray, apart: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets of different labels: enough of them to connect all that are similar.

    Only the sets marked ``apart`` are compared with all others. Two similar sets
    share one of their rarest elements, so only sets that do are compared in full.
    """
    count = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), count)
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(times, kind="stable")] = np.arange(len(times))
    code = rank[code]
    code = code[np.lexsort((code, owner))]  # each set's elements, rarest first
    start = np.cumsum(count) - count
    rare = count - -(-percent * count // 100) + 1
    listed = np.flatnonzero(np.arange(len(code)) - start[owner] < rare[owner])
    listed = listed[np.argsort(code[listed], kind="stable")]
    holders, begins = owner[listed], np.searchsorted(code[listed], np.arange(len(times) + 1))
    label, marked = np.unique(label, return_inverse=True)[1], np.zeros(len(times), bool)
    for i in np.argsort(-count, kind="stable"):
        if not apart[i]:
            continue
        other = label != label[i]
        if not other.any():
            continue
        other &= 100 * np.minimum(count, count[i]) >= percent * np.maximum(count, count[i])
        keys = code[start[i] : start[i] + rare[i]]
        sharing = np.zeros(len(sets), bool)
        sharing[spread(holders, begins[keys], begins[keys + 1] - begins[keys])] = True
        other = np.flatnonzero(other & sharing)
        if not len(other):
            continue
        own = code[start[i] : start[i] + count[i]]
        marked[own] = True
        both = np.add.reduceat(marked[spread(code, start[other], count[other])].astype(np.int64), np.cumsum(count[other]) - count[other])
        marked[own] = False
        near = other[100 * both >= percent * (count[i] + count[other] - both)]
        joined, first = np.unique(label[near], return_index=True)
        yield from ((int(i), int(j)) for j in near[first])
        label[np.isin(label, joined)] = label[i]


def _confirmed(size: int, threshold: float):
    """Links (a, b) of each group, on full sets, between documents that are not yet ``known`` to belong together."""
    percent = round(threshold * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sorted_runs(batches, "group"):
            group, ids, known = (part.column(c).to_numpy() for c in ("group", "doc_id", "known"))
            apart = part.column("apart").to_numpy()
            left, right = [], []
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for a, b in zip(cuts, cuts[1:]):
                sets = [s for rows in row_slices(part.slice(a, b - a).combine_chunks().to_batches()[0], "text")
                        for s in _sets(rows.column("text"), size)]
                for i, j in _similar(sets, known[a:b], apart[a:b], percent):
                    left.append(ids[a + i])
                    right.append(ids[a + j])
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return run


def _merged(groups: DataFrame) -> DataFrame:
    """(whole, doc_id, centre, blocks): the large groups, merged where they share documents."""
    large = groups.where("centre is not null")
    whole = components(large.select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))).select(
        F.col("node").alias("doc_id"), F.col("component").alias("whole"))
    centres = large.select("group", F.col("centre").alias("doc_id")).distinct().join(whole, "doc_id").groupBy("whole").agg(
        F.mode("doc_id").alias("centre"))
    sizes = whole.groupBy("whole").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return written(whole.join(sizes, "whole").join(centres, "whole").select("whole", "doc_id", "centre", "blocks"), "large-groups")


def _dealt(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")


def _every(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _first_steps(merged: DataFrame) -> DataFrame:
    """(group, doc_id) of the blocks of merged groups; the central document is in all of its group's."""
    block = F.explode(F.when(F.col("doc_id") == F.col("centre"), _every("blocks")).otherwise(F.array(_dealt("blocks"))))
    return merged.select("whole", "doc_id", block.alias("block")).select(F.xxhash64("whole", "block").alias("group"), "doc_id")


def _last_steps(merged: DataFrame, links: DataFrame) -> DataFrame:
    """(group, doc_id, known, apart) that compare the documents outside a group's largest component with all of the group."""
    found = components(links).select(F.col("node").alias("doc_id"), "component")
    state = merged.where("blocks > 1").join(found, "doc_id", "left").select(
        "whole", "doc_id", "blocks", F.coalesce("component", "doc_id").alias("known"))
    sizes = state.groupBy("whole", "known").count().groupBy("whole").agg(
        F.max_by("known", F.struct("count", "known")).alias("largest"), (F.sum("count") - F.max("count")).alias("others"))
    state = state.join(sizes.where("others > 0"), "whole").withColumn("parts", F.ceil(F.col("others") / BLOCK).cast("int"))
    every = state.select("*", F.explode(_every("parts")).alias("part"), _dealt("blocks").alias("block"), F.lit(False).alias("apart"))
    others = state.where("known <> largest").select(
        "*", _dealt("parts").alias("part"), F.explode(_every("blocks")).alias("block"), F.lit(True).alias("apart"))
    return every.union(others.select(*every.columns)).select(F.xxhash64("whole", "part", "block").alias("group"), "doc_id", "known", "apart")


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8, missed: float = 0.001) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked if the Jaccard similarity of their sets of ``size``
    consecutive words (A-Z lowered, split at white space) reaches
    ``threshold``. ``component_id`` is the smallest doc_id reachable over
    links; ``kept`` marks that document.

    A text of fewer words is one shingle. A null or wordless text has an empty
    set and no links. Repeated rows of a doc_id are the same document and share
    its result. Rows without a doc_id have no component and are kept. More
    columns of ``docs`` are ignored.

    ``missed`` is the share of pairs at the threshold that may never be compared;
    more similar pairs are missed less often. The number of trees follows from
    it and from the number of documents.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = written(source.mapInArrow(
        _described(size), "doc_id long, n_shingles long, digest_a long, digest_b long, signature binary"), "sets")
    digest = ["digest_a", "digest_b", "n_shingles"]
    distinct = written(described.where("n_shingles > 0 and doc_id is not null").groupBy(*digest).agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")), "distinct-sets")
    count = distinct.count()
    # Unlike documents share a coordinate about once in eight times, so this many levels leave about NODE a node.
    levels = max(1, math.ceil(math.log(max(count, 2) / NODE, 8)))
    nodes = distinct.select(F.col("first_id").alias("doc_id"), "signature").mapInArrow(
        _placed(_trees(levels, threshold, missed), levels), "node long, doc_id long, signature binary")
    groups = written(
        nodes.repartition("node").sortWithinPartitions("node", "doc_id")
        .mapInArrow(_candidate_groups(threshold), "group long, doc_id long, centre long").distinct(), "similar-groups")
    repeats = _repeats(described)

    def confirmed(steps: DataFrame) -> DataFrame:
        texts = steps.join(possible(source, steps, "doc_id"), "doc_id")
        if repeats:
            texts = texts.dropDuplicates(["group", "doc_id", "apart"])
        return texts.select("group", "doc_id", "known", "apart", "text").repartition("group").sortWithinPartitions("group").mapInArrow(
            _confirmed(size, threshold), "a long, b long")

    steps, merged = groups.where("centre is null").select("group", "doc_id"), None
    if groups.where("centre is not null").limit(1).count():
        merged = _merged(groups)
        steps = steps.union(_first_steps(merged))
    links = confirmed(steps.select("group", "doc_id", F.col("doc_id").alias("known"), F.lit(True).alias("apart")))
    if merged is not None and merged.where("blocks > 1").limit(1).count():
        links = written(links, "first-links")
        links = links.union(confirmed(written(_last_steps(merged, links), "last-steps")))
    joined = components(links)
    placed = distinct.join(joined, F.col("first_id") == F.col("node"), "left").select(
        *digest, F.coalesce("component", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return described.drop("signature").join(placed, digest, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _repeats(described: DataFrame) -> bool:
    """Whether a doc_id has several rows; then a group takes one text of each."""
    return bool(described.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").limit(1).count())


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents, on pairs of words, at a similarity of 0.8 or more."""
    return near_duplicates(table(spark, folder, "documents"), size=2, threshold=0.8)
