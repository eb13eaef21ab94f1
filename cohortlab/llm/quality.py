"""Text quality: a generalised additive model with pairwise interactions.

A text is described by a dozen measures of its words, characters and
repetition. Each measure has a lookup table over bins, learnt by boosting one
measure after the other, in cycles, with shallow trees; then the pairs of
measures that explain most of what is left get tables over pairs of bins. A
score is a sum of table entries, so each measure's effect can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.sampling import fold, labelled_texts
from cohortlab.llm.storage import table
from cohortlab.llm.text import BY_SPACE, row_slices, text_bytes, words

MEASURES = (
    "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "beyond_ascii_share", "space_share",
    "full_stops_per_word", "log_lines", "distinct_word_share", "repeated_word_share", "longest_word", "symbol_end_share",
)
#: Kind of each byte: letter, capital, digit, symbol, beyond ASCII, space, full stop, line end.
_KIND = np.array([4 if i > 127 else 7 if i == 10 else 5 if chr(i).isspace() else 6 if i == 46 else 2 if chr(i).isdigit()
                  else 1 if chr(i).isupper() else 0 if chr(i).isalpha() else 3 for i in range(256)], np.uint8)
_LEARNING_RATE = 0.1


def measures(texts: pa.Array) -> np.ndarray:
    """One row of MEASURES per text; a null or empty text has zeros."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)) * 8, sizes)
    kinds = np.bincount(row + _KIND[data], minlength=8 * len(sizes)).reshape(-1, 8).astype(float)
    found = words(data, offsets, BY_SPACE)
    first, count = found.first, np.diff(found.first)
    length = np.concatenate([[0], np.cumsum(found.end - found.start)])
    repeats = np.zeros(len(found.hashes) + 1)
    ends = np.zeros(len(found.hashes) + 1)
    if len(found.hashes):
        repeats[2:] = np.cumsum(found.hashes[1:] == found.hashes[:-1])
        ends[1:] = np.cumsum(_KIND[data[found.end - 1]] == 3)
    distinct = np.array([len(np.unique(found.hashes[a:b])) for a, b in zip(first, first[1:])])
    longest = np.zeros(len(sizes))
    if (count > 0).any():
        longest[count > 0] = np.maximum.reduceat(found.end - found.start, first[:-1][count > 0])
    some, all_ = np.maximum(count, 1), np.maximum(sizes, 1)
    inner = np.where(count > 0, repeats[first[1:]] - repeats[np.minimum(first[:-1] + 1, len(found.hashes))], 0)
    return np.column_stack([
        np.log1p(count), (length[first[1:]] - length[first[:-1]]) / some, kinds[:, 1] / np.maximum(kinds[:, :2].sum(axis=1), 1),
        kinds[:, 2] / all_, kinds[:, 3] / all_, kinds[:, 4] / all_, (kinds[:, 5] + kinds[:, 7]) / all_, kinds[:, 6] / some,
        np.log1p(kinds[:, 7]), distinct / some, inner / some, longest, (ends[first[1:]] - ends[first[:-1]]) / some,
    ])


class Model(NamedTuple):
    """Bin edges and a table per measure, tables of pairs of measures, and the intercept."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    intercept: float


def _binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, values[:, i], "right") for i, e in enumerate(edges)])


def _split(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a shallow regression tree over ordered bins."""
    before_s, before_w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    all_s, all_w = slope.sum(), weight.sum()
    if depth and len(slope) > 1:
        gain = before_s**2 / (before_w + 1) + (all_s - before_s) ** 2 / (all_w - before_w + 1)
        at = int(np.argmax(gain)) + 1
        if gain[at - 1] > all_s**2 / (all_w + 1) + 1e-9:
            return np.concatenate([_split(slope[:at], weight[:at], depth - 1), _split(slope[at:], weight[at:], depth - 1)])
    return np.full(len(slope), all_s / (all_w + 1))


def _split_pair(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values over a grid of bins, cut once along the rows and each part once along the columns, and the gain."""
    best, gain = np.zeros_like(slope), 0.0
    for at in range(1, len(slope)):
        out = np.concatenate([np.tile(_split(s.sum(axis=0), w.sum(axis=0), 1), (len(s), 1))
                              for s, w in ((slope[:at], weight[:at]), (slope[at:], weight[at:]))])
        value = float((2 * out * slope - out**2 * (weight + 1 / weight.size)).sum())
        if value > gain:
            best, gain = out, value
    return best, gain


def train(values: np.ndarray, labels: np.ndarray, bins: int = 32, cycles: int = 200, pairs: int = 5, coarse: int = 8) -> Model:
    """Fit the tables on rows of measures and 0/1 labels.

    Every cycle adds one small tree to each measure's table in turn. The
    ``pairs`` pairs of measures with the largest gain on the remaining error
    are then boosted in the same way over ``coarse`` bins each.
    """
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) for v in values.T]
    at = _binned(values, edges)
    sizes = [len(e) + 1 for e in edges]
    tables = [np.zeros(n) for n in sizes]
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    total = np.full(len(labels), intercept)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(cycles):
        for i, size in enumerate(sizes):
            slope, weight = rest()
            step = _LEARNING_RATE * _split(np.bincount(at[:, i], slope, size), np.bincount(at[:, i], weight, size), 2)
            tables[i] += step
            total += step[at[:, i]]
    grouped = np.column_stack([at[:, i] * coarse // size for i, size in enumerate(sizes)])

    def grid(i: int, j: int) -> tuple[np.ndarray, float]:
        cell = grouped[:, i] * coarse + grouped[:, j]
        return _split_pair(*(np.bincount(cell, x, coarse**2).reshape(coarse, coarse) for x in rest()))

    gains = {pair: grid(*pair)[1] for pair in combinations(range(len(sizes)), 2)}
    chosen = {pair: np.zeros((coarse, coarse)) for pair in sorted(gains, key=lambda p: (-gains[p], p))[:pairs] if gains[pair] > 0}
    for _ in range(cycles // 4):
        for (i, j), own in chosen.items():
            step = _LEARNING_RATE * grid(i, j)[0]
            own += step
            total += step[grouped[:, i], grouped[:, j]]
    return Model(edges, tables, chosen, intercept)


def chances(model: Model, values: np.ndarray) -> np.ndarray:
    """The chance of label 1 for rows of measures."""
    at = _binned(values, model.edges)
    total = np.full(len(values), model.intercept)
    for i, own in enumerate(model.tables):
        total += own[at[:, i]]
    for (i, j), own in model.pairs.items():
        total += own[at[:, i] * len(own) // len(model.tables[i]), at[:, j] * len(own) // len(model.tables[j])]
    return 1 / (1 + np.exp(-total))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch, "text"):
            yield pa.RecordBatch.from_arrays([rows.column("label").cast(pa.int32()), pa.array(list(measures(rows.column("text"))))],
                                             ["label", "measures"])


def fit(labelled: DataFrame) -> Model | None:
    """Learn from (text, label); None without both labels. Rows with a null label are left out.

    The rows' measures reach the driver, so pass a bounded sample (``labelled_texts``).
    """
    rows = labelled.where("label is not null").select("text", "label").mapInArrow(
        _measured, "label int, measures array<double>").toPandas()
    labels = rows["label"].to_numpy(float)
    return train(np.stack(rows["measures"].to_numpy()), labels) if 0 < labels.sum() < len(labels) else None


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score) for every row of (doc_id, text): the chance, from the whole text, that its quality is 1.

    Null and empty texts are scored by their measures, which are all zero.
    Without a model, for want of labels, every score is 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                found = np.zeros(rows.num_rows) if model is None else chances(model, measures(rows.column("text")))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), found], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from the labels of four folds in five."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    scored = score(docs, fit(labelled_texts(docs, labels, "quality")))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
