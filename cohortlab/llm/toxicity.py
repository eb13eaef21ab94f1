"""Toxicity: a word classifier that a change of group mentions may not move.

A logistic model over the words of a text, and over their first letters, since
insults are inflected and compounded, is trained on labelled documents.
Words that name a group of people often occur in abuse, so a plain model learns
to reject neutral mentions. Here every labelled text that has such a term is
also scored with the term swapped for those of the other groups, and training
penalises the squared change of the log odds next to the usual loss. A swap
changes all marks of the term, its first letters included.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.sampling import fold, labelled_texts
from cohortlab.llm.storage import table, written
from cohortlab.llm.text import BY_SYMBOL, beginnings, row_slices, text_bytes, words

#: Terms that name groups of people; those of one line can stand for each other.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"), ("immigrants", "natives"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("christen", "muslime", "juden"),
    ("femmes", "hommes"), ("chrétiens", "musulmans", "juifs"),
    ("mujeres", "hombres"), ("cristianos", "musulmanes", "judíos"),
)

#: Bytes of a word's beginning that are marks of their own.
BEGINNINGS = (4, 5, 6)


class Model(NamedTuple):
    """Sorted word hashes with their weights, and the intercept."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float


def _marks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of its beginnings, and the row of each."""
    data, offsets = text_bytes(texts)
    found = words(data, offsets, BY_SYMBOL)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
    parts = [(found.hashes, row), *((h, row[i]) for i, h in beginnings(data, found, BY_SYMBOL, BEGINNINGS))]
    return np.concatenate([h for h, _ in parts]), np.concatenate([r for _, r in parts])


def _known(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, number in the sorted vocabulary) of each mark that a text has, once each."""
    marks, row = _marks(texts)
    at = np.minimum(np.searchsorted(vocabulary, marks), len(vocabulary) - 1)
    hit = np.flatnonzero(vocabulary[at] == marks)
    return np.divmod(np.unique(row[hit] * len(vocabulary) + at[hit]), len(vocabulary))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and how many other texts of a batch each word occurs."""
    for batch in batches:
        for rows in row_slices(batch, "text"):
            marks, row = _marks(rows.column("text"))
            word, at = np.unique(marks, return_inverse=True)
            pair = np.unique(at * rows.num_rows + row)  # once per text
            toxic = np.array(rows.column("label").to_pylist(), float)[pair % rows.num_rows]
            hit = np.bincount(pair // rows.num_rows, toxic, len(word)).astype(np.int64)
            other = np.bincount(pair // rows.num_rows, minlength=len(word)) - hit
            yield pa.RecordBatch.from_arrays([word.view(np.int64), hit, other], ["word", "toxic", "other"])


def _present(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                row, word = _known(rows.column("text"), vocabulary)
                found = np.split(word.astype(np.int32), np.searchsorted(row, np.arange(1, rows.num_rows)))
                yield pa.RecordBatch.from_arrays([rows.column("label").cast(pa.int32()), pa.array(found, pa.list_(pa.int32()))],
                                                 ["label", "words"])

    return run


def train(labels: np.ndarray, texts: list[np.ndarray], size: int, groups: list[list[np.ndarray]], swap_penalty: float = 1_000.0,
          ridge: float = 2e-4, steps: int = 25) -> tuple[np.ndarray, float]:
    """Weights of ``size`` marks and the intercept, by Newton's method.

    ``texts`` hold the numbers of the marks present in each text, ``groups`` those
    of each of their terms, its whole word first. The loss is the mean log loss,
    plus half of ``ridge`` times the squared weights, plus half of
    ``swap_penalty`` times the mean squared change of the log odds when a term in
    a text is swapped for another of its group. Each swap counts once more than
    it occurs, so terms that the texts lack are held together too.
    """
    present = np.zeros((len(texts), size + 1), np.uint8)
    present[:, -1] = 1
    for row, text in enumerate(texts):
        present[row, text] = 1
    fixed = np.diag(np.append(np.full(size, ridge), 1e-9))
    swaps = [(a, b, 1 + int((present[:, a[0]] > present[:, b[0]]).sum())) for group in groups for a in group for b in group if a is not b]
    total = sum(times for *_, times in swaps)
    for a, b, times in swaps:
        gone, new = np.setdiff1d(a, b), np.setdiff1d(b, a)
        at, sign = np.concatenate([gone, new]), np.repeat([-1.0, 1.0], [len(gone), len(new)])
        fixed[np.ix_(at, at)] += swap_penalty * times / total * np.outer(sign, sign)
    weights = np.zeros(size + 1)
    for _ in range(steps):
        slope, curve = fixed @ weights, fixed.copy()
        for at in range(0, len(texts), 4096):  # bounds the unpacked part of the matrix
            part = present[at : at + 4096].astype(np.float32)
            chance = 1 / (1 + np.exp(-np.clip(part @ weights, -30, 30)))
            slope += part.T @ (chance - labels[at : at + 4096]) / len(texts)
            curve += (part * (chance * (1 - chance))[:, None].astype(np.float32)).T @ part / len(texts)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def fit(labelled: DataFrame, vocabulary: int = 1_000, at_least: int = 5,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> Model | None:
    """Learn from (doc_id, text, label); None without both labels.

    The rows reach the driver as lists of word numbers, so pass a bounded
    sample (``labelled_texts``). The model knows the ``vocabulary`` words whose presence differs
    most between the labels, among those in ``at_least`` texts, and every
    identity term. Rows with a null label are left out.
    """
    rows = written(labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label")), "labelled-texts")
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return None
    toxic, other = F.col("toxic") / totals[1], F.col("other") / totals[0]
    both = (F.col("toxic") + F.col("other")) / (totals[0] + totals[1])
    chosen = (rows.mapInArrow(_counted, "word long, toxic long, other long").groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") + F.col("other") >= at_least)
              .orderBy(F.desc((toxic - other) ** 2 / both), "word").limit(vocabulary).toPandas()["word"].to_numpy(np.int64))
    terms = [[_marks(pa.array([term]))[0] for term in group] for group in identity_terms]
    known = np.unique(np.concatenate([chosen.view(np.uint64), *(marks[:1] for group in terms for marks in group)]))
    found = rows.mapInArrow(_present(known), "label int, words array<int>").toPandas()
    weights, intercept = train(found["label"].to_numpy(float), [np.asarray(x, int) for x in found["words"]], len(known),
                               [[np.searchsorted(known, marks[np.isin(marks, known)]) for marks in group] for group in terms])
    return Model(known, weights, intercept)


def chances(model: Model | None, texts: pa.Array) -> np.ndarray:
    """The chance, from the whole text, that each text is toxic; 0 without a model.

    A null or wordless text gets the model's base rate.
    """
    if model is None:
        return np.zeros(len(texts))
    row, word = _known(texts, model.words)
    total = np.bincount(row, model.weights[word], len(texts)) + model.intercept
    return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score) for every row of (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), chances(model, rows.column("text"))],
                                                 ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model | None, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                yield rows.filter(pa.array(chances(model, rows.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of three folds in four."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    scored = score(docs, fit(labelled_texts(docs, labels, "toxic")))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
