"""Language identification by prediction by partial matching (PPM).

For every language a context tree is learnt: how often each byte follows the
last three, two, one and no bytes. A text's code length under a language is the
number of bits that its tree needs for the text: where a context has not seen
the next byte, an escape is paid for and a shorter context is asked. The
language with the shortest code wins. The counts stay frozen while scoring, so
each position's exact cost depends on four bytes only, and whole batches are
priced by table lookups.

Texts are read as lower-case UTF-8 in which every run of ASCII characters other
than letters counts as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.sampling import fold
from cohortlab.llm.storage import table
from cohortlab.llm.text import row_slices, text_bytes

ORDER = 3
_SPACE = 0x20202020
_LETTERS = np.array([i if i > 127 or chr(i).isalpha() else 32 for i in range(256)], np.uint8)


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the three before it as one number, and each row's offsets.

    Before its first byte a row has spaces.
    """
    data, offsets = text_bytes(texts)
    codes = _LETTERS[data]
    keep = codes != 32
    keep[1:] |= codes[:-1] != 32
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    codes = codes[keep].astype(np.uint32)
    out = codes.copy()
    for k in range(1, ORDER + 1):
        out[k:] |= codes[: max(len(codes) - k, 0)] << np.uint32(8 * k)
    for k in range(ORDER):
        at = offsets[:-1][offsets[:-1] + k < offsets[1:]] + k
        own = (1 << 8 * (k + 1)) - 1
        out[at] = (out[at] & np.uint32(own)) | np.uint32(_SPACE & ~own)
    return out, offsets


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch, "text"):
            langs = np.array(rows.column("lang").to_pylist(), object)
            found, offsets = windows(rows.column("text"))
            owner = np.repeat(langs, np.diff(offsets))
            for lang in sorted(set(langs)):
                window, count = np.unique(found[owner == lang], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(window), pa.string()), window.astype(np.int64), count], ["lang", "window", "n"])


class ContextTrees:
    """Frozen context trees of several languages and their prices in bits."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        self.langs = sorted(counts)
        self.orders = [self._orders(*counts[lang]) for lang in self.langs]
        self.known = np.unique(np.concatenate([w for w, _ in counts.values()])).astype(np.uint32)
        self.cost = self.price(self.known).astype(np.float32)
        self.slots = np.zeros(1 << 21, np.int32)
        self.slots[self._slot(self.known)] = np.arange(len(self.known))

    @staticmethod
    def _slot(window: np.ndarray) -> np.ndarray:
        return (window * np.uint32(0x9E3779B1)) >> np.uint32(11)

    @staticmethod
    def _orders(window: np.ndarray, count: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Per context length, longest first: bits of each seen context and byte, and of each context's escape."""
        out = []
        for k in range(ORDER, -1, -1):
            pairs, at = np.unique(window & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
            times = np.bincount(at, weights=count)
            contexts, of = np.unique(pairs >> 8, return_inverse=True)
            total, kinds = np.bincount(of, weights=times), np.bincount(of)
            out.append((pairs, np.log2((total + kinds)[of] / times), contexts, np.log2((total + kinds) / kinds)))
        return out

    def price(self, window: np.ndarray) -> np.ndarray:
        """Exact bits of each window's last byte, one column per language."""
        window = window.astype(np.int64)
        out = np.zeros((len(window), len(self.langs)))
        for column, orders in enumerate(self.orders):
            open_ = np.ones(len(window), bool)
            for k, (pairs, bits, contexts, escape) in zip(range(ORDER, -1, -1), orders):
                own = window & ((1 << 8 * (k + 1)) - 1)
                at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
                seen = open_ & (pairs[at] == own)
                out[seen, column] += bits[at[seen]]
                open_ &= ~seen
                at = np.minimum(np.searchsorted(contexts, own >> 8), len(contexts) - 1)
                left = open_ & (contexts[at] == own >> 8)
                out[left, column] += escape[at[left]]
            out[open_, column] += 8
        return out

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text under each language, and the number of bytes priced."""
        found, offsets = windows(texts)
        at = self.slots[self._slot(found)]
        bits = self.cost[at]
        new = np.flatnonzero(self.known[at] != found)
        if len(new):
            kinds, back = np.unique(found[new], return_inverse=True)
            bits[new] = self.price(kinds)[back]
        sizes = np.diff(offsets)
        out = np.zeros((len(sizes), len(self.langs)))
        full = sizes > 0
        if full.any():
            out[full] = np.add.reduceat(bits, offsets[:-1][full], axis=0, dtype=np.float64)
        return out, sizes


def fit(texts: DataFrame, per_language: int = 2000) -> ContextTrees | None:
    """Learn context trees from (doc_id, text, lang); None without a usable row.

    At most about ``per_language`` whole texts of each language are read,
    picked by a hash of doc_id. Rows without a language or text are left out.
    """
    usable = texts.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, per_language / n)]), F.col("lang"))
    picked = usable.where(F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(1_000_000)) < share * 1_000_000)
    counts = (picked.select("lang", F.lower("text").alias("text")).mapInArrow(_counted, "lang string, window long, n long")
              .groupBy("lang", "window").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    return ContextTrees({lang: (rows["window"].to_numpy(), rows["n"].to_numpy()) for lang, rows in counts.groupby("lang")})


def _predicted(trees: ContextTrees | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                letters = np.array(rows.column("letters").to_pylist(), bool)
                if trees is None:
                    lang, score = np.full(rows.num_rows, "und", object), np.zeros(rows.num_rows)
                else:
                    bits, sizes = trees.code_lengths(rows.column("text"))
                    saved = (bits.min(axis=1, keepdims=True) - bits) * (64 / np.maximum(sizes, 64))[:, None]
                    lang = np.where(letters, np.array(trees.langs, object)[bits.argmin(axis=1)], "und")
                    score = np.where(letters, 1 / np.exp2(saved).sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    return run


def predict(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of (doc_id, text), from the whole text.

    ``score`` is the language's posterior among those learnt, with the evidence
    of a text longer than 64 bytes scaled to 64, so that it does not saturate.
    Equal code lengths go to the first language in alphabetical order. A null
    text, one without a letter, and every text if nothing was learnt, is ``und``
    with score 0.
    """
    text = F.col("text").cast("string")
    source = docs.select("doc_id", F.lower(text).alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return source.mapInArrow(_predicted(trees), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the given languages of four folds in five."""
    docs = table(spark, folder, "documents")
    trees = fit(docs.where(fold("doc_id", 5) != 0))
    return predict(docs, trees).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
