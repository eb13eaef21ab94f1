"""Bounded samples of labelled rows, and the folds that keep rows out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str | Column, folds: int) -> Column:
    """A row's fold, from 0: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32((F.col(key) if isinstance(key, str) else key).cast("string").cast("binary")) % folds


def sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, or all if there are fewer, picked by a hash of ``key``.

    The same keys are picked however the rows are partitioned.
    """
    count = rows.select(key).count()
    if count <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < size * 1_000_000 // count)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, documents: int = 20_000) -> DataFrame:
    """(doc_id, text, label) of at most about ``documents`` labelled documents, picked by a hash of doc_id."""
    picked = sample(labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()), "doc_id", documents)
    return F.broadcast(picked.select("doc_id", F.col(label).alias("label"))).join(docs.select("doc_id", "text"), "doc_id")
