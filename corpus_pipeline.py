"""Prepare a document table for training a language model.

``STAGES`` are applied in order. Each is a function of (spark, docs, folder),
where ``docs`` is what the stage before it kept and ``folder`` holds the tables
of labels and benchmark items. Its result is written as Parquet and read back,
so a lost executor costs at most the stage that is running. All stages but the
last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import decontamination, line_dedup, near_duplicates, pieces, toxicity
from cohortlab.llm.sampling import labelled_texts
from cohortlab.llm.storage import table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones, does not reject.

    Null and empty texts stay. Without labels of both kinds every document stays.
    """
    model = toxicity.fit(labelled_texts(docs, table(spark, folder, "labels"), "toxic"))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that occur earlier in the corpus; n_chars, if there, follows the text.

    A document of which nothing but white space is left was a copy, and goes.
    """
    left = line_dedup.deduplicate_lines(docs).where(F.expr("n_deleted = 0") | F.col("text").rlike(r"\S")).select(*docs.columns)
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group that shares 80 % of its runs of five words.

    Repeated rows of a doc_id are one document. Rows without a doc_id stay.
    """
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return known.select(*docs.columns).union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no run of ten words, and no whole shorter item, with a benchmark."""
    found = decontamination.find_passages(docs, table(spark, folder, "benchmark"))
    return found.where(F.size("found.hits") == 0).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.decoded(pieces.encode(docs, model), model)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
