"""Benchmark decontamination: test passages found in documents by one Aho-Corasick automaton.

Test items and documents are normalised alike: A-Z lowered, words being runs of
ASCII letters, digits and characters beyond ASCII. Every run of ten words of an
item becomes a pattern of one automaton, which reads each document once. Hits
are mapped back to the original text through the positions of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.storage import table
from cohortlab.llm.text import BY_SYMBOL, text_bytes, words

_PLAIN = bytes(int(code) - 1 if code else 32 for code in BY_SYMBOL)
#: Bytes of test items in one automaton; more items are searched in further passes.
AUTOMATON_BYTES = 8 << 20

_HITS = "array<struct<first:int,last:int,start:int,end:int>>"


def normalised(text: str | None) -> bytes:
    """The words of ``text``, each between single spaces."""
    return b" ".join([b"", *(text or "").encode().translate(_PLAIN).split(), b""])


def patterns(items: list[tuple[str, str]], size: int) -> dict[bytes, list[str]]:
    """Every run of ``size`` words of the items, with the ids of the items that have it.

    An item of fewer words, but not none, is one pattern.
    """
    out: dict[bytes, set[str]] = {}
    for key, text in items:
        found = normalised(text).split()
        for i in range(max(len(found) - size, 0) + 1 if found else 0):
            out.setdefault(b" ".join([b"", *found[i : i + size], b""]), set()).add(key)
    return {k: sorted(v) for k, v in out.items()}


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted runs of word numbers in which no two overlap or touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _located(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of word numbers with the characters of ``text`` that they span."""
    if not runs:
        return []
    data, offsets = text_bytes(pa.array([text]))
    found = words(data, offsets, BY_SYMBOL)
    character = np.cumsum((data & 0xC0) != 0x80)  # of each byte, counted from 1
    return [{"first": a, "last": b, "start": int(character[found.start[a]]) - 1, "end": int(character[found.end[b - 1] - 1])}
            for a, b in runs]


def _scan(items: list[tuple[str, str]], size: int):
    wanted = patterns(items, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for pattern, keys in wanted.items():
            automaton.add_word(pattern.decode("latin-1"), (len(pattern), keys))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for text, before in zip(batch.column("text"), batch.column("found")):
                text, before = text.as_py(), before.as_py()
                plain = normalised(text)
                ends = list(automaton.iter(plain.decode("latin-1"))) if wanted else []
                runs = [(h["first"], h["last"]) for h in before["hits"]]
                if ends:
                    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
                    runs += map(tuple, np.searchsorted(spaces, [[end - length + 1, end] for end, (length, _) in ends]).tolist())
                rows.append({"n_words": plain.count(b" ") - 1, "hits": _located(text, merged(runs)),
                             "items": sorted({*before["items"], *(key for _, (_, keys) in ends for key in keys)})})
            at = batch.schema.get_field_index("found")
            yield batch.set_column(at, "found", pa.array(rows, batch.schema.field(at).type))

    return run


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The columns of ``docs`` (with text) and ``found``: n_words, hits and items.

    ``hits`` are the runs of words that lie in test passages: their word numbers
    (``first`` up to, without, ``last``) and characters (``start`` up to ``end``)
    in the original text. ``items`` are the ids of the ``items`` (item_id, text)
    that share a run of ``size`` words with the document. A null text has no
    words; items without words or id are never found; a repeated item counts
    once. A column of ``docs`` that is called found is replaced.

    Test sets are small next to a corpus, but their size is checked: each
    automaton takes up to about AUTOMATON_BYTES of them, and further ones read
    the same documents in the same pass over the table.
    """
    tests = items.select(F.col("item_id").cast("string").alias("key"), F.col("text").cast("string").alias("text")).where(
        "key is not null and text is not null")
    parts = 1 + (tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // AUTOMATON_BYTES
    none = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast(_HITS).alias("hits"),
                    F.array().cast("array<string>").alias("items"))
    out = docs.withColumn("found", none)
    for i in range(parts):
        own = tests.where(F.pmod(F.xxhash64("key", "text"), F.lit(parts)) == i)
        out = out.mapInArrow(_scan([(r["key"], r["text"]) for r in own.collect()], size), out.schema)
    return out


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and a digest of the items found."""
    found = find_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"])
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("found.hits") > 0).alias("contaminated"))
