"""Token ids of a corpus in compact files, in document order.

Ids are replaced by their frequency rank, so frequent tokens have small numbers,
and each number takes as many bytes as it needs. The byte counts, two bits per
number, stand apart in control bytes: one control byte describes four numbers,
so a reader finds all lengths with one table lookup.

A token folder holds three Parquet tables, which Spark's writer commits task by
task: ``tokens`` (shard, offset, doc_id, n_tokens, control, data), ``shards``
(shard, start) and ``vocabulary`` (rank, id).
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlab.llm.storage import table, written
from cohortlab.llm.text import AS_WRITTEN, encoded_words, row_slices, text_bytes, words
from cohortlab.session import run_folder

#: Byte counts of the four numbers that a control byte describes.
LENGTHS = np.array([[1 + (control >> shift & 3) for shift in (0, 2, 4, 6)] for control in range(256)], np.int64)
#: The encoder of this Python process and the ids of words that it has seen, by tokenizer.
_KNOWN: dict[int, tuple[Callable[[list[bytes]], list[list[int]]], dict[int, bytes]]] = {}


def pack_runs(ranks: np.ndarray, size: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of consecutive runs of numbers below 2**32, given their lengths."""
    ranks = np.asarray(ranks, "<u4")
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(int(((size + 3) // 4).sum()) * 4, np.uint8)
    padded[_slots(size)] = more
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    end = np.cumsum([0, *size])
    return _cut(control.astype(np.uint8), np.cumsum([0, *(size + 3) // 4])), _cut(data, np.append(0, np.cumsum(more + np.int64(1)))[end])


def _slots(size: np.ndarray) -> np.ndarray:
    """Places of the numbers of all runs where each run is filled up to a multiple of four."""
    filled = (size + 3) // 4 * 4
    return np.arange(size.sum()) + np.repeat(np.cumsum(filled) - filled - np.cumsum(size) + size, size)


def _cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of one run of numbers below 2**32."""
    control, data = pack_runs(ranks, np.array([len(ranks)]))
    return control[0].as_py(), data[0].as_py()


def unpack(control: bytes, data: bytes, count: int | np.ndarray) -> np.ndarray:
    """The ``count`` numbers that ``pack`` stored; of several runs joined, given all their counts, the numbers in order."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[_slots(np.atleast_1d(count))]
    at = np.cumsum(length) - length
    stored = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    out = np.zeros(len(length), np.uint32)
    for byte in range(4):
        longer = np.flatnonzero(length > byte)
        out[longer] |= stored[at[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return out


def id_type(tokenizer: Tokenizer) -> str:
    """The NumPy type that holds the tokenizer's ids."""
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def _reads_letters_alone(definition: str) -> bool:
    """Whether every run of letters is lowered and then merged on its own, as bytes."""
    parts = json.loads(definition)
    steps = [x["type"] for x in (parts["normalizer"] or {}).get("normalizers", [])]
    splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    return steps == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in splits] == ["Split", "ByteLevel"] and (
        r"[\p{L}]+" in splits[0]["pattern"].get("Regex", "").split("|"))


def letter_breaks(definition: str) -> bytes:
    """ASCII characters before which a text can be cut after a letter, without a change of its ids.

    Where runs of letters are merged on their own, these are all but letters and
    those that follow a letter in a special token.
    """
    if not _reads_letters_alone(definition):
        return b".,:;!?"
    special = [token["content"] for token in json.loads(definition)["added_tokens"]]
    joined = {b for text in special for a, b in zip(text, text[1:]) if a.isalpha()}
    return bytes(i for i in range(33, 127) if not chr(i).isalpha() and chr(i) not in joined)


def word_encoder(definition: str) -> Callable[[list[bytes]], list[list[int]]]:
    """Ids of words. Runs of letters go straight to the model, which gives the same ids in less time."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    tokenizer, straight = Tokenizer.from_str(definition), _reads_letters_alone(definition)
    model = tokenizer.model
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level models write as themselves
    names = dict(zip(visible, visible)) | {b: 256 + i for i, b in enumerate(x for x in range(256) if x not in visible)}

    def encode(texts: list[bytes]) -> list[list[int]]:
        out: list[list[int]] = [[]] * len(texts)
        others = []
        for i, text in enumerate(texts):
            word = text.decode()
            lower = word.lower()
            # A final sigma is lowered by its place in Python only.
            if straight and lower.isalpha() and (lower.isascii() or unicodedata.is_normalized("NFC", word) and "ς" not in lower):
                plain = lower if lower.isascii() else lower.encode().decode("latin-1").translate(names)
                out[i] = [token.id for token in model.tokenize(plain)]
            else:
                others.append((i, word))
        for (i, _), found in zip(others, tokenizer.encode_batch_fast([word for _, word in others], add_special_tokens=False)):
            out[i] = found.ids
        return out

    return encode


def _encoded(definition: str, end: int | None, kind: str):
    """Ids of each text as numbers of type ``kind``."""
    breaks, name = letter_breaks(definition), zlib.crc32(definition.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = _KNOWN[name] = _KNOWN.get(name) or (word_encoder(definition), {})
        last = np.array([] if end is None else [end], kind).tobytes()
        for batch in batches:
            for rows in row_slices(batch, "text"):
                data, offsets = text_bytes(rows.column("text"))
                ids, first = encoded_words(data, words(data, offsets, AS_WRITTEN, breaks), known, encode)
                ids = ids.astype(kind)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array([ids[a:b].tobytes() + last for a, b in zip(first, first[1:])], pa.binary())], ["doc_id", "ids"])

    return run


def _counted(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind))
            ids = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays([ids, times[ids]], ["id", "n"])

    return run


def _packed(ids: np.ndarray, kind: str):
    """Rows of a token table; ``ids`` are the vocabulary's ids by rank."""
    rank = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank[ids] = np.arange(len(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in row_slices(batch, "ids"):
                ids = rows.column("ids").to_pylist()
                size = np.array([len(x) for x in ids], np.int64) // np.dtype(kind).itemsize
                yield pa.RecordBatch.from_arrays([
                    np.full(len(ids), shard, np.int32), offset + np.cumsum(size) - size, rows.column("doc_id"), size,
                    *pack_runs(rank[np.frombuffer(b"".join(ids), kind)], size)],
                    ["shard", "offset", "doc_id", "n_tokens", "control", "data"])
                offset += int(size.sum())

    return run


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end: int | None = None) -> None:
    """Write the ids of (doc_id, text) as a new token folder at ``path``, in ascending doc_id order.

    Whole texts are encoded, and the id ``end`` follows each document.
    ``tokenizer`` is the path of a tokenizers file that splits at white space
    and drops it, so that each word's ids do not depend on its neighbours. Null
    texts count as empty. Rows without a doc_id come first; rows of one doc_id
    are ordered by their ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    kind = id_type(Tokenizer.from_str(definition))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    encoded = written(texts.mapInArrow(_encoded(definition, end, kind), "doc_id long, ids binary"), "token-ids")
    ranked = (encoded.mapInArrow(_counted(kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "id").toPandas()["id"].to_numpy(np.int64))  # one row per id of the vocabulary
    session = encoded.sparkSession
    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(_packed(ranked, kind), "shard int, offset long, doc_id long, n_tokens long, control binary, data binary")
     .write.parquet(f"{path}/tokens"))
    totals = session.read.parquet(f"{path}/tokens").groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").toPandas()
    starts = (totals["n"].cumsum() - totals["n"]).tolist()
    session.createDataFrame(list(zip(totals["shard"].tolist(), starts)), "shard int, start long").coalesce(1).write.parquet(f"{path}/shards")
    session.createDataFrame(list(enumerate(ranked.tolist())), "rank int, id long").coalesce(1).write.parquet(f"{path}/vocabulary")


def _unpacked(ids: np.ndarray, listed: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "data"):
                control, data = (b"".join(rows.column(c).to_pylist()) for c in ("control", "data"))
                count = rows.column("n_tokens").to_numpy()
                values, first = ids[unpack(control, data, count)], np.append(0, np.cumsum(count))
                raw, cuts = memoryview(values.tobytes()), (4 * first).tolist()
                columns = {c: rows.column(c) for c in ("doc_id", "start", "n_tokens")}
                columns["ids_crc32"] = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())
                if listed:
                    columns["ids"] = pa.ListArray.from_arrays(first.astype(np.int32), values.view(np.int32))
                yield pa.RecordBatch.from_pydict(columns)

    return run


def read_tokens(spark: SparkSession, path: str, listed: bool = True) -> DataFrame:
    """The documents of a token folder: doc_id, start (ids before it), n_tokens, ids_crc32 and, if ``listed``, ids."""
    ids = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").toPandas()["id"].to_numpy().astype("<u4")
    shards = spark.read.parquet(f"{path}/shards")  # one row per part file
    rows = spark.read.parquet(f"{path}/tokens").join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "control", "data")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * listed
    return rows.mapInArrow(_unpacked(ids, listed), schema)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, each followed by id 1, write the token folder and read it back."""
    path = run_folder(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(table(spark, folder, "documents"), tokenizer, path, end=1)
    return read_tokens(spark, path, listed=False)
