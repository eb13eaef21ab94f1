"""SentencePiece encoding and decoding in batches of equal-length words.

A text is cut where a word's spaces begin and between a letter and a sign that
follows a letter in no piece. No piece crosses these places, and fewer different
words are left. Each word is cut into vocabulary pieces by Viterbi search. Words of equal length
advance together, one character at a time: the hashes of all their substrings
that end there are probed in the sorted piece keys, and the best of them, over
the whole batch at once, is stored as the way back. Characters without a piece
become bytes. Decoding looks up the pieces' bytes and gives back the exact text.

In unigram models a path's score is the sum of its pieces' log probabilities.
In models made by merging pairs, a word has exactly one path on which every two
neighbours would stay apart if their joint text were merged on its own; that
path is the library's encoding. Whether two pieces stay apart is asked of the
library once per pair.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cohortlab.llm.storage import table
from cohortlab.llm.text import Words, encoded_words, hashed, letter_ends, mix, row_slices, spread, text_bytes

SPACE = "▁"
#: Slots for the answers about pairs of pieces; a newer pair takes an older one's place.
SLOTS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Pieces as sorted hashes of their characters, with ids and scores, and what every id stands for."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    pieces: list[str]
    byte_ids: np.ndarray
    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    apart: bytes  # ASCII characters that no piece has after an ASCII letter
    merges: bytes | None  # a model made by merging pairs, without a space put before the text


def _hash(characters: np.ndarray) -> np.ndarray:
    """Hashes of the beginnings of each row, from none to all characters."""
    out = np.zeros((len(characters), characters.shape[1] + 1), np.uint64)
    for i in range(characters.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + characters[:, i].astype(np.uint64) + np.uint64(1)
    return out


def _slot(key: np.ndarray) -> np.ndarray:
    return (key.astype(np.uint64) * _BASE >> np.uint64(44)).astype(np.int64)


def load(path: str) -> Vocabulary:
    """Read a SentencePiece model that has byte pieces and leaves texts as they are."""
    with open(path, "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model = SentencePieceProcessor(model_file=path)
    pieces = [piece.piece for piece in proto.pieces]
    own = [i for i in range(len(pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    keys = np.array([_hash(np.array([list(map(ord, pieces[i]))]))[0, -1] for i in own], np.uint64)
    order = np.argsort(keys)
    byte_ids = np.array([model.piece_to_id(f"<0x{i:02X}>") for i in range(256)], np.int64)
    text = [b""] * len(pieces)
    for i in own:
        text[i] = pieces[i].replace(SPACE, " ").encode()
    for i, byte in enumerate(byte_ids):
        text[byte] = bytes([i])
    size = np.array([len(x) for x in text])
    joined = {b for piece in pieces for a, b in zip(piece, piece[1:]) if a.isascii() and a.isalpha()}
    apart = bytes(i for i in range(128) if chr(i) not in joined)
    by_merging = proto.trainer_spec.model_type == proto.trainer_spec.BPE
    proto.normalizer_spec.add_dummy_prefix = False
    return Vocabulary(keys[order], np.array(own)[order], np.array([proto.pieces[i].score for i in own])[order],
                      max(len(pieces[i]) for i in own), pieces, byte_ids, np.frombuffer(b"".join(text), np.uint8),
                      np.cumsum(size) - size, size, apart, proto.SerializeToString() if by_merging else None)


class Encoder:
    """Encodes words, and keeps the answers for words and pairs of pieces met before."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.known: dict[int, bytes] = {}
        self.model = vocabulary.merges and SentencePieceProcessor(model_proto=vocabulary.merges)
        self.pairs, self.apart = np.full(SLOTS, -1), np.zeros(SLOTS, bool)
        self.hashed = np.zeros(SLOTS, bool)  # whether some piece has this slot, to spare most searches
        self.hashed[_slot(vocabulary.keys)] = True

    def stay_apart(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves each piece as it is after the one before it (-1: none that it could merge with)."""
        count = len(self.vocabulary.pieces)
        key = (before + 1) * count + piece
        slot = _slot(key)
        out = self.apart[slot]
        new = np.flatnonzero(self.pairs[slot] != key)
        if len(new):
            kinds, back = np.unique(key[new], return_inverse=True)
            wanted = [[x % count] if x < count else [x // count - 1, x % count] for x in kinds.tolist()]
            got = self.model.encode(["".join(self.vocabulary.pieces[i] for i in ids) for ids in wanted], num_threads=1)
            apart = np.array([a == b for a, b in zip(got, wanted)])
            out[new] = apart[back]
            slot = _slot(kinds)
            self.pairs[slot], self.apart[slot] = kinds, apart
        return out

    def best_pieces(self, characters: np.ndarray) -> list[list[int]]:
        """Ids of each row's pieces; -1 - c stands for a character c without a piece."""
        vocabulary, (count, length) = self.vocabulary, characters.shape
        hashes = _hash(characters)
        power = _BASE ** np.arange(length + 1, dtype=np.uint64)
        best = np.zeros((length + 1, count))
        back = np.ones((length + 1, count), np.int32)
        piece = np.full((length + 1, count), -1, np.int64)
        for end in range(1, length + 1):
            best[end] = best[end - 1] + vocabulary.scores.min() - 10
            piece[end] = -1 - characters[:, end - 1].astype(np.int64)
            for size in range(1, min(end, vocabulary.longest) + 1):
                key = hashes[:, end] - hashes[:, end - size] * power[size]
                rows = np.flatnonzero(self.hashed[_slot(key)])
                at = np.minimum(np.searchsorted(vocabulary.keys, key[rows]), len(vocabulary.keys) - 1)
                hit = vocabulary.keys[at] == key[rows]
                rows, at = rows[hit], at[hit]
                if not len(rows):
                    continue
                found, score = vocabulary.ids[at], best[end - size][rows]
                if self.model:
                    apart = self.stay_apart(np.maximum(piece[end - size][rows], -1), found)
                    rows, found, score = rows[apart], found[apart], score[apart]
                else:
                    score = score + vocabulary.scores[at]
                better = score >= best[end][rows]  # of equal scores the longer piece
                rows = rows[better]
                best[end][rows], back[end][rows], piece[end][rows] = score[better], size, found[better]
        out: list[list[int]] = [[] for _ in range(count)]
        left = np.full(count, length)
        while (rows := np.flatnonzero(left)).size:
            for row, found in zip(rows.tolist(), piece[left[rows], rows].tolist()):
                out[row].append(found)
            left[rows] -= back[left[rows], rows]
        return [ids[::-1] for ids in out]

    def words(self, texts: list[bytes]) -> list[list[int]]:
        """Ids of words with their leading spaces."""
        plain = [text.decode().replace(" ", SPACE) for text in texts]
        out: list[list[int]] = [[] for _ in plain]
        lengths = np.array([len(text) for text in plain])
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            most = max(1, (1 << 21) // int(lengths[group[0]]))  # bounds the matrices for very long words
            for at in range(0, len(group), most):
                rows = group[at : at + most]
                characters = np.frombuffer("".join(plain[i] for i in rows).encode("utf-32-le"), np.uint32)
                for i, ids in zip(rows, self.best_pieces(characters.reshape(len(rows), -1))):
                    out[i] = [x for found in ids for x in (
                        [found] if found >= 0 else self.vocabulary.byte_ids[list(chr(-1 - found).encode())].tolist())]
        return out

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and each text's offsets into them."""
        data, offsets = text_bytes(texts)
        full = offsets[:-1] < offsets[1:]
        data = np.insert(data, offsets[:-1][full], 32)  # a text is read with a space before it
        offsets = offsets + np.concatenate([[0], np.cumsum(full)])
        begins = data == 32
        begins[1:] &= data[:-1] != 32
        begins[offsets[:-1][full]] = True
        begins[letter_ends(data, self.vocabulary.apart)] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))[: len(start)]
        found = Words(hashed(data.astype(np.uint16) + 1, end - start), np.searchsorted(start, offsets), start, end)
        return encoded_words(data, found, self.known, self.words)


#: Encoders of this Python process, by vocabulary.
_ENCODERS: dict[int, Encoder] = {}


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """The UTF-8 text of one document's ids."""
    return spread(vocabulary.text, vocabulary.start[ids], vocabulary.size[ids]).tobytes()[1:]


def _encoded(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = int(mix(vocabulary.keys).sum())
        encoder = _ENCODERS[key] = _ENCODERS.get(key) or Encoder(vocabulary)
        for batch in batches:
            for rows in row_slices(batch, "text"):
                ids, first = encoder.texts(rows.column("text"))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(
                    first.astype(np.int32), ids.view(np.int32))], ["doc_id", "piece_ids"])

    return run


def _decoded(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                text = [decode(np.array(ids.values, np.int64), vocabulary).decode() if ids.is_valid else None for ids in rows.column("piece_ids")]
                yield rows.append_column("text", pa.array(text, pa.string()))

    return run


def encode(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, piece_ids) for every row of (doc_id, text), from the whole text; null and empty texts have no ids."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _encoded(load(model)), "doc_id long, piece_ids array<int>")


def decoded(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, piece_ids, text) for every row of (doc_id, piece_ids); null ids give a null text."""
    return encoded.select("doc_id", "piece_ids").mapInArrow(_decoded(load(model)), "doc_id long, piece_ids array<int>, text string")


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document's piece ids, and the text that they decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decoded(encode(table(spark, folder, "documents"), model), model)
