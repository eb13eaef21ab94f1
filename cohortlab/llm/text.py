"""Words of many texts at once: byte tables, word hashes and shingles in NumPy.

Texts arrive as Arrow string columns. Their bytes are mapped by a table of 256
entries (0: separator), so words are runs of non-zero entries, and each word's
64-bit hash is one sum over its bytes. No Python object is made per word.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEP1, _STEP2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    with np.errstate(over="ignore"):
        x = np.asarray(x, np.uint64)
        x = (x ^ (x >> np.uint64(30))) * _STEP1
        x = (x ^ (x >> np.uint64(27))) * _STEP2
        return x ^ (x >> np.uint64(31))


def multipliers(count: int) -> np.ndarray:
    """``count`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN) | np.uint64(1)


def byte_table(separators: bytes) -> np.ndarray:
    """Entry per byte: 0 for separators, else the byte plus one, with A-Z lowered."""
    entries = np.arange(1, 257, dtype=np.uint16)
    entries[65:91] += 32
    entries[list(separators)] = 0
    return entries


#: Words end only at ASCII white space.
BY_SPACE = byte_table(b" \t\n\x0b\x0c\r")
#: As BY_SPACE, but capitals stay as they are.
AS_WRITTEN = np.where(BY_SPACE > 0, np.arange(1, 257), 0).astype(np.uint16)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
BY_SYMBOL = byte_table(bytes(i for i in range(128) if not chr(i).isalnum()))

_MULTIPLIERS = multipliers(4096)
_IS_LETTER = np.array([code < 128 and chr(code).isalpha() for code in range(256)])


class Words(NamedTuple):
    """Words of consecutive rows; row i has the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and each row's offsets into them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def row_slices(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``size`` bytes, to bound NumPy's working memory."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    blocks = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def hashed(codes: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hashes of consecutive runs of ``codes``, given their lengths; a run may be empty."""
    at = np.cumsum(length) - length
    place = np.arange(len(codes)) - np.repeat(at, length)
    longest = int(length.max(initial=0))
    by_place = _MULTIPLIERS if longest <= len(_MULTIPLIERS) else multipliers(longest)
    sums, full = np.zeros(len(length), np.uint64), length > 0
    if full.any():
        sums[full] = np.add.reduceat(codes.astype(np.uint64) * by_place[place], at[full])
    return mix(sums)


def letter_ends(data: np.ndarray, apart: bytes) -> np.ndarray:
    """Places of the bytes of ``apart`` that follow an ASCII letter."""
    return np.flatnonzero(_IS_LETTER[data[:-1]] & np.isin(np.arange(256), list(apart))[data[1:]]) + 1


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, apart: bytes = b"") -> Words:
    """All words of all rows, with their byte ranges in ``data``.

    A byte of ``apart`` that follows an ASCII letter begins a new word.
    """
    codes = table[data]
    inside = codes != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    firsts, lasts = offsets[:-1][full], offsets[1:][full] - 1
    begins[firsts] = inside[firsts]
    ends[lasts] = inside[lasts]
    if apart:
        cut = letter_ends(data, apart)
        begins[cut], ends[cut - 1] = True, True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(np.zeros(0, np.uint64), first, start, end)
    return Words(hashed(codes[inside], end - start), first, start, end)


def spread(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]``, one after the other."""
    total = np.cumsum(size)
    return values[np.arange(total[-1] if len(total) else 0) + np.repeat(start - total + size, size)]


def encoded_words(data: np.ndarray, found: Words, known: dict[int, bytes], encode: Callable[[list[bytes]], list[list[int]]],
                  most: int = 600_000) -> tuple[np.ndarray, np.ndarray]:
    """The ids (32 bits) of all words in order, and each row's offsets into them.

    ``encode`` sees each distinct word once; ``known`` keeps its answers for
    later batches and starts again beyond ``most`` words, to bound its memory.
    """
    kinds, at, back = np.unique(found.hashes, return_index=True, return_inverse=True)
    keys = kinds.tolist()
    if len(known) > most:
        known.clear()
    new = [i for i, key in enumerate(keys) if key not in known]
    if new:
        raw = data.tobytes()
        texts = [raw[a:b] for a, b in zip(found.start[at[new]].tolist(), found.end[at[new]].tolist())]
        known.update(zip([keys[i] for i in new], [array("I", ids).tobytes() for ids in encode(texts)]))
    parts = [known[key] for key in keys]
    size = np.array([len(part) for part in parts], np.int64) // 4
    ids = spread(np.frombuffer(b"".join(parts), np.uint32), (np.cumsum(size) - size)[back], size[back])
    return ids, np.concatenate([[0], np.cumsum(size[back])])[found.first]


def beginnings(data: np.ndarray, found: Words, table: np.ndarray, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the ascending ``sizes`` in bytes: which words are that long, and the hashes of their beginnings."""
    total, at = np.zeros(len(found.start), np.uint64), found.start
    for size in range(1, sizes[-1] + 1):
        total += table[data[np.minimum(at + size - 1, found.end - 1)]] * _MULTIPLIERS[size - 1]
        if size in sizes:
            enough = np.flatnonzero(found.end - at >= size)
            yield enough, mix(total[enough] + np.uint64(size))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and each row's offsets into them.

    A row of fewer words, but not none, has its whole sequence as its only run.
    """
    hashes, first = found.hashes, found.first
    counts = np.diff(first)
    place = np.arange(len(hashes))
    row_end = np.repeat(first[1:], counts)
    total = np.zeros(len(hashes), np.uint64)
    for j, by in enumerate(multipliers(size + 1)[1:]):
        later = np.minimum(place + j, max(len(hashes) - 1, 0))
        total += np.where(place + j < row_end, hashes[later] * by, np.uint64(0))
    keep = (place + size <= row_end) | (np.repeat(counts < size, counts) & (place == np.repeat(first[:-1], counts)))
    offsets = np.concatenate([[0], np.cumsum(keep)])[first]
    return mix(total[keep]), offsets
