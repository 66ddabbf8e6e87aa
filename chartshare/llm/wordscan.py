"""Words and word shingles of whole text columns, as numpy arrays of 64-bit hashes.

Python-level loops over words would dominate every corpus job, so a column of texts is
scanned as one byte buffer.  A word's hash is a polynomial over its bytes, taken from
running sums, so the cost per byte does not depend on how long words are.  All
arithmetic is on unsigned 64-bit integers and gives the same hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes hashed at a time: the arrays of one block stay in the processor's cache.
_BLOCK = 1 << 18
# Texts are handled in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers that depend only on ``seed``."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


_BYTE_VALUES = constants(256, 11)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE, _BLOCK + 1), _powers(_INVERSE, _BLOCK + 1)


def separators(characters: bytes) -> np.ndarray:
    """A lookup table that is true for the bytes that stand between words."""
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = separators(b" \t\n\v\f\r")
# Everything in ASCII but letters and digits; other scripts' bytes belong to words.
PUNCTUATION = separators(bytes(b for b in range(128) if not chr(b).isalnum()))


class Texts(NamedTuple):
    """Texts as one byte buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of several texts; those of text ``i`` are ``first[i]`` up to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """View a string column as bytes; null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def characters(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes, and ``places`` among the bytes as places among them."""
    if not len(data) or data.max() < 128:
        return data, places
    at = np.flatnonzero(data.view(np.int8) >= -64)
    letters = data[at].astype(np.uint32)
    wide = np.flatnonzero(letters >= 0xC0)
    code = letters[wide]
    size = 2 + (code >= 0xE0) + (code >= 0xF0)
    code &= (0x7F >> size).astype(np.uint32)
    for k in range(1, 4):
        more = np.flatnonzero(size > k)
        following = data[np.minimum(at[wide[more]] + k, len(data) - 1)]
        code[more] = code[more] << np.uint32(6) | (following & np.uint8(63))
    letters[wide] = code
    return letters, np.searchsorted(at, places)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of texts of about ``max_bytes`` bytes, one text at least."""
    offsets = texts_of(column).offsets
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(column))
        yield column.slice(at, end - at)
        at = end


def row_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``max_bytes`` bytes, one row at least."""
    at = 0
    for part in text_slices(batch.column(batch.schema.get_field_index(column)), max_bytes):
        yield batch.slice(at, len(part))
        at += len(part)


def find_words(texts: Texts, between: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are no separators; a word never crosses two texts."""
    data, offsets = texts
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


class SpanHashes:
    """Hashes of any spans of a sequence of numbers, from running sums over the sequence."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        within = n <= _BLOCK
        self.inverses = _INVERSES if within else _powers(_INVERSE, n + 1)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * (_POWERS if within else _powers(_BASE, n + 1))[:n], out=self.sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> SpanHashes:
        return cls(_BYTE_VALUES[data])

    @classmethod
    def of_characters(cls, letters: np.ndarray) -> SpanHashes:
        """Code points below 256 count like bytes."""
        if letters.dtype == np.uint8:
            return cls.of_bytes(letters)
        values = _BYTE_VALUES[np.minimum(letters, 255)]
        wide = np.flatnonzero(letters > 255)
        values[wide] = mix(letters[wide].astype(np.uint64) * np.uint64(_BASE)) | np.uint64(1)
        return cls(values)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start])


def span_blocks(start: np.ndarray, end: np.ndarray) -> Iterator[slice]:
    """Cut ordered spans into runs that cover about a cache-sized stretch of bytes, one span at least."""
    at = 0
    while at < len(start):
        to = max(int(np.searchsorted(end, start[at] + _BLOCK, side="right")), at + 1)
        yield slice(at, to)
        at = to


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the byte spans ``data[start:end]``, which are in order and do not overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    for some in span_blocks(start, end):
        low = int(start[some.start])
        hashes = SpanHashes.of_bytes(data[low : int(end[some.stop - 1])])
        out[some] = hashes.of(start[some] - low, end[some] - low)
    return out


def shingles(hashes: np.ndarray, first: np.ndarray, n: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, in order, and where each text's runs begin."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    begin = np.concatenate(([0], np.cumsum(counts)))
    total = len(hashes) - n + 1
    if total <= 0 or not begin[-1]:
        return np.empty(0, np.uint64), np.zeros(len(first), np.int64)
    runs = np.zeros(total, dtype=np.uint64)
    for j, factor in enumerate(constants(n, seed)):
        runs += hashes[j : total + j] * factor
    within = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], counts)
    return mix(runs[within]), begin
