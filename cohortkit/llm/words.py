"""Words of whole Arrow text columns as NumPy arrays: positions and 64-bit hashes.

Text is handled as UTF-8 bytes, all documents of a slice at once, so the cost
is a few array passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is a slice of its own.
SLICE_BYTES = 1 << 20

#: Spark SQL pattern of the separators of plain words, and the same as a table over bytes.
SPACES = r"[\x20\x09-\x0D]+"
SPACE_BYTES = np.zeros(256, bool)
SPACE_BYTES[[0x20, *range(0x09, 0x0E)]] = True

#: Separators of alphanumeric words: ASCII that is no digit and no letter.
SYMBOL_BYTES = np.zeros(256, bool)
SYMBOL_BYTES[:0x80] = True
for _first, _last in (b"09", b"az", b"AZ"):
    SYMBOL_BYTES[_first : _last + 1] = False

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_TAILS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; no two values meet."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


class Texts(NamedTuple):
    """The bytes of several documents, one after another."""

    data: np.ndarray  #: uint8
    offsets: np.ndarray  #: where each document starts, and the end


class Words(NamedTuple):
    """The words of several documents, one after another."""

    hashes: np.ndarray  #: uint64 per word
    starts: np.ndarray  #: first byte of each word in the slice's data
    ends: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each document's first word, and the number of words


def texts(column: pa.Array) -> Texts:
    """The bytes of a string or binary column; null is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(whole[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Runs of rows with about ``size`` bytes of text each, and at least one row."""
    for batch in batches:
        found = texts(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = np.searchsorted(found.offsets, found.offsets[row] + size, "right") - 1
            end = min(max(int(end), row + 1), batch.num_rows)
            offsets = found.offsets[row : end + 1]
            yield batch.slice(row, end - row), Texts(found.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, eight bytes at a time."""
    held = np.zeros(len(data) + 8, np.uint8)
    held[: len(data)] = data
    eights = np.ndarray(len(data) + 1, "<u8", held, strides=(1,))
    left = ends - starts
    hashes = left.astype(np.uint64) * _ODD
    at, rows = starts, None
    while len(at):
        part = eights[at] & _TAILS[np.minimum(left, 8)]
        if rows is None:
            hashes = mixed(hashes ^ part)
            rows = np.flatnonzero(left > 8)
        else:
            hashes[rows] = mixed((hashes[rows] + _ODD) ^ part)
            rows = rows[left > 8]
        more = left > 8
        at, left = at[more] + 8, left[more] - 8
    return hashes


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; no run passes a document's end."""
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def words(found: Texts, separators: np.ndarray, lower: bool) -> Words:
    """Runs of bytes that are no separators, hashed after lower-casing A-Z if ``lower``."""
    data = LOWER[found.data] if lower else found.data
    starts, ends = spans(~separators[data], found.offsets)
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, found.offsets))


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each position on, across documents; as many as fit."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _ODD + hashes[k : k + n]
        out ^= out >> _HALF
    return mixed(out)


def owners(first: np.ndarray) -> np.ndarray:
    """The number of the document that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
