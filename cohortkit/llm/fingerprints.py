"""Fingerprints of texts by prefix polynomial hashes.

A text is a polynomial whose coefficients are its characters. With the value of
every prefix at hand, modulo a prime, the hash of any span is one subtraction
and one multiplication, wherever the span stands. That answers whether two
spans are equal, finds by binary search how far two texts agree from two places
on, and makes it cheap to hash the span at every character of a text.

A fingerprint has the hash of the whole text and, for each of a fixed number of
bins, a byte of the smallest span hash that fell into it. The share of bins in
which two texts agree estimates how many spans they have in common. It also has
a byte of the hashes of ever longer prefixes and suffixes, which tell how much
of two texts one edit in the middle leaves alone, even if they repeat
themselves a lot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortkit.llm.tables import other_columns, packed, unpacked
from cohortkit.llm.words import Texts, mixed, slices, texts

#: Hashes are values modulo this prime, 2^31 - 1, at two points.
PRIME = (1 << 31) - 1
POINTS = (1_032_567_149, 1_779_033_703)
#: Characters of the spans that a fingerprint is made of; a shorter text is one span.
WIDTH = 8
#: Bins of a fingerprint. The estimate of the common share has a standard error of at most 0.05.
BINS = 128
#: Lengths of the prefixes and suffixes in a fingerprint: each an eighth longer than the one before, up to 8 million.
RUNGS = np.unique((1.125 ** np.arange(136)).astype(np.int64))
#: Bytes of text that are hashed at once; arrays of that size stay in a processor's cache.
HASHED_BYTES = 1 << 17

_NONE = np.uint64((1 << 64) - 1)
_SHIFT = np.uint64(31)
_PRIME = np.uint64(PRIME)


def folded(values: np.ndarray) -> np.ndarray:
    """Smaller values, equal modulo the prime: below 2^33 for any, and below 2^31 + 2 for those below 2^33."""
    low = values & _PRIME
    low += values >> _SHIFT
    return low


def reduced(values: np.ndarray) -> np.ndarray:
    """Values modulo the prime."""
    values = folded(folded(values))
    return np.where(values >= _PRIME, values - _PRIME, values)


class Powers:
    """The powers of one number modulo the prime, as many as were asked for so far."""

    def __init__(self, base: int) -> None:
        self.known, self.base = np.ones(1, np.uint64), base

    def upto(self, n: int) -> np.ndarray:
        """The powers 0 to ``n`` - 1."""
        while len(self.known) < n:
            self.known = np.concatenate([self.known, reduced(self.known * np.uint64(pow(self.base, len(self.known), PRIME)))])
        return self.known[:n]


POWERS = [(Powers(point), Powers(pow(point, -1, PRIME))) for point in POINTS]


class Prefixes:
    """The hashes of all prefixes of a sequence of characters."""

    def __init__(self, characters: np.ndarray, point: int = 0) -> None:
        up, down = POWERS[point]
        values = folded((characters + np.uint64(1)) * up.upto(len(characters)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), reduced(np.cumsum(values))])
        self.down = down.upto(len(self.sums))

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each span; equal spans have equal ones, also in other sequences."""
        return reduced(folded(self.sums[end] + _PRIME - self.sums[start]) * self.down[start])

    def spans(self, width: int) -> np.ndarray:
        """The hash of the span of ``width`` characters from each character on."""
        last = max(0, len(self.sums) - width)
        return reduced(folded(self.sums[width:] + _PRIME - self.sums[:last]) * self.down[:last])


def common_extension(a: Prefixes, b: Prefixes, start_a: np.ndarray, start_b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many characters, ``most`` at most, are the same from each pair of places on."""
    low, high = np.zeros_like(most), most.copy()
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        same = a.span(start_a, start_a + middle) == b.span(start_b, start_b + middle)
        low = np.where(open_ & same, middle, low)
        high = np.where(open_ & ~same, middle - 1, high)
    return low


def characters(found: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The code points of several texts, and where each text starts, and the end."""
    begins = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
    return np.frombuffer(found.data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64), begins[found.offsets]


def fingerprints(found: Texts) -> np.ndarray:
    """The fingerprint of each text, one row of bytes."""
    points, first = characters(found)
    prefixes = [Prefixes(points, k) for k in range(len(POINTS))]
    begins, ends = first[:-1], first[1:]
    whole = np.stack([prefix.span(begins, ends) for prefix in prefixes], axis=1).astype(">u4").view(np.uint8)

    values = mixed(prefixes[0].spans(WIDTH))
    bins = (values & np.uint64(BINS - 1)).astype(np.int64)
    smallest = np.full((len(begins), BINS), _NONE)
    for row, a, b in zip(smallest, begins.tolist(), ends.tolist(), strict=True):
        if b - a >= WIDTH:
            np.minimum.at(row, bins[a : b - WIDTH + 1], values[a : b - WIDTH + 1])
        elif b > a:
            value = mixed(prefixes[0].span(np.array([a]), np.array([b])))
            row[value & np.uint64(BINS - 1)] = value
    shares = some_byte(smallest, smallest != _NONE)

    edges = [begins[:, None], ends[:, None]]
    fits = edges[0] + RUNGS <= edges[1]
    inside = np.where(fits, RUNGS, 0)
    ladders = [some_byte(prefixes[0].span(a, b), fits) for a, b in ((edges[0], edges[0] + inside), (edges[1] - inside, edges[1]))]
    return np.concatenate([whole, shares, *ladders], axis=1)


def some_byte(hashes: np.ndarray, held: np.ndarray) -> np.ndarray:
    """A byte from 1 to 255 of each hash, and 0 where none is held."""
    return np.where(held, 1 + mixed(hashes) % np.uint64(255), 0).astype(np.uint8)


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of text, from 0 to 1, that the texts of two fingerprints seem to have in common, row by row."""
    same = (a == b) & (a > 0)
    cuts = np.cumsum([8, BINS, len(RUNGS)])
    _, shares, prefix, suffix = np.split(same, cuts, axis=1)
    held = ((a > 0) | (b > 0))[:, 8 : 8 + BINS].sum(axis=1)
    # One in 255 bytes is the same by chance. Two sets with a share s of their union in common have 2s / (1 + s) of their sizes.
    union = np.clip((shares.sum(axis=1) / np.maximum(held, 1) - 1 / 255) * 255 / 254, 0, 1)
    common = 2 * union / (1 + union)
    steps = np.concatenate([[0], RUNGS])
    kept = sum(steps[np.logical_and.accumulate(ladder, axis=1).sum(axis=1)] for ladder in (prefix, suffix))
    longest = np.maximum(*(steps[(x[:, cuts[1] : cuts[2]] > 0).sum(axis=1)] for x in (a, b)))
    # Texts are up to an eighth longer than their last rung.
    common = np.maximum(common, np.minimum(kept / np.maximum(longest * 1.125, 1), 1))
    return np.where((a == b).all(axis=1), 1.0, np.minimum(common, 0.999))


def add_fingerprints(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """``df`` with a fingerprint of each text column in ``names``, in the column that it maps to.

    A fingerprint is a string of hexadecimal digits. Equal texts have equal
    ones; a null text counts as empty. Rows are independent of each other, and
    columns of the names asked for are replaced.
    """
    sources = list(names)
    kept = other_columns(df, set(names.values()))
    held = df.select(packed(df, kept).alias("rest"), *(F.col(f"`{name}`").alias(f"text{i}") for i, name in enumerate(sources)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("rest")]
            for i in range(len(sources)):
                found: list[str] = []
                for _, data in slices([batch], f"text{i}", HASHED_BYTES):
                    found += [row.tobytes().hex() for row in fingerprints(data)]
                columns.append(pa.array(found, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["rest", *(f"found{i}" for i in range(len(sources)))])

    schema = StructType([held.schema["rest"], *(StructField(f"found{i}", StringType()) for i in range(len(sources)))])
    new = [F.col(f"found{i}").alias(name) for i, name in enumerate(names.values())]
    return held.mapInArrow(scan, schema).select(*unpacked(kept), *new)


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike the texts of two fingerprints are: 1 if equal, else about the share of text that both have, below 1."""

    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        rows = [np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(len(x), -1) for x in (a, b)]
        return pd.Series(alike(*rows))

    return F.pandas_udf(compare, "double")(a, b)
