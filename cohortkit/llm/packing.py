"""Packing of tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length decides how to pack, so the plan is
made from a table with at most one row per length, whatever the size of the
corpus. It follows the linear grouping scheme: large lengths are rounded up
within groups of equal cardinality, the few sizes left are combined into
configurations, actual pieces take the places of the rounded ones, and small
pieces then go where they fit best. Spark numbers the pieces of each length and
looks up every piece's place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortkit.llm.tables import saved
from cohortkit.llm.tokens import Encoder
from cohortkit.llm.words import slices

#: Sizes that large pieces are rounded up to.
GROUPS = 1024
#: Pieces up to this share of a sequence are small: they fill what the large ones leave.
SMALL = 1 / 16

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, turn long"


class Run(NamedTuple):
    """``count`` pieces of one length, from number ``first`` of that length on, each at ``offset`` of its own
    sequence, from ``sequence`` on."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all of full length but the first, which holds the remainder."""
    full, rest = divmod(total, capacity)
    return [rest] * (rest > 0) + [capacity] * full


def tokenised_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Each document's tokens, cut where they exceed a sequence.

    ``task`` and ``turn`` number the pieces of one length within a task; they
    are stable only in a saved copy of the table. ``ids``, little-endian
    unsigned 32-bit integers, comes along with ``keep_ids``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = Encoder(tokenizer), TaskContext.get().partitionId()
        turns = np.zeros(capacity + 1, np.int64)
        for rows, found in slices(batches):
            ids, first = encoder.encode(found)
            out: list[tuple] = []
            for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                start = 0
                for piece, length in enumerate(cut_lengths(len(own), capacity)):
                    held = own[start : start + length].tobytes()
                    out.append((doc_id, piece, start, length, zlib.crc32(held), task, int(turns[length]), held)[: 7 + keep_ids])
                    turns[length] += 1
                    start += length
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "turn", "ids"][: 7 + keep_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(encode, PIECES + ", ids binary" * keep_ids)


class Group:
    """Pieces that count as one size, the longest first."""

    def __init__(self) -> None:
        self.runs: list[list[int]] = []  # length, first number, count

    def take(self, count: int) -> tuple[int, int]:
        """Length and first number of the next ``count`` pieces, which must be of one length."""
        run = self.runs[-1]
        length, first = run[0], run[1]
        run[1] += count
        run[2] -= count
        if not run[2]:
            self.runs.pop()
        return length, first


def grouped(counts: dict[int, int], groups: int) -> tuple[list[int], list[int], list[Group]]:
    """Sizes in ascending order, how many pieces each has, and the pieces themselves.

    With more groups than different lengths every length is a group of its
    own and nothing is rounded.
    """
    cardinality = -(-sum(counts.values()) // groups) if len(counts) > groups else 0
    sizes, numbers, members = [], [], []
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            if not sizes or numbers[-1] >= cardinality:
                sizes.append(length)
                numbers.append(0)
                members.append(Group())
            count = min(left, cardinality - numbers[-1]) if cardinality else left
            members[-1].runs.insert(0, [length, first, count])
            numbers[-1] += count
            first, left = first + count, left - count
    return sizes[::-1], numbers[::-1], members[::-1]


def fullest(sizes: np.ndarray, numbers: np.ndarray, room: int) -> list[int]:
    """Indexes of up to three available sizes that leave the least of ``room``; of equals, the fewest."""
    left = np.flatnonzero((numbers > 0) & (sizes <= room))
    if not len(left):
        return []
    held, twice = sizes[left], numbers[left] > 1

    def below(rooms: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The largest available size within each room and not beyond index ``most``; -1 if none."""
        return np.minimum(np.searchsorted(held, rooms, "right") - 1, most)

    best, filled = [len(held) - 1], held[-1]
    if filled == room:
        return [int(left[i]) for i in best]
    one = np.arange(len(held))
    two = below(room - held, np.where(twice, one, one - 1))
    sums = held + np.where(two >= 0, held[two], 0)
    at = int(np.argmax(sums))
    if sums[at] > filled and two[at] >= 0:
        best, filled = [at, int(two[at])], sums[at]
    if filled < room:
        a, b = np.tril_indices(len(held), -1)
        rest = room - held[a] - held[b]
        a, b, rest = a[rest > 0], b[rest > 0], rest[rest > 0]
        three = below(rest, b - 1)
        sums = np.where(three >= 0, held[a] + held[b] + held[three], 0)
        if len(sums) and sums.max() > filled:
            at = int(np.argmax(sums))
            best = [int(a[at]), int(b[at]), int(three[at])]
    return [int(left[i]) for i in best]


def filling(sizes: np.ndarray, numbers: np.ndarray, room: int) -> list[int]:
    """Indexes of available sizes that fill ``room`` until none fits in what is left of it.

    The largest go first as long as any three fit; then ``fullest`` closes the gap.
    """
    numbers, chosen = numbers.copy(), []
    while len(left := np.flatnonzero((numbers > 0) & (sizes <= room))):
        last = left[-3:]
        largest = np.repeat(sizes[last], np.minimum(numbers[last], 3))[-3:]
        found = [int(left[-1])] if largest.sum() < room else fullest(sizes, numbers, room)
        for i in found:
            numbers[i] -= 1
            room -= int(sizes[i])
        chosen += found
    return chosen


def packing_plan(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length, in as few sequences as the scheme finds."""
    limit = int(capacity * SMALL)
    sizes, numbers, members = grouped({n: c for n, c in counts.items() if n > limit}, groups)
    size, number = np.array(sizes, np.int64), np.array(numbers, np.int64)
    plan: list[Run] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: first sequence and how many
    sequence = 0
    for top in range(len(sizes) - 1, -1, -1):
        while number[top]:
            number[top] -= 1
            chosen = [top, *filling(size, number, capacity - sizes[top])]
            number[top] += 1
            uses = min(int(number[i]) // chosen.count(i) for i in chosen)
            for i in chosen:
                number[i] -= uses
            while uses:
                same = min(max(1, members[i].runs[-1][2] // chosen.count(i)) for i in chosen)
                same, offset = min(same, uses), 0
                for i in chosen:
                    length, first = members[i].take(same)
                    plan.append(Run(length, first, same, sequence, offset))
                    offset += length
                gaps.setdefault(capacity - offset, []).append((sequence, same))
                sequence, uses = sequence + same, uses - same
    for length in sorted((n for n in counts if n <= limit), reverse=True):
        first, left = 0, counts[length]
        while left:
            room = min((r for r in gaps if r >= length), default=None)
            if room is None:
                fresh = -(-left // (capacity // length))
                gaps[capacity] = [(sequence, fresh)]
                sequence += fresh
                continue
            start, free = gaps[room].pop()
            if not gaps[room]:
                del gaps[room]
            count = min(free, left)
            if count < free:
                gaps.setdefault(room, []).append((start + count, free - count))
            plan.append(Run(length, first, count, start, capacity - room))
            gaps.setdefault(room - length, []).append((start, count))
            first, left = first + count, left - count
    return plan


def pack(pieces: DataFrame, capacity: int, groups: int = GROUPS) -> DataFrame:
    """``pieces`` (saved, from ``tokenised_pieces``) with ``sequence_id`` and ``offset`` instead of ``task`` and ``turn``."""
    spark = pieces.sparkSession
    by_task = pieces.groupBy("task", "length").count()
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    # Runs follow from at most ``capacity`` different lengths, not from the number of documents.
    plan = spark.createDataFrame(
        packing_plan(counts, capacity, groups), "length long, first long, count long, sequence long, offset long"
    )
    numbered = pieces.join(before, ["task", "length"]).withColumn("number", F.col("before") + F.col("turn"))
    placed = numbered.join(F.broadcast(plan), "length").where("number >= first and number < first + count")
    names = [name for name in pieces.columns if name not in ("task", "turn")]
    return placed.select(*names, (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")


def packed_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, groups: int = GROUPS, keep_ids: bool = False
) -> DataFrame:
    """Pack every document's tokens, followed by ``end_id``, into sequences of up to ``capacity`` tokens.

    A document longer than a sequence is cut into full pieces and, in front,
    one with the remainder. One row per piece: ``doc_id``, ``piece``,
    ``start`` (its document's tokens before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, its place there; with ``keep_ids`` also
    ``ids``. A null or empty text is ``end_id`` alone. Repeated rows and rows
    without a doc_id are packed like others. Other columns are ignored; an
    empty table gives no rows. ``tokenizer`` is the path of a tokenizer file
    that every executor can open.
    """
    return pack(saved(tokenised_pieces(docs, tokenizer, end_id, capacity, keep_ids), "pieces"), capacity, groups)
