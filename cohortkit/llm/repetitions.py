"""Periodic runs: stretches of a text in which the same few words repeat over and over.

A suffix automaton of the words has a state for each set of sequences that end
at the same places; its suffix links form a tree, and the sequences that end at
a word are the path from that word's state to the root. Each word in turn
recolours its path with its own position. Before that, every stretch of the
path with one colour tells where its sequences ended last. If that is no
farther away than they are long, the words in between occur twice in a row, and
the sequence reaches back to where the repetition began.

The tree is kept as a link-cut tree: its paths of one colour are splay trees,
so that recolouring a path takes a logarithmic number of steps on average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.llm.tables import other_columns, packed, unpacked
from cohortkit.llm.words import SPACE_BYTES, ngrams, slices, words

#: Words of which a sequence has to occur twice before a part of a text is looked at.
SEED = 8


class SuffixTree:
    """The states of a suffix automaton under their suffix links, with the path of every prefix ready to be recoloured."""

    def __init__(self, sequence: list[int]) -> None:
        length, link, follow = [0], [-1], [{}]
        self.ends = []  #: the state of each prefix
        last = 0
        for word in sequence:
            state = len(length)
            length.append(length[last] + 1)
            link.append(0)
            follow.append({})
            at, last = last, state
            while at != -1 and word not in follow[at]:
                follow[at][word] = state
                at = link[at]
            if at != -1:
                target = follow[at][word]
                if length[at] + 1 < length[target]:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[target])
                    follow.append(follow[target].copy())
                    link[target] = copy
                    while at != -1 and follow[at].get(word) == target:
                        follow[at][word] = copy
                        at = link[at]
                    target = copy
                link[state] = target
            self.ends.append(state)
        # A splay tree holds one path by depth. Its root's parent is the state above the path; 0 stands for none.
        n = len(length) + 1
        self.length = [0, *length]
        self.parent = [0, *(x + 1 for x in link)]
        self.left, self.right = [0] * n, [0] * n
        self.colour, self.fresh = [-1] * n, [False] * n

    def push(self, x: int) -> None:
        """Pass a new colour on from a subtree's root to its children."""
        if self.fresh[x]:
            for child in (self.left[x], self.right[x]):
                if child:
                    self.colour[child], self.fresh[child] = self.colour[x], True
            self.fresh[x] = False

    def rotate(self, x: int) -> None:
        parent, left, right = self.parent, self.left, self.right
        y = parent[x]
        z = parent[y]
        if left[z] == y:
            left[z] = x
        elif right[z] == y:
            right[z] = x
        if left[y] == x:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner:
            parent[inner] = y
        parent[y], parent[x] = x, z

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        parent, left, right = self.parent, self.left, self.right
        above, y = [x], x
        while (z := parent[y]) and (left[z] == y or right[z] == y):
            above.append(z)
            y = z
        for y in reversed(above):
            self.push(y)
        while (y := parent[x]) and (left[y] == x or right[y] == x):
            if (z := parent[y]) and (left[z] == y or right[z] == y):
                self.rotate(y if (left[z] == y) == (left[y] == x) else x)
            self.rotate(x)

    def recolour(self, end: int) -> Iterator[tuple[int, int]]:
        """Give the path of the prefix that ends at word ``end`` this colour; yield (length, colour) of its parts before."""
        x, below = self.ends[end] + 1, 0
        while x:
            self.splay(x)
            if self.colour[x] >= 0:
                yield self.length[x], self.colour[x]
            self.right[x] = below
            below, x = x, self.parent[x]
        self.colour[below], self.fresh[below] = end, True


def runs(sequence: list[int], least: int, times: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run of ``least`` words and ``times`` periods or more."""
    tree, found = SuffixTree(sequence), []
    for end in range(len(sequence)):
        for length, before in tree.recolour(end):
            period = end - before
            # Words a period apart are equal in the last ``length`` words; the run ends here if the next one differs.
            if length >= (times - 1) * period and length + period >= least:
                if end + 1 == len(sequence) or sequence[end + 1] != sequence[end + 1 - period]:
                    found.append((end + 1 - length - period, length + period, period))
    return found


def repeated_parts(hashes: np.ndarray, first: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(document, start, end) of the stretches of words that can hold a run; most texts have none.

    Every word of a run lies in a sequence of ``SEED`` words that occurs again
    in the run, and so in the same stretch of such words.
    """
    if len(hashes) < least:
        return
    grams = ngrams(hashes, SEED)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = doc[: len(grams)] == doc[SEED - 1 :]
    keys = (grams ^ (doc[: len(grams)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))[whole]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    starts = np.flatnonzero(whole)[again]
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + SEED, -1)
    inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    # A stretch also ends where the next document begins.
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    for start, end in edges.reshape(-1, 2).tolist():
        cuts = first[(first > start) & (first < end)].tolist() if doc[start] != doc[end - 1] else []
        for a, b in zip([start, *cuts], [*cuts, end], strict=True):
            if b - a >= least:
                yield int(doc[a]), a, b


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """Texts with one period left of every periodic run.

    Words are what white space separates. A run is a stretch of at least
    ``least`` words in which words a period apart are the same, at least
    ``times`` periods long, and that no neighbouring word prolongs; its period
    is the smallest one. Of each row, ``text`` becomes the words that no run
    drops, joined by one space: a run drops its words after the first period.
    ``runs`` lists start (a word's number from 0), length and period of every
    run, by start and period. A null or empty text has no runs and becomes
    empty. Rows are independent of each other, so ids may be null or repeat;
    other columns are kept, except for one named ``runs``.
    """
    if least < 2 * SEED or times < 3:
        raise ValueError(f"runs of under {2 * SEED} words or under three periods aren't searched for")
    kept = other_columns(docs, {"text", "runs"})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for rows, data in slices(batches):
            found = words(data, SPACE_BYTES, lower=False)
            own: list[list[tuple[int, int, int]]] = [[] for _ in range(rows.num_rows)]
            keep = np.ones(len(found.hashes), bool)
            for doc, a, b in repeated_parts(found.hashes, found.first, least):
                for start, length, period in runs(found.hashes[a:b].tolist(), least, times):
                    keep[a + start + period : a + start + length] = False
                    own[doc].append((a + start - int(found.first[doc]), length, period))
            own = [[dict(zip(("start", "length", "period"), x, strict=True)) for x in sorted(x, key=lambda x: (x[0], x[2]))] for x in own]
            raw, spans = data.data.tobytes(), list(zip(found.starts.tolist(), found.ends.tolist(), strict=True))
            texts = []
            for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
                texts.append(b" ".join(raw[spans[i][0] : spans[i][1]] for i in (a + np.flatnonzero(keep[a:b])).tolist()))
            text = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("rest"), text, pa.array(own, kind)], ["rest", "text", "runs"])

    held = docs.select(packed(docs, kept).alias("rest"), "text")
    new = StructType.fromDDL("text string, runs array<struct<start:bigint,length:bigint,period:bigint>>")
    found = held.mapInArrow(scan, StructType([held.schema["rest"], *new]))
    columns = dict(zip(kept, unpacked(kept), strict=True)) | {"text": F.col("text")}
    return found.select(*(columns[name] for name in docs.columns if name in columns), "runs")
