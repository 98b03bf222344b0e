"""Passages of test sets in training documents, found with an FM-index per shard.

Each task indexes the documents that it reads, a shard of some megabytes at a
time: the Burrows-Wheeler transform of their words in a wavelet matrix, and a
sample of the suffix positions. All phrases of the test set are searched in it
at once, backwards, and their places are the spans to remove. Only words that
follow each other somewhere in the test set are indexed, since no phrase can
hold anything else.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.tables import other_columns, saved
from cohortkit.llm.words import SYMBOL_BYTES, Words, mixed, slices, texts, words

#: Words in a phrase; a shorter test item is one phrase.
PHRASE = 10
#: Words of test items that go to the executors at once; a larger test set takes several passes.
BLOCK_WORDS = 1_000_000
#: One in so many suffix positions is kept.
SAMPLED = 8


class Phrases(NamedTuple):
    """Distinct phrases of test items, as numbers of words."""

    vocabulary: np.ndarray  #: sorted word hashes; the word at i has number i + 1
    pairs: np.ndarray  #: sorted hashes of words that follow each other
    rows: np.ndarray  #: a phrase per row, filled with 0 at the end
    sizes: np.ndarray  #: words in each phrase
    items: list[list[str]]  #: the test items that hold each phrase


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two words in order."""
    return mixed(mixed(left + np.uint64(1)) + right)


def phrases_of(items: list[tuple[str, str]], size: int) -> Phrases:
    """All runs of ``size`` words of (item_id, text) pairs."""
    found = words(texts(pa.array([text for _, text in items], pa.string())), SYMBOL_BYTES, lower=True)
    vocabulary = np.unique(found.hashes)
    numbers = np.searchsorted(vocabulary, found.hashes) + 1
    owners: dict[tuple[int, ...], set[str]] = {}
    pairs = [np.zeros(0, np.uint64)]
    for (item, _), a, b in zip(items, found.first[:-1], found.first[1:], strict=True):
        own = tuple(numbers[a:b].tolist())
        pairs.append(joined(found.hashes[a : b - 1], found.hashes[a + 1 : b]) if b > a else pairs[0])
        for start in range(max(1, len(own) - size + 1) if own else 0):
            owners.setdefault(own[start : start + size], set()).add(str(item))
    rows = np.zeros((len(owners), size), np.int64)
    for i, phrase in enumerate(owners):
        rows[i, : len(phrase)] = phrase
    return Phrases(vocabulary, np.unique(np.concatenate(pairs)), rows, (rows > 0).sum(axis=1), [sorted(x) for x in owners.values()])


def phrase_blocks(benchmark: DataFrame, size: int) -> Iterator[Phrases]:
    """The phrases of a test set (item_id, text), in blocks of at most ``BLOCK_WORDS`` words, or one longer item."""
    block: list[tuple[str, str]] = []
    held = 0
    for row in benchmark.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        count = len(row.text) // 2 + 1  # no text has more words than that
        if block and held + count > BLOCK_WORDS:
            yield phrases_of(block, size)
            block, held = [], 0
        block.append((row.item_id, row.text))
        held += count
    yield phrases_of(block, size)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in their order, by prefix doubling."""
    n, step = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        step *= 2
        if new[-1] == n - 1 or step >= n:
            return order


class WaveletMatrix:
    """Counts any symbol before any place of a sequence in as many steps as symbols have bits."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        start, end = np.zeros_like(places), places
        for bit, ones, zeros in self.levels:
            high = (symbols >> bit & 1).astype(bool)
            start = np.where(high, zeros + ones[start], start - ones[start])
            end = np.where(high, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Full-text index over stretches of word numbers, each ended by a 0."""

    def __init__(self, numbers: np.ndarray, most: int):
        ends = numbers == 0
        # Each end is a symbol of its own, so suffixes differ within their stretch.
        order = suffix_array(np.where(ends, np.cumsum(ends), numbers + int(ends.sum())))
        self.before = numbers[order - 1]
        self.wavelet = WaveletMatrix(self.before, int(most).bit_length())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=most + 1))])
        starts = np.roll(ends, 1)
        self.kept = (order % SAMPLED == 0) | starts[order]
        self.row = np.cumsum(self.kept) - 1
        self.sample = order[self.kept]

    def find(self, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Low and high ends of the suffixes that begin with each phrase, read from its last word to its first."""
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.before))
        for back in range(1, rows.shape[1] + 1):
            live = np.flatnonzero((sizes >= back) & (low < high))
            symbol = rows[live, sizes[live] - back]
            low[live] = self.smaller[symbol] + self.wavelet.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.wavelet.rank(symbol, high[live])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step back through the text to one whose position is kept."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        while len(live := np.flatnonzero(~self.kept[at])):
            symbol = self.before[at[live]]
            at[live] = self.smaller[symbol] + self.wavelet.rank(symbol, at[live])
            steps[live] += 1
        return self.sample[self.row[at]] + steps


def members(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in a sorted table, and whether they are there."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def occurrences(found: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase number of every occurrence in a shard."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(phrases.rows) or not len(found.hashes):
        return nothing
    linked = np.zeros(len(found.hashes), bool)  # with the word behind
    if len(phrases.pairs):
        linked[:-1] = members(phrases.pairs, joined(found.hashes[:-1], found.hashes[1:]))[1]
    linked[found.first[1:][found.first[1:] > 0] - 1] = False
    kept = linked | np.roll(linked, 1)
    if phrases.sizes.min() == 1:
        alone = phrases.vocabulary[phrases.rows[phrases.sizes == 1, 0] - 1]
        kept |= members(np.sort(alone), found.hashes)[1]
    places = np.flatnonzero(kept)
    stretch = np.cumsum(np.concatenate([[True], ~linked[places[:-1]]])) if len(places) else places
    lengths = np.bincount(stretch)
    places, stretch = (x[lengths[stretch] >= phrases.sizes.min()] for x in (places, stretch))
    if not len(places):
        return nothing
    # A 0 behind every stretch; ``where`` leads from the index back to the words.
    last = np.append(stretch[1:] != stretch[:-1], True)
    spot = np.arange(len(places)) + np.cumsum(last) - last
    at, known = members(phrases.vocabulary, found.hashes[places])
    numbers = np.zeros(len(places) + int(last.sum()), np.int64)
    where = np.zeros(len(numbers), np.int64)
    numbers[spot], where[spot] = np.where(known, at + 1, 0), places
    index = FMIndex(numbers, len(phrases.vocabulary))
    low, high = index.find(phrases.rows, phrases.sizes)
    count = np.maximum(high - low, 0)
    before = np.cumsum(count) - count
    suffixes = np.repeat(low - before, count) + np.arange(int(count.sum()))
    return where[index.locate(suffixes)], np.repeat(np.arange(len(count)), count)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as spans that are sorted and don't touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without(text: str | None, spans: list[dict[str, int]]) -> str | None:
    """The text freed of spans; one without spans stays as it is."""
    if not spans:
        return text
    data, kept = text.encode(), [0, *(s["end"] for s in spans)]
    return b"".join(data[a:b] for a, b in zip(kept, [*(s["start"] for s in spans), len(data)], strict=True)).decode()


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def search(rows: DataFrame, phrases: Phrases, last: bool, cut: bool = False) -> DataFrame:
    """Add a block's spans (in bytes of the text) and items to those that ``rows`` has.

    The last pass counts words and, with ``cut``, frees the texts of their spans.
    """
    shared = rows.sparkSession.sparkContext.broadcast(phrases)
    extra = "n_words long, n_hit long" if last else ""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + (", " + extra if extra else "")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for part, data in slices(batches):
            found = words(data, SYMBOL_BYTES, lower=True)
            start, phrase = occurrences(found, wanted)
            doc = np.searchsorted(found.first, start, "right") - 1
            spans, items = part.column("spans").to_pylist(), part.column("items").to_pylist()
            order = np.argsort(doc, kind="stable")
            edges = np.searchsorted(doc[order], np.arange(part.num_rows + 1))
            for d in np.unique(doc):
                own = order[edges[d] : edges[d + 1]]
                opens = found.starts[start[own]] - data.offsets[d]
                closes = found.ends[start[own] + wanted.sizes[phrase[own]] - 1] - data.offsets[d]
                here = [(s["start"], s["end"]) for s in spans[d]] + list(zip(opens.tolist(), closes.tolist(), strict=True))
                spans[d] = [{"start": a, "end": b} for a, b in merged(here)]
                items[d] = sorted({*items[d], *(item for p in np.unique(phrase[own]) for item in wanted.items[p])})
            columns = dict(zip(part.schema.names, part.columns, strict=True))
            columns |= {"spans": pa.array(spans, SPANS), "items": pa.array(items, pa.list_(pa.string()))}
            if last:
                hits = []
                for d, own in enumerate(spans):
                    at = found.starts[found.first[d] : found.first[d + 1]] - data.offsets[d] if own else None
                    hits.append(sum(int(np.diff(np.searchsorted(at, (s["start"], s["end"])))[0]) for s in own))
                columns |= {"n_words": pa.array(np.diff(found.first)), "n_hit": pa.array(hits, pa.int64())}
            if cut:
                pairs = zip(part.column("text").to_pylist(), spans, strict=True)
                columns["text"] = pa.array([without(text, own) for text, own in pairs], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows.mapInArrow(scan, schema)


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, size: int = PHRASE, cut: bool = False) -> DataFrame:
    """Where documents repeat ``size`` consecutive words of a test item, or a shorter item as a whole.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    in lower case. One row per input row with all its columns, and ``spans``
    (first byte of the UTF-8 text and the byte after, sorted, apart),
    ``items`` (ids of the test items found, sorted as strings), ``n_words``
    and ``n_hit`` (words within the spans); input columns with these names are
    replaced. A null text has no words. Test items without id or text are
    ignored, and repeated ones count once. Without test items nothing is found.
    With ``cut``, ``text`` comes back without its spans.
    """
    names = other_columns(docs, {"spans", "items", "n_words", "n_hit"})
    rows = docs.select(
        *(F.col(f"`{name}`") for name in names),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    blocks = phrase_blocks(benchmark, size)
    block = next(blocks)
    for following in blocks:
        # Written, so that a task never holds the phrases of two blocks.
        rows = saved(search(rows, block, last=False), "passages")
        block = following
    return search(rows, block, last=True, cut=cut)
