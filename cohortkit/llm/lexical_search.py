"""Ranked lexical search: the best documents for each query text.

Every range of documents gets a k2-treap of its own: a quadtree over the grid
of terms (rows) and documents (columns). It has cells only where documents
hold terms, one byte for the children of each, and one for the highest impact
below. Rows go from common terms to rare ones, so cells of rare terms are
mostly empty and rule out whole ranges of documents.

A search follows the rows of all terms of an item at once and halves the range
of documents with the highest possible score, until no range can hold a
document better than the best ones found. The documents of the smallest ranges,
where each cell holds one term alone, are scored together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortkit.llm.tables import saved
from cohortkit.llm.words import SYMBOL_BYTES, owners, slices, spans, words

#: Words of the documents that share a treap; a longer document has one of its own.
RANGE_WORDS = 1 << 20
#: Terms of the items that are searched for at once.
BLOCK_TERMS = 1 << 18
#: Ranges of documents that are halved at once.
BATCH = 128
#: Rows from one term to the next. Cells of that many documents or fewer then hold one term alone.
SPREAD = 1 << 3
#: Levels of a treap below such cells.
LOWEST = SPREAD.bit_length() - 1
#: Impacts below a cell are rounded up to a multiple of this, so that they fit in a byte.
STEP = 1 << 12
#: Parts in which an item's results are cut down before they meet.
PARTS = 64

#: The ten best documents of each item of ``benchmark``, stated for DuckDB.
BEST_DOCUMENTS_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
  FROM documents
), places AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY ALL),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM places, corpus GROUP BY term),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), scores AS (
  SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * docs // words))))::BIGINT AS score
  FROM asked JOIN places USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

INDEX = (
    "docs array<long>, lengths array<long>, terms array<long>, rows array<int>, holders array<int>, "
    "height int, children binary, peaks binary, times array<int>"
)

#: For the children of a cell, as bits, and one child: how many come before it, or -1 if it is empty.
BEFORE = np.array([[(bits & ((1 << c) - 1)).bit_count() if bits >> c & 1 else -1 for c in range(4)] for bits in range(16)])
CHILDREN = np.array([bits.bit_count() for bits in range(16)], np.uint8)


class Corpus(NamedTuple):
    """What scores need to know of all documents."""

    documents: int  #: those with a term
    terms: int  #: all terms, with repeats

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """How much the length of each document weakens its terms."""
        return 100 - 90 + 90 * lengths * self.documents // max(1, self.terms)

    def weight(self, holders: int) -> int:
        """The weight of a term that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))


def impacts(times: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight; below one million."""
    return 1_000_000_000 * times // (1000 * times + 8 * norms)


def corpus_of(docs: DataFrame) -> Corpus:
    """Count documents and terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        for _, data in slices(batches):
            starts, _ = spans(~SYMBOL_BYTES[data.data], data.offsets)
            documents += np.count_nonzero(np.diff(np.searchsorted(starts, data.offsets)))
            terms += len(starts)
        yield pa.RecordBatch.from_arrays([pa.array([documents]), pa.array([terms])], ["documents", "terms"])

    row = docs.select("text").mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return Corpus(row[0] or 0, row[1] or 0)


def interleaved(values: np.ndarray) -> np.ndarray:
    """The bits of 32-bit values with a zero before each."""
    values = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | (values << np.uint64(shift))) & np.uint64(mask)
    return values


def treap(corpus: Corpus, ids: np.ndarray, hashes: np.ndarray, doc: np.ndarray) -> dict[str, object]:
    """The index row of a range of documents, from the hash and the document's number of each of their words."""
    # Only distinct terms are sorted; most words repeat.
    found = pa.array(hashes).dictionary_encode()
    terms = found.dictionary.to_numpy()
    order = np.argsort(terms)
    terms, rank = terms[order], np.empty(len(terms), np.int64)
    rank[order] = np.arange(len(terms))
    term = rank[found.indices.to_numpy()]
    places, times = np.unique((term.astype(np.uint64) << np.uint64(32)) | doc.astype(np.uint64), return_counts=True)
    term, column = (places >> np.uint64(32)).astype(np.int64), (places & np.uint64(0xFFFFFFFF)).astype(np.int64)
    holders = np.bincount(term, minlength=len(terms))
    rows = np.empty(len(terms), np.int64)
    rows[np.argsort(-holders, kind="stable")] = np.arange(len(terms)) * SPREAD
    lengths = np.bincount(doc, minlength=len(ids))
    height = max(1, (max(len(terms) * SPREAD, len(ids)) - 1).bit_length())

    cells = interleaved(rows[term]) << np.uint64(1) | interleaved(column)
    order = np.argsort(cells)
    cells, times = cells[order], times[order]
    peaks = (-(-impacts(times, corpus.norms(lengths)[column[order]]) // STEP)).astype(np.uint8)
    levels = []
    for _ in range(height):
        above = cells >> np.uint64(2)
        first = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
        children = np.bitwise_or.reduceat(np.left_shift(np.uint8(1), (cells & np.uint64(3)).astype(np.uint8)), first)
        cells, peaks = above[first], np.maximum.reduceat(peaks, first)
        levels.append((children, peaks))
    children, peaks = (np.concatenate(x).tobytes() for x in zip(*reversed(levels), strict=True))
    return {
        "docs": ids, "lengths": lengths, "terms": terms, "rows": rows.astype(np.int32),
        "holders": holders.astype(np.int32), "height": height, "children": children, "peaks": peaks,
        "times": times.astype(np.int32),
    }


def single(value: object, kind: pa.DataType) -> pa.Array:
    """A column of one value, without a Python object for each element of a list."""
    if not pa.types.is_list(kind):
        return pa.array([value], kind)
    return pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), pa.array(value, kind.value_type))


def build_index(docs: DataFrame, corpus: Corpus) -> DataFrame:
    """One row per range of documents, with its treap; documents without terms are left out."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(name, pa.list_(pa.int64())) for name in ("docs", "lengths", "terms")]
            + [(name, pa.list_(pa.int32())) for name in ("rows", "holders")]
            + [("height", pa.int32()), ("children", pa.binary()), ("peaks", pa.binary()), ("times", pa.list_(pa.int32()))]
        )

        def row() -> pa.RecordBatch:
            found = treap(corpus, *(np.concatenate(x) for x in zip(*held, strict=True)))
            return pa.RecordBatch.from_arrays([single(found[field.name], field.type) for field in schema], schema=schema)

        held, size, number = [], 0, 0
        for rows, data in slices(batches):
            found = words(data, SYMBOL_BYTES, lower=True)
            some = np.flatnonzero(np.diff(found.first))
            doc = np.searchsorted(some, owners(found.first))
            if size and size + len(doc) > RANGE_WORDS:
                yield row()
                held, size, number = [], 0, 0
            if len(doc):
                held.append((rows.column("doc_id").to_numpy()[some], found.hashes.view(np.int64), doc + number))
                size, number = size + len(doc), number + len(some)
        if size:
            yield row()

    return docs.select("doc_id", "text").mapInArrow(build, INDEX)


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item: ``item_id`` and ``term``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data in slices(batches):
            found = words(data, SYMBOL_BYTES, lower=True)
            ids = rows.column("item_id").take(pa.array(owners(found.first)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found.hashes.view(np.int64))], ["item_id", "term"])

    items = items.select("item_id", "text")
    kind = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(scan, f"item_id {kind}, term long").distinct()


def plain(value: pa.Scalar) -> object:
    """A value of an index row, without a copy of lists and bytes."""
    if isinstance(value, pa.ListScalar):
        return value.values.to_numpy()
    return value.as_buffer() if isinstance(value, pa.BinaryScalar) else value.as_py()


class Treap:
    """A treap that is searched."""

    def __init__(self, row: dict[str, object], corpus: Corpus) -> None:
        self.docs, self.terms, self.rows, self.times = (np.asarray(row[x]) for x in ("docs", "terms", "rows", "times"))
        self.norms = corpus.norms(np.asarray(row["lengths"]))
        self.height = row["height"]
        self.children = np.frombuffer(row["children"], np.uint8)
        self.peaks = np.frombuffer(row["peaks"], np.uint8)
        # Cells are numbered level by level, so the children of all cells before one come before its own.
        self.first = np.ones(len(self.children), np.uint32)
        np.cumsum(CHILDREN[self.children[:-1]], out=self.first[1:], dtype=np.uint32)
        self.first[1:] += 1
        # All documents are in the left half of the cells above this level.
        self.top = self.height - max(LOWEST, (len(self.docs) - 1).bit_length())
        self.find_leaves()

    def find_leaves(self) -> None:
        """For each cell of ``SPREAD`` documents, where its leaves start; for each leaf, its column within that cell."""
        start = 0
        for _ in range(self.height - LOWEST):
            start = int(self.first[start])
        self.smallest, count = start, int(self.first[start]) - start
        cell, self.columns = np.arange(count, dtype=np.int32), np.zeros(count, np.uint8)
        for _ in range(LOWEST):
            # A term has the first row of these cells, so only their two upper children can be there.
            children = self.children[start : start + len(cell)]
            start += len(cell)
            child = np.flatnonzero(np.column_stack([children & 1, children & 2]))
            cell, self.columns = cell[child >> 1], 2 * self.columns[child >> 1] + (child & 1).astype(np.uint8)
        self.leaves = np.append(0, np.cumsum(np.bincount(cell, minlength=count)))

    def rows_of(self, terms: np.ndarray) -> np.ndarray:
        """The row of each term, or -1."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, self.rows[at], -1)

    def search(self, rows: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], limit: int) -> list[tuple[int, int]]:
        """The ``limit`` best (-score, doc_id) among ``best`` and the documents here."""
        cells = np.zeros(len(rows), np.int64)
        for depth in range(self.top):
            cells = self.first[cells] + BEFORE[self.children[cells], 2 * ((rows >> (self.height - 1 - depth)) & 1)]
        level, column, cells = np.full(1, self.top), np.zeros(1, np.int64), cells[None]
        most = self.peaks[cells] @ (weights * STEP)
        while len(most):
            least = -best[-1][0] if len(best) == limit else 1
            ahead = np.flatnonzero(most >= least)
            if len(ahead) > BATCH:
                ahead = ahead[np.argsort(-most[ahead], kind="stable")]
            now, later = ahead[:BATCH], ahead[BATCH:]
            queue = [(level[later], column[later], cells[later], most[later])]
            smallest = level[now] == self.height - LOWEST
            if smallest.any():
                best = self.scored(column[now[smallest]], cells[now[smallest]], weights, best, limit)
                now = now[~smallest]
            # Two halves of each range; a term's row decides between the upper and the lower cells.
            below = (rows >> (self.height - 1 - level[now])[:, None]) & 1
            inner = np.maximum(cells[now], 0)
            children, first = np.where(cells[now] >= 0, self.children[inner], 0), self.first[inner]
            for half in (0, 1):
                at = BEFORE[children, 2 * below + half]
                found = np.where(at >= 0, first + at, -1)
                possible = np.where(at >= 0, self.peaks[found], 0) @ (weights * STEP)
                some = np.flatnonzero(possible)
                queue.append((level[now][some] + 1, 2 * column[now][some] + half, found[some], possible[some]))
            level, column, cells, most = (np.concatenate(x) for x in zip(*queue, strict=True))
        return best

    def scored(
        self, column: np.ndarray, cells: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], limit: int
    ) -> list[tuple[int, int]]:
        """The ``limit`` best among ``best`` and the documents of some ranges of ``SPREAD`` documents."""
        part, term = np.nonzero(cells >= 0)
        at = cells[part, term] - self.smallest
        start, size = self.leaves[at], self.leaves[at + 1] - self.leaves[at]
        leaf = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        place = np.repeat(part, size) * SPREAD + self.columns[leaf]
        docs = (column[:, None] * SPREAD + np.arange(SPREAD)).ravel()
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, place, impacts(self.times[leaf].astype(np.int64), self.norms[docs[place]]) * np.repeat(weights[term], size))
        good = np.flatnonzero(scores)
        if len(good) > limit:
            good = good[scores[good] >= np.partition(scores[good], -limit)[-limit]]
        return sorted(best + list(zip((-scores[good]).tolist(), self.docs[docs[good]].tolist(), strict=True)))[:limit]


def holders_of(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the sorted ``terms``."""
    wanted = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted.value), np.int64)
        for batch in batches:
            for own, holders in zip(batch.column("terms"), batch.column("holders"), strict=True):
                own = own.values.to_numpy()
                at = np.minimum(np.searchsorted(own, wanted.value), len(own) - 1)
                total += np.where(own[at] == wanted.value, holders.values.to_numpy()[at], 0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "holders"])

    rows = index.select("terms", "holders").mapInArrow(count, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("n"))
    total = np.zeros(len(terms), np.int64)
    for row in rows.collect():  # one row per term at most
        total[row.term] = row.n
    return total


def search_block(index: DataFrame, corpus: Corpus, block: DataFrame, limit: int) -> DataFrame:
    """The best documents for the items of ``block`` (``item``, ``term``), a few from each task."""
    pairs = block.toArrow()
    item, term = (pairs.column(x).to_numpy() for x in ("item", "term"))
    order = np.argsort(item, kind="stable")
    names, first = np.unique(item[order], return_index=True)
    terms, term = np.unique(term[order], return_inverse=True)
    weights = np.array([corpus.weight(n) for n in holders_of(index, terms).tolist()], np.int64)
    shared = index.sparkSession.sparkContext.broadcast((names.tolist(), np.split(term, first[1:]), terms, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, asked, terms, weights = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in names]
        for batch in batches:
            for i in range(batch.num_rows):
                treap = Treap({name: plain(batch.column(name)[i]) for name in batch.schema.names}, corpus)
                rows = treap.rows_of(terms)
                for k, own in enumerate(asked):
                    own = own[rows[own] >= 0]
                    if len(own):
                        best[k] = treap.search(rows[own], weights[own], best[k], limit)
        found = [(name, doc, -score) for name, own in zip(names, best, strict=True) for score, doc in own]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in columns], ["item", "doc_id", "score"])

    return index.mapInArrow(search, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` highest-scoring documents of each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of letters and digits, with A-Z in lower case. A term counts
    once for an item, and for a document by how often it holds it, how long the
    document is, and how few other documents hold the term. Equal scores are
    ranked by ascending doc_id; documents without any of the terms aren't ranked.
    Rows that repeat an ``item_id`` are one item, and so are rows without one.
    Each row of ``docs`` is a document of its own, but those without a doc_id
    are left out. Null texts have no terms, other columns are ignored, and an
    empty table on either side gives no rows.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    corpus = corpus_of(docs)
    index = saved(build_index(docs, corpus), "term-index", file_rows=1)
    asked = saved(item_terms(items), "item-terms")
    names = saved(asked.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    asked = asked.join(names, asked.item_id.eqNullSafe(names.item_id)).select("item", "term")
    blocks = -(-asked.count() // BLOCK_TERMS)
    found = [
        saved(search_block(index, corpus, asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), limit), "found-documents")
        for block in range(blocks)
    ]
    result = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    for block in found:
        result = result.union(block)
    # A task finds a few documents per item. They are cut down in parts first, so no task gets those of all tasks.
    best = (F.col("score").desc(), F.col("doc_id"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    result = result.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*best)))
    result = result.where(F.col("rank") <= limit).withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*best)))
    return result.where(F.col("rank") <= limit).join(names, "item").select("item_id", "rank", "doc_id", "score")
