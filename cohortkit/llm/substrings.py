"""Removal of long passages that occur earlier in the corpus, by a compacted De Bruijn graph.

Every run of ``size`` words is an edge of the graph. Neighbouring edges that
share their smallest short word sequence, the anchor, form a path, and only
paths whose anchor occurs again are looked at. Equal paths are compacted to one
row with the earliest place they were seen at, their source. Where different
paths hold the same edges, these are told apart one by one. What remains are
places in documents and their sources: a place behind its source is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.tables import discard, other_columns, packed, release_shuffles, saved, unpacked
from cohortkit.llm.words import SPACE_BYTES, Words, mixed, ngrams, slices, words

#: Words of an anchor; a shorter window has shorter anchors.
ANCHOR = 8
#: What tells documents apart.
KEY = ["doc_id", "twin"]


def paths(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First edge (as its first word), number of edges and anchor of every path of a slice."""
    short = min(ANCHOR, size)
    value = ngrams(found.hashes, short)
    windows = len(found.hashes) - size + 1
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    place, width, wanted = np.arange(len(value)), 1, size - short + 1
    while width < wanted:  # the leftmost smallest of ``width`` short sequences
        step = min(width, wanted - width)
        later = value[step:] < value[:-step]
        value, place = np.where(later, value[step:], value[:-step]), np.where(later, place[step:], place[:-step])
        width += step
    inside = np.ones(windows, bool)
    for end in found.first[1:-1]:
        inside[max(0, end - size + 1) : end] = False  # no edge passes a document's end
    at = np.flatnonzero(inside)
    if not len(at):
        return at, at, value[:0]
    new = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(place[at]) != 0)])
    return at[new], np.diff(np.append(np.flatnonzero(new), len(at))), value[at[new]]


def with_twins(docs: DataFrame) -> DataFrame:
    """Add ``twin``, which tells rows with one doc_id apart by their texts, and is 0 for all others."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    repeated = saved(repeated.select("doc_id", F.lit(True).alias("repeated")), "repeated-ids")
    return docs.join(repeated, "doc_id", "left").withColumn("twin", F.when(F.col("repeated"), F.xxhash64("text")).otherwise(0)).drop("repeated")


def document_anchors(docs: DataFrame, size: int) -> DataFrame:
    """Each document's anchors, one for each path."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data in slices(batches):
            found = words(data, SPACE_BYTES, lower=False)
            start, _, anchor = paths(found, size)
            offsets = pa.array(np.searchsorted(start, found.first), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(anchor.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(rows.column(x) for x in KEY), lists], [*KEY, "anchors"])

    return docs.select(*KEY, "text").mapInArrow(scan, "doc_id long, twin long, anchors array<long>")


def repeated_paths(docs: DataFrame, repeated: DataFrame, size: int) -> DataFrame:
    """The paths of each document whose anchor is in its row of ``repeated`` (doc_id, twin, anchors).

    ``path`` is a hash of all words on the path and ``edges`` are the hashes of its edges.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data in slices(batches):
            found = words(data, SPACE_BYTES, lower=False)
            start, count, anchor = paths(found, size)
            if not len(start):
                continue
            doc = np.searchsorted(found.first, start, "right") - 1
            wanted = rows.column("anchors")
            owner = np.repeat(np.arange(rows.num_rows), wanted.value_lengths().to_numpy())
            values = wanted.flatten().to_numpy().view(np.uint64)
            # Anchors of one document and another differ once its number is mixed in.
            kept = np.isin(mixed(anchor + doc.astype(np.uint64)), mixed(values + owner.astype(np.uint64)))
            start, count, anchor, doc = start[kept], count[kept], anchor[kept], doc[kept]
            edge = ngrams(found.hashes, size)
            path = mixed(mixed(edge[start] + count.astype(np.uint64)) + edge[start + count - 1])
            ends = np.cumsum(count)
            edges = edge[np.repeat(start - (ends - count), count) + np.arange(int(count.sum()))]
            columns = [
                pa.array(anchor.view(np.int64)),
                pa.array(path.view(np.int64)),
                *(rows.column(x).take(pa.array(doc)) for x in KEY),
                pa.array(start - found.first[doc]),
                pa.array(count),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(edges.view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "path", *KEY, "start", "count", "edges"])

    schema = "anchor long, path long, doc_id long, twin long, start long, count long, edges array<long>"
    return docs.join(repeated, KEY).select(*KEY, "text", "anchors").mapInArrow(scan, schema)


def repeated_places(docs: DataFrame, size: int) -> DataFrame:
    """For each document, ``places``: (first edge, number of edges) of all runs of edges that occur earlier."""
    spark = docs.sparkSession
    anchors = saved(document_anchors(docs, size), "anchors")
    single = anchors.select(*KEY, F.explode("anchors").alias("anchor"))
    again = saved(single.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    release_shuffles(spark)
    by_document = single.join(again, "anchor").groupBy(*KEY).agg(F.collect_set("anchor").alias("anchors"))
    by_document = saved(by_document, "anchors-by-document")
    discard(anchors)
    found = saved(repeated_paths(docs, by_document, size), "paths")
    for table in (again, by_document):
        discard(table)
    release_shuffles(spark)
    # Equal paths have equal edges, so any of their edge lists will do.
    sources = saved(
        found.groupBy("anchor", "path").agg(
            F.min(F.struct(*KEY, "start")).alias("source"), F.first("edges").alias("edges"), F.count("*").alias("seen")
        ),
        "path-sources",
    )
    copies = saved(
        found.select("anchor", "path", *KEY, "start", "count")
        .join(sources.where("seen > 1").select("anchor", "path", "source"), ["anchor", "path"])
        .where("doc_id <> source.doc_id or twin <> source.twin or start <> source.start")
        .select(*KEY, "start", "count"),
        "path-copies",
    )
    discard(found)
    release_shuffles(spark)
    # An anchor with one path has no branch: its edges occur nowhere else. Only the others are taken apart.
    branching = saved(sources.groupBy("anchor").count().where("count > 1").select("anchor"), "branching-anchors")
    edges = sources.join(branching, "anchor").select("anchor", "source", F.posexplode("edges").alias("step", "edge"))
    edges = edges.select(
        "anchor", "edge", F.struct("source.doc_id", "source.twin", (F.col("source.start") + F.col("step")).alias("start")).alias("place")
    )
    edges = saved(edges, "edges")
    shared = saved(
        edges.groupBy("anchor", "edge").agg(F.min("place").alias("source"), F.count("*").alias("seen")).where("seen > 1"),
        "edge-sources",
    )
    single_copies = (
        edges.join(shared, ["anchor", "edge"]).where("place > source").select("place.*", F.lit(1).cast("long").alias("count"))
    )
    places = copies.unionByName(single_copies).groupBy(*KEY)
    places = saved(places.agg(F.collect_list(F.struct("start", "count")).alias("places")), "repeated-places")
    for table in (sources, copies, branching, edges, shared):
        discard(table)
    release_shuffles(spark)
    return places


def drop_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove every word within ``size`` consecutive words that also start earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before in the same
    one. Words are what white space separates, letter case counts, and the
    input decides, not what is left of it. One row per input row with all its
    columns, ``text`` as the kept words with one space between, ``n_words``
    (before the removal) and ``n_removed``; input columns with these names are
    replaced. A null text has no words. Rows without a doc_id keep their
    words and take none from others. Rows that share a doc_id are documents of
    their own; only exact copies among them count as one.
    """
    names = other_columns(docs, {"doc_id", "text", "n_words", "n_removed"})
    docs = with_twins(docs.select("doc_id", "text", packed(docs, names).alias("rest")))
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "twin", "text")
    rows = docs.join(repeated_places(known, size), KEY, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data in slices(batches):
            found = words(data, SPACE_BYTES, lower=False)
            lists = part.column("places")
            owner = np.repeat(np.arange(part.num_rows), lists.value_lengths().fill_null(0).to_numpy())
            place = lists.flatten()
            start = place.field("start").to_numpy(zero_copy_only=False) + found.first[owner]
            end = np.minimum(start + place.field("count").to_numpy(zero_copy_only=False) + size - 1, found.first[owner + 1])
            start = np.minimum(start, end)
            change = np.bincount(start, minlength=len(found.hashes) + 1) - np.bincount(end, minlength=len(found.hashes) + 1)
            kept = np.cumsum(change)[:-1] == 0
            total = np.concatenate([[0], np.cumsum(kept)])
            # A kept word's bytes stay, and one space behind it if another kept word of its document follows.
            doc = np.repeat(np.arange(part.num_rows), np.diff(found.first))
            edge = np.zeros(len(data.data) + 1, np.int8)
            edge[found.starts[kept]] += 1
            edge[found.ends[kept]] -= 1
            stays = np.cumsum(edge[:-1]) > 0
            more = kept & (total[1:] < total[found.first[doc + 1]])
            out = data.data.copy()
            out[found.ends[more]] = 0x20
            stays[found.ends[more]] = True
            sizes = np.concatenate([[0], np.cumsum(stays)])[data.offsets]
            text = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(out[stays]))
            columns = [part.column("doc_id"), text.cast(pa.string()), part.column("rest")]
            columns += [pa.array(np.diff(found.first)), pa.array(np.diff(found.first) - np.diff(total[found.first]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "rest", "n_words", "n_removed"])

    schema = rows.select("doc_id", "text", "rest").withColumns(
        {"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}
    )
    return rows.mapInArrow(cut, schema.schema).select("doc_id", "text", *unpacked(names), "n_words", "n_removed")
