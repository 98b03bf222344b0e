"""Near-duplicate documents: an exact similarity join on word n-grams.

A document is the set of its n-grams, ordered from rare to common. Two similar
sets share an n-gram among the first few of each, so only these prefixes are
joined. A pair is dropped unless lengths, the n-grams shared so far and their
positions leave enough room for the overlap it needs; what remains is compared
in full once.

Documents with equal sets count as one. Of the documents around a shared
n-gram, the most typical one is the pivot, and the others are first compared
with it. What distinguishes each document from its pivot is short, and these
differences decide about pairs around one pivot without comparing whole sets.
Only pairs of different pivots and different components are then still joined.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortkit.llm.components import components
from cohortkit.llm.tables import release_shuffles, saved
from cohortkit.llm.words import SPACE_BYTES, Texts, Words, mixed, ngrams, slices, texts, words

#: Counters of n-grams, which share them by hash: 4 MB in each task, whatever the number of documents.
COUNTERS = 1 << 22
#: Counters that are added up together.
CHUNK = 1 << 14
#: Documents of one pivot that a task compares with each other, or with as many others.
CLUSTER = 1024
#: Bits that tell which documents to compare in full: 4 MB, enough for tens of millions of them.
MARKS = 1 << 25


def counters(hashes: np.ndarray) -> np.ndarray:
    """The counter of each n-gram."""
    return (hashes >> np.uint64(42)).astype(np.int64)


def ngram_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How common the n-grams of each counter are in all documents, from 0 to 255.

    A counter holds the frequency of a common n-gram and those of many rare
    ones. What it has beyond the average tells common n-grams from rare ones,
    measured in the usual deviation from that average. Counts only decide about
    an order, so a task may stop counting an n-gram at 255.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int32)
        for _, data in slices(batches):
            np.add.at(total, counters(ngrams(words(data, SPACE_BYTES, lower=True).hashes, size)), 1)
        parts = np.minimum(total, 255).astype(np.uint8).reshape(-1, CHUNK)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts"), strict=True):
                sums.setdefault(chunk, np.zeros(CHUNK, np.int64))
                sums[chunk] += np.frombuffer(counts.as_buffer(), np.uint8)
        columns = [pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["chunk", "counts"])

    schema = "chunk long, counts binary"
    counts = np.zeros((COUNTERS // CHUNK, CHUNK), np.int64)
    for row in docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect():
        counts[row.chunk] = np.frombuffer(row["counts"], np.int64)  # one row per chunk
    usual = counts.mean()
    beyond = np.maximum(counts.ravel() - usual, 0) / np.sqrt(max(usual, 1))
    return np.minimum(12 * np.log2(1 + beyond), 255).astype(np.uint8)


def ngram_keys(found: Words, size: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for every n-gram of several documents, and where those of each begin.

    Keys are equal where the n-grams are, and sort from rare n-grams to common
    ones. A document with fewer words is one n-gram.
    """
    lengths = np.diff(found.first)
    number = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    first = np.concatenate([[0], np.cumsum(number)])
    start = np.repeat(found.first[:-1] - first[:-1], number) + np.arange(first[-1])
    keys = np.zeros(len(start), np.uint64)
    full = np.repeat(lengths >= size, number)
    if full.any():
        hashes = ngrams(found.hashes, size)[start[full]]
        keys[full] = levels[counters(hashes)].astype(np.uint64) << np.uint64(54) | hashes >> np.uint64(10)
    for i in np.flatnonzero(~full):
        doc = np.searchsorted(first, i, "right") - 1
        own = found.hashes[found.first[doc] : found.first[doc + 1]]
        keys[i] = mixed(ngrams(own, len(own)) + np.uint64(len(own)))[0] >> np.uint64(10)
    return keys.view(np.int64), first


def needed(size: Column | int, other: Column | int, percent: int) -> Column | int:
    """Overlap times 100 + percent that two sets of these sizes need."""
    return percent * (size + other)


def document_sets(docs: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Of each document: ``n`` (n-grams), ``h1`` and ``h2`` (hashes of the set), ``prefix`` (its rarest n-grams)."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data in slices(batches):
            keys, first = ngram_keys(words(data, SPACE_BYTES, lower=True), size, shared.value)
            sets = [np.unique(keys[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            lengths = np.array([len(own) for own in sets], np.int64)
            short = [own[: len(own) - -(-percent * len(own) // 100) + 1] for own in sets]
            sums = [(int(mixed(own.view(np.uint64)).sum()), int(mixed(own.view(np.uint64) + np.uint64(1)).sum())) for own in sets]
            h1, h2 = (np.array([x[k] for x in sums], np.uint64).view(np.int64) for k in (0, 1))
            ends = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in short])]), pa.int32())
            prefix = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*short, keys[:0]])))
            columns = [rows.column("doc_id"), *map(pa.array, (lengths, h1, h2)), prefix]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "h1", "h2", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n long, h1 long, h2 long, prefix array<long>")


def marked(ids: Column) -> Column:
    """The mark of each id, from 1 to ``MARKS``."""
    return F.pmod(F.xxhash64(ids), F.lit(MARKS)) + 1


def marks_of(ids: DataFrame) -> np.ndarray:
    """One bit for each mark, set if one of the ``ids`` (``doc``) has it; its size doesn't depend on their number."""
    mark = marked(F.col("doc"))
    rows = ids.groupBy(F.bitmap_bucket_number(mark).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits")
    )
    bits = np.zeros(MARKS // 8, np.uint8)
    for row in rows.collect():  # MARKS / 32768 rows at most
        part = np.frombuffer(bytes(row.bits), np.uint8)
        bits[(row.bucket - 1) * len(part) :][: len(part)] = part
    return bits


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc`` and ``text`` of the documents in ``ids`` (``doc``) and of a few others.

    Marks of the wanted ids go to the texts, so no text is shuffled to find
    out which documents are wanted. The caller's join drops the few others.
    """
    marks = docs.sparkSession.sparkContext.broadcast(marks_of(ids))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column("mark").to_numpy() - 1
            found = (marks.value[mark >> 3] >> (mark & 7).astype(np.uint8)) & 1 == 1
            yield batch.select(["doc", "text"]).filter(pa.array(found))

    return docs.select(F.col("doc_id").alias("doc"), "text", marked(F.col("doc_id")).alias("mark")).mapInArrow(
        wanted, "doc long, text string"
    )


def possible_pairs(joined: DataFrame, percent: int, near: bool) -> DataFrame:
    """Pairs (a, b) out of rows of a shared n-gram (a, b, and position, n, last key and prefix length of both).

    The overlap is at most what the prefixes share up to the last shared
    n-gram, and then the rest of either set; behind the end of the prefix that
    ends first nothing was missed. With ``near``, pairs stay too whose prefixes
    have an eighth in common, unless one set is over three times the other.
    """
    pairs = joined.groupBy("a", "b").agg(
        F.count("*").alias("common"),
        F.max("pos_a").alias("pos_a"),
        F.max("pos_b").alias("pos_b"),
        *(F.first(f"{name}_{side}").alias(f"{name}_{side}") for name in ("n", "last", "short") for side in "ab"),
    )
    rest_a = F.col("n_a") - F.when(F.col("last_a") <= F.col("last_b"), F.col("short_a")).otherwise(F.col("pos_a") + 1)
    rest_b = F.col("n_b") - F.when(F.col("last_b") <= F.col("last_a"), F.col("short_b")).otherwise(F.col("pos_b") + 1)
    most = F.col("common") + F.least(rest_a, rest_b)
    fits = most * (100 + percent) >= needed(F.col("n_a"), F.col("n_b"), percent)
    if near:
        fits |= (F.col("common") * 8 >= F.least("short_a", "short_b")) & (3 * F.least("n_a", "n_b") >= F.greatest("n_a", "n_b"))
    return pairs.where(fits).select("a", "b")


def compared(pairs: DataFrame, docs: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """For each pair (a, b): both sizes, the overlap and ``differs``, the n-grams that only one of them has.

    Texts are shuffled, as they take less room than their n-grams. Pairs that
    surely have a similarity below both one third and ``percent`` hundredths
    are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def sets(data: Texts) -> list[np.ndarray]:
        keys, first = ngram_keys(words(data, SPACE_BYTES, lower=True), size, shared.value)
        return [np.unique(keys[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data in slices(batches, "text_a"):
            a, b = (rows.column(x).to_numpy() for x in "ab")
            # Rows of one pivot follow each other; its set is made once for them.
            new = np.concatenate([[True], b[1:] != b[:-1]])
            pivots = sets(texts(rows.column("text_b").filter(pa.array(new))))
            out = []
            for i, (left, pivot) in enumerate(zip(sets(data), np.cumsum(new) - 1, strict=True)):
                right = pivots[pivot]
                if not len(left):  # an empty row that repeats another's doc_id
                    continue
                # Suffix filter: cut at one n-gram, each side of one set can only match its side of the other.
                cut = len(left) // 2
                other = np.searchsorted(right, left[cut])
                most = min(cut, other) + min(len(left) - cut, len(right) - other)
                union = len(left) + len(right) - most
                if 3 * most < union and 100 * most < percent * union:
                    continue
                common = len(np.intersect1d(left, right, assume_unique=True))
                # Far from its pivot, a document is better off on its own.
                close = 3 * common >= len(left) + len(right) - common
                differs = np.setxor1d(left, right, assume_unique=True) if close else None
                out.append((int(a[i]), int(b[i]), len(left), len(right), common, differs))
            if not out:
                continue
            names = ["a", "b", "n_a", "n_b", "overlap", "differs"]
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    sides = [texts_of(docs, pairs.select(F.col(side).alias("doc"))).toDF(side, f"text_{side}") for side in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(
        compare, "a long, b long, n_a long, n_b long, overlap long, differs array<long>"
    )


def similar(percent: int) -> Column:
    """Whether a compared pair is similar enough."""
    return 100 * F.col("overlap") >= percent * (F.col("n_a") + F.col("n_b") - F.col("overlap"))


def links_around_pivots(members: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one pivot that are in different components.

    ``members`` has ``doc``, ``pivot``, ``component``, ``n`` and ``differs``.
    Those of a pivot's largest component are compared only with documents
    outside it. Both are cut into parts, and each pair of parts is a task's
    work. Out of all links a task returns those that join components.
    """
    sizes = members.groupBy("pivot", "component").agg(F.count("*").alias("size")).groupBy("pivot")
    sizes = sizes.agg(
        F.count("*").alias("components"), F.sum("size").alias("all"), F.max("size").alias("most"), F.max_by("component", "size").alias("main")
    )
    part = [F.ceil(F.col(x) / CLUSTER).cast("int").alias(y) for x, y in (("all", "parts"), ("left", "outer_parts"))]
    parts = sizes.where("components > 1").withColumn("left", F.expr("all - most")).select("pivot", "main", *part)
    own = members.join(saved(parts, "pivot-parts"), "pivot").withColumn("outside", F.lit(False))
    place = {n: F.pmod(F.xxhash64("doc"), F.col(n)).cast("int") for n in ("parts", "outer_parts")}
    every = {n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("parts", "outer_parts")}
    outer = own.where("component <> main").withColumns({"outside": F.lit(True), "low": place["outer_parts"]}).withColumn("high", every["parts"])
    inner = own.withColumn("high", place["parts"]).withColumn("low", every["outer_parts"])
    cells = outer.unionByName(inner).select("pivot", "low", "high", "doc", "component", "n", "differs", "outside")

    def search(table: pa.Table) -> pa.Table:
        docs, labels, n = (table.column(x).to_numpy() for x in ("doc", "component", "n"))
        lists = table.column("differs").combine_chunks()
        lengths, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        _, element = np.unique(values, return_inverse=True)
        order = np.argsort(element, kind="stable")
        edges = np.searchsorted(element[order], np.arange(element.max(initial=-1) + 2))
        holder = np.repeat(np.arange(len(docs)), lengths)[order]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        above: dict[int, int] = defaultdict(lambda: -1)

        def top(label: int) -> int:
            while above[label] != -1:
                label = above[label]
            return label

        links = []
        for i in np.flatnonzero(table.column("outside").to_numpy()):
            shared = [holder[edges[e] : edges[e + 1]] for e in element[ends[i] : ends[i + 1]]]
            common = np.bincount(np.concatenate([*shared, holder[:0]]), minlength=len(docs))
            overlap = (n[i] + n - (lengths[i] + lengths - 2 * common)) // 2
            for j in np.flatnonzero((100 * overlap >= percent * (n[i] + n - overlap)) & (labels != labels[i])):
                a, b = top(int(labels[i])), top(int(labels[j]))
                if a != b:
                    above[a] = b
                    links.append((int(docs[i]), int(docs[j])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return cells.groupBy("pivot", "low", "high").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that chains of similar documents connect.

    Words are what white space separates, with A-Z in lower case. Two
    documents are linked if their sets of ``size``-word n-grams have a Jaccard
    similarity of at least ``percent`` hundredths; a shorter document is one
    n-gram. One row per input row: ``doc_id``, ``n_ngrams`` and
    ``component_id``, the smallest doc_id of its group. A document without
    words, or a null text, is linked with nothing. Rows without a doc_id are
    left out; rows that repeat one are linked to each other. Other columns are
    ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = ngram_levels(docs, size)
    sets = saved(document_sets(docs, size, percent, levels), "ngram-sets")
    # Equal sets are one document from here on; each row of a hot group is dropped before the shuffle.
    heads = sets.where("n > 0").groupBy("h1", "h2", "n").agg(
        F.min("doc_id").alias("doc"), F.first("prefix").alias("prefix"), F.count("*").alias("copies")
    )
    heads = saved(heads.withColumn("last", F.element_at("prefix", -1)).withColumn("short", F.size("prefix")), "distinct-sets")
    grams = heads.select("doc", F.posexplode("prefix").alias("pos", "gram"))
    frequent = saved(grams.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1"), "shared-ngrams")
    held = saved(grams.join(frequent, "gram"), "shared-ngram-places")
    # The document that its neighbours were varied from holds what most of them kept, and nothing of its own.
    typical = held.groupBy("doc").agg(F.sum("holders").alias("holders"), F.count("*").alias("shared"))
    facts = heads.select("doc", "n", "last", "short").join(typical, "doc")
    facts = facts.withColumn("typical", F.col("holders") / F.col("short")).withColumn("alone", F.col("short") - F.col("shared"))
    facts = facts.drop("holders", "shared")
    before = F.row_number().over(Window.partitionBy("doc").orderBy("pos")) - 1
    held = saved(held.drop("holders").join(facts, "doc").withColumn("before", before), "shared-ngram-rows")
    release_shuffles(spark)

    columns = ("pos", "n", "last", "short")
    pivots = held.groupBy("gram").agg(F.max(F.struct("typical", -F.col("doc"), "doc", *columns)).alias("pivot"))
    star = held.join(saved(pivots, "pivots"), "gram").select(
        F.col("doc").alias("a"),
        F.col("pivot.doc").alias("b"),
        *(F.col(name).alias(f"{name}_a") for name in columns),
        *(F.col(f"pivot.{name}").alias(f"{name}_b") for name in columns),
    )
    pairs = saved(possible_pairs(star.where(F.col("a") != F.col("b")), percent, near=True), "pivot-pairs")
    found = saved(compared(pairs, docs, size, percent, levels), "pivot-comparisons")
    links = found.where(similar(percent)).select("a", "b")
    labels = saved(components(links), "pivot-components")
    release_shuffles(spark)

    # Each document joins the pivot with most documents of those it is close to; one far from all stays alone.
    nothing = F.array().cast("array<long>")
    close = found.where("differs is not null").select("a", "b", "differs")
    crowds = close.groupBy("b").agg(F.count("*").alias("members"))
    close = close.union(crowds.select("b", "b", nothing)).join(crowds, "b")
    nearest = close.groupBy("a").agg(F.max(F.struct("members", "b", "differs")).alias("best"))
    members = (
        facts.select("doc", "n")
        .join(nearest.select(F.col("a").alias("doc"), "best"), "doc", "left")
        .join(labels.withColumnRenamed("node", "doc"), "doc", "left")
        .select(
            "doc",
            "n",
            F.coalesce("best.b", "doc").alias("pivot"),
            F.coalesce("component", "doc").alias("component"),
            F.coalesce("best.differs", nothing).alias("differs"),
        )
    )
    members = saved(members, "pivot-members")
    links = links.union(saved(links_around_pivots(members, percent), "links-around-pivots"))
    labels = saved(components(links), "components-around-pivots").withColumnRenamed("node", "doc")

    # What is left are pairs of different pivots and components that share a rare n-gram.
    placed = held.drop("typical").join(
        members.select("doc", "pivot").join(labels, "doc", "left").withColumn("component", F.coalesce("component", "doc")), "doc"
    )
    placed = saved(placed, "placed-ngrams")
    mixed_grams = placed.groupBy("gram").agg(
        *(f(x).alias(f"{f.__name__}_{x}") for f in (F.min, F.max) for x in ("pivot", "component"))
    )
    mixed_grams = saved(mixed_grams.where("min_pivot < max_pivot and min_component < max_component").select("gram"), "mixed-ngrams")
    placed = placed.join(mixed_grams, "gram")
    names = ("doc", "pivot", "component", "alone", "before", *columns)
    sides = [placed.select("gram", *(F.col(x).alias(f"{x}_{s}") for x in names)) for s in "ab"]

    def rest(side: str, other: str) -> Column:
        """What follows in a set, without those n-grams of a prefix that no other prefix holds and that the other set would show."""
        pos, before, alone = (F.col(f"{x}_{side}") for x in ("pos", "before", "alone"))
        return F.col(f"n_{side}") - pos - F.when(F.col(f"last_{side}") <= F.col(f"last_{other}"), alone - pos + before).otherwise(0)

    room = F.least("before_a", "before_b") + F.least(rest("a", "b"), rest("b", "a"))
    crossing = sides[0].join(sides[1], "gram").where(
        (F.col("doc_a") < F.col("doc_b"))
        & (F.col("pivot_a") != F.col("pivot_b"))
        & (F.col("component_a") != F.col("component_b"))
        & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        & (room * (100 + percent) >= needed(F.col("n_a"), F.col("n_b"), percent))
    )
    crossing = crossing.withColumnsRenamed({"doc_a": "a", "doc_b": "b"})
    pairs = saved(possible_pairs(crossing, percent, near=False), "crossing-pairs")
    found = saved(compared(pairs, docs, size, percent, levels).where(similar(percent)).select("a", "b"), "crossing-links")
    labels = saved(components(links.union(found)), "components").withColumnRenamed("node", "doc")
    release_shuffles(spark)
    groups = heads.select("h1", "h2", "n", "doc").join(labels, "doc", "left")
    # The smallest document of a component may stand for another set than the smallest of its copies; it is a head too.
    groups = saved(groups.select("h1", "h2", "n", F.coalesce("component", "doc").alias("component_id")), "set-components")
    return sets.drop("prefix").join(groups, ["h1", "h2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_ngrams"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
