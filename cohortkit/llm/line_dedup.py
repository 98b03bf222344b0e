"""Lines that several documents share.

Every line is normalised and hashed, the documents that hold each hash are
counted, and lines held by too many documents are dropped everywhere but in
one of them. Only hashes and positions are exploded and shuffled for the
counts; each text moves once, to meet the positions it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.tables import other_columns, packed, saved, unpacked

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), CAPITALS, CAPITALS.lower())


def dropped_lines(docs: DataFrame, min_documents: int, min_length: int) -> DataFrame:
    """For each text that loses lines: ``doc_id``, ``version`` (a hash of the text) and ``dropped``,
    the sorted positions of these lines."""
    lines = (
        docs.where("doc_id is not null")
        .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .select("doc_id", "version", "place", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_length)
        .select("doc_id", "version", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    lines = saved(lines, "line-keys")
    shared = (
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("h1", "h2", "keeper")
    )
    return (
        lines.join(saved(shared, "shared-lines"), ["h1", "h2"])
        .where("doc_id <> keeper")
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.collect_set("place")).alias("dropped"))
    )


def without(lines: Column, dropped: Column) -> Column:
    """The lines whose positions are not in the sorted array ``dropped``: the runs between dropped lines, in order."""
    ends = F.concat(dropped, F.array(F.size(lines)))

    def run(end: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(ends, i - 1) + 1)
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(ends, run))


def drop_shared_lines(docs: DataFrame, min_documents: int = 2, min_length: int = 10) -> DataFrame:
    """Remove lines that at least ``min_documents`` documents hold, but in the one with the smallest doc_id.

    Lines are compared without white space at their ends and with A-Z in lower
    case; lines shorter than ``min_length`` code points then always stay. One
    row per input row with all its columns, ``text`` without the dropped
    lines, ``n_lines`` (before dropping) and ``n_dropped``; an input column
    with one of the two names is replaced. A null or empty text is one empty
    line. Rows that repeat a doc_id are one document. A row without a doc_id
    neither counts nor loses lines. An empty table gives no rows.
    """
    names = other_columns(docs, {"doc_id", "text", "n_lines", "n_dropped"})
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), packed(docs, names).alias("rest"))
    dropped = dropped_lines(rows.select("doc_id", "text"), min_documents, min_length)
    none = F.array().cast("array<int>")
    joined = (
        rows.withColumn("version", F.xxhash64("text"))
        .join(dropped, ["doc_id", "version"], "left")
        .select("doc_id", "rest", F.split("text", "\n").alias("lines"), F.coalesce("dropped", none).alias("dropped"))
    )
    return joined.select(
        "doc_id",
        F.array_join(without(F.col("lines"), F.col("dropped")), "\n").alias("text"),
        *unpacked(names),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )
