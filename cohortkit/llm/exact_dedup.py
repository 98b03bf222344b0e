"""Exact duplicates by chunk recipes.

Each text is cut into chunks at places that its own content defines, so equal
passages give equal chunks wherever they stand. Chunks are reduced to verified
identifiers, a document becomes the ordered list of its chunks' identifiers,
and only these short lists are compared and shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortkit.llm.tables import discard, saved
from cohortkit.llm.words import SPACES

#: Characters after which a chunk may end and after which it must end.
SHORTEST, LONGEST = 512, 8192
#: A chunk ends after the first such pair of letters around a space: in prose every few hundred characters.
BOUNDARY = r"[dgknty] (?=[abhilw])"


def one_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def chunks(text: Column) -> Column:
    """The text cut into content-defined chunks; joined they are the text again."""
    pattern = rf"(?s).{{{SHORTEST},{LONGEST}}}?{BOUNDARY}|.{{1,{LONGEST}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """Each document as a list of chunks: ``row`` (a number for the input row), ``doc_id``,
    ``text_sha256`` (hex digest of the one-spaced text) and ``recipe``, an array of
    (``hash``, ``digest``) with a 64-bit hash and the SHA-256 of each chunk."""
    spaced = docs.select("doc_id", one_spaced(F.col("text")).alias("text"))
    return spaced.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(
            chunks(F.col("text")),
            lambda chunk: F.struct(F.xxhash64(chunk).alias("hash"), F.unhex(F.sha2(chunk, 256)).alias("digest")),
        ).alias("recipe"),
    )


def clashing_chunks(recipes: DataFrame) -> DataFrame:
    """Chunks whose 64-bit hash also belongs to another chunk, numbered from 1 within the hash.

    The first chunk of each hash, by digest, keeps the bare hash as its
    identifier. The table is empty unless hashes collide.
    """
    found = recipes.select(F.explode("recipe").alias("chunk")).groupBy("chunk.hash").agg(
        F.min("chunk.digest").alias("least"), F.max("chunk.digest").alias("greatest")
    )
    doubtful = found.where("least <> greatest").select("hash")
    variants = recipes.select(F.explode("recipe").alias("chunk")).select("chunk.*").join(doubtful, "hash").distinct()
    order = Window.partitionBy("hash").orderBy("digest")
    return variants.withColumn("variant", F.row_number().over(order) - 1).where("variant > 0")


def identified(recipes: DataFrame, clashes: DataFrame) -> DataFrame:
    """The recipes with ``chunks``, the ordered list of verified chunk identifiers, instead of hashes and digests."""
    told_apart = (
        recipes.select("row", F.posexplode("recipe").alias("place", "chunk"))
        .join(clashes.select(F.struct("hash", "digest").alias("chunk"), "variant"), "chunk")
        .groupBy("row")
        .agg(F.map_from_entries(F.collect_list(F.struct("place", "variant"))).alias("variants"))
    )

    def identifier(chunk: Column, place: Column) -> Column:
        return F.struct(chunk["hash"].alias("hash"), F.coalesce(F.col("variants")[place], F.lit(0)).alias("variant"))

    return recipes.join(told_apart, "row", "left").select(
        "row", "doc_id", "text_sha256", F.transform("recipe", identifier).alias("chunks")
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal once runs of white space count as one space.

    One row per input row: ``doc_id``, ``keep_id`` (the smallest doc_id of the
    group), ``group_size``, ``kept`` and ``text_sha256``. A null text is the
    empty text. Of rows that repeat a doc_id one is kept. A row without a
    doc_id is kept only where no row of its group has one. Other columns are
    ignored; an empty table gives no rows.
    """
    recipes = saved(chunk_recipes(docs), "chunk-recipes")
    clashes = saved(clashing_chunks(recipes), "chunk-clashes")
    lists = saved(identified(recipes, clashes), "chunk-lists")
    discard(recipes)
    discard(clashes)
    groups = saved(
        lists.groupBy("chunks").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")).alias("first"),
            F.count("*").alias("group_size"),
        ),
        "text-groups",
    )
    return lists.join(groups, "chunks").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
