"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, tables_folder) and works on all documents that
the stage before kept. All but the last return the columns of the documents
table: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import decontaminate, line_dedup, ngram_join, packing, quality
from cohortkit.llm.tables import saved


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` alone, and the length of the text as it is now."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = 0.3) -> DataFrame:
    """Drop documents that a classifier, learnt from the labelled ones, finds to be of low quality."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.fit(docs, labels))
    return scored.where(F.col("score") >= threshold).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that other documents hold too, and documents of which nothing is left."""
    changed = line_dedup.drop_shared_lines(docs)
    return with_text(docs, changed.where("n_dropped = 0 or length(text) > 0"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    found = ngram_join.near_duplicates(docs, size=5, percent=80)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return with_text(docs, decontaminate.contaminated_spans(docs, benchmark, cut=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packed_documents(docs, tokenizer, end_id=2, capacity=1024)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", cut_test_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
