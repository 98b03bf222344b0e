"""The corpus jobs over a folder of Parquet tables: each takes (spark, tables_folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import (
    decontaminate,
    exact_dedup,
    fingerprints,
    lexical_search,
    licenses,
    line_dedup,
    ngram_join,
    packing,
    quality,
    repetitions,
    substrings,
    url_filter,
)

#: Hosts and paths to take or to leave out.
URL_RULES = (
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)

#: Phrases that state a licence, and their labels.
LICENCE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the digest of its text once lines that other documents hold are gone."""
    return line_dedup.drop_shared_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def training_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens.

    ``tokenizer`` is the path of a tokenizer file whose id 2 ends a document;
    by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packed_documents(table(spark, folder, "documents"), tokenizer, end_id=2, capacity=1024)


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Every document's quality score and class, from a model of the labelled documents.

    A fifth of the documents, by a checksum of their id, is held out: their
    labels are never learnt, so they can measure the model.
    """
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality.score(docs.select("doc_id", "text"), quality.fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that repeat test items, and a digest of these items' ids."""
    found = decontaminate.contaminated_spans(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its licence phrases and the licences that its notices name."""
    found = licenses.scan_licenses(table(spark, folder, "documents"), LICENCE_PHRASES)
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the digest of its words once passages of 20 words that occur earlier are gone."""
    kept = substrings.drop_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"), size=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies: nine tenths of all 3-word shingles in common, or a chain of such."""
    found = ngram_join.near_duplicates(table(spark, folder, "documents"), size=3, percent=90)
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def item_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each test item best."""
    return lexical_search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), limit=10)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, the run with most periods, and digests of all runs and of the text without them."""
    found = repetitions.collapse_runs(docs.select("doc_id", "text"))
    most = F.reduce(
        "runs", F.element_at("runs", 1), lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best)
    )
    found = found.select("doc_id", "text", "runs", F.when(F.size("runs") > 0, most).alias("most"))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def edit_likeness(texts: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its ``edited`` version, and how alike the text is to that and to ``next_text``."""
    names = {"text": "fingerprint", "edited": "edited_fingerprint", "next_text": "next_fingerprint"}
    held = texts.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), *names
    )
    return fingerprints.add_fingerprints(held, names).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
