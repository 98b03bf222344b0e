"""Ranked search against its SQL statement, and on odd rows."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from cohortkit.llm import jobs, lexical_search

DOCS = "doc_id long, text string"


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_item_search_matches_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    expected = con.execute(lexical_search.BEST_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, jobs.item_search(spark, folder).collect())) == sorted(expected)
    assert len(expected) > 100


def test_small_ranges_and_blocks_give_the_same(spark, data_dir, monkeypatch):
    """Many treaps and several blocks of items, of which a task keeps the best."""
    folder = os.path.join(data_dir, "sf0.001")
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    whole = sorted(map(tuple, lexical_search.best_documents(docs, items, limit=3).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 300)
    corpus = lexical_search.corpus_of(docs)
    monkeypatch.setattr(lexical_search, "build_index", lambda docs, corpus, build=lexical_search.build_index: build(docs.repartition(23), corpus))
    assert sorted(map(tuple, lexical_search.best_documents(docs, items, limit=3).collect())) == whole
    assert corpus.documents > 0


def test_odd_rows(spark):
    rows = [(5, "Red fox"), (5, "red FOX"), (2, "red fox"), (3, None), (4, ""), (6, "--"), (7, "blue"), (None, "red fox")]
    items = [(1, "RED! red"), (1, "fox"), (2, None), (3, "green"), (None, "blue?")]
    found = lexical_search.best_documents(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id int, text string")
    ).collect()
    # Repeated rows of an item are one item; repeated documents are ranked apart; ties go by doc_id.
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in found) == [(0, 1, 7), (1, 1, 2), (1, 2, 5), (1, 3, 5)]
    empty = spark.createDataFrame([], DOCS)
    assert lexical_search.best_documents(empty, spark.createDataFrame(items, "item_id int, text string")).count() == 0
    assert lexical_search.best_documents(spark.createDataFrame(rows, DOCS), empty.toDF("item_id", "text")).count() == 0


def test_cells_of_a_treap_lead_to_every_posting():
    hashes, doc = np.array([7, 7, 9, 7, 3, 9, 9, 9]), np.array([0, 0, 0, 1, 2, 3, 3, 4])
    corpus = lexical_search.Corpus(5, len(doc))
    treap = lexical_search.Treap(lexical_search.treap(corpus, np.arange(10, 15), hashes, doc), corpus)
    for term in (3, 7, 9):
        found = treap.search(treap.rows_of(np.array([term])), np.array([1]), [], 10)
        assert {doc for _, doc in found} == {10 + d for h, d in zip(hashes, doc) if h == term}
    assert treap.rows_of(np.array([4])).tolist() == [-1]


def test_every_treap_has_a_file_of_its_own(spark, monkeypatch):
    """Treaps take megabytes, so a task must not write or read many of them at once."""
    tables = {}
    save = lexical_search.saved
    monkeypatch.setattr(lexical_search, "saved", lambda df, name, **options: tables.setdefault(name, save(df, name, **options)))
    docs = spark.createDataFrame([(i, "word " * 600_000 + f"only{i}") for i in range(3)], DOCS).coalesce(1)
    items = spark.createDataFrame([(1, "only2")], "item_id int, text string")
    assert [row.doc_id for row in lexical_search.best_documents(docs, items).collect()] == [2]
    assert len(tables["term-index"].inputFiles()) == tables["term-index"].count() == 3


@pytest.mark.parametrize("terms,docs", [(1, 1), (3, 8), (2, 700), (400, 9), (300, 333)])
def test_treap_ranks_like_a_full_scan(terms, docs):
    """Few and many terms and documents, some of them repeated, and a term without weight."""
    random = np.random.default_rng(terms)
    hashes = np.append(random.integers(0, terms, 4000) - terms // 2, np.zeros(docs, np.int64))
    doc = np.append(random.integers(0, docs, 4000), np.arange(docs))
    corpus, ids = lexical_search.Corpus(docs, len(doc)), np.arange(docs) // 2
    treap = lexical_search.Treap(lexical_search.treap(corpus, ids, hashes, doc), corpus)
    norms = corpus.norms(np.bincount(doc))
    asked, weights = np.unique(hashes)[:40], np.arange(len(np.unique(hashes)[:40])) + (terms == 1)
    times = np.array([np.bincount(doc[hashes == term], minlength=docs) for term in asked])
    scores = weights @ lexical_search.impacts(times, norms)
    expected = sorted((-score, doc_id) for score, doc_id in zip(scores.tolist(), ids.tolist()) if score)
    for limit in (1, 10):
        assert treap.search(treap.rows_of(asked), weights, [], limit) == expected[:limit]


def test_smallest_ranges_know_their_leaves():
    """Documents 0 to 19 hold term 5, and each third one holds term 6."""
    doc = np.append(np.arange(20), np.arange(0, 20, 3))
    hashes = np.append(np.full(20, 5), np.full(7, 6))
    corpus = lexical_search.Corpus(20, len(doc))
    treap = lexical_search.Treap(lexical_search.treap(corpus, np.arange(20), hashes, doc), corpus)
    found = sorted(part.tolist() for part in np.split(treap.columns, treap.leaves[1:-1]))
    assert found == sorted([[*range(8)], [*range(8)], [*range(4)], [0, 3, 6], [1, 4, 7], [2]])
