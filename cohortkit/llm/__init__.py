"""Preparation of text corpora for language-model training, as Spark jobs."""
