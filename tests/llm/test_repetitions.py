"""Periodic runs against every period tried at every place."""

from __future__ import annotations

import random
import re

import pytest

from cohortkit.llm import jobs, repetitions


def all_runs(words, least=24, times=3):
    found = {}
    for period in range(1, len(words) // times + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - i
            if end > i and length >= max(least, times * period):
                found.setdefault((i, length), period)
            i = max(end, i + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda x: (x[0], x[2]))


def made_up_words(dice):
    """Made-up texts in which some stretches repeat themselves, also within each other."""
    words = [dice.randrange(dice.choice((1, 2, 3, 50))) for _ in range(dice.randrange(160))]
    for _ in range(dice.randrange(4)):
        if words:
            start, period = dice.randrange(len(words)), dice.randrange(1, 15)
            for i in range(start + period, min(len(words), start + dice.randrange(90))):
                words[i] = words[i - period]
    return words


def test_runs_of_a_sequence():
    dice, total = random.Random(5), 0
    for _ in range(600):
        words = made_up_words(dice)
        expected = all_runs(words)
        total += len(expected)
        assert sorted(repetitions.runs(words, 24, 3), key=lambda x: (x[0], x[2])) == expected
    assert total > 200


def test_texts_without_their_runs(spark):
    dice = random.Random(6)
    texts = [" ".join(f"w{x}" for x in made_up_words(dice)) for _ in range(200)]
    texts += [None, "", " \n", "a " * 23, "a\t" * 24, " b" * 5000, "x y z\n" * 8 + "x y", "é " * 30 + "É " * 30]
    docs = spark.createDataFrame([(i % 150, text, i) for i, text in enumerate(texts)], "doc_id long, text string, Runs int").repartition(3)
    docs = docs.withColumn("number", docs.Runs)
    found = repetitions.collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "number", "runs"]
    rows = {row.number: row for row in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = all_runs(words)
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert [tuple(run) for run in rows[i].runs] == expected
        assert rows[i].text == " ".join(word for k, word in enumerate(words) if k not in dropped)


def test_report_names_the_run_with_most_periods(spark):
    text = "a b " * 15 + "c " * 40 + "d e f g " * 6 + "c " * 40
    rows = spark.createDataFrame([(1, text), (2, "plain"), (None, None)], "doc_id long, text string")
    found = {row.doc_id: row for row in jobs.repetition_report(rows).collect()}
    assert found[1][1:6] == (4, 30, 40, 1, 40_000)
    assert found[2][1:6] == (0, None, None, None, None)
    # The digest of nothing.
    assert found[2].runs_sha256 == found[None].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert jobs.repetition_report(rows.limit(0)).count() == 0


def test_short_runs_are_refused(spark):
    with pytest.raises(ValueError):
        repetitions.collapse_runs(spark.createDataFrame([], "doc_id long, text string"), least=10)
