"""Prefix hashes against plain comparisons, and what fingerprints say of equal, edited and other texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from cohortkit.llm import fingerprints
from cohortkit.llm.words import texts


def made_up_text(dice, words):
    return " ".join("".join(dice.choice("abcdeéßñ🙂") for _ in range(dice.randrange(1, 9))) for _ in range(words))


def test_spans_and_common_extensions():
    dice = random.Random(3)
    pair = [made_up_text(dice, 40), made_up_text(dice, 40)]
    pair[1] = pair[1][:30] + pair[0][10:90] + pair[1][30:]
    a, b = (fingerprints.Prefixes(np.array([ord(c) for c in text], np.uint64)) for text in pair)
    starts = np.array([(dice.randrange(len(pair[0])), dice.randrange(len(pair[1]))) for _ in range(500)] + [(10, 30), (50, 70)])
    most = np.minimum(len(pair[0]) - starts[:, 0], len(pair[1]) - starts[:, 1])
    found = fingerprints.common_extension(a, b, starts[:, 0], starts[:, 1], most)
    for (i, j), limit, length in zip(starts.tolist(), most.tolist(), found.tolist()):
        expected = next((k for k in range(limit) if pair[0][i + k] != pair[1][j + k]), limit)
        assert length == expected
    assert found[-2] >= 80


def test_hashes_are_the_polynomials():
    text = "aé🙂\x00b" * 50
    points = np.array([ord(c) for c in text], np.uint64)
    for k, point in enumerate(fingerprints.POINTS):
        prefixes = fingerprints.Prefixes(points, k)
        for start, end in ((0, 250), (17, 18), (100, 233), (9, 9)):
            value = sum((ord(c) + 1) * pow(point, i, fingerprints.PRIME) for i, c in enumerate(text[start:end])) % fingerprints.PRIME
            assert prefixes.span(np.array([start]), np.array([end]))[0] == value


def test_fingerprints_of_equal_edited_and_other_texts(spark):
    dice = random.Random(4)
    rows = []
    for size in [1, 2, 5, 20, 100, 400, 3000] * 8:
        text, other = made_up_text(dice, size), made_up_text(dice, size)
        third = len(text) // 3
        rows.append((text, text[: len(text) - third] + other[:third], other))
    rows += [("", "", "a"), (None, "", "b"), ("same line\n" * 500, "same line\n" * 330 + made_up_text(dice, 300), "x")]
    df = spark.createDataFrame(rows, "text string, edited string, other string").repartition(5)
    found = fingerprints.add_fingerprints(df, {"text": "a", "edited": "b", "other": "c"})
    assert found.columns == ["text", "edited", "other", "a", "b", "c"]
    found = found.withColumns({"near": fingerprints.likeness("a", "b"), "far": fingerprints.likeness("a", "c")}).collect()
    assert len(found) == len(rows)
    for row in found:
        same = (row.text or "") == row.edited
        assert (row.a == row.b) == same and (row.near == 1) == same
        assert 0 <= row.far < 1 and row.near > 0.5
        if len(row.other) > 100:
            assert row.far < 0.2


def test_a_fingerprint_does_not_depend_on_its_neighbours():
    column = ["abc" * 9, None, "", "zz", "é" * 300]
    together = fingerprints.fingerprints(texts(pa.array(column)))
    assert [row.tobytes() for row in together] == [fingerprints.fingerprints(texts(pa.array([x], pa.string())))[0].tobytes() for x in column]


def test_names_that_clash_are_replaced(spark):
    df = spark.createDataFrame([("x", 1, 2)], "text string, Print int, `od.d` int")
    found = fingerprints.add_fingerprints(df, {"text": "print"})
    assert found.columns == ["text", "od.d", "print"]
    assert len(found.first()["print"]) == 2 * (8 + fingerprints.BINS + 2 * len(fingerprints.RUNGS))
    assert fingerprints.add_fingerprints(df.limit(0), {"text": "print"}).count() == 0
