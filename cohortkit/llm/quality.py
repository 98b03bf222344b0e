"""A text quality classifier: logistic regression on hashed word n-grams.

A document is the relative frequency of its words, marks and pairs of
neighbours, hashed into a fixed number of weights. The weights are learnt with
follow-the-regularised-leader updates, one labelled document at a time, and a
text is scored with one sparse dot product inside the tasks that read it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import LOWER, SPACE_BYTES, SYMBOL_BYTES, Texts, mixed, slices, span_hashes, spans

#: Weights of the model; n-grams share them by hash.
BUCKETS = 1 << 18
#: Labelled documents that a model is fitted to, at most.
SAMPLE = 6000
#: A text's relative frequencies are multiplied by this, so that usual steps suit them.
SCALE = 20.0


class Model(NamedTuple):
    """Weights by bucket, and the intercept."""

    weights: np.ndarray
    intercept: float


def features(found: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of several texts, and where those of each text begin.

    Words are runs of letters and digits, marks are runs of other visible
    characters. Each gives four n-grams: itself, with the one before, and both
    again by form, which tells capitals, marks and repetition from other words.
    """
    kind = np.where(SPACE_BYTES[found.data], 0, np.where(SYMBOL_BYTES[found.data], 1, 2))
    pieces = [spans(kind == k, found.offsets) for k in (1, 2)]
    starts, ends = (np.concatenate(x) for x in zip(*pieces, strict=True))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    hashes = span_hashes(found.data, starts, ends)
    first = np.searchsorted(starts, found.offsets)
    # The written form of a word, whatever the word: all capitals or not.
    capital = (found.data[starts] != LOWER[found.data[starts]]) & (found.data[ends - 1] != LOWER[found.data[ends - 1]])
    form = np.where(SYMBOL_BYTES[found.data[starts]], hashes, capital.astype(np.uint64))
    opening = first[:-1][first[:-1] < len(hashes)]
    word_before, form_before = np.roll(hashes, 1), np.roll(form, 1)
    word_before[opening], form_before[opening] = 0, 2
    again = np.where(hashes == word_before, np.uint64(7), np.uint64(5))
    pairs = mixed(word_before + np.uint64(1)) + hashes
    forms = mixed(form_before + again) + form
    grams = np.stack([hashes, mixed(pairs), mixed(form + np.uint64(3)), mixed(forms)], axis=1)
    return (grams.ravel() % np.uint64(BUCKETS)).astype(np.int64), first * 4


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    passes: int = 4,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.002,
    l2: float = 0.01,
) -> Model:
    """Fit weights to (buckets, values) examples by follow-the-regularised-leader proximal updates.

    Without examples all weights are 0, and every score is one half.
    """
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        held = z[at]
        return np.where(
            np.abs(held) <= l1, 0.0, (np.sign(held) * l1 - held) / ((beta + np.sqrt(n[at])) / alpha + l2)
        )

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at, values = examples[i]
            now = weights(at)
            chance = 1 / (1 + np.exp(-np.clip(now @ values, -35, 35)))
            slope = (chance - labels[i]) * values
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * now
            n[at] += slope**2
    found = weights(slice(None))
    return Model(found[:-1], float(found[-1]))


def counted(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One text's distinct buckets and scaled relative frequencies, with the intercept's 1 at the end."""
    at, times = np.unique(buckets, return_counts=True)
    return np.append(at, BUCKETS), np.append(times * (SCALE / max(1, len(buckets))), 1.0)


def labelled_examples(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The features and label of up to ``sample`` labelled documents, chosen by a hash of their doc_id."""
    chosen = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in slices(batches):
            buckets, first = features(found)
            pairs = [counted(buckets[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    rows.column("label").cast(pa.int32()),
                    pa.array([at.astype(np.int32).tobytes() for at, _ in pairs], pa.binary()),
                    pa.array([values.astype(np.float32).tobytes() for _, values in pairs], pa.binary()),
                ],
                ["doc_id", "label", "buckets", "values"],
            )

    # At most ``sample`` rows of two numbers: small enough for every executor.
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(extract, "doc_id long, label int, buckets binary, values binary")
    )


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn to tell label 1 from label 0 from ``labels`` (doc_id, label) of documents (doc_id, text).

    The fit sees at most ``sample`` documents, so it costs the same at any
    size of the corpus. Labels without a document, or without an id or a
    value, are ignored.
    """
    rows = sorted(labelled_examples(docs, labels, sample).collect(), key=lambda row: row.doc_id)
    examples = [(np.frombuffer(r.buckets, np.int32), np.frombuffer(r["values"], np.float32)) for r in rows]
    return follow_the_leader(examples, [row.label for row in rows])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` and ``score``, the chance between 0 and 1 that a text has label 1.

    A null or empty text gets the score of the intercept alone. An input
    column named ``score`` is replaced. Repeated rows get equal scores.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model)
    names = [name for name in docs.columns if name.lower() != "score"]
    rows = docs.select(*(F.col(f"`{name}`") for name in names))
    text = next(name for name in names if name.lower() == "text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt = weights.value
        for part, found in slices(batches, text):
            buckets, first = features(found)
            sums = np.concatenate([[0.0], np.cumsum(learnt.weights[buckets])])
            means = (sums[first[1:]] - sums[first[:-1]]) * (SCALE / np.maximum(1, np.diff(first)))
            chance = 1 / (1 + np.exp(-np.clip(means + learnt.intercept, -35, 35)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chance)], [*names, "score"])

    schema = rows.withColumn("score", F.lit(0.0)).schema
    return rows.mapInArrow(scored, schema)
