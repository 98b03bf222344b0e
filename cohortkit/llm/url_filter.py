"""A URL filter: host and path rules, and a classifier for what no rule covers.

The classifier is a logistic regression on hashed character n-grams of host
and path. It is trained from a small labelled URL table; without one, the URLs
that the rules decide serve as examples, so the rules' sense carries over to
similar hosts and paths.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.line_dedup import CAPITALS
from cohortkit.llm.tables import other_columns, packed, unpacked

#: Lengths of the character n-grams, the number of weights, and the URLs that a model is fitted to, at most.
SIZES = (3, 4, 5)
BUCKETS = 1 << 15
SAMPLE = 5000


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts as given."""

    verdict: str  #: "allow" or "block"
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as text, such as ``example.com/en/``."""
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    # Built from the shortest rule out, so that the longest is asked first.
    for rule in sorted(rules, key=lambda rule: (len(rule.name), rule.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        best = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(best)
    return best


def windows(text: Column, size: int) -> Column:
    """Every run of ``size`` characters; none in a shorter text."""
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    found = F.transform(starts, lambda start: F.substring(text, start, F.lit(size)))
    return F.when(F.length(text) >= size, found).otherwise(F.array().cast("array<string>"))


def character_ngrams(host: Column, path: Column) -> Column:
    """All n-grams of host and path; marks at the ends tell the two and their edges apart."""
    marked = [F.concat(F.lit("^"), host, F.lit("$")), F.concat(F.lit("~"), path, F.lit("$"))]
    return F.concat(*(windows(part, size) for part in marked for size in SIZES))


def fit(labelled: DataFrame, sample: int = SAMPLE) -> PipelineModel | None:
    """Learn from ``labelled`` (url, verdict) the chance that a URL is to be blocked.

    Up to ``sample`` rows are used, chosen by a hash of the URL. Rows without
    a URL or with another verdict than allow or block are ignored. Without any
    row there is no model.
    """
    rows = labelled.where("url is not null and verdict in ('allow', 'block')").select("url", "verdict").distinct()
    rows = rows.orderBy(F.xxhash64("url"), "url", "verdict").limit(sample)
    grams = rows.select(
        (F.col("verdict") == "block").cast("double").alias("label"),
        character_ngrams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams"),
    )
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features")
    examples = hashing.transform(grams).cache()
    try:
        if examples.isEmpty():
            return None
        return PipelineModel([hashing, LogisticRegression(maxIter=30, regParam=0.01).fit(examples)])
    finally:
        examples.unpersist()


def filter_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """A verdict for every row's ``url``: that of the longest rule that fits, else the classifier's.

    All columns of ``pages``, and ``host``, ``path``, ``rule`` (null where the
    classifier decides), ``verdict`` (allow or block) and ``block_score``, the
    classifier's chance for block (null where a rule decides). Input columns
    with these names are replaced. A null URL, or one without ``://``, has an
    empty host and path. Without any labelled URL, whatever no rule blocks is
    allowed. Repeated rows get equal verdicts; an empty table gives no rows.
    """
    names = other_columns(pages, {"url", "host", "path", "rule", "verdict", "block_score"})
    rows = pages.select("url", packed(pages, names).alias("rest"))
    rows = rows.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    rows = rows.withColumn("decided", matching_rule(rules, F.col("host"), F.col("path")))
    if labelled is None:
        labelled = rows.where("decided is not null").select("url", "decided.verdict")
    model = fit(labelled)
    if model is None:
        scored = rows.withColumn("chance", F.lit(0.0))
    else:
        scored = model.transform(rows.withColumn("grams", character_ngrams(F.col("host"), F.col("path")))).withColumn(
            "chance", vector_to_array("probability")[1]
        )
    return scored.select(
        *unpacked(names),
        "url",
        "host",
        "path",
        "decided.rule",
        F.coalesce("decided.verdict", F.when(F.col("chance") > 0.5, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("decided").isNull(), F.col("chance")).alias("block_score"),
    )
