"""Forecasts of what customers will buy, from models fitted to all of them.

Purchases follow the beta-geometric/NBD model: an active customer buys at a
rate of their own and may leave for good after any purchase. The value of a
purchase follows the gamma-gamma model: customers differ in their mean value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.common import materialize
from cohortkit.operators.likelihood import lgamma, log_rising, maximize, mean_likelihoods

#: Points at which the chance to leave is averaged over.
NODES = 48


@dataclass(frozen=True)
class Fit:
    """Fitted parameters of a model, by name, and the mean log-likelihood of a customer."""

    model: str
    parameters: dict[str, float]
    log_likelihood: float


def fits_table(spark: SparkSession, fits: list[Fit]) -> DataFrame:
    """One row per model and parameter."""
    rows = [(fit.model, name, value, fit.log_likelihood) for fit in fits for name, value in fit.parameters.items()]
    return spark.createDataFrame(rows, "model string, parameter string, value double, log_likelihood double")


# Purchases ------------------------------------------------------------------

def purchase_histories(lines: DataFrame) -> DataFrame:
    """``repeats``, ``span_days`` and ``age_days`` of every known customer with a purchase date.

    A purchase date is a day with a line of positive quantity. Days are made
    distinct before customers meet, so a customer has at most one row per day.
    """
    day = F.to_date("invoice_ts").alias("day")
    snapshot = lines.agg(F.max(F.to_date("invoice_ts"))).first()[0]
    days = lines.where("customer_id is not null and quantity > 0 and invoice_ts is not null").select("customer_id", day).distinct()
    found = days.groupBy("customer_id").agg(F.count("*").alias("dates"), F.min("day").alias("first"), F.max("day").alias("last"))
    return found.select(
        "customer_id",
        (F.col("dates") - 1).alias("repeats"),
        F.datediff("last", "first").cast("long").alias("span_days"),
        F.datediff(F.lit(snapshot).cast("date"), "first").cast("long").alias("age_days"),
    )


def _survival_terms(logs: np.ndarray, repeats: np.ndarray, span: np.ndarray, age: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of the weights of being active still, and of having left after the last purchase."""
    r, alpha, a, b = np.exp(logs)
    active = -r * np.log1p(age / alpha) - repeats * np.log(alpha + age)
    with np.errstate(divide="ignore"):
        left = np.log(a) - np.log(np.maximum(b + repeats - 1, 0)) - r * np.log1p(span / alpha) - repeats * np.log(alpha + span)
    return active, np.where(repeats > 0, left, -np.inf)


def _purchase_likelihood(logs: np.ndarray, rows: dict[str, np.ndarray]) -> np.ndarray:
    r, alpha, a, b = np.exp(logs)
    x = rows["repeats"]
    return log_rising(r, x) + log_rising(b, x) - log_rising(a + b, x) + np.logaddexp(*_survival_terms(logs, x, rows["span_days"], rows["age_days"]))


def fit_purchases(histories: DataFrame) -> Fit:
    """The purchase model with the highest likelihood; equal histories count as one row."""
    states = materialize(histories.groupBy("repeats", "span_days", "age_days").agg(F.count("*").alias("times")))
    if states.isEmpty():
        return Fit("purchases", dict.fromkeys(("r", "alpha", "a", "b")), None)
    starts = [np.log([r, alpha, a, b]) for r in (0.3, 2) for alpha in (5, 50, 500) for a in (0.1, 1) for b in (1, 10)]
    best, height = maximize(lambda points: mean_likelihoods(states, _purchase_likelihood, points), starts)
    return Fit("purchases", dict(zip(("r", "alpha", "a", "b"), np.exp(best).tolist())), height)


def _beta_nodes(a: float, b: float) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights whose weighted sum is the mean of a smooth function of a Beta(a, b) variable.

    They are the eigenvalues of the Jacobi polynomials' recurrence, and the
    squares of the first components of its eigenvectors.
    """
    n, s = np.arange(1, NODES), a + b - 2
    middle = np.concatenate([[(a - b) / (s + 2)], (a - b) * s / ((2 * n + s) * (2 * n + s + 2))])
    # At n = 1 a factor of numerator and denominator cancels out, which may be 0.
    ratio = np.where(n == 1, 1.0, (n + s) / np.where(n == 1, 1.0, 2 * n + s - 1))
    beside = 4 * n * (n + b - 1) * (n + a - 1) * ratio / ((2 * n + s) ** 2 * (2 * n + s + 1))
    nodes, vectors = np.linalg.eigh(np.diag(middle) + np.diag(np.sqrt(beside), 1) + np.diag(np.sqrt(beside), -1))
    return np.clip((1 + nodes) / 2, 1e-300, 1), vectors[0] ** 2


def expected_purchases(fit: Fit, repeats: np.ndarray, span: np.ndarray, age: np.ndarray, days: int) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each customer is still active, and their expected purchase dates in the next ``days``."""
    r, alpha, a, b = fit.parameters.values()
    active, left = _survival_terms(np.log([r, alpha, a, b]), repeats, span, age)
    chance = np.exp(active - np.logaddexp(active, left))
    expected = np.zeros(len(repeats))
    for x in np.unique(repeats).tolist():
        # An active customer with a chance p to leave buys (1 - (1 + p z)^-(r + x)) / p times on average.
        own = repeats == x
        p, weights = _beta_nodes(a, b + x)
        z = days / (alpha + age[own])
        expected[own] = -np.expm1(-(r + x) * np.log1p(z[:, None] * p)) / p @ weights
    return chance, chance * expected


def forecast_purchases(histories: DataFrame, fit: Fit, days: int) -> DataFrame:
    """``histories`` with ``p_active`` and ``expected_purchases`` in the ``days`` after the snapshot."""

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            columns = (rows[name].to_numpy() for name in ("repeats", "span_days", "age_days"))
            rows["p_active"], rows["expected_purchases"] = expected_purchases(fit, *columns, days)
            yield rows

    schema = "customer_id long, repeats long, span_days long, age_days long, p_active double, expected_purchases double"
    return histories.select("customer_id", "repeats", "span_days", "age_days").mapInPandas(forecast, schema)


# Values ---------------------------------------------------------------------

def purchase_values(lines: DataFrame) -> DataFrame:
    """``valued_dates`` and ``mean_value`` of the customers with lines that have a positive quantity and price."""
    sold = lines.where("customer_id is not null and quantity > 0 and unit_price > 0 and invoice_ts is not null")
    value = F.sum(F.col("quantity") * F.col("unit_price")).alias("value")
    days = sold.groupBy("customer_id", F.to_date("invoice_ts").alias("day")).agg(value)
    return days.groupBy("customer_id").agg(
        F.count("*").alias("valued_dates"), (F.sum("value").cast("double") / F.count("*")).alias("mean_value")
    )


def _value_likelihood(logs: np.ndarray, rows: dict[str, np.ndarray]) -> np.ndarray:
    p, q, g = np.exp(logs) + [0, 1, 0]
    n, m = rows["valued_dates"], rows["mean_value"]
    level = log_rising(q, p * n) - lgamma(p * n) - np.log(m)
    return level - q * np.log1p(n * m / g) + p * n * np.log(n * m / (g + n * m))


def fit_values(values: DataFrame) -> Fit:
    """The spend model with the highest likelihood."""
    rows = materialize(values.select("valued_dates", "mean_value", F.lit(1).alias("times")))
    usual = rows.agg(F.median("mean_value")).first()[0]
    if usual is None:
        return Fit("values", dict.fromkeys(("p", "q", "g")), None)
    starts = [np.log([p, q, usual * scale]) for p in (0.5, 5) for q in (0.5, 3) for scale in (0.1, 1, 10)]
    best, height = maximize(lambda points: mean_likelihoods(rows, _value_likelihood, points), starts)
    return Fit("values", dict(zip(("p", "q", "g"), (np.exp(best) + [0, 1, 0]).tolist())), height)


def expected_values(customers: DataFrame, fit: Fit) -> DataFrame:
    """``customers`` with ``expected_value``, that of their next purchase dates; null ``valued_dates`` become 0."""
    p, q, g = (F.lit(value).cast("double") for value in fit.parameters.values())
    n = F.coalesce("valued_dates", F.lit(0))
    expected = p * (g + n * F.coalesce("mean_value", F.lit(0.0))) / (p * n + q - 1)
    return customers.withColumns({"valued_dates": n.cast("long"), "expected_value": expected})
