"""Purchase and spend models against direct computations."""

import datetime
import math
import os
import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from cohortkit.operators import purchase_models as P
from cohortkit.plans import forecasts

log_gamma = math.lgamma


def purchase_likelihood(point, rows):
    r, alpha, a, b = point
    total = 0.0
    for x, t, age in rows:
        common = log_gamma(r + x) + r * math.log(alpha) + log_gamma(a + b) + log_gamma(b + x)
        common -= log_gamma(r) + log_gamma(b) + log_gamma(a + b + x)
        u = (alpha + age) ** -(r + x)
        v = a / (b + x - 1) * (alpha + t) ** -(r + x) if x else 0
        total += common + math.log(u + v)
    return total / len(rows)


def value_likelihood(point, rows):
    p, q, g = point
    total = 0.0
    for n, m in rows:
        total += log_gamma(p * n + q) - log_gamma(p * n) - log_gamma(q) + q * math.log(g)
        total += (p * n - 1) * math.log(m) + p * n * math.log(n) - (p * n + q) * math.log(g + n * m)
    return total / len(rows)


def climbed(height, point):
    """The highest value that ever smaller moves of one or two parameters reach."""
    best, step = height(point), 0.3
    while step > 1e-4:
        moved = False
        for i in range(len(point)):
            for j in range(len(point)):
                for up in (1 + step, 1 / (1 + step)):
                    for other in (1, 1 + step, 1 / (1 + step)):
                        trial = list(point)
                        trial[i] *= up
                        trial[j] *= other if j != i else 1
                        if min(trial) > 0 and (now := height(trial)) > best:
                            best, point, moved = now, trial, True
        step = step if moved else step / 2
    return best


def test_fits_reach_the_highest_likelihood(spark):
    dice = random.Random(8)
    histories, values = [], []
    for i in range(150):
        rate, leave, age = dice.gammavariate(0.8, 1 / 30), dice.betavariate(1.2, 4), dice.randrange(1, 500)
        day, days = 0, []
        while (day := day + max(1, round(dice.expovariate(rate)))) <= age:
            days.append(day)
            if dice.random() < leave:
                break
        histories.append((i, len(days), max(days, default=0), age))
        usual = dice.gammavariate(3, 20)
        values.append((len(days) + 1, sum(dice.gammavariate(2, usual) for _ in range(len(days) + 1)) / (len(days) + 1)))
    fit = P.fit_purchases(spark.createDataFrame(histories, "customer_id long, repeats long, span_days long, age_days long"))
    rows = [row[1:] for row in histories]
    point = list(fit.parameters.values())
    assert purchase_likelihood(point, rows) == pytest.approx(fit.log_likelihood, abs=1e-9)
    assert climbed(lambda x: purchase_likelihood(x, rows), point) - fit.log_likelihood < 1e-6
    fit = P.fit_values(spark.createDataFrame(values, "valued_dates long, mean_value double"))
    point = list(fit.parameters.values())
    assert value_likelihood(point, values) == pytest.approx(fit.log_likelihood, abs=1e-9)
    assert climbed(lambda x: value_likelihood(x, values) if x[1] > 1 else -math.inf, point) - fit.log_likelihood < 1e-6


def test_fit_of_customers_who_hardly_differ(spark):
    """The likelihood then rises for ever along a ridge, by less and less."""
    dice = random.Random(9)
    values = [(n, sum(dice.gammavariate(2, 40) for _ in range(n)) / n) for n in (dice.randrange(1, 9) for _ in range(150))]
    fit = P.fit_values(spark.createDataFrame(values, "valued_dates long, mean_value double"))
    point = list(fit.parameters.values())
    assert climbed(lambda x: value_likelihood(x, values) if x[1] > 1 else -math.inf, point) - fit.log_likelihood < 1e-6


@pytest.mark.parametrize("point", [(0.4, 6.9, 2.04, 7.0), (0.3, 5.0, 0.2, 0.7), (2.5, 80.0, 1.5, 1.0)])
def test_expected_purchases_match_the_closed_form(point):
    r, alpha, a, b = point
    fit = P.Fit("purchases", dict(zip(("r", "alpha", "a", "b"), point)), 0.0)
    states = [(0, 0, 0), (0, 0, 700), (1, 30, 31), (3, 200, 650), (40, 600, 640), (700, 729, 730)]
    for days in (90, 365):
        chance, expected = P.expected_purchases(fit, *np.array(states, float).T, days)
        for (x, t, age), p, e in zip(states, chance, expected):
            # A hypergeometric series, summed term by term.
            z, term, total, k = days / (alpha + age + days), 1.0, 1.0, 0
            while abs(term) > 1e-17 * abs(total):
                term *= (r + x + k) * (b + x + k) / ((a + b + x - 1 + k) * (k + 1)) * z
                total, k = total + term, k + 1
            gone = a / (b + x - 1) * ((alpha + age) / (alpha + t)) ** (r + x) if x else 0
            value = (a + b + x - 1) / (a - 1) * (1 - ((alpha + age) / (alpha + age + days)) ** (r + x) * total) / (1 + gone)
            assert p == pytest.approx(1 / (1 + gone), rel=1e-9)
            assert e == pytest.approx(value, rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecasts_of_all_customers(spark, data_dir, tmp_path, folder):
    tables = os.path.join(data_dir, folder)
    lines = duckdb.sql(
        f"SELECT customer_id, invoice_ts, quantity, unit_price FROM '{tables}/invoice_lines.parquet'"
    ).fetchall()
    snapshot = max(ts.date() for _, ts, _, _ in lines if ts)
    dates, values = defaultdict(set), defaultdict(lambda: defaultdict(int))
    for customer, ts, quantity, price in lines:
        if customer is not None and ts and quantity > 0:
            dates[customer].add(ts.date())
            if price is not None and price > 0:
                values[customer][ts.date()] += quantity * price
    found = forecasts.purchase_forecast(spark, tables, str(tmp_path / "forecast")).collect()
    assert len(found) == len(dates)
    for row in found:
        own = dates[row.customer_id]
        history = (len(own) - 1, (max(own) - min(own)).days, (snapshot - min(own)).days)
        assert (row.repeats, row.span_days, row.age_days) == history
        assert 0 <= row.p_active <= 1 and 0 <= row.expected_purchases < 90
    assert spark.read.parquet(str(tmp_path / "forecast/forecasts")).count() == len(found)
    assert spark.read.parquet(str(tmp_path / "forecast/model")).count() == 4

    worth = forecasts.customer_lifetime_value(spark, tables, str(tmp_path / "worth")).collect()
    assert {row.customer_id for row in worth} == set(dates)
    for row in worth:
        own = values[row.customer_id]
        assert row.valued_dates == len(own)
        assert row.mean_value == (pytest.approx(float(sum(own.values()) / len(own))) if own else None)
        assert row.lifetime_value == pytest.approx(row.expected_purchases * row.expected_value) and row.lifetime_value > 0
    assert spark.read.parquet(str(tmp_path / "worth")).count() == 7


def test_no_customers(spark, tmp_path):
    schema = "customer_id long, invoice_ts timestamp_ntz, quantity long, unit_price decimal(12,3), invoice_no string"
    lines = spark.createDataFrame([(None, datetime.datetime(2024, 1, 1), 1, None, "x")], schema)
    histories = P.purchase_histories(lines)
    assert P.forecast_purchases(histories, P.fit_purchases(histories), 90).count() == 0
    assert P.fit_values(P.purchase_values(lines)).log_likelihood is None
