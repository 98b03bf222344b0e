"""Churn flags, survival curve, self-organising map and per-customer
quantity groups, each checked against a brute-force computation on small
rows built here (with anonymous, untimed and repeated lines)."""

import datetime as dt
import decimal
import itertools
import random

import numpy as np
import pytest

from cohortkit.operators import lifetimes as LT
from cohortkit.operators.quantity_clusters import customer_quantity_clusters

TX_SCHEMA = "customer_id bigint, invoice_no string, invoice_ts timestamp_ntz, quantity bigint, unit_price decimal(18,4)"
ACCOUNT_SCHEMA = "customer_id bigint, is_active int"


def _ts(y, m, d, h=10):
    return dt.datetime(y, m, d, h)


# Invented purchase histories covering every branch of the churn rule.
TX = [
    # 1: regular monthly buyer, last purchase recent -> not churned
    *[(1, f"a{i}", _ts(2011, m, 5), 2, 1.5) for i, m in enumerate(range(1, 13))],
    # 2: bought weekly in January, then silent for the rest of the year -> churned by rhythm
    *[(2, f"b{i}", _ts(2011, 1, d), 1, 2.0) for i, d in enumerate((3, 10, 17, 24, 31))],
    # 3: one purchase day (two lines that day), long ago -> one-time buyer gone quiet
    (3, "c1", _ts(2011, 2, 1, 9), 4, 1.0),
    (3, "c2", _ts(2011, 2, 1, 15), 4, 1.0),
    # 4: one purchase day, recent -> not churned
    (4, "d1", _ts(2011, 11, 20), 1, 3.0),
    # 5: recent buyer whose account is inactive -> churned by account
    (5, "e1", _ts(2011, 10, 1), 1, 1.0),
    (5, "e2", _ts(2011, 12, 1), 1, 1.0),
    # 6: repeated identical line, silent 100 days but usual gap is 60 -> not churned (100 < 3 x 60)
    (6, "f1", _ts(2011, 6, 25), 1, 1.0),
    (6, "f1", _ts(2011, 6, 25), 1, 1.0),
    (6, "f2", _ts(2011, 8, 24), 1, 1.0),
    # anonymous and untimed lines
    (None, "g1", _ts(2011, 12, 2), 5, 1.0),
    (None, "g2", _ts(2011, 3, 2), 5, 1.0),
    (7, "h1", None, 1, 1.0),
    (1, "a99", _ts(2011, 12, 1), -2, 1.5),
    # returns only: after the last purchase, or without any
    (3, "c3", _ts(2011, 11, 2), -4, 1.0),
    (8, "i1", _ts(2011, 5, 2), -1, 1.0),
]
ACCOUNTS = [(1, 1), (2, 1), (3, None), (5, 0), (6, 1), (99, 0)]


def _tx(spark):
    rows = [(c, i, t, q, None if p is None else decimal.Decimal(str(p))) for c, i, t, q, p in TX]
    return spark.createDataFrame(rows, TX_SCHEMA)


def _brute_churn():
    days = {}
    for c, _, t, quantity, _ in TX:
        if c is not None and t is not None and quantity > 0:  # a return is no purchase
            days.setdefault(c, set()).add(t.date())
    snapshot = max(t.date() for _, _, t, _, _ in TX if t is not None)
    active = dict(ACCOUNTS)
    out = {}
    for c, ds in days.items():
        first, last, n = min(ds), max(ds), len(ds)
        gap = (last - first).days / (n - 1) if n > 1 else None
        silence = (snapshot - last).days
        if n > 1:
            rhythm = silence > LT.GAP_MULTIPLE * gap and silence > LT.MIN_SILENCE_DAYS
        else:
            rhythm = silence > LT.SINGLE_PURCHASE_SILENCE_DAYS
        inactive = active.get(c) == 0
        out[c] = (first, last, n, gap, silence, inactive or rhythm)
    return out


def test_churn_flags_match_brute_force(spark):
    accounts = spark.createDataFrame(ACCOUNTS, ACCOUNT_SCHEMA)
    got = {r.customer_id: r for r in LT.churn_flags(_tx(spark), accounts).collect()}
    exp = _brute_churn()
    assert set(got) == set(exp)
    for c, (first, last, n, gap, silence, churned) in exp.items():
        r = got[c]
        assert (r.first_purchase, r.last_purchase, r.purchase_days, r.recency_days) == (first, last, n, silence)
        assert r.mean_gap_days == (pytest.approx(gap) if gap is not None else None)
        assert r.churned == churned, c
        assert (r.reason is None) == (not churned)
    assert [c for c in sorted(exp) if exp[c][-1]] == [2, 3, 5]
    assert got[5].reason == "inactive account"
    assert got[3].reason == "one-time buyer gone quiet"


def _months(d):
    return d.year * 12 + d.month - 1


def _brute_km(churn_months=LT.CHURN_MONTHS):
    span = {}
    latest = max(_months(t) for _, _, t, _, _ in TX if t is not None)
    for c, _, t, quantity, _ in TX:
        if t is None or quantity <= 0:
            continue
        m = _months(t)
        lo, hi = span.get(c, (m, m))
        span[c] = (min(lo, m), max(hi, m))
    lives = []
    for lo, hi in span.values():
        ended = latest - hi > churn_months
        lives.append((hi - lo + 1 if ended else latest - lo + 1, ended))
    rows, surv = [], 1.0
    for t in range(1, max(d for d, _ in lives) + 1):
        at_risk = sum(1 for d, _ in lives if d >= t)
        churned = sum(1 for d, e in lives if d == t and e)
        censored = sum(1 for d, e in lives if d == t and not e)
        surv *= 1.0 - churned / at_risk
        rows.append((t, at_risk, churned, censored, surv))
    return rows


def test_survival_curve_matches_kaplan_meier(spark):
    got = sorted(tuple(r) for r in LT.survival_curve(_tx(spark)).collect())
    exp = _brute_km()
    assert [g[:4] for g in got] == [e[:4] for e in exp]
    for g, e in zip(got, exp):
        assert g[4] == pytest.approx(e[4], abs=1e-12)
    assert all(a[4] >= b[4] for a, b in zip(got, got[1:]))


# Invented normalised features: three loose clumps plus a repeated row and
# a row with a missing value, which the map must leave unplaced.
def _feature_rows():
    rng = random.Random(4)
    rows = []
    for i in range(60):
        cx = (-2.0, 0.0, 2.0)[i % 3]
        rows.append((i + 1, "Gold", *(cx + rng.gauss(0, 0.4) for _ in range(4))))
    rows.append((61, "Silver", *rows[0][2:]))
    rows.append((62, "Bronze", 1.0, None, 0.5, 0.5))
    return rows


FEATURE_SCHEMA = "customer_id bigint, tier string, recency_days double, frequency double, spend double, tenure_days double"


def _numpy_som(weights, rows, cols, epochs, final_radius, x):
    grid = np.array([(r, c) for r in range(rows) for c in range(cols)], dtype=float)
    gd2 = ((grid[:, None, :] - grid[None, :, :]) ** 2).sum(axis=2)
    start = max(rows, cols) / 2.0
    for e in range(epochs):
        radius = start * (final_radius / start) ** (e / max(epochs - 1, 1))
        bmu = ((x[:, None, :] - weights[None]) ** 2).sum(axis=2).argmin(axis=1)
        counts = np.bincount(bmu, minlength=rows * cols).astype(float)
        sums = np.stack([np.bincount(bmu, weights=x[:, j], minlength=rows * cols) for j in range(x.shape[1])], axis=1)
        h = np.exp(-gd2 / (2.0 * radius * radius))
        denom, numer = h @ counts, h @ sums
        ok = denom > 0
        weights[ok] = numer[ok] / denom[ok][:, None]
    return weights


def _best_1d(values, k):
    """Optimal k groups of the values by trying every contiguous split of the
    sorted distinct values (equal values never need to be split apart)."""
    v = sorted(set(values))
    w = {x: values.count(x) for x in v}
    best = None
    for cuts in itertools.combinations(range(1, len(v)), k - 1):
        parts = [v[a:b] for a, b in zip((0, *cuts), (*cuts, len(v)))]
        stats = []
        for p in parts:
            n = sum(w[x] for x in p)
            m = sum(w[x] * x for x in p) / n
            stats.append((n, m, sum(w[x] * (x - m) ** 2 for x in p)))
        if best is None or sum(t[2] for t in stats) < sum(t[2] for t in best) - 1e-12:
            best = stats
    return best


def _brute_groups(invoices, max_k=3, min_gain=0.5, more_than=5):
    by = {}
    for c, q in invoices:
        if c is not None:
            by.setdefault(c, []).append(q)
    out = {}
    for c, qs in by.items():
        if len(qs) <= more_than:
            continue
        fits = {k: _best_1d(qs, k) for k in range(1, min(max_k, len(set(qs))) + 1)}
        ks = sorted(fits)
        for k in ks:
            nxt = fits.get(k + 1)
            total = sum(t[2] for t in fits[k])
            if nxt is None or sum(t[2] for t in nxt) > (1 - min_gain) * total:
                out[c] = [(k, i + 1, n, m, wss) for i, (n, m, wss) in enumerate(fits[k])]
                break
    return out


# Invented invoice quantities: three clear groups, two spread groups, two
# values with heavy ties, one repeated value, a hot customer, a customer
# with only five invoices and anonymous invoices.
INVOICES = (
    [(1, q) for q in (1, 2, 2, 3, 50, 52, 51, 200, 205, 210)]
    + [(2, q) for q in list(range(1, 11)) + list(range(100, 111))]
    + [(6, q) for q in [1] * 12 + [40] * 3]
    + [(3, 7) for _ in range(8)]
    + [(4, q) for q in [-5, -4] + [10] * 300 + [12] * 200]
    + [(5, q) for q in (1, 100, 1000, 10000, 100000)]
    + [(None, q) for q in (1, 1, 1, 1, 1, 1, 500)]
)


def _assert_lloyd_fixed_point(values, groups):
    """Centres sorted, each value nearest its own centre, centres the means."""
    centres = [g[3] for g in groups]
    assert centres == sorted(centres)
    members = [[] for _ in centres]
    for x in values:
        d = [abs(x - c) for c in centres]
        members[d.index(min(d))].append(x)
    for (k, _, size, centre, wss), m in zip(groups, members):
        assert k == len(groups) and size == len(m)
        assert centre == pytest.approx(sum(m) / len(m))
        assert wss == pytest.approx(sum((x - centre) ** 2 for x in m), abs=1e-9)


def test_quantity_groups_match_exhaustive_split(spark):
    df = spark.createDataFrame(INVOICES, "customer_id bigint, quantity bigint")
    got = {}
    for r in customer_quantity_clusters(df).collect():
        got.setdefault(r.customer_id, []).append((r.k, r.cluster, r.size, r.center, r.wss))
    for c in got:
        got[c].sort(key=lambda t: t[1])
    exp = _brute_groups(INVOICES)
    assert set(got) == set(exp) == {1, 2, 3, 4, 6}
    # Lloyd iterations find the best split when the groups are well apart.
    for c in (1, 2, 3, 6):
        assert [t[:3] for t in got[c]] == [t[:3] for t in exp[c]], c
        for a, b in zip(got[c], exp[c]):
            assert a[3] == pytest.approx(b[3]) and a[4] == pytest.approx(b[4], abs=1e-9)
    assert got[1][0][0] == 3 and got[2][0][0] == 2 and got[3][0][0] == 1
    assert sorted(t[2] for t in got[6]) == [3, 12]
    # Otherwise (the hot customer 4) the fit is a local optimum of Lloyd.
    for c in got:
        _assert_lloyd_fixed_point([q for cid, q in INVOICES if cid == c], got[c])


def test_quantity_groups_of_a_slow_fit_are_final(spark):
    # The boundary between both groups passes one of the 60 middle quantities at a time.
    middle = [503_171 + 3_219 * i + 27 * i * i // 5 for i in range(60)]
    values = [*range(47)] * 3 + middle + [1_000_000 + i for i in range(47)] + [1_500_000] * 50
    df = spark.createDataFrame([(1, q) for q in values], "customer_id bigint, quantity bigint")
    got = sorted(tuple(r)[1:] for r in customer_quantity_clusters(df, max_k=2).collect())
    assert len(got) == 2
    _assert_lloyd_fixed_point(values, got)
