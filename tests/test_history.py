import os

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import approx as A
from cohortkit.plans import cohorts as C
from cohortkit.plans import history as H
from cohortkit.plans import rfm as R
from tests.oracle import assert_same

CASES = [
    (H.rfm_monthly_snapshots, H.RFM_MONTHLY_SNAPSHOTS_SQL),
    (H.tier_migration, H.TIER_MIGRATION_SQL),
    (H.cohort_tier_mix, H.COHORT_TIER_MIX_SQL),
    (H.active_customers, H.ACTIVE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_jobs_match_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_scores_within_bounds(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    exact = R.rfm_segmentation(spark, tables)
    approx = A.approx_rfm_scores(spark, tables)
    n = exact.count()
    j = exact.alias("e").join(approx.alias("a"), F.col("e.customer_id").eqNullSafe(F.col("a.customer_id")))
    assert j.count() == n
    for q in ("r_quartile", "f_quartile", "m_quartile", "t_quartile"):
        assert j.where(f"abs(e.{q} - a.{q}) > 1").count() == 0
        assert j.where(f"(e.{q} IS NULL) <> (a.{q} IS NULL)").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_cuts_rank_error(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    metrics = R.rfm_metrics(spark, tables)
    for row in A.approx_quartile_cuts(spark, tables).collect():
        vals = sorted(r[0] for r in metrics.select(row.metric).collect() if r[0] is not None)
        n = len(vals)
        target = -(-row.fraction * n // 1)
        lo = sum(1 for v in vals if v < row.value) + 1
        hi = sum(1 for v in vals if v <= row.value)
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_cohort_counts_close(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    exact = C.cohort_retention(spark, tables)
    approx = A.approx_cohort_counts(spark, tables)
    j = exact.join(approx, ["cohort_month", "cohort_index"], "full")
    assert j.where("active_customers IS NULL OR active_customers_est IS NULL").count() == 0
    assert j.where("abs(active_customers_est - active_customers) > 0.05 * active_customers").count() == 0
