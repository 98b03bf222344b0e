import os

import pytest

from cohortkit.plans import cohorts as P
from tests.oracle import assert_same

CASES = [
    (P.cohort_counts, P.COHORT_COUNTS_SQL),
    (P.cohort_sizes, P.COHORT_SIZES_SQL),
    (P.cohort_retention, P.COHORT_RETENTION_SQL),
    (P.customer_cohorts, P.CUSTOMER_COHORTS_SQL),
    (P.retention_matrix, P.RETENTION_MATRIX_SQL),
    (P.retention_count_matrix, P.RETENTION_COUNT_MATRIX_SQL),
    (P.retention_heatmap, P.RETENTION_HEATMAP_SQL),
    (P.retention_curves, P.RETENTION_CURVES_SQL),
    (P.retention_long, P.RETENTION_LONG_SQL),
    (P.monthly_active_customers, P.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (P.cohort_spend, P.COHORT_SPEND_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_cohort_jobs_match_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), tables, sql)


def test_retention_laws(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    cells = P.cohort_retention(spark, tables)
    assert cells.where("cohort_index = 1 AND retention_pct <> 100").count() == 0
    sizes = P.cohort_sizes(spark, tables).groupBy().sum("cohort_size").first()[0]
    customers = spark.read.parquet(os.path.join(tables, "invoice_lines.parquet")).where(
        "invoice_ts IS NOT NULL").select("customer_id").distinct().count()
    assert sizes == customers
