import os

import pytest

from cohortkit.plans import rfm as P
from tests.oracle import assert_same

CASES = [
    (P.transactions_view, P.TRANSACTIONS_VIEW_SQL),
    (P.input_checks, P.INPUT_CHECKS_SQL),
    (P.snapshot_date, P.SNAPSHOT_DATE_SQL),
    (P.monetary_quartiles, P.MONETARY_QUARTILES_SQL),
    (P.recency_quartiles, P.RECENCY_QUARTILES_SQL),
    (P.frequency_quartiles, P.FREQUENCY_QUARTILES_SQL),
    (P.tenure_quartiles, P.TENURE_QUARTILES_SQL),
    (P.rfm_metrics, P.RFM_METRICS_SQL),
    (P.rfm_segmentation, P.RFM_SEGMENTATION_SQL),
    (P.rfm_known_customers, P.RFM_KNOWN_CUSTOMERS_SQL),
    (P.eligible_customers, P.ELIGIBLE_CUSTOMERS_SQL),
    (P.segment_sizes, P.SEGMENT_SIZES_SQL),
    (P.tier_counts, P.TIER_COUNTS_SQL),
    (P.spend_quartile_means, P.SPEND_QUARTILE_MEANS_SQL),
    (P.spend_quartile_mins, P.SPEND_QUARTILE_MINS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rfm_jobs_match_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), tables, sql)
