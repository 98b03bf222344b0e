import os

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import profiles as P
from tests.oracle import assert_same

CASES = [
    (P.tier_profile, P.TIER_PROFILE_SQL),
    (P.tier_means, P.TIER_MEANS_SQL),
    (P.population_means, P.POPULATION_MEANS_SQL),
    (P.relative_importance, P.RELATIVE_IMPORTANCE_SQL),
    (P.importance_heatmap, P.IMPORTANCE_HEATMAP_SQL),
    (P.log_metrics_single, P.LOG_METRICS_SINGLE_SQL),
    (P.log_metrics_faceted, P.LOG_METRICS_FACETED_SQL),
    (P.rfm_metrics_long, P.RFM_METRICS_LONG_SQL),
    (P.rfm_normalized_all, P.RFM_NORMALIZED_ALL_SQL),
    (P.rfm_normalized_eligible, P.RFM_NORMALIZED_ELIGIBLE_SQL),
    (P.snake_profile, P.SNAKE_PROFILE_SQL),
    (P.tier_density_single, P.TIER_DENSITY_SINGLE_SQL),
    (P.tier_density_faceted, P.TIER_DENSITY_FACETED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_jobs_match_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), tables, sql)


def test_binned_density_close_to_exact(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    exact = P.tier_density_single(spark, tables).withColumnRenamed("density", "d_exact")
    approx = P.approx_tier_density(spark, tables).withColumnRenamed("density", "d_approx").drop("x")
    both = exact.join(approx, ["tier", "metric", "point"], "full")
    assert both.where("d_exact IS NULL OR d_approx IS NULL").count() == 0
    peak = exact.groupBy("tier", "metric").agg(F.max("d_exact").alias("peak"))
    worst = both.join(peak, ["tier", "metric"]).where("abs(d_exact - d_approx) > 0.02 * peak").count()
    assert worst == 0
