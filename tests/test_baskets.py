import os

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import baskets as B
from cohortkit.plans import baskets as P
from tests.oracle import assert_same

CASES = [
    (P.invoice_quantities, P.INVOICE_QUANTITIES_SQL),
    (P.complete_invoices, P.COMPLETE_INVOICES_SQL),
    (P.distinct_customers, P.DISTINCT_CUSTOMERS_SQL),
    (P.repeat_customer_invoices, P.REPEAT_CUSTOMER_INVOICES_SQL),
    (P.customer_folds, P.CUSTOMER_FOLDS_SQL),
    (P.fold_rows, P.FOLD_ROWS_SQL),
    (P.invoice_summary, P.INVOICE_SUMMARY_SQL),
    (P.per_customer_kmeans, P.PER_CUSTOMER_KMEANS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_basket_jobs_match_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), tables, sql)


def test_fold_balance(spark):
    ids = spark.range(1, 1004).withColumnRenamed("id", "customer_id")
    folds = B.customer_folds(ids, k=5, seed=7)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    again = B.customer_folds(ids.repartition(7), k=5, seed=7)
    assert folds.exceptAll(again).count() == 0


def test_single_cluster_model_example(spark):
    rows = spark.createDataFrame(
        [(1, q) for q in (10, 2, 4, 6, 8, 30)] + [(2, 3)] * 6 + [(3, 1)] * 5, "customer_id bigint, quantity bigint"
    )
    got = {r.customer_id: r for r in B.customer_kmeans(rows).collect()}
    assert set(got) == {1, 2}
    assert got[1].center == 10 and abs(got[1].wss - 520) < 1e-9 and abs(got[1].wss_standardized - 5) < 1e-9
    assert got[2].center == 3 and got[2].wss == 0 and got[2].wss_standardized == 0
