import datetime
import os

import pytest

from cohortkit.operators import sales as S
from cohortkit.plans import cohorts, sales as P
from tests.oracle import assert_same

CASES = [
    (P.monthly_kpis, P.MONTHLY_KPIS_SQL),
    (P.credit_note_matches, P.CREDIT_NOTE_MATCHES_SQL),
    (P.category_order, P.CATEGORY_ORDER_SQL),
    (P.account_conversion, P.ACCOUNT_CONVERSION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_jobs_match_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), tables, sql)


def test_customer_master_is_written_and_matches_sql(spark, data_dir, tmp_path):
    tables, output = os.path.join(data_dir, "sf0.001"), str(tmp_path / "customers")
    master = P.customer_master(spark, tables, output)
    assert_same(master.drop("churned"), tables, P.CUSTOMER_MASTER_SQL)
    assert spark.read.parquet(output).count() == master.count()
    assert master.where("churned is not null and cohort_month is null").count() == 0
    assert master.where("churned").count() > 0


def test_retention_cells_are_written(spark, data_dir, tmp_path):
    tables, output = os.path.join(data_dir, "sf0.001"), str(tmp_path / "cells")
    cohorts.cohort_retention(spark, tables, output)
    assert_same(spark.read.parquet(output), tables, cohorts.COHORT_RETENTION_SQL)


def test_credit_takes_latest_sale_not_after_it(spark):
    # Invoice lines made up for this test.
    def at(day, hour):
        return datetime.datetime(2023, 1, day, hour)

    rows = [
        (1, "100", "A", at(1, 9), 5),
        (1, "101", "A", at(1, 9), 5),
        (1, None, "A", at(1, 9), 5),
        (1, "102", "A", at(3, 12), 5),
        (1, "C1", "A", at(2, 8), -1),
        (1, "C2", "A", at(3, 12), -1),
        (1, "C3", "A", at(3, 11), -1),
        (1, "C3", "A", at(3, 11), -1),
        (1, "C4", "A", at(1, 8), -1),
        (1, "C5", "B", at(4, 8), -1),
        (None, "C6", "A", at(4, 8), -1),
        (1, "C7", "A", None, -1),
    ]
    schema = "customer_id long, invoice_no string, stock_code string, invoice_ts timestamp_ntz, quantity long"
    got = S.credit_note_matches(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.credit_no, r.sale_no) for r in got if r.sale_no) == [
        ("C1", "101"), ("C2", "102"), ("C3", "101"), ("C3", "101")]
    assert sorted(r.credit_no for r in got if r.sale_no is None) == ["C4", "C5", "C6", "C7"]
    assert S.credit_note_matches(spark.createDataFrame([], schema)).count() == 0


def test_credits_with_irregular_sales(spark):
    # Invoice lines made up for this test.
    def at(day, hour):
        return datetime.datetime(2023, 1, day, hour)

    rows = [
        (1, None, "A", at(1, 9), 5),
        (1, "C1", "A", at(1, 10), -1),
        (1, "C2", "A", at(5, 10), -1),
        (2, "100", "A", at(1, 9), 5),
        (2, "100", "A", at(1, 9), 5),
        (2, "101", "A", None, 5),
        (2, "C3", "A", at(1, 9), -1),
        (2, "C3", "A", at(1, 9), -1),
        (2, "102", None, at(1, 9), 5),
        (2, "C4", None, at(2, 9), -1),
        (None, "103", "A", at(1, 9), 5),
        (None, "C5", "A", at(2, 9), -1),
    ]
    schema = "customer_id long, invoice_no string, stock_code string, invoice_ts timestamp_ntz, quantity long"
    got = S.credit_note_matches(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.credit_no, r.sale_no or "", r.sale_ts) for r in got if r.sale_ts) == [
        ("C1", "", at(1, 9)), ("C2", "", at(1, 9)), ("C3", "100", at(1, 9)), ("C3", "100", at(1, 9))]
    assert sorted(r.credit_no for r in got if r.sale_ts is None) == ["C4", "C5"]


def test_only_sales_of_returned_products_are_searched(spark, data_dir):
    found = P.credit_note_matches(spark, os.path.join(data_dir, "sf0.001"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Join LeftSemi")
