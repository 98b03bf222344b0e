import math
import os

import pytest

from cohortkit.operators import recommendations as R
from cohortkit.plans import recommendations
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_recommendations_match_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    found = recommendations.product_recommendations(spark, tables)
    assert_same(found, tables, recommendations.PRODUCT_RECOMMENDATIONS_SQL)


def test_small_purchases(spark):
    lines = [
        (1, "10001", 2),
        (1, "10001", 1),
        (1, "POST", 1),
        (2, "10001", 1),
        (2, "10002A", 1),
        (2, "10003", -1),
        (3, "10009", 5),
        (None, "10001", 1),
        (None, "10004", 1),
    ]
    lines = spark.createDataFrame(lines, "customer_id long, stock_code string, quantity long")
    found = R.recommended_products(R.product_purchases(lines)).collect()
    assert [tuple(row)[:3] for row in found] == [(1, 1, "10002A")]
    assert math.isclose(found[0].score, 1 / math.sqrt(2))
    assert R.recommended_products(R.product_purchases(lines.limit(0))).count() == 0


def test_ties_follow_the_stock_code(spark):
    bought = [(c, f"2000{c}") for c in range(9)] + [(c, "10000") for c in range(9)] + [(99, "10000")]
    found = R.recommended_products(spark.createDataFrame(bought, "customer_id long, stock_code string"), top=4)
    best = sorted((row.rank, row.stock_code) for row in found.where("customer_id = 99").collect())
    assert best == [(1, "20000"), (2, "20001"), (3, "20002"), (4, "20003")]


def test_blocks_and_parts_give_the_same(spark, data_dir, monkeypatch):
    """Many blocks of products, and customers in several parts whose common buyers are added up."""
    monkeypatch.setattr(R, "BLOCKS", 7)
    monkeypatch.setattr(R, "TASK_PURCHASES", 5000)
    tables = os.path.join(data_dir, "sf0.01")
    assert_same(recommendations.product_recommendations(spark, tables), tables, recommendations.PRODUCT_RECOMMENDATIONS_SQL)


def test_products_of_two_blocks_are_counted_once(spark):
    """Each block gets the items up to its end only, and still learns the common buyers of later ones."""
    baskets = [[0, 1, 2], [1, 3], [0, 2, 3], [2], [1, 2]]
    dealt = [(block, [i for i in items if i < 2 * block + 2]) for block in (0, 1) for items in baskets]
    dealt = spark.createDataFrame([row for row in dealt if row[1]], "block int, items array<int>").repartitionById(2, "block")
    found = {(row.block, row.item): row.numbers for row in R.common_buyers(dealt, 4, 2, 1).collect()}
    common = [[sum(i in items and j in items for items in baskets) for j in range(4)] for i in range(4)]
    assert found == {(block, i): common[i][2 * block : 2 * block + 2] + [common[i][i]] for block in (0, 1) for i in range(4)}


def test_repeated_purchases_and_missing_codes_change_nothing(spark):
    bought = [(1, "10001"), (2, "10001"), (2, "10002"), (3, "10002"), (3, "10003")]
    schema = "customer_id long, stock_code string"
    once = R.recommended_products(spark.createDataFrame(bought, schema))
    again = R.recommended_products(spark.createDataFrame([*bought, *bought[:3], (1, None), (4, None)], schema))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))
    assert {(row.customer_id, row.stock_code) for row in once.collect()} == {(1, "10002"), (2, "10003"), (3, "10001")}
