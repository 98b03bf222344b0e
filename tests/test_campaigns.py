import os

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import campaigns
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_plan_matches_sql_and_groups_are_even(spark, data_dir, tmp_path, folder):
    tables, output = os.path.join(data_dir, folder), str(tmp_path / "groups")
    plan = campaigns.ab_test_plan(spark, tables, output)
    assert_same(plan, tables, campaigns.AB_TEST_PLAN_SQL)
    groups = spark.read.parquet(output)
    assert groups.select("customer_id").distinct().count() == groups.count() > 0
    sizes = {tuple(row[:2]): row["count"] for row in groups.groupBy("tier", "group").count().collect()}
    for row in plan.collect():
        both = [sizes.get((row.tier, name), 0) for name in ("test", "control")]
        assert sum(both) == row.available and abs(both[0] - both[1]) <= 1


def test_groups_are_random(spark):
    customers = spark.range(4000).select(F.col("id").alias("customer_id"), F.lit("Gold").alias("tier"))
    first, second = (campaigns.drawn_groups(customers, seed) for seed in (1, 2))
    same = first.join(second, ["customer_id", "group"]).count()
    assert 1800 < same < 2200
