import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit.functions.scores import ntile_of_rank
from cohortkit.operators.ranking import BucketSpec, quantile_buckets


def _rows(n, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One value holds about a third of the rows, to mimic a hot tie.
        f = 1 if rnd.random() < 0.35 else rnd.randint(1, 40)
        s = None if rnd.random() < 0.05 else round(rnd.uniform(-50, 500), 2)
        rows.append((i + 1, f, s, rnd.choice(["a", "b"])))
    rows.append((None, 1, 10.0, "a"))
    return rows


@pytest.fixture(params=[1, 18, 130])
def ranges(spark, request):
    """Rank over this many partitions, however few rows each one gets."""
    forced = {"spark.sql.shuffle.partitions": str(request.param), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in forced}
    for name, value in forced.items():
        spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def test_distributed_buckets_equal_sql_ntile(spark, ranges):
    df = spark.createDataFrame(_rows(900), "customer_id bigint, f bigint, s double, g string")
    specs = [BucketSpec("f", "fq"), BucketSpec("s", "sq", descending=True)]
    got = quantile_buckets(df, specs)
    df.createOrReplaceTempView("ranked_input")
    exp = spark.sql("""
        SELECT customer_id,
          ntile(4) OVER (ORDER BY f, customer_id ASC NULLS LAST) AS fq,
          CASE WHEN s IS NOT NULL THEN ntile(4) OVER (PARTITION BY s IS NULL
               ORDER BY s DESC, customer_id ASC NULLS LAST) END AS sq
        FROM ranked_input""")
    a = sorted(tuple(r) for r in got.select("customer_id", "fq", "sq").fillna(-1, ["customer_id"]).collect())
    b = sorted(tuple(r) for r in exp.fillna(-1, ["customer_id"]).collect())
    assert a == b


def test_grouped_buckets_equal_partitioned_ntile(spark, ranges):
    df = spark.createDataFrame(_rows(600, seed=5), "customer_id bigint, f bigint, s double, g string")
    got = quantile_buckets(df, [BucketSpec("f", "fq")], group_by=["g"])
    w = Window.partitionBy("g").orderBy("f", F.col("customer_id").asc_nulls_last())
    exp = df.withColumn("fq", F.ntile(4).over(w))
    a = sorted(tuple(r) for r in got.select("g", "customer_id", "fq").fillna(-1, ["customer_id"]).collect())
    b = sorted(tuple(r) for r in exp.select("g", "customer_id", "fq").fillna(-1, ["customer_id"]).collect())
    assert a == b


def test_ntile_formula_matches_sql_for_small_sizes(spark):
    rows = [(n, k, r) for n in range(1, 40) for k in (1, 2, 3, 4, 7, 10) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n bigint, k int, r bigint")
    for k in (1, 2, 3, 4, 7, 10):
        part = df.where(F.col("k") == k)
        w = Window.partitionBy("n").orderBy("r")
        chk = part.withColumn("a", ntile_of_rank(F.col("r"), F.col("n"), k)).withColumn("b", F.ntile(k).over(w))
        assert chk.where("a <> b").count() == 0


def test_uneven_bucket_sizes(spark):
    df = spark.createDataFrame([(i, i * 1.0) for i in range(1, 11)], "customer_id bigint, v double")
    got = quantile_buckets(df, [BucketSpec("v", "q")])
    sizes = [r["count"] for r in got.groupBy("q").count().orderBy("q").collect()]
    assert sizes == [3, 3, 2, 2]
    few = quantile_buckets(df.limit(3), [BucketSpec("v", "q")])
    assert sorted(r.q for r in few.collect()) == [1, 2, 3]
