"""Planning of campaigns."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.scores import TIER_LEVELS
from cohortkit.operators.ranking import BucketSpec, exact_ranks
from cohortkit.operators.rfm import rfm_table
from cohortkit.plans.rfm import METRICS_CTE_SQL, RFM_CTE_SQL, rfm_scores, tx_of
from cohortkit.streaming.folders import shared_folder, stored

#: Quantiles of the normal distribution for 5% two-sided significance and 80% power.
SIGNIFICANCE, POWER = 1.959964, 0.841621
#: The purchase rate that the campaign should reach, as a multiple of today's.
LIFT = 1.2


def drawn_groups(customers: DataFrame, seed: int = 42) -> DataFrame:
    """``customers`` (``customer_id``, ``tier``) with ``group``: test or control, at random, in equal shares of each tier."""
    shuffled = customers.withColumn("draw", F.xxhash64("customer_id", F.lit(seed)))
    ranked = exact_ranks(shuffled, [BucketSpec("draw", "draw")], group_by=("tier",))
    return ranked.select("customer_id", "tier", F.when(F.col("draw_rank") % 2 == 1, "test").otherwise("control").alias("group"))


def group_size(rate: Column) -> Column:
    """Customers that each group needs to tell ``LIFT`` times this purchase rate from the rate itself."""
    lifted = LIFT * rate
    mean = (rate + lifted) / 2
    both = SIGNIFICANCE * F.sqrt(2 * mean * (1 - mean)) + POWER * F.sqrt(rate * (1 - rate) + lifted * (1 - lifted))
    return F.when((rate > 0) & (lifted <= 1), F.ceil(F.pow(both / (lifted - rate), F.lit(2))).cast("long"))


def ab_test_plan(spark: SparkSession, tables: str, output: str | None = None, days: int = 90) -> DataFrame:
    """Per value tier: the share that bought in the last ``days``, and whether there are enough customers for a test.

    Customers count in the tier that they had before these days. Each customer
    with a tier today is drawn into a test or a control group; the groups are
    written to the new folder ``output``.
    """
    output = output or shared_folder(spark, "test-groups")
    tx = tx_of(spark, tables)
    day = F.to_date("invoice_ts")
    latest = tx.agg(F.max(day)).first()[0] or datetime.date.min + datetime.timedelta(days)
    start = latest - datetime.timedelta(days)
    known = F.col("customer_id").isNotNull() & F.col("tier").isNotNull()
    before = rfm_table(tx.where(day <= F.lit(start)), as_of=start).where(known).select("customer_id", "tier")
    bought = tx.where((day > F.lit(start)) & (F.col("quantity") > 0)).select("customer_id", F.lit(1).alias("bought")).distinct()
    observed = before.join(bought, "customer_id", "left").groupBy("tier").agg(
        F.count("*").alias("observed"), F.count("bought").alias("buyers")
    )
    groups = stored(drawn_groups(rfm_scores(spark, tables).where(known).select("customer_id", "tier")), "test-groups", output)
    available = groups.groupBy("tier").agg(F.count("*").alias("available"))
    plan = spark.createDataFrame([(tier,) for tier in TIER_LEVELS], "tier string")
    plan = plan.join(observed, "tier", "left").join(available, "tier", "left").fillna(0, ["observed", "buyers", "available"])
    plan = plan.withColumn("baseline_rate", F.when(F.col("observed") > 0, F.col("buyers") / F.col("observed")))
    plan = plan.withColumn("group_size", group_size(F.col("baseline_rate")))
    return plan.select(
        "tier",
        "observed",
        "buyers",
        "baseline_rate",
        "group_size",
        "available",
        (F.col("available") >= 2 * F.col("group_size")).alias("feasible"),
    )


_START = "(SELECT max(CAST(invoice_ts AS DATE)) - 90 FROM invoice_lines)"
_BEFORE = f"(SELECT * FROM invoice_lines WHERE CAST(invoice_ts AS DATE) <= {_START})"

AB_TEST_PLAN_SQL = f"""
WITH tiers AS (SELECT unnest(['Gold', 'Silver', 'Bronze']) AS tier),
earlier AS ({METRICS_CTE_SQL.format(source=_BEFORE)} SELECT customer_id, tier FROM rfm WHERE customer_id IS NOT NULL),
today AS ({RFM_CTE_SQL} SELECT customer_id, tier FROM rfm WHERE customer_id IS NOT NULL),
bought AS (
  SELECT DISTINCT customer_id, 1 AS bought FROM invoice_lines WHERE quantity > 0 AND CAST(invoice_ts AS DATE) > {_START}),
rates AS (
  SELECT tier, count(earlier.customer_id) AS observed, count(bought) AS buyers,
         CASE WHEN count(earlier.customer_id) > 0 THEN count(bought) / count(earlier.customer_id) END AS p
  FROM tiers LEFT JOIN earlier USING (tier) LEFT JOIN bought USING (customer_id) GROUP BY tier),
sizes AS (
  SELECT *, CASE WHEN p > 0 AND 1.2 * p <= 1 THEN CAST(ceil(pow((1.959964 * sqrt(2.2 * p * (1 - 1.1 * p))
                 + 0.841621 * sqrt(p * (1 - p) + 1.2 * p * (1 - 1.2 * p))) / (0.2 * p), 2)) AS BIGINT) END AS group_size
  FROM rates)
SELECT tier, observed, buyers, p AS baseline_rate, group_size, available, available >= 2 * group_size AS feasible
FROM sizes JOIN (SELECT tier, count(customer_id) AS available FROM tiers LEFT JOIN today USING (tier) GROUP BY tier) USING (tier)
"""
