"""Purchase forecasts and customer lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import purchase_models as P
from cohortkit.operators.common import materialize
from cohortkit.plans.rfm import lines_of
from cohortkit.streaming.folders import shared_folder, stored


def purchase_forecast(spark: SparkSession, tables: str, output: str | None = None, days: int = 90) -> DataFrame:
    """Every customer's chance to be active still, and expected purchase dates in the next ``days``.

    The forecasts are written to ``forecasts`` below the new folder
    ``output``, the fitted model to ``model``.
    """
    output = output or shared_folder(spark, "purchase-forecast")
    histories = materialize(P.purchase_histories(lines_of(spark, tables)))
    fit = P.fit_purchases(histories)
    P.fits_table(spark, [fit]).write.parquet(f"{output}/model")
    return stored(P.forecast_purchases(histories, fit, days), "forecasts", f"{output}/forecasts")


def customer_lifetime_value(spark: SparkSession, tables: str, output: str | None = None, days: int = 365) -> DataFrame:
    """Every customer's expected purchases in the next ``days`` times the expected value of each.

    Both fitted models are written to the new folder ``output``.
    """
    lines = lines_of(spark, tables)
    histories, values = materialize(P.purchase_histories(lines)), materialize(P.purchase_values(lines))
    purchases, spend = P.fit_purchases(histories), P.fit_values(values)
    stored(P.fits_table(spark, [purchases, spend]), "lifetime-value-models", output)
    found = P.expected_values(P.forecast_purchases(histories, purchases, days).join(values, "customer_id", "left"), spend)
    return found.select(
        "customer_id",
        "valued_dates",
        "mean_value",
        "expected_purchases",
        "expected_value",
        (F.col("expected_purchases") * F.col("expected_value")).alias("lifetime_value"),
    )
