"""Monthly sales figures, credit notes matched to sales, and chart category order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import month_start
from cohortkit.operators.rfm import line_value


def monthly_kpis(lines: DataFrame) -> DataFrame:
    """Per calendar month: orders, sales, credits, net sales, average order value, credit rate.

    Sales are the lines of positive value and credits those of negative value;
    a line without a price counts as neither. An order is an invoice with at
    least one line of positive value in the month. Lines are summed by invoice
    first, so distinct orders need no further shuffle of the lines.
    """
    value = F.col("value")
    invoices = (
        lines.where(F.col("invoice_ts").isNotNull())
        .select(
            month_start("invoice_ts").alias("month"),
            F.regexp_replace("invoice_no", r"^\s+|\s+$", "").alias("invoice"),
            line_value().alias("value"),
        )
        .groupBy("month", "invoice")
        .agg(F.sum(F.when(value > 0, value)).alias("sales"), F.sum(F.when(value < 0, value)).alias("credits"))
    )

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,3)").alias(name)

    months = invoices.groupBy("month").agg(
        F.count(F.when(F.col("invoice").isNotNull() & F.col("sales").isNotNull(), 1)).alias("orders"),
        total("sales"),
        total("credits"),
    )
    sales = F.col("sales").cast("double")
    return months.select(
        "month",
        "orders",
        "sales",
        "credits",
        (F.col("sales") + F.col("credits")).cast("decimal(38,3)").alias("net_sales"),
        F.when(F.col("orders") > 0, sales / F.col("orders")).alias("average_order_value"),
        F.when(F.col("sales") > 0, (-F.col("credits")).cast("double") / sales).alias("credit_rate"),
    )


def credit_note_matches(lines: DataFrame) -> DataFrame:
    """Every credit note line with the latest earlier sale of the same product to the same customer.

    Credit lines have an invoice number starting with ``C`` and a negative
    quantity. Of sales at the same time the greatest invoice number counts.
    A credit line without such a sale, customer or time keeps a null sale.

    Most sales are of products that their customer never gave back, so they are
    left out first. The search is then split by day: within a day by a window
    over that day's sales and credits, before it by a window over one row per
    day. A wholesale account's favourite product is thus never sorted in one
    task as a whole.
    """
    product = ["customer_id", "stock_code"]
    product_day = [*product, "day"]
    day = F.to_date("invoice_ts").alias("day")
    matchable = F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull() & F.col("stock_code").isNotNull()
    credits = lines.where(F.col("invoice_no").startswith("C") & (F.col("quantity") < 0)).select(
        *product, day, "invoice_ts", F.col("invoice_no").alias("credit_no"), "quantity"
    )
    returned = credits.where(matchable)
    # Sales and credits are dealt by day here, so that both searches below can share these sales.
    sales = (
        lines.where((F.col("quantity") > 0) & matchable)
        .join(returned.select(*product), product, "left_semi")
        .select(*product, day, "invoice_ts", "invoice_no")
        .repartition(*product_day)
    )
    sale = F.struct(F.col("invoice_ts").alias("sale_ts"), F.col("invoice_no").alias("sale_no"))
    events = sales.select(*product_day, "invoice_ts", sale.alias("sale"), F.lit(False).alias("is_credit")).unionByName(
        returned.repartition(*product_day).withColumn("is_credit", F.lit(True)), allowMissingColumns=True
    )
    until_now = (
        Window.partitionBy(*product_day)
        .orderBy("invoice_ts", "is_credit", "sale")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    days_before = Window.partitionBy(*product).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        events.groupBy(*product_day)
        .agg(F.max("sale").alias("latest"), F.max("is_credit").alias("has_credit"))
        .withColumn("earlier", F.last("latest", ignorenulls=True).over(days_before))
        .where("has_credit")
        .select(*product_day, "earlier")
    )
    found = (
        events.withColumn("sale", F.last("sale", ignorenulls=True).over(until_now))
        .where("is_credit")
        .join(days, product_day, "left")
        .withColumn("sale", F.coalesce("sale", "earlier"))
    )
    return found.unionByName(credits.where(~matchable), allowMissingColumns=True).select(
        "customer_id",
        "credit_no",
        "stock_code",
        F.col("invoice_ts").alias("credit_ts"),
        "quantity",
        F.col("sale.sale_no").alias("sale_no"),
        F.col("sale.sale_ts").alias("sale_ts"),
    )


def category_order(table: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Display position of each distinct value of ``column``: chosen levels first, the rest alphabetically.

    Levels that do not occur take no position and null gets none. The ordering
    window runs over the distinct values only, which a chart has to show one by one.
    """
    values = table.where(F.col(column).isNotNull()).select(column).distinct()
    level = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(column))
    listed = level > 0
    order = Window.orderBy(listed.desc(), level, column)
    return values.select(column, F.row_number().over(order).cast("bigint").alias("position"), listed.alias("listed"))
