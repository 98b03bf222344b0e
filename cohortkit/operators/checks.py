"""Validation summary of an invoice line table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def input_checks(lines: DataFrame) -> DataFrame:
    """One row counting the irregular lines the analyses treat specially.

    Equal rows are told by two 64-bit hashes of all columns and of which are
    null, so one shuffle of a few numbers per row gives every count. Repeated
    rows are combined before it, so no key is hot.
    """
    flags = {
        "anonymous_lines": F.col("customer_id").isNull(),
        "negative_quantity_lines": F.coalesce(F.col("quantity") < 0, F.lit(False)),
        "null_price_lines": F.col("unit_price").isNull(),
        "null_time_lines": F.col("invoice_ts").isNull(),
        "null_invoice_lines": F.col("invoice_no").isNull(),
    }
    columns = [F.col(f"`{name}`") for name in lines.columns]
    whole = [*columns, *(c.isNull() for c in columns)]
    groups = lines.groupBy(
        F.xxhash64(F.lit(1), *whole).alias("digest"),
        F.xxhash64(F.lit(2), *whole).alias("other_digest"),
        "customer_id",
        *(flag.alias(name) for name, flag in flags.items()),
    ).agg(F.count(F.lit(1)).alias("copies"))
    copies = F.col("copies")

    def total(count):
        return F.coalesce(F.sum(count), F.lit(0)).cast("bigint")

    anonymous = F.coalesce(F.max(F.col("anonymous_lines").cast("int")), F.lit(0))
    return groups.agg(
        total(copies).alias("lines"),
        total(copies - 1).alias("repeated_rows"),
        *(total(F.when(F.col(name), copies)).alias(name) for name in flags),
        (F.countDistinct("customer_id") + anonymous).cast("bigint").alias("customers"),
    )
