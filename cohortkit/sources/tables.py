"""Explicit-schema readers for the invoice line, account and file tables.

Reading with a declared schema keeps the plan independent of whatever a
file footer says, lets Catalyst prune columns and push filters into the
Parquet scan, and fails fast when an export changes shape.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOICE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("export_file", T.StringType()),
    ]
)

CUSTOMER_ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("is_active", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

# The shape of Spark's binaryFile source, so a landing folder can be read
# either directly or from a stored listing.
WORKBOOK_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# The typed transaction columns every analysis works on.
TRANSACTION_COLUMNS = ("customer_id", "invoice_no", "invoice_ts", "quantity", "unit_price")


def table_path(tables: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables, f"{name}.parquet")


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines read with their declared schema."""
    return spark.read.schema(INVOICE_LINE_SCHEMA).parquet(path)


def read_customer_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Customer accounts read with their declared schema."""
    return spark.read.schema(CUSTOMER_ACCOUNT_SCHEMA).parquet(path)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """A stored binary file listing (path, modification_time, length, content)."""
    return spark.read.schema(WORKBOOK_FILE_SCHEMA).parquet(path)


def _nan_to_null(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def transactions(
    df: DataFrame,
    customer_id: str = "customer_id",
    invoice_no: str = "invoice_no",
    invoice_ts: str = "invoice_ts",
    quantity: str = "quantity",
    unit_price: str = "unit_price",
) -> DataFrame:
    """Bind any table to the five typed transaction columns.

    One output row per input row: returns, repeated rows and anonymous
    buyers are kept, nothing is trimmed. Floating NaN becomes null so that
    later comparisons and averages treat it as missing.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        _nan_to_null(F.col(customer_id), types[customer_id]).cast("bigint").alias("customer_id"),
        F.col(invoice_no).cast("string").alias("invoice_no"),
        F.col(invoice_ts).cast("timestamp_ntz").alias("invoice_ts"),
        _nan_to_null(F.col(quantity), types[quantity]).cast("bigint").alias("quantity"),
        _nan_to_null(F.col(unit_price), types[unit_price]).cast("decimal(18,4)").alias("unit_price"),
    )
