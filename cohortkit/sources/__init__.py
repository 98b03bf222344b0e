"""Readers that bind raw tables to the typed columns the analyses use."""

from cohortkit.sources.tables import (
    CUSTOMER_ACCOUNT_SCHEMA,
    INVOICE_LINE_SCHEMA,
    WORKBOOK_FILE_SCHEMA,
    read_customer_accounts,
    read_invoice_lines,
    read_workbook_files,
    table_path,
    transactions,
)

__all__ = [
    "CUSTOMER_ACCOUNT_SCHEMA",
    "INVOICE_LINE_SCHEMA",
    "WORKBOOK_FILE_SCHEMA",
    "read_customer_accounts",
    "read_invoice_lines",
    "read_workbook_files",
    "table_path",
    "transactions",
]
