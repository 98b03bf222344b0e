"""Spreadsheet export ingest job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.tables import read_workbook_files, table_path
from cohortkit.sources.workbooks import ingest_workbooks
from cohortkit.streaming.folders import shared_folder


def workbook_ingest(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Typed invoice lines of the export files that ``output`` does not have yet.

    They are appended to the table ``invoice_lines`` in ``output``; files and
    rows that cannot be read go to ``quarantine`` beside it, with the reason.
    """
    output = output or shared_folder(spark, "workbooks")
    files = read_workbook_files(spark, table_path(tables, "workbook_files"))
    return ingest_workbooks(spark, files, f"{output}/invoice_lines", f"{output}/quarantine").lines
