"""Distributed ingest of a folder of spreadsheet exports.

Files arrive as rows of a binary file listing (Spark's ``binaryFile``
source, or a stored copy of one). Each file is decoded inside a task by
``mapInArrow``; a workbook cannot be split, so parallelism is one file per
task slot. Every input file ends up either as typed invoice lines or in
quarantine with a reason, and every sheet row as a line or a quarantined
row, so nothing is silently dropped.
"""

from __future__ import annotations

import datetime
import os
import posixpath
import sys
from dataclasses import dataclass
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.common import materialize
from cohortkit.sources import xlsx
from cohortkit.sources.tables import INVOICE_LINE_SCHEMA, WORKBOOK_FILE_SCHEMA
from cohortkit.streaming.folders import path_exists

# Header of the first sheet of an export, in the order of the invoice line columns.
HEADER = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")
TEXT_DATE_FORMAT = "%Y-%m-%d %H:%M"
EPOCH_1900 = datetime.datetime(1899, 12, 30)
EPOCH_1904 = datetime.datetime(1904, 1, 1)

LINE_COLUMNS = (
    "path", "sheet_row", "invoice_no", "stock_code", "description", "quantity",
    "invoice_ts", "unit_price", "customer_id", "country",
)
PARSED_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


class BadCell(Exception):
    pass


def _shortest(num_text: str) -> str:
    try:
        f = float(num_text)
    except ValueError as exc:
        raise BadCell(f"not a number: {num_text!r}") from exc
    if f.is_integer() and abs(f) < 1e16:
        return str(int(f))
    return repr(f)


def _text(cell):
    kind, v = cell
    if kind == "e":
        raise BadCell(f"error cell {v}")
    return _shortest(v) if kind == "n" else v


def _number(cell) -> float:
    kind, v = cell
    if kind == "e":
        raise BadCell(f"error cell {v}")
    s = v.strip() if kind == "s" else v
    try:
        return float(s)
    except ValueError as exc:
        raise BadCell(f"not a number: {v!r}") from exc


def _whole(cell) -> int:
    f = _number(cell)
    if not f.is_integer():
        raise BadCell(f"not a whole number: {cell[1]!r}")
    try:
        whole = int(cell[1])  # a float would lose digits of long ids
    except ValueError:
        whole = int(f)
    if not -(2**63) <= whole < 2**63:
        raise BadCell(f"whole number out of range: {cell[1]!r}")
    return whole


def _price(cell) -> Decimal:
    kind, v = cell
    if kind == "e":
        raise BadCell(f"error cell {v}")
    s = v.strip()
    if kind == "s" and "," in s and "." not in s:
        s = s.replace(",", ".")
    try:
        d = Decimal(repr(float(s))) if kind == "n" else Decimal(s)
    except (InvalidOperation, ValueError) as exc:
        raise BadCell(f"not a price: {v!r}") from exc
    if not d.is_finite():
        raise BadCell(f"not a price: {v!r}")
    if abs(d) >= Decimal("999999999.9995"):
        raise BadCell(f"price out of range: {v!r}")
    return d.quantize(Decimal("0.001"), rounding=ROUND_HALF_EVEN)


def _timestamp(cell, date1904: bool) -> datetime.datetime:
    kind, v = cell
    if kind == "n":
        epoch = EPOCH_1904 if date1904 else EPOCH_1900
        try:
            return epoch + datetime.timedelta(seconds=round(float(v) * 86400.0))
        except (OverflowError, ValueError) as exc:
            raise BadCell(f"date out of range: {v!r}") from exc
    if kind == "s":
        try:
            return datetime.datetime.strptime(v.strip(), TEXT_DATE_FORMAT)
        except ValueError as exc:
            raise BadCell(f"not a date: {v!r}") from exc
    raise BadCell(f"error cell {v}")


def _bad_file(path, reason):
    return {"kind": "bad_file", "path": path, "reason": reason}


def parse_workbook(path: str, content: bytes) -> list[dict]:
    """Typed lines, bad rows and bad-file records of one export file."""
    name = posixpath.basename(path or "")
    if not name.lower().endswith(".xlsx") or name.startswith("~$"):
        return [_bad_file(path, "not an .xlsx workbook")]
    try:
        rows, date1904 = xlsx.read_first_sheet(bytes(content))
    except xlsx.WorkbookError as exc:
        return [_bad_file(path, str(exc))]
    header = rows.get(1, {})
    where = {}
    for col, cell in header.items():
        if cell[0] == "s" and cell[1].strip() in HEADER:
            where[cell[1].strip()] = col
    missing = [h for h in HEADER if h not in where]
    if missing:
        return [_bad_file(path, f"header lacks {', '.join(missing)}")]
    out = []
    for r in sorted(rows):
        if r == 1 or not rows[r]:
            continue
        cells = {h: rows[r].get(where[h]) for h in HEADER}
        rec = {"kind": "line", "path": path, "sheet_row": r}
        try:
            if cells["StockCode"] is None or cells["Quantity"] is None:
                raise BadCell("missing StockCode or Quantity")
            rec["invoice_no"] = None if cells["InvoiceNo"] is None else _text(cells["InvoiceNo"])
            rec["stock_code"] = _text(cells["StockCode"])
            rec["description"] = None if cells["Description"] is None else _text(cells["Description"])
            rec["quantity"] = _whole(cells["Quantity"])
            rec["invoice_ts"] = None if cells["InvoiceDate"] is None else _timestamp(cells["InvoiceDate"], date1904)
            rec["unit_price"] = None if cells["UnitPrice"] is None else _price(cells["UnitPrice"])
            rec["customer_id"] = None if cells["CustomerID"] is None else _whole(cells["CustomerID"])
            rec["country"] = None if cells["Country"] is None else _text(cells["Country"])
        except BadCell as exc:
            out.append({"kind": "bad_row", "path": path, "sheet_row": r, "reason": str(exc)})
            continue
        out.append(rec)
    return out


def _parse_batches(batches):
    import pyarrow as pa

    schema = pa.schema(
        [
            ("kind", pa.string()), ("path", pa.string()), ("sheet_row", pa.int64()),
            ("invoice_no", pa.string()), ("stock_code", pa.string()), ("description", pa.string()),
            ("quantity", pa.int64()), ("invoice_ts", pa.timestamp("us")), ("unit_price", pa.decimal128(12, 3)),
            ("customer_id", pa.int64()), ("country", pa.string()), ("reason", pa.string()),
        ]
    )
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            recs = parse_workbook(path.as_py(), content.as_py())
            if recs:
                yield pa.RecordBatch.from_pylist(recs, schema=schema)


@dataclass
class IngestResult:
    """Typed lines, quarantined rows and quarantined files of one ingest."""

    lines: DataFrame
    bad_rows: DataFrame
    bad_files: DataFrame


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A landing folder as a binary file listing (path, time, length, content)."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        *[F.col(f.name).cast(f.dataType) for f in WORKBOOK_FILE_SCHEMA.fields]
    )


def parse_workbooks(files: DataFrame) -> IngestResult:
    """Decode every file of a binary listing, one file per task at a time."""
    # One small file per partition keeps a large workbook from sharing a task.
    parsed = materialize(
        files.select("path", "content")
        .repartition(F.col("path"))
        .mapInArrow(_parse_batches, PARSED_SCHEMA)
    )
    return IngestResult(
        lines=parsed.where(F.col("kind") == "line").select(*LINE_COLUMNS),
        bad_rows=parsed.where(F.col("kind") == "bad_row").select("path", "sheet_row", "reason"),
        bad_files=parsed.where(F.col("kind") == "bad_file").select("path", "reason"),
    )


def as_invoice_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed lines in the invoice line table's shape; the file path is the export file."""
    loaded = files.select("path", F.col("modification_time").alias("loaded_at"))
    return lines.join(loaded, "path").select(
        *[
            (F.col("path") if f.name == "export_file" else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in INVOICE_LINE_SCHEMA.fields
        ]
    )


def ingest_workbooks(spark: SparkSession, files: DataFrame, lines_path: str, quarantine_path: str) -> IngestResult:
    """Append new exports to the invoice line table, quarantining the rest.

    Files already ingested are skipped: a file counts as done when its path
    is an ``export_file`` of the line table, in the file quarantine, or in the
    list ``finished`` beside it, which also has workbooks without a good row.
    Lines of all new files are appended in one job, so a stopped run leaves
    either all of its lines or none, and a rerun picks the files up again.
    """
    done = []
    if path_exists(spark, lines_path):
        done.append(spark.read.schema(INVOICE_LINE_SCHEMA).parquet(lines_path).select(F.col("export_file").alias("path")))
    bad_files_path = os.path.join(quarantine_path, "files")
    finished_path = os.path.join(quarantine_path, "finished")
    for listed in (bad_files_path, finished_path):
        if path_exists(spark, listed):
            done.append(spark.read.parquet(listed).select("path"))
    new = files
    for d in done:
        new = new.join(d.distinct(), "path", "left_anti")
    new = materialize(new)
    result = parse_workbooks(new)
    result.bad_rows.write.mode("append").parquet(os.path.join(quarantine_path, "rows"))
    as_invoice_lines(result.lines, new).write.mode("append").parquet(lines_path)
    result.bad_files.write.mode("append").parquet(bad_files_path)
    new.select("path").write.mode("append").parquet(finished_path)
    return result


def _ship_by_value() -> None:
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
