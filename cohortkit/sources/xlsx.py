"""Minimal reader for the first sheet of an .xlsx workbook.

Only what invoice exports need: shared and inline strings, omitted empty
cells, numbers, and the 1900 / 1904 date systems. It runs inside Spark
tasks on one file's bytes at a time; the module is shipped to executors
by value, so workers need not have the package installed.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CELL_REF = re.compile(r"([A-Z]+)(\d+)")


class WorkbookError(Exception):
    """The bytes are not a readable workbook."""


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{NS}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        data = z.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return [_text_of(si) for si in root.iter(f"{NS}si")]


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, bool]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find(f"{NS}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "").lower() in ("1", "true")
    sheets = wb.find(f"{NS}sheets")
    if sheets is None or len(sheets) == 0:
        raise WorkbookError("workbook has no sheets")
    rid = sheets[0].get(f"{REL_NS}id")
    target = None
    try:
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
    except KeyError:
        target = None
    if target is None:
        target = "worksheets/sheet1.xml"
    target = target.lstrip("/")
    if not target.startswith("xl/"):
        target = "xl/" + target
    return target, date1904


def read_first_sheet(content: bytes):
    """(rows, date1904): rows maps sheet row number to {column letter: (kind, value)}.

    ``kind`` is ``"n"`` for numbers (value is the text of the number),
    ``"s"`` for text and ``"e"`` for error cells.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        target, date1904 = _first_sheet(z)
        shared = _shared_strings(z)
        sheet = z.read(target)
    except Exception as exc:  # a damaged file can fail in any layer below
        raise WorkbookError(f"not a readable xlsx workbook: {type(exc).__name__}: {exc}") from exc
    rows: dict[int, dict[str, tuple[str, str]]] = {}
    try:
        for _, el in ET.iterparse(io.BytesIO(sheet)):
            if el.tag != f"{NS}c":
                continue
            ref = el.get("r") or ""
            m = CELL_REF.fullmatch(ref)
            if not m:
                continue
            col, row = m.group(1), int(m.group(2))
            t = el.get("t", "n")
            v = el.find(f"{NS}v")
            if t == "inlineStr":
                node = el.find(f"{NS}is")
                if node is None:
                    continue
                cell = ("s", _text_of(node))
            elif v is None or v.text is None:
                continue
            elif t == "s":
                cell = ("s", shared[int(v.text)])
            elif t in ("str", "b"):
                cell = ("s", v.text)
            elif t == "e":
                cell = ("e", v.text)
            else:
                cell = ("n", v.text)
            rows.setdefault(row, {})[col] = cell
            el.clear()
    except Exception as exc:
        raise WorkbookError(f"unreadable sheet: {type(exc).__name__}: {exc}") from exc
    return rows, date1904


def _ship_by_value() -> None:
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
