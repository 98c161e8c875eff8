"""Summary workbooks: decode uploaded one-sheet .xlsx files on executors.

The input is a binary file listing (``path``, ``content``), as
``spark.read.format("binaryFile")`` gives it or as stored in a table.  Each
file is decoded inside ``mapInPandas`` with the standard library (``zipfile``
and ``xml.etree``): only the first sheet is read, row 1 is the header, and the
columns ``Fecha``, ``Estado`` and ``CantidadPedidos`` are picked by their exact
header text.  Dates are serial day numbers (days after 1899-12-30) or
``YYYY-MM-DD`` text.

Every file yields either summary rows or quarantine rows with a reason:
``unreadable`` (not an .xlsx workbook), ``missing_columns`` (a required header
is absent) or ``bad_date`` (a non-empty row whose date cell is blank or not a
date).
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import fresh_work_path
from demandcast.sources.tables import read_workbooks

# Header texts of the summary sheet columns (exact match).
DATE_HEADER = "Fecha"
STATUS_HEADER = "Estado"
ORDERS_HEADER = "CantidadPedidos"

SERIAL_EPOCH = _dt.date(1899, 12, 30)

DECODED_SCHEMA = ("path string, row_number int, date date, status string, orders bigint, "
                  "reason string")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


class UnreadableWorkbook(Exception):
    """The bytes are not a workbook this decoder can open."""


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    if sheet is None:
        raise UnreadableWorkbook("no sheet")
    rid = sheet.get(_REL_NS)
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise UnreadableWorkbook("sheet relation missing")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def _cell_value(cell, shared: list[str]):
    """A cell's value: str for text and truth values, float for numbers, None
    when blank."""
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find("m:is", _NS)
        return _text(node) if node is not None else None
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    try:
        return float(v.text)
    except ValueError:
        return v.text


def read_sheet_rows(content: bytes) -> list[tuple[int, dict[str, object]]]:
    """(row number, {column letters: value}) of the first sheet's rows."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        shared = _shared_strings(zf)
        return _sheet_rows(ElementTree.fromstring(zf.read(_first_sheet_path(zf))), shared)
    except (zipfile.BadZipFile, zlib.error, KeyError, ElementTree.ParseError, ValueError,
            IndexError, EOFError, OSError, NotImplementedError, RuntimeError) as exc:
        raise UnreadableWorkbook(str(exc)) from exc


def _column_letters(number: int) -> str:
    """Letters of the column with the given number, counted from 1."""
    letters = ""
    while number:
        number, rest = divmod(number - 1, 26)
        letters = chr(65 + rest) + letters
    return letters


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    return number


def _sheet_rows(sheet, shared: list[str]) -> list[tuple[int, dict[str, object]]]:
    rows = []
    for n, row in enumerate(sheet.iterfind("m:sheetData/m:row", _NS), start=1):
        number = int(row.get("r", n))
        cells, column = {}, 0
        for c in row.findall("m:c", _NS):
            # A cell without a reference follows the cell before it.
            m = _CELL_REF.match(c.get("r", ""))
            column = _column_number(m.group(1)) if m else column + 1
            cells[_column_letters(column)] = _cell_value(c, shared)
        rows.append((number, cells))
    return rows


def parse_date(value) -> _dt.date | None:
    """A serial day number or ``YYYY-MM-DD`` text as a date; else None."""
    if isinstance(value, float):
        if value != value or value < 1:
            return None
        try:
            return SERIAL_EPOCH + _dt.timedelta(days=int(value))
        except OverflowError:
            return None
    if isinstance(value, str) and _ISO_DATE.match(value):
        try:
            return _dt.date.fromisoformat(value)
        except ValueError:
            return None
    return None


def _status(value) -> str | None:
    if value is None or value == "":
        return None
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else str(value)
    return value


def _orders(value) -> int | None:
    try:
        return None if value is None or value == "" else int(float(value))
    except (ValueError, OverflowError):
        return None


def decode_workbook(path: str, content: bytes) -> list[tuple]:
    """Summary rows and quarantine rows of one workbook file."""
    try:
        rows = read_sheet_rows(content)
    except UnreadableWorkbook:
        return [(path, None, None, None, None, "unreadable")]
    header = dict(next(((n, c) for n, c in rows if n == 1), (1, {}))[1])
    by_text = {v: k for k, v in header.items() if isinstance(v, str)}
    if not all(h in by_text for h in (DATE_HEADER, STATUS_HEADER, ORDERS_HEADER)):
        return [(path, None, None, None, None, "missing_columns")]
    dcol, scol, ocol = by_text[DATE_HEADER], by_text[STATUS_HEADER], by_text[ORDERS_HEADER]
    out = []
    for number, cells in rows:
        if number <= 1 or all(v is None or v == "" for v in cells.values()):
            continue
        date = parse_date(cells.get(dcol))
        if date is None:
            out.append((path, number, None, None, None, "bad_date"))
        else:
            out.append((path, number, date, _status(cells.get(scol)), _orders(cells.get(ocol)), None))
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["path", "row_number", "date", "status", "orders", "reason"]
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            rows.extend(decode_workbook(path, bytes(content)))
        frame = pd.DataFrame(rows, columns=cols)
        frame["row_number"] = frame["row_number"].astype("Int32")
        frame["orders"] = frame["orders"].astype("Int64")
        yield frame


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode a binary file listing (``path``, ``content``) on executors."""
    return files.select("path", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = decoded.where(F.col("reason").isNull()).select("path", "row_number", "date", "status", "orders")
    quarantine = decoded.where(F.col("reason").isNotNull()).select("path", "row_number", "reason")
    return rows, quarantine


def workbook_ingest(spark: SparkSession, base: str, out_dir: str | None = None,
                    table: str = "workbooks") -> DataFrame:
    """Decode the workbook files of ``table``, write summary rows and quarantine, and
    return the summary rows as written."""
    decoded = decode_workbooks(read_workbooks(spark, base, table))
    out_dir = out_dir or fresh_work_path(spark, "workbook_ingest")
    decoded.write.mode("errorifexists").parquet(f"{out_dir}/decoded")
    rows, quarantine = split_decoded(spark.read.parquet(f"{out_dir}/decoded"))
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    rows.write.mode("errorifexists").parquet(f"{out_dir}/rows")
    return spark.read.parquet(f"{out_dir}/rows")


def workbook_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Workbook files and sheet rows that cannot be ingested, with a reason."""
    return split_decoded(decode_workbooks(read_workbooks(spark, base)))[1]
