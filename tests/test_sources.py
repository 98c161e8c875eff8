"""Sinks and the workbook decoder."""

import datetime as dt
import io
import re
import zipfile

import duckdb
import pytest
from pyspark.sql import functions as F

from demandcast.sources.sinks import overwrite_folder, replace_table
from demandcast.sources.tables import date_range_conditions
from demandcast.sources.workbooks import decode_workbook, decode_workbooks, split_decoded

SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_xlsx(rows, shared_strings=True) -> bytes:
    """A minimal one-sheet workbook; rows are lists of cell values."""
    strings, cells_xml = [], []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if value is None:
                continue
            if isinstance(value, str):
                if shared_strings:
                    strings.append(value)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{SHEET_NS}" xmlns:r="{REL_NS}"><sheets>'
                   f'<sheet name="Hoja1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{SHEET_NS}"><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
        if shared_strings:
            si = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{SHEET_NS}">{si}</sst>')
    return buf.getvalue()


HEADER = ["Fecha", "Estado", "CantidadPedidos"]


def test_decode_rows_and_reasons():
    good = make_xlsx([HEADER + ["Observaciones"], [45292, "Entregado", 10, "x"],
                      ["2024-01-02", "Cancelado ", None], [45292, None, 3], [None, None, None],
                      ["total", None, 13], [None, "Entregado", 1]])
    out = decode_workbook("a.xlsx", good)
    assert out == [
        ("a.xlsx", 2, dt.date(2024, 1, 1), "Entregado", 10, None),
        ("a.xlsx", 3, dt.date(2024, 1, 2), "Cancelado ", None, None),
        ("a.xlsx", 4, dt.date(2024, 1, 1), None, 3, None),
        ("a.xlsx", 6, None, None, None, "bad_date"),
        ("a.xlsx", 7, None, None, None, "bad_date"),
    ]
    wrong_header = make_xlsx([["Fecha", "Estado ", "Cantidad"], [45292, "Entregado", 1]], False)
    assert decode_workbook("b.xlsx", wrong_header) == [("b.xlsx", None, None, None, None, "missing_columns")]
    truncated = good[: len(good) // 2]
    assert decode_workbook("c.xlsx", truncated) == [("c.xlsx", None, None, None, None, "unreadable")]


def test_decode_on_executors(spark):
    files = spark.createDataFrame([
        ("a.xlsx", make_xlsx([HEADER, [45292, "Entregado", 10], [45292, "Entregado", 10]])),
        ("b.xlsx", b"not a workbook")], "path string, content binary")
    rows, quarantine = split_decoded(decode_workbooks(files))
    assert rows.count() == 2
    assert [tuple(r) for r in quarantine.collect()] == [("b.xlsx", None, "unreadable")]


def test_sample_workbooks(spark, sf01):
    from demandcast.sources.workbooks import workbook_ingest, workbook_quarantine
    rows = workbook_ingest(spark, sf01)
    bad = workbook_quarantine(spark, sf01)
    files = spark.read.parquet(f"{sf01}/workbooks.parquet").count()
    assert rows.select("path").union(bad.select("path")).distinct().count() == files


def test_replace_table_is_all_or_nothing(spark, tmp_path):
    root = str(tmp_path)
    assert replace_table(spark.range(5), "replace_test", root).count() == 5
    assert replace_table(spark.range(3), "replace_test", root).count() == 3
    failing = spark.range(4).withColumn("x", F.raise_error(F.lit("write fails")))
    with pytest.raises(Exception):
        replace_table(failing, "replace_test", root)
    assert spark.table("replace_test").count() == 3


def test_date_ranges_cover_each_date_once():
    first, last = dt.date(2024, 1, 30), dt.date(2024, 3, 2)
    dates = [first + dt.timedelta(days=i) for i in range(-40, 80)]
    for parts in (1, 2, 7, 33, 500):
        conditions = date_range_conditions("d", first, last, parts)
        assert len(conditions) == min(parts, 33)
        hits = " + ".join(f"CAST({c} AS INT)" for c in conditions)
        rows = duckdb.sql(f"SELECT DISTINCT {hits} FROM (SELECT unnest({[str(d) for d in dates]}::DATE[]) AS d)")
        assert rows.fetchall() == [(1,)]


def test_truth_values_are_no_dates():
    sheet = make_xlsx([HEADER, [45292, "Entregado", 1]])
    with zipfile.ZipFile(io.BytesIO(sheet)) as source:
        files = {name: source.read(name) for name in source.namelist()}
    name = "xl/worksheets/sheet1.xml"
    files[name] = files[name].replace(b'<c r="A2"><v>45292</v>', b'<c r="A2" t="b"><v>1</v>')
    changed = io.BytesIO()
    with zipfile.ZipFile(changed, "w") as target:
        for path, content in files.items():
            target.writestr(path, content)
    assert decode_workbook("a.xlsx", changed.getvalue()) == [("a.xlsx", 2, None, None, None, "bad_date")]


def test_damaged_and_unusual_workbooks():
    """Corrupted files and cells made up for the test."""
    sheet = make_xlsx([HEADER, [20240115, "Entregado", 1], [45292, "Entregado", 2]], shared_strings=False)
    assert [r[2:] for r in decode_workbook("a.xlsx", sheet)] == [
        (None, None, None, "bad_date"), (dt.date(2024, 1, 1), "Entregado", 2, None)]
    with zipfile.ZipFile(io.BytesIO(sheet)) as source:
        files = {name: source.read(name) for name in source.namelist()}
    bare = io.BytesIO()
    with zipfile.ZipFile(bare, "w") as target:
        for path, content in files.items():
            target.writestr(path, re.sub(rb'<c r="[A-Z]+[0-9]+"', b"<c", content))
    assert decode_workbook("a.xlsx", bare.getvalue()) == decode_workbook("a.xlsx", sheet)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as target:
        for path, content in files.items():
            target.writestr(path, content)
    with zipfile.ZipFile(packed) as source:
        info = source.getinfo("xl/worksheets/sheet1.xml")
    broken = bytearray(packed.getvalue())
    at = info.header_offset + 30 + len(info.filename)
    broken[at:at + 20] = b"\xff" * 20
    assert decode_workbook("b.xlsx", bytes(broken)) == [("b.xlsx", None, None, None, None, "unreadable")]


def test_failed_export_keeps_the_last_one(spark, tmp_path):
    folder = str(tmp_path / "export")
    overwrite_folder(spark.range(5), folder)
    with pytest.raises(Exception):
        overwrite_folder(spark.range(4).withColumn("x", F.raise_error(F.lit("write fails"))), folder)
    assert spark.read.option("header", True).csv(folder).count() == 5


def test_overwrite_folder_replaces(spark, tmp_path):
    folder = str(tmp_path / "out")
    overwrite_folder(spark.range(5).withColumn("d", F.current_date()), folder)
    back = overwrite_folder(spark.range(2).withColumn("d", F.current_date()), folder)
    assert back.count() == 2 and back.columns == ["id", "d"]
