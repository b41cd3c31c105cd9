"""Scanners and sinks, by round trip through files made for each test in a fresh folder."""

from __future__ import annotations

import datetime as dt
import io
import os
import uuid
import zipfile

from pyspark.sql import types as T
from creditlens.sources import sinks

SCHEMA = T.StructType([T.StructField("company_id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("batch_no", T.IntegerType())])


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data.encode("utf-8") if isinstance(data, str) else data)


def _rows(df):
    return sorted(tuple(r) for r in df.select("company_id", "name", "batch_no").collect())


def test_report_sink_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("2019-01", 1.5, 2), ("合计", 1.5, 2)], "month string, amount double, n long")
    folders = sinks.sink_reports({"r": df}, str(tmp_path))
    back = spark.read.option("header", "true").schema(df.schema).csv(f"{folders['r']}/csv")
    assert sorted(back.collect()) == sorted(df.collect())
    assert sorted(spark.read.parquet(f"{folders['r']}/parquet").collect()) == sorted(df.collect())


def _two_sheet_workbook() -> bytes:
    def sheet(rows):
        body = "".join(
            f'<row r="{i}">' + "".join(f'<c r="{chr(65 + j)}{i}" t="inlineStr"><is><t>{v}</t></is></c>'
                                       for j, v in enumerate(r)) + "</row>"
            for i, r in enumerate(rows, start=1))
        return ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                f"<sheetData>{body}</sheetData></worksheet>")
    book = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            '<sheet name="notes" sheetId="1" r:id="rId1"/><sheet name="companies" sheetId="2" r:id="rId2"/>'
            "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="worksheet"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet([["note"], ["ignore me"]]))
        z.writestr("xl/worksheets/sheet2.xml", sheet([["name", "company_id", "batch_no"], ["a", "1", "1"],
                                                      ["b", "2", "2"]]))
    return buf.getvalue()
