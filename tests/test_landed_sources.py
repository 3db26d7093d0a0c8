"""Repair of partitioned folders, workbooks of several programs, and layouts, on small inputs made up here."""

import io
import zipfile

import duckdb
import pytest

from riskframe.operators.features import mask_unless
from riskframe.operators.transform import align_to_layout
from riskframe.sources import partition_repair
from riskframe.sources.workbooks import stack_workbooks


@pytest.fixture
def folder(spark, tmp_path):
    path = f"file:{tmp_path}/deposits"
    schema = "id long, amount double, day date"
    held = spark.sql("SELECT * FROM VALUES (1L, 1.0D, DATE'2024-01-01'), (2L, null, DATE'2024-01-02') t(id, amount, day)")
    held.write.partitionBy("day").parquet(path)
    strays = spark.sql("""SELECT * FROM VALUES (2L, 2.5D, DATE'2024-01-02'), (3L, 3.0D, DATE'2024-01-02'), (3L, 3.0D, DATE'2024-01-02'),
                          (4L, 4.0D, DATE'2024-01-03') t(id, amount, day)""")
    strays.coalesce(1).write.mode("append").parquet(path)
    assert held.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    return path


def records(spark, path):
    return sorted((r["id"], r["amount"], str(r["day"])) for r in spark.read.parquet(path).collect())


WHOLE = [(1, 1.0, "2024-01-01"), (2, None, "2024-01-02"), (3, 3.0, "2024-01-02"), (4, 4.0, "2024-01-03")]


def test_stray_files_are_repaired_once(spark, folder, tmp_path):
    untouched = {f: f.stat().st_mtime_ns for f in (tmp_path / "deposits" / "day=2024-01-01").iterdir()}
    assert partition_repair.repair_stray_files(spark, folder, "day", ["id", "day"]) == 1
    assert records(spark, folder) == WHOLE and partition_repair.stray_files(spark, folder) == []
    assert partition_repair.repair_stray_files(spark, folder, "day", ["id", "day"]) == 0
    assert records(spark, folder) == WHOLE
    assert {f: f.stat().st_mtime_ns for f in (tmp_path / "deposits" / "day=2024-01-01").iterdir()} == untouched
    assert len(list((tmp_path / "deposits" / partition_repair.SET_ASIDE).glob("*.parquet"))) == 1


def test_a_repair_that_stopped_before_setting_files_aside_is_completed(spark, folder):
    strays = spark.read.parquet(*partition_repair.stray_files(spark, folder))
    partition_repair._missing(spark, folder, strays, "day", ["id", "day"]).write.mode("append").partitionBy("day").parquet(folder)
    assert partition_repair.repair_stray_files(spark, folder, "day", ["id", "day"]) == 1
    assert records(spark, folder) == WHOLE


SHEET = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{}</sheetData></worksheet>'


def workbook(sheets, shared):
    """A workbook as other programs may write it: tabs in another order than the parts that hold them."""
    ids = range(1, len(sheets) + 1)
    parts = {f"xl/worksheets/part{len(sheets) + 1 - i}.xml": SHEET.format(s) for i, s in zip(ids, sheets)}
    parts["xl/workbook.xml"] = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats'
                                '.org/officeDocument/2006/relationships"><sheets>'
                                + "".join(f'<sheet name="s{i}" sheetId="{i}" r:id="rId{i}"/>' for i in ids) + "</sheets></workbook>")
    parts["xl/_rels/workbook.xml.rels"] = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
        f'<Relationship Id="rId{i}" Type="worksheet" Target="/xl/worksheets/part{len(sheets) + 1 - i}.xml"/>' for i in ids) + "</Relationships>")
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{shared}</sst>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, xml in parts.items():
            z.writestr(name, xml)
    return out.getvalue()


def test_workbooks_of_other_programs(spark):
    first = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="inlineStr"><is><t>code</t></is></c></row>'
             '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="AB3"><f>1+1</f><v>2</v></c></row>')
    second = ('<row><c t="inlineStr"><is><t>code</t></is></c><c t="s"><v>0</v></c></row>'
              '<row><c t="inlineStr"><is><r><t>a </t></r><r><t>b</t></r></is></c></row>')
    blob = workbook([first, second], "<si><t>name</t></si><si><r><t>An</t></r><r><rPr><b/></rPr><t>na</t></r></si>")
    files = spark.createDataFrame([("x.xlsx", blob), ("y.xlsx", workbook(["<row r='1'/>"], ""))], "path string, content binary")
    got = {(r["source_path"], r["sheet"], r["row_no"]): (r["name"], r["code"]) for r in stack_workbooks(files, all_sheets=True).collect()}
    assert got == {("x.xlsx", 1, 3): ("Anna", "2"), ("x.xlsx", 2, 2): (None, "a b")}
    assert stack_workbooks(files).count() == 1


def test_masks_compare_numbers(spark):
    rows = [("1", "a"), (" 2.0 ", "b"), ("1e0", "c"), ("3", "d"), ("n/a", "e"), (None, "f"), ("", "g")]
    got = mask_unless(spark.createDataFrame(rows, "code string, v string"), ["v"], "code", [1, "2"], as_numbers=True)
    assert [r["v"] for r in got.collect()] == ["a", "b", "c", None, None, None, None]


def test_layouts_merge_before_they_fill(spark):
    table = spark.createDataFrame([(1, None, "b", (5,)), (2, "", "b", (6,)), (3, None, None, None)], "id int, a string, b string, s struct<x: int>")
    got = align_to_layout(table, ["x", "a", "id"], merges={"a": ["a", "b"], "x": ["s.x"]}, fills={"a": "-", "x": 0})
    assert got.columns == ["x", "a", "id"] and [tuple(r) for r in got.collect()] == [(5, "b", 1), (6, "", 2), (0, "-", 3)]
