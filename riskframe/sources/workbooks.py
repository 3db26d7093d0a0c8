"""Workbook (.xlsx) ingest: every workbook under a folder stacked into one table by header name.

A workbook is a zip of XML parts. Each file is unzipped in an Arrow batch into
rows of (path, part name, XML text); sheets and shared strings are then parsed
with Spark's ``from_xml``, cells are exploded, shared strings joined back and
data cells matched to their sheet's header cell, so every later step is an
ordinary distributed join or aggregation. Only cell values are kept.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.files import scan_files

# cell text keeps its leading and trailing spaces
KEEP_SPACES = {"ignoreSurroundingSpaces": "false"}
PART = re.compile(r"^xl/(sharedStrings\.xml|workbook\.xml|_rels/workbook\.xml\.rels|worksheets/[^/]+\.xml)$")

#: A text is one run or several with their own formats.
TEXT = "struct<t: string, r: array<struct<t: string>>>"
SHARED_STRINGS = f"si array<{TEXT}>"
SHEETS = "sheets struct<sheet: array<struct<`_r:id`: string>>>"
TARGETS = "Relationship array<struct<_Id: string, _Target: string>>"
SHEET = ("sheetData struct<row: array<struct<_r: bigint, c: array<struct<_r: string, _t: string, v: string, "
         f"is: {TEXT}>>>>>")


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, blob in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(bytes(blob))) as z:
                out += [(path, name, z.read(name).decode("utf-8")) for name in z.namelist() if PART.match(name)]
        yield pd.DataFrame(out, columns=["path", "part", "xml"])


def _text(value: Column) -> Column:
    runs = F.concat_ws("", F.transform(value["r"], lambda r: r["t"]))
    return F.when(value["r"].isNotNull(), runs).otherwise(value["t"])


def _sheet_order(parts: DataFrame) -> DataFrame:
    """The part that holds each sheet, and the sheet's place among the workbook's tabs, from 1."""
    tabs = (parts.filter("part = 'xl/workbook.xml'")
            .select("path", F.posexplode(F.from_xml("xml", SHEETS)["sheets"]["sheet"]).alias("_at", "s"))
            .select("path", (F.col("_at") + 1).alias("sheet"), F.col("s")["_r:id"].alias("_id")))
    files = (parts.filter("part = 'xl/_rels/workbook.xml.rels'")
             .select("path", F.explode(F.from_xml("xml", TARGETS)["Relationship"]).alias("r"))
             .select("path", F.col("r._Id").alias("_id"), F.regexp_replace("r._Target", "^(/?xl/)?", "xl/").alias("part")))
    return tabs.join(files, ["path", "_id"]).select("path", "part", "sheet")


def workbook_cells(files: DataFrame) -> DataFrame:
    """One row per non-empty cell: path, sheet number, row number, column number, text value.

    Cells may keep their text in the workbook's shared strings or in themselves, in one run or several.
    Of a formula, the stored value counts. Rows and cells without an address follow the one before.
    """
    parts = files.select("path", "content").mapInPandas(_parts, "path string, part string, xml string")
    strings = (parts.filter("part = 'xl/sharedStrings.xml'")
               .select(F.col("path").alias("_sp"), F.posexplode(F.from_xml("xml", SHARED_STRINGS, KEEP_SPACES)["si"]).alias("_si", "si"))
               .select("_sp", F.col("_si").cast("string").alias("_si"), _text(F.col("si")).alias("_text")))
    rows = (parts.join(_sheet_order(parts), ["path", "part"])
            .select("path", "sheet", F.posexplode(F.from_xml("xml", SHEET, KEEP_SPACES)["sheetData"]["row"]).alias("_at", "r")))
    cells = rows.select("path", "sheet", F.coalesce("r._r", F.col("_at") + 1).cast("int").alias("row_no"), F.posexplode("r.c").alias("_at", "c"))
    letters = F.transform(F.split(F.regexp_extract("c._r", "^[A-Z]+", 0), ""), lambda x: F.ascii(x) - 64)
    column = F.when(F.col("c._r").isNotNull(), F.aggregate(letters, F.lit(0), lambda n, x: n * 26 + x)).otherwise(F.col("_at") + 1)
    cells = cells.select("path", "sheet", "row_no", column.alias("col"), "c")
    joined = cells.join(strings, (F.col("path") == F.col("_sp")) & (F.col("c._t") == "s") & (F.trim("c.v") == F.col("_si")), "left")
    value = F.when(F.col("c._t") == "s", F.col("_text")).when(F.col("c._t") == "inlineStr", _text(F.col("c.is"))).otherwise(F.col("c.v"))
    return joined.select("path", "sheet", "row_no", "col", value.alias("value")).filter("value IS NOT NULL")


def ingest_workbooks(spark: SparkSession, root: str, all_sheets: bool = False) -> DataFrame:
    """Stack every workbook under the folder ``root``; see ``stack_workbooks``."""
    return stack_workbooks(scan_files(spark, root, "*.xlsx"), all_sheets)


def stack_workbooks(files: DataFrame, all_sheets: bool = False) -> DataFrame:
    """Stack workbooks, one file a row (``path``, ``content``), into one table aligned by header name.

    Row 1 of each sheet is its header; each later row becomes one output row
    with ``source_path``, ``sheet`` and ``row_no`` plus one text column per header
    name found in any sheet (null where a sheet lacks it). By default only the
    first sheet of each workbook is read.
    """
    cells = workbook_cells(files)
    if not all_sheets:
        cells = cells.filter("sheet = 1")
    header = cells.filter(F.col("row_no") == 1).select("path", "sheet", "col", F.trim("value").alias("header"))
    data = cells.filter(F.col("row_no") > 1).join(header, ["path", "sheet", "col"])
    names = [r[0] for r in header.select("header").distinct().collect()]
    names = sorted(n for n in names if n)
    wide = data.groupBy("path", "sheet", "row_no").pivot("header", names).agg(F.first("value"))
    return wide.withColumnRenamed("path", "source_path")
