"""Ingest a folder of spreadsheet workbooks (.xlsx) into one table.

Spark lists and reads the files as binary records and spreads them over tasks;
each task opens its workbooks with the standard library (a workbook is a zip of
XML parts), takes the first sheet and uses its first row as the header. Rows are
read one after the other, so a task holds a file and a few rows of it, however
long its sheet is. Cells come back as text and are cast to the declared schema by
Spark, so rows that do not fit land in a quarantine rather than failing the job.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropspark.sources.files import Ingested, conform

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}

#: Rows that are handed to Spark at once.
FRAME_ROWS = 5_000


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _cells(row: ET.Element, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for c in row.findall("m:c", _NS):
        kind = c.get("t", "n")
        if kind == "inlineStr":
            value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
        else:
            v = c.find("m:v", _NS)
            value = None if v is None else v.text
            if value is not None and kind == "s":
                value = shared[int(value)]
            elif value is not None and kind == "b":
                value = "true" if value == "1" else "false"
        cells[_column_index(c.get("r"))] = value
    return [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]


def workbook_rows(content: bytes) -> Iterator[list[str | None]]:
    """The rows of a workbook's first sheet as text cells (None for empty cells), one at a time."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        with z.open(_first_sheet_path(z)) as sheet:
            for event, element in ET.iterparse(sheet, events=("start", "end")):
                if event == "start" and element.tag == f"{{{_NS['m']}}}sheetData":
                    data = element
                elif event == "end" and element.tag == f"{{{_NS['m']}}}row":
                    yield _cells(element, shared)
                    data.clear()  # lets go of the rows already read


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType) -> Ingested:
    """One table from the first sheet of every ``.xlsx`` file under ``folder``."""
    names = [f.name for f in schema.fields]
    text_schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in names] + [T.StructField("source_file", T.StringType())]
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = workbook_rows(bytes(content))
                header = next(rows, [])
                while part := list(islice(rows, FRAME_ROWS)):
                    records = []
                    for r in part:
                        cells = {h: (r[i] if i < len(r) else None) for i, h in enumerate(header) if h is not None}
                        records.append([cells.get(n) for n in names] + [path])
                    yield pd.DataFrame(records, columns=[*names, "source_file"])

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    text = files.mapInPandas(parse, text_schema).drop("source_file")
    # Workbooks hold every number as a double: whole numbers may read "2022.0".
    integral = [f.name for f in schema.fields if isinstance(f.dataType, T.IntegralType)]
    for c in integral:
        as_double = F.col(c).try_cast("double")
        text = text.withColumn(
            c, F.when(as_double == F.floor(as_double), F.floor(as_double).cast("string")).otherwise(F.col(c))
        )
    return conform(text, schema)
