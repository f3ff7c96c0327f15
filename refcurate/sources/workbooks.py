"""Spreadsheet workbooks (.xlsx) read on executors, every cell as text.

A workbook is one row: its name and its bytes. The task that holds it unpacks one sheet with ``zipfile`` and an
incremental XML parser from the standard library. Only cell text is read; formulas give their cached values and
styles are ignored. Each file has a header of its own, and an unreadable file gives its fault instead of rows.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEETS = pa.schema([
    ("file_name", pa.string()), ("row_number", pa.int64()), ("cells", pa.map_(pa.string(), pa.string())), ("dropped", pa.list_(pa.string())),
    ("fault", pa.string()),
])
#: Sheet rows that are passed on at once.
AT_ONCE = 2_000
#: What reading a damaged or foreign file can raise.
FAULTS = (
    zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, KeyError, IndexError, ValueError, TypeError, AttributeError, NotImplementedError,
    RuntimeError,
)


def _name(node: ElementTree.Element) -> str:
    return node.tag.rpartition("}")[2]


def _attribute(node: ElementTree.Element, name: str) -> str | None:
    return next((value for key, value in node.items() if key.rpartition("}")[2] == name), None)


def _text(node: ElementTree.Element) -> str:
    """The text of a shared or inline string, with all its formatted runs; reading aids are left out."""
    return "".join("".join(t.text or "" for t in part.iter() if _name(t) == "t") for part in node if _name(part) != "rPh")


def plain_number(text: str) -> str:
    """A number as stored in a sheet in plain decimal digits, without needless zeros."""
    if re.fullmatch(r"-?[0-9]+", text):
        return str(int(text)) if len(text) < 4000 else text
    number = format(Decimal(repr(float(text))), "f")
    number = number.rstrip("0").rstrip(".") if "." in number else number
    return "0" if number == "-0" else number


def _column(reference: str | None, after: int) -> int:
    """Column number of a cell reference such as ``AB12``; a cell without one follows the last."""
    number = 0
    for letter in re.match(r"[A-Z]*", reference or "")[0]:
        number = number * 26 + ord(letter) - 64
    return number - 1 if number else after + 1


def _sheet_path(book: zipfile.ZipFile, sheet: int) -> str:
    """The file of a sheet, counted in the workbook's own order."""
    sheets = [node for node in ElementTree.fromstring(book.read("xl/workbook.xml")).iter() if _name(node) == "sheet"]
    wanted = _attribute(sheets[sheet], "id")
    relations = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(node.get("Target") for node in relations if node.get("Id") == wanted)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _cell(node: ElementTree.Element, shared: list[str]) -> str | None:
    kind = node.get("t")
    if kind == "inlineStr":
        return next((_text(part) for part in node if _name(part) == "is"), None) or None
    value = next((part.text for part in node if _name(part) == "v"), None)
    if value is None:
        return None
    if kind == "s":
        return shared[int(value)] or None
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    return plain_number(value) if kind in (None, "n") else value or None


def sheet_rows(content: bytes, sheet: int = 0) -> Iterator[tuple[int, dict[int, str]]]:
    """Row number and filled cells by column, of every row of a sheet that has any; rows are read one at a time."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(node) for node in ElementTree.fromstring(book.read("xl/sharedStrings.xml"))]
        with book.open(_sheet_path(book, sheet)) as source:
            number, table = 0, None
            for event, node in ElementTree.iterparse(source, events=("start", "end")):
                if event == "start":
                    table = node if _name(node) == "sheetData" else table
                elif _name(node) == "row":
                    number, column, cells = int(node.get("r") or number + 1), -1, {}
                    for cell in node:
                        column = _column(cell.get("r"), column)
                        if value := _cell(cell, shared):
                            cells[column] = value
                    if cells:
                        yield number, cells
                    table.clear()


def header_name(text: str) -> str:
    """Column name of a sheet header: trimmed, in lower case, each space a ``_``."""
    return text.strip().lower().replace(" ", "_")


def _read(columns: Sequence[str], sheet: int):
    wanted = set(columns)

    def rows_of(name: str, content: bytes) -> Iterator[dict]:
        for _ in sheet_rows(content, sheet):  # a fault further down must show before the first row is passed on
            pass
        header = next((cells for number, cells in sheet_rows(content, sheet) if number == 1), {})
        places: dict[str, int] = {}
        for place in sorted(header):
            places.setdefault(header_name(header[place]), place)
        known = {column: place for column, place in places.items() if column in wanted}
        yield {"file_name": name, "cells": [(column, None) for column in known], "dropped": [c for c in places if c not in wanted]}
        for number, cells in sheet_rows(content, sheet):
            if number > 1:
                yield {"file_name": name, "row_number": number, "cells": [(column, cells.get(place)) for column, place in known.items()]}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"], strict=True):
                rows = rows_of(name.as_py(), content.as_py() or b"")
                try:
                    first = next(rows)
                except FAULTS as fault:
                    rows, first = iter(()), {"file_name": name.as_py(), "fault": f"{type(fault).__name__}: {fault}"}
                some = [first, *islice(rows, AT_ONCE)]
                while some:
                    yield pa.RecordBatch.from_pylist([dict.fromkeys(SHEETS.names) | row for row in some], SHEETS)
                    some = list(islice(rows, AT_ONCE))

    return read


def read_sheets(files: DataFrame, columns: Sequence[str], sheet: int = 0) -> DataFrame:
    """One sheet of each workbook in ``files`` (``file_name, content``): ``file_name, row_number, cells, dropped, fault``.

    Row 1 of a sheet is its header. ``cells`` maps those of ``columns`` that the header has to the texts of a row, empty
    ones NULL. Each file also has one row without ``row_number``: its ``fault`` if it is unreadable, else the headers
    that were ``dropped``. Rows without any text are left out. A task holds one workbook, unpacked row by row.
    """
    kinds = "file_name string, row_number long, cells map<string, string>, dropped array<string>, fault string"
    return files.select("file_name", "content").mapInArrow(_read(columns, sheet), kinds)


def sheet_table(sheets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of ``read_sheets`` with one text column for each of ``columns``."""
    return sheets.filter(F.col("row_number").isNotNull()).select("file_name", "row_number", *[F.col("cells")[c].alias(c) for c in columns])


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """The workbooks under ``path`` (a folder or pattern) as ``file_name, content``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return files.select(F.substring_index("path", "/", -1).alias("file_name"), "content")
