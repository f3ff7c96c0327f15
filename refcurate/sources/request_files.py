"""Request files as submitted, CSV and JSON mixed, parsed whole on executors with one verdict per file.

A file is one row: its name, its format and its text. Each is parsed in the task that holds it, so a faulty one is
told apart from the others and never stops them.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.functions.text import blank_to_null

PARSED = pa.schema([
    ("file_name", pa.string()), ("seq", pa.int32()), ("fields", pa.map_(pa.string(), pa.string())), ("fault", pa.string()),
])
#: Requests of one file that are passed on at once.
AT_ONCE = 5_000


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def csv_records(text: str) -> list[dict[str, str | None]]:
    """One dict per record after the header; what a short record lacks is left out."""
    csv.field_size_limit(1 << 30)
    rows = (row for row in csv.reader(io.StringIO(text.removeprefix("﻿"), newline=""), strict=True) if row)
    header = next(rows, None)
    if header is None:
        raise ValueError("no header")
    header, records = [name.strip() for name in header], []
    for row in rows:
        if len(row) > len(header):
            raise ValueError(f"record {len(records) + 1} has {len(row)} fields, the header {len(header)}")
        records.append(dict(reversed(list(zip(header, row)))))  # of equal headers the first counts
    return records


def json_records(text: str) -> list[dict[str, str | None]]:
    """One dict per object; numbers keep their digits as written."""
    found = json.loads(text.removeprefix("﻿"), parse_int=str, parse_float=str, parse_constant=_no_constant)
    found = found if isinstance(found, list) else [found]
    if not all(isinstance(record, dict) for record in found):
        raise ValueError("neither an object nor an array of objects")
    return [{k.strip(): v if v is None or isinstance(v, str) else json.dumps(v) for k, v in record.items()} for record in found]


PARSERS = {"csv": csv_records, "json": json_records}


def records(kind: str | None, text: str | None) -> list[dict[str, str | None]]:
    """The requests of one file; raises ``ValueError`` with the reason if it can't be parsed."""
    if text is None or kind not in PARSERS:
        raise ValueError("no content" if text is None else f"unknown format {kind!r}")
    try:
        found = PARSERS[kind](text)
        json.dumps(found, ensure_ascii=False).encode()  # half a surrogate pair is no text
    except (csv.Error, RecursionError, UnicodeEncodeError) as fault:
        raise ValueError(str(fault)) from fault
    return found


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, kind, text in zip(*(batch[c].to_pylist() for c in ("file_name", "format", "content")), strict=True):
            try:
                found, fault = records(kind, text), None
            except ValueError as reason:
                found, fault = [], str(reason)
            rows = [{"file_name": name, "seq": i, "fields": list(fields.items()), "fault": None} for i, fields in enumerate(found, 1)]
            rows = rows or [{"file_name": name, "seq": None, "fields": None, "fault": fault}]
            for start in range(0, len(rows), AT_ONCE):
                yield pa.RecordBatch.from_pylist(rows[start : start + AT_ONCE], PARSED)


def parse_request_files(files: DataFrame) -> DataFrame:
    """Parse ``file_name, format, content``: one row per request with its 1-based ``seq`` and its ``fields`` as text.

    A file without requests gives one row without ``seq``; ``fault`` says there why it could not be parsed, if so.
    """
    kinds = "file_name string, seq int, fields map<string, string>, fault string"
    return files.select("file_name", "format", "content").mapInArrow(_parse, kinds)


def whole_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` as ``file_name, format, content``; the format is what follows the last dot."""
    name = F.col("_metadata.file_name")
    return spark.read.text(path, wholetext=True).select(
        name.alias("file_name"), F.lower(F.substring_index(name, ".", -1)).alias("format"), F.col("value").alias("content")
    )


def read_request_files(files: DataFrame, columns: Sequence[str], batch_pattern: str = r"([0-9]+)[^/]*$") -> DataFrame:
    """All requests of ``files`` with every value as text, empty ones NULL; a faulty file fails the load.

    ``batch_id`` is the number that ``batch_pattern`` captures from the file name.
    """
    parsed = parse_request_files(files)
    sound = F.when(F.col("fault").isNotNull(), F.raise_error(F.format_string("%s: %s", "file_name", "fault"))).otherwise(F.col("seq").isNotNull())
    return parsed.filter(sound).select(
        "file_name", F.regexp_extract("file_name", batch_pattern, 1).cast("long").alias("batch_id"), "seq",
        *[blank_to_null(F.col("fields")[c]).alias(c) for c in columns],
    )
