"""Loading jobs: an edited full copy of the list, outside lists of unknown shape, delimited files
and request files.

``ingest_edited_copy`` is the full replace path: load as text, align to the live
columns, cast (a value that does not cast fails the load), stage, validate the
staged table against the live one, recompute derived flags, then archive the
live version and switch to the new one.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refcurate import checklist
from refcurate.operators.clean import conform
from refcurate.operators.flags import FLAG_COLUMNS, derive_row_flags
from refcurate.plans.common import stored
from refcurate.sources.readers import read_edited_copy
from refcurate.sources.snapshots import SnapshotError, SnapshotStore, validate_replacement
from refcurate.sources.workbooks import read_sheets, sheet_table, workbook_files

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """The edited copy could not be loaded: a value does not cast to its column type."""


def cast_checked(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to ``schema``; raise ``LoadError`` naming the columns with values that do not cast.

    One aggregate pass counts the failures of every column.
    """
    checks = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType) or f.name not in text.columns:
            continue
        bad = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
        checks.append(F.count_if(bad).alias(f.name))
    if checks:
        failures = {k: v for k, v in text.agg(*checks).first().asDict().items() if v}
        if failures:
            raise LoadError(f"values that do not cast to their column type: {failures}")
    return text.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in text.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def ingest_edited_copy(
    spark: SparkSession, path: str, store: SnapshotStore, label: str, fmt: str = "csv"
) -> DataFrame:
    """Replace the live list in ``store`` with the edited copy at ``path``; keep the old one under ``label``.

    ``fmt`` is 'csv' (a header row, quoted text) or 'xlsx' (the first sheet of each workbook).

    Returns the new live table with the live columns. Nothing is replaced when
    the copy is empty, a value does not cast, the label is used, or the staged
    columns differ from the live ones.
    """
    live = store.read_current()
    live_fields = [f for f in live.schema.fields if f.name not in FLAG_COLUMNS]
    live_schema = T.StructType(live_fields)
    if label in store.labels():
        raise SnapshotError(f"archive label {label!r} is already used")
    edited = _edited_workbooks(spark, path, [f.name for f in live_fields]) if fmt == "xlsx" else read_edited_copy(spark, path)
    if edited.limit(1).count() == 0:
        raise SnapshotError(f"refusing an empty edited copy: {path}")
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in live_fields])
    aligned = conform(edited, text_schema)
    typed = cast_checked(aligned, live_schema)
    staging = f"{store.root}/_staging/{label}-{uuid.uuid4().hex[:8]}"  # a failed load is in nobody's way
    typed.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    log.info("staged %d rows at %s", staged.count(), staging)
    report = validate_replacement(spark, store.current().path, staging).first()
    live_names = [f.name for f in live_fields]
    if staged.columns != live_names:
        raise SnapshotError(f"staged columns differ from live columns: {report.messages}")
    flagged = derive_row_flags(staged)
    commit = store.archive_and_replace(flagged, label)
    return spark.read.parquet(commit.path).select(*live_names)


def _edited_workbooks(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of all workbooks under ``path`` under the live columns that some of them have; an unreadable one fails the load."""
    sheets = stored(read_sheets(workbook_files(spark, path), columns), "edited-workbooks")
    if faults := sheets.filter("fault is not null").limit(20).collect():
        raise LoadError(f"unreadable workbooks: {[(r.file_name, r.fault) for r in faults]}")
    present = sheets.filter("row_number is null").select(F.explode(F.map_keys("cells")).alias("name")).distinct()
    found = {r.name for r in present.collect()}  # at most one row per live column
    return sheet_table(sheets, [c for c in columns if c in found]).drop("file_name", "row_number")


def new_store_from(spark: SparkSession, df: DataFrame, root: str, label: str = "initial") -> SnapshotStore:
    """A snapshot store whose first version is ``df``."""
    store = SnapshotStore(spark, root)
    store.commit(df, label)
    return store


MASTER_COLUMNS = [f.name for f in checklist.MASTER_SCHEMA.fields]
