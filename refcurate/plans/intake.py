"""Taking in what editors send: request files, and edited copies of the list returned as workbooks.

Every file gets a verdict of its own. Requests and changes of sound files are stored as tables, with a receipt for
each file; what can't be used is set aside unchanged, so that its sender can mend it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate import checklist
from refcurate.functions.text import blank_to_null, strip_white
from refcurate.operators.cells import cell_changes, merge_proposals, proposals
from refcurate.operators.clean import normalize_requests
from refcurate.plans.common import commit_master, stored
from refcurate.session import read_table, scratch_dir
from refcurate.sources.request_files import parse_request_files
from refcurate.sources.workbooks import read_sheets, sheet_table

log = logging.getLogger(__name__)


@dataclass
class Intake:
    """Accepted requests, one receipt per file, and the rejected files as they came."""

    requests: DataFrame
    receipts: DataFrame
    quarantine: DataFrame


def take_in_requests(files: DataFrame, folder: str) -> Intake:
    """Accept or reject each of ``files`` (``file_name, format, content``) whole, and store the outcome in ``folder``.

    A file is rejected if it can't be parsed or an integer field of any request is no integer. Its receipt then lists
    every reason. Requests are cleaned and typed as ``normalize_requests`` does, add and delete requests alike.
    """
    spark = files.sparkSession
    headers = {c: [c, *(a for a, name in checklist.REQUEST_HEADER_ALIASES.items() if name == c)] for c in checklist.REQUEST_COLUMNS}
    named = [F.coalesce(*[F.col("fields")[h] for h in names]).alias(c) for c, names in headers.items()]
    action = blank_to_null(strip_white(F.col("fields")["action"])).alias("action")
    parsed = parse_request_files(files).select("file_name", "seq", "fault", action, *named)
    typed = stored(normalize_requests(parsed, ["file_name", "seq", "fault", "action"]), "parsed-requests")

    wrong = F.when(F.size("errors") > 0, F.format_string("request %d: no integer in %s", "seq", F.array_join("errors", ", ")))
    reasons = F.sort_array(F.collect_list(F.struct("seq", F.coalesce("fault", wrong).alias("reason"))))["reason"]
    receipts = typed.groupBy("file_name").agg(F.count("seq").alias("n_requests"), F.filter(reasons, lambda x: x.isNotNull()).alias("reasons"))
    receipts.select("file_name", (F.size("reasons") == 0).alias("accepted"), "n_requests", "reasons").write.parquet(f"{folder}/receipts")
    receipts = spark.read.parquet(f"{folder}/receipts")

    rejected = receipts.filter("not accepted").select("file_name")
    typed.filter("seq is not null").join(rejected, "file_name", "left_anti").drop("fault", "errors").write.parquet(f"{folder}/requests")
    files.join(rejected, "file_name", "left_semi").write.parquet(f"{folder}/quarantine")
    log.info("requests, receipts and quarantined files are in %s", folder)
    return Intake(*(spark.read.parquet(f"{folder}/{name}") for name in ("requests", "receipts", "quarantine")))


def intake_request_files(spark: SparkSession, folder: str) -> DataFrame:
    """The requests of all sound request files."""
    return take_in_requests(read_table(spark, folder, "request_files"), scratch_dir(spark, "request-intake")).requests


MASTER_COLUMNS = [f.name for f in checklist.MASTER_SCHEMA.fields]


def returned_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """The first sheet of every returned workbook, read once and stored; unreadable files and dropped columns are reported."""
    content = F.try_to_binary("content_base64", F.lit("base64")).alias("content")
    sheets = stored(read_sheets(read_table(spark, folder, "workbooks").select("file_name", content), MASTER_COLUMNS), "returned-sheets")
    path = scratch_dir(spark, "workbook-receipts")
    sheets.filter("row_number is null").select("file_name", "fault", "dropped").write.parquet(path)
    counts = spark.read.parquet(path).agg(F.count("fault").alias("unreadable"), F.count_if(F.size("dropped") > 0).alias("dropping")).first()
    if counts.unreadable or counts.dropping:
        log.warning("%d workbooks are unreadable, %d had columns dropped; %s lists them", counts.unreadable, counts.dropping, path)
    return sheets


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all returned workbooks, every cell as text under the list's columns."""
    return sheet_table(returned_sheets(spark, folder), MASTER_COLUMNS)


def workbook_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell that editors changed in their copies, with its old and new value."""
    rows = returned_sheets(spark, folder).filter("row_number is not null")
    return cell_changes(rows, read_table(spark, folder, "taxa")).drop("known")


def merge_edited_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The list with all changes on which the returned copies agree, stored as its new version.

    Cells in dispute are listed with the files and values involved, and unusable cells and rows are set aside.
    """
    taxa = read_table(spark, folder, "taxa")
    changes = stored(cell_changes(returned_sheets(spark, folder).filter("row_number is not null"), taxa), "cell-changes")
    proposed = stored(proposals(changes), "proposals")
    report = scratch_dir(spark, "merge-report")
    proposed.filter("not agree").select("taxon_id", "column_name", "proposed").write.parquet(f"{report}/conflicts")
    changes.filter("not known or not valid").write.parquet(f"{report}/quarantine")
    log.info("conflicts and quarantined cells are in %s", report)
    return commit_master(spark, folder, merge_proposals(taxa, proposed), "merged-copies")
