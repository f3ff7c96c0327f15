"""Publishing a release of the master list from one pinned snapshot.

The master table and the risk lookup are first written once to the release folder; every file of
the release (core CSV, risk lookup CSV, change sidecar CSV, SQL dump and
quality verdicts) is then produced from these copies, so the files agree even if
the live tables change while the release is built.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from refcurate.operators.exports import change_sidecar, core_export, extended_export, status_listing
from refcurate.operators.ordering import with_position
from refcurate.operators.quality import missing_rows, quality_bundle, quality_summary
from refcurate.session import read_table, scratch_dir
from refcurate.plans.quality import COMPLETENESS_SQL, COVERAGE_SQL, QUALITY_REPORT_SQL, ROW_FLAGS_SQL
from refcurate.sources.writers import (
    insert_statements,
    release_csv_header,
    release_csv_records,
    write_csv,
    write_release_csv,
    write_sql_dump,
)


@dataclass
class Release:
    """Where a release was written, and its core table."""

    folder: str
    core: DataFrame


def publish_release(taxa: DataFrame, lut: DataFrame, folder: str, table: str = "taxa", full_report: bool = False) -> Release:
    """Write a full release of ``taxa`` into ``folder`` and return the core export.

    ``full_report`` adds the whole quality bundle, and the taxa that lack an external id or a required status. A
    failed check is reported and does not stop the release.
    """
    spark = taxa.sparkSession
    taxa.write.mode("errorifexists").parquet(f"{folder}/snapshot")
    snap = spark.read.parquet(f"{folder}/snapshot")
    lut.write.mode("errorifexists").parquet(f"{folder}/lookup_snapshot")
    lut = spark.read.parquet(f"{folder}/lookup_snapshot")
    core = core_export(snap, lut)
    lut_rows = with_position(lut.select("id", "code", "category"), ["id"], materialize=False)
    outputs = [
        lambda: write_release_csv(core, f"{folder}/core_csv"),
        lambda: write_release_csv(lut_rows, f"{folder}/lookup_csv"),
        lambda: write_release_csv(change_sidecar(snap), f"{folder}/changes_csv"),
        lambda: write_sql_dump(snap, table, f"{folder}/sql_dump", ["taxon_sort", "taxon_id"]),
        lambda: write_csv(quality_summary(snap, lut), f"{folder}/quality_csv"),
    ]
    if full_report:
        outputs += [
            lambda: quality_bundle(snap, lut).write.parquet(f"{folder}/quality_report"),
            lambda: write_release_csv(missing_rows(snap), f"{folder}/missing_csv"),
        ]
    # The files depend only on the pinned snapshot, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        for done in [pool.submit(write) for write in outputs]:
            done.result()
    return Release(folder, core)


def build_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a release of the master list found in ``folder``; return the core export rows."""
    taxa = read_table(spark, folder, "taxa")
    lut = read_table(spark, folder, "lut_rli")
    return publish_release(taxa, lut, scratch_dir(spark, "release")).core


def quality_completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a release with its full quality bundle, and return the bundle."""
    out = scratch_dir(spark, "release")
    publish_release(read_table(spark, folder, "taxa"), read_table(spark, folder, "lut_rli"), out, full_report=True)
    return spark.read.parquet(f"{out}/quality_report")


def core_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The core export alone (no files written)."""
    return core_export(read_table(spark, folder, "taxa"), read_table(spark, folder, "lut_rli"))


def write_release_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the core export as the release CSV and return its records with their positions."""
    core = core_export_rows(spark, folder)
    out = scratch_dir(spark, "release-csv")
    write_release_csv(core, out)
    return release_csv_records(core)


def extended_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Core export plus change code, note, derived flags and reference; written as a CSV for review."""
    rows = extended_export(read_table(spark, folder, "taxa"), read_table(spark, folder, "lut_rli"))
    write_release_csv(rows, scratch_dir(spark, "extended-export"))
    return rows


def change_sidecar_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The release's change sidecar; written as its CSV."""
    rows = change_sidecar(read_table(spark, folder, "taxa"))
    write_release_csv(rows, scratch_dir(spark, "change-sidecar"))
    return rows


def status_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Assessed taxa with their current risk category."""
    return status_listing(read_table(spark, folder, "taxa"), read_table(spark, folder, "lut_rli"))


def sql_dump_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the master list as SQL text (table definition, then inserts in list order); return the inserts."""
    taxa = read_table(spark, folder, "taxa")
    write_sql_dump(taxa, "taxa", scratch_dir(spark, "sql-dump"), ["taxon_sort", "taxon_id"])
    return insert_statements(taxa, "taxa", keep=["taxon_id"])


QUALITY_COMPLETENESS_REPORT_SQL = f"""
WITH t AS (SELECT count(*) AS total_rows, count(avibase_id) AS with_id, count(aust_rli) AS with_rli FROM taxa)
SELECT 'completeness' AS section, column_name AS item, c.total_rows, null_count AS n, pct_complete AS pct, NULL::VARCHAR AS status FROM ({COMPLETENESS_SQL}) c
UNION ALL SELECT 'coverage', measure, total_rows, n, pct, NULL FROM ({COVERAGE_SQL}), t
UNION ALL SELECT 'verdict', "check", total_rows,
       CASE "check" WHEN 'avibase_coverage' THEN with_id WHEN 'rli_current_coverage' THEN with_rli ELSE value::BIGINT END,
       CASE WHEN "check" IN ('avibase_coverage', 'rli_current_coverage') THEN value END, status FROM ({QUALITY_REPORT_SQL}), t
"""

# Core columns in SQL, shared by the statements below.
_CORE_SELECT = """
t.taxon_sort, t.is_ultrataxon, t.taxon_level, t.sp_id, t.taxon_id, t.taxon_name, t.taxon_scientific_name,
t.family_name, t.family_scientific_name, t.t_order AS "order", t.avibase_id, t.notes, t.bird_group, t.population,
CASE t.is_coastal WHEN 1 THEN 'Obligate' WHEN 2 THEN 'Facultative' END AS is_coastal,
t.aust_rli_1990, t.aust_rli_2000, t.aust_rli_2010, t.aust_rli, l.category AS aust_rli_status_desc"""
_POS = "row_number() OVER (ORDER BY t.taxon_sort NULLS LAST, t.taxon_id) AS pos"
_CHANGE_LABEL = (
    "CASE t.alist_change WHEN 1 THEN 'Implementable' WHEN 0.5 THEN 'Partially implementable' "
    "WHEN 0 THEN 'Not implementable' END"
)

CORE_EXPORT_SQL = f"SELECT {_CORE_SELECT}, {_POS} FROM taxa t LEFT JOIN lut_rli l ON l.id = t.aust_rli"

EXTENDED_EXPORT_SQL = f"""
WITH t AS ({ROW_FLAGS_SQL})
SELECT {_CORE_SELECT}, t.alist_change, t.alist_change_note, t.is_core, t.ssp_required, t.rli_required, t.reference, {_POS}
FROM t LEFT JOIN lut_rli l ON l.id = t.aust_rli
"""

CHANGE_SIDECAR_SQL = f"""
SELECT t.taxon_id, {_CHANGE_LABEL} AS alist_change, t.alist_change_note, {_POS}
FROM taxa t WHERE t.alist_change IS NOT NULL
"""

STATUS_LISTING_SQL = f"""
SELECT t.taxon_id, t.taxon_sort, t.taxon_name, t.taxon_scientific_name, {_CHANGE_LABEL} AS alist_change,
       t.alist_change_note, t.aust_rli, l.category
FROM taxa t JOIN lut_rli l ON l.id = t.aust_rli WHERE t.alist_change IS NOT NULL
"""

_CORE_TYPES = [
    ("taxon_sort", "n"), ("is_ultrataxon", "n"), ("taxon_level", "s"), ("sp_id", "n"), ("taxon_id", "s"),
    ("taxon_name", "s"), ("taxon_scientific_name", "s"), ("family_name", "s"), ("family_scientific_name", "s"),
    ("order", "s"), ("avibase_id", "s"), ("notes", "s"), ("bird_group", "s"), ("population", "s"),
    ("is_coastal", "s"), ("aust_rli_1990", "n"), ("aust_rli_2000", "n"), ("aust_rli_2010", "n"), ("aust_rli", "n"),
    ("aust_rli_status_desc", "s"),
]


def _csv_field_sql(name: str, kind: str) -> str:
    col = f'c."{name}"'
    if kind == "s":
        return f"coalesce('\"' || replace({col}, '\"', '\"\"') || '\"', '')"
    return f"coalesce(CAST({col} AS VARCHAR), '')"


RELEASE_CSV_SQL = f"""
SELECT CAST(0 AS BIGINT) AS pos, '{release_csv_header([n for n, _ in _CORE_TYPES])}' AS record
UNION ALL
SELECT CAST(c.pos AS BIGINT), {" || ',' || ".join(_csv_field_sql(n, k) for n, k in _CORE_TYPES)}
FROM ({CORE_EXPORT_SQL}) c
"""


def _sql_dump_sql() -> str:
    from refcurate.checklist import MASTER_SCHEMA

    names = ", ".join(f'"{f.name}"' for f in MASTER_SCHEMA.fields)
    prefix = f'INSERT INTO "taxa" ({names}) VALUES ('
    parts = []
    for f in MASTER_SCHEMA.fields:
        if f.dataType.simpleString() == "string":
            parts.append(f"coalesce('''' || replace({f.name}, '''', '''''') || '''', 'NULL')")
        else:
            parts.append(f"coalesce(CAST({f.name} AS VARCHAR), 'NULL')")
    body = " || ', ' || ".join(parts)
    escaped = prefix.replace("'", "''")
    return f"SELECT taxon_id, '{escaped}' || {body} || ');' AS statement FROM taxa"


SQL_DUMP_SQL = _sql_dump_sql()
