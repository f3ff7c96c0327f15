"""Reconciliation jobs: edition drift, row differences, the audit changelog, reviews and code sources."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.operators import reconcile
from refcurate.operators.clean import keep_first, nullify, update_from
from refcurate.plans.common import commit_master, stored
from refcurate.session import read_table, scratch_dir
from refcurate.sources.writers import write_csv

log = logging.getLogger(__name__)

FLAGS = reconcile.FLAG_NAMES + ["sci_name_absent"]


def drift_flag_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Seven drift flags on every row of the current edition (nothing written)."""
    return reconcile.drift_flags(read_table(spark, folder, "taxa"), read_table(spark, folder, "taxa_old"))


def reconcile_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Seven drift flags on every row of the current edition, written onto a new version of the list;
    the sum of each flag is logged (NULL when never set)."""
    taxa = read_table(spark, folder, "taxa")
    # Ids and names alone go through the flag joins; the list's other columns are shuffled once, by id.
    flags = reconcile.drift_flags(taxa, read_table(spark, folder, "taxa_old"))
    stored = commit_master(spark, folder, taxa.join(flags, "taxon_id").select(*taxa.columns, *FLAGS), "drift-flags")
    log.info("drift flag totals: %s", reconcile.flag_totals(stored, FLAGS).first().asDict())
    return stored.select("taxon_id", *FLAGS)


def _drift_sql(target: str, with_absent: bool) -> str:
    fields = {"id": "taxon_id", "common": "taxon_name", "sci": "taxon_scientific_name"}
    vanished = {
        k: f"(SELECT * FROM taxa_old o WHERE o.{c} IS NULL OR o.{c} NOT IN (SELECT {c} FROM taxa WHERE {c} IS NOT NULL))"
        for k, c in fields.items()
    }
    cols = []
    for k, kc in fields.items():
        for a, ac in fields.items():
            if k == a:
                continue
            cols.append(
                f"CASE WHEN x.{ac} IS NOT NULL AND x.{ac} IN (SELECT v.{ac} FROM {vanished[k]} v) THEN 1 END::INTEGER AS flag_{k}_{a}"
            )
    if with_absent:
        cols.append(
            "CASE WHEN x.taxon_scientific_name IS NOT NULL AND x.taxon_scientific_name NOT IN "
            "(SELECT taxon_scientific_name FROM taxa_old WHERE taxon_scientific_name IS NOT NULL) THEN 1 END::INTEGER AS sci_name_absent"
        )
    return f"SELECT x.taxon_id, {', '.join(cols)} FROM {target} x"


RECONCILE_VERSIONS_SQL = _drift_sql("taxa", True)
RETIRED_FLAGS_SQL = _drift_sql("taxa_old", False)
FLAG_TOTALS_SQL = (
    f"SELECT {', '.join(f'CAST(sum({c}) AS BIGINT) AS {c}' for c in FLAGS)} FROM ({RECONCILE_VERSIONS_SQL})"
)


def retired_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The six drift flags on the previous edition's rows."""
    return reconcile.retired_flags(read_table(spark, folder, "taxa_old"), read_table(spark, folder, "taxa"))


def flag_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of each drift flag; NULL when it is never set."""
    return reconcile.flag_totals(drift_flag_rows(spark, folder), FLAGS)


def version_row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of either edition whose (sp_id, id, names) identity is missing from the other."""
    return reconcile.row_diff(read_table(spark, folder, "taxa"), read_table(spark, folder, "taxa_old"))


VERSION_ROW_DIFF_SQL = """
SELECT 'new_only' AS side, n.sp_id, n.taxon_id, n.taxon_name, n.taxon_scientific_name, n.taxon_sort FROM taxa n
WHERE NOT EXISTS (SELECT 1 FROM taxa_old o WHERE o.sp_id IS NOT DISTINCT FROM n.sp_id
  AND coalesce(o.taxon_id, '') = coalesce(n.taxon_id, '') AND coalesce(o.taxon_name, '') = coalesce(n.taxon_name, '')
  AND coalesce(o.taxon_scientific_name, '') = coalesce(n.taxon_scientific_name, ''))
UNION ALL
SELECT 'old_only', o.sp_id, o.taxon_id, o.taxon_name, o.taxon_scientific_name, o.taxon_sort FROM taxa_old o
WHERE NOT EXISTS (SELECT 1 FROM taxa n WHERE o.sp_id IS NOT DISTINCT FROM n.sp_id
  AND coalesce(o.taxon_id, '') = coalesce(n.taxon_id, '') AND coalesce(o.taxon_name, '') = coalesce(n.taxon_name, '')
  AND coalesce(o.taxon_scientific_name, '') = coalesce(n.taxon_scientific_name, ''))
"""


def audit_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """One audit record per taxon inserted, updated or deleted from the previous edition to the current one."""
    before = read_table(spark, folder, "taxa_old")
    return reconcile.changelog(before, read_table(spark, folder, "taxa"))


def _changelog_sql() -> str:
    cols = ["taxon_sort", "is_ultrataxon", "taxon_level", "sp_id", "taxon_name", "taxon_scientific_name",
            "family_name", "family_scientific_name", "t_order", "population", "aust_rli"]
    diffs = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in cols)
    return f"""
WITH j AS (
  SELECT coalesce(n.taxon_id, o.taxon_id) AS taxon_id, o.taxon_id AS ok, n.taxon_id AS nk,
         list_filter([{diffs}], lambda x: x IS NOT NULL) AS changed
  FROM taxa_old o FULL JOIN (SELECT {', '.join(['taxon_id'] + cols)} FROM taxa) n ON o.taxon_id = n.taxon_id)
SELECT taxon_id,
       CASE WHEN ok IS NULL THEN 'insert' WHEN nk IS NULL THEN 'delete' ELSE 'update' END AS op,
       CASE WHEN ok IS NOT NULL AND nk IS NOT NULL THEN changed END AS changed_columns
FROM j WHERE ok IS NULL OR nk IS NULL OR len(changed) > 0
"""


AUDIT_CHANGELOG_SQL = _changelog_sql()


def _panel(reviews: DataFrame, reviewer: str) -> DataFrame:
    return reviews.filter(F.col("reviewer") == reviewer).select(
        F.col("taxon_id").alias(f"_{reviewer}_id"), F.col("verdict").alias(f"{reviewer}_verdict")
    )


def integration_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every taxon with the three reviewers' verdicts (one row per combination of their reviews)."""
    return _integrate(read_table(spark, folder, "taxa"), read_table(spark, folder, "reviews"))


def _integrate(taxa: DataFrame, reviews: DataFrame) -> DataFrame:
    out = taxa.select(
        "taxon_id", "taxon_sort", "taxon_level", "sp_id", "taxon_name", "taxon_scientific_name", "population", "change_class"
    )
    for r in ("panel_a", "panel_b", "panel_c"):
        out = out.join(_panel(reviews, r), F.col("taxon_id") == F.col(f"_{r}_id"), "left").drop(f"_{r}_id")
    return out


def integration_view_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The integration view's columns."""
    return integration_view(spark, folder).select(
        "taxon_id", "taxon_sort", "taxon_level", "sp_id", "taxon_name", "population", "change_class",
        "panel_a_verdict", "panel_b_verdict", "panel_c_verdict",
    )


_INTEGRATION_FROM = """
FROM taxa t
LEFT JOIN (SELECT taxon_id, verdict FROM reviews WHERE reviewer = 'panel_a') a ON a.taxon_id = t.taxon_id
LEFT JOIN (SELECT taxon_id, verdict FROM reviews WHERE reviewer = 'panel_b') b ON b.taxon_id = t.taxon_id
LEFT JOIN (SELECT taxon_id, verdict FROM reviews WHERE reviewer = 'panel_c') c ON c.taxon_id = t.taxon_id
"""

INTEGRATION_VIEW_SQL = (
    "SELECT t.taxon_id, t.taxon_sort, t.taxon_level, t.sp_id, t.taxon_name, t.population, t.change_class, "
    "a.verdict AS panel_a_verdict, b.verdict AS panel_b_verdict, c.verdict AS panel_c_verdict" + _INTEGRATION_FROM
)


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Non-vagrant species that the curated class or a reviewer marked as changed."""
    wide = integration_view(spark, folder)
    queued = wide.filter(
        (F.col("taxon_level") == "sp")
        & F.col("population").isNotNull()
        & (F.col("population") != "Vagrant")
        & (F.col("change_class").isNotNull() | F.col("panel_a_verdict").isNotNull() | F.col("panel_b_verdict").isNotNull())
    )
    return queued.select(
        "taxon_id", "taxon_sort", "sp_id", "taxon_name", "taxon_scientific_name", "population", "change_class",
        "panel_a_verdict", "panel_b_verdict", "panel_c_verdict",
    )


REVIEW_QUEUE_SQL = (
    "SELECT t.taxon_id, t.taxon_sort, t.sp_id, t.taxon_name, t.taxon_scientific_name, t.population, t.change_class, "
    "a.verdict AS panel_a_verdict, b.verdict AS panel_b_verdict, c.verdict AS panel_c_verdict"
    + _INTEGRATION_FROM
    + " WHERE t.taxon_level = 'sp' AND t.population IS NOT NULL AND t.population <> 'Vagrant'"
    " AND (t.change_class IS NOT NULL OR a.verdict IS NOT NULL OR b.verdict IS NOT NULL)"
)

def one_sided_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Non-vagrant taxa of any level on which the second reviewer gave a verdict and the first did not."""
    one_sided = F.col("panel_b_verdict").isNotNull() & F.col("panel_a_verdict").isNull()
    return integration_view(spark, folder).filter(one_sided & (F.col("population") != "Vagrant")).select(
        "taxon_id", "taxon_sort", "taxon_level", "sp_id", "taxon_name", "taxon_scientific_name", "population", "change_class",
        "panel_a_verdict", "panel_b_verdict", "panel_c_verdict",
    )


ONE_SIDED_REVIEW_QUEUE_SQL = (
    "SELECT t.taxon_id, t.taxon_sort, t.taxon_level, t.sp_id, t.taxon_name, t.taxon_scientific_name, t.population, "
    "t.change_class, a.verdict AS panel_a_verdict, b.verdict AS panel_b_verdict, c.verdict AS panel_c_verdict"
    + _INTEGRATION_FROM
    + " WHERE b.verdict IS NOT NULL AND a.verdict IS NULL AND t.population <> 'Vagrant'"
)

_RECO_COLUMNS = ["taxon_id", "change_class", "note", "score", "reviewed_at"]


def curated_classes(reviews: DataFrame) -> DataFrame:
    """One curated class row per taxon: '0' placeholders as NULL, latest review first, then lowest values."""
    reco = nullify(reviews.filter(F.col("reviewer") == "reco").select(*_RECO_COLUMNS), ["change_class", "note"])
    # Latest first (negated time), then the lowest class, note and score with NULL last.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    latest_first = F.timestamp_diff("MICROSECOND", F.col("reviewed_at").cast("timestamp_ntz"), epoch)
    order = [latest_first, F.col("change_class"), F.col("note"), F.col("score")]
    return keep_first(reco, ["taxon_id"], order, _RECO_COLUMNS).drop("n_rows", "differing")


def apply_reco_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Copy curated class, notes and score onto matching master rows (NULLs included); write a new snapshot."""
    taxa = read_table(spark, folder, "taxa")
    reco = curated_classes(read_table(spark, folder, "reviews"))
    updated = update_from(
        taxa,
        reco,
        ("taxon_id", "taxon_id"),
        {"change_class": "change_class", "change_class_notes": "note", "sum_ref_diff_queries": "score"},
    )
    stored = commit_master(spark, folder, updated, "reco-classes")
    return stored.select("taxon_id", "change_class", "change_class_notes", "sum_ref_diff_queries")


_RECO_PICK_SQL = """
SELECT taxon_id,
       arg_min_null(change_class, (-epoch_us(reviewed_at), change_class IS NULL, change_class, note IS NULL, note, score IS NULL, score)) AS change_class,
       arg_min_null(note, (-epoch_us(reviewed_at), change_class IS NULL, change_class, note IS NULL, note, score IS NULL, score)) AS note,
       arg_min_null(score, (-epoch_us(reviewed_at), change_class IS NULL, change_class, note IS NULL, note, score IS NULL, score)) AS score
FROM (SELECT taxon_id, reviewed_at, CASE WHEN change_class = '0' THEN NULL ELSE change_class END AS change_class,
             CASE WHEN note = '0' THEN NULL ELSE note END AS note, score
      FROM reviews WHERE reviewer = 'reco')
GROUP BY taxon_id
"""


def detection_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Misses per curated class and false alarms, for a reviewer and for the automatic difference score."""
    taxa = read_table(spark, folder, "taxa").select(F.col("taxon_id").alias("_tid"), "change_class")
    reviews = read_table(spark, folder, "reviews")
    reviewer = reviews.filter((F.col("reviewer") == "panel_c") & F.col("verdict").isin("0", "1")).select(
        F.lit("reviewer").alias("detector"), "taxon_id", (F.col("verdict") == "1").alias("says_change")
    )
    scores = curated_classes(reviews).filter(F.col("score") >= 0).select(
        F.lit("auto").alias("detector"), "taxon_id", (F.col("score") > 0).alias("says_change")
    )
    votes = reviewer.unionByName(scores).join(taxa, F.col("taxon_id") == F.col("_tid"))
    per_class = votes.filter(F.col("change_class").isNotNull()).groupBy("detector", "change_class").agg(
        F.count_if(~F.col("says_change")).alias("missed"), F.lit(None).cast("long").alias("false_alarms")
    )
    alarms = votes.groupBy("detector").agg(
        F.lit(None).cast("string").alias("change_class"),
        F.lit(None).cast("long").alias("missed"),
        F.count_if(F.col("change_class").isNull() & F.col("says_change")).alias("false_alarms"),
    )
    return per_class.unionByName(alarms)


DETECTION_AGREEMENT_SQL = f"""
WITH reco AS ({_RECO_PICK_SQL}),
votes AS (
  SELECT 'reviewer' AS detector, r.taxon_id, r.verdict = '1' AS says FROM reviews r
  WHERE r.reviewer = 'panel_c' AND r.verdict IN ('0', '1')
  UNION ALL SELECT 'auto', taxon_id, score > 0 FROM reco WHERE score >= 0),
j AS (SELECT v.detector, v.says, t.change_class FROM votes v JOIN taxa t ON t.taxon_id = v.taxon_id)
SELECT detector, change_class, count(*) FILTER (WHERE NOT says) AS missed, CAST(NULL AS BIGINT) AS false_alarms
FROM j WHERE change_class IS NOT NULL GROUP BY detector, change_class
UNION ALL
SELECT detector, NULL, NULL, count(*) FILTER (WHERE change_class IS NULL AND says) FROM j GROUP BY detector
"""

APPLY_RECO_CLASSES_SQL = f"""
WITH reco AS ({_RECO_PICK_SQL})
SELECT t.taxon_id,
       CASE WHEN r.taxon_id IS NOT NULL THEN r.change_class ELSE t.change_class END AS change_class,
       CASE WHEN r.taxon_id IS NOT NULL THEN r.note ELSE t.change_class_notes END AS change_class_notes,
       r.score AS sum_ref_diff_queries
FROM taxa t LEFT JOIN reco r ON r.taxon_id = t.taxon_id
"""


def keep_first_review(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest review per reviewer and taxon, with the group size and whether the rows differed."""
    reviews = read_table(spark, folder, "reviews")
    order = [F.col(c) for c in ("reviewed_at", "verdict", "change_class", "note", "score")]
    cols = ["taxon_id", "reviewer", "verdict", "change_class", "note", "score", "reviewed_at"]
    return keep_first(reviews, ["reviewer", "taxon_id"], order, cols)


KEEP_FIRST_REVIEW_SQL = """
SELECT taxon_id, reviewer,
       arg_min_null(verdict, k) AS verdict, arg_min_null(change_class, k) AS change_class, arg_min_null(note, k) AS note,
       arg_min_null(score, k) AS score, min(reviewed_at) AS reviewed_at, count(*) AS n_rows,
       count(DISTINCT (verdict, change_class, note, score, reviewed_at)) > 1 AS differing
FROM (SELECT *, (reviewed_at, verdict IS NULL, verdict, change_class IS NULL, change_class, note IS NULL, note,
                 score IS NULL, score) AS k FROM reviews)
GROUP BY reviewer, taxon_id
"""


def review_export(spark: SparkSession, folder: str) -> DataFrame:
    """Identity, the seven drift flags, the curated class and each panel_c verdict for every taxon."""
    taxa = read_table(spark, folder, "taxa")
    flags = reconcile.drift_flags(taxa, read_table(spark, folder, "taxa_old")).withColumnRenamed("taxon_id", "_fid")
    panel = _panel(read_table(spark, folder, "reviews"), "panel_c")
    out = (
        taxa.select("taxon_id", "taxon_sort", "taxon_name", "taxon_scientific_name", "change_class", "change_class_notes")
        .join(flags, F.col("taxon_id") == F.col("_fid"), "left")
        .join(panel, F.col("taxon_id") == F.col("_panel_c_id"), "left")
    )
    result = out.select(
        "taxon_id", "taxon_sort", "taxon_name", "taxon_scientific_name", *FLAGS,
        "change_class", "change_class_notes", "panel_c_verdict",
    )
    result = stored(result, "review-table")
    # A CSV for checking by hand in a spreadsheet.
    write_csv(result, scratch_dir(spark, "review-export"))
    return result


REVIEW_EXPORT_SQL = f"""
WITH f AS ({RECONCILE_VERSIONS_SQL})
SELECT t.taxon_id, t.taxon_sort, t.taxon_name, t.taxon_scientific_name,
       {', '.join('f.' + c for c in FLAGS)}, t.change_class, t.change_class_notes, c.verdict AS panel_c_verdict
FROM taxa t LEFT JOIN f ON f.taxon_id = t.taxon_id
LEFT JOIN (SELECT taxon_id, verdict FROM reviews WHERE reviewer = 'panel_c') c ON c.taxon_id = t.taxon_id
"""


def _codes(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    return reconcile.reconcile_codes(read_table(spark, folder, "sensitivity"), read_table(spark, folder, "code_lists"), mode)


def reconcile_codes_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Sensitivity ids of two sources compared as integers; differing taxa shown as 'code (id)'."""
    return _codes(spark, folder, "id")


def reconcile_codes_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Looked-up sensitivity codes of two sources compared as decimals; differing taxa."""
    return _codes(spark, folder, "numeric")


def reconcile_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Sensitivity codes compared numerically when both are numeric, else as text; differing taxa."""
    return _codes(spark, folder, "two_pass")


def split_sensitivity_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compound sensitivity codes split into a sensitivity id and a breeding sensitivity id."""
    s = read_table(spark, folder, "sensitivity")
    sens, breed = reconcile.split_compound_code("raw_code")
    return s.select("taxon_id", "source", "raw_code", sens.alias("sensitivity_id_parsed"), breed.alias("breeding_id_parsed"))


SPLIT_SENSITIVITY_CODES_SQL = """
SELECT taxon_id, source, raw_code,
  CASE WHEN regexp_full_match(raw_code, '[0-9]+') THEN TRY_CAST(raw_code AS INTEGER) END AS sensitivity_id_parsed,
  CASE WHEN NOT regexp_full_match(raw_code, '[0-9]+') AND regexp_matches(raw_code, '[bB]')
            AND regexp_replace(raw_code, '[^0-9]', '', 'g') <> ''
       THEN TRY_CAST(regexp_replace(raw_code, '[^0-9]', '', 'g') AS INTEGER) END AS breeding_id_parsed
FROM sensitivity
"""

_SENS_JOIN = """
FROM (SELECT * FROM sensitivity WHERE source = 'a') a
FULL JOIN (SELECT * FROM sensitivity WHERE source = 'b') b ON a.taxon_id = b.taxon_id
LEFT JOIN (SELECT DISTINCT id, code FROM code_lists WHERE list_name = 'sensitivity_a') las ON las.id = CAST(a.sensitivity_id AS VARCHAR)
LEFT JOIN (SELECT DISTINCT id, code FROM code_lists WHERE list_name = 'sensitivity_a') lab ON lab.id = CAST(a.breeding_sensitivity_id AS VARCHAR)
LEFT JOIN (SELECT DISTINCT id, code FROM code_lists WHERE list_name = 'sensitivity_b') lbs ON lbs.id = CAST(b.sensitivity_id AS VARCHAR)
LEFT JOIN (SELECT DISTINCT id, code FROM code_lists WHERE list_name = 'sensitivity_b') lbb ON lbb.id = CAST(b.breeding_sensitivity_id AS VARCHAR)
"""


def _label_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN 'Equal' WHEN {b} IS NULL THEN 'Present in a only' "
        f"WHEN {a} IS NULL THEN 'Present in b only' WHEN {a} = {b} THEN 'Equal' "
        f"WHEN {a} > {b} THEN 'Higher in a' ELSE 'Higher in b' END"
    )


def _overall_sql(s_label: str, b_label: str, extra: str = "") -> str:
    return (
        "CASE WHEN a.sensitivity_id IS NULL AND a.breeding_sensitivity_id IS NULL AND b.sensitivity_id IS NULL "
        "AND b.breeding_sensitivity_id IS NULL THEN 'Neither populated in either source' "
        "WHEN b.sensitivity_id IS NULL AND b.breeding_sensitivity_id IS NULL THEN 'Not in b' "
        "WHEN a.sensitivity_id IS NULL AND a.breeding_sensitivity_id IS NULL THEN 'Not in a' "
        f"WHEN {s_label} = 'Equal' AND {b_label} = 'Equal' THEN 'All fields match' {extra}"
        "ELSE 'Has differences' END"
    )


def _num(code: str) -> str:
    return f"CASE WHEN regexp_full_match({code}, '[0-9]+(\\.[0-9]+)?') THEN CAST({code} AS DECIMAL(38,10)) END"


def _by_id_sql() -> str:
    s = _label_sql("a.sensitivity_id", "b.sensitivity_id")
    br = _label_sql("a.breeding_sensitivity_id", "b.breeding_sensitivity_id")

    def show(code: str, i: str) -> str:
        return f"CASE WHEN {i} IS NOT NULL THEN coalesce({code}, '') || ' (' || CAST({i} AS VARCHAR) || ')' END"

    return f"""
SELECT * FROM (
SELECT coalesce(a.taxon_id, b.taxon_id) AS taxon_id, {_overall_sql(s, br)} AS overall_comparison,
       {s} AS sensitivity_comparison, {br} AS breeding_sensitivity_comparison,
       {show('las.code', 'a.sensitivity_id')} AS a_sensitivity, {show('lab.code', 'a.breeding_sensitivity_id')} AS a_breeding_sensitivity,
       {show('lbs.code', 'b.sensitivity_id')} AS b_sensitivity, {show('lbb.code', 'b.breeding_sensitivity_id')} AS b_breeding_sensitivity
{_SENS_JOIN}) WHERE overall_comparison <> 'All fields match'
"""


def _numeric_sql() -> str:
    s = _label_sql(_num("las.code"), _num("lbs.code"))
    br = _label_sql(_num("lab.code"), _num("lbb.code"))

    def show(code: str) -> str:
        return f"CASE WHEN regexp_full_match({code}, '[0-9]+(\\.[0-9]+)?') THEN {code} END"

    return f"""
SELECT * FROM (
SELECT coalesce(a.taxon_id, b.taxon_id) AS taxon_id, {_overall_sql(s, br)} AS overall_comparison,
       {s} AS sensitivity_comparison, {br} AS breeding_sensitivity_comparison,
       {show('las.code')} AS a_sensitivity, {show('lab.code')} AS a_breeding_sensitivity,
       {show('lbs.code')} AS b_sensitivity, {show('lbb.code')} AS b_breeding_sensitivity
{_SENS_JOIN}) WHERE overall_comparison <> 'All fields match'
"""


RECONCILE_CODES_BY_ID_SQL = _by_id_sql()
RECONCILE_CODES_NUMERIC_SQL = _numeric_sql()
