"""Matching jobs: the outside feed, the authority list, trait flags, covariates and the range bridge."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.functions.values import decode
from refcurate import checklist
from refcurate.operators import matching
from refcurate.operators.clean import merge_ratings
from refcurate.operators.lookup import lookup_values
from refcurate.operators.ordering import dense_ids, sample_keys
from refcurate.operators.quality import padded_rows
from refcurate.plans.common import commit_master, stored
from refcurate.session import read_table, scratch_dir
from refcurate.sources.writers import write_csv

log = logging.getLogger(__name__)

# Stage 3 key in SQL: first two space-separated words (a missing word counts as empty).
_SQL_CLEAN = "regexp_replace(trim(regexp_replace(f.taxon_scientific_name_original, '\\([^)]*\\)', ' ', 'g')), '\\s+', ' ', 'g')"


def matched_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with their matched taxon, species id and match stage."""
    return matching.cascade_match(read_table(spark, folder, "feed"), read_table(spark, folder, "taxa"))


def match_outside_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Match the outside feed to the master list, write the matched table and log the per-stage counts."""
    matched = matched_feed(spark, folder)
    out = scratch_dir(spark, "matched-feed")
    matched.write.parquet(out)
    result = spark.read.parquet(out)
    for row in matching.match_rollup(result).collect():
        log.info("feed match %s: %s", row.matched_on, row.num)
    return result


def suggest_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest scientific names of the list for feed names that no match stage could place; names without any are listed."""
    names = matched_feed(spark, folder).filter("matched_on is null and cleaned_name is not null").groupBy("cleaned_name").agg(F.count("*").alias("n_rows"))
    names = stored(names.withColumn("wanted", F.lower("cleaned_name")), "unmatched-names")
    taxa = read_table(spark, folder, "taxa").filter("taxon_scientific_name is not null").select("taxon_id", "taxon_scientific_name")
    taxa = taxa.withColumn("name", F.lower("taxon_scientific_name"))
    near = stored(matching.nearest_names(names.select("wanted").distinct(), taxa.select("name").distinct()), "near-names")
    out = scratch_dir(spark, "names-without-suggestion")
    names.join(near, "wanted", "left_anti").select("cleaned_name", "n_rows").write.parquet(out)
    log.info("unmatched names without a suggestion are in %s", out)
    return near.join(names, "wanted").join(taxa, "name").select("cleaned_name", "taxon_id", "taxon_scientific_name", "distance", "n_rows")


MATCH_OUTSIDE_FEED_SQL = f"""
WITH f AS (SELECT f.*, {_SQL_CLEAN} AS cleaned_name FROM feed f),
s1 AS (SELECT taxon_name AS k, arg_min_null(taxon_id, (taxon_sort IS NULL, taxon_sort, taxon_id)) AS id,
              arg_min_null(sp_id, (taxon_sort IS NULL, taxon_sort, taxon_id)) AS sp
       FROM taxa WHERE taxon_name IS NOT NULL GROUP BY 1),
s2 AS (SELECT taxon_scientific_name AS k, arg_min_null(taxon_id, (taxon_sort IS NULL, taxon_sort, taxon_id)) AS id,
              arg_min_null(sp_id, (taxon_sort IS NULL, taxon_sort, taxon_id)) AS sp
       FROM taxa WHERE taxon_scientific_name IS NOT NULL GROUP BY 1),
s3 AS (SELECT split_part(taxon_scientific_name, ' ', 1) || ' ' || split_part(taxon_scientific_name, ' ', 2) AS k,
              arg_min_null(taxon_id, (taxon_sort IS NULL, taxon_sort, taxon_id)) AS id,
              arg_min_null(sp_id, (taxon_sort IS NULL, taxon_sort, taxon_id)) AS sp
       FROM taxa WHERE taxon_level = 'sp' AND taxon_scientific_name IS NOT NULL GROUP BY 1)
SELECT f.taxon_scientific_name_original, f.scientific_name_authorship, f.taxon_rank, f.kingdom, f.phylum, f.tax_class,
       f.taxonomic_order, f.family, f.genus, f.species, f.subspecies, f.taxon_name, f.cleaned_name,
       CASE WHEN s1.k IS NOT NULL THEN s1.id WHEN s2.k IS NOT NULL THEN s2.id WHEN s3.k IS NOT NULL THEN s3.id END AS taxon_id,
       CASE WHEN s1.k IS NOT NULL THEN s1.sp WHEN s2.k IS NOT NULL THEN s2.sp WHEN s3.k IS NOT NULL THEN s3.sp END AS sp_id,
       CASE WHEN s1.k IS NOT NULL THEN 'taxon_name' WHEN s2.k IS NOT NULL THEN 'taxon_scientific_name'
            WHEN s3.k IS NOT NULL THEN 'taxon_scientific_name_partial' END AS matched_on
FROM f
LEFT JOIN s1 ON f.taxon_name = s1.k
LEFT JOIN s2 ON f.cleaned_name = s2.k
LEFT JOIN s3 ON split_part(f.cleaned_name, ' ', 1) || ' ' || split_part(f.cleaned_name, ' ', 2) = s3.k
"""


def match_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Matches per stage, unmatched rows and total per order and family of the feed."""
    return matching.match_crosstab(matched_feed(spark, folder))


MATCH_CROSSTAB_SQL = f"""
WITH m AS ({MATCH_OUTSIDE_FEED_SQL})
SELECT taxonomic_order, family,
       count(*) FILTER (WHERE matched_on = 'taxon_name') AS by_name,
       count(*) FILTER (WHERE matched_on = 'taxon_scientific_name') AS by_scientific_name,
       count(*) FILTER (WHERE matched_on = 'taxon_scientific_name_partial') AS by_partial,
       count(*) FILTER (WHERE matched_on IS NULL) AS unmatched,
       count(*) AS total
FROM m GROUP BY taxonomic_order, family
"""


def match_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per match stage, then unmatched, then total."""
    return matching.match_rollup(matched_feed(spark, folder))


MATCH_ROLLUP_SQL = f"""
WITH m AS ({MATCH_OUTSIDE_FEED_SQL}),
g AS (SELECT matched_on, count(*) AS num, 0 AS grp FROM m WHERE matched_on IS NOT NULL GROUP BY matched_on
      UNION ALL SELECT 'Unmatched', count(*), 1 FROM m WHERE matched_on IS NULL HAVING count(*) > 0
      UNION ALL SELECT 'Total', count(*), 2 FROM m)
SELECT matched_on, num, CAST(row_number() OVER (ORDER BY grp, matched_on) AS INTEGER) AS pos FROM g
"""


def key_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated common names in the outside feed, most frequent first."""
    return matching.key_multiplicity(read_table(spark, folder, "feed").select("taxon_name"), "taxon_name", 2)


KEY_MULTIPLICITY_SQL = """
SELECT taxon_name, n, CAST(row_number() OVER (ORDER BY n DESC, taxon_name NULLS LAST) AS INTEGER) AS pos
FROM (SELECT taxon_name, count(*) AS n FROM feed GROUP BY taxon_name HAVING count(*) >= 2)
"""


def flag_non_breeding(spark: SparkSession, folder: str) -> DataFrame:
    """Taxa an outside trait list calls non-breeding only (common name first, scientific name as fallback);
    the flag is written onto a new version of the master list."""
    taxa = read_table(spark, folder, "taxa")
    names = taxa.select("taxon_id", "taxon_name", "taxon_scientific_name")
    flags = matching.flag_by_fallback(names, read_table(spark, folder, "traits")).select("taxon_id", "non_breeding")
    return commit_master(spark, folder, taxa.join(flags, "taxon_id"), "non-breeding").select("taxon_id", "non_breeding")


FLAG_NON_BREEDING_SQL = """
SELECT t.taxon_id,
  CASE WHEN EXISTS (SELECT 1 FROM traits a WHERE a.taxon_common_name = t.taxon_name)
       THEN CASE WHEN EXISTS (SELECT 1 FROM traits a WHERE a.taxon_common_name = t.taxon_name
                              AND a.non_breeding_only = '1') THEN TRUE END
       WHEN EXISTS (SELECT 1 FROM traits a WHERE a.taxon_scientific_name = t.taxon_scientific_name
                    AND a.non_breeding_only = '1') THEN TRUE END AS non_breeding
FROM taxa t
"""

_AUTHORITY_COLUMNS = {
    "avibaseid": "authority_avibaseid",
    "taxon_name": "authority_taxon_name",
    "taxon_scientific_name": "authority_scientific_name",
    "english_name_list_a": "authority_name_list_a",
}


def crosswalk_authority(spark: SparkSession, folder: str) -> DataFrame:
    """The authority list's external id and names beside each taxon, one match per taxon."""
    taxa = read_table(spark, folder, "taxa").select("taxon_id", "taxon_name", "taxon_scientific_name")
    return matching.crosswalk(
        taxa,
        read_table(spark, folder, "authority"),
        ("taxon_id", "taxon_id"),
        _AUTHORITY_COLUMNS,
        ["taxon_scientific_name", "taxon_name", "avibaseid"],
    )


CROSSWALK_AUTHORITY_SQL = """
WITH a AS (
  SELECT taxon_id AS k,
         arg_min_null(avibaseid, (taxon_scientific_name IS NULL, taxon_scientific_name, taxon_name IS NULL, taxon_name,
                             avibaseid IS NULL, avibaseid)) AS authority_avibaseid,
         arg_min_null(taxon_name, (taxon_scientific_name IS NULL, taxon_scientific_name, taxon_name IS NULL, taxon_name,
                              avibaseid IS NULL, avibaseid)) AS authority_taxon_name,
         arg_min_null(taxon_scientific_name, (taxon_scientific_name IS NULL, taxon_scientific_name, taxon_name IS NULL, taxon_name,
                                         avibaseid IS NULL, avibaseid)) AS authority_scientific_name,
         arg_min_null(english_name_list_a, (taxon_scientific_name IS NULL, taxon_scientific_name, taxon_name IS NULL, taxon_name,
                                       avibaseid IS NULL, avibaseid)) AS authority_name_list_a
  FROM authority WHERE taxon_id IS NOT NULL GROUP BY taxon_id)
SELECT t.taxon_id, t.taxon_name, t.taxon_scientific_name, a.authority_avibaseid, a.authority_taxon_name,
       a.authority_scientific_name, a.authority_name_list_a
FROM taxa t LEFT JOIN a ON t.taxon_id = a.k
"""


def name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Taxa whose id appears in the authority list under another common or scientific name."""
    pairs = matching.name_conflicts(read_table(spark, folder, "taxa"), read_table(spark, folder, "authority"))
    return pairs.select(
        "taxon_id",
        "taxon_name",
        F.col("_o_taxon_name").alias("authority_taxon_name"),
        "taxon_scientific_name",
        F.col("_o_taxon_scientific_name").alias("authority_scientific_name"),
    )


NAME_CONFLICTS_SQL = """
SELECT DISTINCT t.taxon_id, t.taxon_name, a.taxon_name AS authority_taxon_name, t.taxon_scientific_name,
       a.taxon_scientific_name AS authority_scientific_name
FROM taxa t JOIN authority a ON t.taxon_id = a.taxon_id
WHERE t.taxon_name <> a.taxon_name OR t.taxon_scientific_name <> a.taxon_scientific_name
"""


def unmatched_against_authority(spark: SparkSession, folder: str) -> DataFrame:
    """Taxa matching the trimmed authority list on none of id, common name and scientific name."""
    authority = matching.trim_text_columns(
        read_table(spark, folder, "authority").select("taxon_id", "taxon_name", "taxon_scientific_name")
    )
    taxa = read_table(spark, folder, "taxa").select("taxon_id", "taxon_sort", "taxon_name", "taxon_scientific_name")
    keys = [("taxon_id", "taxon_id"), ("taxon_name", "taxon_name"), ("taxon_scientific_name", "taxon_scientific_name")]
    return matching.unmatched(taxa, authority, keys)


UNMATCHED_AGAINST_AUTHORITY_SQL = """
WITH a AS (SELECT trim(taxon_id, ' ') AS taxon_id, trim(taxon_name, ' ') AS taxon_name,
                  trim(taxon_scientific_name, ' ') AS taxon_scientific_name FROM authority)
SELECT t.taxon_id, t.taxon_sort, t.taxon_name, t.taxon_scientific_name FROM taxa t
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.taxon_id = t.taxon_id)
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.taxon_name = t.taxon_name)
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.taxon_scientific_name = t.taxon_scientific_name)
"""


def authority_status_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Our current risk status beside the trimmed authority list's 2020 status, matched by scientific name."""
    raw = read_table(spark, folder, "authority")
    padded = padded_rows(raw, [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]).first()[0]
    log.info("authority rows with outer spaces before trimming: %s", padded)
    authority = matching.trim_text_columns(raw).select(
        F.col("taxon_scientific_name").alias("_a_sci"),
        F.col("redlist_status_2020").alias("authority_status"),
        "extinct_or_possibly_extinct",
    )
    taxa = read_table(spark, folder, "taxa")
    status = lookup_values(read_table(spark, folder, "lut_rli"), "id", "category").withColumnsRenamed(
        {"id": "_lut_id", "category": "our_status"}
    )
    joined = taxa.join(status, F.col("aust_rli") == F.col("_lut_id"), "left").join(
        authority, F.col("taxon_scientific_name") == F.col("_a_sci"), "left"
    )
    ours, theirs = F.col("our_status"), F.col("authority_status")
    return joined.select(
        "taxon_id",
        "taxon_sort",
        "taxon_scientific_name",
        decode("alist_change", checklist.CHANGE_LABELS).alias("alist_change"),
        "our_status",
        "authority_status",
        "extinct_or_possibly_extinct",
        F.coalesce(ours == theirs, F.lit(True)).alias("status_match"),
    )


AUTHORITY_STATUS_COMPARISON_SQL = """
WITH a AS (SELECT trim(taxon_scientific_name, ' ') AS sci, trim(redlist_status_2020, ' ') AS authority_status,
                  trim(extinct_or_possibly_extinct, ' ') AS extinct_or_possibly_extinct FROM authority)
SELECT t.taxon_id, t.taxon_sort, t.taxon_scientific_name,
       CASE t.alist_change WHEN 1 THEN 'Implementable' WHEN 0.5 THEN 'Partially implementable'
                           WHEN 0 THEN 'Not implementable' END AS alist_change,
       l.category AS our_status, a.authority_status, a.extinct_or_possibly_extinct,
       coalesce(l.category = a.authority_status, TRUE) AS status_match
FROM taxa t LEFT JOIN lut_rli l ON l.id = t.aust_rli
LEFT JOIN a ON a.sci = t.taxon_scientific_name
"""


def find_unmatched_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned taxon ids found only in the master list or only in the authority list.

    Also reports the five counts, writes all repeated ids with differing rows, warns of their number,
    writes each side's unmatched full rows as CSV and logs the first 20
    unmatched ids per side.
    """
    taxa = read_table(spark, folder, "taxa")
    authority = read_table(spark, folder, "authority")
    both = stored(matching.compare_keys(taxa, authority, "taxon_id"), "compared-ids")
    diff = matching.key_diff(both, "taxon_id")
    counts = matching.key_diff_counts(both).first()
    log.info("id comparison: %s", counts.asDict())
    out = scratch_dir(spark, "unmatched-ids")
    for side, df in (("left", taxa), ("right", authority)):
        write_csv(matching.conflicting_repeats(df, "taxon_id"), f"{out}/{side}_repeated")
        n = spark.read.option("header", True).csv(f"{out}/{side}_repeated").count()
        if n:
            log.warning("%s list: %d ids repeated with differing rows, all listed in %s/%s_repeated", side, n, out, side)
    for side, df in (("left_only", taxa), ("right_only", authority)):
        ids = diff.filter(F.col("side") == side).select(F.col("taxon_id").alias("_id"))
        rows = matching.normalize_key(df, "taxon_id", "_id").join(ids, "_id", "left_semi").drop("_id")
        write_csv(rows, f"{out}/{side}")
        sample = [r[0] for r in sample_keys(diff.filter(F.col("side") == side), "taxon_id", 20).collect()]
        log.info("first unmatched ids (%s): %s", side, sample)
    return diff


def id_diff_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Five counts of cleaned distinct taxon ids: master list, authority list, both, and each side only."""
    both = matching.compare_keys(read_table(spark, folder, "taxa"), read_table(spark, folder, "authority"), "taxon_id")
    return matching.key_diff_counts(both)


_SQL_WHITE = "[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]"

ID_DIFF_COUNTS_SQL = f"""
WITH l AS (SELECT DISTINCT regexp_replace(taxon_id, '^{_SQL_WHITE}+|{_SQL_WHITE}+$', '', 'g') AS id FROM taxa),
r AS (SELECT DISTINCT regexp_replace(taxon_id, '^{_SQL_WHITE}+|{_SQL_WHITE}+$', '', 'g') AS id FROM authority),
lc AS (SELECT id FROM l WHERE id IS NOT NULL AND id <> '' AND lower(id) NOT IN ('nan', 'none', 'null')),
rc AS (SELECT id FROM r WHERE id IS NOT NULL AND id <> '' AND lower(id) NOT IN ('nan', 'none', 'null'))
SELECT (SELECT count(*) FROM lc) AS "left", (SELECT count(*) FROM rc) AS "right",
       (SELECT count(*) FROM lc WHERE id IN (SELECT id FROM rc)) AS both,
       (SELECT count(*) FROM lc WHERE id NOT IN (SELECT id FROM rc)) AS left_only,
       (SELECT count(*) FROM rc WHERE id NOT IN (SELECT id FROM lc)) AS right_only
"""


def taxon_range_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each taxon once with its taxon id as found in the range bridge, or NULL when no range maps to it."""
    taxa = read_table(spark, folder, "taxa").select("taxon_id", "sp_id")
    bridge = read_table(spark, folder, "ranges").select(F.col("taxon_id").alias("bridge_taxon_id")).distinct()
    return taxa.join(bridge, F.col("taxon_id") == F.col("bridge_taxon_id"), "left")


TAXON_RANGE_INVENTORY_SQL = """
SELECT t.taxon_id, t.sp_id, b.taxon_id AS bridge_taxon_id
FROM taxa t LEFT JOIN (SELECT DISTINCT taxon_id FROM ranges) b ON t.taxon_id = b.taxon_id
"""

FIND_UNMATCHED_IDS_SQL = f"""
WITH l AS (SELECT DISTINCT regexp_replace(taxon_id, '^{_SQL_WHITE}+|{_SQL_WHITE}+$', '', 'g') AS id FROM taxa),
r AS (SELECT DISTINCT regexp_replace(taxon_id, '^{_SQL_WHITE}+|{_SQL_WHITE}+$', '', 'g') AS id FROM authority),
lc AS (SELECT id FROM l WHERE id IS NOT NULL AND id <> '' AND lower(id) NOT IN ('nan', 'none', 'null')),
rc AS (SELECT id FROM r WHERE id IS NOT NULL AND id <> '' AND lower(id) NOT IN ('nan', 'none', 'null'))
SELECT 'left_only' AS side, id AS taxon_id FROM lc WHERE id NOT IN (SELECT id FROM rc)
UNION ALL SELECT 'right_only', id FROM rc WHERE id NOT IN (SELECT id FROM lc)
"""


def purge_unrecognised(spark: SparkSession, folder: str) -> DataFrame:
    """The authority list without rows marked exactly 'NR'."""
    authority = read_table(spark, folder, "authority")
    return matching.purge_value(authority, "recognised", "NR").select(
        "taxon_id", "taxon_name", "taxon_scientific_name", "recognised"
    )


PURGE_UNRECOGNISED_SQL = """
SELECT taxon_id, taxon_name, taxon_scientific_name, recognised FROM authority
WHERE recognised IS NULL OR recognised <> 'NR'
"""

_FEED_ORDER = [
    "family",
    "taxon_scientific_name_original",
    "taxon_name",
    "taxon_rank",
    "scientific_name_authorship",
    "genus",
    "species",
    "subspecies",
    "taxonomic_order",
]


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A dense 1..n surrogate key for the outside feed in a fixed column order."""
    feed = read_table(spark, folder, "feed")
    order = _FEED_ORDER + [c for c in feed.columns if c not in _FEED_ORDER]
    numbered = dense_ids(feed, order, name="row_id")
    return numbered.select("row_id", "taxon_scientific_name_original", "taxon_name", "family", "taxon_rank")


ASSIGN_ROW_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY {", ".join(c + " NULLS LAST" for c in _FEED_ORDER)},
                          phylum NULLS LAST, kingdom NULLS LAST, tax_class NULLS LAST) AS row_id,
       taxon_scientific_name_original, taxon_name, family, taxon_rank
FROM feed
"""


def attach_covariates(spark: SparkSession, folder: str) -> DataFrame:
    """Covariate rows with the master fields beside them; orphan covariates keep NULL master fields."""
    taxa = read_table(spark, folder, "taxa").select(
        "taxon_id", "taxon_sort", "taxon_level", "taxon_name", "is_coastal"
    )
    cov = read_table(spark, folder, "covariates")
    joined = cov.join(taxa, cov["taxon_id_cov"] == taxa["taxon_id"], "left")
    return joined.select(
        "taxon_id", "taxon_sort", "taxon_level", "taxon_name", "is_coastal", *cov.columns
    )


ATTACH_COVARIATES_SQL = """
SELECT t.taxon_id, t.taxon_sort, t.taxon_level, t.taxon_name, t.is_coastal, c.*
FROM covariates c LEFT JOIN taxa t ON c.taxon_id_cov = t.taxon_id
"""


def compare_coastal_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Master coastal flag beside the covariate ratings, for covariate rows that rate the taxon."""
    taxa = read_table(spark, folder, "taxa").select("taxon_id", "is_coastal")
    cov = read_table(spark, folder, "covariates").select("taxon_id_cov", "coastal_range_ge", "coastal_range_bb")
    rated = cov.filter(F.col("coastal_range_ge").isNotNull() | F.col("coastal_range_bb").isNotNull())
    joined = rated.join(taxa, F.col("taxon_id_cov") == F.col("taxon_id"), "left")
    return joined.select("taxon_id", "is_coastal", "taxon_id_cov", "coastal_range_ge", "coastal_range_bb")


COMPARE_COASTAL_SOURCES_SQL = """
SELECT t.taxon_id, t.is_coastal, c.taxon_id_cov, c.coastal_range_ge, c.coastal_range_bb
FROM taxa t FULL JOIN covariates c ON t.taxon_id = c.taxon_id_cov
WHERE c.coastal_range_ge IS NOT NULL OR c.coastal_range_bb IS NOT NULL
"""


def merge_coastal_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The larger of the two assessors' coastal ratings, ignoring NULLs."""
    cov = read_table(spark, folder, "covariates")
    return cov.select(
        "taxon_id_cov",
        "coastal_range_ge",
        "coastal_range_bb",
        merge_ratings("coastal_range_ge", "coastal_range_bb").alias("coastal_merged"),
    )


MERGE_COASTAL_RATINGS_SQL = """
SELECT taxon_id_cov, coastal_range_ge, coastal_range_bb, greatest(coastal_range_ge, coastal_range_bb) AS coastal_merged
FROM covariates
"""


def range_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each species once with its species id as found in the range bridge, or NULL."""
    species = read_table(spark, folder, "taxa").filter(F.col("taxon_level") == "sp").select("taxon_id", "sp_id")
    bridge = read_table(spark, folder, "ranges").select(F.col("sp_id").alias("bridge_sp_id")).distinct()
    return species.join(bridge, F.col("sp_id") == F.col("bridge_sp_id"), "left")


RANGE_INVENTORY_SQL = """
SELECT t.taxon_id, t.sp_id, b.sp_id AS bridge_sp_id
FROM taxa t LEFT JOIN (SELECT DISTINCT sp_id FROM ranges) b ON t.sp_id = b.sp_id
WHERE t.taxon_level = 'sp'
"""


def range_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Range ids that some bridge row leaves without a taxon."""
    return read_table(spark, folder, "ranges").filter(F.col("taxon_id").isNull()).select("taxon_id_r").distinct()


RANGE_ORPHANS_SQL = "SELECT DISTINCT taxon_id_r FROM ranges WHERE taxon_id IS NULL"


def ranges_to_update(spark: SparkSession, folder: str) -> DataFrame:
    """Taxa marked for change whose ranges include a whole range id (one without a dot)."""
    taxa = read_table(spark, folder, "taxa").select("taxon_id", "taxon_sort")
    marked = read_table(spark, folder, "covariates").filter(F.col("v4_change_required") == "Y").select(
        F.col("taxon_id_cov").alias("_m")
    )
    whole = read_table(spark, folder, "ranges").filter(~F.col("taxon_id_r").contains(".")).select(
        F.col("taxon_id").alias("_r")
    )
    return taxa.join(marked, F.col("taxon_id") == F.col("_m"), "left_semi").join(
        whole, F.col("taxon_id") == F.col("_r"), "left_semi"
    )


RANGES_TO_UPDATE_SQL = """
SELECT t.taxon_id, t.taxon_sort FROM taxa t
WHERE EXISTS (SELECT 1 FROM covariates c WHERE c.taxon_id_cov = t.taxon_id AND c.v4_change_required = 'Y')
  AND EXISTS (SELECT 1 FROM ranges r WHERE r.taxon_id = t.taxon_id AND NOT contains(r.taxon_id_r, '.'))
"""


def taxa_with_covariates(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table: every taxon with its covariates beside it, written once and returned as stored."""
    taxa, covariates = read_table(spark, folder, "taxa"), read_table(spark, folder, "covariates")
    path = scratch_dir(spark, "taxa-with-covariates")
    taxa.join(covariates, F.col("taxon_id") == F.col("taxon_id_cov"), "left").write.parquet(path)
    return spark.read.parquet(path)


TAXA_WITH_COVARIATES_SQL = "SELECT t.*, c.* FROM taxa t LEFT JOIN covariates c ON c.taxon_id_cov = t.taxon_id"


def range_inventory_by_taxon(spark: SparkSession, folder: str) -> DataFrame:
    """Each taxon once, in full name and list position, with its id as found in the range bridge or NULL."""
    named = read_table(spark, folder, "taxa").select("taxon_id", "taxon_sort", "taxon_name", "taxon_scientific_name")
    bridge = read_table(spark, folder, "ranges").select(F.col("taxon_id").alias("bridge_taxon_id")).distinct()
    return named.join(bridge, F.col("taxon_id") == F.col("bridge_taxon_id"), "left")


RANGE_INVENTORY_BY_TAXON_SQL = """
SELECT taxon_id, taxon_sort, taxon_name, taxon_scientific_name,
       CASE WHEN taxon_id IN (SELECT taxon_id FROM ranges WHERE taxon_id IS NOT NULL) THEN taxon_id END AS bridge_taxon_id
FROM taxa
"""
