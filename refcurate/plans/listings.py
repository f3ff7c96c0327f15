"""Listings for reviewers: the master list beside one reviewer's notes, its change classes, coastal gaps and code exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate import checklist
from refcurate.operators import summary
from refcurate.operators.exports import change_label
from refcurate.operators.lookup import bounded_broadcast, lookup_values
from refcurate.operators.ordering import list_order, positions_from, with_position
from refcurate.session import read_table, scratch_dir
from refcurate.sources.writers import write_release_csv


def reviewed_status_listing(spark: SparkSession, folder: str, reviewer: str = "panel_b") -> DataFrame:
    """Every taxon with a known risk category, its change assessment and class, and each note of one reviewer."""
    notes = read_table(spark, folder, "reviews").filter(F.col("reviewer") == reviewer)
    notes = notes.select(F.col("taxon_id").alias("_id"), F.col("verdict").alias("reviewer_verdict"), F.col("note").alias("reviewer_note"))
    categories = lookup_values(read_table(spark, folder, "lut_rli"), "id", "category").withColumnRenamed("id", "_code")
    taxa = read_table(spark, folder, "taxa").join(categories, F.col("aust_rli") == F.col("_code"))
    return taxa.join(notes, F.col("taxon_id") == F.col("_id"), "left").select(
        "taxon_id", "taxon_sort", "taxon_level", "sp_id", "taxon_name", "taxon_scientific_name", "population", "change_class",
        "change_class_notes", change_label().alias("alist_change"), "alist_change_note", "aust_rli", "category", "reviewer_verdict", "reviewer_note",
    )


REVIEWED_STATUS_LISTING_SQL = """
SELECT t.taxon_id, taxon_sort, taxon_level, sp_id, taxon_name, taxon_scientific_name, population, t.change_class, change_class_notes,
       CASE alist_change WHEN 1 THEN 'Implementable' WHEN 0.5 THEN 'Partially implementable' WHEN 0 THEN 'Not implementable' END AS alist_change,
       alist_change_note, aust_rli, category, r.verdict AS reviewer_verdict, r.note AS reviewer_note
FROM taxa t JOIN lut_rli l ON t.aust_rli = l.id
LEFT JOIN (SELECT * FROM reviews WHERE reviewer = 'panel_b') r ON r.taxon_id = t.taxon_id
"""


def change_summary_export(spark: SparkSession, folder: str) -> DataFrame:
    """Taxa with a change class in either column and both descriptions, written in list order."""
    classed = read_table(spark, folder, "taxa").filter(F.col("change_class").isNotNull() | F.col("change_class_avilist").isNotNull())
    rows = summary.resolve_classes(classed, read_table(spark, folder, "code_lists")).select(
        "taxon_id", "taxon_level", "taxon_name", "change_class", "description", "change_class_avilist", "description_avilist", "taxon_sort"
    )
    rows = with_position(rows, list_order()).drop("taxon_sort")
    write_release_csv(rows, scratch_dir(spark, "change-summary"))
    return rows


CHANGE_SUMMARY_EXPORT_SQL = """
WITH c AS (SELECT id, description FROM code_lists WHERE list_name = 'change_class')
SELECT taxon_id, taxon_level, taxon_name, change_class, a.description, change_class_avilist, b.description AS description_avilist,
       row_number() OVER (ORDER BY taxon_sort NULLS LAST, taxon_id) AS pos
FROM taxa LEFT JOIN c a ON a.id = change_class LEFT JOIN c b ON b.id = change_class_avilist
WHERE change_class IS NOT NULL OR change_class_avilist IS NOT NULL
"""


def compare_reviewer_list(spark: SparkSession, folder: str, reviewer: str = "panel_a") -> DataFrame:
    """The master list and one reviewer's list side by side; rows that only one of them has stay."""
    reviews = read_table(spark, folder, "reviews").filter(F.col("reviewer") == reviewer)
    reviews = reviews.select(F.col("taxon_id").alias("review_taxon_id"), "verdict", "note", "reviewed_at")
    taxa = read_table(spark, folder, "taxa").select("taxon_id", "taxon_sort", "taxon_name", "taxon_scientific_name", "change_class")
    return taxa.join(reviews, F.col("taxon_id") == F.col("review_taxon_id"), "full_outer")


COMPARE_REVIEWER_LIST_SQL = """
SELECT t.taxon_id, taxon_sort, taxon_name, taxon_scientific_name, t.change_class, r.taxon_id AS review_taxon_id, verdict, note, reviewed_at
FROM taxa t FULL JOIN (SELECT * FROM reviews WHERE reviewer = 'panel_a') r ON r.taxon_id = t.taxon_id
"""


def coastal_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Taxa that the second assessor rates strictly coastal but that have no coastal flag."""
    rated = read_table(spark, folder, "covariates").filter(F.col("coastal_range_bb") == 1)
    taxa = read_table(spark, folder, "taxa").filter(F.col("is_coastal").isNull())
    return taxa.join(rated, F.col("taxon_id") == F.col("taxon_id_cov")).select("taxon_id", "sp_id", "taxon_name", "coastal_range_ge", "coastal_range_bb")


COASTAL_GAPS_SQL = """
SELECT taxon_id, sp_id, taxon_name, coastal_range_ge, coastal_range_bb FROM taxa JOIN covariates ON taxon_id_cov = taxon_id
WHERE coastal_range_bb = 1 AND is_coastal IS NULL
"""


def sensitivity_in_list_order(spark: SparkSession, folder: str) -> DataFrame:
    """Both sources' sensitivity codes as stored in the lookups, written in the order of the master list."""
    codes = read_table(spark, folder, "code_lists").filter(F.col("list_name").isin(*checklist.SENSITIVITY_LISTS.values()))
    codes = bounded_broadcast(codes.select("list_name", F.col("id").alias("code_id"), "code"))
    rows = read_table(spark, folder, "sensitivity").withColumn("_list", F.concat(F.lit("sensitivity_"), "source"))
    for column, out in (("sensitivity_id", "sensitivity"), ("breeding_sensitivity_id", "breeding_sensitivity")):
        side = codes.select(F.col("list_name").alias("_list"), F.col("code_id").alias("_code"), F.col("code").alias(out))
        rows = rows.withColumn("_code", F.col(column).cast("string")).join(side, ["_list", "_code"], "left").drop("_code")
    columns = ["taxon_sort", "taxon_id", "source", "sensitivity", "breeding_sensitivity"]
    rows = with_position(positions_from(rows, read_table(spark, folder, "taxa")).select(columns), columns)
    write_release_csv(rows, scratch_dir(spark, "sensitivity-in-list-order"))
    return rows.select("pos", *columns)


SENSITIVITY_IN_LIST_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY taxon_sort NULLS LAST, s.taxon_id NULLS LAST, source NULLS LAST, a.code NULLS LAST, b.code NULLS LAST) AS pos,
       taxon_sort, s.taxon_id, source, a.code AS sensitivity, b.code AS breeding_sensitivity
FROM sensitivity s LEFT JOIN taxa t ON t.taxon_id = s.taxon_id
LEFT JOIN code_lists a ON a.list_name = 'sensitivity_' || source AND a.id = CAST(sensitivity_id AS VARCHAR)
LEFT JOIN code_lists b ON b.list_name = 'sensitivity_' || source AND b.id = CAST(breeding_sensitivity_id AS VARCHAR)
"""


def red_list_index(spark: SparkSession, folder: str) -> DataFrame:
    """Red List Index of each assessment period, for the whole list and per bird group."""
    return summary.red_list_index(read_table(spark, folder, "taxa"), read_table(spark, folder, "lut_rli"))


RED_LIST_INDEX_SQL = """
WITH t AS (SELECT * FROM taxa WHERE is_ultrataxon = 1 AND aust_rli_1990 <> 5 AND aust_rli_1990 IN (SELECT id FROM lut_rli)
             AND aust_rli_2000 IN (SELECT id FROM lut_rli) AND aust_rli_2010 IN (SELECT id FROM lut_rli) AND aust_rli IN (SELECT id FROM lut_rli)),
p AS (SELECT bird_group, '1990' AS period, aust_rli_1990 AS w FROM t UNION ALL SELECT bird_group, '2000', aust_rli_2000 FROM t
      UNION ALL SELECT bird_group, '2010', aust_rli_2010 FROM t UNION ALL SELECT bird_group, 'current', aust_rli FROM t)
SELECT 'all' AS scope, NULL::VARCHAR AS bird_group, period, count(*) AS n_taxa, 1 - sum(w)::DOUBLE / (5 * count(*)) AS red_list_index FROM p GROUP BY period
UNION ALL SELECT 'bird_group', bird_group, period, count(*), 1 - sum(w)::DOUBLE / (5 * count(*)) FROM p GROUP BY bird_group, period
"""
