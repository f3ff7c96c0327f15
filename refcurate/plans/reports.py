"""Report jobs: change-class counts, per-level summaries, id ranges, lookups, list splits and schema alignment."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate import checklist
from refcurate.operators import summary
from refcurate.operators.clean import conform
from refcurate.operators.edits import shift_positions as shift
from refcurate.session import read_table, scratch_dir
from refcurate.sources.snapshots import SnapshotStore
from refcurate.sources.writers import write_csv

log = logging.getLogger(__name__)

_LISTED = ", ".join(f"'{p}'" for p in checklist.LISTED_POPULATIONS)


def change_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per level and class for both class columns side by side; writes the report's tables."""
    taxa = read_table(spark, folder, "taxa")
    classes = read_table(spark, folder, "code_lists")
    by_level = summary.class_by_level(taxa)
    out = scratch_dir(spark, "change-class-report")
    write_csv(summary.change_totals(taxa), f"{out}/totals")
    write_csv(summary.class_frequency(taxa, classes), f"{out}/frequency")
    write_csv(by_level, f"{out}/by_level")
    return by_level


CHANGE_CLASS_REPORT_SQL = """
WITH p AS (SELECT taxon_level, change_class AS class_id, 1 AS a, 0 AS b FROM taxa WHERE change_class IS NOT NULL
           UNION ALL SELECT taxon_level, change_class_avilist, 0, 1 FROM taxa WHERE change_class_avilist IS NOT NULL)
SELECT taxon_level, class_id, CAST(sum(a) AS BIGINT) AS n_change_class, CAST(sum(b) AS BIGINT) AS n_change_class_avilist
FROM p GROUP BY taxon_level, class_id, CASE WHEN taxon_level IS NULL THEN a END
"""


def change_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All rows, rows with each class column, with either and with both."""
    return summary.change_totals(read_table(spark, folder, "taxa"))


CHANGE_TOTALS_SQL = """
SELECT count(*) AS total_rows, count(change_class) AS with_change_class, count(change_class_avilist) AS with_change_class_avilist,
       count(*) FILTER (WHERE change_class IS NOT NULL OR change_class_avilist IS NOT NULL) AS with_either,
       count(*) FILTER (WHERE change_class IS NOT NULL AND change_class_avilist IS NOT NULL) AS with_both
FROM taxa
"""


def class_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per change class with its description, unknown codes kept."""
    return summary.class_frequency(read_table(spark, folder, "taxa"), read_table(spark, folder, "code_lists"))


CLASS_FREQUENCY_SQL = """
SELECT t.change_class, l.description, count(*) AS n FROM taxa t
LEFT JOIN (SELECT DISTINCT id, description FROM code_lists WHERE list_name = 'change_class') l ON l.id = t.change_class
WHERE t.change_class IS NOT NULL GROUP BY t.change_class, l.description
"""


def class_share(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percent of classified rows per class and class column, zero-filled."""
    return summary.class_share(read_table(spark, folder, "taxa"), read_table(spark, folder, "code_lists"))


CLASS_SHARE_SQL = """
WITH ids AS (SELECT DISTINCT id FROM code_lists WHERE list_name = 'change_class'),
cols AS (SELECT 'change_class' AS column_name UNION ALL SELECT 'change_class_avilist'),
p AS (SELECT 'change_class' AS column_name, change_class AS v FROM taxa WHERE change_class IS NOT NULL
      UNION ALL SELECT 'change_class_avilist', change_class_avilist FROM taxa WHERE change_class_avilist IS NOT NULL),
tot AS (SELECT column_name, count(*) AS total FROM p GROUP BY column_name),
cnt AS (SELECT column_name, v, count(*) AS n FROM p GROUP BY column_name, v)
SELECT c.column_name, i.id AS class_id, coalesce(cnt.n, 0) AS n,
       CASE WHEN coalesce(tot.total, 0) = 0 THEN 0.0
            ELSE ((20000 * coalesce(cnt.n, 0) + tot.total) // (2 * tot.total)) / 100.0 END AS pct
FROM cols c CROSS JOIN ids i
LEFT JOIN cnt ON cnt.column_name = c.column_name AND cnt.v = i.id
LEFT JOIN tot ON tot.column_name = c.column_name
"""


def frequency_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per level and class label ('Missing' for none), in report order."""
    return summary.frequency_by_level(read_table(spark, folder, "taxa"))


FREQUENCY_BY_LEVEL_SQL = """
SELECT taxon_level, label, n, CAST(row_number() OVER (ORDER BY taxon_level NULLS LAST, n DESC, label) AS INTEGER) AS pos
FROM (SELECT taxon_level, coalesce(change_class, 'Missing') AS label, count(*) AS n FROM taxa GROUP BY 1, 2)
"""


def both_classes_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per taxon level that carry both change-class columns."""
    taxa = read_table(spark, folder, "taxa")
    both = F.col("change_class").isNotNull() & F.col("change_class_avilist").isNotNull()
    return taxa.groupBy("taxon_level").agg(F.count_if(both).alias("n_both"), F.count(F.lit(1)).alias("n_rows"))


BOTH_CLASSES_BY_LEVEL_SQL = """
SELECT taxon_level, count(*) FILTER (WHERE change_class IS NOT NULL AND change_class_avilist IS NOT NULL) AS n_both,
       count(*) AS n_rows
FROM taxa GROUP BY taxon_level
"""


def species_subset(spark: SparkSession, folder: str) -> DataFrame:
    """The species-only view of the list (rows at level 'sp')."""
    taxa = read_table(spark, folder, "taxa")
    return taxa.filter(F.col("taxon_level") == "sp").select(
        "taxon_id", "taxon_sort", "sp_id", "taxon_name", "taxon_scientific_name", "population"
    )


SPECIES_SUBSET_SQL = """
SELECT taxon_id, taxon_sort, sp_id, taxon_name, taxon_scientific_name, population FROM taxa WHERE taxon_level = 'sp'
"""


def count_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Listed ultrataxa per taxon level."""
    return summary.count_by_level(read_table(spark, folder, "taxa"))


COUNT_BY_LEVEL_SQL = f"""
SELECT taxon_level, count(*) AS n FROM taxa WHERE is_ultrataxon = 1 AND population IN ({_LISTED}) GROUP BY taxon_level
"""


def status_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Listed ultrataxa per taxon level and current risk category."""
    return summary.status_by_level(read_table(spark, folder, "taxa"), read_table(spark, folder, "lut_rli"))


STATUS_BY_LEVEL_SQL = f"""
SELECT t.taxon_level, l.category, count(*) AS n FROM taxa t LEFT JOIN lut_rli l ON l.id = t.aust_rli
WHERE t.is_ultrataxon = 1 AND t.population IN ({_LISTED}) GROUP BY t.taxon_level, l.category
"""


def resolve_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions of both change-class columns of every taxon."""
    taxa = read_table(spark, folder, "taxa").select("taxon_id", "change_class", "change_class_avilist")
    out = summary.resolve_classes(taxa, read_table(spark, folder, "code_lists"))
    return out.select("taxon_id", "change_class", "description", "change_class_avilist", "description_avilist")


RESOLVE_CLASSES_SQL = """
WITH l AS (SELECT DISTINCT id, description FROM code_lists WHERE list_name = 'change_class')
SELECT t.taxon_id, t.change_class, a.description, t.change_class_avilist, b.description AS description_avilist
FROM taxa t LEFT JOIN l a ON a.id = t.change_class LEFT JOIN l b ON b.id = t.change_class_avilist
"""

# Id ranges reported by next_id: the reserved allocation range and the range of ordinary species ids.
ID_RANGES = [(5001, 7999), (10001, 999999999)]


def next_id(spark: SparkSession, folder: str) -> DataFrame:
    """The next free species id in each id range, or NULL when the range is empty."""
    return summary.next_id(read_table(spark, folder, "taxa"), "sp_id", ID_RANGES)


NEXT_ID_SQL = " UNION ALL ".join(
    f"SELECT CAST({lo} AS BIGINT) AS lo, CAST({hi} AS BIGINT) AS hi, max(sp_id) + 1 AS next_id "
    f"FROM taxa WHERE sp_id BETWEEN {lo} AND {hi}"
    for lo, hi in ID_RANGES
)

# A lookup renumbering: ids 0-4 become 10-14 and id 5 is deleted.
LOOKUP_RENUMBERING = {0: 10, 1: 11, 2: 12, 3: 13, 4: 14, 5: None}


def propagate_lookup_change(spark: SparkSession, folder: str) -> DataFrame:
    """Carry a lookup renumbering into the master list; the new lookup and list become current together."""
    taxa = read_table(spark, folder, "taxa")
    lut = read_table(spark, folder, "lut_rli")
    new_lut = summary.propagate_lookup_change(lut, "id", LOOKUP_RENUMBERING).filter(F.col("id").isNotNull())
    new_taxa = summary.propagate_lookup_change(taxa, "aust_rli", LOOKUP_RENUMBERING)
    store = SnapshotStore(spark, scratch_dir(spark, "renumbered"))
    store.adopt(f"{folder}/taxa.parquet", "list-before", "taxa")
    store.adopt(f"{folder}/lut_rli.parquet", "lookup-before", "lut_rli")
    written = store.commit_tables({"taxa": new_taxa, "lut_rli": new_lut}, "renumbered")
    log.info("renumbered lookup at %s and master list at %s", written["lut_rli"].path, written["taxa"].path)
    return store.read_current("taxa").select("taxon_id", "aust_rli")


PROPAGATE_LOOKUP_CHANGE_SQL = """
SELECT taxon_id, CAST(CASE WHEN aust_rli BETWEEN 0 AND 4 THEN aust_rli + 10 WHEN aust_rli = 5 THEN NULL
                           ELSE aust_rli END AS SMALLINT) AS aust_rli FROM taxa
"""

# Gap opened by shift_positions: start position, distance and species left in place.
SHIFT_START, SHIFT_BY, SHIFT_EXCEPT = 1000, 10, [10001, 10002]


def shift_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Open a gap in list order from a position onward, except listed species and rows without a species id."""
    taxa = read_table(spark, folder, "taxa").select("taxon_id", "taxon_sort", "sp_id")
    return shift(taxa, SHIFT_START, SHIFT_BY, SHIFT_EXCEPT).select("taxon_id", "taxon_sort")


SHIFT_POSITIONS_SQL = f"""
SELECT taxon_id, CASE WHEN taxon_sort >= {SHIFT_START} AND sp_id IS NOT NULL AND sp_id NOT IN ({', '.join(map(str, SHIFT_EXCEPT))})
                      THEN taxon_sort + {SHIFT_BY} ELSE taxon_sort END AS taxon_sort FROM taxa
"""


def stack_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Append a species table and a differently shaped subspecies table by column name."""
    taxa = read_table(spark, folder, "taxa")
    species = taxa.filter(F.col("taxon_level") == "sp").select(
        "taxon_id", "sp_id", "taxon_name", "taxon_scientific_name", "is_ultrataxon"
    )
    subspecies = taxa.filter(F.col("taxon_level") == "ssp").select(
        "taxon_id", "sp_id", "taxon_scientific_name", "taxon_name", "family_name"
    )
    return species.unionByName(subspecies, allowMissingColumns=True)


STACK_LEVELS_SQL = """
SELECT taxon_id, sp_id, taxon_name, taxon_scientific_name, is_ultrataxon, CAST(NULL AS VARCHAR) AS family_name
FROM taxa WHERE taxon_level = 'sp'
UNION ALL
SELECT taxon_id, sp_id, taxon_name, taxon_scientific_name, CAST(NULL AS SMALLINT), family_name FROM taxa WHERE taxon_level = 'ssp'
"""

_SUPP_COLUMNS = ["taxon_id", "taxon_name", "taxon_scientific_name", "population"]


def supplementary_list(taxa: DataFrame) -> DataFrame:
    """The supplementary list: master rows flagged supplementary."""
    return taxa.filter(F.col("supplementary") == 1)


def recover_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """The supplementary list plus previous-edition rows whose id is gone from the current list."""
    taxa = read_table(spark, folder, "taxa")
    old = read_table(spark, folder, "taxa_old")
    supp = supplementary_list(taxa).select(*_SUPP_COLUMNS, F.lit("supplementary").alias("origin"))
    ids = taxa.select(F.col("taxon_id").alias("_k"))
    gone = (
        old.filter(F.col("taxon_id").isNotNull())
        .join(ids, F.col("taxon_id") == F.col("_k"), "left_anti")
        .select(*_SUPP_COLUMNS, F.lit("recovered").alias("origin"))
    )
    return supp.unionByName(gone)


RECOVER_DROPPED_SQL = """
SELECT taxon_id, taxon_name, taxon_scientific_name, population, 'supplementary' AS origin FROM taxa WHERE supplementary = 1
UNION ALL
SELECT taxon_id, taxon_name, taxon_scientific_name, population, 'recovered' FROM taxa_old
WHERE taxon_id IS NOT NULL AND taxon_id NOT IN (SELECT taxon_id FROM taxa)
"""


def remove_listed_supplementary(spark: SparkSession, folder: str) -> DataFrame:
    """Step two of splitting the supplementary list: drop rows whose id is in the master list."""
    listed = read_table(spark, folder, "taxa").select(F.col("taxon_id").alias("_k"))
    supp = recover_dropped(spark, folder)
    return supp.join(listed, F.col("taxon_id") == F.col("_k"), "left_anti")


REMOVE_LISTED_SUPPLEMENTARY_SQL = f"""
SELECT * FROM ({RECOVER_DROPPED_SQL}) s WHERE NOT EXISTS (SELECT 1 FROM taxa t WHERE t.taxon_id = s.taxon_id)
"""


def copy_to_supplementary(spark: SparkSession, folder: str) -> DataFrame:
    """Step one of splitting the supplementary list: append master rows without a scientific name."""
    taxa = read_table(spark, folder, "taxa")
    cols = ["taxon_id", "taxon_name", "taxon_scientific_name", "supplementary"]
    return supplementary_list(taxa).select(*cols).unionByName(
        taxa.filter(F.col("taxon_scientific_name").isNull()).select(*cols)
    )


COPY_TO_SUPPLEMENTARY_SQL = """
SELECT taxon_id, taxon_name, taxon_scientific_name, supplementary FROM taxa WHERE supplementary = 1
UNION ALL
SELECT taxon_id, taxon_name, taxon_scientific_name, supplementary FROM taxa WHERE taxon_scientific_name IS NULL
"""


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The previous edition aligned to the current list's columns and types (extra columns dropped with a warning)."""
    target = read_table(spark, folder, "taxa").schema
    return conform(read_table(spark, folder, "taxa_old"), target)


CONFORM_TO_SCHEMA_SQL = """
SELECT o.taxon_id, o.taxon_sort, o.is_ultrataxon, o.taxon_level, o.sp_id, o.taxon_name, o.taxon_scientific_name,
       o.family_name, o.family_scientific_name, o.t_order, CAST(NULL AS VARCHAR) AS avibase_id,
       CAST(NULL AS VARCHAR) AS bird_group, o.population, CAST(NULL AS SMALLINT) AS is_coastal,
       CAST(NULL AS SMALLINT) AS aust_rli_1990, CAST(NULL AS SMALLINT) AS aust_rli_2000, CAST(NULL AS SMALLINT) AS aust_rli_2010,
       o.aust_rli, CAST(NULL AS DECIMAL(3,1)) AS alist_change, CAST(NULL AS VARCHAR) AS alist_change_note,
       CAST(NULL AS VARCHAR) AS notes, CAST(NULL AS VARCHAR) AS reference, CAST(NULL AS SMALLINT) AS supplementary,
       CAST(NULL AS VARCHAR) AS change_class, CAST(NULL AS VARCHAR) AS change_class_avilist,
       CAST(NULL AS VARCHAR) AS change_class_notes
FROM taxa_old o
"""
