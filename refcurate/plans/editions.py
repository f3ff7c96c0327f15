"""Jobs that carry the list from one edition to the next, and what is curated around it along with it."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.operators.editions import adopted_values, paired_ids, resequence
from refcurate.operators.quality import duplicate_values
from refcurate.plans.common import commit_master, stored
from refcurate.session import checkpoint_root, read_table, scratch_dir
from refcurate.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)

#: Tables that refer to taxa, and the column that does.
SIDE_TABLES = {"covariates": "taxon_id_cov", "ranges": "taxon_id", "reviews": "taxon_id", "sensitivity": "taxon_id"}


def rekey_tables(tables: dict[str, DataFrame], old: DataFrame, new: DataFrame, store: SnapshotStore, label: str) -> DataFrame:
    """Give the side ``tables`` (by the names in ``SIDE_TABLES``) the taxon ids of the edition ``new``, all in one commit.

    Returns ``side_table, taxon_id, new_taxon_id, outcome, n_rows``. Only ids change, and only those that have a partner
    in the new edition.
    """
    checkpoint_root(old.sparkSession)
    pairs = paired_ids(old, new, ["taxon_scientific_name", "taxon_name"])
    counts = [
        df.filter(F.col(SIDE_TABLES[name]).isNotNull()).groupBy(F.col(SIDE_TABLES[name]).alias("taxon_id")).agg(F.count("*").alias("n_rows"))
        .select(F.lit(name).alias("side_table"), "taxon_id", "n_rows") for name, df in tables.items()
    ]
    known = old.select(F.col("taxon_id").alias("_old")).distinct()
    current = new.select(F.col("taxon_id").alias("_new")).distinct()
    rows = (
        reduce(DataFrame.union, counts).join(current, F.col("taxon_id") == F.col("_new"), "left")
        .join(pairs, F.col("taxon_id") == F.col("old_id"), "left").join(known, F.col("taxon_id") == F.col("_old"), "left")
    )
    outcome = F.when(F.col("_new").isNotNull(), "kept").when(F.col("new_id").isNotNull(), "moved").when(F.col("_old").isNotNull(), "lost").otherwise("unknown")
    report = stored(rows.select("side_table", "taxon_id", F.coalesce("_new", "new_id").alias("new_taxon_id"), outcome.alias("outcome"), "n_rows"), "rekeyed-ids")

    moved = {}
    for name, df in tables.items():
        key = SIDE_TABLES[name]
        joined = df.join(pairs, F.col(key) == F.col("old_id"), "left")
        moved[name] = joined.select(*[F.coalesce("new_id", key).alias(key) if c == key else F.col(c) for c in df.columns])
    store.commit_tables(moved, label)
    return report


def rekey_side_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The list goes from the edition ``taxa`` to ``taxa_old``; its side tables follow."""
    tables = {name: read_table(spark, folder, name) for name in SIDE_TABLES}
    store = SnapshotStore(spark, scratch_dir(spark, "side-tables"))
    report = rekey_tables(tables, read_table(spark, folder, "taxa"), read_table(spark, folder, "taxa_old"), store, "new-edition")
    review = scratch_dir(spark, "rekey-review")
    report.filter(F.col("outcome").isin("lost", "unknown")).write.parquet(review)
    log.info("ids without a taxon in the new edition are in %s", review)
    return report


REKEY_SIDE_TABLES_SQL = """
WITH a AS (SELECT * FROM taxa WHERE taxon_id NOT IN (SELECT taxon_id FROM taxa_old)),
b AS (SELECT * FROM taxa_old WHERE taxon_id NOT IN (SELECT taxon_id FROM taxa)),
s AS (SELECT x.id AS old_id, y.id AS new_id
      FROM (SELECT taxon_scientific_name AS k, min(taxon_id) AS id FROM a GROUP BY 1 HAVING count(*) = 1) x
      JOIN (SELECT taxon_scientific_name AS k, min(taxon_id) AS id FROM b GROUP BY 1 HAVING count(*) = 1) y ON x.k = y.k),
n AS (SELECT x.id AS old_id, y.id AS new_id
      FROM (SELECT taxon_name AS k, min(taxon_id) AS id FROM a WHERE taxon_id NOT IN (SELECT old_id FROM s) GROUP BY 1 HAVING count(*) = 1) x
      JOIN (SELECT taxon_name AS k, min(taxon_id) AS id FROM b WHERE taxon_id NOT IN (SELECT new_id FROM s) GROUP BY 1 HAVING count(*) = 1) y ON x.k = y.k),
p AS (SELECT * FROM s UNION ALL SELECT * FROM n),
i AS (SELECT 'covariates' AS side_table, taxon_id_cov AS taxon_id FROM covariates UNION ALL SELECT 'ranges', taxon_id FROM ranges
      UNION ALL SELECT 'reviews', taxon_id FROM reviews UNION ALL SELECT 'sensitivity', taxon_id FROM sensitivity),
c AS (SELECT side_table, taxon_id, count(*) AS n_rows FROM i WHERE taxon_id IS NOT NULL GROUP BY ALL)
SELECT side_table, taxon_id, CASE WHEN taxon_id IN (SELECT taxon_id FROM taxa_old) THEN taxon_id ELSE new_id END AS new_taxon_id,
       CASE WHEN taxon_id IN (SELECT taxon_id FROM taxa_old) THEN 'kept' WHEN new_id IS NOT NULL THEN 'moved'
            WHEN taxon_id IN (SELECT taxon_id FROM taxa) THEN 'lost' ELSE 'unknown' END AS outcome, n_rows
FROM c LEFT JOIN p ON p.old_id = c.taxon_id
"""

#: Fields that the authority list decides, ours to theirs.
ADOPTED = {
    "taxon_name": "taxon_name", "taxon_scientific_name": "taxon_scientific_name", "family_name": "family_name",
    "family_scientific_name": "family_scientific_name", "t_order": "t_order", "avibase_id": "avibaseid",
}


def adopt_authority_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Names and classification of the authority list for all taxa whose change is implementable, stored as a new version."""
    taxa = read_table(spark, folder, "taxa")
    implementable = F.coalesce(F.col("alist_change") == 1, F.lit(False))
    authority = read_table(spark, folder, "authority").filter(~F.coalesce(F.col("recognised") == "NR", F.lit(False)))
    changed = stored(adopted_values(taxa.filter(implementable), authority, ADOPTED), "adopted-values")
    after = commit_master(spark, folder, taxa.filter(~implementable).union(changed.select(taxa.columns)), "authority-changes")

    report = scratch_dir(spark, "authority-report")
    fields = F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"_old_{c}").alias("old_value"), F.col(c).alias("new_value"), F.col(f"_differ_{c}").alias("disputed")) for c in ADOPTED
    ]))
    cells = changed.select("taxon_id", fields.alias("_f")).select("taxon_id", "_f.*")
    cells.filter("disputed or not old_value <=> new_value").write.parquet(f"{report}/fields")
    duplicate_values(after, [("taxon_name", False), ("taxon_scientific_name", False)]).write.parquet(f"{report}/shared_names")
    log.info("changed and disputed fields, and names that several taxa hold, are in %s", report)
    return after.select("taxon_id", *ADOPTED)


def _adopted_sql() -> str:
    theirs = {ours: f"nullif(trim({name}, ' '), '')" for ours, name in ADOPTED.items()}
    agreed = ", ".join(f"CASE WHEN count(DISTINCT {v}) = 1 THEN min({v}) END AS {ours}" for ours, v in theirs.items())
    return f"""
WITH a AS (SELECT taxon_id, {agreed} FROM authority WHERE recognised IS DISTINCT FROM 'NR' GROUP BY taxon_id)
SELECT t.taxon_id, {", ".join(f"CASE WHEN alist_change = 1 THEN coalesce(a.{c}, t.{c}) ELSE t.{c} END AS {c}" for c in ADOPTED)}
FROM taxa t LEFT JOIN a ON a.taxon_id = t.taxon_id
"""


ADOPT_AUTHORITY_CHANGES_SQL = _adopted_sql()


def resequence_list(spark: SparkSession, folder: str) -> DataFrame:
    """The master list in the authority list's systematic order, stored as a new version."""
    taxa = read_table(spark, folder, "taxa")
    order = ["t_order", "family_scientific_name", "taxon_scientific_name", "taxon_id"]
    numbered = stored(resequence(taxa, read_table(spark, folder, "authority"), order), "new-sequence")
    lacking = scratch_dir(spark, "species-without-place")
    numbered.filter("not placed").select("taxon_id").write.parquet(lacking)
    log.info("taxa of species that the sequence lacks are in %s", lacking)
    moved = taxa.join(numbered.select("taxon_id", "new_sort"), "taxon_id").withColumn("taxon_sort", F.col("new_sort")).select(taxa.columns)
    commit_master(spark, folder, moved, "new-sequence")
    return numbered.select("taxon_id", "old_sort", "new_sort")


RESEQUENCE_LIST_SQL = """
WITH s AS (SELECT taxon_id, min(n) AS n FROM (SELECT taxon_id, row_number() OVER (ORDER BY t_order NULLS LAST, family_scientific_name NULLS LAST,
             taxon_scientific_name NULLS LAST, taxon_id) AS n FROM authority WHERE taxon_id IS NOT NULL) GROUP BY taxon_id),
l AS (SELECT taxon_id, taxon_sort, sp_id, row_number() OVER (ORDER BY taxon_sort NULLS LAST, taxon_id) AS r FROM taxa),
b AS (SELECT CASE WHEN sp_id IS NULL THEN 'r' || r ELSE 's' || sp_id END AS b, min(r) AS first, min(n) AS own FROM l LEFT JOIN s USING (taxon_id) GROUP BY 1),
f AS (SELECT b, first, coalesce(last_value(own IGNORE NULLS) OVER (ORDER BY first), 0) AS place FROM b)
SELECT taxon_id, taxon_sort AS old_sort, row_number() OVER (ORDER BY place, first, r) AS new_sort
FROM l JOIN f ON f.b = CASE WHEN sp_id IS NULL THEN 'r' || r ELSE 's' || sp_id END
"""
