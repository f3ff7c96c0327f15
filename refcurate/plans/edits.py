"""Edit jobs on the master list: normalise and validate requests, allocate ids, insert, delete, add.

Batches are all-or-nothing: a batch with any error changes nothing. A
committed edit is written as a new snapshot version of the list; the previous
version stays readable.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.operators import edits
from refcurate.operators.flags import derive_row_flags
from refcurate.session import checkpoint_root, read_table, scratch_dir
from refcurate.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)


def normalize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Add requests turned into typed rows, with the fields that failed to parse."""
    return edits.normalized_adds(read_table(spark, folder, "requests"))


def allocate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Species and ultrataxon ids for add requests lacking them, each batch alone."""
    normalized = edits.normalized_adds(read_table(spark, folder, "requests"))
    out = edits.allocate_ids(normalized, read_table(spark, folder, "taxa"))
    return out.select("batch_id", "seq", "sp_id", "taxon_id", "error")


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every error of every add request; a batch with any error is invalid as a whole."""
    normalized = edits.normalized_adds(read_table(spark, folder, "requests"))
    return edits.validate_requests(normalized, read_table(spark, folder, "taxa"))


def insert_after(spark: SparkSession, folder: str) -> DataFrame:
    """All add requests with integer targets applied one after another to the list."""
    taxa = read_table(spark, folder, "taxa").select("taxon_id", "taxon_sort")
    adds = edits.integer_target_adds(read_table(spark, folder, "requests")).select("batch_id", "seq", "target", "taxon_id")
    moved, new_rows = edits.insert_after(taxa, adds)
    old = moved.select(
        "taxon_id", F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("int").alias("seq"), "taxon_sort"
    )
    return old.unionByName(new_rows.select("taxon_id", "batch_id", "seq", "taxon_sort"))


def delete_taxa(spark: SparkSession, folder: str) -> DataFrame:
    """Delete batches of taxa all-or-nothing, close the gaps, refresh flags and write a new snapshot."""
    taxa = read_table(spark, folder, "taxa")
    checked = edits.delete_batches(taxa, edits.delete_requests(read_table(spark, folder, "requests")))
    checkpoint_root(spark)
    checked = checked.checkpoint()
    report = f"{scratch_dir(spark, 'delete-report')}/requests"
    checked.write.parquet(report)
    batches = checked.groupBy("committed").agg(F.count_distinct("batch_id").alias("n")).collect()
    log.info("delete batches %s; every request with its decision and reason is in %s", {r.committed: r.n for r in batches}, report)
    after = edits.delete_and_close(taxa, checked)
    # The input list stores no flags, so they are derived for the whole new list (one join);
    # a list that keeps them as a table in parts (plans.row_flags) rewrites only the affected ones.
    new_list = derive_row_flags(after)
    store = SnapshotStore(spark, scratch_dir(spark, "master-list"))
    store.adopt(f"{folder}/taxa.parquet", "before-deletes")
    commit = store.commit(new_list, "deletes")
    return spark.read.parquet(commit.path).select("taxon_id", "taxon_sort")


def add_taxa(spark: SparkSession, folder: str, dry_run: bool = False) -> DataFrame:
    """Apply add batches all-or-nothing: normalise, validate, allocate ids, insert after targets with
    renumbering, refresh flags, then commit a new snapshot (or stop at a dry run).

    Each batch is validated against the list before the run; the valid batches
    get their ids together and are applied in batch order. A batch that uses an id
    of an earlier valid batch is rejected (``id_in_other_batch``), and so is one that finds the range of free ids used up
    by earlier ones (``range_full``). Returns one row per request with its
    assigned ids, final position (NULL when not applied) and status.
    """
    taxa = read_table(spark, folder, "taxa")
    normalized = edits.normalized_adds(read_table(spark, folder, "requests"))
    checked = edits.validate_requests(normalized, taxa)
    checkpoint_root(spark)
    checked = checked.checkpoint()
    valid = normalized.join(checked.filter("batch_valid").select("batch_id", "seq"), ["batch_id", "seq"], "left_semi")
    allocated = edits.allocate_ids(valid, taxa, across_batches=True)
    rejected = edits.batches_sharing_ids(allocated, taxa).withColumn("reason", F.lit("id_in_other_batch"))
    rejected = rejected.union(edits.batches_without_ids(allocated)).groupBy("batch_id").agg(F.sort_array(F.collect_set("reason")).alias("_reasons")).checkpoint()
    ok = allocated.join(rejected, "batch_id", "left_anti").drop("errors", "error")
    adds = ok.withColumnRenamed("taxon_sort_target", "target")
    moved, placed = edits.insert_after(taxa, adds.select("batch_id", "seq", "target", "taxon_id"))
    new_rows = adds.join(placed.select("batch_id", "seq", "taxon_sort"), ["batch_id", "seq"]).select(
        *[F.col(c) for c in ("taxon_id", "taxon_sort", "is_ultrataxon", "taxon_level", "sp_id", "taxon_name",
                             "taxon_scientific_name", "family_name", "family_scientific_name", "t_order",
                             "avibase_id", "bird_group", "population", "aust_rli_1990", "aust_rli_2000",
                             "aust_rli_2010", "aust_rli", "reference", "supplementary")]
    )
    master = moved.select("taxon_id", F.col("taxon_sort").alias("_new_sort"))
    shifted = taxa.join(master, "taxon_id").withColumn("taxon_sort", F.col("_new_sort")).drop("_new_sort")
    # Requests store 0 for a parent species; the list stores NULL.
    added = new_rows.withColumn("is_ultrataxon", F.when(F.col("is_ultrataxon") == 1, F.lit(1)))
    after = shifted.unionByName(
        added.select(*[F.col(f.name).cast(f.dataType) if f.name in added.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in taxa.schema.fields])
    )
    new_list = derive_row_flags(after)
    report = (
        checked.join(rejected, "batch_id", "left")
        .withColumn("errors", F.coalesce("_reasons", "errors"))
        .withColumn("batch_valid", F.col("batch_valid") & F.col("_reasons").isNull())
        .join(allocated.select("batch_id", "seq", "sp_id", "taxon_id"), ["batch_id", "seq"], "left")
        .join(placed.select("batch_id", "seq", "taxon_sort"), ["batch_id", "seq"], "left")
        .withColumn("committed", F.col("batch_valid") & F.lit(not dry_run))
    )
    if not dry_run:
        store = SnapshotStore(spark, scratch_dir(spark, "master-list"))
        store.adopt(f"{folder}/taxa.parquet", "before-additions")
        store.commit(new_list, "additions")
    return report.select("batch_id", "seq", "taxon_id", "sp_id", "taxon_sort", "errors", "valid", "batch_valid", "committed")


# Outer Unicode white space, as an RE2 class, for the SQL statements below.
_WHITE = "[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]"


def _strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WHITE}+|{_WHITE}+$', '', 'g')"


def _normalize_sql() -> str:
    from refcurate import checklist

    source = {c: c for c in checklist.REQUEST_COLUMNS}
    source["t_order"] = '"order"'
    cols, errs = [], []
    for c in checklist.REQUEST_COLUMNS:
        v = f"nullif({_strip_sql(source[c])}, '')"
        if c in checklist.REQUEST_INT_FIELDS:
            cols.append(f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END AS {c}")
            errs.append(
                f"CASE WHEN {v} IS NOT NULL AND NOT coalesce(regexp_full_match({v}, '[+-]?[0-9]+') "
                f"AND TRY_CAST({v} AS BIGINT) IS NOT NULL, FALSE) THEN '{c}' END"
            )
        else:
            cols.append(f"{v} AS {c}")
    return (
        f"SELECT batch_id, seq, {', '.join(cols)}, list_filter([{', '.join(errs)}], lambda x: x IS NOT NULL) AS errors "
        "FROM requests WHERE action = 'add'"
    )


NORMALIZE_REQUESTS_SQL = _normalize_sql()

DELETE_TAXA_SQL = f"""
WITH d AS (SELECT batch_id, {_strip_sql('taxon_id')} AS id FROM requests WHERE action = 'delete'),
chk AS (SELECT d.batch_id, d.id, t.taxon_id AS tid, t.taxon_sort FROM d LEFT JOIN taxa t ON t.taxon_id = d.id),
ok AS (SELECT batch_id FROM chk GROUP BY batch_id HAVING bool_and(tid IS NOT NULL AND taxon_sort IS NOT NULL)),
gone AS (SELECT DISTINCT id, taxon_sort FROM chk WHERE batch_id IN (SELECT batch_id FROM ok)),
v AS (SELECT DISTINCT taxon_sort FROM gone)
SELECT t.taxon_id, t.taxon_sort - (SELECT count(*) FROM v WHERE v.taxon_sort < t.taxon_sort) AS taxon_sort
FROM taxa t WHERE t.taxon_id NOT IN (SELECT id FROM gone)
"""
