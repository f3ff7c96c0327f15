"""The stored flags of the master list: a table in parts by species, of which an edit rewrites only what it touches.

List positions move with almost every edit, so the list itself is written whole. Flags depend on a row and its
species alone; kept as a table of their own, most of their parts outlive an edit as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.operators.flags import FLAG_COLUMNS, changed_rows, derive_row_flags, refresh_flags
from refcurate.session import read_table, scratch_dir
from refcurate.sources.snapshots import PART, Parts, SnapshotStore

TABLE = "row_flags"
#: A part has about this many rows, unless the table would have too few or too many parts.
ROWS_PER_PART, FEWEST_PARTS, MOST_PARTS = 100_000, 16, 4096


def part_of(n_parts: int, sp: str = "sp_id", key: str = "taxon_id") -> Column:
    """The part that a row belongs to: one for each species; rows without a species are spread by ``key``."""
    by = F.when(F.col(sp).isNotNull(), F.xxhash64(sp)).otherwise(F.xxhash64(key))
    return F.pmod(by, F.lit(n_parts)).cast("int")


def all_flags(taxa: DataFrame, n_parts: int | None = None) -> Parts:
    """The flags of the whole list, to be stored for the first time."""
    n_parts = n_parts or min(MOST_PARTS, max(FEWEST_PARTS, taxa.count() // ROWS_PER_PART))
    return Parts(derive_row_flags(taxa).select("taxon_id", *FLAG_COLUMNS, part_of(n_parts).alias(PART)), n_parts)


def flags_after_edit(store: SnapshotStore, before: DataFrame, after: DataFrame) -> Parts:
    """The parts of the stored flags that the edit from ``before`` to ``after`` touches, made anew.

    Stored flags are read of those parts alone, and only those parts need to be written.
    """
    version = store.current(TABLE)
    changed = changed_rows(before, after)
    places = F.array(
        F.when(F.col("in_after"), part_of(version.n_parts)), F.when(F.col("in_before"), part_of(version.n_parts, "old_sp_id"))
    )
    # One number for each part at most.
    touched = {row[0] for row in changed.select(F.explode(F.array_compact(places))).distinct().collect()}
    rows = after.filter(part_of(version.n_parts).isin(touched))
    flags = refresh_flags(changed, store.read(version, touched), rows)
    return Parts(flags.select("taxon_id", *FLAG_COLUMNS, part_of(version.n_parts).alias(PART)), version.n_parts, touched)


def refresh_stored_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Store the previous edition's flags, then carry them over the edit that led to the current one."""
    before, after = read_table(spark, folder, "taxa_old"), read_table(spark, folder, "taxa")
    store = SnapshotStore(spark, scratch_dir(spark, "row-flags"))
    store.commit_tables({TABLE: all_flags(before)}, "previous-edition")
    store.commit_tables({TABLE: flags_after_edit(store, before, after)}, "current-edition")
    return store.read_current(TABLE)
