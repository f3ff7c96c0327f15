"""Moving between editions of the list: new ids for side tables, adopted names, and a new sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refcurate.operators.ordering import list_order, running_max, with_position

#: Room for a place in the new sequence below a block's number in one integer.
_PLACES = 1 << 31


def paired_ids(old: DataFrame, new: DataFrame, names: Sequence[str], key: str = "taxon_id") -> DataFrame:
    """``old_id, new_id`` of taxa whose id differs between two editions, paired by the ``names`` columns in turn.

    Only ids that one edition alone has take part. A name pairs two of them if exactly one on each side that is not yet
    paired holds it.
    """
    def alone(these: DataFrame, others: DataFrame) -> DataFrame:
        return these.select(key, *names).join(others.select(key), key, "left_anti").checkpoint()

    def holding_alone(side: DataFrame, name: str, out: str) -> DataFrame:
        return side.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("_name")).agg(F.min(key).alias(out), F.count("*").alias("_n")).filter("_n = 1").drop("_n")

    left, right = alone(old, new), alone(new, old)
    pairs = None
    for name in names:
        found = holding_alone(left, name, "old_id").join(holding_alone(right, name, "new_id"), "_name").select("old_id", "new_id").checkpoint()
        left = left.join(found.select(F.col("old_id").alias(key)), key, "left_anti")
        right = right.join(found.select(F.col("new_id").alias(key)), key, "left_anti")
        pairs = found if pairs is None else pairs.union(found)
    return pairs


def adopted_values(taxa: DataFrame, other: DataFrame, fields: dict[str, str], key: str = "taxon_id") -> DataFrame:
    """``taxa`` with an outside list's value in each of ``fields`` (ours to theirs) on which its rows for a taxon agree.

    Adds, per field, ``_old_<field>`` and ``_differ_<field>``. Outside text is trimmed of spaces, and blank text is no value.
    """
    theirs = {ours: F.when(F.trim(F.col(name)) != "", F.trim(F.col(name))) for ours, name in fields.items()}
    agreed = other.groupBy(F.col(key).alias("_key")).agg(
        *[F.min(value).alias(f"_least_{ours}") for ours, value in theirs.items()], *[F.max(value).alias(f"_most_{ours}") for ours, value in theirs.items()]
    )
    joined = taxa.join(agreed, F.col(key) == F.col("_key"), "left")
    one = {ours: F.col(f"_least_{ours}") == F.col(f"_most_{ours}") for ours in fields}
    return joined.select(
        *[F.when(one[c], F.col(f"_least_{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c) for c in taxa.columns],
        *[F.col(c).alias(f"_old_{c}") for c in fields],
        *[F.coalesce(~one[c], F.lit(False)).alias(f"_differ_{c}") for c in fields],
    )


def resequence(taxa: DataFrame, sequence: DataFrame, order: Sequence[str], key: str = "taxon_id", block: str = "sp_id", sort: str = "taxon_sort") -> DataFrame:
    """``key, old_sort, new_sort, placed``: the list in the order of another one, with species kept together.

    ``sequence`` holds keys in the order of its columns ``order``. Rows with equal ``block`` form one, which takes the
    earliest place of any of its keys. A block that the sequence lacks (``placed`` is false) follows the one before it in the
    list, or stands at the front.
    """
    places = with_position(sequence.filter(F.col(key).isNotNull()).select(key, *[c for c in order if c != key]).distinct(), order, "_place", materialize=False)
    places = places.groupBy(F.col(key).alias("_key")).agg(F.min("_place").alias("_place"))
    listed = with_position(taxa.select(key, block, F.col(sort).alias("old_sort")), list_order("old_sort", key), "_listed")
    own = F.when(F.col(block).isNotNull(), F.struct(F.col(block).cast("long").alias("b"), F.lit(0).cast("long").alias("r"))).otherwise(
        F.struct(F.lit(0).cast("long").alias("b"), F.col("_listed").alias("r"))
    )
    listed = listed.withColumn("_block", own)
    blocks = listed.join(places, F.col(key) == F.col("_key"), "left").groupBy("_block").agg(F.min("_listed").alias("_leader"), F.min("_place").alias("_own_place"))
    # The latest block with a place so far is the one with the largest first row, so a running maximum finds it.
    marked = blocks.withColumn("_mark", F.when(F.col("_own_place").isNotNull(), F.col("_leader") * _PLACES + F.col("_own_place")))
    blocks = running_max(marked, ["_leader"], "_mark", "_latest").select(
        "_block", "_leader", F.coalesce(F.col("_latest") % _PLACES, F.lit(0)).alias("_place"), F.col("_own_place").isNotNull().alias("placed")
    )
    return with_position(listed.join(blocks, "_block"), ["_place", "_leader", "_listed"], "new_sort").select(key, "old_sort", "new_sort", "placed")
