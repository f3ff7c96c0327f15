"""Tables in parts: an edit rewrites the parts that it touches and leaves the files of the others in place."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from refcurate.sources.snapshots import PART, Parts, SnapshotError, SnapshotStore


def edited(taxa, kind):
    """A made-up edit of one species (or of rows without one)."""
    some = F.col("sp_id") == taxa.filter("taxon_level = 'ssp'").agg(F.min("sp_id")).first()[0]
    if kind == "population":
        return taxa.withColumn("population", F.when(some, F.lit("Extinct")).otherwise(F.col("population")))
    if kind == "other species":
        return taxa.withColumn("sp_id", F.when(some & (F.col("taxon_level") == "ssp"), F.lit(999_999)).otherwise(F.col("sp_id")).cast(taxa.schema["sp_id"].dataType))
    if kind == "no species":
        return taxa.withColumn("sp_id", F.when(~some, F.col("sp_id")))
    if kind == "removed":
        return taxa.filter(~some | F.col("sp_id").isNull())
    return taxa


def test_parts_that_end_up_empty(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    rows = spark.range(10).withColumn(PART, (F.col("id") % 2).cast("int"))
    store.commit_tables({"t": Parts(rows, 2)}, "all")
    store.commit_tables({"t": Parts(rows.filter("id < 0"), 2, {1})}, "even")
    assert sorted(r.id for r in store.read_current("t").collect()) == [0, 2, 4, 6, 8]
    store.commit_tables({"t": Parts(rows.filter("id < 0"), 2, {0})}, "none")
    assert store.read_current("t").columns == ["id"] and store.read_current("t").count() == 0
    store.restore("even", "even-again", "t")
    assert store.read_current("t").count() == 5
    for wrong in (Parts(rows, 2, {0}), Parts(rows, 3, {0, 1}), Parts(rows.withColumn("more", F.lit(1)), 2, {0, 1})):
        with pytest.raises(SnapshotError):
            store.commit_tables({"t": wrong}, "refused")
    assert store.current("t").label == "even-again"
