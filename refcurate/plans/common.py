"""Shared steps of the jobs: stored intermediate tables, and new versions of the master list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refcurate.session import scratch_dir
from refcurate.sources.snapshots import SnapshotStore


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the checkpoint folder and return the written table, for results that are read several times."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def commit_master(spark: SparkSession, folder: str, new_master: DataFrame, label: str) -> DataFrame:
    """Write ``new_master`` as the next version of the list in ``folder`` and return it as written.

    The input table is registered as the previous version (it is never
    modified), so the store's log shows where the new version came from.
    """
    store = SnapshotStore(spark, scratch_dir(spark, "master-list"))
    store.adopt(f"{folder}/taxa.parquet", "input")
    commit = store.commit(new_master, label)
    return spark.read.parquet(commit.path)
