"""Corpus preparation in five stages: quality rules, near duplicates, benchmark passages, source mix and shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.llm.common import store
from refcurate.llm.decontamination import find_contamination
from refcurate.llm.mixing import mix_documents
from refcurate.llm.near_duplicates import near_duplicate_classes
from refcurate.llm.quality_rules import judge_documents
from refcurate.llm.sharding import shard_documents
from refcurate.operators.lookup import bounded_broadcast
from refcurate.session import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id was not rejected; the verdicts are stored once."""
    return docs.join(bounded_broadcast(store(rejected.select("doc_id").distinct(), "rejected")), "doc_id", "left_anti").select(docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return without(docs, judge_documents(docs).filter("not kept"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the least id."""
    return without(docs, near_duplicate_classes(docs).filter("doc_id != class_id"))


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return without(docs, find_contamination(docs, read_table(spark, folder, "benchmark")).filter("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source mix takes them, to the nearest whole number."""
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mix_documents(docs).select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard of every document and its place there."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_distinct),
    ("benchmark passages", keep_clean),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the ``documents`` table of ``folder`` through all stages; each works on what the one before stored."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
