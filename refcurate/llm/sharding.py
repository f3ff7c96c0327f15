"""Shards of near-equal size that keep equal texts together, by longest-processing-time scheduling."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refcurate.llm.common import store
from refcurate.session import read_table

#: Bytes that a document costs besides its text.
ROW_BYTES = 16


def longest_first(sizes: Iterable[tuple[int, tuple]], shards: int) -> dict[tuple, int]:
    """Give each item, largest first, to the shard with the least so far (lowest number on a tie)."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, item in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = 40, items_per_shard: int = 256
) -> DataFrame:
    """Assign every document to a shard of near-equal bytes; equal texts share a shard.

    Returns ``doc_id, size, text_crc32, shard, slot``: UTF-8 bytes plus ``ROW_BYTES``, the text's CRC-32,
    and a position without gaps in the shard. NULL counts as the empty text, repeated rows each get a slot,
    other columns are ignored, and an empty table gives an empty result.

    Groups above ``1 / (shards * items_per_shard)`` of all bytes are scheduled one by one; there can't be more
    than ``shards * items_per_shard`` of them. Smaller groups are first bundled by hash into as many bundles.
    So the schedule has a fixed bound at any input size, and no shard differs by more than about one item.
    """
    spark, items = docs.sparkSession, shards * items_per_shard
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = store(
        docs.select(
            F.col(id_column).alias("doc_id"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_group"),
        ),
        "shard-rows",
    )
    groups = store(rows.groupBy("text_group").agg(F.sum("size").alias("bytes")), "shard-groups")
    cut = (groups.agg(F.sum("bytes")).first()[0] or 0) / items
    bundle = F.pmod("text_group", F.lit(items))
    large = groups.filter(F.col("bytes") > cut).select(F.lit(True).alias("alone"), F.col("text_group").alias("item"), "bytes")
    small = groups.filter(F.col("bytes") <= cut).groupBy(bundle.alias("item")).agg(F.sum("bytes").alias("bytes"))
    sizes = large.unionByName(small.withColumn("alone", F.lit(False))).collect()  # at most 2 * items rows
    placed = longest_first(((r.bytes, (r.alone, r.item)) for r in sizes), shards)
    plan = spark.createDataFrame([(*k, s) for k, s in placed.items()], "alone boolean, item long, to int")
    alone = plan.filter("alone").select(F.col("item").alias("text_group"), F.col("to").alias("own_shard"))
    bundled = plan.filter("not alone").select(F.col("item").alias("bundle"), F.col("to").alias("bundle_shard"))
    rows = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(alone), "text_group", "left")
        .join(F.broadcast(bundled), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"))
    )
    return with_slots(rows)


def with_slots(rows: DataFrame, parts: int = 1024) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Each shard is dealt into ``parts`` by the hash of ``doc_id``; parts are numbered on their own and moved up
    by the rows of earlier parts, so that no task holds a whole shard.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "part").count()
        .select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    )  # at most shards * parts rows
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32")
    return (
        rows.join(F.broadcast(starts), ["shard", "part"])
        .withColumn("slot", F.col("start") + F.row_number().over(order) - 1)
        .select("doc_id", "size", "text_crc32", "shard", "slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes; ``law`` names the rule, no shard count has to be kept."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
