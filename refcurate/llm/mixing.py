"""Mixing sources to target weights with Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refcurate.llm.common import store
from refcurate.operators.lookup import bounded_broadcast
from refcurate.session import read_table

#: A word: a run without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], epochs: int) -> DataFrame:
    """Share all words among the sources by weight, none above ``epochs`` times its size.

    ``sizes`` has ``source, source_size``. Sources take the weights in turn, ordered by code point, NULL last.
    What a full source can't take is shared again among the others, which amounts to one level: each source
    gets ``least(limit, level * weight)``. Sorted by limit per weight, running sums give the level at which the sources up
    to each one are full; the highest that leaves its own source open is the right one.
    The windows hold one row per source.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    ranked = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("limit", epochs * F.col("source_size").cast("double"))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
    )
    everything = Window.partitionBy()
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - full) / open_weight)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
        .select("source", "source_size", "total", "limit", "target")
    )


def block_quotas(targets: DataFrame, blocks: int, shards: int) -> DataFrame:
    """Blocks that each shard takes from each source: ``shard, source, n_blocks``.

    Each source bids ``target / (2 s + 1)`` for its block number s; the ``blocks`` highest bids win. Blocks are
    dealt in that order, ``blocks / shards`` to each shard in turn, so every shard and the whole are apportioned alike.
    A source never wins more than its share of ``blocks + sources / 2``, rounded up, so no higher bids are made.
    """
    everything = Window.partitionBy()
    share = F.col("target") / F.sum("target").over(everything)
    bids = F.ceil(share * (blocks + F.count("*").over(everything) / 2)).cast("int")
    bid = F.col("target") / (2 * F.col("block") + 1)
    place = F.row_number().over(Window.orderBy(F.col("bid").desc(), F.col("source").asc_nulls_last())) - 1
    return (
        targets.withColumn("bids", bids)
        .filter("target > 0")
        .select("source", "target", F.explode(F.sequence(F.lit(0), F.col("bids"))).alias("block"))
        .select("source", bid.alias("bid"))
        .withColumn("place", place)
        .filter(F.col("place") < blocks)
        .groupBy(F.floor(F.col("place") * shards / blocks).cast("int").alias("shard"), "source")
        .agg(F.count("*").alias("n_blocks"))
    )


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), epochs: int = 3, blocks: int = 65536, shards: int = 64,
    buckets: int = 4096, seed: int = 7, text_column: str = "text",
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``row`` (the document with all its columns), ``size`` (words), ``source_size``, ``target`` (its source's)
    and ``taken`` (words, repeats counted). All words are cut into ``blocks`` equal blocks, apportioned to the sources.
    A source's documents stand in a seeded order that depends on ``doc_id`` alone; its blocks are read off that order,
    starting again at the end, so a document is taken whole, in part at the last block, several times or not at all.
    NULL texts have size 0 and take nothing; NULL is a source of its own; repeated rows count each.

    The order is summed up in ``buckets`` per source. Only the bucket where a source's last block ends is numbered
    document by document, so a source with a third of all rows isn't sorted in one task.
    """
    key = F.xxhash64("row.doc_id", F.lit(seed))
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.source").alias("source"), key.alias("key"), F.pmod(key, F.lit(buckets)).alias("bucket"),
        F.coalesce(F.regexp_count(f"row.{text_column}", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    cells = store(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-cells")
    targets = store(
        source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, epochs), "mix-targets"
    )
    won = block_quotas(targets, blocks, shards).groupBy(F.col("source").alias("to")).agg(F.sum("n_blocks").alias("n_blocks"))
    quota = F.least("limit", F.coalesce("n_blocks", F.lit(0)) * F.col("total") / blocks).cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(0)
    quotas = (
        targets.join(won, F.col("source").eqNullSafe(F.col("to")), "left")
        .select("source", "source_size", "target", whole.alias("rounds"), (quota - whole * F.col("source_size")).alias("rest"))
    )
    passed = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    ends = (
        cells.withColumn("passed", passed)
        .join(quotas.select(F.col("source").alias("to"), "rest"), F.col("source").eqNullSafe(F.col("to")))
        .filter((F.col("passed") <= F.col("rest")) & (F.col("rest") < F.col("passed") + F.col("words")))
        .select("to", F.col("bucket").alias("last_bucket"), (F.col("rest") - F.col("passed")).alias("last_words"))
    )
    plan = store(
        quotas.join(ends, F.col("source").eqNullSafe(F.col("to")), "left").drop("to").withColumnRenamed("source", "from"),
        "mix-plan",
    )
    rows = rows.join(bounded_broadcast(plan), F.col("source").eqNullSafe(F.col("from")))
    at_end = F.coalesce(F.col("bucket") == F.col("last_bucket"), F.lit(False))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    last = rows.filter(at_end).withColumn("extra", F.greatest(F.lit(0), F.least("size", F.col("last_words") - before)))
    others = rows.filter(~at_end).withColumn(
        "extra", F.when(F.col("bucket") < F.col("last_bucket"), F.col("size")).otherwise(0)
    )
    taken = (F.col("rounds") * F.col("size") + F.col("extra")).cast("long")
    return others.unionByName(last).select("row", "size", "source_size", "target", taken.alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document, sources weighing 5, 2, 1 in turn and repeated three times at most."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_documents(docs).select("row.doc_id", "size", "source_size", "target", "taken")
