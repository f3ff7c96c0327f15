"""List order: positions, dense row ids and ordered samples without a single-partition window.

A ``row_number()`` over a window with no partition moves every row into one
task. Here rows are range-partitioned and sorted by Spark, each partition is
numbered locally, and a tiny table of per-partition counts (one row per
partition) gives every partition its offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refcurate.operators.lookup import bounded_broadcast
from refcurate.session import checkpoint_root


def _order_cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def list_order(sort: str = "taxon_sort", key: str = "taxon_id") -> list[Column]:
    """The master list's order: position ascending with NULL last, ties by key in binary order."""
    return [F.col(sort).asc_nulls_last(), F.col(key).asc_nulls_last()]


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "pos",
    start: int = 1,
    partition_by: Sequence[str] | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add ``name`` = ``start`` + the row's rank in ``order_by`` (a dense 1..n numbering).

    ``order_by`` should be a total order; rows that tie take consecutive numbers
    in an arbitrary order. With ``partition_by`` the numbering restarts per
    group, which is the global numbering over (groups, order) minus each group's
    first number, so a large group still spreads over many tasks.

    The rows are range-partitioned into a fixed number of partitions
    (``spark.sql.shuffle.partitions``), which adaptive execution never merges,
    so the counting pass and the numbering pass see the same partitions: they
    share one exchange, and a recomputed partition (after a lost executor) is
    sampled, split and sorted the same way again. With ``materialize`` (the
    default, for results used more than once) the numbered rows are
    checkpointed first; a result read once can skip that write.
    """
    groups = list(partition_by or [])
    order = [F.col(g).asc_nulls_last() for g in groups] + _order_cols(order_by)
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    if materialize:
        # Written once to the checkpoint folder: later passes and callers reuse the numbered rows
        # instead of sorting the input again.
        checkpoint_root(spark)
        tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    # One row per partition: a single-task window over this is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        "_global", F.col("_row") - F.col("_first") + F.col("_offset")
    )
    if groups:
        firsts = numbered.groupBy(*groups).agg(F.min("_global").alias("_group_first"))
        if materialize:
            firsts = bounded_broadcast(firsts)  # few groups, as usual, need no shuffle of all rows by group
        numbered = numbered.join(firsts, [numbered[g].eqNullSafe(firsts[g]) for g in groups]).drop(
            *[firsts[g] for g in groups]
        )
        rank = F.col("_global") - F.col("_group_first")
    else:
        rank = F.col("_global")
    out = numbered.withColumn(name, (rank + F.lit(start)).cast("long"))
    return out.select(*[F.col(f"`{c}`") for c in df.columns], name)


def _local_cumsum(value: str, out: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = 0
        for batch in batches:
            values = pc.fill_null(batch.column(value), 0).cast(pa.int64())
            sums = pc.add(pc.cumulative_sum(values), carry) if len(values) else values
            if len(values):
                carry = sums[-1].as_py()
            yield batch.append_column(out, sums)

    return run


def running_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value: str,
    out: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``out`` = the sum of ``value`` (a non-negative integer) over all rows up to and including
    this one in ``order_by`` order, restarting per ``partition_by`` group.

    Rows are range-partitioned and sorted by Spark; one vectorised Arrow pass
    per partition adds the local cumulative sum, and one small table of
    partition totals (one row per partition) supplies the offsets. Ties take
    an arbitrary but fixed order, so ``order_by`` should be total.
    """
    groups = list(partition_by or [])
    order = [F.col(g).asc_nulls_last() for g in groups] + _order_cols(order_by)
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sorted_rows = (
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    )
    schema = T.StructType(sorted_rows.schema.fields + [T.StructField("_local", T.LongType())])
    checkpoint_root(spark)
    local = sorted_rows.mapInArrow(_local_cumsum(value, "_local"), schema).checkpoint(eager=True)
    totals = local.groupBy("_part").agg(F.max("_local").alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    summed = local.join(F.broadcast(offsets), "_part").withColumn("_global", F.col("_local") + F.col("_offset"))
    if groups:
        # The running sum just before a group's first row is its smallest (global - value).
        starts = summed.groupBy(*groups).agg(F.min(F.col("_global") - F.coalesce(F.col(value), F.lit(0))).alias("_start"))
        starts = bounded_broadcast(starts)
        summed = summed.join(starts, [summed[g].eqNullSafe(starts[g]) for g in groups]).drop(*[starts[g] for g in groups])
        result = F.col("_global") - F.col("_start")
    else:
        result = F.col("_global")
    return summed.withColumn(out, result.cast("long")).select(*[F.col(f"`{c}`") for c in df.columns], out)


def dense_ids(df: DataFrame, order_by: Sequence[str], name: str = "row_id", chunk: int = 100_000) -> DataFrame:
    """Number every row 1..n in ``order_by`` order (ascending, NULL last), where the order runs over all
    columns, so rows that tie are exact copies and take consecutive ids.

    Copies are counted first (a partial aggregate, so a heavily copied row is
    combined map-side), the distinct rows are numbered by a running sum of
    their counts, and each distinct row's id range is cut into chunks of at
    most ``chunk`` ids that are spread over tasks before being expanded back
    into rows. No task ever holds all copies of a row.
    """
    cols = list(df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    summed = running_sum(counted, [F.col(c).asc_nulls_last() for c in order_by], "_n", "_end")
    pieces = summed.withColumn("_start", F.col("_end") - F.col("_n") + 1).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk).cast("long")))
    )
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = pieces.repartition(n, "_start", "_piece")
    lo = F.col("_start") + F.col("_piece") * chunk
    hi = F.least(lo + chunk - 1, F.col("_end"))
    return spread.select(F.explode(F.sequence(lo, hi)).alias(name), *[F.col(f"`{c}`") for c in cols])


_NO_VALUE = np.iinfo(np.int64).min


def _group_starts(batch: pa.RecordBatch, groups: Sequence[str]) -> np.ndarray:
    """True where a row's group differs from the row before it (NULL equals NULL)."""
    n = batch.num_rows
    new = np.zeros(n, dtype=bool)
    new[0] = True
    for g in groups:
        col = batch.column(g)
        if n > 1:
            a, b = col.slice(1), col.slice(0, n - 1)
            same = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))
            new[1:] |= ~same.to_numpy(zero_copy_only=False)
    return new


def _local_group_max(value: str, out: str, groups: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_key, carry = None, _NO_VALUE
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                yield batch.append_column(out, pa.nulls(0, pa.int64()))
                continue
            new = _group_starts(batch, groups)
            vals = pc.fill_null(batch.column(value).cast(pa.int64()), _NO_VALUE).to_numpy(zero_copy_only=False)
            seg = np.cumsum(new)
            local = pd.Series(vals).groupby(seg).cummax().to_numpy()
            first_key = tuple(batch.column(g)[0].as_py() for g in groups)
            if carry_key == first_key:
                first = seg == 1
                local[first] = np.maximum(local[first], carry)
            carry_key = tuple(batch.column(g)[n - 1].as_py() for g in groups)
            carry = local[-1]
            mask = local == _NO_VALUE
            yield batch.append_column(out, pa.array(local, type=pa.int64(), mask=mask))

    return run


def running_max(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value: str,
    out: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``out`` = the largest ``value`` (an integer; NULLs skipped) over all rows up to and including
    this one in ``order_by`` order within its ``partition_by`` group; NULL before the first value.

    A large group spans many range partitions: each partition keeps a running
    maximum per group in one vectorised pass, and a small table of per
    (partition, group) maxima carries each group's earlier maximum forward.
    """
    groups = list(partition_by or [])
    order = [F.col(g).asc_nulls_last() for g in groups] + _order_cols(order_by)
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sorted_rows = (
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    )
    schema = T.StructType(sorted_rows.schema.fields + [T.StructField("_local", T.LongType())])
    checkpoint_root(spark)
    local = sorted_rows.mapInArrow(_local_group_max(value, "_local", groups), schema).checkpoint(eager=True)
    per_part = local.groupBy("_part", *groups).agg(F.max(value).cast("long").alias("_pmax"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carries = per_part.select(
        F.col("_part").alias("_cpart"), *[F.col(g).alias(f"_c_{g}") for g in groups], F.max("_pmax").over(earlier).alias("_carry")
    )
    cond = [F.col("_part") == F.col("_cpart")] + [F.col(g).eqNullSafe(F.col(f"_c_{g}")) for g in groups]
    joined = local.join(carries, cond, "left")
    result = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(out, result).select(*[F.col(f"`{c}`") for c in df.columns], out)


def _local_count_and_max(count: str, value: str, c_out: str, x_out: str, groups: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_key, carry_c, carry_x = None, 0, _NO_VALUE
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                yield batch.append_column(c_out, pa.nulls(0, pa.int64())).append_column(x_out, pa.nulls(0, pa.int64()))
                continue
            new = _group_starts(batch, groups)
            seg = np.cumsum(new)
            counts = pc.fill_null(batch.column(count).cast(pa.int64()), 0).to_numpy(zero_copy_only=False)
            first_key = tuple(batch.column(g)[0].as_py() for g in groups)
            same_group = carry_key == first_key
            local_c = pd.Series(counts).groupby(seg).cumsum().to_numpy()
            if same_group:
                local_c[seg == 1] += carry_c
            raw = batch.column(value).cast(pa.int64())
            present = pc.is_valid(raw).to_numpy(zero_copy_only=False)
            vals = np.where(present, pc.fill_null(raw, 0).to_numpy(zero_copy_only=False) - local_c, _NO_VALUE)
            local_x = pd.Series(vals).groupby(seg).cummax().to_numpy()
            if same_group:
                first = seg == 1
                local_x[first] = np.maximum(local_x[first], carry_x)
            carry_key = tuple(batch.column(g)[n - 1].as_py() for g in groups)
            carry_c, carry_x = local_c[-1], local_x[-1]
            out = batch.append_column(c_out, pa.array(local_c, type=pa.int64()))
            yield out.append_column(x_out, pa.array(local_x, type=pa.int64(), mask=local_x == _NO_VALUE))

    return run


def running_count_and_max(
    df: DataFrame,
    order_by: Sequence[Column | str],
    count: str,
    value: str,
    c_out: str,
    x_out: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add two running aggregates in one sorted pass, within each ``partition_by`` group in
    ``order_by`` order: ``c_out`` = the sum of ``count`` (a non-negative integer, NULL as 0) up to
    and including this row, and ``x_out`` = the largest ``value - c_out`` over rows so far whose
    ``value`` is not NULL (NULL before the first such row).

    This is what a counter that is bumped by some rows and raised by others
    needs: its value after row i is ``c_i + max(start, x_i)``. Within one range
    partition a group's count offset is a constant, so each partition works
    locally and a small table of per (partition, group) totals and maxima
    carries both aggregates across partitions.
    """
    groups = list(partition_by or [])
    order = [F.col(g).asc_nulls_last() for g in groups] + _order_cols(order_by)
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sorted_rows = (
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    )
    schema = T.StructType(
        sorted_rows.schema.fields + [T.StructField("_lc", T.LongType()), T.StructField("_lx", T.LongType())]
    )
    checkpoint_root(spark)
    local = sorted_rows.mapInArrow(_local_count_and_max(count, value, "_lc", "_lx", groups), schema).checkpoint(
        eager=True
    )
    per_part = local.groupBy("_part", *groups).agg(
        F.max("_lc").alias("_tot"), F.max(F.when(F.col(value).isNotNull(), F.col("_lx"))).alias("_px")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    with_offset = per_part.withColumn("_off", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)))
    carries = with_offset.select(
        F.col("_part").alias("_cpart"),
        *[F.col(g).alias(f"_c_{g}") for g in groups],
        "_off",
        F.max(F.col("_px") - F.col("_off")).over(earlier).alias("_carry"),
    )
    cond = [F.col("_part") == F.col("_cpart")] + [F.col(g).eqNullSafe(F.col(f"_c_{g}")) for g in groups]
    joined = local.join(carries, cond, "left")
    c = F.col("_lc") + F.coalesce(F.col("_off"), F.lit(0))
    x = F.greatest(F.col("_lx") - F.coalesce(F.col("_off"), F.lit(0)), F.col("_carry"))
    return joined.select(
        *[F.col(f"`{col}`") for col in df.columns], c.cast("long").alias(c_out), x.cast("long").alias(x_out)
    )


def positions_from(df: DataFrame, source: DataFrame, key: str = "taxon_id", sort: str = "taxon_sort") -> DataFrame:
    """Add the list position ``sort`` that each row's key has in ``source``; NULL where it has none.

    ``source`` holds each key once. Only its keys and positions are joined.
    """
    places = source.select(F.col(key).alias("_placed_key"), sort)
    return df.join(places, F.col(key) == F.col("_placed_key"), "left").drop("_placed_key")


def sample_keys(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The first ``n`` keys in binary order (all of them when ``n`` is 0): a top-k report."""
    ordered = df.select(key).orderBy(F.col(key).asc_nulls_last())
    return ordered if n == 0 else ordered.limit(n)
