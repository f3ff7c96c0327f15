"""Lookup joins: size-checked broadcasts and one-row-per-key sides."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refcurate.functions.values import first_by_order

log = logging.getLogger(__name__)

# Largest lookup side that is broadcast after its size has been checked.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast once a bounded count proves it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unmarked so that the planner shuffles it (and adaptive execution may still
    broadcast it when its runtime size turns out small).
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.info("lookup side has more than %d rows; joining without a broadcast hint", max_rows)
    return df


def one_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Keep one row per key: the first by ``order`` (ascending, NULL last).

    Implemented as a partial aggregate of a struct, so a hot key is combined
    map-side instead of landing whole in one task. Rows with a NULL key are
    dropped, since a NULL key never matches in a join.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = F.struct(*[F.col(c) for c in columns])
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    picked = (
        df.filter(cond)
        .groupBy(*keys)
        .agg(first_by_order(order_cols, payload).alias("_pick"))
    )
    return picked.select(*keys, *[F.col("_pick")[c].alias(c) for c in columns])


def lookup_values(
    lut: DataFrame, key: str, value: str, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """A two-column (key, value) lookup side, de-duplicated and size-checked for broadcast."""
    side = lut.select(key, value).filter(F.col(key).isNotNull()).dropDuplicates([key])
    return bounded_broadcast(side, max_rows)
