"""Value expressions: label decoding, exact rounding, flags and ordered picks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: Column | str, mapping: Mapping, default=None) -> Column:
    """Code to label by a chained ``CASE``; codes not in ``mapping`` give ``default`` (NULL)."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(code), F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def one_or_null(cond: Column) -> Column:
    """A smallint flag: 1 when ``cond`` is true, NULL otherwise (never 0)."""
    return F.when(cond, F.lit(1).cast("smallint"))


def half_up_percent(n: Column | str, d: Column | str, places: int) -> Column:
    """``100 * n / d`` rounded half-up to ``places`` decimals from the exact ratio; 0.0 when ``d`` is 0.

    Integer arithmetic avoids binary floating point ties: floor((2*10^k*100*n + d) / (2d)) / 10^k,
    where the floor division is done exactly as (a - a mod b) / b.
    """
    n, d = _col(n).cast("long"), _col(d).cast("long")
    scale = 10**places
    a = n * F.lit(2 * 100 * scale) + d
    b = d * F.lit(2)
    scaled = (a - F.pmod(a, b)) / b
    return F.when(d == 0, F.lit(0.0)).otherwise(scaled / F.lit(float(scale)))


def nulls_last(c: Column | str) -> Column:
    """Sort key that orders NULL after every value when compared ascending."""
    c = _col(c)
    return F.struct(c.isNull().alias("n"), c.alias("v"))


def first_by_order(order: Sequence[Column], payload: Column) -> Column:
    """Aggregate: the payload of the row that sorts first by ``order`` (ascending, NULL last).

    A ``min`` over a struct is a plain partial aggregate, so it needs no sort and
    no single task per group, whatever the group's size.
    """
    keys = [nulls_last(o).alias(f"k{i}") for i, o in enumerate(order)]
    return F.min(F.struct(*keys, payload.alias("p")))["p"]


def last_by_order(order: Sequence[Column], payload: Column) -> Column:
    """Aggregate: the payload of the row that sorts last by ``order`` (ascending, NULL last)."""
    keys = [nulls_last(o).alias(f"k{i}") for i, o in enumerate(order)]
    return F.max(F.struct(*keys, payload.alias("p")))["p"]
