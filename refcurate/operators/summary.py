"""Aggregate reports: counts per level and class, change totals, class shares, id ranges.

All are exact partial + final aggregations; lookups join the small aggregated
results, not the master table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refcurate import checklist
from refcurate.functions.values import half_up_percent
from refcurate.operators.lookup import bounded_broadcast, lookup_values
from refcurate.operators.ordering import with_position


def listed_ultrataxa(taxa: DataFrame, populations: Sequence[str] = checklist.LISTED_POPULATIONS) -> DataFrame:
    """Ultrataxa whose population is exactly one of the listed values."""
    return taxa.filter((F.col("is_ultrataxon") == 1) & F.col("population").isin(list(populations)))


def count_by_level(taxa: DataFrame, populations: Sequence[str] = checklist.LISTED_POPULATIONS) -> DataFrame:
    """Listed ultrataxa per taxon level."""
    return listed_ultrataxa(taxa, populations).groupBy("taxon_level").agg(F.count(F.lit(1)).alias("n"))


def status_by_level(taxa: DataFrame, lut: DataFrame, populations: Sequence[str] = checklist.LISTED_POPULATIONS) -> DataFrame:
    """Listed ultrataxa per taxon level and risk category; unassessed or unknown codes form the NULL group."""
    side = lookup_values(lut, "id", "category").withColumnRenamed("id", "_lut_id")
    rows = listed_ultrataxa(taxa, populations).join(side, F.col("aust_rli") == F.col("_lut_id"), "left")
    return rows.groupBy("taxon_level", "category").agg(F.count(F.lit(1)).alias("n"))


def change_totals(taxa: DataFrame, a: str = "change_class", b: str = "change_class_avilist") -> DataFrame:
    """All rows, rows with each class column set, with either and with both."""
    ca, cb = F.col(a).isNotNull(), F.col(b).isNotNull()
    return taxa.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(ca).alias(f"with_{a}"),
        F.count_if(cb).alias(f"with_{b}"),
        F.count_if(ca | cb).alias("with_either"),
        F.count_if(ca & cb).alias("with_both"),
    )


def _class_lookup(classes: DataFrame) -> DataFrame:
    return classes.filter(F.col("list_name") == checklist.CLASS_LIST).select("id", "description").dropDuplicates(["id"])


def class_frequency(taxa: DataFrame, classes: DataFrame, col: str = "change_class") -> DataFrame:
    """Rows per class value with the class description; codes the lookup lacks keep a NULL description."""
    counts = taxa.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    side = bounded_broadcast(_class_lookup(classes)).withColumnRenamed("id", "_cid")
    return counts.join(side, F.col(col) == F.col("_cid"), "left").select(col, "description", "n")


def frequency_by_level(taxa: DataFrame, col: str = "change_class", level: str = "taxon_level") -> DataFrame:
    """Rows per level and class label ('Missing' for NULL), numbered level, count descending, label."""
    counts = (
        taxa.withColumn("label", F.coalesce(F.col(col), F.lit("Missing")))
        .groupBy(level, "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = [F.col(level).asc_nulls_last(), F.col("n").desc(), F.col("label").asc()]
    return with_position(counts, order).withColumn("pos", F.col("pos").cast("int"))


def class_by_level(taxa: DataFrame, cols: Sequence[str] = ("change_class", "change_class_avilist"), level: str = "taxon_level") -> DataFrame:
    """Per level and class id: the count in each class column side by side, zero-filled.

    One shuffle of (level, column, id) triples. Rows with a NULL level are kept
    apart per column, as two separate per-column counts joined on level would.
    """
    triples = taxa.select(
        F.col(level),
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in cols])).alias("_t"),
    ).filter(F.col("_t.v").isNotNull())
    split_null = F.when(F.col(level).isNull(), F.col("_t.c"))
    counts = triples.groupBy(F.col(level), F.col("_t.v").alias("class_id"), split_null.alias("_null_side")).agg(
        *[F.count_if(F.col("_t.c") == c).alias(f"n_{c}") for c in cols]
    )
    return counts.drop("_null_side")


def class_share(taxa: DataFrame, classes: DataFrame, cols: Sequence[str] = ("change_class", "change_class_avilist")) -> DataFrame:
    """For each class column and lookup class: rows with that class and their percent of classified rows.

    Unknown codes get no row but count in the denominator. Percent is half-up
    to two decimals; a class with no rows gives 0 and 0.0.
    """
    pairs = taxa.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in cols])).alias("_t")
    ).filter(F.col("_t.v").isNotNull())
    counts = pairs.groupBy(F.col("_t.c").alias("column_name"), F.col("_t.v").alias("class_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.groupBy(F.col("column_name").alias("_tc")).agg(F.sum("n").alias("_total"))
    ids = bounded_broadcast(_class_lookup(classes).select(F.col("id").alias("class_id")))
    grid = ids.select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"), "class_id")
    joined = grid.join(counts, ["column_name", "class_id"], "left").join(
        totals, F.col("column_name") == F.col("_tc"), "left"
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("_total"), F.lit(0))
    return joined.select("column_name", "class_id", n.alias("n"), half_up_percent(n, total, 2).alias("pct"))


def resolve_classes(taxa: DataFrame, classes: DataFrame, cols: Sequence[str] = ("change_class", "change_class_avilist")) -> DataFrame:
    """Look up the description of each class column (NULL for a NULL or unknown code)."""
    side = bounded_broadcast(_class_lookup(classes))
    out = taxa
    for c in cols:
        suffix = "" if c == "change_class" else c[len("change_class"):]
        alias = f"description{suffix}"
        out = out.join(
            side.select(F.col("id").alias(f"_id_{c}"), F.col("description").alias(alias)),
            F.col(c) == F.col(f"_id_{c}"),
            "left",
        ).drop(f"_id_{c}")
    return out


#: Assessment periods and the status column of each.
PERIODS = {"1990": "aust_rli_1990", "2000": "aust_rli_2000", "2010": "aust_rli_2010", "current": "aust_rli"}
EXTINCT = 5


def red_list_index(taxa: DataFrame, lut: DataFrame, group: str = "bird_group") -> DataFrame:
    """``scope, group, period, n_taxa, red_list_index``: one minus the mean risk weight as a share of ``EXTINCT``.

    Counted are ultrataxa with a known status in every period that were not extinct in the first. All periods and both
    scopes come from one pass: the weights are summed side by side over grouping sets, and then turned into rows.
    """
    counted = taxa.filter((F.col("is_ultrataxon") == 1) & (F.col(PERIODS["1990"]) != EXTINCT))
    known = bounded_broadcast(lut.select(F.col("id").alias("_id")).distinct())
    for column in PERIODS.values():
        counted = counted.join(known, F.col(column) == F.col("_id"), "left_semi")
    sums = counted.groupingSets([[group], []], group).agg(
        F.grouping(group).alias("_all"), F.count("*").alias("n_taxa"), *[F.sum(column).alias(period) for period, column in PERIODS.items()]
    )
    rows = F.explode(F.array(*[F.struct(F.lit(period).alias("period"), F.col(f"`{period}`").alias("weight")) for period in PERIODS]))
    scope = F.when(F.col("_all") == 1, "all").otherwise(group)
    index = 1 - F.col("_p.weight") / (EXTINCT * F.col("n_taxa"))
    return sums.withColumn("_p", rows).select(scope.alias("scope"), group, "_p.period", "n_taxa", index.cast("double").alias("red_list_index"))


def next_id(df: DataFrame, col: str, ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """Per inclusive range: the highest value in it plus one, NULL when the range holds none (one pass)."""
    maxima = df.agg(
        *[F.max(F.when(F.col(col).between(lo, hi), F.col(col))).alias(f"m{i}") for i, (lo, hi) in enumerate(ranges)]
    )
    rows = maxima.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(lo).cast("long").alias("lo"), F.lit(hi).cast("long").alias("hi"), (F.col(f"m{i}") + 1).cast("long").alias("next_id"))
                    for i, (lo, hi) in enumerate(ranges)
                ]
            )
        ).alias("_r")
    )
    return rows.select("_r.*")


def propagate_lookup_change(df: DataFrame, fk: str, mapping: dict) -> DataFrame:
    """Renumber a foreign key after its lookup changed: mapped ids follow (None deletes: NULL), others stay."""
    expr = None
    for old, new in mapping.items():
        value = F.lit(new).cast(df.schema[fk].dataType)
        expr = (F.when if expr is None else expr.when)(F.col(fk) == F.lit(old), value)
    return df.withColumn(fk, expr.otherwise(F.col(fk)) if expr is not None else F.col(fk))
