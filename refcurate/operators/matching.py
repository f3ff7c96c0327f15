"""Matching the master list against outside lists, feeds and side tables.

Every join is an equi-join. Lookup sides are reduced to one row per key with
a partial aggregate before they are joined, so a join never multiplies rows
unless the operator's meaning asks for every pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refcurate.functions.text import clean_name, name_words, strip_spaces, strip_white
from refcurate.operators.lookup import one_per_key
from refcurate.operators.ordering import with_position

# Match stage labels, in the order they are tried.
STAGE_NAME = "taxon_name"
STAGE_SCIENTIFIC = "taxon_scientific_name"
STAGE_PARTIAL = "taxon_scientific_name_partial"

_LIST_ORDER = ["taxon_sort", "taxon_id"]


def _stage_side(taxa: DataFrame, key: Column, tag: str) -> DataFrame:
    keyed = taxa.select(key.alias("_k"), "taxon_sort", "taxon_id", "sp_id")
    side = one_per_key(keyed, ["_k"], _LIST_ORDER, ["taxon_id", "sp_id"])
    return side.select(
        F.col("_k").alias(f"_k{tag}"), F.col("taxon_id").alias(f"_id{tag}"), F.col("sp_id").alias(f"_sp{tag}")
    )


def genus_species_key(name: Column) -> Column:
    """The first two space-separated words of a name (a missing second word counts as empty)."""
    return F.when(name.isNotNull(), name_words(name, 2))


def cascade_match(feed: DataFrame, taxa: DataFrame, source: str = "taxon_scientific_name_original") -> DataFrame:
    """Match each feed row: common name, then cleaned scientific name, then genus and species words.

    The first stage that finds a taxon wins; among several taxa at one stage
    the lowest (taxon_sort, taxon_id) is taken. Adds ``cleaned_name``, the
    matched ``taxon_id`` and ``sp_id``, and ``matched_on`` (NULL when unmatched).
    Each stage is one left join to a side with one row per key.
    """
    feed_cols = feed.columns
    f = feed.withColumn("cleaned_name", clean_name(source))
    s1 = _stage_side(taxa, F.col("taxon_name"), "1")
    s2 = _stage_side(taxa, F.col("taxon_scientific_name"), "2")
    s3 = _stage_side(
        taxa.filter(F.col("taxon_level") == "sp"), genus_species_key(F.col("taxon_scientific_name")), "3"
    )
    joined = (
        f.join(s1, F.col("taxon_name") == F.col("_k1"), "left")
        .join(s2, F.col("cleaned_name") == F.col("_k2"), "left")
        .join(s3, genus_species_key(F.col("cleaned_name")) == F.col("_k3"), "left")
    )
    hit1, hit2, hit3 = (F.col(f"_k{i}").isNotNull() for i in (1, 2, 3))
    return joined.select(
        *feed_cols,
        "cleaned_name",
        F.when(hit1, F.col("_id1")).when(hit2, F.col("_id2")).when(hit3, F.col("_id3")).alias("taxon_id"),
        F.when(hit1, F.col("_sp1")).when(hit2, F.col("_sp2")).when(hit3, F.col("_sp3")).alias("sp_id"),
        F.when(hit1, F.lit(STAGE_NAME))
        .when(hit2, F.lit(STAGE_SCIENTIFIC))
        .when(hit3, F.lit(STAGE_PARTIAL))
        .alias("matched_on"),
    )


def nearest_names(wanted: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """For each text in ``wanted.wanted``, the texts of ``names.name`` at its least edit distance, if that is ``most`` or less.

    Both sides hold each text once, in the case that counts. Returns ``wanted, name, distance``. A name is cut into
    ``most + 1`` parts. Whatever ``most`` edits do to it, one part stays whole and moves by ``most`` places at most, so texts that near
    share a part of equal length there: an equi-join on parts finds every pair, and only these are measured.
    """
    cuts = most + 1
    size, part = F.length("name"), F.col("_i")
    start = F.floor(part * size / cuts).cast("int")
    length = (F.floor((part + 1) * size / cuts) - start).cast("int")
    parts = names.withColumn("_i", F.explode(F.array(*map(F.lit, range(cuts))))).select("name", size.alias("_size"), "_i", F.substr("name", start + 1, length).alias("_part"))

    sizes = F.explode(F.sequence(F.greatest(F.length("wanted") - most, F.lit(0)), F.length("wanted") + most)).alias("_size")
    asked = wanted.select("wanted", sizes).withColumn("_i", F.explode(F.array(*map(F.lit, range(cuts)))))
    start = F.floor(part * F.col("_size") / cuts).cast("int")
    length = (F.floor((part + 1) * F.col("_size") / cuts) - start).cast("int")
    asked = asked.withColumn("_at", F.explode(F.sequence(F.greatest(start - most, F.lit(0)), start + most)))
    asked = asked.select("wanted", "_size", "_i", F.substr("wanted", F.col("_at") + 1, length).alias("_part")).distinct()
    near = asked.join(parts, ["_size", "_i", "_part"]).select("wanted", "name").distinct()
    near = near.withColumn("distance", F.levenshtein("wanted", "name", most)).filter("distance >= 0")
    least = near.groupBy("wanted").agg(F.min("distance").alias("distance"))
    return near.join(least, ["wanted", "distance"]).select("wanted", "name", "distance")


def match_crosstab(matched: DataFrame, by: Sequence[str] = ("taxonomic_order", "family")) -> DataFrame:
    """Per group: matches per stage, unmatched rows and total (a partial aggregate)."""
    m = F.col("matched_on")
    return matched.groupBy(*by).agg(
        F.count_if(m == STAGE_NAME).alias("by_name"),
        F.count_if(m == STAGE_SCIENTIFIC).alias("by_scientific_name"),
        F.count_if(m == STAGE_PARTIAL).alias("by_partial"),
        F.count_if(m.isNull()).alias("unmatched"),
        F.count(F.lit(1)).alias("total"),
    )


def match_rollup(matched: DataFrame) -> DataFrame:
    """Rows per stage, then 'Unmatched' (only when there are any), then 'Total' (always, 0 when empty).

    One aggregate row is unpivoted into at most five rows; ``pos`` counts the
    rows present before each one, so no window is needed.
    """
    m = F.col("matched_on")
    stages = sorted([STAGE_NAME, STAGE_SCIENTIFIC, STAGE_PARTIAL])
    counts = matched.agg(
        *[F.count_if(m == s).alias(f"n{i}") for i, s in enumerate(stages)],
        F.count_if(m.isNull()).alias("nu"),
        F.count(F.lit(1)).alias("nt"),
    )
    entries = []
    present_before = F.lit(0)
    for i, s in enumerate(stages):
        n = F.col(f"n{i}")
        entries.append(F.struct(F.lit(s).alias("matched_on"), n.alias("num"), (present_before + 1).alias("pos"), (n > 0).alias("keep")))
        present_before = present_before + F.when(n > 0, 1).otherwise(0)
    nu = F.col("nu")
    entries.append(F.struct(F.lit("Unmatched").alias("matched_on"), nu.alias("num"), (present_before + 1).alias("pos"), (nu > 0).alias("keep")))
    present_before = present_before + F.when(nu > 0, 1).otherwise(0)
    entries.append(F.struct(F.lit("Total").alias("matched_on"), F.col("nt").alias("num"), (present_before + 1).alias("pos"), F.lit(True).alias("keep")))
    rows = counts.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    return rows.filter("keep").select("matched_on", "num", F.col("pos").cast("int").alias("pos"))


def key_multiplicity(df: DataFrame, key: str, min_count: int = 2) -> DataFrame:
    """Rows per key (NULL is one key), keys held by at least ``min_count`` rows, most frequent first."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)
    ranked = with_position(counts, [F.col("n").desc(), F.col(key).asc_nulls_last()])
    return ranked.withColumn("pos", F.col("pos").cast("int"))


def flag_by_fallback(
    taxa: DataFrame,
    feed: DataFrame,
    primary: tuple[str, str] = ("taxon_name", "taxon_common_name"),
    fallback: tuple[str, str] = ("taxon_scientific_name", "taxon_scientific_name"),
    flagged: Column | None = None,
    out: str = "non_breeding",
) -> DataFrame:
    """TRUE when a flagged feed row matches by the primary name, or, only when no feed row at all has
    that primary name, by the fallback name; NULL otherwise (never FALSE)."""
    flagged = flagged if flagged is not None else (F.col("non_breeding_only") == "1")
    ours_p, theirs_p = primary
    ours_f, theirs_f = fallback
    by_primary = (
        feed.filter(F.col(theirs_p).isNotNull())
        .groupBy(F.col(theirs_p).alias("_pk"))
        .agg(F.coalesce(F.bool_or(flagged), F.lit(False)).alias("_p_flag"))
    )
    by_fallback = (
        feed.filter(flagged & F.col(theirs_f).isNotNull()).select(F.col(theirs_f).alias("_fk")).distinct()
    )
    joined = taxa.join(by_primary, F.col(ours_p) == F.col("_pk"), "left").join(
        by_fallback, F.col(ours_f) == F.col("_fk"), "left"
    )
    value = F.when(F.col("_pk").isNotNull(), F.when(F.col("_p_flag"), F.lit(True))).when(
        F.col("_fk").isNotNull(), F.lit(True)
    )
    return joined.withColumn(out, value).drop("_pk", "_p_flag", "_fk")


def crosswalk(
    taxa: DataFrame,
    other: DataFrame,
    on: tuple[str, str],
    columns: dict[str, str],
    order: Sequence[str],
) -> DataFrame:
    """Put another list's columns beside each taxon, matched on ``on``; one match per taxon (first by ``order``)."""
    ours, theirs = on
    side = one_per_key(other, [theirs], list(order), list(columns))
    side = side.select(F.col(theirs).alias("_ck"), *[F.col(c).alias(a) for c, a in columns.items()])
    return taxa.join(side, F.col(ours) == F.col("_ck"), "left").drop("_ck")


def name_conflicts(
    taxa: DataFrame, other: DataFrame, key: str = "taxon_id", names: Sequence[str] = ("taxon_name", "taxon_scientific_name")
) -> DataFrame:
    """Pairs sharing a key whose names both exist and differ; distinct rows of the two name pairs."""
    o = other.select(F.col(key).alias("_ok"), *[F.col(n).alias(f"_o_{n}") for n in names])
    pairs = taxa.select(key, *names).join(o, F.col(key) == F.col("_ok"), "inner")
    conflict = None
    for n in names:
        c = F.col(n).isNotNull() & F.col(f"_o_{n}").isNotNull() & (F.col(n) != F.col(f"_o_{n}"))
        conflict = c if conflict is None else conflict | c
    return pairs.filter(conflict).drop("_ok").distinct()


def trim_text_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim outer U+0020 spaces from text columns (all string columns by default)."""
    cols = columns if columns is not None else [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: strip_spaces(c) for c in cols})


def unmatched(taxa: DataFrame, other: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Taxa matching the other list on none of the key pairs; one anti join per key, NULL never matches."""
    out = taxa
    for ours, theirs in keys:
        side = other.select(F.col(theirs).alias("_uk")).filter(F.col("_uk").isNotNull()).distinct()
        out = out.join(side, F.col(ours) == F.col("_uk"), "left_anti")
    return out


def normalize_key(df: DataFrame, key: str, out: str | None = None) -> DataFrame:
    """Strip the key of outer Unicode white space; drop rows where it is empty, 'nan', 'none' or 'null'."""
    out = out or key
    stripped = df.withColumn(out, strip_white(key))
    return stripped.filter(
        F.col(out).isNotNull() & (F.col(out) != "") & ~F.lower(F.col(out)).isin("nan", "none", "null")
    )


def compare_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every cleaned distinct key of either side once: ``_l`` and ``_r`` hold it where that side has it."""
    lk = normalize_key(left.select(key), key).select(F.col(key).alias("_l")).distinct()
    rk = normalize_key(right.select(key), key).select(F.col(key).alias("_r")).distinct()
    return lk.join(rk, F.col("_l") == F.col("_r"), "full_outer")


def key_diff(both: DataFrame, key: str) -> DataFrame:
    """Of compared keys, those found on exactly one side, labelled 'left_only' or 'right_only'."""
    return both.filter(F.col("_l").isNull() | F.col("_r").isNull()).select(
        F.when(F.col("_r").isNull(), F.lit("left_only")).otherwise(F.lit("right_only")).alias("side"),
        F.coalesce("_l", "_r").alias(key),
    )


def key_diff_counts(both: DataFrame) -> DataFrame:
    """Five counts over compared keys: left, right, both, left only, right only."""
    l, r = F.col("_l").isNotNull(), F.col("_r").isNotNull()
    return both.agg(
        F.count_if(l).alias("left"),
        F.count_if(r).alias("right"),
        F.count_if(l & r).alias("both"),
        F.count_if(l & ~r).alias("left_only"),
        F.count_if(r & ~l).alias("right_only"),
    )


def conflicting_repeats(df: DataFrame, key: str) -> DataFrame:
    """Cleaned keys repeated with differing rows (min and max of the whole row differ)."""
    cleaned = normalize_key(df, key, "_clean_key")
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return (
        cleaned.groupBy("_clean_key")
        .agg(F.count(F.lit(1)).alias("n"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .filter((F.col("n") > 1) & ~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(F.col("_clean_key").alias(key), "n")
    )


def purge(df: DataFrame, predicate: Column) -> DataFrame:
    """Delete rows where ``predicate`` is true; rows where it is NULL stay.

    See ``purge_value`` for the common one-column case, which reaches the scan as a pushed filter.
    """
    return df.filter(predicate.isNull() | ~predicate)


def purge_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Delete rows whose ``column`` equals ``value`` exactly; rows with NULL stay."""
    return df.filter(F.col(column).isNull() | (F.col(column) != value))

