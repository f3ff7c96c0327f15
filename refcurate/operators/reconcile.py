"""Reconciling editions and sources: drift flags, row differences, changelogs, code comparisons.

Vanished-value sets are built once per key field and shared by the flags that
use them; marker joins are against de-duplicated value sets, so a flag never
multiplies the rows it marks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refcurate.functions.text import is_numeric_code
from refcurate.functions.values import one_or_null
from refcurate.operators.lookup import bounded_broadcast

# Identity fields compared between editions, by short name.
IDENTITY_FIELDS = {"id": "taxon_id", "common": "taxon_name", "sci": "taxon_scientific_name"}
FLAG_PAIRS = [(k, a) for k in IDENTITY_FIELDS for a in IDENTITY_FIELDS if k != a]
FLAG_NAMES = [f"flag_{k}_{a}" for k, a in FLAG_PAIRS]


def _vanished_values(new: DataFrame, old: DataFrame, fields=IDENTITY_FIELDS) -> dict[str, DataFrame]:
    """Per attribute field A: distinct A values of old rows whose key field K vanished, tagged by K.

    One anti join per key field K finds the old rows whose K value occurs as no
    K value in ``new`` (a NULL K counts as vanished). For each attribute the
    tagged values are combined into one row per value with one boolean per K.
    """
    vanished = {}
    for k, kc in fields.items():
        present = new.select(F.col(kc).alias("_present")).filter(F.col("_present").isNotNull()).distinct()
        vanished[k] = old.join(present, F.col(kc) == F.col("_present"), "left_anti")
    per_attr = {}
    for a, ac in fields.items():
        parts = None
        for k in fields:
            if k == a:
                continue
            part = vanished[k].filter(F.col(ac).isNotNull()).select(F.col(ac).alias("_v"), F.lit(k).alias("_k"))
            parts = part if parts is None else parts.unionByName(part)
        per_attr[a] = parts.groupBy("_v").agg(
            *[F.bool_or(F.col("_k") == k).alias(f"_from_{k}") for k in fields if k != a]
        )
    return per_attr


def _mark(rows: DataFrame, per_attr: dict[str, DataFrame], fields=IDENTITY_FIELDS, extra_sci: DataFrame | None = None) -> DataFrame:
    out = rows
    for a, ac in fields.items():
        side = per_attr[a]
        if a == "sci" and extra_sci is not None:
            side = side.join(extra_sci, "_v", "full_outer")
        renamed = side.select(
            F.col("_v").alias(f"_v_{a}"), *[F.col(c).alias(f"{c}_{a}") for c in side.columns if c != "_v"]
        )
        out = out.join(renamed, F.col(ac) == F.col(f"_v_{a}"), "left")
    flags = {
        f"flag_{k}_{a}": one_or_null(F.coalesce(F.col(f"_from_{k}_{a}"), F.lit(False))) for k, a in FLAG_PAIRS
    }
    return out.withColumns({n: flags[n].cast("int") for n in FLAG_NAMES})


def drift_flags(new: DataFrame, old: DataFrame, keep: Sequence[str] = ("taxon_id",)) -> DataFrame:
    """Six drift flags plus ``sci_name_absent`` on every row of the current edition.

    ``flag_K_A`` is 1 on a row whose A is set and equals the A of an old row
    whose K vanished from the new edition. ``sci_name_absent`` is 1 on a row
    whose scientific name is set and occurs in no old row.
    """
    per_attr = _vanished_values(new, old)
    old_sci = (
        old.select(F.col("taxon_scientific_name").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .distinct()
        .withColumn("_in_old", F.lit(True))
    )
    marked = _mark(new, per_attr, extra_sci=old_sci)
    absent = one_or_null(F.col("taxon_scientific_name").isNotNull() & F.col("_in_old_sci").isNull()).cast("int")
    return marked.select(*keep, *FLAG_NAMES, absent.alias("sci_name_absent"))


def retired_flags(old: DataFrame, new: DataFrame, keep: Sequence[str] = ("taxon_id",)) -> DataFrame:
    """The six drift flags on the previous edition's rows (whether A survives is not checked)."""
    per_attr = _vanished_values(new, old)
    return _mark(old, per_attr).select(*keep, *FLAG_NAMES)


def flag_totals(flags: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum of each flag; NULL when the flag is never set."""
    return flags.agg(*[F.sum(c).cast("long").alias(c) for c in columns])


def row_diff(
    new: DataFrame,
    old: DataFrame,
    text_fields: Sequence[str] = ("taxon_id", "taxon_name", "taxon_scientific_name"),
    other_fields: Sequence[str] = ("sp_id",),
    keep: Sequence[str] = ("taxon_sort",),
) -> DataFrame:
    """Rows of either side whose identity occurs on no row of the other side.

    Identity fields are compared one by one; in a text field NULL equals ''.
    """
    def keyed(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            *[F.col(c) for c in list(other_fields) + list(text_fields) + list(keep)],
            *[F.coalesce(F.col(c), F.lit("")).alias(f"_{tag}_{c}") for c in text_fields],
            *[F.col(c).alias(f"_{tag}_{c}") for c in other_fields],
        )

    def only(a: DataFrame, b: DataFrame, side: str) -> DataFrame:
        ka, kb = keyed(a, "a"), keyed(b, "b").select(*[f"_b_{c}" for c in list(text_fields) + list(other_fields)])
        cond = [F.col(f"_a_{c}") == F.col(f"_b_{c}") for c in text_fields] + [
            F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")) for c in other_fields
        ]
        return ka.join(kb, cond, "left_anti").select(
            F.lit(side).alias("side"), *other_fields, *text_fields, *keep
        )

    return only(new, old, "new_only").unionByName(only(old, new, "old_only"))


def changelog(before: DataFrame, after: DataFrame, key: str = "taxon_id", columns: Sequence[str] | None = None) -> DataFrame:
    """One record per key inserted, updated or deleted, with the changed columns of an update.

    Compared columns default to ``before``'s columns other than the key; NULL
    equals NULL. Keys with no difference give no record.
    """
    cols = [c for c in (columns or before.columns) if c != key]
    b = before.select(F.col(key).alias("_bk"), *[F.col(c).alias(f"_b_{c}") for c in cols])
    a = after.select(F.col(key).alias("_ak"), *[F.col(c).alias(f"_a_{c}") for c in cols])
    j = b.join(a, F.col("_bk") == F.col("_ak"), "full_outer")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    op = (
        F.when(F.col("_bk").isNull(), F.lit("insert"))
        .when(F.col("_ak").isNull(), F.lit("delete"))
        .when(F.size(changed) > 0, F.lit("update"))
    )
    return (
        j.select(F.coalesce("_ak", "_bk").alias(key), op.alias("op"), changed.alias("_changed"))
        .filter(F.col("op").isNotNull())
        .select(key, "op", F.when(F.col("op") == "update", F.col("_changed")).alias("changed_columns"))
    )


def split_compound_code(raw: Column | str) -> tuple[Column, Column]:
    """(sensitivity id, breeding sensitivity id) parsed from a compound code such as '3', '2b' or '1.5b'."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    digits_only = raw.rlike(r"^[0-9]+\z")
    has_b = raw.rlike("[bB]")
    digits = F.regexp_replace(raw, "[^0-9]", "")
    sens = F.when(digits_only, raw.try_cast("int"))
    breed = F.when(~digits_only & has_b & (digits != ""), digits.try_cast("int"))
    return sens, breed


# Labels of the per-field and overall code comparisons.
EQUAL = "Equal"
ALL_MATCH = "All fields match"
ALL_MATCH_TEXT = "All fields match (string comparison)"


def _value_label(a: Column, b: Column) -> Column:
    return (
        F.when(a.isNull() & b.isNull(), F.lit(EQUAL))
        .when(b.isNull(), F.lit("Present in a only"))
        .when(a.isNull(), F.lit("Present in b only"))
        .when(a == b, F.lit(EQUAL))
        .when(a > b, F.lit("Higher in a"))
        .otherwise(F.lit("Higher in b"))
    )


def _two_pass_label(ca: Column, cb: Column, va: Column, vb: Column) -> Column:
    return (
        F.when(ca.isNull() & cb.isNull(), F.lit(EQUAL))
        .when(va.isNotNull() & vb.isNotNull(), _value_label(va, vb))
        .when(cb.isNull(), F.lit("Present in a only"))
        .when(ca.isNull(), F.lit("Present in b only"))
        .when(ca == cb, F.lit("Equal (string match)"))
        .otherwise(
            F.concat(F.lit("String mismatch: "), F.coalesce(ca, F.lit("NULL")), F.lit(" vs "), F.coalesce(cb, F.lit("NULL")))
        )
    )


def _decimal_text(code: Column) -> Column:
    """A numeric code's text as a decimal prints it: without redundant leading zeros."""
    return F.regexp_replace(code, r"^0+(?=[0-9])", "")


def reconcile_codes(
    sources: DataFrame,
    codes: DataFrame,
    mode: str = "two_pass",
    lists: dict[str, str] | None = None,
    fields: Sequence[str] = ("sensitivity_id", "breeding_sensitivity_id"),
    key: str = "taxon_id",
) -> DataFrame:
    """Compare two sources' code ids per key and keep the keys that differ.

    ``mode``: 'id' compares the integer ids and shows 'code (id)'; 'numeric'
    compares looked-up codes as decimals (non-numeric codes count as missing);
    'two_pass' compares numerically when both codes are numeric and as text
    otherwise. Sources are the rows with ``source`` 'a' and 'b', full-joined on
    the key (repeats pair up).
    """
    lists = lists or {"a": "sensitivity_a", "b": "sensitivity_b"}
    joined = sources.filter(F.col("source") == "a").select(
        F.col(key).alias("_ka"), *[F.col(f).alias(f"a_{f}") for f in fields]
    ).join(
        sources.filter(F.col("source") == "b").select(F.col(key).alias("_kb"), *[F.col(f).alias(f"b_{f}") for f in fields]),
        F.col("_ka") == F.col("_kb"),
        "full_outer",
    )
    for side, list_name in lists.items():
        lut = bounded_broadcast(
            codes.filter(F.col("list_name") == list_name).select("id", "code").dropDuplicates(["id"])
        )
        for f in fields:
            joined = joined.join(
                lut.select(F.col("id").alias(f"_id_{side}_{f}"), F.col("code").alias(f"{side}_{f}_code")),
                F.col(f"{side}_{f}").cast("string") == F.col(f"_id_{side}_{f}"),
                "left",
            ).drop(f"_id_{side}_{f}")

    def ids_null(side: str) -> Column:
        out = None
        for f in fields:
            c = F.col(f"{side}_{f}").isNull()
            out = c if out is None else out & c
        return out

    labels, shown = {}, {}
    for f in fields:
        ia, ib = F.col(f"a_{f}"), F.col(f"b_{f}")
        ca, cb = F.col(f"a_{f}_code"), F.col(f"b_{f}_code")
        va = F.when(is_numeric_code(ca), ca.try_cast("decimal(38,10)"))
        vb = F.when(is_numeric_code(cb), cb.try_cast("decimal(38,10)"))
        if mode == "id":
            labels[f] = _value_label(ia, ib)
            shown[f] = (
                F.when(ia.isNotNull(), F.concat(F.coalesce(ca, F.lit("")), F.lit(" ("), ia.cast("string"), F.lit(")"))),
                F.when(ib.isNotNull(), F.concat(F.coalesce(cb, F.lit("")), F.lit(" ("), ib.cast("string"), F.lit(")"))),
            )
        elif mode == "numeric":
            labels[f] = _value_label(va, vb)
            shown[f] = (F.when(is_numeric_code(ca), ca), F.when(is_numeric_code(cb), cb))
        else:
            labels[f] = _two_pass_label(ca, cb, va, vb)
            shown[f] = (
                F.when(is_numeric_code(ca), _decimal_text(ca)).otherwise(ca),
                F.when(is_numeric_code(cb), _decimal_text(cb)).otherwise(cb),
            )
    all_equal = None
    text_equal = None
    for f in fields:
        e = labels[f] == EQUAL
        all_equal = e if all_equal is None else all_equal & e
        t = labels[f].isin(EQUAL, "Equal (string match)")
        # every field has a non-numeric (or missing) side, and the codes agree
        ca, cb = F.col(f"a_{f}_code"), F.col(f"b_{f}_code")
        somewhere = ~(is_numeric_code(F.coalesce(ca, F.lit("x"))) & is_numeric_code(F.coalesce(cb, F.lit("x"))))
        t = t & somewhere
        text_equal = t if text_equal is None else text_equal & t
    overall = (
        F.when(ids_null("a") & ids_null("b"), F.lit("Neither populated in either source"))
        .when(ids_null("b"), F.lit("Not in b"))
        .when(ids_null("a"), F.lit("Not in a"))
        .when(all_equal, F.lit(ALL_MATCH))
    )
    if mode == "two_pass":
        overall = overall.when(text_equal, F.lit(ALL_MATCH_TEXT))
    overall = overall.otherwise(F.lit("Has differences"))
    out = joined.select(
        F.coalesce("_ka", "_kb").alias(key),
        overall.alias("overall_comparison"),
        labels[fields[0]].alias("sensitivity_comparison"),
        labels[fields[1]].alias("breeding_sensitivity_comparison"),
        shown[fields[0]][0].alias("a_sensitivity"),
        shown[fields[1]][0].alias("a_breeding_sensitivity"),
        shown[fields[0]][1].alias("b_sensitivity"),
        shown[fields[1]][1].alias("b_breeding_sensitivity"),
    )
    return out.filter(~F.col("overall_comparison").isin(ALL_MATCH, ALL_MATCH_TEXT))
