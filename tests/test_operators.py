"""Small hand-built tables for the semantic decisions of the operators, odd rows included."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from refcurate.functions import clean_name, half_up_percent, strip_white
from refcurate.operators.matching import cascade_match, compare_keys, flag_by_fallback, key_diff, match_rollup
from refcurate.operators.ordering import running_count_and_max, running_max, running_sum, with_position
from refcurate.operators.reconcile import changelog, drift_flags, reconcile_codes, row_diff, split_compound_code
from refcurate.operators.summary import class_by_level, next_id

TAXA_DDL = (
    "taxon_id string, taxon_sort long, is_ultrataxon smallint, taxon_level string, sp_id long, taxon_name string, "
    "taxon_scientific_name string, population string, aust_rli smallint"
)


def test_strip_white_handles_unicode_spaces(spark):
    rows = [(" a ",), (" b ",), ("\tc\n",), ("",), (None,)]
    df = spark.createDataFrame(rows, "v string").select(strip_white("v").alias("s"))
    assert [r.s for r in df.collect()] == ["a", "b", "c", "", None]


def test_clean_name_removes_parentheses_and_collapses_spaces(spark):
    df = spark.createDataFrame([("Aus (Bus)  cus  Smith ",), ("Aus bus",)], "v string")
    assert [r[0] for r in df.select(clean_name("v")).collect()] == ["Aus cus Smith", "Aus bus"]


def test_split_compound_code_cases(spark):
    codes = ["3", "2B", "1.5b", "b", " 2 ", "", "x", None, "1.5"]
    df = spark.createDataFrame([(c,) for c in codes], "raw string")
    sens, breed = split_compound_code("raw")
    got = [(r.s, r.b) for r in df.select(sens.alias("s"), breed.alias("b")).collect()]
    assert got == [(3, None), (None, 2), (None, 15), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (None, None)]


def test_half_up_percent_rounds_ties_up_from_the_exact_ratio(spark):
    df = spark.createDataFrame([(1, 16), (1708, 1739), (3999, 4000), (0, 0), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(half_up_percent("n", "d", 1)).collect()]
    # 6.25 -> 6.3 (Python's round would give 6.2); 99.975 -> 100.0; an empty table gives 0.0
    assert got == [6.3, 98.2, 100.0, 0.0, 33.3]


def test_cascade_match_stages_and_tie_break(spark):
    taxa = spark.createDataFrame(
        [("10", 5, None, "sp", 10, "Blue Wren", "Malurus cyaneus", None, None),
         ("11", 2, None, "sp", 11, "Blue Wren", "Malurus other", None, None),
         ("u12", 3, 1, "ssp", 12, "Red Wren", "Malurus ruber ruber", None, None),
         ("13", None, None, "sp", 13, "Green", "Aus bus", None, None)],
        TAXA_DDL,
    )
    feed = spark.createDataFrame(
        [("Malurus cyaneus (Sub)  Smith", "Blue Wren"), ("Malurus ruber ruber", None), ("Aus bus extra", "green"),
         ("Nope nope", None), ("Malurus ruber ruber", None)],
        "taxon_scientific_name_original string, taxon_name string",
    )
    got = [(r.taxon_id, r.matched_on) for r in cascade_match(feed, taxa).orderBy("taxon_scientific_name_original", "taxon_name").collect()]
    assert sorted(got, key=str) == sorted(
        [("11", "taxon_name"), ("u12", "taxon_scientific_name"), ("u12", "taxon_scientific_name"),
         ("13", "taxon_scientific_name_partial"), (None, None)],
        key=str,
    )


def test_match_rollup_on_empty_input_has_a_zero_total(spark):
    empty = spark.createDataFrame([], "matched_on string")
    assert [tuple(r) for r in match_rollup(empty).collect()] == [("Total", 0, 1)]


def test_flag_by_fallback_tries_scientific_name_only_without_common_name(spark):
    taxa = spark.createDataFrame(
        [("1", "A", "Aa"), ("2", "B", "Bb"), ("3", "C", "Cc"), ("4", None, "Dd")],
        "taxon_id string, taxon_name string, taxon_scientific_name string",
    )
    traits = spark.createDataFrame(
        [("A", "zz", "1"), ("B", "Bb", "0"), ("Q", "Bb", "1"), ("Q", "Cc", "1"), ("R", "Dd", "1"), ("A", None, None)],
        "taxon_common_name string, taxon_scientific_name string, non_breeding_only string",
    )
    got = {r.taxon_id: r.non_breeding for r in flag_by_fallback(taxa, traits).collect()}
    assert got == {"1": True, "2": None, "3": True, "4": True}


def test_drift_flags_and_vanished_null_keys(spark):
    ddl = "taxon_id string, taxon_name string, taxon_scientific_name string"
    old = spark.createDataFrame([("1", "A", "Aa"), ("2x", "B", "Bb"), (None, "C", "Cc")], ddl)
    new = spark.createDataFrame([("1", "A", "Aa"), ("2", "B", "Bb"), ("3", "C", "Cc"), ("4", "D", "Dd")], ddl)
    got = {r.taxon_id: r for r in drift_flags(new, old).collect()}
    assert got["2"].flag_id_common == 1 and got["2"].flag_id_sci == 1
    assert got["3"].flag_id_common == 1  # the old row with a NULL id counts as vanished
    assert got["1"].flag_id_common is None and got["4"].sci_name_absent == 1


def test_row_diff_treats_null_text_as_empty(spark):
    ddl = "sp_id long, taxon_id string, taxon_name string, taxon_scientific_name string, taxon_sort long"
    new = spark.createDataFrame([(1, "a", None, "X", 1), (None, "b", "B", "Y", 2)], ddl)
    old = spark.createDataFrame([(1, "a", "", "X", 7), (None, "b", "B", "Y", 8), (2, "c", "C", "Z", 9)], ddl)
    got = sorted((r.side, r.taxon_id) for r in row_diff(new, old).collect())
    assert got == [("old_only", "c")]


def test_changelog_replayed_on_before_gives_after(spark):
    ddl = "taxon_id string, a string, b long"
    before = spark.createDataFrame([("1", "x", 1), ("2", None, 2), ("3", "z", None)], ddl)
    after = spark.createDataFrame([("1", "x", 1), ("2", "y", 2), ("4", "w", 4), ("3", "z", None)], ddl)
    log = {r.taxon_id: (r.op, r.changed_columns) for r in changelog(before, after).collect()}
    assert log == {"2": ("update", ["a"]), "4": ("insert", None)}
    state = {r.taxon_id: tuple(r)[1:] for r in before.collect()}
    new = {r.taxon_id: tuple(r)[1:] for r in after.collect()}
    for key, (op, _) in log.items():
        if op == "delete":
            state.pop(key)
        else:
            state[key] = new[key]
    assert state == new


def test_reconcile_codes_two_pass_labels(spark):
    sources = spark.createDataFrame(
        [("t1", "a", 1, 2), ("t1", "b", 1, 2), ("t2", "a", 1, None), ("t2", "b", 3, None), ("t3", "a", 4, None),
         ("t3", "b", 4, None), ("t4", "a", 5, None), ("t5", "b", 1, None)],
        "taxon_id string, source string, sensitivity_id int, breeding_sensitivity_id int",
    )
    codes = spark.createDataFrame(
        [("sensitivity_a", "1", "0.1"), ("sensitivity_a", "2", "2"), ("sensitivity_a", "4", "3b"),
         ("sensitivity_a", "5", "restricted"), ("sensitivity_b", "1", "0.10"), ("sensitivity_b", "2", "2"),
         ("sensitivity_b", "3", "7"), ("sensitivity_b", "4", "3b")],
        "list_name string, id string, code string",
    )
    got = {r.taxon_id: (r.overall_comparison, r.sensitivity_comparison) for r in reconcile_codes(sources, codes).collect()}
    assert "t1" not in got and "t3" not in got  # numeric match ('0.1' = '0.10'), and a text match
    assert got["t2"] == ("Has differences", "Higher in b")
    assert got["t4"] == ("Not in b", "Present in a only")
    assert got["t5"] == ("Not in a", "Present in b only")


def test_key_diff_cleans_ids(spark):
    left = spark.createDataFrame([(" a ",), ("b",), ("NaN",), ("",), (None,)], "taxon_id string")
    right = spark.createDataFrame([("a",), ("c",), ("null",)], "taxon_id string")
    assert sorted(tuple(r) for r in key_diff(compare_keys(left, right, "taxon_id"), "taxon_id").collect()) == [("left_only", "b"), ("right_only", "c")]


def test_class_by_level_keeps_null_levels_apart(spark):
    df = spark.createDataFrame(
        [("sp", "1a", "1a"), ("sp", "1a", None), (None, "2b", "2b")],
        "taxon_level string, change_class string, change_class_avilist string",
    )
    got = sorted((tuple(r) for r in class_by_level(df).collect()), key=str)
    assert got == sorted([("sp", "1a", 2, 1), (None, "2b", 1, 0), (None, "2b", 0, 1)], key=str)


def test_next_id_per_range(spark):
    df = spark.createDataFrame([(5001,), (5003,), (20000,)], "sp_id long")
    got = [tuple(r) for r in next_id(df, "sp_id", [(5001, 7999), (8000, 9000)]).collect()]
    assert got == [(5001, 7999, 5004), (8000, 9000, None)]


def test_positions_and_running_sums_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, (i * 37) % 101, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, k int, w int").repartition(13)
    numbered = with_position(df, [F.col("k"), F.col("w")], name="pos", partition_by=["g"], materialize=False)
    by_group = {}
    for r in numbered.collect():
        by_group.setdefault(r.g, []).append((r.k, r.w, r.pos))
    for items in by_group.values():
        items.sort()
        assert [p for _, _, p in items] == list(range(1, len(items) + 1))
    summed = running_sum(df.withColumn("id", F.monotonically_increasing_id()), [F.col("k"), F.col("id")], "w", "cum")
    total = 0
    for r in sorted(summed.collect(), key=lambda r: (r.k, r.id)):
        total += r.w
        assert r.cum == total


def test_decimal_domain_literals(spark):
    df = spark.createDataFrame([(Decimal("0.5"),), (Decimal("0.7"),)], "alist_change decimal(3,1)")
    assert df.filter(F.col("alist_change").isin([Decimal("0"), Decimal("0.5"), Decimal("1")])).count() == 1


def test_running_max_spans_partitions_and_groups(spark):
    rows = [(g, i, (i * 7919) % 97 if i % 5 else None) for g in (1, 2) for i in range(120)]
    df = spark.createDataFrame(rows, "g int, i int, v long").repartition(7)
    got = {(r.g, r.i): r.m for r in running_max(df, ["i"], "v", "m", partition_by=["g"]).collect()}
    for g in (1, 2):
        best = None
        for i in range(120):
            v = (i * 7919) % 97 if i % 5 else None
            if v is not None:
                best = v if best is None else max(best, v)
            assert got[(g, i)] == best


def test_running_count_and_max_match_a_step_by_step_counter(spark):
    rng = random.Random(5)
    rows = []
    for g in (1, 2, None):
        for i in range(150 if g == 1 else 40):
            auto = rng.random() < 0.6
            rows.append((g, i, 1 if auto else 0, None if auto or rng.random() < 0.3 else rng.randint(0, 400)))
    df = spark.createDataFrame(rows, "g int, i int, a int, v long").repartition(9)
    got = {
        (r.g, r.i): (r.c, r.x)
        for r in running_count_and_max(df, ["i"], "a", "v", "c", "x", partition_by=["g"]).collect()
    }
    for g in (1, 2, None):
        c, x = 0, None
        for _, i, a, v in (r for r in rows if r[0] == g):
            c += a
            if v is not None:
                x = v - c if x is None else max(x, v - c)
            assert got[(g, i)] == (c, x)


def test_dense_ids_number_copies_consecutively_across_chunks(spark):
    from refcurate.operators.ordering import dense_ids

    rows = [("b", None)] * 23 + [("a", 2), ("a", None), (None, 1), ("c", 5)] + [("a", 2)] * 4
    df = spark.createDataFrame(rows, "k string, v int")
    got = sorted((r.row_id, r.k, r.v) for r in dense_ids(df, ["k", "v"], chunk=5).collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: ((r[0] is None, r[0] or ""), (r[1] is None, r[1] or 0)))
    assert [(k, v) for _, k, v in got] == expected
