"""Nearest names against all pairs, and the parts of editions that no statement in SQL covers."""

from __future__ import annotations

import os
from random import Random

import pytest
from refcurate.operators.matching import nearest_names
from refcurate.plans.editions import SIDE_TABLES, rekey_tables
from refcurate.sources.snapshots import SnapshotStore


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_nearest_names_miss_none(spark, most):
    random = Random(most)
    texts = {"", "a", "é", "𝒳b"} | {"".join(random.choices("abé", k=random.randint(1, 7))) for _ in range(150)} | {"long name of a bird", "log name of bird"}
    names, wanted = sorted(texts)[::2], sorted(texts)[1::2]
    got = nearest_names(spark.createDataFrame([(w,) for w in wanted], "wanted string"), spark.createDataFrame([(n,) for n in names], "name string"), most)
    want = set()
    for w in wanted:
        least = min(distance(w, n) for n in names)
        want |= {(w, n, least) for n in names if distance(w, n) == least <= most}
    assert {tuple(r) for r in got.collect()} == want and len(want) > 50


def test_side_tables_change_ids_only(spark, odd_dir, tmp_path):
    old, new, *_ = (spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")) for t in ("taxa", "taxa_old"))
    tables = {name: spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")) for name in SIDE_TABLES}
    store = SnapshotStore(spark, str(tmp_path))
    report = rekey_tables(tables, old, new, store, "new-edition")
    moved = {r.taxon_id: r.new_taxon_id for r in report.filter("outcome = 'moved'").collect()}
    assert moved
    for name, key in SIDE_TABLES.items():
        want = sorted(repr(r.asDict() | {key: moved.get(r[key], r[key])}) for r in tables[name].collect())
        assert sorted(repr(r.asDict()) for r in store.read_current(name).collect()) == want
