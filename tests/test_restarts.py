"""Edits of several batches at once, and jobs that stop half-way and start again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from refcurate.plans import edits, reports
from refcurate.sources.snapshots import SnapshotError, SnapshotStore
from refcurate.streaming.reviews import REVIEW_SCHEMA, run_review_stream


def add_requests(spark, folder, target, rows):
    """Made-up add requests: (batch, seq, taxon id or '') after one position."""
    like = spark.read.parquet(os.path.join(folder, "requests.parquet"))
    given = spark.createDataFrame(rows, "batch_id long, seq int, taxon_id string")
    fixed = {"action": "add", "taxon_sort_target": str(target), "is_ultrataxon": "1", "taxon_name": "New", "sp_id": ""}
    columns = [
        F.col(f.name) if f.name in given.columns else F.lit(fixed.get(f.name)).cast(f.dataType).alias(f.name) for f in like.schema
    ]
    return given.select(*columns)


@pytest.fixture
def edited(spark, small_dir, tmp_path):
    taxa = spark.read.parquet(os.path.join(small_dir, "taxa.parquet"))
    taxa.write.parquet(str(tmp_path / "taxa.parquet"))
    target = taxa.agg(F.min("taxon_sort")).first()[0]

    def run(rows):
        add_requests(spark, small_dir, target, rows).write.parquet(str(tmp_path / "requests.parquet"))
        return {(r.batch_id, r.seq): r for r in edits.add_taxa(spark, str(tmp_path)).collect()}

    return run


def test_batches_get_different_ids(edited):
    got = edited([(1, 1, ""), (1, 2, ""), (2, 1, "")])
    assert all(r.committed for r in got.values())
    assert len({r.taxon_id for r in got.values()}) == 3 and len({r.taxon_sort for r in got.values()}) == 3


def test_batch_that_reuses_an_id_is_rejected(edited):
    got = edited([(1, 1, "uNew1"), (2, 1, "uNew1"), (2, 2, "uNew2"), (3, 1, "uNew3")])
    assert {k: r.committed for k, r in got.items()} == {(1, 1): True, (2, 1): False, (2, 2): False, (3, 1): True}
    assert got[2, 2].errors == ["id_in_other_batch"]


def test_commit_after_a_failed_attempt(spark, tmp_path, monkeypatch):
    store = SnapshotStore(spark, str(tmp_path))
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(store, "_append", lambda *_: (_ for _ in ()).throw(OSError("stopped before the log entry")))
        store.commit(spark.range(3), "first")
    assert store.current() is None
    store.commit(spark.range(4), "first")
    assert store.read_current().count() == 4


def test_review_stream_replays_an_applied_batch(spark, tmp_path):
    import datetime as dt

    row = ("u1", "panel_a", "1", None, None, None, dt.datetime(2025, 1, 1))
    spark.createDataFrame([row], REVIEW_SCHEMA).write.parquet(source := str(tmp_path / "reviews.parquet"))
    run_review_stream(spark, source, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    commit = tmp_path / "checkpoint" / "commits"
    for name in ("0", ".0.crc"):  # as if Spark had stopped before it noted the batch as done
        (commit / name).unlink(missing_ok=True)
    store = run_review_stream(spark, source, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert [(r.taxon_id, r.n_updates) for r in store.read_current().collect()] == [("u1", 1)]


def test_change_class_report_keeps_text(spark, small_dir, tmp_path):
    taxa = spark.read.parquet(os.path.join(small_dir, "taxa.parquet"))
    ids = F.element_at(F.array(F.lit(""), F.lit('5"a'), F.lit("5\\b")), F.pmod(F.hash("taxon_id"), F.lit(3)) + 1)
    taxa.withColumn("change_class", ids).write.parquet(str(tmp_path / "taxa.parquet"))
    spark.read.parquet(os.path.join(small_dir, "code_lists.parquet")).write.parquet(str(tmp_path / "code_lists.parquet"))
    assert {"", '5"a', "5\\b"} <= {r.class_id for r in reports.change_class_report(spark, str(tmp_path)).collect()}


def test_batches_that_get_no_id_are_rejected(spark, small_dir, tmp_path):
    taxa = spark.read.parquet(os.path.join(small_dir, "taxa.parquet")).limit(20)
    taxa = taxa.withColumn("sp_id", F.lit(7998).cast("long"))  # one id is left in the range
    taxa.write.parquet(str(tmp_path / "taxa.parquet"))
    target = taxa.agg(F.min("taxon_sort")).first()[0]
    add_requests(spark, small_dir, target, [(1, 1, ""), (2, 1, ""), (3, 1, "")]).write.parquet(str(tmp_path / "requests.parquet"))
    got = {r.batch_id: r for r in edits.add_taxa(spark, str(tmp_path)).collect()}
    assert {b: (r.committed, r.errors) for b, r in got.items()} == {1: (True, []), 2: (False, ["range_full"]), 3: (False, ["range_full"])}
    assert got[1].taxon_id == "u7999"


@pytest.mark.parametrize("stop", ["first table", "second table", "log entry"])
def test_tables_of_an_edit_change_together(spark, tmp_path, monkeypatch, stop):
    store = SnapshotStore(spark, str(tmp_path))
    store.commit_tables({"list": spark.range(3), "lookup": spark.range(2)}, "old")
    new = {"list": spark.range(30), "lookup": spark.range(20)}
    write = store._write

    def fail(*args):
        if stop == "log entry" or args[-1] == {"first table": "list", "second table": "lookup"}[stop]:
            raise OSError(f"stopped at the {stop}")
        return write(*args)

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(store, "_append" if stop == "log entry" else "_write", fail)
        store.commit_tables(new, "new", "kept")
    assert [store.read_current(t).count() for t in ("list", "lookup")] == [3, 2]
    store.commit_tables(new, "new", "kept")
    assert [store.read_current(t).count() for t in ("list", "lookup")] == [30, 20]
    assert [store.read_version("kept", t).count() for t in ("list", "lookup")] == [3, 2]


def test_replacement_can_be_tried_again(spark, tmp_path, monkeypatch):
    store = SnapshotStore(spark, str(tmp_path))
    store.commit(spark.range(3), "first")
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(store, "_write", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
        store.archive_and_replace(spark.range(5), "backup")
    store.archive_and_replace(spark.range(5), "backup")
    assert (store.read_current().count(), store.read_version("backup").count()) == (5, 3)


def test_older_versions_come_back(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.commit(spark.range(3), "a")
    store.commit(spark.range(5), "b")
    store.commit(spark.range(0), "none")
    store.restore("b", "b-again")
    for unknown in ("c", 9, "none", 3):
        with pytest.raises(SnapshotError):
            store.restore(unknown, "refused")
    assert (store.current().label, store.read_current().count()) == ("b-again", 5)
    store.restore(1, "a-again")
    assert [store.read_version(v).count() for v in ("a", 1, "b", 2)] == [3, 3, 5, 5] and store.read_current().count() == 3
