"""Streaming jobs: the result does not depend on arrival order or batch split, and a restart
applies nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F
from refcurate.streaming.reviews import REVIEW_SCHEMA, latest_reviews, run_review_stream

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def _reviews(spark):
    rows = [
        ("t1", "panel_a", "1", None, None, None, T0),
        ("t1", "panel_a", "0", None, None, None, T0 + dt.timedelta(days=2)),
        ("t1", "panel_a", "1", None, None, None, T0 + dt.timedelta(days=1)),  # late, older
        ("t2", "reco", None, "4a", "n", 3, T0),
        ("t2", "reco", None, "4a", "n", 3, T0),  # loaded twice
        ("t2", "reco", None, None, "n", 3, T0),  # tie on time: NULL class wins
        ("t3", "panel_b", "", None, None, None, T0),
    ]
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def test_review_stream_matches_batch_result_for_any_split(spark):
    reviews = _reviews(spark)
    want = sorted(tuple(r) for r in latest_reviews(reviews).collect())
    work = tempfile.mkdtemp(prefix="refcurate-stream-")
    source = os.path.join(work, "in")
    # Late rows arrive first: files are written newest review first, one review per file.
    ordered = reviews.withColumn("_k", F.monotonically_increasing_id()).orderBy(F.col("reviewed_at").desc()).collect()
    for i, row in enumerate(ordered[:4]):
        spark.createDataFrame([tuple(row)[:7]], REVIEW_SCHEMA).write.parquet(os.path.join(source, f"f{i:03d}"))
    ckpt = os.path.join(work, "ckpt")
    table = os.path.join(work, "table")
    run_review_stream(spark, os.path.join(source, "*"), table, ckpt, files_per_trigger=1)
    # A restart with more files resumes from the checkpoint without counting old files again.
    for i, row in enumerate(ordered[4:], start=4):
        spark.createDataFrame([tuple(row)[:7]], REVIEW_SCHEMA).write.parquet(os.path.join(source, f"f{i:03d}"))
    store = run_review_stream(spark, os.path.join(source, "*"), table, ckpt, files_per_trigger=2)
    got = sorted(tuple(r) for r in store.read_current().collect())
    assert got == want
    t1 = [r for r in got if r[0] == "t1"][0]
    assert t1[2] == "0" and t1[-1] == 3
    t2 = [r for r in got if r[0] == "t2"][0]
    assert t2[3] is None and t2[-1] == 3
    # Running again with nothing new changes nothing.
    again = run_review_stream(spark, os.path.join(source, "*"), table, ckpt)
    assert sorted(tuple(r) for r in again.read_current().collect()) == want


def _request(batch_id, seq, action, target=None, taxon_id=None, flag=None, sp_id=None):
    values = {c: None for c in [
        "taxon_level", "taxon_name", "taxon_scientific_name", "family_name", "family_scientific_name", "order",
        "population", "aust_rli_1990", "aust_rli_2000", "aust_rli_2010", "aust_rli", "bird_group", "supplementary",
        "avibase_id", "reference"]}
    return (batch_id, seq, T0, action, target, flag, values["taxon_level"], sp_id, taxon_id, *list(values.values())[1:])
