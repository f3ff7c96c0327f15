"""Streaming jobs over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refcurate.session import scratch_dir
from refcurate.streaming.reviews import run_review_stream


def upsert_latest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reviews table as a stream and keep the current review per reviewer and taxon."""
    work = scratch_dir(spark, "current-reviews")
    # A stream refuses the path of a single file, but takes a pattern that matches it, or a folder of files.
    store = run_review_stream(spark, f"{folder}/reviews.parque[t]", f"{work}/table", f"{work}/checkpoint")
    return store.read_current()


UPSERT_LATEST_REVIEWS_SQL = """
SELECT taxon_id, reviewer,
       arg_max_null(verdict, k) AS verdict, arg_max_null(change_class, k) AS change_class, arg_max_null(note, k) AS note,
       arg_max_null(score, k) AS score, max(reviewed_at) AS reviewed_at, count(*) AS n_updates
FROM (SELECT *, (reviewed_at, verdict IS NULL, verdict, change_class IS NULL, change_class, note IS NULL, note,
                 score IS NULL, score) AS k FROM reviews)
GROUP BY reviewer, taxon_id
"""
