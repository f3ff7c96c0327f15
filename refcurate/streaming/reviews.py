"""Current-review table kept up to date from a stream of reviews.

Spark's streaming aggregation holds, per (reviewer, taxon_id), the winning
review and the number of reviews seen; in update mode every micro-batch emits
the keys it changed with their full current values. ``foreachBatch`` then
upserts those rows into a snapshot table: rows of untouched keys are kept,
rows of touched keys are replaced. Because each emitted row carries the full
value (not a delta), replaying a micro-batch after a restart writes the same
table again, and the streaming checkpoint makes the aggregation state resume
without counting any review twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.functions.values import last_by_order
from refcurate.sources.snapshots import SnapshotStore

KEYS = ["reviewer", "taxon_id"]
REVIEW_COLUMNS = ["taxon_id", "reviewer", "verdict", "change_class", "note", "score", "reviewed_at"]
REVIEW_SCHEMA = (
    "taxon_id string, reviewer string, verdict string, change_class string, note string, score int, reviewed_at timestamp"
)


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per key: the latest review (ties: verdict, class, note, score descending, NULL first) and the count.

    Works on a batch or a streaming DataFrame.
    """
    order = [F.col(c) for c in ("reviewed_at", "verdict", "change_class", "note", "score")]
    row = F.struct(*[F.col(c) for c in REVIEW_COLUMNS if c not in KEYS])
    agg = reviews.groupBy(*KEYS).agg(last_by_order(order, row).alias("_w"), F.count(F.lit(1)).alias("n_updates"))
    return agg.select(
        "taxon_id", "reviewer", *[F.col("_w")[c].alias(c) for c in REVIEW_COLUMNS if c not in KEYS], "n_updates"
    )


def upsert(store: SnapshotStore, changed: DataFrame, label: str) -> None:
    """Replace the rows of the changed keys (full values) in the store's current version."""
    if label in store.labels():
        # Applied before a restart. The batch is still read to its end, as Spark commits its state only then.
        changed.write.format("noop").mode("overwrite").save()
        return
    changed = changed.select(*REVIEW_COLUMNS, "n_updates")
    if store.current() is None:
        store.commit(changed, label)
        return
    current = store.read_current()
    kept = current.join(changed.select(*KEYS), KEYS, "left_anti").select(*changed.columns)
    store.commit(kept.unionByName(changed), label)


def run_review_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_trigger: int | None = None,
) -> SnapshotStore:
    """Stream reviews from Parquet files under ``source`` into the current-review table at ``table_root``.

    Runs until the available files are processed (a restart with the same
    ``checkpoint`` resumes where it stopped) and returns the table's store.
    """
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    store = SnapshotStore(spark, table_root)

    def write(batch: DataFrame, epoch_id: int) -> None:
        upsert(store, batch, f"epoch-{epoch_id}")

    query = (
        latest_reviews(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store
