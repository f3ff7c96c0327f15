"""Hard negatives by the threshold algorithm: sorted lists per dimension, read from the end that an anchor's sign asks for."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refcurate.llm.common import store
from refcurate.session import scratch_dir

#: Components are whole numbers of 1/SCALE.
SCALE = 256
#: Anchors that are looked up in one pass over all rows; every worker holds that many.
ANCHORS = 16_384
#: Entries of each list that are read before the threshold is looked at for the first time.
FIRST_DEPTH = 64


@dataclass
class Found:
    """The best rows of one window so far: scores from high to low, ties by id."""

    low: float
    high: float
    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def empty(cls, low: float, high: float) -> Found:
        return cls(low, high, np.zeros(0), np.zeros(0, np.int64))

    def with_rows(self, scores: np.ndarray, ids: np.ndarray, most: int) -> Found:
        inside = (scores >= self.low) & (scores <= self.high)
        scores, ids = np.concatenate([self.scores, scores[inside]]), np.concatenate([self.ids, ids[inside]])
        if len(scores) > most:
            near = scores >= np.partition(scores, -most)[-most]
            scores, ids = scores[near], ids[near]
        order = np.lexsort((ids, -scores))[:most]
        return Found(self.low, self.high, scores[order], ids[order])

    def least(self, most: int) -> float:
        """A row below this score can't be among the best of the window."""
        return self.scores[-1] if len(self.scores) == most else self.low


class SortedLists:
    """A block of vectors with one list of its rows per dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.rising = np.ascontiguousarray(np.argsort(vectors, axis=0).T.astype(np.int32))
        self.falling = np.ascontiguousarray(self.rising[:, ::-1])
        self.values = np.take_along_axis(np.ascontiguousarray(vectors.T), self.rising, axis=1)

    def threshold(self, anchor: np.ndarray, depth: int) -> float:
        """The most that a row can score which is not among the first ``depth`` of any list."""
        return float(anchor @ np.where(anchor < 0, self.values[:, depth - 1], self.values[:, -depth]))

    def depth_below(self, anchor: np.ndarray, score: float, depth: int) -> int:
        """The least depth, above the given one, whose threshold lies below ``score``, or the whole lists."""
        low, high = depth, len(self.ids)
        while high - low > 1:
            middle = (low + high) // 2
            if self.threshold(anchor, middle) < score:
                high = middle
            else:
                low = middle
        return high

    def search(self, anchor: np.ndarray, eligible: np.ndarray, windows: list[Found], most: int) -> list[Found]:
        """Add the block's best rows to every window, reading the lists until no unseen row can be among them."""
        depth, size, negative = min(FIRST_DEPTH, len(self.ids)), len(self.ids), anchor < 0
        while True:
            seen = np.zeros(size, bool)
            seen[self.rising[negative, :depth]] = True
            seen[self.falling[~negative, :depth]] = True
            rows = np.flatnonzero(seen & eligible)
            scores = self.vectors[rows] @ anchor
            found = [window.with_rows(scores, self.ids[rows], most) for window in windows]
            least = min(window.least(most) for window in found)
            if depth == size or self.threshold(anchor, depth) < least:
                return found
            depth = self.depth_below(anchor, least, depth)


def as_matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of whole numbers; what a short one lacks is 0."""
    ends = np.append(0, np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False)))
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), dims))
    row = np.repeat(np.arange(len(vectors)), np.diff(ends))
    matrix[row, np.arange(len(flat)) - ends[row]] = flat
    return matrix


@dataclass
class Anchors:
    """Some anchors with the windows to search for each: ``keys`` names them, ``positives`` says on which side of the label."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    windows: list[list[tuple[int | None, float, float]]]
    same_label: bool


def search_all(rows: DataFrame, anchors: Anchors, dims: int, most: int) -> DataFrame:
    """The best rows for each window of each anchor: ``anchor_id, positive_id, score, vec_id``.

    Every task keeps the best of its own rows; the last step merges at most ``most`` rows of each task.
    """
    shared: Broadcast[Anchors] = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        found = [[Found.empty(low, high) for _, low, high in windows] for windows in asked.windows]
        for batch in batches:
            if not len(batch):
                continue
            lists = SortedLists(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), as_matrix(batch["vector"], dims))
            alike = {label: lists.labels == label for label in np.unique(asked.labels)}
            for i, windows in enumerate(found):
                if windows:
                    same = alike[asked.labels[i]]
                    eligible = same & (lists.ids != asked.ids[i]) if asked.same_label else ~same
                    found[i] = lists.search(asked.vectors[i], eligible, windows, most)
        kinds = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("score", pa.int64()), ("vec_id", pa.int64())])
        best = [
            (int(asked.ids[i]), positive, int(score), int(name))
            for i, windows in enumerate(found)
            for (positive, *_), window in zip(asked.windows[i], windows, strict=True)
            for score, name in zip(window.scores, window.ids, strict=True)
        ]
        if best:
            yield pa.record_batch([pa.array(c, k.type) for c, k in zip(zip(*best, strict=True), kinds, strict=True)], schema=kinds)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    best = rows.mapInArrow(search, "anchor_id long, positive_id long, score long, vec_id long")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of whole numbers, for the rows that have all of them; of equal ids the least row stays."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.select("vec_id", "label", "embedding").filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    dims = F.greatest(F.size("embedding"), F.lit(1))
    most = F.floor(F.sqrt(F.lit(2.0**53) / dims))
    whole = F.transform("embedding", lambda x: F.greatest(-most, F.least(most, F.floor(SCALE * x.cast("double")))).cast("double"))
    rows = store(rows.select("vec_id", "label", whole.alias("vector")), "whole-vectors")
    again = rows.groupBy("vec_id").count().filter("count > 1").select("vec_id")
    first = rows.join(again, "vec_id", "left_semi").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return rows if first.isEmpty() else store(rows.join(again, "vec_id", "left_anti").union(first.select("vec_id", "row.*")), "whole-vectors")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that score alike.

    ``rows`` has ``vec_id, label, embedding``; other columns are ignored. Components become ``floor(256 * x)`` and a
    score is the inner product with the anchor. Rows with a NULL id, label or vector, or a component that is NULL or not finite,
    take no part; of rows with one id the least counts; short vectors end in zeros. Scores are exact, as components
    beyond the square root of ``2**53 / dimensions`` count as that (46,340 before scaling, with 64 dimensions).

    Anchors are the rows where ``is_anchor`` (a condition on ``vec_id`` or ``label``) holds. An anchor's positives are its ``positives``
    best other rows of its label; a negative scores from ``least_percent`` of the positive's score up to all of it.
    Equal scores go by ``vec_id``. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    All rows are compared with ``ANCHORS`` anchors at a time: tasks read each of their batches through sorted lists and
    stop once the threshold is strictly below what could still enter a window.
    """
    spark, rows = rows.sparkSession, whole_vectors(rows)
    chosen = rows.filter(is_anchor)
    counts = rows.agg(F.max(F.size("vector")), F.count_if(is_anchor)).first()
    dims, passes = max(1, counts[0] or 0), -(-counts[1] // ANCHORS)
    folder = scratch_dir(spark, "hard-negatives")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], columns).write.parquet(folder)
    for number in range(passes):
        some = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).orderBy("vec_id").toArrow().combine_chunks()
        ids, labels = (some[c].to_numpy() for c in ("vec_id", "label"))
        vectors = as_matrix(pa.concat_arrays(some["vector"].chunks), dims) if len(some) else np.zeros((0, dims))
        everything = [[(None, -np.inf, np.inf)]] * len(ids)
        near = search_all(rows, Anchors(ids, labels, vectors, everything, True), dims, positives)
        near = store(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        place, windows = {int(x): i for i, x in enumerate(ids)}, [[] for _ in ids]
        for r in near.collect():  # at most ANCHORS * positives rows or so
            if r.positive_score >= 0:
                windows[place[r.anchor_id]].append((r.positive_id, -(-least_percent * r.positive_score // 100), r.positive_score))
        found = search_all(rows, Anchors(ids, labels, vectors, windows, False), dims, negatives)
        found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(near, ["anchor_id", "positive_id"])
        found.select(*(c.split()[0] for c in columns.split(", "))).write.mode("append").parquet(folder)
    return spark.read.schema(columns).parquet(folder)
