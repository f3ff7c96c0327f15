"""Near-duplicate documents by Order MinHash: sketches that keep the order of sampled word runs, verified by alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.llm.common import store, text_blocks
from refcurate.llm.words import SpanHasher, Words, in_text, mixed, repeated, windows
from refcurate.operators.lookup import bounded_broadcast
from refcurate.session import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches of a document, and minima in each. Long texts of similarity s share one with probability 1 - (1 - s**4)**24:
#: 0.999997 at 0.8, 0.18 at 0.3. The least favourable short texts, of four and five runs, share one with 0.995.
SKETCHES, MINIMA = 24, 4
#: Runs in a block of texts that one task compares with another block; a text counts as 128 runs or more.
BLOCK = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEEDS = np.random.default_rng(5).integers(0, 1 << 64, (SKETCHES, 2), np.uint64) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrence-labelled hashes of all five-word runs of a block, where each text's begin, and a hash of each text.

    A text of fewer words has one run, the whole text. The case of ASCII letters and white space don't count.
    """
    data = _LOWER[data]
    words = Words.of(data, offsets)
    hashes = SpanHasher(data)(words.starts, words.ends)
    keys, at = windows(hashes, words, SHINGLE)
    counts = np.diff(words.first)
    order = mixed(hashes * (2 * np.arange(len(hashes), dtype=np.uint64) - 2 * np.repeat(words.first[:-1], counts).astype(np.uint64) + np.uint64(1)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(order)])
    whole = mixed(sums[words.first[1:]] - sums[words.first[:-1]] + counts.astype(np.uint64))
    short = np.flatnonzero(counts < SHINGLE)
    text = np.concatenate([words.text[at], short])
    keys = np.concatenate([keys, whole[short]])[np.argsort(text, kind="stable")]
    text = np.sort(text, kind="stable")
    twice = np.flatnonzero(repeated(in_text(keys, text)))
    if len(twice):
        own = in_text(keys[twice], text[twice])
        ranked = np.argsort(own, kind="stable")
        same = own[ranked]
        begins = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))
        nth = np.arange(len(same)) - np.repeat(begins, np.diff(np.append(begins, len(same))))
        keys[twice[ranked]] = mixed(keys[twice[ranked]] + nth.astype(np.uint64))
    return keys, np.searchsorted(text, np.arange(len(offsets))), whole


def order_sketches(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text and sketch, one hash of its ``MINIMA`` least runs in the order of the text.

    A text with fewer runs counts its largest one again.
    """
    counts, n = np.diff(first), len(first) - 1
    owner = np.repeat(np.arange(n), counts)
    # About 16 runs of a text lie below its limit; where fewer than needed do, all of them are sorted.
    limit = np.repeat((np.minimum(1.0, 16 / counts) * (2.0**64 - 2.0**12)).astype(np.uint64), counts)
    sketches = np.empty((n, SKETCHES), np.uint64)
    for k, (add, times) in enumerate(_SEEDS):
        values = (keys ^ add) * times
        low = values <= limit
        few = np.bincount(owner[low], minlength=n) < np.minimum(counts, MINIMA)
        least = np.flatnonzero(low | few[owner] if few.any() else low)
        least = least[np.lexsort((values[least], owner[least]))]
        begins = np.searchsorted(owner[least], np.arange(n + 1))
        places = least[np.minimum(begins[:-1, None] + np.arange(MINIMA), begins[1:, None] - 1)]
        total = np.full(n, k, np.uint64)
        for place in np.sort(places, axis=1).T:
            total = mixed(total * np.uint64(3) + keys[place])
        sketches[:, k] = total
    return sketches


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            keys, first, whole = shingles(data, offsets)
            flat = pa.array(order_sketches(keys, first).view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, SKETCHES, np.int32)), flat)
            names = batch["doc_id"].slice(row, len(whole))
            columns = [names, pa.array(whole.view(np.int64)), pa.array(np.diff(first)), lists]
            yield pa.record_batch(columns, ["doc_id", "content", "n_runs", "sketches"])


def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text in order, as 32-bit hashes."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            keys, first, whole = shingles(data, offsets)
            keys = (keys >> np.uint64(32)).astype("<u4")
            runs = [keys[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.record_batch([pa.array(whole.view(np.int64)), pa.array(runs, pa.binary())], ["content", "runs"])


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Runs that two texts share in the same order, as a share of all their runs; 0 if it is below ``least``.

    Texts this similar differ by few insertions, so equal runs further apart than that leave the band and can't count.
    """
    total = len(a) + len(b)
    band = total - 2 * least / (1 + least) * total
    if abs(len(a) - len(b)) > band:
        return 0.0
    _, i, j = np.intersect1d(a, b, return_indices=True)
    j = j[np.argsort(i)][np.abs(np.sort(i) - j[np.argsort(i)]) <= band]
    tails: list[int] = []
    if len(j) and (np.diff(j) > 0).all():
        common = len(j)
    else:
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
        common = len(tails)
    share = common / (total - common)
    return share if share >= least else 0.0


def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts are similar enough."""
    for batch in batches:
        pairs = zip(batch["left_runs"], batch["right_runs"], strict=True)
        alike = [aligned_similarity(np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4")) > 0 for a, b in pairs]
        yield batch.select(["left", "right"]).filter(pa.array(alike, pa.bool_()))


def shared_runs(a: list[np.ndarray], b: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many runs each text of ``a`` shares with each of ``b``: products of incidence matrices, some runs at a time."""
    flat = [np.concatenate(texts) for texts in (a, b)]
    rows = [np.repeat(np.arange(len(texts)), [len(text) for text in texts]) for texts in (a, b)]
    common = np.intersect1d(*flat)
    shared = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(common), width):
        some = common[start : start + width]
        sides = []
        for runs, row, texts in zip(flat, rows, (a, b), strict=True):
            at = np.minimum(np.searchsorted(some, runs), len(some) - 1)
            hit = some[at] == runs
            side = np.zeros((len(texts), len(some)), np.float32)
            side[row[hit], at[hit]] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    return shared


def link_cell(cell: pa.Table) -> pa.Table:
    """Links between the classes of a cell: its outside texts against its other ones, as few as unite the classes."""
    empty = pa.table({"left": pa.array([], pa.int64()), "right": pa.array([], pa.int64())})
    outside = cell["outside"].to_numpy()
    if outside.all() or not outside.any():
        return empty
    contents, classes = cell["content"].to_numpy(), cell["class"].to_numpy()
    runs = [np.frombuffer(value.as_buffer(), "<u4") for value in cell["runs"]]
    sizes = np.array([len(value) for value in runs])
    a, b = np.flatnonzero(outside), np.flatnonzero(~outside)
    shared = shared_runs([runs[i] for i in a], [runs[i] for i in b])
    close = shared >= SIMILARITY * (sizes[a][:, None] + sizes[b] - shared) - 0.01
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    links = []
    for i, j in np.argwhere(close & (classes[a][:, None] != classes[b])):
        x, y = root(int(classes[a[i]])), root(int(classes[b[j]]))
        if x != y and aligned_similarity(runs[a[i]], runs[b[j]]):
            parent[x] = y
            links.append((contents[a[i]], contents[b[j]]))
    return pa.table(dict(zip(["left", "right"], np.array(links).T, strict=True))) if links else empty


def links_to_outside(large: DataFrame, runs: DataFrame) -> DataFrame:
    """Links between texts outside the largest class of their group and the group's other classes.

    Both sides are cut into blocks of about ``BLOCK`` runs, and each pair of blocks is a cell that one task compares.
    """
    weight = F.greatest("n_runs", F.lit(BLOCK // 2048))
    blocks = large.groupBy("group").agg(
        F.ceil(F.sum(weight) / BLOCK).alias("rows"),
        F.ceil(F.sum(F.when(F.col("class") != F.col("largest"), weight)) / BLOCK).alias("columns"),
    )
    placed = large.join(blocks, "group").withColumn("hash", F.xxhash64("content"))
    own = ["group", "content", "class"]
    rows = placed.select(*own, F.lit(False).alias("outside"), F.pmod("hash", "rows").alias("i"), F.explode(F.expr("sequence(0, columns - 1)")).alias("j"))
    columns = placed.filter("class != largest")
    columns = columns.select(*own, F.lit(True).alias("outside"), F.explode(F.expr("sequence(0, rows - 1)")).alias("i"), F.pmod("hash", "columns").alias("j"))
    cells = rows.union(columns).join(runs, "content").groupBy("group", "i", "j")
    return cells.applyInArrow(link_cell, "left long, right long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The least member of each connected component: ``content, class``, for all that have a link.

    Every member takes the least class around it, then the class of that class, until nothing changes; chains
    shorten by half in each pass, and each pass is a stored table.
    """
    both = store(links.select("left", "right").union(links.select("right", "left")).distinct(), "links")
    labels = store(both.groupBy(F.col("left").alias("content")).agg(F.least(F.min("right"), F.first("left")).alias("class")), "classes")
    while True:
        around = both.join(labels.select(F.col("content").alias("right"), "class"), "right").groupBy(F.col("left").alias("content")).agg(F.min("class").alias("near"))
        nearer = labels.join(around, "content").select("content", F.col("class").alias("old"), F.least("class", "near").alias("near"))
        jump = labels.select(F.col("content").alias("near"), F.col("class").alias("next"))
        moved = store(nearer.join(jump, "near", "left").select("content", "old", F.least("near", "next").alias("class")), "classes")
        labels = moved.drop("old")
        if moved.filter("old != class").isEmpty():
            return labels


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Each pair of ``content`` and ``other`` once, as ``left, right``."""
    return pairs.select(F.least("content", "other").alias("left"), F.greatest("content", "other").alias("right")).distinct()


def near_duplicate_classes(docs: DataFrame, small_group: int = 16) -> DataFrame:
    """Put every document into a class of near duplicates: ``doc_id, class_id``, the least ``doc_id`` of the class.

    Two texts are near duplicates if at least ``SIMILARITY`` of their five-word runs are shared in the same order.
    A class holds all that are linked by such pairs. ``docs`` has ``doc_id, text``; texts with the same words are one
    from the start, NULL and empty texts are equal, repeated rows appear once each, other columns are ignored.

    Texts that share a sketch form a group. In groups of up to ``small_group`` texts all pairs are compared. In larger
    ones, each text is first compared with two leaders, which unites most copies; then every text outside the
    group's largest class is compared with all that are still in another class. So each pair of a group is compared or
    already linked.
    """
    sketched = docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, content long, n_runs long, sketches array<long>")
    sketched = store(sketched, "sketches")
    texts = sketched.groupBy("content").agg(F.first("n_runs").alias("n_runs"), F.first("sketches").alias("sketches"))
    placed = texts.select("content", "n_runs", F.explode(F.array_distinct("sketches")).alias("group"))
    sizes = placed.groupBy("group").agg(F.count("*").alias("n")).filter("n > 1")
    members = store(placed.join(sizes, "group"), "sketch-groups")

    aligned = sketched.join(members.select("content").distinct(), "content", "left_semi").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    wanted = bounded_broadcast(store(aligned.select("doc_id"), "aligned-texts"))
    runs = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").select("text").mapInArrow(sequences, "content long, runs binary")
    runs = store(runs.dropDuplicates(["content"]), "word-runs")

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter(F.least("n_runs", "other_runs") >= SIMILARITY * F.greatest("n_runs", "other_runs"))
        pairs = store(ordered_pairs(pairs), "candidate-pairs")
        both = pairs.join(runs.toDF("left", "left_runs"), "left").join(runs.toDF("right", "right_runs"), "right")
        return store(both.mapInArrow(align, "left long, right long"), "similar-pairs")

    small, large = members.filter(F.col("n") <= small_group), members.filter(F.col("n") > small_group)
    pairs = small.join(small.select("group", F.col("content").alias("other"), F.col("n_runs").alias("other_runs")), "group")
    # Groups of the same texts have the same leaders, so that few different pairs remain.
    text = F.struct(F.col("content").alias("other"), F.col("n_runs").alias("other_runs"))
    leaders = large.groupBy("group").agg(F.array(*[F.min_by(text, F.xxhash64("content", F.lit(k))) for k in range(2)]).alias("leaders"))
    led = large.join(leaders.select("group", F.inline("leaders")), "group")
    links = similar(pairs.filter("content < other").union(led.filter("content != other")))
    classes = connected(links)

    large = large.join(classes, "content", "left").withColumn("class", F.coalesce("class", "content"))
    shares = large.groupBy("group", "class").agg(F.count("*").alias("share")).groupBy("group")
    shares = shares.agg(F.max_by("class", F.struct("share", "class")).alias("largest"), F.count("*").alias("n_classes"))
    large = store(large.join(shares.filter("n_classes > 1").drop("n_classes"), "group"), "open-groups")
    found = store(links_to_outside(large, runs), "outside-links")
    if not found.isEmpty():
        classes = connected(links.union(found))

    sketched = sketched.join(classes, "content", "left").withColumn("class", F.coalesce("class", "content"))
    named = sketched.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return sketched.join(named, "class").select("doc_id", "class_id")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
