"""Removal of long repeated passages with a logarithmic family of suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refcurate.llm.common import BLOCK_BYTES, store, text_blocks
from refcurate.llm.words import SpanHasher
from refcurate.session import read_table

#: A string of this many bytes that also starts earlier is a repeat.
LENGTH = 100
#: Bytes of the runs whose least hash says where strings are compared; equal strings have equal least hashes.
GRAM = 40
#: A place packs its start and its strings, at most ``LENGTH - GRAM + 1``, into one number.
PACK = 64
#: A hash with more variants than this has its strings spread over tasks by all their bytes.
VARIANTS = 1024


class SuffixFamily:
    """Suffix arrays of growing size over all strings seen so far, each sorted to a depth of ``LENGTH`` bytes.

    A new batch gets an array of its own and is scanned against every level; then levels of about equal size are
    merged, so there are never more than a logarithmic number of them.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Add suffixes in text order; returns which of them occurred before, in this batch or an earlier one."""
        order = np.argsort(suffixes, kind="stable")
        ordered = suffixes[order]
        new = np.ones(len(ordered), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        level = ordered[new]
        known = np.zeros(len(level), bool)
        for older in self.levels:
            at = np.minimum(np.searchsorted(older, level), len(older) - 1)
            known |= older[at] == level
        seen = np.ones(len(suffixes), bool)
        seen[order[new]] = known
        level = level[~known]
        while self.levels and len(self.levels[-1]) <= 2 * len(level):
            level = np.sort(np.concatenate([self.levels.pop(), level]), kind="stable")
        if len(level):
            self.levels.append(level)
        return seen


def least_hashes(hashed: SpanHasher, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``LENGTH`` bytes, the least hash of the runs of ``GRAM`` bytes in it, and that of its first."""
    starts = np.arange(size - GRAM + 1)
    least = hashes = hashed(starts, starts + GRAM)
    width, wanted = 1, LENGTH - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: size - LENGTH + 1], least[wanted - width :]), hashes[: size - LENGTH + 1]


def overlapping_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts as ``first row, shift, bytes, offsets``; ``shift`` is where a part of a long text begins in it."""
    for row, data, offsets in text_blocks(column, BLOCK_BYTES):
        if len(data) <= BLOCK_BYTES:
            yield row, 0, data, offsets
        else:
            for shift in range(0, len(data) - LENGTH + 1, BLOCK_BYTES):
                part = data[shift : shift + BLOCK_BYTES + LENGTH - 1]
                yield row, shift, part, np.array([0, len(part)])


def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring strings whose least hash stands at the same place: ``key, piece, doc_id, place, again``.

    A text longer than a block is cut into parts that overlap, so that every string lies in one part. ``again`` marks
    pieces that stand earlier in the same block, so that few copies of a common one are left to compare.
    """
    for batch in batches:
        for row, shift, data, offsets in overlapping_blocks(batch["text"]):
            if len(data) < LENGTH:
                continue
            hashed = SpanHasher(data)
            least, own = least_hashes(hashed, len(data))
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
            whole = np.arange(len(least)) + LENGTH <= offsets[text + 1]
            begins = whole.copy()
            begins[1:] &= (least[1:] != least[:-1]) | (own[:-1] == least[:-1]) | (text[1:] != text[:-1])
            starts = np.flatnonzero(begins)
            ends = np.minimum(np.append(starts[1:], len(least)), offsets[text[starts] + 1] - LENGTH + 1)
            owner = text[starts]
            names = batch["doc_id"].slice(row, len(offsets) - 1).take(pa.array(owner))
            where = (starts - offsets[owner] + shift) * PACK + (ends - starts)
            piece = hashed(starts, ends + LENGTH - 1).view(np.int64)
            order = np.lexsort((where, ids := names.fill_null(-(1 << 63)).to_numpy(), piece))
            leads = np.flatnonzero(np.append(True, np.diff(piece[order]) != 0)) if len(order) else order
            first = np.empty_like(order)
            first[order] = order[np.repeat(leads, np.diff(np.append(leads, len(order))))]
            again = (ids != ids[first]) | (where != where[first])
            columns = [pa.array(least[starts].view(np.int64)), pa.array(piece), names, pa.array(where), pa.array(again)]
            yield pa.record_batch(columns, ["key", "piece", "doc_id", "place", "again"])


def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes at each place of a document: ``key, doc_id, start, bytes``; string by string where they are to be spread."""
    kinds = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("bytes", pa.binary())])
    for batch in batches:
        for name, text, found in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "found")), strict=True):
            data, rows = text.encode(), []
            for x in found:
                start, n = divmod(x["place"], PACK)
                if x["spread"]:
                    strings = [(s, data[s : s + LENGTH]) for s in range(start, start + n)]
                    rows += [(xxhash.xxh3_64_intdigest(string) - (1 << 63), name, s, string) for s, string in strings]
                else:
                    rows.append((x["key"], name, start, data[start : start + n + LENGTH - 1]))
            yield pa.record_batch([pa.array(c, k.type) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], schema=kinds)


def find_repeats(batches: Iterator[pa.RecordBatch], most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Spans of strings that occurred before, among pieces in text order: ``doc_id, start, n``."""
    family, last = SuffixFamily(), None
    for batch in batches:
        names, begins = batch["doc_id"].to_pylist(), batch["start"].to_pylist()
        fresh = [p != q for p, q in zip(zip(names, begins, strict=True), [last, *zip(names, begins, strict=True)], strict=False)]
        last = (names[-1], begins[-1]) if names else last
        batch = batch.filter(pa.array(fresh, pa.bool_()))  # repeated rows of a document
        for row, data, offsets in text_blocks(batch["bytes"], most):
            counts = np.diff(offsets) - LENGTH + 1
            own = np.repeat(np.arange(len(counts)), counts)
            inner = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
            strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[offsets[own] + inner]
            seen = family.add(np.ascontiguousarray(strings).view(f"S{LENGTH}").ravel())
            begins = seen.copy()
            begins[1:] &= ~seen[:-1] | (own[1:] != own[:-1])
            ends = seen.copy()
            ends[:-1] &= ~seen[1:] | (own[1:] != own[:-1])
            a, b = np.flatnonzero(begins), np.flatnonzero(ends)
            part = batch.slice(row, len(counts)).take(pa.array(own[a]))
            yield pa.record_batch([part["doc_id"], pc.add(part["start"], pa.array(inner[a])), pa.array(b - a + 1)], ["doc_id", "start", "n"])


def merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join spans of repeated strings that touch, and give the bytes they cover: ``doc_id, spans`` of ``start, end``."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        merged = []
        for spans in batch["spans"].to_pylist():
            own: list[dict] = []
            for start, end in sorted((s["start"], s["start"] + s["n"] + LENGTH - 1) for s in spans):
                if own and start <= own[-1]["end"]:
                    own[-1]["end"] = max(end, own[-1]["end"])
                else:
                    own.append({"start": start, "end": end})
            merged.append(own)
        yield pa.record_batch([batch["doc_id"], pa.array(merged, kind)], ["doc_id", "spans"])


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes in its spans."""
    kinds = pa.schema([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            data, spans = text.encode(), spans or []
            ends = [0, *(s["end"] for s in spans)]
            rest = b"".join(data[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(data)], strict=True))
            rows.append((len(data), len(data) - len(rest), len(spans), rest))
        if rows:
            columns = [pa.array(c, k.type) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", *kinds.names])


def remove_repeated_passages(docs: DataFrame, piece_bytes: int = 2 << 20) -> DataFrame:
    """Remove every byte that lies in a string of ``LENGTH`` bytes which also starts earlier.

    Earlier is a smaller ``doc_id``, or an earlier start in the same document. ``docs`` has ``doc_id, text``; NULL is
    empty, rows that repeat a document are judged as one, other columns are ignored. Returns ``doc_id, n_bytes,
    n_removed, n_spans`` (removed runs) and ``kept``, the remaining bytes.

    Equal strings share their least run hash. So each text is cut into pieces whose strings share it, and only pieces
    with the same hash can hold equal strings. A piece that equals an earlier one is a repeat as a whole, however many
    copies there are. What differs in part, as at the ends of a passage, meets in one task per hash, where the family
    of suffix arrays finds the strings that came before. Where a hash has many variants, as at the ends of a passage
    that a large part of all documents share, the strings meet by a hash of all their bytes instead.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInArrow(places, "key long, piece long, doc_id long, place long, again boolean")
    # What is known as a copy needs no company: it goes to any task.
    found = found.withColumn("key", F.when(F.col("again"), F.xxhash64("doc_id", "place")).otherwise(F.col("key")))
    by_piece = Window.partitionBy("key").orderBy("piece", "doc_id", "place")
    before = F.lag(F.struct("piece", "doc_id", "place")).over(by_piece)
    found = found.withColumn("lead", (before.isNull() | (before["piece"] != F.col("piece"))).cast("int"))
    found = found.withColumn("row_again", ~F.col("lead").cast("boolean") & before["doc_id"].eqNullSafe(F.col("doc_id")) & (before["place"] == F.col("place")))
    found = found.withColumn("variants", F.sum("lead").over(Window.partitionBy("key")))
    copied = F.col("again") | ((F.col("lead") == 0) & ~F.col("row_again"))
    found = found.filter(copied | ((F.col("lead") == 1) & (F.col("variants") > 1)))
    found = store(found.select("doc_id", "place", F.when(~copied, F.col("key")).alias("key"), (F.col("variants") > VARIANTS).alias("spread")), "repeated-places")
    apart = found.filter("key is not null").groupBy("doc_id").agg(F.collect_set(F.struct("place", "key", "spread")).alias("found"))
    pieces = store(texts.join(apart, "doc_id").mapInArrow(cut_pieces, "key long, doc_id long, start long, bytes binary"), "pieces")
    size = pieces.agg(F.sum(F.length("bytes"))).first()[0] or 0
    ordered = pieces.repartition(max(1, -(-size // piece_bytes)), "key").sortWithinPartitions("doc_id", "start")
    copied = found.filter("key is null").select("doc_id", F.floor(F.col("place") / PACK).alias("start"), (F.col("place") % PACK).alias("n"))
    spans = ordered.mapInArrow(find_repeats, "doc_id long, start long, n long").union(copied)
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    spans = store(spans.mapInArrow(merge_spans, "doc_id long, spans array<struct<start long, end long>>"), "repeated-spans")
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.join(spans, "doc_id", "left").mapInArrow(remove_spans, columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all documents, with a digest of what is left."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
