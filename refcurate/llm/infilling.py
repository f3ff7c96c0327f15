"""Fill-in-the-middle training texts: some documents are cut at two token boundaries and put into another order."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.llm.boundary_sets import BoundarySet
from refcurate.llm.common import text_blocks
from refcurate.llm.words import SPACE, Words
from refcurate.session import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)


def token_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all tokens of a block in code points of their text, and where each text's begin.

    A token is a word with the white space before it; white space at the end of a text is one more token.
    """
    words = Words.of(data, offsets)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    filled = np.flatnonzero(np.diff(offsets))
    tailed = filled[SPACE[data[offsets[filled + 1] - 1]]]
    text = np.concatenate([words.text, tailed])
    order = np.argsort(text, kind="stable")
    ends, text = np.concatenate([words.ends, offsets[tailed + 1]])[order], text[order]
    return before[ends] - before[offsets[text]], np.searchsorted(text, np.arange(len(offsets)))


def cut_and_reorder(batches: Iterator[pa.RecordBatch], cut_percent: int, suffix_first_percent: int) -> Iterator[pa.RecordBatch]:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` from ``doc_id, text, draws``."""
    kinds = pa.schema([
        ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string()),
    ])
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            ends, first = token_ends(data, offsets)
            part, rows = batch.slice(row, len(offsets) - 1), []
            for i, (text, draws) in enumerate(zip(part["text"].to_pylist(), part["draws"].to_pylist(), strict=True)):
                own = ends[first[i] : first[i + 1]]
                if not text or draws[2] % 100 >= cut_percent or any(mark in text for mark in MARKS):
                    rows.append((len(own), "plain", None, None, text))
                    continue
                boundaries = BoundarySet.of(np.append(0, own))
                a, b = (boundaries.select(k) for k in sorted(draw % len(boundaries) for draw in draws[:2]))
                prefix, middle, suffix = text[:a], text[a:b], text[b:]
                if draws[3] % 100 < suffix_first_percent:
                    rows.append((len(own), "spm", a, b - a, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle))
                else:
                    rows.append((len(own), "psm", a, b - a, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle))
            columns = [pa.array(c, k.type) for c, k in zip(zip(*rows, strict=True), list(kinds)[1:], strict=True)]
            yield pa.record_batch([part["doc_id"].cast(pa.int64()), *columns], schema=kinds)


def to_infilling(docs: DataFrame, seed: int = 42, cut_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Cut documents into prefix, middle and suffix, and write them so that the middle comes last.

    ``docs`` has ``doc_id, text``. Returns ``doc_id, n`` (tokens), ``form, prefix_chars, middle_chars`` (NULL where
    nothing is cut) and ``output``: ``psm`` is ``<P>prefix<S>suffix<M>middle``, ``spm`` is
    ``<S>suffix<P>prefix<M>middle``, ``plain`` the text itself. A document is cut with a chance of ``cut_percent``, and
    then ``spm`` with one of ``suffix_first_percent``; all draws depend on ``seed`` and ``doc_id`` alone, so runs agree.
    Empty texts and texts that hold a mark stay plain. NULL texts are empty, a NULL id draws like an empty one,
    repeated rows give equal results, and other columns are ignored. A task holds one batch of whole texts.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])
    columns = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    cut = partial(cut_and_reorder, cut_percent=cut_percent, suffix_first_percent=suffix_first_percent)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), draws.alias("draws")).mapInArrow(cut, columns)


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from the output and its form alone."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as infilling texts, with digests of the output and of the text restored from it."""
    return to_infilling(read_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
