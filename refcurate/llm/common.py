"""Helpers shared by the corpus operators: stored intermediate tables, shared files and text as byte blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from refcurate.session import scratch_dir

#: Bytes of text that are worked on at once, unless one text is longer.
BLOCK_BYTES = 1 << 19


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and return the written table.

    Later steps then read files that survive a lost executor instead of computing ``df`` again.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_path(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI as Hadoop prints it (``file:/a`` as well as ``file:///a``)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def text_blocks(
    column: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole values: (first row, bytes, offsets of the values).

    A block holds at most ``max_bytes`` bytes unless a single value is longer. NULL counts as empty. What is computed
    from a block takes many times its size, so blocks are small; a worker needs about 90 times the longest value.
    """
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
