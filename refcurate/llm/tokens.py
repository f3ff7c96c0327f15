"""Token files: one array of ids for many documents, their boundaries in Elias-Fano code."""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refcurate.llm.common import shared_path, store
from refcurate.llm.elias_fano import EliasFano
from refcurate.session import read_table, scratch_dir

MAGIC = b"TOKENS01"
#: Pieces of text whose ids a worker remembers before it starts anew.
REMEMBERED = 1_000_000
#: Latin letters and the ASCII marks that follow them; an apostrophe could begin an ending such as 's.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


class TokenFile:
    """A written file: ids from byte 0, then a footer with the boundaries and document ids, then the footer's length.

    Footer: ``MAGIC``, bytes per id, number of documents without an id (they come first), smallest id, the ends of
    all documents, and the ids less the smallest.
    """

    def __init__(self, source) -> None:
        self.source, size = source, source.size()
        length = int.from_bytes(source.read_at(8, size - 8), "little")
        footer = source.read_at(length, size - 8 - length)
        if footer[:8] != MAGIC:
            raise ValueError("not a token file")
        width, self.without_id, self.least = (int(x) for x in np.frombuffer(footer, "<i8", 3, 8))
        self.kind = np.dtype(f"<u{width}")
        self.ends, at = EliasFano.from_bytes(footer, 32)
        self.names, _ = EliasFano.from_bytes(footer, at)

    def span(self, i: int) -> tuple[int, int]:
        """First and last id position of document ``i``, end exclusive."""
        return (self.ends.select(i - 1) if i else 0), self.ends.select(i)

    def ids(self, start: int, end: int) -> np.ndarray:
        width = self.kind.itemsize
        return np.frombuffer(self.source.read_at((end - start) * width, start * width), self.kind)

    def doc_ids(self) -> list[int | None]:
        return [None] * self.without_id + [int(x) + self.least for x in self.names.decode()]

    @staticmethod
    def footer(width: int, ends: list[int], names: list[int | None]) -> bytes:
        known = [x for x in names if x is not None]
        least = min(known, default=0)
        data = b"".join((
            MAGIC, np.array([width, len(names) - len(known), least], "<i8").tobytes(), EliasFano.encode(np.array(ends, np.uint64)).to_bytes(),
            EliasFano.encode(np.array([x - least for x in known], np.uint64)).to_bytes(),
        ))
        return data + len(data).to_bytes(8, "little")


@lru_cache(1)
def piecewise_encoder(tokenizer_file: str, by_word: bool) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids as little-endian 32-bit integers.

    ``by_word`` encodes each distinct piece between spaces and line ends once, and plain words without the marks that
    follow them. This gives the same ids for tokenizers that drop white space and case and never join what white space
    separates or letters with marks, and only for those. A worker keeps the function, and the pieces it knows, from
    one task to the next.
    """
    from tokenizers import Tokenizer

    tokenizer, known = Tokenizer.from_file(tokenizer_file), {}

    def packed(texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn_words(words: list[str], together: int = 500) -> None:
        parts = [words[i : i + together] for i in range(0, len(words), together)]
        for part, x in zip(parts, tokenizer.encode_batch([" ".join(part) for part in parts], add_special_tokens=False), strict=True):
            ids, ends = np.array(x.ids, "<u4").tobytes(), np.searchsorted(x.word_ids, np.arange(len(part) + 1)) * 4
            known.update(zip(part, map(ids.__getitem__, map(slice, ends[:-1].tolist(), ends[1:].tolist())), strict=True))

    def by_piece(texts: list[str]) -> list[bytes]:
        pieces = [text.replace("\n", " ").split(" ") for text in texts]
        if len(known) > REMEMBERED:
            known.clear()
        new = set().union(*pieces).difference(known)
        plain = {x: (m[1].lower(), m[2]) for x in new if (m := PLAIN_WORD(x))}
        learn_words(list({word for word, _ in plain.values()}.difference(known)))
        others = list(new.difference(plain).union(marks for _, marks in plain.values()).difference(known))
        known.update(zip(others, packed(others), strict=True))
        for x, (word, marks) in plain.items():
            known[x] = known[word] + known[marks]
        return [b"".join(map(known.__getitem__, p)) for p in pieces]

    return by_piece if by_word else packed


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, by_word: bool = False, file_bytes: int = 32 << 20
) -> DataFrame:
    """Encode documents and write their ids in ascending ``doc_id`` order, about ``file_bytes`` of text to a file.

    Each document is followed by ``end_id``. NULL texts are empty, repeated ids all count. Returns one row per file:
    ``path, first_id, n_docs, n_tokens``. Ids are written as they come; a task holds one batch and the boundaries.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.repartitionByRange(max(1, -(-total // file_bytes)), "doc_id").sortWithinPartitions("doc_id", "text")

    kinds = pa.schema([("path", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        top_id = max(end_id, Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1)
        kind, encode = np.dtype("<u2" if top_id < 1 << 16 else "<u4"), piecewise_encoder(tokenizer_file, by_word)
        uri, ends, names, position = f"{folder}/{uuid.uuid4().hex}.tokens", [], [], 0
        files, path = shared_path(uri)
        end = np.array([end_id], "<u4").tobytes()
        with files.open_output_stream(path) as out:
            for batch in batches:
                names += batch.column(0).to_pylist()
                for start in range(0, len(batch), 500):
                    for ids in encode(batch.column(1).slice(start, 500).to_pylist()):
                        ids = np.frombuffer(ids + end, "<u4")
                        out.write(ids.astype(kind).tobytes())
                        position += len(ids)
                        ends.append(position)
            out.write(TokenFile.footer(kind.itemsize, ends, names))
        if names:
            first = min((x for x in names if x is not None), default=None)
            yield pa.RecordBatch.from_pylist([{"path": uri, "first_id": first, "n_docs": len(names), "n_tokens": position}], kinds)

    return store(ordered.mapInArrow(write, "path string, first_id long, n_docs long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files; ``ids_crc32`` covers its ids as
    little-endian unsigned 32-bit integers. The running sum holds one row per file.
    """
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file in (row for batch in batches for row in batch.itertuples()):
            system, path = shared_path(file.path)
            with system.open_input_file(path) as source:
                tokens = TokenFile(source)
                ends = np.concatenate([[0], tokens.ends.decode().astype(np.int64)])
                sums = [zlib.crc32(tokens.ids(a, b).astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pd.DataFrame({
                    "doc_id": pd.array(tokens.doc_ids(), "Int64"), "start": ends[:-1] + file.start, "n_tokens": np.diff(ends), "ids_crc32": sums,
                })

    columns = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return files.select("path", "start").repartition(max(1, files.count())).mapInPandas(read, columns)


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents as token files of a word-level BPE vocabulary, read back. The tokenizer drops white space."""
    files, top = shared_path(target := scratch_dir(spark, "tokens"))
    files.create_dir(top)
    tokenizer_file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(read_table(spark, folder, "documents"), target, tokenizer_file, 2, by_word=True))
