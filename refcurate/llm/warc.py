"""Web archives: monolithic gzip files rewritten with one gzip member per record and an offset index."""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.llm.common import shared_path, store
from refcurate.operators.lookup import bounded_broadcast
from refcurate.session import read_table, scratch_dir

CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record: version line, headers, block and the two line ends that close it."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a whole record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def split_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Cut a stream of records, given in pieces of any length, into whole records; a cut-off stream is an error."""
    held, size = bytearray(), None
    for chunk in chunks:
        held += chunk
        while True:
            if size is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                lengths = [x for x in bytes(held[:end]).split(b"\r\n") if x.lower().startswith(b"content-length:")]
                size = end + 8 + int(lengths[0].split(b":")[1])
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
            size = None
    if held:
        raise ValueError(f"the archive ends within a record ({len(held)} bytes left)")


def inflate(source: BinaryIO) -> Iterator[bytes]:
    """Decompress a gzip file of one or more members in bounded pieces, reading it once."""
    member = zlib.decompressobj(31)
    while data := source.read(CHUNK):
        while data:
            yield member.decompress(data, CHUNK)
            data = member.unconsumed_tail
            if member.eof:
                data, member = member.unused_data, zlib.decompressobj(31)


def page_record(page: pd.Series) -> bytes:
    """A response with the page's payload, or a revisit that names the page holding an equal payload."""
    headers = {
        "WARC-Type": "response" if pd.isna(page.refers_to) else "revisit",
        "WARC-Record-ID": f"<urn:page:{page.page_id}>",
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "X-Payload-Length": str(page.payload_bytes),
        "Content-Type": "application/http; msgtype=response",
    }
    if pd.isna(page.refers_to):
        return record_bytes(headers, HTTP_HEAD + page.html.encode())
    return record_bytes(headers | {"WARC-Refers-To": f"<urn:page:{int(page.refers_to)}>", "WARC-Profile": REVISIT_PROFILE}, HTTP_HEAD)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, html, digest, payload_bytes, refers_to`` rows as gzip streams, one file per partition.

    Returns the paths. A retried task writes a file of its own name, and only the names of tasks that ended well count.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, top = shared_path(folder)
        path = f"{top}/stream-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(path, compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1) as packed:
            for batch in batches:
                for page in batch.itertuples():
                    packed.write(page_record(page))
        yield pd.DataFrame({"path": [path]})

    return store(pages.mapInPandas(write, "path string"), "warc-streams")


def normalise_archives(paths: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive so that every record is a gzip member of its own, with an offset index beside it.

    An archive's stream is inflated once, in pieces, and never held whole; archives are spread over the tasks.
    The index file (``.idx``) has a line ``offset length record-id`` for each record. Returns ``path, n_records``.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, top = shared_path(folder)
        for source in (path for batch in batches for path in batch["path"]):
            path, offset, n = f"{top}/records-{uuid.uuid4().hex}.warc.gz", 0, 0
            with (
                files.open_input_stream(source, compression=None) as stream,
                files.open_output_stream(path, compression=None) as out,
                files.open_output_stream(f"{path}.idx", compression=None) as index,
            ):
                for record in split_records(inflate(stream)):
                    member = gzip.compress(record, 5, mtime=0)
                    out.write(member)
                    name = parse_record(record)[0].get("WARC-Record-ID", "-")
                    index.write(f"{offset} {len(member)} {name}\n".encode())
                    offset, n = offset + len(member), n + 1
            yield pd.DataFrame({"path": [path], "n_records": [n]})

    return store(paths.repartition(max(1, paths.count())).mapInPandas(rewrite, "path string, n_records long"), "warc-files")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read the records of normalised archives through their indexes: type, ids, digest, length and payload.

    Length and digest of a response are those of the payload as read; if its headers say otherwise, the archive is damaged.
    """
    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"

    def page(name: str | None) -> int | None:
        return int(name.removeprefix("<urn:page:").rstrip(">")) if name else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = shared_path(folder)
        names = [c.split()[0] for c in columns.split(", ")]
        for path in (path for batch in batches for path in batch["path"]):
            rows, held = [], 0
            with files.open_input_stream(f"{path}.idx", compression=None) as index:
                entries = index.read().decode().splitlines()
            with files.open_input_file(path) as archive:
                for offset, length, _ in (entry.split(" ", 2) for entry in entries):
                    headers, block = parse_record(gzip.decompress(archive.read_at(int(length), int(offset))))
                    kind, payload = headers["WARC-Type"], block.partition(b"\r\n\r\n")[2]
                    size, digest = int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"].partition(":")[2]
                    if kind == "response" and (size, digest) != (len(payload), hashlib.sha256(payload).hexdigest()):
                        raise ValueError(f"{path}: the payload of {headers['WARC-Record-ID']} is damaged")
                    rows.append((
                        page(headers["WARC-Record-ID"]), size, digest, kind, page(headers.get("WARC-Refers-To")),
                        payload.decode() if kind == "response" else None,
                    ))
                    held += len(block)
                    if held > 8 * CHUNK:
                        yield frame(rows, names)
                        rows, held = [], 0
            yield frame(rows, names)

    def frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

    return archives.repartition(max(1, archives.count())).mapInPandas(read, columns)


def archive_pages(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Write web pages as WARC archives, normalise the archives and read them back.

    ``pages`` has ``page_id`` and ``html``; NULL html is an empty payload, other columns are ignored. Of pages with
    equal payloads of ``least_bytes`` or more, that with the smallest ``page_id`` is a response and the others are
    revisits that refer to it; rows that repeat this ``page_id`` are responses too.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", html.alias("html"), F.sha2(html, 256).alias("digest"), F.octet_length(html).cast("long").alias("payload_bytes"))
    first = (
        pages.filter(F.col("payload_bytes") >= least_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    first = store(first, "warc-first")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    folder = scratch_dir(pages.sparkSession, "warc")
    files, top = shared_path(folder)
    files.create_dir(top)
    pages = pages.join(bounded_broadcast(first), "digest", "left").withColumn("refers_to", refers_to).drop("first")
    return read_archives(normalise_archives(write_archives(pages, folder), folder), folder)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page archived and read back, without the payloads."""
    return archive_pages(read_table(spark, folder, "pages")).drop("payload")
