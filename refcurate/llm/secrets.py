"""Secret scans: patterns of known credentials, and a battery of randomness tests for all other long tokens."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.llm.common import store
from refcurate.session import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: All other patterns lie within a run of these characters. ``=`` pads its end; before a value it ends the name.
LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Encodings from the smallest alphabet to the largest; a token has the first that holds all its characters.
ALPHABETS = (
    "0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
#: How often neighbours in written words differ in kind (capital, small letter, digit, sign).
CHANGE_RATE = 0.05
CLASS = np.array([1 if chr(c).islower() else 2 if chr(c).isupper() else 3 if chr(c).isdigit() else 0 for c in range(128)])


def looks_random(token: str, level: float = 0.001) -> bool:
    """Whether no test of the battery rejects that the symbols were drawn evenly and independently.

    Chi-squared for even use of the inferred encoding's alphabet, runs above and below its middle, and correlation
    of neighbours; each is compared with the normal distribution at ``level``.
    """
    body = token.rstrip("=")
    alphabet = next((a for a in ALPHABETS if set(body) <= set(a)), None)
    n = len(body)
    if alphabet is None or n < 16:
        return False
    k, values = len(alphabet), np.array([alphabet.index(c) for c in body])
    chi = k / n * float((np.bincount(values, minlength=k).astype(float) ** 2).sum()) - n
    even = (chi - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)
    above = values >= k / 2
    high = int(above.sum())
    low = n - high
    if not high or not low:
        return False
    expected = 1 + 2 * high * low / n
    spread = math.sqrt(max(1e-9, (expected - 1) * (expected - 2) / (n - 1)))
    runs = abs(1 + int((above[1:] != above[:-1]).sum()) - expected) / spread
    centred = values - values.mean()
    serial = abs(float((centred[1:] * centred[:-1]).sum() / max(1e-9, (centred**2).sum()))) * math.sqrt(n)
    return math.erfc(even / math.sqrt(2)) / 2 >= level and all(math.erfc(z / math.sqrt(2)) >= level for z in (runs, serial))


def surprise(token: str) -> float:
    """Minus log of a bound on the chance that written words change so often between kinds of characters."""
    kinds = CLASS[np.frombuffer(token.encode(), np.uint8)]
    n = len(token) - 1
    rate = float((kinds[1:] != kinds[:-1]).sum()) / n
    if rate <= CHANGE_RATE:
        return 0.0
    rest = (1 - rate) * math.log((1 - rate) / (1 - CHANGE_RATE)) if rate < 1 else 0.0
    return n * (rate * math.log(rate / CHANGE_RATE) + rest)


def find_spans(text: str) -> tuple[list[dict], list[dict]]:
    """Spans of the known patterns, and the other long tokens with their surprise if the battery passes them."""
    found, others = [], []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    runs = list(LONG_RUN.finditer(text))
    for run in runs:
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, run.start(), run.end())]
    for run in runs:
        if not any(start < run.end() and run.start() < end for start, _, end in found):
            score = surprise(run[0])
            others.append({"start": run.start(), "kind": 3, "end": run.end(), "score": score if score and looks_random(run[0]) else 0.0})
    return [{"start": a, "kind": k, "end": b} for a, k, b in sorted(found)], others


SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
SCORED = pa.struct([*SPAN, ("score", pa.float64())])


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [find_spans(text or "") for text in batch["text"].to_pylist()]
        yield pa.record_batch(
            [batch["doc_id"], pa.array([p[0] for p in pairs], pa.list_(SPAN)), pa.array([p[1] for p in pairs], pa.list_(SCORED))],
            ["doc_id", "known", "others"],
        )


def length_band(token: Column) -> Column:
    """Tokens of 20-39, 40-79, 80-159 ... characters are judged apart."""
    return F.floor(F.log2((token["end"] - token["start"]) / 20)).cast("int")


def discovery_limits(others: DataFrame, false_share: float) -> dict[int, float]:
    """The least surprise per length band at which at most ``false_share`` of the finds are expected to be false.

    Benjamini-Hochberg over all tokens of the corpus: among m tokens, k of them with a surprise of s or more, s is high
    enough if m * exp(-s) / k is at most the share. Surprises are counted in tenths up to 100, so the table is small.
    """
    tokens = others.select(F.explode("others").alias("token")).select(
        length_band(F.col("token")).alias("band"), F.floor(F.least(F.col("token.score"), F.lit(100)) * 10).alias("tenths")
    )
    rows = tokens.groupBy("band", "tenths").count().collect()  # at most 1,001 rows for each doubling of the length
    limits = {}
    for band in {r.band for r in rows}:
        own = sorted(((r.tenths / 10, r["count"]) for r in rows if r.band == band), reverse=True)
        total, found = sum(n for _, n in own), 0
        for score, n in own:
            found += n
            if score and total * math.exp(-score) <= false_share * found:
                limits[band] = score
    return limits


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, false_share: float = 0.001) -> DataFrame:
    """Find credentials in every document.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id, known, spans``: arrays of ``start, kind, end`` in code
    points by start, then kind (an index into ``KINDS``). ``known`` are the matches of the patterns; ``spans`` adds long
    tokens that pass the randomness battery and whose mix of characters is rarer than in written words, with at most
    ``false_share`` false finds expected per length band. NULL texts have none, repeated rows are scanned alike,
    other columns are ignored.
    """
    found = store(
        docs.select("doc_id", "text").mapInArrow(
            scan, "doc_id long, known array<struct<start long, kind int, end long>>, others array<struct<start long, kind int, end long, score double>>"
        ),
        "secrets",
    )
    limits = discovery_limits(found, false_share)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None).cast("map<int,double>")
    random = F.filter("others", lambda s: F.coalesce(s["score"] >= F.element_at(limit, length_band(s)), F.lit(False)))
    random = F.transform(random, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", "known", F.array_sort(F.concat("known", random)).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each known kind, a digest of their spans, and all spans."""

    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.col("known")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )
