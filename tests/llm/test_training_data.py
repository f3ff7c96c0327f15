"""Infilling texts, URL filters and hard negatives against plain Python versions, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from refcurate.llm import hard_negatives, infilling, url_filters
from refcurate.llm.boundary_sets import BITMAP_BYTES, BoundarySet
from refcurate.llm.url_filters import Rule

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize("kinds,offsets", [
    (["array"], np.array([0, 3, 70, 65_535])),
    (["runs", "array"], np.concatenate([np.arange(50, 9_000), [65_536, 65_540]])),
    (["bitmap", "runs", "array"], np.concatenate([np.arange(0, 65_536, 3), np.arange(70_000, 71_000), np.arange(72_000, 90_000), [1 << 20]])),
    ([], np.zeros(0, int)),
])
def test_boundary_sets_select(kinds, offsets):
    found = BoundarySet.of(offsets)
    assert [kind for kind, _ in found.containers] == kinds and len(found) == len(offsets)
    assert [found.select(k) for k in range(len(offsets))] == offsets.tolist()
    assert all(data.nbytes <= BITMAP_BYTES for _, data in found.containers)
    with pytest.raises(IndexError):
        found.select(len(offsets))


def infilled(name, text):
    """Tokens, form, characters of prefix and middle, and output, step by step."""
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if name is None else name}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), form, len(prefix), len(middle), output


def test_infilling(spark):
    random = Random(4)
    texts = [None, "", " ", "a", " a\n", "é 日本\u00a0x 𝒳y  ", "has <P> in it", "<", "a < b <S", "P> x", " ".join("ab" * 9 for _ in range(40_000))]
    texts += ["".join(random.choices("ab é\n\t<>SPM", k=random.randint(0, 60))) for _ in range(200)]
    rows = [(i, t, "x") for i, t in enumerate(texts * 4)] + [(None, "one two three", None), (7, texts[7], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    got = infilling.to_infilling(docs).withColumn("restored", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    by_text = {name: text for name, text, _ in rows}
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r)[1:6] == infilled(r.doc_id, by_text[r.doc_id]) and r.restored == (by_text[r.doc_id] or "")
    assert infilling.to_infilling(docs.limit(0)).isEmpty()


def judged(url, rules):
    """Host, path and the rule with the longest host and path, by trying all rules."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [r for r in rules if (not r.host or host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: (r.host.count(".") + bool(r.host), len(r.path), r.verdict == "block"), default=None)
    return host, path, best.host + best.path if best else None, best.verdict if best else "allow"


def test_url_filters(spark):
    rules = [*url_filters.RULES, Rule("block", "b.org", ""), Rule("allow", "b.org", "/en/12/x"), Rule("allow", "a.b.org", "/en/"), Rule("block", "a.b.org", "/en/")]
    hosts = ["example.org", "m.Example.ORG", "notexample.org", "org", "x.com", "com", "b.org", "a.b.org", "c.a.b.org", "b.org:80", ".org", "", "ÉX.org", "x.net"]
    ends = ["", "/", "/es", "/es/", "/es/a?x=/en/", "/en/1", "/en/12/x/y", "/en/12/", "/en/2#/es/", "?a://b.com/de/", "/de/", "/fr/a/b", "//es/", "/" + "long" * 5000]
    urls = [None, "", "example.org/es/", "://", *(f"http://{h}{e}" for h in hosts for e in ends)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(5, urls[5], None)], "page_id long, url string, host string")
    got = url_filters.filter_urls(pages, rules).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        assert tuple(r)[1:] == judged(urls[r.page_id], rules), urls[r.page_id]
    assert {r.verdict for r in url_filters.filter_urls(pages, [], "block").collect()} == {"block"}
    assert url_filters.filter_urls(pages.limit(0), rules).isEmpty()


def all_negatives(rows, is_anchor):
    """Anchors, positives and negatives by comparing all rows."""
    rows = {v: (label, [int(np.floor(256 * np.float32(x).astype(float))) for x in e]) for v, label, e in rows}
    found = set()
    for anchor, (label, vector) in rows.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, e)), v, own == label) for v, (own, e) in rows.items() if v != anchor)
        for p, positive, _ in [x for x in scored if x[2]][:5]:
            near = [(v, -s) for s, v, same in scored if not same and -80 * p <= -100 * s <= -100 * p][:5]
            found |= {(anchor, positive, rank, v, -p, s) for rank, (v, s) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("dims,spread", [(3, 0.02), (8, 1.0), (1, 0.5)])
def test_hard_negatives(spark, dims, spread, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    random = np.random.default_rng(dims)
    rows = [(i, int(random.integers(0, 4)), (random.normal(size=dims) * spread + 0.1).tolist()) for i in range(700)]
    rows += [(700, 1, [0.0] * dims), (701, 1, rows[3][2]), (702, 2, rows[3][2]), (710, 9, rows[3][2])]
    odd = [(703, None, [1.0] * dims), (704, 1, None), (705, 1, [None] * dims), (706, 1, [float("nan")] * dims), (720, 1, [float("inf")] * dims), (None, 1, [1.0] * dims)]
    table = spark.createDataFrame([(*r, 1) for r in [*rows, *odd, rows[10]]], "vec_id long, label int, embedding array<float>, rank int").repartition(3)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == all_negatives(rows, lambda v: v % 10 == 0)


def test_hard_negatives_of_few_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(none, F.col("vec_id") >= 0).isEmpty()
    uneven = spark.createDataFrame([(1, 0, [1.0]), (2, 0, [1.0, 1.0]), (3, 1, [0.9, 1e30])], none.schema)
    got = hard_negatives.hard_negatives(uneven, F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 65_536, 256 * 230)]


def test_sorted_lists_stop_early():
    random = np.random.default_rng(1)
    vectors = np.floor(random.normal(size=(5000, 4)) * 100)
    lists, anchor = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000, int), vectors), vectors[0]
    found = lists.search(anchor, np.ones(5000, bool), [hard_negatives.Found.empty(-np.inf, np.inf)], 5)[0]
    assert found.scores.tolist() == np.sort(vectors @ anchor)[::-1][:5].tolist()
    assert lists.depth_below(anchor, found.least(5), 1) < 2500
