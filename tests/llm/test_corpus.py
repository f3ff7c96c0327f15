"""Corpus operators against plain Python versions, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from refcurate.llm import (
    decontamination, licenses, mixing, near_duplicates, repeated_passages, secrets, sharding, tokens, warc,
)
from refcurate.llm.common import shared_path
from refcurate.llm.elias_fano import EliasFano
from refcurate.session import scratch_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_words long, size long"


def invented(seed: int, n: int) -> str:
    """Made-up words for the tests."""
    random = Random(seed)
    return " ".join("".join(random.choices("abcdeéfghiklmnoprstuw", k=random.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    passage = invented(1, 40)
    texts = [
        invented(2, 300), invented(3, 200) + "\n" + passage, passage + "\n" + invented(4, 150), invented(2, 300), None, "", " \n\t ", "one two",
        "x" * 400, "ab\n" * 200, invented(5, 30_000), invented(2, 300).replace("a", "a", 1) + " end", passage.upper(), "ß\0ü" * 80, invented(6, 12),
    ]
    return [(i, t, ("en", "de", None)[i % 3], ("web", None, "books", "")[i % 4], i, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Rows whose extra columns are named like results."""
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def by_id(df):
    return {r[0]: r for r in df.collect()}


@pytest.mark.parametrize("variants", [1024, 1])
def test_repeated_passages(docs, rows, empty, variants, monkeypatch):
    monkeypatch.setattr(repeated_passages, "VARIANTS", variants)
    seen, got = set(), by_id(repeated_passages.remove_repeated_passages(docs.union(docs.filter("doc_id in (2, 11)"))))
    for name, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = True
            seen.add(part)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert tuple(got[name]) == (name, len(data), int(gone.sum()), spans, kept)
    assert repeated_passages.remove_repeated_passages(empty).isEmpty()


def test_suffix_family_keeps_few_levels():
    family, random, seen = repeated_passages.SuffixFamily(), Random(3), set()
    for _ in range(60):
        batch = [str(random.randint(0, 3000)).encode() for _ in range(50)]
        want = [x in seen or x in batch[:i] for i, x in enumerate(batch)]
        assert family.add(np.array(batch, "S100")).tolist() == want
        seen |= set(batch)
    assert len(family.levels) <= 10


def test_parts_of_a_long_text_hold_every_string_once(monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 256)
    text = invented(8, 400)
    batch = pa.record_batch([pa.array([1, 2]), pa.array(["x" * 150, text])], ["doc_id", "text"])
    found = [divmod(p, repeated_passages.PACK) for part in repeated_passages.places(iter([batch])) for d, p in zip(part["doc_id"].to_pylist(), part["place"].to_pylist(), strict=True) if d == 2]
    assert sorted(x for start, n in found for x in range(start, start + n)) == list(range(len(text.encode()) - 99))


def test_secrets(spark, empty):
    # made-up credentials
    texts = ['x token = "abcdef123" Password:short API_KEY=abcdefg', "AKIA" + "A1B2" * 4 + " é " + "0a" * 12, None, "ordinarywordsthatrunonandonandon", "k Zx9Qw3Er7Ty1Ui5Op2As8Df4Gh6Jk0Lz"]
    got = by_id(secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 0.5))
    spans = {i: [(secrets.KINDS[s.kind], texts[i][s.start : s.end]) for s in r.spans] for i, r in got.items()}
    assert spans[0] == [("assign", 'token = "abcdef123'), ("assign", "API_KEY=abcdefg")]
    assert spans[1] == [("access", "AKIA" + "A1B2" * 4), ("hex", "0a" * 12)]
    assert spans[2] == spans[3] == [] and [k for k, _ in spans[4]] == ["random"]
    assert secrets.find_secrets(empty).isEmpty()


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
def test_secrets_of_one_case(spark, letters):
    # made-up keys of digits and letters of one case; the limit on false finds lets 94 in 100 of this length through
    keys = ["".join(Random(seed).choices(letters + "0123456789", k=32)) for seed in range(300)]
    got = by_id(secrets.find_secrets(spark.createDataFrame([(i, f"the key {x} works") for i, x in enumerate(keys)], "doc_id long, text string")))
    assert sum([keys[i]] == [f"the key {keys[i]} works"[s.start : s.end] for s in r.spans] for i, r in got.items()) >= 270


def test_secrets_after_names(spark):
    # made-up credentials
    values = ["".join(Random(seed).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=n)) for seed, n in ((3, 40), (2, 86))]
    texts = [f"export AWS_SECRET_ACCESS_KEY={values[0]}", f"Name=x;AccountKey={values[1]}==;End=y"]
    got = by_id(secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [[texts[i][s.start : s.end] for s in got[i].spans] for i in range(2)] == [[values[0]], [values[1] + "=="]]


def test_licenses_are_told_apart():
    header = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    cases = {
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"], "Released under the BSD License.": ["LicenseRef-BSD"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"], header.format("General Public License", 3): ["GPL-3.0"],
        header.format("Lesser General Public License", 3): ["LGPL-3.0"], "SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
        licenses.TEMPLATES["BSD-2-Clause"][0]: ["BSD-2-Clause"], licenses.TEMPLATES["BSD-3-Clause"][0]: ["BSD-3-Clause"],
    }
    batch = pa.record_batch([pa.array(range(len(cases))), pa.array([re.sub(r"[\[\]]", "", text) for text in cases])], ["doc_id", "text"])
    found = next(licenses.scan(iter([batch]), licenses.TEMPLATES, 0.8))["licenses"].to_pylist()
    assert [[x["license"] for x in row] for row in found] == list(cases.values())


def test_every_statement_is_looked_at():
    cases = {
        "License: MIT released under the terms below. " + invented(7, 40) + " Released under the MIT License. " + invented(8, 9): ["MIT"],
        "The license. Released under terms, MIT, or under the MIT License as the authors chose.": ["MIT"],
        "MIT OR Apache-2.0": ["Apache-2.0", "MIT"], "name: made-up\nlicense: mit\n": ["MIT"], 'license = "BSD"': ["LicenseRef-BSD"],
        "The license under which MIT, the university, works": [], "apache or mit": [],
    }
    batch = pa.record_batch([pa.array(range(len(cases))), pa.array(list(cases))], ["doc_id", "text"])
    found = next(licenses.scan(iter([batch]), licenses.TEMPLATES, 0.8))["licenses"].to_pylist()
    assert [[x["license"] for x in row] for row in found] == list(cases.values())
    template, phrases = licenses.parse("under the [MIT License]")
    text = ("the mit under license " * 20 + "under the mit license " + "license mit the under " * 20).split()
    assert any(licenses.holds(pairs := licenses.align(text[a:b], template), phrases) and len(pairs) == 4 for a, b in licenses.good_parts(text, template, phrases, 0.8))


def test_licenses(spark, empty):
    notice = re.sub(r"[\[\]]", "", licenses.TEMPLATES["MIT"][1])
    texts = [invented(1, 500) + " Licensed under the Apache License, Version 2.0. " + invented(2, 400), notice.replace("granted", "given"), None, "the license", invented(3, 50)]
    got = by_id(licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [[x.license for x in got[i].licenses] for i in range(5)] == [["Apache-2.0"], ["MIT"], [], [], []]
    assert licenses.align("a b x c d".split(), "a b c d".split()) == [(0, 0), (1, 1), (3, 2), (4, 3)]
    assert licenses.find_licenses(empty).isEmpty()


def test_contamination(spark, docs, rows, empty):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    items = [(1, invented(1, 40)), (2, "one two"), (3, None), (10, invented(5, 30)), (10, "...")]
    wanted = defaultdict(set)
    for item, text in items:
        words = find((text or "").translate(low))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            wanted[tuple(words[i : i + n])].add(str(item))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontamination.find_contamination(docs, table))
    for name, text, *_ in rows:
        words, hit, found = find((text or "").translate(low)), set(), set()
        for n in {len(w) for w in wanted}:
            for i in range(len(words) - n + 1):
                if own := wanted.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        assert tuple(got[name]) == (name, len(words), len(hit), sorted(found))
    assert decontamination.find_contamination(empty, table).isEmpty()


def test_shards_are_even_and_keep_equal_texts(docs, rows, empty):
    got = by_id(sharding.shard_documents(docs, shards=3, items_per_shard=4))
    assert len({got[i].shard for i in (0, 3)}) == 1 and len({got[i].shard for i in (4, 5)}) == 1
    for shard in range(3):
        own = sorted(r.slot for r in got.values() if r.shard == shard)
        assert own == list(range(len(own)))
    assert all(got[i].text_crc32 == zlib.crc32((t or "").encode()) for i, t, *_ in rows)
    assert sharding.longest_first([(5, "a"), (4, "b"), (3, "c"), (3, "d")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}
    assert sharding.shard_documents(empty).isEmpty()


def test_mix_reaches_targets(docs, rows, empty):
    got = mixing.mix_documents(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(WORDS.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, target, total = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, sum(sizes.values())
    while True:  # fill sources up until none is above its limit
        rest = {s: w for s, w in weights.items() if s not in target}
        share = {s: (total - sum(target.values())) * w / sum(rest.values()) for s, w in rest.items()}
        full = {s: 3 * sizes[s] for s in rest if share[s] > 3 * sizes[s]}
        if not full:
            target |= share
            break
        target |= full
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - target[s]) <= 2 + total / 65536 for s in target)
    assert mixing.mix_documents(empty).isEmpty()


def test_archives_round_trip(spark, empty):
    page = "<p>" + "é" * 80
    pages = [(3, page), (1, page), (2, "short"), (4, "short"), (5, None), (6, "\r\n\r\nContent-Length: 7\r\n" + "y" * 3_000_000)]
    got = by_id(warc.archive_pages(spark.createDataFrame(pages, "page_id long, html string")))
    for name, html in pages:
        data = (html or "").encode()
        kind, first = ("revisit", 1) if name == 3 else ("response", None)
        assert tuple(got[name]) == (name, len(data), hashlib.sha256(data).hexdigest(), kind, first, None if first else html or "")
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, html string")).isEmpty()


def test_near_duplicates(spark, empty):
    base = invented(7, 300).split()
    copies = [" ".join([*base[: 7 * i], "changed", *base[7 * i + 1 :]]) for i in range(30)]
    texts = [*copies, re.sub("[a-z]", lambda m: m[0].upper(), " ".join(base)), invented(8, 300), None, "", "one two", "One  two", "two one", " ".join(base[:150])]
    got = by_id(near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].class_id for i in range(len(texts))] == [0] * 31 + [31, 32, 32, 34, 34, 36, 37]
    assert near_duplicates.near_duplicate_classes(empty).isEmpty()


def test_near_duplicates_in_large_groups_match_all_pairs(spark):
    random, base = Random(3), invented(9, 200).split()
    texts = []
    for i in range(80):
        words = list(base)
        for at in random.sample(range(len(words)), i % 16):
            words[at] = f"edit{i}"
        texts.append(" ".join(words))
    coded = [text.encode() for text in texts]
    keys, first, _ = near_duplicates.shingles(np.frombuffer(b"".join(coded), np.uint8), np.cumsum([0, *map(len, coded)]))
    runs = [(keys[a:b] >> np.uint64(32)).astype("<u4") for a, b in zip(first, first[1:])]
    expected = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_duplicates.aligned_similarity(runs[i], runs[j]):
                low, high = sorted([expected[i], expected[j]])
                expected = [low if c == high else c for c in expected]
    assert 1 < len(set(expected)) < len(texts)
    got = by_id(near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].class_id for i in range(len(texts))] == expected


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 2**40], sorted(Random(1).choices(range(10**7), k=3000))])
def test_elias_fano(values):
    coded, end = EliasFano.from_bytes(data := EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    assert end == len(data) and coded.decode().tolist() == values
    assert [coded.select(i) for i in range(0, len(values), 7)] == values[::7]


def test_token_files(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files, top = shared_path(folder := scratch_dir(spark, "token-test"))
    files.create_dir(top)
    got, start = by_id(tokens.read_token_files(tokens.write_token_files(docs, folder, path, 2, by_word=True, file_bytes=100_000))), 0
    for name, text, *_ in rows:
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(got[name]) == (name, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert tokens.read_token_files(tokens.write_token_files(empty, folder, path, 2)).isEmpty()


def test_pipeline_keeps_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and not kept.isEmpty() and kept.join(docs, "doc_id", "left_anti").isEmpty()
        assert name == "source mix" or kept.count() < docs.count()  # the mix may repeat documents
