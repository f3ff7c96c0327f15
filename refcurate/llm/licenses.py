"""License scans by patience alignment of documents with license texts."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from refcurate.llm.license_texts import all_templates
from refcurate.session import read_table

WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")

#: License statements by SPDX id; words in brackets must be found as they are.
TEMPLATES = all_templates()
#: Words so frequent in English that a text is not looked at for them alone.
COMMON = frozenset("a all and any are as at be by for from in is it no of on or shall so that the this to under use whom with work".split())


def align(text: Sequence[str], template: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of equal words in the order of both, by patience alignment.

    Words that occur once in either part are anchors; of their pairs, the longest run that rises in both is kept, and the
    gaps between are aligned in the same way. Equal words at the ends of a gap need no anchor.
    """
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        left, right = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {template[j]: j for j in range(b, b_end) if right[template[j]] == 1}
        tops: list[int] = []
        chain: list[tuple[int, int, int]] = []  # place in the text, in the template, index of the one before
        last: list[int] = []
        for i in range(a, a_end):
            if left[text[i]] == 1 and text[i] in place:
                j = place[text[i]]
                pile = bisect_left(tops, j)
                chain.append((i, j, last[pile - 1] if pile else -1))
                tops[pile : pile + 1], last[pile : pile + 1] = [j], [len(chain) - 1]
        at = last[-1] if last else -1
        while at >= 0:
            i, j, at = chain[at]
            pairs.append((i, j))
            gaps.append((i + 1, a_end, j + 1, b_end))
            a_end, b_end = i, j
        if last:
            gaps.append((a, a_end, b, b_end))
    return sorted(pairs)


def parse(text: str) -> tuple[list[str], list[range]]:
    """The words of a template, and the places of those in each pair of brackets."""
    words: list[str] = []
    phrases = []
    for i, part in enumerate(re.split(r"[\[\]]", text.lower())):
        start = len(words)
        words += WORD.findall(part)
        if i % 2:
            phrases.append(range(start, len(words)))
    return words, phrases


def holds(pairs: Sequence[tuple[int, int]], phrases: Sequence[range]) -> bool:
    """Whether all words of each phrase are aligned, and with neighbours."""
    places = {b: a for a, b in pairs}
    return all(places.get(b, -1) - places.get(phrase[0], -1) == b - phrase[0] and b in places for phrase in phrases for b in phrase)


def good_parts(words: Sequence[str], template: Sequence[str], phrases: Sequence[range], least: float) -> Iterator[tuple[int, int]]:
    """Where ``words`` may hold the template: the best part, then every other one with enough of its words.

    A stretch of half again the template's length is moved along the text, and the template's words in it are counted;
    those of phrases count first. The best part has room for inserted words. The others follow the stretch closely,
    since statements beside each other repeat the words that alignment starts from.
    """
    wanted, width = Counter(template), len(template) * 3 // 2
    weight = dict.fromkeys(template, 1) | {template[b]: len(template) for phrase in phrases for b in phrase}
    fixed = sum(map(len, phrases))
    enough = fixed * len(template) + max(0, least * len(template) - fixed)
    step = max(1, width // 8)
    good: dict[int, tuple[int, int]] = {}  # the best score and its place among each ``step`` places
    held: Counter[str] = Counter()
    most, at, score = -1, 0, 0
    for i, word in enumerate(words):
        if word in wanted:
            score += weight[word] * (held[word] < wanted[word])
            held[word] += 1
        if i >= width and (old := words[i - width]) in wanted:
            held[old] -= 1
            score -= weight[old] * (held[old] < wanted[old])
        if score > most:
            most, at = score, i
        if score >= enough and word in wanted and score > good.get(i // step, (0, 0))[0]:
            good[i // step] = score, i
    yield max(0, at - 2 * width + 1), min(len(words), at + width)
    for _, i in good.values():
        yield max(0, i - width - step + 1), min(len(words), i + step)


def scan(batches: Iterator[pa.RecordBatch], templates: Mapping[str, Sequence[str]], least: float) -> Iterator[pa.RecordBatch]:
    parts = [(name, *parse(text)) for name, texts in templates.items() for text in texts]
    telling = [set(words) - COMMON for _, words, _ in parts]
    needed = [{words[b] for phrase in phrases for b in phrase} for _, words, phrases in parts]
    everything = set().union(*telling, *needed)
    kinds = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        found = []
        for text in batch["text"].to_pylist():
            best: dict[str, dict] = {}
            lower = (text or "").lower()
            words = WORD.findall(lower)
            present = everything.intersection(words)
            for at, (name, template, phrases) in enumerate(parts) if present else ():
                if not needed[at] <= present or len(present & telling[at]) < len(telling[at]) - (1 - least) * len(template):
                    continue  # too many of the template's words are missing
                for a, b in good_parts(words, template, phrases, least):
                    pairs = align(words[a:b], template)
                    coverage = len(pairs) / len(template)
                    if coverage >= least and holds(pairs, phrases):
                        if coverage > best.get(name, {"coverage": 0})["coverage"]:
                            best[name] = {"license": name, "coverage": coverage, "start": a + pairs[0][0], "end": a + pairs[-1][0] + 1}
                        break
            found.append(sorted(best.values(), key=lambda x: (x["start"], x["license"])))
        yield pa.record_batch([batch["doc_id"], pa.array(found, pa.list_(kinds))], ["doc_id", "licenses"])


def find_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licenses that each document states: ``doc_id`` and ``licenses``, an array of ``license, coverage, start, end``.

    A license is found if patience alignment covers at least ``least`` of the words of one of its ``templates`` in
    order, and all words that the template has in brackets, side by side; ``start`` and ``end`` count words of letters and digits. A license
    stated several times is returned once. ``docs`` has ``doc_id, text``; NULL and empty texts state none, repeated rows are scanned alike, and other
    columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: scan(batches, templates, least),
        "doc_id long, licenses array<struct<license string, coverage double, start long, end long>>",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses stated in every document."""
    return find_licenses(read_table(spark, folder, "documents"))
