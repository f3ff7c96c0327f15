"""URL filters: allow and block entries for hosts and paths in one trie, the longest match decides."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.session import read_table

#: Entries that a filter may have; every worker holds the whole trie.
MOST_RULES = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """An entry for a host with all its subdomains, and for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class Node:
    """What follows a run of host labels or path segments, and the rules whose last, open segment starts here."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    rules: dict[str, Rule] = field(default_factory=dict)
    longest: int = 0

    def rule_for(self, segment: str) -> Rule | None:
        """The rule whose open segment is the longest start of this one."""
        starts = (segment[:n] for n in range(min(len(segment), self.longest), -1, -1))
        return next((self.rules[start] for start in starts if start in self.rules), None)


class UrlTrie:
    """Rules by the labels of their host from the last to the first, then by the segments of their path.

    The last segment of a rule's path is open: ``/en/1`` also fits ``/en/12``. Of two rules for the same host and path,
    the one that blocks stays.
    """

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.root = Node()
        for rule in rules:
            node = self.root
            for label in self.reversed_labels(rule.host.translate(str.maketrans(UPPER, LOWER))):
                node = node.labels.setdefault(label, Node())
            *whole, last = rule.path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, Node())
            if last not in node.rules or rule.verdict == "block":
                node.rules[last], node.longest = rule, max(node.longest, len(last))

    @staticmethod
    def reversed_labels(host: str) -> list[str]:
        return host.split(".")[::-1] if host else []

    def longest_match(self, host: str, path: str) -> Rule | None:
        """The rule with the most labels of the host and, among those, the longest path; None if none fits."""
        hosts = [self.root]
        for label in self.reversed_labels(host):
            if (node := hosts[-1].labels.get(label)) is None:
                break
            hosts.append(node)
        segments = path.split("/")
        for node in reversed(hosts):
            best = None
            for segment in segments:
                best = node.rule_for(segment) or best
                if (node := node.segments.get(segment)) is None:
                    break
            if best:
                return best
        return None


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both are empty if it is NULL or has no ``://``."""
    rest = F.when(url.contains("://"), F.substr(url, F.locate("://", url) + 3)).otherwise("")
    host, path = (F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", group) for group in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def filter_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """Judge every page by its URL: ``page_id, host, path, rule, verdict``.

    ``pages`` has ``page_id, url``. ``rule`` is the host and path of the longest match, with the host before the path;
    where no rule fits, it is NULL and the verdict is ``otherwise``. Ports and user names belong to the host as written. Repeated
    rows are judged alike and other columns are ignored. The rules go to every worker, so there may be ``MOST_RULES``.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} fit into every worker")
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [trie.value.longest_match(host, path) for host, path in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(
                [(rule.host + rule.path, rule.verdict) if rule else (None, otherwise) for rule in found], columns=["rule", "verdict"], dtype=object
            )

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parts.withColumn("judged", judge("host", "path")).select("page_id", "host", "path", "judged.rule", "judged.verdict")


#: Sections of example sites: language editions that are kept or dropped.
RULES = [
    Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of ``RULES`` on every page."""
    return filter_urls(read_table(spark, folder, "pages"), RULES)
