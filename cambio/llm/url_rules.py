"""Block and allow rules for page addresses, matched with a trie.

The trie descends the labels of a host from the right (``net``, then ``example``) and then
the segments of a path from the left. Every rule is an entry at one node. A page takes the
entry found deepest: the longest host counts first, then the longest path, whatever the
verdicts. The trie is built from the rule list, whose size the caller knows, and is
broadcast to the executors; pages are only mapped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, below a path that starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: The rules of ``page_verdicts``.
PAGE_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


class Node:
    """A node of the trie: what follows by label, by path segment, and the entries here."""

    __slots__ = ("labels", "rule", "segments", "starts")

    def __init__(self) -> None:
        self.labels: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        self.starts: list[tuple[str, Rule]] = []  # rules that end within a segment
        self.rule: Rule | None = None


def segments(path: str) -> list[str]:
    """``/en/a`` as ``/``, ``en/`` and ``a``: what ends with a slash is complete."""
    parts = path.split("/")
    return [part + "/" for part in parts[:-1]] + [part for part in parts[-1:] if part]


def build_trie(rules: Iterable[Rule]) -> Node:
    """The trie of the rules. Of two rules for the same host and path, the later one holds."""
    root = Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.translate(str.maketrans(UPPER, LOWER)).split(".")):
            node = node.labels.setdefault(label, Node())
        parts = segments(rule.path)
        partial = parts.pop() if parts and not parts[-1].endswith("/") else None
        for part in parts:
            node = node.segments.setdefault(part, Node())
        if partial is None and parts:
            node.rule = rule
        else:  # the empty path fits any path
            node.starts = [x for x in node.starts if x[0] != (partial or "")] + [(partial or "", rule)]
    return root


def path_rule(node: Node, parts: list[str]) -> Rule | None:
    """The deepest entry along a path, below the node of a host."""
    found = None
    for i in range(len(parts) + 1):
        rest = parts[i] if i < len(parts) else ""
        fits = [x for x in node.starts if rest.startswith(x[0])]
        if fits:
            found = max(fits, key=lambda x: len(x[0]))[1]
        following = node.segments.get(rest) if rest else None
        if following is None:
            break
        node = following
        found = node.rule or found
    return found


def match(root: Node, host: str, path: str) -> Rule | None:
    """The rule with the longest host, and then the longest path, that fits."""
    node, found, parts = root, None, segments(path)
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        found = path_rule(node, parts) or found
    return found


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Iterable[Rule], key: str = "page_id", url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """For each row of ``pages``: its key, host, path, the rule that holds and its verdict.

    A null address, or one without ``://``, has an empty host and path. Where no rule fits,
    ``rule`` is null and the verdict is ``otherwise``. Repeated rows stay, and other columns
    of ``pages`` are not carried.
    """
    trie = pages.sparkSession.sparkContext.broadcast(tuple(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        root = build_trie(trie.value)
        for hosts, paths in batches:
            found = [match(root, host, path) for host, path in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(
                {"rule": [x and x.name for x in found], "verdict": [x.verdict if x else otherwise for x in found]},
                dtype=object,
            )

    parts = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    return parts.withColumn("found", judge("host", "path")).select(key, "host", "path", "found.rule", "found.verdict")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page judged by ``PAGE_RULES``."""
    return judge_urls(read_table(spark, tables_dir, "pages"), PAGE_RULES)
