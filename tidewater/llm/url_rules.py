"""Allow and block rules for URLs, matched in a trie over host labels and path segments."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str = ""


_UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path): what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower
    case, then up to ``?``, ``#`` or the end. Without ``://`` both are empty."""
    found = _URL.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


class RuleTrie:
    """Rules by reversed host labels, then by path segments.

    A rule fits its host and all subdomains if the URL's path starts with the rule's. Of the rules
    that fit, the one with the longest host and path together wins, and a block beats an allow of
    the same host and path."""

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for rule in sorted(set(rules), key=lambda r: r.verdict == "block"):  # a block replaces an allow
            node = self.root
            for label in reversed(rule.host.translate(_UPPER).split(".")):
                node = node.setdefault(("label", label), {})
            *whole, last = rule.path.split("/")
            for segment in whole:
                node = node.setdefault(("segment", segment), {})
            node.setdefault("ends", {})[last] = rule

    def match(self, host: str, path: str) -> Rule | None:
        best, segments, node = None, path.split("/"), self.root
        for label in reversed(host.split(".")):
            node = node.get(("label", label))
            if node is None:
                break
            inner = node
            for segment in segments:
                for start, rule in inner.get("ends", {}).items():
                    if segment.startswith(start) and (best is None or len(rule.host + rule.path) > len(best.host + best.path)):
                        best = rule
                inner = inner.get(("segment", segment))
                if inner is None:
                    break
        return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """Judge every ``url`` by the rule that fits it best: (page_id, host, path, rule, verdict).

    Where no rule fits, which includes null and malformed URLs, ``rule`` is null and the verdict is
    ``default``. Rules are a list that the caller holds in memory, so their trie is small enough to
    send to each executor. One row returns for each row of ``pages``; only two columns are read.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(u) for u in batch.column("url").to_pylist()]
            found = [trie.value.match(*p) for p in parts]
            yield pa.RecordBatch.from_arrays([
                batch.column("page_id"), pa.array([h for h, _ in parts], pa.string()), pa.array([p for _, p in parts], pa.string()),
                pa.array([r and r.host + r.path for r in found], pa.string()), pa.array([r.verdict if r else default for r in found], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return pages.selectExpr("CAST(page_id AS long) page_id", "CAST(url AS string) url").mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string")
