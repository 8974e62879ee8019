"""URL allow and block lists, matched through a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALLOW, BLOCK = "allow", "block"


def host_and_path(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty without ``://`` or URL."""
    after = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"(?s)^([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)


def _new_node() -> dict:
    return {"labels": {}, "segments": {}, "open": []}


class RuleTrie:
    """Rules by host labels from the right, then by whole path segments.

    A rule whose path ends inside a segment (``/en/1``) waits at the node of its whole
    segments with the rest (``1``), which the URL's next segment must start with.  A rule
    for a longer host wins over one for a shorter host, then the longer path wins; of two
    entries for the same host and path, the later one stands."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.root = _new_node()
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node["labels"].setdefault(label, _new_node())
            *whole, rest = path.split("/")
            for segment in whole:
                node = node["segments"].setdefault(segment, _new_node())
            node["open"] = [r for r in node["open"] if r[0] != rest]
            node["open"].append((rest, host + path, verdict))
            node["open"].sort(key=lambda r: -len(r[0]))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning rule's text and verdict, or None."""
        found, node = None, self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node["labels"].get(label)
            if node is None:
                break
            found = self._match_path(node, segments) or found
        return found

    @staticmethod
    def _match_path(node: dict, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            for rest, rule, verdict in node["open"]:
                if segment.startswith(rest):
                    found = (rule, verdict)
                    break
            node = node["segments"].get(segment)
            if node is None:
                break
        return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url",
               default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` are (allow or block, host, path) entries; each covers its host with all
    subdomains, for paths that start with its own.  A URL that no rule fits, a null one and
    one without ``://`` get the verdict ``default`` and a null rule.  Columns of these four
    names are replaced; rows stay one to one, repeated rows included.  The trie is broadcast:
    it is as large as the list that the caller passed in, and does not grow with the pages."""
    if any(v not in (ALLOW, BLOCK) for v, _, _ in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))
    found = T.StructType([T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])

    @F.pandas_udf(found)
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            yield pd.DataFrame([trie.value.match(h, p) or (None, default) for h, p in zip(hosts, paths)],
                               columns=["rule", "verdict"], dtype=object)

    host, path = host_and_path(url)
    kept = [pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select(*kept, host.alias("host"), path.alias("path"))
            .withColumn("_judged", judge("host", "path"))
            .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                    "host", "path", "_judged.rule", "_judged.verdict"))
