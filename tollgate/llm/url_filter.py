"""URL filter: allow and block entries in a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries that one broadcast trie may hold (a few hundred bytes each). More are an error.
MAX_RULES = 1_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Trie of (verdict, host, path) entries.

    The outer levels are host labels from the right; the key ``None`` of a host's node leads to its
    paths. A path is a chain of whole segments, each with its closing slash, and a last piece that
    the next segment of a url must start with. Of entries with the same host and path, a block wins.
    """
    root: dict = {}
    for verdict, host, path in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"unknown verdict {verdict!r}")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(None, {})
        *segments, rest = path.split("/")
        for segment in segments:
            node = node.setdefault(segment, {})
        ends = node.setdefault(None, {})
        if ends.get(rest, ("", ""))[1] != "block":
            ends[rest] = (host + path, verdict)
    return root


def longest_path(node: dict, path: str) -> tuple[str, str] | None:
    """The entry under a host's ``node`` with the longest path that ``path`` starts with."""
    found = None
    segments = path.split("/")
    for i, segment in enumerate(segments):
        ends = node.get(None, {})
        if ends:
            # The last piece of an entry has no slash, so only this segment can continue it.
            fits = [e for e in ends if segment.startswith(e)]
            if fits:
                found = ends[max(fits, key=len)]
        if i == len(segments) - 1 or segment not in node:
            break
        node = node[segment]
    return found


def match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """(entry, verdict) of the longest entry for a url: the longest host first, then the path."""
    found, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if None in node:
            found = longest_path(node[None], path) or found
    return found or (None, None)


def filter_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]], url: str = "url", default: str = "allow"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of every url.

    ``rules`` are (allow or block, host, path) entries. An entry fits its host and all subdomains
    when the url's path starts with the entry's path; the longest wins. A url that no entry fits,
    and a null or one without ``://`` (host and path empty), gets ``default`` and a null rule.
    Columns of ``pages`` named like a result column are replaced. Repeated rows stay.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} entries; a broadcast trie holds at most {MAX_RULES}")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        entries = trie.value
        for hosts, paths in batches:
            found = [match(entries, h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    address = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    host = F.translate(F.regexp_extract(address, _URL, 1), _UPPER, _UPPER.lower())
    path = F.regexp_extract(address, _URL, 2)
    names = ["host", "path", "rule", "verdict"]
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in names]
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    judged = parts.withColumn("__judged", judge("host", "path"))
    return judged.select(
        *[F.col(f"`{c}`") for c in parts.columns],
        F.col("__judged.rule").alias("rule"),
        F.coalesce("__judged.verdict", F.lit(default)).alias("verdict"),
    )
