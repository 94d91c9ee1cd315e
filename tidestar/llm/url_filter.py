"""URL allowlist and blocklist filtering using a broadcast trie.

The trie is keyed by a host's labels in reverse (``org``, ``example``, ``www``) followed by the path
segments, so lookup cost scales with the length of the URL rather than the number of rules.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import islice
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidestar.functions.names import unique_column_name

ALLOW, BLOCK = "allow", "block"

MOST_RULES = 1_000_000
"""Limits the broadcast trie, which uses several hundred bytes per rule in each Python worker."""

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(?::\d*+)?\z"
_ENTRY_STRIP_PATTERN = r"\s*+(?:#.*)?$|^\s*+(?:\w+://)?(?:\*?\.)?"
_ENTRY_PATTERN = r"([^/?*\s]+)(/[^?\s]*)?"
_HOST_TERMINATOR = "/"


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class UrlTrie(NamedTuple):
    """A trie of URL rules. Nodes are integer ids, with 0 as the root.

    A rule's last segment is prefix-matched against the URL's segment, so it is not an edge. It is
    stored in its node's ``endings``, which are grouped by length, longest first.
    """

    edges: dict[tuple[int, str], int]
    endings: dict[int, dict[int, dict[str, tuple[str, str]]]]

    @classmethod
    def of(cls, rules: Iterable[UrlRule]) -> "UrlTrie":
        edges, endings = {}, {}
        for verdict, host, path in sorted(
            rules, key=lambda rule: rule.verdict == BLOCK
        ):
            if verdict not in (ALLOW, BLOCK) or path[:1] not in ("", "/"):
                raise ValueError(f"not a valid rule: {verdict} {host} {path}")
            host = host.encode().lower().decode()
            *segments, last = path.split("/")
            node = 0
            for label in (*reversed(host.split(".")), _HOST_TERMINATOR, *segments):
                node = edges.setdefault((node, label), len(edges) + 1)
            endings.setdefault(node, {}).setdefault(len(last), {})[last] = (
                host + path,
                verdict,
            )
        for node, by_length in endings.items():
            endings[node] = dict(sorted(by_length.items(), reverse=True))
        return cls(edges, endings)

    def longest_match(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the text and verdict of the most specific matching rule, or ``None``."""
        segments = path.split("/")
        for host_node in reversed(self._walk(0, reversed(host.split(".")))):
            path_nodes = self._walk(
                self.edges.get((host_node, _HOST_TERMINATOR)), segments
            )
            for node, segment in reversed(list(zip(path_nodes, segments))):
                for length, rules in self.endings.get(node, {}).items():
                    if segment[:length] in rules:
                        return rules[segment[:length]]
        return None

    def _walk(self, node: int | None, labels: Iterable[str]) -> list[int]:
        """Follow ``labels`` from ``node`` until no edge matches, and return the visited nodes."""
        visited, labels = [], iter(labels)
        while node is not None:
            visited.append(node)
            node = self.edges.get((node, next(labels, None)))
        return visited


def read_url_rules(spark: SparkSession, path: str, verdict: str) -> list[UrlRule]:
    """Rules with one verdict, from text files with an entry such as ``example.org/es/`` per line.

    A scheme, a leading ``*.``, blank lines and ``#`` comments are ignored, and a repeated entry
    counts once. An entry that could never fit a URL, such as one with a query, is an error.
    """
    entry = F.regexp_replace("value", _ENTRY_STRIP_PATTERN, "").alias("entry")
    entries = spark.read.text(path).select(entry).filter("entry != ''").distinct()
    rules = []
    for (text,) in sorted(_limit_rules(entries.take(MOST_RULES + 1))):
        if not (match := re.fullmatch(_ENTRY_PATTERN, text)):
            raise ValueError(f"not a valid rule in {path}: {text}")
        rules.append(UrlRule(verdict, *match.groups("")))
    return rules


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    *,
    default: str = ALLOW,
    url: str = "url",
    bare_host: bool = False,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matched ``rule`` and ``verdict``. Does not shuffle.

    The rule with the longest host takes precedence, then the one with the longest path; an entry
    that is both allowed and blocked is blocked. If no rule matches, ``rule`` is null and the verdict
    is ``default``. A URL that is null or lacks ``://`` has an empty host and path. The host is used
    as written, including the port, with A-Z lower-cased. Each row, including duplicates, is
    evaluated independently. URLs may be of any length, empty input gives empty output, and the four
    added columns overwrite existing ones of the same name.

    ``bare_host`` strips the user info, port and trailing dot so that they cannot bypass a rule.
    """
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(
        tuple(UrlTrie.of(_limit_rules(rules)))
    )

    @F.arrow_udf("array<string>")
    def longest_match(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        trie = UrlTrie(*broadcast_trie.value)
        for hosts, paths in batches:
            matches = map(trie.longest_match, hosts.to_pylist(), paths.to_pylist())
            yield pa.array(matches, pa.list_(pa.string()))

    url_text = F.coalesce(F.col(url), F.lit(""))
    match_column = unique_column_name(pages, "_match")
    host, path = (
        F.regexp_extract(url_text, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    if bare_host:
        host = F.regexp_replace(host, _HOST_STRIP_PATTERN, "")
    url_parts = {
        "host": F.translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
    }
    return (
        pages.withColumns(url_parts)
        .withColumn(match_column, longest_match("host", "path"))
        .withColumn("rule", F.col(match_column)[0])
        .withColumn("verdict", F.coalesce(F.col(match_column)[1], F.lit(default)))
        .drop(match_column)
    )


def _limit_rules(rules: Iterable) -> list:
    limited_rules = list(islice(rules, MOST_RULES + 1))
    if len(limited_rules) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules cannot be broadcast")
    return limited_rules
