"""Allow or block pages by URL, using explicit rules and falling back to host reputation."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.corpus import broadcast_if_small, create_literal_df
from marketbars.llm.lookups import lookup_join
from marketbars.llm.quality import fails_base_rules
from marketbars.llm.reputation import compute_host_reputation
from marketbars.llm.text_statistics import compute_text_statistics
from marketbars.sources.workspace import stage

MAX_BAD_RATE = 0.5
MAX_SYMBOL_SHARE = 0.1

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def split_url(url: Column) -> dict[str, Column]:
    """Extract ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def label_pages_by_content(pages: DataFrame) -> DataFrame:
    """Return ``url, bad`` labels derived from each page's visible text, for crawls without manual review.

    A page is bad if its text is too short, repetitive or symbol-heavy. Pages with null ``html`` are dropped.
    """
    visible_text = F.replace(
        F.regexp_replace("html", _MARKUP_PATTERN, " "), F.lit("&amp;"), F.lit("&")
    )
    text_stats = compute_text_statistics(
        pages.filter(F.isnotnull("html")).select("url", visible_text.alias("text"))
    )
    is_symbol_heavy = F.col("n_symbols") > F.col("word_chars") * MAX_SYMBOL_SHARE
    return text_stats.select("url", (fails_base_rules() | is_symbol_heavy).alias("bad"))


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = 0.9,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` and the host's reputation for each row of ``pages``.

    The longest matching rule takes precedence; ties go to the longer host, and then to ``block``.
    If no rule matches, a page is blocked when the lower bound of its host's bad-page rate exceeds ``max_bad_rate``.
    ``labelled_pages`` has ``url, bad``; a null ``bad`` is unlabelled, and without labels reputation blocks nothing.
    Null and malformed URLs map to the empty host. Duplicate rows are each counted; other columns are ignored.
    """
    parsed_urls = pages.select("page_id", "url").withColumns(
        split_url(F.col("url").cast("string"))
    )
    labels = labelled_pages.select(
        split_url(F.col("url"))["host"].alias("host"), F.col("bad").cast("boolean")
    )
    observations = labels.unionByName(
        parsed_urls.select("host"), allowMissingColumns=True
    )
    label_counts = observations.groupBy("host").agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    hosts = stage(
        _with_rules(
            stage(
                compute_host_reputation(label_counts, confidence, suffixes),
                "reputation",
            ),
            rules,
        ),
        "hosts",
    )
    best_rule = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    return lookup_join(parsed_urls, hosts, ["host"], ["page_id", "path"]).select(
        "page_id",
        "host",
        "path",
        best_rule["name"].alias("rule"),
        F.coalesce(best_rule["verdict"], reputation_verdict).alias("verdict"),
        "domain",
        "bad_rate",
        "bad_rate_bound",
    )


def _with_rules(hosts: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``rules`` of each host and its parent domains, using a join to scale to long rule lists."""
    rules_by_host = defaultdict(list)
    for verdict, host, path in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"A rule's verdict is allow or block, not {verdict!r}")
        entry = {
            "rank": [len(host + path), len(host)],
            "verdict": verdict,
            "name": host + path,
            "path": path,
        }
        rules_by_host[host].append(entry)
    schema = "name string, rules array<struct<rank: array<int>, verdict: string, name: string, path: string>>"
    rules_df = create_literal_df(
        hosts.sparkSession,
        [
            {"name": name, "rules": host_rules}
            for name, host_rules in rules_by_host.items()
        ],
        schema,
    )
    depths = range(1, 2 + max((host.count(".") for host in rules_by_host), default=0))
    host_suffixes = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -depth) for depth in depths])
    )
    matched_rules = hosts.select("host", F.explode(host_suffixes).alias("name")).join(
        broadcast_if_small(rules_df), "name"
    )
    return hosts.join(
        matched_rules.groupBy("host").agg(
            F.flatten(F.collect_list("rules")).alias("rules")
        ),
        "host",
        "left",
    )
