"""Allow or block pages by URL: site rules first, then a long list of blocked URLs.

Rules name a host and a path prefix and hold for the host's subdomains too; the longest rule
that fits decides.  Pages no rule fits are looked up in the list.  A Bloom filter made of
64-bit blocks, one block a URL, lets most pages pass without a shuffle; the few possible hits
are joined exactly with the list, so a false positive of the filter never blocks a page.

Defined results: a missing URL, or one without ``://``, has an empty host and path, fits no
rule and is allowed.  An empty list blocks nothing.  Repeated pages and list entries are fine.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.tables import mark_possible

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``target`` is a host and a path prefix in one, like ``example.org/news/``."""

    verdict: str
    target: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, rest = self.target.partition("/")
        return ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + rest)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case (A to Z only)."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, query, fragment or closing slash; null without a host."""
    host = url_host(url)
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", "")))


def deciding_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of its target and verdict, or null.

    Of two rules of the same length, the blocking one decides.
    """
    by_length = sorted(rules, key=lambda rule: (-len(rule.target), rule.verdict != "block", rule.target))
    fitting = [F.when(rule.fits(host, path), F.struct(F.lit(rule.target).alias("rule"), F.lit(rule.verdict).alias("verdict")))
               for rule in by_length]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row of ``pages``.

    Both tables have a column ``url``.  Columns of ``pages`` that already bear one of the new
    names are replaced.
    """
    blocked = listed.select(canonical_url(F.col("url")).alias("__canonical")).where("__canonical IS NOT NULL")
    marked = mark_possible(pages.withColumn("__canonical", canonical_url(F.col("url"))), "__canonical", blocked)
    judged = (marked.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
              .withColumn("__rule", deciding_rule(rules, F.col("host"), F.col("path")))
              .withColumn("__possible", F.col("__possible") & F.col("__rule").isNull()))
    possible = judged.where("__possible")
    found = possible.join(blocked, "__canonical", "left_semi").withColumn("__listed", F.lit(True))
    missed = possible.join(blocked, "__canonical", "left_anti").withColumn("__listed", F.lit(False))
    passed = judged.where("NOT __possible").withColumn("__listed", F.lit(False))
    return (passed.unionByName(found).unionByName(missed)
            .withColumns({"rule": F.col("__rule.rule"),
                          "verdict": F.coalesce("__rule.verdict", F.when(F.col("__listed"), "block").otherwise("allow"))})
            .select(*dict.fromkeys([*pages.columns, "host", "path", "rule", "verdict"])))
