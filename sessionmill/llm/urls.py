"""Allow or block pages using a small set of host rules and a large URL blocklist.

Blocklist URLs are canonicalized and added to a blocked Bloom filter. Only pages that pass the
filter are shuffled into an exact hash join with the blocklist, which removes false positives.

A URL that is null or has no `://` has an empty host and path, matches no rule and is never listed;
such blocklist entries are ignored, and the blocklist is deduplicated. URLs are compared in full,
regardless of length. Each row is classified independently, including duplicates. An empty
blocklist blocks nothing. Other columns pass through, but output columns overwrite input columns
of the same name.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.bloom import bloom_join
from sessionmill.llm.columns import unique_column_name

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid|msclkid)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        rule_host = self.host.lower()
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`), lowercasing only A-Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`)."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, `www.`, repeated and trailing slashes, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        url_host(url), r"^(?:[^@]*@)?(?:www\.)?|\.?(?::80|:443)?$", ""
    )
    path = F.regexp_replace(url_path(url), "/(?=/|$)", "")
    raw_params = F.split(_extract_url_part(url, 3), "&")
    params = F.filter(
        raw_params, lambda x: (x != "") & ~x.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    bits_per_url: int = 16,
) -> DataFrame:
    """Add the `host`, `path`, `listed`, `rule` and `verdict` columns to `pages`.

    `blocklist` must have a single column of URLs. The longest matching rule takes precedence, and
    `block` wins ties. If no rule matches, `rule` is null and the page is blocked if it is listed.
    """
    key = unique_column_name(pages, "key")
    listed_col = unique_column_name(pages, "listed")
    entries = (
        blocklist.toDF("url")
        .select(canonical_url("url").alias(key))
        .dropna()
        .distinct()
    )
    pages = pages.withColumn(key, canonical_url(url_col))
    joined = bloom_join(
        pages, entries.withColumn(listed_col, F.lit(True)), key, "left", bits_per_url
    )

    def make_result(rule: str | None, verdict: Column | str) -> Column:
        return F.struct(
            F.lit(rule).cast("string").alias("rule"), F.lit(verdict).alias("verdict")
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            make_result(rule.name, rule.verdict),
        )
        for rule in sorted_rules
    ]
    result = F.coalesce(
        *matches, make_result(None, F.when(F.col("listed"), "block").otherwise("allow"))
    )
    match_cols = {
        "host": url_host(url_col),
        "path": url_path(url_col),
        "listed": F.col(listed_col).isNotNull(),
    }
    verdict_cols = {"rule": result.rule, "verdict": result.verdict}
    return (
        joined.withColumns(match_cols).withColumns(verdict_cols).drop(key, listed_col)
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
