"""All URLs in these tests are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionmill.llm.bloom import BlockedBloomFilter
from sessionmill.llm.urls import UrlRule, canonical_url, classify_urls
from tests.llm.support import (
    get_executed_plan,
    table,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "tie.org", "/a"),
    UrlRule("block", "org", "/aaaaa"),
]


def make_urls_df(spark, urls):
    return table(spark, zip(urls), "url string")


def test_canonicalizes_urls(spark):
    canonical_by_url = {
        "HTTPS://User:pw@WWW.Ex.org.:443//a//B/?z=1&utm_source=x&a=2#top": "ex.org/a/B?a=2&z=1",
        "http://example.org": "example.org",
        "http://example.org:8080/?": "example.org:8080",
        "http://example.org?fbclid=1&next=http://b/": "example.org?next=http://b/",
        "example.org/a": None,
        "file:///a": None,
        None: None,
    }
    assert (
        dict(
            collect_rows(
                make_urls_df(spark, canonical_by_url).select(
                    "url", canonical_url("url")
                )
            )
        )
        == canonical_by_url
    )


def test_applies_rules_and_blocklist_to_edge_case_urls(spark):
    long_path = "/" + "a" * 100_000
    expected = [
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            True,
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", False, "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", False, "net/", "block"),
        ("http://example.net?/en/", "example.net", "", False, None, "allow"),
        ("http://internet/", "internet", "/", False, None, "allow"),
        ("http://tie.org/aaaaa", "tie.org", "/aaaaa", False, "org/aaaaa", "block"),
        ("https://www.É.com/bad/#x", "www.É.com", "/bad/", True, None, "block"),
        ("https://www.É.com/bad/#x", "www.É.com", "/bad/", True, None, "block"),
        (f"http://b.com{long_path}", "b.com", long_path, True, None, "block"),
        (f"http://b.com{long_path}b", "b.com", f"{long_path}b", False, None, "allow"),
        *[(url, "", "", False, None, "allow") for url in (None, "", "example.net/")],
    ]
    blocklist = [
        "http://a.example.net/en/x?q",
        f"ftp://b.com{long_path}",
        None,
        "",
        *["http://É.com/bad"] * 2,
    ]
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [row[0] for row in expected])
    )
    assert_same_rows(
        check_and_drop_conflicting_columns(
            classify_urls(pages_df, make_urls_df(spark, blocklist), RULES)
        ),
        expected,
    )


def test_handles_empty_pages_and_empty_blocklist(spark):
    urls_df = make_urls_df(spark, ["http://a.com/"])
    empty_df = make_urls_df(spark, [])
    assert classify_urls(empty_df, urls_df).isEmpty()
    assert [row.verdict for row in classify_urls(urls_df, empty_df).collect()] == [
        "allow"
    ]


@pytest.mark.parametrize(
    ("max_bytes", "strangers"), [(2**20, range(0, 100)), (2**10, range(3000, 18_000))]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives_until_saturated(
    spark, max_bytes, strangers
):
    bloom = BlockedBloomFilter.of(spark.range(2000), "id", max_bytes=max_bytes)
    candidates_df, unmatched_df = bloom.split(spark.range(20_000), "id")
    assert bloom.blocks.count() * 64 <= max_bytes
    assert unmatched_df.filter("id < 2000").isEmpty()
    assert (
        candidates_df.count() - 2000 in strangers
        and candidates_df.count() + unmatched_df.count() == 20_000
    )


def test_hash_join_removes_false_positives(spark):
    pages_df = spark.range(5000).withColumn(
        "url", F.format_string("http://a.com/%d", "id")
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("id < 1000").select("url"), bits_per_url=2
    )
    assert sorted(
        row.id for row in classified_df.collect() if row.verdict == "block"
    ) == list(range(1000))
    assert classified_df.count() == 5000 and "ShuffledHashJoin" in get_executed_plan(
        classified_df
    )
