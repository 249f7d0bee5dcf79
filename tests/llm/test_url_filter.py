"""Tests for URL filtering. All URLs are fictitious."""

import pytest
from pyspark.sql import functions as F

from crashlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Blocklist,
    Rule,
    canonicalize_url,
    classify_urls,
)
from crashlake.sources.literal import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.net", "/en/"),
)


def create_pages_df(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def test_equivalent_urls_have_same_canonical_form(spark):
    equivalent_urls = [
        "http://example.org/a?x=1&y=2",
        " HTTPS://me@WWW.Example.org.:443//a/index.html?y=2&utm_id=3&x=1#top",
    ]
    other_cases = {
        "http://example.org/A/": "example.org/A",
        "http://example.org:81": "example.org:81",
        "example.org": None,
    }
    result_df = create_pages_df(spark, [*equivalent_urls, *other_cases]).select(
        "page_id", canonicalize_url(F.col("url"))
    )
    assert [url for _, url in collect_sorted_rows(result_df)] == [
        "example.org/a?x=1&y=2"
    ] * 2 + list(other_cases.values())


@pytest.mark.parametrize(
    ("max_blocks", "false_hits"), [(1000, range(1, 200)), (1, range(17_000, 18_001))]
)
def test_exact_join_removes_bloom_filter_false_positives(spark, max_blocks, false_hits):
    pages_df = spark.range(20_000).selectExpr(
        "id AS page_id", "concat('http://example.org/', id) AS url"
    )
    blocklist = Blocklist(pages_df.filter("page_id % 10 = 0"), max_blocks=max_blocks)
    screened_df = blocklist.screen(
        pages_df.withColumn("canonical_url", canonicalize_url(F.col("url")))
    )
    assert screened_df.filter("possible").count() - 2000 in false_hits
    blocked_df = classify_urls(pages_df, blocklist).filter("verdict = 'block'")
    assert collect_sorted_rows(blocked_df, "page_id") == [
        (page_id,) for page_id in range(0, 20_000, 10)
    ]


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/" + "x" * 100_000
    cases = {
        "http://A.Example.NET/en/1?q#f": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://anexample.net/en/": ("anexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://example.net?to=http://b.net/": ("example.net", "", None, ALLOW),
        "http://É.internet/a\nb": ("É.internet", "/a\nb", None, ALLOW),
        f"http://example.org{long_path}": ("example.org", long_path, None, BLOCK),
        f"http://example.org{long_path}y": (
            "example.org",
            f"{long_path}y",
            None,
            ALLOW,
        ),
        **dict.fromkeys(["example.net/", "", None], ("", "", None, ALLOW)),
    }
    blocklist_urls = [
        "http://a.example.net/en/1?q",
        f"https://www.example.org{long_path}/",
        None,
        "",
    ] * 2
    pages_df = with_conflicting_columns(create_pages_df(spark, cases))
    result_df = classify_urls(
        pages_df.union(pages_df),
        Blocklist(with_conflicting_columns(create_pages_df(spark, blocklist_urls))),
        RULES,
    )
    assert collect_sorted_rows(result_df.drop("listed")) == [
        (page_id, *case)
        for page_id, case in enumerate(cases.values())
        for _ in range(2)
    ]


def test_empty_blocklist_blocks_nothing_and_empty_input_returns_no_rows(spark):
    empty_df = create_pages_df(spark, [])
    null_id_df = create_local_df(
        spark, [(None, "http://a.org")], "page_id long, url string"
    )
    assert collect_sorted_rows(
        classify_urls(null_id_df, Blocklist(empty_df)), "page_id", "verdict"
    ) == [(None, ALLOW)]
    assert classify_urls(empty_df, Blocklist(null_id_df), RULES).collect() == []
