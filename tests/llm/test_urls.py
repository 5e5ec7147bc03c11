"""Tests for URL filtering rules and the Bloom filter cascade. All hostnames are fictitious."""

import re

import pytest
from pyspark.sql import functions as F

from funnelrank.config import SettingsError
from funnelrank.llm.bloom_cascade import BloomCascade
from funnelrank.llm.jobs import URL_RULES
from funnelrank.llm.urls import (
    ALLOW,
    BLOCK,
    MAX_CASCADE_KEYS,
    find_hosts_by_keyword,
    classify_urls,
    build_rule_table,
)
from tests.comparing import get_physical_plan
from tests.llm.corpora import sort_rows, with_conflicting_columns

# Each case is an input URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "HTTP://Blog.Example.ORG/es/1?q=/en/#x",
        "blog.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("https://example.org/en/15", "example.org", "/en/15", "example.org/en/1", BLOCK),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("https://example.org?next=://a.com/de/", "example.org", "", None, ALLOW),
    ("https://com/de/", "com", "/de/", "com/de/", BLOCK),
    ("https://a.telecom/de/", "a.telecom", "/de/", None, ALLOW),
    ("https://www.listed.com/fr/", "www.listed.com", "/fr/", "com/fr/", ALLOW),
    ("https://www.listed.com/en/", "www.listed.com", "/en/", None, BLOCK),
    ("https://me@LISTED.com.:8080/fr/", "me@listed.com.:8080", "/fr/", None, BLOCK),
    ("https://unlisted.com/\n", "unlisted.com", "/\n", None, ALLOW),
    ("https://a.tie/bc", "a.tie", "/bc", "tie/bc", BLOCK),
    (
        "x://É." + "a." * 20_000 + "org/",
        "É." + "a." * 20_000 + "org",
        "/",
        "org/",
        ALLOW,
    ),
    ("example.org/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def make_filter_lists(spark):
    rules_df = build_rule_table(
        spark,
        [*URL_RULES, (ALLOW, "a.tie", "/"), (BLOCK, "tie", "/bc"), (BLOCK, None, None)],
    )
    return rules_df, spark.createDataFrame(
        [("Listed.com",), ("listed.com",), ("",), (None,)], "host string"
    )


def test_cascade_is_exact_on_its_universe_with_few_bits_per_key(spark):
    universe_df = spark.range(50_000).select(
        "id", F.concat(F.lit("site"), "id").alias("key")
    )
    cascade = BloomCascade.of(
        universe_df.filter("id % 50 = 0"), universe_df, bits_per_key=4
    )
    assert len(cascade.levels) > 4
    assert (
        universe_df.filter(
            cascade.contains(F.col("key")) != (F.col("id") % 50 == 0)
        ).count()
        == 0
    )


@pytest.mark.parametrize("max_cascade_keys", [MAX_CASCADE_KEYS, 0])
def test_classifies_urls_with_duplicate_rows_and_conflicting_columns(
    spark, max_cascade_keys
):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in CASES * 2], "url string")
    )
    classified_df = classify_urls(
        pages_df, *make_filter_lists(spark), max_cascade_keys=max_cascade_keys
    )
    assert sort_rows(
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == sort_rows(CASES * 2)
    assert bool(
        re.search(
            "Join|Exchange|Python|Arrow",
            get_physical_plan(classified_df).split("\n\n")[0],
        )
    ) == (max_cascade_keys == 0)


def test_builds_blocklist_from_hostname_keywords(spark):
    hosts = ["m.casino-win.example.net:80", "roads.example.net", "ads.example.net"]
    pages_df = spark.createDataFrame(
        [(f"http://{host}/casino",) for host in hosts], "url string"
    )
    assert sorted(find_hosts_by_keyword(pages_df).collect()) == [
        ("ads.example.net",),
        ("m.casino-win.example.net",),
    ]


def test_handles_empty_input_and_rejects_malformed_rule(spark):
    pages_df, (rules_df, blocklist_df) = spark.createDataFrame(
        [("http://listed.com/de/",)], "url string"
    ), make_filter_lists(spark)
    assert classify_urls(pages_df.limit(0), rules_df, blocklist_df).count() == 0
    assert (
        classify_urls(pages_df, build_rule_table(spark, []), blocklist_df.limit(0))
        .first()
        .verdict
        == ALLOW
    )
    with pytest.raises(SettingsError, match="allow or block"):
        classify_urls(
            pages_df, build_rule_table(spark, [("maybe", "com", "/")]), blocklist_df
        )
