"""Tests for URL allow/block filtering. All URLs are fictional."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tablekit.llm.url_filter import (
    RULE_SCHEMA,
    BlockedBloomFilter,
    canonical_url,
    filter_urls,
)
from tests.llm.support import with_clashing_columns
from tests.support import to_multiset, evaluate, make_df, listed, get_physical_plan

RULES = [
    ("allow", "test", "/"),
    ("block", "Shop.test", "/a"),
    ("allow", "www.shop.test", "/a/"),
    ("block", "example", None),
    ("allow", "b.example", "/ab"),
    ("block", "example", "/ab/c"),
    ("block", "test", "/"),
    ("block", None, "/"),
    (None, "invalid", "/"),
]
EDGE_CASE_URLS = [
    None,
    "",
    "shop.test/a",
    "://",
    "x://TEST",
    "x://É.TEST/\n",
    "a://test?q=b://example/",
]


def reference_verdict(url, blocklist):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    matching_rules = [
        (
            len(domain + (prefix or "")),
            verdict == "block",
            domain.lower() + (prefix or ""),
            verdict,
        )
        for verdict, domain, prefix in RULES
        if verdict and domain and f".{host}".endswith(f".{domain.lower()}")
        if path.startswith(prefix or "")
    ]
    fallback = (None, "block" if url in blocklist else "allow")
    return (
        url,
        host,
        path,
        *max(matching_rules, default=fallback)[-2:],
        url in blocklist,
    )


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_verdicts_match_reference_regardless_of_bloom_filter_saturation(
    spark, request, max_filter_bytes
):
    if max_filter_bytes == 64:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(2)
    hosts = (
        "test shop.test WWW.shop.test myshop.test a.b.example invalid a.test.".split()
    )
    paths = ["", "/", "/a", "/a/b", "/A", "/ab/c#x", "?/a"]
    urls = [
        f"https://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(3000)
    ] + EDGE_CASE_URLS
    urls += [f"http://site.invalid/{i}" for i in range(1000)]
    blocklist = {f"http://site.invalid/{i}" for i in range(0, 3000, 3)}
    verdicts_df = filter_urls(
        with_clashing_columns(make_df(spark, zip(urls), "url string")),
        make_df(spark, RULES * 2, RULE_SCHEMA),
        make_df(spark, zip([*blocklist, None, "no host"]), "url string"),
        max_filter_bytes,
    )
    result_df = verdicts_df.select("url", "host", "path", "rule", "verdict", "listed")
    assert to_multiset(result_df) == to_multiset(
        reference_verdict(url, blocklist) for url in urls
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    variants = [
        "http://site.test/a/b?x=1&y=2",
        "HTTPS://guest@WWW.Site.Test.:443//a/b/?y=2&utm_source=feed&x=1&#top",
    ]
    canonical_urls = evaluate(
        spark, canonical_url, [*variants, "x://site.test:8080/A/?ref=a", None]
    )
    assert canonical_urls == ["site.test/a/b?x=1&y=2"] * 2 + ["site.test:8080/A", ""]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).select("id", F.col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter.of(keys_df.filter("id < 3200"), blocks=100)
    probe_df = keys_df.withColumn("words", bloom.words.scalar())
    matched_df = probe_df.filter(
        F.size(bloom.passing(F.array("key"), F.col("words"))) > 0
    )
    true_positives, total = matched_df.agg(
        F.count_if(F.col("id") < 3200), F.count("*")
    ).first()
    assert true_positives == 3200 and total - true_positives < 0.005 * 16_800


def test_empty_rules_allow_all_urls_and_empty_input_returns_no_rows(spark):
    pages_df = make_df(
        spark, [(f"http://{'a.' * 50_000}test/{'b' * 100_000}",)], "url string"
    )
    empty_rules_df = make_df(spark, [], RULE_SCHEMA)
    assert listed(filter_urls(pages_df, empty_rules_df).select("rule", "verdict")) == [
        (None, "allow")
    ]
    assert (
        listed(filter_urls(pages_df.limit(0), make_df(spark, RULES, RULE_SCHEMA))) == []
    )
