"""Tests for URL term matching (against a regex reference) and site rules. All URLs are made up."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.building import create_df
from tests.support.comparing import assert_matches_sql, assert_rows
from tierline.llm import queries, sql, urls

SMALL_VOCABULARY = urls.UrlVocabulary(
    ["aba"], {"a": 1.0, "ab": 1.0, "b-a": 0.5, "bb": 5.0}
)


@given(st.text("abA-/1", max_size=14))
def test_term_matching_agrees_with_regex(url):
    terms = [*SMALL_VOCABULARY.strict, *SMALL_VOCABULARY.soft]
    matches = sorted(
        term for term in terms if re.search(f"(?<![ab]){term}(?![ab])", url.lower())
    )
    weights = [SMALL_VOCABULARY.soft[term] for term in matches if term != "aba"]
    verdict = (
        "block"
        if "aba" in matches or (len(weights) > 1 and sum(weights) >= 2)
        else "allow"
    )
    assert SMALL_VOCABULARY.assess(url) == (
        matches.count("aba"),
        len(weights),
        sum(weights),
        matches,
        verdict,
    )


@pytest.mark.parametrize(
    "url, verdict",
    [
        ("http://best-CASINO24.example/", "block"),
        ("http://a.example/?q=%63asino", "block"),
        ("http://essex.example/specialists/alphabets", "allow"),
        ("http://free.example/free/free", "allow"),
        ("http://free.example/cheap", "allow"),
        ("http://free.example/cheap/bonus", "block"),
        ("http://free-bets.example/", "block"),
    ],
)
def test_default_vocabulary_verdicts(url, verdict):
    assert urls.UrlVocabulary().assess(url)[-1] == verdict


def test_empty_vocabulary_allows_all_urls():
    assert urls.UrlVocabulary((), {}).assess("http://casino.example/")[-1] == "allow"


def test_parses_and_classifies_edge_case_urls(spark):
    long_path = "/" + "a/" * 100_000 + "casino"
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("casino.example.com/en/", "", "", None, "block"),
        ("http://example.com", "example.com", "", None, "allow"),
        (
            "http://Casino.Example.COM/EN/",
            "casino.example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        (
            "http://a.example.com/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://anexample.com/en/", "anexample.com", "/en/", "com/", "allow"),
        ("http://net/es/\n://x", "net", "/es/\n://x", "net/es/", "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        ("a?b://c.net#/fr/", "c.net", "", None, "allow"),
        (f"http://example.org{long_path}", "example.org", long_path, None, "block"),
    ]
    pages = create_df(spark, "url string", [row[:1] for row in expected])
    pages = pages.withColumns(
        dict.fromkeys(["host", "PATH", "rule", "verdict", "terms"], F.lit(1))
    )
    classified_df = urls.classify_urls(pages, rules=queries.URL_RULES)
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert urls.classify_urls(pages.limit(0)).collect() == []


def test_block_rule_overrides_equally_specific_allow_rule(spark):
    page = create_df(spark, "url string", [("http://a.example/",)])
    rules = [urls.Rule("allow", "example"), urls.Rule("block", "example")]
    assert urls.classify_urls(page, rules=rules).first().verdict == "block"
    with pytest.raises(ValueError, match="allow or block"):
        urls.classify_urls(page, rules=[urls.Rule("deny", "example")])


def test_sample_matches_reference_sql(spark, sample_dir):
    classified_df = queries.url_verdicts(spark, sample_dir)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    assert_matches_sql(
        classified_df.select(*classified_df.columns[:4], rule_verdict),
        sample_dir,
        sql.URL_RULE_VERDICTS,
    )
    assert classified_df.filter(
        "rule IS NULL AND verdict <> vocabulary_verdict"
    ).isEmpty()
