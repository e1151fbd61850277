"""Tests for URL filtering by rules and weighted keywords. All URLs are synthetic."""

import pytest

from phrasemill.llm.queries import URL_RULES
from phrasemill.llm.url_filter import Rule, Term, classify_urls
from tests.support import assert_same_rows, collect_sorted, create_df

# URL -> expected (host, path, rule, verdict).
RULE_CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/es/": ("", "", None, "allow"),
    "http://A.Example.COM/en/x?y=/z#w": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/porn": (
        "m.www.example.com",
        "/en/porn",
        "www.example.com/en/",
        "allow",
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
    "x://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
    "x://planet/fr/": ("planet", "/fr/", None, "allow"),
    "://É.example.net/es#/": ("É.example.net", "/es", None, "allow"),
    "http://example.org/porn": ("example.org", "/porn", None, "block"),
}

# Path -> expected (matched terms, verdict).
KEYWORD_CASES = {
    "sussex/betterment/specialist/maxxx": ("", "allow"),
    "freeporntube": ("porn", "block"),
    "%70ORN": ("porn", "block"),
    "casino/casinos/casino": ("casino", "allow"),
    "casinos-and-poker": ("casino poker", "block"),
    "bet365/free": ("bet free", "allow"),
    "bet365/free/win": ("bet free win", "block"),
    "a/" * 200_000 + "xxx": ("xxx", "block"),
}


def test_longest_matching_rule_takes_precedence(spark):
    classified_df = classify_urls(
        create_df(spark, [(url,) for url in RULE_CASES] * 2, "url string"), URL_RULES
    )
    expected = [(url, *outcome) for url, outcome in RULE_CASES.items()] * 2
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    pages_df = create_df(
        spark,
        [(path, f"https://example.org/{path}") for path in KEYWORD_CASES],
        "given string, url string",
    )
    classified_df = classify_urls(pages_df).select("given", "terms", "verdict")
    assert {
        path: (terms, verdict) for path, terms, verdict in collect_sorted(classified_df)
    } == KEYWORD_CASES


def test_blocks_on_tied_rules_and_overwrites_colliding_columns(spark):
    pages_df = create_df(
        spark, [("x://a.example/b-c", 1, None)], "url string, verdict int, record int"
    )
    rules = [
        Rule("allow", "a.example"),
        Rule("block", "a.example"),
        Rule("allow", "a.example"),
    ]
    classified_df = classify_urls(pages_df, rules, [Term("B", 2.0), Term("c", 0.1)])
    assert classified_df.first() == (
        "x://a.example/b-c",
        "block",
        None,
        "a.example/",
        1,
        1,
        2.1,
        "B c",
        "a.example",
        "/b-c",
    )
    assert classify_urls(pages_df, vocabulary=[]).first().verdict == "allow"
    assert collect_sorted(classify_urls(pages_df.limit(0))) == []
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages_df, [Rule("deny", "example")])
