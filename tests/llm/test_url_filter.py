"""Tests for URL filtering. All URLs are synthetic."""

from itertools import pairwise
from urllib.parse import urljoin

from tests.comparing import assert_rows, assert_same_rows, run_sql
from tierflow.llm import queries
from tierflow.llm.url_filter import classify_urls
from tierflow.plans.statements import load_statement

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def make_canonical_link(target: str) -> str:
    return f'<link href="{target}" rel="canonical">'


def test_block_propagates_to_aliases_unless_allowlisted(frame):
    rules_df = frame(
        [("bad.test", "/", "block"), ("good.test", "/", "allow")], RULES_SCHEMA
    )
    hops = [
        "http://short.test/1",
        *(f"http://hop.test/{7 * n % 12}" for n in range(12)),
        "http://bad.test/far",
    ]
    pages = {
        "http://a.test/": (
            make_canonical_link("https://bad.test/x?a=1&amp;b=2"),
            "block",
        ),
        "https://WWW.a.test:443?utm_source=feed#top": (None, "block"),
        "http://a.test/?page=2": (None, "allow"),
        "http://b.test/": (
            "<META content='0; URL=//a.test/' http-equiv=refresh>",
            "block",
        ),
        "http://good.test/": (make_canonical_link("http://a.test/"), "allow"),
        "http://bad.test/y": (make_canonical_link("http://c.test/"), "block"),
        "http://c.test/": (None, "block"),
        "http://short.test/1": (None, "block"),
        "http://d.test/": (
            f"<!-- {make_canonical_link('http://bad.test/')} --><link rel=icon href=http://bad.test/>",
            "allow",
        ),
        "http://e.test/": (make_canonical_link("http://d.test/"), "allow"),
    }
    pages_df = frame(
        [
            (page_id, url, html)
            for page_id, (url, (html, _)) in enumerate(pages.items())
        ],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df,
        rules_df,
        frame([*pairwise(hops), (None, hops[0])], "url string, target string"),
    )
    assert_rows(
        classified_df.select("page_id", "verdict"),
        enumerate(verdict for _, verdict in pages.values()),
    )


def test_relative_links_resolve_against_page_url(frame):
    targets = ["/no/a", "../../no/b?x=/y", "./../../../no/./c"]
    pages = [
        (page_id, f"http://site.test/x/{page_id}/page?q", make_canonical_link(link))
        for page_id, link in enumerate(targets)
    ]
    classified_df = classify_urls(
        frame(pages, PAGES_SCHEMA),
        frame([("site.test", "/no/", "block")], RULES_SCHEMA),
    )
    expected = [
        (page_id, urljoin(url, target))
        for (page_id, url, _), target in zip(pages, targets)
    ]
    assert_rows(classified_df.select("page_id", "blocked_alias"), expected)


def test_handles_edge_case_urls_and_rules(frame):
    edge_case_rules = [
        (None, "/", "block"),
        ("org", "/", None),
        ("tie", None, "block"),
        ("TIE", "", "allow"),
    ]
    long_host = "a." * 100_000 + "net"
    expected = {
        None: ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "HTTP://É.Example.NET/en/X?y=/z": (
            "É.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?u=http://a.org/fr/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://tie": ("tie", "", "tie", "allow"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
    }
    pages_df = frame(
        [(None, url, "<link " * 50_000) for url in expected] * 2, PAGES_SCHEMA
    ).selectExpr("*", "'extra' AS host")
    classified_df = classify_urls(
        pages_df, frame(queries.URL_RULES + edge_case_rules, RULES_SCHEMA)
    )
    assert_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [*expected.values()] * 2,
    )


def test_empty_tables(frame):
    assert_rows(classify_urls(frame([], PAGES_SCHEMA), frame([], RULES_SCHEMA)), [])


def test_sample_page_rules_match_reference_sql(spark, medium_archive):
    classified_df = queries.url_verdicts(spark, medium_archive)
    rule_matches_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(
        rule_matches_df,
        run_sql(load_statement("llm/url_rules", "tierflow"), medium_archive),
    )
