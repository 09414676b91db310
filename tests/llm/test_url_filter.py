import re
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from siftline.errors import InvalidInput
from siftline.llm import queries
from siftline.llm.inputs import URL_RULES
from siftline.llm.url_filter import RULE_SCHEMA, judge_urls
from siftline.llm.urls import resolve_url
from tests.helpers import assert_same_rows, read_stored_rows

# All URLs in this module are synthetic test data.
PAGE_SCHEMA = "page_id bigint, url string, html string"
BLOCKED_URL = "http://bad.example.net/es/1"


def reference_filter_decision(page_id: int, url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (h + p, action)
        for action, h, p in URL_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_canonical_link_html(url: str) -> str:
    return f'<head><link rel="stylesheet" href="/a.css"><link rel="canonical" href="{url}"></head>'


@pytest.fixture(scope="module")
def rules(table):
    return table(RULE_SCHEMA, URL_RULES)


def test_query_matches_brute_force(spark, sample_tables):
    expected = [
        reference_filter_decision(row["page_id"], row["url"])
        for row in read_stored_rows(sample_tables, "pages")
    ]
    assert_same_rows(
        queries.url_filter(spark, sample_tables).drop("alias_group", "alias_rule"),
        expected,
    )


def test_edge_case_urls_match_brute_force(table, rules):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://com",
            "http://com/",
            "x://.com/",
            "http://telecom/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/a",
            "http://a.example.com/en/",
            "http://example.com/EN/",
            "http://example.com/en",
        ),
        *(
            "http://badexample.com/en/",
            "http://É.net/fr/é?x#y",
            "http://a.net?/es/",
            "http://a.net#/es/",
        ),
        *(
            "http://a.net:8080/es/",
            "a?b=http://c.net/es/\n1",
            "http://a.org/?to=http://b.net/es/",
            BLOCKED_URL,
            BLOCKED_URL,
        ),
    ]
    pages_df = table(
        f"{PAGE_SCHEMA}, rule int, target int",
        [(i, url, None, 1, 2) for i, url in enumerate(urls)],
    )
    decisions_df = judge_urls(pages_df, rules).select(
        "page_id", "host", "path", "rule", "verdict", "target"
    )
    assert_same_rows(
        decisions_df,
        [(*reference_filter_decision(i, url), 2) for i, url in enumerate(urls)],
    )


def test_block_rules_propagate_to_aliases_unless_allow_rule_applies(
    table, rules, as_if_large
):
    cases = [
        ("http://mirror.example.org/1", make_canonical_link_html(BLOCKED_URL), "block"),
        ("https://MIRROR.example.org/1?utm_source=x#top", None, "block"),
        ("http://mirror.example.org/a/b", "<LINK HREF='../1' REL=canonical>", "block"),
        (
            "http://go.example.org/",
            '<meta content="0; URL=//mirror.example.org/a/b" http-equiv="Refresh">',
            "block",
        ),
        ("http://short.example.org/0", "", "block"),
        ("http://other.example.net.:80/fr/", "", "block"),
        ("http://mirror.example.org/1?page=2", None, "allow"),
        (
            "http://quote.example.org/",
            f"<!-- {make_canonical_link_html(BLOCKED_URL)} --><script>'{make_canonical_link_html(BLOCKED_URL)}'</script>",
            "allow",
        ),
        ("http://links.example.org/", f'<a href="{BLOCKED_URL}">', "allow"),
        (
            "http://shared.example.org/",
            make_canonical_link_html("http://www.example.com/en/"),
            "allow",
        ),
        (
            "http://bad.example.net/fr/2",
            make_canonical_link_html("http://shared.example.org/"),
            "block",
        ),
        ("http://loop.example.org/a", make_canonical_link_html("b"), "allow"),
        ("http://loop.example.org/b", make_canonical_link_html("a"), "allow"),
        (None, make_canonical_link_html(BLOCKED_URL), "allow"),
    ]
    redirect_chain = [
        *(f"http://short.example.org/{i}" for i in range(12)),
        BLOCKED_URL,
        None,
    ]
    pages_df = table(
        PAGE_SCHEMA, [(i, url, html) for i, (url, html, _) in enumerate(cases)]
    )
    decisions = sorted(
        judge_urls(
            pages_df,
            rules,
            table("url string, target string", zip(redirect_chain, redirect_chain[1:])),
        ).collect()
    )
    assert [(row.url, row.verdict) for row in decisions] == [
        (url, verdict) for url, _, verdict in cases
    ]
    assert (decisions[0].rule, decisions[0].alias_rule, decisions[0].alias_group) == (
        None,
        "net/es/",
        BLOCKED_URL,
    )


def test_relative_link_resolution_matches_urljoin(table):
    links = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g/h",
        "?y",
        "g?y#s",
        ".",
        "..",
        "../g",
        "../../../g",
        "g/../h",
        "ftp://x/y",
    ]
    cases = [
        (base, link) for base in ("http://a/b/c/d?q", "http://a") for link in links
    ]
    invalid_cases = [
        ("http://a/", "#s"),
        ("http://a/", "mailto:x"),
        ("http://a/", ""),
        ("a", "g"),
        (None, "g"),
        ("a", None),
    ]
    actual = (
        table("base string, link string", cases + invalid_cases)
        .select(resolve_url(col("base"), col("link")))
        .collect()
    )
    assert [row[0] for row in actual] == [
        urljoin(*case).replace("//a?", "//a/?") for case in cases
    ] + [None] * 6


def test_handles_empty_inputs_and_rejects_unknown_actions(table, rules):
    page_df = table(PAGE_SCHEMA, [(1, BLOCKED_URL, None)])
    assert judge_urls(table(PAGE_SCHEMA, []), rules).isEmpty()
    assert judge_urls(page_df, table(RULE_SCHEMA, [])).first().verdict == "allow"
    with pytest.raises(InvalidInput):
        judge_urls(page_df, table(RULE_SCHEMA, [("deny", "net", "/")]))
