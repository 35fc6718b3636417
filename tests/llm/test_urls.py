from __future__ import annotations

import re

import pytest

from larder.llm import queries, urls
from tests.compare import collect_sorted_rows
from tests.llm.documents import make_documents_df, read_stored_rows

PAGE_SCHEMA = "page_id bigint, url string, bad boolean"

# All URLs in this module are synthetic.
EXPECTED_URL_PARTS = {
    None: ("", "", None),
    "": ("", "", None),
    "example.net/en/": ("", "", None),
    "http://a.net": ("a.net", "", None),
    "http://a.net?x=/en/": ("a.net", "", None),
    "HTTP://WWW.Ä.NET/Up#/x": ("www.Ä.net", "/Up", "net/"),
    "https://example.net/en/1?u=http://b.org/fr/": (
        "example.net",
        "/en/1",
        "example.net/en/",
    ),
    "https://m.example.net/en": ("m.example.net", "/en", "net/"),
    "https://myexample.net/en/": ("myexample.net", "/en/", "net/"),
    "https://example.com:80/de/": ("example.com:80", "/de/", None),
    "https://x.example.com/de/a\nb": ("x.example.com", "/de/a\nb", "example.com/de/"),
    "://org/fr/": ("org", "/fr/", "org/fr/"),
    "file:///fr/" + "x" * 50_000: ("", "/fr/" + "x" * 50_000, None),
}


def make_site_pages(host: str, n_bad: int, n_good: int) -> list[tuple]:
    labels = [True] * n_bad + [False] * n_good + [None]
    return [
        (page_id, f"https://{host}/{page_id}", is_bad)
        for page_id, is_bad in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def judged(spark) -> dict:
    rows = [
        row for n in range(30) for row in make_site_pages(f"www.site{n}.com", n % 3, 20)
    ]
    rows += (
        make_site_pages("spam.com", 40, 2)
        + make_site_pages("unlucky.com", 1, 0)
        + make_site_pages("listed.com", 40, 0)
    )
    rows += [
        row for n in range(6) for row in make_site_pages(f"h{n}.farm.co.uk", 25, 0)
    ]
    rows += make_site_pages("new.farm.co.uk", 2, 0) + make_site_pages(
        "unseen.farm.co.uk", 0, 0
    )
    rows += [row for n in range(20) for row in make_site_pages(f"shop{n}.co.uk", 0, 30)]
    rows += (
        make_site_pages("new.site0.com", 2, 0)
        + make_site_pages("copied.com", 1, 0) * 50
        + make_site_pages("10.0.0.1:80", 0, 1)
    )
    classified_df = urls.classify_pages(
        make_documents_df(spark, rows, PAGE_SCHEMA), [urls.Rule("allow", "listed.com")]
    )
    assert classified_df.count() == len(rows)
    return {row.host: row for row in classified_df.collect()}


def test_blocks_only_hosts_with_sufficient_evidence(judged):
    blocked_hosts = {host for host, row in judged.items() if row.verdict == "block"}
    assert blocked_hosts == {
        "spam.com",
        *(host for host in judged if host.endswith(".farm.co.uk")),
    }
    assert all(0 <= row.lower_bound < row.bad_share < 1 for row in judged.values())


def test_host_estimate_shrinks_towards_domain_prior(judged):
    assert judged["unseen.farm.co.uk"].bad_share > 0.9
    assert judged["new.site0.com"].bad_share < 0.5 < judged["new.farm.co.uk"].bad_share
    assert judged["spam.com"].bad_share == pytest.approx(40 / 42, abs=0.05)


def test_domain_extraction_respects_public_suffixes(judged):
    hosts = ["h1.farm.co.uk", "www.site3.com", "10.0.0.1:80"]
    assert [judged[host].domain for host in hosts] == [
        "farm.co.uk",
        "site3.com",
        "10.0.0.1",
    ]


def test_duplicate_urls_are_counted_once(judged):
    assert judged["copied.com"].bad_share == pytest.approx(
        judged["unlucky.com"].bad_share
    )


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(EXPECTED_URL_PARTS)] + [
        (None, None, None)
    ]
    classified_df = urls.classify_pages(
        make_documents_df(spark, rows, PAGE_SCHEMA), queries.URL_RULES
    )
    expected = [
        (None, "", "", None),
        *(
            (page_id, *parts)
            for page_id, parts in enumerate(EXPECTED_URL_PARTS.values())
        ),
    ]
    block_rules = ("net/", "example.com/de/")
    assert collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == [(*row, "block" if row[-1] in block_rules else "allow") for row in expected]


def test_sample_page_verdicts_match_url_rules(spark, sample_dir):
    rows_by_id = {
        row.page_id: row for row in queries.url_verdicts(spark, sample_dir).collect()
    }
    for page_id, url in read_stored_rows(sample_dir, "pages", "page_id", "url"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule, verdict = max(
            matching_rules, key=lambda match: len(match[0]), default=(None, "allow")
        )
        assert rows_by_id.pop(page_id)[1:5] == (host, path, rule, verdict)
    assert not rows_by_id


def test_empty_input_returns_no_verdicts(spark):
    assert urls.classify_pages(make_documents_df(spark, [], PAGE_SCHEMA)).count() == 0
