"""URL verdicts on made-up addresses."""

import pytest

from trendlake.llm.url_templates import judge_urls

ALLOW, BLOCK = ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"]


@pytest.fixture(scope="module")
def judge(spark):
    def run(urls, **options):
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr(
            "*", "'x' as host", "1 as rule", "array(2) as segments", "'t' as template")
        rows = judge_urls(pages, options.pop("allow", ALLOW), options.pop("block", BLOCK), **options).collect()
        assert len(rows) == len(urls)
        return {r.page_id: r for r in rows}
    return run


def test_rules_fit_hosts_subdomains_and_starts_of_paths(judge):
    cases = [
        ("https://WWW.Example.ORG/en/1?q=/es/", "www.example.org", "/en/1", "example.org/en/1", "block"),
        ("http://example.org/es/9#top", "example.org", "/es/9", "example.org/es/", "block"),
        ("http://example.org/es", "example.org", "/es", "org/", "allow"),
        ("x://myexample.org/es/9", "myexample.org", "/es/9", "org/", "allow"),
        ("http://a.com/de/http://b.org/", "a.com", "/de/http://b.org/", "com/de/", "block"),
        ("http://ÄB.com/fr/É?", "Äb.com", "/fr/É", "com/fr/", "allow"),
        ("http://example.org?x=1", "example.org", "", None, None),
        ("http://example.org:80/", "example.org:80", "/", None, None),
        ("\nhttp://b.org/\n", "b.org", "/\n", "org/", "allow"),
        ("no address", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
    ]
    found = judge([url for url, *_ in cases])
    for k, (url, host, path, rule, verdict) in enumerate(cases):
        row = found[k]
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_templates_pass_on_what_their_branch_teaches(judge):
    """On one host /shop/<number>/ is mostly blocked and /news/<number>/ mostly
    allowed.  Pages that no rule decides follow their own branch."""
    rules = {"block": ["a.net/shop/1", "a.net/shop/2", "a.net/shop/3"], "allow": ["a.net/news/1", "a.net/news/2"]}
    urls = [f"http://a.net/{part}/{n}/{word}" for part in ("shop", "news") for n in range(100, 500) for word in ("a", chr(n))]
    found = judge(urls, **rules)
    free = [r for r in found.values() if r.rule is None]
    assert len(free) == 2 * (100 + 200)
    assert all(r.verdict == ("block" if r.path.startswith("/shop") else "allow") for r in free)
    assert {r.template for r in free} == {"/shop/#/a", "/shop/#/?", "/news/#/a", "/news/#/?"}


def test_similar_branches_share_a_template(judge):
    rules = {"block": ["b.net/x/1", "b.net/y/1"], "allow": ["b.net/x/", "b.net/y/", "b.net/z/"]}
    found = judge([f"http://b.net/{part}/{n}" for part in "xyz" for n in range(100, 300)], **rules)
    assert {r.template for r in found.values()} == {"/x|y/#", "/z/#"}


def test_deep_and_empty_tables(judge):
    assert judge([]) == {}
    found = judge(["http://c.net/" + "/".join("abcdefghij") + "/x" * 5000] * 30)
    assert len({r.template for r in found.values()}) == 1
