"""Test URL rules against brute force, and block propagation to aliases. All sites are fictional."""

import re
from urllib.parse import urljoin

from pyspark.sql.functions import col

from playtally.llm import queries, urls
from playtally.llm.url_filter import filter_urls, create_rule_table
from playtally.session import create_local_dataframe
from tests.llm.support import generated, pages
from tests.support import assert_same_rows, data_dir, recorded_plans, rows

COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def compute_expected_row(page_id, url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule), rule, action)
        for action, rule in queries.URL_RULES
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return page_id, host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def build_canonical_link_html(href):
    return f'<html><head><link rel="canonical" href="{href}"></head>'


def test_query_matches_brute_force_without_python_udfs(spark):
    with recorded_plans(spark) as plans:
        result = rows(queries.url_verdicts(spark, data_dir("sf0.01")), *COLUMNS)
    crawled_pages = generated("pages", "page_id", "url", scale="sf0.01")
    assert_same_rows(result, [compute_expected_row(*page) for page in crawled_pages])
    assert not re.search("Python|Pandas|Arrow|RDD|NestedLoop|Cartesian", "".join(plans))


def test_edge_cases_match_brute_force(spark):
    edge_cases = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "x://EXAMPLE.Org/es/a",
    ]
    edge_cases += [
        "http://notexample.org/es/",
        "http://example.org/ES/",
        "http://a.com?/de/",
    ]
    edge_cases += [
        "http://a.com#/de/",
        "http://É.com/de/\n://b.org/",
        "http://a.com:80/de/",
    ]
    edge_cases += ["http://" + "a." * 20_000 + "example.org/en/1" + "0" * 50_000]
    records = [
        *enumerate(edge_cases),
        (6, edge_cases[6]),
        (None, edge_cases[6]),
        (None, None),
    ]
    htmls = [
        None,
        "",
        "<!--" * 50_000,
        "<link " * 50_000,
        build_canonical_link_html(""),
    ]
    pages_df = pages(
        spark, [(*record, htmls[n % 5]) for n, record in enumerate(records)]
    )
    rules = create_rule_table(spark, queries.URL_RULES)
    expected = [compute_expected_row(*record) for record in records]
    assert_same_rows(rows(filter_urls(pages_df, rules), *COLUMNS), expected)


def test_many_rules_skewed_to_one_host(spark, as_if_large):
    pages_df = spark.range(9000).selectExpr(
        "id page_id", "'x://w.hot.test/' || id url", "'' html"
    )
    rules = spark.range(1, 3000).selectExpr("'block' action", "'hot.test/' || id rule")
    expected = [
        (n, f"hot.test/{n if n < 3000 else n // 10}" if n else None)
        for n in range(9000)
    ]
    assert rows(filter_urls(pages_df, rules), "page_id", "rule") == expected


def test_no_pages_and_no_rules(spark):
    assert rows(filter_urls(pages(spark, []), create_rule_table(spark, []))) == []


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, as_if_large):
    rules = [
        ("block", "bad.test/"),
        ("allow", "good.test/"),
        ("maybe", "far.test/"),
        (None, None),
    ]
    rules += [("block", "tie.test/"), ("allow", "tie.test/")]
    cases = {
        "https://mirror.test/a": (
            build_canonical_link_html("http://www.BAD.test/x#top"),
            "block",
        ),
        "http://mirror.test/d/b": (
            "<META content='0; URL=../a' HTTP-EQUIV=Refresh>",
            "block",
        ),
        "http://base.test/": (
            '<base href="//mirror.test/d/">' + build_canonical_link_html("b"),
            "block",
        ),
        "http://good.test/": (
            build_canonical_link_html("http://mirror.test/a"),
            "allow",
        ),
        "http://short.test/1": (None, "block"),
        "http://bad.test/y": (
            build_canonical_link_html("http://named.test?a=1&amp;b=2"),
            "block",
        ),
        "http://named.test/?a=1&b=2": (None, "block"),
        "http://named.test/?a=2": (None, "allow"),
        "http://far.test/1": (build_canonical_link_html("/2"), "allow"),
        "http://far.test/2": (build_canonical_link_html("/1"), "allow"),
        "http://quoting.test/": (
            f"<!-- {build_canonical_link_html('http://bad.test/')} -->",
            "allow",
        ),
        "http://script.test/": (
            f"<script>'{build_canonical_link_html('http://bad.test/')}'</script>",
            "allow",
        ),
        "http://styled.test/": (
            '<link rel="stylesheet" href="http://bad.test/">',
            "allow",
        ),
        "http://tie.test/": (None, "allow"),
    }
    redirects = [
        ("http://short.test/1", "/2"),
        ("http://short.test/2", "//base.test"),
        (None, None),
    ]
    result = filter_urls(
        pages(
            spark, [(n, url, html) for n, (url, (html, _)) in enumerate(cases.items())]
        ),
        create_rule_table(spark, rules),
        create_local_dataframe(spark, redirects, "url string, location string"),
    ).collect()
    assert {row.url: row.verdict for row in result} == {
        url: v for url, (_, v) in cases.items()
    }
    blocked_by = {row.page_id: row.blocked_alias for row in result if row.blocked_alias}
    assert blocked_by == {
        **dict.fromkeys([0, 1, 2, 4], "www.bad.test/x"),
        6: "bad.test/y",
    }


def test_href_resolution_matches_urljoin(spark):
    hrefs = "g ./g g/ /g //g/h ?y g?y#s #s . .. ../ ../g ../../../g g/./h/../i ftp://o".split()
    bases = "http://a/b/c/d?q", "http://a"
    cases = [(base, href, urljoin(base, href)) for base in bases for href in hrefs]
    df = create_local_dataframe(
        spark, cases, "base string, href string, expected string"
    )
    resolved = urls.normalize_url(urls.resolve_href(col("base"), col("href")))
    assert (
        rows(df.where(~resolved.eqNullSafe(urls.normalize_url(col("expected"))))) == []
    )
