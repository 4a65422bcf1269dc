import random

import duckdb
import pyarrow as pa
import pytest

from jobtide.llm import equivalent_sql, jobs
from jobtide.llm.url_filter import classify_urls, build_url_rules
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, collect_dicts, sample_dir, collect_tuples

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark,
        pa.Table.from_pylist(
            [dict(zip(PAGES_SCHEMA.names, r)) for r in rows], PAGES_SCHEMA
        ),
    )


def make_canonical_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_filter_page_urls_matches_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir('sf0.1')}/pages.parquet").create_view(
            "pages"
        )
        expected = connection.sql(equivalent_sql("url_rule_verdicts")).to_arrow_table()
    result = jobs.filter_page_urls(spark, sample_dir("sf0.1"))
    assert result.columns == expected.column_names
    assert_same_rows(collect_tuples(result), collect_tuples(expected))


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_longest_matching_rule_takes_precedence(request, session):
    spark = request.getfixturevalue(session)
    cases = [
        (
            "http://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/x", "example.org", "/ES/x", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        ("x://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", "block"),
        ("http://tie.test/a", "tie.test", "/a", "tie.test/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = build_url_rules(
        spark, [*jobs.ALLOWED_URLS, "tie.test/"], [*jobs.BLOCKED_URLS, "TIE.test/"]
    )
    rows = [(page_id, url, None) for url, *_ in cases for page_id in (1, 1, None)]
    expected = [
        (page_id, *fields, None) for _, *fields in cases for page_id in (1, 1, None)
    ]
    assert_same_rows(
        collect_tuples(classify_urls(make_pages_df(spark, rows), rules)), expected
    )


def test_verdicts_on_random_link_graph_match_connected_components(spark):
    rng = random.Random(0)
    hosts = rng.choices(["bad.test", "good.test", "other.test"], [1, 3, 20], k=600)
    urls = [f"http://{host}/{page_id}" for page_id, host in enumerate(hosts)]
    links = {url: rng.choice(urls) for url in urls[:500] if rng.random() < 0.8}
    aliases = find_connected_components(urls, links.items())
    is_blocked = {
        url: "good" not in url and any("bad" in u for u in aliases[url]) for url in urls
    }
    rows = [
        (n, url, make_canonical_html(links[url]) if url in links else "")
        for n, url in enumerate(urls[:500])
    ]
    classified_df = classify_urls(
        make_pages_df(spark, rows),
        build_url_rules(spark, ["good.test/"], ["bad.test/"]),
    )
    expected = [
        (page_id, "block" if is_blocked[url] else "allow") for page_id, url, _ in rows
    ]
    assert_same_rows(
        collect_tuples(classified_df.select("page_id", "verdict")), expected
    )
    assert sum(is_blocked.values()) > 2 * hosts.count("bad.test")


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    bad_url = "http://bad.test/x?a=1&b=2"
    cases = {
        "http://a.test/direct": (
            make_canonical_html("https://BAD.test:443/x?a=1&amp;b=2#top"),
            "block",
        ),
        "http://a.test/in/relative": ("<LINK HREF=../direct REL=Canonical>", "block"),
        "http://b.test/": (
            "<meta content='0; URL=//a.test/direct' http-equiv=Refresh>",
            "block",
        ),
        "https://b.test#same-address": (None, "block"),
        "http://good.test/": (make_canonical_html(bad_url), "allow"),
        "http://c.test/behind-the-allowed": (
            make_canonical_html("http://good.test/"),
            "block",
        ),
        "http://c.test/logged-redirect": ("", "block"),
        "http://c.test/late": (
            "<p>filler</p>" * 50_000 + make_canonical_html(bad_url),
            "block",
        ),
        "http://d.test/comment": (f"<!-- {make_canonical_html(bad_url)} -->", "allow"),
        "http://d.test/script": (
            f"<script>s = '{make_canonical_html(bad_url)}'</script>",
            "allow",
        ),
        "http://d.test/other-link": (
            f'<link rel="next" href="{bad_url}"><a href="{bad_url}">',
            "allow",
        ),
        "http://e.test/loop-1": (make_canonical_html("loop-2"), "allow"),
        "http://e.test/loop-2": (
            make_canonical_html("loop-1") + make_canonical_html(""),
            "allow",
        ),
        None: (make_canonical_html(bad_url), "allow"),
        **{
            f"http://hub.test/{n}": (make_canonical_html(bad_url), "block")
            for n in range(700)
        },
        **{
            f"http://chain.test/{n}": (make_canonical_html(n + 1), "block")
            for n in range(30)
        },
    }
    redirects_df = spark.createDataFrame(
        [
            (bad_url, "http://c.test/logged-redirect"),
            ("http://chain.test/30", bad_url),
            (None, bad_url),
        ],
        "source string, target string",
    )
    rows = [
        (page_id, url, html) for page_id, (url, (html, _)) in enumerate(cases.items())
    ]
    rules = build_url_rules(spark, allow=["good.test/"], block=["bad.test/"])
    actual = sorted(
        collect_dicts(classify_urls(make_pages_df(spark, rows), rules, redirects_df)),
        key=lambda r: r["page_id"],
    )
    assert dict(zip(cases, (row["verdict"] for row in actual), strict=True)) == {
        url: verdict for url, (_, verdict) in cases.items()
    }
    assert all(
        row["blocked_alias"] == (bad_url if row["verdict"] == "block" else None)
        for row in actual
    )


def test_empty_rules_allow_all_urls(spark):
    result = classify_urls(
        make_pages_df(spark, [(1, "http://a.test/", None)]),
        build_url_rules(spark, [], []),
    )
    assert collect_tuples(result) == [(1, "a.test", "/", None, "allow", None)]
