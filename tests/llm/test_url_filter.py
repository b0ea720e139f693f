"""Tests for URL rule matching and verdict propagation to aliases. All pages are synthetic."""

import random

import duckdb
import pytest

from foldwise.llm import jobs, jobs_sql
from foldwise.llm.url_filter import classify_urls, build_rule_table
from tests.events import logged_events
from tests.llm.corpora import find_connected_components, to_sorted_tuples

SCHEMA = "page_id bigint, url string, html string"


def make_canonical_link_html(target: str) -> str:
    return f'<head><link href="a.css" rel="stylesheet"><LINK HREF="{target}" rel=canonical></head>'


def make_meta_refresh_html(target: str) -> str:
    return f"<meta http-equiv='Refresh' content='0; URL={target}'>"


# Each case is a URL followed by its expected host, path, rule and verdict.
URL_RULE_CASES = [
    (
        "http://A.Example.NET/en/X?q=1#f",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/english", "example.net", "/english", "net/", "block"),
    ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("https://bare.net", "bare.net", "", None, "allow"),
    ("https://internet/", "internet", "/", None, "allow"),
    (
        "https://example.com?next=http://example.com/de/",
        "example.com",
        "",
        None,
        "allow",
    ),
    (
        "https://Ü.example.com/de/" + "x" * 50_000,
        "Ü.example.com",
        "/de/" + "x" * 50_000,
        "example.com/de/",
        "block",
    ),
    ("https://example.com/DE/", "example.com", "/DE/", None, "allow"),
    ("file:///fr/notes", "", "/fr/notes", None, "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
# Each case is a URL and its HTML followed by the expected verdict and reason.
LINKED_PAGE_CASES = [
    (
        "http://mirror.io/1",
        make_canonical_link_html("https://bad.net/1"),
        "block",
        "alias",
    ),
    ("https://www.mirror.io/1/?utm_source=feed#top", None, "block", "alias"),
    ("http://mirror.io/deep/er/2", make_meta_refresh_html("../../1"), "block", "alias"),
    (
        "http://mirror.io/deep/er/3",
        "x" * 200_000 + make_canonical_link_html("2"),
        "block",
        "alias",
    ),
    (
        "http://other.io/4",
        make_canonical_link_html("//mirror.io/deep/er/3"),
        "block",
        "alias",
    ),
    ("http://short.io/5", "", "block", "alias"),
    (
        "http://spam.net/6",
        make_canonical_link_html("http://good.org/fr/6"),
        "block",
        "rule",
    ),
    ("http://good.org/fr/6", None, "allow", "rule"),
    (
        "http://copy.io/6",
        make_canonical_link_html("http://spam.net/6"),
        "allow",
        "alias",
    ),
    (
        "http://mirror.io/7",
        '<a href="http://bad.net/1">a mere link</a>',
        "allow",
        "default",
    ),
    (
        "http://mirror.io/8",
        make_canonical_link_html("mailto:someone@bad.net"),
        "allow",
        "default",
    ),
]
REDIRECTS = [
    ("http://short.io/5", "http://hop.io/5"),
    ("https://hop.io/5", "http://other.io/4"),
    (None, "http://a.net/"),
]


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(page_id, case[0], None) for page_id, case in enumerate(URL_RULE_CASES)] + [
        (None, URL_RULE_CASES[0][0], None)
    ] * 2
    pages_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS node", "3 AS verdict"
    )
    classified_rows = classify_urls(
        pages_df, build_rule_table(spark, jobs.URL_RULES)
    ).collect()
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(URL_RULE_CASES)] + [
        (None, *URL_RULE_CASES[0][1:])
    ] * 2
    assert to_sorted_tuples(row[:5] for row in classified_rows) == to_sorted_tuples(
        expected
    )


def test_block_verdict_propagates_to_aliases_unless_one_is_allowed(spark):
    pages_df = spark.createDataFrame(
        [(page_id, *case[:2]) for page_id, case in enumerate(LINKED_PAGE_CASES)], SCHEMA
    )
    rules = build_rule_table(spark, [*jobs.URL_RULES, ("block", "org/fr/")])
    classified_df = classify_urls(
        pages_df,
        rules,
        spark.createDataFrame(REDIRECTS, "source string, target string"),
    )
    assert [(row.verdict, row.reason) for row in sorted(classified_df.collect())] == [
        case[2:] for case in LINKED_PAGE_CASES
    ]


def test_handles_empty_input_and_rejects_invalid_verdict(spark):
    assert classify_urls(
        spark.createDataFrame([], SCHEMA), build_rule_table(spark, [])
    ).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        build_rule_table(spark, [("deny", "net/")])


def test_job_rule_verdicts_match_sql(spark, medium_tables):
    pages = duckdb.read_parquet(f"{medium_tables}/pages.parquet")
    classified_rows = jobs.url_filter(spark, medium_tables).collect()
    rule_matches = [
        (*row[:4], row.verdict if row.rule else None) for row in classified_rows
    ]
    assert to_sorted_tuples(rule_matches) == to_sorted_tuples(
        pages.query("pages", jobs_sql.MATCHING_URL_RULES_SQL).fetchall()
    )


def test_verdicts_match_brute_force_on_random_redirects(spark):
    rng = random.Random(0)
    urls = [
        f"http://site{i}.{rng.choices(['com', 'net', 'org'], [12, 2, 1])[0]}/a"
        for i in range(200)
    ]
    redirects = {tuple(rng.sample(urls, 2)) for _ in range(90)}
    components = find_connected_components(urls, lambda *pair: pair in redirects)
    suffix_verdicts = {"net/a": "block", "org/a": "allow"}
    alias_verdicts = {
        url: {suffix_verdicts.get(alias[-5:]) for alias in components[url]} - {None}
        for url in urls
    }
    expected = [
        suffix_verdicts.get(url[-5:]) or min(alias_verdicts[url], default="allow")
        for url in urls
    ]
    pages_df = spark.createDataFrame(
        [(page_id, url, None) for page_id, url in enumerate(urls)], SCHEMA
    )
    rules = build_rule_table(spark, [("block", "net/"), ("allow", "org/")])
    classified_df = classify_urls(
        pages_df, rules, spark.createDataFrame(sorted(redirects), ["source", "target"])
    )
    assert [row.verdict for row in sorted(classified_df.collect())] == expected


def test_large_alias_component_is_distributed_across_tasks(
    spark, tiny_partitions, tmp_path
):
    pages_df = spark.range(20_000).selectExpr(
        "id AS page_id", "'http://a' || id || '.com/a' AS url", "'' AS html"
    )
    redirects_df = pages_df.selectExpr("url AS source", "'http://hub.net/a' AS target")
    with logged_events(spark, tmp_path) as events:
        classified_df = classify_urls(
            pages_df, build_rule_table(spark, [("block", "net/")]), redirects_df
        )
    assert (
        classified_df.filter("verdict = 'block' AND reason = 'alias'").count() == 20_000
    )
    assert events.most_rows_shuffled_to_a_task < 15_000
