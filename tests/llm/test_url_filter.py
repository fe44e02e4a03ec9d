"""Test URL rule matching against a plain string comparison reference."""

import re
from itertools import product

import duckdb
import pytest
from pyspark.sql.functions import col

from gemtally.llm import queries, url_filter
from gemtally.llm.tables import PAGES
from gemtally.llm.url_filter import ALLOW, BLOCK, classify_urls, rule_table
from tests.building import make_df, write_table
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import stored, with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "HTTP://WWW.EXAMPLE.NET/en/x",
    "http://example.net/EN/",
    "http://myexample.net/en/",
    "http://example.net:80/en/",
    "http://İ.ÄB.net/?q=/en/",
    "http://a.org#/fr/",
    "http://a.com/go?to=http://b.net/",
    "x\n://a..org/fr/\n",
    "http://" + "a." * 20_000 + "example.com/de/" + "b/" * 20_000,
]


def make_pages_df(spark, urls):
    return make_df(spark, "page_id bigint, url string", enumerate(urls))


def test_query_matches_reference_sql_without_python_udfs(
    spark, medium_dir, tmp_path, capsys
):
    urls = [row["url"] for row in stored(PAGES, medium_dir)] + EDGE_CASE_URLS
    write_table(
        tmp_path, PAGES, [(page_id, url, None) for page_id, url in enumerate(urls)]
    )
    connection = duckdb.connect()
    result_df = queries.url_verdicts(spark, str(tmp_path))
    connection.read_parquet(f"{PAGES.path(tmp_path)}/*.parquet").create_view("pages")
    assert_same_rows(
        result_df, connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD|NestedLoop", capsys.readouterr().out)


@pytest.mark.parametrize("prefixes_collide", [False, True])
def test_overlapping_rules_follow_precedence(
    spark, as_if_huge, monkeypatch, prefixes_collide
):
    if prefixes_collide:
        monkeypatch.setattr(url_filter, "_PREFIX_HEX_DIGITS", 1)
    hosts = ["c", "b.c", "a.b.c", "ab.c", "d"]
    paths = ["", "/", "/x", "/xy", "/xy/z", "/q"]
    rule_patterns = list(product(hosts[:4], paths[:5]))
    rules = [
        ((ALLOW, BLOCK)[i % 2], *pattern)
        for i, pattern in enumerate(rule_patterns)
        if i % 3
    ]
    rules += [(ALLOW, "ab.c", "/xy/z"), (BLOCK, "ab.c", "/xy/z")]

    def get_expected_match(host, path):
        matches = [
            (
                len(rule_host + rule_path),
                verdict == BLOCK,
                rule_host + rule_path,
                verdict,
            )
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matches)[2:] if matches else (None, BLOCK)

    host_path_pairs = list(product(hosts, paths)) * 3
    pages_df = make_pages_df(
        spark, [f"a://{host}{path}" for host, path in host_path_pairs]
    )
    classified_df = classify_urls(pages_df, rule_table(spark, rules), BLOCK)
    assert collect_sorted_tuples(classified_df) == [
        (page_id, *pair, *get_expected_match(*pair))
        for page_id, pair in enumerate(host_path_pairs)
    ]


def test_handles_edge_case_rules_and_duplicate_rows(spark):
    rules = [
        (BLOCK, "A.test", None),
        (BLOCK, None, "/"),
        (BLOCK, "", ""),
        (None, "test", "/"),
        ("?", "test", "/"),
    ]
    pages_df = make_df(
        spark,
        "page_id bigint, url string",
        [(None, "x://a.test"), (1, "x://b.test/"), (2, None)] * 2,
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df, "host", "rule", "id"),
        rule_table(spark, rules * 2),
    )
    expected = [(None, "a.test", BLOCK), (1, None, ALLOW), (2, None, ALLOW)]
    assert collect_sorted_tuples(classified_df, "page_id", "rule", "verdict") == [
        row for row in expected for _ in range(2)
    ]


def test_empty_tables(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    assert (
        classify_urls(make_pages_df(spark, EDGE_CASE_URLS), rule_table(spark, []))
        .where(col("verdict") == BLOCK)
        .isEmpty()
    )
