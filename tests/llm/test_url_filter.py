"""Tests for URL rules and learned path templates. All hosts and labels are synthetic."""

import pytest
from pyspark.sql import functions as F

from fleetwright.llm.queries import URL_RULES, url_verdicts
from fleetwright.llm.url_filter import Rule, filter_urls
from tests.llm.support import table, with_clashing_columns
from tests.support import as_dict, as_multiset, session_settings

PAGES_SCHEMA = "url string, is_bad boolean"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    deep = "/a" * 5000
    cases = {
        "https://WWW.Example.NET/en/É?x=/de/#y": (
            "www.example.net",
            "/en/É",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://net/\n": ("net", "/\n", "net/", "block"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "a/b://É.org/fr/http://example.com/de/": (
            "É.org",
            "/fr/http://example.com/de/",
            "org/fr/",
            "allow",
        ),
        f"://example.com/de{deep}": (
            "example.com",
            f"/de{deep}",
            "example.com/de/",
            "block",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_clashing_columns(
        table(spark, 2 * [(url, None) for url in cases], PAGES_SCHEMA)
    )
    result_df = filter_urls(pages_df, URL_RULES).select(
        "url", "host", "path", "rule", "verdict", "route"
    )
    assert as_multiset(result_df) == as_multiset(
        2 * [(url, *expected, "extra") for url, expected in cases.items()]
    )


def test_templates_are_generalised_merged_and_classified_per_host(spark, any_plan):
    def build_pages(pattern, num_bad, num_good, num_unlabelled=1):
        labels = [True] * num_bad + [False] * num_good + [None] * num_unlabelled
        return [
            (f"https://{pattern}".format(n=n, slug="slug" + "x" * n), label)
            for n, label in enumerate(labels)
        ]

    groups = [
        (build_pages("a.test/news/{n}.html", 2, 38), "/{similar}/{n}.html", "allow"),
        (build_pages("a.test/sport/{n}.html", 1, 19), "/{similar}/{n}.html", "allow"),
        (build_pages("a.test/sport/feed", 0, 0, 3), "/{similar}/feed", "allow"),
        (build_pages("a.test/tag/{slug}", 14, 1), "/tag/*", "block"),
        (build_pages("a.test/about", 0, 0), "/about", "allow"),
        (build_pages("a.test/one-report", 1, 0), "/one-report", "allow"),
        (build_pages("b.test/tag/{slug}", 0, 15), "/tag/*", "allow"),
        (build_pages("b.test/0123456789abcdef{n}", 9, 0), "/{id}", "block"),
        (build_pages("c.test/ruled/{n}", 9, 0), "/ruled/{n}", "allow"),
    ]
    pages_df = table(
        spark, [page for group, _, _ in groups for page in group], PAGES_SCHEMA
    )
    results = filter_urls(pages_df, [Rule("allow", "c.test")]).collect()
    expected = [
        (url, template, verdict)
        for group, template, verdict in groups
        for url, _ in group
    ]
    assert as_multiset(
        (row.url, row.template, row.verdict) for row in results
    ) == as_multiset(expected)
    purity = {(row.host, row.template): row.purity for row in results}
    assert purity["a.test", "/tag/*"] == pytest.approx((14 + 4 * 36 / 109) / (15 + 4))
    assert purity["a.test", "/{similar}/{n}.html"] == pytest.approx(
        (3 + 4 * 36 / 109) / (60 + 4)
    )


def test_skewed_url_is_spread_across_partitions(spark, at_scale):
    rows = [(n, "https://a.test/home", None, {"kind": "copy"}) for n in range(400)]
    pages_df = table(
        spark, rows, f"page_id long, {PAGES_SCHEMA}, headers map<string, string>"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = [
            row.task
            for row in filter_urls(pages_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        ]
    assert len(partition_ids) == len(rows)
    assert max(map(partition_ids.count, set(partition_ids))) < 0.7 * len(rows)


def test_pages_join_to_labels_on_doc_id_in_url(spark, tmp_path):
    urls = {
        n: f"https://a.test/{'spam' if n < 10 else 'fine'}/{n + 100}.html?page=2"
        for n in range(30)
    } | {30: None}
    labels = [
        (n + 100, 0 if n < 4 else 1, int(4 <= n < 9)) for n in range(30) if n != 9
    ]
    table(spark, urls.items(), "page_id long, url string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    verdicts = as_dict(url_verdicts(spark, str(tmp_path)), "page_id", "verdict")
    assert verdicts == {n: "block" if n < 10 else "allow" for n in urls}


def test_empty_input_returns_no_rows_and_unknown_rule_verdict_raises(spark):
    assert filter_urls(table(spark, [], PAGES_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        filter_urls(table(spark, [], PAGES_SCHEMA), [Rule("maybe", "test")])
