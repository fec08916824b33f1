"""Tests for column expressions, using edge cases that catch plausible but incorrect implementations."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetwright.functions import (
    documents,
    http,
    logs,
    numbers,
    paths,
    text,
    times,
    urls,
)
from fleetwright.functions.extensions import version_numbers
from fleetwright.operators.catalog import table_safety

LOG_TIMESTAMP = "[14-Jan-2025 09:12:44 UTC]"
ESCAPES = {"\t": "t", "\n": "n"}

TEXT_CASES = {
    "leading number": (
        text.leading_whole_number,
        {
            "1700000000:3": 1700000000,
            " \t-12.9": -12,
            "1e5": 1,
            ".5": 0,
            "junk": 0,
            "": 0,
            None: None,
        },
    ),
    "slug": (
        text.slug,
        {"  Hello, World!": "hello-world", "Çà \u212a 9": "9", "--": "", "a-b": "a-b"},
    ),
    "branch name": (
        lambda title: text.branch_name("update", F.lit("T"), title),
        {"A b": "update/T-a-b", "": "update/T-"},
    ),
    "site name": (
        text.valid_site_name,
        {"a-B9": True, "a b": False, "a\n": False, "é": False, "": False},
    ),
    "glob": (
        lambda name: text.matches_glob(name, "?_%.\\*"),
        {
            "a_%.\\": True,
            "😀_%.\\\nx": True,
            "ab%.\\": False,
            "a_x.\\": False,
            "_%.\\": False,
        },
    ),
    "occurrences": (
        lambda col: text.occurrences(col, F.lit("éé")),
        {"ééééé": 2, "é": 0, "": 0, None: 0},
    ),
    "escapes": (
        lambda col: text.escape(col, ESCAPES),
        {"a\tb\\t": "a\\tb\\\\t", None: None},
    ),
    "escapes undone": (
        lambda col: text.unescape(text.escape(col, ESCAPES), ESCAPES),
        {value: value for value in ("\\\t", "\\t\\\\n\n\\", "", None)},
    ),
    "shorten": (numbers.shorten, {"é" * 35: "é" * 35, "é" * 36: "é" * 32 + "..."}),
    "extension": (
        paths.extension,
        {"a.b/c.tar.GZ": "GZ", "a.b/c": "", ".env": "env", "a.": "", None: ""},
    ),
    "site of a folder": (
        paths.site_name,
        {"/s/a/wp-content/themes/t/x": "a", "/s/a//": "a", "/": "", "a": "a"},
    ),
    "host slug": (
        urls.host_slug,
        {"https://b.a/c": "b", "b/c.d": "b", "https:///x": None, "": None},
    ),
    "endpoint": (
        urls.endpoint_url,
        {
            "x/wp-json/mcp/": "x/wp-json/mcp/",
            "x//": "x//wp-json/mcp/mcp-adapter-default-server",
            "": None,
        },
    ),
    "absolute URL": (
        lambda link: urls.absolute_url(F.lit("z"), link),
        {
            "http://o/a": "http://o/a",
            "/a": "https://z/a",
            "//o/a": "https://z//o/a",
            "a": "https://z/a",
            None: None,
        },
    ),
    "SSH host": (urls.ssh_host, {"me@h:22/www": "me@h", "h/a:b": "h", ":22": None}),
    "version": (
        version_numbers,
        {"3.10.0": [3, 10, 0], "03": [3], "1234567890": None, "3.": None, "3\n": None},
    ),
    "table safety": (
        lambda name: table_safety(name, F.lit("wp_")),
        {
            "wp_posts": "DANGER",
            "wp_actionscheduler_logs": "CAUTION",
            "wp_blogs": "SAFE",
            "wp_2_posts": "CAUTION",
        },
    ),
    "whole JSON object": (
        documents.is_json_object,
        {' {"a": 1, "a": [2]}\n': True, "{}": True}
        | dict.fromkeys(
            [
                '{"a": {}',
                "{} x",
                "{}}",
                "{},{}",
                "{}]",
                "[{}]",
                "{'a': 1}",
                '{"a": NaN}',
                "null",
            ],
            False,
        )
        | {"": False, None: False},
    ),
    "header status": (
        http.header_status,
        {
            "x: HIT\r\nCF-Cache-Status: miss\r\ncf-cache-status: HIT": "MISS",
            "cf-cache-status:\nHIT": None,
            None: None,
        },
    ),
    "static asset": (
        http.static_asset,
        {
            'src="a.png" href="b.css?v"': "b.css?v",
            'href=".css" src="a.json"': "a.json",
            'href="a.css': None,
        },
    ),
    "log lines": (
        logs.log_lines,
        {"a\r\n\nb\r": ["a", "", "b\r"], "\n": [""], "a\n\n": ["a", ""], "": None},
    ),
    "log time": (
        logs.logged_at,
        {
            LOG_TIMESTAMP: datetime(2025, 1, 14, 9, 12, 44),
            LOG_TIMESTAMP.replace("14", "32"): None,
            LOG_TIMESTAMP.upper(): None,
            "": None,
        },
    ),
    "log level": (
        logs.log_level,
        {
            f"{LOG_TIMESTAMP} PHP Fatal error: a: b": "Fatal error",
            f"{LOG_TIMESTAMP} PHP :": "",
            LOG_TIMESTAMP: None,
        },
    ),
}
NUMBER_CASES = {
    "human bytes": (
        numbers.human_bytes,
        {
            1023: "1023 B",
            1152: "1.12 KB",
            1408: "1.38 KB",
            1048575: "1024.00 KB",
            1 << 41: "2048.00 GB",
            None: None,
        },
    ),
    "megabytes": (
        lambda size: numbers.size_mb(size).cast("string"),
        {5242: "0.00", 5243: "0.01", 131072: "0.13"},
    ),
    "thousands": (
        numbers.thousands,
        {0: "0", 1234567: "1,234,567", 2**53 + 1: "9,007,199,254,740,993"},
    ),
    "transfer time": (
        lambda size: numbers.transfer_seconds(numbers.size_mb(size)),
        {9 << 20: 1, 10 << 20: 2},
    ),
}


@pytest.mark.parametrize("name", TEXT_CASES | NUMBER_CASES)
def test_column_expression_returns_expected_values(spark, name):
    build_expr, expected = (TEXT_CASES | NUMBER_CASES)[name]
    input_df = spark.range(1).select(
        F.explode(F.array(*map(F.lit, expected))).alias("given")
    )
    assert (
        dict(input_df.select("given", build_expr(F.col("given"))).collect()) == expected
    )


def test_recent_months_handles_year_boundary():
    assert times.recent_months(datetime(2025, 1, 31)) == ("2025/01", "2024/12")
    assert times.recent_months(datetime(2024, 3, 31)) == ("2024/03", "2024/02")


def test_edit_servers_preserves_key_order_and_numeric_literals():
    document = '{"z": 1.10, "big": 1e999, "mcpServers": null, "projects": {"p": {"mcpServers": {"old": {}, "é": []}}}}'
    edits = [
        {"folder": None, "name": "new", "definition": '{"a": "b"}'},
        {"folder": "p", "name": "old", "definition": None},
    ]
    edited = documents.edit_servers(document, edits)
    assert json.loads(edited, parse_float=str, object_pairs_hook=list) == [
        ("z", "1.10"),
        ("big", "1e999"),
        ("mcpServers", [("new", [("a", "b")])]),
        ("projects", [("p", [("mcpServers", [("é", [])])])]),
    ]
