"""Check that physical plans retain the optimizations that keep queries efficient on large tables."""

import re

import pytest

from fleetwright import Fleet, Settings, Workspace
from fleetwright.cli import COMMANDS
from tests.support import as_multiset


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name, settings=Settings()):
        COMMANDS[name](spark, Workspace(odd_dir, settings=settings)).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("title_slugs", 0),
        ("embedded_video_ids", 0),
        ("diagnosis_candidates", 0),
        ("fleet_site_selection", 0),
        ("plugin_plan", 0),
        ("orphaned_postmeta", 0),
        ("approx_cached_urls", 1),
        ("cdn_audit_settings", 1),
        ("cache_header_test", 1),
        ("first_fatal_lines", 1),
        ("folder_sizes", 1),
    ],
)
def test_shuffle_count(plan_of, name, shuffles):
    assert extract_operators(plan_of(name)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "resolve_zone",
        "zone_rule_evaluation",
        "heavy_meta_keys",
        "foreign_url_leftovers",
    ],
)
def test_uses_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan_of(name))


def test_all_metadata_rules_share_one_scan(plan_of):
    assert (
        len(re.findall("Location: .*wp_postmeta", plan_of("cleanup_rule_counts"))) == 1
    )


def test_largest_tables_applies_window_group_limit_before_shuffle(plan_of):
    operators = extract_operators(plan_of("largest_tables"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("stale_auto_drafts")
    assert re.search(
        r"PushedFilters: .*EqualTo\(post_status,auto-draft\), LessThan\(post_date", plan
    )
    assert "post_content" not in plan and "meta_value" not in plan
    strict_plan = plan_of("expired_transients", Settings(strict_patterns=True))
    assert "StringStartsWith(option_name,_transient_timeout_)" in strict_plan


def test_site_filter_pushdown_and_env_partition_pruning(
    spark, odd_dir, tmp_path, capsys
):
    posts_df = Fleet(spark, odd_dir).table("wp_posts")
    posts_df.write.partitionBy("env").parquet(str(tmp_path / "wp_posts.parquet"))
    filtered_df = Fleet(spark, tmp_path, "big").table("wp_posts", "prod")
    assert as_multiset(filtered_df) == as_multiset(
        posts_df.filter("site = 'big' AND env = 'prod'")
    )
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: .* = prod", plan) and "EqualTo(site,big)" in plan
    )
