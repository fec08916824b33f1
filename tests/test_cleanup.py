"""Tests for the rows that cleanup and table-drop jobs delete, retain and log."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from fleetwright import Fleet, Settings
from fleetwright.operators.cleanup import SAFE_RULES, Cleanup, choose_rules
from fleetwright.plans import cleanup, databases, fleet
from fleetwright.sources import storage
from tests.support import NOW, as_dict, as_multiset, interrupted_at, output, make_plugin

LONG_AGO = NOW - timedelta(days=30)


def make_cleanup_rows(**install):
    """Build the rows for one install. A full cleanup retains those with "keep" in their name or key."""
    tables = {
        "installs": [
            {
                "reachable": True,
                "config": [
                    {"name": name, "value": "0"}
                    for name in ("WP_DEBUG", "KEEP", "WP_DEBUG")
                ],
                "extensions": [
                    make_plugin("jetpack", "active-network"),
                    make_plugin("query-monitor", "inactive"),
                ],
            }
        ],
        "wp_posts": [
            {"id": 1, "post_title": "keep undated", "post_status": "auto-draft"},
            {
                "id": 2,
                "post_title": "stale",
                "post_status": "auto-draft",
                "post_date": LONG_AGO,
            },
        ],
        "wp_postmeta": [
            {"post_id": 1, "meta_key": None},
            {"post_id": 1, "meta_key": "_edit_lock", "meta_value": "1700000000:1"},
            {"post_id": 1, "meta_key": "_edit_last", "meta_value": "1"},
            {"post_id": 1, "meta_key": "Xseopress-a"},
            {"post_id": 1, "meta_key": "_SEOPRESS_keep"},
            {"post_id": 2, "meta_key": "keep until next time"},
            {"post_id": None, "meta_key": "orphan"},
        ],
        "wp_options": [
            {"option_name": "_transient_timeout_a", "option_value": "junk"},
            {"option_name": "_transient_a"},
            {"option_name": "_transient_timeout_keep", "option_value": None},
            {"option_name": "_transient_keep"},
        ],
        "wp_actions": [{"status": "failed"}, {"status": "keep"}],
        "table_stats": [
            {
                "table_name": f"wp_{name}",
                "table_rows": 5,
                "data_length": size << 20,
                "index_length": 0,
            }
            for name, size in {
                "posts": 4,
                "ewwwio_images": 3,
                "mail_log": 2,
                "other": 1,
            }.items()
        ],
    }
    return {name: [row | install for row in rows] for name, rows in tables.items()}


@pytest.fixture
def three_installs(workspace):
    datasets = (
        make_cleanup_rows(),
        make_cleanup_rows(env="prod"),
        make_cleanup_rows(site="other"),
    )
    return workspace(
        **{
            name: [row for dataset in datasets for row in dataset[name]]
            for name in datasets[0]
        }
    )


def read_shop_table(spark, workspace, table):
    return Fleet(spark, workspace).table(table, "local").filter("site = 'shop'")


def values(spark, workspace, table, column):
    return {row[column] for row in read_shop_table(spark, workspace, table).collect()}


def test_full_cleanup_of_single_site(spark, three_installs):
    preview = as_multiset(
        cleanup.db_optimise(spark, three_installs, site="shop", dry_run=True)
    )
    assert not Path(three_installs.work_dir).exists()
    with interrupted_at("tables/wp_options"):
        cleanup.db_optimise(spark, three_installs, site="shop")
    assert (
        as_multiset(cleanup.db_optimise(spark, three_installs, site="shop")) == preview
    )

    def get_remaining_values(table, column):
        return values(spark, three_installs, table, column)

    assert get_remaining_values("wp_posts", "post_title") == {"keep undated"}
    assert get_remaining_values("wp_postmeta", "meta_key") == {
        None,
        "_SEOPRESS_keep",
        "keep until next time",
    }
    assert get_remaining_values("wp_options", "option_name") == {
        "_transient_timeout_keep",
        "_transient_keep",
    }
    assert get_remaining_values("wp_actions", "status") == {"keep"}
    table_sizes = as_dict(
        output(spark, three_installs, "largest_tables"), "table_name", "total_bytes"
    )
    assert table_sizes["wp_ewwwio_images"] == 0
    install = read_shop_table(spark, three_installs, "installs").first()
    assert install.config[:3] == [
        ("WP_DEBUG", "true"),
        ("KEEP", "0"),
        ("WP_DEBUG", "true"),
    ]
    assert len(install.config) == 11
    assert [item.status for item in install.extensions] == ["inactive", "active"]
    for table in make_cleanup_rows():
        before_df, after_df = (
            Fleet(spark, source).table(table)
            for source in (three_installs.data_dir, three_installs)
        )
        other_installs_filter = "NOT (site = 'shop' AND env = 'local')"
        assert as_multiset(after_df.filter(other_installs_filter)) == as_multiset(
            before_df.filter(other_installs_filter)
        )


def test_skip_plugins_leaves_plugins_unchanged(spark, three_installs):
    cleanup.db_optimise(spark, three_installs, skip_plugins=True)
    assert fleet.plugin_plan(spark, three_installs).count() == 4
    assert (
        fleet.config_drift(spark, three_installs, dry_run=True)
        .filter("changed")
        .isEmpty()
    )
    metrics_df = databases.compare_install_metrics(
        spark, three_installs, site="shop", before="local", before_version=0
    )
    expected_savings = {
        "db_bytes": "3.00 MB",
        "postmeta_rows": "4",
        "active_plugins": None,
    }
    assert as_dict(metrics_df, "metric", "saved_text") == expected_savings


@pytest.mark.parametrize(
    ("settings", "seo_meta", "stale_edit_last", "auto_drafts"),
    [
        (Settings(), 1, 1, 1),
        (Settings(strict_patterns=True, disabled_rules=("stale_edit_last",)), 0, 0, 1),
        (Settings(ignore_case=True, stale_days=30), 2, 1, 0),
    ],
)
def test_settings_configure_cleanup_rules(
    spark, workspace, settings, seo_meta, stale_edit_last, auto_drafts
):
    counts = cleanup.cleanup_rule_counts(
        spark, workspace(settings, **make_cleanup_rows())
    ).first()
    assert (counts.seo_meta, counts.stale_edit_last, counts.auto_drafts) == (
        seo_meta,
        stale_edit_last,
        auto_drafts,
    )


def test_unknown_rule_name_raises(spark, workspace):
    with pytest.raises(ValueError, match="edit_lst"):
        cleanup.cleanup_rule_counts(
            spark, workspace(Settings(disabled_rules=("edit_lst",)))
        )


def test_union_of_orphaned_and_retained_rows_equals_input(spark, odd_workspace):
    join_keys = ["site", "env", "meta_id"]
    before_df = Fleet(spark, odd_workspace).table("wp_postmeta")
    orphans_df = cleanup.orphaned_postmeta(spark, odd_workspace)
    retained_df = Fleet(spark, odd_workspace).table("wp_postmeta")
    assert as_multiset(retained_df) + as_multiset(
        before_df.join(orphans_df.select(join_keys), join_keys)
    ) == as_multiset(before_df)
    assert cleanup.orphaned_postmeta(spark, odd_workspace, dry_run=True).isEmpty()


def test_drop_safe_tables_is_backed_up_logged_and_idempotent(spark, three_installs):
    table_names = values(spark, three_installs, "table_stats", "table_name")
    preview = as_multiset(cleanup.drop_safe_tables(spark, three_installs, dry_run=True))
    with interrupted_at("backup-.*/table_stats", OSError):
        cleanup.drop_safe_tables(spark, three_installs)
    assert values(spark, three_installs, "table_stats", "table_name") == table_names

    assert as_multiset(cleanup.drop_safe_tables(spark, three_installs)) == preview
    assert values(spark, three_installs, "table_stats", "table_name") == table_names - {
        "wp_mail_log"
    }
    assert (
        output(spark, three_installs, "backup-20250115_000000/table_stats").count() == 8
    )
    expected_log = [
        (f"2025-01-15T00:00:00Z\t{site}\twp_mail_log\t2.00 MB",)
        for site in ("shop", "other")
    ]
    assert as_multiset(output(spark, three_installs, "log", "text")) == as_multiset(
        expected_log
    )
    assert as_multiset(
        cleanup.drop_safe_tables(spark, three_installs, site="shop")
    ) == as_multiset([("shop", [], 3, 0)])


@pytest.mark.parametrize(
    ("allowed", "dropped"), [(False, ["wp_other"]), (True, ["wp_other", "wp_posts"])]
)
def test_core_tables_are_dropped_only_if_allowed(
    spark, three_installs, allowed, dropped
):
    options = {
        "selection": "1, 4,4,x,,0,99999999999",
        "site": "shop",
        "allow_danger": allowed,
    }
    assert (
        cleanup.drop_safe_tables(spark, three_installs, dry_run=True, **options)
        .first()
        .dropped
        == dropped
    )


def test_truncated_tables_remain_in_table_stats(spark, three_installs):
    cleanup.truncate_plugin_tables(spark, three_installs)
    truncated_df = read_shop_table(spark, three_installs, "table_stats").filter(
        "table_rows + data_length + index_length = 0"
    )
    assert [row.table_name for row in truncated_df.collect()] == ["wp_ewwwio_images"]
    assert Fleet(spark, three_installs).table("table_stats").count() == 12


def test_full_cleanup_applies_only_planned_plugin_changes(spark, workspace):
    initial_statuses = [
        ("jetpack", "active-network"),
        ("akismet", "must-use"),
        ("query-monitor", "inactive"),
    ]
    duplicate_plugins = [
        make_plugin("query-monitor", "inactive"),
        make_plugin("query-monitor"),
    ]
    installs = [
        {"extensions": [make_plugin(*item) for item in initial_statuses]},
        {"site": "twice", "extensions": duplicate_plugins},
    ]
    ws = workspace(installs=installs)
    planned_actions = as_dict(fleet.plugin_plan(spark, ws), "plugin", "action")
    assert planned_actions == {"jetpack": "deactivate", "query-monitor": "activate"}
    cleanup.db_optimise(spark, ws)
    statuses_by_site = as_dict(
        Fleet(spark, ws).table("installs"), "site", "extensions.status"
    )
    assert statuses_by_site == {
        "shop": ["inactive", "must-use", "active"],
        "twice": ["inactive", "active"],
    }


def test_shared_cleanup_does_not_materialize_rows_for_existing_posts(spark, workspace):
    ws = workspace(
        wp_posts=[{}] * 50,
        wp_postmeta=[{"post_id": post_id} for post_id in range(1, 53)],
    )
    rules = choose_rules(ws.settings, SAFE_RULES)
    with patch(
        "fleetwright.sources.storage.materialize", wraps=storage.materialize
    ) as materialize:
        Cleanup(Fleet(spark, ws).databases(), rules, shared=True)
    assert [call.args[0].count() for call in materialize.call_args_list] == [3]
