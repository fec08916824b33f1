"""Tests for operations across registered sites, their reports, and registry updates."""

import json
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetwright import Fleet
from fleetwright.definitions import sql_definition
from fleetwright.functions.text import string_array_literal
from fleetwright.operators.reports import is_valid_report
from fleetwright.plans import fleet
from fleetwright.plans.fleet.runner import Operation, any_site_failed
from tests.support import (
    as_dict,
    as_multiset,
    interrupted_at,
    make_local_server,
    output,
    make_plugin,
    connect_duckdb,
)

SITES = {"shop": True, "blog": True, "down": False, "unlisted": True}

# The password is a fake test value, and the second document is intentionally truncated.
PROXY_SERVER = {
    "command": "npx",
    "args": ["mcp-wordpress-remote"],
    "env": {"WP_API_PASSWORD": "made-up-password"},
}
REGISTRY_DOCUMENT = {
    "theme": "dark",
    "mcpServers": {
        **{
            f"wordpress-{site}": make_local_server(site)
            for site in ("shop", "blog", "down", "gone")
        },
        "wordpress-remote": PROXY_SERVER,
        "notes": ["not", "a", "server"],
    },
    "projects": {
        "/p": {
            "trusted": True,
            "mcpServers": {"wordpress-shop": make_local_server("shop")},
        }
    },
}
TRUNCATED_DOCUMENT = json.dumps(REGISTRY_DOCUMENT)[:-1]


@pytest.fixture
def registered(workspace):
    outdated_plugin = make_plugin(
        "forms", update_state="available", update_version="2.0"
    )
    return workspace(
        registries=[
            {"operator_id": 1, "document": json.dumps(REGISTRY_DOCUMENT)},
            {"operator_id": 2, "document": TRUNCATED_DOCUMENT},
        ],
        installs=[
            *(
                {"site": site, "reachable": reachable, "extensions": [outdated_plugin]}
                for site, reachable in SITES.items()
            ),
            {
                "site": "net",
                "subsite_urls": [
                    "https://net.localhost/a/",
                    "https://net.localhost/b/",
                ],
            },
            {
                "site": "shop",
                "env": "prod",
                "remote_url": "https://shop.example/",
                "extensions": [outdated_plugin],
            },
            {"site": "orphaned", "operator_id": 2},
        ],
        wp_posts=[{"site": site, "id": 1} for site in SITES],
        wp_postmeta=[
            {"site": site, "post_id": post, "meta_key": "_seopress_a"}
            for site in SITES
            for post in (1, 2)
        ],
        wp_options=[
            {"site": site, "option_name": name, "option_value": "1"}
            for site in SITES
            for name in ("_transient_timeout_a", "_transient_a", "siteurl")
        ],
    )


def read_registry_documents(spark, workspace):
    return as_dict(
        Fleet(spark, workspace).table("registries"), "operator_id", "document"
    )


def read_reports(spark, workspace):
    reports = [
        json.loads(row.value)["report"]
        for row in output(spark, workspace, "reports", "text").collect()
    ]
    return sorted(reports, key=lambda report: -report["summary"]["total"])


def test_db_optimise_modifies_only_selected_reachable_sites(spark, registered):
    with interrupted_at("reports"):
        fleet.fleet_db_optimise(spark, registered, exclude="b?og")
    result = fleet.fleet_db_optimise(spark, registered, exclude="b?og")

    assert as_multiset(
        result.filter("name = 'wordpress-shop'").drop("operator_id", "scope", "name")
    ) == {("success", 1, 1, 0, 0, True): 2}
    assert any_site_failed(result)
    for table, original_count in ("wp_postmeta", 2), ("wp_options", 3):
        counts = as_dict(
            Fleet(spark, registered).table(table).groupBy("site").count(),
            "site",
            "count",
        )
        assert counts == dict.fromkeys(SITES, original_count) | {"shop": 1}
    assert (
        output(spark, registered, "quarantine").first().document == TRUNCATED_DOCUMENT
    )
    report, empty_report = read_reports(spark, registered)
    assert report["summary"] == {"total": 5, "succeeded": 2, "failed": 1, "skipped": 2}
    assert (report["operation"], report["dry_run"], empty_report["sites"]) == (
        "wp_fleet_db_optimise",
        False,
        [],
    )


def test_dry_run_writes_nothing_and_reports_no_failures(spark, registered):
    result = fleet.fleet_db_optimise(spark, registered, dry_run=True, only="*o*")
    assert dict(result.groupBy("status").count().collect()) == {
        "dry-run": 4,
        "skipped": 2,
    }
    assert not any_site_failed(result) and not Path(registered.work_dir).exists()


def test_update_installs_pending_versions(spark, registered):
    assert any_site_failed(fleet.fleet_update(spark, registered, json=True))
    updated_df = (
        Fleet(spark, registered)
        .table("installs")
        .filter("extensions[0].version = '2.0'")
    )
    assert as_multiset(updated_df.select("site", "env")) == as_multiset(
        [("shop", "local"), ("blog", "local")]
    )
    assert (
        fleet.fleet_update(spark, registered, dry_run=True)
        .filter("plugin_updates > 0")
        .isEmpty()
    )


def test_report_documents_match_duckdb_reference(spark, odd_workspace):
    entries = connect_duckdb(odd_workspace.data_dir).sql(f"""
        SELECT * FROM ({sql_definition("registry_entries")})
        JOIN ({sql_definition("fleet_update")}) USING (operator_id, scope, name)
        ORDER BY name, transport, path, url, scope
        """)
    sites_by_operator = defaultdict(list)
    for entry in entries.to_arrow_table().to_pylist():
        site = {
            key: entry[key] for key in ("name", "transport", "status", "errors")
        } | {"details": {}}
        if entry["status"] != "skipped":
            details = {
                key: entry[key]
                for key in ("plugin_updates", "theme_updates", "core_update")
            }
            site |= {"status": "dry-run", "details": details, "errors": []}
        sites_by_operator[entry["operator_id"]].append(
            site | {"path": entry["path"] or None, "url": entry["url"] or None}
        )

    rows = fleet.fleet_report_document(spark, odd_workspace).collect()
    assert len(rows) == 15 > len(sites_by_operator) > 1
    for row in rows:
        sites = sites_by_operator[row.operator_id]
        skipped = sum(site["status"] == "skipped" for site in sites)
        summary = {
            "total": len(sites),
            "succeeded": len(sites) - skipped,
            "failed": 0,
            "skipped": skipped,
        }
        assert json.loads(row.report) == {
            "operation": "wp_fleet_update",
            "started_at": "2025-01-15T00:00:00Z",
            "finished_at": "2025-01-15T00:00:00Z",
            "dry_run": True,
            "sites": sites,
            "summary": summary,
        }
        assert row[2:] == ([site["name"] for site in sites], *summary.values())
    expected_lines = (
        f'{{"operator_id":{row.operator_id},"report":{row.report}}}' for row in rows
    )
    assert as_multiset(output(spark, odd_workspace, "reports", "text")) == as_multiset(
        zip(expected_lines)
    )


def test_malformed_reports_fail_validation(spark, registered):
    valid_report = (
        fleet.fleet_update(spark, registered, dry_run=True, json=True)
        .filter("total > 0")
        .first()
        .report
    )
    mutations = {
        '"total":6': '"total":5',
        '"dry-run"': '"ok"',
        '"details":{}': '"details":1',
        '"dry_run"': '"dry"',
    }
    reports = [
        valid_report,
        valid_report[:-1],
        *(valid_report.replace(old, new) for old, new in mutations.items()),
    ]
    valid_df = spark.createDataFrame(zip(reports), "text STRING").filter(
        is_valid_report(F.col("text"))
    )
    assert [row.text for row in valid_df.collect()] == [valid_report]


def test_python_operation_isolates_failures_per_site(spark, registered):
    def inspect(install):
        details = {
            "shop": {"nested": {"plugins": len(install["extensions"])}},
            "blog": {"ratio": float("nan")},
        }
        return details[install["site"]]

    result = fleet.fleet_custom_operation(spark, registered, operation=inspect).filter(
        "scope = 'user'"
    )
    assert as_dict(result.dropna(), "site", "status") == {
        "shop": "success",
        "blog": "failed",
        "down": "failed",
    }
    sites = {site["name"]: site for site in read_reports(spark, registered)[0]["sites"]}
    assert sites["wordpress-shop"]["details"] == {"nested": {"plugins": 1}}
    assert sites["wordpress-down"]["errors"] == ["KeyError: 'down'"]
    assert sites["wordpress-gone"]["errors"] == ["path not found: /srv/sites/gone"]


def test_site_missing_from_dataframe_operation_result_is_marked_failed(
    spark, registered
):
    def count_options(tables, installs):
        counts_df = (
            tables.table("wp_options", "local")
            .join(installs.filter("reachable"), "site")
            .groupBy("site")
            .count()
        )
        return counts_df.select(
            "site",
            F.struct("count").alias("details"),
            string_array_literal().alias("errors"),
        )

    result = fleet.fleet_custom_operation(
        spark, registered, operation=Operation("count", count_options), only="??o?"
    )
    assert as_dict(result.dropDuplicates(["site"]), "site", "details.count") == {
        "shop": 3,
        "blog": 3,
    }
    result = fleet.fleet_custom_operation(
        spark, registered, operation=Operation("count", count_options), only="down"
    )
    assert as_multiset(result.select("status", "errors")) == as_multiset(
        [("failed", ["the operation gave no result"])]
    )


def test_default_operation_returns_details_with_varying_schemas(spark, odd_dir):
    rows = fleet.fleet_custom_operation(
        spark, odd_dir, operation="fleetwright.plans.fleet.custom:describe_install"
    )
    rows = rows.collect()
    assert {row.status for row in rows} == {"success", "failed", "skipped"}
    assert (
        len({tuple(json.loads(row.details)) for row in rows if row.status == "success"})
        > 1
    )


def test_registry_entries_are_sorted_and_exclude_passwords(spark, registered):
    fleet.registry_entries(spark, registered)
    lines = [
        row.value for row in output(spark, registered, "entries", "text").collect()
    ]
    assert lines == sorted(lines) and len(lines) == 6
    assert "1\twordpress-remote\thttp-proxy\t\t\tuser" in lines
    assert output(spark, registered, "quarantine").first().operator_id == 2


def test_register_adds_entries_and_preserves_other_content(spark, registered):
    local_df = fleet.register_local_sites(spark, registered)
    assert as_dict(local_df.filter("site = 'net'"), "subsite_no", "outcome") == {
        0: "added",
        1: "added",
        2: "collision",
    }
    remote_df = fleet.register_remote_sites(spark, registered)
    assert "made-up-password" not in str(remote_df.collect())
    rerun_df = fleet.register_local_sites(
        spark, registered, subsite_url="https://net.localhost/b/", suffix="b"
    )
    assert [row.name for row in rerun_df.filter("outcome = 'added'").collect()] == [
        "wordpress-net-b"
    ]
    assert fleet.register_remote_sites(spark, registered).first().outcome == "exists"

    new_entries_df = fleet.registry_entries(spark, registered).filter(
        ~F.col("name").isin(*REGISTRY_DOCUMENT["mcpServers"])
    )
    added = {row.name: row[3:] for row in new_entries_df.collect()}
    assert added == {
        "wordpress-unlisted": ("stdio-local", "/srv/sites/unlisted", ""),
        "wordpress-net": ("stdio-local", "/srv/sites/net", ""),
        "wordpress-net-net": (
            "stdio-local",
            "/srv/sites/net",
            "https://net.localhost/a/",
        ),
        "wordpress-net-b": (
            "stdio-local",
            "/srv/sites/net",
            "https://net.localhost/b/",
        ),
        "wordpress-shop-live": (
            "http-proxy",
            "",
            "https://shop.example/wp-json/mcp/mcp-adapter-default-server",
        ),
    }
    saved_documents = read_registry_documents(spark, registered)
    document = json.loads(saved_documents[1])
    document["mcpServers"] = {
        name: server
        for name, server in document["mcpServers"].items()
        if name not in added
    }
    assert (
        json.dumps(document) == json.dumps(REGISTRY_DOCUMENT)
        and saved_documents[2] == TRUNCATED_DOCUMENT
    )


def test_register_adds_only_requested_site(spark, registered):
    fleet.register_local_sites(spark, registered, site="unlisted")
    servers = json.loads(read_registry_documents(spark, registered)[1])["mcpServers"]
    assert servers.keys() - REGISTRY_DOCUMENT["mcpServers"].keys() == {
        "wordpress-unlisted"
    }


def test_unregister_removes_entries_and_preserves_other_content(spark, registered):
    assert as_dict(
        fleet.unregister_dead_sites(spark, registered), "operator_id", "removed"
    )[1] == ["wordpress-gone"]
    assert as_multiset(fleet.unregister_dead_sites(spark, registered)) == as_multiset(
        [(1, True, [], 5, 1), (2, False, [], 0, 0)]
    )
    removed = as_dict(
        fleet.unregister_site(spark, registered, site="shop"), "operator_id", "removed"
    )
    assert removed == {1: ["wordpress-shop"] * 2, 2: []}

    servers = {
        name: server
        for name, server in REGISTRY_DOCUMENT["mcpServers"].items()
        if not name.endswith(("gone", "shop"))
    }
    expected = REGISTRY_DOCUMENT | {
        "mcpServers": servers,
        "projects": {"/p": {"trusted": True, "mcpServers": {}}},
    }
    saved_documents = read_registry_documents(spark, registered)
    assert (
        json.loads(saved_documents[1]) == expected
        and saved_documents[2] == TRUNCATED_DOCUMENT
    )


def test_fixing_config_drift_preserves_unmanaged_constants(spark, odd_workspace):
    def read_unmanaged_constants(source):
        constants_df = (
            Fleet(spark, source)
            .table("installs")
            .select("site", "env", F.inline("config"))
        )
        return as_multiset(
            constants_df.filter(
                "env <> 'local' OR name IN ('OTHER', 'wp_debug') OR name IS NULL"
            )
        )

    assert not fleet.config_drift(spark, odd_workspace).filter("changed").isEmpty()
    assert (
        fleet.config_drift(spark, odd_workspace, dry_run=True)
        .filter("changed OR NOT is_set")
        .isEmpty()
    )
    assert read_unmanaged_constants(odd_workspace) == read_unmanaged_constants(
        odd_workspace.data_dir
    )


def test_agent_plugins_are_installed_only_on_ready_sites(spark, workspace):
    remote = {
        "env": "prod",
        "reachable": True,
        "subsite_urls": ["b"],
        "extensions": [make_plugin("mcp-adapter")],
    }
    aliased = {"aliases": '{"@prod": {"ssh": "web1", "path": "www"}}'}
    ws = workspace(
        installs=[aliased, remote, {"site": "no-alias"}, remote | {"site": "no-alias"}]
    )
    steps_df = fleet.install_agent_plugins(spark, ws, alias="prod")
    assert as_dict(steps_df, "plugin", "action") == {
        "wp-system-report": "install",
        "mcp-adapter": "activate",
    }

    plugins_df = (
        Fleet(spark, ws)
        .table("installs", "prod")
        .select("site", F.inline("extensions"))
    )
    assert as_multiset(plugins_df.select("site", "status")) == {
        ("shop", "active-network"): 2,
        ("no-alias", "active"): 1,
    }
    assert (
        as_dict(fleet.remote_plugin_install_plan(spark, ws), "site", "to_install")[
            "shop"
        ]
        == []
    )
    assert as_multiset(
        fleet.install_agent_plugins(spark, ws, alias="@prod").select("action")
    ) == {("none",): 2}
