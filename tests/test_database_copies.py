"""Tests for table contents after pulls, pushes, first deployments and search-and-replace."""

import re
from pathlib import Path
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from fleetwright import Fleet
from fleetwright.operators.rewrite import Replacements
from fleetwright.operators.skew import BROADCAST_BYTES
from fleetwright.plans import databases, files
from tests.support import (
    as_dict,
    as_multiset,
    interrupted_at,
    is_read_from,
    output,
    list_output_folders,
    make_plugin,
    replace_serialized,
    php_serialize,
    session_settings,
    read_snapshot_rows,
)

LIVE = "https://shop.example"
LOCAL = "https://shop.localhost"
STAGING = "https://shop.staging.example"


def make_database(env, url, site="shop"):
    tables = {
        "wp_posts": [{"id": 1, "post_content": f"<a href='{url}/é'>{env}</a>"}],
        "wp_postmeta": [
            {"post_id": 1, "meta_value": php_serialize({"link": f"{url}/é"})}
        ],
        "wp_options": [{"option_name": "siteurl", "option_value": url}],
        "wp_users": [
            {"id": 2, "user_login": "admin"},
            *({"id": n, "user_role": "administrator"} for n in (5, 7)),
        ],
        "wp_actions": [{"args": f'["{url}"]'}],
    }
    return {
        name: [row | {"site": site, "env": env} for row in rows]
        for name, rows in tables.items()
    }


def union_tables(*datasets):
    return {
        name: [row for dataset in datasets for row in dataset[name]]
        for name in datasets[0]
    }


def read_database_contents(spark, source, env, site=None):
    tables = Fleet(spark, source).databases(env)
    return {
        name: as_multiset(df.filter(F.col("site") == site) if site else df)
        for name, df in tables.items()
    }


def get_single_row(spark, workspace, table, env):
    (row,) = Fleet(spark, workspace).table(table, env).filter("site = 'shop'").collect()
    return row


def get_plugin_statuses(spark, workspace, env):
    return {
        item.name: item.status
        for item in get_single_row(spark, workspace, "installs", env).extensions
    }


@pytest.fixture
def two_sites(workspace):
    """Create a workspace where ``shop`` is reachable in every environment and ``down`` in none."""
    plugins = [
        make_plugin("worker"),
        make_plugin("query-monitor", "inactive"),
        make_plugin("wp-seopress"),
    ]
    urls = {"prod": LIVE, "stage": STAGING, "local": LOCAL}
    install_keys = [(site, env) for site in ("shop", "down") for env in urls]
    installs = [
        {"site": site, "env": env, "reachable": site == "shop", "extensions": plugins}
        for site, env in install_keys
    ]
    return workspace(
        installs=installs,
        **union_tables(
            *(make_database(env, urls[env], site) for site, env in install_keys)
        ),
    )


def test_pull_rewrites_urls_masks_password_toggles_plugins_and_is_reversible(
    spark, two_sites
):
    report_df = databases.pull_database(spark, two_sites, remote="production")

    assert as_multiset(report_df) == as_multiset(
        [
            ("shop", "pulled", LIVE, 7, 4, 5),
            ("down", "unreachable", None, None, None, None),
        ]
    )
    assert (
        get_single_row(spark, two_sites, "wp_posts", "local").post_content
        == f"<a href='{LOCAL}/é'>prod</a>"
    )
    assert get_single_row(
        spark, two_sites, "wp_postmeta", "local"
    ).meta_value == php_serialize({"link": f"{LOCAL}/é"})
    assert (
        get_single_row(spark, two_sites, "wp_actions", "local").args == f'["{LOCAL}"]'
    )
    masked_df = Fleet(spark, two_sites).table("wp_users").filter("user_pass = 'masked'")
    assert as_multiset(masked_df.select("site", "env", "id")) == as_multiset(
        [("shop", "local", 5)]
    )
    expected_statuses = {
        "worker": "inactive",
        "query-monitor": "active",
        "wp-seopress": "active",
    }
    assert get_plugin_statuses(spark, two_sites, "local") == expected_statuses
    assert read_database_contents(
        spark, two_sites, None, "down"
    ) == read_database_contents(spark, two_sites.data_dir, None, "down")

    restored_df = databases.restore_backup(spark, two_sites, version=1).filter(
        "origin = 'restored'"
    )
    assert as_multiset(restored_df.select("site", "env")) == {("shop", "local"): 7}
    assert read_database_contents(spark, two_sites, None) == read_database_contents(
        spark, two_sites.data_dir, None
    )
    assert get_plugin_statuses(spark, two_sites, "local")["worker"] == "active"


def test_restore_preserves_other_sites_without_broadcast_joins(spark, two_sites):
    with session_settings(spark, {BROADCAST_BYTES: "1"}):
        databases.pull_production_db(spark, two_sites)
    databases.reset_admin_password(spark, two_sites, site="down")
    databases.restore_backup(spark, two_sites, version=1)
    masked_df = Fleet(spark, two_sites).table("wp_users").filter("user_pass = 'masked'")
    assert as_multiset(masked_df.select("site", "env")) == as_multiset(
        [("down", "local")]
    )


def test_failed_pull_restores_backup(spark, two_sites):
    with interrupted_at("report", OSError):
        databases.pull_staging_db(spark, two_sites)
    assert read_database_contents(spark, two_sites, "local") == read_database_contents(
        spark, two_sites.data_dir, "local"
    )
    assert is_read_from(Fleet(spark, two_sites).table("wp_posts", "local"), "backup-")


def test_pull_skips_only_sites_that_fail_row_count_verification(
    spark, workspace, monkeypatch
):
    install_keys = [
        (site, env) for site in ("shop", "lossy") for env in ("prod", "local")
    ]
    installs = [
        {
            "site": site,
            "env": env,
            "reachable": True,
            "extensions": [make_plugin("worker")],
        }
        for site, env in install_keys
    ]
    ws = workspace(
        installs=installs,
        **union_tables(
            *(make_database(env, f"//{env}", site) for site, env in install_keys)
        ),
    )
    original_apply = Replacements.apply

    def apply_and_drop_posts(*args, **kwargs):
        tables = original_apply(*args, **kwargs)
        return tables | {"wp_posts": tables["wp_posts"].filter("site != 'lossy'")}

    monkeypatch.setattr(Replacements, "apply", apply_and_drop_posts)
    report_df = databases.pull_production_db(spark, ws).select(
        "site", "status", "rows_copied"
    )
    assert as_multiset(report_df) == as_multiset(
        [("shop", "pulled", 7), ("lossy", "verification_failed", None)]
    )
    assert (
        get_single_row(spark, ws, "wp_posts", "local").post_content
        == f"<a href='{LOCAL}/é'>prod</a>"
    )
    assert read_database_contents(
        spark, ws, "local", "lossy"
    ) == read_database_contents(spark, ws.data_dir, "local", "lossy")
    statuses_df = (
        Fleet(spark, ws).table("installs", "local").select("site", "extensions.status")
    )
    assert as_multiset(statuses_df) == as_multiset(
        [("shop", ["inactive"]), ("lossy", ["active"])]
    )


def make_serialized_object(text):
    return 'O:1:"C":1:{%s%s}' % (php_serialize("old-key"), php_serialize(text))


@pytest.mark.parametrize(
    ("job", "source", "target", "old", "new"),
    [
        (databases.pull_production_db, "prod", "local", LIVE, LOCAL),
        (databases.first_deploy_production, "local", "prod", LOCAL, LIVE),
    ],
    ids=["pull", "deployment"],
)
def test_copy_rewrites_option_names_and_serialized_objects(
    spark, workspace, job, source, target, old, new
):
    options = {
        "siteurl": old,
        f"a {old}": make_serialized_object(old),
        f"b {old}": "renamed",
        f"b {new}": "had the name",
    }
    ws = workspace(
        installs=[
            {"env": env, "reachable": True, "live_domain": "shop.example"}
            for env in {source, "local"}
        ],
        wp_options=[
            {"env": source, "option_name": name, "option_value": value}
            for name, value in options.items()
        ],
    )
    assert as_multiset(
        job(spark, ws).select("rows_copied", "url_cells")
    ) == as_multiset([(4, 4)])
    target_options = as_dict(
        Fleet(spark, ws).table("wp_options", target), "option_name", "option_value"
    )
    assert target_options == {
        "siteurl": new,
        f"a {new}": make_serialized_object(new),
        f"b {new}": "had the name",
    }


def test_push_preserves_option_names_and_warns_about_objects_treated_as_text(
    spark, workspace, caplog
):
    options = [{"option_name": LOCAL, "option_value": make_serialized_object(LOCAL)}]
    ws = workspace(installs=[{"env": "stage", "reachable": True}], wp_options=options)
    pushed_options = as_dict(
        databases.push_staging_db(spark, ws), "option_name", "option_value"
    )
    assert pushed_options == {
        LOCAL: make_serialized_object(LOCAL).replace(LOCAL, STAGING),
        "blog_public": "0",
    }
    assert "1 cells with serialized objects" in caplog.text


def test_pull_is_idempotent(spark, two_sites):
    assert as_multiset(databases.pull_staging_db(spark, two_sites)) == as_multiset(
        databases.pull_staging_db(spark, two_sites)
    )


def test_pull_keeps_serialized_post_well_formed(spark, workspace):
    post = {
        "env": "stage",
        "post_title": make_serialized_object(STAGING),
        "post_content": php_serialize({"link": STAGING}),
    }
    installs = [{"env": env, "reachable": True} for env in ("stage", "local")]
    ws = workspace(
        installs=installs, **make_database("stage", STAGING) | {"wp_posts": [post]}
    )
    pulled_df = databases.pull_staging_db(spark, ws).select(
        "post_title", "post_content"
    )
    assert as_multiset(pulled_df) == as_multiset(
        [(make_serialized_object(LOCAL), php_serialize({"link": LOCAL}))]
    )


def test_pulled_posts_match_python_reference_with_skew_and_no_broadcast(
    spark, odd_dir, at_scale
):
    installs, options = (
        read_snapshot_rows(odd_dir, name) for name in ("installs", "wp_options")
    )
    local_sites = {
        row["site"]
        for row in installs
        if row["env"] == "local" and re.fullmatch("[A-Za-z0-9-]+", row["site"])
    }
    eligible_sites = local_sites & {
        row["site"] for row in installs if row["env"] == "stage" and row["reachable"]
    }
    siteurl_rows = [
        row
        for row in options
        if (row["env"], row["option_name"]) == ("stage", "siteurl")
        and row["option_value"]
    ]
    urls = {
        row["site"]: row["option_value"]
        for row in siteurl_rows
        if row["site"] in eligible_sites
    }
    expected = []
    for row in read_snapshot_rows(odd_dir, "wp_posts"):
        site, texts = row["site"], [
            row[name] for name in ("post_title", "post_content", "guid")
        ]
        if site in urls and row["env"] == "stage":
            texts = [
                replace_serialized(text, urls[site], f"https://{site}.localhost")
                for text in texts
            ]
            expected.append((site, row["id"], "staging", row["post_date"], *texts))
        elif site not in urls and row["env"] == "local":
            expected.append((site, row["id"], "kept", row["post_date"], *texts))
    assert urls and as_multiset(
        databases.pull_staging_db(spark, odd_dir)
    ) == as_multiset(expected)


def test_pull_can_apply_pending_updates(spark, workspace):
    outdated_plugins = [
        make_plugin("forms", update_state="available", update_version="2.0")
    ]
    installs = [
        {"env": env, "reachable": True, "extensions": outdated_plugins}
        for env in ("prod", "local")
    ]
    ws = workspace(installs=installs, **make_database("prod", LIVE))
    databases.pull_database(spark, ws, update=True)
    versions = {
        env: get_single_row(spark, ws, "installs", env).extensions[0].version
        for env in ("prod", "local")
    }
    assert versions == {"prod": "1.0", "local": "2.0"}


def test_pull_rejects_non_remote_environment(spark, two_sites):
    with pytest.raises(ValueError):
        databases.pull_database(spark, two_sites, remote="local")


def test_restarted_push_keeps_original_backup(spark, two_sites):
    assert (
        "transfer_seconds"
        in databases.push_staging_db(spark, two_sites, dry_run=True).columns
    )
    assert not Path(two_sites.work_dir).exists()
    with interrupted_at("tables/wp_users"):
        databases.push_staging_db(spark, two_sites)
    before = read_database_contents(spark, two_sites.data_dir, "stage")
    assert read_database_contents(spark, two_sites, "stage") == before
    backups = list_output_folders(two_sites, "backup-*/*")
    original_posts = read_database_contents(spark, two_sites, "stage", "shop")[
        "wp_posts"
    ]

    options_df = databases.push_staging_db(spark, two_sites)
    assert as_dict(options_df, "option_name", "option_value") == {
        "siteurl": STAGING,
        "blog_public": "0",
    }
    assert (
        get_single_row(spark, two_sites, "wp_posts", "stage").post_content
        == f"<a href='{STAGING}/é'>local</a>"
    )
    assert get_plugin_statuses(spark, two_sites, "stage")["wp-seopress"] == "inactive"
    assert read_database_contents(
        spark, two_sites, "stage", "down"
    ) == read_database_contents(spark, two_sites.data_dir, "stage", "down")
    assert list_output_folders(two_sites, "backup-*/*") == backups
    assert as_multiset(output(spark, two_sites, "backup-*/wp_posts")) == original_posts


def test_pushed_options_match_python_reference(spark, odd_workspace):
    installs = read_snapshot_rows(odd_workspace.data_dir, "installs")
    reachable_sites = {
        row["site"] for row in installs if row["env"] == "stage" and row["reachable"]
    }
    expected = {}
    for row in read_snapshot_rows(odd_workspace.data_dir, "wp_options"):
        if row["env"] == "local" and (site := row["site"]) in reachable_sites:
            urls = f"https://{site}.localhost", f"https://{site}.staging.example"
            expected[site, row["option_name"]] = replace_serialized(
                row["option_value"], *urls
            )
            expected[site, "blog_public"] = "0"
    assert as_multiset(databases.push_staging_db(spark, odd_workspace)) == as_multiset(
        (*key, value) for key, value in expected.items()
    )


@pytest.mark.parametrize(
    ("deploy", "env", "url", "own_options", "own_constants"),
    [
        (
            databases.first_deploy_staging,
            "stage",
            STAGING,
            {"blog_public": "0"},
            {"WP_ENVIRONMENT_TYPE": "staging"},
        ),
        (databases.first_deploy_production, "prod", LIVE, {}, {}),
    ],
    ids=["staging", "production"],
)
def test_first_deploy_resumes_after_interruption_and_is_idempotent(
    spark, workspace, deploy, env, url, own_options, own_constants
):
    paths = [
        "uploads/a.jpg",
        "plugins/query-monitor/a.php",
        "plugins/forms/a.php",
        "themes/shop/node_modules/a.js",
    ]
    ws = workspace(
        installs=[
            {
                "live_domain": "shop.example",
                "extensions": [make_plugin("query-monitor"), make_plugin("forms")],
            }
        ],
        file_listings=[{"path": f"wp-content/{path}", "size": 10} for path in paths],
        **union_tables(
            make_database("local", LOCAL),
            make_database(env, "https://left-from-an-earlier-try"),
        ),
    )
    with interrupted_at("tables/installs"):
        deploy(spark, ws)
    assert deploy(spark, ws).first()[-5:] == (7, 4, 3, 30, ["query-monitor"])

    deployed_fleet = Fleet(spark, ws)
    assert get_single_row(spark, ws, "wp_postmeta", env).meta_value == php_serialize(
        {"link": f"{url}/é"}
    )
    assert (
        as_dict(deployed_fleet.table("wp_options", env), "option_name", "option_value")
        == {"siteurl": url} | own_options
    )
    file_sizes = as_dict(deployed_fleet.table("file_listings", env), "path", "size")
    assert file_sizes == {
        "wp-content/uploads/a.jpg": 10,
        "wp-content/plugins/forms/a.php": 10,
    }
    assert get_plugin_statuses(spark, ws, env) == {"forms": "active"}
    assert dict(get_single_row(spark, ws, "installs", env).config) == own_constants | {
        "WP_DEBUG": "false",
        "SAVEQUERIES": "false",
        "DISALLOW_FILE_EDIT": "true",
        "WP_POST_REVISIONS": "5",
        "JETPACK_STAGING_MODE": "true",
    }
    before = read_database_contents(spark, ws, env)
    assert deploy(spark, ws).isEmpty()
    assert read_database_contents(spark, ws, env) == before


@pytest.mark.parametrize(
    ("deploy", "option", "env", "url"),
    [
        (
            databases.first_deploy_staging,
            {"subdomain": "preview"},
            "stage",
            "https://preview.staging.example",
        ),
        (
            databases.first_deploy_production,
            {"domain": "www.shop.test"},
            "prod",
            "https://www.shop.test",
        ),
    ],
    ids=["staging", "production"],
)
def test_single_site_can_be_deployed_to_custom_host(
    spark, workspace, deploy, option, env, url
):
    ws = workspace(
        installs=[{"site": "shop"}, {"site": "other"}], **make_database("local", LOCAL)
    )
    with pytest.raises(ValueError, match="single site"):
        deploy(spark, ws, **option)
    deploy(spark, ws, site="shop", **option)
    options_df = Fleet(spark, ws).table("wp_options", env)
    assert as_dict(options_df, "option_name", "option_value")["siteurl"] == url
    assert as_dict(Fleet(spark, ws).table("installs", env), "site", "remote_url") == {
        "shop": url
    }


def test_password_can_be_reset_by_user_id(spark, two_sites):
    report_df = databases.reset_admin_password(spark, two_sites, site="down", user_id=7)
    assert as_multiset(report_df) == as_multiset([("down", 7, "id", "someone", True)])


def test_admin_reset_changes_one_password_without_exposing_it(spark, two_sites):
    report_df = databases.reset_admin_password(spark, two_sites, site="shop")
    assert as_multiset(report_df) == as_multiset([("shop", 2, "login", "admin", True)])
    before_df, after_df = (
        Fleet(spark, source).table("wp_users")
        for source in (two_sites.data_dir, two_sites)
    )
    assert as_multiset(after_df.drop("user_pass")) == as_multiset(
        before_df.drop("user_pass")
    )
    changed_df = after_df.exceptAll(before_df).select("site", "env", "id", "user_pass")
    assert as_multiset(changed_df) == as_multiset([("shop", "local", 2, "masked")])


def test_search_replace_rewrites_arbitrary_text_in_single_site(spark, two_sites):
    options = {"old": "/é", "new": "/longer", "env": "stage", "site": "shop"}
    expected = as_multiset(
        [
            ("shop", "wp_posts", "post_content", 1, 1),
            ("shop", "wp_postmeta", "meta_value", 1, 1),
        ]
    )
    assert (
        as_multiset(
            databases.search_replace(spark, two_sites, dry_run=True, **options).drop(
                "checksum"
            )
        )
        == expected
    )
    assert (
        as_multiset(
            databases.search_replace(spark, two_sites, **options).drop("checksum")
        )
        == expected
    )
    assert get_single_row(
        spark, two_sites, "wp_postmeta", "stage"
    ).meta_value == php_serialize({"link": f"{STAGING}/longer"})
    assert read_database_contents(
        spark, two_sites, "stage", "down"
    ) == read_database_contents(spark, two_sites.data_dir, "stage", "down")


def test_search_replace_counts_changes_and_preserves_serialized_keys(spark, workspace):
    # The third value is intentionally malformed.
    before = [
        *2 * [make_serialized_object(php_serialize("old old"))],
        's:9:"old";',
        make_serialized_object("Old"),
        None,
    ]
    after = [
        *2 * [make_serialized_object(php_serialize("oldé oldé"))],
        's:9:"oldé";',
        *before[3:],
    ]
    ws = workspace(
        plugin_records=[
            {"record_id": n, "record_value": value} for n, value in enumerate(before)
        ]
        + [{"env": "prod", "record_id": 9, "record_value": "old"}],
        wp_options=[{"option_name": name} for name in ("old", "oldé")],
    )
    report_df = databases.search_replace(spark, ws, old="old", new="oldé")

    def compute_checksum(texts):
        return sum(crc32(text.encode()) for text in texts)

    assert as_multiset(report_df) == as_multiset(
        [
            (
                "shop",
                "plugin_records",
                "record_value",
                3,
                5,
                compute_checksum(after[:3]),
            ),
            (
                "shop",
                "wp_options",
                "option_name",
                2,
                2,
                compute_checksum(["oldé", "oldéé"]),
            ),
        ]
    )
    written_values = as_dict(
        Fleet(spark, ws).table("plugin_records"), "record_id", "record_value"
    )
    assert written_values == dict(enumerate(after)) | {9: "old"}
    assert as_multiset(
        output(spark, ws, "backup-*/plugin_records").select("record_value")
    ) == as_multiset(zip(before))


def test_deploy_applies_per_site_exclude_lists(spark, workspace, tmp_path):
    patterns = [
        None,
        "/cache/",
        "/wp-content/cache/",
        "*.l?g",
        "build/",
        "themes/a+(b)/src",
        ".*",
    ]
    expected_matches = {
        "cache/.a.log": "/wp-content/cache/",
        "themes/cache/a": None,
        "themes/a.l🙂g/b": "*.l?g",
        "themes/a.l/g": None,
        "themes/build/a": "build/",
        "themes/rebuild/build": None,
        "themes/a+(b)/src": "themes/a+(b)/src",
        "themes/aab/src": None,
        "themes/.git/a": ".*",
        "themes/node_modules/a.LOG": None,
    }
    listings = [
        {"site": site, "path": f"wp-content/{path}"}
        for site in ("shop", "shop", "usual")
        for path in expected_matches
    ]
    ws = workspace(
        installs=[{"site": site} for site in ("shop", "usual")], file_listings=listings
    )
    exclude_lists_path = str(tmp_path / "lists")
    spark.createDataFrame(
        [("shop", patterns)], "site string, patterns array<string>"
    ).write.parquet(exclude_lists_path)

    exclusions_df = files.deploy_exclusions(spark, ws, exclude_lists=exclude_lists_path)
    assert as_multiset(exclusions_df) == as_multiset(
        ("shop", f"wp-content/{path}", None, pattern)
        for path, pattern in expected_matches.items()
    )
    report_df = databases.first_deploy_staging(
        spark, ws, exclude_lists=exclude_lists_path
    )
    assert as_dict(report_df, "site", "files_copied") == {"shop": 5, "usual": 7}
    deployed_files_df = Fleet(spark, ws, "shop").table("file_listings", "stage")
    assert as_multiset(deployed_files_df.select("path")) == as_multiset(
        exclusions_df.filter("excluded_by IS NULL").select("path")
    )
