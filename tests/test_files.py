"""Tests for file transfers, junk file cleanup, size statistics and filesystem listings."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetwright import Fleet
from fleetwright.operators.skew import HOT_KEY_ROWS
from fleetwright.plans import files
from fleetwright.sources.file_trees import list_files, write_files
from tests.support import (
    NOW,
    as_dict,
    as_multiset,
    interrupted_at,
    output,
    list_output_folders,
    session_settings,
    read_snapshot_rows,
)

UPLOADS_PREFIX = "wp-content/uploads/"


@pytest.fixture
def listed(workspace):
    uploads = {
        "prod": {
            "2025/01/new.jpg": 1,
            "2020/01/changed.jpg": 2,
            "same.jpg": 3,
            "2025/01/skipped.pdf": 4,
        },
        "local": {"2020/01/changed.jpg": 20, "same.jpg": 3, "only-local.pdf": 5},
    }
    upload_rows = [
        {
            "env": env,
            "path": UPLOADS_PREFIX + name,
            "size": size,
            "mtime": NOW - timedelta(days=size * 2),
        }
        for env, file_sizes in uploads.items()
        for name, size in file_sizes.items()
    ]
    theme_rows = [
        {"path": f"wp-content/themes/shop/{name}", "size": 6, "mtime": NOW}
        for name in ("a.php", "src/a.js")
    ]
    installs = [{"env": env, "reachable": True} for env in ("prod", "stage", "local")]
    return workspace(installs=installs, file_listings=2 * (upload_rows + theme_rows))


def sizes(spark, workspace, env):
    size_by_path = as_dict(
        Fleet(spark, workspace).table("file_listings", env), "path", "size"
    )
    return {path.rpartition("/")[2]: size for path, size in size_by_path.items()}


def test_interrupted_pull_resumes_without_deleting_files(spark, listed):
    with interrupted_at("tables/file_listings"):
        files.pull_uploads(spark, listed)
    transfer_folders = list_output_folders(listed, "transfers")
    merged_df = files.pull_uploads(spark, listed)

    assert list_output_folders(listed, "transfers") == transfer_folders
    assert as_dict(output(spark, listed, "transfers"), "size", "action") == {
        1: "new",
        2: "changed",
    }
    expected = {
        "new.jpg": 1,
        "changed.jpg": 2,
        "same.jpg": 3,
        "only-local.pdf": 5,
        "a.php": 6,
        "a.js": 6,
    }
    assert sizes(spark, listed, "local") == expected
    rerun_df = files.pull_uploads(spark, listed)
    assert as_multiset(rerun_df.drop("action")) == as_multiset(merged_df.drop("action"))
    assert {row.action for row in rerun_df.collect()} == {"same", "kept"}


@pytest.mark.parametrize(
    ("options", "sent"),
    [
        ({"period": "week", "excludes": ()}, {1, 2}),
        ({"period": "latest", "excludes": ()}, {1, 4}),
        ({"excludes": ("n?w.*",)}, {2, 4}),
        ({"remote": "staging"}, set()),
    ],
)
def test_pull_filters_by_remote_period_and_exclude_patterns(
    spark, listed, options, sent
):
    files.pull_uploads(spark, listed, **options)
    assert {row.size for row in output(spark, listed, "transfers").collect()} == sent


def test_dry_run_lists_transfers_without_writing(spark, listed):
    assert as_dict(
        files.pull_uploads_week(spark, listed, dry_run=True), "size", "action"
    ) == {1: "new", 2: "changed"}
    assert (
        files.push_uploads(spark, listed, target="production", dry_run=True)
        .first()
        .bytes_sent
        == 25
    )
    assert files.deploy_theme(spark, listed, theme="other", dry_run=True).isEmpty()
    assert not os.path.exists(listed.work_dir)


def test_pull_outputs_host_and_reachability_per_site(spark, workspace):
    aliases = '{"@prod": {"ssh": "kim@web1:22"}}'
    installs = [
        {"aliases": aliases},
        {"env": "prod", "reachable": True},
        {"site": "down"},
    ]
    ws = workspace(
        installs=installs,
        file_listings=[
            {"site": "down", "env": "prod", "path": UPLOADS_PREFIX + "a.jpg"}
        ],
    )
    assert files.pull_uploads(spark, ws).isEmpty()
    assert as_multiset(output(spark, ws, "connections")) == as_multiset(
        [("shop", "kim@web1", True), ("down", "down-l", False)]
    )


def test_push_to_production_requires_confirmation(spark, listed):
    with pytest.raises(ValueError, match="confirm_production"):
        files.push_uploads(spark, listed, target="production")
    report = files.push_uploads(
        spark, listed, target="production", confirm_production=True
    )
    assert as_multiset(report) == as_multiset([("shop", "pushed", 1, 1, 1, 2, 25)])
    expected = {
        "new.jpg": 1,
        "changed.jpg": 20,
        "same.jpg": 3,
        "skipped.pdf": 4,
        "only-local.pdf": 5,
    }
    assert sizes(spark, listed, "prod") == expected


def test_theme_deploys_only_to_staging_or_production(spark, listed):
    with pytest.raises(ValueError):
        files.deploy_theme(spark, listed, target="local")
    files.deploy_theme(spark, listed, target="staging")
    assert sizes(spark, listed, "stage") == {"a.php": 6}
    assert files.deploy_theme(spark, listed).isEmpty()


def test_junk_file_cleanup_accounts_for_all_files_and_is_idempotent(
    spark, odd_workspace
):
    original_df = Fleet(spark, odd_workspace).table("file_listings").distinct()
    files.junk_file_sweep(spark, odd_workspace)
    deleted = as_multiset(output(spark, odd_workspace, "deletions"))
    assert deleted and deleted + as_multiset(
        Fleet(spark, odd_workspace).table("file_listings")
    ) == as_multiset(original_df)
    assert (
        files.junk_file_sweep(spark, odd_workspace)
        .filter("files_removed > 0")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "hot_key_rows", ["1", "6", "100"], ids=["all hot", "one hot", "none hot"]
)
def test_folder_sizes_handles_malformed_rows(spark, workspace, hot_key_rows):
    # Intentionally malformed synthetic rows: conflicting sizes and mtimes for one path, and null keys.
    rows = [
        {"path": "a/b", "size": 1},
        {"path": "a/b", "size": 1, "mtime": NOW},
        {"path": "a/b", "size": 2},
        {"path": "a//", "size": None},
        {"path": "/É", "size": 8},
        {"path": "", "size": 16},
        {"path": None, "size": 32},
        {"site": None, "path": "a/b", "size": 64},
        {"env": None, "path": "c", "size": None},
        {"site": "no-paths", "path": None, "size": 128},
    ]
    with session_settings(spark, {HOT_KEY_ROWS: hot_key_rows}):
        totals_df = files.folder_sizes(spark, workspace(file_listings=2 * rows))
    expected = [
        ("shop", "local", "", 0, 6, 28, 1),
        ("shop", "local", "/", 1, 1, 8, 0),
        ("shop", "local", "a/", 1, 4, 4, 1),
        ("shop", "local", "a//", 2, 1, 0, 1),
        (None, "local", "", 0, 1, 64, 0),
        (None, "local", "a/", 1, 1, 64, 0),
        ("shop", None, "", 0, 1, 0, 1),
    ]
    assert as_multiset(totals_df) == as_multiset(expected)


def test_folder_sizes_returns_no_rows_for_empty_listing(spark, workspace):
    assert files.folder_sizes(spark, workspace()).isEmpty()


def test_folder_sizes_splits_only_hot_keys_across_partitions(spark, workspace):
    file_counts = {"big": 150, "small": 20}
    rows = [
        {"site": site, "path": f"{n}/a", "size": 1}
        for site, count in file_counts.items()
        for n in range(count)
    ]
    with session_settings(
        spark,
        {HOT_KEY_ROWS: "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        totals_df = files.folder_sizes(spark, workspace(file_listings=rows))
        site_partitions = as_multiset(totals_df.select("site", F.spark_partition_id()))
    partition_counts = Counter(site for site, _ in site_partitions)
    assert partition_counts["small"] == 1 and partition_counts["big"] > 1


def assert_close_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for _, env, path, size, _ in as_multiset(
        read_snapshot_rows(data_dir, "file_listings")
    ):
        if path.startswith(UPLOADS_PREFIX) and size is not None:
            name = path.rpartition("/")[2]
            groups[env, name.rpartition(".")[2] if "." in name else ""].append(size)
    rows = files.upload_size_percentiles(spark, data_dir).collect()
    assert as_multiset(row[:4] for row in rows) == as_multiset(
        (*key, len(group), sum(group)) for key, group in groups.items()
    )
    for row in rows:
        group = groups[row.env, row.extension]
        assert row.p50 <= row.p90 <= row.p99
        for estimate, quantile in (row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99):
            assert estimate in group
            assert (
                sum(size < estimate for size in group) / len(group) <= quantile + 0.01
            )
            assert (
                sum(size <= estimate for size in group) / len(group) >= quantile - 0.01
            )


def test_approximate_percentiles_are_within_tolerance(spark, workspace, odd_dir):
    assert_close_percentiles(spark, odd_dir)
    large_ws = workspace(
        file_listings=[
            {"path": f"{UPLOADS_PREFIX}{n}.jpg", "size": n * n % 99991}
            for n in range(30_000)
        ]
    )
    assert_close_percentiles(spark, large_ws.data_dir)


def test_list_files_returns_every_written_file(spark, tmp_path):
    root = tmp_path / "a tree%20é"
    contents = {
        ".DS_Store": "x",
        "_private/empty": "",
        "a b/é:1%20.txt": "é",
        "gz/not.gz": "plain",
    }
    contents |= {f"wide/{n}/deep/er/file": "x" * n for n in range(6)}
    chunks = [
        (path, pos, text[pos : pos + 1])
        for path, text in contents.items()
        for pos in range(len(text), -1, -1)
    ]
    write_files(
        spark.createDataFrame(chunks, "path STRING, position INT, text STRING"),
        str(root),
    )
    assert {path: (root / path).read_text() for path in contents} == contents

    (root / "no files").mkdir()
    (root / "circle").symlink_to(root)
    os.utime(root / ".DS_Store", (0, 1710037800.25))
    listing_df = list_files(spark, str(root), folders_per_visit=2)
    assert as_dict(listing_df, "path", "size") == {
        path: len(text.encode()) for path, text in contents.items()
    }
    assert as_dict(listing_df, "path", "mtime")[".DS_Store"] == datetime(
        2024, 3, 10, 2, 30, 0, 250000
    )


def test_folder_listing_overwrites_install_listing(spark, listed, tmp_path):
    (tmp_path / "site").mkdir()
    (tmp_path / "site" / "index.php").write_text("<?php")
    files.folder_listing(
        spark, listed, folder=str(tmp_path / "site"), site="shop", env="local"
    )
    assert sizes(spark, listed, "local") == {"index.php": 5}
