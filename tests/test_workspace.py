"""Tests for publishing versions, resuming runs, restoring backups and loading settings."""

from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from fleetwright import Fleet, Settings
from fleetwright.operators.skew import build_site_lookup
from fleetwright.plans.databases import run_history
from fleetwright.settings import AS_OF_ENV_VAR
from fleetwright.sources import storage
from fleetwright.sources.runs import VerificationError
from fleetwright.sources.versions import ConcurrentChangeError
from tests.support import (
    as_dict,
    as_multiset,
    interrupted_at,
    output,
    list_output_folders,
    write_rows,
)


@pytest.fixture
def three_installs(workspace):
    return workspace(
        installs=[
            {"env": env, "table_prefix": "old"} for env in ("prod", "stage", "local")
        ]
    )


def get_prefixes_by_env(fleet):
    return as_dict(fleet.table("installs"), "env", "table_prefix")


def set_prefix(fleet, env, prefix, back_up=False):
    with fleet.run("set_prefix", env=env, prefix=prefix) as run:
        if back_up:
            run.back_up(["installs"], env)
        staged_tables = run.stage(
            {
                "installs": fleet.table("installs", env).withColumn(
                    "table_prefix", F.lit(prefix)
                )
            },
            env,
        )
        run.save("report", staged_tables["installs"])


def test_job_changes_accumulate_without_modifying_snapshot(spark, three_installs):
    set_prefix(Fleet(spark, three_installs), "local", "a")
    set_prefix(Fleet(spark, three_installs), "stage", "b")
    assert get_prefixes_by_env(Fleet(spark, three_installs)) == {
        "prod": "old",
        "stage": "b",
        "local": "a",
    }
    set_prefix(Fleet(spark, three_installs), None, "c")
    set_prefix(Fleet(spark, three_installs), "prod", "d")
    assert get_prefixes_by_env(Fleet(spark, three_installs)) == {
        "prod": "d",
        "stage": "c",
        "local": "c",
    }
    assert set(get_prefixes_by_env(Fleet(spark, three_installs.data_dir)).values()) == {
        "old"
    }


INSTALL_KEYS = [(site, env) for site in "abc" for env in ("prod", "local")]


@pytest.fixture
def three_sites(workspace):
    return workspace(
        installs=[
            {"site": site, "env": env, "table_prefix": "old"}
            for site, env in INSTALL_KEYS
        ]
    )


def get_prefixes_by_install(fleet, env=None):
    rows = fleet.table("installs", env).collect()
    assert len(rows) == len({(row.site, row.env) for row in rows})
    return {(row.site, row.env): row.table_prefix for row in rows}


def test_single_site_job_reads_backs_up_and_writes_only_that_site(spark, three_sites):
    set_prefix(Fleet(spark, three_sites, "a"), "local", "new", back_up=True)
    for name, prefix in {"backup-*/installs": "old", "tables/installs": "new"}.items():
        assert as_dict(output(spark, three_sites, name), "site", "table_prefix") == {
            "a": prefix
        }

    set_prefix(Fleet(spark, three_sites, "b"), "local", "later")
    Fleet(spark, three_sites).restore(1)
    assert get_prefixes_by_install(Fleet(spark, three_sites)) == dict.fromkeys(
        INSTALL_KEYS, "old"
    ) | {("b", "local"): "later"}


def test_partial_changes_are_compacted(spark, three_sites, monkeypatch):
    monkeypatch.setattr("fleetwright.sources.runs._MAX_PARTIAL_CHANGES", 2)
    expected = dict.fromkeys(INSTALL_KEYS, "old")
    update_scopes = [
        ("a", "local"),
        ("b", None),
        ("a", "prod"),
        ("c", "local"),
        (None, "prod"),
        ("b", "prod"),
        ("c", None),
    ]
    for index, (site, env) in enumerate(update_scopes):
        set_prefix(Fleet(spark, three_sites, site), env, str(index))
        expected |= {
            key: str(index)
            for key in INSTALL_KEYS
            if site in (None, key[0]) and env in (None, key[1])
        }
        fleet = Fleet(spark, three_sites)
        assert get_prefixes_by_install(fleet) == expected
        assert (
            get_prefixes_by_install(fleet, "local")
            | get_prefixes_by_install(fleet, "prod")
            == expected
        )
        assert (
            sum(
                change.sites is not None
                for change in fleet.version.changes("installs", "local")
            )
            <= 2
        )


def test_change_with_large_site_list_is_compacted_to_avoid_shuffle_on_read(
    spark, three_sites, at_scale
):
    fleet = Fleet(spark, three_sites)
    affected_df = fleet.table("installs", "local").filter("site <> 'c'")
    with fleet.run("lose_one_and_change_one") as run:
        remaining_df = affected_df.filter("site = 'a'").withColumn(
            "table_prefix", F.lit("new")
        )
        run.stage({"installs": remaining_df}, "local", build_site_lookup(affected_df))
    assert get_prefixes_by_install(fleet.reopened(), "local") == {
        ("a", "local"): "new",
        ("c", "local"): "old",
    }
    assert [
        change.sites for change in fleet.reopened().version.changes("installs")
    ] == [None]


def test_interrupted_run_publishes_nothing_and_reuses_completed_outputs_on_resume(
    spark, three_installs
):
    with interrupted_at("report"):
        set_prefix(Fleet(spark, three_installs), "local", "new", back_up=True)
    assert get_prefixes_by_env(Fleet(spark, three_installs))["local"] == "old"
    completed_outputs = list_output_folders(three_installs, "*/installs")

    set_prefix(Fleet(spark, three_installs), "local", "new", back_up=True)
    assert get_prefixes_by_env(Fleet(spark, three_installs))["local"] == "new"
    assert (
        list_output_folders(three_installs, "*/installs") == completed_outputs
        and len(completed_outputs) == 2
    )


def test_failed_run_restores_backup_and_is_not_resumed(spark, three_installs):
    with interrupted_at("report", OSError):
        set_prefix(Fleet(spark, three_installs), "local", "new", back_up=True)
    restored_fleet = Fleet(spark, three_installs)
    assert get_prefixes_by_env(restored_fleet)["local"] == "old"
    assert (
        "/backup-20250115_000000/"
        in restored_fleet.table("installs", "local").inputFiles()[0]
    )

    set_prefix(restored_fleet, "local", "new", back_up=True)
    assert len(list_output_folders(three_installs, "tables/installs")) == 2


def test_run_failing_verification_publishes_nothing_and_is_not_resumed(
    spark, three_installs
):
    with interrupted_at("report", VerificationError):
        set_prefix(Fleet(spark, three_installs), "local", "new")
    assert as_multiset(
        run_history(spark, three_installs).select("outcome", "version")
    ) == as_multiset([("refused", None)])
    set_prefix(Fleet(spark, three_installs), "local", "new")
    assert len(list_output_folders(three_installs, "tables/installs")) == 2


def test_completed_run_is_not_resumed_after_new_rows_arrive(spark, three_installs):
    def count_installs():
        fleet = Fleet(spark, three_installs)
        with fleet.run("count") as run:
            return run.save("report", fleet.table("installs")).count()

    assert count_installs() == 3
    write_rows(
        Path(three_installs.data_dir) / "installs.parquet" / "more.parquet",
        "installs",
        [{"site": "new"}],
    )
    assert count_installs() == 4


def test_run_history_lists_versions_available_for_time_travel(spark, three_installs):
    assert run_history(spark, three_installs).isEmpty()
    set_prefix(Fleet(spark, three_installs, "shop"), "local", "first", back_up=True)
    with interrupted_at("report", OSError):
        set_prefix(Fleet(spark, three_installs), "local", "lost", back_up=True)
    set_prefix(Fleet(spark, three_installs), "local", "last")

    history_rows = (
        run_history(spark, three_installs)
        .select("version", "site", "outcome", "has_backup")
        .collect()
    )
    assert history_rows == [
        (3, None, "finished", False),
        (2, None, "restored", False),
        (1, "shop", "finished", True),
    ]
    prefixes_by_version = [
        get_prefixes_by_env(Fleet(spark, three_installs, version=version))["local"]
        for version in range(4)
    ]
    assert prefixes_by_version == ["old", "first", "first", "last"]
    with pytest.raises(ValueError, match="no version 4"):
        Fleet(spark, three_installs, version=4)


def test_second_concurrent_commit_is_rejected(spark, three_installs):
    first_writer = Fleet(spark, three_installs)
    second_writer = Fleet(spark, three_installs)
    set_prefix(first_writer, "local", "first")
    with pytest.raises(ConcurrentChangeError):
        set_prefix(second_writer, "local", "second")
    assert get_prefixes_by_env(Fleet(spark, three_installs))["local"] == "first"


def test_restore_requires_version_with_backup(spark, three_installs):
    set_prefix(Fleet(spark, three_installs), "local", "new")
    for version in 0, 1, 2:
        with pytest.raises(ValueError):
            Fleet(spark, three_installs).restore(version)


def test_partial_output_is_ignored_but_not_deleted(spark, tmp_path):
    partial_file = tmp_path / "attempt-stopped" / "part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_text("cut off")
    output_path = storage.write_once(spark.range(3), str(tmp_path))
    assert storage.write_once(spark.range(9), str(tmp_path)) == output_path
    assert spark.read.parquet(output_path).count() == 3 and partial_file.exists()


def make_session(master, checkpoint_dir):
    session = MagicMock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        storage.get_shared_folder(make_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_session("yarn", None))


def test_local_mode_creates_checkpoint_dir_when_unset():
    session = make_session("local[2]", None)
    storage.get_shared_folder(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_loads_settings_from_file(tmp_path):
    config_path = tmp_path / "fleet.toml"
    config_path.write_text(
        'as_of = 2025-03-01T02:00:00+02:00\nupload_excludes = ["*.mp4"]\n'
    )
    assert Settings.from_file(config_path) == Settings(
        as_of=datetime(2025, 3, 1), upload_excludes=("*.mp4",)
    )
    config_path.write_text("stale_dais = 3\n")
    with pytest.raises(ValueError, match="stale_dais"):
        Settings.from_file(config_path)


def test_as_of_defaults_to_now_unless_env_var_is_set(monkeypatch):
    monkeypatch.setenv(AS_OF_ENV_VAR, "2030-05-01T02:00:00+02:00")
    assert Settings().as_of == datetime(2030, 5, 1)
    monkeypatch.delenv(AS_OF_ENV_VAR)
    assert (
        abs((datetime.now(UTC) - Settings().as_of.replace(tzinfo=UTC)).total_seconds())
        < 60
    )
