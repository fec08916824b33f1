"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from fleetwright import cli
from tests.support import as_dict, make_local_server


@pytest.fixture
def run(spark, workspace, monkeypatch):
    servers = {
        f"wordpress-{site}": make_local_server(site) for site in ("shop", "down")
    }
    ws = workspace(
        registries=[{"document": json.dumps({"mcpServers": servers})}],
        installs=[
            {"reachable": True},
            {"env": "prod", "reachable": True},
            {"site": "down"},
        ],
        file_listings=[
            {"env": "prod", "path": f"wp-content/uploads/a.{ext}"}
            for ext in ("jpg", "pdf", "png")
        ],
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(
        [*args, "--data-dir", ws.data_dir, "--work-dir", ws.work_dir]
    )


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name.replace("_", "-"), "--help"])
        assert "--data-dir" in capsys.readouterr().out
    assert "fleet-update" in parser.format_help()


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in cli.COMMANDS if f"| `{name.replace('_', '-')}` " not in readme
    ] == []


def test_fleet_job_processes_all_sites_before_exiting_nonzero(run, capsys):
    assert run("fleet-update", "--json", "--as-of", "2025-02-01T10:00:00") == 1
    report = json.loads(capsys.readouterr().out)
    assert report["started_at"] == "2025-02-01T10:00:00Z"
    assert [site["status"] for site in report["sites"]] == ["failed", "success"]
    assert run("fleet-update", "--dry-run", "--exclude", "shop") == 0
    assert "wordpress-down" in capsys.readouterr().out


def test_accepts_list_options_and_writes_output(spark, run, tmp_path):
    assert (
        run(
            "pull-uploads",
            "--excludes",
            "*.jpg",
            "*.png",
            "--output",
            str(tmp_path / "out"),
        )
        == 0
    )
    assert as_dict(spark.read.parquet(str(tmp_path / "out")), "path", "action") == {
        "wp-content/uploads/a.pdf": "new"
    }


def test_applies_settings_file(run, tmp_path, capsys):
    (tmp_path / "fleet.toml").write_text('staging_domain = "preview.test"')
    run("push-staging-preview", "--settings", str(tmp_path / "fleet.toml"))
    assert "https://shop.preview.test" in capsys.readouterr().out


@pytest.mark.parametrize(
    "words",
    [("push-uploads", "--target", "prod"), ("search-replace",), ("no-such-command",)],
)
def test_invalid_arguments_exit_with_usage_error(run, capsys, words):
    with pytest.raises(SystemExit, match="2"):
        run(*words)
    assert "error:" in capsys.readouterr().err


def test_selects_sites_without_exclude_pattern(run, capsys):
    assert run("fleet-site-selection", "--only", "s*") == 0
    stdout = capsys.readouterr().out
    assert "wordpress-shop" in stdout and "wordpress-down" not in stdout
