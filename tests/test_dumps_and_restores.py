"""Tests that SQL dumps load correctly or are rejected in full. All are synthetic, some intentionally corrupted."""

from collections import defaultdict
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from fleetwright import Fleet, Workspace
from fleetwright.plans import databases
from fleetwright.sources import text_files
from fleetwright.sources.schemas import DATABASE_TABLES
from tests.plain_dumps import read_dump
from tests.support import (
    NOW,
    as_dict,
    as_multiset,
    interrupted_at,
    is_read_from,
    output,
    read_snapshot_rows,
)

DUMP_FOOTER = "-- Dump completed on 2025-01-15  0:00:00\n"
# Columns of the default WordPress posts table, in schema order.
STOCK_POSTS_COLUMNS = (
    "ID post_author post_date post_date_gmt post_content post_title post_excerpt post_status comment_status "
    "ping_status post_password post_name to_ping pinged post_modified post_modified_gmt post_content_filtered "
    "post_parent guid menu_order post_type post_mime_type comment_count"
)


def create(table, columns="option_id option_name option_value autoload"):
    column_defs = "".join(f"  `{name}` text NOT NULL,\n" for name in columns.split())
    return f"DROP TABLE IF EXISTS `{table}`;\nCREATE TABLE `{table}` (\n{column_defs}  KEY `k` (`a`)\n) ENGINE=InnoDB;\n"


def option(table="wp_options", value="new", verb="INSERT"):
    return f"{verb} INTO `{table}` VALUES (1,'name','{value}','yes');\n"


OPTIONS = create("wp_options")
ACTIONS = create("wp_actionscheduler_actions", "action_id hook status attempts")
DATED_ACTIONS_DDL = create(
    "wp_actionscheduler_actions", "action_id hook status attempts scheduled_date_gmt"
)
ACTION_INSERT_TEMPLATE = (
    "INSERT INTO `wp_actionscheduler_actions` VALUES (1,'h','s',{});\n"
)
VALID_DUMP = (
    "/*!40101 SET NAMES utf8mb4 */;\n"
    + "".join(map(create, ["wp_ab_options", "wp_ab_2_options", "bak_options"]))
    + create("wp_ab_posts", STOCK_POSTS_COLUMNS)
    + "LOCK TABLES `wp_ab_posts` WRITE;\nINSERT INTO `wp_ab_posts` VALUES\n-- a comment;\n\n"
    "  (7,2,'2024-02-29 10:00:00','x','it\\'s (a),(b);\\n\\\\n','''\\Z\\%','','draft','','','','','','',\r\n"
    "'0000-00-00 00:00:00',NULL,'',-3,'g',1.5,'page','',0) ;\nUNLOCK TABLES;\n"
    + "".join(
        option("wp_ab_options", verb, verb)
        for verb in ("INSERT", "REPLACE", "INSERT IGNORE")
    )
    + "INSERT IGNORE INTO `wp_ab_options` (`AUTOLOAD`, `option_name`, `option_id`)\n"
    + "VALUES ('NULL','b',2),('no','b',3);\n"
    + option("bak_options", "old")
    + option("wp_ab_2_options", "of a subsite") * 2
    + DUMP_FOOTER
)
MALFORMED_DUMPS = {
    "open-quote": OPTIONS + option().replace("'new'", "'new"),
    "comma-last": OPTIONS + option().replace(";", ",;"),
    "no-values": OPTIONS + option().replace("VALUES", "SET"),
    "too-few": OPTIONS + option().replace(",'yes'", ""),
    "wrong-type": OPTIONS + option().replace("(1,", "('1',"),
    "null-key": OPTIONS + option().replace("'name'", "NULL"),
    "key-twice": OPTIONS + option(verb="REPLACE") + option(),
    "not-yet-created": option() + OPTIONS,
    "created-twice": OPTIONS + 2 * create("other"),
    "unknown-verb": OPTIONS + "UPDATE `wp_options` SET autoload = 'no';\n",
    "none-of-five": create("other"),
    "out-of-range": ACTIONS + ACTION_INSERT_TEMPLATE.format(2**31),
    "unreal-time": DATED_ACTIONS_DDL
    + ACTION_INSERT_TEMPLATE.format("0,'2025-02-29 00:00:00'"),
}
DUMP_CASES = {
    "good": ("sound", VALID_DUMP),
    "no-rows": ("sound", OPTIONS + DUMP_FOOTER),
    "zero-bytes": ("empty", ""),
    "comments": ("empty", "\n  -- nothing;\n" + DUMP_FOOTER),
    "no-closing": ("cut_off", OPTIONS + option()),
    "closed-early": ("cut_off", OPTIONS + DUMP_FOOTER + "-- more\n"),
    "no-semicolon": ("cut_off", OPTIONS + option().replace(";", "") + DUMP_FOOTER),
} | {site: ("malformed", text + DUMP_FOOTER) for site, text in MALFORMED_DUMPS.items()}


@pytest.fixture
def dump_dir(tmp_path):
    files = {site: text for site, (_, text) in DUMP_CASES.items()} | {
        "%5F%C3%A9+b%2B": OPTIONS + option() + DUMP_FOOTER,
        "_hidden": OPTIONS + create("bak_options") + option() + DUMP_FOOTER,
        "half@1of2": OPTIONS + option() + DUMP_FOOTER,
        "two-prefixes": create("a_options") + create("b_options") + DUMP_FOOTER,
    }
    folder = tmp_path / "dumps é"
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.sql").write_bytes(text.encode())
    (folder / "notes.txt").write_text(OPTIONS + option() + DUMP_FOOTER)
    return str(folder)


def test_import_loads_or_rejects_dumps_per_site(spark, workspace, dump_dir):
    ws = workspace(
        wp_options=[
            {"site": site, "option_name": "old"}
            for site in ("good", "no-closing", "no-dump")
        ]
    )
    report = databases.import_sql_dumps(spark, ws, dump_dir=dump_dir)

    expected_states = {site: state for site, (state, _) in DUMP_CASES.items()}
    expected_states |= {
        "_é b+": "sound",
        "_hidden": "sound",
        "half": "cut_off",
        "two-prefixes": "malformed",
    }
    assert (
        as_dict(
            databases.audit_sql_dumps(spark, ws, dump_dir=dump_dir), "site", "state"
        )
        == expected_states
    )
    expected_statuses = {
        site: state.replace("sound", "imported")
        for site, state in expected_states.items()
    }
    assert as_dict(report, "site", "status") == expected_statuses
    assert report.filter("site = 'good'").first()[4:] == (
        3,
        1,
        0,
        2,
        0,
        0,
        ["bak_options", "wp_ab_2_options"],
        3,
    )
    imported = Fleet(spark, ws)
    assert as_multiset(
        imported.table("wp_options").drop("env", "option_id")
    ) == as_multiset(
        [("good", "name", "REPLACE", "yes"), ("good", "b", None, "NULL")]
        + [(site, "name", "new", "yes") for site in ("_é b+", "_hidden")]
        + [(site, "old", None, "yes") for site in ("no-closing", "no-dump")]
    )
    expected_post = (
        7,
        2,
        -3,
        "page",
        "draft",
        datetime(2024, 2, 29, 10),
        None,
        "'\x1a%",
        "it's (a),(b);\n\\n",
        "g",
    )
    assert as_multiset(imported.table("wp_posts")) == as_multiset(
        [("good", "local", *expected_post)]
    )


def test_import_selects_tables_by_prefix_and_rolls_back_on_failure(
    spark, workspace, dump_dir
):
    ws = workspace(wp_options=[{"site": "good", "option_name": "old"}])
    with interrupted_at("tables/wp_users", OSError):
        databases.import_sql_dumps(spark, ws, dump_dir=dump_dir, prefix="bak_")
    assert as_dict(output(spark, ws, "tables/wp_options"), "site", "option_value") == {
        "good": "old"
    }
    options_df = Fleet(spark, ws).table("wp_options", "local")
    assert as_dict(options_df, "site", "option_name") == {"good": "old"}
    assert (
        is_read_from(options_df, "backup-") and (Path(dump_dir) / "good.sql").exists()
    )


def test_task_count_is_bounded_for_many_small_dumps(spark, workspace, tmp_path):
    sc, folder = spark.sparkContext, tmp_path / "many"
    folder.mkdir()
    sites = [f"site-{n}" for n in range(160 * sc.defaultParallelism)]
    for site in sites:
        (folder / f"{site}.sql").write_text(OPTIONS + option() + DUMP_FOOTER)

    sc.setLocalProperty("spark.jobGroup.id", "many-dumps")
    try:
        option_counts = as_dict(
            databases.audit_sql_dumps(spark, workspace(), dump_dir=str(folder)),
            "site",
            "options",
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert option_counts == dict.fromkeys(sites, 1)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many-dumps"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) <= 4 * sc.defaultParallelism


@pytest.mark.parametrize("block_bytes", [1, 150])
def test_import_is_independent_of_block_boundaries(
    spark, workspace, dump_dir, monkeypatch, block_bytes
):
    monkeypatch.setattr(text_files, "_BLOCK_BYTES", block_bytes)
    encoded = (
        ("\N{BOM}" + OPTIONS + option(value="größer?") + DUMP_FOOTER.strip())
        .encode()
        .replace(b"?", b"\xff")
    )
    (Path(dump_dir) / "encoded.sql").write_bytes(encoded)
    ws = workspace()
    report = databases.import_sql_dumps(spark, ws, dump_dir=dump_dir)

    expected_statuses = {
        site: state.replace("sound", "imported")
        for site, (state, _) in DUMP_CASES.items()
    }
    expected_statuses |= dict.fromkeys(["_é b+", "_hidden", "encoded"], "imported")
    assert as_dict(report, "site", "status") == expected_statuses | {
        "half": "cut_off",
        "two-prefixes": "malformed",
    }
    assert report.filter("site = 'good'").first()[4:] == (
        3,
        1,
        0,
        2,
        0,
        0,
        ["bak_options", "wp_ab_2_options"],
        3,
    )
    imported = Fleet(spark, ws)
    assert as_multiset(
        imported.table("wp_options").select("site", "option_value")
    ) == as_multiset(
        [
            ("good", "REPLACE"),
            ("good", None),
            ("_é b+", "new"),
            ("_hidden", "new"),
            ("encoded", "größer\ufffd"),
        ]
    )
    assert as_dict(imported.table("wp_posts"), "site", "post_content") == {
        "good": "it's (a),(b);\n\\n"
    }


def make_backup_tables(*backups):
    """Build the ``backups`` and ``dump_lines`` tables from (column overrides, dump text) pairs."""
    rows = [
        {"dump_id": n, "job": "pull", "taken_at": NOW} | overrides
        for n, (overrides, _) in enumerate(backups)
    ]
    lines = [
        {"dump_id": n, "line_no": 7 * line_index - 9, "line": line}
        for n, (_, text) in enumerate([*backups, (None, VALID_DUMP)])
        for line_index, line in enumerate(text.split("\n"))
    ]
    return {"backups": rows, "dump_lines": lines[::-1]}


def test_stored_dump_states_are_unchanged_when_split_across_tasks(
    spark, workspace, at_scale
):
    backups = (
        ({"site": site, "table_prefix": "wp_ab_" * (site == "good")}, text)
        for site, (_, text) in DUMP_CASES.items()
    )
    audit_rows = databases.audit_sql_dumps(
        spark, workspace(**make_backup_tables(*backups))
    ).collect()
    assert {row.site: row.state for row in audit_rows} == {
        site: state for site, (state, _) in DUMP_CASES.items()
    }
    metrics = {
        row.site: row[4:]
        for row in audit_rows
        if any(metric is not None for metric in row[4:])
    }
    assert metrics == {
        "good": (1, 0, 2, 0, 0, ["bak_options", "wp_ab_2_options"], 3),
        "no-rows": (*[0] * 5, [], 0),
    }


def test_restore_loads_latest_backup_per_install_or_keeps_existing_rows(
    spark, workspace
):
    earlier = {"taken_at": NOW - timedelta(seconds=1)}
    install_keys = [
        ("shop", "local"),
        ("shop", "stage"),
        ("shop", "prod"),
        ("emptied", "local"),
    ]
    ws = workspace(
        wp_users=[
            {"site": site, "env": env, "id": 4, "user_registered": NOW}
            for site, env in install_keys
        ],
        **make_backup_tables(
            ({}, OPTIONS + option(value="tied") + DUMP_FOOTER),
            ({}, OPTIONS + option(value="latest") + DUMP_FOOTER),
            (earlier, OPTIONS + option(value="older") + DUMP_FOOTER),
            ({"env": "stage"}, OPTIONS + option()),
            (
                {"env": "stage"} | earlier,
                OPTIONS + option(value="chosen") + DUMP_FOOTER,
            ),
            ({"site": "emptied"}, OPTIONS + create("other") + DUMP_FOOTER),
        ),
    )
    user_values = (["someone", "", "", None], [4], NOW)
    origin_by_env = {"stage": "refused", "prod": "untouched"}
    assert as_multiset(databases.restore_backup(spark, ws)) == as_multiset(
        [
            (
                "shop",
                "local",
                "wp_options",
                "name",
                "restored",
                ["name", "latest", "yes"],
                [1],
                None,
            )
        ]
        + [
            ("shop", env, "wp_users", "4", origin, *user_values)
            for env, origin in origin_by_env.items()
        ]
    )
    report = output(spark, ws, "report").select("dump_id", "state", "other_tables")
    assert as_multiset(report) == as_multiset(
        [(1, "sound", []), (3, "cut_off", None), (5, "sound", ["other"])]
    )

    restored_df = databases.restore_backup(spark, ws, dump_id=4).selectExpr(
        "env", "origin", "cells[1]"
    )
    expected = [
        ("local", "untouched", "latest"),
        ("stage", "restored", "chosen"),
        ("prod", "untouched", ""),
    ]
    assert as_multiset(restored_df) == as_multiset(expected)
    with pytest.raises(ValueError, match="no backup"):
        databases.restore_backup(spark, ws, dump_id=6)


def test_sample_dump_audit_and_restore_match_reference_parser(
    spark, sample_dir, tmp_path
):
    lines_by_dump = defaultdict(list)
    for row in sorted(
        read_snapshot_rows(sample_dir, "dump_lines"), key=itemgetter("line_no")
    ):
        lines_by_dump[row["dump_id"]].append(row["line"])
    expected_audit, latest = [], {}
    for backup in sorted(
        read_snapshot_rows(sample_dir, "backups"), key=itemgetter("taken_at", "dump_id")
    ):
        state, tables, *other_fields = read_dump(
            lines_by_dump[backup["dump_id"]], backup["table_prefix"] or "wp_"
        )
        counts = [tables and len(tables[name]) for name in DATABASE_TABLES]
        expected_audit.append(
            (
                backup["dump_id"],
                backup["site"],
                backup["env"],
                state,
                *counts,
                *other_fields,
            )
        )
        latest[backup["site"], backup["env"]] = tables
    assert {row[3] for row in expected_audit} == {
        "empty",
        "cut_off",
        "malformed",
        "sound",
    }
    assert as_multiset(databases.audit_sql_dumps(spark, sample_dir)) == as_multiset(
        expected_audit
    )

    ws = Workspace(sample_dir, str(tmp_path))
    databases.restore_backup(spark, ws)
    for name, df in Fleet(spark, ws).databases().items():
        unchanged = [
            row
            for row in read_snapshot_rows(sample_dir, name)
            if not latest.get((row["site"], row["env"]))
        ]
        loaded = [
            (*install, *row.values())
            for install, dump in latest.items()
            if dump
            for row in dump[name].values()
        ]
        assert as_multiset(df) == as_multiset(unchanged + loaded)
