"""Tests for diagnosis reports, log parsing, fault clustering and the cure prediction model."""

import gzip
from datetime import timedelta
from statistics import mean

import pytest

from fleetwright import Fleet, Workspace, streaming
from fleetwright.operators import classifier
from fleetwright.operators.diagnosis import parse_logs
from fleetwright.plans import diagnostics
from fleetwright.plans.diagnostics.cure_model import score_candidates
from fleetwright.plans.training import load_model
from fleetwright.sources.text_files import read_lines, stream_log_files
from fleetwright.streaming.sinks import StreamTable, run_streams
from tests.support import (
    NOW,
    as_dict,
    as_multiset,
    output,
    list_output_folders,
    make_plugin,
    session_settings,
    read_snapshot_rows,
)


def fatal(message, site="shop", component="plugins/forms", line=1):
    location = f"/srv/sites/{site}/wp-content/{component}/a{line}.php on line {line}"
    return f"[14-Jan-2025 09:12:{line:02d} UTC] PHP Fatal error:  {message} in {location}\n"


def test_single_site_report_includes_culprits_and_evidence(spark, workspace):
    trial_defaults = {
        "deactivated": True,
        "request_ok": True,
        "debug_log": "notice\n" + fatal("Boom") * 4,
    }
    ws = workspace(
        diag_trials=[
            trial_defaults | {"trial_no": 0},
            trial_defaults | {"trial_no": 1, "plugin": "maps"},
            trial_defaults | {"trial_no": 2, "plugin": "forms", "debug_log": None},
            trial_defaults | {"trial_no": 0, "run_id": 2, "site": "other"},
        ]
    )
    outcomes_df = diagnostics.plugin_diagnosis(spark, ws, site="shop")
    assert as_dict(outcomes_df, "trial_no", "outcome") == {
        0: "failing",
        1: "still_failing",
        2: "culprit",
    }
    culprits_df = output(spark, ws, "report-20250115_000000/culprits")
    assert as_multiset(culprits_df) == as_multiset(
        [(1, "failing", 2, ["forms"], "isolated", NOW)]
    )
    evidence_df = output(spark, ws, "report-*/evidence").select("trial_no", "line_no")
    assert as_multiset(evidence_df) == as_multiset(
        [(0, 2), (0, 3), (0, 4), (1, 2), (1, 3)]
    )


def test_text_log_files_parse_like_recorded_logs(spark, odd_dir, tmp_path):
    log_dir = tmp_path / "logs"
    for row in read_snapshot_rows(odd_dir, "diag_trials"):
        (log_dir / str(row["run_id"])).mkdir(parents=True, exist_ok=True)
        (log_dir / str(row["run_id"]) / str(row["trial_no"])).write_bytes(
            (row["debug_log"] or "").encode()
        )
    file_rows = diagnostics.read_debug_logs(
        spark, odd_dir, log_dir=str(log_dir)
    ).collect()
    rekeyed_rows = [
        (*map(int, row.log_file.split("/")[-2:]), *row[1:]) for row in file_rows
    ]
    assert as_multiset(rekeyed_rows) == as_multiset(
        diagnostics.read_debug_logs(spark, odd_dir)
    )

    # These bytes are intentionally invalid UTF-8.
    (log_dir / "binary.log").write_bytes(b"\xff Fatal error")
    lines_df = parse_logs(stream_log_files(spark, str(log_dir)), ["log_file"])
    streamed_rows = as_multiset(
        run_streams(StreamTable(lines_df, str(tmp_path / "table")))
    )
    assert [row[1:] for row in streamed_rows - as_multiset(file_rows)] == [
        (1, "� Fatal error", None, None, True)
    ]
    fatal_lines_df = streaming.stream_fatal_lines(
        spark, odd_dir, log_dir=str(log_dir), files_per_batch=100
    )
    assert as_multiset(fatal_lines_df) == as_multiset(
        row for row in streamed_rows if row[-1]
    )


def test_large_log_file_is_partitioned_with_consecutive_line_numbers(spark, tmp_path):
    lines = [f"é {i}" * (i % 7) for i in range(3000)] + ["unended\r"]
    (tmp_path / "debug.log").write_bytes("\r\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert as_dict(lines_df, "line_no", "line") == dict(enumerate(lines, 1))
    assert lines_df.rdd.getNumPartitions() > 10


def test_hidden_log_files_are_read_in_batch_and_reported_in_streaming(
    spark, workspace, tmp_path, caplog
):
    names = ["debug.log", ".a b.log", "_old.log.gz", "_site/debug.log"]
    log_dir = tmp_path / "logs"
    (log_dir / "_site").mkdir(parents=True)
    for name in names:
        content = b"first\r\n\nFatal error\r"
        (log_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    lines_df = read_lines(spark, str(log_dir)).select("path", "line_no", "line")
    assert as_multiset(lines_df) == as_multiset(
        (name, *line)
        for name in names
        for line in enumerate(["first", "", "Fatal error\r"], 1)
    )

    ws = workspace()
    assert streaming.stream_fatal_lines(spark, ws, log_dir=str(log_dir)).count() == 1
    hidden_files_df = spark.read.parquet(
        f"{ws.work_dir}/streams/hidden_log_files/*/*"
    ).select("path")
    assert (
        as_multiset(hidden_files_df) == as_multiset(zip(names[1:]))
        and "3 files below" in caplog.text
    )


def test_fault_signatures_normalize_sites_paths_and_numbers(spark, workspace):
    logs = {
        "a": fatal("Table 'a.x' at /var/a has 12 rows", "a") * 2
        + fatal("Class A exists", "a"),
        "b (c).2": fatal(
            "Table 'b (c).2.x' at /tmp/b/c  has 3.5 rows", "b (c).2", "themes/t", 7
        ),
        "d": "[14-Jan-2025 09:12:44 UTC] PHP Warning: Class A exists\r\nFatal error: Class B exists",
    }
    trials = [
        {
            "run_id": run_id,
            "trial_no": 0,
            "site": site,
            "debug_log": log,
            "started_at": NOW + timedelta(days=run_id),
        }
        for run_id, (site, log) in enumerate(logs.items())
    ]
    faults_df = diagnostics.fatal_error_clusters(
        spark, workspace(diag_trials=trials * 2)
    )
    assert as_multiset(
        faults_df.select(
            "signature", "fatal_lines", "runs", "sites", "last_seen", "component"
        )
    ) == as_multiset(
        [
            (
                "Table '<site>.x' at <path> has <n> rows",
                3,
                2,
                2,
                NOW + timedelta(days=1),
                "plugins/forms",
            ),
            ("Class A exists", 1, 1, 1, NOW, "plugins/forms"),
            ("Class B exists", 1, 1, 1, NOW + timedelta(days=2), None),
        ]
    )


def test_faults_differing_only_in_identifiers_share_family(spark, workspace):
    messages = ['Class "A" exists', 'Class "B" exists']
    messages += ["Can't call a_b() or it's gone", r"Can't call A\B::c() or it's gone"]
    ws = workspace(
        diag_trials=[{"trial_no": 0, "debug_log": "".join(map(fatal, messages))}]
    )
    families = as_multiset(diagnostics.fatal_error_clusters(spark, ws).select("family"))
    assert families == {
        ("Class <name> exists",): 2,
        ("Can't call <name>() or it's gone",): 2,
    }


def test_long_line_with_many_paths_is_parsed_without_truncation(spark, workspace):
    trial = {"trial_no": 0, "debug_log": "Fatal error: Boom" + " in /a x" * 100_000}
    (fault,) = diagnostics.fatal_error_clusters(
        spark, workspace(diag_trials=[trial])
    ).collect()
    assert fault.signature == "Boom" + " in <path> x" * 100_000


def test_every_fatal_line_belongs_to_one_fault(spark, odd_dir):
    logs = {
        (row["run_id"], row["trial_no"]): row["debug_log"] or ""
        for row in read_snapshot_rows(odd_dir, "diag_trials")
    }
    fatal_lines = [
        line
        for log in logs.values()
        for line in log.split("\n")
        if "Fatal error" in line
    ]
    faults_df = diagnostics.fatal_error_clusters(spark, odd_dir)
    assert sum(as_dict(faults_df, "fault_id", "fatal_lines").values()) == len(
        fatal_lines
    )


def area_under_roc(scores_and_labels):
    positives, negatives = (
        [score for score, cured in scores_and_labels if cured == label]
        for label in (True, False)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def test_cure_model_auc_is_comparable_to_log_heuristic(spark, sample_dir, tmp_path):
    trials = {
        (row["run_id"], row["trial_no"]): row
        for row in read_snapshot_rows(sample_dir, "diag_trials")
    }
    heuristic_results = {}
    for (run_id, trial_no), trial in trials.items():
        baseline = trials.get((run_id, 0), {"debug_log": None})
        fatal_lines = [
            line
            for line in (baseline["debug_log"] or "").split("\n")
            if "Fatal error" in line
        ]
        is_valid_trial = (
            trial_no
            and trial["plugin"] is not None
            and trial["deactivated"]
            and trial["request_ok"]
        )
        if is_valid_trial and fatal_lines and baseline["started_at"].year >= 2025:
            plugin_in_log = any(
                f"/plugins/{trial['plugin']}/" in line for line in fatal_lines
            )
            heuristic_results[run_id, trial_no] = plugin_in_log, "Fatal error" not in (
                trial["debug_log"] or ""
            )

    ws = Workspace(sample_dir, str(tmp_path))
    scored_df = diagnostics.culprit_model(spark, ws)
    rows = scored_df.collect()
    assert {row[:2]: row.cured for row in rows} == {
        trial_key: cured for trial_key, (_, cured) in heuristic_results.items()
    }
    auc = area_under_roc([(row.score, row.cured) for row in rows])
    assert auc >= area_under_roc(heuristic_results.values()) - 0.05
    metrics = output(spark, ws, "quality").first()
    assert (
        metrics.area_under_roc == pytest.approx(auc)
        and metrics.converged
        and metrics.iterations > 0
    )

    baselines_df = Fleet(spark, ws).table("diag_trials").filter("trial_no = 0")
    rescored_df = score_candidates(
        load_model(spark, ws, "culprit_model"),
        scored_df.select("run_id", "plugin"),
        baselines_df,
    )
    assert as_multiset(rescored_df) == as_multiset(
        scored_df.select("run_id", "plugin", "score")
    )


def test_plugin_named_in_baseline_log_is_tried_next(spark, workspace):
    trial_defaults = {"deactivated": True, "request_ok": True}

    def make_run(run_id, days_ago, faulty_plugin, tested_plugins):
        common_fields = trial_defaults | {
            "run_id": run_id,
            "started_at": NOW - timedelta(days=days_ago),
        }
        log = fatal("Boom", component=f"plugins/{faulty_plugin}")
        return [
            common_fields
            | {
                "trial_no": trial_no,
                "plugin": name,
                "debug_log": None if name == faulty_plugin else log,
            }
            for trial_no, name in enumerate([None, *tested_plugins])
        ]

    history = [
        trial
        for run_id in range(30)
        for trial in make_run(run_id, 30, "abc"[run_id % 3], "abc")
    ]
    installs = [{"extensions": [make_plugin(name) for name in "abc"]}]
    without_baseline = make_run(98, 0, faulty_plugin="c", tested_plugins="ab")[1:]
    ws = workspace(
        installs=installs,
        diag_trials=history
        + without_baseline
        + 2 * make_run(99, 0, faulty_plugin="c", tested_plugins="a"),
    )
    for _ in range(2):
        next_trials_df = (
            diagnostics.next_diagnosis_trials(spark, ws)
            .filter("score BETWEEN 0 AND 1")
            .drop("score")
        )
        assert as_multiset(next_trials_df) == as_multiset(
            [(98, "c", "shop", 1), (99, "c", "shop", 1), (99, "b", "shop", 2)]
        )
    assert len(list_output_folders(ws, "model")) == 1


def test_auc_distinguishes_nearly_equal_scores(spark, at_scale):
    rows = [(0.5 + i // 2 * 1e-12, i % 3 == 0 or i > 40) for i in range(60)]
    metrics_df = classifier.quality(
        spark.createDataFrame(rows, "score double, cured boolean"), "cured", "score"
    )
    assert metrics_df.first().area_under_roc == pytest.approx(area_under_roc(rows))


def test_cure_model_handles_edge_case_trials(spark, odd_workspace):
    with pytest.raises(FileNotFoundError):
        load_model(spark, odd_workspace, "culprit_model")
    scores = [
        row.score for row in diagnostics.culprit_model(spark, odd_workspace).collect()
    ]
    assert scores and all(0 <= score <= 1 for score in scores)
