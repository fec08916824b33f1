"""Check that streams converge to the batch result regardless of input order, batching, duplicates or restarts."""

import random
from collections import Counter
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetwright import Fleet, Workspace, streaming
from fleetwright.definitions import sql_definition
from fleetwright.operators.repeats import deduplicate
from fleetwright.sources import storage
from fleetwright.streaming.sinks import StreamTable, run_streams
from tests.support import (
    as_dict,
    as_multiset,
    read_snapshot_rows,
    connect_duckdb,
    write_rows,
)

STREAM_INPUTS = {
    "stream_fatal_lines": "diag_trials",
    "stream_diagnosis_outcomes": "diag_trials",
    "stream_probe_pairs": "cdn_captures",
    "stream_cdn_settings_state": "cdn_captures",
    "stream_cache_status_hourly": "edge_requests",
}


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_matches_batch_result_with_late_data_duplicates_and_restart(
    spark, odd_dir, tmp_path, name
):
    run_stream = getattr(streaming, name)
    table = STREAM_INPUTS[name]
    workspace = Workspace(str(tmp_path / "data"), str(tmp_path / "work"))
    rows = read_snapshot_rows(odd_dir, table)
    random.Random(3).shuffle(rows)
    write_once = storage.write_once

    def write_input_file(file_index, file_rows):
        write_rows(
            tmp_path / "data" / f"{table}.parquet" / f"{file_index}.parquet",
            table,
            file_rows,
        )

    def fail_after_write(*args):
        write_once(*args)
        raise OSError("stopped between writing a batch and committing it")

    write_input_file(0, rows[0::3])
    run_stream(spark, workspace)
    write_input_file(1, rows[1::3])
    with patch.object(storage, "write_once", fail_after_write), pytest.raises(
        StreamingQueryException
    ):
        run_stream(spark, workspace)
    write_input_file(2, rows[2::3] + rows[::2])

    assert as_multiset(run_stream(spark, workspace, files_per_batch=1)) == as_multiset(
        connect_duckdb(odd_dir).sql(sql_definition(name)).fetchall()
    )
    assert not spark.streams.active


def test_deduplicates_across_runs_without_dropping_late_rows(spark, tmp_path):
    workspace = Workspace(str(tmp_path), str(tmp_path / "work"))
    first_row = {"request_id": 1}
    late_row = {"request_id": 2, "requested_at": datetime(2001, 1, 1)}
    for file_index, row in enumerate([first_row, late_row, first_row]):
        write_rows(
            tmp_path / "edge_requests.parquet" / f"{file_index}.parquet",
            "edge_requests",
            [row],
        )
        hourly_df = streaming.stream_cache_status_hourly(spark, workspace)
    counts = as_dict(hourly_df, "hour_start", "requests")
    assert len(counts) == 2 and sum(counts.values()) == 2


def test_partially_deduplicates_hot_key_before_shuffle(spark, tmp_path):
    skewed_rows = [{"request_id": 7}] * 20_000 + [{"request_id": 8}]
    write_rows(
        tmp_path / "edge_requests.parquet" / "0.parquet", "edge_requests", skewed_rows
    )
    table = StreamTable(
        deduplicate(Fleet(spark, tmp_path).stream("edge_requests"), ["request_id"]),
        str(tmp_path / "once"),
    )
    query = table.start()
    query.awaitTermination()
    assert as_multiset(table.read().select("request_id")) == as_multiset([(7,), (8,)])
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_processing_time_trigger_updates_table_while_running(spark, tmp_path):
    input_dir = tmp_path / "edge_requests.parquet"
    input_dir.mkdir()
    counts_df = (
        Fleet(spark, tmp_path).stream("edge_requests").groupBy("zone_name").count()
    )
    table = StreamTable(counts_df, str(tmp_path / "counts"), ["zone_name"])
    query = table.start(interval="100 milliseconds")
    try:
        for file_count in 1, 2:
            # Move the file into place atomically so the running stream cannot read a partial write.
            write_rows(
                tmp_path / "arriving.parquet", "edge_requests", [{"zone_name": "a"}]
            )
            (tmp_path / "arriving.parquet").rename(input_dir / f"{file_count}.parquet")
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert as_dict(table.read(), "zone_name", "count") == {"a": file_count}
    finally:
        query.stop()


def test_failed_settings_responses_are_quarantined_once(spark, odd_workspace):
    streaming.stream_cdn_settings_state(spark, odd_workspace)
    quarantined_df = spark.read.parquet(
        f"{odd_workspace.work_dir}/streams/cdn_settings_quarantine/batches/*/*"
    )
    query = f"SELECT check_id FROM ({sql_definition('api_responses')}) WHERE step = 'settings' AND NOT ok"
    assert as_multiset(quarantined_df.select("check_id")) == as_multiset(
        connect_duckdb(odd_workspace.data_dir).sql(query).fetchall()
    )


@pytest.mark.parametrize("keys", [(), ("zone_name",)], ids=["appended", "updated"])
def test_read_uses_compacted_output_without_listing_superseded_batches(
    spark, tmp_path, keys
):
    zones_per_batch = ["ab", "bc", "c", "d", "ad", "e", "a", "f", "b", "g", "a"]
    for file_index, zones in enumerate(zones_per_batch):
        requests = [{"zone_name": zone} for zone in zones]
        write_rows(
            tmp_path / "edge_requests.parquet" / f"{file_index}.parquet",
            "edge_requests",
            requests,
        )
    zones = (
        Fleet(spark, tmp_path)
        .stream("edge_requests", files_per_batch=1)
        .select("zone_name")
    )
    table = StreamTable(
        zones.groupBy(*keys).count() if keys else zones,
        str(tmp_path / "table"),
        keys,
        fan_in=3,
    )
    run_streams(table)
    with patch.object(storage, "find", wraps=storage.find) as find_spy:
        actual_df = table.read()

    counts = Counter("".join(zones_per_batch))
    assert as_multiset(actual_df) == as_multiset(
        counts.items() if keys else zip(counts.elements())
    )
    assert {"/".join(path.split("/")[-4:-2]) for path in actual_df.inputFiles()} == {
        "merged/0-8",
        "batches/9",
        "batches/10",
    }
    assert not any("*/attempt" in call.args[1] for call in find_spy.call_args_list)


def test_empty_source_returns_empty_table_and_preserves_session_config(spark, tmp_path):
    (tmp_path / "diag_trials.parquet").mkdir()
    original_conf = spark.conf.getAll
    assert (
        streaming.stream_fatal_lines(spark, tmp_path)
        .filter(F.col("line").isNotNull())
        .isEmpty()
    )
    assert spark.conf.getAll == original_conf
