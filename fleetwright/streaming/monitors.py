"""Structured Streaming jobs.

Each job stores its table and checkpoint in ``<work_dir>/streams/<name>``, processes the files that have arrived
since its last run and returns the table. With a trigger ``interval``, such as ``"1 minute"``, it keeps running.
``files_per_batch`` limits the size of a micro-batch.

There is no watermark: late rows are never dropped, and duplicates are detected regardless of age.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.http import cache_status_equals
from fleetwright.functions.numbers import sum_or_zero
from fleetwright.functions.times import hour_start
from fleetwright.operators import diagnosis, responses
from fleetwright.operators.probes import pair_probe_requests
from fleetwright.operators.repeats import deduplicate
from fleetwright.sources.text_files import report_hidden_files, stream_log_files
from fleetwright.sources.workspace import Fleet, Source
from fleetwright.streaming.sinks import StreamTable, run_streams

_COUNTED_STATUSES = {"hits": "HIT", "misses": "MISS", "bypasses": "BYPASS"}


def _build_stream_table(
    fleet: Fleet, name: str, stream_df: DataFrame, *keys: str
) -> StreamTable:
    return StreamTable(stream_df, f"{fleet.work_dir}/streams/{name}", keys)


def stream_fatal_lines(
    spark: SparkSession,
    source: Source,
    *,
    log_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor incoming debug logs and append each fatal line to a table exactly once.

    Logs come from the recorded trials or, if ``log_dir`` is set, from the text files arriving under that folder.
    Files whose names start with a dot or an underscore are skipped as incomplete. They trigger a warning, are listed
    in ``streams/hidden_log_files``, and can be read with :func:`read_debug_logs`.
    """
    fleet = Fleet(spark, source)
    if log_dir is not None:
        lines_df = diagnosis.parse_logs(
            stream_log_files(spark, log_dir, files_per_batch), ["log_file"]
        )
        check_hidden_files = partial(
            report_hidden_files,
            spark,
            log_dir,
            f"{fleet.work_dir}/streams/hidden_log_files",
        )
        return run_streams(
            _build_stream_table(
                fleet, "fatal_lines_in_files", lines_df.filter("is_fatal")
            ),
            interval=interval,
            watch=check_hidden_files,
        )
    lines_df = diagnosis.extract_fatal_lines(
        fleet.stream("diag_trials", files_per_batch)
    )
    return run_streams(
        _build_stream_table(fleet, "fatal_lines", lines_df), interval=interval
    )


def stream_diagnosis_outcomes(
    spark: SparkSession,
    source: Source,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each diagnosis run's baseline, culprits and verdict as its trials arrive."""
    fleet = Fleet(spark, source)
    trials_df = diagnosis.deduplicate_trials(
        fleet.stream("diag_trials", files_per_batch)
    )
    return run_streams(
        _build_stream_table(
            fleet,
            "diagnosis_outcomes",
            diagnosis.compute_run_verdicts(trials_df),
            "run_id",
        ),
        interval=interval,
    )


def stream_probe_pairs(
    spark: SparkSession,
    source: Source,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each pair of cache probes once both requests have arrived, showing whether the cache warmed up."""
    fleet = Fleet(spark, source)
    pairs_df = pair_probe_requests(fleet.stream("cdn_captures", files_per_batch))
    return run_streams(
        _build_stream_table(fleet, "probe_pairs", pairs_df), interval=interval
    )


def stream_cdn_settings_state(
    spark: SparkSession,
    source: Source,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each zone's current settings from incoming responses, and quarantine failed responses.

    Each setting takes its value from the most recently captured response that listed it, regardless of arrival order.
    """
    fleet = Fleet(spark, source)
    captures_df = fleet.stream("cdn_captures", files_per_batch).filter(
        F.col("step") == "settings"
    )
    succeeded = responses.is_successful(F.col("body"))
    setting_keys = ("zone_name", "setting_id")
    latest_settings_df = (
        captures_df.filter(F.col("zone_name").isNotNull() & succeeded)
        .select(
            "zone_name",
            "captured_at",
            "check_id",
            F.inline(responses.parse_setting_values(F.col("body"))),
        )
        .groupBy(*setting_keys)
        .agg(F.max(F.struct("captured_at", "check_id", "value")).alias("latest"))
        .select(
            *setting_keys,
            F.col("latest.value").alias("setting_value"),
            "latest.check_id",
            "latest.captured_at",
        )
    )
    quarantined_df = deduplicate(captures_df.filter(~succeeded), ["check_id"])
    return run_streams(
        _build_stream_table(fleet, "cdn_settings", latest_settings_df, *setting_keys),
        _build_stream_table(fleet, "cdn_settings_quarantine", quarantined_df),
        interval=interval,
    )


def stream_cache_status_hourly(
    spark: SparkSession,
    source: Source,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate requests, hits and bytes per zone and hour, updating earlier hours when requests arrive late."""
    fleet = Fleet(spark, source)
    status = F.col("cache_status")
    requests_df = fleet.stream("edge_requests", files_per_batch).select(
        "request_id",
        "zone_name",
        hour_start(F.col("requested_at")).alias("hour_start"),
        status,
        "bytes_sent",
    )
    hourly_df = (
        deduplicate(requests_df, ["request_id"])
        .groupBy("zone_name", "hour_start")
        .agg(
            F.count("*").alias("requests"),
            *(
                F.count_if(cache_status_equals(status, value)).alias(name)
                for name, value in _COUNTED_STATUSES.items()
            ),
            (F.count_if(cache_status_equals(status, "HIT")) / F.count("*")).alias(
                "hit_rate"
            ),
            sum_or_zero("bytes_sent").alias("total_bytes"),
        )
    )
    return run_streams(
        _build_stream_table(
            fleet, "cache_status_hourly", hourly_df, "zone_name", "hour_start"
        ),
        interval=interval,
    )
