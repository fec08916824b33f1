"""Analyze fault isolation trials, in which plugins are deactivated one at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions import logs
from fleetwright.functions.text import or_false, string_array_literal
from fleetwright.operators.repeats import deduplicate
from fleetwright.operators.skew import build_membership_lookup

TRIAL_KEYS = ["run_id", "trial_no"]

# Maximum number of fatal log lines to report as evidence.
_MAX_BASELINE_FATAL_LINES = 3
_MAX_TRIAL_FATAL_LINES = 2


def is_baseline() -> Column:
    """Return whether a trial is the first of its run, with all plugins active."""
    return F.col("trial_no") == 0


def is_valid_trial() -> Column:
    """Return whether this is a non-baseline trial with a known plugin deactivated and a successful request."""
    return or_false(
        ~is_baseline()
        & F.col("plugin").isNotNull()
        & F.col("deactivated")
        & F.col("request_ok")
    )


def deduplicate_trials(trials: DataFrame) -> DataFrame:
    """Deduplicate trials and add their ``fatal_lines`` count. Logs are dropped before the shuffle."""
    with_counts = trials.withColumn(
        "fatal_lines", logs.count_fatal_lines(F.col("debug_log"))
    )
    return deduplicate(with_counts.drop("debug_log"), TRIAL_KEYS)


def _baseline_outcome() -> Column:
    return (
        F.when(~or_false(F.col("request_ok")), "unreachable")
        .when(F.col("fatal_lines") > 0, "failing")
        .otherwise("healthy")
    )


def classify_trials(trials: DataFrame) -> DataFrame:
    """Deduplicate trials and add their ``outcome``. Trials after a healthy baseline are marked ``not_needed``."""
    healthy_baselines = trials.filter(
        is_baseline() & F.col("request_ok") & ~logs.has_fatal(F.col("debug_log"))
    )
    healthy_runs = build_membership_lookup(
        healthy_baselines.select("run_id").distinct(), ["run_id"], "healthy_run"
    )
    outcome = (
        F.when(is_baseline(), _baseline_outcome())
        .when(F.col("healthy_run"), "not_needed")
        .when(~or_false(F.col("deactivated")), "not_deactivated")
        .when(~or_false(F.col("request_ok")), "unreachable")
        .when(F.col("fatal_lines") == 0, "culprit")
        .otherwise("still_failing")
    )
    flagged = healthy_runs.join(
        deduplicate_trials(trials), "left", identity=TRIAL_KEYS, origin=trials
    )
    return flagged.withColumn("outcome", outcome).drop("healthy_run")


def compute_run_verdicts(deduplicated_trials: DataFrame) -> DataFrame:
    """Compute ``baseline``, ``culprits`` and ``verdict`` per run from :func:`deduplicate_trials` (batch or stream)."""
    is_healthy = F.col("baseline") == "healthy"
    culprit_plugin = F.when(
        is_valid_trial() & (F.col("fatal_lines") == 0), F.col("plugin")
    )
    runs = deduplicated_trials.groupBy("run_id").agg(
        F.coalesce(
            F.max(F.when(is_baseline(), _baseline_outcome())), F.lit("missing")
        ).alias("baseline"),
        F.count_if(~is_baseline()).alias("trials"),
        F.sort_array(F.collect_set(culprit_plugin)).alias("cures"),
        F.max("started_at").alias("last_trial_at"),
    )
    return runs.select(
        "run_id",
        "baseline",
        "trials",
        F.when(is_healthy, string_array_literal())
        .otherwise(F.col("cures"))
        .alias("culprits"),
        F.when(is_healthy, "healthy")
        .when(F.size("cures") > 0, "isolated")
        .otherwise("unresolved")
        .alias("verdict"),
        "last_trial_at",
    )


def parse_logs(df: DataFrame, keys: list[str]) -> DataFrame:
    """Parse each ``debug_log`` into one typed row per line. Unparseable lines keep their raw text."""
    line = F.col("line")
    return df.select(
        *keys, F.posexplode(logs.log_lines(F.col("debug_log"))).alias("at", "line")
    ).select(
        *keys,
        (F.col("at") + 1).alias("line_no"),
        "line",
        *parse_line_fields(line),
    )


def parse_line_fields(line: Column) -> list[Column]:
    """Extract ``logged_at``, ``level`` and ``is_fatal`` from a log line."""
    return [
        logs.logged_at(line).alias("logged_at"),
        logs.log_level(line).alias("level"),
        logs.has_fatal(line).alias("is_fatal"),
    ]


def extract_fatal_lines(trials: DataFrame) -> DataFrame:
    """Extract all fatal lines from a batch or stream, deduplicating by trial. Other lines are never shuffled."""
    failing_trials = trials.filter(F.col("debug_log").contains(logs.FATAL))
    excerpts = failing_trials.select(
        *TRIAL_KEYS,
        "site",
        "started_at",
        logs.fatal_lines(F.col("debug_log")).alias("lines"),
    )
    lines = deduplicate(excerpts, TRIAL_KEYS).select("*", F.inline_outer("lines"))
    return lines.select(*TRIAL_KEYS, "line_no", "site", "started_at", "line")


def extract_first_fatal_lines(trials: DataFrame) -> DataFrame:
    """Extract the first fatal lines of each trial whose request succeeded. Only those lines are shuffled."""
    max_lines = F.when(is_baseline(), _MAX_BASELINE_FATAL_LINES).otherwise(
        _MAX_TRIAL_FATAL_LINES
    )
    first_lines = F.slice(logs.fatal_lines(F.col("debug_log")), 1, max_lines)
    return (
        trials.filter("request_ok")
        .select(*TRIAL_KEYS, F.posexplode(first_lines).alias("at", "quote"))
        .select(
            *TRIAL_KEYS,
            (F.col("at") + 1).alias("match_no"),
            "quote.line_no",
            "quote.line",
        )
        .distinct()
    )
