"""Debug log parsing and fatal error reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions import logs
from fleetwright.operators import diagnosis
from fleetwright.operators.ordered import first_row_per_group
from fleetwright.sources.storage import materialize
from fleetwright.sources.text_files import read_lines
from fleetwright.sources.workspace import Fleet, Source


def read_debug_logs(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    log_dir: str | None = None
) -> DataFrame:
    """Parse raw debug logs into one typed row per line, keeping unparseable lines.

    Logs are read from the recorded trials or, if ``log_dir`` is given, from all plain files under that directory.
    """
    if log_dir is not None:
        lines = read_lines(spark, log_dir).select(
            F.col("file").alias("log_file"), "line_no", "line"
        )
        return lines.select("*", *diagnosis.parse_line_fields(F.col("line")))
    trials = (
        Fleet(spark, source, site).table("diag_trials").filter(F.col("debug_log") != "")
    )
    return diagnosis.parse_logs(
        trials.dropDuplicates(diagnosis.TRIAL_KEYS), diagnosis.TRIAL_KEYS
    )


def first_fatal_lines(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Return the first three fatal lines of each baseline and the first two of each non-baseline trial."""
    return diagnosis.extract_first_fatal_lines(
        Fleet(spark, source, site).table("diag_trials")
    )


def fatal_error_clusters(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Cluster the fleet's fatal lines into recurring faults, so one fix can be applied to many sites.

    Lines share a fault if their messages match after stripping timestamps, site names, URLs, paths and numbers.
    Each fault has line, run and site counts, first and last seen times, its earliest line as an example, and the
    most frequently implicated plugin or theme. ``fault_id`` is stable across runs, and faults that differ only
    in function or class names share a ``family``.
    """
    message = F.col("message")
    # A run repeats the same few messages across trials, so pre-aggregate them before parsing.
    occurrences = materialize(
        diagnosis.extract_fatal_lines(Fleet(spark, source, site).table("diag_trials"))
        .groupBy(logs.fatal_message(F.col("line")).alias("message"), "site", "run_id")
        .agg(
            F.count("*").alias("lines"),
            F.min(F.struct("started_at", "line")).alias("first"),
            F.max("started_at").alias("last_seen"),
        )
        .withColumn("signature", logs.fault_signature(message, F.col("site")))
        .withColumn("component", logs.failing_component(message))
        .drop("message")
    )
    faults = occurrences.groupBy("signature").agg(
        F.sum("lines").alias("fatal_lines"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct("site").alias("sites"),
        F.min("first")["started_at"].alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("first")["line"].alias("example"),
    )
    component_counts = (
        occurrences.dropna(subset=["component"])
        .groupBy("signature", "component")
        .agg(F.sum("lines").alias("lines"))
    )
    top_components = first_row_per_group(
        component_counts, ["signature"], [F.desc("lines"), "component"]
    ).drop("lines")
    fault_id = F.substring(F.sha2("signature", 256), 1, 16).alias("fault_id")
    family = logs.fault_family(F.col("signature")).alias("family")
    return faults.join(top_components, "signature", "left").select(
        fault_id, "*", family
    )
