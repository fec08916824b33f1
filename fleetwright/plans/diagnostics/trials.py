"""Candidate plugins for fault diagnosis and analysis of the recorded trials."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.extensions import plugin_names
from fleetwright.functions.text import string_array_literal
from fleetwright.operators import diagnosis
from fleetwright.operators.ordered import rank_by_count
from fleetwright.settings import LOCAL
from fleetwright.sources.storage import materialize
from fleetwright.sources.workspace import Fleet, Source


def diagnosis_candidates(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """List each local site's active plugins in test order, excluding those on the skip list."""
    fleet = Fleet(spark, source, site)
    skip_list = string_array_literal(["", *fleet.settings.diagnosis_skip_list])
    candidates = F.array_except(plugin_names(F.col("extensions"), "active"), skip_list)
    return (
        fleet.table("installs", LOCAL)
        .select("site", F.posexplode(candidates).alias("at", "plugin"))
        .select("site", "plugin", (F.col("at") + 1).alias("test_order"))
    )


def plugin_diagnosis(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Classify each recorded trial to identify the plugin causing a site's fatal errors.

    A plugin is a culprit if the site responded without a fatal error line once it was deactivated. Writes a
    timestamped report to the run directory with the ``outcomes``, each run's ``culprits`` and the first fatal
    error lines as ``evidence``.
    """
    fleet = Fleet(spark, source, site)
    trials = fleet.table("diag_trials")
    report_prefix = f"report-{fleet.settings.stamp}/"
    report = {
        "outcomes": diagnosis.classify_trials(trials),
        "evidence": diagnosis.extract_first_fatal_lines(trials),
    }
    with fleet.run("plugin_diagnosis") as run:
        outcomes = run.save_all(report, report_prefix)["outcomes"]
        run.save(f"{report_prefix}culprits", diagnosis.compute_run_verdicts(outcomes))
    return outcomes.select(
        *diagnosis.TRIAL_KEYS, "site", "plugin", "fatal_lines", "outcome"
    )


def culprit_plugin_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank plugins across the fleet by how often deactivating them resolved a fatal error."""
    outcomes = diagnosis.classify_trials(Fleet(spark, source).table("diag_trials"))
    is_culprit = F.col("outcome") == "culprit"
    plugin_stats = (
        outcomes.filter(diagnosis.is_valid_trial() & (F.col("outcome") != "not_needed"))
        .groupBy("plugin")
        .agg(
            F.count("*").alias("tests"),
            F.count_if(is_culprit).alias("cures"),
            F.count_distinct(F.when(is_culprit, F.col("site"))).alias("sites_cured"),
        )
        .withColumn("cure_rate", F.col("cures") / F.col("tests"))
    )
    return rank_by_count(materialize(plugin_stats), "cures", "plugin_rank")
