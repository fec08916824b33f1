"""Train a classifier on past diagnoses to predict which plugin to deactivate first."""

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwright.functions import logs
from fleetwright.functions.text import or_false, concat_strings
from fleetwright.functions.times import timestamp_literal
from fleetwright.operators import classifier, diagnosis
from fleetwright.operators.skew import Lookup
from fleetwright.plans.diagnostics.trials import diagnosis_candidates
from fleetwright.plans.training import load_or_train_model, train_and_evaluate
from fleetwright.sources.workspace import Fleet, Source

_REGULARIZATION = 2.0


def _with_feature_tokens(candidates: DataFrame, trials: DataFrame) -> DataFrame:
    """Add ``tokens`` to each ``run_id`` and ``plugin``, and ``run_started_at`` if its baseline has a fatal line.

    The tokens encode the plugin name and where it appears in the baseline log: in a fatal line, only in
    other lines, or not at all.
    """
    log = F.col("debug_log")
    baselines = trials.filter(diagnosis.is_baseline() & logs.has_fatal(log)).select(
        "run_id",
        F.col("started_at").alias("run_started_at"),
        logs.extract_plugin_names(
            F.array_join(logs.fatal_lines(log)["line"], "\n")
        ).alias("blamed"),
        logs.extract_plugin_names(log).alias("mentioned"),
    )
    plugin = F.col("plugin")
    attribution_token = (
        F.when(F.array_contains("blamed", plugin), "blame:this plugin")
        .when(F.size("blamed") > 0, "blame:another plugin")
        .otherwise("blame:no plugin")
    )
    tokens = F.array(
        attribution_token,
        concat_strings("plugin:", plugin),
        F.when(F.array_contains("mentioned", plugin), "mentioned"),
    )
    return (
        Lookup(baselines.distinct(), ["run_id"])
        .join(candidates, "left")
        .select(
            *candidates.columns,
            "run_started_at",
            F.array_compact(tokens).alias(classifier.TOKENS)
        )
    )


def score_candidates(
    model: PipelineModel, candidates: DataFrame, trials: DataFrame
) -> DataFrame:
    """Add a ``score`` per ``run_id`` and ``plugin``: the probability that deactivating the plugin fixes the error.

    Try the highest score first. Only the baselines in ``trials`` are used. For a run without a failing baseline,
    the score depends only on the plugin.
    """
    return classifier.predict(
        model, _with_feature_tokens(candidates, trials), "score"
    ).select(*candidates.columns, "score")


def culprit_model(
    spark: SparkSession, source: Source, *, held_out_days: int = 14
) -> DataFrame:
    """Train on older diagnoses, and evaluate on a holdout set of runs from the last ``held_out_days`` days.

    The ``model`` used by :func:`next_diagnosis_trials` and its ``quality`` metrics are written to the run folder.
    """
    fleet = Fleet(spark, source)
    trials = fleet.table("diag_trials")
    is_fixed = ~logs.has_fatal(F.col("debug_log"))
    labelled_trials = trials.filter(diagnosis.is_valid_trial()).select(
        *diagnosis.TRIAL_KEYS, "plugin", is_fixed.alias("cured")
    )
    is_held_out = F.col("run_started_at") >= timestamp_literal(
        fleet.settings.as_of - timedelta(days=held_out_days)
    )
    failing_run_trials = _with_feature_tokens(
        labelled_trials.distinct(), trials
    ).filter(F.col("run_started_at").isNotNull())
    examples = failing_run_trials.withColumn("held_out", is_held_out).drop(
        "run_started_at"
    )
    with fleet.run("culprit_model", held_out_days=held_out_days) as run:
        return train_and_evaluate(run, examples, "cured", "score", _REGULARIZATION)


def next_diagnosis_trials(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Rank the untested plugins for each unresolved run, most likely cause first.

    A run is resolved once the site responds without a fatal line, in its baseline or in a valid trial. If no
    saved model exists, :func:`culprit_model` is run first.
    """
    fleet = Fleet(spark, source, site)
    trials = fleet.table("diag_trials")
    has_response = diagnosis.is_valid_trial() | or_false(
        diagnosis.is_baseline() & F.col("request_ok")
    )
    is_resolved = F.bool_or(has_response & ~logs.has_fatal(F.col("debug_log"))).alias(
        "resolved"
    )
    runs = trials.groupBy("run_id").agg(
        F.min_by("site", "trial_no").alias("site"), is_resolved
    )
    tested = (
        trials.filter(diagnosis.is_valid_trial()).select("run_id", "plugin").distinct()
    )
    plugins = Lookup(diagnosis_candidates(spark, source, site=site), ["site"])
    untested = plugins.join(runs.filter(~F.col("resolved")), origin=trials).join(
        tested, ["run_id", "plugin"], "left_anti"
    )
    # A run's candidates come from a single install's plugin list, so each window partition is small.
    rank = F.row_number().over(
        Window.partitionBy("run_id").orderBy(F.desc("score"), "test_order")
    )
    scored = score_candidates(
        load_or_train_model(fleet, culprit_model), untested, trials
    )
    return scored.select("run_id", "plugin", "site", "score", rank.alias("try_order"))
