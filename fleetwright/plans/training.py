"""Shared steps for the model jobs: train, save, score the holdout set and report evaluation metrics."""

import json
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.operators import classifier
from fleetwright.sources import storage
from fleetwright.sources.runs import Run
from fleetwright.sources.workspace import Fleet, Source

_CONVERGENCE_FILE = "convergence.json"


def train_and_evaluate(
    run: Run, examples: DataFrame, label_col: str, score_col: str, reg_param: float
) -> DataFrame:
    """Train on the examples that are not ``held_out`` and return the holdout set with scores in ``score_col``."""
    spark = run.fleet.spark

    def train_and_save(path: str) -> None:
        model = classifier.train(
            examples.filter(~F.col("held_out")), label_col, reg_param
        )
        model.save(path)
        storage.create_metadata_file(
            spark,
            f"{path}/{_CONVERGENCE_FILE}",
            json.dumps(classifier.convergence(model)),
        )

    # Score with the saved model so that the reported metrics describe the model that other jobs will load.
    model_dir = storage.write_if_absent(spark, f"{run.folder}/model", train_and_save)
    predictions = classifier.predict(
        PipelineModel.load(model_dir), examples.filter("held_out"), score_col
    )
    predictions = run.save("scores", predictions.drop("held_out", classifier.TOKENS))
    convergence_metrics = json.loads(
        storage.read_metadata_file(spark, f"{model_dir}/{_CONVERGENCE_FILE}")
    )
    metric_cols = {name: F.lit(value) for name, value in convergence_metrics.items()}
    run.save(
        "quality",
        classifier.quality(predictions, label_col, score_col).withColumns(metric_cols),
    )
    return predictions


def load_model(spark: SparkSession, source: Source, job: str) -> PipelineModel:
    """Load the model that ``job`` (e.g. ``culprit_model``) saved for the latest data in this workspace."""
    model_paths = storage.list_committed_outputs(
        spark, f"{Fleet(spark, source).work_dir}/runs/*-{job}-*/model"
    )
    if not model_paths:
        raise FileNotFoundError(f"{job} has not saved a model in this workspace")
    return PipelineModel.load(model_paths[max(model_paths)])


def load_or_train_model(
    fleet: Fleet, job: Callable[[SparkSession, Source], DataFrame]
) -> PipelineModel:
    """Load the model that ``job`` saved in the fleet's work directory, running the job first if none exists."""
    workspace = fleet.reopened().workspace
    try:
        return load_model(fleet.spark, workspace, job.__name__)
    except FileNotFoundError:
        job(fleet.spark, workspace)
        return load_model(fleet.spark, workspace, job.__name__)
