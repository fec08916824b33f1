"""Train, apply and evaluate a binary classifier over arrays of text features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.numbers import sum_or_zero
from fleetwright.functions.text import string_array_literal
from fleetwright.operators.ordered import running_sum
from fleetwright.sources.storage import materialize, materialize_with_metrics

TOKENS = "tokens"

_HASH_BUCKETS = 2**16
# Training stops when the relative loss improvement falls below this. The iteration cap only guards non-convergence.
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 10_000


def train(examples: DataFrame, label_col: str, l2_penalty: float) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean ``label_col`` from the hashed ``tokens``.

    Duplicate examples are first aggregated into one weighted row. ``l2_penalty`` shrinks the coefficients of
    rare tokens towards zero. One example with no tokens is always added per class, so even empty input
    produces a (constant) model.
    """
    placeholders = examples.sparkSession.range(2, numPartitions=1).select(
        string_array_literal().alias(TOKENS), F.col("id").cast("double").alias("label")
    )
    labelled = examples.select(
        TOKENS, F.col(label_col).cast("double").alias("label")
    ).unionByName(placeholders)
    aggregated = labelled.groupBy(TOKENS, "label").agg(F.count("*").alias("weight"))
    weighted, metrics = materialize_with_metrics(aggregated, examples=F.sum("weight"))
    hashing_tf = HashingTF(
        inputCol=TOKENS, outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    regression = LogisticRegression(
        weightCol="weight",
        probabilityCol="chances",
        family="binomial",
        standardization=False,
        regParam=l2_penalty / metrics["examples"],
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    return PipelineModel([hashing_tf, regression.fit(hashing_tf.transform(weighted))])


def convergence(model: PipelineModel) -> dict[str, int | bool]:
    """Return the number of ``iterations`` that :func:`train` ran and whether the model ``converged``."""
    iterations = model.stages[-1].summary.totalIterations
    return {"iterations": iterations, "converged": iterations < _MAX_ITERATIONS}


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with the positive-class probability predicted from each row's ``tokens``."""
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("chances"))[1].alias(output_col)
    )


def quality(predictions: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with ``examples``, ``positives``, ``mean_squared_error`` and ``area_under_roc``.

    The last two metrics are null when undefined, for example on empty input.
    """
    label = F.col(label_col)
    stats_by_score = predictions.groupBy(F.col(score_col).alias("level")).agg(
        F.count_if(label).alias("yes"),
        F.count_if(~label).alias("no"),
        F.sum((F.col(score_col) - label.cast("int")) ** 2).alias("squared_error"),
    )
    ranked = running_sum(
        materialize(stats_by_score.withColumn("all", F.lit(0))),
        ["all"],
        ["level"],
        "no",
        "no_so_far",
    )
    concordant_pairs = F.col("yes") * (F.col("no_so_far") - F.col("no") / 2)
    example_count = sum_or_zero(F.col("yes") + F.col("no"))
    return ranked.withColumn("outranked", concordant_pairs).agg(
        example_count.alias("examples"),
        sum_or_zero("yes").alias("positives"),
        F.try_divide(F.sum("squared_error"), example_count).alias("mean_squared_error"),
        F.try_divide(
            F.sum("outranked"), F.sum("yes").cast("double") * F.sum("no")
        ).alias("area_under_roc"),
    )
