"""Job run history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.sources.runs import read_finished_runs
from fleetwright.sources.workspace import Fleet, Source


def run_history(spark: SparkSession, source: Source) -> DataFrame:
    """List the workspace's finished runs, newest first, with each run's published version and backup status."""
    return read_finished_runs(spark, Fleet(spark, source).work_dir).orderBy(
        F.desc("ended_at")
    )
