"""Shared storage writes that tolerate executor loss and interrupted jobs.

Nothing is ever overwritten. Every write goes to a new attempt folder, and an output is committed only once Spark
has written its ``_SUCCESS`` marker there.
"""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_SUCCESS_MARKER = "/_SUCCESS"
_MAX_PARALLEL_ACTIONS = 8

T = TypeVar("T")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``, or a new one in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetwright-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/fleetwright/{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, as_table: bool = False) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, using a checkpoint or a Parquet table in the shared folder.

    A checkpoint is cheaper but keeps the optimizer's size estimate, while a table reports its actual size. The
    table is deleted when the application exits.
    """
    spark = rows.sparkSession
    if as_table:
        path = new_temp_path(spark, "scratch")
        rows.write.parquet(path)
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
        return spark.read.schema(rows.schema).parquet(path)
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, as_table: bool = False, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics over all rows, computed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, as_table), observation.get


def list_committed_outputs(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Map each committed output folder matching ``pattern`` to the attempt folder that contains its files."""
    attempt_paths = (
        marker.removesuffix(_SUCCESS_MARKER)
        for marker in find(spark, f"{pattern}/attempt-*{_SUCCESS_MARKER}")
    )
    return {
        attempt_path.rpartition("/")[0]: attempt_path for attempt_path in attempt_paths
    }


def find_committed_output(spark: SparkSession, folder: str) -> str | None:
    """Return the committed attempt path for the output ``folder``, or None if there is none."""
    return next(iter(list_committed_outputs(spark, folder).values()), None)


def write_if_absent(
    spark: SparkSession, folder: str, write: Callable[[str], object]
) -> str:
    """Call ``write`` with a new attempt folder unless one is already committed; return the committed path."""
    if committed_path := find_committed_output(spark, folder):
        return committed_path
    attempt_path = qualify_path(spark, f"{folder}/attempt-{uuid.uuid4().hex}")
    write(attempt_path)
    fs, marker = _resolve_hadoop_path(spark, attempt_path + _SUCCESS_MARKER)
    fs.createNewFile(marker)
    return attempt_path


def write_once(
    rows: DataFrame, folder: str, file_format: str = "parquet", *partition_by: str
) -> str:
    """Write ``rows`` to the output ``folder`` unless it is already committed; return the committed path."""
    return write_if_absent(
        rows.sparkSession,
        folder,
        rows.write.format(file_format).partitionBy(*partition_by).save,
    )


def run_in_parallel(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that small tables use the capacity left idle by large ones."""
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
