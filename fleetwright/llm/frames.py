"""Shared DataFrame utilities: checkpointing, salted joins, tiled pairwise comparison and Arrow UDF columns."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.llm.arrays import flatten_bytes, slice_by_size
from fleetwright.sources.storage import materialize, materialize_with_metrics

# Session config: approximate number of small records (postings, edges, vector components) a task holds in memory.
TASK_RECORDS_KEY = "spark.fleetwright.llm.taskRecords"
_DEFAULT_TASK_RECORDS = 500_000
# Target bytes of text per batch, independent of Spark's Arrow batch size.
TEXT_BATCH_BYTES = 2 * 1024**2

# While checkpointing, clean up shuffle files right after the write and send small Arrow batches to Python workers.
_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * TEXT_BATCH_BYTES),
}
_GROUPS_PER_PARTITION = 4
_SALT = "_salt"


def task_records(spark: SparkSession) -> int:
    """Return ``spark.fleetwright.llm.taskRecords``, which affects query plans but never results."""
    return int(spark.conf.get(TASK_RECORDS_KEY, str(_DEFAULT_TASK_RECORDS)))


def partition_count(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_count(spark: SparkSession, num_records: float = 0) -> int:
    """Return the number of hash buckets needed to fit each bucket in a task and keep partitions balanced."""
    return max(
        _GROUPS_PER_PARTITION * partition_count(spark),
        math.ceil(num_records / task_records(spark)),
    )


@contextmanager
def _checkpoint_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the checkpoint configs that are not already set on the session."""
    unset_keys = [key for key in _CHECKPOINT_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _CHECKPOINT_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and let Spark clean up the upstream shuffle files immediately."""
    # Configs are read when a plan is created, so select("*") forces a new plan that picks them up.
    with _checkpoint_settings(rows.sparkSession):
        return materialize(rows.select("*"))


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint`, but also return numeric aggregates over all rows, which are 0 for empty input."""
    with _checkpoint_settings(rows.sparkSession):
        rows, metric_values = materialize_with_metrics(rows, **metrics)
    return rows, {name: metric_values.get(name) or 0 for name in metrics}


def deduplicate_by_key(rows: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Return one row per non-null ``key``, keeping the row with the greatest ``order_cols`` values.

    Only the key column is shuffled unless there are duplicate keys.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if rows.groupBy(key).count().filter(F.col("count") > 1).count() == 0:
        return rows
    return (
        rows.groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(*order_cols)).alias("chosen"))
        .select("chosen.*")
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run a skew-resistant ``inner`` or ``left`` join against a lookup table of any size with one row per key.

    Rows are salted by a hash of ``id_col``. Each lookup row is replicated only for the salts that occur with its key.
    """
    salted_df = rows.withColumn(
        _SALT, F.pmod(F.xxhash64(id_col), F.lit(group_count(rows.sparkSession)))
    )
    replicated_df = (
        salted_df.select(join_key, _SALT).distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, _SALT], how).drop(_SALT)


def map_tiles(
    rows: DataFrame,
    tiles: DataFrame,
    compare: Callable[[pa.RecordBatch, int], pa.Table],
    schema: str,
    order: str,
) -> DataFrame:
    """Apply ``compare`` to each tile, a (``left``, ``right``) pair of values from the ``block`` column of ``rows``.

    ``compare`` receives the left block's rows followed by the right block's, each sorted by ``order``, and the row
    offset of the right block. For a diagonal tile (a block paired with itself), the block is passed once and the
    offset is 0.
    """
    tile = F.struct("left", "right").alias("tile")
    is_diagonal = F.col("left") == F.col("right")
    left_df = tiles.filter(~is_diagonal).select(tile, "left", F.lit(False), is_diagonal)
    right_df = tiles.select(tile, "right", F.lit(True), is_diagonal)
    tile_blocks = left_df.union(right_df).toDF(
        "tile", "block", "on_right", "is_diagonal"
    )

    def compare_tile(table: pa.Table) -> pa.Table:
        (batch,) = (
            table.sort_by([("on_right", "ascending"), (order, "ascending")])
            .combine_chunks()
            .to_batches()
        )
        split = batch["on_right"].false_count
        has_pairs = batch["is_diagonal"][0].as_py() or 0 < split < len(batch)
        return compare(batch, split) if has_pairs else pa.table({})

    return (
        rows.join(tile_blocks, "block")
        .drop("block")
        .groupBy("tile")
        .applyInArrow(compare_tile, schema)
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(
            np.diff(flatten_bytes(batch["text"])[0]), target_bytes
        ):
            yield batch[row_slice]
    # The Python worker is reused across tasks, and Arrow's memory pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def text_column() -> Column:
    """Return the ``text`` column cast to string, which also handles an all-null ``NullType`` column."""
    return F.col("text").cast("string").alias("text")


def with_computed(
    rows: DataFrame,
    input_cols: Sequence[Column],
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Array]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by running ``compute`` as an Arrow UDF that returns one struct per row.

    ``compute`` is called once per partition. Only ``input_cols`` are sent to Python, and existing columns with the
    same names as the output are replaced.
    """

    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return compute(map(pa.RecordBatch.from_struct_array, structs))

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its output.
    compute_udf = F.arrow_udf(compute_columns, schema).asNondeterministic()
    temp_col = f"_computed_{uuid.uuid4().hex}"
    result_df = rows.withColumn(temp_col, compute_udf(F.struct(*input_cols)))
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in compute_udf.returnType.names}
    ).drop(temp_col)
