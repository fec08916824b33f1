"""Parquet sinks for streaming appends and upserts, with exactly-once semantics across restarts."""

import time
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetwright.operators.ordered import first_row_per_group
from fleetwright.sources import storage

_BATCH_ID_COLUMN = "_batch"
_WATCH_INTERVAL_SECONDS = 600

# Late rows must never be dropped, so state is long-lived and belongs on disk rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply the state store defaults to queries started in this block, without overriding session settings."""
    defaults = dict(_ROCKSDB_STATE_CONFIG)
    if spark.sparkContext.master.startswith("local"):
        # Each partition has its own state store, and streams do not coalesce small partitions as batch queries do.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamTable:
    """A table in ``folder`` maintained by the streaming DataFrame ``rows``.

    Each micro-batch is written once, under its batch ID, so replaying a batch after a restart is idempotent.
    Without ``keys`` the table is the union of all batches. With them, rows are upserted: a key's row in a later batch
    replaces the earlier one, and an update writes only the changed rows.

    Every ``fan_in`` batches are compacted into one folder, every ``fan_in`` of those into another, and so on. Each
    compaction rewrites only its own batches, and a reader opens fewer than ``fan_in`` folders per level: with ten, at
    most 54 for a million batches. The reader derives their names from the batch count instead of listing all folders.
    """

    def __init__(
        self, rows: DataFrame, folder: str, keys: Sequence[str] = (), fan_in: int = 10
    ) -> None:
        self._rows = rows
        self._folder = folder
        self._keys = keys
        self._fan_in = fan_in

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint. Stop when caught up or, with an ``interval``, keep polling for input."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._rows.writeStream.outputMode("update")
            .foreachBatch(self._write_batch)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self._rows.sparkSession):
            return writer.option(
                "checkpointLocation", f"{self._folder}/checkpoint"
            ).start()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        upper_bound = 1
        while self._finished(range(upper_bound, upper_bound + 1)):
            upper_bound *= self._fan_in
        batch_count = bisect_left(
            range(upper_bound),
            True,
            key=lambda batch_id: not self._finished(range(batch_id, batch_id + 1)),
        )
        return self._merged(self._covering(range(batch_count), upper_bound)).drop(
            _BATCH_ID_COLUMN
        )

    def _location(self, batch_ids: range) -> str:
        relative_path = (
            f"batches/{batch_ids[0]}"
            if len(batch_ids) == 1
            else f"merged/{batch_ids[0]}-{batch_ids[-1]}"
        )
        return f"{self._folder}/{relative_path}"

    def _finished(self, batch_ids: range) -> str | None:
        return storage.find_committed_output(
            self._rows.sparkSession, self._location(batch_ids)
        )

    def _covering(self, batch_ids: range, group_size: int) -> list[str]:
        """Return the fewest committed folders, of up to ``group_size`` batches each, that cover ``batch_ids``."""
        paths = []
        for offset in range(0, len(batch_ids), group_size):
            group = batch_ids[offset : offset + group_size]
            committed_path = len(group) == group_size and self._finished(group)
            if not committed_path and group_size == 1:
                raise FileNotFoundError(self._location(group))
            paths += (
                [committed_path]
                if committed_path
                else self._covering(group, group_size // self._fan_in)
            )
        return paths

    def _merged(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(list(self._rows.schema)).add(_BATCH_ID_COLUMN, "long")
        df = self._rows.sparkSession.read.schema(schema).parquet(*paths)
        return (
            first_row_per_group(df, self._keys, [F.desc(_BATCH_ID_COLUMN)])
            if self._keys and len(paths) > 1
            else df
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        current_range = range(batch_id, batch_id + 1)
        if self._finished(current_range):
            # The batch is already committed, but the stream's state only advances if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            storage.write_once(
                batch_df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("long")),
                self._location(current_range),
            )
        group_size = self._fan_in
        while current_range.stop % group_size == 0:
            batch_ids = range(current_range.stop - group_size, current_range.stop)
            storage.write_once(
                self._merged(self._covering(batch_ids, group_size // self._fan_in)),
                self._location(batch_ids),
            )
            group_size *= self._fan_in


def run_streams(
    *tables: StreamTable,
    interval: str | None = None,
    watch: Callable[[], None] | None = None,
) -> DataFrame:
    """Run the streams until they have caught up, or with an ``interval`` until stopped; return the first table.

    If one stream fails, the others are stopped too. ``watch`` is called at the start and then every ten minutes.
    """
    with ExitStack() as stack:
        queries, next_watch_time = [], time.monotonic()
        for table in tables:
            queries.append(table.start(interval))
            stack.callback(queries[-1].stop)
        while queries:
            if watch and time.monotonic() >= next_watch_time:
                watch()
                next_watch_time = time.monotonic() + _WATCH_INTERVAL_SECONDS
            queries = [query for query in queries if not query.awaitTermination(1)]
    return tables[0].read()
