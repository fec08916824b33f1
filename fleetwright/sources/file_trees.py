"""List and write directory trees of regular files, distributing the work across executors.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore, and its writers
generate their own file names. Neither behaviour suits site directories or dump files.
"""

import io
import os
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.sources import storage

_ENTRY_DDL = "path STRING, is_folder BOOLEAN, size BIGINT, mtime TIMESTAMP_NTZ"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "mtime": pa.timestamp("us"),
    }
)
_ENTRIES_PER_BATCH = 10_000

_Entry = tuple[str, bool, int | None, int | None]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def open_file(root_uri: str, path: str) -> io.BufferedReader:
    """Open a file under ``root_uri``, decompressing it based on its extension."""
    filesystem, root_path = _resolve_filesystem(root_uri)
    return io.BufferedReader(filesystem.open_input_stream(f"{root_path}/{path}"))


def make_seekable_opener(root_uri: str) -> Callable[[str], io.BufferedReader]:
    """Return a function that opens files under ``root_uri`` for random access, without decompression."""
    filesystem, root_path = _resolve_filesystem(root_uri)
    return lambda path: io.BufferedReader(
        filesystem.open_input_file(f"{root_path}/{path}")
    )


def _list_children(filesystem: fs.FileSystem, directory: str) -> Iterator[_Entry]:
    """Yield the subdirectories and regular files directly in ``directory``, skipping symbolic links."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(fs.FileSelector(directory)):
            yield info.base_name, not info.is_file, info.size, info.mtime_ns and info.mtime_ns // 1000
        return
    with os.scandir(directory) as entries:
        for entry in entries:
            if entry.is_dir(follow_symlinks=False):
                yield entry.name, True, None, None
            elif entry.is_file(follow_symlinks=False):
                file_stat = entry.stat()
                yield entry.name, False, file_stat.st_size, file_stat.st_mtime_ns // 1000


def _walk(
    filesystem: fs.FileSystem, root_path: str, start_dir: str, dir_budget: int
) -> Iterator[_Entry]:
    """Yield the files under ``start_dir``. Subdirectories beyond the first ``dir_budget`` are yielded unvisited."""
    pending_dirs = [start_dir]
    while pending_dirs:
        directory = pending_dirs.pop()
        for name, is_dir, size, mtime in _list_children(
            filesystem, f"{root_path}/{directory}"
        ):
            if is_dir and dir_budget > 0:
                dir_budget -= 1
                pending_dirs.append(f"{directory}{name}/")
            else:
                yield f"{directory}{name}{'/' if is_dir else ''}", is_dir, size, mtime


def list_files(
    spark: SparkSession, root: str, folders_per_visit: int = 64
) -> DataFrame:
    """Recursively list the relative ``path``, ``size`` and ``mtime`` (UTC) of every regular file under ``root``.

    Each task descends into a limited number of directories. The rest are repartitioned for the next pass, so a
    large subtree is never left to a single task.
    """
    uri = storage.qualify_path(spark, root)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = _resolve_filesystem(uri)
        start_dirs = (
            start_dir for batch in batches for start_dir in batch["path"].to_pylist()
        )
        entries = (
            entry
            for start_dir in start_dirs
            for entry in _walk(filesystem, root_path, start_dir, folders_per_visit)
        )
        while batch_entries := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*batch_entries)],
                schema=_ENTRY_ARROW_SCHEMA,
            )

    files = None
    pending_dirs = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while True:
        entries_df = pending_dirs.mapInArrow(list_partition, _ENTRY_DDL)
        listing, metrics = storage.materialize_with_metrics(
            entries_df, unopened=F.count_if("is_folder")
        )
        new_files = listing.filter(~F.col("is_folder")).drop("is_folder")
        files = new_files if files is None else files.unionByName(new_files)
        if not metrics["unopened"]:
            return files
        num_partitions = min(metrics["unopened"], spark.sparkContext.defaultParallelism)
        pending_dirs = (
            listing.filter("is_folder")
            .select("path")
            .repartition(num_partitions, "path")
        )


def write_files(chunks: DataFrame, root: str) -> None:
    """Write each ``path`` under the new directory ``root``, concatenating its ``text`` chunks in ``position`` order.

    Chunks are streamed to a temporary file that is renamed once complete, so a lost or retried task never leaves
    a partial file at the final path.
    """
    spark = chunks.sparkSession
    uri = storage.qualify_path(spark, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = _resolve_filesystem(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["text"].to_pylist())
        )
        for path, file_chunks in groupby(rows, key=itemgetter(0)):
            temp_path = f"{root_path}.drafts/{uuid.uuid4().hex}"
            final_path = f"{root_path}/{path}"
            for file_path in (temp_path, final_path):
                filesystem.create_dir(file_path.rpartition("/")[0])
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                for _, text in file_chunks:
                    stream.write(text)
            filesystem.move(temp_path, final_path)
        yield from ()

    filesystem, root_path = _resolve_filesystem(uri)
    filesystem.create_dir(root_path)
    sorted_chunks = chunks.repartition("path").sortWithinPartitions("path", "position")
    encoded_chunks = sorted_chunks.select(
        "path", F.col("text").cast("binary").alias("text")
    )
    encoded_chunks.mapInArrow(write_partition, "path STRING").write.format("noop").mode(
        "append"
    ).save()
