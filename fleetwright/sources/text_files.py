"""Readers for plain text files, such as debug logs and dumps. Invalid UTF-8 bytes become replacement characters.

Spark's file sources skip every file or folder whose name starts with a dot or an underscore. Batch reads load these
hidden files separately, while streams only report them.
"""

import codecs
import logging
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwright.functions.numbers import sum_or_zero
from fleetwright.functions.text import after_prefix
from fleetwright.operators.skew import Lookup
from fleetwright.sources import storage
from fleetwright.sources.file_trees import list_files, open_file, make_seekable_opener

_log = logging.getLogger(__name__)

_BLOCK_KEYS = ["file", "block_start"]
_LINES_DDL = "file STRING, line_no BIGINT, line STRING"
_LINES_PER_BATCH = 256
# Block size, target bytes per task, and the estimated cost of opening a file, counted toward that target.
_BLOCK_BYTES = 1024**2
_TASK_BYTES = 32 * 1024**2
_FILE_OPEN_COST_BYTES = 4 * 1024
# Paths that Spark skips, and the checksum files that Hadoop writes alongside its output.
_HIDDEN_PATH_PATTERN = r"(?:^|/)(?:\.|_[^/=]*(?:/|\z))|\._COPYING_\z"
_CHECKSUM_PATH_PATTERN = r"(?:^|/)\.[^/]*\.crc\z"
# Characters that are not percent-encoded in a file URI.
_URI_SAFE_CHARS = "/:@!$&'()*+,;="


def _list_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    path = F.col("path")
    return list_files(spark, folder).filter(
        path.rlike(_HIDDEN_PATH_PATTERN)
        & ~path.rlike(_CHECKSUM_PATH_PATTERN)
        & (F.col("size") > 0)
    )


def _read_visible_lines(spark: SparkSession, folder: str, ending: str) -> DataFrame:
    """Read non-hidden files, splitting large ones across tasks. Line numbering only combines per-block counts."""
    lines_df = storage.materialize(
        spark.read.text(
            folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=f"*{ending}"
        ).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            "_metadata.file_size",
            F.monotonically_increasing_id().alias("place"),
            "value",
        )
    )
    block_stats_df = lines_df.groupBy(*_BLOCK_KEYS, "file_size").agg(
        F.count("*").alias("lines"),
        F.max("place").alias("last"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
    )
    cumulative_window = Window.partitionBy("file").orderBy("block_start")
    # Counting one newline per line exceeds the file size by one byte when the file has no trailing newline.
    unterminated_line_id = F.when(
        F.sum("bytes").over(cumulative_window) > F.col("file_size"), F.col("last")
    ).alias("unended")
    offsets_df = block_stats_df.select(
        *_BLOCK_KEYS,
        (F.sum("lines").over(cumulative_window) - F.col("last")).alias("shift"),
        unterminated_line_id,
    )

    text = F.make_valid_utf8("value")
    ends_in_crlf = text.endswith("\r") & ~F.col("place").eqNullSafe(F.col("unended"))
    line = F.when(ends_in_crlf, F.left(text, F.length(text) - 1)).otherwise(text)
    joined_df = Lookup(offsets_df, _BLOCK_KEYS).join(lines_df, identity=["place"])
    return joined_df.select(
        "file", (F.col("place") + F.col("shift")).alias("line_no"), line.alias("line")
    )


def _decode_line(line: bytes) -> str:
    return (line[:-1].removesuffix(b"\r") if line.endswith(b"\n") else line).decode(
        errors="replace"
    )


def _read_hidden_lines(spark: SparkSession, root: str, ending: str) -> DataFrame:
    """Read the lines of hidden files, streaming each file in a single task."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_uri = quote(f"{root}/{path}", _URI_SAFE_CHARS)
            with open_file(root, path) as stream:
                numbered_lines = enumerate(map(_decode_line, stream), 1)
                while lines := list(islice(numbered_lines, _LINES_PER_BATCH)):
                    yield pa.record_batch(
                        [[file_uri] * len(lines), *zip(*lines)],
                        ["file", "line_no", "line"],
                    )

    hidden_files_df = _list_hidden_files(spark, root).filter(
        F.col("path").endswith(ending)
    )
    return hidden_files_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).mapInArrow(read_files, _LINES_DDL)


def read_lines(spark: SparkSession, folder: str, ending: str = "") -> DataFrame:
    """Read every ``line`` of the files under ``folder`` whose names end with ``ending``.

    Each row also has its ``line_no``, the ``file`` URI and the file's ``path`` relative to the folder.
    """
    root = storage.qualify_path(spark, folder)
    lines_df = _read_visible_lines(spark, folder, ending).union(
        _read_hidden_lines(spark, root, ending)
    )
    decoded_uri = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    return lines_df.withColumn("path", after_prefix(decoded_uri, f"{root}/"))


def _read_lines_in_range(stream: BinaryIO, start: int, end: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, end)``."""
    if start:
        stream.seek(start - 1)
        stream.readline(end - start + 1)
    data = stream.read(end - stream.tell())
    if data and not data.endswith(b"\n"):
        data += stream.readline()
    return data if start else data.removeprefix(codecs.BOM_UTF8)


def read_blocks(files_df: DataFrame, folder: str) -> DataFrame:
    """Read the uncompressed files in ``files_df`` (``path`` relative to ``folder``, ``size``) in line-aligned blocks.

    Each block has its file's ``path`` and the ``text`` of the lines that begin between its ``start`` byte offset and
    the next block's. Tasks are sized by bytes, not file count: thousands of small files share one task, and a large
    file is split across several.
    """
    spark = files_df.sparkSession
    root = storage.qualify_path(spark, folder)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_seekable = make_seekable_opener(root)
        for batch in batches:
            texts, buffered_bytes = [], 0
            for blocks_read, block in enumerate(batch.to_pylist(), 1):
                with open_seekable(block["path"]) as stream:
                    texts.append(
                        _read_lines_in_range(stream, block["start"], block["end"])
                    )
                buffered_bytes += len(texts[-1])
                if buffered_bytes >= _BLOCK_BYTES or blocks_read == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [
                            *batch[blocks_read - len(texts) : blocks_read].columns,
                            pa.array(texts),
                        ],
                        [*batch.schema.names, "text"],
                    )
                    texts, buffered_bytes = [], 0

    size, start = F.col("size"), F.col("start")
    total_cost_bytes = files_df.agg(sum_or_zero(size + _FILE_OPEN_COST_BYTES)).first()[
        0
    ]
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_cost_bytes // _TASK_BYTES + 1
    )
    block_starts_df = files_df.filter(size > 0).withColumn(
        "start", F.explode(F.sequence(F.lit(0), size - 1, F.lit(_BLOCK_BYTES)))
    )
    ranges_df = block_starts_df.select(
        "path", start, F.least(start + _BLOCK_BYTES, size).alias("end")
    )
    blocks_df = ranges_df.repartition(num_partitions, "path", "start").mapInArrow(
        read_ranges, f"{ranges_df.schema.toDDL()}, text BINARY"
    )
    return blocks_df.select(
        "path", start, F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )


def stream_log_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rotated logs arriving under ``folder``, with the URI as ``log_file`` and the text as ``debug_log``.

    Hidden files are skipped, since writers use hidden names for files that are still being written.
    """
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    files_df = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        F.col("_metadata.file_path").alias("log_file"),
        F.make_valid_utf8("value").alias("debug_log"),
    )


def report_hidden_files(spark: SparkSession, folder: str, reports: str) -> None:
    """Warn if a stream over ``folder`` skips hidden files, and write each distinct listing once under ``reports``."""
    hidden_files_df = _list_hidden_files(spark, folder)
    count, fingerprint = hidden_files_df.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("path")))
    ).first()
    if count:
        report_path = storage.write_once(hidden_files_df, f"{reports}/{fingerprint}")
        _log.warning(
            "%d files below %s have hidden names and are not read; see %s",
            count,
            folder,
            report_path,
        )
