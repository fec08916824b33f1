"""Packed shuffle for workloads that emit one small record for nearly every word of a corpus.

A Spark row per record would cost several times the record's size. Instead, each task hash-partitions its records
and emits one row per bucket (a packet), with the records packed into a binary value. A map-side combine limits
skew: even a hot key that occurs in a third of all documents reaches its bucket only once per batch. The reducer
combines records incrementally, so its memory scales with its distinct keys rather than the number of batches.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.llm.arrays import (
    pack_binary_array,
    unpack_binary_array,
    structured_array,
    runs,
    splitmix64,
)
from fleetwright.llm.frames import task_records, rebatch_by_text_size

PACKET_SCHEMA = "bucket long, records binary"
# Typical word length including the separator, used to estimate record counts from text size.
BYTES_PER_WORD = 6

# Reduces records to one per key. Must give the same result on partially combined input.
Combine = Callable[[np.ndarray], np.ndarray]


def bucket_count(spark: SparkSession, expected_records: float) -> int:
    """Return the fewest buckets that each fit in a task and use all cores. More would only shrink the packets."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(expected_records / task_records(spark)),
    )


@dataclass(frozen=True)
class Exchange:
    """Packs records of one structured ``dtype`` into ``PACKET_SCHEMA`` rows, and unpacks them."""

    dtype: np.dtype
    buckets: int

    def pack(self, records: np.ndarray, partition_keys: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per non-empty bucket. ``partition_keys`` must be non-negative."""
        bucket_ids = (partition_keys % self.buckets).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        offsets = runs(bucket_ids[order])
        packed = pack_binary_array(offsets, records.take(order))
        return pa.record_batch(
            {
                "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
                "records": packed,
            }
        )

    def to_documents(self, records: np.ndarray) -> pa.RecordBatch:
        """Project ``records`` to this exchange's fields and pack them, hash-partitioned by ``doc_id``."""
        projected = structured_array(
            self.dtype, **{name: records[name] for name in self.dtype.names}
        )
        return self.pack(projected, splitmix64(records["doc_id"]))

    def unpack(self, packets: pa.Table) -> np.ndarray:
        """Unpack the packets into a single array of records."""
        return unpack_binary_array(packets["records"].combine_chunks(), self.dtype)[1]

    def fold(
        self, packets: Iterable[pa.RecordBatch], combine: Combine, expected_keys: int
    ) -> np.ndarray:
        """Reduce packets to one record per key, buffering about twice that many however often keys repeat."""
        buffer, capacity = [], 2 * expected_keys
        for batch in packets:
            if sum(map(len, buffer)) > capacity:
                buffer = [combine(np.concatenate(buffer))]
                capacity = max(capacity, 2 * len(buffer[0]))
            buffer.append(unpack_binary_array(batch["records"], self.dtype)[1])
        return combine(np.concatenate(buffer))


def reduce_packets_by_key(
    packets_df: DataFrame,
    key_exchange: Exchange,
    combine: Combine,
    predicate: Callable[[np.ndarray], np.ndarray],
    doc_exchange: Exchange,
) -> DataFrame:
    """Reduce the records in ``packets_df`` by key, filter them with ``predicate`` and repack them by ``doc_id``."""
    expected_keys = task_records(packets_df.sparkSession)

    def reduce_bucket(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reduced = key_exchange.fold(packets, combine, expected_keys)
        yield doc_exchange.to_documents(reduced.compress(predicate(reduced)))

    return packets_df.groupBy("bucket").applyInArrow(reduce_bucket, PACKET_SCHEMA)


def group_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by ``key``, and the offsets of each run of equal keys."""
    sorted_records = records.take(np.argsort(records["key"]))
    return sorted_records, runs(sorted_records["key"])


def _combine_postings(postings: np.ndarray) -> np.ndarray:
    sorted_postings, offsets = group_by_key(postings)
    deduplicated = sorted_postings.take(offsets[:-1])
    deduplicated["shared"] |= np.diff(offsets) > 1
    return deduplicated


def summarise_unique_postings(
    documents_df: DataFrame,
    extract_postings: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    postings_per_word: float,
    summarise: Callable[[np.ndarray], pa.Table],
    schema: str,
    payload_fields: tuple[str, ...] = (),
) -> DataFrame:
    """Find the postings whose key occurs exactly once in the corpus, and summarise them by document.

    ``extract_postings`` returns a batch's postings as the columns ``key``, ``doc_id`` and the int32
    ``payload_fields``. ``summarise`` receives all unique postings for a bucket of documents, without the keys and
    sorted by ``doc_id``. Partitioning depends only on record values, so task retries are deterministic regardless
    of batch boundaries.
    """
    text_bytes = documents_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = bucket_count(
        documents_df.sparkSession, postings_per_word * text_bytes / BYTES_PER_WORD
    )
    value_fields = [
        ("doc_id", np.int64),
        *((name, np.int32) for name in payload_fields),
    ]
    key_exchange = Exchange(
        np.dtype([("key", np.uint64), *value_fields, ("shared", bool)]), n_buckets
    )
    doc_exchange = Exchange(np.dtype(value_fields), n_buckets)

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            postings = _combine_postings(
                structured_array(key_exchange.dtype, **extract_postings(batch))
            )
            yield key_exchange.pack(postings, postings["key"])

    def summarise_documents(packets: pa.Table) -> pa.Table:
        postings = doc_exchange.unpack(packets)
        return summarise(postings.take(np.argsort(postings["doc_id"])))

    packets_df = documents_df.select("doc_id", "text").mapInArrow(
        pack_postings, PACKET_SCHEMA
    )
    unique_postings_df = reduce_packets_by_key(
        packets_df,
        key_exchange,
        _combine_postings,
        lambda postings: ~postings["shared"],
        doc_exchange,
    )
    return unique_postings_df.groupBy("bucket").applyInArrow(
        summarise_documents, schema
    )
