"""Word shingle sets and prefix filtering to find candidates for a similarity join.

Two sets with a Jaccard similarity of at least t share one of the first ``size - ceil(t * size) + 1`` shingles of
each, under any global ordering. With the rarest shingles first, most documents have a prefix made up of shingles
unique to that document. Both filters in this module rely on this, and neither produces false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetwright.llm.arrays import (
    pack_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    structured_array,
    runs,
    splitmix64,
    window_hashes,
)
from fleetwright.llm.components import (
    FOREST_SCHEMA,
    connected_components,
    spanning_forest,
    with_component,
)
from fleetwright.llm.frames import checkpoint, rebatch_by_text_size
from fleetwright.llm.postings import (
    PACKET_SCHEMA,
    Exchange,
    bucket_count,
    group_by_key,
    summarise_unique_postings,
)
from fleetwright.llm.words import LOWERCASE_TABLE, Words

# Shingles probed per set, as a multiple of its prefix length. The margin allows for shingles shared with other sets.
_PROBE_MARGIN = Fraction(7, 5)
# ``holders`` is a sum of hashed set ids, so it is equal for all shingles that occur in exactly the same sets.
_SHINGLE_COUNT_DTYPE = np.dtype(
    [
        ("key", np.uint64),
        ("holders", np.uint64),
        ("count", np.int64),
        ("chunk", np.int64),
    ]
)


@dataclass(frozen=True)
class ShingleSettings:
    """The shingle width in words, and the minimum Jaccard similarity for two sets to match."""

    width: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit fingerprints, in a ragged array (offsets, values)."""
        words = Words.split(texts, LOWERCASE_TABLE)
        padded_lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.width), 0
        )
        word_offsets = lengths_to_offsets(padded_lengths)
        padded_hashes = np.zeros(word_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(word_offsets[:-1], words.counts)] = words.hashes()
        shingle_counts = np.maximum(padded_lengths - self.width + 1, 0)
        offsets = lengths_to_offsets(shingle_counts)
        shingles = window_hashes(padded_hashes, self.width)[
            concat_ranges(word_offsets[:-1], shingle_counts)
        ]
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        distinct_idx = runs(shingles, offsets_to_row_indices(offsets))[:-1]
        return np.searchsorted(distinct_idx, offsets), shingles[distinct_idx]

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the maximum number of shingles that can be missing from a matching set."""
        max_distance = 1 - self.threshold
        return sizes * max_distance.numerator // max_distance.denominator

    def links(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check which pairs meet the Jaccard threshold, using integer arithmetic on overlaps and summed sizes."""
        return (
            overlaps * self.threshold.denominator
            >= (size_sums - overlaps) * self.threshold.numerator
        )


def shingle_sets(documents_df: DataFrame, settings: ShingleSettings) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the packed ``shingles``, which are null if the set cannot match another.

    The shingles with the lowest fingerprints are counted across the corpus. A set is pruned if too many of these
    are unique to it to meet the threshold, and its full shingle set is never written or shuffled.
    """
    probe_fraction = min(1, _PROBE_MARGIN * (1 - settings.threshold))
    max_probe_hash = np.uint64(int(probe_fraction * (2**64 - 1)))

    def extract_probe_postings(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        offsets, shingles = settings.sets(batch["text"])
        is_probed = shingles <= max_probe_hash
        return {
            "key": shingles[is_probed],
            "doc_id": batch["doc_id"].to_numpy()[
                offsets_to_row_indices(offsets)[is_probed]
            ],
        }

    def count_unique_postings(postings: np.ndarray) -> pa.Table:
        offsets = runs(postings["doc_id"])
        return pa.table(
            {"doc_id": postings["doc_id"][offsets[:-1]], "unshared": np.diff(offsets)}
        )

    def pack_candidate_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            offsets, shingles = settings.sets(batch["text"])
            sizes = np.diff(offsets)
            is_candidate = (sizes > 0) & (
                batch["unshared"].fill_null(0).to_numpy() <= settings.spare(sizes)
            )
            packed = pc.if_else(
                is_candidate, pack_binary_array(offsets, shingles), None
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_shingles": sizes, "shingles": packed}
            )

    unique_counts_df = checkpoint(
        summarise_unique_postings(
            documents_df,
            extract_probe_postings,
            probe_fraction,
            count_unique_postings,
            "doc_id long, unshared long",
        )
    )
    joined_df = documents_df.join(
        unique_counts_df.hint("shuffle_hash"), "doc_id", "left"
    )
    return joined_df.mapInArrow(
        pack_candidate_sets, "doc_id long, n_shingles long, shingles binary"
    )


def _aggregate_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by key, each carrying its key's totals, and the group offsets."""
    sorted_records, offsets = group_by_key(records)
    for field in ("holders", "count"):
        sorted_records[field] = np.repeat(
            np.add.reduceat(sorted_records[field], offsets[:-1]), np.diff(offsets)
        )
    return sorted_records, offsets


def _prefix_links(
    sets: pa.Table, shared_counts: np.ndarray, settings: ShingleSettings
) -> pa.Table:
    """Build a spanning forest connecting each set to the ``holders`` hash of every shared shingle in its prefix."""
    offsets, shingles = unpack_binary_array(
        sets["shingles"].combine_chunks(), np.uint64
    )
    rarest_first = shared_counts.take(
        np.lexsort((shared_counts["key"], shared_counts["count"]))
    )
    ranks = (
        pc.index_in(shingles, pa.array(rarest_first["key"])).fill_null(-1).to_numpy()
    )
    sorted_keys = np.sort((offsets_to_row_indices(offsets) << 32) | (ranks + 1))
    prefixes = sorted_keys[
        concat_ranges(offsets[:-1], settings.spare(np.diff(offsets)) + 1)
    ]
    set_idx = prefixes >> 32
    prefix_ranks = (prefixes & 0xFFFFFFFF) - 1
    membership_hashes = rarest_first["holders"][prefix_ranks[prefix_ranks >= 0]].astype(
        np.int64
    )
    return spanning_forest(
        sets["class_id"].to_numpy()[set_idx[prefix_ranks >= 0]], membership_hashes
    )


def with_neighbourhood(
    sets_df: DataFrame, total_shingles: int, settings: ShingleSettings
) -> DataFrame:
    """Add a ``neighbourhood`` blocking key, shared by any two matching sets, to distinct sets keyed by ``class_id``.

    Neighbourhoods are the connected components of sets whose prefixes share a shingle, with shingles ordered by
    their exact frequency among these sets. Each chunk of sets looks up each distinct shingle's frequency once.
    """
    exchange = Exchange(
        _SHINGLE_COUNT_DTYPE, bucket_count(sets_df.sparkSession, total_shingles)
    )

    def group_by_chunk() -> GroupedData:
        chunk_id = F.pmod(F.xxhash64("class_id"), F.lit(exchange.buckets))
        return (
            sets_df.select("class_id", "shingles", chunk_id)
            .toDF("class_id", "shingles", "chunk")
            .groupBy("chunk")
        )

    def compute_partial_counts(chunk: pa.Table) -> pa.Table:
        offsets, shingles = unpack_binary_array(
            chunk["shingles"].combine_chunks(), np.uint64
        )
        set_id_hashes = splitmix64(chunk["class_id"].to_numpy())[
            offsets_to_row_indices(offsets)
        ]
        counts, key_offsets = _aggregate_by_key(
            structured_array(
                _SHINGLE_COUNT_DTYPE,
                key=shingles,
                holders=set_id_hashes,
                count=1,
                chunk=chunk["chunk"][0].as_py(),
            )
        )
        partial_counts = counts.take(key_offsets[:-1])
        return pa.table(exchange.pack(partial_counts, partial_counts["key"]))

    def merge_partial_counts(packets: pa.Table) -> pa.Table:
        counts, _ = _aggregate_by_key(exchange.unpack(packets))
        shared_counts = counts.compress(counts["count"] > 1)
        return pa.table(exchange.pack(shared_counts, shared_counts["chunk"]))

    def build_prefix_edges(chunk: pa.Table, packets: pa.Table) -> pa.Table:
        return _prefix_links(chunk, exchange.unpack(packets), settings)

    partial_counts_df = group_by_chunk().applyInArrow(
        compute_partial_counts, PACKET_SCHEMA
    )
    shared_counts_df = checkpoint(
        partial_counts_df.groupBy("bucket").applyInArrow(
            merge_partial_counts, PACKET_SCHEMA
        )
    )
    edges_df = (
        group_by_chunk()
        .cogroup(shared_counts_df.groupBy("bucket"))
        .applyInArrow(build_prefix_edges, FOREST_SCHEMA)
    )
    return with_component(
        sets_df, "class_id", connected_components(edges_df), "neighbourhood"
    )
