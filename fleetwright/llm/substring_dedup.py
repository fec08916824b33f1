"""Cross-document substring deduplication using sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. Its *anchor* (minimizer) is the minimum hash of the shorter
n-grams inside it, so equal windows have equal anchors, and adjacent windows usually share an anchor.

1. Filter all documents down to candidate *stretches*: runs of text whose anchors occur more than once in the corpus.
2. Count the windows in these stretches by hash. Merge those confirmed to occur in multiple documents into
   maximal passages that always occur in full.
3. Split the passages at anchor boundaries, shard them by anchor, and compile each shard into an automaton.
   Split the stretches the same way and stream each excerpt through the only automaton that can match it.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.arrays import (
    pack_binary_array,
    flatten_bytes,
    reduce_windows,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    structured_array,
    runs,
    struct_array,
    window_hashes,
)
from fleetwright.llm.frames import (
    group_count,
    deduplicate_by_key,
    checkpoint,
    checkpoint_with_metrics,
    text_column,
    rebatch_by_text_size,
    with_computed,
)
from fleetwright.llm.postings import (
    BYTES_PER_WORD,
    PACKET_SCHEMA,
    Exchange,
    bucket_count,
    group_by_key,
    reduce_packets_by_key,
    summarise_unique_postings,
)
from fleetwright.llm.words import Words, build_phrases
from fleetwright.operators.skew import SALT, HotKeys, Lookup

# Longer words are replaced by a digest to bound pattern size. Digests exceed this limit, so they never equal a literal word.
_MAX_WORD_LENGTH = 64
_SPANS_SCHEMA = "spans array<struct<start: int, stop: int>>"
_EXCERPTS_SCHEMA = "doc_id long, start int, text binary"
_LOCATION_FIELDS = [
    ("doc_id", np.int64),
    ("stretch", np.int32),
    ("at", np.int32),
    ("count", np.int64),
]
# ``before`` is the hash of the word preceding every occurrence of a window, or 0 if there is no common predecessor.
_WINDOW_DTYPE = np.dtype(
    [("key", np.uint64), *_LOCATION_FIELDS, ("before", np.uint64), ("recurs", bool)]
)
_RECURRING_WINDOW_DTYPE = np.dtype([*_LOCATION_FIELDS, ("before", bool)])


def _anchor_width(window: int) -> int:
    return math.ceil(window / 3)


def _compute_window_anchors(
    words: Words, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and anchor of each window."""
    width = _anchor_width(window)
    text_idx, word_idx = words.windows(window)
    return (
        text_idx,
        word_idx,
        reduce_windows(window_hashes(hashes, width), window - width + 1, np.minimum)[
            word_idx
        ],
    )


def _span_coverage_mask(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words covered by their text's spans. Spans may overlap."""
    offsets, flat_spans = flatten_lists(spans)
    base = words.offsets[offsets_to_row_indices(offsets)]
    n_bins = len(words.starts) + 1
    n_starts, n_stops = (
        np.bincount(base + flat_spans.field(bound).to_numpy(), minlength=n_bins)
        for bound in ("start", "stop")
    )
    return np.cumsum(n_starts - n_stops)[:-1] > 0


def _hash_long_words(words: pa.Array) -> pa.Array:
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_LENGTH)
    digests = [
        f"sha256:{hashlib.sha256(word).hexdigest()}".encode()
        for word in words.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, pa.binary()))
        if digests
        else words
    )


def _stretches(documents: DataFrame, window: int) -> DataFrame:
    """Return runs of windows with a repeated anchor as ``doc_id``, ``start`` (first word index) and ``text``."""

    def build_anchor_postings(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        words = Words.split(batch["text"])
        text_idx, word_idx, anchors = _compute_window_anchors(
            words, words.hashes(), window
        )
        offsets = runs(text_idx, anchors)
        run_starts = offsets[:-1]
        start = word_idx[run_starts] - words.offsets[text_idx[run_starts]]
        doc_id = batch["doc_id"].to_numpy()[text_idx[run_starts]]
        return {
            "key": anchors[run_starts],
            "doc_id": doc_id,
            "start": start,
            "stop": start + np.diff(offsets),
        }

    def collect_unique_spans(postings: np.ndarray) -> pa.Table:
        offsets = runs(postings["doc_id"])
        spans = list_array(
            offsets, struct_array(start=postings["start"], stop=postings["stop"])
        )
        return pa.table({"doc_id": postings["doc_id"][offsets[:-1]], "spans": spans})

    def extract_stretches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.split(batch["text"])
            text_idx, word_idx = words.windows(window)
            is_candidate = ~_span_coverage_mask(words, batch["spans"])[word_idx]
            text_idx = text_idx[is_candidate]
            word_idx = word_idx[is_candidate]
            offsets = runs(text_idx, word_idx - np.arange(len(word_idx)))
            text_idx = text_idx[offsets[:-1]]
            word_idx = word_idx[offsets[:-1]]
            stretch_text = build_phrases(
                _hash_long_words(words.values()),
                word_idx,
                np.diff(offsets) + window - 1,
            )
            start = (word_idx - words.offsets[text_idx]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "start": start,
                    "text": stretch_text,
                }
            )

    postings_per_word = 2 / (window - _anchor_width(window) + 2)
    schema = f"doc_id long, {_SPANS_SCHEMA}"
    unique_spans = checkpoint(
        summarise_unique_postings(
            documents,
            build_anchor_postings,
            postings_per_word,
            collect_unique_spans,
            schema,
            ("start", "stop"),
        )
    )
    return documents.join(
        unique_spans.hint("shuffle_hash"), "doc_id", "left"
    ).mapInArrow(extract_stretches, _EXCERPTS_SCHEMA)


def _combine_windows_by_key(windows: np.ndarray) -> np.ndarray:
    """Reduce windows to one record per key, with its first location and aggregates over all occurrences."""
    sorted_windows, offsets = group_by_key(windows)
    group_starts = offsets[:-1]
    group_sizes = np.diff(offsets)

    def is_group_min(values: np.ndarray) -> np.ndarray:
        return values == np.repeat(
            np.minimum.reduceat(values, group_starts), group_sizes
        )

    in_first_document = is_group_min(sorted_windows["doc_id"])
    position = sorted_windows["stretch"] + sorted_windows["at"]
    combined = sorted_windows.compress(
        is_group_min(
            np.where(in_first_document, position, np.iinfo(position.dtype).max)
        )
    )
    combined["count"] = np.add.reduceat(sorted_windows["count"], group_starts)
    combined["recurs"] = np.logical_or.reduceat(
        sorted_windows["recurs"] | ~in_first_document, group_starts
    )
    combined["before"] *= np.logical_and.reduceat(
        is_group_min(sorted_windows["before"]), group_starts
    )
    return combined


def _merge_windows(windows: np.ndarray, window: int) -> pa.Table:
    """Merge the first occurrences of recurring windows into passage spans, grouped by stretch.

    A window is merged with the previous one if their counts are equal and it always follows the same word.
    """
    windows = windows.take(
        np.lexsort((windows["stretch"] + windows["at"], windows["doc_id"]))
    )
    run_key = windows["at"] - np.arange(len(windows))
    offsets = runs(
        windows["doc_id"],
        windows["stretch"],
        run_key,
        windows["count"],
        np.cumsum(~windows["before"]),
    )
    first_windows = windows.take(offsets[:-1])
    spans = struct_array(
        start=first_windows["at"],
        stop=(first_windows["at"] + np.diff(offsets) + window - 1).astype(np.int32),
    )
    stretch_offsets = runs(first_windows["doc_id"], first_windows["stretch"])
    doc_id, start = (
        first_windows[field][stretch_offsets[:-1]] for field in ("doc_id", "stretch")
    )
    return pa.table(
        {"doc_id": doc_id, "start": start, "spans": list_array(stretch_offsets, spans)}
    )


def _passages(stretches: DataFrame, text_bytes: int, window: int) -> DataFrame:
    """Return each recurring passage's ``text`` with the ``doc_id`` and ``start`` of its first occurrence."""
    n_buckets = bucket_count(stretches.sparkSession, text_bytes / BYTES_PER_WORD)
    key_exchange = Exchange(_WINDOW_DTYPE, n_buckets)
    doc_exchange = Exchange(_RECURRING_WINDOW_DTYPE, n_buckets)

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.split(batch["text"])
            hashes, (text_idx, word_idx) = words.hashes(), words.windows(window)
            position = word_idx - words.offsets[text_idx]
            location = {
                "doc_id": batch["doc_id"].to_numpy()[text_idx],
                "stretch": batch["start"].to_numpy()[text_idx],
                "at": position,
            }
            key = window_hashes(hashes, window)[word_idx]
            prev_hash = hashes[word_idx - 1] * (position > 0)
            windows = _combine_windows_by_key(
                structured_array(
                    _WINDOW_DTYPE, key=key, count=1, before=prev_hash, **location
                )
            )
            yield key_exchange.pack(windows, windows["key"])

    def merge_windows(packets: pa.Table) -> pa.Table:
        return _merge_windows(doc_exchange.unpack(packets), window)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words, (offsets, spans) = Words.split(batch["text"]), flatten_lists(
                batch["spans"]
            )
            stretch_idx = offsets_to_row_indices(offsets)
            start = spans.field("start").to_numpy()
            stop = spans.field("stop").to_numpy()
            text = build_phrases(
                words.values(), words.offsets[stretch_idx] + start, stop - start
            )
            start = batch["start"].to_numpy()[stretch_idx] + start
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(stretch_idx),
                    "start": start,
                    "text": text,
                }
            )

    window_packets = stretches.mapInArrow(pack_windows, PACKET_SCHEMA)
    recurring = reduce_packets_by_key(
        window_packets,
        key_exchange,
        _combine_windows_by_key,
        itemgetter("recurs"),
        doc_exchange,
    )
    spans = checkpoint(
        recurring.groupBy("bucket").applyInArrow(
            merge_windows, f"doc_id long, start int, {_SPANS_SCHEMA}"
        )
    )
    return stretches.join(spans.hint("shuffle_hash"), ["doc_id", "start"]).mapInArrow(
        extract_passages, _EXCERPTS_SCHEMA
    )


def _split_at_anchors(
    df: DataFrame, window: int, most_windows: int | None = None
) -> DataFrame:
    """Split texts into runs of windows sharing an ``anchor``; ``marks`` holds each run's window hashes."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.split(batch["text"])
            hashes = words.hashes()
            text_idx, word_idx, anchors = _compute_window_anchors(words, hashes, window)
            position = word_idx - words.offsets[text_idx]
            offsets = (
                runs(text_idx, anchors, position // most_windows)
                if most_windows
                else runs(text_idx, anchors)
            )
            run_starts = offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx[run_starts]),
                    "start": (
                        batch["start"].to_numpy()[text_idx[run_starts]]
                        + position[run_starts]
                    ).astype(np.int32),
                    "text": build_phrases(
                        words.values(),
                        word_idx[run_starts],
                        np.diff(offsets) + window - 1,
                    ),
                    "anchor": anchors[run_starts].view(np.int64),
                    "marks": list_array(
                        offsets, window_hashes(hashes, window)[word_idx].view(np.int64)
                    ),
                }
            )

    return df.mapInArrow(
        split_batches, f"{_EXCERPTS_SCHEMA}, anchor long, marks array<long>"
    )


def _match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build an automaton from each shard's patterns and match its excerpts. Patterns must precede excerpts."""
    automaton, current_shard = None, None
    for batch in rebatch_by_text_size(batches):
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        matches = []
        for (shard, is_excerpt), rows in groupby(
            zip(*columns, strict=True), itemgetter(0, 1)
        ):
            if shard != current_shard:
                automaton = ahocorasick.Automaton()
                current_shard = shard
            if not is_excerpt:
                for _, _, part, doc_id, _, text in rows:
                    automaton.add_word(
                        f" {text.decode('latin-1')} ",
                        (part, doc_id, text.count(b" ") + 1),
                    )
            elif len(automaton):
                automaton.make_automaton()
                for _, _, part, doc_id, start, text in rows:
                    excerpt = f" {text.decode('latin-1')} "
                    for end, (pattern_part, first_doc_id, length) in automaton.iter(
                        excerpt
                    ):
                        if pattern_part == part:
                            stop = start + excerpt.count(" ", 0, end)
                            matches.append((doc_id, stop - length, stop, first_doc_id))
        values = np.array(matches, np.int64).reshape(-1, 4).T
        yield pa.record_batch(list(values), ["doc_id", "start", "stop", "first_doc_id"])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Remove each word covered by a span, along with its trailing whitespace."""
    for batch in rebatch_by_text_size(batches):
        words, (byte_offsets, data) = Words.split(batch["text"]), flatten_bytes(
            batch["text"]
        )
        removed_idx = np.flatnonzero(_span_coverage_mask(words, batch["spans"]))
        text_idx = np.searchsorted(words.offsets, removed_idx, side="right") - 1
        start = words.starts[removed_idx]
        stop = np.minimum(
            np.append(words.starts, len(data))[removed_idx + 1],
            byte_offsets[text_idx + 1],
        )
        boundaries = np.concatenate(
            [[0], np.column_stack([start, stop]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_offsets = np.searchsorted(removed_idx, words.offsets)
        cleaned = pack_binary_array(
            byte_offsets - lengths_to_offsets(stop - start)[removed_offsets],
            data[keep_mask],
        ).view(pa.string())
        cleaned = pc.if_else(batch["text"].is_valid(), cleaned, None)
        yield struct_array(
            text=cleaned, n_words=words.counts, n_removed=np.diff(removed_offsets)
        )


class RepeatedPassages:
    """Find and remove passages of at least ``window`` words shared by multiple documents (``doc_id``, ``text``).

    Words are split on ASCII whitespace and compared exactly. Texts are never truncated, and passages that repeat
    only within one document are ignored. A null text has no words. Rows with a null id are dropped, and duplicate
    ids are resolved by keeping the row with the greatest text. Empty input produces empty results.
    ``shard_bytes`` is the approximate size of the pattern text per automaton and does not affect the results.
    """

    def __init__(
        self, documents: DataFrame, window: int = 50, shard_bytes: int = 64 * 1024
    ) -> None:
        if window < 1:
            raise ValueError("a window needs at least one word")
        self._documents = deduplicate_by_key(documents, "doc_id", "text")
        self._window = window
        self._shard_bytes = shard_bytes
        texts = self._documents.select(F.col("doc_id").cast("long"), text_column())
        self._stretches, metrics = checkpoint_with_metrics(
            _stretches(texts, window), bytes=F.sum(F.length("text"))
        )
        self._passages = _passages(self._stretches, metrics["bytes"], window)

    def passages(self) -> DataFrame:
        """Return each passage's ``first_doc_id``, ``start`` in that document and ``text``; words over 64 bytes are hashed.

        Each recurring window belongs to exactly one passage, so passages overlap where their occurrences differ.
        """
        return self._passages.select(
            F.col("doc_id").alias("first_doc_id"), "start", text_column()
        )

    def occurrences(self) -> DataFrame:
        """Return each match's ``doc_id``, word range ``start`` to ``stop`` (exclusive) and ``first_doc_id``."""
        patterns = _split_at_anchors(
            self._passages, self._window, most_windows=self._window
        )
        patterns = patterns.withColumn("marks", F.slice("marks", 1, 1))
        patterns, metrics = checkpoint_with_metrics(
            patterns, bytes=F.sum(F.length("text"))
        )

        # If an anchor has too many patterns for one automaton, partition them by the hash of their first window.
        n_parts = F.ceil(F.sum(F.length("text")) / self._shard_bytes).alias("parts")
        oversized_anchors = Lookup(
            patterns.groupBy("anchor").agg(n_parts).filter(F.col("parts") > 1),
            ["anchor"],
        )
        target_parts = F.array_distinct(
            F.transform("marks", lambda window_hash: F.pmod(window_hash, "parts"))
        )
        part = F.explode(
            F.when(F.col("parts").isNotNull(), target_parts).otherwise(
                F.array(F.lit(0))
            )
        )
        patterns, excerpts = (
            oversized_anchors.join(df, "left", ["doc_id", "start"]).withColumn(
                "part", part
            )
            for df in (patterns, _split_at_anchors(self._stretches, self._window))
        )

        # Salt anchors with too many excerpts for one task, and replicate their patterns for each salt value.
        hot_keys = HotKeys(excerpts, ["anchor", "part"])
        n_shards = max(
            math.ceil(metrics["bytes"] / self._shard_bytes),
            group_count(patterns.sparkSession),
        )
        shard = F.pmod(F.xxhash64("anchor", "part", SALT), F.lit(n_shards)).alias(
            "shard"
        )
        sharded_patterns, sharded_excerpts = (
            df.select(
                shard,
                F.lit(is_excerpt).alias("is_excerpt"),
                "part",
                "doc_id",
                "start",
                "text",
            )
            for df, is_excerpt in (
                (hot_keys.replicate(patterns), False),
                (hot_keys.split(excerpts, ["doc_id", "start"]), True),
            )
        )
        partitioned = (
            sharded_patterns.union(sharded_excerpts)
            .repartition("shard")
            .sortWithinPartitions("shard", "is_excerpt")
        )
        return partitioned.mapInArrow(
            _match_shards, "doc_id long, start long, stop long, first_doc_id long"
        )

    def removed(self) -> DataFrame:
        """Return the documents after removing every window that also occurs in a document with a smaller id.

        Words are removed with their trailing whitespace. Other text and nulls are preserved. Adds or replaces
        ``n_words`` (original word count) and ``n_removed`` (removed word count); other columns are unchanged.
        """
        duplicates = self.occurrences().filter(F.col("first_doc_id") < F.col("doc_id"))
        spans = checkpoint(
            duplicates.groupBy("doc_id").agg(
                F.collect_list(F.struct("start", "stop")).alias("spans")
            )
        )
        joined = self._documents.join(
            spans.hint("shuffle_hash"),
            self._documents["doc_id"] == spans["doc_id"],
            "left",
        )
        inputs = [text_column(), spans["spans"]]
        cleaned = with_computed(
            joined, inputs, _remove_spans, "text string, n_words long, n_removed long"
        )
        return cleaned.drop(spans["doc_id"], spans["spans"])
