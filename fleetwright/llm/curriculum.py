"""Weighted data mixing with a curriculum schedule.

A source's *schedule* gives its relative weight at evenly spaced knots from the start to the end of training, with
linear interpolation in between. Its integral, scaled to the source's target, is the cumulative demand: the number
of words required from that source up to each point. Documents are sampled in shuffled order for each epoch.
Inverting the cumulative demand at a document's midpoint gives its position, and a range sort by position
interleaves all sources.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.llm.arrays import struct_array
from fleetwright.llm.frames import (
    group_count,
    deduplicate_by_key,
    checkpoint,
    checkpoint_with_metrics,
    salted_join,
    text_column,
    rebatch_by_text_size,
    with_computed,
)
from fleetwright.llm.words import Words
from fleetwright.operators.ordered import number_rows

_UNIFORM_SCHEDULE = (1.0, 1.0)


@dataclass(frozen=True)
class SourceWeight:
    """A source's overall mixture weight and its schedule over training."""

    weight: float
    schedule: tuple[float, ...] = _UNIFORM_SCHEDULE


def assign_weights_round_robin(
    documents: DataFrame, source_weights: Sequence[SourceWeight]
) -> DataFrame:
    """Build a plan that assigns ``source_weights`` round-robin to sources in code point order, nulls last."""
    sources = checkpoint(
        documents.select("source")
        .distinct()
        .withColumns({"all": F.lit(0), "last": F.isnull("source")})
    )
    numbered = number_rows(sources, ["all"], ["last", "source"], "number")
    index = (F.col("number") - 1) % len(source_weights)
    weights = F.lit([float(entry.weight) for entry in source_weights])
    schedules = F.lit(
        [[float(knot) for knot in entry.schedule] for entry in source_weights]
    )
    return numbered.select(
        "source", weights[index].alias("weight"), schedules[index].alias("schedule")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        struct_array(size=Words.split(batch["text"]).counts)
        for batch in rebatch_by_text_size(batches)
    )


def _validate_plan(plan: DataFrame) -> DataFrame:
    """Return one sanitized row per source, with the source wrapped in a ``key`` struct for null-safe joins."""

    def is_valid_weight(value: Column) -> Column:
        return F.coalesce((value >= 0) & (value < math.inf), F.lit(False))

    weight = F.col("weight").cast("double")
    schedule = F.col("schedule").cast("array<double>")
    is_valid_schedule = (
        (F.size(schedule) > 1)
        & F.forall(schedule, is_valid_weight)
        & (F.array_max(schedule) > 0)
    )
    entry = F.struct(
        F.when(is_valid_weight(weight), weight).alias("weight"),
        F.when(is_valid_schedule, schedule)
        .otherwise(F.lit(list(_UNIFORM_SCHEDULE)))
        .alias("schedule"),
    )
    return (
        plan.groupBy(F.struct("source").alias("key"))
        .agg(F.max(entry).alias("share"))
        .select("key", "share.*")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: raise words per unit weight until uncapped sources absorb the remainder."""
    cap = max_epochs * F.col("source_size")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * F.col("weight")
        uncapped_weight, capped_words, capped_count = sources.agg(
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.sum(F.when(is_capped, cap)),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or capped_count == prev_capped_count:
            return sources.withColumn(
                "target",
                F.least(cap.cast("double"), words_per_weight * F.col("weight")),
            )
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_capped_count = capped_count


def _cumulative_demand(schedule: Column) -> Column:
    """Integrate a schedule from its start to each knot, using the trapezoidal rule with unit spacing."""
    areas = F.transform(
        F.slice(schedule, 2, F.size(schedule)), lambda knot, i: (schedule[i] + knot) / 2
    )
    initial = F.array(F.lit(0.0)).cast("array<double>")
    return F.aggregate(
        areas,
        initial,
        lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area),
    )


def _with_position(df: DataFrame, fraction: Column) -> DataFrame:
    """Add the training ``position`` (0 to 1) at which the row's source reaches ``fraction`` of its total demand."""
    schedule = F.col("schedule")
    demand = F.col("demand")
    area = F.col("area")
    segment = F.col("stretch")
    num_segments = F.size(schedule) - 1
    segment_index = F.size(
        F.filter(F.slice(demand, 2, num_segments - 1), lambda x: x < area)
    )
    df = df.withColumn("area", fraction * F.element_at(demand, -1)).withColumn(
        "stretch", segment_index
    )
    # Demand within a segment is rate * x + slope * x ** 2 / 2. This root formula is numerically stable near slope 0.
    rate = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    remainder = area - demand[segment]
    offset = F.try_divide(
        2 * remainder,
        rate + F.sqrt(F.greatest(rate * rate + 2 * slope * remainder, F.lit(0.0))),
    )
    return df.withColumn(
        "position",
        (segment + F.least(F.coalesce(offset, F.lit(0.0)), F.lit(1.0))) / num_segments,
    )


class Curriculum:
    """Mixes documents (``doc_id``, ``text``, ``source``) using a ``plan`` (``source``, ``weight``, ``schedule``).

    Sizes are word counts of the full text, split on ASCII whitespace. ``budget`` times the total word count is
    allocated to sources by weight. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed. A document copy is sampled if its midpoint falls within the target, so a source deviates from its
    target by at most half a document. Documents within a source are ordered by a hash of ``seed``, id and epoch, so
    results are deterministic regardless of partitioning.

    Text that is null or has no words has size 0 and is never sampled. A null source is treated as a regular source.
    A source that is missing from the plan, or has a null, negative or non-finite weight, gets no allocation. A
    schedule must consist of at least two finite, non-negative numbers with a positive sum; otherwise it defaults to
    uniform. Rows with a null id are dropped. Documents are deduplicated by id and plan rows by source, keeping the
    greatest row. Empty input produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        plan: DataFrame,
        budget: float,
        max_epochs: int,
        seed: int = 0,
    ) -> None:
        if budget < 0 or max_epochs < 1:
            raise ValueError(
                "the budget must not be negative, and max_epochs must be at least 1"
            )
        self._max_epochs, self._seed = max_epochs, seed
        self._documents = deduplicate_by_key(documents, "doc_id", "text", "source")
        keyed_docs = self._documents.select(
            "doc_id", F.struct("source").alias("key"), "text"
        )
        sizes = with_computed(
            keyed_docs, [text_column()], _count_words, "size long"
        ).drop("text")
        self._sizes, metrics = checkpoint_with_metrics(
            sizes, words=F.sum("size"), documents=F.count("*")
        )
        self._slice_bits = group_count(
            documents.sparkSession, metrics["documents"]
        ).bit_length()
        sources = self._sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources = checkpoint(
            sources.join(_validate_plan(plan), "key", "left").fillna({"weight": 0.0})
        )
        self._sources = _allocate_budget(sources, budget * metrics["words"], max_epochs)

    def positions(self) -> DataFrame:
        """Return one row per sampled copy: ``doc_id``, ``size``, zero-based ``epoch`` and ``position`` (0 to 1)."""
        # Compute running word counts within hash-range buckets so that no task has to sort an entire source.
        copies = (
            self._sizes.filter(F.col("size") > 0)
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.lit(self._max_epochs - 1)))
            )
            .withColumn(
                "draw",
                F.xxhash64(F.lit(self._seed), "epoch", F.col("doc_id").cast("long")),
            )
            .withColumn("slice", F.shiftright("draw", 64 - self._slice_bits))
        )
        bucket_key = ["key", "epoch", "slice"]
        bucket_offset = F.sum("words").over(
            Window.partitionBy("key").orderBy("epoch", "slice")
        ) - F.col("words")
        buckets = (
            copies.groupBy(bucket_key)
            .agg(F.sum("size").alias("words"))
            .withColumn("before", bucket_offset)
            .join(
                self._sources.withColumn(
                    "demand", _cumulative_demand(F.col("schedule"))
                ),
                "key",
            )
            .filter(F.col("before") < F.col("target"))
        )
        running_total = F.sum("size").over(
            Window.partitionBy(bucket_key).orderBy("draw", "doc_id")
        )
        copies_with_offsets = copies.withColumn("so_far", running_total).join(
            buckets, bucket_key
        )
        midpoint = F.col("before") + F.col("so_far") - F.col("size") / 2
        sampled = copies_with_offsets.filter(midpoint < F.col("target"))
        return _with_position(sampled, midpoint / F.col("target")).select(
            "doc_id", "size", "epoch", "position"
        )

    def summary(self) -> DataFrame:
        """Return one row per document with its total sampled word count (``taken``) and its ``positions``.

        Also includes ``doc_id``, ``size``, ``source``, and the source's ``source_size`` and ``target``.
        """
        positions = F.sort_array(F.collect_list("position")).alias("positions")
        sample_stats = (
            self.positions()
            .groupBy("doc_id")
            .agg(F.sum("size").alias("taken"), positions)
        )
        enriched = salted_join(
            self._sizes,
            self._sources.select("key", "source_size", "target"),
            "key",
            "doc_id",
        )
        return enriched.join(sample_stats, "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "key.source",
            F.coalesce("positions", F.array()).alias("positions"),
        )

    def ordered(self) -> DataFrame:
        """Return the sampled copies with all columns, range-sorted by ``position``, ``doc_id`` and ``epoch``.

        Existing ``epoch`` and ``position`` columns are overwritten.
        """
        documents = self._documents.drop("epoch", "position")
        sampled = documents.join(
            checkpoint(self.positions().drop("size")).hint("shuffle_hash"), "doc_id"
        )
        return sampled.orderBy("position", "doc_id", "epoch")
