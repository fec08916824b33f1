"""Skew-tolerant window operations: row numbering, ranking, running sums, forward fill and as-of joins.

A standard window sorts each group in one task. Here, hot groups are first range-partitioned into slices. Each
slice is processed independently, then combined with a small aggregate of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetwright.functions.numbers import or_zero
from fleetwright.operators.skew import SALT_BUCKETS, HotKeys, Lookup
from fleetwright.sources.storage import materialize

_GROUP = "_group"
_SLICE = "_slice"
_LAST_SLICE = "_last_slice"
_CARRY_IN = "_earlier"
_SAMPLES_PER_SLICE = 20


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class RangeSlices:
    """Range boundaries that split the hot groups of ``rows`` into slices by ascending ``order_by``.

    The boundaries come from a sample, which affects slice balance but never the results. They are
    materialized so that every pass over the rows, and every retried task, uses the same boundaries.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self.keys, self.order = list(keys), list(order_by)
        self._hot = HotKeys(rows, keys)
        if not self._hot:
            return
        stride = min(_SAMPLES_PER_SLICE, self._hot.rows_per_piece)
        sample = self._hot.mark(
            rows.select(*keys, *order_by).sample(
                stride / self._hot.rows_per_piece, seed=0
            )
        )
        boundaries = F.filter(
            F.sort_array(F.collect_list(F.struct(*order_by))),
            lambda _, i: i % stride == stride - 1,
        )
        group_boundaries = (
            sample.filter(F.col(SALT_BUCKETS) > 1)
            .groupBy(F.struct(*keys).alias(_GROUP))
            .agg(boundaries.alias("_cuts"))
        )
        self._cuts = Lookup(group_boundaries, [_GROUP], bounded=True)
        self._most_cuts = self._cuts.table.agg(F.max(F.size("_cuts"))).first()[0] or 0

    def __bool__(self) -> bool:
        return bool(self._hot)

    @property
    def window(self) -> WindowSpec:
        """The ordered window, partitioned by group and slice, or by group alone if no group is hot."""
        return Window.partitionBy([*self.keys, _SLICE] if self else self.keys).orderBy(
            self.order
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice index by binary search over the boundaries. Non-hot groups get slice 0."""
        slice_index = F.col(_SLICE)
        grouped = rows.withColumns({_GROUP: F.struct(*self.keys), _SLICE: F.lit(0)})
        sliced = self._cuts.join(grouped, "left", identity=self.order)
        for step in reversed(
            [2**power for power in range(self._most_cuts.bit_length())]
        ):
            reaches_boundary = F.get("_cuts", slice_index + (step - 1)) <= F.struct(
                *self.order
            )
            sliced = sliced.withColumn(
                _SLICE, slice_index + F.when(reaches_boundary, step).otherwise(0)
            )
        return sliced.withColumn(_LAST_SLICE, F.array_size("_cuts")).drop("_cuts")

    def assign_hot(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`assign`, but return only the rows of hot groups."""
        return self.assign(rows).filter(F.col(_LAST_SLICE).isNotNull())

    def continued(
        self, rows: DataFrame, carry_in: DataFrame, output_col: str, merge_expr: Column
    ) -> DataFrame:
        """Join the ``carry_in`` values from preceding slices, then set ``output_col`` to ``merge_expr``."""
        joined = Lookup(carry_in, [_GROUP, _SLICE], bounded=True).join(
            rows, "left", identity=self.order
        )
        return joined.withColumn(output_col, merge_expr).drop(
            _GROUP, _SLICE, _LAST_SLICE, _CARRY_IN
        )


def _accumulate(
    rows: DataFrame,
    slices: RangeSlices,
    running_expr: Column,
    slice_agg: Column,
    output_col: str,
) -> DataFrame:
    """Set ``output_col`` to ``running_expr`` within a slice, plus ``slice_agg`` summed over preceding slices."""
    if not slices:
        return rows.withColumn(output_col, running_expr)
    prefix_sum = F.sum(_CARRY_IN).over(
        _preceding_frame(Window.partitionBy(_GROUP).orderBy(_SLICE))
    )
    offsets = (
        slices.assign_hot(rows)
        .groupBy(_GROUP, _SLICE)
        .agg(slice_agg.alias(_CARRY_IN))
        .withColumn(_CARRY_IN, prefix_sum)
    )
    sliced = slices.assign(rows).withColumn(output_col, running_expr)
    return slices.continued(
        sliced, offsets, output_col, or_zero(_CARRY_IN) + F.col(output_col)
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group, by ascending ``order_by``."""
    slices = RangeSlices(rows, keys, order_by)
    numbered = _accumulate(
        rows, slices, F.row_number().over(slices.window), F.count("*"), output_col
    )
    return numbered.withColumn(output_col, F.col(output_col).cast("int"))


def running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the cumulative sum of ``value_col`` within each group, by ascending ``order_by``."""
    slices = RangeSlices(rows, keys, order_by)
    return _accumulate(
        rows, slices, F.sum(value_col).over(slices.window), F.sum(value_col), output_col
    )


def _forward_fill_slices(
    rows: DataFrame, slices: RangeSlices, value_col: str, output_col: str
) -> DataFrame:
    last_value = F.last(value_col, ignorenulls=True).over(
        _preceding_frame(slices.window)
    )
    if not slices:
        return rows.withColumn(output_col, last_value)
    # Propagate each slice's last value to later slices, up to and including the next one with a non-null value.
    fill_end = F.coalesce(
        F.lead(_SLICE).over(Window.partitionBy(_GROUP).orderBy(_SLICE)), _LAST_SLICE
    )
    carry_in = (
        slices.assign_hot(rows.filter(F.col(value_col).isNotNull()))
        .groupBy(_GROUP, _SLICE, _LAST_SLICE)
        .agg(F.max_by(value_col, F.struct(*slices.order)).alias(_CARRY_IN))
        .withColumn(
            "_heirs", F.array_remove(F.sequence(_SLICE, fill_end), F.col(_SLICE))
        )
        .select(_GROUP, F.explode("_heirs").alias(_SLICE), _CARRY_IN)
    )
    return slices.continued(
        slices.assign(rows).withColumn(output_col, last_value),
        carry_in,
        output_col,
        F.coalesce(output_col, _CARRY_IN),
    )


def forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` among the group's preceding rows.

    The ``order_by`` columns sort ascending and must uniquely identify each row with a value within its group.
    """
    return _forward_fill_slices(
        rows, RangeSlices(rows, keys, order_by), value_col, output_col
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    output_col: str,
) -> DataFrame:
    """Join each distinct event to its key's latest version at or before the event time, as struct ``output_col``.

    Both inputs must have the columns ``keys``, ``time_col`` and ``tiebreak_col``. Ties on time are resolved by
    the highest ``tiebreak_col``. Events and versions are unioned into one sorted timeline, so an event never
    matches more than one version.
    """
    version_struct = F.struct(
        *(column for column in versions.columns if column not in keys)
    ).alias("_version")
    version_rows = materialize(
        versions.select(
            *keys,
            time_col,
            tiebreak_col,
            F.lit(False).alias("_is_event"),
            version_struct
        )
    )

    def build_timeline(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_is_event", F.lit(True)).unionByName(
            version_rows, allowMissingColumns=True
        )

    # Duplicates barely affect the boundaries, so skip deduplication to avoid a shuffle when computing them.
    slices = RangeSlices(
        build_timeline(events), keys, [time_col, "_is_event", tiebreak_col]
    )
    filled = _forward_fill_slices(
        build_timeline(events.distinct()), slices, "_version", output_col
    )
    return filled.filter("_is_event").drop("_is_event", "_version")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ascending ``order_by``, numbered in ``output_col``."""
    if n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark applies the window group limit in each task before the shuffle, which prevents skew.
        numbered = rows.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        numbered = number_rows(rows, keys, order_by, output_col)
    return numbered.filter(F.col(output_col) <= n)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Each task shuffles at most one row per group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def rank_by_count(rows: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the rank by descending ``count_col``. Ties share a rank and leave gaps.

    Only the distinct counts are sorted globally. Counts that sum to n have fewer than sqrt(2n) + 1 distinct values.
    """
    frequencies = rows.groupBy(count_col).agg(F.count("*").alias("_rows"))
    num_higher = or_zero(
        F.sum("_rows").over(_preceding_frame(Window.orderBy(F.desc(count_col))))
    )
    return Lookup(
        frequencies.select(count_col, (num_higher + 1).alias(output_col)), [count_col]
    ).join(rows)
