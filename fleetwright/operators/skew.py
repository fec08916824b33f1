"""Skew-aware joins for data in which one site, post or zone accounts for a large share of the rows.

Aggregations need no skew handling, because Spark partially aggregates a hot key's rows before the shuffle.
Row-preserving joins do: all rows of a hot key would be shuffled to a single task.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampNTZType

from fleetwright.functions.numbers import or_zero, sum_or_zero
from fleetwright.sources.storage import materialize_with_metrics

# Session config keys: the row count above which a key is hot, and the maximum measured size of a broadcast table.
HOT_KEY_ROWS = "spark.fleetwright.hotKeyRows"
BROADCAST_BYTES = "spark.fleetwright.broadcastBytes"
_DEFAULTS = {HOT_KEY_ROWS: 100_000, BROADCAST_BYTES: 48 * 1024**2}

SALT = "_piece"
SALT_BUCKETS = "_pieces"

_SALT_BUCKETS_PER_PARTITION = 4
# Expected sample count for a key at the hot-key threshold, which keeps its estimate within about 10%.
_SAMPLED_ROWS_PER_HOT_KEY = 200
_FINGERPRINT = "_fingerprint"
_BYTES_PER_ROW = 16
_BYTES_PER_CELL = 8


def _get_int_conf(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


class HotKeys:
    """Detect keys with too many rows for one task and assign each a number of salt buckets.

    Counts are estimated from a sample of the key columns, which affects partitioning but never results.
    Keys are stored as 64-bit hashes, so the list stays small regardless of key length and null keys need no
    special handling. A hash collision only causes a non-skewed key to be salted as well.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._fingerprint = F.xxhash64(*keys)
        threshold = _get_int_conf(rows, HOT_KEY_ROWS)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sample = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(self._fingerprint.alias(_FINGERPRINT))
        )
        counts_df = sample.agg(F.floor(F.count("*") / fraction).alias("rows")).filter(
            F.col("rows") > threshold
        )
        # More than a few salt buckets per shuffle partition would not improve the distribution. This also bounds
        # the collected list: a key outside the top max_buckets is too small to need salting.
        max_buckets = _SALT_BUCKETS_PER_PARTITION * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        counts = dict(
            counts_df.orderBy(F.desc("rows"), _FINGERPRINT).limit(max_buckets).collect()
        )
        self.rows_per_piece = max(threshold, sum(counts.values()) // max_buckets)
        self._pieces = {
            key: math.ceil(count / self.rows_per_piece)
            for key, count in counts.items()
            if count > self.rows_per_piece
        }

    def __bool__(self) -> bool:
        return bool(self._pieces)

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add the salt bucket count for each row's key, which is 1 unless the key is hot."""
        if not self:
            return rows.withColumn(SALT_BUCKETS, F.lit(1).cast("long"))
        bucket_counts = pa.table(
            {
                _FINGERPRINT: list(self._pieces),
                SALT_BUCKETS: list(self._pieces.values()),
            }
        )
        hot_keys_df = F.broadcast(rows.sparkSession.createDataFrame(bucket_counts))
        return (
            rows.join(hot_keys_df, self._fingerprint == F.col(_FINGERPRINT), "left")
            .drop(_FINGERPRINT)
            .fillna({SALT_BUCKETS: 1})
        )

    def split(self, rows: DataFrame, identity: Sequence[str]) -> DataFrame:
        """Salt each row by hashing ``identity``, so that the salt is deterministic across task retries."""
        salt = (
            F.pmod(F.xxhash64(*identity), F.col(SALT_BUCKETS))
            if self
            else F.lit(0).cast("long")
        )
        return self.mark(rows).withColumn(SALT, salt)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return self.mark(rows).withColumn(
            SALT, F.explode(F.sequence(F.lit(0), F.col(SALT_BUCKETS) - 1))
        )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes."""
    fixed_width_types = (BooleanType, NumericType, TimestampNTZType)
    variable_width_cols = (
        F.col(field.name).cast("string")
        for field in rows.schema
        if not isinstance(field.dataType, fixed_width_types)
    )
    overhead = F.lit(_BYTES_PER_ROW + _BYTES_PER_CELL * len(rows.columns)).cast("long")
    return sum(
        (or_zero(F.octet_length(column)) for column in variable_width_cols), overhead
    )


class Lookup:
    """The lookup side of a many-to-one join: a table with one or a few rows per join key.

    The table is checkpointed and measured in one pass; a caller that has already done so passes its ``size``
    in bytes. Tables up to ``spark.fleetwright.broadcastBytes`` are broadcast, which avoids shuffling the
    "many" side. Larger tables use a shuffle join with hot keys salted. The shuffle join is also used when the
    session disables broadcast joins, unless the row count is ``bounded`` regardless of the input data.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        size: float | None = None,
        bounded: bool = False,
    ) -> None:
        if size is None:
            table, metrics = materialize_with_metrics(
                table, size=sum_or_zero(estimate_row_bytes(table))
            )
            size = metrics["size"]
        broadcast_disabled = table.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        self.table, self.keys = table, list(keys)
        self.fits_broadcast = size <= _get_int_conf(table, BROADCAST_BYTES) and (
            bounded or not broadcast_disabled
        )

    @classmethod
    def of_stored(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup from an already materialized table, measuring its size without checkpointing it."""
        return cls(
            table, keys, table.agg(sum_or_zero(estimate_row_bytes(table))).first()[0]
        )

    @classmethod
    def of_large(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup that always takes the salted join path, for a table that grows with the input data."""
        return cls(table, keys, math.inf)

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        identity: Sequence[str] = (),
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table using an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

        ``identity`` lists the columns that distinguish rows with the same key, and defaults to all columns. If
        ``rows`` is expensive to compute, pass its source table as ``origin`` to detect hot keys there instead.
        """
        lookup_df = (
            self.table.select(self.keys)
            if how in ("left_semi", "left_anti")
            else self.table
        )
        if self.fits_broadcast:
            joined_df = rows.join(F.broadcast(lookup_df), self.keys, how)
        elif hot_keys := HotKeys(rows if origin is None else origin, self.keys):
            salted_df = hot_keys.split(rows, identity or rows.columns).drop(
                SALT_BUCKETS
            )
            joined_df = salted_df.join(
                hot_keys.replicate(lookup_df).drop(SALT_BUCKETS),
                [*self.keys, SALT],
                how,
            ).drop(SALT)
        else:
            joined_df = rows.join(lookup_df, self.keys, how)
        ordered_cols = list(dict.fromkeys(rows.columns + joined_df.columns))
        return (
            joined_df
            if joined_df.columns == ordered_cols
            else joined_df.select(ordered_cols)
        )

    def keep(
        self,
        rows: DataFrame,
        identity: Sequence[str] = (),
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows whose key is in the lookup table (left semi join)."""
        return self.join(rows, "left_semi", identity, origin)

    def drop(
        self,
        rows: DataFrame,
        identity: Sequence[str] = (),
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows whose key is null or not in the lookup table (left anti join)."""
        return self.join(rows, "left_anti", identity, origin)

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter with :meth:`keep` if that needs no shuffle, otherwise return all rows. An optimization only."""
        return self.keep(rows) if self.fits_broadcast else rows


def build_site_lookup(rows: DataFrame) -> Lookup:
    """Build a lookup for semi and anti joins on ``site``. ``rows`` must have one row per site."""
    return Lookup(rows.select("site"), ["site"])


def build_membership_lookup(
    members_df: DataFrame, keys: Sequence[str], flag_col: str
) -> Lookup:
    """Build a lookup whose left join sets ``flag_col`` to true on a match and null otherwise. Keys must be unique."""
    return Lookup(members_df.select(*keys, F.lit(True).alias(flag_col)), keys)
