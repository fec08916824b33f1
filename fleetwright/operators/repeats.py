"""Deduplicate redelivered rows in batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct value of ``keys``. Rows with the same keys must be exact duplicates.

    Streams keep every key in state indefinitely, so duplicates are dropped however late they arrive.
    """
    keys = list(keys)
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "at", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("at", "min")]
            )["at_min"]
            yield batch.take(first_indices.combine_chunks())

    # Unlike batch queries, streams do no map-side deduplication, so a heavily duplicated key would overload one task.
    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
