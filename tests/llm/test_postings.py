"""Tests for packed records under key skew: hot keys must not exhaust task memory or change results."""

import random

import numpy as np

from fleetwright.llm.arrays import structured_array
from fleetwright.llm.frames import TASK_RECORDS_KEY
from fleetwright.llm.postings import Exchange, group_by_key
from fleetwright.llm.substring_dedup import RepeatedPassages
from tests.llm.support import create_documents_df, generate_words
from tests.support import as_multiset, session_settings

COUNTS_DTYPE = np.dtype([("key", np.uint64), ("count", np.int64)])


def aggregate_key_counts(key_batches, expected_keys):
    """Return the count per key and the number of records passed to each combiner call."""
    exchange = Exchange(COUNTS_DTYPE, buckets=1)
    combiner_input_sizes = []

    def sum_by_key(records):
        combiner_input_sizes.append(len(records))
        sorted_records, offsets = group_by_key(records)
        return structured_array(
            COUNTS_DTYPE,
            key=sorted_records["key"][offsets[:-1]],
            count=np.add.reduceat(sorted_records["count"], offsets[:-1]),
        )

    packed_batches = (
        exchange.pack(structured_array(COUNTS_DTYPE, key=keys, count=1), keys)
        for keys in key_batches
    )
    return (
        dict(exchange.fold(packed_batches, sum_by_key, expected_keys).tolist()),
        combiner_input_sizes,
    )


def test_hot_keys_are_aggregated_incrementally():
    counts, combiner_input_sizes = aggregate_key_counts(
        (np.arange(10) for _ in range(500)), expected_keys=20
    )
    assert counts == dict.fromkeys(range(10), 500)
    assert max(combiner_input_sizes) <= 2 * 20 + 10


def test_underestimated_cardinality_keeps_all_keys_with_linear_work():
    counts, combiner_input_sizes = aggregate_key_counts(
        np.split(np.arange(5000), 500), expected_keys=20
    )
    assert counts == dict.fromkeys(range(5000), 1)
    assert sum(combiner_input_sizes) <= 3 * 5000


def test_passage_repeated_in_every_batch_is_reported_once(spark):
    rng = random.Random(1)
    passage = generate_words(rng, 12)
    texts = {
        n: " ".join([f"before{n}", *passage, f"after{n}"])
        for n in rng.sample(range(150), 150)
    }
    with session_settings(
        spark,
        {TASK_RECORDS_KEY: "10", "spark.sql.execution.arrow.maxRecordsPerBatch": "2"},
    ):
        actual = as_multiset(
            RepeatedPassages(create_documents_df(spark, texts), window=6).passages()
        )
    assert actual == as_multiset([(0, 1, " ".join(passage))])
