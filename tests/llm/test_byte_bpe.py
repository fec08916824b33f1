"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from fleetwright.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from fleetwright.llm.queries import RANK_FILE, token_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    with_clashing_columns,
)
from tests.support import as_dict, as_multiset, read_snapshot_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(1)
    fragments = [
        *" \n\t\r\x1c\x85\xa0\u2003\u200b'sltdeaé7²٣!🙂漢я\u0301",
        "  ",
        "<|endoftext|>",
    ]
    texts = (
        ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
        + 2 * EDGE_CASE_TEXTS
        + [" " * 999 + "x", "=" * 5000]
    )
    texts += [
        "".join(rng.choices("etaoin", k=length)) for length in (255, 256, 257, 30_000)
    ]
    tokenizer = ByteBpe(ranks)
    reference_encode = build_tiktoken_encoder(ranks)
    input_df = with_clashing_columns(
        table(spark, [(text,) for text in texts], "text string")
    )
    result_df = tokenizer.decode(tokenizer.encode(input_df)).select(
        "text", "ids", "decoded", "position"
    )
    assert as_multiset(result_df) == as_multiset(
        (text, reference_encode(text or ""), (text or "").encode(), "extra")
        for text in texts
    )


def test_merges_one_leftmost_pair_at_a_time_with_arbitrary_ranks(spark):
    rng = random.Random(2)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randrange(2, 7))).encode() for _ in range(60)
    )
    shuffled_ranks = BYTE_RANKS | {
        token: rank for rank, token in enumerate(tokens, 256)
    }
    texts = dict(
        enumerate(
            "".join(rng.choices("ab", k=rng.choice([3, 6, 40, 300])))
            for _ in range(200)
        )
    )
    reference_encode = build_tiktoken_encoder(shuffled_ranks)
    actual = as_dict(
        ByteBpe(shuffled_ranks).encode(create_documents_df(spark, texts)),
        "doc_id",
        "ids",
    )
    assert actual == {doc_id: reference_encode(text) for doc_id, text in texts.items()}


def test_invalid_token_ids_decode_to_null(spark):
    tokenizer = ByteBpe(BYTE_RANKS)
    id_lists = [[255, 0], [], None, [97, None], [97, 999], [-1]]
    decoded_df = tokenizer.decode(
        table(spark, [(ids,) for ids in id_lists], "ids array<long>")
    )
    assert as_multiset(decoded_df) == as_multiset(
        zip(id_lists, [b"\xff\0", b"", None, None, None, None], strict=True)
    )
    packed_df = table(spark, [(b"a\0\0\0",), (b"a\0\0",)], "ids binary")
    assert as_multiset(tokenizer.decode(packed_df).select("decoded")) == as_multiset(
        [(b"a",), (None,)]
    )


def test_handles_invalid_utf8_and_empty_input_and_rejects_incomplete_vocabulary(spark):
    # The text is intentionally invalid UTF-8.
    tokenizer = ByteBpe(BYTE_RANKS)
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff").cast("string").alias("text")
    )
    assert tokenizer.encode(invalid_utf8_df).select("ids").first().ids == list(
        "a\ufffd".encode()
    )
    assert (
        tokenizer.decode(tokenizer.encode(create_documents_df(spark, {}))).collect()
        == []
    )
    with pytest.raises(ValueError):
        ByteBpe({b"a": 0})


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, ranks):
    reference_encode = build_tiktoken_encoder(ranks)
    expected = []
    for row in read_snapshot_rows(sample_dir, "documents"):
        ids = reference_encode(row["text"] or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (row["text"] or "").encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in payloads),
            )
        )
    assert as_multiset(token_round_trip(spark, sample_dir)) == as_multiset(expected)
