"""Byte-level BPE encoding and decoding using DuckDB queries within each Spark partition.

Texts are pre-tokenized into words with the tokenizer's regex. Words missing from the partition's cache are exploded
into (token, position) rows. A recursive CTE joins these to the merge table and merges each word's leftmost
lowest-ranked pair until no merge applies. Decoding joins ids to the vocabulary and concatenates their bytes in order.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from contextlib import closing

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.llm.arrays import (
    pack_binary_array,
    unpack_binary_array,
    flatten_bytes,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_by_size,
    python_strings,
    struct_array,
)
from fleetwright.llm.frames import text_column, rebatch_by_text_size, with_computed
from fleetwright.sources.storage import read_metadata_file

# Pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODE_BATCH_BYTES = 1024**2
_DECODE_BATCH_TOKENS = 100_000
_MAX_CACHED_WORDS = 400_000
# The query scans a word once per merge, so longer words use an equivalent heap-based implementation.
_MAX_SQL_WORD_LENGTH = 256

# Each row also stores the next token to avoid a window function per iteration. A merged token's id is its rank.
_MERGE_SQL = """
WITH RECURSIVE state(word, position, token, following, finished) AS (
    SELECT word, position, token, following, false FROM letters
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((rank::BIGINT << 32) | position) AS pair
            FROM state JOIN merges ON token = merges.head AND following = merges.tail
            WHERE NOT finished
            GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INTEGER AS merged, (pair & 4294967295)::INTEGER AS place FROM lowest
        )
        SELECT word,
               CASE WHEN position > place THEN position - 1 ELSE position END,
               CASE WHEN position = place + 1 THEN merged ELSE token END,
               CASE WHEN position = place - 1 THEN merged ELSE following END,
               place IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT finished AND position IS DISTINCT FROM place
    )
)
SELECT word, token FROM state WHERE finished ORDER BY word, position
"""
_DECODE_SQL = """
SELECT sequence, unhex(string_agg(digits, '' ORDER BY position)) AS bytes, count(*) AS known
FROM ids JOIN vocabulary USING (token)
GROUP BY sequence
"""


def _connect(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open a private, single-threaded, in-memory database with the given tables and disk spilling disabled."""
    conn = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    for name, table in tables.items():
        conn.from_arrow(table).create(name)
    return conn


def _merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    token_stops = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    heap = [
        (ranks[pair], i, i + 2)
        for i in range(len(word) - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)

    def push_candidate(start: int, stop: int) -> None:
        if (rank := ranks.get(word[start:stop])) is not None:
            heapq.heappush(heap, (rank, start, stop))

    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = token_stops[start]
        if 0 < middle < stop and token_stops[middle] == stop:
            token_stops[start], token_stops[middle], prev_starts[stop] = stop, 0, start
            if start > 0:
                push_candidate(prev_starts[start], stop)
            if stop < len(word):
                push_candidate(start, token_stops[stop])
    return [ranks[word[start:stop]] for start, stop in enumerate(token_stops) if stop]


class _Encoder:
    """Per-partition text encoder with a bounded word cache."""

    def __init__(
        self, ranks: Mapping[bytes, int], merges: pa.Table, pattern: str
    ) -> None:
        self._ranks = ranks
        self._database = _connect(merges=merges)
        self._pattern = regex.compile(pattern)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        # An in-vocabulary word encodes to a single token, even if no sequence of merges produces it.
        self._words = pa.array(list(ranks))
        self._tokens = list_array(
            np.arange(len(ranks) + 1), np.fromiter(ranks.values(), np.int32)
        )

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array, ``(offsets, ids)``."""
        words_per_text = [
            self._pattern.findall(text, concurrent=False)
            for text in python_strings(texts)
        ]
        text_offsets, words = flatten_lists(
            pa.array(words_per_text, pa.list_(pa.string()))
        )
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        word_offsets, ids = flatten_lists(
            self._tokens_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return word_offsets[text_offsets], ids.to_numpy()

    def _tokens_of(self, words: pa.Array) -> pa.Array:
        # Hashing the few requested words and probing with the cached ones is cheaper than the reverse.
        request_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        lookup_idx = np.full(len(words), -1)
        lookup_idx[request_idx[request_idx >= 0]] = np.flatnonzero(request_idx >= 0)
        is_long = pc.binary_length(words).to_numpy() > _MAX_SQL_WORD_LENGTH
        short_idx = np.flatnonzero((lookup_idx < 0) & ~is_long)
        long_idx = np.flatnonzero((lookup_idx < 0) & is_long)
        lookup_idx[np.concatenate([short_idx, long_idx])] = len(
            self._words
        ) + np.arange(len(short_idx) + len(long_idx))

        long_word_tokens = [
            _merge_long_word(word, self._ranks)
            for word in words.take(long_idx).to_pylist()
        ]
        new_tokens = [
            self._contract(words.take(short_idx)),
            pa.array(long_word_tokens, self._tokens.type),
        ]
        tokens = pa.concat_arrays([self._tokens, *new_tokens])
        if len(self._words) < len(self._ranks) + _MAX_CACHED_WORDS:
            self._words = pa.concat_arrays([self._words, words.take(short_idx)])
            self._tokens = tokens[: len(self._words)]
        return tokens.take(lookup_idx)

    def _contract(self, words: pa.Array) -> pa.Array:
        offsets, data = flatten_bytes(words)
        word_idx = offsets_to_row_indices(offsets)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        positions = np.arange(len(data)) - offsets[word_idx]
        columns = {
            "word": word_idx.astype(np.int32),
            "position": positions.astype(np.int32),
            "token": tokens,
        }
        self._database.register(
            "letters", pa.table(columns | {"following": next_tokens})
        )
        result = self._database.sql(_MERGE_SQL).to_arrow_table()
        counts = np.bincount(result["word"].to_numpy(), minlength=len(words))
        return list_array(lengths_to_offsets(counts), result["token"].combine_chunks())


def _decode(
    conn: duckdb.DuckDBPyConnection, lengths: np.ndarray, ids: np.ndarray | pa.Array
) -> pa.Array:
    sequence_ids = np.arange(len(lengths), dtype=np.int32)
    positions = np.arange(len(ids), dtype=np.int32)
    conn.register(
        "ids",
        pa.table(
            {
                "sequence": np.repeat(sequence_ids, lengths),
                "position": positions,
                "token": ids,
            }
        ),
    )
    result = conn.sql(_DECODE_SQL).to_arrow_table()
    result = result.take(pc.index_in(sequence_ids, result["sequence"]))
    all_in_vocab = result["known"].fill_null(0).to_numpy() == lengths
    return pc.if_else(
        all_in_vocab, result["bytes"].combine_chunks().fill_null(b""), None
    )


class ByteBpe:
    """Byte-level BPE tokenizer defined by a token-to-rank mapping, with no special tokens.

    The vocabulary and merge table are broadcast to executors. Their size depends only on the ranks: about 2 MB
    for 50,000 tokens.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or regex.compile(pattern).groups
        ):
            raise ValueError(
                "every single byte needs a rank, and the pattern must not have capturing groups"
            )
        self._ranks, self._pattern = dict(ranks), pattern
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._merges = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T), ["head", "tail", "rank"]
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        name: str,
        folder: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> "ByteBpe":
        """Load a tokenizer from a rank file in ``folder`` or ``$TOKENIZER_DIR``.

        Each line holds a Base64-encoded token and its rank. A folder without a URI scheme is treated as a local
        path on the calling machine.
        """
        folder = folder or os.environ["TOKENIZER_DIR"]
        base_uri = folder if ":/" in folder else f"file://{os.path.abspath(folder)}"
        lines = map(
            str.split, read_metadata_file(spark, f"{base_uri}/{name}").splitlines()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def encode(self, df: DataFrame, packed: bool = False) -> DataFrame:
        """Tokenize ``text`` without truncation into ``ids``: an array or, if ``packed``, little-endian uint32 bytes.

        Null or empty text produces no ids. Rank ties are broken by merging the leftmost pair first. Invalid UTF-8
        is treated as U+FFFD. An existing ``ids`` column is overwritten; all other columns and all rows are preserved.
        """
        broadcast_tables = df.sparkSession.sparkContext.broadcast(
            (self._ranks, self._merges)
        )
        pattern = self._pattern

        def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
            with closing(_Encoder(*broadcast_tables.value, pattern)) as encoder:
                for batch in rebatch_by_text_size(batches, _ENCODE_BATCH_BYTES):
                    offsets, ids = encoder.encode(batch["text"])
                    encoded = (
                        pack_binary_array(offsets, ids.astype("<u4"))
                        if packed
                        else list_array(offsets, ids)
                    )
                    yield struct_array(ids=encoded)

        return with_computed(
            df,
            [text_column()],
            encode_texts,
            "ids binary" if packed else "ids array<int>",
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids``, in packed or array form, into a binary ``decoded`` column.

        Empty ``ids`` decode to empty bytes. The result is null if ``ids`` is null, or if any id is null, truncated or
        out of vocabulary. An existing ``decoded`` column is overwritten; all other columns and all rows are preserved.
        """
        token_ids = np.fromiter(self._ranks.values(), np.int32)
        hex_tokens = [token.hex() for token in self._ranks]
        broadcast_vocab = df.sparkSession.sparkContext.broadcast(
            pa.table({"token": token_ids, "digits": hex_tokens})
        )
        packed = df.select("ids").dtypes[0][1] == "binary"

        def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
            with _connect(vocabulary=broadcast_vocab.value) as conn:
                for batch in batches:
                    offsets, ids = (
                        unpack_binary_array(batch["ids"], "<i4")
                        if packed
                        else flatten_lists(batch["ids"])
                    )
                    lengths = np.diff(offsets)
                    for chunk in slice_by_size(lengths, _DECODE_BATCH_TOKENS):
                        decoded = _decode(
                            conn,
                            lengths[chunk],
                            ids[offsets[chunk.start] : offsets[chunk.stop]],
                        )
                        yield struct_array(
                            decoded=pc.if_else(
                                batch["ids"][chunk].is_valid(), decoded, None
                            )
                        )

        ids = F.when(F.length("ids") % 4 == 0, F.col("ids")) if packed else F.col("ids")
        return with_computed(df, [ids.alias("ids")], decode_ids, "decoded binary")
