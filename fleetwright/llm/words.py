"""Vectorised tokenisation of text batches, without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetwright.llm.arrays import (
    pack_binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)

# Translation tables normalise each byte before tokenisation. Bytes mapped to a space are word delimiters.
CASE_SENSITIVE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    (
        byte
        if byte > 0x7F or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in LOWERCASE_TABLE
)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts. Text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1]`` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation_table: bytes = CASE_SENSITIVE_TABLE
    ) -> "Words":
        """Find each word's start and stop byte offsets in the concatenated texts. A null text has no words."""
        byte_offsets, raw = flatten_bytes(texts)
        data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        in_word = data != ord(" ")
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, stops, np.searchsorted(starts, byte_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        return pack_binary_array(
            lengths_to_offsets(self.stops - self.starts),
            self.data[self.data != ord(" ")],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values().dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``width`` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )


def build_phrases(words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build each phrase by joining ``lengths[i]`` words from index ``starts[i]`` with single spaces."""
    phrase_words = list_array(
        lengths_to_offsets(lengths), words.take(concat_ranges(starts, lengths))
    )
    return pc.binary_join(phrase_words, b" ")
