"""Span-level language identification for mixed-language text.

A word is a run of letters and marks in a single script. The script restricts the candidates to languages that use
it, and a naive Bayes model over hashed character n-grams scores the word for each candidate. Viterbi decoding then
assigns a language to every word, with a penalty for each language switch.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.arrays import (
    pack_binary_array,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    python_strings,
    runs,
    struct_array,
)
from fleetwright.llm.frames import (
    TEXT_BATCH_BYTES,
    text_column,
    rebatch_by_text_size,
    with_computed,
)

UNDETERMINED = "und"
# Unicode names of the recognized scripts. Letters from all other scripts share one fallback script code.
SCRIPTS = tuple(
    "Latin Greek Cyrillic Armenian Hebrew Arabic Syriac Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu "
    "Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Cherokee Khmer Mongolian Hiragana "
    "Katakana Han".split()
)
# Together, these two limits cap the model weights at 128 MiB.
MAX_LANGUAGES = 256
_FEATURE_BITS = 17

_NUM_FEATURES = 2**_FEATURE_BITS
_NUM_SCRIPT_CODES = len(SCRIPTS) + 2
_MAX_NGRAM_LENGTH = 4
# Interpolation weight given to an n-gram's mean probability across all languages.
_SMOOTHING = 0.02
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_FRACTION = 0.01
# The maximum per-word penalty for a candidate language, and the fixed per-word penalty for a non-candidate.
_MAX_LOG_LIKELIHOOD_RATIO = 8.0
_EXCLUSION_PENALTY = 1000.0
# Limits the Viterbi lattice size: bytes of text per batch times the number of languages.
_LATTICE_BYTES = 8 * 1024**2
_UTF32 = "utf-32-le"
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, stop: long, lang: string>>"


@cache
def _script_ranges() -> tuple[np.ndarray, np.ndarray]:
    """Return the script of every code point, run-length encoded as (codes, lengths). Non-word characters get 0."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode(_UTF32, "surrogatepass")
    )
    patterns = [
        r"\p{L}+",
        *(rf"[\p{{Script={name}}}&&[\p{{L}}\p{{M}}]]+" for name in SCRIPTS),
    ]
    codes = np.zeros(len(characters), np.uint8)
    for code, pattern in enumerate(patterns, 1):
        for match in regex.finditer(pattern, characters, regex.VERSION1):
            codes[match.start() : match.end()] = code
    offsets = runs(codes)
    return codes[offsets[:-1]], np.diff(offsets)


class _ScriptWords:
    """A batch of texts tokenized into dictionary-encoded, single-script words with their positions."""

    def __init__(self, texts: pa.Array, script_lookup: np.ndarray) -> None:
        has_letter = regex.compile(r"\p{L}").search
        padded_texts = [
            f"{text} " if has_letter(text) else " " for text in python_strings(texts)
        ]
        text_offsets = lengths_to_offsets([len(text) for text in padded_texts])
        code_points = np.frombuffer("".join(padded_texts).encode(_UTF32), np.uint32)
        scripts = script_lookup[code_points]
        run_offsets = runs(scripts)
        is_word = scripts[run_offsets[:-1]] > 0
        starts = run_offsets[:-1][is_word]
        self.offsets = np.searchsorted(starts, text_offsets)
        self.text = offsets_to_row_indices(self.offsets)
        self.script = scripts[starts]
        self.length = np.diff(run_offsets)[is_word]
        self.start = starts - text_offsets[self.text]
        encoded = (
            pack_binary_array(run_offsets, code_points)
            .filter(is_word)
            .dictionary_encode()
        )
        self.entry = encoded.indices.to_numpy()
        self._entries = encoded.dictionary

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield the hashed n-grams of the distinct words, lowercased and space-padded, as a ragged array.

        N-grams that would cross a word boundary map to the padding index ``_NUM_FEATURES``.
        """
        space = " ".encode(_UTF32)
        padded = (
            space
            + (2 * space).join(self._entries.to_numpy(zero_copy_only=False))
            + space * (_MAX_NGRAM_LENGTH + 1)
        )
        code_points = np.frombuffer(
            padded.decode(_UTF32).lower().encode(_UTF32), np.uint32
        )
        offsets = np.flatnonzero(code_points == ord(" "))[
            : 2 * len(self._entries) + 1 : 2
        ]
        remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            offsets[-1]
        )
        hashes = np.zeros(offsets[-1], np.uint64)
        for n in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes + code_points[n : n + offsets[-1]]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            yield offsets, np.where(
                remaining_chars > n,
                (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64),
                _NUM_FEATURES,
            )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the state path for each sequence that maximizes total ``scores`` minus ``switch_penalty`` per switch.

    Rows are steps and columns are states. Sequences are decoded as one batch, sorted by descending length. Ties
    prefer staying in the same state, then the lowest state index.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    starts = offsets[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()

    # Score of the best path ending in each state, relative to the best path overall at that step.
    lattice = np.empty_like(scores)
    relative_scores = np.zeros((len(starts), scores.shape[1]), scores.dtype)
    for step, num_active in enumerate(active_counts):
        rows = starts[:num_active] + step
        relative_scores = np.maximum(relative_scores[:num_active], -switch_penalty)
        relative_scores += scores.take(rows, axis=0)
        relative_scores -= np.maximum.reduce(relative_scores, axis=1, keepdims=True)
        lattice[rows] = relative_scores

    path = lattice.argmax(axis=1)
    prefers_same_state = lattice >= -switch_penalty
    for step in range(len(active_counts) - 1, 0, -1):
        rows = starts[: active_counts[step]] + (step - 1)
        next_states = path[rows + 1]
        is_self_transition = prefers_same_state[rows, next_states]
        path[rows[is_self_transition]] = next_states[is_self_transition]
    return path


def _score_words(
    words: _ScriptWords, weights: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood in every language, relative to its best candidate.

    A word in a script with no candidates penalizes all languages equally, so it does not affect their ranking.
    """
    scores = sum(
        np.add.reduceat(weights.take(features, axis=0), offsets[:-1])
        for offsets, features in words.grams()
    )
    scripts = np.zeros(len(scores), np.uint8)
    scripts[words.entry] = words.script
    is_candidate = candidates[scripts]
    scores -= np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
    return np.where(
        is_candidate,
        np.maximum(scores, -_MAX_LOG_LIKELIHOOD_RATIO),
        -_EXCLUSION_PENALTY,
    ).take(words.entry, axis=0)


def _build_predictions(
    words: _ScriptWords, scores: np.ndarray, labels: pa.Array, switch_penalty: float
) -> pa.Array:
    """Return the language, score and spans of each text. The last entry in ``labels`` is for texts with no words."""
    path = viterbi(scores, words.offsets, switch_penalty)
    span_offsets = runs(words.text, path)
    first_word = span_offsets[:-1]
    last_word = span_offsets[1:] - 1
    text_idx = words.text[first_word]
    lang_idx = path[first_word]
    span_scores = np.add.reduceat(scores, first_word, dtype=np.float64)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    letter_counts = np.add.reduceat(words.length, first_word)

    num_texts = len(words.offsets) - 1
    lang_scores = np.zeros((num_texts, scores.shape[1]))
    np.add.at(
        lang_scores,
        (text_idx, lang_idx),
        letter_counts * odds[np.arange(len(first_word)), lang_idx] / odds.sum(axis=1),
    )
    total_letters = np.bincount(text_idx, letter_counts, num_texts)
    start = words.start[first_word]
    stop = words.start[last_word] + words.length[last_word]
    spans = struct_array(start=start, stop=stop, lang=labels.take(lang_idx))
    return struct_array(
        lang_pred=labels.take(
            np.where(total_letters > 0, lang_scores.argmax(axis=1), len(labels) - 1)
        ),
        score=np.minimum(lang_scores.max(axis=1) / np.maximum(total_letters, 1), 1.0),
        spans=list_array(np.searchsorted(text_idx, np.arange(num_texts + 1)), spans),
    )


def _count_features(words: _ScriptWords) -> np.ndarray:
    """Return the n-gram feature counts concatenated with the word counts per script."""
    word_counts = np.bincount(words.entry)
    ngram_counts = sum(
        np.bincount(
            features, np.repeat(word_counts, np.diff(offsets)), _NUM_FEATURES + 1
        )
        for offsets, features in words.grams()
    )
    return np.concatenate(
        [
            ngram_counts[:_NUM_FEATURES],
            np.bincount(words.script, minlength=_NUM_SCRIPT_CODES),
        ]
    ).astype(np.int64)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Naive Bayes classifier over ``languages``, with per-language feature ``weights`` and per-script ``candidates``."""

    languages: tuple[str, ...]
    weights: np.ndarray
    candidates: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, documents_per_language: int = 10_000
    ) -> "LanguageModel":
        """Train a model on the full ``text`` and the ``lang`` label of the documents.

        Languages with more than ``documents_per_language`` rows are downsampled to about that many by hashing the
        text. Texts are deduplicated, so a heavily repeated text can neither exceed that limit nor dominate its
        language. Rows with a null language or no letters are ignored. More than 256 languages raise ``ValueError``.
        A model with no languages labels every text as undetermined.
        """
        labelled_df = documents.select(
            F.col("lang").cast("string"), text_column()
        ).dropna(subset="lang")
        doc_counts = dict(
            labelled_df.groupBy("lang")
            .count()
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"a model can tell at most {MAX_LANGUAGES} languages apart"
            )
        languages = list(doc_counts)
        script_ranges = _script_ranges()

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            script_lookup = np.repeat(*script_ranges)
            for batch in rebatch_by_text_size(batches):
                lang_ids = batch["language"].to_numpy()
                for lang_id in set(lang_ids):
                    counts = _count_features(
                        _ScriptWords(
                            batch["text"].filter(lang_ids == lang_id), script_lookup
                        )
                    )
                    nonzero = np.flatnonzero(counts)
                    yield pa.record_batch(
                        {
                            "cell": nonzero * len(languages) + lang_id,
                            "count": counts[nonzero],
                        }
                    )

        lang_id = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        ).alias("language")
        doc_count = F.get(
            F.lit(list(doc_counts.values())).cast("array<long>"),
            F.col("language").cast("int"),
        )
        is_sampled = F.pmod(F.xxhash64("text"), doc_count) < documents_per_language
        sample_df = labelled_df.select(lang_id, "text").filter(is_sampled).distinct()
        sparse_counts = (
            sample_df.mapInArrow(count_features, "cell long, count long")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        counts = np.zeros((_NUM_FEATURES + _NUM_SCRIPT_CODES, len(languages)))
        counts.ravel()[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
        observed_ids = np.flatnonzero(counts.any(axis=0))
        return cls._from_counts(
            tuple(languages[i] for i in observed_ids),
            *np.split(counts[:, observed_ids], [_NUM_FEATURES]),
        )

    @classmethod
    def _from_counts(
        cls,
        languages: tuple[str, ...],
        ngram_counts: np.ndarray,
        script_counts: np.ndarray,
    ) -> "LanguageModel":
        probs = ngram_counts / ngram_counts.sum(axis=0)
        mean_probs = probs.sum(axis=1, keepdims=True) / max(len(languages), 1)
        lift = np.divide(
            probs, mean_probs, out=np.ones_like(probs), where=mean_probs > 0
        )
        # Each letter is covered by n-grams of every length, so scale the weights to count it only once.
        weights = np.log((1 - _SMOOTHING) * lift + _SMOOTHING) / _MAX_NGRAM_LENGTH
        candidates = script_counts >= _MIN_SCRIPT_FRACTION * script_counts.sum(axis=0)
        return cls(
            languages,
            np.ascontiguousarray(np.pad(weights, ((0, 1), (0, 0))), np.float32),
            candidates,
        )

    def predict(self, documents: DataFrame, switch_penalty: float = 10.0) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans`` columns, predicted from each row's full ``text`` only.

        Each span has a ``lang`` and a zero-based code point range from ``start`` to ``stop`` (exclusive). A
        language's score is the fraction of letters in its spans, weighted by the model's confidence in each span.
        ``lang_pred`` is the top-scoring language, with ties going to the first in code point order. Text that is
        null or has no letters gets ``und``, a score of 0 and no spans. Existing columns with these names are
        replaced, and all input rows are preserved.
        """
        if not self.languages:
            fallback = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
                f"struct<{_PREDICTION_SCHEMA}>"
            )
            return documents.withColumns(
                {name: fallback[name] for name in ("lang_pred", "score", "spans")}
            )
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.weights, self.candidates)
        )
        labels = [*self.languages, UNDETERMINED]
        script_ranges = _script_ranges()
        batch_bytes = min(TEXT_BATCH_BYTES, _LATTICE_BYTES // len(self.languages))

        def label_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
            script_lookup = np.repeat(*script_ranges)
            for batch in rebatch_by_text_size(batches, batch_bytes):
                words = _ScriptWords(batch["text"], script_lookup)
                yield _build_predictions(
                    words,
                    _score_words(words, *broadcast_model.value),
                    pa.array(labels),
                    switch_penalty,
                )

        return with_computed(
            documents, [text_column()], label_spans, _PREDICTION_SCHEMA
        )
