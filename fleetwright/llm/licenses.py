"""License notice detection using a positional inverted index of rare terms.

Each template term is weighted by its inverse document frequency (IDF) in the corpus. A template is indexed by just
enough of its rarest terms that any match reaching the minimum score must contain one of them (prefix filtering).
Each occurrence of such a term gives a candidate start position. A candidate matches if enough of the template's
terms appear at their expected relative positions and all of its key phrases match exactly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.arrays import list_array, lengths_to_offsets, runs, struct_array
from fleetwright.llm.frames import text_column, rebatch_by_text_size, with_computed
from fleetwright.llm.license_templates import STANDARD_TEMPLATES, Template
from fleetwright.llm.words import ALPHANUMERIC_TABLE, Words

_ROUNDING_TOLERANCE = 1e-9
_SCHEMA = "n_words long, notices array<struct<label: string, word: long, score: double, template: long>>"


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(ALPHANUMERIC_TABLE).split()


class _Postings:
    """Positional index of vocabulary terms in a batch of texts. Positions are word offsets across the whole batch."""

    def __init__(self, texts: pa.Array, vocabulary: Sequence[bytes]) -> None:
        self.words = Words.split(texts, ALPHANUMERIC_TABLE)
        terms = (
            pc.index_in(self.words.values(), pa.array(vocabulary, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(terms >= 0)
        offsets = lengths_to_offsets(
            np.bincount(terms[positions], minlength=len(vocabulary))
        )
        self.places = np.split(
            positions[np.argsort(terms[positions], kind="stable")], offsets[1:-1]
        )
        self._terms = terms

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, positions, side="right") - 1

    def phrase_starts(self, phrase: Sequence[int]) -> np.ndarray:
        starts = self.places[phrase[0]]
        starts = starts[starts + len(phrase) <= len(self._terms)]
        for offset, term in enumerate(phrase):
            starts = starts[self._terms[starts + offset] == term]
        return starts


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template encoded as term ids, with normalized term weights and the minimum score required for a match."""

    terms: list[int]
    shares: np.ndarray
    key_phrases: list[list[int]]
    least_score: float
    slack: int

    def rare_positions(self) -> np.ndarray:
        rarest_first = np.argsort(-self.shares, kind="stable")
        remaining_weight = 1 - np.cumsum(self.shares[rarest_first])
        return rarest_first[
            : np.count_nonzero(
                remaining_weight >= self.least_score - _ROUNDING_TOLERANCE
            )
            + 1
        ]

    def find(self, postings: _Postings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, starting word offset and score of every match."""
        hits = [
            (postings.places[self.terms[offset]], offset)
            for offset in self.rare_positions()
        ]
        candidates = np.concatenate(
            [
                [postings.text_at(positions), positions - offset]
                for positions, offset in hits
            ],
            axis=1,
        )
        if not candidates.size:
            return candidates[0], candidates[1], np.zeros(0)
        text_idx, start = np.unique(candidates, axis=1)
        first_word = postings.words.offsets[text_idx]
        last_word = postings.words.offsets[text_idx + 1] - 1

        def occurs_in_window(
            positions: np.ndarray, min_offset: int, max_offset: int, length: int = 1
        ) -> np.ndarray:
            """Check if a ``length``-word span at any of the sorted ``positions`` fits the offsets, allowing slack."""
            min_start = np.maximum(start + min_offset - self.slack, first_word)
            max_start = np.minimum(start + max_offset + self.slack, last_word) - (
                length - 1
            )
            return np.searchsorted(
                positions, max_start, side="right"
            ) > np.searchsorted(positions, min_start)

        score = sum(
            self.shares[i] * occurs_in_window(postings.places[term], i, i)
            for i, term in enumerate(self.terms)
        )
        is_match = score >= self.least_score - _ROUNDING_TOLERANCE
        for phrase in self.key_phrases:
            is_match &= occurs_in_window(
                postings.phrase_starts(phrase), 0, len(self.terms) - 1, len(phrase)
            )
        text_idx = text_idx[is_match]
        word_idx = (start - first_word)[is_match]
        score = score[is_match]

        # Merge consecutive matches in the same text that start within `slack` words of each other.
        run_starts = runs(
            text_idx, np.cumsum(np.diff(word_idx, prepend=0) > self.slack)
        )[:-1]
        return (
            text_idx[run_starts],
            np.maximum(word_idx[run_starts], 0),
            np.maximum.reduceat(score, run_starts).round(9),
        )


def _compute_idf(documents: DataFrame, vocabulary: Sequence[bytes]) -> np.ndarray:
    """Return the smoothed, strictly positive inverse document frequency of each vocabulary term."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in rebatch_by_text_size(batches):
            postings = _Postings(batch["text"], vocabulary)
            counts += [
                *(
                    len(runs(postings.text_at(positions))) - 1
                    for positions in postings.places
                ),
                len(batch),
            ]
        yield pa.record_batch({"term": np.arange(len(counts)), "documents": counts})

    partial_counts = documents.select(text_column()).mapInArrow(
        count_documents, "term long, documents long"
    )
    counts = np.zeros(len(vocabulary) + 1)
    for term, count in partial_counts.groupBy("term").agg(F.sum("documents")).collect():
        counts[term] = count
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 1))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    least_score: float = 0.7,
    slack: int = 3,
) -> DataFrame:
    """Scan each full ``text`` and add ``n_words`` and its license ``notices``, ordered by position, then template.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each notice has a
    ``label``, a zero-based starting ``word`` offset, a ``template`` index and a ``score``. The score is the
    IDF-weighted fraction of template terms found within ``slack`` words of their expected position, and must be at
    least ``least_score``. A template without key phrases matches every exact occurrence, including overlapping ones.

    Null or empty text has no words and no notices. Duplicate rows are preserved, and each counts toward the IDF.
    Existing ``n_words`` and ``notices`` columns are replaced, and all others are kept. Empty input produces empty
    output.
    """
    tokenized = [
        [_tokenize(text) for text in (template.wording, *template.key_phrases)]
        for template in templates
    ]
    if (
        not tokenized
        or not all(map(all, tokenized))
        or not 0 < least_score <= 1
        or slack < 0
    ):
        raise ValueError(
            "templates and key phrases need words, least_score must be in (0, 1] and slack not negative"
        )
    vocabulary = sorted(
        {word for phrases in tokenized for phrase in phrases for word in phrase}
    )
    word_to_id = {word: i for i, word in enumerate(vocabulary)}
    idf = _compute_idf(documents, vocabulary)
    labels = [template.label for template in templates]
    indexed_templates = []
    for phrases in tokenized:
        terms, *key_phrases = (
            [word_to_id[word] for word in phrase] for phrase in phrases
        )
        match_criteria = (
            (key_phrases, least_score, slack) if key_phrases else ([terms], 1.0, 0)
        )
        indexed_templates.append(
            _IndexedTemplate(terms, idf[terms] / idf[terms].sum(), *match_criteria)
        )

    def find_notices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in rebatch_by_text_size(batches):
            postings = _Postings(batch["text"], vocabulary)
            matches = [template.find(postings) for template in indexed_templates]
            template_idx = np.repeat(
                np.arange(len(indexed_templates)),
                [len(indices) for indices, _, _ in matches],
            )
            text_idx, word_idx, score = map(np.concatenate, zip(*matches, strict=True))
            order = np.lexsort((template_idx, word_idx, text_idx))
            notices = struct_array(
                label=pa.array(labels).take(template_idx),
                word=word_idx,
                score=score,
                template=template_idx,
            )
            offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(batch)))
            yield struct_array(
                n_words=postings.words.counts,
                notices=list_array(offsets, notices.take(order)),
            )

    return with_computed(documents, [text_column()], find_notices, _SCHEMA)
