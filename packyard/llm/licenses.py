"""Detect licence notices and licence texts in documents by patience alignment with templates.

Words are runs of letters and digits, compared after ASCII lowercasing, so line breaks, comment
markers and punctuation are ignored. Patience alignment needs unique words, which long documents
lack, so each template is aligned against sliding windows slightly longer than the template. A
word-count prefilter prunes documents and windows that cannot reach the minimum coverage, with no
false negatives. No shuffle is required.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from packyard.llm.license_templates import COMMON_TEMPLATES, Template
from packyard.llm.patience import patience_align
from packyard.llm.tasks import Columns, map_texts, broadcast_model
from packyard.llm.texts import NOT_ALPHANUMERIC, Texts, Words

_MATCHES_TYPE = (
    "array<struct<license: string, coverage: double, start: long, end: long>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    min_coverage: float = 0.8,
    max_inserted: float = 0.25,
) -> DataFrame:
    """Detect licences in the full `text` of each document.

    A template matches when at least `min_coverage` of its words, including all required words,
    align in order within a span that exceeds the template length by at most the fraction
    `max_inserted`. Overlapping matches are resolved by score (aligned words minus missing and
    inserted words), with ties going to the earlier template.

    Returns `doc_id`, the best match's `license` and `coverage` (null and 0 if there is no match),
    the sorted `licenses` of all matches, and `matches`, best first, with character offsets.

    A null text has no matches. Every input row produces an output row, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_scanner = broadcast_model(
        documents.sparkSession, LicenseScanner(templates, min_coverage, max_inserted)
    )
    matches_df = map_texts(
        documents,
        lambda texts: broadcast_scanner.value.scan(texts),
        f"matches {_MATCHES_TYPE}",
    )
    return matches_df.selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "coalesce(get(matches, 0).coverage, 0) AS coverage",
        "array_sort(array_distinct(matches.license)) AS licenses",
        "matches",
    )


class _Match(NamedTuple):
    merit: int
    license: str
    coverage: float
    first_word: int
    end_word: int


class LicenseScanner:
    """Matches texts against licence templates encoded as sequences of word ids."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float, max_inserted: float
    ):
        template_texts = [
            part
            for template in templates
            for part in (template.text, template.required)
        ]
        words = Words(Texts.of(template_texts), NOT_ALPHANUMERIC)
        if not (0 < min_coverage <= 1 and words.counts[::2].all()):
            raise ValueError(
                "templates need words, and the coverage must be above 0 and at most 1"
            )
        self._vocabulary = words.lowered.unique()
        encoded = np.split(words.ids_in(self._vocabulary), words.bounds[1:-1])
        self._wordings = [
            _CompiledTemplate(
                template.license, word_ids, required, min_coverage, max_inserted
            )
            for template, word_ids, required in zip(
                templates, encoded[::2], encoded[1::2]
            )
        ]

    def scan(self, texts: Texts) -> Columns:
        """Return the non-overlapping licence matches in each text."""
        words = Words(texts, NOT_ALPHANUMERIC)
        vocab_size = len(self._vocabulary) + 1
        word_ids = words.ids_in(self._vocabulary)
        counts = np.bincount(
            words.owners * vocab_size + word_ids, minlength=len(texts) * vocab_size
        )

        matches_by_text = [[] for _ in range(len(texts))]
        for template in self._wordings:
            for text_idx in template.possible_texts(counts.reshape(-1, vocab_size)):
                matches_by_text[text_idx] += template.matches(
                    word_ids[slice(*words.bounds[text_idx : text_idx + 2])]
                )

        def to_record(text_idx: int, match: _Match) -> tuple:
            first_word, end_word = words.bounds[text_idx] + np.array(
                [[match.first_word], [match.end_word]]
            )
            (char_span,) = texts.code_points_before(
                text_idx, words.byte_spans(first_word, end_word)
            ).tolist()
            return match.license, match.coverage, *char_span

        return [
            [
                [to_record(i, match) for match in _select_non_overlapping(matches)]
                for i, matches in enumerate(matches_by_text)
            ]
        ]


class _CompiledTemplate:
    def __init__(
        self,
        name: str,
        word_ids: np.ndarray,
        required: np.ndarray,
        min_coverage: float,
        max_inserted: float,
    ):
        self._name = name
        self._words = word_ids.tolist()
        self._required = set(required.tolist())
        self._distinct, self._counts = np.unique(word_ids, return_counts=True)
        self._needed = math.ceil(round(min_coverage * len(word_ids), 9))
        self._window = int(len(word_ids) * (1 + max_inserted))

    def possible_texts(self, counts: np.ndarray) -> np.ndarray:
        """Return the indices of texts whose word counts are sufficient for a match."""
        meets_coverage = (
            np.minimum(counts[:, self._distinct], self._counts).sum(axis=1)
            >= self._needed
        )
        return np.flatnonzero(
            meets_coverage & counts[:, list(self._required)].all(axis=1)
        )

    def matches(self, word_ids: np.ndarray) -> Iterator[_Match]:
        """Align candidate windows, highest overlap first. Each word is used in at most one match."""
        word_ids = word_ids.copy()
        for start in self._promising_windows(word_ids):
            window = word_ids[start : start + self._window]
            if np.count_nonzero(window) < self._needed:
                continue
            pairs = patience_align(window.tolist(), self._words)
            if len(pairs) >= self._needed and self._required <= {
                self._words[i] for _, i in pairs
            }:
                first_word = start + pairs[0][0]
                end_word = start + pairs[-1][0] + 1
                missing = len(self._words) - len(pairs)
                inserted = end_word - first_word - len(pairs)
                coverage = len(pairs) / len(self._words)
                yield _Match(
                    len(pairs) - missing - inserted,
                    self._name,
                    coverage,
                    first_word,
                    end_word,
                )
                word_ids[first_word:end_word] = 0

    def _promising_windows(self, word_ids: np.ndarray) -> list[int]:
        """Return the start offsets of windows with enough template words, ignoring word order."""
        positions = np.flatnonzero(np.isin(word_ids, self._distinct))
        ends = np.searchsorted(positions, positions + self._window).tolist()
        words = word_ids[positions].tolist()
        remaining = Counter(self._words)
        overlap = 0
        prev_end = 0
        candidates = []
        for start, first_word, end in zip(positions.tolist(), words, ends):
            for word in words[prev_end:end]:
                overlap += remaining[word] > 0
                remaining[word] -= 1
            prev_end = end
            if overlap >= self._needed:
                candidates.append((-overlap, self._words.index(first_word), start))
            remaining[first_word] += 1
            overlap -= remaining[first_word] > 0
        return [start for *_, start in sorted(candidates)]


def _select_non_overlapping(matches: list[_Match]) -> Iterator[_Match]:
    """Greedily select non-overlapping matches in descending score order."""
    covered = set()
    for match in sorted(matches, key=lambda match: -match.merit):
        if covered.isdisjoint(span := range(match.first_word, match.end_word)):
            covered.update(span)
            yield match
