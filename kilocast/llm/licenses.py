"""Detect licence phrases and notices in documents, including edited or truncated notices.

Each text's words are run through a single suffix automaton built from all templates, which gives the longest match
ending at each word. Phrases must match in full. Sufficiently long matches against a notice are chained, in both
text and notice order, into a span that covers a fraction of the notice.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kilocast.llm.frames import sanitize_text, with_struct_fields
from kilocast.llm.license_texts import BASE_PHRASES, NAMING_PHRASES, NOTICES
from kilocast.llm.suffix_automaton import SuffixAutomaton
from kilocast.llm.texts import Words, apply_text_kernel

# Words consist of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
SPAN_SCHEMA = (
    "struct<label: string, is_phrase: boolean, first_word: bigint, end_word: bigint,"
    " template_first: int, template_end: int, coverage: double>"
)
SCAN_SCHEMA = f"struct<n_words: bigint, spans: array<{SPAN_SCHEMA}>>"


class MatchChain(NamedTuple):
    """A chain of matches that spans text words ``[first, end)`` and covers ``matched`` template words."""

    first: int
    end: int
    template_first: int
    template_end: int
    matched: int


class LicenseScanner:
    """Compiled licence templates. Their size is independent of the corpus, so they are shipped in the task closure.

    Args:
        phrases: Mapping from phrase to label. Phrases must match word for word and have at least two words.
        notices: Mapping from label to notice text.
        min_match: Minimum number of consecutive words in a notice match. Must be at least two.
        max_gap: Maximum number of text words between consecutive matches in a chain.
    """

    def __init__(
        self,
        phrases: Mapping[str, str] = BASE_PHRASES | NAMING_PHRASES,
        notices: Mapping[str, str] = NOTICES,
        min_match: int = 4,
        max_gap: int = 30,
    ):
        words = Words(pa.array([*phrases, *notices.values()], pa.string()), SEPARATORS)
        encoded = words.spellings().dictionary_encode()
        templates = [
            encoded.indices[start:end].to_pylist()
            for start, end in pairwise(words.bounds)
        ]
        if min([min_match, *map(len, templates)]) < 2:
            raise ValueError("Templates and matches need at least two words")
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(templates)
        self._labels = [*phrases.values(), *notices]
        self._lengths = [len(template) for template in templates]
        self._phrases = len(phrases)
        self._min_match = min_match
        self._max_gap = max_gap
        self._pairs = [
            first * len(self._vocabulary) + second
            for ids in templates
            for first, second in pairwise(ids)
        ]

    def scan(self, texts: pa.Array) -> list[tuple[int, list[tuple]]]:
        """Return each text's word count and its spans sorted by start position. Runs on the executors."""
        words = Words(texts, SEPARATORS)
        tokens = (
            pc.index_in(words.spellings(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        matches = [defaultdict(list) for _ in range(len(texts))]
        for text_index, start, end in self._stretches(tokens, words.bounds):
            for template_id, match in self._matches(
                tokens[start:end].tolist(), start - int(words.bounds[text_index])
            ):
                matches[text_index][template_id].append(match)
        spans = (
            sorted(self._spans(text_matches), key=lambda span: span[2:4])
            for text_matches in matches
        )
        return list(zip(np.diff(words.bounds).tolist(), spans))

    def _stretches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Find token ranges in which every bigram occurs in a template. Only these can contain multi-word matches."""
        in_vocab = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        ends_bigram = np.zeros(len(tokens) + 1, bool)
        ends_bigram[in_vocab + 1] = np.isin(
            tokens[in_vocab] * len(self._vocabulary) + tokens[in_vocab + 1], self._pairs
        )
        ends_bigram[bounds] = False
        starts, lasts = np.flatnonzero(np.diff(ends_bigram)).reshape(-1, 2).T
        return zip(
            (np.searchsorted(bounds, starts, "right") - 1).tolist(),
            starts.tolist(),
            (lasts + 1).tolist(),
        )

    def _matches(
        self, tokens: list[int], offset: int
    ) -> Iterator[tuple[int, MatchChain]]:
        """Yield full phrase matches, and maximal notice matches of at least ``min_match`` words."""
        statistics = [*self._automaton.matching_statistics(tokens), (0, 0)]
        for end, ((state, length), (next_state, next_length)) in enumerate(
            pairwise(statistics), offset + 1
        ):
            for phrase_id in self._automaton.endings[state]:
                if (
                    phrase_id < self._phrases
                    and (size := self._lengths[phrase_id]) <= length
                ):
                    yield phrase_id, MatchChain(end - size, end, 0, size, size)
            if length >= self._min_match:
                extensions = (
                    self._automaton.places[next_state] if next_length > length else ()
                )
                for notice_id, notice_end in self._automaton.places[state]:
                    if (
                        notice_id >= self._phrases
                        and (notice_id, notice_end + 1) not in extensions
                    ):
                        yield notice_id, MatchChain(
                            end - length, end, notice_end - length, notice_end, length
                        )

    def _spans(
        self, matches_by_template: Mapping[int, list[MatchChain]]
    ) -> Iterator[tuple]:
        for template_id, matches in matches_by_template.items():
            is_phrase = template_id < self._phrases
            for *positions, matched in (
                matches if is_phrase else find_best_chains(matches, self._max_gap)
            ):
                yield self._labels[
                    template_id
                ], is_phrase, *positions, matched / self._lengths[template_id]


def find_best_chains(matches: list[MatchChain], max_gap: int) -> list[MatchChain]:
    """Chain one template's matches, which must be sorted by ``end``. Resolve overlaps by highest coverage."""
    chains: list[MatchChain] = []
    for match in matches:
        best = match
        for previous in reversed(chains):
            if match.first - previous.end > max_gap:
                break
            gain = min(
                match.matched,
                match.end - previous.end,
                match.template_end - previous.template_end,
            )
            if gain > 0 and (matched := previous.matched + gain) > best.matched:
                best = previous._replace(
                    end=match.end, template_end=match.template_end, matched=matched
                )
        chains.append(best)

    selected: list[MatchChain] = []
    for chain in chains:
        while (
            selected
            and selected[-1].end > chain.first
            and selected[-1].matched < chain.matched
        ):
            selected.pop()
        if not selected or selected[-1].end <= chain.first:
            selected.append(chain)
    return selected


def scan_licenses(
    docs: DataFrame,
    scanner: LicenseScanner | None = None,
    *,
    min_coverage: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Scan ``docs`` for licences and add ``n_words``, ``spans``, ``labels`` and ``score`` columns.

    Each span has zero-based word offsets in the text and the template, and the fraction of the template it covers.
    ``labels`` holds the sorted, distinct labels of spans with at least ``min_coverage``, and ``score`` is the
    maximum coverage. A null or empty text has no words, spans or labels, and scores 0.
    Every occurrence of a phrase produces a span, even if phrases overlap. No shuffle is required.
    """
    scanner, scan_type = scanner or LicenseScanner(), to_arrow_type(
        DataType.fromDDL(SCAN_SCHEMA)
    )

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), scan_type)

    scanned = with_struct_fields(
        docs, apply_text_kernel(scan, sanitize_text(text_column), SCAN_SCHEMA)
    )
    qualifying_spans = F.filter("spans", lambda span: span["coverage"] >= min_coverage)
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(qualifying_spans["label"])),
            "score": F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)),
        }
    )
