"""Detect licence names and notices in text using a suffix automaton over the template words.

A single pass through the automaton gives the longest template substring ending at each word. A name is
detected when a match covers its whole template. For notices, long matches are chained in template
order, which tolerates filled-in placeholders, changed words and missing lines. The cost per word is
independent of the number of templates.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from airshed.llm.licence_templates import TEMPLATES, LicenceTemplate
from airshed.llm.suffix_automaton import SuffixAutomaton
from airshed.llm.words import Words, byte_mask_excluding, iter_slices, split_words
from airshed.llm.workers import ship_library

_WORD_BYTES = byte_mask_excluding(
    bytes(set(range(128)) - set((string.ascii_lowercase + string.digits).encode()))
)
_BREAK_SYMBOL = -1
_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "coverage": "f8",
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


def scan_licences(
    documents: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_coverage: float = 0.5,
    min_match: int = 4,
    max_gap: int = 20,
) -> DataFrame:
    """Scan each row's full text and return its ``doc_id``, ``n_words`` and the ``spans`` matching a template.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    Each span has ``first_word``, an exclusive ``end_word``, the ``template`` index, its ``label``, and
    ``coverage``, the fraction of template words matched. A notice must reach ``min_coverage`` using
    matches of at least ``min_match`` words that are at most ``max_gap`` words apart in the text.

    Null and empty texts have no words or spans. Rows are scanned independently without a shuffle, so
    null ids and duplicates pass through. Other columns are ignored, and empty input returns no rows.
    """
    ship_library(documents.sparkSession)
    scanner = _LicenceScanner(templates, min_coverage, min_match, max_gap)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                result
                for batch in iter_slices(texts)
                for result in scanner.scan(_tokenize(batch))
            ],
            _SCAN_RESULT_TYPE,
        )

    return documents.select("doc_id", scan("text").alias("scan")).select(
        "doc_id", "scan.*"
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, _WORD_BYTES, lower=True)


class _MatchChain(NamedTuple):
    """One or more matches that occur in the same order in the text and in a template."""

    covered: int
    first_word: int
    end_word: int
    template_end: int


class _LicenceScanner:
    def __init__(
        self,
        templates: Sequence[LicenceTemplate],
        min_coverage: float,
        min_match: int,
        max_gap: int,
    ):
        words = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        if not len(templates) or not words.counts.all():
            raise ValueError(
                "The scan needs templates, and each of them at least one word."
            )
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_pylist()
        self._automaton = SuffixAutomaton(
            [symbols[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
        )
        self._templates = templates
        self._lengths = words.counts.tolist()
        self._min_coverage = min_coverage
        self._min_match = min_match
        self._max_gap = max_gap

    def scan(self, words: Words) -> Iterator[tuple[int, list[tuple]]]:
        """Return the word count and matched spans for each text."""
        symbols = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(_BREAK_SYMBOL)
            .to_numpy()
        )
        states, lengths = self._matching_statistics(symbols, words.bounds)
        is_name_end = np.array(
            [bool(template_ids) for template_ids in self._automaton.completed]
        )[states]
        is_match_end = (lengths >= self._min_match) & (
            np.append(lengths[1:], 0)[: len(lengths)] <= lengths
        )

        spans = [[] for _ in words.counts]
        matches = defaultdict(list)
        for position in np.flatnonzero(is_name_end | is_match_end).tolist():
            text_id = words.owners[position]
            state = states[position]
            length = int(lengths[position])
            end = position + 1 - int(words.bounds[text_id])
            for template_id in self._automaton.completed[state]:
                if (
                    self._templates[template_id].kind == "name"
                    and self._lengths[template_id] <= length
                ):
                    spans[text_id].append(
                        (
                            end - self._lengths[template_id],
                            end,
                            template_id,
                            self._templates[template_id].label,
                            1.0,
                        )
                    )
            for template_id, template_end in (
                self._automaton.endings[state] if is_match_end[position] else ()
            ):
                if self._templates[template_id].kind != "name":
                    matches[text_id, template_id].append(
                        _MatchChain(length, end - length, end, template_end)
                    )

        for (text_id, template_id), notice_matches in matches.items():
            for chain in _find_best_chains(notice_matches, self._max_gap):
                if (
                    coverage := chain.covered / self._lengths[template_id]
                ) >= self._min_coverage:
                    label = self._templates[template_id].label
                    spans[text_id].append(
                        (chain.first_word, chain.end_word, template_id, label, coverage)
                    )
        return zip(words.counts.tolist(), map(sorted, spans))

    def _matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the automaton state and match length at each word.

        An out-of-vocabulary word resets both, so only the first in a run of such words is processed.
        """
        in_vocabulary = symbols != _BREAK_SYMBOL
        positions = np.flatnonzero(in_vocabulary | np.roll(in_vocabulary, 1))
        stream = symbols[positions].tolist()
        offsets = np.searchsorted(positions, bounds).tolist()
        traversals = (
            self._automaton.matching_statistics(stream[start:end])
            for start, end in zip(offsets, offsets[1:])
        )
        statistics = np.zeros((len(symbols), 2), np.int64)
        statistics[positions] = np.fromiter(
            (n for traversal in traversals for step in traversal for n in step),
            np.int64,
        ).reshape(-1, 2)
        return statistics.T


def _find_best_chains(
    matches: Sequence[_MatchChain], max_gap: int
) -> list[_MatchChain]:
    """Return the highest-coverage chain per start word. ``matches`` must be sorted by end position in the text."""
    active_chains: list[_MatchChain] = []
    best_by_start: dict[int, _MatchChain] = {}
    for match in matches:
        active_chains = [
            chain
            for chain in active_chains
            if match.first_word - chain.end_word <= max_gap
        ]
        longest = match
        for chain in active_chains:
            gain = min(
                match.covered,
                match.end_word - chain.end_word,
                match.template_end - chain.template_end,
            )
            if gain > 0 and chain.covered + gain > longest.covered:
                longest = match._replace(
                    covered=chain.covered + gain, first_word=chain.first_word
                )
        active_chains.append(longest)
        best_by_start[longest.first_word] = max(
            longest, best_by_start.get(longest.first_word, longest)
        )
    return list(best_by_start.values())
