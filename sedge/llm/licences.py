"""Detect licence phrases and notices, including notices that were rewrapped, shortened or filled in with names.

Each text is tokenized and run through a suffix automaton of all templates to find the longest match ending at each
word. Phrases must match in full. For notices, long matches that appear in the same order in the text and the
template are chained, and a chain's coverage is the fraction of the template's words that it matches.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.functions.columns import arrow_schema
from sedge.llm import frames
from sedge.llm.batches import limit_arrow_batch_size, slice_by_bytes
from sedge.llm.licence_texts import NOTICES, PHRASES
from sedge.llm.suffix_automaton import SuffixAutomaton
from sedge.llm.words import split_words

_FINDINGS_SCHEMA = """doc_id bigint, n_words bigint, phrases array<struct<phrase: string, label: string, start: bigint>>,
    notices array<struct<label: string, start: bigint, stop: bigint, coverage: double>>"""
_SEED_SLOTS = 1_000_003


class _MatchChain(NamedTuple):
    covered: int
    start: int
    stop: int
    template_stop: int


class _TokenIds(dict):
    """A mapping from template words to token IDs. Out-of-vocabulary words are encoded as 0."""

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(
            map(self.get, words, bytes(len(words))), np.int64, len(words)
        )


class LicenceMatcher:
    """Precompiled licence templates for matching texts on executors."""

    def __init__(
        self,
        phrases: Mapping[str, str],
        notices: Mapping[str, str],
        min_match: int,
        max_gap: int,
    ):
        templates = [split_words(text) for text in (*phrases, *notices.values())]
        if not templates or not all(templates):
            raise ValueError(
                "give at least one phrase or notice, and none without words"
            )
        self._phrases = list(phrases)
        self._labels = [*phrases.values(), *notices]
        self._sizes = list(map(len, templates))
        self._min_match = min_match
        self._max_gap = max_gap
        vocabulary = dict.fromkeys(word for template in templates for word in template)
        self._tokens = _TokenIds(
            (word, token_id) for token_id, word in enumerate(vocabulary, 1)
        )
        self._automaton = SuffixAutomaton(
            [self._tokens.of(template).tolist() for template in templates]
        )

        self._seed_size = min(min_match, *self._sizes)
        self._is_seed = np.zeros(_SEED_SLOTS, bool)
        for template in templates:
            self._is_seed[self._seed_slots(self._tokens.of(template))] = True

    def scan(self, text: str) -> dict:
        """Return the text's word count, phrase matches and best non-overlapping notice matches."""
        tokens = self._tokens.of(split_words(text))
        phrases, chains = [], defaultdict(list)
        for range_start, range_stop in self._promising_stretches(tokens):
            match_stats = [
                *self._automaton.matching_statistics(
                    tokens[range_start:range_stop].tolist()
                ),
                (0, 0),
            ]
            for stop, ((state, length), (_, next_length)) in enumerate(
                pairwise(match_stats), range_start + 1
            ):
                for template_id in self._automaton.completed(state, length):
                    if template_id < len(self._phrases):
                        phrases.append(
                            (
                                self._phrases[template_id],
                                self._labels[template_id],
                                stop - self._sizes[template_id],
                            )
                        )
                if next_length <= length >= self._min_match:
                    for template_id, template_stop in self._automaton.places(state):
                        if template_id >= len(self._phrases):
                            chains[template_id].append(
                                self._best_chain(
                                    chains[template_id], length, stop, template_stop
                                )
                            )
        return {
            "n_words": len(tokens),
            "phrases": phrases,
            "notices": self._apart(chains, len(tokens)),
        }

    def _seed_slots(self, tokens: np.ndarray) -> np.ndarray:
        slots = np.zeros(max(0, len(tokens) - self._seed_size + 1), np.int64)
        for shift in range(self._seed_size):
            slots = (
                slots * (len(self._tokens) + 1) + tokens[shift : shift + len(slots)]
            ) % _SEED_SLOTS
        return slots

    def _promising_stretches(self, tokens: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield candidate token ranges whose n-gram hashes occur in the templates. There are no false negatives."""
        seeds = np.flatnonzero(self._is_seed[self._seed_slots(tokens)])
        for run in (
            np.split(seeds, np.flatnonzero(np.diff(seeds) > 1) + 1)
            if len(seeds)
            else ()
        ):
            yield int(run[0]), int(run[-1]) + self._seed_size

    def _best_chain(
        self, prev_chains: list[_MatchChain], length: int, stop: int, template_stop: int
    ) -> _MatchChain:
        best = _MatchChain(length, stop - length, stop, template_stop)
        for chain in takewhile(
            lambda chain: stop - length - chain.stop <= self._max_gap,
            reversed(prev_chains),
        ):
            gain = min(length, stop - chain.stop, template_stop - chain.template_stop)
            within_gap = template_stop - length - chain.template_stop <= self._max_gap
            if within_gap and gain > 0 and chain.covered + gain > best.covered:
                best = _MatchChain(
                    chain.covered + gain, chain.start, stop, template_stop
                )
        return best

    def _apart(
        self, chains: dict[int, list[_MatchChain]], num_words: int
    ) -> list[tuple]:
        """Keep only the best chain where chains overlap, since similar notices share most of their words."""
        ranked = sorted(
            (-c.covered, self._sizes[i], i, c.start, c.stop)
            for i, group in chains.items()
            for c in group
        )
        covered_mask = np.zeros(num_words if ranked else 0, bool)
        selected = []
        for negated_covered, size, template_id, start, stop in ranked:
            if not covered_mask[start:stop].any():
                covered_mask[start:stop] = True
                selected.append(
                    (self._labels[template_id], start, stop, -negated_covered / size)
                )
        return sorted(selected, key=lambda notice: notice[1])


def scan_licences(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    min_match: int = 5,
    max_gap: int = 25,
    min_coverage: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_words, phrases, notices, labels, score`` for each row, in one pass without a shuffle.

    ``phrases`` maps each phrase to its label, and ``notices`` maps each label to its text. Matches of at least
    ``min_match`` words are chained across gaps of up to ``max_gap`` words. Positions are zero-based indices into the
    output of ``split_words``. ``labels`` holds the sorted labels of all matched phrases and of notices that reach
    ``min_coverage``. ``score`` is 1 if any phrase matches, otherwise the highest notice coverage. Ties between chains
    that cover the same number of words go to the shorter template.

    Null and empty texts have no words and score 0. Duplicate rows each get a result; empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    matcher = LicenceMatcher(phrases, notices, min_match, max_gap)
    schema = arrow_schema(_FINDINGS_SCHEMA)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches):
            findings = [
                {"doc_id": row["doc_id"], **matcher.scan(row["text"])}
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(findings, schema)

    text_df = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        frames.text_or_empty(text_col).alias("text"),
    )
    accepted_notices = F.filter(
        "notices", lambda notice: notice["coverage"] >= min_coverage
    )
    labels = F.sort_array(F.array_union("phrases.label", accepted_notices["label"]))
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(
        F.coalesce(F.array_max("notices.coverage"), F.lit(0.0))
    )
    return text_df.mapInArrow(scan_batches, _FINDINGS_SCHEMA).withColumns(
        {"labels": labels, "score": score}
    )
