"""Exact proximity search for windows that contain several words from a set."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from scorebook.llm.batches import lengths_to_offsets
from scorebook.llm.latent_space import PASSAGE_WORDS, TERM_BITS

PROBE_BATCH_SIZE = 2**14

# Cost model parameters, which only affect performance: the cost, in lookups, of verifying a word
# near a probe match, and how much more frequent a word is in texts of its own language and topic
# than in the whole corpus.
FOLLOW_UP_COST = 10
CLUSTERING = 2


class Probe(NamedTuple):
    """A proximity query requiring at least ``hits`` occurrences of ``terms`` within ``span`` words.

    Any window of ``reach`` consecutive words containing those hits is a candidate for ``item``.
    """

    item: int
    reach: int
    terms: np.ndarray
    hits: int
    span: int


def cheapest_probe(
    item: int,
    reach: int,
    weights: np.ndarray,
    words: np.ndarray,
    recurring: int,
    span: int,
) -> Probe:
    """Build a probe that matches wherever ``recurring`` of ``words`` occur within ``span`` words.

    Each dropped word lowers the required hit count by one. The most frequent words are dropped, as
    many as minimize the cost estimated from the terms' signed IDF in ``weights``.
    """
    terms = _hashes_to_terms(words)
    term_rates = np.exp(-np.abs(weights.take(terms)), dtype=np.float64) / PASSAGE_WORDS
    rarest_first = np.argsort(term_rates)
    max_missing = len(words) - recurring
    hit_rates = np.cumsum(term_rates[rarest_first])[max_missing:]
    # Chernoff bound on the probability that a span reaches each hit threshold by chance.
    expected_hits = CLUSTERING * span * hit_rates
    hit_ratios = np.maximum(np.arange(1, recurring + 1) / expected_hits, 1)
    tail_bounds = np.exp(
        expected_hits * (hit_ratios - 1 - hit_ratios * np.log(hit_ratios))
    )
    min_hits = 1 + int(np.argmin(hit_rates + FOLLOW_UP_COST * tail_bounds))
    return Probe(
        item, reach, terms[rarest_first[: max_missing + min_hits]], min_hits, span
    )


class ProbeIndex:
    """An inverted index from terms to probes. Requires at least one probe."""

    def __init__(self, probes: Sequence[Probe]) -> None:
        items, reaches, terms, min_hits, spans = zip(*probes)
        self._items = np.array(items)
        self._reaches = np.array(reaches)
        self._hits = np.array(min_hits)
        self._spans = np.array(spans)
        unique_terms = [np.unique(probe_terms) for probe_terms in terms]
        flat_terms = np.concatenate(unique_terms)
        probe_ids = np.repeat(
            np.arange(len(probes)), [len(probe_terms) for probe_terms in unique_terms]
        )
        self._postings = probe_ids[np.argsort(flat_terms)]
        self._sizes = np.bincount(flat_terms, minlength=2**TERM_BITS).astype(np.int32)
        self._firsts = lengths_to_offsets(self._sizes).astype(np.int32)

    def ranges(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate ranges as arrays with one column per probe match.

        Each column holds the text index (from ``offsets``), item, and start and end in ``words``.
        """
        for probe_ids, first_hit, last_hit in self._met(words):
            text_indices = np.searchsorted(offsets, first_hit, side="right") - 1
            reaches = self._reaches[probe_ids]
            starts = np.maximum(last_hit + 1 - reaches, offsets[text_indices])
            ends = np.minimum(first_hit + reaches, offsets[text_indices + 1])
            yield np.vstack([text_indices, self._items[probe_ids], starts, ends])[
                :, last_hit < ends
            ]

    def _met(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield matching probe ids with their first and last hit positions. May yield duplicates."""
        max_span = int(self._spans.max())
        step = max(PROBE_BATCH_SIZE, max_span)
        for start in range(0, len(words), step):
            terms = _hashes_to_terms(words[start : start + step + max_span])
            positions = np.flatnonzero(self._sizes.take(terms) > 0)
            posting_counts = self._sizes.take(terms[positions])
            posting_starts = self._firsts.take(terms[positions])
            offsets = lengths_to_offsets(posting_counts)
            posting_indices = np.arange(offsets[-1]) + np.repeat(
                posting_starts - offsets[:-1], posting_counts
            )
            # Sort by (probe id, position). The high bits keep hits of different probes far apart.
            hits = np.sort(
                self._postings.take(posting_indices) << 32
                | np.repeat(positions, posting_counts)
            )
            probe_ids = hits >> 32
            last_indices = np.arange(len(hits)) + self._hits.take(probe_ids) - 1
            within_span = hits.take(
                last_indices, mode="clip"
            ) - hits < self._spans.take(probe_ids)
            matches = np.flatnonzero(within_span & (last_indices < len(hits)))
            yield probe_ids[matches], start + hits[matches] % 2**32, start + hits[
                last_indices[matches]
            ] % 2**32


def _hashes_to_terms(words: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids. Collisions can add false positives but never drop a match."""
    return (words >> 64 - TERM_BITS).astype(np.int64)
