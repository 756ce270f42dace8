"""Detect benchmark items in a corpus, including paraphrases, using latent semantic retrieval.

Overlapping passages from each document are compared with benchmark passages by cosine similarity in
the corpus's latent space. Cosine similarity is unreliable under heavy paraphrasing, so regions with
enough of an item's rarer words are also candidates, and these cover every match. A candidate is
verified if the surrounding words share a long common subsequence with the item, share a shorter one
and contain the item's answer, or contain a long verbatim run from the item.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.llm.batches import (
    Batches,
    select_id_and_text,
    lengths_to_offsets,
    split_text_batches,
    sanitize_text,
)
from scorebook.llm.hashing import WordHasher
from scorebook.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    fit_latent_space,
    hash_words,
    split_into_passages,
    project,
)
from scorebook.llm.subsequence_bounds import SubsequenceBounds
from scorebook.llm.word_probes import Probe, ProbeIndex, cheapest_probe
from scorebook.operators.groups import broadcast_if_small
from scorebook.storage import materialize_with_metrics

COMPARISON_BATCH_SIZE = 2**18

MIN_ITEM_WORDS = 5
# Shorter items use half-width passages so that surrounding words do not dilute the similarity.
LONG_ITEM_WORDS = PASSAGE_WORDS * 3 // 4
CLOSING_WORDS = 4

MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "cosine": pa.float64(),
    }
)

# (overlap, has_answer), or an empty tuple if there is no match.
_Match = tuple[float, bool] | tuple[()]


class MatchCriteria(NamedTuple):
    """Thresholds for deciding that a document contains a benchmark item.

    ``overlap`` is the fraction of the item's words that must appear in order within a window twice
    its length. ``overlap_with_answer`` applies instead if the answer is in or right after that
    window. In both cases at least ``words`` words must match, or every word of a shorter item.
    ``cosine`` is the passage similarity threshold, but a match does not require a similar passage.

    A verbatim sequence of ``run`` words from the item is a match regardless of the item's length.
    """

    cosine: float = 0.45
    overlap: float = 0.5
    overlap_with_answer: float = 0.35
    words: int = 10
    run: int = 20


class _BenchmarkPassages(NamedTuple):
    """Benchmark passages of ``width`` words, as (item, start) pairs and unit column vectors."""

    width: int
    origins: np.ndarray
    vectors: np.ndarray


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    *,
    space: LatentSpace | None = None,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return the best match for each document row and item it contains; see ``MATCH_SCHEMA``.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the item's
    last few words. The benchmark is broadcast in blocks of about ``block_bytes``, with one corpus
    scan per block. The latent space is fitted on ``documents`` unless ``space`` is provided.
    ``cosine`` is the highest passage similarity, or null if no passage meets the threshold.

    Matching ignores case and punctuation. Null and empty texts never match, nor do items under five
    words, which are too short to be conclusive. Duplicate documents produce duplicate rows;
    duplicate items count once.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_space = sc.broadcast(tuple(space or fit_latent_space(documents)))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    answer = F.make_valid_utf8(F.coalesce(answer.cast("string"), F.lit(""))).alias(
        "answer"
    )
    items = benchmark.select(F.col("item_id").cast("long"), sanitize_text(), answer)
    (total_bytes,) = items.agg(
        F.sum(F.octet_length(F.concat("text", "answer")) + 16)
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        in_block = F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
        broadcast_block = sc.broadcast(items.where(in_block).distinct().toArrow())

        def match_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(
                broadcast_block.value, LatentSpace(*broadcast_space.value), criteria
            )
            return map(index.matches, split_text_batches(batches, 2**18))

        return select_id_and_text(documents).mapInArrow(
            match_batches, from_arrow_schema(MATCH_SCHEMA)
        )

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def detect_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched and the maximum ``overlap`` per row.

    Rows with the same id get the same result. Rows with a null id are never flagged.
    """
    match_stats = (
        find_benchmark_matches(documents, benchmark)
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max("overlap").alias("overlap"),
        )
    )
    joined = documents.select("doc_id").join(match_stats, "doc_id", "left")
    flagged = joined.withColumn("contaminated", F.col("n_items").isNotNull())
    result = flagged.select("doc_id", "contaminated", "n_items", "overlap")
    return result.fillna(0, ["n_items", "overlap"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with a null id are kept."""
    ids = find_benchmark_matches(documents, benchmark).select("doc_id")
    contaminated_ids, metrics = materialize_with_metrics(ids, rows=F.count("*"))
    clean = documents.join(
        broadcast_if_small(contaminated_ids, metrics["rows"]), "doc_id", "left_anti"
    )
    return clean.to(documents.schema)


class BenchmarkIndex:
    """Per-task search index over a block of benchmark items and their passage embeddings."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, criteria: MatchCriteria
    ) -> None:
        self._evidence = criteria
        self._hasher = WordHasher.alphanumeric()
        self._weights = space.weights
        self._fold_in = np.ascontiguousarray(
            space.vectors / space.singular_values, np.float32
        )
        self._ids = items["item_id"].to_pylist()
        self._items, self._answers = (
            self._words(items[name]) for name in ("text", "answer")
        )
        self._places = lru_cache(4096)(
            lambda item: build_position_masks(self._items[item].tolist())
        )
        self._lengths = np.array([len(words) for words in self._items], dtype=np.int64)
        self._bounds = SubsequenceBounds(self._items)

        items_by_width: dict[int, list[int]] = defaultdict(list)
        for item, words in enumerate(self._items):
            if len(words) >= MIN_ITEM_WORDS:
                width = (
                    PASSAGE_WORDS
                    if len(words) >= LONG_ITEM_WORDS
                    else PASSAGE_WORDS // 2
                )
                items_by_width[width].append(item)
        self._targets = [
            self._cut(items, width) for width, items in items_by_width.items()
        ]
        eligible_items = (item for items in items_by_width.values() for item in items)
        probes = [probe for item in eligible_items for probe in self._probes(item)]
        self._probe_index = ProbeIndex(probes) if probes else None

    def matches(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best verified match for each (document, item) pair."""
        words, offsets = hash_words(documents["text"], self._hasher)
        doc_ids = documents["doc_id"].to_pylist()
        rows = []
        ranges = [np.empty((4, 0), dtype=np.int64)]
        max_cosines = {}
        for targets in self._targets:
            for row, position, passage, cosine in self._candidates(
                words, offsets, targets
            ):
                item, passage_start = targets.origins[passage].T
                start = offsets[row] + position - passage_start
                bounds = np.clip(
                    [start, start + self._lengths[item]], offsets[row], offsets[row + 1]
                )
                ranges.append(np.vstack([row, item, bounds]))
                for pair, value in zip(
                    zip(row.tolist(), item.tolist()), cosine.tolist()
                ):
                    max_cosines[pair] = max(max_cosines.get(pair, value), value)
        if self._probe_index:
            ranges += self._probe_index.ranges(words, offsets)

        candidates = self._promising(
            words, _merge_overlapping_ranges(np.hstack(ranges))
        )
        for (row, item), spans in groupby(candidates.T.tolist(), itemgetter(0, 1)):
            if best_match := max(
                self._best_stretch(words[start:end], item) for *_, start, end in spans
            ):
                rows.append(
                    (
                        doc_ids[row],
                        self._ids[item],
                        *best_match,
                        max_cosines.get((row, item)),
                    )
                )
        return pa.RecordBatch.from_pylist(
            [dict(zip(MATCH_SCHEMA.names, row)) for row in rows], MATCH_SCHEMA
        )

    def _promising(self, words: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Prune ranges with too few matching words for ``_confirm`` to accept any window."""
        criteria = self._evidence
        lengths = self._lengths[ranges[1]]
        lcs_bounds = self._bounds(words, *ranges[1:])
        meets_overlap = lcs_bounds / lengths >= min(
            criteria.overlap, criteria.overlap_with_answer
        )
        meets_min_words = lcs_bounds >= np.minimum(criteria.words, lengths)
        return ranges[
            :, meets_min_words & (meets_overlap | (lcs_bounds >= criteria.run))
        ]

    def _probes(self, item: int) -> Iterator[Probe]:
        """Yield probes such that every window accepted by ``_confirm`` matches at least one."""
        words = self._items[item]
        criteria = self._evidence
        search_radius = self._span(item) + len(self._answers[item])
        make_probe = partial(cheapest_probe, item, search_radius, self._weights)
        min_words = max(min(criteria.words, len(words)), 1)
        required_words = max(min_words, int(criteria.overlap * len(words)))
        yield make_probe(words, required_words, self._span(item))
        if min_words / len(words) < criteria.overlap:
            answer = self._sought_answer(item)
            yield make_probe(answer, len(answer), len(answer))
        if criteria.run / len(words) < criteria.overlap:
            # A verbatim run fully covers one of these chunks, regardless of where it starts.
            width = (criteria.run + 1) // 2
            for start in range(0, len(words) - width + 1, width):
                yield make_probe(words[start : start + width], width, width)

    def _cut(self, items: Sequence[int], width: int) -> _BenchmarkPassages:
        """Split items into passages and embed them.

        Each item's last passage is aligned to its end and may overlap the previous one.
        """
        origins = [
            (item, max(min(start, len(self._items[item]) - width), 0))
            for item in items
            for start in range(0, len(self._items[item]), width)
        ]
        passages = [self._items[item][start : start + width] for item, start in origins]
        terms, _ = split_into_passages(
            np.concatenate(passages),
            lengths_to_offsets([len(passage) for passage in passages]),
        )
        vectors = np.ascontiguousarray(_normalize_rows(self._embed(terms)).T)
        return _BenchmarkPassages(width, np.array(origins), vectors)

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray, targets: _BenchmarkPassages
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (document row, position, benchmark passage, cosine) arrays for similar passages."""
        terms, passage_offsets = split_into_passages(words, offsets)
        stride = targets.width // 2
        # Projection is linear, so each overlapping passage is the sum of two adjacent half vectors.
        half_vectors = self._embed(terms.reshape(-1, stride))
        half_offsets = passage_offsets * (PASSAGE_WORDS // stride)
        last_half_idx = half_offsets[1:][np.diff(half_offsets) > 0] - 1
        passage_vectors = np.empty_like(half_vectors)
        np.add(half_vectors[:-1], half_vectors[1:], out=passage_vectors[:-1])
        passage_vectors[last_half_idx] = half_vectors[last_half_idx]

        batch_size = max(COMPARISON_BATCH_SIZE // len(targets.origins), 64)
        for start in range(0, len(passage_vectors), batch_size):
            cosines = (
                _normalize_rows(passage_vectors[start : start + batch_size])
                @ targets.vectors
            )
            hit_rows = np.flatnonzero(cosines.max(axis=1) >= self._evidence.cosine)
            hits = np.flatnonzero(cosines[hit_rows] >= self._evidence.cosine)
            query_idx = hit_rows[hits // len(targets.origins)]
            target_idx = hits % len(targets.origins)
            rows = np.searchsorted(half_offsets, start + query_idx, side="right") - 1
            positions = (start + query_idx - half_offsets[rows]) * stride
            yield rows, positions, target_idx, cosines[query_idx, target_idx]

    def _best_stretch(self, text: np.ndarray, item: int) -> _Match:
        """Return the best match in any window of ``text``, by branch and bound on window starts.

        A window cannot outscore a longer one that contains it, so most ranges are pruned entirely.
        """
        best_match: _Match = ()
        window_size = self._span(item)
        answer_length = len(self._answers[item])
        stack = [(0, max(len(text) - window_size, 0))]
        while stack:
            low, high = stack.pop()
            bound = self._confirm(
                text[low : high + window_size + answer_length],
                high - low + window_size,
                item,
            )
            if low == high:
                best_match = max(best_match, bound)
            elif bound > best_match:
                mid = (low + high) // 2
                stack += [(low, mid), (mid + 1, high)]
        return best_match

    def _confirm(self, text: np.ndarray, end: int, item: int) -> _Match:
        """Match ``text[:end]`` against the item. The answer may appear anywhere in ``text``."""
        words = self._items[item]
        criteria = self._evidence
        position_masks = self._places(item)
        window = text[:end].tolist()
        num_matched = lcs_length(position_masks, len(words), window)
        overlap = num_matched / len(words)
        if num_matched < min(criteria.words, len(words)):
            return ()
        has_answer = self._sought_answer(item).tobytes() in text.tobytes()
        min_overlap = criteria.overlap_with_answer if has_answer else criteria.overlap
        if overlap >= min_overlap or (
            num_matched >= criteria.run
            and has_contiguous_match(position_masks, criteria.run, window)
        ):
            return overlap, has_answer
        return ()

    def _span(self, item: int) -> int:
        length = len(self._items[item])
        return length + 2 * max(length // 2, PASSAGE_WORDS)

    def _sought_answer(self, item: int) -> np.ndarray:
        answer = self._answers[item]
        return answer if len(answer) else self._items[item][-CLOSING_WORDS:]

    def _words(self, texts: pa.ChunkedArray) -> list[np.ndarray]:
        words, offsets = hash_words(texts, self._hasher)
        return np.split(words, offsets[1:])[:-1]

    def _embed(self, terms: np.ndarray) -> np.ndarray:
        return project(terms, self._weights.take(terms), self._fold_in)


def build_position_masks(words: Sequence[int]) -> dict[int, int]:
    """Map each distinct word to a bitmask of the positions where it occurs."""
    masks: dict[int, int] = {}
    for position, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def lcs_length(
    position_masks: dict[int, int], length: int, words: Sequence[int]
) -> int:
    """Return the longest common subsequence length (bit-parallel; Crochemore et al., 2001)."""
    unmatched = full_mask = (1 << length) - 1
    for mask in filter(None, map(position_masks.get, words)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return length - unmatched.bit_count()


def has_contiguous_match(
    position_masks: dict[int, int], length: int, words: Sequence[int]
) -> bool:
    """Return whether ``length`` consecutive words have consecutive positions in the masks."""
    end_masks = [position_masks.get(word, 0) for word in words]
    for _ in range(length - 1):
        end_masks = [
            previous << 1 & current for previous, current in pairwise(end_masks)
        ]
    return any(end_masks)


def _merge_overlapping_ranges(ranges: np.ndarray) -> np.ndarray:
    """Sort (document row, item, start, end) columns and merge overlaps per document and item."""
    rows, items, starts, ends = ranges
    # Offset the ranges so that those of different documents or items are never merged.
    offsets = (rows * (items.max(initial=0) + 1) + items) * (ends.max(initial=0) + 1)
    order = np.argsort(starts + offsets)
    running_max_end = np.maximum.accumulate((ends + offsets)[order])
    group_starts = np.flatnonzero(
        (starts + offsets)[order] > np.append(-1, running_max_end)[:-1]
    )
    return np.vstack(
        [
            ranges[:3, order[group_starts]],
            np.maximum.reduceat(ends[order], group_starts),
        ]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return (
        matrix
        / np.sqrt(np.maximum(np.einsum("ij,ij->i", matrix, matrix), 1e-30))[:, None]
    )
