"""Convert documents to word shingle sets and rank the shingles globally by ascending frequency.

Shingles and sets are identified by 64-bit hashes. A shingle that occurs in only one set cannot
contribute to any overlap, so only shared shingles get a ``rank``: the log-scaled frequency in the
high bits and a serial number in the low bits.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from scorebook.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    split_text_batches,
)
from scorebook.llm.hashing import GOLDEN_RATIO, WordHasher, mix64

SERIAL_BITS = 48
STEPS_PER_DOUBLING = 256

# One in PROBE_RATE occurrences is sampled; a shingle sampled at least HOT_PROBES times is hot.
PROBE_RATE, HOT_PROBES = 256, 8
MAX_HOT_SHINGLES = 2**20

# Shingles and ranks are shuffled as packed per-set runs. Plain rows would be several times larger.
PACKED_RUNS_SCHEMA = "range int, runs binary, values binary"
RUN_DTYPE = np.dtype([("set", "<i8"), ("size", "<i4"), ("length", "<i4")])


class ShingleSets(NamedTuple):
    """The concatenated shingle sets of a batch of texts, with each set's size and hash."""

    shingles: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int, hasher: WordHasher) -> ShingleSets:
    """Build sets of ASCII-lowercased ``width``-word shingles; a shorter text yields one shingle."""
    words, offsets = hasher(pc.ascii_lower(texts).to_pylist())
    lengths = np.diff(offsets)
    padded = np.insert(words, np.repeat(offsets[1:], width), 0)
    windows = padded[:-width].copy()
    for shift in range(1, width):
        windows *= np.uint64(GOLDEN_RATIO)
        windows += padded[shift : shift - width]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = lengths_to_offsets(counts)
    skipped = offsets[:-1] + width * np.arange(len(counts)) - starts[:-1]
    shingles = mix64(windows[np.arange(starts[-1]) + np.repeat(skipped, counts)]).view(
        np.int64
    )
    for start, end in pairwise(starts.tolist()):
        shingles[start:end].sort()
    distinct_offsets = run_offsets(
        np.repeat(np.arange(len(counts), dtype=np.int32), counts), shingles
    )
    shingles = shingles[distinct_offsets[:-1]]
    starts = np.searchsorted(distinct_offsets, starts)
    return ShingleSets(
        shingles, np.diff(starts), np.diff(lengths_to_offsets(shingles)[starts])
    )


def describe_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, ``set`` hash, set ``size`` and sampled shingles (``probes``)."""

    def describe_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher.between_spaces()
        for chunk in split_text_batches(batches):
            shingles, sizes, hashes = build_shingle_sets(chunk["text"], width, hasher)
            sample_keys = shingles + np.repeat(hashes >> 32, sizes)
            sampled = np.flatnonzero(sample_keys & PROBE_RATE - 1 == 0)
            probes = to_list_array(
                shingles[sampled], np.searchsorted(sampled, lengths_to_offsets(sizes))
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "set": hashes,
                "size": sizes,
                "probes": probes,
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        describe_batches, "doc_id long, set long, size long, probes array<long>"
    )


def rank_shingles(
    texts: DataFrame, sets: DataFrame, width: int, range_shingles: int
) -> GroupedData:
    """Return the packed ranks of all shared shingles, in groups of whole sets for ``gather_ranks``.

    ``sets`` is the materialized output of ``describe_sets``. Shingles are counted in hash
    partitions (ranges) of about ``range_shingles`` each. Hot shingles, identified in advance by
    sampling, are partitioned by set instead to avoid skew. At most ``MAX_HOT_SHINGLES`` are
    broadcast for this; treating a shingle as hot affects load balance, never an overlap.
    """
    (total_shingles,) = sets.agg(F.sum("size")).first()
    num_ranges = math.ceil((total_shingles or 1) / range_shingles)
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(_find_hot_shingles(sets))

    def partition_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher.between_spaces(), set()
        for chunk in split_text_batches(batches, 2**20):
            unseen = _filter_unseen_sets(
                build_shingle_sets(chunk["text"], width, hasher), seen
            )
            if len(unseen.shingles):
                set_hashes = np.repeat(unseen.hashes, unseen.sizes)
                partition_keys = np.where(
                    _isin_sorted(unseen.shingles, hot_broadcast.value[0]),
                    set_hashes,
                    unseen.shingles,
                )
                runs = np.rec.fromarrays(
                    [unseen.hashes, unseen.sizes, unseen.sizes], dtype=RUN_DTYPE
                )
                yield _pack_runs(runs, unseen.shingles, partition_keys, num_ranges)

    def rank_partition(packed_runs: pa.Table) -> pa.Table:
        return _rank_range(packed_runs, num_ranges, *hot_broadcast.value)

    def group_by_range(packed_runs: DataFrame) -> GroupedData:
        return packed_runs.repartitionById(num_ranges, "range").groupBy("range")

    return group_by_range(
        group_by_range(
            texts.mapInArrow(partition_shingles, PACKED_RUNS_SCHEMA)
        ).applyInArrow(rank_partition, PACKED_RUNS_SCHEMA)
    )


def gather_ranks(packed_runs: pa.Table, min_shared_ratio: Fraction) -> pa.RecordBatch:
    """Return sorted ``ranks`` for each set sharing at least ``min_shared_ratio`` of its shingles."""
    runs, ranks = _unpack_runs(packed_runs)
    sets, first_indices, set_indices = np.unique(
        runs["set"], return_index=True, return_inverse=True
    )
    set_indices = np.repeat(set_indices, runs["length"])
    sizes = runs["size"][first_indices]
    shared_counts = np.bincount(set_indices)
    is_eligible = (
        shared_counts * min_shared_ratio.denominator
        >= sizes.astype(np.int64) * min_shared_ratio.numerator
    )
    ranks = ranks[is_eligible[set_indices]]
    set_indices = set_indices[is_eligible[set_indices]]
    sorted_ranks = to_list_array(
        ranks[np.lexsort((ranks, set_indices))],
        lengths_to_offsets(shared_counts[is_eligible]),
    )
    return pa.record_batch(
        {"set": sets[is_eligible], "size": sizes[is_eligible], "ranks": sorted_ranks}
    )


def estimate_frequency(rank: Column) -> Column:
    """Estimate how many sets contain the shingle with this rank."""
    return F.pow(2.0, F.shiftright(rank, SERIAL_BITS) / STEPS_PER_DOUBLING)


def _find_hot_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by hash, and their estimated frequencies."""
    probes = sets.select("set", F.explode("probes").alias("shingle")).distinct()
    counts = probes.groupBy("shingle").count().filter(F.col("count") >= HOT_PROBES)
    hot = (
        counts.orderBy(F.desc("count"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return hot["shingle"].to_numpy(), hot["count"].to_numpy() * PROBE_RATE


def _filter_unseen_sets(sets: ShingleSets, seen: set[int]) -> ShingleSets:
    is_new = np.zeros(len(sets.sizes), dtype=bool)
    for row, set_hash in enumerate(sets.hashes.tolist()):
        is_new[row] = set_hash not in seen
        seen.add(set_hash)
    return ShingleSets(
        sets.shingles[np.repeat(is_new, sets.sizes)],
        sets.sizes[is_new],
        sets.hashes[is_new],
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), dtype=bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _pack_runs(
    runs: np.ndarray, values: np.ndarray, partition_keys: np.ndarray, num_ranges: int
) -> pa.RecordBatch:
    """Split the runs of ``values`` by partition key and pack them into one row per range."""
    partition_keys = (partition_keys % num_ranges).astype(
        np.min_scalar_type(num_ranges)
    )
    order = np.argsort(partition_keys, kind="stable")
    run_indices = np.repeat(np.arange(len(runs), dtype=np.int32), runs["length"])
    partition_keys = partition_keys[order]
    run_indices = run_indices[order]
    values = values[order]

    starts = run_offsets(partition_keys, run_indices)
    runs = runs[run_indices[starts[:-1]]]
    partition_keys = partition_keys[starts[:-1]]
    runs["length"] = np.diff(starts)
    range_offsets = run_offsets(partition_keys)

    def pack_slices(array: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [array[start:end].tobytes() for start, end in pairwise(offsets)], "binary"
        )

    columns = [
        partition_keys[range_offsets[:-1]].astype(np.int32),
        pack_slices(runs, range_offsets),
        pack_slices(values, starts[range_offsets]),
    ]
    return pa.record_batch(columns, ["range", "runs", "values"])


def _unpack_runs(packed_runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    runs, values = (
        b"".join(packed_runs[name].to_pylist()) for name in ("runs", "values")
    )
    return np.frombuffer(runs, dtype=RUN_DTYPE), np.frombuffer(values, dtype=np.int64)


def _rank_range(
    packed_runs: pa.Table,
    num_ranges: int,
    hot_shingles: np.ndarray,
    hot_frequencies: np.ndarray,
) -> pa.Table:
    """Count the shingles in one range and return the shared ones' ranks, partitioned by set."""
    runs, shingles = _unpack_runs(packed_runs)
    # Deduplicate runs: copies of a text processed by different tasks each emit the same run.
    is_first = np.zeros(len(runs), dtype=bool)
    is_first[np.unique(runs["set"], return_index=True)[1]] = True
    shingles = shingles[np.repeat(is_first, runs["length"])]
    runs = runs[is_first]

    distinct, inverse, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    serials = (
        np.cumsum(frequencies > 1) * (num_ranges + 1) + packed_runs["range"][0].as_py()
    )
    is_hot = _isin_sorted(distinct, hot_shingles)
    hot_indices = np.searchsorted(hot_shingles, distinct[is_hot])
    frequencies[is_hot] = hot_frequencies[hot_indices]
    serials[is_hot] = hot_indices * (num_ranges + 1) + num_ranges

    shared_indices = np.flatnonzero((frequencies > 1)[inverse])
    inverse = inverse[shared_indices]
    log_frequencies = np.rint(
        np.log2(frequencies[inverse]) * STEPS_PER_DOUBLING
    ).astype(np.int64)
    runs["length"] = np.diff(
        np.searchsorted(shared_indices, lengths_to_offsets(runs["length"]))
    )
    ranks = log_frequencies << SERIAL_BITS | serials[inverse]
    set_hashes = np.repeat(runs["set"], runs["length"])
    return pa.table(_pack_runs(runs, ranks, set_hashes, num_ranges))
