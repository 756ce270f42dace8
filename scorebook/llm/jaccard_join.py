"""Exact Jaccard join on word shingles by vertical partitioning (based on Rong et al., ICDE 2017).

The global shingle ordering is partitioned into fragments, which split each set into segments. A
pair's overlap is computed per fragment and then summed. Only candidate pairs are verified: those
that share a prefix shingle and whose overlap upper bounds meet the threshold. These filters
produce no false negatives. Documents with identical sets are processed once.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.llm.batches import (
    select_id_and_text,
    to_list_array,
    list_array_to_matrix,
    lengths_to_offsets,
    matrix_to_list_array,
)
from scorebook.llm.components import find_connected_components
from scorebook.llm.hashing import mix64
from scorebook.llm.shingles import (
    SERIAL_BITS,
    STEPS_PER_DOUBLING,
    describe_sets,
    estimate_frequency,
    gather_ranks,
    rank_shingles,
)
from scorebook.llm.skew import (
    Tile,
    replicate_to_tiles,
    map_tiles,
    salted_join,
    with_group_min,
)
from scorebook.operators.groups import broadcast_if_small
from scorebook.storage import materialize, materialize_with_metrics, scratch_scope

# Fragment boundaries are at shingle frequencies of 4, 16, 256 and 65,536 sets.
FRAGMENT_STARTS = [
    exponent * STEPS_PER_DOUBLING << SERIAL_BITS for exponent in (2, 4, 8, 16)
]
SIGNATURE_BITS = 512
PARTNERS_GROWTH = 16

# Describes a set's shared shingles: their count, their parity bitmap signature, the prefix (which
# any similar set must intersect), and all of them grouped by fragment.
SEGMENTED_SCHEMA = pa.schema(
    {
        "set": pa.int64(),
        "size": pa.int32(),
        "shared": pa.int32(),
        "signature": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "segments": pa.list_(pa.list_(pa.int64())),
    }
)

Counts = TypeVar("Counts", Column, np.ndarray)


def find_near_duplicate_groups(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    range_shingles: int = 2_000_000,
    tile_rows: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    Each document is represented by its set of ``width``-word shingles, after lowercasing A-Z and
    splitting on ASCII whitespace. Shorter documents produce one shingle. Documents are linked if
    their Jaccard similarity is at least ``threshold``, and groups are the connected components.

    Pairs already in the same component are skipped. Each pass checks every set against its top
    candidates in other components, with a higher limit than the previous pass, until no candidates
    remain unchecked. A large group of near duplicates therefore needs only a few comparisons per
    member, and the components are the same as if every link had been computed.

    Rows with a null id, null text or no words have no links. Duplicate rows are preserved, and rows
    with the same id are each evaluated on their own text. Other columns are ignored.
    """
    ratio = _validate_and_convert_threshold(width, threshold)
    with scratch_scope() as persist_result:
        sets, segmented = _prepare_sets(documents, width, ratio, range_shingles)
        roots = _cluster_sets(segmented, ratio, tile_rows).withColumnRenamed(
            "node", "set"
        )
        members = salted_join(_select_set_members(sets), roots, "set", "doc_id", "left")
        grouped = materialize(members.withColumn("leader", F.coalesce("leader", "set")))
        with_min_id = with_group_min(grouped, ["leader"], "doc_id", "smallest")
        component_id = F.coalesce("smallest", "doc_id").alias("component_id")
        return persist_result(
            with_min_id.select(
                "doc_id", F.col("size").alias("n_shingles"), component_id
            )
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each group, and rows with a null id."""
    with scratch_scope() as persist_result:
        by_id = find_near_duplicate_groups(documents, width, threshold).groupBy(
            "doc_id"
        )
        is_canonical = F.bool_and(F.col("doc_id") == F.col("component_id")).alias(
            "leads"
        )
        duplicates = persist_result(
            by_id.agg(is_canonical, F.count("*").alias("rows")).where(
                "rows > 1 OR NOT leads"
            )
        )
    num_ids, num_repeated_ids = duplicates.agg(
        F.count("*"), F.count_if("leads")
    ).first()
    deduplicated = documents.join(
        broadcast_if_small(duplicates.select("doc_id"), num_ids), "doc_id", "left_anti"
    )
    if num_repeated_ids:
        repeated_ids = broadcast_if_small(
            duplicates.where("leads").select("doc_id"), num_repeated_ids
        )
        repeated_rows = documents.join(repeated_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(documents.schema)


def find_similar_pairs(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    range_shingles: int = 2_000_000,
    tile_rows: int = 256,
) -> DataFrame:
    """Return similar pairs of distinct sets as ``doc_id``, a larger ``other_id`` and ``jaccard``.

    Documents with identical sets are represented by their smallest id. Matching follows
    ``find_near_duplicate_groups``, but the output is quadratic in the size of each group.
    """
    ratio = _validate_and_convert_threshold(width, threshold)
    with scratch_scope() as persist_result:
        sets, segmented = _prepare_sets(documents, width, ratio, range_shingles)
        prefixes = _explode_prefixes(segmented.withColumn("component", F.col("set")))
        pairs, _ = _candidates(
            _build_candidate_tiles(prefixes, tile_rows), ratio, partners=None
        )
        edges = _verify(pairs, segmented, ratio)
        min_ids = _select_set_members(sets).groupBy("set").agg(F.min("doc_id"))
        doc_pairs = edges.join(min_ids.toDF("a", "one"), "a").join(
            min_ids.toDF("b", "other"), "b"
        )
        id_columns = F.least("one", "other").alias("doc_id"), F.greatest(
            "one", "other"
        ).alias("other_id")
        return persist_result(doc_pairs.select(*id_columns, "jaccard"))


def _validate_and_convert_threshold(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _select_set_members(sets: DataFrame) -> DataFrame:
    can_link = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    return sets.select("doc_id", "size", F.when(can_link, F.col("set")).alias("set"))


def _prepare_sets(
    documents: DataFrame, width: int, ratio: Fraction, range_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set, and the segments of sets with enough shared shingles to match."""

    def segment_group(rank_chunks: pa.Table) -> pa.Table:
        eligible_sets = gather_ranks(rank_chunks, ratio)
        return (
            _segment_sets(eligible_sets, ratio)
            if len(eligible_sets)
            else SEGMENTED_SCHEMA.empty_table()
        )

    texts = select_id_and_text(documents)
    sets = materialize(describe_sets(texts, width))
    ranked = rank_shingles(texts.dropna(subset="doc_id"), sets, width, range_shingles)
    return sets, materialize(
        ranked.applyInArrow(segment_group, from_arrow_schema(SEGMENTED_SCHEMA))
    )


def _segment_sets(batch: pa.RecordBatch, ratio: Fraction) -> pa.Table:
    ranks = batch["ranks"].flatten().to_numpy()
    shared_counts = batch["ranks"].value_lengths()
    signatures = []
    prefixes = []
    segment_offsets = [[0]]
    for size, (start, end) in zip(
        batch["size"].to_pylist(), pairwise(lengths_to_offsets(shared_counts))
    ):
        set_ranks = ranks[start:end]
        bits = (mix64(set_ranks.view(np.uint64)) % SIGNATURE_BITS).astype(np.intp)
        signatures.append(np.packbits(np.bincount(bits, minlength=SIGNATURE_BITS) % 2))
        min_overlap = -(-size * ratio.numerator // ratio.denominator)
        prefixes.append(set_ranks[: len(set_ranks) - min_overlap + 1])
        segment_offsets += [start + np.searchsorted(set_ranks, FRAGMENT_STARTS), [end]]
    set_offsets = np.arange(len(batch) + 1) * (len(FRAGMENT_STARTS) + 1)
    return pa.table(
        {
            "set": batch["set"],
            "size": batch["size"],
            "shared": shared_counts,
            "signature": matrix_to_list_array(np.array(signatures).view(np.int64)),
            "prefix": prefixes,
            "segments": to_list_array(
                to_list_array(ranks, np.concatenate(segment_offsets)), set_offsets
            ),
        }
    )


def _cluster_sets(segmented: DataFrame, ratio: Fraction, tile_rows: int) -> DataFrame:
    """Map each linked set (``node``) to the root of its connected component (``leader``)."""
    # The first pass buckets each shingle's sets and compares only within buckets, in linear time.
    # Each shingle uses one of two hash functions, so that the buckets of a large group get merged.
    bucket_hash = F.xxhash64("set", F.xxhash64("group") > 0)
    num_buckets = F.ceil(estimate_frequency(F.col("group")) / tile_rows)
    bucketed = _explode_prefixes(
        segmented.withColumn("component", F.col("set"))
    ).withColumns(
        {
            "tile": F.pmod(bucket_hash, num_buckets),
            "on_left": F.lit(True),
            "on_right": F.lit(True),
        }
    )
    top_k = 1
    pairs, _ = _candidates(bucketed, ratio, top_k)
    roots = find_connected_components(_verify(pairs, segmented, ratio))
    while True:
        top_k *= PARTNERS_GROWTH
        with_roots = segmented.join(roots.toDF("set", "leader"), "set", "left")
        prefixes = _explode_prefixes(
            with_roots.withColumn("component", F.coalesce("leader", "set"))
        )
        pairs, metrics = _candidates(
            _build_candidate_tiles(prefixes, tile_rows), ratio, top_k
        )
        if metrics["pairs"]:
            edges = _verify(pairs, segmented, ratio).select("a", "b")
            roots = find_connected_components(edges.union(roots))
        if not metrics["untried"]:
            return roots


def _explode_prefixes(segmented: DataFrame) -> DataFrame:
    """Return one row per set and prefix shingle; ``rest`` counts shingles from that position on."""
    set_columns = ("set", "component", "size", "shared", "signature")
    shingles = segmented.select(
        *set_columns, F.posexplode("prefix").alias("position", "group")
    )
    return shingles.select(
        *set_columns, "group", (F.col("shared") - F.col("position")).alias("rest")
    )


def _build_candidate_tiles(prefixes: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles that pair each shingle's sets outside its largest component with all its sets."""
    component_sizes = prefixes.groupBy("group", "component").count()
    groups = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("leaders"),
        F.sum("count").alias("members"),
    )
    multi_component_groups, metrics = materialize_with_metrics(
        groups.where(F.col("leaders") > 0), rows=F.count("*")
    )
    members = salted_join(
        prefixes, multi_component_groups, "group", "set", fact_rows=metrics["rows"]
    )
    flagged = members.withColumn("leads", F.col("component") != F.col("largest"))
    return replicate_to_tiles(flagged.drop("largest"), "set", tile_rows)


def _candidates(
    tiled: DataFrame, ratio: Fraction, partners: int | None
) -> tuple[DataFrame, dict]:
    """Return distinct candidate pairs (``a``, ``b``) and their metrics.

    ``pairs`` is the pair count, and ``untried`` is whether the ``partners`` limit excluded any.
    """
    candidates = map_tiles(
        tiled,
        lambda table, tiles: _generate_candidate_pairs(table, tiles, ratio, partners),
        "a long, b long, untried boolean",
    )
    pairs, metrics = materialize_with_metrics(
        candidates.groupBy("a", "b").agg(F.bool_or("untried").alias("untried")),
        pairs=F.count("*"),
        untried=F.bool_or("untried"),
    )
    return broadcast_if_small(pairs.select("a", "b"), metrics["pairs"]), metrics


def _generate_candidate_pairs(
    table: pa.Table, tiles: list[Tile], ratio: Fraction, partners: int | None
) -> Iterator[pa.RecordBatch]:
    """Pair each left set with its top candidates in other components.

    The ``partners`` limit applies separately to lower and higher component ids.
    """
    sets, components, sizes, shared_counts, remaining_counts = (
        table[name].to_numpy().astype(np.int64)
        for name in ("set", "component", "size", "shared", "rest")
    )
    signatures = list_array_to_matrix(table["signature"]).view(np.uint64)
    pairs, truncated = [], False
    for left, right in tiles:
        if (
            len(left) == 0
            or len(right) == 0
            or len(left) == len(right) == 1
            and left == right
        ):
            continue
        right = right[np.argsort(sets[right])]
        left_rows = left[:, None]
        # Bitmap filter: each differing signature bit implies a shingle that is in only one set.
        hamming_distance = np.bitwise_count(
            signatures[left_rows] ^ signatures[right]
        ).sum(axis=2, dtype=int)
        bitmap_bound = (
            shared_counts[left_rows] + shared_counts[right] - hamming_distance
        ) // 2
        size_sum = sizes[left_rows] + sizes[right]
        # Positional filter: shingles before the first shared one cannot add to the overlap.
        positional_bound = np.minimum(
            remaining_counts[left_rows], remaining_counts[right]
        )
        is_candidate = _reaches(
            np.minimum(bitmap_bound, positional_bound), size_sum, ratio
        )
        order = np.argsort(-bitmap_bound / size_sum, axis=1, kind="stable")
        is_candidate = np.take_along_axis(is_candidate, order, axis=1)
        ranked_right = right[order]
        for compare in (np.less, np.greater):
            selected = is_candidate & compare(
                components[ranked_right], components[left_rows]
            )
            if partners is not None and len(right) > partners:
                ranks = selected.cumsum(axis=1)
                truncated |= bool(ranks.max() > partners)
                selected &= ranks <= partners
            pairs.append((left[np.nonzero(selected)[0]], ranked_right[selected]))
    if pairs:
        a, b = (sets[np.concatenate(indices)] for indices in zip(*pairs))
        candidates = pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
        distinct = candidates.group_by(["a", "b"], use_threads=False).aggregate([])
        yield from distinct.append_column(
            "untried", [np.full(len(distinct), truncated)]
        ).to_batches()


def _verify(pairs: DataFrame, segmented: DataFrame, ratio: Fraction) -> DataFrame:
    """Return pairs whose overlap across all fragments meets the threshold, with their ``jaccard``."""

    def explode_segments(side: str) -> DataFrame:
        joined = segmented.withColumnRenamed("set", side).join(pairs, side)
        exploded = F.posexplode("segments").alias("fragment", f"segment_{side}")
        segments = joined.select(
            "a", "b", F.col("size").cast("long").alias(f"size_{side}"), exploded
        )
        return segments.where(F.size(f"segment_{side}") > 0)

    fragments = explode_segments("a").join(
        explode_segments("b"), ["a", "b", "fragment"]
    )
    partial_overlap = F.size(F.array_intersect("segment_a", "segment_b"))
    by_pair = fragments.groupBy(
        "a", "b", (F.col("size_a") + F.col("size_b")).alias("both")
    )
    overlap = F.col("overlap")
    size_sum = F.col("both")
    pair_overlaps = by_pair.agg(F.sum(partial_overlap).alias("overlap"))
    edges = pair_overlaps.where(_reaches(overlap, size_sum, ratio))
    return edges.select("a", "b", (overlap / (size_sum - overlap)).alias("jaccard"))


def _reaches(overlap: Counts, size_sum: Counts, ratio: Fraction) -> Counts:
    """Return whether the Jaccard similarity is at least ``ratio``, using integer arithmetic."""
    return overlap * ratio.denominator >= (size_sum - overlap) * ratio.numerator
