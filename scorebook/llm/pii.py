"""PII detection and masking by weak supervision, using built-in Spark functions.

Labelers vote on every candidate span in the corpus. Expectation-maximisation estimates each
labeler's reliability from their agreement, producing the soft labels used to train a span
classifier. Only vote pattern counts are collected to the driver; their size is bounded by the
number of kinds, labelers and context features. The classifier is a column expression, so texts are
never shuffled.
"""

import codecs
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm import weak_supervision as weak
from scorebook.llm.pii_labelers import (
    CONTEXT_CHARACTERS,
    PII_KINDS,
    LABELERS,
    CONTEXT_FEATURES,
    PiiKind,
    extract_context_features,
    apply_labelers,
)

BASE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.base)

# Most candidates that look like a name or a date but receive no votes are not PII.
NO_VOTE_PROBABILITY = 0.2

SCAN_CHUNK_SIZE = 256


class SpanClassifier(NamedTuple):
    """Fitted labeler reliabilities, vote and context feature weights, and per-kind biases."""

    reliabilities: dict[str, float]
    weights: dict[str, float]
    biases: dict[str, float]


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Fit on all candidate spans in ``text``, falling back to the priors if there are none."""
    candidates = documents.select(
        F.inline(_find_for_all_kinds(F.col("text"), _candidates))
    )
    pattern_counts = sorted(candidates.groupBy("kind", "features").count().collect())
    feature_names = LABELERS + CONTEXT_FEATURES
    kinds = [kind.name for kind in PII_KINDS]
    counts = np.array([row["count"] for row in pattern_counts], dtype=float)
    rows = [
        [*row.features, *(row.kind == kind for kind in kinds)] for row in pattern_counts
    ]
    features = np.array(rows, dtype=float).reshape(
        len(pattern_counts), len(feature_names) + len(kinds)
    )

    votes = features[:, : len(LABELERS)]
    reliabilities = weak.estimate_reliabilities(votes, counts)
    soft_labels = np.where(
        votes.any(axis=1),
        weak.compute_posteriors(votes, reliabilities),
        NO_VOTE_PROBABILITY,
    )
    prior = [
        *reliabilities,
        *[0.5] * len(CONTEXT_FEATURES),
        *[NO_VOTE_PROBABILITY] * len(kinds),
    ]
    weights = weak.fit_classifier(
        features, soft_labels, counts, weak.log_odds(np.array(prior))
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(feature_names, weights.tolist())),
        dict(zip(kinds, weights[len(feature_names) :].tolist())),
    )


def detect_pii_spans(
    text: Column, classifier: SpanClassifier, min_probability: float = 0.55
) -> Column:
    """Return all PII spans in a text as an array of (``kind``, ``start``, ``end``) structs.

    Kinds are ordered as in ``PII_KINDS``. Offsets are in code points, and the end is exclusive. For
    the base kinds (email, ip, card and phone), spans are the leftmost non-overlapping regex matches
    that pass validation. Candidates of other kinds must reach ``min_probability`` under the
    classifier. Spans of different kinds may overlap. Null and empty texts have no spans, and rows
    are processed independently.
    """
    weights = F.array(
        *(F.lit(classifier.weights[name]) for name in LABELERS + CONTEXT_FEATURES)
    )

    def find_spans(text: Column, kind: PiiKind) -> Column:
        def is_pii(candidate: Column) -> Column:
            if kind.base:
                return candidate["features"][LABELERS.index("format")] == 1
            terms = F.zip_with(
                candidate["features"], weights, lambda value, weight: value * weight
            )
            score = F.aggregate(terms, F.lit(classifier.biases[kind.name]), _add)
            return score >= float(weak.log_odds(min_probability))

        return F.filter(_candidates(text, kind), is_pii)

    return F.transform(
        _find_for_all_kinds(text, find_spans), lambda span: span.dropFields("features")
    )


def mask_pii(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts, texts without
    spans and all other columns are unchanged.
    """
    text = F.col("text")

    def mask_spans(spans: Column) -> Column:
        sorted_spans = F.array_sort(
            F.transform(
                spans, lambda span: F.struct(span["start"], span["end"], span["kind"])
            )
        )
        typed_spans = sorted_spans.cast(
            "array<struct<start: int, end: int, kind: string>>"
        )
        # Fixed-width UTF-32 can be sliced by offset; a string would be rescanned from the start.
        utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
        masked_text = _evaluate_once(
            typed_spans,
            lambda spans: _evaluate_once(utf32_text, _make_span_replacer(spans)),
        )
        return F.when(F.size(spans) > 0, masked_text).otherwise(text)

    return documents.withColumn(
        "text", _evaluate_once(detect_pii_spans(text, classifier), mask_spans)
    )


def _find_for_all_kinds(
    text: Column, find_spans: Callable[[Column, PiiKind], Column]
) -> Column:
    """Concatenate ``find_spans`` results for all kinds, evaluating each prefilter regex once."""
    hints = list(dict.fromkeys(kind.hint for kind in PII_KINDS))

    def search(text: Column) -> Column:
        def search_matching_kinds(hint_matches: Column) -> Column:
            span_arrays = (
                F.when(hint_matches[hints.index(kind.hint)], find_spans(text, kind))
                for kind in PII_KINDS
            )
            return F.flatten(F.array_compact(F.array(*span_arrays)))

        return _evaluate_once(
            F.array(*(text.rlike(hint) for hint in hints)), search_matching_kinds
        )

    return _evaluate_once(F.make_valid_utf8(text), search)


def _candidates(text: Column, kind: PiiKind) -> Column:
    """Return the regex matches for ``kind`` with offsets and features, or null if none match."""

    def build_candidates(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_candidate(match: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(CONTEXT_CHARACTERS))
            after = F.left(gaps[i + 1], F.lit(1))
            return F.struct(
                F.lit(kind.name).alias("kind"),
                (ends[i + 1] - F.length(match)).alias("start"),
                ends[i + 1].alias("end"),
                F.concat(
                    apply_labelers(kind, match, before),
                    extract_context_features(before, after),
                ).alias("features"),
            )

        return F.transform(matches, build_candidate)

    def locate_matches(matches: Column) -> Column:
        # Spark does not return match offsets, so derive them from cumulative match and gap lengths.
        def locate_from_gaps(gaps: Column) -> Column:
            lengths = F.transform(
                matches, lambda match, i: F.length(gaps[i]) + F.length(match)
            )
            return _evaluate_once(
                _prefix_scan(lengths, _add),
                lambda ends: build_candidates(matches, gaps, ends),
            )

        return F.when(
            F.size(matches) > 0,
            _evaluate_once(F.split(text, kind.pattern), locate_from_gaps),
        )

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0), locate_matches
    )


def _make_span_replacer(spans: Column) -> Callable[[Column], Column]:
    def replace_spans(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = utf32_text.substr(start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def concat_segments(max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
                is_disjoint = span["start"] >= max_ends[i]
                return F.when(
                    is_disjoint,
                    F.concat(slice_text(max_ends[i], span["start"]), placeholder),
                )

            suffix = slice_text(
                F.element_at(max_ends, -1), F.shiftright(F.length(utf32_text), 2)
            )
            return F.concat_ws("", F.transform(spans, build_segment), suffix)

        return _evaluate_once(_prefix_scan(spans["end"], F.greatest), concat_segments)

    return replace_spans


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running aggregates of the non-empty array ``values``.

    Each append copies the array, so results are accumulated in chunks and then concatenated.
    """

    def append_value(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def append_chunk(acc: Column, start: Column) -> Column:
        chunk = F.aggregate(
            F.slice(values, start, SCAN_CHUNK_SIZE), F.slice(acc, -1, 1), append_value
        )
        return F.concat(acc, F.slice(chunk, 2, SCAN_CHUNK_SIZE))

    chunk_starts = F.sequence(F.lit(1), F.size(values), F.lit(SCAN_CHUNK_SIZE))
    return F.aggregate(chunk_starts, F.array(F.lit(0)), append_chunk)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``func`` references it repeatedly or inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _add(first: Column, second: Column) -> Column:
    return first + second
