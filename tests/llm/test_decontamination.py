"""Tests for the latent space (against a dense SVD) and detection of injected benchmark items."""

import random
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import decontamination, latent_space, queries
from scorebook.llm.decontamination import find_benchmark_matches, detect_contamination
from scorebook.llm.hashing import WordHasher
from scorebook.llm.subsequence_bounds import SubsequenceBounds
from tests.compare import rows
from tests.llm.brute_force import longest_common_subsequence
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    stored,
)

BENCHMARK_SCHEMA = "item_id long, text string, answer string"
WORDS = st.lists(st.integers(0, 4), max_size=90)


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_bit_parallel_lcs_matches_brute_force(item, text):
    actual = decontamination.lcs_length(
        decontamination.build_position_masks(item), len(item), text
    )
    assert actual == longest_common_subsequence(item, text)


@settings(deadline=None, database=None)
@given(WORDS, WORDS, st.integers(1, 6))
def test_lcs_upper_bound_holds_and_is_exact_for_short_input(item, text, repeats):
    text *= repeats
    starts = np.array([0, len(text) // 2, 0])
    ends = np.array([len(text), len(text), 0])
    compute_bounds = SubsequenceBounds([np.array(item, dtype=np.uint64)])
    bounds = compute_bounds(
        np.array(text, dtype=np.uint64), np.zeros(3, dtype=np.int64), starts, ends
    )
    for bound, start, end in zip(bounds, starts, ends):
        lcs_len = longest_common_subsequence(item, text[start:end])
        assert (
            bound == lcs_len
            if len(item) <= 64 and end - start <= 256
            else bound >= lcs_len
        )


def test_reordered_items_are_pruned_before_verification(monkeypatch):
    item = generate_words(1, 60)
    items = pa.table({"item_id": [7], "text": [" ".join(item)], "answer": [""]})
    weights = np.full(latent_space.PADDING_TERM + 1, 9, dtype=np.float32)
    vectors = np.random.default_rng(0).standard_normal((latent_space.COLUMNS, 128))
    space = latent_space.LatentSpace(weights, vectors, np.ones(128))
    index = decontamination.BenchmarkIndex(
        items, space, decontamination.MatchCriteria()
    )
    monkeypatch.setattr(
        index, "_best_stretch", verify_spy := Mock(wraps=index._best_stretch)
    )
    texts = [" ".join(item), *[" ".join(reversed(item))] * 9]
    matches = index.matches(pa.record_batch({"doc_id": range(10), "text": texts}))
    assert matches["doc_id"].to_pylist() == [0] and verify_spy.call_count == 1


def test_randomised_svd_recovers_top_singular_vectors(spark):
    rng = random.Random(0)
    topics = [
        generate_words(seed, 12) for seed in range(4) for _ in range(20 * (seed + 1))
    ]
    texts = [" ".join(rng.choices(topic, k=32)) for topic in topics]
    space = latent_space.fit_latent_space(
        documents(spark, enumerate(texts)), 4, power_iterations=1
    )

    words = latent_space.hash_words(pa.array(texts), WordHasher.alphanumeric())
    terms, _ = latent_space.split_into_passages(*words)
    doc_freq = (terms == terms[0, 0]).any(axis=1).sum()
    assert abs(space.weights[terms[0, 0]]) == pytest.approx(
        np.log(402 / (doc_freq + 1))
    )
    dense = np.zeros((len(terms), latent_space.COLUMNS))
    np.add.at(
        dense,
        (np.arange(len(terms))[:, None], terms % dense.shape[1]),
        space.weights[terms],
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    _, values, vectors = np.linalg.svd(dense, full_matrices=False)
    assert space.singular_values == pytest.approx(values[:4], rel=0.01)
    assert np.linalg.svd(vectors[:4] @ space.vectors).S.min() > 0.99


def test_detects_reworded_items_at_any_position(spark, data_dir):
    texts = [row["text"].split() for row in stored(data_dir, "documents")]
    items = [generate_words(seed, 20 + seed) for seed in range(40)]
    corpus = []
    for key, words in enumerate(texts):
        item = items[key % 40]
        reworded = (
            replace_random_words(item, len(item) * (key % 3) // 10, key)
            if key < 240
            else []
        )
        shuffled = random.Random(key).sample(item, len(item)) if key >= 900 else []
        corpus.append(
            (key, " ".join([*words[:key], *reworded, *shuffled, *words[key:]]).upper())
        )
    benchmark_rows = [(key, ", ".join(item), None) for key, item in enumerate(items)]
    benchmark_df = spark.createDataFrame(benchmark_rows, BENCHMARK_SCHEMA)
    matches_df = find_benchmark_matches(
        documents(spark, corpus), benchmark_df, block_bytes=8000
    )
    assert rows(matches_df, "doc_id", "item_id") == [
        (key, key % 40) for key in range(240)
    ]


@pytest.mark.parametrize("copies", [0, 2000])
def test_detects_items_with_half_their_words_replaced(spark, data_dir, copies):
    texts = [row["text"] for row in stored(data_dir, "documents")]
    # The items, their perturbed quotations and the duplicated text are synthetic.
    items = [generate_words(seed, 20 + seed % 30) for seed in range(200)]
    for key, item in enumerate(items):
        quotation = " ".join(replace_random_words(item, len(item) // 2, key))
        texts[key] = f"{texts[key]} {quotation} {texts[-key - 1]}"
    corpus_df = documents(
        spark, enumerate(texts + [" ".join(generate_words(999, 200))] * copies)
    )
    benchmark_rows = [(key, " ".join(item), None) for key, item in enumerate(items)]
    matches_df = find_benchmark_matches(
        corpus_df, spark.createDataFrame(benchmark_rows, BENCHMARK_SCHEMA)
    )
    assert rows(matches_df, "doc_id", "item_id") == [(key, key) for key in range(200)]


def test_matches_equal_brute_force_window_search(spark):
    # Synthetic items, perturbed and padded to fall on both sides of the match threshold.
    rng = random.Random(0)
    vocabulary = generate_words(0, 150)
    items = [rng.choices(vocabulary, k=length) for length in (6, 11, 20, 31, 40)]
    texts = []
    for key in range(150):
        item = items[key % 5]
        words = replace_random_words(
            item, len(item) * rng.choice([0, 40, 50, 60, 65]) // 100, key
        )
        for _ in range(rng.randrange(50)):
            words.insert(rng.randrange(len(words)), rng.choice(vocabulary))
        texts.append(words + ["yes"] * (key % 2))

    expected = []
    for key, text in enumerate(texts):
        for item_id, item in enumerate(items):
            masks = decontamination.build_position_masks(item)
            window_size = len(item) + max(len(item) & -2, 32)
            matches = []
            for start in range(len(text)):
                lcs_len = decontamination.lcs_length(
                    masks, len(item), text[start:][:window_size]
                )
                has_answer = "yes" in text[start:][: window_size + 1]
                if lcs_len >= max(
                    min(10, len(item)), len(item) * (0.35 if has_answer else 0.5)
                ):
                    matches.append((key, item_id, lcs_len / len(item), has_answer))
            expected += sorted(matches)[-1:]
    benchmark_rows = [
        (item_id, " ".join(item), "yes") for item_id, item in enumerate(items)
    ]
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    matches_df = find_benchmark_matches(
        corpus_df, spark.createDataFrame(benchmark_rows, BENCHMARK_SCHEMA)
    )
    assert 30 < len(expected) < 120
    assert rows(matches_df, "doc_id", "item_id", "overlap", "has_answer") == expected


def test_detects_short_items_in_long_documents(spark, data_dir):
    texts = [
        re.findall(r"[^\W_]+", row["text"]) for row in stored(data_dir, "documents")
    ]
    source_ids = [key for key, words in enumerate(texts) if len(words) > 120][:200]
    items = [
        (key, " ".join(texts[key][key % 90 :][: 5 + key % 7]), None)
        for key in source_ids
    ]
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    matches_df = find_benchmark_matches(
        corpus_df, spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert rows(matches_df.filter("doc_id = item_id"), "doc_id") == [
        (key,) for key in source_ids
    ]


def test_answer_lowers_overlap_threshold_and_edge_case_rows_do_not_match(spark):
    question = generate_words(0, 40)
    filler = [(100 + n, " ".join(generate_words(n, 300))) for n in range(1, 60)]
    prefix = " ".join(question[:16])
    full_text = " ".join(question)
    corpus = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prefix),
        (21, f"{prefix} Answer: forty-two"),
        *[(22, full_text)] * 2,
        (23, f"{EDGE_CASE_TEXTS[-1]} {full_text}"),
        (None, full_text),
    ]
    items = [
        *[(1, full_text, "Forty two")] * 2,
        (2, None, None),
        (None, "", ""),
        (3, "many words", ""),
    ]
    corpus_df = documents(spark, corpus + filler, "overlap", "n_items")
    actual = rows(
        detect_contamination(corpus_df, spark.createDataFrame(items, BENCHMARK_SCHEMA))
    )
    assert len(actual) == len(corpus + filler)
    flagged = [
        (key, count, overlap)
        for key, is_contaminated, count, overlap in actual
        if is_contaminated
    ]
    assert flagged == [(21, 1, 0.4), (22, 1, 1.0), (22, 1, 1.0), (23, 1, 1.0)]


def test_long_verbatim_run_matches_regardless_of_item_length(spark):
    # The items and their excerpts are synthetic.
    short = generate_words(0, 57)
    long = generate_words(1, 300)
    excerpts = [short[:25], long[:140], long[133:153], long[133:152], long[:80:2]]
    texts = [
        generate_words(9 + key, 90) + excerpt + generate_words(19 + key, 90)
        for key, excerpt in enumerate(excerpts)
    ]
    items = [(0, " ".join(short), None), (1, " ".join(long), None)]
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    matches_df = find_benchmark_matches(
        corpus_df, spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert rows(matches_df, "doc_id", "item_id") == [(0, 0), (1, 1), (2, 1)]


def test_handles_empty_corpus_or_benchmark(spark):
    text = " ".join(generate_words(0, 20))
    benchmark_df, empty_df = (
        spark.createDataFrame(items, BENCHMARK_SCHEMA)
        for items in ([(1, text, None)], [])
    )
    assert rows(detect_contamination(documents(spark, []), benchmark_df)) == []
    assert rows(detect_contamination(documents(spark, [(1, text)]), empty_df)) == [
        (1, False, 0, 0.0)
    ]


def test_contamination_query_matches_substring_search(spark, data_dir):
    def normalise(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [normalise(row["text"]) for row in stored(data_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalise(row["text"]) for row in stored(data_dir, "documents")
    }
    expected = [
        (key, sum(item in text for item in items))
        for key, text in sorted(texts.items())
    ]
    assert any(count for _, count in expected)
    assert (
        rows(queries.benchmark_contamination(spark, data_dir), "doc_id", "n_items")
        == expected
    )
