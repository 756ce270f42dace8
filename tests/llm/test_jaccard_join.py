"""Jaccard join tests against brute force, including hot shingles and large near-duplicate groups."""

import random

import pytest

from scorebook.llm import jaccard_join, queries, shingles
from scorebook.llm.jaccard_join import find_near_duplicate_groups, find_similar_pairs
from scorebook.operators import groups
from tests.compare import rows
from tests.llm.brute_force import jaccard_links, shingle_set, min_id_per_component
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    stored,
)


def brute_force_jaccard_clusters(texts, width, threshold):
    sets = {key: shingle_set(text, width) for key, text in texts}
    min_ids = min_id_per_component(sets, jaccard_links(sets, threshold))
    return sorted((key, len(sets[key]), min_ids[key]) for key, _ in texts)


@pytest.fixture(scope="module")
def tangled():
    """Build a corpus with borderline near-duplicates, a chain, exact duplicates and boilerplate."""
    base = generate_words(0, 60)
    long = generate_words(1, 200)
    boilerplate = generate_words(2, 10)
    texts = [
        *(
            replace_random_words(base, seed % 5, seed) + boilerplate
            for seed in range(60)
        ),
        *(long[start : start + 50] for start in range(0, 150, 4)),
        *[generate_words(3, 30)] * 50,
        *(generate_words(seed, 30) + boilerplate for seed in range(10, 60)),
        *(random.Random(seed).choices("abc", k=60) for seed in range(50)),
    ]
    keys = random.Random(0).sample(range(1000), len(texts))
    return [(key, " ".join(words)) for key, words in zip(keys, texts)]


def test_groups_match_brute_force_with_small_ranges_and_tiles(
    spark, tangled, monkeypatch
):
    monkeypatch.setattr(shingles, "PROBE_RATE", 4)
    monkeypatch.setattr(groups, "BROADCAST_ROWS", -1)
    # Short signatures produce false-positive candidates, which forces multiple passes.
    monkeypatch.setattr(jaccard_join, "SIGNATURE_BITS", 64)
    monkeypatch.setattr(jaccard_join, "PARTNERS_GROWTH", 2)
    corpus_df = documents(spark, tangled)
    groups_df = find_near_duplicate_groups(
        corpus_df, 3, 0.8, range_shingles=2000, tile_rows=8
    )
    assert rows(groups_df) == brute_force_jaccard_clusters(tangled, 3, 0.8)


def test_finds_all_similar_pairs_of_distinct_sets(spark, tangled):
    min_id_by_set = {
        shingle_set(text, 3): key for key, text in sorted(tangled, reverse=True)
    }
    expected = jaccard_links(
        {key: doc_shingles for doc_shingles, key in min_id_by_set.items()}, 0.7
    )
    pairs_df = find_similar_pairs(
        documents(spark, tangled), 3, 0.7, range_shingles=2000, tile_rows=16
    )
    assert rows(pairs_df) == sorted(
        (*pair, float(score)) for pair, score in expected.items()
    )


def test_large_near_duplicate_group_verifies_few_pairs_per_document(spark, monkeypatch):
    verify, pair_counts = jaccard_join._verify, []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    near_duplicates = [
        (key, " ".join(replace_random_words(generate_words(0, 200), 1, key)))
        for key in range(1000)
    ]
    assert set(
        rows(
            find_near_duplicate_groups(documents(spark, near_duplicates)),
            "component_id",
        )
    ) == {(0,)}
    assert sum(pair_counts) < 20 * len(near_duplicates)


def test_handles_edge_case_texts_and_similarity_equal_to_threshold(spark):
    words = generate_words(5, 23)
    borderline = [" ".join(words[:length]) for length in (23, 20)] + [
        " ".join(words[4:])
    ]
    variants = [
        "One\ttwo\nTHREE",
        " one two three ",
        "one two",
        "É b",
        "é b",
        "é b",
        "x\x00",
    ]
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *borderline, *variants]),
        (90, "x"),
        (90, "x"),
    ]
    corpus_df = documents(spark, [*texts, (None, "x")], "set", "size", "component_id")
    actual = rows(find_near_duplicate_groups(corpus_df, 4, 0.85))
    assert actual == [*brute_force_jaccard_clusters(texts, 4, 0.85), (None, 1, None)]
    assert actual[16:19] == [(16, 20, 16), (17, 17, 16), (18, 16, 18)]


def test_empty_input_returns_no_groups(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_duplicate_documents_query_matches_brute_force(spark, data_dir):
    texts = [(row["doc_id"], row["text"]) for row in stored(data_dir, "documents")]
    assert rows(
        queries.duplicate_documents(spark, data_dir)
    ) == brute_force_jaccard_clusters(texts, 4, 0.85)
