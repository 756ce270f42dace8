"""Tests for lattice hashing and embedding deduplication against a brute-force reference."""

from collections import Counter

import numpy as np

from scorebook.llm import embedding_dedup, queries
from scorebook.llm.embedding_dedup import find_embedding_duplicates
from scorebook.llm.lattice import LatticeHasher, nearest_e8_points, e8_roots
from tests.compare import rows
from tests.llm.brute_force import cosine_links, min_id_per_component
from tests.llm.corpus import stored

SCHEMA = "vec_id long, label int, embedding array<double>"


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalise_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    edges = cosine_links(vectors, 0.93)
    degrees = Counter(key for edge in edges for key in edge)
    min_ids = min_id_per_component([key for key, *_ in vectors], edges)
    return [
        (key, degrees[key], min_id, key == min_id)
        for key, min_id in sorted(min_ids.items())
    ]


def test_e8_decoding_returns_nearest_lattice_point():
    samples = np.random.default_rng(0).uniform(-3, 3, (5000, 8))
    points = nearest_e8_points(samples)
    assert e8_roots().shape == (240, 8) and set(np.square(e8_roots()).sum(axis=1)) == {
        2
    }
    assert (points.sum(axis=1) % 2 == 0).all() and (
        np.ptp(points % 1, axis=1) == 0
    ).all()
    assert ((samples - points) @ e8_roots().T <= 1).all()


def test_multi_probe_has_high_recall_at_threshold_and_few_false_positives():
    rng = np.random.default_rng(1)
    scopes = np.zeros(1000, dtype=np.int64)
    vectors = normalise_vectors(rng.standard_normal((1000, 64)))
    hasher = LatticeHasher(64, 0.93, tables=16, blocks=3, probes=3, seed=0)
    cells = hasher.cells(vectors, scopes)
    rotated_cells = hasher.cells(rotate_vectors(vectors, 0.93, rng), scopes)

    def collision_rate(left, right):
        return (
            ((left == right[..., :1]) | (right == left[..., :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        collision_rate(cells, rotated_cells)
        > 0.97
        > collision_rate(cells[..., :1], rotated_cells[..., :1])
    )
    assert collision_rate(cells, rotated_cells[::-1]) < 0.005
    assert np.array_equal(hasher.cells(vectors[7:8] * 1024, scopes[:1]), cells[7:8])


def test_chains_and_skewed_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SAMPLE_RATE", 8)
    rng = np.random.default_rng(2)
    random_vectors = normalise_vectors(rng.standard_normal((200, 32)))
    chain = [random_vectors[:1]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.958, rng))
    near_duplicates = rotate_vectors(
        np.repeat(random_vectors[1:2], 150, axis=0), 0.995, rng
    )
    below_threshold = rotate_vectors(random_vectors[2:40], 0.929, rng)
    all_vectors = np.vstack(
        [
            random_vectors,
            *chain,
            near_duplicates,
            *[near_duplicates[:2]] * 60,
            below_threshold,
        ]
    )
    labelled = [(0, vector) for vector in all_vectors] + [
        (1, vector) for vector in random_vectors[:5]
    ]
    keys = rng.permutation(len(labelled)).tolist()
    vectors = [
        (key, label, vector.tolist()) for key, (label, vector) in zip(keys, labelled)
    ]
    result_df = find_embedding_duplicates(
        spark.createDataFrame(vectors, SCHEMA), tile_rows=32
    )
    assert rows(result_df) == brute_force_dedup(vectors)


def test_edge_case_vectors_are_not_marked_as_duplicates(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        *([1.0, float(x)] for x in ("nan", "inf")),
    ]
    singletons = [*((0, vector) for vector in invalid * 2), *[(None, [1.0, 2.0])] * 2]
    singletons.append((0, [1.0, 2.0, 0.0]))
    duplicates = [
        (50, 0, [1e200, 2e200]),
        *[(51, 0, [1.0, 2.0])] * 2,
        (None, 0, [1.0, 2.0]),
    ]
    vectors_df = spark.createDataFrame(
        [(k, *row) for k, row in enumerate(singletons)] + duplicates, SCHEMA
    )
    assert rows(
        find_embedding_duplicates(vectors_df.selectExpr("*", "1 AS node", "1 AS kept"))
    ) == [
        *((key, 0, key, True) for key in range(len(singletons))),
        (50, 2, 50, True),
        *[(51, 2, 50, False)] * 2,
        (None, 0, None, True),
    ]
    assert rows(find_embedding_duplicates(spark.createDataFrame([], SCHEMA))) == []


def test_duplicate_embeddings_query_matches_brute_force(spark, small_data_dir):
    table = stored(small_data_dir, "embeddings")
    expected = brute_force_dedup(
        [(row["vec_id"], row["label"], row["embedding"]) for row in table]
    )
    assert rows(queries.duplicate_embeddings(spark, small_data_dir)) == expected
