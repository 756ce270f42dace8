"""Tests for the generic operators against window functions and brute-force implementations."""

import itertools
import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorebook.operators import least_squares, sequences
from scorebook.operators.components import connected_components
from scorebook.operators.groups import (
    semi_join,
    filter_group_max,
    with_group_aggregates,
)
from scorebook.operators.json_documents import (
    NOT_JSON,
    SCHEMA_MISMATCH,
    parse_object,
    parse_with_schema,
)
from scorebook.operators.least_squares import fit_differences
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.operators.pagerank import compute_pagerank
from scorebook.operators.ranking import number_rows, rank_descending
from scorebook.operators.sampling import stratified_sample
from scorebook.operators.sequences import Timeline, find_hot_keys, lay_out
from scorebook.schemas import BIGINT, TEXT, record
from tests.builders import with_shuffle_partitions
from tests.compare import assert_tables_equal, rows

# Synthetic documents mapped to their expected rejection reason. Most are intentionally invalid.
JSON_VALIDATION_CASES = {
    ' {"n": 1, "text": "a", "inner": {"text": null}, "unknown": [1]}\n': None,
    '{"n": 1, "n": 2}': None,
    '{"unknown": {"text": 5}, "TEXT": 5}': None,
    '{"text": "\\"text\\": 5"}': None,
    "{}": None,
    '{"text": "1860", "inner": {"text": "true"}}': None,
    '{"text": "[reserves]", "inner": {"text": null}}': None,
    '{"text": "1860", "inner": {"text": false}}': SCHEMA_MISMATCH,
    '{"text": -0.5}': SCHEMA_MISMATCH,
    '{"text": 1E3}': SCHEMA_MISMATCH,
    '{"text": 1e999}': SCHEMA_MISMATCH,
    '{"text": []}': SCHEMA_MISMATCH,
    '{"text": {"a": 1, "a": 2}}': SCHEMA_MISMATCH,
    '{"n": "1"}': SCHEMA_MISMATCH,
    '{"n": ""}': SCHEMA_MISMATCH,
    '{"n": 1.5}': SCHEMA_MISMATCH,
    '{"text" :\n 5}': SCHEMA_MISMATCH,
    '{"t\\u0065xt": 5}': SCHEMA_MISMATCH,
    '{"text": true}': SCHEMA_MISMATCH,
    '{"inner": {"text": {}}}': SCHEMA_MISMATCH,
    '{"inner": []}': SCHEMA_MISMATCH,
    '{"n": "1"': NOT_JSON,
    '{"n": 1} x': NOT_JSON,
    '{"n": 1}{"n": 2}': NOT_JSON,
    '{"n": 1},{"n": 2}': NOT_JSON,
    '{"n": 1}]}': NOT_JSON,
    '{"n": 1,}': NOT_JSON,
    '{"unknown": NaN}': NOT_JSON,
    '{"unknown": [01]}': NOT_JSON,
    '{"unknown": ["\\q"]}': NOT_JSON,
    '{"unknown": ["line\nbreak"]}': NOT_JSON,
    "{'n': 1}": NOT_JSON,
    '[{"n": 1}]': NOT_JSON,
    "null": NOT_JSON,
    "": NOT_JSON,
    None: NOT_JSON,
}


def test_json_is_parsed_strictly(spark):
    json_df = spark.createDataFrame(
        [(text,) for text in JSON_VALIDATION_CASES], "json string"
    )
    parsed_df = parse_with_schema(
        json_df, "json", record(n=BIGINT, text=TEXT, inner=record(text=TEXT))
    )
    assert dict(rows(parsed_df, "json", "reason")) == JSON_VALIDATION_CASES
    assert parsed_df.filter("isnull(document) = isnull(reason)").isEmpty()
    objects_df = (
        parse_object(json_df, "json").filter("document IS NOT NULL").select("json")
    )
    assert {text for (text,) in rows(objects_df)} == {
        t for t, v in JSON_VALIDATION_CASES.items() if v != NOT_JSON
    }


NULLABLE_SMALL_INT_STRATEGY = st.none() | st.integers(-2, 2)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            NULLABLE_SMALL_INT_STRATEGY,
            NULLABLE_SMALL_INT_STRATEGY,
            NULLABLE_SMALL_INT_STRATEGY,
        ),
        max_size=40,
    ),
    st.sampled_from([[], ["group"]]),
)
def test_rank_matches_window_function(spark, data, partition_cols):
    df = spark.createDataFrame(data, "group long, first long, second long").coalesce(2)
    window_rank = F.rank().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("first"), F.desc("second"))
    )
    expected_df = df.withColumn("position", window_rank.cast("long"))
    assert_tables_equal(
        rank_descending(df, partition_cols, ["first", "second"]), expected_df
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(NULLABLE_SMALL_INT_STRATEGY, NULLABLE_SMALL_INT_STRATEGY), max_size=30
    )
)
def test_group_operators_match_window_functions_including_null_keys(spark, data):
    df = spark.createDataFrame([*data, (None, 1)], "group long, value long").coalesce(2)
    expected_df = df.withColumn(
        "most", F.max("value").over(Window.partitionBy("group"))
    )
    assert_tables_equal(
        with_group_aggregates(df, ["group"], {"most": F.max("value")}), expected_df
    )
    group_max_df = filter_group_max(df, ["group"], F.col("value"))
    assert_tables_equal(group_max_df, expected_df.filter("value <=> most").drop("most"))
    positive_groups_df = semi_join(df, df.filter("value > 0"), ["group"])
    assert_tables_equal(positive_groups_df, expected_df.filter("most > 0").drop("most"))


def create_skewed_events_df(spark, num_partitions=8):
    """Create events skewed towards key 0, with timestamps in bursts separated by long gaps."""
    rng = Random(3)
    timestamps = itertools.accumulate(rng.choice([1, 1, 1, 2, 40]) for _ in range(400))
    data = [
        (rng.choice([0, 0, 0, 1, 2]), ts, rng.choice([None, -1, 2, 5]))
        for ts in timestamps
    ]
    schema = "key long, at long, value long"
    return with_shuffle_partitions(spark, num_partitions).createDataFrame(
        [*data, (9, 1, None)], schema
    )


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("width", [1, 25, 10_000])
def test_sliced_timeline_matches_unsliced(spark, width, backwards):
    def build_window_exprs(window):
        return {
            "sum": F.sum("value").over(window.rowsBetween(-3, 2)),
            "lag": F.lag("at", 3).over(window),
            "lead": F.lead("at", 3).over(window),
        }

    df = create_skewed_events_df(spark).withColumn(
        "_slice", F.expr(f"if(key = 2, NULL, at DIV {width})")
    )
    unsliced = Timeline(["key"], ["at"], backwards=backwards)
    sliced = replace(unsliced, is_sliced=True)
    aggregates = {
        "sum": (F.sum, F.col("value")),
        "max": (F.max, F.col("value") * F.col("at")),
    }
    assert_tables_equal(
        sliced.look_around(df, 3, build_window_exprs),
        unsliced.look_around(df, 3, build_window_exprs),
    )
    assert_tables_equal(
        sliced.accumulate(df, **aggregates), unsliced.accumulate(df, **aggregates)
    )


@pytest.mark.parametrize("hot_rows", [100, 1000])
def test_trailing_count_includes_window_start_and_excludes_current_time(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(sequences, "HOT_KEY_ROWS", hot_rows)
    duplicated_df = create_skewed_events_df(spark).selectExpr(
        "*", "timestamp_micros(at) AS time", "explode(array(1, 2))"
    )
    events = rows(duplicated_df, "key", "at")
    expected = [
        (key, ts, sum(k == key and ts - 41 <= t < ts for k, t in events))
        for key, ts in events
    ]
    timeline_df, timeline = lay_out(duplicated_df, ["key"], ["time", "col"])
    assert timeline.is_sliced == (hot_rows == 100)
    assert (
        rows(timeline.trailing_count(timeline_df, "time", 41, "n"), "key", "at", "n")
        == expected
    )


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark, monkeypatch):
    monkeypatch.setattr(sequences, "HOT_KEY_ROWS", 100)
    df = (
        with_shuffle_partitions(spark, 12)
        .range(9000)
        .selectExpr("if(id < 3000, 0, id) AS key", "id")
    )
    sliced_df, _ = lay_out(df.withColumn("at", F.lit(1)), ["key"], ["at", "id"])
    assert max(rows(sliced_df.groupBy("key", "_slice").count(), "count")) == (100,)
    slice_ids = [
        slice_id for _, slice_id in rows(sliced_df.filter("key = 0"), "id", "_slice")
    ]
    assert slice_ids == sorted(slice_ids)


@pytest.mark.parametrize("limit, expected", [(150, [(0,)]), (401, [])])
def test_detects_hot_keys_above_threshold(spark, monkeypatch, limit, expected):
    monkeypatch.setattr(sequences, "HOT_KEY_ROWS", limit)
    assert rows(find_hot_keys(create_skewed_events_df(spark), ["key"])) == expected


def test_connected_components_handle_long_chain_star_and_degenerate_edges(spark):
    chain = range(1000, 1600)
    leaves = range(2000, 2300)
    edges = [*zip(chain, chain[1:]), *((2**40, leaf) for leaf in leaves)]
    edges += [(1, 1), (2, None), (None, 3), (None, None), (-4, 5), (5, -4)]
    components = [chain, [*leaves, 2**40], [1], [2], [3], [-4, 5]]
    actual_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert rows(actual_df) == sorted(
        (node, min(c), len(c)) for c in components for node in c
    )


@pytest.mark.parametrize(
    "links",
    [
        [(0, 1, 1), (1, 2, 3), (1, 0, 1), (2, 3, 1), (3, 0, 2), (3, 3, 1)],
        [(0, 1, 1), (0, 2, 3), (3, 2, 1), (2, 0, 0)],
        [(0, 1, 0), (2, 3, 0)],
    ],
    ids=["no dead end", "two dead ends", "only dead ends"],
)
def test_aggregating_dangling_nodes_preserves_pagerank_scores(spark, links):
    weights, scores = np.zeros((4, 4)), np.ones(4)
    for node, target, weight in links:
        weights[node, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    for _ in range(7):
        scores = 0.2 + 0.8 * (scores / weights.sum(axis=1)) @ weights
    pagerank_df = compute_pagerank(
        spark.createDataFrame(links, ["node", "target", "weight"]), 0.8, 7
    )
    assert dict(rows(pagerank_df)) == pytest.approx(dict(enumerate(scores)), abs=1e-12)


def test_fit_differences_converges_within_tolerance_on_skewed_graph(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "SLICE_EDGES", 100)
    rng = Random(5)
    edges = [(0, rng.randrange(1, 40)) for _ in range(600)] + [
        (n, n + 1) for n in range(1, 59)
    ]
    observations = [(node, other, rng.uniform(-3, 6)) for node, other in edges]
    design = np.array([np.eye(60)[node] - np.eye(60)[other] for node, other in edges])
    expected = np.linalg.solve(
        design.T @ design + 2 * np.eye(60), design.T @ [o[2] for o in observations]
    )

    df = spark.createDataFrame(observations, "node long, other long, difference double")
    fitted = rows(fit_differences(df, [], ridge=2, tolerance=1e-4), "node", "value")
    assert [value for _, value in fitted] == pytest.approx(expected, abs=1e-4)
    with pytest.raises(ArithmeticError):
        fit_differences(df, [], ridge=2, tolerance=1e-4, max_steps=1)


def _generate_skewed_points():
    """Generate (team, x, y) points that include a dense cluster and an outlier.

    A third of the points share the same coordinates, and most of those belong to one team.
    """
    rng = Random(7)
    points = [(rng.randrange(60), rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(150)]
    points += [(0 if i < 95 else i, 0.5, 0.5) for i in range(100)]
    points += [(i, 2 + rng.random() / 50, -2.0) for i in range(50)]
    return [*points, (1, 30.0, -30.0)]


@pytest.mark.parametrize(
    "points",
    [
        _generate_skewed_points(),
        [(1, 0.0, 0.0), (1, 0.0, 1.0), (2, 4.0, 0.0)],
        [(1, 1.0, 1.0)] * 2,
    ],
    ids=["crowded", "fewer than asked", "one owner"],
)
def test_nearest_neighbours_match_brute_force(spark, points):
    indexed_points = [(point_id, *point) for point_id, point in enumerate(points)]
    df = spark.createDataFrame(indexed_points, "id long, team long, x double, y double")
    actual = nearest_neighbours(df, ["id"], "team", ["x", "y"], 5)
    actual = rows(
        actual.selectExpr("point.id", "neighbour_no", "other.id AS other", "distance")
    )

    expected = []
    for point_id, team, *coords in indexed_points:
        distances = sorted(
            math.dist(coords, other[1:]) for other in points if other[0] != team
        )
        expected += [
            (point_id, rank, pytest.approx(d))
            for rank, d in enumerate(distances[:5], 1)
        ]
    assert [
        (point_id, rank, distance) for point_id, rank, _, distance in actual
    ] == expected
    assert len(
        {(point_id, neighbour_id) for point_id, _, neighbour_id, _ in actual}
    ) == len(actual)
    for point_id, _, neighbour_id, distance in actual:
        assert points[point_id][0] != points[neighbour_id][0]
        assert distance == pytest.approx(
            math.dist(points[point_id][1:], points[neighbour_id][1:])
        )


def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    stratum_expr = "CASE WHEN id = 0 THEN 'one' WHEN id <= 20 THEN 'twenty' ELSE 'hot' END AS stratum"
    df = spark.range(40_022).selectExpr("id", stratum_expr)

    def collect_sample(source_df, seed):
        return rows(stratified_sample(source_df, ["stratum"], "id", 20, seed))

    sample = collect_sample(df, 42)
    expected_sizes = {
        ("one", 1, 1): 1,
        ("twenty", 20, 1): 1,
        ("hot", 40_001, 2_001): 2_001,
    }
    assert Counter(row[1:] for row in sample) == expected_sizes
    assert all(
        420 < count < 580
        for count in Counter(row[0] // 10_006 for row in sample).values()
    )
    assert sample == collect_sample(df.repartition(7), 42) != collect_sample(df, 43)


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = number_rows(
        with_shuffle_partitions(spark, 7).range(500), [F.desc("id")], "place"
    )
    assert rows(numbered_df) == [(key, 500 - key) for key in range(500)]
