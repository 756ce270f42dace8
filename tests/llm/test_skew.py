"""Tests for the data skew helpers and for connected components on graphs too large for one task."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from scorebook.llm.components import find_connected_components
from scorebook.llm.skew import (
    replicate_to_tiles,
    map_tiles,
    salted_join,
    with_group_min,
)
from tests.builders import with_shuffle_partitions
from tests.compare import rows
from tests.llm.brute_force import min_id_per_component


def test_skewed_key_is_spread_across_partitions_without_aqe(spark):
    session = with_shuffle_partitions(spark, 16)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = session.range(30_000).selectExpr("id AS key", "id AS fact")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id")
    for result_df in (joined_df, with_group_min(skewed_df, ["key"], "id", "fact")):
        actual = rows(result_df.select("key", "fact", F.spark_partition_id()))
        assert len(actual) == 30_000 and all(key == fact for key, fact, _ in actual)
        assert (
            max(Counter(partition_id for *_, partition_id in actual).values())
            < 1.5 * 30_000 / 16
        )


def test_tiles_are_bounded_and_cover_each_leader_member_pair_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    members_df = session.range(90).selectExpr(
        "id", "1L AS group", "id < 40 AS leads", "40L AS leaders", "90L AS members"
    )

    def generate_pairs(table, tiles):
        ids = table["id"].to_numpy()
        for left, right in tiles:
            for leader_id in ids[left]:
                tile_sizes = [len(left) + len(right)] * len(right)
                columns = {
                    "a": [leader_id] * len(right),
                    "b": ids[right],
                    "size": tile_sizes,
                }
                yield pa.record_batch(
                    columns, pa.schema(dict.fromkeys(columns, pa.int64()))
                )

    pairs = rows(
        map_tiles(
            replicate_to_tiles(members_df, "id", 10),
            generate_pairs,
            "a long, b long, size long",
        )
    )
    assert [pair[:2] for pair in pairs] == [
        (a, b) for a in range(40) for b in range(90)
    ]
    assert max(size for *_, size in pairs) < 40


def test_connected_components_match_with_and_without_contraction(spark):
    rng = random.Random(0)
    chain = rng.sample(range(500, 700), 200)
    edges = [*zip(chain, chain[1:]), *(rng.sample(range(400), 2) for _ in range(200))]
    expected = min_id_per_component({node for edge in edges for node in edge}, edges)
    for edges_per_task in (100, 1000):
        components_df = find_connected_components(
            spark.createDataFrame(edges, "a long, b long"), edges_per_task
        )
        labeled_df = with_group_min(components_df, ["leader"], "node", "smallest")
        assert rows(labeled_df, "node", "smallest") == sorted(expected.items())
