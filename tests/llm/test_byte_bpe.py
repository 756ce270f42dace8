"""Tests comparing backtracking BPE with tiktoken and rank-based merging."""

import random
from array import array
from hashlib import sha256
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import queries
from scorebook.llm.byte_bpe import (
    BacktrackingEncoder,
    BytePairCodec,
    recover_merges,
    merge_by_rank,
    read_ranks,
)
from scorebook.llm.files import vocabulary_path
from tests.compare import rows
from tests.llm.brute_force import tiktoken_encoding
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_query_plan, stored


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def expected_ids(ranks_path):
    return tiktoken_encoding(ranks_path).encode_ordinary


@pytest.fixture(scope="module")
def encoder(ranks_path):
    ranks = read_ranks(ranks_path)
    return BacktrackingEncoder(ranks, recover_merges(ranks))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text("ab e\n'=-é中😀1\x1c\x85 ") | st.text(st.characters(max_codepoint=0x52F))
)
def test_encoding_matches_tiktoken(encoder, expected_ids, text):
    assert array("i", encoder.encode(text)).tolist() == expected_ids(text)


@pytest.mark.parametrize("shuffled", [False, True])
def test_encoding_matches_merge_by_rank_on_synthetic_vocabularies(shuffled):
    """Cover tokens unreachable by merging and, when shuffled, tokens ranked before their parts."""
    rng = random.Random(shuffled)
    tokens = [
        "".join(letters)
        for size in range(2, 6)
        for letters in product("ab", repeat=size)
    ]
    for _ in range(60):
        sampled = rng.sample(tokens, 30)
        vocabulary = [
            *map(chr, range(256)),
            *(sampled if shuffled else sorted(sampled, key=len)),
        ]
        ranks = {token: rank for rank, token in enumerate(vocabulary)}
        encoder = BacktrackingEncoder(ranks, recover_merges(ranks))
        for text in ("".join(rng.choices("ab", k=25)) for _ in range(20)):
            expected = [ranks[token] for token in merge_by_rank(text, ranks)]
            assert array("i", encoder.encode(text)).tolist() == expected


def test_encodes_very_long_word(encoder, expected_ids):
    word = "".join(random.Random(0).choices("etaoin", k=100_000))
    assert array("i", encoder.encode(word)).tolist() == expected_ids(word)


def test_edge_case_rows_round_trip_without_shuffle(
    spark, ranks_path, expected_ids, capsys
):
    codec = BytePairCodec(spark, ranks_path)
    corpus = [
        *enumerate(EDGE_CASE_TEXTS),
        (99, "twice"),
        (99, "twice"),
        (None, "no id"),
    ]
    encoded_df = documents(spark, corpus, "ids").withColumn("ids", codec.encode("text"))
    actual = rows(
        encoded_df.select("doc_id", "ids", codec.decode("ids").alias("bytes"))
    )
    assert actual == [
        (key, expected_ids(text or ""), (text or "").encode()) for key, text in corpus
    ]
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )

    invalid_df = spark.createDataFrame(
        [(None,), ([1, None],), ([10**6],), ([-1],)], "ids array<int>"
    )
    decoded_df = invalid_df.select(codec.decode("ids"))
    assert rows(decoded_df) == [(None,)] * 4
    assert "Exchange" not in get_query_plan(decoded_df, capsys)


def test_round_trip_query_matches_tiktoken(spark, expected_ids, small_data_dir):
    expected = []
    for row in stored(small_data_dir, "documents"):
        ids = expected_ids(row["text"])
        digests = (
            sha256(text.encode()) for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append(
            (row["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert rows(queries.byte_pair_round_trip(spark, small_data_dir)) == sorted(expected)
