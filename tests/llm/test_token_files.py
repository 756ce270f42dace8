"""Tests for the range coder and token files: lossless round trips and corruption detection."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from scorebook.llm import queries, token_files
from scorebook.llm.files import vocabulary_path
from scorebook.llm.range_coder import decode_block, encode_block
from scorebook.llm.tokenizing import TextEncoder, WordEncoder
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, stored

DRAW = np.random.default_rng(0)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(vocabulary_path(queries.WORD_VOCABULARY)))


def bits_per_id(ids, vocab_size):
    encoded = encode_block(ids, vocab_size)
    assert np.array_equal(decode_block(encoded, len(ids), vocab_size), ids)
    return 8 * len(encoded) / len(ids)


@pytest.mark.parametrize("count", [1, 2, 512, 513, 20_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 2**19])
def test_block_encoding_round_trips(count, vocabulary):
    bits_per_id(DRAW.integers(0, vocabulary, count), vocabulary)
    bits_per_id(np.full(count, vocabulary - 1), vocabulary)


def test_compression_uses_each_context_order():
    order0_ids = DRAW.integers(0, 16, 100_000)
    order1_ids = np.tile(DRAW.permutation(1000), 100)
    order2_ids = [1, 1]
    while len(order2_ids) < 100_000:
        order2_ids.append((order2_ids[-1] + 3 * order2_ids[-2]) % 31)
    assert 4 < bits_per_id(order0_ids, 50_000) < 4.5
    assert bits_per_id(order1_ids, 50_000) < 0.6
    assert bits_per_id(np.array(order2_ids), 50_000) < 0.6


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError):
        encode_block(np.array([0, 5]), 5)


def test_detects_corruption_and_truncation_at_every_offset():
    entries = np.array([(7, True, 20)], dtype=token_files.DOCUMENT_DTYPE)
    block = token_files.pack_block(entries, np.arange(20, dtype=token_files.ID), 100)
    assert token_files.read_block(pa.BufferReader(block))[1].tolist() == list(range(20))
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(ValueError):
                token_files.read_block(pa.BufferReader(corrupted))


def test_word_encoder_matches_text_encoder(tokenizer):
    word_encoder = WordEncoder(tokenizer)
    text_encoder = TextEncoder(tokenizer)
    fragments = st.sampled_from([*" \n\t.,!'stAÉßµªÿİ7́ ", "<|endoftext|>"]) | st.text(
        max_size=1
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_encoders_match(texts):
        batch = pa.array(texts)
        assert all(
            map(np.array_equal, word_encoder.encode(batch), text_encoder.encode(batch))
        )

    assert_encoders_match()


@pytest.mark.parametrize("by_word", [True, False])
def test_edge_case_rows_round_trip_in_order_across_blocks_and_files(
    spark, tokenizer, tmp_path, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(seed, 40)) for seed in range(20)),
    ]
    sorted_docs = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        (-5, "unlike"),
        *enumerate(texts),
    ]
    output_dir = tmp_path / "token files"
    vocab_path = vocabulary_path(queries.WORD_VOCABULARY)
    corpus_df = documents(spark, sorted_docs[::-1], "start", "ids", "file")
    options = {"by_word": by_word, "block_ids": 300, "file_blocks": 2}
    token_files.write_token_files(corpus_df, str(output_dir), vocab_path, 2, **options)

    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in sorted_docs
    ]
    start_offsets = accumulate(map(len, ids), initial=0)
    packed = (np.array(token_ids, "<u4").tobytes() for token_ids in ids)
    actual = rows(
        token_files.read_token_files(spark, str(output_dir)), "start", "doc_id", "ids"
    )
    assert actual == list(
        zip(start_offsets, (doc_id for doc_id, _ in sorted_docs), packed)
    )
    assert len(list(output_dir.glob("*.ids"))) > 2
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        token_files.write_token_files(corpus_df, str(output_dir), vocab_path, 2)


def test_empty_corpus_produces_no_token_ids(spark, tmp_path):
    vocab_path = vocabulary_path(queries.WORD_VOCABULARY)
    token_files.write_token_files(documents(spark, []), str(tmp_path), vocab_path, 2)
    assert rows(token_files.read_token_files(spark, str(tmp_path))) == []


def test_documents_round_trip(spark, tokenizer, small_data_dir):
    expected, start = [], 0
    for row in sorted(
        stored(small_data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows(queries.token_file_round_trip(spark, small_data_dir)) == expected
