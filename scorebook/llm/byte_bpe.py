"""Linear-time byte-level BPE using longest-match backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes (van Antwerpen and Neubeck, 2024). This avoids replaying merges: an
Aho-Corasick automaton finds the longest token at each position, and the encoder backtracks to
shorter ones when a token is incompatible with its predecessor. Bytes are stored as Latin-1
strings because the automaton can only search strings.
"""

import base64
import math
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    split_text_batches,
    sanitize_text,
)

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHED_PIECES = CACHED_PAIRS = 2**17
DECODE_BATCH_SIZE = 128

Ranks = dict[str, int]
Merges = dict[int, tuple[int, int]]


class BytePairCodec:
    """Column functions that encode and decode text using a tiktoken ranks file.

    They run row by row without a shuffle, so ties, duplicate rows, extra columns and empty tables
    need no special handling. Only the vocabulary is broadcast. Letter and digit classes follow
    the regex library's Unicode version, which may be newer than tiktoken's.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> None:
        ranks = read_ranks(ranks_path)
        self._vocabulary = spark.sparkContext.broadcast((ranks, recover_merges(ranks)))
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Encode text to ids, matching tiktoken without special tokens. Null is treated as empty."""
        vocabulary = self._vocabulary
        pattern = self._pattern

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode_batches(
                batches, BacktrackingEncoder(*vocabulary.value, pattern)
            )

        return bpe_encode(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes; null if the list is null or any id is null or unknown."""
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(vocabulary.value[0])
            for batch in batches:
                for start in range(0, len(batch), DECODE_BATCH_SIZE):
                    yield decoder.decode(batch.slice(start, DECODE_BATCH_SIZE))

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one Python worker, returning ``ids`` and ``decoded`` bytes."""
        vocabulary = self._vocabulary
        pattern = self._pattern

        @F.arrow_udf("ids array<int>, decoded binary")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(vocabulary.value[0])
            for ids in _encode_batches(
                batches, BacktrackingEncoder(*vocabulary.value, pattern)
            ):
                yield pa.StructArray.from_arrays(
                    [ids, decoder.decode(ids)], ["ids", "decoded"]
                )

        return bpe_round_trip(sanitize_text(text))


class Decoder:
    """Per-task decoder for lists of token ids."""

    def __init__(self, ranks: Ranks) -> None:
        tokens_by_rank = {
            rank: token.encode("latin-1") for token, rank in ranks.items()
        }
        # The last slot is a null sentinel that all out-of-range ids map to.
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 2)), pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        size = len(self._tokens)
        ids = np.clip(id_lists.flatten().fill_null(-1).to_numpy(), -1, size - 1) % size
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(to_list_array(self._tokens.take(ids), offsets), b"")
        return pc.if_else(id_lists.is_valid(), decoded, None)


class BacktrackingEncoder:
    """Per-task text encoder with LRU caches for encoded pieces and token pair compatibility."""

    def __init__(
        self, ranks: Ranks, merges: Merges, pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks, self._merges = ranks, merges
        self._merged = {parts: rank for rank, parts in merges.items()}
        self._tokens = {
            rank: token
            for token, rank in ranks.items()
            if len(token) == 1 or rank in merges
        }
        self._automaton = ahocorasick.Automaton()
        for rank, token in sorted(self._tokens.items(), key=lambda item: len(item[1])):
            # Each match is (rank, length, match for the next shorter prefix token).
            prefixes = (
                self._automaton.get(token[:-suffix_len], None)
                for suffix_len in range(1, len(token))
            )
            self._automaton.add_word(
                token, (rank, len(token), next(filter(None, prefixes), None))
            )
        self._automaton.make_automaton()

        self._split = regex.compile(pattern).findall
        self._piece_ids = lru_cache(CACHED_PIECES)(self._encode_piece)
        is_rank_ordered = all(
            part < rank or part not in merges
            for rank, parts in merges.items()
            for part in parts
        )
        is_compatible = (
            self._border_survives if is_rank_ordered else self._pair_survives
        )
        self._compatible = lru_cache(CACHED_PAIRS)(is_compatible)

    def encode(self, text: str) -> bytes:
        """Encode text to token ids packed as 32-bit integers."""
        return b"".join(map(self._piece_ids, self._split(text)))

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        if data in self._ranks:
            return array("i", [self._ranks[data]]).tobytes()
        # Later matches overwrite earlier ones, leaving the longest token at each position. Only
        # one compatible token sequence can reach a position, so no token is tried there twice.
        candidates = {
            last_index + 1 - match[1]: match
            for last_index, match in self._automaton.iter(data)
        }
        ids = []
        position = 0
        end = len(data)
        is_compatible = self._compatible
        while position < end:
            if match := candidates[position]:
                rank, length, candidates[position] = match
                if not ids or is_compatible(ids[-1], rank):
                    ids.append(rank)
                    position += length
            else:
                position -= len(self._tokens[ids.pop()])
        return array("i", ids).tobytes()

    def _border_survives(self, left: int, right: int) -> bool:
        """Check that no earlier merge spans the token boundary, undoing merges in reverse order."""
        merges, rank_limit = self._merges, math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in merges and (left > right or right not in merges):
                rank_limit, left = left, merges[left][1]
            elif right in merges:
                # Rank ties go to the leftmost merge, which here is the one spanning the boundary.
                rank_limit, right = right + 1, merges[right][0]
            else:
                return True
        return False

    def _pair_survives(self, left: int, right: int) -> bool:
        """Check a pair by re-encoding it; the slower fallback if tokens can rank before their parts."""
        pair = [self._tokens[left], self._tokens[right]]
        return merge_by_rank("".join(pair), self._ranks) == pair


def read_ranks(path: str | Path) -> Ranks:
    """Read one base64 token and rank per line. The vocabulary must include all 256 single bytes."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines
    }
    if any(chr(byte) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not a byte-level vocabulary")
    return ranks


def recover_merges(ranks: Ranks) -> Merges:
    """Map each token reachable by merging to the pair of tokens it is merged from."""
    splits = (
        (rank, merge_by_rank(token, ranks, down_to=2)) for token, rank in ranks.items()
    )
    return {
        rank: (ranks[parts[0]], ranks[parts[1]])
        for rank, parts in splits
        if len(parts) == 2
    }


def merge_by_rank(data: str, ranks: Ranks, down_to: int = 1) -> list[str]:
    """Apply naive BPE to a short input: repeatedly merge the lowest-rank pair, leftmost first."""
    parts = list(data)
    while len(parts) > down_to:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) == math.inf:
            break
        index = pair_ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _encode_batches(
    batches: Iterator[pa.Array], encoder: BacktrackingEncoder
) -> Iterator[pa.Array]:
    for chunk in split_text_batches(
        pa.record_batch({"text": texts}) for texts in batches
    ):
        packed = [encoder.encode(text) for text in chunk["text"].to_pylist()]
        ids = np.frombuffer(b"".join(packed), dtype=np.int32)
        yield to_list_array(
            ids, lengths_to_offsets([len(row) for row in packed]) // ids.itemsize
        )
