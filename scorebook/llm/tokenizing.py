"""Encode text as token ids within a single task, using the tokenizers library."""

import string
from array import array
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scorebook.llm.batches import lengths_to_offsets

ID = np.dtype("<u4")

WORD_CACHE_SIZE = 500_000
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's offset."""
        ids = [np.array(self._ids(text.as_py()), ID) for text in texts]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder(TextEncoder):
    """Caching encoder for tokenizers that drop whitespace and encode each letter run separately.

    Each distinct word is encoded once. The library spends most of its time on normalization and
    pre-tokenization, which words of Latin-1 letters can skip: they are mapped through a
    per-character translation table derived from the tokenizer and passed directly to its model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._spelling = {ord(letter): self._spelt(letter) for letter in LETTERS}
        alphabets = string.ascii_uppercase, string.ascii_lowercase
        self._ignores_case = (
            len({alphabet.translate(self._spelling) for alphabet in alphabets}) == 1
        )
        self._stems: dict[str, bytes] = {}
        self._others: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same token ids and offsets as ``TextEncoder``."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        packed = self._pack_words(words.dictionary).take(words.indices)
        _, word_offsets, ids = packed.buffers()
        offsets = (
            np.frombuffer(word_offsets, np.int64)[word_lists.offsets.to_numpy()]
            // ID.itemsize
        )
        return np.frombuffer(ids, ID, offsets[-1]), offsets

    def _pack_words(self, words: pa.Array) -> pa.Array:
        """Pack each word's ids, encoding a Latin-1 word and its trailing punctuation separately."""
        is_latin1_word = pc.match_substring_regex(words, f"^[{LETTERS}]+[[:punct:]]*$")
        stems = pc.if_else(
            is_latin1_word, pc.ascii_rtrim(words, string.punctuation), ""
        )
        stems = pc.ascii_lower(stems) if self._ignores_case else stems
        remainders = pc.if_else(is_latin1_word, pc.utf8_ltrim(words, LETTERS), words)
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling

        def encode_stem(stem: str) -> list[int]:
            return [token.id for token in tokenize(stem.translate(translation_table))]

        parts = _encode_with_cache(stems, self._stems, encode_stem), _encode_with_cache(
            remainders, self._others, self._ids
        )
        return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))

    def _spelt(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        ((pre_token, _),) = pre_tokenizer.pre_tokenize_str(normalized)
        return pre_token


def _encode_with_cache(
    words: pa.Array, cache: dict[str, bytes], encode: Callable[[str], list[int]]
) -> pa.Array:
    """Return the packed token ids of ``words``, encoding only cache misses."""
    if len(cache) > WORD_CACHE_SIZE:
        # Frequent words tend to be cached first, so evict the newer half.
        for word in list(islice(cache, WORD_CACHE_SIZE // 2, None)):
            del cache[word]
    dict_encoded = words.dictionary_encode()
    packed = []
    for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False):
        if (ids := cache.get(word)) is None:
            ids = cache[word] = array("I", encode(word)).tobytes()
        packed.append(ids)
    return pa.array(packed, pa.large_binary()).take(dict_encoded.indices)
