"""Brute-force reference implementations of the corpus operators, for small inputs."""

import base64
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import tiktoken

from scorebook.llm.byte_bpe import SPLIT_PATTERN


def shingle_set(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - width + 1, 1))
    return frozenset(tuple(words[start : start + width]) for start in starts if words)


def jaccard_links(sets, threshold):
    inverted_index = defaultdict(list)
    for key in sorted(sets):
        for shingle in sets[key]:
            inverted_index[shingle].append(key)
    posting_lists = set(map(tuple, inverted_index.values()))
    pairs = {pair for keys in posting_lists for pair in combinations(keys, 2)}
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: score
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def cosine_links(rows, threshold):
    ids, labels, vectors = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= threshold) & np.equal.outer(labels, labels), 1
    )
    return [tuple(pair) for pair in ids[np.argwhere(adjacency)].tolist()]


def min_id_per_component(nodes, edges):
    min_ids = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if min_ids[a] != min_ids[b]]:
        for a, b in pending_edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for i, right_token in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_token == right_token
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


def find_baseline_spans(text):
    def get_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card(match):
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(get_digits(match)[::-1])
        )
        return 16 <= len(get_digits(match)) <= 19 and luhn_sum % 10 == 0

    def is_ip(match):
        return all(float(octet) <= 255 for octet in match.split("."))

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(get_digits(match)) <= 15,
        ),
    )
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def tiktoken_encoding(ranks_path):
    lines = map(bytes.split, ranks_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
