"""Tests for language identification: kernel correctness, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from scorebook.llm import language, queries
from tests.compare import rows
from tests.llm.corpus import documents, generate_words, stored

ALPHABETS = {"latin": "aeioubdklm", "greek": "αειουβδκλμ", "cyrillic": "аеиоубдклм"}


def generate_language_text(lang, seed, num_words=30):
    return " ".join(generate_words(seed, num_words, ALPHABETS[lang]))


def test_kernel_counts_distinct_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        return {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}

    sets = [extract_ngrams(text) for text in (" banana band ", " bandana ", " été ")]
    expected = [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets] for a in sets]
    features = language.NgramFeaturizer(3).presence(
        pa.array(["Banana, band!", "bandana", "1. ÉTÉ"])
    )
    landmarks = language.LandmarkMatrix(np.packbits(features, axis=1))
    assert landmarks.kernel(features) == pytest.approx(np.array(expected))

    coefficients = np.array([[1.0, 0], [-2, 1], [0.5, 3]])
    raw_scores = features[:, landmarks.slots] @ landmarks.fold(coefficients)
    scores = raw_scores / np.sqrt(features.sum(axis=1, keepdims=True))
    assert scores == pytest.approx(expected @ coefficients, abs=1e-5)


def test_identifies_language_of_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in stored(data_dir, "documents")}
    actual = rows(queries.document_languages(spark, data_dir))
    expected_split = [
        (key, zlib.crc32(str(key).encode()) % 4 == 2) for key in sorted(labels)
    ]
    assert [row[:2] for row in actual] == expected_split
    assert all(0 <= score <= 1 for *_, score in actual)
    assert (
        np.mean([lang == labels[key] for key, held_out, lang, _ in actual if held_out])
        > 0.98
    )


def test_handles_edge_case_rows_in_training_and_prediction(spark):
    labelled = [
        (seed, generate_language_text(lang, seed), lang)
        for lang in ALPHABETS
        for seed in range(60)
    ]
    duplicates = [(0, generate_language_text("latin", 0), "latin")] * 500
    invalid = [
        (1, None, "greek"),
        (2, "123", "digits"),
        (3, generate_language_text("greek", 3), None),
    ]
    training_df = documents(spark, labelled + duplicates + invalid, "turn", "texts")
    model = language.fit_language_model(training_df, rows_per_language=30, landmarks=24)
    assert model.languages == sorted(ALPHABETS)

    long = generate_language_text("greek", 100, 200_000)
    short = generate_language_text("cyrillic", 101, 8)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "12 + 5 !"),
        (4, long),
        (5, short),
        (5, short),
        (None, short),
    ]
    corpus_df = documents(
        spark, [*edge_cases, (6, "日本語のテキスト")], "score", "prediction"
    )
    actual = rows(
        language.identify_languages(corpus_df, model).filter("NOT doc_id <=> 6")
    )
    assert actual[:3] == [(key, "und", 0.0) for key in (1, 2, 3)]
    assert [lang for _, lang, _ in actual[3:]] == ["greek", *["cyrillic"] * 3]
    identified_df = language.drop_unidentified(corpus_df, model)
    assert rows(identified_df, "doc_id", "score") == [
        (key, "clash") for key in (4, 5, 5, None)
    ]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = language.fit_language_model(documents(spark, []))
    assert rows(language.identify_languages(documents(spark, [(1, "a")]), model)) == [
        (1, "und", 0)
    ]
    assert rows(language.identify_languages(documents(spark, []), model)) == []
