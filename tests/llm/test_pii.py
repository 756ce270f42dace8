"""PII tests: base spans against reference regexes, the label model, additional spans and masking.

All names, addresses and numbers in this module are synthetic.
"""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.llm import pii, queries, weak_supervision
from tests.compare import rows
from tests.llm.brute_force import find_baseline_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_query_plan, stored

REDACTION_CASES = {
    "😀 Write to a.b@mail.example.com.": "😀 Write to [EMAIL].",
    "﻿10.0.0.1﻿or +1 (555) 555-0100": "﻿[IP]﻿or [PHONE]",
    "x@10.0.0.1.example, 4111 1111 1111 1111": "[EMAIL], [CARD]",
    "Call (212) 555-0100 or phone 2125550100": "Call [LOCAL_PHONE] or phone [LOCAL_PHONE]",
    "SSN: 078-05-1120, amex 378282246310005": "SSN: [SOCIAL_SECURITY], amex [SHORT_CARD]",
    "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [IBAN] please",
    "Dr. Quill Varnish, born on 03/04/1980": "Dr. [PERSON], born on [BIRTH_DATE]",
    "Contact Jane Roe, who lives at 12 Elm Street.": "Contact [PERSON], who lives at [ADDRESS].",
}
NON_PII_TEXTS = [
    "version 1.2.3.400 and 4111 1111 1111 1112",
    "order 212-555-0100 was sent on 03/04/1980, at 1700000000",
    "near Saint John Hospital, on page 12 Green Apples",
    "Anna Anna Anna",
]


def collect_pii_spans(corpus_df, classifier):
    spans_col = pii.detect_pii_spans(F.col("text"), classifier)
    return {
        key: list(map(tuple, spans))
        for key, spans in corpus_df.select("doc_id", spans_col).collect()
    }


def test_em_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    labels = rng.choice([-1, 1], (50_000, 1))
    is_correct = rng.random((50_000, 4)) < accuracies
    has_vote = rng.random((50_000, 4)) < 0.7
    vote_counts = np.unique(
        np.where(is_correct, labels, -labels) * has_vote, axis=0, return_counts=True
    )
    assert weak_supervision.estimate_reliabilities(*vote_counts) == pytest.approx(
        accuracies, abs=0.02
    )


@pytest.mark.parametrize("cases", [1e4, 1e12])
def test_classifier_fits_soft_labels_and_keeps_prior_for_unseen_features(cases):
    features = np.array([[1.0, 0, 0], [1, 1, 0], [0, 1, 0]])
    soft_labels = 1 / (1 + np.exp(-features @ [2, -3, 0]))
    weights = weak_supervision.fit_classifier(
        features, soft_labels, np.full(3, cases), np.full(3, 5.0)
    )
    assert weights == pytest.approx([2, -3, 5], abs=0.02)


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        *"0125.. -+@@()a_é😀\n",
        "255",
        "256",
        "a.b",
        "1.2.",
        "+49 30",
        "4111111111111111",
    ]
    rng = random.Random(0)
    texts = dict(enumerate("".join(rng.choices(fragments, k=60)) for _ in range(1500)))
    texts |= {-1: "a@b.cc_d@e.f+g@h.i", -2: "0" * 400 + "1.2.3.4"}
    all_spans = collect_pii_spans(
        documents(spark, texts.items()), pii.fit_span_classifier(documents(spark, []))
    )
    base_spans = {
        key: [span for span in all_spans[key] if span[0] in pii.BASE_KINDS]
        for key in texts
    }
    assert base_spans == {key: find_baseline_spans(text) for key, text in texts.items()}
    assert {kind for spans in base_spans.values() for kind, *_ in spans} == set(
        pii.BASE_KINDS
    )


def test_masks_pii_and_preserves_other_text(spark):
    long_runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + " " * 90_000,
        "Ab " * 50_000,
    ]
    large_cases = {
        "a@b.c, " * 20_000: "[EMAIL], " * 20_000,
        "a@b" + ".c" * 50_000: "[EMAIL]",
    }
    cases = (
        REDACTION_CASES
        | large_cases
        | {text: text for text in NON_PII_TEXTS + EDGE_CASE_TEXTS + long_runs}
    )
    corpus_df = documents(
        spark, [*enumerate(cases), *[(None, "a@b.c")] * 2], "spans", "kind"
    )
    masked_df = pii.mask_pii(corpus_df, pii.fit_span_classifier(corpus_df))
    assert masked_df.columns == corpus_df.columns
    assert rows(masked_df, "doc_id", "text") == [
        *enumerate(cases.values()),
        *[(None, "[EMAIL]")] * 2,
    ]


def test_pii_query_matches_reference_without_python_udf_or_shuffle(
    spark, data_dir, capsys
):
    expected = []
    for row in stored(data_dir, "documents"):
        spans = find_baseline_spans(row["text"])
        counts = (sum(span[0] == kind for span in spans) for kind in pii.BASE_KINDS)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialised.encode()).hexdigest(),
                serialised,
            )
        )
    result_df = queries.personal_data(spark, data_dir)
    assert rows(result_df) == sorted(expected)
    plan = get_query_plan(result_df, capsys)
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
