"""Tests for PII redaction. All names, numbers, addresses and credentials here are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.llm import pii, queries
from landloom.llm.pii_candidates import find_candidates
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTION_CASES = {
    "😀 a.b@example.com, 10.0.0.255": "😀 [EMAIL], [IP]",
    "pay 4111 1111 1111 1111 or +1 (202) 555-0100": "pay [CARD] or [PHONE]",
    "both +4222222222222 at once": "both [PHONE] at once",
    "Ask Dr. Quill or Mary Smith today": "Ask Dr. [NAME] or [NAME] today",
    "write to ann [at] example [dot] org": "write to [EMAIL]",
    "call 202.555.0100 now": "call [PHONE] now",
    "born 01/02/1990, passport X1234567": "born [BIRTH_DATE], passport [IDENTIFIER]",
    "use password=tr0ub4dor here": "use password=[SECRET] here",
    "to DE89 3704 0044 0532 0130 00 at 12 Elm Street": "to [IBAN] at [ADDRESS]",
    "from 2001:db8::8a2e:370:7334, 2001:db8:0:1:2:3:4:5.": "from [IP], [IP].",
    "device 00:00:5E:00:53:AF joined": "device [IDENTIFIER] joined",
    f"with AKIA{'MADEUP12' * 2} or ghp_{'madeup123' * 4}": "with [SECRET] or [SECRET]",
    "sent eyJmadeup12345.eyJmadeup67890.madeup_sign twice": "sent [SECRET] twice",
    "a\n-----BEGIN EC PRIVATE KEY-----\nmadeup123\n-----END EC PRIVATE KEY-----": "a\n[SECRET]",
}
PII_FREE_TEXTS = [
    "published 2020-01-02 under order 12345678",
    "the John Smith Museum has 1250000 visitors",
    "1.2.3.256 and 4111 1111 1111 1112 and +12 34",
    "the secret: patience",
    "login at 12:30:45 calls face::add on ::1, or on 1:2:3:4:5::6:7:8:9 and ff:ff:ff:ff:ff:ff",
    f"AKIA{'X' * 16} " + "eyJ-" * 20_000 + " " + "ab:" * 20_000,
    "1" * 70_000 + "@" + "a" * 70_000,
    make_random_text(0, 20_000),
    *EDGE_CASE_TEXTS,
]


def is_valid_pii(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_digits = "".join(
        str(digit * (1 + n % 2)) for n, digit in enumerate(reversed(digits))
    )
    return {
        "email": True,
        "ip": kind == "ip" and all(int(octet) <= 255 for octet in value.split(".")),
        "card": 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def find_validated_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_pii(kind, match[0])
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"a@.+- (é_1", "x@y.z", "1.2", "256", "007", "4222222222222"])
    )
)
def test_linear_time_patterns_match_reference_regexes(parts):
    text = "".join(parts)
    candidates = find_candidates(pa.array([text])).get(0, [])
    assert [
        span[:3] for span in candidates if span.is_certain
    ] == find_validated_pii_spans(text)


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.6, 0.9])
    true_labels = np.where(rng.random((20_000, 1)) < pii.BASE_RATE, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated = pii.estimate_labeler_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_redacts_pii_and_preserves_clean_text(spark):
    rows = [
        *enumerate([*REDACTION_CASES, *PII_FREE_TEXTS]),
        (None, "x@y.z"),
        (None, "x@y.z"),
    ]
    documents = table(spark, rows)
    redacted = pii.redact_personal_data(documents, pii.fit_span_classifier(documents))
    assert redacted.columns == documents.columns
    texts = [row.text for row in redacted.orderBy("doc_id").collect()]
    assert texts == ["[EMAIL]", "[EMAIL]", *REDACTION_CASES.values(), *PII_FREE_TEXTS]


def test_empty_training_set_falls_back_to_weighted_vote(spark):
    classifier = pii.fit_span_classifier(table(spark, []))
    assert pii.find_personal_data(table(spark, []), classifier).count() == 0
    result = pii.find_personal_data(
        table(spark, [(1, "é Mrs Quill"), (2, None)]), classifier
    )
    assert [
        [span[:4] for span in row.spans] for row in result.orderBy("doc_id").collect()
    ] == [
        [("name", 6, 11, False)],
        [],
    ]


def test_query_matches_reference_on_sample_corpus(spark, plain_inputs):
    texts = dict(
        queries.read_table(spark, plain_inputs, "documents")["doc_id", "text"].collect()
    )
    result = queries.personal_data_spans(spark, plain_inputs).collect()
    assert len(result) == len(texts)
    for row in result:
        expected = find_validated_pii_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in expected]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized


def test_training_sample_deduplicates_spans(spark, monkeypatch):
    texts = ["write to ann@mail.test"] * 3000 + [
        f"{'x' * n} host 10.0.0.{n}" for n in range(20)
    ]
    captured_features = []
    monkeypatch.setattr(
        pii, "fit_logistic", lambda features, *_: captured_features.append(features)
    )
    pii.fit_span_classifier(table(spark, enumerate(texts)), most_spans=50)
    # Each span yields two training examples, one with some votes masked.
    assert len(captured_features[0]) == 2 * 21
