"""PII detection with weak supervision (data programming; Ratner et al., 2016).

Regular expressions generate candidate spans, and labeling functions vote on them using format,
gazetteers and context. No manual labels are needed: expectation-maximisation (EM) estimates each
labeling function's accuracy from vote agreement across the corpus. The resulting soft labels train
the final classifier, which also uses a span's shape and preceding words as features.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.values import quoted
from landloom.llm.logistic import fit_logistic, logit, sigmoid
from landloom.llm.pii_candidates import (
    NUM_FEATURES,
    KINDS,
    LABELERS,
    Candidate,
    Description,
    find_candidates,
)
from landloom.llm.skew import bottom_k_sample
from landloom.llm.text import iter_chunks, columns_except, map_batches, map_texts
from landloom.storage import ScratchTables

# Prior probability that a span is PII when every labeling function abstains.
BASE_RATE = 0.3
# Prior accuracy of each labeling function, and the prior's weight as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 50
EM_STEPS = 200
# Dropout rate for vote features, applied to half of the final classifier's training examples.
HIDDEN_VOTES = 0.25

_SPAN_TYPE = (
    "struct<kind: string, start: long, end: long, certain: boolean, score: double>"
)
_SPAN_FEATURES_SCHEMA = (
    "votes array<tinyint>, kind int, shape array<double>, context array<smallint>"
)


def estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy with EM from vote patterns and their counts.

    Patterns with a single vote are ignored because they carry no information about agreement.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(EM_STEPS):
        pii_probs = sigmoid(logit(BASE_RATE) + votes @ logit(accuracies))[:, None]
        correct_votes = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        total_votes = counts @ (votes != 0)
        accuracies = (correct_votes + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            total_votes + PRIOR_VOTES
        )
    return accuracies


def _merge_overlapping_spans(spans: list[Candidate]) -> list[tuple[int, int, str]]:
    """Merge spans into sorted, disjoint (start, end, kind) tuples, keeping the first one's kind."""
    merged = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1][1]:
            start, end, kind = merged[-1]
            merged[-1] = start, max(end, span.end), kind
        else:
            merged.append((span.start, span.end, span.kind))
    return merged


@dataclass(frozen=True)
class SpanClassifier:
    """PII classifier with estimated labeling accuracies (`reliabilities`) and model `weights`."""

    reliabilities: dict[str, float]
    weights: np.ndarray
    threshold: float = 0.5

    def score(self, span: Candidate) -> float:
        """Return the probability that a span is PII."""
        return float(sigmoid(Description.of(span).features() @ self.weights))

    def accept(self, candidates: list[Candidate]) -> list[tuple[Candidate, float]]:
        """Return the accepted spans of one text with their scores.

        Spans marked `is_certain` are always accepted. The rest are considered in descending score
        order and must meet the threshold without overlapping an accepted span.
        """
        scored = [(span, self.score(span)) for span in candidates]
        accepted = [(span, score) for span, score in scored if span.is_certain]
        covered = _merge_overlapping_spans([span for span, _ in accepted])
        for span, score in sorted(
            scored, key=lambda entry: (-entry[1], entry[0].start)
        ):
            index = bisect_left(covered, (span.end,))
            if score >= self.threshold and not (
                index and covered[index - 1][1] > span.start
            ):
                insort(covered, (span.start, span.end, span.kind))
                accepted.append((span, score))
        return sorted(
            accepted, key=lambda entry: (KINDS.index(entry[0].kind), entry[0].start)
        )


def _extract_candidate_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for chunk in iter_chunks(batches):
        spans = [
            span
            for row_spans in find_candidates(chunk["text"]).values()
            for span in row_spans
        ]
        if spans:
            yield [[span.start for span in spans], *zip(*map(Description.of, spans))]


def fit_span_classifier(
    documents: DataFrame, most_spans: int = 20_000
) -> SpanClassifier:
    """Estimate labeling accuracies on all candidates, then train on at most `most_spans` of them.

    Spans are deduplicated by start offset and features before sampling, so a heavily duplicated
    text cannot dominate the sample. If there are no candidates, the classifier falls back to a
    weighted vote using the prior accuracies.
    """
    schema = f"start long, {_SPAN_FEATURES_SCHEMA}"
    fields = Description._fields
    span_features = map_batches(
        documents.select("text"), _extract_candidate_features, schema
    )
    with ScratchTables(documents.sparkSession) as scratch:
        spans = scratch.store(span_features.groupBy("start", *fields).count())
        # Safe to collect: there are at most 3 ** len(LABELERS) distinct vote patterns.
        patterns = sorted(spans.groupBy("votes").sum("count").collect())
        sample_df = bottom_k_sample(
            spans, spans.count(), most_spans, F.xxhash64("start", *fields)
        )
        sample = [
            Description(**row)
            for row in sample_df.select(*fields).toArrow().to_pylist()
        ]
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, len(LABELERS))
    accuracies = estimate_labeler_accuracies(
        votes, np.array([count for _, count in patterns])
    )

    vote_weights = np.zeros(NUM_FEATURES)
    vote_weights[: 1 + len(LABELERS)] = logit(np.append(BASE_RATE, accuracies))
    features = np.array([span.features() for span in sample]).reshape(-1, NUM_FEATURES)
    soft_labels = sigmoid(features @ vote_weights)
    # Add a copy of each example with vote dropout so the model learns to use shape and context.
    masked = features.copy()
    draws = np.random.default_rng(0).random((len(sample), len(LABELERS)))
    masked[:, 1 : 1 + len(LABELERS)] *= draws > HIDDEN_VOTES
    weights = fit_logistic(
        np.vstack([features, masked]), np.tile(soft_labels, 2), vote_weights
    )
    return SpanClassifier(dict(zip(LABELERS, accuracies.tolist())), weights)


def find_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return each row's `doc_id` and detected PII `spans` (kind, start, end, certain, score).

    Offsets are in code points with an exclusive end. Spans are ordered by kind, then start offset.
    Well-formed emails, IP addresses, card numbers and international phone numbers are `certain`:
    they are always kept and may overlap. Other overlaps are resolved by highest score, then
    earliest start.

    Null or empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, other columns are ignored, and empty input returns an empty result. No shuffle
    is required.
    """

    def detect_spans(texts: pa.Array) -> list:
        spans = [[] for _ in range(len(texts))]
        for row, candidates in find_candidates(texts).items():
            for span, score in classifier.accept(candidates):
                spans[row].append(
                    (span.kind, span.start, span.end, span.is_certain, score)
                )
        return [spans]

    return map_texts(documents, detect_spans, f"spans array<{_SPAN_TYPE}>")


def redact_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder such as `[EMAIL]`.

    All other text and columns are unchanged.
    """

    def redact(texts: pa.Array) -> list:
        redacted = texts.to_numpy(zero_copy_only=False)
        for row, candidates in find_candidates(texts).items():
            parts, offset = [], 0
            for start, end, kind in _merge_overlapping_spans(
                [span for span, _ in classifier.accept(candidates)]
            ):
                parts += [redacted[row][offset:start], f"[{kind.upper()}]"]
                offset = end
            redacted[row] = "".join([*parts, redacted[row][offset:]])
        return [redacted]

    redacted_df = map_texts(
        documents, redact, "text string", columns_except(documents, ["text"])
    )
    return redacted_df.select(*map(quoted, documents.columns))
