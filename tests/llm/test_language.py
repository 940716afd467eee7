"""Tests for language identification, including held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from landloom.llm import queries
from landloom.llm.language import (
    BLOOM_INDEX_BITS,
    LanguageBloomFilters,
    estimate_match_rates,
    fit_language_filters,
    identify_languages,
)
from tests.llm.corpus import make_random_text, table

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with disjoint alphabets, too many to fit in a single-byte bitmask.
ALPHABETS = dict(enumerate("abc def ghi jkl mno pqr stu vwx äöü αβγ".split()))


def test_held_out_accuracy_on_sample_corpus(spark, plain_inputs):
    documents_df = queries.read_table(spark, plain_inputs, "documents")
    predictions = (
        queries.predict_languages(spark, plain_inputs)
        .join(documents_df, "doc_id")
        .collect()
    )
    held_out_correct = [
        r.lang_pred == r.lang for r in predictions if r.held_out and r.lang and r.text
    ]
    assert (
        len(predictions) == documents_df.count() and np.mean(held_out_correct) >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_many_languages_and_edge_cases(spark):
    train_rows = [
        (n, make_random_text(n, 300, alphabet), f"l{n}")
        for n, alphabet in ALPHABETS.items()
    ]
    train_rows += [
        (20, None, "void"),
        (21, "yyy zzz", None),
        (22, make_random_text(0, 900, "ghi"), "l2"),
    ]
    filters = fit_language_filters(table(spark, train_rows, SCHEMA))
    expected = {
        make_random_text(99, 5, alphabet).upper(): f"l{n}"
        for n, alphabet in ALPHABETS.items()
    }
    expected |= {
        None: "und",
        "": "und",
        "12 ?! 😀": "und",
        make_random_text(1, 30_000, "def"): "l1",
    }
    # No filter contains these n-grams, so the tie goes to the language with the most training text.
    expected["yyy zzz"] = "l2"
    rows = [*enumerate(expected), *enumerate(expected)]
    predictions = identify_languages(table(spark, rows), filters).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        (doc_id, expected[text]) for doc_id, text in rows
    )
    assert all(row.score == 0 for row in predictions if row.lang_pred == "und")


def test_empty_training_set_predicts_undetermined(spark):
    filters = fit_language_filters(table(spark, [], SCHEMA))
    predictions_df = identify_languages(table(spark, [(None, "text")]), filters)
    assert predictions_df.collect() == [(None, "und", 0)]
    assert identify_languages(table(spark, []), filters).count() == 0


def test_match_rates_correct_for_bloom_filter_false_positives():
    masks = (np.random.default_rng(0).random((1, 1 << BLOOM_INDEX_BITS)) < 0.8).astype(
        np.uint8
    )
    false_positive_rates = LanguageBloomFilters(["noise"], masks).false_positive_rates()
    assert false_positive_rates == pytest.approx([0.512], abs=0.01)
    assert (
        estimate_match_rates(
            masks, false_positive_rates, pa.array([make_random_text(0, 5000)])
        )
        < 0.03
    )
