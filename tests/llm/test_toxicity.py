"""Tests for toxicity scoring and held-out accuracy. All insults here are synthetic test data."""

from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landloom.llm import queries
from landloom.llm.levenshtein import FuzzyLexicon
from landloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    make_random_text,
    table,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def scores(spark, model, texts):
    scored = score_toxicity(table(spark, enumerate(texts)), model).orderBy("doc_id")
    return [row.score for row in scored.collect()]


@pytest.fixture(scope="module")
def unfitted(spark):
    return fit_toxicity_model(table(spark, []), table(spark, [], LABEL_SCHEMA))


@given(
    st.sets(st.text("abé", min_size=1, max_size=6)),
    st.lists(st.text("abéx", max_size=7)),
    st.integers(0, 2),
)
def test_automaton_matches_exactly_the_terms_within_edit_distance(
    terms, query_words, max_edits
):
    lexicon = FuzzyLexicon(terms, max_edits)
    for word in query_words:
        distances = {term: edit_distance(term, word) for term in terms}
        assert lexicon.matches(word) == {
            term: d for term, d in distances.items() if d <= max_edits
        }


@given(st.sets(st.text("abé", min_size=1, max_size=6)), st.text("abéx", max_size=7))
def test_adjacent_transposition_counts_as_one_edit_when_enabled(terms, word):
    transposed = {
        word[:n] + word[n : n + 2][::-1] + word[n + 2 :] for n in range(len(word))
    }
    expected = dict.fromkeys(transposed & terms, 1) | FuzzyLexicon(terms).matches(word)
    assert FuzzyLexicon(terms, swaps=True).matches(word) == expected


def test_flags_obfuscated_abuse_but_not_alphanumeric_codes(spark, unfitted):
    toxic = [
        "you 1d10t",
        "You MOROOOON",
        "$7up1d l0$3r",
        "you stpuid imbceile",
        "you jackasssss",
    ]
    benign = [
        "you owe 105357 for part 1d10",
        "Sooooo good of you",
        'He wrote "you 1d10t" there.',
    ]
    assert min(scores(spark, unfitted, toxic)) >= queries.TOXICITY_THRESHOLD
    assert max(scores(spark, unfitted, benign)) < queries.TOXICITY_THRESHOLD


def test_flags_misspelled_abuse_but_not_quotations(spark, unfitted):
    toxic = [
        "You idiot!",
        "you are an id1ot",
        "What a stuppid imbecille.",
        "Stupid, stupid MORON",
    ]
    toxic += [
        f"{make_random_text(0, 30_000)} you stupid moron",
        'A "good" idea, you idiot, a "fine" one',
    ]
    benign = [
        'She wrote "you stupid idiot" on it.',
        "The word moron is old.",
        "An old idiom.",
    ]
    benign += ["Il a crié «you idiot» hier.", *EDGE_CASE_TEXTS]
    assert min(scores(spark, unfitted, toxic)) >= queries.TOXICITY_THRESHOLD
    assert (
        0 < min(result := scores(spark, unfitted, benign))
        and max(result) < queries.TOXICITY_THRESHOLD
    )


def test_learns_toxic_terms_but_ignores_near_duplicates_and_similar_benign_words(spark):
    base_text = make_random_text(999, 200)
    texts = [
        f"{make_random_text(n, 40)} {'snarg blorfin' if n % 8 == 0 else 'snark'}"
        for n in range(160)
    ]
    texts += [
        f"{make_near_duplicate(base_text, 1, n)} snarg blorfin" for n in range(30)
    ]
    labels = [(n, int("snarg" in text)) for n, text in enumerate(texts)]
    labels += [(0, 1), (1, None), (None, 1), (5000, 1), (6000, 0)]
    documents = table(spark, [*enumerate(texts), (6000, None), (0, texts[0])])
    model = fit_toxicity_model(documents, table(spark, labels, LABEL_SCHEMA))
    result = scores(
        spark,
        model,
        ["a snarg blorfin", "sn4rg blorffin", "snark snark snark", base_text],
    )
    assert [score >= queries.TOXICITY_THRESHOLD for score in result] == [
        True,
        True,
        False,
        False,
    ]


def test_duplicate_training_rows_do_not_make_benign_words_toxic(spark):
    rows = [
        (n, f"{make_random_text(n, 40)} {'snarg blorfin' * (n % 8 == 0)}")
        for n in range(160)
    ]
    labels = table(spark, [(n, int(n % 8 == 0)) for n, _ in rows], LABEL_SCHEMA)
    baseline, with_duplicates = (
        fit_toxicity_model(table(spark, rows + rows[:1] * n), labels) for n in (0, 20)
    )
    assert with_duplicates.lexicon == baseline.lexicon
    np.testing.assert_allclose(with_duplicates.weights, baseline.weights)
    assert (
        scores(spark, with_duplicates, [make_random_text(0, 40)])[0]
        < queries.TOXICITY_THRESHOLD
    )


def test_duplicate_rows_score_equally_and_empty_table_returns_no_rows(spark, unfitted):
    result = score_toxicity(
        table(spark, [(None, "moron"), (None, "moron")]), unfitted
    ).collect()
    assert len(result) == 2 and result[0] == result[1]
    assert score_toxicity(table(spark, []), unfitted).count() == 0


def test_held_out_precision_and_recall_on_sample_corpus(spark, test_data):
    input_dir = str(test_data / "sf0.1")
    scored = queries.toxicity_scores(spark, input_dir).filter("held_out")
    result = scored.join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    ).collect()
    # Some low-quality documents are labelled toxic even though no abusive words remain in the text.
    assert np.mean([row.predicted for row in result if row.toxic]) >= 0.9
    assert (
        np.mean([row.predicted for row in result if row.toxic and row.quality]) >= 0.97
    )
    assert np.mean([row.toxic for row in result if row.predicted]) >= 0.95
