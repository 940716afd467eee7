"""Tests for substring deduplication against brute-force n-gram counts."""

import hashlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from landloom.llm import queries
from landloom.llm.substrings import ShardingSettings, remove_duplicate_substrings
from landloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    make_random_text,
    table,
    words,
)

SHARDING_CONFIGS = {
    "broadcast": ShardingSettings(shard_words=5000),
    "routed": ShardingSettings(broadcast_words=0, shard_words=500),
    "crowded": ShardingSettings(broadcast_words=0, crowd=2),
}


def remaining_words(texts, width=35):
    tokenized = [words(text) for text in texts]
    ngrams = [
        [" ".join(tokens[n : n + width]) for n in range(len(tokens) - width + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for tokens, doc_ngrams in zip(tokenized, ngrams):
        removed = {
            n + k
            for n, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for k in range(width)
        }
        yield len(tokens), len(removed), " ".join(
            w for n, w in enumerate(tokens) if n not in removed
        )


@pytest.mark.parametrize("plan", SHARDING_CONFIGS)
def test_each_sharding_config_removes_exactly_the_duplicate_ngrams(spark, plan):
    shared = make_random_text(1, 60)
    at_threshold = make_random_text(2, 35)
    too_short = make_random_text(3, 34)
    base = make_random_text(4, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        make_near_duplicate(base, 4, 0),
        base.upper(),
        "a " * 35,
        "b " * 36,
        "c d " * 40,
    ]
    texts += [
        f"{make_random_text(10 + n, n)}\n{shared}\t{make_random_text(50 + n, 40)}"
        for n in range(25)
    ]
    texts += [
        at_threshold,
        f"x {at_threshold} y",
        f"p {too_short} q",
        f"r {too_short} s",
    ]
    texts += [
        f"{make_random_text(5, 50)} {make_random_text(6, 20_000)} {make_random_text(5, 50)}"
    ]
    rows = [
        *enumerate(texts),
        (99, make_random_text(7, 40)),
        (99, make_random_text(7, 40)),
        (99, base),
        (None, shared),
    ]
    actual = remove_duplicate_substrings(
        table(spark, rows), sharding=SHARDING_CONFIGS[plan]
    ).collect()
    expected = zip(rows, remaining_words([text for _, text in rows]))
    assert Counter(
        (r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text))) for r in actual
    ) == (Counter((doc_id, *result) for (doc_id, _), result in expected))


def test_removed_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [(1, "é  a b c d\nend "), (2, "a b c"), (3, "b c d"), (4, None)]
    result = (
        remove_duplicate_substrings(table(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["é\nend ", "", "", None]
    assert result[0].removed == [(1, 5)]


def test_empty_table_returns_no_rows(spark):
    assert remove_duplicate_substrings(table(spark, [])).count() == 0


def test_query_matches_reference_on_sample_corpus(spark, plain_inputs):
    rows = (
        queries.read_table(spark, plain_inputs, "documents").orderBy("doc_id").collect()
    )
    expected = [
        (
            row.doc_id,
            n_words,
            n_removed,
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for row, (n_words, n_removed, deduped_text) in zip(
            rows, remaining_words([row.text for row in rows])
        )
    ]
    assert (
        sorted(queries.remove_repeated_passages(spark, plain_inputs).collect())
        == expected
    )


@given(
    st.lists(st.tuples(st.text("ab", max_size=12), st.integers(1, 2))), st.text("abc")
)
def test_matching_statistics_return_longest_repeated_suffix_lengths(passages, query):
    counts = Counter()
    for text, copies in passages:
        for end in range(len(text) + 1):
            counts.update([text[start:end] for start in range(end)] * copies)
    expected = [
        max(
            (end - start for start in range(end) if counts[query[start:end]] > 1),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    assert SuffixAutomaton.build(passages).matching_statistics(query) == expected
