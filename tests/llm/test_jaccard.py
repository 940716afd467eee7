"""Test the Jaccard join, signature trees and connected components against brute force."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.llm.components import connected_components
from landloom.llm.jaccard import JaccardJoin
from landloom.llm.signature_tree import SignatureTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    make_random_text,
    table,
    words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text):
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return (
        {" ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def cluster_shingle_sets(shingle_sets):
    def is_similar(a, b):
        passes_size_filter = 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b), 1)
        return passes_size_filter and 100 * len(a & b) >= 75 * len(a | b)

    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if is_similar(a, b)
    ]
    return label_connected_components(dict(shingle_sets), edges)


def expected_rows(rows):
    labels = cluster_shingle_sets(
        [(doc_id, get_shingles(text)) for doc_id, text in rows if doc_id is not None]
    )
    return Counter(
        (doc_id, len(get_shingles(text)), labels.get(doc_id)) for doc_id, text in rows
    )


def make_near_duplicate_groups():
    base = make_random_text(1, 120)
    boilerplate = make_random_text(2, 60)
    chain = [make_random_text(3, 100)]
    for step in range(12):
        chain.append(make_near_duplicate(chain[-1], 2, step))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É b",
        "é b",
        *chain,
        *[base] * 40,
    ]
    texts += [make_near_duplicate(base, 1 + seed % 6, seed) for seed in range(90)]
    texts += [
        f"{boilerplate} {make_random_text(100 + seed, seed)}" for seed in range(50)
    ]
    # Sharing 3 of 4 shingles is exactly at the 75% threshold; 5 of 7 is below it.
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "i j k l m n o p q",
        "i j k l m n o p q r s",
    ]
    texts += [
        make_random_text(4, 20_000),
        make_near_duplicate(make_random_text(4, 20_000), 300, 0),
    ]
    random.Random(0).shuffle(texts)
    id_edge_cases = [
        (0, texts[5]),
        (None, base),
        (7, make_random_text(5, 9)),
        (999, make_random_text(5, 9)),
    ]
    return [*enumerate(texts, -5), *id_edge_cases]


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(tile_documents=4, paired_tile_documents=20)]
)
def test_components_match_brute_force(spark, join):
    rows = make_near_duplicate_groups()
    assert Counter(
        map(tuple, join.components(table(spark, rows)).collect())
    ) == expected_rows(rows)


def test_pairs_finds_all_edges_between_distinct_sets(spark):
    texts_by_id = dict(
        row for row in make_near_duplicate_groups() if row[0] is not None
    )
    shingles_by_id = {
        doc_id: frozenset(get_shingles(text))
        for doc_id, text in texts_by_id.items()
        if words(text)
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingles_by_id.items(), reverse=True)
    }
    edges_df, membership_df = JaccardJoin(paired_tile_documents=30).pairs(
        table(spark, texts_by_id.items())
    )
    assert dict(membership_df.collect()) == {
        doc_id: canonical_ids[shingles] for doc_id, shingles in shingles_by_id.items()
    }
    similarities = [
        (*sorted((canonical_ids[a], canonical_ids[b])), len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
    ]
    assert sorted(edges_df.collect()) == sorted(
        edge for edge in similarities if edge[2] >= 0.75
    )


def test_deduplicate_keeps_one_row_per_component(spark):
    text = make_random_text(1, 80)
    rows = [
        (3, text),
        (3, text),
        (4, make_near_duplicate(text, 1, 0)),
        (5, None),
        (6, None),
        (None, text),
    ]
    documents_df = table(spark, rows)
    deduplicated_df = JaccardJoin().deduplicate(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 5, 6, None]
    )


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(table(spark, [])).count() == 0


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=90))
def test_signature_tree_matches_brute_force(sets):
    tree = SignatureTree([np.array(sorted(tokens)) for tokens in sets], 75)
    assert dict(
        enumerate(tree.merge_labels(np.arange(len(sets))))
    ) == cluster_shingle_sets(list(enumerate(sets)))


def test_folded_bitmaps_match_brute_force():
    sets = [
        set(range(100 * (n // 2), 100 * (n // 2) + 12 + n % 2 * (n % 7)))
        for n in range(200)
    ]
    tree = SignatureTree([np.array(sorted(tokens)) for tokens in sets], 75)
    assert tree.bitmaps.shape[1] * 64 < 1200
    assert dict(enumerate(tree.merge_labels(np.arange(200)))) == cluster_shingle_sets(
        [*enumerate(sets)]
    )


def test_unrelated_subtrees_are_pruned():
    sets = [np.arange(50) + 1000 * (n // 32) for n in range(128)]
    pairs = SignatureTree(sets, 75).leaf_pairs(np.arange(128))
    assert [left == right for left, right in pairs] == [True] * 4


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, node) for node in range(500, 600)),
        (7, 7),
        (1000, 1000),
    ]
    components_df = connected_components(
        table(spark, edges, "doc_id long, linked_id long")
    )
    labels = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(components_df.collect()) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )
