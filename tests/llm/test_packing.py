"""Tests for tokenization and sequence packing: exact round trips and reduction optimality."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landloom.llm import queries, tokens
from landloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    reduce_instance,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, table

TOKENIZER_EDGE_CASES = [
    "It's e\u0301 \u0301x ΟΔΟΣ İ 12,5%",
    "a<|endoftext|>b <|startoftext|>",
    "a\u2003b\x85c 's",
]


@cache
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer_path())


def split_into_token_chunks(text, capacity):
    ids = np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )
    return [
        ids[start : start + capacity].tobytes()
        for start in range(0, len(ids), capacity)
    ]


@cache
def fewest_sequences(lengths, capacity, rooms=()):
    if not lengths:
        return len(rooms)
    choices = [(*rooms, capacity - lengths[0])]
    choices += [
        (*rooms[:n], space - lengths[0], *rooms[n + 1 :])
        for n, space in enumerate(rooms)
    ]
    feasible = (tuple(sorted(choice)) for choice in choices if min(choice) >= 0)
    return min(fewest_sequences(lengths[1:], capacity, choice) for choice in feasible)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 30) | st.integers(7, 15), max_size=10))
@example([0, 0, 0])
@example([20, 10, 0])
def test_reduction_preserves_optimal_sequence_count(lengths):
    fixed, remaining = reduce_instance(lengths, 30)
    assert len(fixed) + fewest_sequences(tuple(remaining), 30) == (
        fewest_sequences(tuple(sorted(lengths)), 30)
    )
    sequences = fixed + best_fit_decreasing(remaining, 30)
    assert sorted(sum(sequences, [])) == sorted(lengths) and all(
        sum(s) <= 30 for s in sequences
    )


def test_reduction_fixes_dominant_sets_of_up_to_three_items():
    assert reduce_instance([99, 70, 30, 40, 33, 27], 100) == (
        [[99], [70, 30], [40, 33, 27]],
        [],
    )
    assert reduce_instance([20] * 6, 100) == ([], [20] * 6)
    assert best_fit_decreasing([12, 10, 9, 1], 20) == [[12], [10, 9, 1]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 150)
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = tokens.Encoder(reference.to_str())
    for seed in 0, 0, 1, 2, 1:
        texts = [
            *EDGE_CASE_TEXTS[:-1],
            *TOKENIZER_EDGE_CASES,
            make_random_text(seed, 100),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_packed_sequences_round_trip_every_chunk(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        "a " * 63,
        "a " * 64,
        *(make_random_text(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    chunks = tokens.tokenize_and_split(table(spark, rows), capacity=64)
    actual = Counter()
    for sequence in assemble_sequences(
        pack_pieces(chunks, 64, shard_pieces=60)
    ).collect():
        boundaries = [*sequence.offsets, len(sequence.ids) // 4]
        assert boundaries[0] == 0 and boundaries[-1] <= 64
        for doc_id, start, end in zip(sequence.doc_ids, boundaries, boundaries[1:]):
            actual[doc_id, bytes(sequence.ids[4 * start : 4 * end])] += 1
    assert actual == Counter(
        (n, chunk) for n, text in rows for chunk in split_into_token_chunks(text, 64)
    )


def test_query_packs_sample_corpus_losslessly_and_efficiently(spark, plain_inputs):
    documents = (
        queries.read_table(spark, plain_inputs, "documents").orderBy("doc_id").collect()
    )
    result = sorted(queries.pack_documents(spark, plain_inputs).collect())
    assert [row[:5] for row in result] == [
        (row.doc_id, n, 4096 * n, len(chunk) // 4, zlib.crc32(chunk))
        for row in documents
        for n, chunk in enumerate(split_into_token_chunks(row.text, 4096))
    ]
    sequences = defaultdict(list)
    for row in sorted(result, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *starts, end = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == starts and end <= 4096
    assert len(sequences) <= 1.01 * sum(row.length for row in result) / 4096 + 1


def test_handles_edge_case_chunks(spark):
    rows = [(None, "a", 9), (5, "b", 9)]
    chunks = spark.createDataFrame(rows, "length int, n string, Offset int")
    packed = pack_pieces(chunks, 5)
    assert packed.columns == ["length", "n", "sequence_id", "offset"]
    assert packed.orderBy("n").collect() == [(None, "a", 0, 5), (5, "b", 0, 0)]
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_pieces(chunks, 4)
    assert queries.pack_with_checksums(table(spark, [])).count() == 0
