"""Tests for word splitting, word hashing and record batch chunking."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from landloom.llm.text import CHUNK_BYTES, Words, iter_chunks
from tests.llm.corpus import words


@given(
    st.lists(st.none() | st.text(" \t\n\v\f\r\x00\x1caé😀", max_size=30), min_size=1)
)
def test_words_match_reference_and_map_one_to_one_to_hashes(texts):
    result = Words(pa.array(["skipped", *texts], pa.string())[1:])
    strings = result.strings().to_pylist()
    hashes = result.hashes().tolist()
    assert [strings[a:b] for a, b in pairwise(result.offsets)] == list(
        map(words, texts)
    )
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_chunking_does_not_split_or_drop_rows():
    texts = [None, "a" * 3 * CHUNK_BYTES, *["b" * 1000] * 3000]
    chunks = list(iter_chunks([pa.record_batch({"text": texts})]))
    assert (
        len(chunks) > 3
        and [t for chunk in chunks for t in chunk["text"].to_pylist()] == texts
    )
