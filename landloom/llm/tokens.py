"""Tokenize documents and split the token ids into pieces of bounded length."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from landloom.llm.text import Words, iter_chunks, map_batches, positions_within_runs

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Maximum number of words in each worker's token id cache, at about 35 bytes per entry.
REMEMBERED_WORDS = 2_000_000
WORD_BATCH_SIZE = 4096

_ID_LISTS = pa.list_(pa.uint32())
_PROBE_TEXT = " It's  a test,\n\tof 12 naïve WORDS . \r\n(end) "


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes texts as token ids using a `tokenizers` vocabulary.

    A tokenizer that discards whitespace produces the same ids whether it encodes a whole text or
    each word separately. In that case the ids are cached per word, which is many times faster.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = (
            self._ask([_PROBE_TEXT]).flatten()
            == self._ask(_PROBE_TEXT.split()).flatten()
        )
        # Hash table that maps a word's hash to its index in the cached words and ids.
        self._slots = np.zeros(8 * REMEMBERED_WORDS, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([[]], _ID_LISTS)

    def _ask(self, texts: list[str]) -> pa.ListArray:
        encoded_batches = [pa.array([], _ID_LISTS)]
        for start in range(0, len(texts), WORD_BATCH_SIZE):
            batch = texts[start : start + WORD_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LISTS)
            )
        return pa.concat_arrays(encoded_batches)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        slots = (Words(distinct_words).hashes() % np.uint64(len(self._slots))).view(
            np.int64
        )
        cache_indices = self._slots[slots]
        is_cache_miss = pc.not_equal(
            self._words.take(cache_indices), distinct_words
        ).to_numpy(zero_copy_only=False)
        uncached_words = distinct_words.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._words) + np.arange(len(uncached_words))
        ids = pa.concat_arrays(
            [
                self._ids,
                self._ask(uncached_words.to_numpy(zero_copy_only=False).tolist()),
            ]
        )
        if len(ids) <= REMEMBERED_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
            self._slots[slots] = cache_indices
        return ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        if not self._by_word:
            id_lists = self._ask(texts.fill_null("").to_pylist())
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        words = Words(texts)
        dict_encoded = words.strings().dictionary_encode()
        id_lists = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[words.offsets]


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 4096,
    eos_token_id: int = 1,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split it into pieces of `capacity` tokens.

    Each piece has `doc_id`, a zero-based `piece` index, its `start` and `length` in tokens, and
    `ids` packed as little-endian unsigned 32-bit integers. Only a text's last piece may be shorter.
    A null or empty text yields one piece containing only the EOS token. Rows are processed
    independently, including duplicates and rows with a null id. Extra columns are ignored, and
    empty input produces an empty result. The tokenizer file is read on the driver and broadcast
    to the executors.
    """
    definition = Tokenizer.from_file(
        tokenizer_file or default_tokenizer_path()
    ).to_str()
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        for chunk in iter_chunks(batches):
            ids, offsets = broadcast_state.value["encoder"].encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4")
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            rows = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_indices = positions_within_runs(piece_counts)
            lengths = np.minimum(
                token_counts[rows] - piece_indices * capacity, capacity
            )
            byte_offsets = np.append(0, np.cumsum(4 * lengths)).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            packed_ids = pa.Array.from_buffers(pa.binary(), len(rows), buffers)
            yield [
                chunk["doc_id"].take(rows),
                piece_indices,
                piece_indices * capacity,
                lengths,
                packed_ids,
            ]

    input_df = documents.select("doc_id", "text")
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return map_batches(
        input_df,
        tokenize_partition,
        StructType([input_df.schema["doc_id"], *piece_schema]),
    )
