"""Vectorised word splitting and hashing, plus helpers for processing text in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landloom.functions.values import quoted

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"

# Approximate amount of text a task processes at once. A single longer text is never split.
CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column | str) -> Column:
    """Split text into an array of words; null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns of `df` not in `names`, compared case-insensitively as Spark does."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about `CHUNK_BYTES` of `text` each."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterable], schema
) -> DataFrame:
    """Apply `func` to each partition's batches; it must yield column lists matching `schema`."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `passthrough_cols` plus the columns that `func` computes from each chunk of texts."""
    # Nest the passthrough columns in a struct to avoid column name collisions.
    input_df = documents.select(
        F.struct(*map(quoted, passthrough_cols)).alias("kept"), "text"
    )
    computed_schema = StructType.fromDDL(schema)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches):
            yield [chunk["kept"], *func(chunk["text"])]

    result_df = map_batches(
        input_df,
        process_partition,
        StructType([input_df.schema["kept"], *computed_schema]),
    )
    return result_df.select("kept.*", *computed_schema.names)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `width` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Pad each text with a space on both sides; return the joined UTF-8 bytes and the offsets."""
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


class Words:
    """Words of a text batch as byte ranges in `data`. Text n has words `offsets[n]:offsets[n+1]`."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.text_offsets = concat_utf8(texts)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def strings(self) -> pa.Array:
        """Return all words as a flat string array."""
        boundaries = np.append(self._edges, len(self.data)).astype(np.int32)
        words_and_separators = pa.StringArray.from_buffers(
            len(self._edges), pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed over eight-byte blocks."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.astype(np.uint64) * _HASH_MULTIPLIER

        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        block_offsets = 8 + 8 * positions_within_runs(extra_block_counts)
        blocks = uint64_view[self.starts[word_indices] + block_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
        np.add.at(
            hashes, word_indices, mix64(mix64(blocks) + block_offsets.astype(np.uint64))
        )
        return mix64(hashes)
