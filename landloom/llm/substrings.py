"""Exact substring deduplication using suffix automata built over a sharded reference set.

The corpus is matched against itself, but only the passages that may be duplicated are indexed:

1. Each window's *anchor* is its minimizer, the n-gram with the smallest hash. Consecutive
   windows that share an anchor form a *passage*. Identical windows have identical anchors.
2. Passages whose anchor occurs more than once form the reference set. It is sharded by anchor, so
   all occurrences of a window are in the same shard, and one suffix automaton is built per shard.
3. Matching statistics against an automaton identify the duplicate windows, which are merged into
   the maximal spans to remove.

If the reference set is small, its automata are broadcast and whole documents are matched against
them. With a large one, that would match every document against every shard, so each passage is
instead shuffled to the only shard that can match it. Hashes are used only for routing; matches
are determined by comparing the actual words.
"""

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.llm.skew import aggregate_for_skew_join
from landloom.llm.suffix_automaton import SuffixAutomaton
from landloom.llm.text import (
    Words,
    iter_chunks,
    map_batches,
    positions_within_runs,
    window_hashes,
)
from landloom.storage import ScratchTables

# Join key for a text. Rows that share it are duplicates, even if ids are null or reused.
_KEY = ["id", "version"]
_KEY_SCHEMA = "id long, version int"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed array<struct<start: int, end: int>>"
)


class Passage(NamedTuple):
    """A word sequence that occurs `copies` times. If unique, the key and `start` locate it."""

    anchor: int
    text: str
    copies: int
    id: int
    version: int
    start: int


@dataclass(frozen=True)
class ShardingSettings:
    """Performance settings for sharding; none of them affect the result.

    Anchors are `anchor_words` words long, capped at the window size. A shard holds about
    `shard_words` words, and a reference set of at most `broadcast_words` is broadcast. An anchor
    with more than `crowd` passages is a hot key, and its windows are sharded individually.
    """

    anchor_words: int = 14
    shard_words: int = 40_000
    broadcast_words: int = 250_000
    crowd: int = 200


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 35,
    sharding: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    Returns `doc_id`, the remaining `text`, `n_words`, `n_removed` and `removed` for each row.
    `removed` lists the maximal spans as half-open ranges of word positions. All occurrences are
    removed, including the first and those within one text or across duplicate rows. Duplicates
    are detected on the original input. Words are compared without normalisation, and the
    whitespace before each remaining word is preserved. Texts are never truncated. A null text
    stays null and has no words. Null ids are treated like any other id, extra columns are
    ignored, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    documents = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "text",
        "coalesce(bigint(doc_id), xxhash64(text)) AS id",
        "hash(text) AS version",
    )
    with ScratchTables(documents.sparkSession) as scratch:
        anchors = scratch.store(
            _extract_anchors(documents, window, min(sharding.anchor_words, window))
        )
        candidates = scratch.keep(
            _find_candidate_passages(anchors, sharding.crowd)
        ).hint("shuffle_hash")
        passages = scratch.store(
            _extract_passages(documents.join(candidates, _KEY), window)
        )
        reference = _build_reference(passages, window)
        if _estimate_max_words(passages, window) <= sharding.broadcast_words:
            return _deduplicate_by_broadcast(documents, reference, window, sharding)
        unique_windows = scratch.keep(
            _find_unique_windows(reference, window, sharding)
        ).hint("shuffle_hash")
    return _remove_duplicate_windows(
        documents.join(candidates, _KEY, "left").join(unique_windows, _KEY, "left"),
        window,
    )


def _extract_anchors(documents: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return one row per passage with its text key, anchor, start position and window count."""
    ngrams_per_window = window - anchor_words + 1
    position_mask = np.uint64(0xFFFFFFFF)

    def find_anchors(chunk: pa.RecordBatch) -> list:
        words = Words(chunk["text"])
        ngram_hashes = window_hashes(words.hashes(), anchor_words)
        sort_keys = (ngram_hashes & ~position_mask) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        window_counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
        rows = np.repeat(np.arange(len(chunk)), window_counts)
        starts = positions_within_runs(window_counts)
        anchor_positions = (
            _sliding_minimum(sort_keys, ngrams_per_window)[words.offsets[rows] + starts]
            & position_mask
        )
        run_starts = np.flatnonzero(
            np.diff(anchor_positions.view(np.int64), prepend=-1)
        )
        keys = chunk.select(_KEY).take(rows[run_starts]).columns
        anchors = ngram_hashes[anchor_positions[run_starts]].view(np.int64)
        return [
            *keys,
            anchors,
            starts[run_starts],
            np.diff(run_starts, append=len(anchor_positions)),
        ]

    schema = f"{_KEY_SCHEMA}, anchor long, start int, windows int"
    return map_batches(
        documents, lambda batches: map(find_anchors, iter_chunks(batches)), schema
    )


def _find_candidate_passages(anchors: DataFrame, skew_threshold: int) -> DataFrame:
    """Collect, for each text, the passages whose anchor occurs more than once."""
    repeated_anchors = aggregate_for_skew_join(
        anchors, "anchor", F.count("*").alias("count")
    ).filter("count > 1")
    repeated_anchors = repeated_anchors.select(
        "anchor", (F.col("count") > skew_threshold).alias("crowded")
    )
    passages = F.collect_set(F.struct("anchor", "start", "windows", "crowded"))
    candidates = anchors.join(repeated_anchors.hint("shuffle_hash"), "anchor")
    return candidates.groupBy(*_KEY).agg(passages.alias("suspects"))


def _extract_passages(documents: DataFrame, window: int) -> DataFrame:
    """Extract the text of each candidate passage from its document."""

    def extract_from_chunk(chunk: pa.RecordBatch) -> list:
        words = Words(chunk["text"])
        rows = pc.list_parent_indices(chunk["suspects"]).to_numpy()
        anchors, starts, window_counts, is_skewed = (
            chunk["suspects"].flatten().flatten()
        )
        lengths = window_counts.to_numpy() + window - 1
        positions = np.repeat(
            words.offsets[rows] + starts.to_numpy(), lengths
        ) + positions_within_runs(lengths)
        offsets = np.append(0, lengths.cumsum())
        word_lists = pa.ListArray.from_arrays(offsets, words.strings().take(positions))
        keys = chunk.select(_KEY).take(rows).columns
        copies = np.ones(len(rows), np.int64)
        return [
            *keys,
            anchors,
            pc.binary_join(word_lists, " "),
            copies,
            starts,
            window_counts,
            is_skewed,
        ]

    schema = (
        "anchor long, text string, copies long, start int, windows int, crowded boolean"
    )
    return map_batches(
        documents,
        lambda batches: map(extract_from_chunk, iter_chunks(batches)),
        f"{_KEY_SCHEMA}, {schema}",
    )


def _build_reference(passages: DataFrame, window: int) -> DataFrame:
    """Build the reference set, splitting hot-key passages into distinct, self-anchored windows."""
    windows = (
        _deduplicate_passages(passages.filter("crowded"))
        .selectExpr("*", "split(text, ' ') AS words")
        .selectExpr("*", f"explode(sequence(0, size(words) - {window})) AS shift")
        .withColumn(
            "text", F.expr(f"concat_ws(' ', slice(words, shift + 1, {window}))")
        )
        .withColumn("start", F.expr("start + shift"))
    )
    skewed = _deduplicate_passages(windows).withColumn("anchor", F.xxhash64("text"))
    non_skewed = passages.filter("NOT crowded")
    return non_skewed.select(*Passage._fields).union(skewed.select(*Passage._fields))


def _estimate_max_words(passages: DataFrame, window: int) -> int:
    word_count_expr = f"if(crowded, windows * {window}, windows + {window - 1})"
    return passages.selectExpr(f"coalesce(sum({word_count_expr}), 0)").first()[0]


def _iter_shards(
    batches: Iterable[pa.RecordBatch], sharding: ShardingSettings
) -> Iterator[list[Passage]]:
    """Group rows sorted by anchor into shards, keeping each anchor in a single shard."""
    batch_columns = (
        [c.to_numpy(zero_copy_only=False).tolist() for c in b.columns] for b in batches
    )
    rows = (Passage(*row) for columns in batch_columns for row in zip(*columns))
    shard, word_count = [], 0
    for _, passages in groupby(rows, key=lambda passage: passage.anchor):
        for passage in passages:
            shard.append(passage)
            word_count += passage.text.count(" ") + 1
        if word_count >= sharding.shard_words:
            yield shard
            shard, word_count = [], 0
    if shard:
        yield shard


def _is_repeated(automaton: SuffixAutomaton, text: str, window: int) -> np.ndarray:
    """Return a mask of the windows in `text` that occur at least twice in the automaton."""
    match_lengths = automaton.matching_statistics(text.encode().split())
    return np.array(match_lengths[window - 1 :]) >= window


def _deduplicate_by_broadcast(
    documents: DataFrame, reference: DataFrame, window: int, sharding: ShardingSettings
) -> DataFrame:
    """Broadcast the automata of a small reference set and deduplicate documents against them."""

    def build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard in _iter_shards(batches, sharding):
            yield [[pickle.dumps(tuple(_build_automaton(_count_copies(shard))))]]

    num_partitions = 1 + sharding.broadcast_words // sharding.shard_words
    partitioned = reference.repartition(num_partitions, "anchor").sortWithinPartitions(
        "anchor"
    )
    pickled_automata = [
        bytes(row[0])
        for row in map_batches(
            partitioned, build_automata, "automaton binary"
        ).collect()
    ]
    broadcast_automata = documents.sparkSession.sparkContext.broadcast(pickled_automata)

    def deduplicate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        automata = [
            SuffixAutomaton(*pickle.loads(payload))
            for payload in broadcast_automata.value
        ]
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            texts = chunk["text"].fill_null("").to_pylist()
            is_duplicate_start = np.zeros(len(words.starts), bool)
            for automaton in automata:
                for offset, text in zip(words.offsets, texts):
                    is_duplicate_start[
                        offset + np.flatnonzero(_is_repeated(automaton, text, window))
                    ] = True
            yield _build_result_columns(chunk, words, is_duplicate_start, window)

    return map_batches(
        documents.select("doc_id", "text"), deduplicate_partition, _RESULT_SCHEMA
    )


def _find_unique_windows(
    reference: DataFrame, window: int, sharding: ShardingSettings
) -> DataFrame:
    """Collect, for each text, the candidate windows that occur only once.

    Only a unique passage can contain a unique window, so results never need to be joined back
    to duplicated passages, however many copies they have.
    """

    def match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard in _iter_shards(batches, sharding):
            copy_counts = _count_copies(shard)
            unique_passages = [
                passage for passage in shard if copy_counts[passage.text] == 1
            ]
            query_anchors = {passage.anchor for passage in unique_passages}
            automaton = _build_automaton(
                _count_copies(p for p in shard if p.anchor in query_anchors)
            )
            starts = [
                passage.start
                + np.flatnonzero(~_is_repeated(automaton, passage.text, window))
                for passage in unique_passages
            ]
            yield [
                [p.id for p in unique_passages],
                [p.version for p in unique_passages],
                starts,
            ]

    partitioned = reference.repartition("anchor").sortWithinPartitions("anchor")
    unique_windows = map_batches(
        partitioned, match_shards, f"{_KEY_SCHEMA}, starts array<long>"
    )
    return unique_windows.groupBy(*_KEY).agg(
        F.flatten(F.collect_list("starts")).alias("cleared")
    )


def _remove_duplicate_windows(documents: DataFrame, window: int) -> DataFrame:
    """Remove the candidate windows in `suspects`, except the unique ones listed in `cleared`."""

    def deduplicate_chunk(chunk: pa.RecordBatch) -> list:
        words = Words(chunk["text"])
        candidates = chunk["suspects"]
        unique_starts = chunk["cleared"]
        starts, window_counts = (
            candidates.flatten().field(name).to_numpy() for name in ("start", "windows")
        )
        starts = starts + words.offsets[pc.list_parent_indices(candidates).to_numpy()]
        is_duplicate_start = np.zeros(len(words.starts), bool)
        is_duplicate_start[
            np.repeat(starts, window_counts) + positions_within_runs(window_counts)
        ] = True
        row_offsets = words.offsets[pc.list_parent_indices(unique_starts).to_numpy()]
        is_duplicate_start[row_offsets + unique_starts.flatten().to_numpy()] = False
        return _build_result_columns(chunk, words, is_duplicate_start, window)

    return map_batches(
        documents,
        lambda batches: map(deduplicate_chunk, iter_chunks(batches)),
        _RESULT_SCHEMA,
    )


def _build_result_columns(
    chunk: pa.RecordBatch, words: Words, is_duplicate_start: np.ndarray, window: int
) -> list:
    """Build the result columns from a mask of the words that start a duplicate window."""
    texts = chunk["text"].to_numpy(zero_copy_only=False)
    removed_spans = []
    for row, (row_start, row_end) in enumerate(pairwise(words.offsets)):
        removed_spans.append(
            _maximal_spans(
                np.flatnonzero(is_duplicate_start[row_start:row_end]), window
            )
        )
        if removed_spans[row]:
            texts[row] = _remove_spans(words, row, removed_spans[row])
    removed_counts = [
        sum(end - start for start, end in spans) for spans in removed_spans
    ]
    return [
        chunk["doc_id"],
        texts,
        np.diff(words.offsets),
        removed_counts,
        removed_spans,
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    # The location is only used for unique passages, where min() returns that row's own values.
    location_aggs = [F.min(name).alias(name) for name in (*_KEY, "start")]
    return passages.groupBy("text").agg(F.sum("copies").alias("copies"), *location_aggs)


def _count_copies(passages: Iterable[Passage]) -> Counter:
    copy_counts = Counter()
    for passage in passages:
        copy_counts[passage.text] += passage.copies
    return copy_counts


def _build_automaton(copy_counts: Counter) -> SuffixAutomaton:
    return SuffixAutomaton.build(
        (text.encode().split(), count) for text, count in copy_counts.items()
    )


def _maximal_spans(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    runs = (
        np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
        if len(starts)
        else []
    )
    return [(int(run[0]), int(run[-1]) + window) for run in runs]


def _remove_spans(words: Words, row: int, spans: list[tuple[int, int]]) -> str:
    text_start = words.text_offsets[row] + 1
    text_end = words.text_offsets[row + 1] - 1
    word_boundaries = np.append(
        text_start, words.ends[words.offsets[row] : words.offsets[row + 1]]
    )
    slice_bounds = [text_start, *word_boundaries[np.ravel(spans)], text_end]
    return b"".join(
        words.data[start:end]
        for start, end in zip(slice_bounds[::2], slice_bounds[1::2])
    ).decode()
