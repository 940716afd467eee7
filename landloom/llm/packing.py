"""Bin packing of token pieces into sequences: dominance reduction, then best-fit decreasing.

The reduction (Martello and Toth, 1990) finds sets of up to three pieces that dominate every other
way to fill the sequence containing their longest piece. Fixing such a set preserves optimality and
shrinks the instance. The remaining pieces are packed with best-fit decreasing.

Pieces are hash-partitioned into shards that are packed in parallel. Each shard is a representative
sample of the lengths, so sharding wastes about half a sequence in several thousand.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.values import quoted
from landloom.llm.text import columns_except
from landloom.storage import materialize_columns


def _find_best_fit_pair(candidates: list[int], residual: int) -> tuple[int, int]:
    """Return the indices of the pair with the largest sum that fits; ties go to the most unequal."""
    lengths = np.array(candidates[: bisect_right(candidates, residual - candidates[0])])
    longer = np.arange(len(lengths) - 1, 0, -1)
    shorter = (
        np.minimum(
            np.searchsorted(lengths, residual - lengths[longer], "right"), longer
        )
        - 1
    )
    best = (lengths[longer] + lengths[shorter]).argmax()
    return int(longer[best]), int(shorter[best])


def find_dominant_filling(candidates: list[int], residual: int) -> list[int] | None:
    """Return the indices of a dominant set of `candidates` for the `residual` capacity.

    `candidates` must be sorted ascending. Return None if no set of up to two provably dominates.
    """
    longest = bisect_right(candidates, residual) - 1
    if longest < 0:
        return []
    if (
        candidates[longest] == residual
        or len(candidates) < 2
        or candidates[0] + candidates[1] > residual
    ):
        return [longest]
    if len(candidates) > 2 and sum(candidates[:3]) <= residual:
        return None
    longer, shorter = _find_best_fit_pair(candidates, residual)
    if candidates[longest] >= candidates[longer] + candidates[shorter]:
        return [longest]
    # Another pair can be undominated only if both its pieces exceed this pair's shorter piece.
    next_pair = candidates[shorter + 1 : shorter + 3]
    is_dominant = longer - shorter <= 1 or sum(next_pair) > residual
    return (
        [longer, shorter]
        if candidates[longer] == candidates[longest] and is_dominant
        else None
    )


def reduce_instance(
    lengths: list[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return the sequences fixed by dominance reduction and the remaining lengths, ascending."""
    free, fixed = sorted(filter(None, lengths)), []
    for length in sorted(set(free), reverse=True):
        while (idx := bisect_right(free, length) - 1) >= 0 and free[idx] == length:
            del free[idx]
            fill_indices = find_dominant_filling(free, capacity - length)
            if fill_indices is None:
                free.insert(idx, length)
                break
            fixed.append([length, *map(free.pop, fill_indices)])
    # Zero-length pieces fit anywhere, so avoid opening an extra sequence just for them.
    empty = [0] * lengths.count(0)
    return ([fixed[0] + empty, *fixed[1:]], free) if fixed else ([], empty + free)


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each length, longest first, to the sequence that leaves the least residual capacity."""
    sequences, residuals = [], []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(residuals, (length, 0))
        residual, seq_idx = (
            residuals.pop(idx) if idx < len(residuals) else (capacity, len(sequences))
        )
        if seq_idx == len(sequences):
            sequences.append([])
        sequences[seq_idx].append(length)
        if residual > length:
            insort(residuals, (residual - length, seq_idx))
    return sequences


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, shard_pieces: int = 25_000
) -> DataFrame:
    """Pack pieces by `length`, adding each piece's `sequence_id` and `offset` in that sequence.

    Offsets are contiguous from 0. Existing columns with either name are replaced; all others are
    preserved. Duplicate rows are packed individually, and pieces of equal length in input order.
    A null length is treated as 0, and a length above `capacity` raises ValueError. Empty input
    produces an empty result.
    """
    row = F.struct(
        *map(quoted, columns_except(pieces, ["sequence_id", "offset"]))
    ).alias("row")
    size = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("size")
    # Materialize so that row ids stay stable across recomputation.
    row_id = F.monotonically_increasing_id().alias("n")
    materialized_df = materialize_columns(pieces.select(row, size, row_id))
    row_count, max_length = materialized_df.selectExpr(
        "count(*)", "coalesce(max(size), 0)"
    ).first()
    if max_length > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens fits no sequence of {capacity}"
        )
    num_shards = 1 + row_count // shard_pieces

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        lengths = shard["size"].to_numpy().tolist()
        ids_by_length = defaultdict(list)
        for row_id, length in sorted(
            zip(shard["n"].to_numpy().tolist(), lengths), reverse=True
        ):
            ids_by_length[length].append(row_id)
        fixed, remaining = reduce_instance(lengths, capacity)
        assignments = []
        for seq_idx, piece_lengths in enumerate(
            fixed + best_fit_decreasing(remaining, capacity)
        ):
            sequence_id = seq_idx * num_shards + key[0].as_py()
            offset = 0
            for length in piece_lengths:
                assignments.append((ids_by_length[length].pop(), sequence_id, offset))
                offset += length
        return pa.table(
            list(np.array(assignments).T), names=["n", "sequence_id", "offset"]
        )

    by_shard = materialized_df.selectExpr(
        "n", "size", f"pmod(xxhash64(n), {num_shards}) AS shard"
    ).groupBy("shard")
    assignments_df = by_shard.applyInArrow(
        pack_shard, "n long, sequence_id long, offset long"
    )
    return materialized_df.join(assignments_df, "n").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
