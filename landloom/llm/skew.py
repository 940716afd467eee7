"""Skew-resistant aggregation and sampling that avoid concentrating rows in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key while keeping a later join eligible for skew optimization.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle.
    A plain aggregate is already partitioned by its key and would be joined without a new shuffle,
    leaving all rows of a hot key in one task. Returning the key as an aggregate of itself forces
    that shuffle.
    """
    grouped = df.groupBy(F.col(key).alias("_group"))
    return grouped.agg(F.min(key).alias(key), *aggregates).drop("_group")


def bottom_k_sample(
    df: DataFrame, row_count: int, k: int, row_hash: Column
) -> DataFrame:
    """Return the `k` of `row_count` rows with the smallest `row_hash`, a unique 64-bit hash.

    A plain sort and limit would send `k` rows from every partition to one task. To avoid this, rows
    are prefiltered to the lowest hash range, sized to hold more than `2 * k` rows in expectation.
    """
    fraction = min((2 * k + 100) / max(row_count, 1), 1)
    max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63
    return df.filter(row_hash <= max_hash).orderBy(row_hash).limit(k)
