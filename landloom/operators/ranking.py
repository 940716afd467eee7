"""Skew-resistant row numbers and running sums within groups.

A window partitioned by class or category would sort a third of the table in one task. Instead,
each group is split into ordered slices. The window runs within each slice, and the totals of the
preceding slices (aggregated to one row per slice) are added as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landloom.storage import materialize_columns

SLICES_PER_CORE = 16


def random_key(seed: int, *columns: str | Column) -> Column:
    """Return a pseudo-random bigint that depends only on the seed and the column values."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *columns)


def random_fraction(seed: int, *columns: str | Column) -> Column:
    """Return a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(random_key(seed, *columns), 11) / float(2**53)


def _rank_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    sum_cols: Sequence[str],
) -> DataFrame:
    increments = {"rank": F.lit(1)} | {
        f"{name}_before": F.col(name) for name in sum_cols
    }
    group_window = Window.partitionBy(*(keys or [F.lit(0)]))
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = sliced_df.groupBy(*keys, "_slice").agg(
        *[F.sum(increment).alias(name) for name, increment in increments.items()]
    )
    offsets_df = totals_df.select(
        *keys,
        "_slice",
        F.sum("rank").over(group_window).alias("group_rows"),
        *[
            F.sum(f"{name}_before").over(group_window).alias(f"{name}_total")
            for name in sum_cols
        ],
        *[
            F.zeroifnull(F.sum(name).over(preceding_slices)).alias(name)
            for name in increments
        ],
    )
    running_sums = {
        name: F.col(name) + F.zeroifnull(F.sum(increment).over(preceding_rows))
        for name, increment in increments.items()
    }
    return (
        sliced_df.join(offsets_df, [*keys, "_slice"])
        .withColumns(running_sums)
        .drop("_slice")
    )


def ordered_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `rank` (zero-based, by `order_by`) and `group_rows` within each group of non-null `keys`.

    For each column in `sum_cols`, also add `<name>_before`, its sum over the preceding rows, and
    `<name>_total`, its sum over the group.
    """
    sliced_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    return _rank_across_slices(materialize_columns(sliced_df), keys, order_by, sum_cols)


def random_rank(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add a zero-based `rank` and `group_rows`, in a random order determined by seed and id."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    sort_key = random_key(seed, "id")
    leading_bits = F.shiftright(
        sort_key, 64 - (num_cores * SLICES_PER_CORE).bit_length()
    )
    return _rank_across_slices(
        df.withColumn("_slice", leading_bits), keys, [sort_key, "id"], ()
    )
