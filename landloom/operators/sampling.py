"""Exact-size samples, holdout splits and cross-validation folds.

Sampling is based on a hash of the seed and plot id, so results are deterministic regardless of
row order, partitioning and task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landloom.functions.values import constant
from landloom.operators.encoding import MAX_CLASSES
from landloom.operators.ranking import random_key, random_rank
from landloom.schema import MAJORITY_SAMPLE_PERCENT, MAJORITY_CLASS
from landloom.storage import collect_bounded

HOLDOUT_PERCENT = 15
NUM_FOLDS = 3

# Maximum rows to sort when finding a cutoff; larger inputs are first narrowed with a histogram.
MAX_SORT_ROWS = 100_000
_HISTOGRAM_BITS = 12
_CUTOFFS_TYPE = "map<string, struct<class_rows: bigint, key: bigint, id: string>>"


def exact_sample_condition(
    df: DataFrame, num_rows: int, sample_size: int, seed: int
) -> Column:
    """Return a predicate that randomly selects exactly `sample_size` of the `num_rows` rows.

    Only the cutoff on the random keys is computed, which avoids shuffling the rows.
    """
    if sample_size == 0:
        return F.lit(False)
    key = random_key(seed, "id")
    candidates_df = df.select(key.alias("key"), "id")
    for shift in range(64 - _HISTOGRAM_BITS, 0, -_HISTOGRAM_BITS):
        if num_rows <= MAX_SORT_ROWS:
            break
        prefix = F.shiftright("key", shift)
        for bucket, num_rows in sorted(candidates_df.groupBy(prefix).count().collect()):
            if sample_size <= num_rows:
                candidates_df = candidates_df.filter(prefix == bucket)
                break
            sample_size -= num_rows
    cutoff = candidates_df.orderBy("key", "id").offset(sample_size - 1).first()
    return (key < cutoff.key) | ((key == cutoff.key) & (F.col("id") <= cutoff.id))


def undersample_condition(
    plots: DataFrame,
    percent: int = MAJORITY_SAMPLE_PERCENT,
    seed: int = 11,
    majority_class: str = MAJORITY_CLASS,
) -> Column:
    """Return a predicate keeping `percent` of majority plots (rounded down) and all other plots."""
    is_majority = F.col("clase") == majority_class
    majority_df = plots.filter(is_majority)
    num_rows = majority_df.count()
    return ~is_majority | exact_sample_condition(
        majority_df, num_rows, num_rows * percent // 100, seed
    )


def holdout_cutoffs(
    plots: DataFrame, percent: int = HOLDOUT_PERCENT, seed: int = 15
) -> DataFrame:
    """Return one row per class with its size and its cutoff for a stratified holdout split.

    The cutoff is the first training plot in random order. The plots before it are held out and
    make up `percent` of the class, rounded to the nearest row.
    """
    holdout_size = f"least((group_rows * {percent} + 50) DIV 100, group_rows - 1)"
    ranked_df = random_rank(plots.select("id", "clase"), ["clase"], seed)
    cutoffs = ranked_df.filter(f"rank = {holdout_size}").withColumn(
        "key", random_key(seed, "id")
    )
    return cutoffs.selectExpr(
        "clase", "group_rows AS class_rows", f"{seed} AS seed", "key", "id"
    )


def with_holdout(plots: DataFrame, cutoffs: DataFrame | None = None) -> DataFrame:
    """Add `class_rows` and `held_out`, applying saved or new `holdout_cutoffs` with no shuffle."""
    cutoffs = holdout_cutoffs(plots) if cutoffs is None else cutoffs
    rows = collect_bounded(cutoffs, MAX_CLASSES, "classes")
    cutoff_by_class = constant({row.clase: row.asDict() for row in rows}, _CUTOFFS_TYPE)
    key = random_key(rows[0].seed if rows else 0, "id")
    return plots.withColumns(
        {"_cutoff": cutoff_by_class[F.col("clase")], "_key": key}
    ).selectExpr(
        "* EXCEPT (_cutoff, _key)",
        "_cutoff.class_rows",
        "_key < _cutoff.key OR _key = _cutoff.key AND id < _cutoff.id AS held_out",
    )


def with_evaluated(
    split_df: DataFrame, percent: int = MAJORITY_SAMPLE_PERCENT, seed: int = 16
) -> DataFrame:
    """Flag held-out plots as `evaluated`, undersampling the majority class to match new data."""
    is_sampled = undersample_condition(split_df.filter("held_out"), percent, seed)
    return split_df.withColumn("evaluated", F.col("held_out") & is_sampled)


def with_folds(plots: DataFrame, folds: int = NUM_FOLDS, seed: int = 3) -> DataFrame:
    """Assign stratified folds, adding `class_rows`, `fold` and `fold_place` (rank in the fold)."""
    return (
        random_rank(plots, ["clase"], seed)
        .withColumnRenamed("group_rows", "class_rows")
        .selectExpr(
            "*", f"int(rank % {folds}) AS fold", f"rank DIV {folds} AS fold_place"
        )
        .drop("rank")
    )


def with_eval_weights(
    folds_df: DataFrame,
    folds: int = NUM_FOLDS,
    percent: int = MAJORITY_SAMPLE_PERCENT,
    seed: int = 4,
    majority_class: str = MAJORITY_CLASS,
) -> DataFrame:
    """Add `eval_weight`, the sample weight of a plot when its fold is scored.

    In each fold, `percent` of the majority-class plots are sampled with replacement and weighted
    by the number of times they are drawn. Plots in other classes have weight 1.
    """
    join_keys = ["clase", "fold", "fold_place"]
    is_majority = F.col("clase") == majority_class
    draw_counts_df = (
        folds_df.filter(is_majority)
        .withColumn(
            "fold_rows", F.expr(f"(class_rows - fold + {folds - 1}) DIV {folds}")
        )
        .filter(f"fold_place < fold_rows * {percent} DIV 100")
        .withColumn(
            "fold_place", F.pmod(random_key(seed, *join_keys), F.col("fold_rows"))
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("draws"))
    )
    weight = F.when(is_majority, F.zeroifnull("draws")).otherwise(1).cast("int")
    return (
        folds_df.join(draw_counts_df, join_keys, "left")
        .withColumn("eval_weight", weight)
        .drop("draws")
    )


def uniform_sample(
    plots: DataFrame, sample_size: int = 1000, seed: int = 7
) -> DataFrame:
    """Sample `sample_size` plots, or all if there are fewer, and add a one-based `draw_no`."""
    if sample_size <= MAX_SORT_ROWS:
        order_by = [random_key(seed, "id"), "id"]
        row_number = F.row_number().over(
            Window.partitionBy(F.lit(0)).orderBy(*order_by)
        )
        return (
            plots.orderBy(*order_by)
            .limit(sample_size)
            .withColumn("draw_no", row_number)
        )
    num_rows = plots.count()
    sample_df = plots.filter(
        exact_sample_condition(plots, num_rows, min(sample_size, num_rows), seed)
    )
    return random_rank(sample_df, [], seed).selectExpr(
        *plots.columns, "int(rank + 1) AS draw_no"
    )
