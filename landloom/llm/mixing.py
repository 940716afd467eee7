"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count and preserve the corpus mean of
selected features (`traits`, such as length), the mix uses those closest to uniform in relative
entropy. They have the form `exp(source's multiplier + tilt . traits)`, subject to a cap. The
multipliers and tilt minimize a convex dual; each Newton step computes its gradient and Hessian in
one aggregation over all documents. The rates are then rounded to integer copy counts.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.functions.values import quoted
from landloom.llm.text import split_words
from landloom.storage import ScratchTables, collect_bounded

LOG = logging.getLogger(__name__)

MAX_SOURCES = 100_000
MAX_NEWTON_STEPS = 60
TOLERANCE = 1e-7
# L2 penalty that keeps the tilt finite when the caps make preserving a feature's mean infeasible.
TILT_PENALTY = 0.01
# Rates are rounded in per-source buckets (lots) of roughly this many documents.
LOT_DOCUMENTS = 500

LOG_LENGTH = "ln(1 + size)"

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate `total` in proportion to `weights`, redistributing any excess over `caps`."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = is_active & (targets > caps)
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


class DualEvaluation(NamedTuple):
    """The dual objective and per-source first and second derivatives in (multiplier, tilt)."""

    value: float
    first: np.ndarray
    second: np.ndarray


@dataclass(frozen=True)
class DualProblem:
    """The entropy balancing dual over `rows` of `place` (source index), `size` and centred `traits`.

    A source whose target is zero or at its cap has a fixed sampling rate.
    """

    rows: DataFrame
    traits: int
    sizes: np.ndarray
    targets: np.ndarray
    ceiling: int

    @property
    def _is_free(self) -> np.ndarray:
        return (0 < self.targets) & (
            self.targets < self.ceiling * self.sizes * (1 - TOLERANCE)
        )

    def with_rates(self, multipliers: np.ndarray, tilt: np.ndarray) -> DataFrame:
        """Add each row's `rate`, dual `term` and `slope` (the rate's derivative in the exponent)."""
        fixed_rates = pa.array(np.sign(self.targets) * self.ceiling, mask=self._is_free)
        source_lookup = _create_source_lookup(
            self.rows, multiplier=multipliers, fixed=fixed_rates
        )
        tilt_term = sum(
            (F.col("traits")[i] * float(t) for i, t in enumerate(tilt)), F.lit(0.0)
        )
        exponent = F.col("multiplier") + tilt_term
        log_cap = math.log(self.ceiling)
        rate = F.when(exponent < log_cap, F.exp(exponent)).otherwise(self.ceiling)
        excess = F.greatest(exponent - log_cap, F.lit(0.0))
        return self.rows.join(source_lookup, "place").withColumns(
            {
                "rate": F.coalesce("fixed", rate),
                "term": F.coalesce(F.col("fixed") * tilt_term, rate * (1 + excess)),
                "slope": F.when(
                    F.isnull("fixed") & (exponent < log_cap), rate
                ).otherwise(0.0),
            }
        )

    def _moments(self, multipliers: np.ndarray, tilt: np.ndarray) -> DualEvaluation:
        factors = ["1", *(f"traits[{i}]" for i in range(self.traits))]

        def sums_sql(weight: str) -> str:
            return f"array({', '.join(f'sum(size * {weight} * {factor})' for factor in factors)})"

        second = (
            f"array({', '.join(sums_sql(f'slope * {factor}') for factor in factors)})"
        )
        by_source = self.with_rates(multipliers, tilt).groupBy("place")
        totals = by_source.agg(
            *map(F.expr, ["sum(size * term)", sums_sql("rate"), second])
        )
        _, terms, first, second = map(np.array, zip(*sorted(totals.collect())))
        penalty = TILT_PENALTY * self.targets.sum() * (tilt @ tilt) / 2
        return DualEvaluation(
            terms.sum() - multipliers @ self.targets + penalty, first, second
        )

    def _newton_step(
        self, current: DualEvaluation, tilt: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the step via a small Schur complement, since only the tilt couples sources."""
        penalty = TILT_PENALTY * max(self.targets.sum(), 1)
        residuals = (current.first[:, 0] - self.targets) * self._is_free
        diag = current.second[:, 0, 0] + 1e-9 * (1 + self.sizes)
        cross = current.second[:, 0, 1:]
        gradient = (
            current.first[:, 1:].sum(axis=0)
            + penalty * tilt
            - cross.T @ (residuals / diag)
        )
        hessian = current.second[:, 1:, 1:].sum(axis=0) - (cross.T / diag) @ cross
        tilt_step = np.linalg.solve(hessian + penalty * np.eye(self.traits), gradient)
        return (residuals - cross @ tilt_step) / diag, tilt_step

    def solve(self) -> tuple[np.ndarray, np.ndarray]:
        """Solve for the multipliers and tilt, halving any step that fails to lower the objective."""
        multipliers = np.zeros(len(self.sizes))
        tilt = np.zeros(self.traits)
        multipliers[self._is_free] = np.log(
            self.targets[self._is_free] / self.sizes[self._is_free]
        )
        current = self._moments(multipliers, tilt)
        max_step = 1.0
        for _ in range(MAX_NEWTON_STEPS):
            steps = self._newton_step(current, tilt)
            step_norm = np.abs(np.concatenate(steps)).max()
            if step_norm < TOLERANCE:
                break
            step_scale = min(max_step / step_norm, 1.0)
            trial = multipliers - step_scale * steps[0], tilt - step_scale * steps[1]
            trial_eval = self._moments(*trial)
            if trial_eval.value <= current.value + 1e-12 * self.sizes.sum():
                (multipliers, tilt), current, max_step = trial, trial_eval, 2 * max_step
            else:
                max_step = step_scale * step_norm / 2
        else:
            LOG.warning(
                "The rates have not settled after %d Newton steps", MAX_NEWTON_STEPS
            )
        # Round off floating-point noise from the task summation order so reruns are reproducible.
        return multipliers.round(7), tilt.round(7)


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    traits: Sequence[str] = (LOG_LENGTH,),
    seed: int = 0,
) -> DataFrame:
    """Compute the `copies` of each document for a mix of `share` times the corpus word count.

    `weights` maps sources to weights (0 if absent), or is a callable that takes all sources in
    code-point order, nulls last. `traits` are SQL expressions over the document columns and `size`
    whose word-weighted means the mix should preserve; missing values are imputed with the mean.

    Each output row has `doc_id`, `source`, `size` in words, `source_size`, the source's `target`,
    `rate`, `copies`, `taken` (words sampled), and a `fingerprint` that `apply_mix` uses as a join
    key. A null source is its own group; null or empty texts have size 0 and are sampled normally.
    Texts are never truncated. Duplicate rows are planned individually, and sampling and ties
    depend only on hashes. Other columns are ignored, and empty input produces an empty plan.
    """
    sized_df = documents.withColumn("size", F.size(split_words("text")).cast("long"))
    finite_exprs = (
        f"if(abs(double({trait})) < double('inf'), {trait}, NULL)" for trait in traits
    )
    features = F.array(*map(F.expr, finite_exprs)).cast("array<double>").alias("traits")
    with ScratchTables(documents.sparkSession) as scratch:
        rows = scratch.store(
            sized_df.select("doc_id", "source", "size", _fingerprint(), features)
        )
        totals = rows.groupBy("source").agg(
            F.sum("size").alias("words"), F.count("*").alias("n")
        )
        sources = collect_bounded(totals, MAX_SOURCES, "sources")
        sources.sort(key=lambda row: (row.source is None, row.source))
        names = [row.source for row in sources]
        sizes = np.array([row.words for row in sources], int)
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = allocate_capped_targets(
            np.array(source_weights, float), max_copies * sizes, share * sizes.sum()
        )

        num_buckets = np.array([1 + row.n // LOT_DOCUMENTS for row in sources], int)
        source_lookup = _create_source_lookup(
            rows,
            name=pa.array(names, pa.string()),
            source_size=sizes,
            target=targets,
            lots=num_buckets,
        )
        rows = _standardize_features(rows, len(traits)).join(
            source_lookup, F.expr("source <=> name")
        )
        dual = DualProblem(rows, len(traits), sizes, targets, max_copies)
        solution = dual.solve() if sources else (np.zeros(0), np.zeros(len(traits)))
        return scratch.keep(_round_copy_counts(dual.with_rates(*solution), seed))


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, according to the plan's copy counts.

    Rows with the same id, source and text (null-safe) are deduplicated before the shuffle and their
    copy counts summed. Large counts are spread across tasks. Texts and other columns pass through
    unchanged regardless of their names, and empty input produces an empty result.
    """
    hashed_id = F.xxhash64("doc_id").alias("id")
    join_keys = ["id", "fingerprint"]
    grouped_plan = plan.groupBy(hashed_id, "fingerprint")
    max_rows_per_key = grouped_plan.count().agg(F.max("count")).first()[0] or 0
    copy_counts = grouped_plan.agg(F.sum("copies").alias("count")).filter("count > 0")
    row_struct = F.struct(*map(quoted, documents.columns)).alias("row")
    keyed_df = documents.select(hashed_id, _fingerprint(), row_struct)
    if max_rows_per_key > 1:
        keyed_df = keyed_df.dropDuplicates(join_keys)
    chunks_df = _split_counts(
        keyed_df.join(copy_counts.hint("shuffle_hash"), join_keys)
    )
    if max_rows_per_key > LOT_DOCUMENTS:
        # Chunks are small until exploded, so stop AQE from coalescing their partitions.
        num_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        chunks_df = chunks_df.repartition(num_partitions, "fingerprint", "portion_no")
    return chunks_df.selectExpr("row", "explode(sequence(1, portion))").select("row.*")


def round_rates(rates: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round rates to copy counts, keeping the sampled word count close to its expected value.

    Documents are ranked by the odds ratio of their uniform draw to their fractional rate (Pareto
    sampling) and rounded up if they fit the remaining word budget. The error in the total is at
    most half the size of a skipped document.
    """
    copies = np.floor(rates).astype(np.int64)
    fractions = rates - copies
    copies += (sizes == 0) & (draws < fractions)
    candidates = np.flatnonzero((fractions > 0) & (sizes > 0))
    odds = (draws / (1 - draws) * (1 - fractions))[candidates] / fractions[candidates]
    budget, skipped = fractions @ sizes, []
    for idx in candidates[np.argsort(odds, kind="stable")].tolist():
        if sizes[idx] <= budget:
            copies[idx] += 1
            budget -= sizes[idx]
        else:
            skipped.append((sizes[idx], idx))
    if skipped and min(skipped)[0] < 2 * budget:
        copies[min(skipped)[1]] += 1
    return copies


def _fingerprint() -> Column:
    return F.xxhash64("doc_id", F.isnull("source"), "source", "text").alias(
        "fingerprint"
    )


def _create_source_lookup(rows: DataFrame, **columns) -> DataFrame:
    """Create a broadcast lookup table with one row per source (at most `MAX_SOURCES`)."""
    table = pa.table(columns)
    table = table.append_column("place", pa.array(np.arange(len(table))))
    return F.broadcast(rows.sparkSession.createDataFrame(table))


def _standardize_features(rows: DataFrame, traits: int) -> DataFrame:
    """Subtract each feature's word-weighted mean and divide by its standard deviation."""
    scaled = []
    for trait in (f"traits[{i}]" for i in range(traits)):
        mean = f"try_divide(sum(size * {trait}), sum(if({trait} IS NULL, 0, size)))"
        mean, stddev = rows.selectExpr(mean, f"stddev_pop({trait})").first()
        scaled.append(
            F.coalesce((F.expr(trait) - (mean or 0.0)) / (stddev or 1.0), F.lit(0.0))
        )
    return rows.withColumn("traits", F.array(*scaled))


def _split_counts(rows: DataFrame) -> DataFrame:
    """Explode each row's positive `count` into chunks (`portion`) of at most `LOT_DOCUMENTS`."""
    starts_expr = (
        f"posexplode(sequence(0, count - 1, {LOT_DOCUMENTS})) AS (portion_no, start)"
    )
    chunk_size_expr = f"least(count - start, {LOT_DOCUMENTS}) AS portion"
    return rows.selectExpr("*", starts_expr).selectExpr("*", chunk_size_expr)


def _round_copy_counts(rates_df: DataFrame, seed: int) -> DataFrame:
    """Round rates per bucket. Duplicates share a hash, so spread them in chunks to avoid skew."""
    columns = [
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "fingerprint",
    ]
    grouped = rates_df.withColumn("rate", F.round("rate", 6)).groupBy(
        *columns, "place", "lots"
    )
    bucketed_df = _split_counts(grouped.count()).selectExpr(
        *columns,
        "place",
        "portion",
        "(pmod(fingerprint, lots) + portion_no) % lots AS lot",
        f"shiftrightunsigned(xxhash64(fingerprint, {seed} ^ portion_no), 11) / {2**53} AS draw",
    )

    def round_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [(name, "ascending") for name in ("fingerprint", "draw", "rate")]
        )
        bucket = bucket.take(
            np.repeat(np.arange(len(bucket)), bucket["portion"].to_numpy())
        )
        copies = round_rates(
            *(bucket[name].to_numpy() for name in ("rate", "size", "draw"))
        )
        return bucket.select(columns).append_column("copies", pa.array(copies))

    schema = f"{bucketed_df.select(columns).schema.toNullable().toDDL()}, copies long"
    rounded_df = bucketed_df.groupBy("place", "lot").applyInArrow(round_bucket, schema)
    return rounded_df.withColumn("taken", F.expr("copies * size"))
