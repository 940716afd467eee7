"""Approximate cosine nearest neighbour search with stable projections (SRS; Sun et al., 2014).

Unit vectors are projected onto a few Gaussian directions. The squared projected distance is then
the true squared distance times a chi-square variable. A query retrieves candidates from a kd-tree
one leaf at a time and rescores them on the original vectors. It stops once any row closer than its
k-th best would, with the given confidence, have projected closer than all remaining rows. Each true
neighbour is therefore found with at least that probability, regardless of the data distribution.

The top levels of the tree are fitted on a sample and partition the space into cells. Each row is
indexed in its cell by a task that builds the rest of the tree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landloom.llm.kd_tree import KdTree
from landloom.llm.text import map_batches, positions_within_runs
from landloom.storage import ScratchTables

LEAF_ROWS = 64
PAIR_BATCH_SIZE = 2048
# Added to squared distances so floating-point error never prunes a row tied with the k-th best.
ROUNDING_TOLERANCE = 1e-12

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for a search in `projections` dimensions that stops at the given `confidence`.

    The partition tree is fitted on at most `sample_rows` rows. Each task holds about `cell_rows`
    indexed rows and `block_queries` queries. Oversized cells, such as those with many duplicate
    vectors, are split into multiple partitions.
    """

    projections: int = 10
    confidence: float = 0.98
    sample_rows: int = 50_000
    cell_rows: int = 4096
    block_queries: int = 2048
    seed: int = 1

    def __post_init__(self):
        if self.projections < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "The index needs a projection and a confidence between 0 and 1"
            )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at `probability` for `dof` degrees of freedom."""

    def tail_probability(value: float) -> float:
        half = value / 2
        orders = np.arange(dof % 2 / 2, dof / 2 - 0.25)
        terms = (
            math.exp(n * math.log(half) - half - math.lgamma(n + 1)) for n in orders
        )
        return sum(terms) + dof % 2 * math.erfc(math.sqrt(half))

    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if 1 - tail_probability(middle) < probability
            else (low, middle)
        )
    return high


class Vectors:
    """A batch of vectors with their `ids`, `values`, `norms` and projected `points`."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, directions: np.ndarray):
        lengths = pc.list_value_length(rows["embedding"]).to_numpy()
        values = np.zeros((len(rows), len(directions)))
        indices = np.repeat(np.arange(len(rows)), lengths), positions_within_runs(
            lengths
        )
        values[indices] = pc.list_flatten(rows["embedding"]).to_numpy()
        # Scale by a power of two to avoid overflow when squaring; cosines stay bit-identical.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values**2).sum(axis=1))
        self.points = self.values @ directions / self.norms[:, None]
        self.ids = rows["vec_id"].to_numpy()

    def cosines(
        self, idx: np.ndarray, other: "Vectors", other_idx: np.ndarray
    ) -> np.ndarray:
        """Return exact cosine similarities of row pairs. Scores do not depend on row position."""
        dots = np.empty(len(idx))
        for start in range(0, len(idx), PAIR_BATCH_SIZE):
            batch = slice(start, start + PAIR_BATCH_SIZE)
            dots[batch] = (
                self.values[idx[batch]] * other.values[other_idx[batch]]
            ).sum(axis=1)
        return dots / (self.norms[idx] * other.norms[other_idx])


@dataclass(frozen=True)
class Searcher:
    """Per-task top-`k` search using the Gaussian `directions` and the chi-square `quantile`."""

    k: int
    directions: np.ndarray
    quantile: float

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Return the squared search radius in projected space for the given k-th best scores."""
        return self.quantile * (np.maximum(2 - 2 * scores, 0) + ROUNDING_TOLERANCE)

    def search(self, index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        """Return each query's top k indexed rows that meet its minimum score (`floor`)."""
        rows = Vectors(index_table.sort_by("vec_id"), self.directions)
        queries = Vectors(query_table, self.directions)
        min_scores = query_table["floor"].to_numpy().copy()
        scores = np.full((len(query_table), self.k), -np.inf)
        top_rows = np.zeros(scores.shape, np.intp)
        for active, candidates in self._projected_neighbours(rows, queries, min_scores):
            distances = (
                (rows.points[candidates] - queries.points[active, None]) ** 2
            ).sum(axis=2)
            in_radius = (candidates >= 0) & (
                distances <= self.reach(min_scores[active, None])
            )
            query, slot = (
                in_radius & (rows.ids[candidates] != queries.ids[active, None])
            ).nonzero()
            exact_scores = np.full(candidates.shape, -np.inf)
            exact_scores[query, slot] = rows.cosines(
                candidates[query, slot], queries, active[query]
            )
            exact_scores[exact_scores < min_scores[active, None]] = -np.inf

            has_match = np.isfinite(exact_scores).any(axis=1)
            active = active[has_match]
            merged_scores = np.hstack([scores[active], exact_scores[has_match]])
            merged_rows = np.hstack([top_rows[active], candidates[has_match]])
            order = np.lexsort([merged_rows, -merged_scores])[:, : self.k]
            scores[active] = np.take_along_axis(merged_scores, order, axis=1)
            top_rows[active] = np.take_along_axis(merged_rows, order, axis=1)
            min_scores[active] = np.maximum(min_scores[active], scores[active, -1])
        query, slot = np.isfinite(scores).nonzero()
        columns = [
            queries.ids[query],
            rows.ids[top_rows[query, slot]],
            scores[query, slot],
        ]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    def _projected_neighbours(
        self, rows: Vectors, queries: Vectors, min_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's next leaf (padded with -1) until rising `min_scores` prune the rest."""
        if not len(rows.ids):
            return
        tree = KdTree(rows.points, LEAF_ROWS)
        leaves = np.full((len(tree.leaves), max(map(len, tree.leaves))), -1)
        for padded, leaf in zip(leaves, tree.leaves):
            padded[: len(leaf)] = leaf
        distances = tree.squared_gaps(queries.points)
        active = np.arange(len(min_scores))
        for next_leaf in np.argsort(distances, axis=1, kind="stable").T:
            active = active[
                distances[active, next_leaf[active]] <= self.reach(min_scores[active])
            ]
            if not len(active):
                return
            yield active, leaves[next_leaf[active]]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's `k` nearest vectors as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the cosine
    similarity of the original vectors in double precision. Ties go to the smaller id, and a query
    never matches its own id. Rows with a null id, or a null, empty, zero or non-finite vector, are
    dropped. Short vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    With fewer than `k` candidates, all are returned. Empty input produces an empty result.
    """
    spark = vectors.sparkSession
    with ScratchTables(spark) as scratch:
        rows, queries = scratch.store(_clean_vectors(vectors)), scratch.store(
            _clean_vectors(queries)
        )
        (row_count, vector_dim), (query_count, query_dim) = (
            df.selectExpr("count(*)", "max(size(embedding))").first()
            for df in (rows, queries)
        )
        if not row_count or not query_count:
            return _select_top_k(spark.createDataFrame([], _NEIGHBOUR_SCHEMA), k)
        shape = max(vector_dim, query_dim), settings.projections
        quantile = chi_square_quantile(settings.confidence, settings.projections)
        searcher = Searcher(
            k, np.random.default_rng(settings.seed).normal(size=shape), quantile
        )
        tree = _fit_partition_tree(rows, row_count, searcher, settings)

        index_df = scratch.store(_assign_cells(rows, tree, searcher))
        partition_counts = F.ceil(F.count("*") / settings.cell_rows).alias("parts")
        partition_counts = F.broadcast(
            scratch.store(index_df.groupBy("cell").agg(partition_counts))
        )
        partition_id = F.pmod(F.xxhash64("vec_id"), "parts")
        index_df = index_df.join(partition_counts, "cell").withColumn(
            "part", partition_id
        )

        def search(probes: DataFrame) -> DataFrame:
            return _search_partitions(
                index_df, scratch.store(probes), searcher, settings.block_queries
            )

        # Probe one partition of each query's own cell first; its k-th score bounds the search radius.
        query_cells = _assign_cells(queries, tree, searcher)
        initial_cols = {"part": partition_id, "floor": F.lit(-math.inf)}
        first_pass = scratch.store(
            search(query_cells.join(partition_counts, "cell").withColumns(initial_cols))
        )
        min_scores = (
            _select_top_k(first_pass, k)
            .filter(f"rank = {k}")
            .selectExpr("query_id AS vec_id", "score")
        )
        bounded_queries = query_cells.join(min_scores, "vec_id", "left").selectExpr(
            "vec_id",
            "embedding",
            "cell AS home",
            "coalesce(score, double('-inf')) AS floor",
        )
        probes = _assign_cells(bounded_queries, tree, searcher).join(
            partition_counts, "cell"
        )
        probes = probes.selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
        second_pass = search(
            probes.filter(F.expr("cell != home") | (F.col("part") != partition_id))
        )
        return scratch.keep(_select_top_k(first_pass.union(second_pass), k))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    valid_df = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _fit_partition_tree(
    rows: DataFrame, row_count: int, searcher: Searcher, settings: IndexSettings
) -> KdTree:
    """Fit the top levels of the kd-tree on a sample. The sample size bounds the cell count."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [batch["vec_id"], list(Vectors(batch, searcher.directions).points)]

    sample_hash = F.xxhash64("vec_id", F.lit(settings.seed))
    sampled_df = rows.filter(
        F.pmod(sample_hash, F.lit(row_count)) < 2 * settings.sample_rows
    )
    projected_df = map_batches(sampled_df, project, "vec_id long, point array<double>")
    sample = projected_df.orderBy(sample_hash).limit(settings.sample_rows).toArrow()
    points = pc.list_flatten(sample["point"]).to_numpy().reshape(len(sample), -1)
    return KdTree(points, max(len(points) * settings.cell_rows // row_count, 8))


def _assign_cells(rows: DataFrame, tree: KdTree, searcher: Searcher) -> DataFrame:
    """Add each row's `cell` or, if it has a `floor`, emit one row per cell in its search radius."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            points = Vectors(batch, searcher.directions).points
            radii = np.zeros(len(batch))
            if "floor" in batch.schema.names:
                radii = searcher.reach(batch["floor"].to_numpy())
            for cell, indices in tree.regions_within(points, radii):
                yield [*batch.take(indices).columns, np.full(len(indices), cell)]

    return map_batches(rows, route, f"{rows.schema.toDDL()}, cell int")


def _search_partitions(
    index_df: DataFrame, probes: DataFrame, searcher: Searcher, block_size: int
) -> DataFrame:
    """Cogroup each cell partition with each block of queries that probe it, and run the search."""
    block_counts = F.ceil(F.count("*") / F.max("parts") / block_size).alias("blocks")
    block_counts = F.broadcast(probes.groupBy("cell").agg(block_counts))
    columns = ["cell", "part", "vec_id", "embedding"]
    rows = index_df.join(block_counts, "cell").selectExpr(
        *columns, "explode(sequence(0, blocks - 1)) AS block"
    )
    queries = probes.join(block_counts, "cell").selectExpr(
        *columns, "floor", "pmod(hash(vec_id), blocks) AS block"
    )
    cogrouped = rows.groupBy("cell", "part", "block").cogroup(
        queries.groupBy("cell", "part", "block")
    )
    return cogrouped.applyInArrow(
        lambda rows, queries: searcher.search(rows, queries), _NEIGHBOUR_SCHEMA
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )
