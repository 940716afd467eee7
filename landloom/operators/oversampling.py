"""Synthetic minority plots (SMOTE), on an exact distributed search for nearest classmates.

A large class is cut into cells along its principal axes. A plot first searches its own cell, and
then only the cells that are nearer than its farthest find. A task cuts its cell further in the same
way, so the share of pairs that are measured falls as a class grows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.values import constant
from landloom.operators.blocks import BlockJoin, BlockLimits
from landloom.operators.principal_cells import Cells, find_k_nearest
from landloom.operators.ranking import random_fraction, random_key, random_rank
from landloom.schema import MAJORITY_CLASS
from landloom.storage import materialize

DEFAULT_BLOCK_LIMITS = BlockLimits(probes=20_000, items=20_000)
# The cells of all classes are fitted on about this many members together.
FIT_SAMPLE_ROWS = 200_000

# A task measures at most this many gaps to cells at a time.
_TABLE_SIZE = 2_000_000
_NEIGHBOURS_SCHEMA = "found array<struct<neighbour_id: string, distance: double>>"


def oversample(
    vectors: DataFrame,
    growth: dict[str, float] | None = None,
    neighbours: int = 5,
    seed: int = 5,
    majority: str = MAJORITY_CLASS,
    limits: BlockLimits = DEFAULT_BLOCK_LIMITS,
) -> DataFrame:
    """Make synthetic rows for each minority class that has two plots or more.

    `vectors` has id, clase and the array `features`. A class gets as many rows as it has plots,
    times its entry in `growth`, if any. Each lies a random `gap` of the way from a random plot to
    one of that plot's nearest classmates.
    """
    minority = random_rank(vectors.filter(F.col("clase") != majority), ["clase"], seed)
    members = materialize(minority.filter("group_rows > 1"))
    draw = ["clase", "synthetic_no"]
    factor = constant(growth or {}, "map<string, double>")[F.col("clase")]
    numbered = (
        members.withColumn("factor", F.coalesce(factor, F.lit(1.0)))
        .selectExpr(
            "*", "floor(rank * factor) + 1 AS low", "floor((rank + 1) * factor) AS high"
        )
        .filter("low <= high")
        .selectExpr(
            "clase", "group_rows", "explode(sequence(low, high)) AS synthetic_no"
        )
    )
    choices = F.expr(f"least({neighbours}, group_rows - 1)")
    draws = numbered.select(
        *draw,
        F.pmod(random_key(seed + 1, *draw), F.col("group_rows")).alias("rank"),
        F.pmod(random_key(seed + 2, *draw), choices).alias("place"),
        random_fraction(seed + 3, *draw).alias("gap"),
    )
    bases = members.join(draws, ["clase", "rank"], "semi")
    return (
        draws.join(members, ["clase", "rank"])
        .join(
            find_same_class_neighbours(bases, members, neighbours, limits),
            ["id", "place"],
        )
        .join(
            members.selectExpr("id AS neighbour_id", "features AS target"),
            "neighbour_id",
        )
        .selectExpr(
            *draw,
            "id AS base_id",
            "neighbour_id",
            "gap",
            "zip_with(features, target, (start, end) -> start + gap * (end - start)) AS features",
        )
    )


def find_same_class_neighbours(
    plots: DataFrame,
    members: DataFrame,
    count: int,
    limits: BlockLimits = DEFAULT_BLOCK_LIMITS,
) -> DataFrame:
    """For each plot, the `count` nearest other members of its class, with their `place` from 0.

    `members` comes from `random_rank` by class, and `plots` are some of them.
    """
    cells = _fit_cells(members, limits)
    columns = ["id", "clase", "features"]
    # Of many equal vectors, the first few are as near to anything as all the others.
    copy_no = "row_number() OVER (PARTITION BY clase, features ORDER BY id) AS copy_no"
    members = members.selectExpr(*columns, copy_no).filter(f"copy_no <= {count + 1}")

    def search(probes: DataFrame, items: DataFrame) -> DataFrame:
        blocks = BlockJoin.measure(probes, items, ["clase", "cell"], limits)
        found = blocks.apply(
            partial(_search_block, count + 1), ["id"], _NEIGHBOURS_SCHEMA
        )
        return found.selectExpr("id", "inline(found)").filter("id != neighbour_id")

    def best(found: DataFrame) -> DataFrame:
        order = "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id) AS place"
        kept = found.selectExpr("*", order).filter(f"place <= {count}")
        return kept.withColumn("place", F.expr("place - 1"))

    unbounded = "double('inf') AS reach"
    plots, members = (side.selectExpr(*columns, unbounded) for side in (plots, members))
    if not cells:
        sides = (side.selectExpr("*", "0 AS cell") for side in (plots, members))
        return best(search(*map(materialize, sides)))

    shared = members.sparkSession.sparkContext.broadcast(cells)
    members = materialize(_assign_cells(members, shared))
    at_home = materialize(
        best(search(materialize(_assign_cells(plots, shared)), members))
    )
    reach = at_home.filter(f"place = {count - 1}").selectExpr("id", "distance AS reach")
    reaching = plots.select(columns).join(reach, "id", "left").fillna(np.inf, "reach")
    abroad = search(materialize(_assign_cells(reaching, shared, abroad=True)), members)
    return best(at_home.drop("place").union(abroad))


def _fit_cells(members: DataFrame, limits: BlockLimits) -> dict[str, tuple]:
    """The axes and boxes of each class too large for one block, from its first random members."""
    share = min(FIT_SAMPLE_ROWS / max(members.count(), 1), 1.0)
    drawn = members.filter(
        f"group_rows > {limits.items} AND rank < group_rows * {share}D"
    )
    sample = drawn.select("clase", "rank", "features").toArrow().sort_by("rank")
    cells = {}
    for clase in pc.unique(sample["clase"]).to_pylist():
        vectors = _matrix(sample.filter(pc.field("clase") == clase))
        cells[clase] = Cells.fit(vectors, 0.8 * share * limits.items)[:3]
    return cells


def _matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["features"])).reshape(rows.num_rows, -1)


def _assign_cells(rows: DataFrame, cells: Broadcast, abroad: bool = False) -> DataFrame:
    """Give each row its own cell or, `abroad`, every other cell within its reach."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for clase in pc.unique(batch["clase"]).to_pylist():
                members = batch.filter(pc.equal(batch["clase"], clase))
                own = Cells(
                    *cells.value.get(clase) or Cells.fit(_matrix(members[:1]), 1)
                )
                step = _TABLE_SIZE // len(own.lows) + 1
                for start in range(0, members.num_rows, step):
                    yield _with_cells(members.slice(start, step), own, abroad)

    return rows.mapInArrow(route, f"{rows.schema.toNullable().toDDL()}, cell bigint")


def _with_cells(rows: pa.RecordBatch, cells: Cells, abroad: bool) -> pa.RecordBatch:
    gaps = cells.squared_gaps(_matrix(rows))
    cell = gaps.argmin(axis=0)
    row_no = np.arange(rows.num_rows)
    if abroad:
        gaps[cell, row_no] = np.inf
        cell, row_no = np.nonzero(gaps < np.square(rows["reach"].to_numpy()))
    return rows.take(row_no).append_column("cell", pa.array(cell))


def _search_block(
    count: int, plots: pa.Table, members: pa.Table
) -> dict[str, pa.Array]:
    """Each plot's `count` nearest members, which may include the plot itself; null beyond reach."""
    if members.num_rows == 0:
        return {"found": pa.nulls(plots.num_rows)}
    members = members.sort_by("id")
    here, there = _matrix(plots), _matrix(members)
    chosen = find_k_nearest(here, there, count, plots["reach"].to_numpy())[0].ravel()
    distances = np.linalg.norm(np.repeat(here, count, axis=0) - there[chosen], axis=1)
    ids = members["id"].combine_chunks().take(pa.array(chosen, mask=chosen < 0))
    found = pa.StructArray.from_arrays([ids, distances], ["neighbour_id", "distance"])
    return {"found": pa.FixedSizeListArray.from_arrays(found, count)}
