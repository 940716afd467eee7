"""Block joins that cap the number of rows a task holds from either table.

The spatial operators match *probes* (the query rows) with *items* (the rows being searched).
Items are broadcast if their measured size fits in one block. Otherwise both sides are cogrouped by
a key such as a map tile, and any group that is too large on either side is salted into blocks. A
vectorized search then processes each block's probes without materializing probe-item pairs.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landloom.storage import (
    BROADCAST_BYTES,
    broadcast_if_small,
    materialize,
    materialize_columns,
    total_bytes_expr,
)

# Takes probes and items, and returns new columns by name, each with one value per probe.
BlockSearchFn = Callable[[pa.Table, pa.Table], dict[str, pa.Array | np.ndarray]]

MIN_BLOCK_ROWS = 2_000
ROWS_PER_TASK = 100_000
# Once this cap is reached, each task processes more blocks sequentially.
MAX_TASKS_PER_CORE = 32
RESULTS_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class BlockLimits:
    """Limits on the number of probes and items a task processes at a time."""

    probes: int = 100_000
    items: int = 500_000

    def for_layers(self, layers: int) -> "BlockLimits":
        """Lower the probe limit when each probe produces results for many layers."""
        return replace(
            self, probes=min(self.probes, 1 + RESULTS_PER_BLOCK // max(layers, 1))
        )


def arrays(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays, converting numeric nulls to NaN."""
    return [table[name].to_numpy() for name in names]


def _build_block_udf(
    search_fn: BlockSearchFn, probes: DataFrame, kept: Sequence[str], result_ddl: str
) -> tuple[Callable[[pa.Table, pa.Table], pa.Table], StructType]:
    """Return a UDF that outputs a block's `kept` columns and search results, and its schema."""
    dtypes = dict(probes.dtypes)
    schema = StructType.fromDDL(
        ", ".join([*[f"{name} {dtypes[name]}" for name in kept], result_ddl])
    )
    arrow_schema, kept = to_arrow_schema(schema), list(kept)

    def search_block(block, items):
        columns = {name: block[name] for name in kept} | search_fn(block, items)
        return pa.table(columns).cast(arrow_schema)

    return search_block, schema


@dataclass(frozen=True)
class Items:
    """Materialized items of one or more layers, broadcast as `shared` if they fit in one block."""

    rows: DataFrame
    limits: BlockLimits
    shared: Broadcast | None

    @classmethod
    def store(cls, rows: DataFrame, limits: BlockLimits) -> "Items":
        """Materialize the items and broadcast them if small enough. Requires a `layer` column."""
        rows = materialize_columns(rows)
        stats_exprs = (
            "count(*)",
            total_bytes_expr(rows),
            "hll_sketch_estimate(hll_sketch_agg(layer))",
        )
        num_rows, size_bytes, num_layers = rows.selectExpr(*stats_exprs).first()
        can_broadcast = num_rows <= limits.items and size_bytes <= BROADCAST_BYTES
        broadcast_items = (
            rows.sparkSession.sparkContext.broadcast(rows.toArrow())
            if can_broadcast
            else None
        )
        return cls(rows, limits.for_layers(num_layers), broadcast_items)

    def search_shared(
        self,
        probes: DataFrame,
        search_fn: BlockSearchFn,
        kept: Sequence[str],
        result_ddl: str,
    ) -> DataFrame:
        """Run `search_fn` against the broadcast items without shuffling the probes."""
        search_block, schema = _build_block_udf(search_fn, probes, kept, result_ddl)
        broadcast_items = self.shared
        block_rows = self.limits.probes

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _coalesce_batches(batches, block_rows):
                yield from search_block(block, broadcast_items.value).to_batches()

        return probes.mapInArrow(search_partition, schema)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


@dataclass(frozen=True)
class BlockJoin:
    """A join of probes and items, with row counts for every group that has at least one probe."""

    probes: DataFrame
    items: DataFrame
    keys: list[str]
    limits: BlockLimits
    sizes: DataFrame
    probe_rows: int
    item_rows: int
    most_items: int

    @classmethod
    def measure(
        cls,
        probes: DataFrame,
        items: DataFrame,
        keys: Sequence[str],
        limits: BlockLimits,
    ) -> "BlockJoin":
        """Count rows per join key on both sides.

        Keys must be non-null, and probes need an `id` column for salting.
        """
        keys_df = probes.selectExpr(*keys, "true AS asks").union(
            items.selectExpr(*keys, "false")
        )
        counts = F.expr("count_if(asks) AS _probes"), F.expr(
            "count_if(NOT asks) AS _items"
        )
        sizes = materialize(keys_df.groupBy(*keys).agg(*counts).where("_probes > 0"))
        totals = sizes.selectExpr(
            total_bytes_expr(sizes), "sum(_probes)", "sum(_items)", "max(_items)"
        )
        size_bytes, *row_counts = (total or 0 for total in totals.first())
        return cls(
            probes,
            items,
            list(keys),
            limits,
            broadcast_if_small(sizes, size_bytes),
            *row_counts,
        )

    @property
    def splits_items(self) -> bool:
        """Whether any group's items span multiple blocks, so partial results must be merged."""
        return self.most_items > self.limits.items

    def uncrowded(self) -> "BlockJoin":
        """Filter to the groups whose items fit in one block."""
        sizes = self.sizes.where(f"_items <= {self.limits.items}")
        return replace(
            self, sizes=sizes, most_items=min(self.most_items, self.limits.items)
        )

    def crowded(self) -> "BlockJoin":
        """Filter to the skewed groups, whose items do not fit in one block."""
        return replace(self, sizes=self.sizes.where(f"_items > {self.limits.items}"))

    def sides(self) -> tuple[DataFrame, DataFrame]:
        """Return the probes and items that belong to the selected groups."""
        keys_df = self.sizes.select(*self.keys)
        return self.probes.join(keys_df, self.keys, "semi"), self.items.join(
            keys_df, self.keys, "semi"
        )

    def apply(
        self, search_fn: BlockSearchFn, kept: Sequence[str], result_ddl: str
    ) -> DataFrame:
        """Run `search_fn` on every pair of probe block and item block within each group.

        The output has the probes' `kept` columns and those declared in `result_ddl`. Probes in a
        group with no items are searched against one empty block.
        """
        num_cores = self.probes.sparkSession.sparkContext.defaultParallelism
        probes_per_block = min(
            self.limits.probes, max(self.probe_rows / num_cores, MIN_BLOCK_ROWS)
        )
        total_rows = self.probe_rows + self.item_rows
        num_tasks = max(
            min(num_cores, 1 + total_rows // MIN_BLOCK_ROWS),
            total_rows // ROWS_PER_TASK,
        )
        num_tasks = min(num_tasks, num_cores * MAX_TASKS_PER_CORE)
        block_counts = self.sizes.selectExpr(
            *self.keys,
            f"ceil(_probes / {math.ceil(probes_per_block)}) AS _probe_blocks",
            f"greatest(ceil(_items / {self.limits.items}), 1) AS _item_blocks",
        )

        def salt_and_group(
            df: DataFrame, salt_cols: Sequence[str], block_col: str, other_col: str
        ) -> GroupedData:
            return (
                df.join(block_counts, self.keys)
                .selectExpr(
                    "*",
                    f"pmod(xxhash64({', '.join(salt_cols)}), {block_col}s) AS {block_col}",
                    f"explode(sequence(0, {other_col}s - 1)) AS {other_col}",
                )
                # Re-alias the columns to avoid ambiguity when both sides derive from one table.
                .selectExpr(
                    *[f"{name} AS {name}" for name in df.columns],
                    "_probe_block * _item_blocks + _item_block AS _block",
                )
                .selectExpr(
                    "*",
                    f"int(pmod(hash({', '.join(self.keys)}) + _block, {num_tasks})) _task",
                )
                .repartitionById(num_tasks, "_task")
                .groupBy("_task", "_block", *self.keys)
            )

        probes = salt_and_group(self.probes, ["id"], "_probe_block", "_item_block")
        items = salt_and_group(
            self.items, self.items.columns, "_item_block", "_probe_block"
        )
        return probes.cogroup(items).applyInArrow(
            *_build_block_udf(search_fn, self.probes, kept, result_ddl)
        )
