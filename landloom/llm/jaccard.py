"""Exact Jaccard similarity self-join on word shingles, using signature trees.

OR-combined bitmaps saturate after a few thousand unrelated documents, so a single tree over the
corpus would prune nothing. The corpus is therefore split into blocks with separate trees:

1. Shingles are ordered rarest first. Two matching documents are guaranteed a minimum overlap
   between their *prefixes* (the extended prefix filter of Wang, Li and Feng, 2012).
2. A shingle's *blocking key* (`hub`) is the smallest id of any document with that shingle in its
   prefix. A document joins the *block* of each of its keys, skipping incidental keys that together
   cover less than half of the minimum overlap. Every matching pair still shares a block.
3. A signature tree is built for each block and traversed against itself to find the matches.
4. Large blocks are split into tiles. Matches within tiles connect most of a near-duplicate
   cluster; after that, only tile pairs that could still merge different components are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landloom.functions.values import quoted
from landloom.llm.components import connected_components
from landloom.llm.signature_tree import SignatureTree
from landloom.llm.skew import aggregate_for_skew_join
from landloom.llm.text import Words, iter_chunks, map_batches, map_texts, window_hashes
from landloom.storage import ScratchTables

# Shingle frequencies are estimated with a fixed-size counter table, aggregated in stripes. The
# counts only determine shingle order, and any order produces the same matches.
COUNTER_BITS = 22
COUNTER_STRIPES = 256
# A shingle is common if its counter exceeds the median by more than this plus a noise margin.
MIN_COMMON_FREQUENCY = 32
# At least 1 / SURE_ONE_IN of the overlap required for a match is guaranteed to be in the prefixes.
SURE_ONE_IN = 16

_EDGE_DTYPE = np.dtype(
    [("doc_id", np.int64), ("linked_id", np.int64), ("jaccard", np.float64)]
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `percent`.

    A shingle set holds the 64-bit hashes of the distinct n-grams of `shingle_words` words, after
    ASCII lowercasing. A shorter text is a single shingle; a null or blank text has none and never
    matches. Texts are never truncated, and the threshold is inclusive. Rows that share a `doc_id`
    form one node, and rows with a null id are not matched. Empty input produces empty output.

    A tile is limited to roughly `tile_shingles` shingles and `tile_documents` documents, or
    `paired_tile_documents` when tiles are compared pairwise. Tile sizes never affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    tile_shingles: int = 600_000
    tile_documents: int = 128
    paired_tile_documents: int = 512

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity is 1 to 100 percent"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

        Columns other than `doc_id` and `text` are ignored.
        """
        with ScratchTables(documents.sparkSession) as scratch:
            profiles, exact_edges, members, texts = self._forest(documents, scratch)
            find_edges = partial(
                _find_similar_pairs,
                texts=texts,
                width=self.shingle_words,
                percent=self.percent,
            )
            labels = connected_components(
                scratch.store(find_edges(_assign_tiles(members))).union(exact_edges)
            )
            tile_pairs = scratch.store(
                self._open_tile_pairs(members.filter("tiles > 1"), labels)
            )
            if tile_pairs.count():
                edges = scratch.store(find_edges(tile_pairs))
                labels = (
                    connected_components(labels.union(edges))
                    if edges.count()
                    else labels
                )
            return scratch.keep(
                _with_component_id(profiles.select("doc_id", "n_shingles"), labels)
            )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the matching pairs of distinct shingle sets and a document-to-set mapping.

        A set is identified by its smallest document id. Pairs have `doc_id`, the larger `linked_id`
        and `jaccard`. The mapping gives the `original_id` of each `doc_id` with any shingles.
        Unlike `components`, the output is quadratic in the size of a near-duplicate cluster.
        """
        with ScratchTables(documents.sparkSession) as scratch:
            _, exact_edges, members, texts = self._forest(documents, scratch)
            n_tiles = F.ceil(
                self._load(self.paired_tile_documents) / self.tile_shingles
            )
            members = members.join(
                aggregate_for_skew_join(members, "hub", n_tiles.alias("open")), "hub"
            )
            singletons = members.selectExpr("*", "doc_id AS component_id")
            tile_pairs = _assign_tile_pairs(
                singletons, "pmod(hash(doc_id), open)", "open"
            )
            edges = _find_similar_pairs(
                tile_pairs, texts, self.shingle_words, self.percent, every_link=True
            )
            membership = exact_edges.withColumnRenamed("linked_id", "original_id")
            return scratch.keep(edges.distinct()), scratch.keep(membership)

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the first row of each component, ordered by `doc_id` and then text.

        All columns are preserved, and all rows with a null `doc_id` are kept.
        """
        root_ids = (
            self.components(documents).filter("doc_id = component_id").select("doc_id")
        )
        rows = documents.select(
            "doc_id", F.struct(*map(quoted, documents.columns)).alias("row")
        )
        root_rows = rows.join(root_ids.hint("shuffle_hash"), "doc_id", "left_semi")
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        deduplicated = (
            root_rows.withColumn("place", row_number)
            .filter("place = 1")
            .select("row.*")
        )
        return deduplicated.union(documents.filter("doc_id IS NULL"))

    def _forest(
        self, documents: DataFrame, scratch: ScratchTables
    ) -> tuple[DataFrame, ...]:
        """Build the prefix profiles, exact-duplicate edges, block members and member texts."""
        documents = documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), "text"
        )
        profiles = scratch.store(
            _build_prefix_profiles(documents, self.shingle_words, self.percent)
        )
        valid_profiles = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        min_id = F.min("doc_id").alias("linked_id")
        size = F.min("n_shingles").alias("size")
        canonical = aggregate_for_skew_join(valid_profiles, "digest", min_id, size)
        exact_edges = valid_profiles.join(canonical, "digest").select(
            "doc_id", "linked_id"
        )
        sizes = canonical.groupBy("linked_id").min("size").toDF("doc_id", "n_shingles")
        members = scratch.store(
            self._needed_hubs(
                _assign_blocking_keys(valid_profiles).join(sizes, "doc_id")
            )
        )
        members = scratch.store(self._in_shared_blocks(members))
        member_ids = members.select("doc_id").distinct().hint("shuffle_hash")
        return (
            profiles,
            exact_edges,
            members,
            scratch.store(documents.join(member_ids, "doc_id").distinct()),
        )

    def _needed_hubs(self, block_keys: DataFrame) -> DataFrame:
        """Prune documents with too little prefix overlap to match, and incidental blocking keys."""
        min_match_size = F.ceil(F.col("n_shingles") * self.percent / 100)
        min_overlap = F.ceil(min_match_size * self.percent / (100 * SURE_ONE_IN))
        window = Window.partitionBy("doc_id")
        cumulative = F.sum("leaders").over(window.orderBy("leaders", F.desc("hub")))
        is_needed = (F.sum("leaders").over(window) >= min_overlap) & (
            2 * cumulative >= min_overlap
        )
        return (
            block_keys.withColumn("needed", is_needed)
            .filter("needed")
            .drop("needed", "leaders")
        )

    def _load(self, documents_per_tile: int) -> Column:
        """Sum shingle counts for tile sizing, with a per-document floor to cap tile membership."""
        min_cost = max(self.tile_shingles // documents_per_tile, 1)
        return F.sum(F.greatest("n_shingles", F.lit(min_cost)))

    def _in_shared_blocks(self, members: DataFrame) -> DataFrame:
        """Drop singleton blocks and add each remaining block's tile count as `tiles`."""
        n_tiles = F.ceil(self._load(self.tile_documents) / self.tile_shingles)
        blocks = aggregate_for_skew_join(
            members, "hub", F.count("*").alias("size"), n_tiles.alias("tiles")
        )
        return members.join(blocks.filter("size > 1").drop("size"), "hub")

    def _open_tile_pairs(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """Assign members to tile pairs, skipping pairs within a block's largest component."""
        members = _with_component_id(members.drop("tiles"), labels)
        component_loads = members.groupBy("hub", "component_id").agg(
            self._load(self.paired_tile_documents).alias("load")
        )
        blocks = aggregate_for_skew_join(
            component_loads,
            "hub",
            F.max(F.struct("load", "component_id"))["component_id"].alias("largest"),
            F.ceil(F.max("load") / self.tile_shingles).alias("settled"),
            F.ceil((F.sum("load") - F.max("load")) / self.tile_shingles).alias("open"),
        )
        in_largest = "component_id = largest"
        tile = f"if({in_largest}, open + pmod(hash(doc_id), settled), pmod(hash(doc_id), open))"
        n_tiles = f"open + if({in_largest}, 0, settled)"
        return _assign_tile_pairs(
            members.join(blocks.filter("open > 0"), "hub"), tile, n_tiles
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles, sets = window_hashes(hashes, width), []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start <= width:
            sets.append(window_hashes(hashes[start:end], max(end - start, 1)))
        else:
            ordered = np.sort(shingles[start : end - width + 1])
            sets.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])])
    return sets


def _estimate_frequency_levels(documents: DataFrame, width: int) -> np.ndarray:
    """Return each counter's frequency level: 0 if rare, else log2 of its excess over the median."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counters = np.zeros(1 << COUNTER_BITS, np.uint32)
        for chunk in iter_chunks(batches):
            shingles = np.concatenate(shingle_sets(chunk["text"], width))
            np.add.at(counters, _counter_indices(shingles), np.uint32(1))
        if counters.any():
            stripes = counters.reshape(COUNTER_STRIPES, -1)
            compressed = [
                pa.compress(stripe, "zstd", asbytes=True) for stripe in stripes
            ]
            yield [range(COUNTER_STRIPES), compressed]

    counts_df = map_batches(
        documents.select("text"), count_shingles, "stripe int, counts binary"
    )
    levels_df = counts_df.groupBy("stripe").applyInArrow(
        _compute_stripe_levels, "stripe int, grades binary"
    )
    levels = np.zeros(1 << COUNTER_BITS, np.uint8)
    for stripe, values in levels_df.collect():
        levels.reshape(COUNTER_STRIPES, -1)[stripe] = np.frombuffer(values, np.uint8)
    return levels


def _build_prefix_profiles(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each document's shingle count, set digest, and rare and common prefix shingles."""
    levels_bc = documents.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(documents, width)
    )

    def build_profile(shingles: np.ndarray) -> tuple:
        levels = levels_bc.value[_counter_indices(shingles)]
        max_unmatched = len(shingles) * (100 - percent) // 100
        min_overlap = -(-len(shingles) * percent // (100 * SURE_ONE_IN))
        order = np.argsort(levels, kind="stable")[: max_unmatched + min_overlap]
        prefix = shingles[order].view(np.int64)
        n_rare = np.count_nonzero(levels[order] == 0)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            prefix[:n_rare],
            prefix[n_rare:],
        )

    return map_texts(
        documents,
        lambda texts: list(zip(*map(build_profile, shingle_sets(texts, width)))),
        "n_shingles long, digest binary, rare array<long>, common array<long>",
    )


def _counter_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << COUNTER_BITS) - 1)).view(np.int64)


def _compute_stripe_levels(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((1 << COUNTER_BITS) // COUNTER_STRIPES, np.int64)
    for batch in batches:
        for compressed in batch["counts"].to_pylist():
            totals += np.frombuffer(
                pa.decompress(compressed, 4 * len(totals), "zstd"), np.uint32
            )
    median = np.median(totals)
    excess = np.maximum(totals - median, 1)
    levels = np.where(
        excess > MIN_COMMON_FREQUENCY + 6 * np.sqrt(median), np.log2(excess), 0
    )
    yield pa.record_batch(
        {"stripe": [key[0]], "grades": [levels.astype(np.uint8).tobytes()]}
    )


def _assign_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Count shared prefix shingles (`leaders`) per `doc_id` and blocking key (`hub`).

    Rare shingles occur in few documents, so a window handles them in one shuffle. Common shingles
    can be heavily skewed, so their blocking keys are pre-aggregated and joined back.
    """
    rare, common = (
        profiles.selectExpr("doc_id", f"{column} AS leaders").selectExpr(
            "doc_id", "explode(leaders) key"
        )
        for column in ("rare", "common")
    )
    window = Window.partitionBy("key")
    min_id, max_id = F.min("doc_id"), F.max("doc_id")
    rare = rare.withColumns({"hub": min_id.over(window), "last": max_id.over(window)})
    common = common.join(
        aggregate_for_skew_join(
            common, "key", min_id.alias("hub"), max_id.alias("last")
        ),
        "key",
    )
    shared = rare.unionByName(common).filter("hub < last")
    return shared.groupBy("doc_id", "hub").agg(F.count("*").alias("leaders"))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles. Large blocks are hashed in two ways so that their tiles overlap."""
    tilings = members.selectExpr("*", "explode(sequence(1, least(tiles, 2))) AS tiling")
    group_key = "array(hub, tiling, pmod(xxhash64(doc_id, hub, tiling), tiles)) AS unit"
    return tilings.selectExpr("doc_id", "doc_id AS component_id", group_key)


def _assign_tile_pairs(members: DataFrame, tile: str, n_tiles: str) -> DataFrame:
    """Replicate members to pair their `tile` with each of the block's first `n_tiles` tiles."""
    paired = members.selectExpr(
        "*", f"{tile} AS own", f"explode(sequence(0, {n_tiles} - 1)) other"
    )
    group_key = "array(hub, least(own, other), greatest(own, other)) AS unit"
    return paired.selectExpr("doc_id", "component_id", group_key)


def _find_similar_pairs(
    placed: DataFrame,
    texts: DataFrame,
    width: int,
    percent: int,
    every_link: bool = False,
) -> DataFrame:
    """Find matching pairs by building a signature tree for each `unit` group.

    Return all edges if `every_link` is set, otherwise only enough to preserve connectivity.
    """

    def build_tree(group: pa.Table) -> tuple[SignatureTree, np.ndarray]:
        chunks = iter_chunks(group.to_batches())
        sets = [
            shingles
            for chunk in chunks
            for shingles in shingle_sets(chunk["text"], width)
        ]
        non_empty = (i for i, shingles in enumerate(sets) if len(shingles))
        order = sorted(non_empty, key=lambda i: (sets[i][0], len(sets[i])))
        labels = group["component_id"].to_numpy()[order]
        return SignatureTree([sets[i] for i in order], percent), labels

    def merge_components(group: pa.Table) -> pa.Table:
        tree, labels = build_tree(group)
        merged = tree.merge_labels(labels)
        return pa.table({"doc_id": labels, "linked_id": merged}).filter(
            labels != merged
        )

    def find_all_edges(group: pa.Table) -> pa.Table:
        tree, labels = build_tree(group)
        edges = np.fromiter(tree.links(labels), _EDGE_DTYPE)
        return pa.table({name: edges[name] for name in _EDGE_DTYPE.names})

    grouped = placed.join(texts, "doc_id").groupBy("unit")
    if every_link:
        return grouped.applyInArrow(
            find_all_edges, "doc_id long, linked_id long, jaccard double"
        )
    return grouped.applyInArrow(merge_components, "doc_id long, linked_id long")


def _with_component_id(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.join(labels, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("linked_id", "doc_id")).drop(
        "linked_id"
    )
