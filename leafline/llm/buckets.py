"""Compare candidate pairs within hash buckets, without materializing the pairs or capping bucket size.

Each bucket is split into blocks of bounded weight, and a task compares one pair of blocks (a tile) at a time.
Members of the same ``group`` are already known to be connected, so a bucket's largest group is
never tiled against itself. This keeps the cost of a large duplicate cluster linear instead of quadratic.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.llm.arrays import expand_runs
from leafline.operators.joins import lookup

_COLUMNS_PER_BATCH = 2**12

# Takes a bucket, a tile's members and the left and right member indices. Returns a boolean matrix of matching pairs.
Comparison = Callable[[pa.Scalar, pa.StructArray, np.ndarray, np.ndarray], np.ndarray]


def with_pivots(members_df: DataFrame, min_size: int = 2) -> DataFrame:
    """Keep each ``bucket`` with at least ``min_size`` members, adding a pseudorandom ``node`` from it as ``pivot``.

    All buckets rank nodes by the same hash, so a cluster that shares many buckets has few distinct pivots.
    """
    pivot = F.min_by("node", F.xxhash64("node"))
    buckets_df = members_df.groupBy("bucket").agg(
        F.count("*").alias("size"), pivot.alias("pivot")
    )
    return lookup(
        members_df,
        buckets_df.filter(F.col("size") >= min_size).drop("size"),
        ["bucket"],
        "inner",
    )


def link_in_buckets(
    members_df: DataFrame,
    payloads_df: DataFrame,
    compare: Comparison,
    block_weight: int,
) -> DataFrame:
    """Compare all pairs of members that share a bucket but belong to different groups.

    ``members_df`` has ``bucket``, ``node``, ``group`` and ``weight``. ``payloads_df`` has one row per ``node``
    with its number of ``copies`` and any columns ``compare`` needs. Returns one row per tile and
    matched ``node``: ``least`` is the smallest node in its connected component within the tile, and
    ``links`` is the sum of ``copies`` over its direct neighbors in the tile.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(batch["bucket"], batch["own"].to_pylist(), batch["members"])
            results = [
                _compare_tile(compare, bucket, is_diagonal, tile.values)
                for bucket, is_diagonal, tile in tiles
            ]
            yield pa.record_batch(list(np.hstack(results)), ["node", "least", "links"])

    tile_members_df = _assign_tiles(members_df, block_weight).join(payloads_df, "node")
    tiles_df = tile_members_df.groupBy("bucket", "low", "high").agg(
        (F.col("low") == F.col("high")).alias("own"),
        F.collect_list(F.struct("group", "in_low", *payloads_df.columns)).alias(
            "members"
        ),
    )
    return tiles_df.mapInArrow(compare_tiles, "node bigint, least bigint, links bigint")


def count_shared_items(
    items: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between different sets, as a matrix product over items that occur more than once."""
    order = np.argsort(items)
    items = items[order]
    set_indices = expand_runs(sizes)[0][order]
    equals_previous = np.diff(items, prepend=~items[:1]) == 0
    is_repeated = equals_previous | np.roll(equals_previous, -1)
    set_indices = set_indices[is_repeated]
    columns = np.cumsum(~equals_previous[is_repeated]) - 1
    shared_counts = np.zeros((len(left), len(right)))
    column_count = columns.max(initial=-1) + 1
    for start in range(0, column_count, _COLUMNS_PER_BATCH):
        entries = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence_matrix = np.zeros(
            (len(sizes), min(_COLUMNS_PER_BATCH, column_count - start)), np.float32
        )
        incidence_matrix[set_indices[entries], columns[entries] - start] = 1
        shared_counts += incidence_matrix[left] @ incidence_matrix[right].T
    return shared_counts


def _assign_tiles(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Return one row per member and tile, identifying each tile by its ``low`` and ``high`` block indices.

    When a bucket needs splitting, its largest group is the ``core``, whose blocks are numbered last.
    """
    groups_df = members_df.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight")
    )
    core = F.when(F.sum("weight") > block_weight, F.max(F.struct("weight", "group")))
    core_weight = F.zeroifnull(core["weight"])
    buckets_df = groups_df.groupBy("bucket").agg(
        F.count("*").alias("groups"),
        core["group"].alias("core"),
        F.ceil(core_weight / block_weight).alias("core_blocks"),
        F.ceil((F.sum("weight") - core_weight) / block_weight).alias("other_blocks"),
    )
    in_core = F.col("group").eqNullSafe(F.col("core"))
    node_hash = F.xxhash64("node")
    core_blocks = F.col("core_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(in_core, other_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_core, other_blocks).otherwise(other_blocks + core_blocks) - 1,
    )
    block_pairs_df = lookup(
        members_df, buckets_df.filter("groups > 1"), ["bucket"], "inner"
    ).select(
        "bucket",
        "node",
        "group",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    return block_pairs_df.selectExpr(
        "bucket",
        "node",
        "group",
        "least(block, partner) as low",
        "greatest(block, partner) as high",
        "block <= partner as in_low",
    )


def _compare_tile(
    compare: Comparison, bucket: pa.Scalar, is_diagonal: bool, members: pa.StructArray
) -> np.ndarray:
    """Return rows of matched nodes, component minima and link counts. A diagonal tile compares a block with itself."""
    in_low = members.field("in_low").to_numpy(zero_copy_only=False)
    left = np.flatnonzero(in_low)
    right = np.flatnonzero(in_low == is_diagonal)
    nodes, groups, copies = (
        members.field(name).to_numpy() for name in ("node", "group", "copies")
    )
    rows, columns = np.nonzero(
        compare(bucket, members, left, right) & (groups[left, None] != groups[right])
    )
    src, dst = left[rows], right[columns]
    if not is_diagonal:
        src, dst = np.append(src, dst), np.append(dst, src)
    link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = _find_component_roots(src, dst, len(nodes))
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return np.stack([nodes, min_nodes[roots], link_counts])[:, link_counts > 0]


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest index in each node's connected component. Edges must be given in both directions."""
    roots = np.arange(node_count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
