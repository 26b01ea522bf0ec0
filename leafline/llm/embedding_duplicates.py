"""Cluster near-duplicate embeddings with Euclidean p-stable locality-sensitive hashing (LSH; Datar et al., 2004).

1. Unit vectors with high cosine similarity are close together, so their Gaussian projections tend to
   fall into the same grid cell. Each of several hash tables buckets the vectors by cell.
2. Only a 16-byte sketch of each vector is shuffled to its buckets. Within a bucket, similar sketches form a
   candidate cluster (the ``circle`` column), identified by one member's hash. Near-duplicates form mostly the
   same clusters in every table, so each belongs to only a few, and a vector with no likely match belongs to none.
3. Full vectors are shuffled to their candidate clusters and verified by exact cosine similarity. A pair is
   counted only in the shared cluster with the smallest id.

Large duplicate groups avoid pairwise comparison. Identical vectors collapse to one node, and vectors within
half the threshold angle of a pivot form a clique, since the triangle inequality guarantees that every pair matches.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.functions.names import quoted
from leafline.functions.text import digest
from leafline.llm.arrays import expand_runs, to_list_array, slice_by_size, mix64
from leafline.llm.buckets import (
    Comparison,
    count_shared_items,
    link_in_buckets,
    with_pivots,
)
from leafline.llm.projections import SKETCH_WORDS, SignSketch, StableHash
from leafline.operators.graphs import find_connected_components
from leafline.operators.joins import lookup
from leafline.runtime import Scratch, materialize

_VALUES_PER_BATCH = 2**21
# Fraction of the false-negative budget allocated to sketch filtering. The rest goes to the LSH tables.
_SKETCH_MISS_SHARE = 0.1
# Sketches are small, so one task can filter a bucket of this many blocks. Larger buckets become clusters unfiltered.
_SKETCH_MAX_BLOCKS = 4


def find_embedding_components(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    threshold: float = 0.93,
    recall: float = 0.999,
    seed: int = 0,
    block_vectors: int = 512,
) -> DataFrame:
    """Find connected components of near-duplicate embeddings.

    Returns one row per integer id with its ``n_links``, its ``component_id`` (the smallest id in the
    component) and ``kept`` (whether it has that smallest id).

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at
    least ``threshold``. A pair exactly at the threshold is found with probability ``recall`` regardless of row
    count, and more similar pairs with higher probability. Without a ``label_column`` all vectors are compared.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has
    a null label. Duplicate ids are resolved by keeping the maximum vector; rows with a null id are
    dropped. Other columns are ignored, and empty input returns no rows.
    """
    label = quoted(label_column) if label_column else F.lit(0)
    point = F.struct(label.alias("label"), quoted(vector_column).alias("vector"))
    is_valid = label.isNotNull() & _is_finite_nonzero(quoted(vector_column))
    records = embeddings.select(
        quoted(id_column).cast("bigint").alias("id"),
        F.when(is_valid, point).alias("point"),
    )
    with Scratch(embeddings.sparkSession) as scratch:
        records = (
            records.filter("id is not null")
            .groupBy("id")
            .agg(F.max("point").alias("point"))
        )
        records = scratch.store(records.withColumn("digest", digest("point")))
        nodes = (
            records.dropna()
            .groupBy("digest", "point")
            .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        )
        nodes = scratch.store(nodes.select("digest", "node", "copies", "point.*"))

        max_label_count = nodes.groupBy("label").count().agg(F.max("count")).first()[0]
        lsh = StableHash.tuned(
            max_label_count or 0,
            threshold,
            1 - (1 - recall) * (1 - _SKETCH_MISS_SHARE),
            seed,
        )
        sketcher = SignSketch.tuned(
            threshold, 1 - (1 - recall) * _SKETCH_MISS_SHARE, seed
        )
        clusters = _find_candidate_clusters(
            _hash_vectors(nodes, lsh, sketcher),
            sketcher,
            _SKETCH_MAX_BLOCKS * block_vectors,
            scratch,
        )
        candidates = scratch.store(
            nodes.drop("digest")
            .join(clusters, "node")
            .withColumn("length", F.size("vector"))
        )
        payloads = candidates.select("node", "copies", "vector", "circles")
        members = candidates.select(
            "node", "label", "length", F.explode("circles").alias("circle")
        )
        members = members.select(
            "node", F.struct("label", "length", "circle").alias("bucket")
        )

        cliques = _find_pivot_cliques(
            with_pivots(members, block_vectors), payloads, threshold
        )
        groups = lookup(nodes.select("node", "copies"), cliques, ["node"])
        groups = scratch.store(groups.withColumn("group", F.coalesce("group", "node")))
        members = members.join(groups.drop("copies"), "node").withColumn(
            "weight", F.lit(1)
        )
        links = scratch.store(
            link_in_buckets(
                members, payloads, _make_cosine_comparator(threshold), block_vectors
            )
        )

        result = lookup(
            records.select("id", "digest"), nodes.select("digest", "node"), ["digest"]
        ).drop("digest")
        result = lookup(result, groups, ["node"])
        result = lookup(
            result,
            groups.groupBy("group").agg((F.sum("copies") - 1).alias("within")),
            ["group"],
        )
        result = lookup(
            result, links.groupBy("node").agg(F.sum("links").alias("beyond")), ["node"]
        )
        result = lookup(
            result,
            find_connected_components(links.drop("links").union(groups.drop("copies"))),
            ["node"],
        )
        component_id = F.coalesce("least", "node", "id")
        return materialize(
            result.select(
                F.col("id").alias(id_column),
                (F.zeroifnull("within") + F.zeroifnull("beyond")).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("id")).alias("kept"),
            )
        )


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of the same dimension, rescaling first to avoid overflow."""
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _batch_by_dimension(
    vectors: pa.ListArray, row_overhead: int = 0
) -> list[np.ndarray]:
    """Batch row indices by vector dimension, leaving room for ``row_overhead`` additional values per row."""
    dims = vectors.value_lengths().to_numpy()
    rows_by_dim = (np.flatnonzero(dims == dim) for dim in np.unique(dims))
    return [
        rows[batch]
        for rows in rows_by_dim
        for batch in slice_by_size(dims[rows] + row_overhead, _VALUES_PER_BATCH)
    ]


def _hash_vectors(nodes: DataFrame, lsh: StableHash, sketcher: SignSketch) -> DataFrame:
    """Return each ``node`` with its LSH ``cells``, ``sketch``, and a hash of its label and dimension as ``kind``."""

    @F.arrow_udf("cells array<bigint>, sketch array<bigint>")
    def compute_hashes(vectors: pa.Array) -> pa.Array:
        cells, sketches = (
            np.empty((len(vectors), width), np.int64)
            for width in (lsh.tables, SKETCH_WORDS)
        )
        for rows in _batch_by_dimension(vectors, lsh.tables * lsh.projections):
            unit_vectors = _normalize_vectors(vectors.take(rows))
            cells[rows], sketches[rows] = lsh.cells(unit_vectors), sketcher.words(
                unit_vectors
            )
        fields = [
            to_list_array(np.arange(len(vectors) + 1) * matrix.shape[1], matrix.ravel())
            for matrix in (cells, sketches)
        ]
        return pa.StructArray.from_arrays(fields, ["cells", "sketch"])

    blocking_key = F.xxhash64("label", F.size("vector")).alias("kind")
    return nodes.select(
        "node", blocking_key, compute_hashes("vector").alias("hashes")
    ).select("node", "kind", "hashes.*")


def _find_candidate_clusters(
    hashed_nodes: DataFrame,
    sketcher: SignSketch,
    max_bucket_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each ``node`` that may have a match, with its cluster ids as ``circles`` (at most one per LSH table)."""

    def cluster_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, offsets = (
                batch["members"].values,
                batch["members"].offsets.to_pylist(),
            )
            nodes = members.field("node").to_numpy()
            sketches = (
                members.field("sketch").flatten().to_numpy().reshape(-1, SKETCH_WORDS)
            )
            assignments = [
                _split_bucket(nodes[start:end], sketches[start:end], sketcher)
                for start, end in pairwise(offsets)
            ]
            yield pa.record_batch(list(np.hstack(assignments)), ["node", "circle"])

    members = scratch.store(hashed_nodes).select(
        "node", "sketch", "kind", F.explode("cells").alias("cell")
    )
    members = members.select(
        "node", "sketch", F.xxhash64("kind", "cell").alias("bucket")
    )
    oversized_buckets = scratch.store(
        members.groupBy("bucket").count().filter(F.col("count") > max_bucket_size)
    )
    buckets = members.join(oversized_buckets, "bucket", "anti").groupBy("bucket")
    buckets = buckets.agg(F.collect_list(F.struct("node", "sketch")).alias("members"))
    sketch_clusters = buckets.filter(F.size("members") > 1).mapInArrow(
        cluster_buckets, "node bigint, circle bigint"
    )
    clusters = sketch_clusters.union(
        members.join(oversized_buckets, "bucket", "semi").select("node", "bucket")
    )
    return scratch.store(
        clusters.groupBy("node").agg(F.collect_set("circle").alias("circles"))
    )


def _split_bucket(
    nodes: np.ndarray, sketches: np.ndarray, sketcher: SignSketch
) -> np.ndarray:
    """Split a bucket into connected components by sketch similarity, dropping singletons.

    Returns two rows: the node ids and their cluster ids (the minimum node hash in each component).
    """
    adjacency = sketcher.alike(sketches)
    node_hashes = mix64(nodes.view(np.uint64)).view(np.int64)
    has_match = adjacency.sum(axis=1) > 1
    unvisited = has_match.copy()
    cluster_ids = np.zeros_like(nodes)
    while unvisited.any():
        min_hash = node_hashes[unvisited].min()
        frontier = node_hashes == min_hash
        while frontier.any():
            cluster_ids[frontier], unvisited[frontier] = min_hash, False
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return np.stack([nodes[has_match], cluster_ids[has_match]])


def _find_pivot_cliques(
    members: DataFrame, payloads: DataFrame, threshold: float
) -> DataFrame:
    """Return each ``node`` within half the threshold angle of one of its pivots.

    Its ``group`` is the qualifying pivot with the smallest hash.
    """

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = np.empty(len(left))
        for rows in _batch_by_dimension(left):
            similarities[rows] = (
                _normalize_vectors(left.take(rows))
                * _normalize_vectors(right.take(rows))
            ).sum(axis=1)
        return pa.array(similarities)

    vectors = payloads.select("node", "vector")
    pairs = members.select("node", "pivot").distinct().join(vectors, "node")
    pairs = pairs.join(vectors.toDF("pivot", "axis"), "pivot")
    pairs = pairs.select(
        "node",
        "pivot",
        cosine_similarity.asNondeterministic()("vector", "axis").alias("cosine"),
    )
    close_pairs = pairs.filter(
        F.col("cosine") >= math.sqrt((1 + threshold) / 2) + 1e-12
    )
    return close_pairs.groupBy("node").agg(
        F.min_by("pivot", F.xxhash64("pivot")).alias("group")
    )


def _make_cosine_comparator(threshold: float) -> Comparison:
    def compare(
        bucket: pa.Scalar, tile: pa.StructArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        unit_vectors = _normalize_vectors(tile.field("vector"))
        cluster_ids = tile.field("circles").flatten().to_numpy()
        row_indices, _ = expand_runs(tile.field("circles").value_lengths().to_numpy())
        is_lower_id = cluster_ids < bucket["circle"].as_py()
        shared_lower_counts = count_shared_items(
            cluster_ids[is_lower_id],
            np.bincount(row_indices[is_lower_id], minlength=len(unit_vectors)),
            left,
            right,
        )
        return (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            shared_lower_counts == 0
        )

    return compare
