"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Compute a DartMinHash signature for each distinct text and use its bands as LSH bucket keys.
2. Compare every member of a bucket with the bucket's pivot. This resolves clusters of near
   duplicates of any size with about one comparison per member.
3. If a bucket still contains several groups, compare their members pairwise in tiles.

Every link is verified against the actual shingles, and the clusters are identical to those from an
all-pairs comparison within every bucket. Shingles are stored only for texts that share a bucket.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.names import quoted
from leafline.llm.arrays import (
    SPLITMIX_GAMMA,
    iter_utf8_bytes,
    expand_runs,
    to_list_array,
    counts_to_offsets,
)
from leafline.llm.buckets import count_shared_items, link_in_buckets, with_pivots
from leafline.llm.dart_minhash import DartMinHash
from leafline.llm.words import shingle_hashes, normalize_text
from leafline.operators.graphs import find_connected_components
from leafline.operators.joins import lookup
from leafline.runtime import Scratch, materialize

# Target number of shingles per block. The minimum weight also limits the number of short texts per block.
_BLOCK_SHINGLES = 2**17
_MIN_WEIGHT = 2**7


def cluster_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.8,
    shingle_size: int = 5,
    num_bands: int = 25,
    rows_per_band: int = 5,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Return each integer id with ``class_id`` (its cluster's minimum id) and ``kept`` (whether the two match).

    Two documents are linked if their weighted Jaccard similarity is at least ``threshold``, and clusters
    are the connected components. The default banding misses one pair in 20,000 at a similarity of 0.8.

    Texts are never truncated. A text with fewer than ``shingle_size`` words is a single shingle, and
    a text that is null or has no words forms a singleton cluster. Rows that share an id count as one
    document, whose text is chosen deterministically. Rows with a null id are dropped. Other columns
    are ignored, and empty input returns no rows.
    """
    texts = _prepare_texts(documents, id_column, text_column).drop("row")
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    buckets = _compute_band_keys(
        F.col("text"), shingle_size, num_bands, rows_per_band
    ).alias("buckets")
    with Scratch(documents.sparkSession) as scratch:
        signatures = texts.select(
            "node", "lot", F.struct(digest, buckets).alias("signed")
        )
        signatures = signatures.groupBy("node").agg(
            F.max_by("signed", "lot").alias("signed")
        )
        signatures = scratch.store(signatures.select("node", "signed.*"))
        exact_duplicates = scratch.store(
            _find_exact_duplicates(signatures.filter(F.size("buckets") > 0))
        )
        members = signatures.join(exact_duplicates, "node", "anti").select(
            "node", F.explode("buckets").alias("bucket")
        )
        members = scratch.store(with_pivots(members))
        candidates = texts.join(
            scratch.store(members.select("node").distinct()), "node", "semi"
        )
        candidates = candidates.groupBy("node").agg(
            F.max_by("text", "lot").alias("text")
        )
        shingles = candidates.select(
            "node",
            _hash_shingle_occurrences(F.col("text"), shingle_size).alias("shingles"),
        )
        shingles = scratch.store(shingles.withColumn("size", F.size("shingles")))

        non_pivots = members.filter("node != pivot")
        groups = find_connected_components(
            _find_pivot_links(non_pivots, shingles, threshold)
        )
        links = _find_cross_group_links(
            non_pivots, groups, shingles, threshold, block_shingles, scratch
        )
        clusters = lookup(
            signatures,
            find_connected_components(groups.union(links).union(exact_duplicates)),
            ["node"],
        )
        class_id = F.coalesce("least", "node").alias("class_id")
        is_kept = F.isnull("least").alias("kept")
        return materialize(
            clusters.select(F.col("node").alias(id_column), class_id, is_kept)
        )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: float,
) -> DataFrame:
    """Keep the row with the minimum id in each ``cluster_near_duplicates`` cluster, with all columns unchanged."""
    clusters = cluster_near_duplicates(
        documents, id_column, text_column, **options
    ).toDF("node", "class_id", "kept")
    row_number = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("lot")))
    unique_rows = (
        _prepare_texts(documents, id_column, text_column)
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return unique_rows.join(clusters.filter("not kept"), "node", "anti").select("row.*")


def _prepare_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Normalize texts and drop null ids. The row with the highest text hash (``lot``) represents its ``node``."""
    text = normalize_text(text_column)
    rows = documents.select(
        quoted(id_column).cast("bigint"), text, F.xxhash64(text), F.struct("*")
    )
    return rows.toDF("node", "text", "lot", "row").filter("node is not null")


def _compute_band_keys(
    text: Column, shingle_size: int, num_bands: int, rows_per_band: int
) -> Column:
    hasher = DartMinHash(num_bands * rows_per_band)

    def hash_bands(text: bytes) -> np.ndarray:
        shingles, counts = np.unique(
            shingle_hashes(text.split(), shingle_size), return_counts=True
        )
        return (
            hasher.signature(shingles, counts)
            .reshape(num_bands, rows_per_band)
            .sum(axis=1)
            if len(shingles)
            else shingles
        )

    return _apply_hash_udf(text, hash_bands)


def _hash_shingle_occurrences(text: Column, shingle_size: int) -> Column:
    """Hash each occurrence of a shingle separately, reducing weighted Jaccard to set Jaccard similarity."""

    def hash_occurrences(text: bytes) -> np.ndarray:
        shingles, counts = np.unique(
            shingle_hashes(text.split(), shingle_size), return_counts=True
        )
        shingle_indices, occurrence_indices = expand_runs(counts)
        return (
            shingles[shingle_indices]
            + occurrence_indices.astype(np.uint64) * SPLITMIX_GAMMA
        )

    return _apply_hash_udf(text, hash_occurrences)


def _apply_hash_udf(text: Column, hash_fn: Callable[[bytes], np.ndarray]) -> Column:
    @F.arrow_udf("array<bigint>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        hashes = [hash_fn(text) for text in iter_utf8_bytes(texts)]
        return to_list_array(
            counts_to_offsets(list(map(len, hashes))),
            np.concatenate(hashes).view(np.int64),
        )

    return hash_texts(text)


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map each duplicate ``node`` to the smallest node with the same text (``least``), excluding that node itself."""
    digest_stats = signatures.groupBy("digest").agg(
        F.min("node").alias("least"), F.count("*").alias("copies")
    )
    return (
        lookup(signatures, digest_stats.filter("copies > 1"), ["digest"])
        .filter("node != least")
        .select("node", "least")
    )


def _find_pivot_links(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    # Join on the pivot last, when the rows are large enough for adaptive query execution to detect skew.
    pairs = members.select("node", "pivot").distinct().join(shingles, "node")
    pairs = pairs.join(shingles.toDF("pivot", "pivot_shingles", "pivot_size"), "pivot")
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles"))
    return pairs.filter(
        _meets_jaccard_threshold(
            overlap, F.col("size") + F.col("pivot_size"), threshold
        )
    ).select("node", "pivot")


def _meets_jaccard_threshold[Values: (Column, np.ndarray)](
    overlap: Values, total_size: Values, threshold: float
) -> Values:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return overlap * (1 + threshold) >= total_size * threshold - 1e-6


def _find_cross_group_links(
    members: DataFrame,
    groups: DataFrame,
    shingles: DataFrame,
    threshold: float,
    block_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Find links between different groups that share a bucket."""
    members = lookup(members, groups, ["node"]).join(shingles.drop("shingles"), "node")
    weight = F.greatest("size", F.lit(_MIN_WEIGHT)).alias("weight")
    members = members.select(
        "bucket", "node", "size", F.coalesce("least", "node").alias("group"), weight
    )
    is_oversized = F.when(
        F.min("group") != F.max("group"), F.sum("weight") > block_shingles
    ).alias("crowded")
    members = lookup(
        members,
        members.groupBy("bucket").agg(is_oversized).dropna(),
        ["bucket"],
        "inner",
    )
    members, metrics = scratch.store_measured(members, crowded=F.count_if("crowded"))
    if metrics["crowded"]:
        candidates = _prune_candidates(
            members.filter("crowded"), shingles, threshold, scratch
        )
        members = members.filter("not crowded").union(candidates)

    def compare_tile(
        _: pa.Scalar, tile: pa.StructArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        sizes = tile.field("size").to_numpy()
        overlap = count_shared_items(
            tile.field("shingles").flatten().to_numpy(), sizes, left, right
        )
        return _meets_jaccard_threshold(
            overlap, sizes[left, None] + sizes[right], threshold
        )

    links = link_in_buckets(
        members, shingles.withColumn("copies", F.lit(1)), compare_tile, block_shingles
    )
    return links.select("node", "least")


def _prune_candidates(
    members: DataFrame, shingles: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Drop members that provably cannot meet the threshold with any other member of their bucket.

    Shared boilerplate can fill a bucket with otherwise different texts. Shingles unique to one member
    cannot be in any intersection, so a text with too many of them can be skipped.
    """
    postings = shingles.join(members, "node", "semi").select(
        "node", F.explode("shingles").alias("shingle")
    )
    postings = postings.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        postings.filter("holders = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    member_stats = scratch.store(
        lookup(members, unique_counts, ["node"]).fillna({"own": 0})
    )
    member_stats = lookup(
        member_stats,
        member_stats.groupBy("bucket").agg(F.min("own").alias("least_own")),
        ["bucket"],
    )
    max_overlap = F.col("size") - F.col("own")
    is_candidate = _meets_jaccard_threshold(
        max_overlap, F.col("size") + max_overlap + F.col("least_own"), threshold
    )
    return scratch.store(member_stats.filter(is_candidate).select(members.columns))
