import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leafline.llm import plans
from leafline.llm.arrays import mix64
from leafline.llm.buckets import link_in_buckets
from leafline.llm.dart_minhash import DartMinHash
from leafline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.graphs import min_node_by_component
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words, split_words
from tests.support.tables import assert_same_rows, group_by_key, collect_rows


def reference_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
    inverted_index = group_by_key(
        (shingle, doc_id) for doc_id, counts in shingles.items() for shingle in counts
    )
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * (shingles[a] & shingles[b]).total()
        >= 4 * (shingles[a].total() + shingles[b].total())
    ]
    return [
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in min_node_by_component(shingles, edges).items()
    ]


@pytest.mark.parametrize(
    "count, scale", [(2, 1), (40, 0.01), (40, 1), (40, 900), (30_000, 1)]
)
def test_signature_match_rate_approximates_weighted_jaccard(count, scale):
    rng = np.random.default_rng(count)
    hasher = DartMinHash(256)
    match_rates = []
    similarities = []
    for _ in range(20):
        elements, weights = mix64(
            rng.integers(2**63, size=count, dtype=np.uint64)
        ), rng.integers(1, 6, (2, count))
        first, second = (
            hasher.signature(elements, scale * weight_vector)
            for weight_vector in weights
        )
        match_rates.append((first == second).mean())
        similarities.append(weights.min(axis=0).sum() / weights.max(axis=0).sum())
    assert np.allclose(match_rates, similarities, atol=0.13)
    assert np.mean(match_rates) == pytest.approx(np.mean(similarities), abs=0.025)


@pytest.mark.parametrize("block_shingles", [1_000, 2**17])
def test_clusters_match_all_pairs_reference(spark, block_shingles):
    rng, texts = random.Random(3), []
    base = random_words(rng, 150)
    prefix = random_words(rng, 100)
    chain = random_words(rng, 400)
    long_doc = random_words(rng, 60_000)
    for _ in range(90):
        edit_positions = rng.sample(range(150), rng.randint(0, 4))
        texts.append(
            [
                random_words(rng, 1)[0] if i in edit_positions else word
                for i, word in enumerate(base)
            ]
        )
    texts += [prefix + random_words(rng, rng.randint(8, 40)) for _ in range(60)]
    texts += [chain[start : start + 200] for start in range(0, 200, 15)]
    texts += [
        long_doc,
        long_doc[100:],
        long_doc[:20_000],
        chain[:8],
        chain[:9],
        ["la"] * 50,
        ["la"] * 55,
        ["la"] * 90,
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["so many copies"] * 80,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters = cluster_near_duplicates(
        documents(spark, rows), block_shingles=block_shingles
    )
    assert_same_rows(collect_rows(clusters), reference_clusters(rows))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    expected = [(1, "a b"), (3, None), (4, None), (5, "c")]
    docs = documents(
        spark, [*expected, (1, "a b"), (2, "a  b"), (3, None), (None, "d")]
    )
    assert_same_rows(
        collect_rows(drop_near_duplicates(docs)),
        collect_rows(documents(spark, expected)),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_skewed_bucket_is_tiled_and_skips_comparisons_within_largest_group(spark):
    comparison_count = spark.sparkContext.accumulator(0)
    node = F.col("node")

    def link_all(bucket, tile, left, right):
        if len(tile) > 300:
            raise ValueError("The tile is too large")
        comparison_count.add(len(left) * len(right))
        return np.ones((len(left), len(right)), bool)

    nodes = spark.range(5_000).toDF("node")
    members = nodes.withColumns(
        {"bucket": F.lit(0), "group": F.least(node, F.lit(150)), "weight": F.lit(1)}
    )
    links = link_in_buckets(
        members, nodes.withColumn("copies", F.lit(1)), link_all, block_weight=100
    )
    assert_same_rows(
        collect_rows(links.groupBy("node").sum("links")),
        [(n, 4_999 if n < 150 else 150) for n in range(5_000)],
    )
    assert comparison_count.value <= 150 * 5_000


def test_near_duplicates_plan_matches_reference_clusters(corpus):
    rows = corpus.run(
        plans.near_duplicates, "doc_id bigint, class_id bigint, kept boolean"
    )
    assert_same_rows(
        rows,
        reference_clusters((row.doc_id, row.text) for row in corpus.rows("documents")),
    )
