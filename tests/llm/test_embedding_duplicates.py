import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from leafline.llm import plans
from leafline.llm.embedding_duplicates import find_embedding_components
from leafline.llm.projections import SignSketch, StableHash
from tests.llm.graphs import min_node_by_component
from tests.llm.texts import with_conflicting_columns
from tests.support.feeds import make_df
from tests.support.tables import assert_same_rows, collect_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_components(rows):
    unit_vectors = {}
    for vec_id, vector, label in rows:
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            unit_vectors[vec_id] = (label, len(vector)), np.array(vector) / math.hypot(
                *vector
            )
    pairs = combinations(unit_vectors.items(), 2)
    edges = [
        (a, b)
        for (a, (group_a, x)), (b, (group_b, y)) in pairs
        if group_a == group_b and x @ y >= 0.93
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = min_node_by_component([row[0] for row in rows], edges)
    return [
        (
            vec_id,
            degrees[vec_id],
            component_ids[vec_id],
            vec_id == component_ids[vec_id],
        )
        for vec_id in component_ids
    ]


def vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def random_unit_vectors(rng, count, dimensions):
    vectors = rng.standard_normal((count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("block_vectors", [8, 25, 512])
def test_degrees_and_components_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(4)
    base = random_unit_vectors(rng, 100, 16)
    clusters = [
        vectors_at_cosine(rng, base[[n] * 60], cosine)
        for n, cosine in [(0, 0.995), (0, 0.96), (1, 0.983)]
    ]
    near_threshold = [
        vectors_at_cosine(rng, base[50:], cosine) for cosine in (0.9301, 0.9299)
    ]
    vectors = np.vstack(
        [
            base,
            *clusters,
            *near_threshold,
            base[[0] * 40],
            3 * base[:5],
            1e200 * base[:2],
        ]
    ).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [math.nan] * 16,
        [math.inf] * 16,
        [None] + [1.0] * 15,
        [1.0, -0.0],
        [1.0, 0.0],
    ]
    labelled = [(vector, 1) for vector in vectors + edge_cases * 2] + [
        (vectors[0], label) for label in (2, 2, 3, None, None)
    ]
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)) - 50, labelled)
    ]
    input_df = with_conflicting_columns(
        make_df(spark, [*rows, rows[0], (None, vectors[0], 1)], SCHEMA)
    )
    result_df = find_embedding_components(
        input_df, recall=1 - 1e-7, block_vectors=block_vectors
    )
    assert_same_rows(collect_rows(result_df), reference_components(rows))


@pytest.mark.parametrize("vectors", [10, 10**4, 10**8])
def test_recall_at_threshold_holds_across_dataset_sizes(vectors):
    rng = np.random.default_rng(5)
    hash_family = StableHash.tuned(vectors, 0.93, 0.99)
    unit_vectors = random_unit_vectors(rng, 1_500, 64)
    buckets = hash_family.cells(unit_vectors)
    assert (
        buckets == hash_family.cells(vectors_at_cosine(rng, unit_vectors, 0.93))
    ).any(axis=1).mean() > 0.975
    assert (
        buckets == hash_family.cells(vectors_at_cosine(rng, unit_vectors, 0))
    ).mean() < max(100 / vectors, 1e-4)


@pytest.mark.parametrize("threshold", [0.8, 0.93, 1.0])
def test_sketches_match_pairs_at_threshold_and_reject_unrelated_pairs(threshold):
    rng = np.random.default_rng(6)
    sketch = SignSketch.tuned(threshold, 0.999)
    unit_vectors = random_unit_vectors(rng, 2_000, 64)
    is_similar = sketch.alike(
        sketch.words(
            np.vstack([unit_vectors, vectors_at_cosine(rng, unit_vectors, threshold)])
        )
    )
    assert (
        is_similar.diagonal(len(unit_vectors)).mean() > 0.995
        and is_similar.mean() < 0.01
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_components(
        make_df(spark, [], SCHEMA), label_column=None
    ).isEmpty()


def test_embedding_duplicates_plan_matches_reference(corpus):
    rows = corpus.run(
        plans.embedding_duplicates,
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    )
    assert_same_rows(
        rows,
        reference_components(
            [
                (row.vec_id, row.embedding, row.label)
                for row in corpus.rows("embeddings")
            ]
        ),
    )
