import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leafline.llm import plans
from leafline.llm.outliers import (
    chi_square_quantile,
    fit_mcd_estimates,
    with_mahalanobis_distance,
)
from leafline.llm.quality import evaluate_quality
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words, split_words
from tests.support.feeds import make_df
from tests.support.tables import assert_same_rows, collect_rows

GROUP_COLUMNS_DDL = ", lang string, source string"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_and_small_input_uses_only_base_rules(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 6,
        "a b c d e x a b c d e " + " ".join(map(str, range(39))),
        "#a|\n \n#a|\n \n#a|\r\n",
    ]
    texts.append(" ".join(random_words(random.Random(0), 90_000)))
    rows = [(doc_id, text, None, "s") for doc_id, text in enumerate(texts)]
    rows += [rows[-2], (None, "x", None, None)]
    actual = collect_rows(
        evaluate_quality(documents(spark, rows, GROUP_COLUMNS_DDL)).select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
        )
    )
    assert_same_rows(
        actual,
        [
            (row[0], *reference_counts(row[1]), not reference_counts(row[1])[-1])
            for row in rows
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [], GROUP_COLUMNS_DDL)).isEmpty()


def test_mcd_group_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 1600)
    outliers = rng.normal([2, -2], 0.1, (400, 2))
    rows = [("a", "usual", *point) for point in inliers] + [
        ("a", "stray", *point) for point in outliers
    ]
    rows += [(None, "usual", *point) for point in outliers[:100]]
    rows += [("tiny", "stray", 2.0, -2.0), ("a", "null", None, 0.0)]
    points = make_df(spark, rows, "key string, kind string, x double, y double")
    features = [F.col("x"), F.col("y")]
    estimates = fit_mcd_estimates(points, ["key"], features, [0.01, 0.01])
    by_scope = {row.scope: row for row in estimates.collect()}
    assert by_scope.keys() == {'["a"]', "[null]", "[]"}
    whitening = np.array(by_scope['["a"]'].whitening)
    assert np.allclose(by_scope['["a"]'].center, 0, atol=0.1)
    assert np.allclose(np.linalg.inv(whitening.T @ whitening), covariance, atol=0.15)

    scored = with_mahalanobis_distance(points, ["key"], features, estimates).toPandas()
    assert (
        scored[scored.kind == "stray"].distance.min()
        > 6
        > scored[scored.kind == "usual"].distance.max()
    )
    group_a = scored[scored.key == "a"]
    expected_distances = np.linalg.norm(
        (group_a[["x", "y"]] - by_scope['["a"]'].center) @ whitening.T, axis=1
    )
    assert np.allclose(group_a.distance, expected_distances, equal_nan=True)


@pytest.mark.parametrize(
    "share, freedom, limit", [(0.95, 1, 3.841), (0.975, 2, 7.378), (0.999, 5, 20.515)]
)
def test_chi_square_quantiles(share, freedom, limit):
    assert chi_square_quantile(share, freedom) == pytest.approx(limit, abs=1e-3)


def test_quality_outliers_plan_agrees_with_unseen_labels(corpus):
    schema = f"doc_id bigint, {' bigint, '.join(COUNT_COLUMNS)} bigint, base_failed boolean, kept boolean, distance double"
    rows = corpus.run(plans.quality_outliers, schema)
    assert_same_rows(
        [row[:7] for row in rows],
        [(d.doc_id, *reference_counts(d.text)) for d in corpus.rows("documents")],
    )
    labels = {row.doc_id: row.quality for row in corpus.rows("labels")}
    junk_pass_rate, clean_pass_rate = (
        np.mean([row[7] for row in rows if not row[6] and labels.get(row[0]) == label])
        for label in (0, 1)
    )
    assert junk_pass_rate < 0.1 and clean_pass_rate > 0.99
