"""All names, numbers and credentials in this module are synthetic test data."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from leafline.llm import plans
from leafline.llm.crf import marginals, viterbi
from leafline.llm.pii import detect_pii, mask_pii, train_pii_tagger
from leafline.llm.pii_examples import generate_synthetic_examples
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from tests.support.feeds import make_df
from tests.support.tables import assert_same_rows, collect_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "card":
            doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
            return (
                13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
            )
        return (
            max(map(int, value.split("."))) <= 255
            if kind == "ip"
            else kind == "email" or 9 <= len(digits) <= 15
        )

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(generate_synthetic_examples(spark))


@pytest.mark.parametrize("seed", range(30))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    starts = np.array([0, 1, 6, 8, 11, 16])
    scores = rng.normal(scale=1 + seed % 5, size=(16, 3))
    transitions = rng.normal(size=(3, 3))
    best_tags = []
    probabilities = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise(starts):
        positions, paths = np.arange(start, end), list(
            product(range(3), repeat=end - start)
        )
        path_weights = np.exp(
            [
                scores[positions, path].sum() + transitions[(0, *path[:-1]), path].sum()
                for path in paths
            ]
        )
        best_tags += paths[path_weights.argmax()]
        for path, path_probability in zip(paths, path_weights / path_weights.sum()):
            probabilities[positions, path] += path_probability
            np.add.at(transition_counts, ((0, *path[:-1]), path), path_probability)
    assert viterbi(scores, starts, transitions).tolist() == best_tags
    assert all(
        map(
            np.allclose,
            marginals(scores, starts, transitions),
            (probabilities, transition_counts),
        )
    )


def test_tagger_has_high_precision_and_recall_on_held_out_examples(spark, tagger):
    held_out = generate_synthetic_examples(spark, seed=1).collect()
    predicted = set(tagger.find([row.text for row in held_out]))
    expected = {
        (i, tuple(span)) for i, row in enumerate(held_out) for span in row.spans
    }
    assert len(predicted & expected) > 0.96 * max(len(predicted), len(expected))


def test_pattern_spans_match_reference_regexes(spark, tagger):
    rng = random.Random(9)
    parts = [
        *"@@..-- +()é😀\n٣",
        "a",
        "b.c",
        "1",
        "0255",
        "256",
        "1.2",
        "4111111111111111",
        "+49 30 12345",
        "x@y.z",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3_000)]
    for row in (
        detect_pii(documents(spark, enumerate(texts)), tagger)
        .select("text", "spans")
        .collect()
    ):
        pattern_spans = [span[:3] for span in row.spans if span.by_pattern]
        assert pattern_spans == reference_spans(row.text)
        tagger_spans = [span for span in row.spans if not span.by_pattern]
        assert not any(
            span.start < end and start < span.end
            for span in tagger_spans
            for _, start, end in pattern_spans
        )


def test_masking_replaces_only_pii(spark, tagger):
    masked = {
        "😀 ann@mail.example.org, 10.0.0.1": "😀 [EMAIL], [IP]",
        "ask Mrs. Ann Lee or call (555) 010-0199.": "ask Mrs. [NAME] or call [PHONE].",
        "use password=3fa9c1d27be04a55c8 there": "use password=[SECRET] there",
        "1.2.3.4@host.test and 4111 1111 1111 1111": "[EMAIL] and [CARD]",
        "a short line\n" * 100_000
        + "Dr. Lee": "a short line\n" * 100_000
        + "Dr. [NAME]",
        "word " * 60_000 + "+1 (555) 010-0199": "word " * 60_000 + "[PHONE]",
    }
    clean = [
        *EDGE_CASE_TEXTS,
        "order 4111111111111112 at 300.1.1.1 on 2024-01-01",
        "Apache License, Version 2.0.",
    ]
    clean.append("a" * 10**6 + "@")
    rows = [*enumerate([*masked, *clean]), (None, "one"), (None, "one")]
    expected = documents(
        spark, [(doc_id, masked.get(text, text)) for doc_id, text in rows]
    )
    assert_same_rows(
        collect_rows(mask_pii(documents(spark, rows), tagger)), collect_rows(expected)
    )
    assert mask_pii(documents(spark, []), tagger).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", None), ("c", [None, ("x", None, 1)])]]
)
def test_detects_only_pattern_spans_without_labeled_examples(spark, rows):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    tagger = train_pii_tagger(make_df(spark, rows, schema))
    detected = detect_pii(
        documents(spark, [(1, "Mr. Lee a@b.c", 0), (2, None, 0)], ", spans int"), tagger
    )
    assert_same_rows(
        [row.spans for row in detected.collect()], [[("email", 8, 13, True)], []]
    )


def test_personal_data_plan_matches_reference_spans(corpus):
    counts = ", ".join(f"n_{kind} bigint" for kind in PATTERNS)
    rows = corpus.run(
        plans.personal_data,
        f"doc_id bigint, {counts}, base_sha256 string, spans string",
    )
    texts = {row.doc_id: row.text or "" for row in corpus.rows("documents")}
    assert_same_rows([row[0] for row in rows], list(texts))
    for doc_id, *counts, digest, spans in rows:
        expected = [":".join(map(str, span)) for span in reference_spans(texts[doc_id])]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(
            ",".join(expected).encode()
        ).hexdigest() and set(expected) <= set(spans.split(","))
        assert not spans or re.search("[0-9]", texts[doc_id])
        assert spans.count("secret") >= texts[doc_id].count("password=")
