"""The insults in this module are synthetic test data."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest

from leafline.llm import plans
from leafline.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words
from tests.support.feeds import make_df
from tests.support.tables import Tables, assert_same_rows, collect_rows

LABELS_DDL = "doc_id bigint, toxic int"
HANDCRAFTED_MODEL = ToxicityModel(
    ["grub", "meh", "zork*"], np.array([12.0, 9.5, 11.0]), -10.0
)


def test_learns_toxic_sentences_from_document_labels(spark):
    rng, rows, injected = random.Random(1), [], {}
    for doc_id in range(500):
        sentences = [
            " ".join(random_words(rng, 8)) + "." for _ in range(rng.randint(1, 20))
        ]
        if doc_id % 4 == 0:
            injected[doc_id] = (
                f"Éh {rng.choice(['GRUB', 'zork' + random_words(rng, 1)[0]])}, {' '.join(random_words(rng, 4))}!"
            )
            sentences.insert(rng.randint(0, len(sentences)), injected[doc_id])
        rows.append((doc_id, rng.choice(" \n").join(sentences)))
    rows.append((501, ". ".join(random_words(rng, 3_000))))
    labels = [(doc_id, int(doc_id in injected)) for doc_id in range(350)] + [
        (None, 1),
        (400, None),
        (0, 1),
    ]
    docs = documents(spark, rows)
    model = train_toxicity(docs, make_df(spark, labels, LABELS_DDL))
    for row in score_toxicity(docs, model).filter("doc_id >= 350").collect():
        flagged = [row.text[span.start : span.end] for span in row.toxicity.offending]
        assert (
            flagged == [injected[row.doc_id]]
            if row.doc_id in injected
            else not flagged and row.toxicity.score < 0.5
        )


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    texts = [
        "Fine. Meh!\nmeh, v1.2 “meh” fine",
        "Fine. meh. meh? ok",
        "fine " * 300_000 + "\nZorkish",
    ]
    scored = dict(
        collect_rows(
            score_toxicity(
                documents(spark, enumerate(texts)), HANDCRAFTED_MODEL
            ).select("doc_id", "toxicity")
        )
    )
    for doc_id, logits in enumerate([[-0.5, 9], [-0.5, -0.5], [1]]):
        assert scored[doc_id]["score"] == pytest.approx(
            1 - np.prod(1 / (1 + np.exp(logits)))
        )
    flagged = [
        [text[span["start"] : span["end"]] for span in scored[i]["offending"]]
        for i, text in enumerate(texts)
    ]
    assert flagged == [["meh, v1.2 “meh” fine"], ["meh.", "meh?"], ["Zorkish"]]


def test_preserves_non_toxic_edge_case_and_duplicate_rows_with_all_columns(spark):
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "a"),
        (99, "Fine. " * 200_000),
    ]
    filtered = drop_toxic(
        documents(spark, [*clean, (1, "grub"), (1, "grub")]), HANDCRAFTED_MODEL
    )
    assert_same_rows(collect_rows(filtered), collect_rows(documents(spark, clean)))
    scored_empty_docs = score_toxicity(
        documents(spark, [(1, None, 7), (2, "", 7)], ", toxicity int"),
        HANDCRAFTED_MODEL,
    )
    assert collect_rows(scored_empty_docs.select("toxicity.*")) == [(0.0, [])] * 2


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 0)], [(4, 1), (5, 0), (0, 1)]])
def test_model_trained_on_too_few_labels_drops_no_rows(spark, labels):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    model = train_toxicity(docs, make_df(spark, labels, LABELS_DDL))
    assert (
        drop_toxic(docs, model).count() == len(EDGE_CASE_TEXTS)
        and drop_toxic(documents(spark, []), model).isEmpty()
    )


def test_toxic_sentences_plan_classifies_held_out_documents(spark):
    corpus = Tables(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    spans_type = "array<struct<start: bigint, end: bigint, score: double>>"
    schema = f"doc_id bigint, held_out boolean, score double, predicted int, offending {spans_type}"
    rows = corpus.run(plans.toxic_sentences, schema)
    assert_same_rows(
        [row[0] for row in rows], [row.doc_id for row in corpus.rows("documents")]
    )
    for doc_id, held_out, score, predicted, offending in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5) == bool(offending)
    labels = {row.doc_id: row.toxic for row in corpus.rows("labels")}
    false_positive_rate, recall = (
        np.mean([row[3] for row in rows if row[1] and labels.get(row[0]) == label])
        for label in (0, 1)
    )
    assert false_positive_rate < 0.01 and recall > 0.85
