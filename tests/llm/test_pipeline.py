"""The insult and email address in this module are synthetic test data."""

import random
from collections import Counter

import corpus_pipeline
from leafline.runtime import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words, split_words
from tests.support.feeds import make_df
from tests.support.tables import assert_same_rows, collect_rows

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"


def write_tables(spark, data_dir, rows, labels):
    documents(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )


def test_each_stage_processes_previous_stage_output(spark, model, tmp_path):
    rng = random.Random(10)
    texts = [
        " ".join(random_words(rng, 80)) + ". You grub!" * (doc_id % 8 == 0)
        for doc_id in range(200)
    ]
    texts += [
        texts[1],
        texts[2] + " more",
        texts[3][:99] + " ann@mail.example.org",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (i, text, None, "hot" if i < 150 else None, text and len(text) or None)
        for i, text in enumerate(texts)
    ]
    write_tables(
        spark,
        tmp_path,
        [*rows, rows[5]],
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(140)],
    )
    docs = input_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage_outputs[name] = materialize(stage(spark, docs, str(tmp_path)))

    non_toxic_ids = [
        doc_id for doc_id in range(len(texts)) if doc_id % 8 or doc_id >= 200
    ]
    assert_same_rows(
        collect_rows(stage_outputs["toxicity"].select("doc_id")),
        zip([*non_toxic_ids, 5]),
    )
    deduped_ids = [doc_id for doc_id in non_toxic_ids if doc_id not in (200, 201)]
    masked = {
        i: texts[i] and texts[i].replace("ann@mail.example.org", "[EMAIL]")
        for i in deduped_ids
    }
    assert_same_rows(
        collect_rows(stage_outputs["near_dedup"].select("doc_id")), zip(masked)
    )
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in masked.items()
    ]
    assert_same_rows(
        collect_rows(stage_outputs["pii"].select("doc_id", "text", "n_chars")), expected
    )
    mixed_rows = stage_outputs["mixing"].collect()
    words_by_source = Counter()
    for row in mixed_rows:
        words_by_source[row.source] += len(split_words(row.text))
    assert abs(words_by_source[None] - 2 * words_by_source["hot"]) < 250
    encoded = [
        (row.doc_id, model.encode(masked[row.doc_id], add_eos=True))
        for row in mixed_rows
    ]
    assert_same_rows(
        collect_rows(stage_outputs["sentencepiece"].select("doc_id", "ids")), encoded
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result.isEmpty()
    )
