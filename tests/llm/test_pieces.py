import hashlib
import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leafline.llm import pieces, plans
from leafline.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words
from tests.support.feeds import make_df
from tests.support.tables import assert_same_rows, collect_rows


@pytest.mark.parametrize("block_bytes", [300, 2**25])
def test_encode_and_decode_match_whole_text_tokenization(spark, model, block_bytes):
    rng = random.Random(2)
    fuzz_texts = [
        "".join(rng.choices("   ▁\n\tab1.é書😀", k=rng.randint(1, 40)))
        for _ in range(400)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *fuzz_texts, " ".join(random_words(rng, 300_000))]
        ),
        (None, "a"),
        (4, "one"),
        (4, "other"),
    ]
    encoded = encode_pieces(
        documents(spark, rows), model, block_bytes=block_bytes, round_trip=True
    )
    expected = [
        (doc_id, [*model.encode(text or ""), model.eos_id()]) for doc_id, text in rows
    ]
    actual = collect_rows(
        encoded.withColumn("again", decode_pieces(F.col("ids"), model))
    )
    assert_same_rows(
        actual,
        [
            (doc_id, ids, model.decode(ids), model.decode(ids))
            for doc_id, ids in expected
        ],
    )


def test_segments_each_distinct_chunk_once_across_partitions(spark, model, monkeypatch):
    chunk_count = spark.sparkContext.accumulator(0)
    original_segment_chunks = pieces.segment_chunks

    def segment_chunks_spy(chunks, model):
        chunk_count.add(len(chunks))
        return original_segment_chunks(chunks, model)

    monkeypatch.setattr(pieces, "segment_chunks", segment_chunks_spy)
    docs = documents(
        spark, [(doc_id, f"the word{doc_id % 7} the") for doc_id in range(300)]
    )
    assert (
        encode_pieces(docs, model, block_bytes=100).count() == 300
        and chunk_count.value == 8
    )


def test_encode_and_decode_handle_empty_and_null_input(spark, model):
    assert encode_pieces(documents(spark, []), model).isEmpty()
    assert_same_rows(
        collect_rows(encode_pieces(documents(spark, [(1, None), (2, "")]), model)),
        [(1, [2]), (2, [2])],
    )
    ids = make_df(spark, [(None,), ([],), ([1, None, 2],)], "ids array<int>")
    assert collect_rows(ids.select(decode_pieces(F.col("ids"), model))) == [
        (None,),
        ("",),
        ("",),
    ]


def test_invalid_utf8_is_replaced(spark, model):
    # The invalid UTF-8 byte is synthetic test data.
    docs = spark.sql("SELECT 1 doc_id, string(x'61ff62') text")
    assert encode_pieces(docs, model).first().ids == [*model.encode("a\ufffdb"), 2]


def test_rejects_model_with_pieces_spanning_whitespace(tmp_path):
    model_bytes = (
        Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    ).read_bytes()
    (tmp_path / "crossing.model").write_bytes(
        model_bytes.replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="cross white space"):
        load_piece_model(str(tmp_path / "crossing.model"))


def test_piece_round_trip_plan_matches_reference_digests(corpus, model):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    rows = corpus.run(plans.piece_round_trip, schema)
    encoded = [
        (row.doc_id, model.encode(row.text or "", add_eos=True))
        for row in corpus.rows("documents")
    ]
    assert_same_rows(
        rows,
        [
            (
                doc_id,
                len(ids),
                digest(" ".join(map(str, ids))),
                digest(model.decode(ids)),
            )
            for doc_id, ids in encoded
        ],
    )
