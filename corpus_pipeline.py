"""From raw documents to token ids: drop toxic ones and near copies, mask personal data, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns an empty DataFrame for empty input. All stages
except the last preserve their input columns, including extra ones. Texts are always processed in full.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm import mixing
from leafline.llm.near_duplicates import drop_near_duplicates
from leafline.llm.pieces import encode_pieces
from leafline.llm.pii import mask_pii, train_pii_tagger
from leafline.llm.pii_examples import generate_synthetic_examples
from leafline.llm.plans import SOURCE_WEIGHTS, held_out, get_piece_model
from leafline.llm.toxicity import drop_toxic, train_toxicity
from leafline.runtime import materialize
from leafline.sources.tables import read_repartitioned, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_toxic(
        docs,
        train_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out())),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of near-duplicates.

    Texts without words are kept, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. All rows are kept, and rows with null text are unchanged."""
    masked = mask_pii(docs, train_pii_tagger(generate_synthetic_examples(spark)))
    return masked.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight into an ordered mix the size of the input, using each row up to three times.

    Texts without words are dropped, null counts as a separate source, and duplicate rows are selected together.
    """
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.select_scheduled_documents(
        docs, mixing.build_mixing_schedule(sizes, targets)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and a hash of the decoded text for each row, including duplicates.

    A null or empty text is encoded as just the end-of-sequence id.
    """
    encoded = encode_pieces(docs, get_piece_model(), round_trip=True)
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) as n_tokens",
        "sha2(decoded, 256) as decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_private),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in shared scratch space for the next stage."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet table for the token ids")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.tables
    ).write.parquet(args.output)
