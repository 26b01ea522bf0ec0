"""Corpus pipelines that apply the LLM operators to a directory of tables. Each takes ``(spark, data_dir)``."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leafline.llm import mixing, warc
from leafline.llm.embedding_duplicates import find_embedding_components
from leafline.llm.near_duplicates import cluster_near_duplicates
from leafline.llm.pieces import encode_pieces, load_piece_model
from leafline.llm.pii import PATTERN_KINDS, detect_pii, train_pii_tagger
from leafline.llm.pii_examples import generate_synthetic_examples
from leafline.llm.quality import evaluate_quality
from leafline.llm.shards import write_shards
from leafline.llm.toxicity import score_toxicity, train_toxicity
from leafline.llm.url_rules import (
    classify_urls,
    create_listed_rules,
    mine_url_rules,
    url_path,
)
from leafline.operators.joins import lookup
from leafline.runtime import create_scratch_folder
from leafline.sources.tables import read_repartitioned, read_table

SOURCE_WEIGHTS = (1, 2, 3)

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
        FROM pages
    ), referring AS (
        SELECT *, CASE WHEN payload_bytes >= 1000
                       THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM referring
"""


def get_piece_model(path: str | None = None) -> SentencePieceProcessor:
    """The model at ``path``, by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return load_piece_model(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def held_out() -> Column:
    """Return a predicate for the 20% test split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per document and flag outliers within each language and source."""
    quality_df = evaluate_quality(read_repartitioned(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def toxic_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and return each document's toxicity score and offending sentences."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    model = train_toxicity(read_table(spark, data_dir, "documents"), train_labels)
    scored_df = score_toxicity(read_repartitioned(spark, data_dir, "documents"), model)
    predicted = (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "toxicity.score",
        predicted,
        "toxicity.offending",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    model = get_piece_model(model_path)
    token_ids = F.col("ids")
    return encode_pieces(
        read_repartitioned(spark, data_dir, "documents"), model, round_trip=True
    ).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's edges and connected component within its label, at a cosine threshold of 0.93."""
    return find_embedding_components(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to rules mined from labelled pages.

    The last number in a page's URL path is its ``doc_id``, the join key for the labels. The page is
    labelled as blocked if that document is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    reversed_doc_id = F.regexp_extract(F.reverse(url_path(F.col("url"))), "[0-9]+", 0)
    urls_df = pages.select(
        "url", F.reverse(reversed_doc_id).try_cast("bigint").alias("doc_id")
    )
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 or quality = 0 as blocked"
    )
    return classify_urls(
        pages,
        create_listed_rules(spark, URL_RULES),
        mine_url_rules(urls_df.join(labels, "doc_id")),
    )


def fair_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized data mix and return each document's sampled word count and first position in it."""
    sizes = mixing.compute_document_sizes(
        read_repartitioned(spark, data_dir, "documents")
    )
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    )
    allocations = mixing.build_mixing_schedule(sizes, targets).groupBy("id", "source")
    allocations = allocations.agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    mix_df = lookup(
        lookup(sizes, allocations, ["id", "source"]), targets, ["source"]
    ).fillna({"taken": 0})
    return mix_df.selectExpr(
        "id as doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_position",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a weighted similarity threshold of 0.8."""
    return cluster_near_duplicates(read_repartitioned(spark, data_dir, "documents"))


def training_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write the documents as shards in training order, then read them back and return one row per slot."""
    documents = read_repartitioned(spark, data_dir, "documents")
    shard_set = write_shards(
        documents, get_piece_model(model_path), folder or create_scratch_folder(spark)
    )
    remaining_tokens = shard_set.tokens - F.col("sequence") * shard_set.sequence_length
    return shard_set.read(spark).select(
        "slot",
        "shard",
        (F.col("slot") % shard_set.shard_sequences * shard_set.stride).alias(
            "byte_offset"
        ),
        "sequence",
        F.least(remaining_tokens, F.lit(shard_set.sequence_length)).alias("n_tokens"),
        F.sha2("tokens", 256).alias("tokens_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write pages to WARC with revisit records for duplicate payloads, then read back and index the records."""
    folder = folder or create_scratch_folder(spark)
    records = warc.build_page_records(
        read_repartitioned(spark, data_dir, "pages"), datetime.now(UTC)
    )
    warc.write_archives(warc.chunk_records(records), folder)
    index_df = warc.index_records(warc.read_chunks(spark, folder))
    return index_df.withColumns(
        {name: F.col(name).cast("bigint") for name in ("page_id", "refers_to")}
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the pattern matches, plus all spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    pii_df = detect_pii(
        read_repartitioned(spark, data_dir, "documents"),
        train_pii_tagger(generate_synthetic_examples(spark)),
    )
    digest = F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        serialize_spans(F.col("spans")).alias("spans"),
    )
