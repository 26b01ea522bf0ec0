"""Decode, validate, normalise and flatten stored XML."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.books import BOOK_SCHEMA, RECORD, parse_book_records, normalize_isbn
from leafline.functions.names import HOUR_PARTITION_COLUMNS
from leafline.functions.text import byte_length
from leafline.jobs.rebuild import split_messages
from leafline.operators import columns, flatten, wide
from leafline.operators.joins import lookup
from leafline.plans.staging import Workspace
from leafline.runtime import materialize
from leafline.sources.tables import read_repartitioned, read_table
from leafline.sources.topics import POSITION_COLUMNS

_TYPED_SCHEMA = "isbn string, pages int, price struct<`#text`: decimal(9,2), `@currency`: string>, published date"
_OFFERS_SCHEMA = (
    "offers struct<offer: array<struct<`@shop`: string, price: string, stock: string>>>"
)

DECODED_PAYLOADS_SQL = """
SELECT partition_id, msg_offset, try(decode(msg_value)) AS xml_content,
       CASE WHEN msg_value IS NOT NULL THEN xml_content IS NOT NULL END AS valid_utf8,
       octet_length(msg_value) AS payload_bytes
FROM topic_records
"""

TRIMMED_BOOKS_SQL = """
SELECT * REPLACE (trim(title, ' ') AS title, trim(isbn, ' ') AS isbn, trim(blurb, ' ') AS blurb) FROM book_rows
"""


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload to text, flagging those that aren't valid UTF-8."""
    decoded_df = columns.decode_payload(read_table(spark, data_dir, "topic_records"))
    return decoded_df.select(
        *POSITION_COLUMNS,
        "xml_content",
        "valid_utf8",
        byte_length("msg_value").alias("payload_bytes"),
    )


def stamp_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's arrival time and hour partition, plus the wall-clock time used if it had none."""
    stamped_df = columns.with_hour_folders(
        columns.stamp_processing_time(read_table(spark, data_dir, "topic_records"))
    )
    restamped_df = columns.stamp_processing_time(
        stamped_df.withColumnRenamed("processing_time", "kept_time")
    )
    timestamps_df = restamped_df.select(
        *POSITION_COLUMNS,
        "kept_time",
        *HOUR_PARTITION_COLUMNS,
        F.col("processing_time").alias("clock_time"),
    )
    return timestamps_df.withColumnRenamed("kept_time", "processing_time")


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the catalogue's top-level string columns."""
    return columns.trim_strings(read_table(spark, data_dir, "book_rows"))


def xml_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document in normalised form, or null if it is malformed."""
    return flatten.normalize(
        _read_documents(spark, data_dir), "xml_content", "mark"
    ).select("message_id", "normalized")


def xml_quarantine_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid and quarantined messages, and return the reason for each rejection."""
    workspace = Workspace(spark, data_dir)
    split_messages(
        read_repartitioned(spark, data_dir, "topic_records"),
        workspace.path("good"),
        workspace.quarantine,
    )
    return workspace.quarantine.read().select(
        *POSITION_COLUMNS, "msg_key", "reason", "detail"
    )


def xml_flatten_paths(spark: SparkSession, data_dir: str, sep: str = "_") -> DataFrame:
    """Return one row per path in each valid document, with its text."""
    flat_df = flatten.flatten_paths(
        _read_documents(spark, data_dir), "xml_content", "skip", sep=sep
    )
    return flat_df.select("message_id", "path", "value")


def xml_flatten_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid documents as a wide table with an inferred schema, and return it unpivoted."""
    wide_df = materialize(
        wide.flatten_inferred(_read_documents(spark, data_dir), "xml_content", "skip")
    )
    return wide.unpivot_columns(wide_df, wide.get_column_mapping(wide_df), "message_id")


def xml_flatten_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per element, attribute and text node in each valid document."""
    return flatten.flatten_lossless(
        _read_documents(spark, data_dir), "xml_content", "skip"
    ).drop("xml_content")


def xml_flatten_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message using the declared book schema."""
    flat_df = parse_book_records(
        read_repartitioned(spark, data_dir, "topic_records"), on_error="mark"
    )
    return flat_df.select(
        *POSITION_COLUMNS, F.col("xml_error").isNull().alias("good"), *RECORD
    )


def xml_flatten_prefixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catalogue book to the flattened first and latest messages with its ISBN."""
    messages_df = flatten.flatten_declared(
        read_repartitioned(spark, data_dir, "topic_records"),
        "msg_value",
        "isbn string",
        "skip",
    )
    isbn = normalize_isbn("isbn").alias("isbn")
    arrival_order = F.struct("processing_time", *POSITION_COLUMNS)
    payload_aggs = [
        F.min_by("msg_value", arrival_order).alias("first"),
        F.max_by("msg_value", arrival_order).alias("latest"),
    ]
    books_df = read_table(spark, data_dir, "book_rows").select("book_id", "title", isbn)
    books_df = lookup(
        books_df,
        messages_df.filter(isbn.isNotNull())
        .groupBy(isbn)
        .agg(*payload_aggs)
        .hint("merge"),
        ["isbn"],
    ).drop("isbn")
    for payload_column in ("first", "latest"):
        books_df = flatten.flatten_declared(
            books_df, payload_column, BOOK_SCHEMA, "mark", prefix=payload_column
        ).drop(payload_column, f"{payload_column}_xml_error")
    return books_df


def xml_flatten_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numeric, date and attribute fields from each valid message, counting failed casts."""
    messages_df = read_repartitioned(spark, data_dir, "topic_records")
    flat_df = flatten.flatten_declared(
        messages_df, "msg_value", _TYPED_SCHEMA, "skip", invalid_column="n_invalid"
    )
    currency = F.col("price_currency").alias("currency")
    return flat_df.select(
        *POSITION_COLUMNS, "isbn", "pages", "price", currency, "published", "n_invalid"
    )


def xml_repeated_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per offer in each valid message."""
    flat_df = flatten.flatten_declared(
        read_repartitioned(spark, data_dir, "topic_records"),
        "msg_value",
        _OFFERS_SCHEMA,
        "skip",
    )
    return flatten.repeated_to_rows(
        flat_df.select(*POSITION_COLUMNS, "offers_offer"), "offers_offer"
    )


def xml_split_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per book, from both single-book documents and ``catalog`` envelopes."""
    schema = f"{BOOK_SCHEMA}, book array<struct<{BOOK_SCHEMA}>>"
    flat_df = flatten.flatten_declared(
        _read_documents(spark, data_dir),
        "xml_content",
        schema,
        "skip",
        root_column="root",
    )
    root = F.col("root")
    books = F.when(root == "catalog", F.col("book")).when(
        root == "book", F.array(F.struct(*RECORD))
    )
    return flatten.repeated_to_rows(
        flat_df.select("message_id", books.alias("books")), "books"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "xml_messages").select(
        "message_id", "xml_content"
    )
