"""Reports on the books in a feed: delivery status, field history, entity resolution and editions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.books import RECORD, parse_book_records, normalize_isbn
from leafline.functions.text import digest
from leafline.operators.flatten import flatten_declared
from leafline.operators.graphs import find_chain_ends, find_connected_components
from leafline.operators.joins import lookup
from leafline.operators.ordered import build_value_history, with_range_buckets
from leafline.runtime import materialize
from leafline.sources.topics import POSITION_COLUMNS

TRACKED_PATHS = (*RECORD, "pages", "price", "status")

_EVENT_TIME_ORDER = ("msg_time", *POSITION_COLUMNS)


def get_delivery_status(books: DataFrame, log: DataFrame) -> DataFrame:
    """Return the delivery status of each catalog book.

    ``messages`` counts the messages with its ISBN, and ``intact`` counts those that also match its record.
    """
    messages = parse_book_records(log, "isbn").select(
        normalize_isbn("isbn").alias("isbn"), _normalized_record_hash(*RECORD)
    )
    record_counts = materialize(
        messages.dropna().groupBy("isbn", "record").agg(F.count("*").alias("intact"))
    )
    isbn_counts = record_counts.groupBy("isbn").agg(F.sum("intact").alias("messages"))
    expected = books.select(
        "book_id",
        normalize_isbn("isbn").alias("isbn"),
        _normalized_record_hash("title", "author.fname", "author.lname"),
    )
    book_counts = lookup(
        lookup(expected, record_counts, ["isbn", "record"]), isbn_counts, ["isbn"]
    ).fillna(0, ["messages", "intact"])
    status = (
        F.when(F.col("isbn").isNull(), "no_isbn")
        .when(F.col("messages") == 0, "missing")
        .when(F.col("intact") == 0, "altered")
        .otherwise("delivered")
    )
    return book_counts.select("book_id", "messages", "intact", status.alias("status"))


def build_field_history(
    log: DataFrame, paths: Sequence[str] = TRACKED_PATHS, num_buckets: int | None = None
) -> DataFrame:
    """Build the history of each ISBN and path, with an event-time validity interval for each value."""
    messages = materialize(_extract_isbn_messages(log, *paths))
    path_values = [
        F.struct(F.lit(path).alias("path"), F.trim(path).alias("value"))
        for path in paths
    ]
    observations = (
        with_range_buckets(messages, ["isbn", *_EVENT_TIME_ORDER], num_buckets)
        .select("isbn", "slice", *_EVENT_TIME_ORDER, F.inline(F.array(*path_values)))
        .filter(F.col("value") != "")
    )
    return build_value_history(observations, ["isbn", "path"], _EVENT_TIME_ORDER)


def group_connected_isbns(log: DataFrame) -> DataFrame:
    """Group ISBNs into connected components, linking those that share a record."""
    titled_records = parse_book_records(log, "isbn").filter(F.trim("title") != "")
    record_hash = digest(*[F.trim(name).alias(name) for name in RECORD])
    pairs = materialize(
        titled_records.select(
            normalize_isbn("isbn").alias("isbn"), record_hash.alias("record")
        )
        .dropna()
        .distinct()
    )

    # Linking a record's ISBNs to its minimum ISBN gives the same components as linking all pairs.
    hubs = (
        pairs.groupBy("record")
        .agg(F.min("isbn").alias("hub"), F.count("*").alias("isbns"))
        .filter("isbns > 1")
    )
    components = find_connected_components(
        lookup(pairs, hubs, ["record"], "inner").select("isbn", "hub")
    )
    grouped = lookup(pairs, components.toDF("isbn", "least"), ["isbn"])
    grouped = materialize(
        grouped.select(
            "isbn", "record", F.coalesce("least", "isbn").alias("group_isbn")
        )
    )
    group_sizes = grouped.groupBy("group_isbn").agg(
        F.count_distinct("isbn").alias("n_isbns"),
        F.count_distinct("record").alias("n_records"),
    )
    members = grouped.select("isbn", "group_isbn").distinct()
    return lookup(members, group_sizes, ["group_isbn"])


def resolve_first_editions(log: DataFrame) -> DataFrame:
    """Follow each ISBN's ``replaces`` chain to its ``first_isbn``, counting ``hops``. ``loops`` flags cycles."""
    replacements = _extract_isbn_messages(log, "replaces").withColumn(
        "replaces", normalize_isbn("replaces")
    )
    latest = F.max(
        F.when(F.col("replaces").isNotNull(), F.struct(*_EVENT_TIME_ORDER, "replaces"))
    )
    books = materialize(
        replacements.groupBy(F.col("isbn").alias("node")).agg(
            latest["replaces"].alias("target")
        )
    )
    first_editions = books.filter(F.col("target").isNull()).select(
        "node", F.col("node").alias("end"), F.lit(0).alias("hops")
    )
    return first_editions.union(find_chain_ends(books.dropna())).select(
        F.col("node").alias("isbn"),
        F.col("end").alias("first_isbn"),
        F.col("hops").cast("int"),
        F.col("end").isNull().alias("loops"),
    )


def _extract_isbn_messages(log: DataFrame, *paths: str) -> DataFrame:
    """Return the valid messages that have an ISBN, with ``paths`` extracted as string columns."""
    flattened = flatten_declared(
        log,
        "msg_value",
        ", ".join(f"{path} string" for path in ("isbn", *paths)),
        "skip",
    )
    return flattened.select(
        normalize_isbn("isbn").alias("isbn"), *_EVENT_TIME_ORDER, *paths
    ).filter(F.col("isbn").isNotNull())


def _normalized_record_hash(*columns: str) -> Column:
    values = [
        F.nullif(F.trim(column), F.lit("")).alias(name)
        for column, name in zip(columns, RECORD)
    ]
    return digest(*values).alias("record")
