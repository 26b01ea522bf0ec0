"""Schemas, record parsing and ISBN normalization for the book feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.operators.flatten import OnError, flatten_declared

BOOK_TOPIC = "books"

# The nested document schema and its flattened record columns.
BOOK_SCHEMA = "title string, author struct<fname: string, lname: string>"
RECORD = ("title", "author_fname", "author_lname")
RECORD_SCHEMA = ", ".join(f"{name} string" for name in RECORD)


def parse_book_records(
    messages_df: DataFrame, *extra_paths: str, on_error: OnError = "skip"
) -> DataFrame:
    """Parse valid messages, adding the book record columns and any ``extra_paths`` as strings."""
    schema = ", ".join([BOOK_SCHEMA, *[f"{path} string" for path in extra_paths]])
    return flatten_declared(messages_df, "msg_value", schema, on_error)


def normalize_isbn(isbn: Column | str) -> Column:
    """Strip non-digits from an ISBN. Return null if it has no digits or only zeros (a sender placeholder)."""
    digits = F.regexp_replace(isbn, "[^0-9]+", "")
    return F.when(F.regexp_like(isbn, F.lit("[1-9]")), digits)
