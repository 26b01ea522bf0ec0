"""Diagnose malformed messages and salvage data from those that rule-based repair cannot fix."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.books import BOOK_SCHEMA, RECORD, parse_book_records
from leafline.functions.xml_repair import (
    escape_bare_ampersands,
    decode_payload,
    repair_xml,
)
from leafline.functions.xml_salvage import salvage_fields
from leafline.functions.xml_write import wrap_in_tag
from leafline.operators.dedup import keep_first_per_key
from leafline.operators.flatten import check_documents, flatten_declared
from leafline.operators.joins import lookup
from leafline.runtime import materialize
from leafline.sources.topics import POSITION_COLUMNS

_ROOT_TAG_PATTERN = r"\A\x{FEFF}?\s*+(?:<\?[^>]*+>\s*+)*+<([\p{L}_][^\s<>/]*+)"


def summarize_bad_messages(log: DataFrame) -> DataFrame:
    """Summarize malformed messages by sender and error type.

    Returns the message count, the number recoverable by a replay, and the first occurrence.
    Share this report with the senders, since only they can fix errors at the source.
    """
    rejected = check_documents(log, "msg_value", "mark").filter(
        F.col("xml_error").isNotNull()
    )
    error_type = F.regexp_replace(
        "xml_error.detail", r"(: line| at byte|(?<=DOCTYPE)) .*", ""
    )
    errors = rejected.select(
        "msg_key",
        "xml_error.reason",
        error_type.alias("fault"),
        F.col("processing_time").alias("first_seen"),
        *POSITION_COLUMNS,
        repair_xml(F.col("msg_value")).alias("mended"),
    )
    return keep_first_per_key(
        check_documents(errors, "mended", "mark"),
        ["msg_key", "reason", "fault"],
        ["first_seen", *POSITION_COLUMNS],
        F.max("first_seen").alias("last_seen"),
        F.count("*").alias("messages"),
        F.count_if(F.col("xml_error").isNull()).alias("recoverable"),
    )


def salvage_records(log: DataFrame) -> DataFrame:
    """Return the ``damage`` type and salvaged fields of each message that rule-based repair cannot fix.

    A message with multiple distinct books yields one row per book with recoverable data. A value is read
    only from its own path in its own book, and only if it is terminated, so truncated values are never
    treated as complete. Fields lost to truncation are filled from valid messages if exactly one distinct
    record has that title and it matches the other fields. ``outcome`` is whole, completed, partial or lost.
    """
    is_malformed = F.col("xml_error").isNotNull()
    parsed = materialize(
        parse_book_records(log, on_error="mark").select(
            *POSITION_COLUMNS,
            *RECORD,
            is_malformed.alias("bad"),
            F.when(is_malformed, F.col("msg_value")).alias("payload"),
        )
    )
    rejected = parsed.filter("bad").select(
        *POSITION_COLUMNS, "payload", repair_xml(F.col("payload")).alias("mended")
    )
    text = F.regexp_replace(
        decode_payload(_strip_truncated_utf8(F.col("payload"))),
        r"(?s)<!--.*?(?:-->|\z)",
        "",
    )
    unrepairable = (
        check_documents(rejected, "mended", "mark")
        .filter(is_malformed)
        .withColumn("text", text)
    )
    unrepairable = unrepairable.withColumn(
        "books", salvage_fields(F.col("text"), RECORD, "book")
    )
    distinct_books = F.array_distinct("books")
    unrepairable = unrepairable.select(
        *POSITION_COLUMNS, _classify_damage().alias("damage"), "books"
    ).withColumn("book", F.explode_outer(distinct_books))
    elements = [
        wrap_in_tag(name, _escape_unless_cdata(F.col("book")[index]))
        for index, name in enumerate(RECORD)
    ]
    rebuilt = unrepairable.select(
        *POSITION_COLUMNS,
        "damage",
        wrap_in_tag("book", F.concat_ws("", *elements)).alias("xml"),
    )
    # Entities defined in a DOCTYPE are not expanded, so values from those messages are unreliable.
    rebuilt = rebuilt.withColumn(
        "xml", F.when(F.col("damage") != "doctype", F.col("xml"))
    )
    return _fill_missing_fields(
        flatten_declared(rebuilt, "xml", BOOK_SCHEMA, "mark"),
        parsed.filter(~F.col("bad")),
    )


def _strip_truncated_utf8(payload: Column) -> Column:
    """Strip an incomplete trailing UTF-8 character, which would make the whole payload decode as Latin-1."""
    prefixes = [
        F.substr(payload, F.lit(1), F.length(payload) - trim_length)
        for trim_length in range(4)
    ]
    return F.coalesce(
        *[
            F.when(F.is_valid_utf8(prefix.cast("string")), prefix)
            for prefix in prefixes
        ],
        payload,
    )


def _classify_damage() -> Column:
    text = F.col("text")
    root = F.regexp_extract(text, _ROOT_TAG_PATTERN, 1)
    return (
        F.when(F.col("xml_error.reason") == "doctype", "doctype")
        .when(text.isNull() | (root == ""), "no_markup")
        .when(~text.contains(F.concat(F.lit("</"), root, F.lit(">"))), "cut_off")
        .otherwise("bad_markup")
    )


def _escape_unless_cdata(value: Column) -> Column:
    return F.when(value.contains("<![CDATA["), value).otherwise(
        escape_bare_ampersands(value)
    )


def _fill_missing_fields(salvaged: DataFrame, valid_records: DataFrame) -> DataFrame:
    record = F.struct(*RECORD)
    title_lookup = (
        valid_records.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.when(F.min(record) == F.max(record), F.min(record)).alias("twin"))
    )
    reference = F.col("twin")
    null_checks = [F.col(name).isNull() for name in RECORD]
    matches_reference = reduce(
        and_,
        [
            is_null | F.col(name).eqNullSafe(reference[name])
            for name, is_null in zip(RECORD, null_checks)
        ],
    )
    outcome = (
        F.when(reduce(and_, null_checks), "lost")
        .when(~reduce(or_, null_checks), "whole")
        .when(
            (F.col("damage") == "cut_off") & reference.isNotNull() & matches_reference,
            "completed",
        )
        .otherwise("partial")
    )
    values = [
        F.when(F.col("outcome") == "completed", reference[name])
        .otherwise(F.col(name))
        .alias(name)
        for name in RECORD
    ]
    joined = lookup(salvaged, title_lookup, ["title"]).withColumn("outcome", outcome)
    return joined.select(*POSITION_COLUMNS, "damage", "outcome", *values)
