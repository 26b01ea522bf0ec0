"""Synthetic text data for the corpus operator tests."""

import re

from pyspark.sql import functions as F

from tests.support.feeds import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces  ",
    "a\n\nb \n c\n",
    "no\xa0break\x1cnor\x85here",
    "▁marked▁▁word ▁",
    "<s> </s> <unk> <0x0A>",
    "Größe 書物 😀 é\x00\ufffd",
    "x" * 30_000,
    " " * 3_000 + "end",
]

# Names that collide with the operators' internal columns.
_CONFLICTING_COLUMNS = "id node row size kept bucket group offset score lot tokens sequence distance weight digest epoch a.b"


def random_words(rng, count):
    return [
        "".join(rng.choices("aeinrstlo", k=rng.randint(2, 8))) for _ in range(count)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in _CONFLICTING_COLUMNS.split()}
    )


def documents(spark, rows, extra_ddl=""):
    """Build a multi-partition DataFrame of doc_id, text, any ``extra_ddl`` columns and the conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, rows, f"doc_id bigint, text string{extra_ddl}").repartition(3)
    )
