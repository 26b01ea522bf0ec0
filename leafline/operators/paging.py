"""Paginate parents with many children, so that no single task or message holds them all.

Both functions return the parents, with one row per ``page`` and the total in ``pages``, and the
children, each with its ``page``. Group and join these by key and page. Most parents have one page.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.functions.utc import floor_div
from leafline.operators.joins import lookup
from leafline.operators.ordered import rank_by_id
from leafline.runtime import materialize


def page_in_order(
    parents: DataFrame, children: DataFrame, key: str, child_id: str, page_size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign children to fixed-size pages of ``page_size``, ordered by a unique integer id."""
    ranked_df = rank_by_id(children, key, child_id)
    paged_df = ranked_df.withColumn(
        "page", floor_div(F.col("rank") - 1, page_size) + 1
    ).drop("rank")
    return (
        _explode_pages(
            parents, _find_multi_page_parents(children, key, page_size), key
        ),
        paged_df,
    )


def page_by_hash(
    parents: DataFrame, children: DataFrame, key: str, child_id: str, page_size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign children to pages of about ``page_size`` by hashing a unique id of any type. Avoids a sort."""
    page_counts_df = _find_multi_page_parents(children, key, page_size)
    paged_df = _with_page_count(children, page_counts_df, key).withColumn(
        "page", F.pmod(F.xxhash64(child_id), "pages") + 1
    )
    return _explode_pages(parents, page_counts_df, key), paged_df.drop("pages")


def _find_multi_page_parents(
    children: DataFrame, key: str, page_size: int
) -> DataFrame:
    """Return page counts for multi-page parents, materialised so that Spark broadcasts the result only if small."""
    page_count = floor_div(F.count("*") - 1, page_size) + 1
    return materialize(
        children.groupBy(key).agg(page_count.alias("pages")).filter(F.col("pages") > 1)
    )


def _with_page_count(df: DataFrame, page_counts_df: DataFrame, key: str) -> DataFrame:
    return lookup(df, page_counts_df, [key]).fillna(1, ["pages"])


def _explode_pages(
    parents: DataFrame, page_counts_df: DataFrame, key: str
) -> DataFrame:
    return _with_page_count(parents, page_counts_df, key).withColumn(
        "page", F.explode(F.sequence(F.lit(1), "pages"))
    )
