"""Quality filtering for documents whose text statistics are outliers within their language and source."""

import math
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.functions.names import quoted
from leafline.llm.arrays import iter_utf8_bytes
from leafline.llm.outliers import (
    chi_square_quantile,
    fit_mcd_estimates,
    with_mahalanobis_distance,
)
from leafline.llm.words import shingle_hashes, normalize_text
from leafline.runtime import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
# Removing whitespace and UTF-8 continuation bytes leaves one byte per word character.
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_NGRAM_SIZE = 5


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts computed over the full text, which must not be null.

    ``word_chars`` counts code points in words, ``n_symbols`` counts ``#*$%&|<>`` and ``n_capitals``
    counts A-Z. ``n_lines`` counts non-blank lines, of which ``n_dup_lines`` duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in STATISTICS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [_measure_text(text) for text in iter_utf8_bytes(texts)], np.int64
        )
        return pa.StructArray.from_arrays(list(counts.T), STATISTICS)

    return compute_counts(text)


def evaluate_quality(
    documents: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 10,
    max_repeated_percent: int = 20,
    inlier_quantile: float = 0.9999,
) -> DataFrame:
    """Return each row's id, ``compute_text_statistics`` counts, ``base_failed``, ``kept`` and ``distance``.

    A text fails the base rules if it has fewer than ``min_words`` words or too many repeated words. The
    remaining texts are used to fit a minimum covariance determinant (MCD) estimate per ``group_by`` group,
    and are kept unless their Mahalanobis ``distance`` exceeds the ``inlier_quantile`` cutoff for a normal
    distribution. Texts are read once, without truncation, and only their statistics are materialised.

    Null text is treated as empty and fails. Null is a valid group key. Groups with fewer than 50 texts
    fall back to the next coarser level (language, then the whole table), or to the base rules alone if the
    table is also that small. Duplicate rows are all counted and returned, and identical texts in a group
    get the same result. Other columns are ignored, and empty input returns no rows.
    """
    group_keys = {f"group_{i}": quoted(name) for i, name in enumerate(group_by)}
    stats_df = documents.select(
        quoted(id_column).alias("id"),
        *[column.alias(name) for name, column in group_keys.items()],
        compute_text_statistics(normalize_text(text_column)).alias("counts"),
    )
    stats_df = materialize(stats_df.select("id", *group_keys, "counts.*"))
    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * word_count
    )
    features, min_scales = zip(*_build_quality_features())
    estimates = fit_mcd_estimates(
        stats_df.filter(~base_failed), list(group_keys), features, min_scales
    )
    is_inlier = F.zeroifnull("distance") <= math.sqrt(
        chi_square_quantile(inlier_quantile, len(features))
    )
    return with_mahalanobis_distance(
        stats_df, list(group_keys), features, estimates
    ).select(
        F.col("id").alias(id_column),
        *STATISTICS,
        base_failed.alias("base_failed"),
        (~base_failed & is_inlier).alias("kept"),
        "distance",
    )


def _build_quality_features() -> list[tuple[Column, float]]:
    """Return (feature, minimum scale) pairs, using log-transformed sizes and square-root-transformed rates.

    The minimum scale is variation that is acceptable in any corpus. Most texts have no symbols or
    repetition, so without this floor a single occurrence would make a text an outlier.
    """
    return [
        (F.log("n_words"), 0.5),
        (F.log(F.try_divide("word_chars", "n_words")), 0.07),
        (F.sqrt(F.try_divide("n_symbols", "n_words")), 0.07),
        (F.sqrt(F.try_divide("n_capitals", "word_chars")), 0.05),
        (F.sqrt(F.try_divide("n_dup_lines", "n_lines")), 0.15),
        (F.sqrt(F.try_divide("n_repeat_words", "n_words")), 0.15),
    ]


def _measure_text(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        len(text) - len(text.translate(None, _CAPITALS)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_hashes = shingle_hashes(words, _NGRAM_SIZE)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    return np.count_nonzero(
        np.convolve(np.isin(ngram_hashes, duplicate_hashes), np.ones(_NGRAM_SIZE))
    )
