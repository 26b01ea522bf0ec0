"""Text normalization, word counting and shingle hashing. Words are delimited by ASCII whitespace."""

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from leafline.functions.names import quoted
from leafline.llm.arrays import SPLITMIX_GAMMA, mix64


def normalize_text(column: str) -> Column:
    """Normalize a text column for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(quoted(column)), F.lit(""))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def shingle_hashes(words: list[bytes], shingle_size: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``shingle_size`` consecutive words, in order.

    Shorter input produces a single shingle, and empty input produces none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    num_shingles = max(len(words) - shingle_size + 1, 1)
    window_hashes = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_size, len(words))):
        window_hashes = (
            window_hashes * SPLITMIX_GAMMA + word_hashes[offset : offset + num_shingles]
        )
    return mix64(window_hashes)
