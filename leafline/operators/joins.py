"""A lookup join that handles skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small, and otherwise splits skewed
    partitions of ``df`` across tasks. Skew handling needs a dedicated shuffle on each side, which a
    plain join with an aggregate on the same keys lacks. The null-safe condition forces those shuffles.
    If ``lookup_df`` is materialised, its size is known up front, which can avoid shuffling ``df``.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
