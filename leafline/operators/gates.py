"""Schema validation checks. They read no rows, so they fail before anything is written."""

import logging

from pyspark.sql import DataFrame

from leafline.functions.layout import Schema, as_struct

logger = logging.getLogger(__name__)


def require_columns(df: DataFrame, schema: Schema | None) -> DataFrame:
    """Raise one ``ValueError`` listing all missing columns. Extra columns are kept, with a warning.

    Names are case-sensitive and column order is ignored. The check is skipped if no schema is given.
    """
    if not schema:
        return df
    expected_columns = set(as_struct(schema).fieldNames())
    actual_columns = set(df.columns)
    if missing := sorted(expected_columns - actual_columns):
        raise ValueError(f"The table lacks declared columns: {', '.join(missing)}")
    if extra := sorted(actual_columns - expected_columns):
        logger.warning(
            "Keeping columns that the schema doesn't declare: %s", ", ".join(extra)
        )
    return df


def require_types(df: DataFrame, schema: Schema | None) -> DataFrame:
    """Raise ``TypeError`` for the first column whose type differs from the declared type.

    There is no type widening, so int does not match bigint. Nullability is ignored.
    """
    if not schema:
        return df
    actual_types = dict(df.dtypes)
    for field in as_struct(schema):
        expected_type = field.dataType.simpleString()
        if actual_types.get(field.name, expected_type) != expected_type:
            raise TypeError(
                f"{field.name} is stored as {actual_types[field.name]} but declared as {expected_type}"
            )
    return df


def require_schema(df: DataFrame, schema: Schema | None) -> DataFrame:
    """Validate column names, then column types."""
    return require_types(require_columns(df, schema), schema)
