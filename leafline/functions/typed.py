"""Conversions between typed values and their XML text representation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from leafline.functions.text import matches_fully
from leafline.functions.utc import DAY, SECOND, floor_div, to_micros

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERN = (
    r"[+-]?[0-9]{4,6}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is invalid for that type.

    Stricter than a cast, which would read ``2024-1`` as a date, ``yes`` as true and ``1.005`` as a
    price of 1.01.
    """
    return F.when(
        matches_fully(text, _get_type_pattern(data_type)), text.try_cast(data_type)
    )


def to_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a string that round-trips through ``from_text``. ``TimestampType`` is written in UTC."""
    if isinstance(data_type, TimestampType):
        epoch_micros = F.unix_micros(value)
        date = F.date_from_unix_date(
            floor_div(epoch_micros, to_micros(DAY)).cast("int")
        )
        micros_of_day = F.pmod(epoch_micros, F.lit(to_micros(DAY)))
        timestamp_ntz = F.timestamp_add(
            "MICROSECOND", micros_of_day, date.cast("timestamp_ntz")
        )
        return F.concat(to_text(timestamp_ntz, TimestampNTZType()), F.lit("Z"))
    if isinstance(data_type, TimestampNTZType):
        iso_datetime = F.replace(
            F.substring_index(value.cast("string"), ".", 1), F.lit(" "), F.lit("T")
        )
        micros = (F.extract(F.lit("SECOND"), value) * to_micros(SECOND)).cast(
            "int"
        ) % to_micros(SECOND)
        return F.concat(iso_datetime, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    if not isinstance(data_type, (StringType, NumericType, BooleanType, DateType)):
        raise TypeError(f"XML text cannot hold the type {data_type.simpleString()}")
    return value.try_cast("string")


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return r"-?[0-9]+"
    if isinstance(data_type, DecimalType):
        integer_pattern = (
            rf"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}"
        )
        return integer_pattern + (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
    if isinstance(data_type, FractionalType):
        return r"-?([0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|Infinity)|NaN"
    if isinstance(data_type, BooleanType):
        return "true|false"
    if isinstance(data_type, DateType):
        return _DATE_PATTERN
    if isinstance(data_type, TimestampNTZType):
        return _DATETIME_PATTERN
    if isinstance(data_type, TimestampType):
        return _DATETIME_PATTERN + r"(Z|[+-][0-9]{2}:[0-9]{2})"
    raise TypeError(f"XML text cannot hold the type {data_type.simpleString()}")
