"""Turn feeds of XML messages into clean, partitioned Parquet tables with Spark."""

from leafline.feed import Feed, FeedSettings
from leafline.operators.cleaning import clean_records
from leafline.operators.columns import (
    decode_payload,
    stamp_partition_date,
    stamp_processing_time,
    trim_strings,
    with_hour_folders,
)
from leafline.operators.encode import encode_rows
from leafline.operators.flatten import (
    check_documents,
    flatten_declared,
    flatten_lossless,
    flatten_paths,
    flatten_to_map,
    normalize,
    repeated_to_rows,
)
from leafline.operators.gates import require_columns, require_schema, require_types
from leafline.operators.wide import flatten_inferred

__all__ = [
    "Feed",
    "FeedSettings",
    "check_documents",
    "clean_records",
    "decode_payload",
    "encode_rows",
    "flatten_declared",
    "flatten_inferred",
    "flatten_lossless",
    "flatten_paths",
    "flatten_to_map",
    "normalize",
    "repeated_to_rows",
    "require_columns",
    "require_schema",
    "require_types",
    "stamp_partition_date",
    "stamp_processing_time",
    "trim_strings",
    "with_hour_folders",
]
