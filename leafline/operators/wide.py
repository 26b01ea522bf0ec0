"""Wide tables with a schema inferred from the documents: one string column per path."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leafline.functions.names import (
    OTHER_PATHS_COLUMN,
    backticked,
    path_to_column_name,
    add_prefix,
    quoted,
)
from leafline.functions.text import nested_literal
from leafline.operators.flatten import OnError, flatten_to_map
from leafline.runtime import materialize

_FROM_JSON_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}

# Maps each path to its stored column name, in column order.
ColumnMapping = Mapping[str, str]


def build_column_mapping(
    paths: Iterable[str], reserved: Collection[str] = ()
) -> ColumnMapping:
    """Map paths, sorted by code point, to unique column names that don't collide with ``reserved``."""
    return {path: path_to_column_name(path, reserved) for path in sorted(paths)}


def build_wide_schema(columns: ColumnMapping) -> StructType:
    """Build the schema for a column mapping. Each field's path goes in its metadata, which Parquet preserves."""
    return StructType(
        [
            StructField(name, StringType(), metadata={"path": path})
            for path, name in columns.items()
        ]
    )


def discover_paths(
    flat_df: DataFrame, max_columns: int | None = None, map_column: str = "fields"
) -> list[str]:
    """Return the sorted distinct paths in ``map_column``. Raise ``ValueError`` if there are over ``max_columns``."""
    paths_df = flat_df.select(F.explode(F.map_keys(quoted(map_column)))).distinct()
    path_rows = (
        paths_df.collect() if max_columns is None else paths_df.take(max_columns + 1)
    )
    if max_columns is not None and len(path_rows) > max_columns:
        raise ValueError(
            f"The documents have over {max_columns} paths; keep them in a map column instead"
        )
    return sorted(path for (path,) in path_rows)


def expand_map_to_columns(
    flat_df: DataFrame, columns: ColumnMapping, map_column: str = "fields"
) -> DataFrame:
    """Replace ``map_column`` with the given columns, which are null where a document lacks the path."""
    if not columns:
        return flat_df.drop(map_column)
    # A JSON round trip extracts all values in one pass. A map lookup per column is over ten times slower.
    path_schema = StructType([StructField(path, StringType()) for path in columns])
    row_struct = F.from_json(
        F.to_json(quoted(map_column)), path_schema, _FROM_JSON_OPTIONS
    ).cast(build_wide_schema(columns))
    return flat_df.select(
        *[quoted(name) for name in flat_df.columns if name != map_column],
        F.inline(F.array(row_struct)),
    )


def flatten_to_columns(
    rows: DataFrame,
    column: str,
    columns: ColumnMapping,
    on_error: OnError = "fail",
    *,
    sep: str = "_",
) -> DataFrame:
    """Flatten XML into previously discovered columns. Use this for streams, which need a fixed schema.

    Values of unknown paths go to the ``_other`` map column, which is null if there are none.
    """
    flat_df = flatten_to_map(rows, column, on_error, sep=sep)
    known_paths = nested_literal(list(columns), "array<string>")
    unknown_fields = F.map_filter(
        "fields",
        lambda path, value: value.isNotNull() & ~F.array_contains(known_paths, path),
    )
    return expand_map_to_columns(
        flat_df.withColumn(
            OTHER_PATHS_COLUMN, F.when(F.size(unknown_fields) > 0, unknown_fields)
        ),
        columns,
    )


def flatten_inferred(
    rows: DataFrame,
    column: str,
    on_error: OnError = "fail",
    *,
    sep: str = "_",
    prefix: str = "",
    max_columns: int | None = None,
) -> DataFrame:
    """Replace a batch DataFrame's XML column with one column per field path found in any document."""
    flat_df = materialize(
        flatten_to_map(rows, column, on_error, sep=sep, prefix=prefix).drop(column)
    )
    map_column = add_prefix(prefix, "fields", sep)
    other_columns = [name for name in flat_df.columns if name != map_column]
    paths = discover_paths(flat_df, max_columns, map_column)
    return expand_map_to_columns(
        flat_df,
        {
            path: path_to_column_name(add_prefix(prefix, path, sep), other_columns)
            for path in paths
        },
        map_column,
    )


def get_column_mapping(wide_df: DataFrame) -> ColumnMapping:
    """Read the path-to-column mapping from a wide table's field metadata."""
    return {
        field.metadata["path"]: field.name
        for field in wide_df.schema
        if "path" in field.metadata
    }


def unpivot_columns(
    wide_df: DataFrame, columns: ColumnMapping, *id_columns: str
) -> DataFrame:
    """Unpivot non-null cells into rows of ``path``, 1-based column ``position`` and ``value``."""
    values = F.expr(f"array({', '.join(map(backticked, columns.values()))})").cast(
        "array<string>"
    )
    packed_df = wide_df.select(*id_columns, values.alias("_values"))
    indexed_values = F.transform(
        "_values",
        lambda value, index: F.when(value.isNotNull(), F.struct(index, value)),
    )
    exploded_values = F.inline_outer(F.array_compact(indexed_values)).alias(
        "_index", "value"
    )
    cells_df = packed_df.select(*id_columns, exploded_values).dropna(subset="value")
    path = F.get(nested_literal(list(columns), "array<string>"), "_index")
    return cells_df.select(
        *id_columns,
        path.alias("path"),
        (F.col("_index") + 1).alias("position"),
        "value",
    )


def compute_column_statistics(
    wide_df: DataFrame, columns: ColumnMapping, *group_columns: str
) -> DataFrame:
    """Count ``n_rows``, ``filled`` (non-null) and ``distinct_values`` per group and column, even if all null."""
    counts_df = (
        unpivot_columns(wide_df, columns, *group_columns)
        .groupBy(*group_columns, "position")
        .agg(
            F.count("*").alias("filled"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )
    paths = nested_literal(list(columns), "array<string>")
    all_columns_df = (
        wide_df.groupBy(*group_columns)
        .agg(F.count("*").alias("n_rows"))
        .select(*group_columns, "n_rows", F.posexplode(paths).alias("_index", "path"))
        .withColumn("position", F.col("_index") + 1)
    )
    return (
        all_columns_df.join(counts_df, [*group_columns, "position"], "left")
        .fillna(0, ["filled", "distinct_values"])
        .select(
            *group_columns, "path", "position", "n_rows", "filled", "distinct_values"
        )
    )
