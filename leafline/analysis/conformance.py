"""Validate tables and documents against their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from leafline.functions.text import nested_literal, matches_fully, strip_xml_space
from leafline.functions.typed import from_text
from leafline.operators.flatten import list_elements
from leafline.operators.joins import lookup
from leafline.runtime import materialize

_INTEGER_PATTERN = r"-?[0-9]{1,18}"

# Schema label -> field name -> field type, with fields in declared order.
DeclaredSchemas = Mapping[str, Mapping[str, str]]


def read_declared_schemas(fields: DataFrame) -> DeclaredSchemas:
    """Collect schemas from a table of ``schema_label``, ``field_pos``, ``field_name`` and ``field_type``."""
    rows = fields.select(
        "schema_label", "field_pos", "field_name", "field_type"
    ).collect()
    schemas: dict[str, dict[str, str]] = {}
    for label, _, name, field_type in sorted(rows):
        schemas.setdefault(label, {})[name] = field_type
    return schemas


def validate_table_schemas(
    tables: Mapping[str, DataFrame], fields: DataFrame
) -> DataFrame:
    """Report whether each table matches each declared schema, using the same rules as ``require_schema``."""
    table_schemas = [
        {
            "table_name": name,
            "stored": {column: dtype.lower() for column, dtype in table.dtypes},
        }
        for name, table in tables.items()
    ]
    declared = F.sort_array(
        F.collect_set(F.struct("field_pos", "field_name", "field_type"))
    ).alias("declared")
    expected_columns = F.col("declared.field_name")
    actual_columns = F.map_keys("stored")
    missing = F.array_except(expected_columns, actual_columns)
    type_mismatches = F.filter(
        "declared",
        lambda field: F.col("stored")[field["field_name"]] != field["field_type"],
    )
    first_mismatch = F.when(
        F.size(missing) == 0, F.get(type_mismatches, 0)["field_name"]
    )
    status = (
        F.when(F.size(missing) > 0, "missing_columns")
        .when(first_mismatch.isNotNull(), "wrong_type")
        .otherwise("passed")
    )
    return (
        fields.groupBy("schema_label")
        .agg(declared)
        .select(
            "*",
            F.inline(
                nested_literal(
                    table_schemas,
                    "array<struct<table_name: string, stored: map<string, string>>>",
                )
            ),
        )
        .select(
            "table_name",
            "schema_label",
            status.alias("verdict"),
            F.array_join(F.sort_array(missing), ",").alias("missing"),
            F.array_join(
                F.sort_array(F.array_except(actual_columns, expected_columns)), ","
            ).alias("extra"),
            first_mismatch.alias("wrong_column"),
        )
    )


def validate_documents(
    documents: DataFrame, fields: DataFrame, column: str = "xml_content"
) -> DataFrame:
    """Validate each document against the ``fields`` declared for its root element.

    Adds a ``verdict`` column and counts of missing, mistyped and extra fields.
    """
    declared = F.map_from_entries(
        F.collect_set(F.struct("field_name", "field_type"))
    ).alias("types")
    schemas = materialize(
        fields.groupBy(F.col("schema_label").alias("root")).agg(declared)
    )
    parsed = list_elements(
        documents, column, ["text", "childless", "last"], "mark", repeats=True
    )
    parsed = lookup(parsed, schemas, ["root"])
    types = F.col("types")
    parsed = parsed.withColumn(
        "found",
        F.filter("elements", lambda e: e["last"] & types[e["path"]].isNotNull()),
    )
    undeclared = F.filter(
        "elements",
        lambda e: e["childless"] & (e["path"] != "") & types[e["path"]].isNull(),
    )
    counts = {
        "n_missing": F.size(types) - F.size("found"),
        "n_mistyped": F.size(
            F.filter(
                "found",
                lambda e: _is_type_mismatch(
                    strip_xml_space(e["text"]), types[e["path"]]
                ),
            )
        ),
        "n_extra": F.size(F.array_distinct(undeclared["path"])),
    }
    status = (
        F.when(F.col("xml_error").isNotNull(), "bad")
        .when(types.isNull(), "undeclared")
        .when(F.col("n_missing") + F.col("n_mistyped") > 0, "invalid")
        .otherwise("valid")
    )
    with_counts = parsed.withColumns(
        {name: F.when(types.isNotNull(), count) for name, count in counts.items()}
    )
    return with_counts.select(*documents.columns, status.alias("verdict"), *counts)


def _is_type_mismatch(text: Column, field_type: Column) -> Column:
    matches_type = (
        F.when(field_type == "bigint", matches_fully(text, _INTEGER_PATTERN))
        .when(
            field_type == "double",
            matches_fully(text, _INTEGER_PATTERN + r"(\.[0-9]+)?"),
        )
        .when(field_type == "date", from_text(text, DateType()).isNotNull())
        .when(field_type == "boolean", text.isin("true", "false"))
        .otherwise(True)
    )
    return ~matches_type & text.isNotNull()
