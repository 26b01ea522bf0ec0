"""Validate, normalise and flatten a string or binary column of XML documents.

Each operator parses a document once, preserves the input columns, and supports batch and streaming.
An element's *path* is its tags below the root joined by ``sep``, with namespaced tags written
``{uri}local``. Its *value* is its untrimmed text before the first child, null if empty. If several
elements share a path, the last one is used.

``on_error`` controls how malformed documents are handled: ``fail`` fails the job, ``skip`` drops the
row, and ``mark`` keeps it, with the reason and detail in the ``xml_error`` column.

``prefix`` is prepended to every added column name, joined by ``sep``, so that several XML columns
can be flattened into one DataFrame without name collisions.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from leafline.functions.layout import FlatField, Schema, flatten_fields
from leafline.functions.names import ERROR_COLUMN, add_prefix, quoted
from leafline.functions.text import has_text, strip_xml_space
from leafline.functions.typed import from_text
from leafline.functions.xml_read import (
    check_xml,
    normalize_xml,
    read_declared_fields,
    read_elements,
    read_json,
    read_nodes,
)

OnError = Literal["fail", "skip", "mark"]

_PARSED_COLUMN = "_parsed"


def check_documents(
    rows: DataFrame, column: str, on_error: OnError = "fail"
) -> DataFrame:
    """Validate the documents without extracting values, which is about three times faster."""
    return _add(rows, check_xml(quoted(column)), {}, on_error)


def normalize(rows: DataFrame, column: str, on_error: OnError = "fail") -> DataFrame:
    """Add ``normalized``: the XML without declaration, comments or CDATA, and namespaces numbered by first use."""
    return _add(
        rows,
        normalize_xml(quoted(column)),
        {"normalized": F.col(_PARSED_COLUMN)["normalized"]},
        on_error,
    )


def convert_to_json(
    rows: DataFrame, column: str, on_error: OnError = "fail"
) -> DataFrame:
    """Add nested ``json``, with attributes as ``@name``, mixed text as ``#text`` and repeated elements as arrays."""
    return _add(
        rows,
        read_json(quoted(column)),
        {"json": F.col(_PARSED_COLUMN)["json"]},
        on_error,
    )


def flatten_declared(
    rows: DataFrame,
    column: str,
    schema: Schema,
    on_error: OnError = "fail",
    *,
    sep: str = "_",
    prefix: str = "",
    root_column: str | None = None,
    invalid_column: str | None = None,
) -> DataFrame:
    """Add one column per leaf field of a nested schema, in schema order.

    A schema field `@name` reads an attribute, and `#text` the element's own text. An array keeps
    every occurrence of its element. A value that fails to cast becomes null without affecting other
    fields. ``invalid_column`` counts failed casts outside arrays; ``root_column`` holds the root tag.
    """
    fields = flatten_fields(schema, sep)
    parsed = F.col(_PARSED_COLUMN)
    new_columns = {
        field.name: _cast_field(parsed["record"][field.name], field) for field in fields
    }
    if root_column:
        new_columns[root_column] = parsed["root"]
    if invalid_column:
        invalid_flags = [
            has_text(parsed["record"][f.name]) & new_columns[f.name].isNull()
            for f in fields
            if _needs_cast(f)
        ]
        new_columns[invalid_column] = sum(
            (flag.cast("int") for flag in invalid_flags), F.lit(0)
        )
    return _add(
        rows,
        read_declared_fields(quoted(column), fields, sep),
        new_columns,
        on_error,
        prefix,
        sep,
    )


def flatten_to_map(
    rows: DataFrame,
    column: str,
    on_error: OnError = "fail",
    *,
    sep: str = "_",
    prefix: str = "",
    keep_interior: bool = False,
    root_column: str | None = None,
) -> DataFrame:
    """Add ``fields``, a path-to-value map sorted by path. No schema is required.

    Unless ``keep_interior`` is set, the root and other non-leaf elements are omitted when their
    text is blank, since it is only indentation.
    """
    parsed = F.col(_PARSED_COLUMN)
    properties = ["text"] if keep_interior else ["text", "childless"]
    entries = _zip_element_properties(properties)
    if not keep_interior:
        filtered_entries = F.filter(
            entries,
            lambda e: (e["childless"] & (e["path"] != "")) | has_text(e["text"]),
        )
        entries = F.transform(
            filtered_entries, lambda e: F.struct(e["path"], e["text"])
        )
    new_columns = {"fields": F.map_from_entries(F.sort_array(entries))}
    if root_column:
        new_columns[root_column] = parsed["root"]
    return _add(
        rows,
        read_elements(quoted(column), properties, sep),
        new_columns,
        on_error,
        prefix,
        sep,
    )


def flatten_paths(
    rows: DataFrame,
    column: str,
    on_error: OnError = "fail",
    *,
    sep: str = "_",
    prefix: str = "",
) -> DataFrame:
    """Explode each document into one row per ``path``, with its ``value``. ``prefix`` is used as the root path."""
    flat_df = _unnest(
        list_elements(rows, column, ["text"], on_error, sep=sep),
        "elements",
        on_error,
        "path",
        "value",
    )
    prefixed_path = F.when(F.col("path") == "", prefix).otherwise(
        F.concat(F.lit(prefix + sep), "path")
    )
    return flat_df.withColumn("path", prefixed_path) if prefix else flat_df


def flatten_lossless(
    rows: DataFrame, column: str, on_error: OnError = "fail"
) -> DataFrame:
    """Return one row per element, attribute and text node, with a location such as ``/a[1]/b[2]/@id``."""
    nodes_df = _add(
        rows,
        read_nodes(quoted(column)),
        {"nodes": F.col(_PARSED_COLUMN)["nodes"]},
        on_error,
    )
    return _unnest(nodes_df, "nodes", on_error, "location", "kind", "position", "value")


def list_paths(
    rows: DataFrame, column: str, on_error: OnError = "fail", *, sep: str = "_"
) -> DataFrame:
    """Add ``root``, the root tag, and ``paths``, the distinct paths below it."""
    parsed = F.col(_PARSED_COLUMN)
    new_columns = {"root": parsed["root"], "paths": F.array_remove(parsed["path"], "")}
    return _add(rows, read_elements(quoted(column), (), sep), new_columns, on_error)


def list_elements(
    rows: DataFrame,
    column: str,
    properties: Sequence[str],
    on_error: OnError = "fail",
    *,
    sep: str = "_",
    repeats: bool = False,
) -> DataFrame:
    """Add ``root`` and ``elements``, an array of paths with the requested ``properties`` (see ``read_elements``)."""
    new_columns = {
        "root": F.col(_PARSED_COLUMN)["root"],
        "elements": _zip_element_properties(properties),
    }
    return _add(
        rows,
        read_elements(quoted(column), properties, sep, repeats),
        new_columns,
        on_error,
    )


def repeated_to_rows(rows: DataFrame, column: str) -> DataFrame:
    """Explode an array of structs into a child table: one row per item, with its 1-based ``position``."""
    other_columns = [quoted(name) for name in rows.columns if name != column]
    exploded_df = rows.select(
        *other_columns, F.posexplode(quoted(column)).alias("_index", "_item")
    )
    return exploded_df.select(
        *other_columns, (F.col("_index") + 1).alias("position"), "_item.*"
    )


def _add(
    rows: DataFrame,
    parse_expr: Column,
    new_columns: Mapping[str, Column],
    on_error: OnError,
    prefix: str = "",
    sep: str = "_",
) -> DataFrame:
    """Parse the documents, apply the ``on_error`` policy, and add the columns derived from the result."""
    parsed_df = rows.withColumn(_PARSED_COLUMN, parse_expr)
    error = F.col(_PARSED_COLUMN)["error"]
    if on_error == "mark":
        new_columns = {**new_columns, ERROR_COLUMN: error}
    elif on_error == "skip":
        parsed_df = parsed_df.filter(error.isNull())
    elif on_error == "fail":
        error_message = F.format_string(
            "Bad XML document (%s): %s", error["reason"], error["detail"]
        )
        parsed_df = parsed_df.filter(
            F.assert_true(error.isNull(), error_message).isNull()
        )
    else:
        raise ValueError(f"on_error must be 'fail', 'skip' or 'mark', not {on_error!r}")
    new_columns = {
        add_prefix(prefix, name, sep): value for name, value in new_columns.items()
    }
    existing_names = {name.lower() for name in rows.columns}
    if collisions := [name for name in new_columns if name.lower() in existing_names]:
        raise ValueError(f"The input already has columns named {', '.join(collisions)}")
    return parsed_df.select(
        "*", *[value.alias(name) for name, value in new_columns.items()]
    ).drop(_PARSED_COLUMN)


def _zip_element_properties(properties: Sequence[str]) -> Column:
    return F.arrays_zip(
        *[F.col(_PARSED_COLUMN)[name].alias(name) for name in ("path", *properties)]
    )


def _unnest(rows: DataFrame, column: str, on_error: OnError, *names: str) -> DataFrame:
    inline = F.inline_outer if on_error == "mark" else F.inline
    return rows.select("*", inline(column).alias(*names)).drop(column)


def _needs_cast(field: FlatField) -> bool:
    return not field.items and not isinstance(field.data_type, StringType)


def _cast_field(raw: Column, field: FlatField) -> Column:
    if not field.items:
        return (
            from_text(strip_xml_space(raw), field.data_type)
            if _needs_cast(field)
            else raw
        )
    if not isinstance(field.data_type.elementType, StructType):
        return F.transform(raw, lambda item: _cast_field(item["text"], field.items[0]))
    if not any(subfield.items or _needs_cast(subfield) for subfield in field.items):
        return raw
    return F.transform(
        raw,
        lambda item: F.struct(
            *[_cast_field(item[f.name], f).alias(f.name) for f in field.items]
        ),
    )
