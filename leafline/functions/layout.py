"""Derive flat columns from a declared nested schema."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# A schema field such as `@currency` maps to an attribute, and `#text` maps to the element's own text.
ATTRIBUTE_PREFIX = "@"
TEXT_FIELD = "#text"

Schema = StructType | str


@dataclass(frozen=True)
class FlatField:
    """A flattened column holding an element's text, an attribute or an array of repeated elements."""

    name: str
    tags: tuple[str, ...]
    data_type: DataType
    attribute: str | None = None
    items: tuple["FlatField", ...] = ()


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    parsed = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    if not isinstance(parsed, StructType):
        raise TypeError(
            f"A schema must be a StructType or its DDL text, not {schema!r}"
        )
    return parsed


def flatten_fields(schema: Schema, sep: str = "_") -> tuple[FlatField, ...]:
    """Return the leaf fields in schema order, each named by its path joined with ``sep``.

    Raises ``ValueError`` if two flattened names collide, ignoring case as Spark does.
    """
    fields = tuple(_iter_leaf_fields(as_struct(schema), (), sep))
    name_counts = Counter(field.name.lower() for field in fields)
    collisions = sorted(
        {field.name for field in fields if name_counts[field.name.lower()] > 1}
    )
    if collisions:
        raise ValueError(f"The schema's flat names clash: {', '.join(collisions)}")
    return fields


def flatten_schema(schema: Schema, sep: str = "_") -> StructType:
    """Return the flattened table schema for a nested schema."""
    return _fields_to_struct(flatten_fields(schema, sep))


def _fields_to_struct(fields: tuple[FlatField, ...]) -> StructType:
    return StructType([StructField(field.name, field.data_type) for field in fields])


def _iter_leaf_fields(
    struct: StructType, parent_tags: tuple[str, ...], sep: str
) -> Iterator[FlatField]:
    for field in struct:
        data_type = field.dataType
        tags = (*parent_tags, field.name)
        if field.name == TEXT_FIELD:
            yield FlatField(sep.join(parent_tags) or "text", parent_tags, data_type)
        elif field.name.startswith(ATTRIBUTE_PREFIX):
            attribute = field.name.removeprefix(ATTRIBUTE_PREFIX)
            yield FlatField(
                sep.join((*parent_tags, attribute)), parent_tags, data_type, attribute
            )
        elif isinstance(data_type, StructType):
            yield from _iter_leaf_fields(data_type, tags, sep)
        elif not isinstance(data_type, ArrayType):
            yield FlatField(sep.join(tags), tags, data_type)
        elif isinstance(data_type.elementType, StructType):
            item_fields = flatten_fields(data_type.elementType, sep)
            yield FlatField(
                sep.join(tags),
                tags,
                ArrayType(_fields_to_struct(item_fields)),
                items=item_fields,
            )
        else:
            item_fields = (FlatField("text", (), data_type.elementType),)
            yield FlatField(
                sep.join(tags),
                tags,
                ArrayType(data_type.elementType),
                items=item_fields,
            )
