"""Serialize rows to XML documents, and deserialize documents produced by these encoders."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from leafline.functions.layout import ATTRIBUTE_PREFIX, TEXT_FIELD, Schema, as_struct
from leafline.functions.names import quoted
from leafline.functions.utc import floor_div
from leafline.functions.xml_write import (
    wrap_in_tag,
    is_xml_serializable,
    to_xml_element,
)
from leafline.operators.ordered import IDS_PER_BLOCK

_FROM_XML_OPTIONS = {
    "mode": "FAILFAST",
    "attributePrefix": ATTRIBUTE_PREFIX,
    "valueTag": TEXT_FIELD,
    "ignoreSurroundingSpaces": "false",
    "nullValue": "",
}

_CHILDREN_PER_CHUNK = 64


def build_row_content(
    df: DataFrame,
    attributes: Mapping[str, str] | None = None,
    item_tags: Mapping[str, str] | None = None,
) -> Column:
    """Build a document's content struct from a whole row, with one element per column.

    ``attributes`` maps columns to root attributes to emit instead of elements. ``item_tags`` maps
    array columns to the tag used for each item inside the column's element.
    """
    fields = {name: quoted(name) for name in df.columns}
    for name, tag in (item_tags or {}).items():
        fields[name] = F.when(
            fields[name].isNotNull(), F.struct(fields[name].alias(tag))
        ).alias(name)
    for name, attribute in (attributes or {}).items():
        fields[name] = fields[name].alias(ATTRIBUTE_PREFIX + attribute)
    return F.struct(*fields.values())


def build_nested_content(
    schema: Schema, sep: str = "_", parent_path: tuple[str, ...] = ()
) -> Column:
    """Build a nested content struct from a row's flat columns, as the inverse of ``flatten_declared``.

    A parent whose leaves are all null is omitted.
    """
    fields = []
    for field in as_struct(schema):
        path = (
            parent_path
            if field.name == TEXT_FIELD
            else (*parent_path, field.name.removeprefix(ATTRIBUTE_PREFIX))
        )
        if isinstance(getattr(field.dataType, "elementType", None), StructType):
            raise TypeError(
                f"{sep.join(path)} is a list of records; encode those with encode_children"
            )
        is_struct = isinstance(field.dataType, StructType)
        fields.append(
            (
                (
                    build_nested_content(field.dataType, sep, path)
                    if is_struct
                    else quoted(sep.join(path))
                ),
                field.name,
            )
        )
    content = F.struct(*[value.alias(name) for value, name in fields])
    return (
        F.when(reduce(or_, [value.isNotNull() for value, _ in fields]), content)
        if parent_path
        else content
    )


def is_encodable(df: DataFrame, content: Column) -> Column:
    """Check whether every string in a row's ``content`` can be serialized to XML."""
    return is_xml_serializable(content, get_expression_type(df, content))


def encode_rows(df: DataFrame, root: str, content: Column | None = None) -> DataFrame:
    """Serialize the ``content`` struct, by default the whole row, into a new ``xml_content`` column.

    The value is null if any string contains a character that XML forbids. Supports batch and streaming input.
    """
    return df.withColumn(
        "xml_content",
        _encode_element(
            df, root, build_row_content(df) if content is None else content
        ),
    )


def encode_children(
    children: DataFrame,
    keys: Sequence[str],
    tag: str,
    content: Column,
    child_id: str | None = None,
) -> DataFrame:
    """Return one row per parent with ``n_children`` and their ``markup``, which is null if any child is unencodable.

    With an integer ``child_id``, children are deduplicated and sorted by that column. They are serialized
    before any shuffle and sorted within blocks of a bounded number of ids, so the task for a skewed
    parent only concatenates finished blocks. The result is still a single value, which Spark limits
    to 2 GB. If a parent may span several documents, apply ``paging`` first.
    """
    children = children.dropna(subset=keys).withColumn(
        "markup", _encode_element(children, tag, content)
    )
    if child_id is None:
        markup = F.when(
            F.count("markup") == F.count("*"),
            F.array_join(F.collect_list("markup"), ""),
        )
        return children.groupBy(*keys).agg(
            markup.alias("markup"), F.count("*").alias("n_children")
        )
    blocks = (
        children.groupBy(
            *keys, floor_div(F.col(child_id), IDS_PER_BLOCK).alias("block")
        )
        .agg(F.collect_set(F.struct(child_id, "markup")).alias("parts"))
        .select(
            *keys,
            "block",
            _concat_sorted_markup(F.col("parts")),
            F.size("parts").alias("n_children"),
        )
    )
    fragments = F.collect_list(F.struct("block", "markup"))
    return blocks.groupBy(*keys).agg(
        _concat_sorted_markup(fragments), F.sum("n_children").alias("n_children")
    )


def encode_nested(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    root: str,
    content: Column,
    wrapper: str | None = None,
) -> DataFrame:
    """Join each parent to its markup from ``encode_children``, adding ``xml_content`` and ``n_children``.

    The children follow the parent's ``content``, inside a ``wrapper`` element if one is given.
    """
    # Force a sort-merge join: Spark greatly underestimates the markup size and would try to broadcast it.
    joined = parents.join(children.hint("merge"), list(keys), "left").fillna(
        0, ["n_children"]
    )
    markup = F.when(F.col("n_children") == 0, "").otherwise(F.col("markup"))
    document = _encode_element(
        joined, root, content, wrap_in_tag(wrapper, markup) if wrapper else markup
    )
    return joined.withColumn("xml_content", F.when(markup.isNotNull(), document)).drop(
        "markup"
    )


def decode_trusted(document: Column, schema: Schema) -> Column:
    """Parse a document produced by these encoders into a typed struct, entirely in the JVM.

    Spark's parser accepts some malformed input, fails on a single invalid value and takes quadratic
    time in the number of repeated elements, so use ``flatten_declared`` for external messages.
    Leaves are read as strings and then cast, so that no value depends on the parser's formats.
    """
    struct_type = as_struct(schema)
    return F.from_xml(
        document, _with_string_leaves(struct_type), _FROM_XML_OPTIONS
    ).cast(struct_type.toNullable())


def split_nested(documents: DataFrame, root: str, tag: str) -> DataFrame:
    """Split each ``xml_content`` from ``encode_nested`` into documents with the parent and a chunk of its children.

    This keeps ``decode_trusted`` linear in the number of children. The children must not be in a wrapper element.
    """
    escaped_tag = re.escape(tag)
    document = F.col("xml_content")
    parent = F.regexp_extract(
        document, rf"(?s)\A.*?(?=<{escaped_tag}[ />]|</{re.escape(root)}>\z)", 0
    )
    chunk_pattern = rf"(?s)(?:<{escaped_tag}(?: [^>]*)?/>|<{escaped_tag}[ >].*?</{escaped_tag}>){{1,{_CHILDREN_PER_CHUNK}}}"
    extracted = documents.select(
        parent.alias("parent"),
        F.regexp_extract_all(document, F.lit(chunk_pattern), 0).alias("runs"),
    )
    chunks = extracted.select("parent", F.explode_outer("runs").alias("run"))
    return chunks.select(
        F.concat_ws("", "parent", "run", F.lit(f"</{root}>")).alias("xml_content")
    )


def get_expression_type(df: DataFrame, expr: Column) -> DataType:
    """Return the data type of ``expr`` when resolved against ``df``."""
    return df.select(expr).schema[0].dataType


def _encode_element(
    df: DataFrame, tag: str, content: Column, child_markup: Column | None = None
) -> Column:
    data_type = get_expression_type(df, content)
    return F.when(
        is_xml_serializable(content, data_type),
        to_xml_element(tag, content, data_type, child_markup),
    )


def _concat_sorted_markup(fragments: Column) -> Column:
    all_encoded = F.forall(fragments, lambda fragment: fragment["markup"].isNotNull())
    return F.when(
        all_encoded, F.array_join(F.sort_array(fragments)["markup"], "")
    ).alias("markup")


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    return StringType()
