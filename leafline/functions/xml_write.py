"""Column expressions that serialize typed values to XML entirely in the JVM.

``to_xml`` adds whitespace, truncates timestamps to milliseconds and fails the job on a single control
character, so the XML is built with string functions instead.
"""

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from leafline.functions.layout import ATTRIBUTE_PREFIX, TEXT_FIELD
from leafline.functions.text import XML_FORBIDDEN
from leafline.functions.typed import to_text

# Characters that a parser would treat as markup or normalize. The ampersand must be escaped first.
_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_ATTRIBUTE_ESCAPES = {**_TEXT_ESCAPES, '"': "&quot;", "\n": "&#10;", "\t": "&#09;"}

_XML_NAME_PATTERN = re.compile(r"[^\W\d][\w.-]*")


def to_xml_element(
    tag: str, value: Column, data_type: DataType, trailing_xml: Column | None = None
) -> Column:
    """Serialize a value as an XML element. Null input returns null, so the parent omits the element.

    Struct fields become child elements, except that `@name` becomes an attribute and `#text` becomes the
    element's text. Arrays repeat the element for each non-null item. ``trailing_xml`` is already
    serialized XML to append after a struct's children.
    """
    _validate_xml_name(tag)
    if isinstance(data_type, ArrayType):
        return F.array_join(
            F.transform(
                value, lambda item: to_xml_element(tag, item, data_type.elementType)
            ),
            "",
        )
    if not isinstance(data_type, StructType):
        return wrap_in_tag(tag, _escape_value(value, data_type, _TEXT_ESCAPES))
    attributes, content = [], []
    for field in data_type:
        field_value = value.getField(field.name)
        if field.name.startswith(ATTRIBUTE_PREFIX):
            attributes.append(
                _format_attribute(
                    field.name.removeprefix(ATTRIBUTE_PREFIX),
                    field_value,
                    field.dataType,
                )
            )
        elif field.name == TEXT_FIELD:
            content.insert(0, _escape_value(field_value, field.dataType, _TEXT_ESCAPES))
        else:
            content.append(to_xml_element(field.name, field_value, field.dataType))
    if trailing_xml is not None:
        content.append(trailing_xml)
    markup = F.concat_ws(
        "", F.lit(f"<{tag}"), *attributes, F.lit(">"), *content, F.lit(f"</{tag}>")
    )
    return F.when(value.isNotNull(), markup)


def wrap_in_tag(tag: str, markup: Column) -> Column:
    """Wrap already serialized XML in a start and end tag."""
    _validate_xml_name(tag)
    return F.concat(F.lit(f"<{tag}>"), markup, F.lit(f"</{tag}>"))


def is_xml_serializable(value: Column, data_type: DataType) -> Column:
    """Return whether every string in a value is valid UTF-8 and contains only characters allowed in XML."""
    if isinstance(data_type, StructType):
        return reduce(
            and_,
            [
                is_xml_serializable(value[field.name], field.dataType)
                for field in data_type
            ],
            F.lit(True),
        )
    if isinstance(data_type, ArrayType):
        return value.isNull() | F.forall(
            value, lambda item: is_xml_serializable(item, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        return value.isNull() | (F.is_valid_utf8(value) & ~value.rlike(XML_FORBIDDEN))
    return F.lit(True)


def _format_attribute(name: str, value: Column, data_type: DataType) -> Column:
    _validate_xml_name(name)
    return F.concat(
        F.lit(f' {name}="'),
        _escape_value(value, data_type, _ATTRIBUTE_ESCAPES),
        F.lit('"'),
    )


def _escape_value(
    value: Column, data_type: DataType, escapes: dict[str, str]
) -> Column:
    if not isinstance(data_type, StringType):
        return to_text(value, data_type)
    for character, escape in escapes.items():
        value = F.replace(value, F.lit(character), F.lit(escape))
    return value


def _validate_xml_name(name: str) -> None:
    if not _XML_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a valid XML name")
