"""XML readers implemented as Arrow UDFs.

``from_xml`` is unsuitable for external messages: it accepts trailing content and multiple roots, and
without a schema it turns ``007`` into 7. These readers parse each document once with the standard
library's C parser and return its content without further processing.

Every reader returns a struct whose first field is ``error``. It is null for a valid document: valid
UTF-8 regardless of the declared encoding, and well-formed XML without a DOCTYPE. Otherwise it holds a
``reason`` (null, encoding, empty, doctype or malformed) and a ``detail``, and the other fields are null.
"""

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from leafline.functions.layout import FlatField

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Python objects use far more memory than the XML, so convert results to Arrow after about this many input bytes.
_BATCH_BYTES = 2**19

_TEXT_TYPE = StringType()
_ERROR_SCHEMA = StructType().add("reason", _TEXT_TYPE).add("detail", _TEXT_TYPE)
_NODE_SCHEMA = (
    StructType()
    .add("location", _TEXT_TYPE)
    .add("kind", _TEXT_TYPE)
    .add("position", "integer")
    .add("value", _TEXT_TYPE)
)

_ELEMENT_PROPERTIES = {
    "text": (
        _TEXT_TYPE,
        lambda entries: [element.text or None for _, element in entries],
    ),
    "tail": (_TEXT_TYPE, lambda entries: [element.tail for _, element in entries]),
    "childless": (
        BooleanType(),
        lambda entries: [not len(element) for _, element in entries],
    ),
    "attributes": (
        IntegerType(),
        lambda entries: [len(element.keys()) for _, element in entries],
    ),
    "last": (BooleanType(), lambda entries: _flag_last_per_path(entries)),
}


def check_xml(payload: Column) -> Column:
    """Validate the payload and return ``struct<error>``. This is the cheapest reader, as it builds no tree."""
    return _apply_xml_reader(payload, {}, _check_well_formed)


def normalize_xml(payload: Column) -> Column:
    """Return ``struct<error, normalized>`` with the root element reserialized in a consistent format."""
    return _apply_xml_reader(
        payload, {"normalized": _TEXT_TYPE}, lambda text: (_reserialize(text),)
    )


def read_declared_fields(
    payload: Column, fields: Sequence[FlatField], sep: str = "_"
) -> Column:
    """Return ``struct<error, root, record>`` with the root tag and the declared fields as strings."""
    read_record = _make_record_reader(fields, sep)

    def read_document(text: str) -> tuple:
        root = _parse(text)
        return root.tag, read_record(root)

    return _apply_xml_reader(
        payload,
        {"root": _TEXT_TYPE, "record": _build_record_schema(fields)},
        read_document,
    )


def read_elements(
    payload: Column,
    properties: Sequence[str] = (),
    sep: str = "_",
    include_repeats: bool = False,
) -> Column:
    """Return ``struct<error, root, path, *properties>``, using parallel arrays with one entry per element.

    The root comes first, with the path ``''``. Only the last element of each path is listed unless
    ``include_repeats`` is set. Request only the properties needed, since Spark can't prune inside a UDF:
    ``text`` (before the first child), ``tail`` (the text after the end tag), ``childless``,
    ``attributes`` (the attribute count) and ``last`` (no later element has this path).
    """
    extractors = [_ELEMENT_PROPERTIES[prop][1] for prop in properties]

    def read_document(text: str) -> tuple:
        root = _parse(text)
        entries = (
            list(_walk(root, sep))
            if include_repeats
            else dict(_walk(root, sep)).items()
        )
        return (
            root.tag,
            [path for path, _ in entries],
            *[extractor(entries) for extractor in extractors],
        )

    property_types = {
        prop: ArrayType(_ELEMENT_PROPERTIES[prop][0]) for prop in properties
    }
    return _apply_xml_reader(
        payload,
        {"root": _TEXT_TYPE, "path": ArrayType(_TEXT_TYPE), **property_types},
        read_document,
    )


def read_nodes(payload: Column) -> Column:
    """Return ``struct<error, nodes>`` listing every element, attribute and text node with a unique location."""
    return _apply_xml_reader(
        payload,
        {"nodes": ArrayType(_NODE_SCHEMA)},
        lambda text: (list(_iter_nodes(_parse(text))),),
    )


def read_json(payload: Column) -> Column:
    """Return ``struct<error, json>`` with the document converted to compact JSON with sorted keys."""
    return _apply_xml_reader(
        payload, {"json": _TEXT_TYPE}, lambda text: (_element_to_json(_parse(text)),)
    )


class _InvalidXmlError(Exception):
    """Raised for an invalid document, with the reason and detail as its arguments."""


def _apply_xml_reader(
    payload: Column,
    field_types: dict[str, DataType],
    read_document: Callable[[str], tuple],
) -> Column:
    result_type = StructType(
        [
            StructField(*field)
            for field in {"error": _ERROR_SCHEMA, **field_types}.items()
        ]
    )
    arrow_type = to_arrow_type(result_type)
    null_fields = (None,) * len(field_types)

    def try_read(document: bytes | None) -> tuple:
        try:
            return None, *read_document(_decode(document))
        except _InvalidXmlError as validation_error:
            return validation_error.args, *null_fields
        except UnicodeDecodeError as error:
            return ("encoding", f"invalid UTF-8 at byte {error.start}"), *null_fields
        except (ElementTree.ParseError, expat.ExpatError) as error:
            return ("malformed", str(error)), *null_fields

    @F.arrow_udf(result_type)
    def read_xml(documents: pa.Array) -> pa.Array:
        encoded = documents.dictionary_encode(null_encoding="encode")
        unique_payloads = encoded.dictionary
        batches = np.array_split(
            unique_payloads.to_numpy(zero_copy_only=False),
            unique_payloads.nbytes // _BATCH_BYTES + 1,
        )
        results = pa.concat_arrays(
            [pa.array(list(map(try_read, batch)), arrow_type) for batch in batches]
        )
        return results.take(encoded.indices)

    # Mark the UDF nondeterministic, or Spark inlines it into filters on its result and parses twice.
    return read_xml.asNondeterministic()(payload.cast("binary"))


def _decode(document: bytes | None) -> str:
    if document is None:
        raise _InvalidXmlError("null", "there is no payload")
    text = document.decode()
    if not text.lstrip(" \t\r\n"):
        raise _InvalidXmlError("empty", "the payload is empty or only white space")
    if "\0" in text[:2]:
        raise _InvalidXmlError("malformed", "the payload starts like UTF-16 text")
    return text


def _reject_doctype(name: str, *_) -> None:
    raise _InvalidXmlError("doctype", f"the document declares DOCTYPE {name}")


def _check_well_formed(text: str) -> tuple:
    parser = expat.ParserCreate(namespace_separator="}")
    parser.StartDoctypeDeclHandler = _reject_doctype
    parser.Parse(text, True)
    return ()


def _parse(text: str) -> Element:
    if "<!DOCTYPE" in text:
        _check_well_formed(text)
    return ElementTree.fromstring(text)


def _reserialize(text: str) -> str:
    root = _parse(text)
    original_limit = sys.getrecursionlimit()
    # The serializer recurses once per nesting level, and each level takes several characters of input.
    sys.setrecursionlimit(original_limit + len(text) // 4)
    try:
        return ElementTree.tostring(root, encoding="unicode")
    finally:
        sys.setrecursionlimit(original_limit)


def _walk(root: Element, sep: str) -> Iterator[tuple[str, Element]]:
    """Yield ``(path, element)`` pairs in document order, iteratively to avoid the recursion limit."""
    yield "", root
    stack = [("", iter(root))]
    while stack:
        prefix, children = stack[-1]
        for child in children:
            path = prefix + child.tag
            yield path, child
            if len(child):
                stack.append((path + sep, iter(child)))
                break
        else:
            stack.pop()


def _flag_last_per_path(entries: Sequence[tuple[str, Element]]) -> list[bool]:
    last_by_path = dict(entries)
    return [last_by_path[path] is element for path, element in entries]


def _build_record_schema(fields: Sequence[FlatField]) -> StructType:
    types = [
        ArrayType(_build_record_schema(field.items)) if field.items else _TEXT_TYPE
        for field in fields
    ]
    return StructType(
        [StructField(field.name, data_type) for field, data_type in zip(fields, types)]
    )


def _make_record_reader(
    fields: Sequence[FlatField], sep: str
) -> Callable[[Element], tuple]:
    field_specs = [
        (
            sep.join(f.tags),
            f.attribute,
            f.tags,
            f.items and _make_record_reader(f.items, sep),
        )
        for f in fields
    ]
    path_prefixes = {path[:end] for path, *_ in field_specs for end in range(len(path))}

    def index_elements(
        parent: Element, prefix: str, last_by_path: dict[str, Element]
    ) -> None:
        for child in parent:
            path = prefix + child.tag
            last_by_path[path] = child
            if path in path_prefixes:
                index_elements(child, path + sep, last_by_path)

    def read_record(parent: Element) -> tuple:
        last_by_path, values = {"": parent}, []
        index_elements(parent, "", last_by_path)
        for path, attribute, tags, read_item in field_specs:
            if read_item:
                items = [parent]
                for tag in tags:
                    items = [
                        child for item in items for child in item if child.tag == tag
                    ]
                values.append([read_item(item) for item in items])
            elif path not in last_by_path:
                values.append(None)
            else:
                values.append(
                    last_by_path[path].get(attribute)
                    if attribute
                    else last_by_path[path].text or None
                )
        return tuple(values)

    return read_record


def _iter_nodes(root: Element) -> Iterator[tuple]:
    stack = [(root, f"/{root.tag}[1]", 1)]
    while stack:
        node, location, position = stack.pop()
        if isinstance(node, str):
            yield location, "text", position, node
            continue
        yield location, "element", position, None
        for name, value in node.items():
            yield f"{location}/@{name}", "attribute", None, value
        child_nodes = [("#text", node.text)] if node.text else []
        for child in node:
            child_nodes += (
                [(child.tag, child), ("#text", child.tail)]
                if child.tail
                else [(child.tag, child)]
            )
        name_counts: dict[str, int] = {}
        for child_position, (name, child_node) in enumerate(child_nodes, 1):
            name_counts[name] = name_counts.get(name, 0) + 1
            stack.append(
                (child_node, f"{location}/{name}[{name_counts[name]}]", child_position)
            )


def _element_to_json(root: Element) -> str:
    """Serialize an element tree to JSON bottom-up, iteratively to avoid the recursion limit."""
    encode = json.JSONEncoder(ensure_ascii=False).encode
    json_by_element = {}
    for element in reversed(list(root.iter())):
        text = "".join([element.text or "", *[child.tail or "" for child in element]])
        members = {f"@{name}": [encode(value)] for name, value in element.items()}
        for child in element:
            members.setdefault(child.tag, []).append(json_by_element.pop(child))
        if members and text.strip(" \t\r\n"):
            members["#text"] = [encode(text)]
        values = {
            name: items[0] if len(items) == 1 else f"[{','.join(items)}]"
            for name, items in members.items()
        }
        members_json = ",".join(
            f"{encode(name)}:{values[name]}" for name in sorted(values)
        )
        json_by_element[element] = (
            f"{{{members_json}}}" if members else encode(text or None)
        )
    return f"{{{encode(root.tag)}:{json_by_element[root]}}}"
