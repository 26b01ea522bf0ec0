"""Extract declared fields from truncated or incorrectly nested XML, matching on full paths."""

import re
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches a run of text, a start or end tag, or any other markup (possibly incomplete).
_TOKEN_PATTERN = re.compile(
    r"(?P<text>(?:[^<]++|<!\[CDATA\[.*?\]\]>)++)|<(?P<end>/)?(?P<tag>[^\s<>/!?]++)[^<>]*+>|<!\[CDATA\[.*|<[^<>]*+>?",
    re.DOTALL,
)
_TAG_START_PATTERN = re.compile(r"</|<[^\W\d]")


def salvage_fields(text: Column, paths: Sequence[str], item_tag: str) -> Column:
    """Extract each path's raw leading text for every record, or null if that text may be truncated.

    The root element and each of its ``item_tag`` children count as records. Records with no values are omitted.
    """

    @F.arrow_udf("array<array<string>>")
    def salvage(texts: pa.Array) -> pa.Array:
        records = [
            _scan_records(document or "", paths, item_tag)
            for document in texts.to_pylist()
        ]
        return pa.array(records, pa.list_(pa.list_(pa.string())))

    return salvage.asNondeterministic()(text)


def _scan_records(
    text: str, paths: Sequence[str], item_tag: str
) -> list[list[str | None]]:
    tokens = list(_TOKEN_PATTERN.finditer(text))
    end_indices, implicitly_closed = _match_tags(tokens)
    records, open_elements = [], []
    for index, token in enumerate(tokens):
        while open_elements and open_elements[-1][0] <= index:
            open_elements.pop()
        if index not in end_indices:
            continue
        if not open_elements or (len(open_elements) == 1 and token["tag"] == item_tag):
            records.append({})
            open_elements.append((end_indices[index], "", records[-1]))
            continue
        _, parent_path, record = open_elements[-1]
        path = f"{parent_path}_{token['tag']}" if parent_path else token["tag"]
        if (
            index in implicitly_closed
            and parent_path in paths
            and not record.get(parent_path)
        ):
            # An unclosed tag, such as <br>, precedes the field's text, so assign the text to the parent.
            path = parent_path
        if end_indices[index] == len(tokens):
            # This element is truncated. Its missing content may have overridden an earlier element with the same path.
            for stale_path in [name for name in record if name.startswith(f"{path}_")]:
                del record[stale_path]
        if path in paths:
            record[path] = (
                _get_leading_text(tokens[index + 1 : index + 3])
                if end_indices[index] > index
                else None
            )
        # Fields are leaves, so an unclosed field ends at the next tag. Any other element may have children.
        if not (index in implicitly_closed and path in paths and record[path]):
            open_elements.append((end_indices[index], path, record))
    return [
        [record.get(path) for path in paths]
        for record in records
        if any(record.values())
    ]


def _match_tags(tokens: Sequence[re.Match]) -> tuple[dict[int, int], set[int]]:
    """Return each element's end index by start index, and the elements closed only by an ancestor's end tag."""
    end_indices, implicitly_closed, stack = {}, set(), []
    for index, token in enumerate(tokens):
        if token["tag"] and not token["end"]:
            end_indices[index] = index if token[0].endswith("/>") else len(tokens)
            stack += [index] * (end_indices[index] > index)
        elif token["tag"] and any(
            tokens[start]["tag"] == token["tag"] for start in reversed(stack)
        ):
            while tokens[stack[-1]]["tag"] != token["tag"]:
                implicitly_closed.add(stack[-1])
                end_indices[stack.pop()] = index
            end_indices[stack.pop()] = index
    return end_indices, implicitly_closed


def _get_leading_text(next_tokens: Sequence[re.Match]) -> str | None:
    return (
        next_tokens[0]["text"]
        if len(next_tokens) == 2 and _TAG_START_PATTERN.match(next_tokens[1][0])
        else None
    )
