"""A simple, unoptimized reference XML parser used to verify the library's readers."""

import re
from dataclasses import dataclass
from datetime import date
from xml.parsers import expat

XML_WHITESPACE = " \t\r\n"
RECORD_FIELDS = ("title", "author_fname", "author_lname")
FORBIDDEN_XML_CHARS = re.compile(
    "[\x00-\x08\x0b\x0c\x0e-\x1f%s%s]" % (chr(0xFFFE), chr(0xFFFF))
)


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    content: list

    @property
    def children(self):
        return [part for part in self.content if isinstance(part, Node)]

    @property
    def text(self):
        return (
            self.content[0]
            if self.content and isinstance(self.content[0], str)
            else None
        )

    def named(self, tag):
        return [child for child in self.children if child.tag == tag]

    def routes(self, segments=()):
        yield segments, self
        for child in self.children:
            yield from child.routes((*segments, child.tag))

    def elements(self):
        return [("_".join(segments), node) for segments, node in self.routes()]

    def paths(self):
        return {path for path, _ in self.elements()} - {""}

    def values(self):
        return {path: node.text for path, node in self.elements()}

    def fields(self):
        last_node_by_path = dict(self.elements())
        return {
            path: node.text
            for path, node in last_node_by_path.items()
            if (path and not node.children) or strip_whitespace(node.text)
        }

    def record(self):
        return tuple(map(self.values().get, RECORD_FIELDS))


def why_bad(payload):
    """Return the reason a payload is invalid, or None if it is valid."""
    if payload is None:
        return "null"
    try:
        text = payload if isinstance(payload, str) else payload.decode()
    except UnicodeDecodeError:
        return "encoding"
    if not text.strip(XML_WHITESPACE):
        return "empty"
    doctypes = []
    parser = expat.ParserCreate("utf-8", "\x01")
    parser.StartDoctypeDeclHandler = lambda *declaration: doctypes.append(declaration)
    try:
        parser.Parse(text.replace("\0", "\x01").encode(), True)
    except expat.ExpatError:
        return "doctype" if doctypes else "malformed"
    return "doctype" if doctypes else None


def parse(payload):
    """Parse a payload and return its root node, or None if the payload is invalid."""
    if why_bad(payload):
        return None
    stack = [Node("", {}, [])]
    parser = expat.ParserCreate("utf-8", "\x01")

    def handle_start_element(tag, attributes):
        node = Node(
            _to_clark_notation(tag),
            {_to_clark_notation(name): value for name, value in attributes.items()},
            [],
        )
        stack[-1].content.append(node)
        stack.append(node)

    def handle_text(data):
        content = stack[-1].content
        content.append(
            content.pop() + data if content and isinstance(content[-1], str) else data
        )

    parser.StartElementHandler, parser.CharacterDataHandler = (
        handle_start_element,
        handle_text,
    )
    parser.EndElementHandler = lambda tag: stack.pop()
    parser.Parse(payload, True)
    return stack[0].children[0]


def strip_whitespace(text):
    return (text or "").strip(XML_WHITESPACE)


def trim_values(values):
    return tuple(value and value.strip(" ") for value in values)


def isbn(text):
    digits = re.sub("[^0-9]", "", text or "")
    return digits if digits.strip("0") else None


def real_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def _to_clark_notation(expanded_name):
    return (
        "{" + expanded_name.replace("\x01", "}")
        if "\x01" in expanded_name
        else expanded_name
    )
