import re
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal

from leafline.plans import documents
from tests.support.odd_tables import SCHEMAS
from tests.support.plain_xml import isbn, real_date, strip_whitespace, why_bad
from tests.support.tables import assert_same_rows, group_by_key

POSITION_DDL = "partition_id bigint, msg_offset bigint"
RECORD_DDL = "title string, author_fname string, author_lname string"


def test_decode_payload(tables):
    rows = tables.run(
        documents.decode_payload,
        f"{POSITION_DDL}, xml_content string, valid_utf8 boolean, payload_bytes bigint",
    )
    assert_same_rows(rows, tables.sql(documents.DECODED_PAYLOADS_SQL))


def test_trim_strings(tables):
    assert_same_rows(
        tables.run(documents.trim_strings, SCHEMAS["book_rows"]),
        tables.sql(documents.TRIMMED_BOOKS_SQL),
    )


def test_stamp_arrival_time(tables):
    start_time = datetime.now(UTC)
    schema = f"{POSITION_DDL}, processing_time timestamp, year int, month int, day int, hour int, clock_time timestamp"
    rows = tables.run(documents.stamp_arrival_time, schema)
    expected = [
        (*m.position, m.processing_time, *m.processing_time.timetuple()[:4])
        for m in tables.log
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    timestamps = {row[-1] for row in rows}
    assert len(timestamps) <= 1 and all(
        start_time <= timestamp <= datetime.now(UTC) for timestamp in timestamps
    )


def _normalize_xml(root):
    prefixes = {}

    def to_prefixed_name(qualified_name):
        uri, _, local_name = qualified_name.removeprefix("{").rpartition("}")
        if uri == "http://www.w3.org/XML/1998/namespace":
            return f"xml:{local_name}"
        return (
            f"{prefixes.setdefault(uri, f'ns{len(prefixes)}')}:{local_name}"
            if uri
            else local_name
        )

    def escape(text, extra_entities=()):
        return text.translate(
            str.maketrans(
                {"&": "&amp;", "<": "&lt;", ">": "&gt;", **dict(extra_entities)}
            )
        )

    def serialize(node):
        if isinstance(node, str):
            return escape(node)
        tag, attribute_entities = to_prefixed_name(node.tag), {
            '"': "&quot;",
            "\n": "&#10;",
            "\r": "&#13;",
            "\t": "&#09;",
        }
        attributes = "".join(
            f' {to_prefixed_name(key)}="{escape(value, attribute_entities)}"'
            for key, value in node.attributes.items()
        )
        content = "".join(map(serialize, node.content))
        return (
            f"<{tag}{attributes}>{content}</{tag}>"
            if content
            else f"<{tag}{attributes} />"
        )

    body = serialize(root)
    tag_name_end = len(to_prefixed_name(root.tag)) + 1
    declarations = "".join(
        f' xmlns:{prefixes[uri]}="{uri}"' for uri in sorted(prefixes, key=prefixes.get)
    )
    return body[:tag_name_end] + declarations + body[tag_name_end:]


def test_xml_normalize(tables):
    rows = tables.run(documents.xml_normalize, "message_id bigint, normalized string")
    assert_same_rows(
        rows,
        [
            (message_id, doc and _normalize_xml(doc))
            for message_id, doc in tables.all_documents.items()
        ],
    )


def test_xml_quarantine_bad(tables):
    rows = tables.run(
        documents.xml_quarantine_bad,
        f"{POSITION_DDL}, msg_key string, reason string, detail string",
    )
    assert_same_rows(
        [row[:-1] for row in rows],
        [
            (*m.position, m.msg_key, why_bad(m.msg_value))
            for m in tables.log
            if not m.doc
        ],
    )
    assert all(row[-1] for row in rows)


def test_xml_flatten_paths(tables):
    rows = tables.run(
        documents.xml_flatten_paths, "message_id bigint, path string, value string"
    )
    assert_same_rows(
        rows,
        [
            (message_id, *entry)
            for message_id, doc in tables.documents.items()
            for entry in doc.values().items()
        ],
    )


def test_xml_flatten_inferred(tables):
    rows = tables.run(
        documents.xml_flatten_inferred,
        "message_id bigint, path string, position int, value string",
    )
    fields = [
        (message_id, *field)
        for message_id, doc in tables.documents.items()
        for field in doc.fields().items()
    ]
    columns = sorted({path for _, path, _ in fields})
    assert_same_rows(
        rows,
        [
            (message_id, path, columns.index(path) + 1, value)
            for message_id, path, value in fields
            if value
        ],
    )


def _list_nodes(node, location, position):
    if isinstance(node, str):
        return [(location, "text", position, node)]
    rows = [(location, "element", position, None)]
    tag_counts = Counter()
    rows += [
        (f"{location}/@{name}", "attribute", None, value)
        for name, value in node.attributes.items()
    ]
    for child_position, child in enumerate(node.content, 1):
        name = getattr(child, "tag", "#text")
        tag_counts[name] += 1
        rows += _list_nodes(
            child, f"{location}/{name}[{tag_counts[name]}]", child_position
        )
    return rows


def test_xml_flatten_lossless(tables):
    schema = (
        "message_id bigint, location string, kind string, position int, value string"
    )
    expected = [
        (message_id, *node)
        for message_id, doc in tables.documents.items()
        for node in _list_nodes(doc, f"/{doc.tag}[1]", 1)
    ]
    assert_same_rows(tables.run(documents.xml_flatten_lossless, schema), expected)


def test_xml_flatten_declared(tables):
    rows = tables.run(
        documents.xml_flatten_declared, f"{POSITION_DDL}, good boolean, {RECORD_DDL}"
    )
    assert_same_rows(
        rows,
        [
            (*m.position, bool(m.doc), *(m.doc.record() if m.doc else [None] * 3))
            for m in tables.log
        ],
    )


def _parse_typed_fields(doc):
    values = doc.values()
    pages, price, published = raw_values = [
        strip_whitespace(values.get(path)) for path in ("pages", "price", "published")
    ]
    pages = (
        int(pages)
        if re.fullmatch("-?[0-9]+", pages) and -(2**31) <= int(pages) < 2**31
        else None
    )
    price = (
        Decimal(price) if re.fullmatch(r"-?[0-9]{1,7}(\.[0-9]{1,2})?", price) else None
    )
    published = real_date(published)
    currency = (
        dict(doc.elements())["price"].attributes.get("currency")
        if "price" in values
        else None
    )
    invalid_count = sum(
        bool(text) and value is None
        for text, value in zip(raw_values, (pages, price, published))
    )
    return values.get("isbn"), pages, price, currency, published, invalid_count


def test_xml_flatten_typed(tables):
    schema = f"{POSITION_DDL}, isbn string, pages int, price decimal(9,2), currency string, published date, n_invalid int"
    assert_same_rows(
        tables.run(documents.xml_flatten_typed, schema),
        [(*m.position, *_parse_typed_fields(m.doc)) for m in tables.good],
    )


def test_xml_repeated_to_rows(tables):
    rows = tables.run(
        documents.xml_repeated_to_rows,
        f"{POSITION_DDL}, position int, shop string, price string, stock string",
    )
    expected = []
    for message in tables.good:
        offers = [
            offer
            for group in message.doc.named("offers")
            for offer in group.named("offer")
        ]
        for position, offer in enumerate(offers, 1):
            values = offer.values()
            expected.append(
                (
                    *message.position,
                    position,
                    offer.attributes.get("shop"),
                    values.get("price"),
                    values.get("stock"),
                )
            )
    assert_same_rows(rows, expected)


def test_xml_split_envelopes(tables):
    rows = tables.run(
        documents.xml_split_envelopes, f"message_id bigint, position int, {RECORD_DDL}"
    )
    expected = []
    for message_id, doc in tables.documents.items():
        books = {"catalog": doc.named("book"), "book": [doc]}.get(doc.tag, [])
        expected += [
            (message_id, position, *book.record())
            for position, book in enumerate(books, 1)
        ]
    assert_same_rows(rows, expected)


def test_xml_flatten_prefixed(tables):
    prefixed_fields = [
        f"{prefix}_{field}"
        for prefix in ("first", "latest")
        for field in RECORD_DDL.split(", ")
    ]
    rows = tables.run(
        documents.xml_flatten_prefixed,
        ", ".join(["book_id bigint, title string", *prefixed_fields]),
    )
    records_by_isbn = group_by_key(
        (isbn(m.doc.values().get("isbn")), m.doc.record()) for m in tables.good
    )
    null_records = [(None,) * 3]
    joined = (
        (row, records_by_isbn.get(isbn(row.isbn) or "none", null_records))
        for row in tables.rows("book_rows")
    )
    assert_same_rows(
        rows,
        [
            (row.book_id, row.title, *records[0], *records[-1])
            for row, records in joined
        ],
    )
