"""Small edge-case tables covering nulls, ties, boundary values, a hot key and every kind of invalid payload.

All data is synthetic, including the deliberately corrupted documents.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

BOM, NO_BREAK_SPACE = chr(0xFEFF), chr(0xA0)

GOOD_DOCUMENTS = [
    "<book/>",
    "<book> </book>",
    "<notice>text in the root</notice>",
    "<book><title/></book>",
    "<book><title>   </title></book>",
    "<book><title>null</title></book>",
    "<book><author><fname>Same</fname></author></book>",
    "<book><author><lname>Same</lname></author></book>",
    "<book>\n  <title> Padded </title>\n  <author>\n    <fname>\tA\n</fname>\n  </author>\n</book>",
    "<book><title>1</title><title>2</title><title></title></book>",
    "<book><author><fname>1</fname><lname>2</lname></author><author><fname>3</fname></author></book>",
    "<book><author_fname>flat</author_fname><author><fname>nested</fname></author></book>",
    "<book><author><fname>nested</fname></author><author_fname>flat</author_fname></book>",
    "<book><author/><author><lname>L</lname></author><tag><x/></tag><tag/></book>",
    "<book><title>p<i>q</i>r</title>tail</book>",
    "<book><title>a<!-- DOCTYPE -->b<?pi x?>c<![CDATA[<d>]]>&amp;&#65;&#13;\r\ne</title></book>",
    "<!-- <!DOCTYPE book> --><book><title><![CDATA[<!DOCTYPE x>]]></title></book>",
    BOM
    + '<?xml version="1.0" encoding="ISO-8859-1"?><book><title>Größe 書 😀</title></book>',
    '<book xmlns="urn:x"><title>spaced</title><author><fname>F</fname></author></book>',
    '<book xmlns:n="http://e.example/v1.0" xmlns:unused="urn:u" n:a="1" xml:lang="en"><n:title>x</n:title></book>',
    '<book q="&quot;&#10;&#9;&#13;&lt;>"><Title>cased</Title><TITLE>loud</TITLE><title>plain</title></book>',
    "<book><year>2020</year><Hour>3</Hour><processing_time>t</processing_time></book>",
    "<book><date_partition>d</date_partition></book>",
    "<book><message_id>m</message_id><fields>f</fields><value>v</value><path>p</path><_text>t</_text></book>",
    "<book><xml_error>e</xml_error><record>r</record><topic>t</topic><date>d</date><position>1</position></book>",
    "<stock><isbn>007</isbn><on-hand> 12 </on-hand><bin.code>0370</bin.code><reorder>true</reorder><größe/></stock>",
    "<stock><isbn>1</isbn><on-hand>1.5</on-hand><bin.code/><reorder>True</reorder><GRÖSSE>1</GRÖSSE></stock>",
    "<shipment><number>1234567890123456789</number><sent>2025-02-29</sent><ship><to>a</to></ship></shipment>",
    "<shipment><number>-5</number><sent>0000-01-01</sent><ship_to>b</ship_to><weight>1e3</weight></shipment>",
    "<types><b>true</b><i>-0</i><d>1</d><d>0.50</d><t>2024-02-29</t><t> </t><s>01</s><e/></types>",
    "<catalog/>",
    "<catalog><book><title>A</title></book><book/><shelf><book><title>deep</title></book></shelf><book/></catalog>",
    "<catalog><book><author><lname>L</lname></author><book><title>inner</title></book></book></catalog>",
    "<book><title>outer</title><book><title>inner</title></book></book>",
    '<book><pages> 007 </pages><price currency="">-1.5</price><published>2024-02-29</published></book>',
    '<book><pages>2147483648</pages><price currency="EUR">1</price><price>1.005</price>'
    "<published>2024-1-1</published></book>",
    "<book><pages>+1</pages><price>12345678</price><published>2023-02-29</published></book>",
    "<book><pages>-2147483648</pages><price>.5</price><published>\n</published></book>",
    "<book><pages>٣</pages><price>9999999.99\n</price><published>2024-01-01T00</published></book>",
    '<book><offers><offer shop=" a "><price>1</price><price> 2</price></offer><offer/></offers>'
    "<offers><offer><stock>3</stock></offer></offers><offers_offer><price>no</price></offers_offer></book>",
    "<book>" + "<s>" * 45 + "deep" + "</s>" * 45 + "</book>",
    "<book><title>" + "long " * 20_000 + "</title></book>",
]

BAD_DOCUMENTS = [
    None,
    "",
    " \r\n\t",
    BOM,
    '{"title": "no markup"}',
    "<book><title>Cut off</title><author><fname>Hal",
    "<book><title>Twin 1</title><author><fna",
    "<book><title><br>Stray</title><author><fname>F</fname><lname>L</lname></author></book>",
    "<book><title>Crossed<author></title><fname>F</fname></author></book>",
    "<book><title>Q & A &nbsp; &#x41; &#X41; &amp;</title></book>",
    "<book><title>bell\x07</title></book>",
    "<book><title>&#7;</title></book>",
    "<book><title>x</title></book>junk",
    "<book><title>x</title></book><book/>",
    "<book><u:title>unbound</u:title></book>",
    '<book a="1" a="2"/>',
    ' <?xml version="1.0"?><book><title>late declaration</title></book>',
    "<!DOCTYPE book><book><title>t</title></book>",
    '<!DOCTYPE b [<!ENTITY e SYSTEM "file:///nowhere">]><book><title>&e;</title>',
    "junk<!DOCTYPE book><book/>",
    "> <",
]

BAD_BYTES = [
    "<book><title>Émile</title></book>".encode("latin-1"),
    "<book><title>wide</title></book>".encode("utf-16-le"),
    "<book><title>wide</title></book>".encode("utf-16"),
    b"<book><title>\xed\xa0\x80</title></book>",
    b"<book><title>\xc0\xaf</title></book>",
    b"\x1f\x8b\x08\x00<\xff>",
]

TEXTS = [
    None,
    "",
    "  ",
    "Ash",
    " Ash ",
    "ash",
    "\tAsh\n",
    NO_BREAK_SPACE + "Ash",
    'A & <B> "C"\r\n',
    "書",
    "]]>",
]

SCHEMAS = {
    "topic_records": "msg_key string, msg_value binary, topic string, partition_id bigint, msg_offset bigint, "
    "msg_time timestamp, time_type int, processing_time timestamp",
    "offset_commits": "consumer_group string, partition_id bigint, next_offset bigint, committed_at timestamp",
    "xml_messages": "message_id bigint, xml_content string, created_at timestamp",
    "book_rows": "book_id bigint, title string, author struct<fname: string, lname: string>, isbn string, "
    "page_count int, price decimal(9,2), published date, in_print boolean, subjects array<string>, blurb string, "
    "updated_at timestamp",
    "book_offers": "offer_id bigint, book_id bigint, shop string, price decimal(9,2), stock int",
    "raw_zone": "title string, author_fname string, author_lname string, processing_time timestamp, "
    "zone_year int, zone_month int, zone_day int, zone_hour int",
    "processed_zone": "title string, author_fname string, author_lname string, processing_time timestamp, "
    "zone_hour int, date_partition date",
    "declared_fields": "schema_label string, field_pos int, field_name string, field_type string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_mktsegment string",
    "orders": "o_orderkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_quantity double, l_extendedprice double, "
    "l_shipdate timestamp_ntz",
}

_START = datetime(2025, 1, 30, 22, tzinfo=UTC)
_TICK = timedelta(microseconds=1)


def write_edge_case_tables(folder, empty=False, seed=7):
    rng = random.Random(seed)
    topic_log = _log(rng)
    raw_rows = _make_raw_zone(rng)
    rows_by_table = {
        "topic_records": topic_log,
        "offset_commits": _make_commits(rng, topic_log),
        "xml_messages": [
            (i, text, None)
            for i, text in enumerate(
                GOOD_DOCUMENTS + BAD_DOCUMENTS + GOOD_DOCUMENTS[8:16]
            )
        ],
        "book_rows": _make_books(rng, topic_log),
        "book_offers": _make_offers(rng),
        "raw_zone": raw_rows,
        "processed_zone": _make_processed_zone(rng, raw_rows),
        "declared_fields": _make_declared_fields(),
        "customer": [
            (i, _text(rng), rng.choice([None, -1, 7]), _text(rng)) for i in range(60)
        ],
        **_make_order_tables(rng),
    }
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(DataType.fromDDL(ddl))
        records = (
            []
            if empty
            else [
                dict(zip(schema.names, row))
                for row in rng.sample(rows_by_table[name], len(rows_by_table[name]))
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )


def _text(rng):
    return rng.choice(TEXTS * 3 + ["bell\x07", chr(0xFFFF)])


def _make_book_xml(**fields):
    return (
        "<book>"
        + "".join(
            f"<{tag}>{text}</{tag}>" for tag, text in fields.items() if text is not None
        )
        + "</book>"
    )


def _make_payloads(rng):
    documents = GOOD_DOCUMENTS + BAD_DOCUMENTS
    edition_isbns = rng.sample(range(100, 200), 45)
    documents += [
        _make_book_xml(isbn=new, replaces=old)
        for old, new in zip(edition_isbns, edition_isbns[1:])
    ]
    documents += [
        _make_book_xml(isbn=new, replaces=old)
        for new, old in [(1, 1), (2, 3), (3, 2), (4, 3), (5, "0-0"), (6, 999)]
    ]
    linked_isbns = rng.sample(range(990, 1020), 20)
    documents += [
        _make_book_xml(title=f"Twin {i}", author_lname="T", isbn=isbn)
        for i in range(19)
        for isbn in linked_isbns[i : i + 2]
    ]
    documents += [
        _make_book_xml(title=f"Tale of {i}", name=f" Tale of {i}", code=i)
        for i in range(22)
    ]
    for _ in range(90):
        documents.append(
            _make_book_xml(
                title=rng.choice(["Ash", " Ash", "Elm", " ", None]),
                author_fname=rng.choice(["Ash", None]),
                isbn=rng.choice(["7", "7", "0-7", "8", "9", "000", "n/a", None]),
                price=rng.choice(["1", "1 ", "2", None]),
                status=rng.choice(["withdrawn", "withdrawn ", "active", None]),
                replaces=rng.choice(["7", "8", "10", None, None]),
            )
        )
    documents += [_make_book_xml(title="Stuck", isbn=7)] * (len(documents) // 2)
    payloads = [
        None if text is None else text.encode() for text in documents
    ] + BAD_BYTES
    return rng.sample(payloads, len(payloads))


def _log(rng):
    arrival_gaps = [timedelta(0)] * 8 + [
        timedelta(minutes=1),
        timedelta(minutes=10),
        timedelta(minutes=10) + _TICK,
    ]
    delays = [
        timedelta(minutes=minutes) for minutes in (0, 0, 0, 1, 59, 60, 61, -15, 2400)
    ]
    messages = [
        (rng.choice(["hot", "hot", "Hot", "", None, "rare"]), payload)
        for payload in _make_payloads(rng)
    ]
    messages[100:100] = (
        [("burst", b"<bad")] * 5 + [("burst", b"<book/>")] * 20 + [(None, b"")] * 9
    )
    rows = []
    processing_time = _START
    offsets = {0: 65_530, 1: 2**32 - 9, 5: 0}
    for i, (key, payload) in enumerate(messages):
        processing_time += (
            timedelta(hours=23) if i % 150 == 149 else rng.choice(arrival_gaps)
        )
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += rng.choice([1] * 12 + [2, 70_000])
        topic = rng.choice(["books"] * 9 + ["Books"])
        event_time = (processing_time - rng.choice(delays)).replace(microsecond=0)
        rows.append(
            (
                key,
                payload,
                topic,
                partition,
                offsets[partition],
                event_time,
                0,
                processing_time,
            )
        )
    rows.append(
        (
            "late",
            b"<book><title/></book>",
            "books",
            6,
            1,
            processing_time,
            0,
            processing_time + timedelta(days=2),
        )
    )
    return rows


def _make_commits(rng, topic_log):
    rows = [
        ("raw_ingest", 9, 5, _START),
        ("expired", 0, 1, _START),
        ("ahead", 1, 2**40, _START),
    ]
    for _, _, _, partition, offset, *_ in rng.sample(
        [row for row in topic_log if row[3] < 5], 14
    ):
        commit = (
            rng.choice(["raw_ingest", "audit"]),
            partition,
            offset + rng.randrange(2),
            _START + rng.randrange(2) * _TICK,
        )
        rows += [commit] * rng.choice([1, 2])
    return rows


def _make_books(rng, topic_log):
    timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        datetime(2024, 11, 3, 4, 45, 0, 120_000, UTC),
    ]
    timestamps += [
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        datetime(2030, 1, 1, tzinfo=UTC),
    ]
    timestamps += [row[5] for row in topic_log[-40:]]
    return [
        (
            i - 3,
            _text(rng),
            rng.choice(
                [
                    None,
                    {"fname": _text(rng), "lname": None},
                    {"fname": "Ash", "lname": _text(rng)},
                ]
            ),
            rng.choice([None, "", "000", " 7", "0-7", "8", "9", "55", str(100 + i)]),
            rng.choice([None, -1, 300]),
            rng.choice(
                [None, Decimal("0.00"), Decimal("-0.50"), Decimal("9999999.99")]
            ),
            rng.choice([None, date(2024, 2, 29), date(987, 1, 1)]),
            rng.choice([None, True, False]),
            rng.choice([None, [], [None], [_text(rng), None, "x", "x"]]),
            _text(rng),
            rng.choice(timestamps[:5] * 4 + timestamps),
        )
        for i in range(80)
    ]


def _make_offers(rng):
    book_ids = [None, 999, *range(30), *[4] * 25]
    offers = [
        (
            offer_id,
            rng.choice(book_ids),
            rng.choice(TEXTS),
            rng.choice([None, Decimal("5.00")]),
            rng.choice([None, -2]),
        )
        for offer_id in rng.sample(range(-9_000, 9_000), 300)
    ]
    return offers + offers[:15] + [(10_000, 9, "bell\x07", None, None)]


def _make_raw_zone(rng):
    partitions = [
        (2024, 12, 29, 5),
        (2024, 12, 31, 17),
        (2024, 12, 31, 18),
        (2024, 12, 31, 23),
        (2024, 12, 32, 0),
    ]
    partitions += [
        (2024, 13, 1, 0),
        (2025, 1, 1, 0),
        (2025, 1, 1, 5),
        (2025, 1, 1, 6),
        (2025, 1, 1, 10),
        (2025, 1, 1, -1),
    ]
    partitions += [(2025, 1, 2, 9), (2025, 1, 10, 24), (2025, 2, 30, 1)]
    timestamps = [
        datetime(2024, 12, 29, 5, tzinfo=UTC) + timedelta(hours=hours) - _TICK
        for hours in (1, 60, 67, 73, 100)
    ]
    rows = [
        (
            rng.choice(TEXTS),
            rng.choice(TEXTS[:5]),
            None,
            rng.choice(timestamps),
            *rng.choice(partitions),
        )
        for _ in range(160)
    ]
    return rows + rows[:30] + [("Stuck", "S", "S", timestamps[2], 2025, 1, 1, 0)] * 90


def _make_processed_zone(rng, raw_rows):
    def to_processed_row(row):
        return (
            *[text and text.strip(" ") for text in row[:3]],
            row[3],
            row[7],
            date(*row[4:7]),
        )

    up_to_date_rows = [
        to_processed_row(row) for row in raw_rows if row[4:7] == (2024, 12, 29)
    ]
    untrimmed_rows = [
        (*row[:4], row[7], date(2024, 12, 31))
        for row in raw_rows
        if row[4:7] == (2024, 12, 31)
    ]
    partial_day_rows = [
        to_processed_row(row) for row in raw_rows if row[4:] == (2025, 1, 1, 0)
    ] * 2
    historical_rows = [
        (
            rng.choice(TEXTS),
            None,
            None,
            _START + rng.randrange(2) * _TICK,
            i % 12,
            date(2024, 12, 1),
        )
        for i in range(40)
    ]
    return (
        up_to_date_rows
        + untrimmed_rows
        + partial_day_rows
        + historical_rows
        + [("Clean", "C", "C", _START, 1, date(2024, 12, 2))]
    )


def _make_declared_fields():
    schemas = {
        "book": "title string|author_fname string|author_lname string",
        "stock": "isbn int|on-hand bigint|bin.code string|reorder boolean",
        "shipment": "number bigint|sent date|ship_to string|weight double",
        "Book": "Title string|title string|message_id string",
        "catalog": "book string|book_title string|Book_Title string",
        "export": "price double|page_count bigint|subjects array<string>",
        "nested": "author struct<fname:string,lname:string>|price decimal(9,2)",
    }
    return [
        (label, 1 + i // 2, *field.split())
        for label, fields in schemas.items()
        for i, field in enumerate(fields.split("|"))
    ]


def _make_order_tables(rng):
    doubles = [
        None,
        0.1,
        -0.0,
        1e-320,
        1.7e308,
        12345678.9,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(1500, 1, 1, 0, 0, 0, 120_000),
    ]
    order_keys = [*range(15), 99, *[3] * 8]
    line_items = [
        (
            rng.choice(order_keys),
            rng.choice([None, 1]),
            rng.choice([None, -(2**63)]),
            *rng.sample(doubles, 2),
            rng.choice(timestamps),
        )
        for _ in range(1500)
    ]
    return {
        "orders": [
            (order_key, rng.choice(doubles), rng.choice(timestamps))
            for order_key in range(20)
        ],
        "lineitem": line_items
        + line_items[:9]
        + [(16, None, None, None, None, None)] * 2
        + [(3, None, None, None, None, None)],
    }
