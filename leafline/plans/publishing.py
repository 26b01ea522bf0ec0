"""Encode table rows as XML and publish them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leafline.books import BOOK_SCHEMA, BOOK_TOPIC, RECORD, RECORD_SCHEMA
from leafline.functions.text import byte_length
from leafline.jobs.promote import backfill
from leafline.operators import encode
from leafline.operators.paging import page_by_hash, page_in_order
from leafline.plans.staging import Workspace
from leafline.runtime import materialize
from leafline.sources.tables import (
    read_repartitioned,
    read_table,
    row_location,
    repartition_small_scan,
    read_table_stream,
    table_path,
)
from leafline.sources.topics import FolderTopic
from leafline.streaming.ingest import IngestJob, declared_schema_flattener
from leafline.streaming.publish import publish_documents, publish_rows, relay_as_json

# Map order and line item column names to XML tags.
_ORDER_TAGS = {"o_orderkey": "key", "o_totalprice": "total", "o_orderdate": "placed"}
_LINE_TAGS = {
    "l_linenumber": "no",
    "l_partkey": "part",
    "l_quantity": "qty",
    "l_extendedprice": "price",
    "l_shipdate": "sent",
}


def _element_sql(tag: str, text: str) -> str:
    escaped = f"replace(replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(13), '&#13;')"
    return f"'<{tag}>' || {escaped} || '</{tag}>'"


_FITS_XML_SQL = (
    r"NOT regexp_matches(document, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]')"
)
_AUTHOR_SQL = f"""CASE WHEN author IS NOT NULL THEN concat(
    '<author>', {_element_sql("fname", "author.fname")}, {_element_sql("lname", "author.lname")}, '</author>') END"""
_OFFERS_SQL = f"""string_agg(
    concat('<offer id="', offer_id, '">', {_element_sql("shop", "shop")}, '<price>' || price || '</price>',
           '<stock>' || stock || '</stock>', '</offer>'), '' ORDER BY offer_id)"""

PUBLISHED_MESSAGES_SQL = """
SELECT 'books' AS topic, NULL::VARCHAR AS msg_key, xml_content, strlen(xml_content) AS payload_bytes FROM xml_messages
"""

PUBLISHED_BOOKS_SQL = f"""
SELECT document AS xml_content
FROM (SELECT concat('<book>', {_element_sql("title", "title")}, {_AUTHOR_SQL}, '</book>') AS document FROM book_rows)
WHERE {_FITS_XML_SQL}
"""

TYPED_DOCUMENTS_SQL = f"""
SELECT book_id, CASE WHEN {_FITS_XML_SQL} THEN document END AS xml_content
FROM (
    SELECT book_id, concat(
        '<book id="', book_id, '">', {_element_sql("title", "title")}, {_AUTHOR_SQL}, {_element_sql("isbn", "isbn")},
        '<page_count>' || page_count || '</page_count>', '<price>' || price || '</price>',
        '<published>' || published || '</published>', '<in_print>' || in_print || '</in_print>',
        CASE WHEN subjects IS NOT NULL THEN concat(
            '<subjects>', array_to_string([{_element_sql("subject", "s")} FOR s IN subjects], ''), '</subjects>') END,
        {_element_sql("blurb", "blurb")},
        '<updated_at>' || strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m-%dT%H:%M:%S.%fZ') || '</updated_at>',
        '</book>') AS document
    FROM book_rows)
"""

NESTED_DOCUMENTS_SQL = f"""
WITH offers AS (
    SELECT book_id, count(*) AS n_offers, {_OFFERS_SQL} AS markup
    FROM (SELECT DISTINCT * FROM book_offers) GROUP BY book_id)
SELECT book_id, CASE WHEN {_FITS_XML_SQL} THEN document END AS xml_content, coalesce(n_offers, 0) AS n_offers
FROM (
    SELECT book_id, n_offers, concat(
        '<book id="', book_id, '">', {_element_sql("title", "title")},
        '<offers>', markup, '</offers></book>') AS document
    FROM book_rows LEFT JOIN offers USING (book_id))
"""

PAGED_DOCUMENTS_SQL = f"""
WITH offers AS (
    SELECT book_id, page, count(*) AS n_offers, {_OFFERS_SQL} AS markup
    FROM (SELECT *, (row_number() OVER (PARTITION BY book_id ORDER BY offer_id) + 49) // 50 AS page
          FROM (SELECT DISTINCT * FROM book_offers))
    GROUP BY book_id, page)
SELECT book_id, number AS page, pages, CASE WHEN {_FITS_XML_SQL} THEN document END AS xml_content,
       coalesce(n_offers, 0) AS n_offers
FROM (
    SELECT book_id, n_offers, coalesce(page, 1) AS number, count(*) OVER (PARTITION BY book_id) AS pages,
           concat('<book id="', book_id, '" page="', number, '" pages="', pages, '">',
                  {_element_sql("title", "title")}, '<offers>', markup, '</offers></book>') AS document
    FROM book_rows LEFT JOIN offers USING (book_id))
"""

REPUBLISHED_RECORDS_SQL = f"""
WITH book_rows AS (
    SELECT title, CASE WHEN coalesce(author_fname, author_lname) IS NOT NULL
                       THEN struct_pack(fname := author_fname, lname := author_lname) END AS author
    FROM processed_zone)
{PUBLISHED_BOOKS_SQL}
"""

ORDER_LINES_SQL = """
SELECT o_orderkey, o_totalprice, o_orderdate, l_linenumber, l_partkey, l_quantity, l_extendedprice, l_shipdate
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
"""


def xml_encode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each full catalog row as an XML document, including its numeric, date, struct and array columns."""
    books = read_repartitioned(spark, data_dir, "book_rows")
    content = encode.build_row_content(
        books, attributes={"book_id": "id"}, item_tags={"subjects": "subject"}
    )
    return encode.encode_rows(books, "book", content).select("book_id", "xml_content")


def xml_encode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each book and all its offers as one nested XML document."""
    books = read_table(spark, data_dir, "book_rows")
    offers = read_table(spark, data_dir, "book_offers")
    children = encode.encode_children(
        offers, ["book_id"], "offer", _offer_content(), child_id="offer_id"
    )
    documents = encode.encode_nested(
        books, children, ["book_id"], "book", _book_heading(), wrapper="offers"
    )
    return documents.select(
        "book_id", "xml_content", F.col("n_children").alias("n_offers")
    )


def xml_encode_paged(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """Paginate each book's offers across numbered XML documents to stay within the broker's message size limit."""
    offers = materialize(read_table(spark, data_dir, "book_offers").distinct())
    books, offers = page_in_order(
        read_table(spark, data_dir, "book_rows"),
        offers,
        "book_id",
        "offer_id",
        page_size,
    )
    join_keys = ["book_id", "page"]
    children = encode.encode_children(
        offers, join_keys, "offer", _offer_content(), child_id="offer_id"
    )
    documents = encode.encode_nested(
        books,
        children,
        join_keys,
        "book",
        _book_heading("page", "pages"),
        wrapper="offers",
    )
    return documents.select(
        *join_keys, "pages", "xml_content", F.col("n_children").alias("n_offers")
    )


def order_xml_round_trip(
    spark: SparkSession, data_dir: str, page_size: int | None = None
) -> DataFrame:
    """Encode each order and its line items as one nested XML message, then decode the messages into typed rows.

    If the broker limits message size, set ``page_size`` to split orders with more line items across several messages.
    """
    line_items = read_table(spark, data_dir, "lineitem").withColumn(
        "place", row_location()
    )
    line_items = repartition_small_scan(
        line_items, table_path(data_dir, "lineitem")
    ).withColumnRenamed("l_orderkey", "o_orderkey")
    orders = read_table(spark, data_dir, "orders")
    join_keys = ["o_orderkey"]
    if page_size:
        orders, line_items = page_by_hash(
            orders, line_items, "o_orderkey", "place", page_size
        )
        join_keys.append("page")

    order_struct = F.struct(
        *[F.col(name).alias(tag) for name, tag in _ORDER_TAGS.items()]
    )
    line_struct = F.struct(
        *[F.col(name).alias(tag) for name, tag in _LINE_TAGS.items()]
    )
    messages = encode.encode_nested(
        orders,
        encode.encode_children(line_items, join_keys, "line", line_struct),
        join_keys,
        "order",
        order_struct,
    )
    if page_size:
        # Drop the empty pages of multi-page orders, which would decode as orders without line items.
        messages = messages.filter((F.col("pages") == 1) | (F.col("n_children") > 0))

    schema = encode.get_expression_type(orders, order_struct).add(
        "line", ArrayType(encode.get_expression_type(line_items, line_struct))
    )
    chunks = encode.split_nested(messages, "order", "line")
    decoded = chunks.select(
        F.inline(F.array(encode.decode_trusted(F.col("xml_content"), schema)))
    )
    return decoded.withColumn("line", F.explode_outer("line")).select(
        *[F.col(tag).alias(name) for name, tag in _ORDER_TAGS.items()],
        *[F.col("line")[tag].alias(name) for name, tag in _LINE_TAGS.items()],
    )


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table of pre-encoded XML documents to the topic, and return the published messages."""
    workspace = Workspace(spark, data_dir)
    topic = FolderTopic(workspace.path("topic"), BOOK_TOPIC)
    documents = read_table_stream(spark, table_path(data_dir, "xml_messages"))
    publish_documents(documents, topic, workspace.drain_options()).awaitTermination()
    xml_content = F.col("msg_value").cast("string").alias("xml_content")
    return topic.read(spark).select(
        "topic", "msg_key", xml_content, byte_length("msg_value").alias("payload_bytes")
    )


def stream_xml_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream documents to a topic as JSON for consumers that can't read XML, and return the published messages."""
    workspace = Workspace(spark, data_dir)
    path = table_path(data_dir, "xml_messages")
    topic = FolderTopic(workspace.path("topic"), f"{BOOK_TOPIC}-json")
    documents = repartition_small_scan(read_table_stream(spark, path), path).select(
        "message_id", "xml_content"
    )
    relay_as_json(
        documents, topic, workspace.path("rejects"), workspace.drain_options()
    ).awaitTermination()
    return topic.read(spark).selectExpr(
        "bigint(msg_key) as message_id", "string(msg_value) as json_content"
    )


def publish_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each catalog row as a book document, and return the published messages."""
    topic = _publish_catalog(spark, data_dir, Workspace(spark, data_dir))
    return topic.read(spark).select(
        F.col("msg_value").cast("string").alias("xml_content")
    )


def republish_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the processed zone's flat records as nested XML to repopulate a topic whose messages have expired."""
    workspace = Workspace(spark, data_dir)
    topic = FolderTopic(workspace.path("topic"), BOOK_TOPIC)
    records = read_table(spark, data_dir, "processed_zone")
    publish_rows(
        records,
        topic,
        "book",
        workspace.path("rejects"),
        encode.build_nested_content(BOOK_SCHEMA),
    )
    return topic.read(spark).select(
        F.col("msg_value").cast("string").alias("xml_content")
    )


def publish_ingest_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, ingest and promote the catalog end to end, and return the processed zone."""
    workspace = Workspace(spark, data_dir)
    ingest_job = IngestJob(
        _publish_catalog(spark, data_dir, workspace),
        workspace.raw.path,
        declared_schema_flattener(BOOK_SCHEMA),
    )
    ingest_job.start(spark, workspace.drain_options()).awaitTermination()
    backfill(workspace.raw, workspace.processed, BOOK_SCHEMA)
    return workspace.processed.read(RECORD_SCHEMA).select(*RECORD, "date_partition")


def _book_heading(*attributes: str) -> Column:
    return F.struct(
        F.col("book_id").alias("@id"),
        *[F.col(name).alias(f"@{name}") for name in attributes],
        "title",
    )


def _offer_content() -> Column:
    return F.struct(F.col("offer_id").alias("@id"), "shop", "price", "stock")


def _publish_catalog(
    spark: SparkSession, data_dir: str, work: Workspace
) -> FolderTopic:
    topic = FolderTopic(work.path("topic"), BOOK_TOPIC)
    books = read_repartitioned(spark, data_dir, "book_rows").select(
        "book_id", "title", "author"
    )
    publish_rows(
        books, topic, "book", work.path("rejects"), F.struct("title", "author")
    )
    return topic
