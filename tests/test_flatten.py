import random
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from leafline import (
    check_documents,
    clean_records,
    flatten_declared,
    flatten_inferred,
    flatten_lossless,
    flatten_paths,
    flatten_to_map,
    normalize,
)
from leafline.analysis.conformance import validate_documents
from leafline.books import BOOK_SCHEMA
from leafline.functions.layout import flatten_schema
from leafline.functions.names import TIME_COLUMNS, path_to_column_name
from leafline.operators.wide import get_column_mapping
from tests.support.feeds import executed_plan, make_df
from tests.support.odd_tables import BAD_DOCUMENTS, GOOD_DOCUMENTS
from tests.support.plain_xml import parse, why_bad
from tests.support.tables import assert_same_rows, collect_rows


def documents(spark, *texts):
    return make_df(spark, list(enumerate(texts)), "id int, xml string")


def test_flatten_to_map_returns_expected_fields(spark):
    cases = {
        "<b><t> x </t><a><f>J</f></a></b>": {"t": " x ", "a_f": "J"},
        "<b><t/></b>": {"t": None},
        "<b><t>1</t><t>2</t></b>": {"t": "2"},
        "<b><a><f>1</f><l>2</l></a><a><f>3</f></a></b>": {"a_f": "3", "a_l": "2"},
        '<b id="7"><t l="en">x</t></b>': {"t": "x"},
        "<b><t>p<i>q</i>r</t></b>": {"t": "p", "t_i": "q"},
        '<b xmlns:n="urn:x"><n:t>x</n:t></b>': {"{urn:x}t": "x"},
        '<b xmlns="urn:x"><t>x</t></b>': {"{urn:x}t": "x"},
        "<b><t><![CDATA[a<b]]>&amp;&#65;</t></b>": {"t": "a<b&A"},
        "<b><a_f>1</a_f><a><f>2</f></a></b>": {"a_f": "2"},
        "<b>own</b>": {"": "own"},
    }
    assert {
        row.xml: row.fields
        for row in flatten_to_map(documents(spark, *cases), "xml").collect()
    } == cases


def test_supports_interior_nodes_and_custom_separator(spark):
    df = documents(spark, "<b> <a><f>1</f></a></b>")
    assert flatten_to_map(df, "xml", keep_interior=True, sep="/").first().fields == {
        "": " ",
        "a": None,
        "a/f": "1",
    }
    assert [row.path for row in flatten_paths(df, "xml", sep=".").collect()] == [
        "",
        "a",
        "a.f",
    ]
    assert flatten_declared(df, "xml", "a struct<f: int>", sep=".").first()["a.f"] == 1


def test_declared_columns_match_schema(spark):
    schema = (
        "`@id` int, z string, tag array<int>, a struct<`@on`: date, "
        "line: array<struct<`@n`: int, p: array<string>>>>"
    )
    text = '<b id="4"><a on="2024-02-29"><line n="x"><p>1</p><p/></line></a><tag> 1 </tag><tag>no</tag><z>z</z></b>'
    flat_df = flatten_declared(
        documents(spark, text).select("xml"), "xml", schema
    ).drop("xml")
    assert flat_df.schema.simpleString() == flatten_schema(schema).simpleString()
    assert flat_df.columns == ["id", "z", "tag", "a_on", "a_line"]
    assert collect_rows(flat_df) == [
        (4, "z", [1, None], date(2024, 2, 29), [{"n": None, "p": ["1", None]}])
    ]


@pytest.mark.parametrize(
    "schema",
    ["a_b string, a struct<b: string>", "title string, Title string", "id string"],
)
def test_rejects_column_name_collisions(spark, schema):
    with pytest.raises(ValueError, match="a_b|Title|named id"):
        flatten_declared(documents(spark, "<b/>"), "xml", schema)


def test_malformed_document_raises_unless_skipped_or_marked(spark):
    df = documents(spark, "<b><title>x</title></b>", "<b>")
    with pytest.raises(SparkRuntimeException, match="malformed"):
        flatten_declared(df, "xml", BOOK_SCHEMA).count()
    assert flatten_declared(df, "xml", BOOK_SCHEMA, "skip").count() == 1
    assert (
        flatten_paths(df, "xml", "mark").collect()[-1].xml_error.reason == "malformed"
    )
    with pytest.raises(ValueError, match="on_error"):
        check_documents(df, "xml", "ignore")


@pytest.mark.parametrize("operator", [check_documents, normalize, flatten_to_map])
def test_operators_report_consistent_error_reasons(spark, operator):
    texts = GOOD_DOCUMENTS + BAD_DOCUMENTS
    reasons_df = operator(documents(spark, *texts), "xml", "mark").select(
        "id", "xml_error.reason"
    )
    assert_same_rows(collect_rows(reasons_df), enumerate(map(why_bad, texts)))


def test_fuzzed_documents_match_reference_parser(spark):
    # Synthetic corruption: insert markup fragments and stray bytes at random positions.
    rng, payloads = random.Random(8), []
    fragments = [
        b"",
        b"<",
        b"&",
        b"]]>",
        b"\r",
        b"\0",
        b"\xc3",
        b"<!DOCTYPE a>",
        b"<!--x-->",
        b"<n:a/>",
        b"<title/>",
        b"&#32;",
    ]
    for _ in range(4_000):
        payload = rng.choice(GOOD_DOCUMENTS[:-1]).encode()
        pos = rng.randrange(len(payload) + 1)
        payloads.append(
            payload[:pos] + rng.choice(fragments) + payload[pos + rng.randrange(2) :]
        )
    df = make_df(spark, list(enumerate(payloads)), "id int, xml binary")
    reasons_df = check_documents(df, "xml", "mark").select("id", "xml_error.reason")
    assert_same_rows(collect_rows(reasons_df), enumerate(map(why_bad, payloads)))
    expected = [
        (doc_id, sorted(doc.fields().items()))
        for doc_id, doc in enumerate(map(parse, payloads))
        if doc
    ]
    assert_same_rows(
        collect_rows(flatten_to_map(df, "xml", "skip").select("id", "fields")), expected
    )
    assert len(expected) > 300


def test_declared_entities_are_neither_expanded_nor_fetched(spark, tmp_path):
    # Synthetic billion laughs and XML external entity (XXE) attacks.
    (tmp_path / "private").write_text("leaked")
    entities = "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(12))
    xml_bomb = f'<!DOCTYPE b [<!ENTITY e0 "x">{entities}]><b>&e12;</b>'
    xxe_payload = f'<!DOCTYPE b [<!ENTITY e SYSTEM "{(tmp_path / "private").as_uri()}">]><b>&e;</b>'
    df = normalize(documents(spark, xml_bomb, xxe_payload), "xml", "mark").select(
        "normalized", "xml_error.reason"
    )
    assert collect_rows(df) == [(None, "doctype")] * 2


def test_handles_deeply_nested_documents(spark):
    text = "<a>" * 3000 + "x" + "</a>" * 3000
    df = documents(spark, text)
    assert normalize(df, "xml").first().normalized == text
    assert flatten_to_map(df, "xml").first().fields == {"_".join("a" * 2999): "x"}
    assert flatten_lossless(df, "xml").count() == 3001


def test_preserves_rows_for_large_and_duplicate_documents(spark):
    sizes = [400_000, 1, 400_000, 700_000, 2, 1]
    df = documents(
        spark, *[f"<b><t>{'x' * size}</t></b>" for size in sizes], None
    ).coalesce(1)
    lengths_df = flatten_declared(df, "xml", "t string", "mark").selectExpr(
        "id", "length(t)"
    )
    assert_same_rows(collect_rows(lengths_df), enumerate([*sizes, None]))


def test_normalize_is_idempotent(spark):
    texts = [text for text in GOOD_DOCUMENTS if "&#13;" not in text]
    normalized_df = normalize(documents(spark, *texts), "xml").selectExpr(
        "normalized AS xml"
    )
    assert all(
        row.xml == row.normalized for row in normalize(normalized_df, "xml").collect()
    )


def test_downstream_filter_does_not_reparse_documents(spark):
    flat_df = flatten_declared(
        documents(spark, "<b/>"), "xml", BOOK_SCHEMA, "skip"
    ).filter("title <> author_lname")
    assert executed_plan(flat_df).count("read_xml") == 1


def test_flatten_inferred_maps_values_to_columns_by_path(spark):
    df = documents(
        spark,
        "<b><p>1</p><q>007</q></b>",
        "<b><q>4</q><p>3</p></b>",
        "<b><r>5</r></b>",
        "<b/>",
    )
    wide_df = flatten_inferred(df, "xml")
    assert wide_df.columns == ["id", "p", "q", "r"]
    assert_same_rows(
        collect_rows(wide_df),
        [
            (0, "1", "007", None),
            (1, "3", "4", None),
            (2, None, None, "5"),
            (3, None, None, None),
        ],
    )
    with pytest.raises(ValueError, match="over 2 paths"):
        flatten_inferred(df, "xml", max_columns=2)


def test_sanitized_column_mapping_survives_parquet_round_trip(spark, tmp_path):
    text = '<b xmlns:n="http://e.example/1.0">0<ID>1</ID><id>2</id><a.b>3</a.b><a_b>4</a_b><n:ö>5</n:ö><day>6</day></b>'
    flatten_inferred(documents(spark, text), "xml").write.parquet(
        str(tmp_path / "wide")
    )
    stored_df = spark.read.parquet(str(tmp_path / "wide"))
    column_mapping = get_column_mapping(stored_df)
    values = dict(
        zip(column_mapping, stored_df.selectExpr(*column_mapping.values()).first())
    )
    assert values == {
        "": "0",
        "ID": "1",
        "id": "2",
        "a.b": "3",
        "a_b": "4",
        "{http://e.example/1.0}ö": "5",
        "day": "6",
    }


def test_generated_column_names_do_not_collide():
    paths = [
        "",
        "_text",
        "title",
        "Title",
        path_to_column_name("Title"),
        "a.b",
        "a-b",
        "a_b",
        "ö",
        "Ö",
        *TIME_COLUMNS,
        "Year",
    ]
    names = {path_to_column_name(path).lower() for path in paths}
    assert len(names) == len(paths) and names.isdisjoint(TIME_COLUMNS)
    assert path_to_column_name("author_fname") == "author_fname"


def test_clean_records_deduplicates_before_trimming(spark):
    df = documents(
        spark, "<b><t> x</t></b>", "<c>\n<t>&#32;x</t></c>", "<b><t>x </t></b>"
    )
    assert collect_rows(clean_records(df, "xml", "t string")) == [("x",), ("x",)]


def test_prefixes_allow_flattening_multiple_xml_columns(spark):
    old_xml = "<b><title>1</title></b>"
    new_xml = "<b><title>2</title></b>"
    df = make_df(spark, [("own", old_xml, new_xml)], "title string, a string, b string")
    for flatten, options in (
        (flatten_declared, {"schema": "title string"}),
        (flatten_inferred, {}),
    ):
        flat_df = flatten(
            flatten(df, "a", on_error="mark", prefix="old", **options),
            "b",
            prefix="new",
            **options,
        )
        assert collect_rows(
            flat_df.select("title", "old_title", "old_xml_error", "new_title")
        ) == [("own", "1", None, "2")]
    assert collect_rows(flatten_paths(df, "a", sep=".", prefix="p").select("path")) == [
        ("p",),
        ("p.title",),
    ]


def test_handles_large_numbers_of_paths_and_declared_fields(spark):
    names = [f"t{i}" for i in range(10_001)]
    content = "".join(f"<{name}>{name}</{name}>" for name in names)
    df = make_df(spark, [(f"<r>{content}</r>",)], "xml_content string")
    wide_df = flatten_inferred(df, "xml_content")
    assert len(wide_df.columns) == 10_001 and wide_df.select("t10000").first() == (
        "t10000",
    )
    declared_fields = [("r", name, "string") for name in [*names, "absent"]]
    fields_df = make_df(
        spark,
        declared_fields,
        "schema_label string, field_name string, field_type string",
    )
    assert collect_rows(validate_documents(df, fields_df).drop("xml_content")) == [
        ("invalid", 1, 0, 0)
    ]
