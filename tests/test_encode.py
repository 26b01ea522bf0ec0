from datetime import UTC

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leafline import encode_rows, flatten_declared
from leafline.operators.encode import decode_trusted, build_nested_content
from tests.support.feeds import executed_plan, make_df
from tests.support.plain_xml import FORBIDDEN_XML_CHARS
from tests.support.tables import assert_same_rows, collect_rows

SCHEMA = (
    "`@note` string, text string, number bigint, ratio double, price decimal(12,8), flag boolean, day date, "
    "instant timestamp, wall_clock timestamp_ntz"
)

texts = st.text(
    st.characters(codec="utf-8") | st.sampled_from("&<>\"' \t\r\n]"), min_size=1
)
texts = texts.map(lambda text: FORBIDDEN_XML_CHARS.sub("?", text))
values = [
    texts,
    texts,
    st.integers(-(2**63), 2**63 - 1),
    st.floats(),
    st.decimals("-9999", "9999", places=8),
    st.booleans(),
    st.dates(),
    st.datetimes(timezones=st.just(UTC)),
    st.datetimes(),
]


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(*[strategy | st.none() for strategy in values]),
        min_size=25,
        max_size=25,
    )
)
def test_encoded_rows_round_trip_exactly(spark, rows):
    messages_df = encode_rows(make_df(spark, rows, SCHEMA), "row").select("xml_content")
    assert_same_rows(
        collect_rows(
            flatten_declared(messages_df, "xml_content", SCHEMA).drop("xml_content")
        ),
        rows,
    )
    assert_same_rows(
        collect_rows(
            messages_df.select(
                decode_trusted(F.col("xml_content"), SCHEMA).alias("row")
            ).select("row.*")
        ),
        rows,
    )


def test_encodes_attributes_element_text_and_arrays(spark):
    schema = "`@id` int, price struct<`@currency`: string, `#text`: decimal(5,2)>, tag array<struct<name: string>>"
    df = make_df(
        spark,
        [(1, {"@currency": '"€"', "#text": 5}, [{"name": ""}, None, {"name": None}])],
        schema,
    )
    assert encode_rows(df, "b").first().xml_content == (
        '<b id="1"><price currency="&quot;€&quot;">5.00</price><tag><name></name></tag><tag></tag></b>'
    )


def test_rebuilds_nested_xml_from_flattened_records(spark):
    schema = "`@id` int, price struct<`@currency`: string, `#text`: int>, tags struct<tag: array<string>>"
    documents = [
        '<b id="1"><price currency="EUR">5</price><tags><tag>x</tag><tag>y</tag></tags></b>',
        "<b><tags></tags></b>",
    ]
    flattened_df = flatten_declared(
        make_df(spark, zip(documents), "original string"), "original", schema
    )
    assert [
        row.xml_content
        for row in encode_rows(
            flattened_df, "b", build_nested_content(schema)
        ).collect()
    ] == documents


def test_invalid_xml_characters_produce_null_document(spark):
    df = make_df(spark, [(b"bell\x07",), (b"\xff",)], "t binary").select(
        F.col("t").cast("string")
    )
    assert collect_rows(encode_rows(df, "b").select("xml_content")) == [
        (None,),
        (None,),
    ]


@pytest.mark.parametrize(
    "schema, error", [("`a b` int", ValueError), ("m map<int, int>", TypeError)]
)
def test_rejects_unsupported_column_names_and_types(spark, schema, error):
    with pytest.raises(error):
        encode_rows(make_df(spark, [], schema), "b")


def test_encoding_avoids_python_udfs_and_shuffles(spark):
    plan = executed_plan(encode_rows(spark.range(3), "b"))
    assert "Python" not in plan and "Exchange" not in plan
