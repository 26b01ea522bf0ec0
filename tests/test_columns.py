from datetime import date

import pytest

from leafline import (
    require_columns,
    require_schema,
    require_types,
    stamp_partition_date,
    trim_strings,
)
from leafline.operators.columns import with_date_partition, utc_today
from tests.support.feeds import make_df
from tests.support.tables import collect_rows

DECLARED_DDL = "title string, pages int"


def test_trims_only_surrounding_spaces_from_top_level_strings(spark):
    df = make_df(
        spark,
        [(1, text, [text]) for text in ("  a ", " \ta\n ", "   ", None)],
        "n int, `a.b` string, l array<string>",
    )
    trimmed_df = trim_strings(df)
    assert trimmed_df.schema == df.schema
    assert collect_rows(trimmed_df) == [
        (1, "a", ["  a "]),
        (1, "\ta\n", [" \ta\n "]),
        (1, "", ["   "]),
        (1, None, [None]),
    ]


def test_partition_date_defaults_to_today(spark):
    start_date = utc_today()
    assert (
        start_date
        <= stamp_partition_date(spark.range(1)).first().date_partition
        <= utc_today()
    )
    assert stamp_partition_date(
        spark.range(1), date(2020, 2, 29)
    ).first().date_partition == date(2020, 2, 29)


def test_skips_invalid_partition_dates(spark):
    partitions = [
        (2024, 2, 29),
        (2023, 2, 29),
        (2024, 13, 1),
        (0, 1, 1),
        (2024, 1, 0),
        (2**31 - 1, 1, 1),
    ]
    assert collect_rows(
        with_date_partition(make_df(spark, partitions, "year int, month int, day int"))
    ) == [(date(2024, 2, 29),)]


def test_validation_accepts_and_preserves_any_column_order(spark):
    assert require_schema(
        make_df(spark, [], "pages int, title string"), DECLARED_DDL
    ).columns == ["pages", "title"]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(ValueError, match="pages, title$"):
        require_columns(make_df(spark, [], "Title string"), DECLARED_DDL)


def test_missing_columns_are_reported_before_type_mismatches(spark):
    with pytest.raises(ValueError, match="title"):
        require_schema(make_df(spark, [], "pages string"), DECLARED_DDL)


def test_raises_on_first_type_mismatch_without_widening(spark):
    with pytest.raises(TypeError, match="^title"):
        require_types(make_df(spark, [], "pages bigint, title int"), DECLARED_DDL)
    with pytest.raises(
        TypeError, match="^pages is stored as smallint but declared as int"
    ):
        require_types(make_df(spark, [], "pages smallint, title string"), DECLARED_DDL)


def test_preserves_extra_columns_and_logs_warning(spark, caplog):
    assert (
        "hour"
        in require_schema(
            make_df(spark, [], f"{DECLARED_DDL}, hour int"), DECLARED_DDL
        ).columns
    )
    assert [(record.levelname, record.args) for record in caplog.records] == [
        ("WARNING", ("hour",))
    ]


@pytest.mark.parametrize("schema", [None, ""])
def test_skips_validation_without_schema(spark, schema):
    df = spark.range(1)
    assert require_schema(df, schema) is df


@pytest.mark.parametrize("schema", [{"title": "string"}, "int"])
def test_rejects_non_struct_schema(spark, schema):
    with pytest.raises(TypeError, match="StructType"):
        require_schema(spark.range(1), schema)
