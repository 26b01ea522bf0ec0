"""Helpers for reading Parquet test tables as Python rows, querying them with DuckDB and comparing results."""

from collections import Counter, defaultdict
from functools import cached_property
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.types import DataType

from tests.support.plain_xml import parse


class Tables:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def rows(self, table_name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(self.folder / f"{table_name}.parquet").to_pylist()
        ]

    @cached_property
    def log(self):
        """All messages in arrival order, each with its parsed ``doc`` and (partition, offset) ``position``."""
        messages = self.rows("topic_records")
        for message in messages:
            message.doc, message.position = parse(message.msg_value), (
                message.partition_id,
                message.msg_offset,
            )
        return sorted(
            messages, key=lambda message: (message.processing_time, message.position)
        )

    @cached_property
    def good(self):
        return [message for message in self.log if message.doc]

    @cached_property
    def all_documents(self):
        return {
            row.message_id: parse(row.xml_content) for row in self.rows("xml_messages")
        }

    @cached_property
    def documents(self):
        return {
            message_id: doc for message_id, doc in self.all_documents.items() if doc
        }

    def run(self, plan, schema):
        """Run a plan, assert that its output matches ``schema`` and return the rows."""
        result_df = plan(self.spark, str(self.folder))
        assert (
            result_df.schema.simpleString() == DataType.fromDDL(schema).simpleString()
        )
        return collect_rows(result_df)

    def sql(self, query):
        with duckdb.connect() as connection:
            for path in self.folder.glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            return _to_tuples(connection.sql(query).to_arrow_table())


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timezone-aware timestamps in UTC."""
    return _to_tuples(df.toArrow())


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return repr(value) if isinstance(value, float) else value
