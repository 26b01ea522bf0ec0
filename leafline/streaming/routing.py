"""Route a stream of mixed XML documents to one flat table per declared root element."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from leafline.functions.names import path_to_column_name
from leafline.operators.flatten import flatten_to_map
from leafline.operators.wide import build_wide_schema, expand_map_to_columns
from leafline.sources.appender import IdempotentAppender, read_append_table
from leafline.sources.files import Folder
from leafline.streaming.runner import StreamOptions, start_stream

BAD, UNDECLARED = "_bad", "_undeclared"


class Router:
    """Routes documents to tables under ``folder``: one per root in ``paths_by_root``, plus two fallback tables.

    Each root's table has ``message_id`` and a string column per declared path. The ``_bad`` and
    ``_undeclared`` fallback tables store the original document.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        paths_by_root: Mapping[str, Sequence[str]],
    ):
        if BAD in paths_by_root or UNDECLARED in paths_by_root:
            raise ValueError(f"{BAD} and {UNDECLARED} can't be declared as roots")
        self._spark, self._folder = spark, folder
        self._columns = {
            root: {path: path_to_column_name(path, ["message_id"]) for path in paths}
            for root, paths in paths_by_root.items()
        }
        self.destinations = [*self._columns, BAD, UNDECLARED]

    def start(self, documents: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Route each (``message_id``, ``xml_content``) row to exactly one table."""
        flattened_df = flatten_to_map(
            documents, "xml_content", "mark", keep_interior=True, root_column="root"
        )
        is_declared = F.coalesce(F.col("root").isin(*self._columns), F.lit(False))
        fallback = F.when(F.col("xml_error").isNull(), UNDECLARED).otherwise(BAD)
        routed_df = flattened_df.select(
            "message_id",
            F.when(is_declared, F.col("root")).otherwise(fallback).alias("destination"),
            F.when(is_declared, F.col("fields")).alias("fields"),
            F.when(~is_declared, F.col("xml_content")).alias("xml_content"),
        )
        appenders = {
            name: IdempotentAppender(self._spark, self._path(name))
            for name in self.destinations
        }

        def write_batch(batch_df: DataFrame, token: str) -> None:
            batch_df.persist()
            try:
                for (name,) in batch_df.select("destination").distinct().collect():
                    appenders[name](
                        self._table_rows(
                            batch_df.filter(F.col("destination") == name), name
                        ),
                        token,
                    )
            finally:
                batch_df.unpersist()

        return start_stream(routed_df, write_batch, options)

    def read(self, destination: str) -> DataFrame:
        """Read the table for ``destination``."""
        columns = self._columns.get(destination, {"": "xml_content"})
        schema = StructType(
            [StructField("message_id", LongType()), *build_wide_schema(columns)]
        )
        return read_append_table(self._spark, self._path(destination), schema)

    def overview(self) -> DataFrame:
        """Return each message's destination and its count of non-null declared fields (``filled``)."""
        existing_tables = [
            name
            for name in self.destinations
            if Folder(self._spark, self._path(name)).exists()
        ]
        return reduce(DataFrame.union, map(self._overview_of, existing_tables or [BAD]))

    def _overview_of(self, destination: str) -> DataFrame:
        non_null_count = F.lit(None).cast("int")
        if destination in self._columns:
            non_null_count = F.size(
                F.array_compact(F.array(*self._columns[destination].values()))
            )
        df = self.read(destination)
        return df.select(
            "message_id",
            F.lit(destination).alias("destination"),
            non_null_count.alias("filled"),
        )

    def _table_rows(self, routed_df: DataFrame, destination: str) -> DataFrame:
        if destination in self._columns:
            return expand_map_to_columns(
                routed_df.select("message_id", "fields"), self._columns[destination]
            )
        return routed_df.select("message_id", "xml_content")

    def _path(self, destination: str) -> str:
        if destination in self._columns:
            return f"{self._folder}/declared/{path_to_column_name(destination)}"
        return f"{self._folder}/{destination.removeprefix('_')}"
