"""A fake Kafka data source with the connector's options and schema, backed by a local directory."""

import sys
import uuid
from datetime import datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KAFKA_DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


class FakeKafkaDataSource(DataSource):
    @classmethod
    def name(cls):
        return "kafka_stand_in"

    def schema(self):
        return KAFKA_DDL

    def reader(self, schema):
        return _Reader(self.options)

    def streamReader(self, schema):
        return _StreamReader(self.options)

    def writer(self, schema, overwrite):
        assert schema.simpleString() == "struct<value:binary>" and not overwrite
        return _Writer(self.options)


class _Writer(DataSourceWriter):
    def __init__(self, options):
        self.folder = Path(options["kafka.bootstrap.servers"], options["topic"])

    def write(self, rows):
        self.folder.mkdir(exist_ok=True)
        for row in rows:
            (self.folder / uuid.uuid4().hex).write_bytes(row.value)
        return WriterCommitMessage()


class _Reader(DataSourceReader):
    def __init__(self, options):
        assert options["startingOffsets"] == "earliest"
        self.folder = Path(options["kafka.bootstrap.servers"], options["subscribe"])

    def read(self, partition):
        for offset, path in enumerate(sorted(self.folder.iterdir())):
            yield None, path.read_bytes(), self.folder.name, 0, offset, datetime(
                2024, 1, 1
            ), 0


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options):
        self.messages = _Reader(options)

    def initialOffset(self):
        return {"batch": 0}

    def latestOffset(self):
        return {"batch": 1}

    def partitions(self, start, end):
        return [InputPartition(0)]

    def read(self, partition):
        return self.messages.read(partition)
