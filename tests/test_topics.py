import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from leafline.functions.layout import as_struct
from leafline.settings import MissingSettingsError
from leafline.sources.tables import read_table_stream
from leafline.sources.topics import (
    MESSAGE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_rows,
)
from leafline.sources.zones import RawZone
from leafline.streaming.ingest import IngestJob, declared_schema_flattener
from leafline.streaming.publish import publish_documents, publish_rows
from leafline.streaming.runner import StreamOptions
from tests.support.feeds import at, make_book_xml, remove_last_commit, make_df
from tests.support.kafka_stand_in import KAFKA_DDL, FakeKafkaDataSource
from tests.support.tables import assert_same_rows, collect_rows


def test_kafka_options():
    topic = KafkaTopic(
        "broker:9092", "books", partitions=3, options={"maxOffsetsPerTrigger": "5"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.sink_options() == {**common_options, "topic": "books"}
    assert topic.source_options("earliest") == {
        **common_options,
        "subscribe": "books",
        "startingOffsets": "earliest",
    }
    assert json.loads(topic.source_options({"1": 2**33})["startingOffsets"]) == {
        "books": {"0": -2, "1": 2**33, "2": -2}
    }
    with pytest.raises(MissingSettingsError, match="partitions"):
        replace(topic, partitions=None).source_options({1: 5})
    with pytest.raises(ValueError, match="oldest"):
        topic.source_options("oldest")


def test_kafka_rows_are_converted_to_message_schema(spark):
    messages_df = from_kafka_rows(
        make_df(spark, [(b"k", b"\xff", "books", 2, 9, at("10:00"), 0)], KAFKA_DDL)
    )
    assert messages_df.schema == as_struct(MESSAGE_SCHEMA)
    assert collect_rows(messages_df) == [("k", b"\xff", "books", 2, 9, at("10:00"), 0)]


def test_publish_and_ingest_through_fake_kafka(spark, tmp_path, monkeypatch):
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "leafline.sources.topics._KAFKA_FORMAT", FakeKafkaDataSource.name()
    )
    topic = KafkaTopic(str(tmp_path), "books")
    raw_zone = RawZone(spark, tmp_path / "raw")
    publish_documents(
        make_df(
            spark,
            zip([make_book_xml("a"), make_book_xml("a"), make_book_xml("é")]),
            "xml_content string",
        ),
        topic,
    )
    assert topic.read(spark).count() == 3
    options = StreamOptions(
        str(tmp_path / "checkpoint"), drain=True, state_partitions=1
    )
    IngestJob(topic, raw_zone.path, declared_schema_flattener("title string")).start(
        spark, options
    ).awaitTermination()
    assert_same_rows(collect_rows(raw_zone.read().select("title")), zip("aé"))


@pytest.mark.parametrize("kind", [KafkaTopic, FolderTopic])
def test_topic_requires_location_and_name(kind):
    with pytest.raises(MissingSettingsError, match="(bootstrap_servers|folder), topic"):
        kind(None, " ")


def test_streaming_publish_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    table_path = str(tmp_path / "table")
    topic = FolderTopic(str(tmp_path / "topic"), "books")
    options = StreamOptions(str(tmp_path / "checkpoint"), drain=True)

    def append_and_publish(*documents):
        make_df(spark, zip(documents), "xml_content string").repartition(2).write.mode(
            "append"
        ).parquet(table_path)
        publish_documents(
            read_table_stream(spark, table_path, files_per_batch=1), topic, options
        ).awaitTermination()

    append_and_publish("<a/>", "<a/>", None)
    remove_last_commit(options)
    append_and_publish("", "<é")
    messages_df = topic.read(spark)
    assert_same_rows(
        collect_rows(messages_df.select("msg_value")),
        zip([b"<a/>", b"<a/>", None, b"", "<é".encode()]),
    )
    assert messages_df.select("partition_id", "msg_offset").distinct().count() == 5


def test_streaming_publish_requires_checkpoint_and_defaults_to_ten_second_trigger(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"), "books")
    documents_df = (
        spark.readStream.format("rate")
        .load()
        .select(F.col("value").cast("string").alias("xml_content"))
    )
    with pytest.raises(MissingSettingsError, match="checkpoint"):
        publish_documents(documents_df, topic)
    query = publish_documents(
        documents_df, topic, StreamOptions(str(tmp_path / "checkpoint"))
    )
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 10_000
    finally:
        query.stop()


def test_rows_with_invalid_xml_characters_are_quarantined(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), "books")
    rejects_path = str(tmp_path / "rejects")
    publish_rows(
        make_df(spark, [(1, "fine"), (2, "bell\x07")], "id int, title string"),
        topic,
        "b",
        rejects_path,
        F.struct("title"),
    )
    assert collect_rows(topic.read(spark).select("msg_key", "msg_value")) == [
        (None, b"<b><title>fine</title></b>")
    ]
    assert collect_rows(spark.read.parquet(rejects_path)) == [(2, "bell\x07")]
    assert replace(topic, name="other").read(spark).isEmpty()
